import pytest
from hemarisk.cli import main
from hemarisk.sources.store import Store


def test_job_applies_settings_and_writes_result(spark, small_dir, tmp_path, capsys):
    options = [
        "--output-dir",
        str(tmp_path),
        "--set",
        "thresholds.min_gene_patients=40",
    ]
    main(["gene_vocabulary", small_dir, *options])
    genes = Store(spark, tmp_path).table("results/gene_vocabulary").read().collect()
    assert min(gene.support for gene in genes) >= 40
    assert genes[0].gene in capsys.readouterr().out


@pytest.mark.parametrize("setting", ["colour=1", "thresholds.colour=1", "thresholds"])
def test_rejects_unknown_settings(setting, capsys):
    with pytest.raises(SystemExit):
        main(["gene_vocabulary", "anywhere", "--set", setting])
    assert setting.partition("=")[0].split(".")[-1] in capsys.readouterr().err
