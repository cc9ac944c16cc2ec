import shutil
from math import inf

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from hemarisk.cluster import create_small_df
from hemarisk.operators.upserts import upsert_newer_rows
from hemarisk.plans.cohort import clean_outcomes, labelled_cohort
from hemarisk.plans.ingest import (
    clinical_csv_ingest,
    load_cohort,
    merge_outcome_updates,
)
from hemarisk.sources import store as storage
from hemarisk.sources.csv_files import read_csv
from hemarisk.sources.schemas import MOLECULAR_FIELDS
from hemarisk.sources.store import Store
from tests.support.cohorts import CLINICAL_HEADER
from tests.support.compare import assert_same_rows, expected

# Synthetic CSV export that uses subdirectories and the alternate outcome filename.
EXPORT_FILES = {
    "X_train/clinical_train.csv": f"\N{BYTE ORDER MARK}{CLINICAL_HEADER}\r\n"
    'a," A,\n""B"" ",1,inf,NA,,3f,6,"46,xx"\r\nb,None,1,2,3,4,5,6,\r\n',
    "X_train/molecular_train.csv": "GENE,ID\nG1,a\nG1,a\n",
    "clinical_test.csv": CLINICAL_HEADER.lower(),
    "molecular_test.csv": "ID,CHR,START,GENE,VAF\nc,07,12.0,#N/A,-Infinity\n",
    "Y_train.csv": "ID,OS_YEARS,OS_STATUS\na, 1e-5 ,1.0\nb,abc,0\n",
}


@pytest.fixture
def export(tmp_path):
    for relative_path, content in EXPORT_FILES.items():
        (tmp_path / "csv" / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "csv" / relative_path).write_bytes(content.encode())
    return tmp_path / "csv"


def test_downstream_jobs_read_loaded_tables(spark, export, tmp_path):
    for _ in range(2):
        profile = load_cohort(spark, export, tmp_path / "typed").collect()
    assert ("molecular_train", "gene", 2, 0, 1) in profile
    assert ("clinical_test", "id", 0, 0, 0) in profile
    mutations_df = Store(spark, tmp_path / "typed").table("molecular_test").read()
    assert mutations_df.collect() == [("c", "07", 12, None, -inf)]
    for data_dir in (export, tmp_path / "typed"):
        patients = labelled_cohort(spark, data_dir).collect()
        assert patients == [
            ("a", ' A,\n"B" ', 1e-5, True, 1, None, None, None, None, 6, 2)
        ]


def test_errors_identify_missing_files_and_columns(spark, export, tmp_path):
    with pytest.raises(FileNotFoundError, match="clinical_train.csv"):
        load_cohort(spark, tmp_path / "nowhere")
    (export / "molecular_test.csv").write_text("ID,CHR\nc,7\n")
    with pytest.raises(
        ValueError, match="molecular_test.csv lacks required columns: gene"
    ):
        load_cohort(spark, export)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_csv_preserves_arbitrary_quoted_text(spark, tmp_path, line_end):
    texts = ['"', '""a', "a,b", " a ", "\ta\t", "a\nb", "a\r\nb", "a\rb", "\\", 'a\\"']
    texts += ["#a", "a\0b", "é", " ", "x" * 100_000]
    texts += ["46,XX\r", "\r", "NA\r", "\n", "\r\n", "ID", "a\uffff", "\ufffe1\ufffe0"]
    quoted = ['"' + text.replace('"', '""') + '"' for text in texts]
    lines = ["ID,GENE", *(f"{text},{text}" for text in quoted)]
    (tmp_path / "m.csv").write_bytes(line_end.join(lines).encode())
    rows = read_csv(spark, str(tmp_path / "m.csv"), MOLECULAR_FIELDS).collect()
    assert rows == list(zip(texts, texts))


def test_read_csv_handles_mixed_line_endings_and_per_file_headers(spark, tmp_path):
    (tmp_path / "1.csv").write_bytes(b'ID,GENE,VAF\na,G,0.1\nb,G,0.2\r\n\r\nc,"G"\r\n')
    (tmp_path / "2.csv").write_bytes(b'ID,GENE,VAF\r\nd,G,"0.3"\r\ne,G,0.4\n')
    (tmp_path / "3.csv").write_bytes(b"VAF,ID,GENE\r\n0.5,f,G\r\n")
    (tmp_path / "4.csv").touch()
    rows = sorted(read_csv(spark, str(tmp_path), MOLECULAR_FIELDS).collect())
    assert rows == list(zip("abcdef", "GGGGGG", [0.1, 0.2, None, 0.3, 0.4, 0.5]))


@pytest.mark.parametrize(
    "gene", ["G," * 50, "G,\r\n" * 25], ids=["one line", "many lines"]
)
def test_read_csv_splits_large_file_across_partitions(spark, tmp_path, gene):
    lines = (f'P{i},"{gene}",0.5\r\n' for i in range(100_000))
    (tmp_path / "m.csv").write_bytes(("ID,GENE,VAF\r\n" + "".join(lines)).encode())
    df = read_csv(spark, str(tmp_path / "m.csv"), MOLECULAR_FIELDS)
    partition_counts = df.groupBy("gene", "vaf", spark_partition_id()).count().collect()
    assert {row[:2] for row in partition_counts} == {(gene, 0.5)}
    assert (
        sum(row[3] for row in partition_counts) == 100_000
        and max(row[3] for row in partition_counts) < 50_000
    )


def test_rejected_lines_are_quarantined_with_reason(spark, awkward_dir, tmp_path):
    counts = [
        clinical_csv_ingest(spark, awkward_dir, tmp_path).count() for _ in range(2)
    ]
    assert counts == [9, 9]
    quarantine_df = Store(spark, tmp_path).table("clinical_quarantine").read()
    assert sorted(quarantine_df.where("delivery_id IN (3, 5, 10)").collect()) == [
        (3, 2, 'N3,"open', "unclosed or misplaced quote"),
        (3, 3, 'N4,mid"dle', "unclosed or misplaced quote"),
        (3, 4, 'N5,"a"b', "unclosed or misplaced quote"),
        (3, 5, "N6,,,,,,,,46,xx", "more fields than the header"),
        (3, 6, ",A", "no ID"),
        (3, 7, "NA", "no ID"),
        (
            5,
            1,
            "ID,CENTER,BM_BLAST",
            "header lacks WBC, ANC, MONOCYTES, HB, PLT, CYTOGENETICS",
        ),
        (5, 2, "N8,A,1", "header lacks WBC, ANC, MONOCYTES, HB, PLT, CYTOGENETICS"),
        (10, 1, "", "empty file"),
    ]


def create_versions_df(spark, *rows):
    return create_small_df(spark, rows, "id string, version int")


def test_upserts_are_idempotent_and_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "UPSERTS_PER_VERSION", 2)
    for batch_id, row in [
        ("x", ("a", 1)),
        ("y", ("b", 1)),
        ("z", ("a", 2)),
        ("x", ("a", 9)),
    ]:
        table = Store(spark, tmp_path).keyed_table("table")
        table.upsert(create_versions_df(spark, row), batch_id)
    assert sorted(table.read().collect()) == [("a", 2), ("b", 1)]
    assert len(table.paths()) == 1


def test_merge_is_atomic_and_ignores_stale_rows(spark, tmp_path):
    def merge_updates(updates_df):
        table = Store(spark, tmp_path).keyed_table("table")
        initial_df = create_small_df(spark, ["a", "b"], "id string")
        return dict(
            upsert_newer_rows(table, initial_df, updates_df, ["version"]).collect()
        )

    assert merge_updates(create_versions_df(spark, ("a", 5))) == {"a": 5, "b": None}
    with pytest.raises(PySparkException, match="stopped"):
        failing_df = spark.range(1).selectExpr(
            "'a' AS id", "int(raise_error('stopped')) AS version"
        )
        Store(spark, tmp_path).keyed_table("table").upsert(failing_df)
    assert merge_updates(create_versions_df(spark, ("a", 3), ("c", 1), ("c", 2))) == {
        "a": 5,
        "b": None,
        "c": 2,
    }


def test_downstream_jobs_read_outcomes_merged_into_data_dir(
    spark, awkward_dir, tmp_path
):
    data_dir = shutil.copytree(awkward_dir, tmp_path / "data")
    expected_table = expected("merge_outcome_updates", awkward_dir)
    for _ in range(2):
        assert_same_rows(
            merge_outcome_updates(spark, data_dir, data_dir).toArrow(), expected_table
        )
    assert_same_rows(
        clean_outcomes(spark, data_dir).toArrow(),
        expected_table.drop_columns("update_id"),
    )
