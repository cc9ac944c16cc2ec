from pyspark.sql import DataFrameWriter

from hemarisk.plans.features import train_test_features


def test_features_are_written_once_per_cohort(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_parquet = DataFrameWriter.parquet
    written_paths = []

    def spy_parquet(writer, path, **options):
        written_paths.append(path)
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    train_test_features(spark, awkward_dir, tmp_path)
    assert (
        sum("features" in spark.read.parquet(path).columns for path in written_paths)
        == 2
    )
