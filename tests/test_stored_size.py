import pytest

from hemarisk.operators.features import densify_features
from hemarisk.sources.store import Store

N_ROWS = 300


@pytest.fixture
def stored_bytes(spark, tmp_path):
    """Yield a function that writes a DataFrame to Parquet and returns its bytes per row.

    Dictionary encoding is disabled to mimic a large table that exceeds the dictionary size limit.
    """

    def measure_bytes_per_row(df):
        stored_df = Store(spark, tmp_path).table("vectors").replace(df)
        assert stored_df.exceptAll(df).isEmpty() and stored_df.count() == N_ROWS
        return sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) / N_ROWS

    spark.conf.set("parquet.enable.dictionary", "false")
    yield measure_bytes_per_row
    spark.conf.unset("parquet.enable.dictionary")


def vectors(spark):
    vector_expr = "map(1, hash(id) / 7D, int(id) + 2, 1D) AS features"
    return spark.range(0, N_ROWS, 1, 1).selectExpr(vector_expr)


def test_zeros_in_wide_table_compress_well(spark, stored_bytes):
    assert stored_bytes(densify_features(vectors(spark), 3000)) < 100
