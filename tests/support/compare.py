from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from hemarisk.plans.sql import load_query


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{source}'")
        return pa.table(connection.sql(sql).arrow())


def expected(job_name: str, data_dir: str) -> pa.Table:
    """Return a job's expected result by running its reference SQL query in DuckDB."""
    return run_sql(load_query(job_name), data_dir)


def expected_frame(job_name: str, data_dir: str) -> pd.DataFrame:
    return expected(job_name, data_dir).to_pandas()


def to_pandas(df, *index_cols: str) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return (
        pdf.set_index(list(index_cols), verify_integrity=True).sort_index()
        if index_cols
        else pdf
    )


def _assert_same_column(
    name: str, actual_col: pa.ChunkedArray, expected_col: pa.ChunkedArray
) -> None:
    if pa.types.is_list(actual_col.type):
        _assert_same_column(
            name, pc.list_value_length(actual_col), pc.list_value_length(expected_col)
        )
        _assert_same_column(
            name, pc.list_flatten(actual_col), pc.list_flatten(expected_col)
        )
        return
    assert (
        actual_col.type == expected_col.type
    ), f"{name}: {actual_col.type} is not {expected_col.type}"
    np.testing.assert_array_equal(
        actual_col.is_null(), expected_col.is_null(), err_msg=f"nulls of {name}"
    )
    actual_col = actual_col.drop_null().to_numpy()
    expected_col = expected_col.drop_null().to_numpy()
    if actual_col.dtype.kind == "f":
        np.testing.assert_allclose(
            actual_col, expected_col, rtol=1e-8, atol=1e-10, err_msg=name
        )
    else:
        np.testing.assert_array_equal(actual_col, expected_col, err_msg=name)


def assert_same_rows(actual_table: pa.Table, expected_table: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point noise."""
    assert (
        actual_table.column_names == expected_table.column_names
    ), actual_table.column_names
    assert len(actual_table) == len(
        expected_table
    ), f"{len(actual_table)} rows instead of {len(expected_table)}"
    scalar_fields = [
        field for field in actual_table.schema if not pa.types.is_list(field.type)
    ]
    scalar_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in scalar_fields]
    actual_table, expected_table = actual_table.sort_by(
        sort_keys
    ), expected_table.sort_by(sort_keys)
    for name in actual_table.column_names:
        _assert_same_column(name, actual_table[name], expected_table[name])


def run_jobs(spark, jobs: dict, data_dir: str) -> dict:
    """Return a completed future for each job. The jobs are small enough to run concurrently."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(lambda job: job(spark, data_dir).toArrow(), job)
            for name, job in jobs.items()
        }


def read_export(export) -> pd.DataFrame:
    """Read the part files of a CSV export into one pandas DataFrame, in file order."""
    part_files = sorted(Path(export.paths()[0]).glob("part-*"))
    options = {"dtype": {"ID": str}, "float_precision": "round_trip"}
    return pd.concat(
        [pd.read_csv(path, **options) for path in part_files], ignore_index=True
    )
