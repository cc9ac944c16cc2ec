"""Read cohort tables from CSV and export scores to CSV."""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hemarisk.cluster import union_all
from hemarisk.functions.numbers import DECIMAL_PATTERN
from hemarisk.functions.text import null_if_missing
from hemarisk.sources import files
from hemarisk.sources.csv_records import read_records
from hemarisk.sources.schemas import Field, require_columns
from hemarisk.sources.store import CSV_OPTIONS, CsvExport

HEADER_BYTES = 2**16
INFINITY_PATTERN = r"\A *[+-]?(?i:inf|infinity) *\z"

# Spark's CSV parser reserves one character, so escape it before parsing and restore it afterwards.
_RESERVED = "\uffff"
_ESCAPES = [("\ufffe", "\ufffe0"), (_RESERVED, "\ufffe1")]

# `charToEscapeQuoteEscaping` defaults to NUL, which makes the parser drop NULs from quoted text.
_OPTIONS = {name: str(value) for name, value in CSV_OPTIONS.items() if name != "header"}
_OPTIONS["charToEscapeQuoteEscaping"] = _RESERVED


def _escape_reserved(text: Column) -> Column:
    for char, escaped in _ESCAPES:
        text = F.replace(text, F.lit(char), F.lit(escaped))
    return text


def _unescape_reserved(text: Column) -> Column:
    for char, escaped in reversed(_ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(char))
    return text


def _cast_field(text: Column, field: Field) -> Column:
    if field.type == "string":
        return _unescape_reserved(null_if_missing(text))
    if field.type == "bigint":
        # Tools that represent missing values as NaN write integers as floats, e.g. "1234.0".
        return F.regexp_replace(text, r"\.0* *\z", "").try_cast("bigint")
    return F.when(
        text.rlike(f"{DECIMAL_PATTERN}|{INFINITY_PATTERN}"), text.try_cast("double")
    )


def _group_files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Group the non-empty files under `path` by header (the first non-blank line)."""

    def read_header(file_path: str) -> str:
        head = files.read_bytes(spark, file_path, HEADER_BYTES).decode(
            "utf-8-sig", "replace"
        )
        return head.lstrip("\r\n").partition("\n")[0].removesuffix("\r")

    paths = sorted(map(unquote, spark.read.text(path).inputFiles()))
    groups = defaultdict(list)
    with ThreadPoolExecutor() as pool:
        for file_path, header in zip(paths, pool.map(read_header, paths), strict=True):
            groups[header].append(file_path)
    groups.pop("", None)
    return groups if len(groups) > 1 else {next(iter(groups), ""): [path]}


def _read_files_with_header(
    spark: SparkSession, header: str, paths: list[str], fields: Sequence[Field]
) -> DataFrame:
    """Read CSV files that share a header and cast their columns to the declared types."""
    headers = next(csv.reader([header.upper()]))
    columns = {}
    for field in fields:
        aliases = (field.header, field.name.upper())
        index = next((i for i, name in enumerate(headers) if name in aliases), None)
        if index is not None:
            columns[field.name] = _cast_field(F.col(f"column{index}"), field).alias(
                field.name
            )
    require_columns(columns, fields, paths[0])
    schema = ", ".join(f"column{index} string" for index in range(len(headers)))
    # Inlining a single-element array stops Spark from re-parsing the record for every column.
    cells = F.inline(
        F.array(F.from_csv(_escape_reserved(F.col("record")), schema, _OPTIONS))
    )
    return read_records(spark, paths).select(cells).select(*columns.values())


def read_csv(spark: SparkSession, path: str, fields: Sequence[Field]) -> DataFrame:
    """Read a CSV file, or a directory of files with their own headers, into the declared fields.

    Headers are matched by name, case-insensitively and in any order. Optional columns missing from
    every file are omitted, unparseable numbers become null and strings keep their whitespace.
    Records may end in LF or CRLF. Multiline quoted fields are supported, and large files are still
    split across tasks.
    """
    groups = _group_files_by_header(spark, path).items()
    return union_all(
        _read_files_with_header(spark, header, paths, fields)
        for header, paths in groups
    )


def write_scores(
    scores: DataFrame, score_col: str, export: CsvExport, header: str
) -> None:
    """Export `ID` and one score column renamed to `header`, sorted lexicographically by id."""
    export.replace(scores.select("id", score_col).orderBy("id").toDF("ID", header))
