"""Parse and validate CSV files delivered by centers, stored one file per row in `csv_text`.

Spark's CSV reader is unsuitable because it applies one header to all files, and each has its own.
Fields are comma-separated, may be double-quoted with inner quotes doubled, and never span lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemarisk.cluster import get_shuffle_partitions
from hemarisk.functions.numbers import parse_decimal, parse_integer
from hemarisk.functions.text import null_if_missing
from hemarisk.sources.schemas import Field

CELL_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
VALID_QUOTING_PATTERN = rf"\A(?:{CELL_PATTERN})(?:,(?:{CELL_PATTERN}))*+\z"

_PARSERS = {"string": null_if_missing, "double": parse_decimal, "bigint": parse_integer}


def _cells(line: Column) -> Column:
    """Split a line into unquoted cells, or return null if a quote is unclosed or misplaced."""

    def unquote(cell: Column) -> Column:
        inner = F.replace(
            cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(cell.startswith('"'), inner).otherwise(cell)

    raw_cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({CELL_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(VALID_QUOTING_PATTERN), F.transform(raw_cells, unquote)
    )


def _explode_numbered_lines(
    deliveries: DataFrame, fields: Sequence[Field]
) -> DataFrame:
    """Explode each file into its header and non-empty lines, with header metadata on every row."""
    text = F.regexp_replace(F.coalesce("csv_text", F.lit("")), r"\A\x{FEFF}", "")
    with_header = deliveries.select(
        "delivery_id",
        "sent_at",
        (text == "").alias("empty"),
        F.split(text, r"\r?\n").alias("lines"),
    ).withColumn("header", _cells(F.col("lines")[0]))
    required_headers = F.lit([field.header for field in fields if field.required])
    missing_headers = F.array_join(F.array_except(required_headers, "header"), ", ")
    file_reason = (
        F.when(F.col("empty"), "empty file")
        .when(F.isnull("header"), "misplaced quote in header")
        .when(missing_headers != "", F.concat(F.lit("header lacks "), missing_headers))
    )
    with_metadata = with_header.select(
        "delivery_id",
        "sent_at",
        "lines",
        file_reason.alias("file_reason"),
        F.size("header").alias("n_columns"),
        F.array(*(F.array_position("header", field.header) for field in fields))
        .cast("array<int>")
        .alias("places"),
    )
    return (
        with_metadata.select("*", F.posexplode_outer("lines").alias("index", "line"))
        .drop("lines")
        .where("index = 0 OR line != ''")
    )


def validate_lines(deliveries: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse and validate files, returning one row of typed fields per header and non-empty line.

    `reason` holds the rejection reason, or null for a valid line. On line 1 (the header) it applies
    to the whole file. Lines are repartitioned before parsing so that one very large file does not
    cause a straggler task.
    """
    lines = (
        _explode_numbered_lines(deliveries, fields)
        .repartition(
            get_shuffle_partitions(deliveries.sparkSession), "delivery_id", "index"
        )
        .withColumn("cells", _cells(F.col("line")))
        .withColumns(
            {
                field.name: F.expr(f"get(cells, places[{i}] - 1)")
                for i, field in enumerate(fields)
            }
        )
    )
    line_reason = (
        F.when(F.col("index") == 0, None)
        .when(F.isnull("cells"), "unclosed or misplaced quote")
        .when(F.size("cells") > F.col("n_columns"), "more fields than the header")
        .when(null_if_missing(F.col("id")).isNull(), "no ID")
    )
    return lines.select(
        "delivery_id",
        "sent_at",
        (F.col("index") + 1).alias("line_no"),
        "line",
        F.coalesce("file_reason", line_reason).alias("reason"),
        *(
            _PARSERS[field.type](F.col(field.name)).alias(field.name)
            for field in fields
        ),
    )


def get_accepted_lines(validated: DataFrame) -> DataFrame:
    return validated.where("line_no > 1 AND reason IS NULL").drop("line", "reason")


def get_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return each rejected line's text and reason, including the headers of rejected files."""
    return validated.where("reason IS NOT NULL").select(
        "delivery_id", "line_no", "line", "reason"
    )


def summarize_deliveries(validated: DataFrame) -> DataFrame:
    """Return whether each file was usable, with its accepted and rejected line counts."""
    return validated.groupBy("delivery_id").agg(
        F.expr("bool_or(line_no = 1 AND reason IS NULL) AS usable"),
        F.expr("count_if(line_no > 1 AND reason IS NULL) AS n_accepted"),
        F.expr("count_if(line_no > 1 AND reason IS NOT NULL) AS n_rejected"),
    )
