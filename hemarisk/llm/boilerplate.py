"""Remove boilerplate lines that appear on many different sites, such as menus, banners and footers.

Boilerplate is identified by distinct site count, not frequency: a line repeated a million times on
one site is kept. Site counts are first estimated with HyperLogLog sketches, which support partial
aggregation however common a line is. Only lines close to the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemarisk.cluster import materialize, materialize_as_parquet
from hemarisk.llm.columns import index_range, let, row_key
from hemarisk.operators.lookup import join_skewed_lookup

# Estimates within this many standard errors of the threshold are verified with an exact count.
SKETCH_ERROR_MARGIN = 6


def _explode_lines(docs: DataFrame, site_col: str) -> DataFrame:
    """Return one row per non-blank line, with its document `key`, `site`, `position` and hash."""
    site_hash = F.when(F.isnotnull(site_col), F.xxhash64(site_col))
    keyed_df = docs.select(
        row_key("text").alias("key"), site_hash.alias("site"), "text"
    )
    exploded = F.posexplode(F.split("text", "\n")).alias("position", "line")
    lines_df = keyed_df.select("key", "site", exploded)
    lines_df = lines_df.withColumn("line", F.btrim("line", F.lit(" \t\v\f\r")))
    return lines_df.where("line != ''").withColumn("line", F.xxhash64("line"))


def _find_boilerplate_lines(
    lines_df: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return hashes of lines found on at least `min_sites` sites, with `n_uses` and `first_id`."""
    margin = 1 + SKETCH_ERROR_MARGIN * 1.04 * min_sites / 2 ** (sketch_bits / 2)
    candidates_df = materialize(
        lines_df.groupBy("line")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits)).alias(
                "estimate"
            ),
            F.count("*").alias("n_uses"),
            F.min("key.doc_id").alias("first_id"),
        )
        .where(F.col("estimate") >= min_sites - margin)
    )
    exceeds_margin = F.col("estimate") > min_sites + margin
    borderline_df = candidates_df.where(~exceeds_margin)
    confirmed_df = (
        join_skewed_lookup(
            lines_df.select("line", "site", "key"),
            borderline_df,
            ["line"],
            salt_by="key",
        )
        .groupBy("line")
        .agg(F.count_distinct("site").alias("n_sites"))
        .where(F.col("n_sites") >= min_sites)
    )
    return materialize(
        candidates_df.where(exceeds_margin).unionByName(
            borderline_df.join(confirmed_df, "line", "semi")
        )
    )


def _remove_lines(text: Column, positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = F.array_except(index_range(F.size(lines)), positions)
        return F.array_join(
            F.transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    return F.when(positions.isNull(), text).otherwise(
        let(F.split(text, "\n"), join_remaining_lines)
    )


def remove_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = 5,
    keep_first: bool = False,
    sketch_bits: int = 12,
    count_as: str = "n_removed_lines",
) -> DataFrame:
    """Remove lines found on at least `min_sites` sites from `text`, keeping every row.

    Text is split on line feeds, and lines are compared by 64-bit hash after trimming ASCII
    whitespace. Blank lines are always kept. With `keep_first`, a line is also kept in the lowest-ID
    document that contains it, which preserves one copy of a widely mirrored article. Each sketch
    has 2 ** `sketch_bits` registers.

    The `count_as` column is added or overwritten with the number of removed lines; other columns
    pass through. Null and empty texts are unchanged, and a text with all its lines removed becomes
    empty. Documents with a null site are cleaned but do not contribute to site counts. Duplicate
    rows are preserved. A row with a null ID never counts as the first. Texts of any length are
    processed without truncation, and empty input returns an empty DataFrame.
    """
    lines_df = materialize_as_parquet(_explode_lines(docs, site_col))
    matched_df = join_skewed_lookup(
        lines_df,
        _find_boilerplate_lines(lines_df, min_sites, sketch_bits),
        ["line"],
        salt_by="key",
    )
    if keep_first:
        matched_df = matched_df.where("(key.doc_id = first_id) IS NOT TRUE")
    removals_df = matched_df.groupBy("key").agg(
        F.collect_set("position").alias("positions")
    )

    keyed_df = docs.select(F.struct("*").alias("row"), row_key("text").alias("key"))
    cleaned_row = (
        F.col("row")
        .withField("text", _remove_lines(F.col("row.text"), F.col("positions")))
        .withField(
            count_as, F.coalesce(F.array_size("positions"), F.lit(0)).cast("long")
        )
    )
    return (
        keyed_df.join(removals_df, "key", "left")
        .select(cleaned_row.alias("row"))
        .select("row.*")
    )
