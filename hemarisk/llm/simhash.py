"""Near-duplicate detection with SimHash (Charikar 2002), joined on per-segment bit counts.

A fingerprint is split into equal segments, whose bit counts form a point on an integer grid.
Flipping a bit moves the point by one step, so the Manhattan distance of two points never exceeds
the Hamming distance of their fingerprints. Points at most d apart have a cell within d/2 of both.
Each fingerprint is therefore replicated to those cells and compared exactly within each cell.

Oversized cells are not compared: their fingerprints move to a finer grid of shorter segments, where
they are further apart. In the finest grid a point is its fingerprint, so cell sizes are bounded.
"""

from __future__ import annotations

import uuid
from functools import cached_property, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hemarisk.cluster import (
    materialize,
    materialize_as_parquet,
    get_shuffle_partitions,
    union_all,
)
from hemarisk.llm.batches import prepare_workers
from hemarisk.llm.columns import row_key
from hemarisk.llm.components import connected_components
from hemarisk.operators.lookup import join_skewed_lookup

BITS = 64
SEED = 42

# The segment length of each grid, coarsest first, and the maximum cell size to compare.
SEGMENT_BITS = (4, 2, 1)
CELL_VISITORS = 64

# Bit votes are accumulated in batches of this many shingles.
VOTE_BATCH_SIZE = 2**14


def simhash(text: bytes, n_words: int = 3) -> int:
    """Return the bitwise majority of the text's shingle hashes as a signed 64-bit integer."""
    words = text.lower().split()
    n_words = min(n_words, len(words))
    n_shingles = len(words) - n_words + 1 if words else 0
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(n_words)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(SEED))
    votes = np.zeros(BITS, np.int64)
    for start in range(0, n_shingles, VOTE_BATCH_SIZE):
        batch = np.fromiter(hashes, ">u8", min(VOTE_BATCH_SIZE, n_shingles - start))
        votes += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(np.packbits(2 * votes > n_shingles).tobytes(), signed=True)


def fingerprint(text: Column | str, n_words: int = 3) -> Column:
    """Compute the SimHash of each full text over shingles of `n_words` words, with A-Z lowercased.

    Repeated shingles count each time, and a tied bit is 0. A shorter text is one shingle; null or
    blank text gets 0. The package must be available on the workers; see `prepare_workers`.
    """

    @F.arrow_udf("bigint")
    def simhash_fingerprint(texts: pa.Array) -> pa.Array:
        contents = (text.as_py() or b"" for text in texts.cast(pa.large_binary()))
        return pa.array([simhash(content, n_words) for content in contents], pa.int64())

    return simhash_fingerprint(text)


def as_hex(fingerprints: Column | str) -> Column:
    return F.format_string("%016x", fingerprints)


def grid_embedding(fingerprints: Column, segment_bits: int) -> Column:
    """Return the grid point, packed into one integer in which each segment holds its bit count."""

    def count_segment_bits(shift: int) -> Column:
        segment = F.shiftrightunsigned(fingerprints, shift).bitwiseAND(
            (1 << segment_bits) - 1
        )
        return F.shiftleft(F.bit_count(segment).cast("bigint"), shift)

    return reduce(
        lambda a, b: a.bitwiseOR(b),
        map(count_segment_bits, range(0, BITS, segment_bits)),
    )


def _visits(points: DataFrame, segment_bits: int, radius: int) -> DataFrame:
    """Expand each `fingerprint` to one row per `cell` within `radius` steps of its grid point."""
    shifts = range(0, BITS, segment_bits)
    moves = ", ".join(
        ["(0, 0)", *(f"({shift}, {step})" for shift in shifts for step in (-1, 1))]
    )
    count = f"(shiftrightunsigned(cell, shift) & {(1 << segment_bits) - 1})"
    # Each point expands to dozens of rows, so repartition first to increase parallelism.
    points = points.repartition(
        get_shuffle_partitions(points.sparkSession), "fingerprint"
    )
    probes = points.withColumn(
        "cell", grid_embedding(F.col("fingerprint"), segment_bits)
    )
    for iteration in range(radius):
        probes = (
            probes.selectExpr("*", f"inline(array({moves})) AS (shift, step)")
            .where(f"{count} + step BETWEEN 0 AND {segment_bits}")
            .selectExpr(
                "fingerprint",
                f"cell ^ shiftleft({count} ^ ({count} + step), shift) cell",
            )
        )
        probes = probes.distinct() if iteration else probes
    return probes


def _verify_candidates(probes: DataFrame, max_distance: int) -> DataFrame:
    cells = probes.groupBy("cell").agg(F.collect_list("fingerprint").alias("visitors"))
    matches = f"filter(visitors, other -> other < node AND bit_count(other ^ node) <= {max_distance})"
    return (
        cells.where("size(visitors) > 1")
        .selectExpr("visitors", "explode(visitors) AS node")
        .selectExpr("node", f"explode({matches}) AS other")
    )


def find_hamming_pairs(points: DataFrame, max_distance: int = 2) -> DataFrame:
    """Return all fingerprint pairs `node` > `other` within Hamming distance `max_distance`.

    `points` must be materialized and unique on `fingerprint`.
    """
    if max_distance < 0:
        raise ValueError("a distance cannot be negative")
    points = points.select("fingerprint")
    pair_dfs = []
    for segment_bits in SEGMENT_BITS:
        probes = _visits(points, segment_bits, (max_distance + 1) // 2)
        if segment_bits == 1:
            break
        sizes = probes.groupBy("cell").agg(
            F.count("*").alias("n_uses"), F.lit(True).alias("full")
        )
        oversized = materialize(sizes.where(F.col("n_uses") > CELL_VISITORS))
        if oversized.isEmpty():
            break
        probes = join_skewed_lookup(
            probes, oversized, ["cell"], salt_by="fingerprint", how="left"
        )
        pair_dfs.append(_verify_candidates(probes.where("full IS NULL"), max_distance))
        points = materialize(probes.where("full").select("fingerprint").distinct())
    return materialize(
        union_all([*pair_dfs, _verify_candidates(probes, max_distance)]).distinct()
    )


class SimHashJoin:
    """Links documents whose fingerprints differ in at most `max_distance` bits.

    Documents with the same fingerprint form a class, which is joined once regardless of its size.
    Null and blank texts have fingerprint 0 and link like any other; texts are never truncated.
    Duplicate rows count separately. Null ids are ignored when taking the minimum, unless all ids
    are null. Extra columns are ignored, and empty input gives empty results.
    """

    def __init__(self, docs: DataFrame, max_distance: int = 2, n_words: int = 3):
        prepare_workers(docs.sparkSession)
        self._docs = docs
        self._max_distance = max_distance
        self._rows = materialize_as_parquet(
            docs.select(
                row_key("text").alias("key"),
                fingerprint("text", n_words).alias("print"),
            )
        ).selectExpr("key", "key.doc_id", "print AS fingerprint")
        by_fingerprint = self._rows.groupBy("fingerprint")
        self._classes = materialize(
            by_fingerprint.agg(
                F.min("doc_id").alias("class_id"), F.count("*").alias("n_uses")
            )
        )

    @cached_property
    def links(self) -> DataFrame:
        """Pairs of distinct fingerprints within the maximum distance, as `node` and `other`."""
        return find_hamming_pairs(self._classes, self._max_distance)

    @cached_property
    def _members(self) -> DataFrame:
        # The maximum distance bounds each fingerprint's degree, so only `root` can be a hot key.
        roots = connected_components(self.links).withColumnRenamed(
            "node", "fingerprint"
        )
        neighbour_counts = (
            self.links.selectExpr(
                "stack(2, node, other, other, node) AS (fingerprint, other)"
            )
            .join(self._classes.selectExpr("fingerprint AS other", "n_uses"), "other")
            .groupBy("fingerprint")
            .agg(F.sum("n_uses").alias("n_partners"))
        )
        classes = materialize(
            self._classes.join(roots, "fingerprint", "left")
            .join(neighbour_counts, "fingerprint", "left")
            .withColumn("n_links", F.expr("n_uses - 1 + coalesce(n_partners, 0)"))
            .withColumnRenamed("n_uses", "size")
        )
        linked = classes.where("n_partners > 0").withColumn(
            "root", F.nvl("root", "fingerprint")
        )
        component_ids = linked.groupBy("root").agg(
            F.min("class_id").alias("component_id"), F.count("*").alias("n_uses")
        )
        linked = join_skewed_lookup(
            linked, materialize(component_ids), ["root"], salt_by="fingerprint"
        )
        isolated = classes.where("n_partners IS NULL").withColumn(
            "component_id", F.col("class_id")
        )
        lookup = union_all([linked, isolated.where("size > 1")]).selectExpr(
            "fingerprint", "component_id", "class_id", "n_links", "size AS n_uses"
        )
        joined = join_skewed_lookup(
            self._rows, materialize(lookup), ["fingerprint"], salt_by="key", how="left"
        )
        coalesced_ids = {
            name: F.coalesce(name, "doc_id") for name in ("component_id", "class_id")
        }
        return joined.withColumns(coalesced_ids).fillna(0, "n_links")

    def components(self) -> DataFrame:
        """Return each document's `fingerprint`, component and number of linked documents.

        `component_id` is the minimum id in its connected component, and `class_id` the minimum id
        with the same fingerprint.
        """
        return self._members.select(
            "doc_id", "fingerprint", "component_id", "class_id", "n_links"
        )

    def deduplicated(self) -> DataFrame:
        """Return the documents whose id is their component id, once each and with all columns."""
        key = f"key_{uuid.uuid4().hex}"
        canonical = self._members.where("doc_id <=> component_id").select(
            F.col("key").alias(key)
        )
        distinct_docs = self._docs.withColumn(key, row_key("text")).dropDuplicates(
            [key]
        )
        return distinct_docs.join(canonical.distinct(), key, "left_semi").drop(key)
