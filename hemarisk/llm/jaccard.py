"""Exact Jaccard self-join on word shingles, using grouped prefix filtering (Bouros et al. 2012).

Given a global shingle order, two sets can reach the threshold only if their prefixes overlap.
The join has four steps:

1. Deduplicate identical sets, then group sets with the same size and prefix.
2. Match groups on prefix shingles and size. Most have no match and are pruned here. A group with
   several sets matches itself.
3. Assign each remaining group a `home` bucket, keyed by the first group it shares a prefix shingle
   with. Also replicate it to its matches' lower-numbered home buckets, so each pair is compared in
   exactly one bucket without enumerating pairs. Split large buckets into tiles of bounded size.
4. Within each tile, filter the group pairs, expand them into their members and verify those.

Shuffle size grows with the number of documents rather than pairs. For distinct near-duplicates
filling n parts, listing or counting links takes n * n / 2 tiles, but finding components takes only
about 2 * n; see `crowds`. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hemarisk.cluster import broadcast_if_small, materialize, materialize_as_parquet
from hemarisk.llm import crowds, tiles
from hemarisk.llm.batches import pack_hash_lists, iter_text_slices
from hemarisk.llm.columns import row_key
from hemarisk.llm.components import connected_components
from hemarisk.llm.shingles import (
    MAX_COUNT,
    compute_frequency_levels,
    counter_index,
    shingle_sets,
)
from hemarisk.operators.lookup import join_skewed_lookup

# Extend prefixes beyond the required length by this percentage of the set size. Linked sets must
# then overlap by that much within their prefixes (Wang, Li and Feng 2012), which prunes most pairs
# that share only one copied passage.
EXTRA_PERCENT = 5


def _describe(
    df: DataFrame, levels: Broadcast, n_words: int, prefix_percent: int, whole: bool
):
    """Compute each set's `digest`, `size` and `prefix` by `key`, plus its `shingles` if `whole`.

    The prefix is the rarest `prefix_percent` % of the set. Its first `n_rare` shingles have a
    frequency level below `MAX_COUNT`.
    """

    def compute_prefix(shingles: np.ndarray) -> tuple[np.ndarray, int]:
        level = levels.value[counter_index(shingles)]
        prefix_indices = np.argsort(level, kind="stable")[
            : len(shingles) * prefix_percent // 100 + 1
        ]
        return shingles[prefix_indices], np.count_nonzero(
            level[prefix_indices] < MAX_COUNT
        )

    def describe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in iter_text_slices(batch["text"]):
                sets = shingle_sets(texts, n_words)
                prefixes, n_rare = zip(*map(compute_prefix, sets), strict=True)
                columns = {
                    "key": batch["key"][row_slice],
                    "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                    "size": pa.array(map(len, sets), pa.int64()),
                    "n_rare": pa.array(n_rare, pa.int32()),
                    "prefix": pack_hash_lists(prefixes),
                }
                yield pa.record_batch(
                    columns | ({"shingles": pack_hash_lists(sets)} if whole else {})
                )

    key_type = df.schema["key"].dataType.simpleString()
    schema = (
        f"key {key_type}, digest binary, size bigint, n_rare int, prefix array<bigint>"
    )
    return df.mapInArrow(
        describe_batches, schema + (", shingles array<bigint>" if whole else "")
    )


def _with_component_roots(summaries: DataFrame) -> DataFrame:
    """Aggregate link summaries into one row per set, with its `n_links` and component `root`."""
    links = materialize(summaries)
    roots = connected_components(links.selectExpr("digest AS node", "leader AS other"))
    return materialize_as_parquet(
        links.groupBy("digest", "class_id")
        .agg(F.sum("n_links").alias("n_links"))
        .join(roots.withColumnRenamed("node", "digest"), "digest", "left")
        .withColumn("root", F.coalesce("root", "digest"))
    )


@dataclass
class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least `percent` %.

    A shingle is `n_words` consecutive words, split on ASCII whitespace with A-Z lowercased. A text
    with fewer words forms one shingle. Null or blank text has no shingles and never links.
    Duplicate rows count as copies of each other. Rows with a null id link normally but never supply
    a component id. Columns other than `doc_id` and `text` are ignored. Text is never truncated, and
    empty input produces empty output.
    """

    docs: DataFrame
    n_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.n_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the threshold must be 1 to 100 percent"
            )

    def components(self, count_links: bool = True) -> DataFrame:
        """Return `n_shingles`, `component_id`, `n_links` and `class_id` for each document.

        `component_id` is the smallest id in the connected component, and `class_id` the smallest id
        with an identical shingle set. `n_links` counts the other rows linked to the document. Pass
        `count_links=False` to omit it and avoid all-pairs comparisons in hot buckets.
        """
        return self._assigned(count_links).drop("key")

    def pairs(self) -> DataFrame:
        """Return each linked pair of distinct sets by `class_id`, with its `jaccard` similarity."""
        return tiles.find_linked_pairs(self._all_tiles, self.percent)

    def deduplicated(self) -> DataFrame:
        """Return the full rows whose id is their component id, keeping one copy of duplicates."""
        duplicate_keys = materialize(
            self._assigned(count_links=False)
            .groupBy("key")
            .agg(
                F.expr("any(doc_id <=> component_id) AS stays"),
                F.count("*").alias("n_rows"),
            )
            .where("NOT stays OR n_rows > 1")
        )
        duplicate_keys = broadcast_if_small(duplicate_keys, duplicate_keys.count())
        keyed_docs = self.docs.select(
            F.struct("*").alias("row"), row_key("text").alias("key")
        )
        deduped_docs = keyed_docs.join(
            duplicate_keys.where("stays"), "key", "semi"
        ).dropDuplicates(["key"])
        return (
            keyed_docs.join(duplicate_keys, "key", "anti")
            .unionByName(deduped_docs)
            .select("row.*")
        )

    @cached_property
    def _levels(self) -> Broadcast:
        return self.docs.sparkSession.sparkContext.broadcast(
            compute_frequency_levels(self.docs, self.n_words)
        )

    @property
    def _texts(self) -> DataFrame:
        return self.docs.select(row_key("text").alias("key"), "text")

    @property
    def _extra(self) -> int:
        return min(EXTRA_PERCENT, self.percent)

    def _describe(self, texts: DataFrame, whole: bool = False) -> DataFrame:
        return _describe(
            texts, self._levels, self.n_words, 100 - self.percent + self._extra, whole
        )

    @cached_property
    def _described(self) -> DataFrame:
        """Set metadata for each document, with a unique `row` id and no `shingles` column."""
        id_columns = {
            "row": F.monotonically_increasing_id(),
            "prefix_hash": F.xxhash64("prefix"),
        }
        return materialize_as_parquet(
            self._describe(self._texts).withColumns(id_columns)
        )

    @cached_property
    def _grouped(self) -> DataFrame:
        """Non-empty sets with their `group`: the smallest `row` id with the same size and prefix.

        A group is `varied` if it contains more than one distinct set.
        """
        sets = self._described.where("size > 0")
        group_keys = ["size", "prefix_hash"]
        groups = sets.groupBy(group_keys).agg(
            F.min("row").alias("group"),
            (F.min("digest") != F.max("digest")).alias("varied"),
            F.count("*").alias("n_uses"),
        )
        multi_row_groups = materialize(groups.where("n_uses > 1"))
        grouped = join_skewed_lookup(
            sets, multi_row_groups, group_keys, salt_by="row", how="left"
        )
        return grouped.withColumn("group", F.coalesce("group", "row")).fillna(
            {"varied": False}
        )

    @cached_property
    def _sets(self) -> DataFrame:
        """One row per distinct non-empty set, with the `key` of a representative document."""
        return materialize_as_parquet(
            self._grouped.groupBy("digest", "group", "size").agg(
                F.min("key").alias("key"),
                F.min("key.doc_id").alias("class_id"),
                F.count("*").alias("copies"),
            )
        )

    def _sociable_groups(self) -> DataFrame:
        """Return the groups with enough `shared` prefix shingles, each with its `home` bucket.

        Sets in a `varied` group share their entire prefix, so these groups are never pruned.
        """
        postings = self._grouped.where("row = group").select(
            "group",
            "varied",
            "n_rare",
            F.posexplode("prefix").alias("place", "shingle"),
        )
        # Frequent shingles are assumed to be shared, so their postings can be salted to avoid skew.
        salt = F.when(F.expr("place >= n_rare"), F.col("group")).alias("salt")
        shingle_window = Window.partitionBy("shingle", "salt")
        # Give each frequent shingle a negative bucket id, so a large cluster uses few home buckets.
        shingle_bucket = F.shiftrightunsigned("shingle", 2) - 2**62
        bucket_id = F.when(
            F.isnull("salt"), F.min("group").over(shingle_window)
        ).otherwise(shingle_bucket)
        return materialize_as_parquet(
            postings.select("shingle", "group", "varied", salt)
            .withColumns(
                {"n_groups": F.count("*").over(shingle_window), "first": bucket_id}
            )
            .where("n_groups > 1 OR varied OR salt IS NOT NULL")
            .groupBy("group")
            .agg(
                F.collect_list("shingle").alias("shared"), F.min("first").alias("home")
            )
            .join(self._described.selectExpr("row AS group", "size"), "group")
            .where(f"100 * size(shared) >= {self._extra} * size")
        )

    def _visits(self) -> DataFrame:
        """Return each `group` and its `home`, once per `host` bucket that may contain a match."""
        postings = self._sociable_groups().withColumn("shingle", F.explode("shared"))
        size_bounds = postings.groupBy("shingle", F.col("home").alias("host")).agg(
            F.min("size").alias("smallest"), F.max("size").alias("largest")
        )
        size_filter = F.expr(
            f"100 * largest >= {self.percent} * size AND 100 * size >= {self.percent} * smallest"
        )
        # With both sides materialized, AQE can split join partitions skewed by frequent shingles.
        return (
            postings.join(materialize_as_parquet(size_bounds), "shingle")
            .where(F.expr("host <= home") & size_filter)
            .groupBy("group", "size", "home", "host")
            .count()
            .where(f"100 * count >= {self._extra} * size")
            .select("group", "home", "host")
        )

    @cached_property
    def _guests(self) -> DataFrame:
        """Candidate sets, with one row per assigned `host` bucket."""
        return materialize(self._sets.join(self._visits(), "group"))

    def _tiles(self, candidates: DataFrame) -> DataFrame:
        """Replicate candidates, with all their shingles, to their tiles with an `open` side."""
        assignment = F.struct(
            "host", "part", "n_partners", F.expr("host = home AS at_home")
        )
        routes = materialize(
            crowds.assign_parts(candidates)
            .groupBy("key", "group", "class_id", "copies")
            .agg(F.collect_list(assignment).alias("stays"))
        )
        routes = broadcast_if_small(
            routes, routes.agg(F.sum(F.size("stays"))).first()[0] or 0
        )
        candidate_texts = self._texts.join(routes, "key").dropDuplicates(["key"])
        routing_key = F.struct("group", "class_id", "copies", "stays").alias("key")
        sets = self._describe(candidate_texts.select(routing_key, "text"), whole=True)
        return tiles.deal(
            sets.select("*", "key.*", F.inline("key.stays")).drop("key", "stays")
        )

    @cached_property
    def _all_tiles(self) -> DataFrame:
        return self._tiles(self._guests.withColumn("open", F.lit(True)))

    @cached_property
    def _counted(self) -> DataFrame:
        """Linked sets with their `root` and `n_links`, computed from all candidate pairs."""
        return _with_component_roots(
            tiles.summarize_links(self._all_tiles, self.percent)
        )

    @cached_property
    def _connected(self) -> DataFrame:
        """Linked sets with their `root`, skipping pairs within a hot bucket's largest component."""
        hot_keys = crowds.find_hot_keys(self._guests)
        if hot_keys.isEmpty():
            return self._counted
        pivot_tiles = self._tiles(crowds.activate_pivots(self._guests, hot_keys))
        known_roots = _with_component_roots(
            tiles.summarize_links(pivot_tiles, self.percent)
        )
        remaining_tiles = self._tiles(
            crowds.activate_unconnected(self._guests, hot_keys, known_roots)
        )
        remaining_links = tiles.summarize_links(remaining_tiles, self.percent)
        return _with_component_roots(
            remaining_links.unionByName(known_roots.withColumnRenamed("root", "leader"))
        )

    def _related(self, linked_sets: DataFrame) -> DataFrame:
        """Return `class_id`, `component_id` and `n_links` for each set with a duplicate or link."""
        component_ids = linked_sets.groupBy("root").agg(
            F.min("class_id").alias("component_id"), F.count("*").alias("n_uses")
        )
        linked_sets = join_skewed_lookup(
            linked_sets.drop("class_id"),
            materialize(component_ids),
            ["root"],
            salt_by="digest",
        )
        return materialize(
            self._sets.join(linked_sets, "digest", "left")
            .where("copies > 1 OR n_links > 0")
            .selectExpr(
                "digest",
                "class_id",
                "coalesce(component_id, class_id) AS component_id",
                "copies - 1 + coalesce(n_links, 0) AS n_links",
                "copies AS n_uses",
            )
        )

    def _assigned(self, count_links: bool) -> DataFrame:
        doc_sets = self._described.select("key", "digest", "size")
        component_lookup = self._related(
            self._counted if count_links else self._connected
        )
        assignments = join_skewed_lookup(
            doc_sets, component_lookup, ["digest"], salt_by="key", how="left"
        ).selectExpr(
            "key.doc_id",
            "size AS n_shingles",
            "coalesce(component_id, key.doc_id) AS component_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(class_id, key.doc_id) AS class_id",
            "key",
        )
        return assignments if count_links else assignments.drop("n_links")
