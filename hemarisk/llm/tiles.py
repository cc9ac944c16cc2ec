"""Verification step of the Jaccard similarity join, run on tiles of bounded size.

The sets assigned to each `host` are hash-partitioned into parts. Each pair of parts forms a tile
that is processed by a single task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemarisk.llm.batches import unpack_lists

# Number of shingles per matrix multiplication when computing intersection sizes.
COLUMNS_PER_PRODUCT = 8192

_TILE_COLUMNS = ("host", "low_part", "high_part")


def deal(sets: DataFrame) -> DataFrame:
    """Replicate each set to the tiles pairing its `part` with its host's first `n_partners` parts."""
    paired_df = sets.withColumn(
        "other", F.explode(F.expr("sequence(0, n_partners - 1)"))
    )
    tile_keys = {
        "low_part": F.least("part", "other"),
        "high_part": F.greatest("part", "other"),
    }
    return paired_df.withColumns(tile_keys).drop("other", "n_partners")


def _intersection_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the left and right sets."""
    sets = left + right
    rows = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    rows, shingles = rows[order], shingles[order]
    offsets = np.flatnonzero(np.concatenate([[True], shingles[1:] != shingles[:-1]]))
    counts = np.diff(offsets, append=len(rows))
    on_both_sides = (rows[offsets] < len(left)) & (
        rows[offsets + counts - 1] >= len(left)
    )
    n_columns = int(on_both_sides.sum())
    rows = rows[np.repeat(on_both_sides, counts)]
    columns = np.repeat(np.arange(n_columns), counts[on_both_sides])

    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, n_columns, COLUMNS_PER_PRODUCT):
        chunk = slice(*np.searchsorted(columns, [start, start + COLUMNS_PER_PRODUCT]))
        incidence = np.zeros(
            (len(sets), min(COLUMNS_PER_PRODUCT, n_columns - start)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        overlaps += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return overlaps


def _find_candidate_pairs(
    tile: pa.Table, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs assigned to this tile whose groups pass the prefix and size filters."""
    part, group, size, at_home = (
        tile[c].to_numpy() for c in ("part", "group", "size", "at_home")
    )
    prefixes = unpack_lists(tile["prefix"])
    low = tile["low_part"][0].as_py()
    high = tile["high_part"][0].as_py()
    left = np.flatnonzero(part == low)
    right = np.flatnonzero(part == high)

    def index_groups(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        _, first_idx, group_idx = np.unique(
            group[rows], return_index=True, return_inverse=True
        )
        return rows[first_idx], group_idx

    (a, left_groups), (b, right_groups) = index_groups(left), index_groups(right)
    # Any shared shingle that is not in both prefixes lies after the prefix that ends first.
    suffix_sizes = size - list(map(len, prefixes))
    max_overlap = _intersection_sizes(
        [prefixes[i] for i in a], [prefixes[i] for i in b]
    )
    max_overlap += np.maximum.outer(suffix_sizes[a], suffix_sizes[b])
    max_overlap = np.minimum(max_overlap, np.minimum.outer(size[a], size[b]))
    group_mask = 100 * max_overlap >= threshold_pct * (
        np.add.outer(size[a], size[b]) - max_overlap
    )
    group_mask &= np.logical_or.outer(at_home[a], at_home[b])
    pair_mask = group_mask[np.ix_(left_groups, right_groups)]
    i, j = np.nonzero(np.triu(pair_mask, 1) if low == high else pair_mask)
    return left[i], right[j]


def _find_similar_pairs(
    tile: pa.Table, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the candidate pairs that meet the threshold, with their Jaccard similarities."""
    a, b = _find_candidate_pairs(tile, threshold_pct)
    if not len(a):
        return a, b, np.empty(0)
    sets = unpack_lists(tile["shingles"])
    size = tile["size"].to_numpy()
    (left, i), (right, j) = np.unique(a, return_inverse=True), np.unique(
        b, return_inverse=True
    )
    overlap = _intersection_sizes(
        [sets[row] for row in left], [sets[row] for row in right]
    )[i, j]
    union = size[a] + size[b] - overlap
    is_similar = 100 * overlap >= threshold_pct * union
    return a[is_similar], b[is_similar], (overlap / union)[is_similar]


def _find_component_roots(n_rows: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest row index in each row's connected component, given edges `(a, b)`."""
    parent = np.arange(n_rows)
    while (parent[a] != parent[b]).any():
        np.minimum.at(
            parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return parent


def summarize_links(tiles_df: DataFrame, threshold_pct: int) -> DataFrame:
    """Return the linked document count and component root (`leader`) per tile and linked set.

    This preserves connectivity and link counts with one row per set, however dense the graph is.
    """

    def summarize_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("digest")
        a, b, _ = _find_similar_pairs(tile, threshold_pct)
        doc_counts = tile["copies"].to_numpy()
        n_links = np.zeros(len(tile), np.int64)
        np.add.at(n_links, np.concatenate([a, b]), doc_counts[np.concatenate([b, a])])
        summary = {
            "digest": tile["digest"],
            "class_id": tile["class_id"].cast(pa.int64()),
            "leader": tile["digest"].take(_find_component_roots(len(tile), a, b)),
            "n_links": n_links,
        }
        return pa.table(summary).filter(n_links > 0)

    schema = "digest binary, class_id bigint, leader binary, n_links bigint"
    return tiles_df.groupBy(*_TILE_COLUMNS).applyInArrow(summarize_tile, schema)


def find_linked_pairs(tiles_df: DataFrame, threshold_pct: int) -> DataFrame:
    """Return each linked pair once (`class_id` < `other_class_id`) with its `jaccard` similarity."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("class_id")
        a, b, jaccard = _find_similar_pairs(tile, threshold_pct)
        ids = tile["class_id"].cast(pa.int64())
        columns = [ids.take(np.minimum(a, b)), ids.take(np.maximum(a, b)), jaccard]
        return pa.table(columns, ["class_id", "other_class_id", "jaccard"])

    schema = "class_id bigint, other_class_id bigint, jaccard double"
    return tiles_df.groupBy(*_TILE_COLUMNS).applyInArrow(verify_tile, schema)
