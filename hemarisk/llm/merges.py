"""Byte-pair merging with a segment tree over the byte positions of a piece.

Leaf i stores the rank of the pair that starts at byte i, with i in its low bits, and each internal
node stores the minimum of its children. The root is thus the leftmost pair of lowest rank. A merge
updates three leaves: its own, the absorbed token's and the previous token's. Each update walks one
path to the root, so a piece of n bytes takes O(n log n) in the worst case.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

import numpy as np
import pandas as pd

# Sentinel rank for a pair that cannot be merged. Also marks positions where no token starts.
NO_RANK = (1 << 30) - 1

# With fewer pieces than this, NumPy's per-call overhead outweighs the gain from vectorizing.
MIN_VECTORIZED_BATCH = 16

_POSITION_MASK = (1 << 32) - 1


class BytePairMerger:
    """Merges byte tokens by vocabulary rank. A token's rank is also its id."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._pairs = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }

    def merge(self, tokens: np.ndarray) -> np.ndarray:
        """Merge each row of byte tokens. Rows must be padded with `NO_RANK` to a power of two."""
        if len(tokens) >= MIN_VECTORIZED_BATCH:
            return self._merge_together(tokens)
        return np.array([self._merge_one(row) for row in tokens.tolist()])

    def _merge_one(self, tokens: list[int]) -> list[int]:
        width = len(tokens)
        tokens.append(NO_RANK)
        next_pos = list(range(1, width + 2))
        prev_pos = list(range(-1, width))
        tree = [NO_RANK << 32] * (2 * width)

        def update(position: int) -> None:
            rank = self._pairs.get(
                tokens[position] << 32 | tokens[next_pos[position]], NO_RANK
            )
            node = width + position
            min_key = rank << 32 | position
            while node and tree[node] != min_key:
                tree[node] = min_key
                node, min_key = node >> 1, min(min_key, tree[node ^ 1])

        for position in range(width):
            update(position)
        while (rank := tree[1] >> 32) != NO_RANK:
            position = tree[1] & _POSITION_MASK
            right_pos = next_pos[position]
            tokens[position], tokens[right_pos] = rank, NO_RANK
            next_pos[position] = next_pos[right_pos]
            prev_pos[next_pos[position]] = position
            for changed_pos in (right_pos, position, max(prev_pos[position], 0)):
                update(changed_pos)
        return tokens[:width]

    @cached_property
    def _pair_index(self) -> tuple[pd.Index, np.ndarray]:
        return pd.Index(list(self._pairs), np.int64), np.array(
            [*self._pairs.values(), NO_RANK]
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs, ranks = self._pair_index
        return ranks[pairs.get_indexer(left << 32 | right)]

    def _merge_together(self, rows: np.ndarray) -> np.ndarray:
        """Vectorized `_merge_one`: each iteration applies one merge to every unfinished piece."""
        n_rows, width = rows.shape
        tokens = np.pad(rows, ((0, 0), (0, 1)), constant_values=NO_RANK).ravel()
        positions = np.tile(np.arange(width + 1), n_rows)
        next_pos = positions + 1
        prev_pos = np.maximum(positions - 1, 0)
        levels = [self._ranks(tokens, np.roll(tokens, -1)) << 32 | positions]
        levels[0] = levels[0].reshape(n_rows, -1)[:, :width]
        while levels[-1].shape[1] > 1:
            levels.append(np.minimum(levels[-1][:, 0::2], levels[-1][:, 1::2]))
        trees = np.hstack([levels[-1], *reversed(levels)]).ravel()

        def update(row: np.ndarray, position: np.ndarray) -> None:
            base = row * (width + 1)
            tree_base = row * 2 * width
            rank = self._ranks(
                tokens[base + position], tokens[base + next_pos[base + position]]
            )
            node = width + position
            min_key = rank << 32 | position
            for _ in levels[1:]:
                trees[tree_base + node] = min_key
                node, min_key = node >> 1, np.minimum(
                    min_key, trees[tree_base + (node ^ 1)]
                )
            trees[tree_base + 1] = min_key

        roots = trees[1 :: 2 * width]
        active_rows = np.arange(n_rows)
        while len(active_rows := active_rows[roots[active_rows] >> 32 != NO_RANK]):
            base, position = (
                active_rows * (width + 1),
                roots[active_rows] & _POSITION_MASK,
            )
            right_pos = next_pos[base + position]
            tokens[base + position], tokens[base + right_pos] = (
                roots[active_rows] >> 32,
                NO_RANK,
            )
            next_pos[base + position] = successor = next_pos[base + right_pos]
            prev_pos[base + successor] = position
            for changed_pos in (right_pos, position, prev_pos[base + position]):
                update(active_rows, changed_pos)
        return tokens.reshape(n_rows, -1)[:, :width]
