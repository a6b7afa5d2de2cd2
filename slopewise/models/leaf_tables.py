"""Bitvector scoring of a tree ensemble without tree traversal (based on Lucchese et al., 2015).

Each leaf is a bounding box in feature space and is assigned one bit of a 16-bit word. A lookup
table per feature maps a value to a bitmask of the leaves whose range contains it. ANDing a row's
bitmasks across all features identifies its exit leaves, one per tree.
"""

from functools import reduce
from operator import iand

import numpy as np

LEAF = -1
_WORD_BITS = 16
_WORDS_PER_TABLE = 512
_ROWS_PER_STEP = 256


class LeafTables:
    """An ensemble compiled into lookup tables. Nodes must be sorted by `tree_id`, `node_no`."""

    def __init__(
        self,
        tree_id: np.ndarray,
        node_no: np.ndarray,
        feature_no: np.ndarray,
        node_value: np.ndarray,
        n_features: int,
    ):
        tree_no = np.unique(tree_id, return_inverse=True)[1]
        leaves, lower, upper = leaf_boxes(
            tree_no, node_no, feature_no, node_value, n_features
        )
        tree_no = tree_no[leaves]
        bit_no = (
            np.arange(len(leaves)) - np.searchsorted(tree_no, tree_no)
        ) % _WORD_BITS
        table_no, word_no = np.divmod(np.cumsum(bit_no == 0) - 1, _WORDS_PER_TABLE)
        columns = (tree_no, word_no, bit_no, lower, upper, node_value[leaves])
        self._tables = [
            _LeafTableChunk(*(column[table_no == i] for column in columns))
            for i in np.unique(table_no)
        ]

    def margins(self, features: np.ndarray, tree_counts: np.ndarray) -> np.ndarray:
        """Sum each row's leaf values over the first n trees, for n in `tree_counts` (ascending)."""
        stage_sums = np.zeros((features.shape[1], len(tree_counts) + 1))
        for table in self._tables:
            table.add_leaves(features, tree_counts, stage_sums)
        return stage_sums[:, :-1].cumsum(axis=1)


class _LeafTableChunk:
    """Per-feature lookup tables for a bounded number of leaves."""

    def __init__(
        self,
        tree_no: np.ndarray,
        word_no: np.ndarray,
        bit_no: np.ndarray,
        lower: np.ndarray,
        upper: np.ndarray,
        values: np.ndarray,
    ):
        self._tree_of_word = tree_no[bit_no == 0]
        # Each word has a trailing sentinel value of 0, selected when none of its bits are set.
        self._values = np.zeros((len(self._tree_of_word), _WORD_BITS + 1))
        self._values[word_no, bit_no] = values
        self._by_feature = []
        for endpoints in np.stack([lower.T, upper.T], axis=1):
            bounds, bound_idx = np.unique(endpoints, return_inverse=True)
            bit_flips = np.zeros((len(bounds) + 1, len(self._values)), dtype=np.uint16)
            np.bitwise_xor.at(
                bit_flips, (bound_idx + 1, word_no), (1 << bit_no).astype(np.uint16)
            )
            self._by_feature.append((bounds, np.bitwise_xor.accumulate(bit_flips)))

    def add_leaves(
        self, features: np.ndarray, tree_counts: np.ndarray, out: np.ndarray
    ) -> None:
        """Accumulate each row's leaf values into `out` in place.

        A tree contributes to the column for the first entry of `tree_counts` that includes it.
        """
        word_stages = np.searchsorted(tree_counts, self._tree_of_word, side="right")
        stages, stage_offsets = np.unique(word_stages, return_index=True)
        value_offsets = np.arange(0, self._values.size, _WORD_BITS + 1)
        lookups = [
            (bitmasks, np.searchsorted(bounds, values, side="right"))
            for (bounds, bitmasks), values in zip(
                self._by_feature, features, strict=True
            )
        ]
        for start in range(0, len(out), _ROWS_PER_STEP):
            rows = slice(start, start + _ROWS_PER_STEP)
            words = reduce(
                iand,
                (bitmasks.take(bin_idx[rows], axis=0) for bitmasks, bin_idx in lookups),
            )
            leaf_values = self._values.take(value_offsets + np.bitwise_count(words - 1))
            out[rows, stages] += np.add.reduceat(leaf_values, stage_offsets, axis=1)


def leaf_boxes(
    tree_no: np.ndarray,
    node_no: np.ndarray,
    feature_no: np.ndarray,
    node_value: np.ndarray,
    n_features: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of reachable leaves and their bounds, `lower <= features < upper`."""
    unique_nodes, ranks = np.unique([node_no, node_no // 2], return_inverse=True)
    node_key, parent_key = tree_no * len(unique_nodes) + ranks
    parent = np.minimum(np.searchsorted(node_key, parent_key), len(node_key) - 1)
    has_parent = (
        (node_no > 1) & (node_key[parent] == parent_key) & (feature_no[parent] != LEAF)
    )

    lower, upper = (
        np.full((len(node_no), n_features), bound) for bound in (-np.inf, np.inf)
    )
    is_reachable = in_level = node_no == 1
    while (in_level := has_parent & in_level[parent]).any():
        is_reachable = is_reachable | in_level
        for bound, side, tighten in ((upper, 0, np.minimum), (lower, 1, np.maximum)):
            bound[in_level] = bound[parent[in_level]]
            nodes = np.flatnonzero(in_level & (node_no % 2 == side))
            tighten.at(
                bound, (nodes, feature_no[parent[nodes]]), node_value[parent[nodes]]
            )
    leaves = np.flatnonzero(
        is_reachable & (feature_no == LEAF) & (lower < upper).all(axis=1)
    )
    return leaves, lower[leaves], upper[leaves]
