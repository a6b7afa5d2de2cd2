"""Batched gradient boosting for small groups, run locally in the task that holds their rows.

A single small group has too few rows to amortise NumPy's per-call overhead, so the leaves of all
groups share one index and are split in one vectorised step. Each group's model is the same as if
it had been trained separately with a `Booster`.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate, islice

import numpy as np

from slopewise.models.binning import Edges
from slopewise.models.histograms import (
    Block,
    BoostSettings,
    Tree,
    find_best_splits,
    can_split,
    leaf_values,
    init_trees,
    packed_gradients,
)
from slopewise.models.leaf_tables import LEAF
from slopewise.models.tallies import unpack_pairs, sums_by_code


def fit_batched_models(
    blocks: Sequence[Block],
    edges: Sequence[Edges],
    priors: Sequence[float],
    settings: BoostSettings,
    seed: int,
) -> list[np.ndarray]:
    """Fit one model per block.

    Returns the columns block, tree, node, feature, value and gain, sorted by the first three.
    """
    data = Block(
        np.hstack([block.bins for block in blocks]),
        np.max([block.n_bins for block in blocks], axis=0).tolist(),
        np.concatenate([block.labels for block in blocks]),
        np.concatenate([block.draws for block in blocks]),
    )
    groups = np.arange(len(blocks)).repeat([len(block.labels) for block in blocks])
    margins = np.array(priors, np.float32)[groups]
    trees = (
        _TreeBatch(tree, data, groups)
        for tree in init_trees(settings, seed, len(data.bins))
    )
    node_chunks = [
        np.broadcast_arrays(tree_no, *chunk)
        for tree_no, nodes in enumerate(
            _grow_trees(trees, margins, data.labels, settings)
        )
        for chunk in nodes
    ]
    tree, group, node, feature, value, gain = map(
        np.concatenate, zip(*node_chunks, strict=True)
    )

    thresholds = np.zeros((len(blocks), len(data.bins), max(data.n_bins)))
    for group_thresholds, group_edges in zip(thresholds, edges, strict=True):
        for padded, feature_edges in zip(group_thresholds, group_edges, strict=True):
            padded[: len(feature_edges)] = feature_edges
    is_split = feature != LEAF
    value[is_split] = thresholds[
        group[is_split], feature[is_split], value[is_split].astype(int)
    ]
    value[~is_split] += np.where(tree == 0, np.take(priors, group), 0.0)[~is_split]
    order = np.lexsort([node, tree, group])
    return [column[order] for column in (group, tree, node, feature, value, gain)]


class _TreeBatch:
    """The trees of one boosting round, one per group.

    `nodes` accumulates tuples of (group, node, feature, split bin or leaf value, gain).
    """

    def __init__(self, tree: Tree, data: Block, groups: np.ndarray):
        n_bins = (data.n_bins[column] for column in tree.columns)
        *self._starts, self._width = accumulate(n_bins, initial=0)
        self._columns = np.array(tree.columns)
        self._cells = data.bins[tree.columns] + np.array(self._starts)[:, None]
        self._is_drawn = data.draws * np.uint32(tree.salt) <= tree.last_draw
        self._slots = groups
        self._owners = np.arange(groups[-1] + 1)
        self._leaves = np.ones_like(self._owners)
        self.nodes, self.n_levels = [], 0

    def grow(self, gradients: np.ndarray, settings: BoostSettings) -> None:
        """Grow the trees by one level, splitting each eligible leaf that has a positive gain."""
        self.n_levels += 1
        is_splittable = can_split(self._totals(gradients), settings)
        if not len(candidates := np.flatnonzero(is_splittable)):
            return
        rows = np.flatnonzero(is_splittable[self._slots] & self._is_drawn)
        leaf_offsets = (is_splittable.cumsum() - 1) * self._width
        hist_idx = self._cells.take(rows, axis=1) + leaf_offsets[self._slots[rows]]
        values = np.tile(gradients[rows], len(hist_idx))
        hist = unpack_pairs(
            sums_by_code(hist_idx.ravel(), values, len(candidates) * self._width)
        )
        bins, gains, *_ = find_best_splits(
            hist.reshape(2, -1, self._width), self._starts, settings
        )

        split_idx, bins, gains = (
            column[gains > 0] for column in (candidates, bins, gains)
        )
        column_idx = np.searchsorted(self._starts, bins, side="right") - 1
        splits = (
            self._columns[column_idx],
            bins - np.take(self._starts, column_idx),
            gains,
        )
        self.nodes.append((self._owners[split_idx], self._leaves[split_idx], *splits))
        cutoffs = np.full(len(is_splittable), self._width)
        counts = np.ones(len(is_splittable), int)
        cutoffs[split_idx], counts[split_idx] = bins, 2
        left_slots = counts.cumsum() - counts
        split_columns = np.zeros_like(counts)
        split_columns[split_idx] = column_idx
        row_bins = self._cells[split_columns[self._slots], np.arange(len(self._slots))]
        self._slots = left_slots[self._slots] + (row_bins > cutoffs[self._slots])
        self._owners = self._owners.repeat(counts)
        self._leaves = (self._leaves * counts).repeat(counts)
        self._leaves[left_slots[split_idx] + 1] += 1

    def finish(self, gradients: np.ndarray, settings: BoostSettings) -> np.ndarray:
        """Record the final leaf values and return the leaf value of each row."""
        values = leaf_values(self._totals(gradients), settings)
        self.nodes.append((self._owners, self._leaves, LEAF, values.astype(float), 0.0))
        return values[self._slots]

    def _totals(self, gradients: np.ndarray) -> np.ndarray:
        return unpack_pairs(
            sums_by_code(self._slots, gradients * self._is_drawn, len(self._leaves))
        )


def _grow_trees(
    trees: Iterator[_TreeBatch],
    margins: np.ndarray,
    labels: np.ndarray,
    settings: BoostSettings,
) -> Iterator[list[tuple]]:
    """Grow `trees`, yielding the nodes of each one as it completes."""
    active_trees = [next(trees)]
    while active_trees:
        gradients = packed_gradients(margins, labels)
        for tree in active_trees:
            tree.grow(gradients, settings)
        if active_trees[0].n_levels == settings.max_depth:
            margins = margins + active_trees[0].finish(gradients, settings)
            yield active_trees.pop(0).nodes
        if settings.staggered or not active_trees:
            active_trees += islice(trees, 1)
