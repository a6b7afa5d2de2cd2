"""The two steps of a boosting pass: building histograms per block and finding splits on their sum.

This is second-order boosting on binned features (Chen and Guestrin, 2016). Gradients are quantised
to integers (Shi et al., 2022) and rows are sampled by hash, so the sums are exact and the model
does not depend on how the rows are partitioned into blocks.
"""

import math
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import accumulate, islice

import numpy as np

from slopewise.models.binning import EDGE_SAMPLE_ROWS, Edges
from slopewise.models.leaf_tables import LEAF
from slopewise.models.tallies import Codes, PackedPairs, cross_sums

# A block packs its gradient and Hessian sums into one integer; more rows could overflow a half.
MAX_BLOCK_ROWS = 2**17 - 1
_QUANTIZATION_SCALE = 2**14
_MIN_GAIN = 1e-6
_MAX_DRAW = 2**32 - 1


@dataclass(frozen=True)
class BoostSettings:
    """Hyperparameters of a boosted model. The defaults define the base model.

    Split thresholds are the edges of up to `bins` quantile bins per feature, estimated from a
    sample of about `edge_sample_rows` rows; the trees are trained on the full dataset.

    If `staggered`, each tree starts one level behind the previous one, so training takes one pass
    over the data per tree rather than one per level. A tree's upper splits are then chosen before
    the preceding few trees finish, while its last splits and leaf values use all earlier trees.
    """

    trees: int = 200
    max_depth: int = 4
    learning_rate: float = 0.1
    row_share: float = 0.8
    column_share: float = 0.8
    l2_penalty: float = 1.0
    min_child_weight: float = 1.0
    bins: int = 64
    edge_sample_rows: int = EDGE_SAMPLE_ROWS
    staggered: bool = True

    def __post_init__(self) -> None:
        fractions_valid = 0 < self.row_share <= 1 and 0 < self.column_share <= 1
        positive = (
            min(self.trees, self.learning_rate, self.l2_penalty, self.min_child_weight)
            > 0
        )
        bins_valid = 2 <= self.bins <= min(256, self.edge_sample_rows)
        if not (
            fractions_valid and positive and bins_valid and 1 <= self.max_depth <= 15
        ):
            raise ValueError(f"invalid settings: {self}")


@dataclass(eq=False, repr=False)
class Tree:
    """A decision tree with splits as `(node, feature, last left bin, gain)` and a value per leaf.

    It may split on `columns`, and is trained on rows whose salted hash is at most `last_draw`.
    """

    columns: list[int]
    salt: int
    last_draw: int
    values: np.ndarray
    leaves: list[int]
    splits: list[tuple[int, int, int, float]] = field(default_factory=list)
    n_levels: int = 0


@dataclass(eq=False, repr=False)
class Block:
    """A block of training rows, with the bin indices and number of bins of each feature."""

    bins: np.ndarray
    n_bins: Sequence[int]
    labels: np.ndarray
    draws: np.ndarray

    def advanced(
        self, margins: np.ndarray | float, trees: Sequence[Tree]
    ) -> np.ndarray:
        """Return the margins updated with the predictions of the finished `trees`."""
        margins = np.full(len(self.labels), margins, np.float32)
        for tree in trees:
            margins += tree.values[tree.leaves].take(self._slots(tree), mode="wrap")
        return margins

    def histograms(self, margins: np.ndarray, trees: Sequence[Tree]) -> np.ndarray:
        """Return one row of Hessian and gradient sums per tree, column, bin and leaf."""
        sums = cross_sums(
            self._gradients(margins),
            [self._drawn_slots(tree) for tree in trees],
            list(zip(self.bins, self.n_bins, strict=True)),
            [tree.columns for tree in trees],
        )
        sampled = [
            s[-len(tree.leaves) :].T.ravel()
            for s, tree in zip(sums, trees, strict=True)
        ]
        return np.concatenate(sampled).view("<i4").reshape(-1, 2)

    def _gradients(self, margins: np.ndarray) -> np.ndarray | PackedPairs:
        """Return each row's packed Hessian and gradient.

        Indicators that cannot be paired with a non-binary column concentrate rows in a few
        histogram cells, whose sums need all 64 bits.
        """
        if 2 * sum(n <= 2 for n in self.n_bins) > len(self.n_bins):
            return packed_gradients(margins, self.labels)
        return PackedPairs(*_quantize_gradients(margins, self.labels))

    def _drawn_slots(self, tree: Tree) -> Codes:
        """Return leaf indices and their cardinality. If subsampling, 0 marks unsampled rows."""
        if tree.last_draw == _MAX_DRAW:
            return self._slots(tree), len(tree.leaves)
        is_sampled = self.draws * np.uint32(tree.salt) <= tree.last_draw
        return (self._slots(tree) + 1) * is_sampled.view(np.uint8), len(tree.leaves) + 1

    def _slots(self, tree: Tree) -> np.ndarray:
        """Return each row's index into `tree.leaves`, or a scalar 0 if the tree has no splits."""
        dtype = np.min_scalar_type(len(tree.leaves)).type
        # Map each node to the rows' leaf indices within its subtree and that subtree's leaf count.
        subtrees, leaf = {}, (dtype(0), 1)
        # Depth-first traversal keeps only one array per level in memory.
        for node, column, last_bin, _ in sorted(
            tree.splits, key=lambda s: bin(s[0]), reverse=True
        ):
            left, n_left = subtrees.pop(2 * node, leaf)
            right, n_right = subtrees.pop(2 * node + 1, leaf)
            leaf_indices = (
                (self.bins[column] > last_bin).view(np.uint8).astype(dtype, copy=False)
            )
            if n_left + n_right > 2:
                right += n_left
                leaf_indices *= right
            if n_left > 1:
                np.maximum(leaf_indices, left, out=leaf_indices)
            subtrees[node] = leaf_indices, n_left + n_right
        return subtrees.get(1, leaf)[0]


def _quantize_gradients(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's Hessian and gradient, scaled and rounded to integer values."""
    probability = np.tanh(0.5 * margins)
    probability *= 0.5
    probability += 0.5
    hessian = 1 - probability
    hessian *= probability
    gradient = np.subtract(probability, labels, out=probability)
    for values in (hessian, gradient):
        values *= _QUANTIZATION_SCALE
        np.rint(values, out=values)
    return hessian, gradient


def packed_gradients(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Pack each row's quantised Hessian and gradient into one 64-bit integer."""
    pairs = np.empty((len(labels), 2), "<i4")
    pairs[:, 0], pairs[:, 1] = _quantize_gradients(margins, labels)
    return pairs.view("<i8").ravel()


class Booster:
    """Trains one model from histograms aggregated across all its blocks."""

    def __init__(self, settings: BoostSettings, seed: int, edges: Edges, prior: float):
        self._settings = settings
        self._edges = edges
        self.prior = prior
        self._new_trees = init_trees(settings, seed, len(edges))
        self.finished: list[Tree] = []
        self.growing = [next(self._new_trees)]

    def n_sums(self) -> int:
        """Return the number of histogram rows in the next pass."""
        return sum(
            len(tree.leaves) * (len(self._edges[column]) + 1)
            for tree in self.growing
            for column in tree.columns
        )

    def grow(self, histograms: np.ndarray) -> None:
        """Add a level to each growing tree. Training is complete once `growing` is empty."""
        settings = self._settings
        for tree in self.growing:
            offsets = list(
                accumulate((len(self._edges[c]) + 1 for c in tree.columns), initial=0)
            )
            size = offsets.pop() * len(tree.leaves)
            sums = histograms[:size].reshape(-1, len(tree.leaves), 2)
            histograms = histograms[size:]
            self._split_leaves(tree, sums.T.astype(float, order="C"), offsets)
        if self.growing[0].n_levels == settings.max_depth:
            self.finished.append(self.growing.pop(0))
        if settings.staggered or not self.growing:
            self.growing += islice(self._new_trees, 1)

    def nodes(self) -> list[tuple[int, int, int, float, float]]:
        """Return `(tree, node, feature, value, gain)` tuples. The first tree includes the prior."""
        nodes = []
        for tree_id, tree in enumerate(self.finished):
            values = (
                tree.values.astype(float) + (self.prior if tree_id == 0 else 0.0)
            ).tolist()
            tree_nodes = {leaf: (LEAF, values[leaf], 0.0) for leaf in tree.leaves}
            for node, column, last_bin, gain in tree.splits:
                tree_nodes[node] = column, self._edges[column].item(last_bin), gain
            nodes += [(tree_id, node, *tree_nodes[node]) for node in sorted(tree_nodes)]
        return nodes

    def _split_leaves(self, tree: Tree, sums: np.ndarray, offsets: list[int]) -> None:
        best, gains, total, left = find_best_splits(sums, offsets, self._settings)
        values = leaf_values(
            np.stack([total, left, total - left], axis=2), self._settings
        )
        candidates = zip(
            tree.leaves, best.tolist(), gains.tolist(), values.tolist(), strict=True
        )
        tree.leaves, tree.n_levels = [], tree.n_levels + 1
        for node, split_bin, gain, (node_value, *child_values) in candidates:
            leaves = {node: node_value}
            if gain:
                index = bisect_right(offsets, split_bin) - 1
                tree.splits.append(
                    (node, tree.columns[index], split_bin - offsets[index], gain)
                )
                leaves = dict(enumerate(child_values, start=2 * node))
            for leaf, value in leaves.items():
                tree.values[leaf] = value
            tree.leaves += leaves


def init_trees(settings: BoostSettings, seed: int, n_columns: int) -> Iterator[Tree]:
    """Yield a model's unsplit trees, each with its own column sample and row-sampling salt."""
    rng = np.random.default_rng(seed % 2**64)
    n_sampled_columns = max(1, math.floor(settings.column_share * n_columns + 1e-9))
    for _ in range(settings.trees):
        yield Tree(
            columns=sorted(rng.permutation(n_columns)[:n_sampled_columns].tolist()),
            salt=int(rng.integers(2**32)) | 1,
            last_draw=int(settings.row_share * 2**32) - 1,
            values=np.zeros(2 << settings.max_depth, dtype=np.float32),
            leaves=[1],
        )


def find_best_splits(
    sums: np.ndarray, offsets: list[int], settings: BoostSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each leaf's best split: last left bin, gain (0 if none), total sums and left sums.

    `sums` holds Hessians and gradients by leaf and bin, with each column's bins starting at its
    entry in `offsets`. It is modified in place.
    """
    penalty = settings.l2_penalty * _QUANTIZATION_SCALE
    total = sums.sum(axis=2, keepdims=True) / len(offsets)
    # Each column's bins sum to the leaf total, so subtracting it resets the cumulative sum.
    sums[:, :, offsets[1:]] -= total
    left = sums.cumsum(axis=2)
    right = total - left
    scores = left[1] ** 2 / (left[0] + penalty) + right[1] ** 2 / (right[0] + penalty)
    scores *= (
        np.minimum(left[0], right[0]) >= settings.min_child_weight * _QUANTIZATION_SCALE
    )

    leaves = np.arange(len(scores))
    best = scores.argmax(axis=1)
    total = total[:, :, 0]
    gains = (
        scores[leaves, best] - total[1] ** 2 / (total[0] + penalty)
    ) / _QUANTIZATION_SCALE
    return best, np.where(gains > _MIN_GAIN, gains, 0.0), total, left[:, leaves, best]


def can_split(sums: np.ndarray, settings: BoostSettings) -> np.ndarray:
    """Return whether each leaf's Hessian sum allows two children of `min_child_weight`."""
    return sums[0] >= 2 * settings.min_child_weight * _QUANTIZATION_SCALE


def leaf_values(sums: np.ndarray, settings: BoostSettings) -> np.ndarray:
    """Compute leaf values from their Hessian and gradient sums."""
    values = (
        -settings.learning_rate
        * sums[1]
        / (sums[0] + settings.l2_penalty * _QUANTIZATION_SCALE)
    )
    return values.astype(np.float32)
