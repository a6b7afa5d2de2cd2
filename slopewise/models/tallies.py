"""Histogram aggregation of per-row values by leaf and bin, for several trees and columns at once.

The scatter-add is the expensive step. To reduce the number of passes, the leaf indices of several
trees are combined into one joint code, and low-cardinality columns are bundled with
higher-cardinality ones. One scatter-add per pair of tree and column bundles builds a joint
histogram, whose marginal sums give the histogram of each individual tree and column.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate, compress, pairwise

import numpy as np

_MAX_CELLS = 2**16
_CELLS_PER_VALUE = 4
_EXACT_BITS = 53

# Integer codes (one per row, or a single code broadcast to all rows) and their cardinality.
Codes = tuple[np.ndarray, int]


class PackedPairs:
    """Two integers per row, packed into one float because `bincount` is the fastest scatter-add.

    `lows` must be in [0, 2**20), and `lows` and `highs` must each sum to less than 2**31. The
    high field gets enough bits for its largest possible sum, so no rounding occurs.
    """

    def __init__(self, lows: np.ndarray, highs: np.ndarray):
        # The headroom covers rounding error in this bound and any carry from the low field.
        max_sum = int(1.01 * np.abs(highs).sum()) + 2**11
        self._low_bits = _EXACT_BITS - max_sum.bit_length()
        self._lows, self._both = lows, lows.astype(float)
        self._low_total = self._both.sum()
        self._both += highs * 2.0**self._low_bits

    def __len__(self) -> int:
        return len(self._both)

    def tally(
        self, joint: np.ndarray, sizes: Sequence[int], runs: Sequence[Codes]
    ) -> np.ndarray:
        """Sum both fields with `_sum_by_joint_code`, packed as the 32-bit halves of an int64.

        A large sum can overflow a cell's low field into its high field. The low-field total of
        that column bundle is then less than expected, and its low values are re-summed separately.
        """
        packed = _sum_by_joint_code(self._both, joint, sizes, runs).astype(np.int64)
        lows = packed & (2**self._low_bits - 1)
        widths = [width for _, width in runs]
        totals = np.add.reduceat(lows.sum(axis=0), [0, *accumulate(widths[:-1])])
        if (overflowed := totals < len(sizes) * self._low_total).any():
            exact_lows = _sum_by_joint_code(
                self._lows.astype(float), joint, sizes, list(compress(runs, overflowed))
            )
            lows[:, overflowed.repeat(widths)] = exact_lows
        packed -= lows
        return (packed >> self._low_bits << 32) + lows


def sums_by_code(codes: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum `values` for each of `size` codes. Unlike with `bincount`, integer sums stay exact."""
    sums = np.zeros(size, values.dtype)
    np.add.at(sums, codes, values)
    return sums


def sparse_sums(
    codes: np.ndarray, values: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct codes and the sum for each. `values` must be positive."""
    if size <= _CELLS_PER_VALUE * len(codes):
        sums = sums_by_code(codes, values, size)
        distinct_codes = np.flatnonzero(sums != 0)
    else:
        # The histogram is sparse, so only initialise and read the cells in use.
        is_present = np.zeros(size, bool)
        sums = np.empty(size, values.dtype)
        is_present[codes] = True
        distinct_codes = np.flatnonzero(is_present)
        sums[distinct_codes] = 0
        np.add.at(sums, codes, values)
    return distinct_codes, sums.take(distinct_codes)


def unpack_pairs(packed: np.ndarray) -> np.ndarray:
    """Unpack the low and high 32-bit halves of each integer into two rows of floats."""
    return packed.view("<i4").reshape(-1, 2).T.astype(float, order="C")


def cross_sums(
    values: np.ndarray | PackedPairs,
    trees: Sequence[Codes],
    columns: Sequence[Codes],
    tree_columns: Sequence[Sequence[int]],
) -> list[np.ndarray]:
    """For each tree, sum `values` by leaf code and by bin of its columns in `tree_columns`."""
    max_bins = max(size for _, size in columns)
    n_cells = min(_MAX_CELLS, len(values))
    sum_fn = (
        values.tally
        if isinstance(values, PackedPairs)
        else partial(_sum_by_joint_code, values)
    )
    histograms = {}
    for bundle in _bundle_trees([size for _, size in trees], n_cells // max_bins):
        sizes = [trees[i][1] for i in bundle]
        joint, height = _combine_codes([trees[i] for i in bundle])
        selected = {column for i in bundle for column in tree_columns[i]}
        runs = _column_runs(
            columns, selected, max(max_bins, min(2 * max_bins, n_cells // height))
        )
        codes = [_combine_codes([columns[column] for column in run]) for run in runs]
        by_column = dict(_iter_column_sums(sum_fn(joint, sizes, codes), runs, columns))
        for i, (start, end) in zip(
            bundle, pairwise([0, *accumulate(sizes)]), strict=True
        ):
            histograms[i] = np.hstack(
                [by_column[column][start:end] for column in tree_columns[i]]
            )
    return [histograms[i] for i in range(len(trees))]


def _sum_by_joint_code(
    values: np.ndarray, joint: np.ndarray, sizes: Sequence[int], runs: Sequence[Codes]
) -> np.ndarray:
    """Sum `values` into a 2D histogram.

    The result has one row per code of each tree in `joint`, and one column per code of each
    column bundle in `runs`.
    """
    height = math.prod(sizes)
    scatter_add = np.bincount if values.dtype == float else sums_by_code
    offsets = {
        width: np.multiply(joint, width, dtype=np.min_scalar_type(height * width))
        for width in {width for _, width in runs}
    }
    hist_idx = np.empty(len(values), np.intp)
    marginals = []
    for codes, width in runs:
        hist_idx[:] = offsets[width] + codes
        hist = scatter_add(hist_idx, values, height * width).reshape(
            sizes[0], -1, width
        )
        # Compute the first marginal sums while the histogram is still in the CPU cache.
        marginals.append((hist.sum(axis=1), hist.sum(axis=0)))
    *by_tree, remaining = map(np.hstack, zip(*marginals, strict=True))
    for size in sizes[1:]:
        remaining = remaining.reshape(size, -1, remaining.shape[1])
        by_tree.append(remaining.sum(axis=1))
        remaining = remaining.sum(axis=0)
    return np.vstack(by_tree)


def _bundle_trees(sizes: Sequence[int], limit: int) -> list[range]:
    """Assign trees round-robin to the fewest bundles with at most `limit` joint codes each.

    Falls back to one tree per bundle if the limit cannot be met.
    """
    count = 1
    while count < len(sizes) and any(
        math.prod(sizes[i::count]) > limit for i in range(count)
    ):
        count += 1
    return [range(start, len(sizes), count) for start in range(count)]


def _column_runs(
    columns: Sequence[Codes], selected: set[int], limit: int
) -> list[list[int]]:
    """Greedily pack the `selected` columns into bundles (runs) of at most `limit` joint codes.

    Each run starts with the highest-cardinality remaining column and is filled with the
    lowest-cardinality ones.
    """
    pending = sorted(selected, key=lambda column: columns[column][1])
    runs = []
    while pending:
        runs.append(run := [pending.pop()])
        while (
            pending
            and math.prod(columns[column][1] for column in [pending[0], *run]) <= limit
        ):
            run.insert(0, pending.pop(0))
    return runs


def _combine_codes(parts: Sequence[Codes]) -> Codes:
    """Combine `parts` into mixed-radix codes, with the first part as the most significant digit."""
    (joint, _), *remaining = parts
    cardinality = math.prod(size for _, size in parts)
    for codes, size in remaining:
        joint = np.multiply(joint, size, dtype=np.min_scalar_type(cardinality)) + codes
    return joint, cardinality


def _iter_column_sums(
    hist: np.ndarray, runs: Sequence[Sequence[int]], columns: Sequence[Codes]
) -> Iterator[tuple[int, np.ndarray]]:
    for run in runs:
        width = math.prod(columns[column][1] for column in run)
        sums, hist = hist[:, :width], hist[:, width:]
        for column in run[:-1]:
            sums = sums.reshape(len(sums), columns[column][1], -1)
            yield column, sums.sum(axis=2)
            sums = sums.sum(axis=1)
        yield run[-1], sums
