"""Natural breaks: exact one-dimensional k-means in a few scans.

Lloyd's algorithm would normally scan the table once per iteration. Here it runs on a histogram,
which gives identical iterations as long as no class boundary falls between a bin's minimum and
maximum. Bins that span a boundary are refined in another scan, and the algorithm is rerun.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from slopewise.functions.numeric import count_true

INITIAL_BITS = 16
_REFINEMENT_BITS = 8


@dataclass(frozen=True)
class BreakClass:
    """A natural breaks class. An empty class keeps its centre, with `low` and `high` as None."""

    centre: float
    count: int
    low: float | None
    high: float | None


def nearest_class(value_col: str, centres: Sequence[float]) -> Column:
    """Return the 1-based index of the nearest of `centres` (ascending). Ties use the lower one."""
    x = col(value_col)
    return 1 + count_true(
        F.abs(x - upper) < F.abs(x - lower) for lower, upper in pairwise(centres)
    )


def natural_breaks(
    df: DataFrame,
    value_col: str,
    centres: Sequence[float],
    first_bits: int = INITIAL_BITS,
) -> list[BreakClass]:
    """Run k-means to convergence on the probabilities in `value_col`, starting from `centres`."""
    split_bins: dict[int, set[int]] = defaultdict(set)
    while True:
        bins = _build_histogram(df, value_col, first_bits, split_bins)
        classes, needs_split = _run_lloyd(bins, np.sort(np.array(centres, dtype=float)))
        if not needs_split.any():
            return classes
        for bits, idx in zip(
            bins["bits"][needs_split], bins["number"][needs_split], strict=True
        ):
            split_bins[int(bits)].add(int(idx))


def _build_histogram(
    df: DataFrame, value_col: str, first_bits: int, split_bins: Mapping[int, set[int]]
) -> dict[str, np.ndarray]:
    """Build a sorted histogram with bins of width `2 ** -bits`, refining those in `split_bins`."""
    x = col(value_col)
    depth = count_true(
        floor(x * 2.0**bits).isin(indices) for bits, indices in split_bins.items()
    )
    bits = first_bits + _REFINEMENT_BITS * depth
    bins = (
        df.groupBy(bits.alias("bits"), floor(x * F.pow(2.0, bits)).alias("number"))
        .agg(
            F.count(x).alias("count"),
            F.sum(x).alias("sum"),
            F.min(x).alias("low"),
            F.max(x).alias("high"),
        )
        .toArrow()
        .sort_by("low")
    )
    return {name: bins[name].to_numpy() for name in bins.column_names}


def _run_lloyd(
    bins: Mapping[str, np.ndarray], centres: np.ndarray
) -> tuple[list[BreakClass], np.ndarray]:
    """Return the final classes and a mask of bins that spanned a boundary in any iteration."""
    needs_split = np.zeros(len(bins["count"]), dtype=bool)
    seen_counts = set()
    while True:
        low_cls, high_cls = (
            np.abs(bins[bound][:, None] - centres).argmin(1)
            for bound in ("low", "high")
        )
        needs_split |= low_cls != high_cls
        counts, sums = (
            np.bincount(low_cls, bins[name], len(centres)) for name in ("count", "sum")
        )
        centres = np.divide(sums, counts, out=centres, where=counts > 0)
        if tuple(counts) in seen_counts:
            break
        seen_counts.add(tuple(counts))

    classes = []
    for class_idx, centre in enumerate(centres.tolist()):
        low = min(bins["low"][low_cls == class_idx].tolist(), default=None)
        high = max(bins["high"][low_cls == class_idx].tolist(), default=None)
        classes.append(BreakClass(centre, int(counts[class_idx]), low, high))
    return classes, needs_split
