"""Seeded sampling, balancing and splitting with exact sizes.

Rows are ordered by a hash of their unique key, the seed and the sampling purpose. Results therefore
do not depend on the order or partitioning of the input, and a recomputed task selects the same rows.
"""

import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, least, lit, row_number, when, xxhash64

from slopewise.functions.labels import (
    CLASS_COUNTS,
    CLASS_NAMES,
    select_by_label,
    is_labelled,
)
from slopewise.functions.numeric import integer_divide
from slopewise.operators.ordering import BUCKET_COL, bucket_by_hash, running_totals
from slopewise.runtime import create_local_df

SEED = 42
TEST_SHARE = 0.3
FOLDS = 5
_RANDOM_HASH_COL = "_draw"
_MAX_HASH = 2**63 - 1


class EmptyClassError(ValueError):
    """Raised when an operation requires both classes but one has no rows."""


def require_both_classes(sizes: Sequence[int]) -> None:
    """Raise `EmptyClassError` unless both the safe and landslide classes have rows."""
    for name, size in zip(CLASS_NAMES, sizes, strict=True):
        if not size:
            raise EmptyClassError(f"the {name} class has no usable rows")


def seeded_hash(key: Column | str, seed: int, purpose: str) -> Column:
    """Return a uniform 64-bit hash of `key`. Hashes for different purposes are independent."""
    return xxhash64(lit(f"{purpose}:{seed}"), key)


def to_exact_fraction(share: float) -> Fraction:
    """Convert `share` to its intended decimal fraction, so that 30% of 10 rows is exactly 3."""
    if not 0 <= share <= 1:
        raise ValueError(f"a share must lie between 0 and 1, not {share}")
    return Fraction(share).limit_denominator(1_000_000)


def with_shuffled_index(
    df: DataFrame, key: str, seed: int = SEED, purpose: str = "shuffle"
) -> DataFrame:
    """Add `row_no`, a contiguous 0-based index in random order."""
    return _with_random_rank(df, key, seed, purpose).withColumnRenamed(
        "_one_before", "row_no"
    )


def sample(df: DataFrame, key: str, size: int, seed: int = SEED) -> DataFrame:
    """Sample `size` rows (or all, if fewer) without replacement, numbered by `draw_no` from 1."""
    sampled = _with_random_rank(df, key, seed, "sample", col("_one_before") < size)
    return sampled.withColumn("draw_no", col("_one_before") + 1).drop("_one_before")


def with_random_class_rank(
    df: DataFrame,
    key: str,
    by: Sequence[str] = (),
    seed: int = SEED,
    *,
    balance: bool = False,
) -> DataFrame:
    """Rank the labelled rows of each group and class in random order.

    Adds the 1-based rank `draw_no`, the group's `n_safe` and `n_landslide`, and `n_keep`, the smaller
    of the two. With `balance`, only the first `n_keep` rows of each class are returned.
    """
    class_indicators = {
        name: (col("label") == label).cast("int")
        for label, name in enumerate(CLASS_COUNTS)
    }
    bucketed = _with_hash_buckets(
        df.filter(is_labelled()).withColumns(class_indicators), key, seed, "balance"
    )
    class_rank = select_by_label(col("n_safe_before"), col("n_landslide_before"))
    n_keep = least("n_safe_total", "n_landslide_total")
    within_quota = class_rank < n_keep if balance else None
    ranked = running_totals(
        bucketed, by, [_RANDOM_HASH_COL, key], CLASS_COUNTS, keep_while=within_quota
    )
    return ranked.select(
        *df.columns,
        (class_rank + 1).alias("draw_no"),
        *(col(f"{name}_total").alias(name) for name in CLASS_COUNTS),
        n_keep.alias("n_keep"),
    )


def balanced_test_size(n_keep: Column, test_share: float = TEST_SHARE) -> Column:
    """Return the test set size for two classes of `n_keep` rows each."""
    share = to_exact_fraction(test_share)
    return integer_divide(
        2 * n_keep * share.numerator + share.denominator - 1, share.denominator
    )


def split_within_groups(
    df: DataFrame,
    key: str,
    by: Sequence[str],
    seed: int = SEED,
    test_share: float = TEST_SHARE,
) -> DataFrame:
    """Undersample each group to `n_keep` rows per class and assign a stratified `subset`."""
    n_test = balanced_test_size(col("n_keep"), test_share)
    class_quota = integer_divide(n_test + 1 - col("label"), 2)
    subset = when(col("draw_no") <= class_quota, "test").otherwise("train")
    balanced = with_random_class_rank(df, key, by, seed, balance=True)
    return balanced.select(*df.columns, "n_keep", subset.alias("subset"))


@dataclass(frozen=True)
class Split:
    """Labelled rows with their `subset` and `fold`, and the sizes by class (safe, landslide)."""

    rows: DataFrame
    class_sizes: tuple[int, ...]
    test_sizes: tuple[int, ...]
    train_sizes: tuple[int, ...]

    @property
    def train(self) -> DataFrame:
        """The training rows."""
        return self.rows.filter(col("subset") == "train")

    @property
    def test(self) -> DataFrame:
        """The held-out rows."""
        return self.rows.filter(col("subset") == "test")

    @property
    def kept(self) -> DataFrame:
        """The rows retained after class balancing."""
        return self.rows.filter(col("subset") != "dropped")

    @property
    def n_train(self) -> int:
        """The number of training rows."""
        return sum(self.train_sizes)

    @property
    def n_test(self) -> int:
        """The number of held-out rows."""
        return sum(self.test_sizes)

    def with_sizes(self, report: DataFrame) -> DataFrame:
        """Add `n_train` and `n_test` to every row of a report."""
        sizes = {"n_train": self.n_train, "n_test": self.n_test}
        return report.withColumns(
            {name: lit(n).cast("bigint") for name, n in sizes.items()}
        )

    def class_counts(self) -> DataFrame:
        """Return each class's size before and after balancing."""
        balanced_sizes = map(sum, zip(self.test_sizes, self.train_sizes, strict=True))
        return create_local_df(
            self.rows.sparkSession,
            zip(CLASS_NAMES, self.class_sizes, balanced_sizes, strict=True),
            "class_name string, n_before bigint, n_after bigint",
        )


def split_classes(
    df: DataFrame,
    key: str,
    seed: int = SEED,
    *,
    test_share: float = TEST_SHARE,
    folds: int = 1,
    balance: Literal["all", "train", "none"] = "all",
) -> Split:
    """Balance the labelled rows, hold out a stratified test set and assign the rest to folds.

    `balance` controls whether the majority class is undersampled before the split (`all`), in the
    training set only (`train`) or not at all. Rows excluded by balancing get the subset `dropped`.

    All three steps use consecutive ranges of one random ordering per class. Two scans find the
    hashes at the range boundaries. Rows are then assigned by comparing their hash to these, so the
    table is never shuffled.
    """
    if folds < 1 or balance not in ("all", "train", "none"):
        raise ValueError(f"cannot split with folds={folds} and balance={balance!r}")
    df = df.filter(is_labelled())
    histogram = _ClassHashHistogram(df, seeded_hash(key, seed, "balance"))
    if balance != "none":
        require_both_classes(histogram.sizes)

    available = (min(histogram.sizes),) * 2 if balance == "all" else histogram.sizes
    test_sizes = allocate_proportionally(
        available, math.ceil(sum(available) * to_exact_fraction(test_share))
    )
    train_sizes = tuple(
        size - n_test for size, n_test in zip(available, test_sizes, strict=True)
    )
    if balance == "train":
        require_both_classes(train_sizes)
        train_sizes = (min(train_sizes),) * 2

    range_sizes = zip(test_sizes, fold_sizes(train_sizes, folds), strict=True)
    in_test, *fold_conditions = histogram.within(
        [[n_test, *per_fold] for n_test, per_fold in range_sizes]
    )
    subset = (
        when(in_test, "test").when(fold_conditions[-1], "train").otherwise("dropped")
    )
    fold = when(in_test, None)
    for fold_index, condition in enumerate(fold_conditions):
        fold = fold.when(condition, fold_index)
    assigned = df.withColumns({"subset": subset, "fold": fold})
    return Split(assigned, histogram.sizes, test_sizes, train_sizes)


def allocate_proportionally(sizes: Sequence[int], total: int) -> tuple[int, ...]:
    """Allocate `total` in proportion to `sizes` by largest remainder; ties favour the first."""
    quotas = [divmod(size * total, sum(sizes) or 1) for size in sizes]
    by_remainder = sorted(range(len(sizes)), key=lambda index: -quotas[index][1])
    rounded_up = by_remainder[: total - sum(quotient for quotient, _ in quotas)]
    return tuple(
        quotient + (index in rounded_up) for index, (quotient, _) in enumerate(quotas)
    )


def fold_sizes(class_sizes: Sequence[int], folds: int) -> list[list[int]]:
    """Return row counts per class and fold for a round-robin that continues across classes."""
    starts = accumulate(class_sizes, initial=0)
    return [
        [
            size // folds + ((fold - start) % folds < size % folds)
            for fold in range(folds)
        ]
        for size, start in zip(class_sizes, starts, strict=False)
    ]


class _ClassHashHistogram:
    """Row counts per class and hash bucket, used to locate ranks in each class's hash order."""

    def __init__(self, df: DataFrame, draw: Column):
        self._draw = draw
        self._draws = df.select(
            "label",
            draw.alias(_RANDOM_HASH_COL),
            bucket_by_hash(df.sparkSession, draw).alias(BUCKET_COL),
        )
        counts = sorted(self._draws.groupBy("label", BUCKET_COL).count().collect())
        self._slices = [
            [row[BUCKET_COL] for row in counts if row.label == label]
            for label in (0, 1)
        ]
        self._starts = [
            list(
                accumulate(
                    (row["count"] for row in counts if row.label == label), initial=0
                )
            )
            for label in (0, 1)
        ]
        self.sizes = tuple(starts[-1] for starts in self._starts)

    def within(self, range_sizes: Sequence[Sequence[int]]) -> list[Column]:
        """Return one predicate per range, true for rows in that range or an earlier one.

        `range_sizes` lists the sizes of consecutive ranges for each class. A predicate is null
        rather than false if the class's ranges up to that point are all empty.
        """
        upper_bounds = [[] for _ in range_sizes]
        ends = [
            (label, end) for label in (0, 1) for end in accumulate(range_sizes[label])
        ]
        boundary_hashes = self._draws_at(
            [(c, end - 1) for c, end in ends if 0 < end < self.sizes[c]]
        )
        for label, end in ends:
            is_whole_class = end == self.sizes[label]
            upper_bounds[label].append(
                _MAX_HASH if is_whole_class else boundary_hashes.get((label, end - 1))
            )
        return [
            self._draw <= select_by_label(*pair)
            for pair in zip(*upper_bounds, strict=True)
        ]

    def _draws_at(
        self, ranks: Sequence[tuple[int, int]]
    ) -> Mapping[tuple[int, int], int]:
        """Look up the hash at each `(label, rank)`, sorting only the buckets that contain one."""
        if not ranks:
            return {}
        positions = {}
        for label, rank in ranks:
            starts = self._starts[label]
            index = bisect_right(starts, rank) - 1
            positions[label, rank] = (
                label,
                self._slices[label][index],
                rank - starts[index],
            )
        _, buckets, offsets = zip(*positions.values(), strict=True)
        offset = (
            row_number().over(
                Window.partitionBy("label", BUCKET_COL).orderBy(_RANDOM_HASH_COL)
            )
            - 1
        )
        matches = (
            self._draws.filter(col(BUCKET_COL).isin(*buckets))
            .withColumn("offset", offset)
            .filter(col("offset").isin(*offsets))
        )
        hashes = {
            (row.label, row[BUCKET_COL], row.offset): row[_RANDOM_HASH_COL]
            for row in matches.collect()
        }
        return {rank: hashes[position] for rank, position in positions.items()}


def _with_hash_buckets(df: DataFrame, key: str, seed: int, purpose: str) -> DataFrame:
    hashed = df.withColumn(_RANDOM_HASH_COL, seeded_hash(key, seed, purpose))
    return hashed.withColumn(
        BUCKET_COL, bucket_by_hash(df.sparkSession, col(_RANDOM_HASH_COL))
    )


def _with_random_rank(
    df: DataFrame, key: str, seed: int, purpose: str, keep_while: Column | None = None
) -> DataFrame:
    bucketed = _with_hash_buckets(df, key, seed, purpose).withColumn("_one", lit(1))
    ranked = running_totals(
        bucketed, [], [_RANDOM_HASH_COL, key], ["_one"], keep_while=keep_while
    )
    return ranked.select(*df.columns, "_one_before")
