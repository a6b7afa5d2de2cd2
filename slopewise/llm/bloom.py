"""Bloom filter cascades: exact set membership over a known universe (Larisch et al., 2017).

The first filter encodes the member keys. The second encodes the first filter's false positives in
the universe, the third encodes the members that pass the second, and so on until no false positives
remain. A key in the universe is a member if and only if it passes an odd number of consecutive
filters. The cascade uses a few bytes per member and grows only logarithmically with the universe.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, explode, expr, shiftright, size
from xxhash import xxh64_intdigest

from slopewise.llm.rows import iter_encoded_texts
from slopewise.models.blocks import list_column
from slopewise.runtime import broadcast_with_class, stash_scope, checkpoint_to_parquet

MAX_CASCADE_BYTES = 256 * 2**20
ERROR_RATE = 1 / 64


class CascadeTooLarge(ValueError):
    """Raised when the cascade would be too large to broadcast."""


@dataclass(frozen=True, eq=False)
class BloomFilter:
    """One level of a cascade, with its bit array packed into 64-bit words."""

    seed: int
    n_probes: int
    words: np.ndarray

    def passes(self, keys: Sequence[bytes]) -> np.ndarray:
        """Return a boolean mask of the keys whose probed bits are all set."""
        positions = _probe_positions(keys, self.seed, self.n_probes, len(self.words))
        return (self.words[positions >> 6] >> (positions & 63) & 1).all(axis=1)


@dataclass(frozen=True)
class Cascade:
    """A broadcast Bloom filter cascade. Results are undefined for keys outside its universe."""

    levels: Broadcast[list[BloomFilter]]

    def members(self, keys: Column) -> Column:
        """Filter an array of keys to the set's members, preserving order and dropping nulls."""
        levels = self.levels

        @arrow_udf("array<string>")
        def filter_members(candidates: pa.Array) -> pa.Array:
            flat = candidates.flatten()
            is_member = (
                _count_passed_levels(levels.value, list(iter_encoded_texts(flat))) % 2
                == 1
            )
            is_member &= flat.is_valid().to_numpy(zero_copy_only=False)
            row_indices = candidates.value_parent_indices().to_numpy()[is_member]
            offsets = np.searchsorted(
                row_indices, np.arange(len(candidates) + 1)
            ).astype(np.int32)
            return pa.ListArray.from_arrays(offsets, flat.filter(is_member))

        return filter_members(keys)

    def contains(self, key: Column) -> Column:
        """Return whether the key is a member of the set."""
        return size(self.members(array(key))) > 0


def build_cascade(
    members_df: DataFrame,
    universe_df: DataFrame,
    error_rate: float = ERROR_RATE,
    max_bytes: int = MAX_CASCADE_BYTES,
) -> Cascade:
    """Build a cascade for `members_df` over `universe_df`. Each must have one string column.

    Each level's false positive rate is at most about `error_rate`. Raises `CascadeTooLarge` if the
    cascade would exceed `max_bytes`. The default limit fits roughly 100 million members.
    """
    spark = members_df.sparkSession
    levels = []
    with stash_scope(spark):
        include_df = checkpoint_to_parquet(members_df.toDF("key").dropna().distinct())
        exclude_df = checkpoint_to_parquet(
            universe_df.toDF("key")
            .dropna()
            .distinct()
            .join(include_df, "key", "left_anti")
        )
        n_excluded = exclude_df.count()
        while n_included := include_df.count():
            # Allow fewer false positives than this level has keys, so the next level is smaller.
            fp_rate = error_rate * min(1.0, n_included / max(n_excluded, 1))
            n_probes = math.ceil(-math.log2(fp_rate))
            n_words = math.ceil(n_included * n_probes / math.log(2) / 64)
            if 8 * n_words + sum(level.words.nbytes for level in levels) > max_bytes:
                raise CascadeTooLarge(
                    f"the cascade would take more than {max_bytes} bytes"
                )
            levels.append(
                _build_bloom_filter(include_df, len(levels), n_probes, n_words)
            )
            last_level = Cascade(broadcast_with_class(spark, levels[-1:]))
            include_df, exclude_df = (
                checkpoint_to_parquet(
                    exclude_df.filter(last_level.contains(col("key")))
                ),
                include_df,
            )
            n_excluded = n_included
            last_level.levels.destroy()
    return Cascade(broadcast_with_class(spark, levels))


def _probe_positions(
    keys: Sequence[bytes], seed: int, n_probes: int, n_words: int
) -> np.ndarray:
    """Return one row of bit positions per key, using SplitMix64 seeded with the key's hash."""
    state = np.fromiter(map(xxh64_intdigest, keys, repeat(seed)), np.uint64)[:, None]
    state = state + np.arange(n_probes, dtype=np.uint64) * 0x9E3779B97F4A7C15
    state = (state ^ state >> 30) * 0xBF58476D1CE4E5B9
    state = (state ^ state >> 27) * 0x94D049BB133111EB
    return ((state ^ state >> 31) % (64 * n_words)).astype(np.int64)


def _count_passed_levels(
    levels: Sequence[BloomFilter], keys: Sequence[bytes]
) -> np.ndarray:
    """Count the filters each key passes before its first rejection."""
    depths, active = np.zeros(len(keys), int), np.arange(len(keys))
    for level in levels:
        active = active[level.passes([keys[i] for i in active.tolist()])]
        depths[active] += 1
    return depths


def _build_bloom_filter(
    keys_df: DataFrame, seed: int, n_probes: int, n_words: int
) -> BloomFilter:
    @arrow_udf("array<bigint>")
    def compute_bit_positions(keys: pa.Array) -> pa.Array:
        return list_column(
            _probe_positions(list(iter_encoded_texts(keys)), seed, n_probes, n_words)
        )

    nonzero_words = (
        keys_df.select(explode(compute_bit_positions("key")).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("word_no"))
        .agg(expr("bit_or(shiftleft(1L, int(bit & 63))) AS word"))
        .toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[nonzero_words["word_no"].to_numpy()] = nonzero_words["word"].to_numpy()
    return BloomFilter(seed, n_probes, words)
