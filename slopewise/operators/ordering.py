"""Exact running totals over groups of any size.

A window partitioned by group processes each group in a single task. Here the sort order is split
into range buckets instead: windows run within a bucket, and a small table of bucket totals supplies
each bucket's starting offset. Bucketing affects only load balancing, never the results.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    floor,
    greatest,
    lag,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from slopewise.runtime import checkpoint_reliably, get_shuffle_partitions

BUCKET_COL = "_slice"
MAX_BUCKET_BITS = 16
_BUCKETS_PER_UNIT = 8
_SAMPLES_PER_BUCKET = 32
_PARTITION_KEY_COL = "_part"


def get_bucket_bits(spark: SparkSession) -> int:
    """Return the number of bits needed for about four buckets per shuffle partition."""
    return min(MAX_BUCKET_BITS, (4 * get_shuffle_partitions(spark) - 1).bit_length())


def bucket_by_hash(spark: SparkSession, hash_value: Column) -> Column:
    """Bucket a uniform 64-bit hash by its leading bits."""
    return shiftright(hash_value, 64 - get_bucket_bits(spark))


def bucket_by_rounded_score(score_col: str) -> Column:
    """Bucket a score rounded to six decimals, with at most 125,000 distinct scores per bucket.

    Scores beyond +/-4,096, far outside the range of rules and models, share the two end buckets.
    """
    limit = lit(2.0 ** (MAX_BUCKET_BITS - 1))
    return floor(greatest(-limit, least(limit, col(score_col) * _BUCKETS_PER_UNIT)))


def estimate_quantile_edges(df: DataFrame, columns: Sequence[str]) -> list[list[float]]:
    """Estimate the edges that split each column into buckets of roughly equal size.

    As in range partitioning, they come from a sample whose size depends only on the bucket count.
    """
    sample_size = _SAMPLES_PER_BUCKET << get_bucket_bits(df.sparkSession)
    fraction = min(1.0, sample_size / max(df.count(), 1))
    sample = df.select(*columns).sample(fraction, seed=0).toArrow()
    step = max(1, len(sample) * _SAMPLES_PER_BUCKET // sample_size)
    quantiles = (sorted(sample[name].to_pylist())[step::step] for name in columns)
    # Always include zero, so that even an empty table has an edge.
    return [sorted({0.0, *edges}) for edges in quantiles]


def with_range_bucket(
    df: DataFrame, input_col: str, edges: Sequence[float], output_col: str
) -> DataFrame:
    """Add `output_col`, the bucket index: the number of `edges` at or below the input value."""
    splits = [-math.inf, *edges, math.inf]
    bucketed = Bucketizer(
        splits=splits, inputCol=input_col, outputCol=output_col
    ).transform(df)
    return bucketed.withColumn(output_col, col(output_col).cast("bigint"))


def with_composite_buckets(df: DataFrame, major: Column, minor: Column) -> DataFrame:
    """Bucket rows by two numeric sort keys, subdividing skewed `major` values by `minor`."""
    df = df.withColumns(
        {"_major": major.cast("double"), "_minor": minor.cast("double")}
    )
    major_edges, minor_edges = estimate_quantile_edges(df, ["_major", "_minor"])
    df = with_range_bucket(df, "_major", major_edges, "_major_no")
    df = with_range_bucket(df, "_minor", minor_edges, "_minor_no")
    last_sub_bucket = len(minor_edges) + 1
    sub_bucket = when(col("_major").isin(major_edges), col("_minor_no")).otherwise(
        last_sub_bucket
    )
    df = df.withColumn(
        BUCKET_COL, col("_major_no") * (last_sub_bucket + 1) + sub_bucket
    )
    return df.drop("_major", "_minor", "_major_no", "_minor_no")


def tally(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    aggregates: Sequence[Column],
    *,
    is_rounded: bool = False,
) -> DataFrame:
    """Compute `aggregates` per group and distinct finite value, bucketed for `running_totals`.

    Ties are partially aggregated before the shuffle. Set `is_rounded` for scores with six decimals:
    they use fixed-width buckets, which avoids the scans needed to estimate quantiles.
    """
    counts = df.groupBy(*by, value_col).agg(*aggregates)
    if is_rounded:
        return counts.withColumn(BUCKET_COL, bucket_by_rounded_score(value_col))
    return with_range_bucket(
        counts, value_col, estimate_quantile_edges(df, [value_col])[0], BUCKET_COL
    )


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    sum_cols: Sequence[str] = (),
    *,
    carry: Sequence[str] = (),
    keep_while: Column | None = None,
) -> DataFrame:
    """Compute running totals per group of a bucketed `df`, sorted ascending by `order_by`.

    The ordering must have no ties. Each column `c` in `sum_cols` gets `c_before`, its sum over the
    group's preceding rows, and `c_total`. Each in `carry` gets `c_previous`, its value in the
    preceding row.

    `keep_while` is a predicate on the sums that must stay false once it becomes false. Only rows
    that satisfy it are returned, and buckets that fail it at their start are pruned before sorting.
    """
    df = df.withColumn(_PARTITION_KEY_COL, struct(*by, BUCKET_COL))
    offsets = _compute_bucket_offsets(df, by, order_by, sum_cols, carry)
    # Ungrouped offsets are safe to broadcast: one row per bucket, bounded by MAX_BUCKET_BITS.
    df = df.join(offsets if by else broadcast(offsets), _PARTITION_KEY_COL)
    if keep_while is not None:
        df = df.filter(keep_while)

    bucket_window = Window.partitionBy(_PARTITION_KEY_COL).orderBy(*order_by)
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    columns = {}
    for name in sum_cols:
        before_col = f"{name}_before"
        columns[before_col] = (
            col(before_col) + F.sum(name).over(running_window) - col(name)
        )
    for name in carry:
        previous_col = f"{name}_previous"
        columns[previous_col] = coalesce(lag(name).over(bucket_window), previous_col)
    df = df.withColumns(columns).drop(_PARTITION_KEY_COL, BUCKET_COL)
    return df if keep_while is None else df.filter(keep_while)


def _compute_bucket_offsets(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    sum_cols: Sequence[str],
    carry: Sequence[str],
) -> DataFrame:
    # A plain column keeps the aggregation hash-based; a struct would make it sort-based.
    sort_key = struct(*order_by) if len(order_by) > 1 else order_by[0]
    bucket_totals = df.groupBy(*by, BUCKET_COL).agg(
        *(F.sum(name).alias(name) for name in sum_cols),
        *(max_by(name, sort_key).alias(f"{name}_last") for name in carry),
    )
    group_window = Window.partitionBy(*by).orderBy(BUCKET_COL)
    running_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return bucket_totals.select(
        struct(*by, BUCKET_COL).alias(_PARTITION_KEY_COL),
        *(
            (F.sum(name).over(running_window) - col(name)).alias(f"{name}_before")
            for name in sum_cols
        ),
        *(F.sum(name).over(full_window).alias(f"{name}_total") for name in sum_cols),
        *(
            lag(f"{name}_last").over(group_window).alias(f"{name}_previous")
            for name in carry
        ),
    )


def with_sorted_index(
    df: DataFrame, order_by: Sequence[str], index_col: str
) -> DataFrame:
    """Add a 0-based index over sort keys of any type, using a range sort and partition offsets."""
    sorted_df = checkpoint_reliably(
        df.orderBy(*order_by).withColumns(
            {
                _PARTITION_KEY_COL: spark_partition_id(),
                index_col: monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted_df.groupBy(_PARTITION_KEY_COL).agg(
        count("*").alias("size"), F.max(index_col).alias("last")
    )
    offset = F.sum("size").over(Window.orderBy(_PARTITION_KEY_COL)) - 1 - col("last")
    with_offsets = sorted_df.join(
        partition_stats.select(_PARTITION_KEY_COL, offset.alias("_shift")),
        _PARTITION_KEY_COL,
    )
    return with_offsets.withColumn(index_col, col(index_col) + col("_shift")).drop(
        _PARTITION_KEY_COL, "_shift"
    )


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column], key: str, n: int
) -> DataFrame:
    """Return the top `n` rows per group, ranked in `place`. The first pass is salted by `key`."""
    salt = pmod(xxhash64(key), lit(get_shuffle_partitions(df.sparkSession)))
    for partition_by in ([*by, salt], by):
        rank = row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
        df = df.withColumn("place", rank).filter(col("place") <= n)
    return df
