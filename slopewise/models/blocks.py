"""Helpers for processing rows with NumPy in blocks of bounded size."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, pmod, xxhash64

from slopewise.runtime import join_lookup_table, get_shuffle_partitions

BLOCK_ROWS = 100_000
_REUSED_BYTES = 16 << 20


def enable_memory_reuse() -> None:
    """Let this process reuse the memory of its short-lived arrays.

    Until a larger allocation has been freed, the C allocator returns freed memory to the OS, causing
    page faults for the next array. The buffer allocated here is never accessed, so it costs nothing.
    """
    np.empty(_REUSED_BYTES, np.uint8)


def feature_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with a contiguous row per feature."""
    if isinstance(features, pa.ChunkedArray):
        features = features.combine_chunks()
    values = features.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(values.reshape(len(features), -1).T)


def list_column(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one entry per matrix row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _with_block_no(
    df: DataFrame, group_cols: Sequence[str], key: str, block_rows: int
) -> DataFrame:
    """Add `block_no`, hash-partitioning each group into blocks of about `block_rows` rows or fewer."""
    n_blocks = ceil(count("*") / block_rows).alias("_n_blocks")
    with_block_counts = join_lookup_table(
        df, df.groupBy(*group_cols).agg(n_blocks), group_cols
    )
    return with_block_counts.withColumn(
        "block_no", pmod(xxhash64(key), "_n_blocks")
    ).drop("_n_blocks")


def score_per_group(
    df: DataFrame,
    models: DataFrame,
    group_cols: Sequence[str],
    key: str,
    predict: Callable[[pa.Table, pa.Table], pa.Array],
    output_field: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Score each row with its group's model, replacing `features` with `output_field`.

    The models stay in a DataFrame and are cogrouped with the rows in a shuffle. A large group is
    scored in several blocks, each with a copy of its model.
    """
    blocks = _with_block_no(df, group_cols, key, block_rows)
    block_keys = [*group_cols, "block_no"]
    # The planner cannot estimate the size of fitted models, so it must not broadcast them.
    block_models = (
        blocks.select(block_keys)
        .distinct()
        .hint("shuffle_hash")
        .join(models, list(group_cols))
    )
    passthrough_schema = df.drop("features").schema
    passthrough_cols = passthrough_schema.names
    output_col = output_field.split()[0]

    def score_block(block: pa.Table, model: pa.Table) -> pa.Table:
        return block.select(passthrough_cols).append_column(
            output_col, predict(model, block)
        )

    n_partitions = get_shuffle_partitions(df.sparkSession)
    # Both sides derive from `df`; re-alias their columns to avoid ambiguous references.
    left, right = (
        side.toDF(*side.columns)
        .repartition(n_partitions, *block_keys)
        .groupBy(*map(col, block_keys))
        for side in (blocks, block_models)
    )
    return left.cogroup(right).applyInArrow(
        score_block, f"{passthrough_schema.toNullable().toDDL()}, {output_field}"
    )
