"""Preparation of training data in the schema the learners expect."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    raise_error,
    shiftrightunsigned,
    when,
)

from slopewise.factors import FactorSet
from slopewise.functions.features import feature_array
from slopewise.functions.labels import is_labelled
from slopewise.functions.numeric import is_finite
from slopewise.operators.sampling import seeded_hash
from slopewise.schema import require_factors

NO_FOLD = -1
ONLY_GROUP = 0


def prepare_training_rows(
    df: DataFrame, factors: FactorSet, key: str, seed: int, group_col: str | None = None
) -> DataFrame:
    """Select `features`, `label`, `fold` and the `group` whose models train on each row.

    Also adds two independent 32-bit hashes: `draw` for per-tree row subsampling and `lot` for
    partitioning. A row with an invalid label or a null or non-finite numeric factor fails the job.
    """
    require_factors(df, factors)
    label = when(is_labelled() & is_finite(*factors.numeric), col("label")).otherwise(
        raise_error(
            "training rows need label 0 or 1 and finite factors; see usable_sites"
        )
    )
    fold = coalesce("fold", lit(NO_FOLD)) if "fold" in df.columns else lit(NO_FOLD)
    row_hash = seeded_hash(key, seed, "boost")
    return df.select(
        feature_array(factors),
        label.alias("label"),
        fold.alias("fold"),
        (col(group_col) if group_col else lit(ONLY_GROUP))
        .cast("bigint")
        .alias("group"),
        row_hash.bitwiseAND(2**32 - 1).alias("draw"),
        shiftrightunsigned(row_hash, 32).alias("lot"),
    )


def count_training_rows(df: DataFrame) -> dict[int, int]:
    """Return the row count of ungrouped training data, keyed by `ONLY_GROUP`. Raise if empty."""
    if not (n_rows := df.count()):
        raise ValueError("there are no rows to train on")
    return {ONLY_GROUP: n_rows}
