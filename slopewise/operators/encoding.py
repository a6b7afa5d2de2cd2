"""One-hot encoding with a vocabulary learnt from the data."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat, when

from slopewise.factors import FactorSet
from slopewise.functions.features import one_hot
from slopewise.functions.numeric import is_finite
from slopewise.operators.ordering import with_sorted_index
from slopewise.runtime import collect_settings
from slopewise.schema import require_columns

MAX_ROCK_TYPES = 1_000


def learn_vocabulary(df: DataFrame, column: str = "lithology") -> DataFrame:
    """Return the column's distinct non-null values, indexed by `level_no` in code point order."""
    levels_df = df.select(column).dropna().distinct()
    indexed_df = with_sorted_index(levels_df, [column], "level_no")
    return indexed_df.select(col("level_no").cast("int"), column)


def learn_rock_types(factors: FactorSet, df: DataFrame) -> FactorSet:
    """Return a copy of `factors` with one indicator per lithology in `df`, in code point order."""
    lithology_df = df.select("lithology").dropna().distinct()
    rows = collect_settings(
        lithology_df, MAX_ROCK_TYPES, "a model's vocabulary of rocks"
    )
    return replace(
        factors, rock_types=tuple(sorted(rock_type for (rock_type,) in rows))
    )


def encode(
    df: DataFrame, vocabulary_df: DataFrame, column: str = "lithology"
) -> DataFrame:
    """Add `level_no` and a one-hot `indicators` array, all zeros for null and unseen values."""
    indicators = one_hot(col("level_no"), vocabulary_df.count())
    return df.join(vocabulary_df, column, "left").withColumn("indicators", indicators)


def align_features(
    df: DataFrame,
    numeric_cols: Sequence[str],
    vocabulary_df: DataFrame,
    column: str = "lithology",
) -> DataFrame:
    """Add `features` using the training order and vocabulary, and `is_unseen` for new categories.

    `features` is null if any numeric value is null or non-finite. Raises if a column is missing.
    """
    require_columns(df, {**dict.fromkeys(numeric_cols, "double"), column: "string"})
    features = concat(array(*numeric_cols), col("indicators")).cast("array<double>")
    return encode(df, vocabulary_df, column).select(
        *df.columns,
        when(is_finite(*numeric_cols), features).alias("features"),
        (col(column).isNotNull() & col("level_no").isNull()).alias("is_unseen"),
    )
