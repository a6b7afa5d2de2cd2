"""Expressions that build model features from named columns."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, array_repeat, coalesce, col, concat, lit

from slopewise.factors import FACTORS, FactorSet
from slopewise.functions.numeric import as_column, finite_or_null


def clean_factors(names: Iterable[str] = FACTORS) -> list[Column]:
    """Return the factor columns with NaN and infinite values replaced by null."""
    return [
        col(name) if name == "lithology" else finite_or_null(name) for name in names
    ]


def rock_indicator(rock: str, lithology: Column | str = "lithology") -> Column:
    """Return 1 where the lithology equals `rock`, and 0 otherwise (including null)."""
    return as_column(lithology).eqNullSafe(rock).cast("int")


def feature_array(factors: FactorSet, **pinned: float | str) -> Column:
    """Assemble an `array<double>` in training order, overriding `pinned` factors with literals."""
    if unknown := pinned.keys() - factors.columns:
        raise ValueError(
            f"cannot pin {', '.join(sorted(unknown))}: not among the factors"
        )
    *numeric, lithology = (
        lit(pinned[c]) if c in pinned else col(c) for c in factors.columns
    )
    indicators = (rock_indicator(rock, lithology) for rock in factors.rock_types)
    return array(*numeric, *indicators).cast("array<double>").alias("features")


def one_hot(index: Column, n_categories: int) -> Column:
    """One-hot encode `index` as an array of length `n_categories`. Null encodes as all zeros."""
    zero = lit(0)
    encoded = concat(
        array_repeat(zero, index),
        array(lit(1)),
        array_repeat(zero, n_categories - 1 - index),
    )
    return coalesce(encoded, array_repeat(zero, n_categories))
