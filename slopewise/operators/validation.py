"""Training site validation and data quality profiling of factor columns."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    isnan,
    isnull,
    lit,
    percentile_approx,
    posexplode,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from slopewise.factors import EXTENDED_FACTORS, NUMERIC_FACTORS, FactorSet
from slopewise.functions.labels import class_count_aggs, is_labelled
from slopewise.functions.numeric import finite_or_null, is_finite, integer_divide
from slopewise.operators.ordering import running_totals, tally
from slopewise.runtime import (
    coalesce_for_sketching,
    join_lookup_table,
    checkpoint_to_parquet,
)
from slopewise.schema import require_columns, require_factors

PERCENTILE_ACCURACY = 5_000


def usable_sites(sites: DataFrame, factors: FactorSet = EXTENDED_FACTORS) -> DataFrame:
    """Return sites with label 0 or 1 and a finite value for every numeric factor in `factors`."""
    require_factors(sites, factors)
    return sites.filter(is_labelled() & is_finite(*factors.numeric))


def find_invalid_sites(
    sites: DataFrame, factors: FactorSet = EXTENDED_FACTORS
) -> DataFrame:
    """Return sites with an invalid label or numeric factor, adding a `reason` column."""
    label_reason = when(is_labelled(), None).otherwise("label is not 0 or 1")
    reason = coalesce(label_reason, missing_factor_reason(factors.numeric))
    return sites.withColumn("reason", reason).filter(col("reason").isNotNull())


def missing_factor_reason(names: Sequence[str]) -> Column:
    """Return a message naming the first null or non-finite factor, or null if all are finite."""
    return coalesce(
        *(when(~is_finite(name), f"{name} is not finite") for name in names)
    )


def factor_profile(
    rows: DataFrame, names: Sequence[str] = NUMERIC_FACTORS
) -> DataFrame:
    """Count null, NaN and infinite values per factor, and summarise the finite values."""
    require_columns(rows, dict.fromkeys(names, "double"))

    def build_profile_agg(name: str) -> Column:
        finite_value = finite_or_null(name)
        return struct(
            lit(name).alias("factor"),
            count_if(isnull(name)).alias("n_null"),
            count_if(isnan(name)).alias("n_nan"),
            count_if(F.abs(name) == math.inf).alias("n_infinite"),
            count(finite_value).alias("n_finite"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            avg(finite_value).alias("mean_value"),
            stddev_samp(finite_value).alias("std_value"),
        )

    return rows.agg(array(*map(build_profile_agg, names)).alias("all")).select(
        inline("all")
    )


def factor_percentiles(
    rows: DataFrame, percents: Sequence[int], names: Sequence[str] = NUMERIC_FACTORS
) -> DataFrame:
    """Compute approximate percentiles of each factor's finite values in one scan, with no sort."""
    quantiles = [percent / 100 for percent in percents]

    def build_percentile_agg(name: str) -> Column:
        return struct(
            lit(name).alias("factor"),
            count(name).alias("n_values"),
            percentile_approx(name, quantiles, PERCENTILE_ACCURACY).alias("estimates"),
        )

    return (
        coalesce_for_sketching(rows.select(*map(finite_or_null, names)))
        .agg(array(*map(build_percentile_agg, names)).alias("all"))
        .select(inline("all"))
        .select("*", posexplode(lit(list(percents))).alias("position", "pct"))
        .select(
            "factor", "pct", "n_values", get("estimates", "position").alias("estimate")
        )
    )


def frequency_ratios(
    sites: DataFrame, names: Sequence[str] = NUMERIC_FACTORS
) -> DataFrame:
    """Compute the landslide rate per exact decile of each factor, relative to the overall rate."""
    factor_values = (
        sites.filter(is_labelled())
        .unpivot("label", list(names), "factor", "value")
        .filter(is_finite("value"))
    )
    counts = tally(
        factor_values, ["factor"], "value", [count("*").alias("n"), *class_count_aggs()]
    )
    cumulative_counts = running_totals(
        checkpoint_to_parquet(counts), ["factor"], ["value"], ["n", "n_landslide"]
    )
    decile = integer_divide(10 * col("n_before"), col("n_total")).cast("int")
    overall_rate = F.max("n_landslide_total") / F.max("n_total")
    return cumulative_counts.groupBy("factor", decile.alias("decile")).agg(
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum("n").alias("n_sites"),
        F.sum("n_landslide").alias("n_landslide"),
        try_divide(F.sum("n_landslide") / F.sum("n"), overall_rate).alias(
            "frequency_ratio"
        ),
    )


def extrapolation_counts(cells: DataFrame, training_sites: DataFrame) -> DataFrame:
    """Count cells with missing, out-of-training-range or unseen values, per area and factor."""
    training_ranges = training_sites.agg(
        *(struct(F.min(name), F.max(name)).alias(name) for name in NUMERIC_FACTORS)
    ).first()
    count_aggs = {"n_cells": count("*")}
    for name, (low, high) in training_ranges.asDict().items():
        count_aggs[f"{name}_present"] = count_if(is_finite(name))
        count_aggs[f"{name}_covered"] = count_if(col(name).between(low, high))

    known_lithologies = training_sites.select(
        "lithology", lit(True).alias("is_known")
    ).distinct()
    lithology_counts = cells.groupBy("area_id", "lithology").agg(
        *(agg.alias(name) for name, agg in count_aggs.items())
    )
    area_counts = (
        join_lookup_table(lithology_counts, known_lithologies, ["lithology"], "left")
        .groupBy("area_id")
        .agg(
            *(F.sum(name).alias(name) for name in count_aggs),
            _count_cells_where(col("lithology").isNotNull()).alias("lithology_present"),
            _count_cells_where(col("is_known")).alias("lithology_covered"),
        )
    )
    factor_structs = (
        struct(
            lit(name).alias("factor"),
            "n_cells",
            (col("n_cells") - col(f"{name}_present")).alias("n_missing"),
            (col(f"{name}_present") - col(f"{name}_covered")).alias("n_outside"),
        )
        for name in ("lithology", *NUMERIC_FACTORS)
    )
    return area_counts.select("area_id", inline(array(*factor_structs)))


def _count_cells_where(condition: Column) -> Column:
    return F.sum(when(condition, col("n_cells")).otherwise(0))
