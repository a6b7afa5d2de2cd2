"""Approximate ROC curves in a single scan, without shuffling the scores.

Each class is summarised by 1,000 evenly spaced quantiles of a mergeable sketch. The error in its
CDF is at most 0.0005, plus 0.0002 for the sketch, regardless of ties or the range of the scores.
Each point of the curve is therefore within 0.0007 of the exact one in both coordinates, and the
AUC is within 0.0014.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    least,
    percentile_approx,
    posexplode,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from slopewise.functions.labels import CLASS_COUNTS, class_count_aggs
from slopewise.functions.numeric import integer_divide
from slopewise.operators.metrics import has_valid_label_and_score
from slopewise.runtime import coalesce_for_sketching

QUANTILES = 1_000
SKETCH_ACCURACY = 5_000


def approx_auc(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute exact class sizes and approximate `auc` per group; `auc` is null if a class is empty."""
    area = F.sum(col("fp_step") * (col("tp") - col("tp_step") / 2)) / QUANTILES**2
    return (
        _approx_roc_segments(scored, by)
        .groupBy(*by, *CLASS_COUNTS)
        .agg(when(least(*CLASS_COUNTS) > 0, area).alias("auc"))
    )


def approx_roc_curve(
    scored: DataFrame, by: Sequence[str], steps: int = 100
) -> DataFrame:
    """Interpolate `tpr` at `steps + 1` evenly spaced `fpr` values per group with both classes."""
    fp_start = col("fp") - col("fp_step")
    first_step = integer_divide(fp_start * steps + QUANTILES - 1, QUANTILES).cast("int")
    last_step = integer_divide(col("fp") * steps, QUANTILES).cast("int")
    remaining_fraction = try_divide(
        col("fp") - col("step_no") * QUANTILES / steps, "fp_step"
    )
    interpolated_tp = col("tp") - col("tp_step") * zeroifnull(remaining_fraction)
    return (
        _approx_roc_segments(scored, by)
        .filter((least(*CLASS_COUNTS) > 0) & (first_step <= last_step))
        .withColumn("step_no", explode(sequence(first_step, last_step)))
        .groupBy(*by, "step_no")
        .agg((F.max(interpolated_tp) / QUANTILES).alias("tpr"))
        .select(*by, "step_no", (col("step_no") / steps).alias("fpr"), "tpr")
    )


def _approx_roc_segments(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return up to 2,000 approximate ROC segments per group, each ending at counts `fp`, `tp`."""
    probabilities = ", ".join(
        f"{(step + 0.5) / QUANTILES}D" for step in range(QUANTILES)
    )
    sketches = (
        percentile_approx(
            when(col("label") == label, col("score")),
            expr(f"array({probabilities})"),
            SKETCH_ACCURACY,
        )
        for label in (0, 1)
    )
    score_window = Window.partitionBy(*by).orderBy(desc("score"))
    return (
        coalesce_for_sketching(scored.filter(has_valid_label_and_score()))
        .groupBy(*by)
        .agg(*class_count_aggs(), array(*sketches).alias("sketches"))
        .select(*by, *CLASS_COUNTS, posexplode("sketches").alias("label", "quantiles"))
        .select(*by, *CLASS_COUNTS, "label", explode("quantiles").alias("score"))
        .groupBy(*by, *CLASS_COUNTS, "score")
        .agg(F.sum(1 - col("label")).alias("fp_step"), F.sum("label").alias("tp_step"))
        .withColumns(
            {name: F.sum(f"{name}_step").over(score_window) for name in ("fp", "tp")}
        )
    )
