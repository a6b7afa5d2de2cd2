"""Classification metrics computed from `score` and `label` columns, with optional grouping."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    greatest,
    inline,
    lit,
    log,
    struct,
    try_divide,
    when,
)

from slopewise.functions.labels import (
    CLASS_NAMES,
    CONFUSION_COUNTS,
    accuracy,
    confusion_count_aggs,
    is_labelled,
)
from slopewise.functions.numeric import count_true, is_finite

_CLASS_METRICS = ("precision", "recall", "f1")
_MIN_LIKELIHOOD = 1e-15


def has_valid_label_and_score() -> Column:
    """Return true for rows with label 0 or 1 and a finite score. Metrics skip all other rows."""
    return is_labelled() & is_finite("score")


def confusion_counts(
    df: DataFrame, by: Sequence[str] = (), threshold: float = 0.5
) -> DataFrame:
    """Count `tn`, `fp`, `fn` and `tp` per group, predicting a landslide if `score > threshold`."""
    return (
        df.filter(has_valid_label_and_score())
        .groupBy(*by)
        .agg(*confusion_count_aggs(threshold))
    )


def confusion_cells(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot confusion counts into four rows per group with `label`, `prediction` and `n_rows`."""
    cells = (
        struct(
            lit(i // 2).alias("label"),
            lit(i % 2).alias("prediction"),
            col(name).alias("n_rows"),
        )
        for i, name in enumerate(CONFUSION_COUNTS)
    )
    return counts.select(*by, inline(array(*cells)))


def class_report(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Report per-class precision, recall, F1 and support, accuracy and macro/weighted averages."""
    tn, fp, fn, tp = map(col, CONFUSION_COUNTS)
    safe = _class_metrics(hits=tn, false_alarms=fn, misses=fp)
    landslide = _class_metrics(hits=tp, false_alarms=fp, misses=fn)
    total_support = safe["support"] + landslide["support"]

    def average_metrics(
        safe_weight: Column, landslide_weight: Column
    ) -> dict[str, Column]:
        return {
            name: _safe_divide(
                safe[name] * safe_weight + landslide[name] * landslide_weight,
                safe_weight + landslide_weight,
            )
            for name in _CLASS_METRICS
        }

    report = {
        **dict(zip(CLASS_NAMES, (safe, landslide), strict=True)),
        "accuracy": {"f1": accuracy()},
        "macro_avg": average_metrics(lit(1), lit(1)),
        "weighted_avg": average_metrics(safe["support"], landslide["support"]),
    }
    report_rows = (
        struct(
            lit(row_name).alias("report_row"),
            *(
                metrics.get(name, lit(None)).cast("double").alias(name)
                for name in _CLASS_METRICS
            ),
            metrics.get("support", total_support).alias("support"),
        )
        for row_name, metrics in report.items()
    )
    return counts.select(*by, inline(array(*report_rows)))


def calibration_bins(
    df: DataFrame, by: Sequence[str] = (), n_bins: int = 10
) -> DataFrame:
    """Compute mean score, observed landslide rate and log loss per equal-width probability bin."""
    score = col("score")
    bin_no = count_true(score >= step / n_bins for step in range(1, n_bins))
    likelihood = when(col("label") == 1, score).otherwise(1 - score)
    return (
        df.filter(is_labelled() & score.between(0.0, 1.0))
        .groupBy(*by, bin_no.alias("bin_no"))
        .agg(
            count("*").alias("n_rows"),
            avg(score).alias("mean_score"),
            avg("label").alias("landslide_share"),
            avg(-log(greatest(likelihood, lit(_MIN_LIKELIHOOD)))).alias("log_loss"),
        )
    )


def _class_metrics(
    hits: Column, false_alarms: Column, misses: Column
) -> dict[str, Column]:
    return {
        "precision": _safe_divide(hits, hits + false_alarms),
        "recall": _safe_divide(hits, hits + misses),
        "f1": _safe_divide(2 * hits, 2 * hits + false_alarms + misses),
        "support": hits + misses,
    }


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))
