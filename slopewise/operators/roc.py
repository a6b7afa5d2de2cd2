"""Exact ROC curves and derived metrics for any grouping.

`count_labels_by_score` aggregates scored rows into class counts per distinct score; the other
operators take those counts as input. None of them sorts a whole group in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from slopewise.functions.labels import (
    CLASS_COUNTS,
    CONFUSION_COUNTS,
    accuracy,
    class_count_aggs,
    kappa,
)
from slopewise.operators.metrics import has_valid_label_and_score
from slopewise.operators.ordering import BUCKET_COL, running_totals, tally

Z_95 = 1.96


def count_labels_by_score(
    scored: DataFrame, by: Sequence[str] = (), *, is_rounded: bool = False
) -> DataFrame:
    """Count `n_safe` and `n_landslide` per group and distinct `score`; see `ordering.tally`."""
    return tally(
        scored.filter(has_valid_label_and_score()),
        by,
        "score",
        class_count_aggs(),
        is_rounded=is_rounded,
    )


def summarise(
    counts: DataFrame, by: Sequence[str] = (), threshold: float = 0.5
) -> DataFrame:
    """Compute `n_rows`, `n_landslide`, confusion counts, `accuracy`, `auc` and `kappa` per group.

    The AUC is the fraction of landslide-safe pairs in which the landslide scores higher, with ties
    counted as half. Pairs are counted within and then across buckets, so `counts` is read only once.
    """
    safe, landslide = map(col, CLASS_COUNTS)
    prediction = (col("score") > threshold).cast("int")
    bucket_totals = (
        counts.withColumn(
            "safe_so_far", _cumulative_sum(safe, [*by, BUCKET_COL], "score")
        )
        .groupBy(*by, BUCKET_COL)
        .agg(
            F.sum(landslide * (col("safe_so_far") - safe / 2)).alias("wins"),
            F.sum(safe * (1 - prediction)).alias("tn"),
            F.sum(safe * prediction).alias("fp"),
            F.sum(landslide * (1 - prediction)).alias("fn"),
            F.sum(landslide * prediction).alias("tp"),
        )
    )
    safe = col("tn") + col("fp")
    landslide = col("fn") + col("tp")
    group_totals = (
        bucket_totals.withColumn(
            "safe_below", (_cumulative_sum(safe, by, BUCKET_COL) - safe).cast("double")
        )
        .groupBy(*by)
        .agg(
            F.sum(col("wins") + landslide * col("safe_below")).alias("wins"),
            *(zeroifnull(F.sum(name)).alias(name) for name in CONFUSION_COUNTS),
        )
    )
    return group_totals.select(
        *by,
        (safe + landslide).alias("n_rows"),
        landslide.alias("n_landslide"),
        *CONFUSION_COUNTS,
        accuracy(),
        try_divide("wins", safe.cast("double") * landslide).alias("auc"),
        kappa(),
    )


def summarise_probabilities(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Apply `summarise` to rows whose `score` is a probability."""
    return summarise(count_labels_by_score(scored, by), by)


def summarise_margins(
    scored: DataFrame, by: Sequence[str] = (), margin_col: str = "margin"
) -> DataFrame:
    """Apply `summarise` to six-decimal model margins or rule scores, with a threshold of 0."""
    scored = scored.select(*by, "label", col(margin_col).alias("score"))
    return summarise(
        count_labels_by_score(scored, by, is_rounded=True), by, threshold=0.0
    )


def curve_points(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the origin and one ROC point per distinct score, numbered by descending `threshold`.

    Points without `is_corner` are collinear with their neighbours and can be omitted from a plot.
    """
    steps = counts.withColumn("point", lit(1))
    cumulative = running_totals(
        steps, by, ["score"], [*CLASS_COUNTS, "point"], carry=CLASS_COUNTS
    )
    point_no = col("point_total") - col("point_before")
    same_safe_count, same_landslide_count = (
        col(name).eqNullSafe(col(f"{name}_previous")) for name in CLASS_COUNTS
    )
    point = _roc_point(
        point_no,
        col("score"),
        *_predicted_positive_counts(),
        is_corner=(point_no == 1) | ~(same_safe_count & same_landslide_count),
    )
    zero = lit(0).cast("bigint")
    origin = _roc_point(zero, lit(None).cast("double"), zero, zero, is_corner=lit(True))
    points = when(point_no == 1, array(origin, point)).otherwise(array(point))
    return cumulative.select("*", inline(points)).select(
        *by, "point_no", "threshold", "fp", "tp", *_roc_rates(), "is_corner"
    )


def find_optimal_thresholds(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Find the highest score maximising `tpr - fpr` (Youden's J) per group with both classes."""
    cumulative = _with_cumulative_counts(counts, by, min_class_size=1)
    fp, tp = _predicted_positive_counts()
    scaled_j = _to_decimal(tp) * col("n_safe_total") - _to_decimal(fp) * col(
        "n_landslide_total"
    )
    candidate = struct(
        scaled_j, col("score").alias("threshold"), tp.alias("tp"), fp.alias("fp")
    )
    fpr, tpr = _roc_rates()
    return (
        cumulative.groupBy(*by, "n_safe_total", "n_landslide_total")
        .agg(F.max(candidate).alias("best"))
        .select("*", "best.*")
        .select(*by, "threshold", "tp", "fp", tpr, fpr)
    )


def auc_intervals(
    counts: DataFrame, by: Sequence[str] = (), z: float = Z_95
) -> DataFrame:
    """Compute the AUC and its confidence interval for groups with at least two rows per class.

    `std_error` is the limit of a stratified bootstrap, computed in closed form from the variance of
    a two-sample U-statistic, using each row's placement in the other class (DeLong et al., 1988).
    A placement is the number of lower scores minus the number of higher ones, so the sums are
    integers and deterministic across runs.
    """
    safe, landslide = map(col, CLASS_COUNTS)
    placement_in_safe, placement_in_landslide = (
        _to_decimal(2 * col(f"{name}_before") + col(name) - col(f"{name}_total"))
        for name in CLASS_COUNTS
    )
    n_safe, n_landslide = (col(f"{name}_total").cast("double") for name in CLASS_COUNTS)

    def pairwise_mean(value: Column) -> Column:
        return F.sum(value).cast("double") / (n_safe * n_landslide)

    somers_d = pairwise_mean(placement_in_safe * landslide)
    scaled_variance = (
        (n_safe - 1)
        * pairwise_mean(placement_in_safe * placement_in_safe * landslide)
        / n_safe
        + (n_landslide - 1)
        * pairwise_mean(placement_in_landslide * placement_in_landslide * safe)
        / n_landslide
        + (1 - pairwise_mean(_to_decimal(safe) * landslide))
        - (n_safe + n_landslide - 1) * somers_d * somers_d
    )
    variance = greatest(scaled_variance, lit(0.0)) / (4 * n_safe * n_landslide)
    auc, std_error = col("auc"), col("std_error")
    return (
        _with_cumulative_counts(counts, by, min_class_size=2)
        .groupBy(*by, "n_safe_total", "n_landslide_total")
        .agg(((1 + somers_d) / 2).alias("auc"), sqrt(variance).alias("std_error"))
        .select(
            *by,
            *(col(f"{name}_total").alias(name) for name in CLASS_COUNTS),
            auc,
            std_error,
            greatest(auc - z * std_error, lit(0.0)).alias("auc_low"),
            least(auc + z * std_error, lit(1.0)).alias("auc_high"),
        )
    )


def _with_cumulative_counts(
    counts: DataFrame, by: Sequence[str], min_class_size: int
) -> DataFrame:
    meets_min_size = least("n_safe_total", "n_landslide_total") >= min_class_size
    return running_totals(
        counts, by, ["score"], CLASS_COUNTS, keep_while=meets_min_size
    )


def _cumulative_sum(
    value: Column, partition_by: Sequence[str], order_by: str
) -> Column:
    window = Window.partitionBy(*partition_by).orderBy(order_by)
    return F.sum(value).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _predicted_positive_counts() -> list[Column]:
    """Return the counts of safe and landslide rows at or above the current row's score."""
    return [col(f"{name}_total") - col(f"{name}_before") for name in CLASS_COUNTS]


def _roc_rates() -> tuple[Column, Column]:
    return (
        try_divide("fp", "n_safe_total").alias("fpr"),
        try_divide("tp", "n_landslide_total").alias("tpr"),
    )


def _roc_point(
    point_no: Column, threshold: Column, fp: Column, tp: Column, is_corner: Column
) -> Column:
    return struct(
        point_no.alias("point_no"),
        threshold.alias("threshold"),
        fp.alias("fp"),
        tp.alias("tp"),
        is_corner.alias("is_corner"),
    )


def _to_decimal(count: Column) -> Column:
    """Cast a count to decimal, because products of counts can overflow 64 bits."""
    return count.cast("decimal(18,0)")
