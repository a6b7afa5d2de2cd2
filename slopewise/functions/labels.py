"""Expressions for the binary `label` (1 = landslide, 0 = safe) and confusion matrix metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    exp,
    greatest,
    lit,
    log1p,
    try_divide,
    when,
)

from slopewise.functions.numeric import STATISTIC_DECIMALS, as_column

CLASS_NAMES = ("safe", "landslide")
CLASS_COUNTS = ("n_safe", "n_landslide")
CONFUSION_COUNTS = ("tn", "fp", "fn", "tp")


def is_labelled() -> Column:
    """Return true where the label is 0 or 1. Any other label means the class is unknown."""
    return col("label").isin(0, 1)


def select_by_label(
    if_safe: Column | int | str, if_landslide: Column | int | str
) -> Column:
    """Return `if_landslide` for label 1 and `if_safe` otherwise. Expects labelled rows."""
    return when(col("label") == 1, if_landslide).otherwise(if_safe)


def predicted_class(score: Column | str, threshold: float = 0.5) -> Column:
    """Return 1 if the score is strictly above the threshold, else 0. Null scores stay null."""
    return (as_column(score) > threshold).cast("int")


def class_count_aggs() -> list[Column]:
    """Return aggregate expressions for the class counts `n_safe` and `n_landslide`."""
    return [
        count_if(col("label") == label).alias(name)
        for label, name in enumerate(CLASS_COUNTS)
    ]


def confusion_count_aggs(threshold: float = 0.5) -> list[Column]:
    """Return aggregate expressions for `tn`, `fp`, `fn` and `tp` from `label` and `score`."""
    cell_index = 2 * col("label") + predicted_class("score", threshold)
    return [
        count_if(cell_index == i).alias(name) for i, name in enumerate(CONFUSION_COUNTS)
    ]


def accuracy() -> Column:
    """Compute accuracy from the confusion counts. Null if no rows were counted."""
    tn, fp, fn, tp = map(col, CONFUSION_COUNTS)
    return try_divide(tn + tp, tn + fp + fn + tp).alias("accuracy")


def kappa() -> Column:
    """Compute Cohen's kappa from the confusion counts. Null if chance agreement is 1."""
    tn, fp, fn, tp = (col(name).cast("double") for name in CONFUSION_COUNTS)
    value = try_divide(
        2 * (tp * tn - fp * fn), (tp + fp) * (fp + tn) + (tp + fn) * (fn + tn)
    )
    return F.round(value, STATISTIC_DECIMALS).alias("kappa")


def log_loss(log_odds: Column | str) -> Column:
    """Compute the per-row negative log-likelihood from `log_odds`, avoiding overflow."""
    neg_margin = as_column(log_odds) * (1 - 2 * col("label"))
    return greatest(neg_margin, lit(0.0)) + log1p(exp(-F.abs(neg_margin)))


def apply_prior_correction(probability: Column | str, prior_odds: float) -> Column:
    """Recalibrate a probability learned on balanced classes to the population's prior odds."""
    probability = as_column(probability)
    return probability * prior_odds / (probability * prior_odds + 1 - probability)
