"""Jobs that evaluate and compare models using their holdout scores."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    row_number,
    when,
)

from slopewise.functions.numeric import STATISTIC_DECIMALS
from slopewise.operators import metrics, roc, roc_sketch
from slopewise.operators.sampling import FOLDS
from slopewise.plans.steps import write_evaluation
from slopewise.runtime import checkpoint_to_parquet
from slopewise.sources.tables import read_table
from slopewise.sources.workspace import Workspace

_MODEL = ["candidate_id"]
_QUALITY = ("accuracy", "auc", "kappa")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's holdout rows by true and predicted class."""
    counts = metrics.confusion_counts(_read_holdout_scores(spark, data_dir), _MODEL)
    return metrics.confusion_cells(counts, _MODEL)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's precision, recall and F1 per class, with accuracy and averages."""
    return metrics.class_report(
        metrics.confusion_counts(_read_holdout_scores(spark, data_dir), _MODEL), _MODEL
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC curve, and flag the points needed to plot it."""
    return roc.curve_points(
        roc.count_labels_by_score(_read_holdout_scores(spark, data_dir), _MODEL), _MODEL
    )


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact accuracy, AUC and kappa for every model and cross-validation fold."""
    group_cols = [*_MODEL, "fold"]
    summary = roc.summarise_probabilities(
        _read_holdout_scores(spark, data_dir, "fold").dropna(subset="fold"), group_cols
    )
    return summary.select(*group_cols, "n_rows", "n_landslide", *_QUALITY)


def best_candidate(
    spark: SparkSession, data_dir: str, *, folds: int = FOLDS
) -> DataFrame:
    """Rank the candidates that have an AUC in every fold by mean AUC, and flag the best."""
    scores = _read_holdout_scores(spark, data_dir, "fold").filter(
        col("fold").between(0, folds - 1)
    )
    mean_aucs = (
        roc.summarise_probabilities(scores, [*_MODEL, "fold"])
        .groupBy(_MODEL)
        .agg(
            count("auc").cast("int").alias("n_folds"),
            when(count("auc") == folds, F.round(avg("auc"), STATISTIC_DECIMALS)).alias(
                "mean_auc"
            ),
        )
    )
    # This window is the only unpartitioned step, and its input is just one row per candidate.
    rank = row_number().over(Window.orderBy(desc_nulls_last("mean_auc"), *_MODEL))
    return (
        read_table(spark, data_dir, "candidates")
        .join(mean_aucs, _MODEL, "left")
        .fillna(0, "n_folds")
        .withColumn("place", when(col("mean_auc").isNotNull(), rank))
        .withColumn("is_best", col("place").eqNullSafe(1))
    )


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximises Youden's J (TPR - FPR) for each model."""
    return roc.find_optimal_thresholds(
        roc.count_labels_by_score(_read_holdout_scores(spark, data_dir), _MODEL), _MODEL
    )


def area_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, AUC and kappa for every model and study area."""
    group_cols = [*_MODEL, "area_id"]
    site_areas = read_table(spark, data_dir, "sites", "site_id", "area_id").dropna(
        subset="area_id"
    )
    scores = _read_holdout_scores(spark, data_dir, "site_id").filter(
        metrics.has_valid_label_and_score()
    )
    scores = checkpoint_to_parquet(scores.join(site_areas, "site_id"))
    site_counts = scores.groupBy(group_cols).agg(
        count_distinct("site_id").alias("n_sites")
    )
    summary = roc.summarise_probabilities(scores, group_cols).join(
        site_counts, group_cols
    )
    return summary.select(*group_cols, "n_rows", "n_sites", *_QUALITY)


def calibration_table(
    spark: SparkSession, data_dir: str, *, bins: int = 10
) -> DataFrame:
    """Compare each model's predicted probabilities with the observed landslide rate per bin."""
    return metrics.calibration_bins(_read_holdout_scores(spark, data_dir), _MODEL, bins)


def auc_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for each model's AUC, to distinguish gains from noise."""
    return roc.auc_intervals(
        roc.count_labels_by_score(_read_holdout_scores(spark, data_dir), _MODEL), _MODEL
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's AUC to within 0.002 from a single scan."""
    return roc_sketch.approx_auc(_read_holdout_scores(spark, data_dir), _MODEL)


def approx_roc_points(
    spark: SparkSession, data_dir: str, *, steps: int = 100
) -> DataFrame:
    """Downsample each model's ROC curve to evenly spaced points for plotting."""
    return roc_sketch.approx_roc_curve(
        _read_holdout_scores(spark, data_dir), _MODEL, steps
    )


def model_comparison_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare all models that appear in `candidates`, `holdout_scores` or both.

    Writes `summary`, which is returned, and `metrics`, `confusion_matrix`,
    `classification_report` and `roc_points`. A rerun overwrites them.
    """
    scores = _read_holdout_scores(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    hyperparameter_cols = ("trees", "max_depth", "learning_rate")
    n_skipped = count("*") - count_if(metrics.has_valid_label_and_score())
    summary = (
        read_table(spark, data_dir, "candidates", *_MODEL, *hyperparameter_cols)
        .join(scores.groupBy(_MODEL).agg(n_skipped.alias("n_skipped")), _MODEL, "full")
        .join(write_evaluation(scores, _MODEL, workspace.rebuild), _MODEL, "left")
        .fillna(0, ["n_rows", "n_skipped"])
        .select(*_MODEL, *hyperparameter_cols, "n_rows", "n_skipped", *_QUALITY)
    )
    return workspace.write("summary", summary)


def _read_holdout_scores(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    return read_table(
        spark, data_dir, "holdout_scores", *_MODEL, "label", "score", *extra
    )
