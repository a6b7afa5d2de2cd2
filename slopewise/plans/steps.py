"""Pipeline steps shared across jobs."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from slopewise.factors import EXTENDED_FACTORS, FACTORS, WEAKEST_ROCK, FactorSet
from slopewise.functions.numeric import logistic
from slopewise.models.boosting import fit_model
from slopewise.models.ensemble import TreeEnsemble
from slopewise.models.histograms import BoostSettings
from slopewise.operators import metrics, roc
from slopewise.operators.hazard import score_valid_rows
from slopewise.operators.rasters import dense_rows
from slopewise.operators.sampling import SEED, Split, split_classes
from slopewise.operators.validation import usable_sites
from slopewise.runtime import (
    run_all_concurrently,
    spread,
    stash_scope,
    checkpoint_to_parquet,
)
from slopewise.sources.tables import read_table
from slopewise.sources.workspace import Workspace

CELL_POSITION_COLS = ("cell_id", "area_id", "grid_row", "grid_col")
# Final boosted model tables, in lookup order: studies write `tuned_model`, other jobs `model`.
_SAVED_MODEL_TABLES = ("tuned_model", "model")


def read_sites(
    spark: SparkSession,
    data_dir: str,
    factors: FactorSet = EXTENDED_FACTORS,
    *extra_cols: str,
) -> DataFrame:
    """Read the site ID, label, factor columns and any `extra_cols` from the `sites` table."""
    return read_table(
        spark, data_dir, "sites", "site_id", "label", *factors.columns, *extra_cols
    )


def balanced_split(
    spark: SparkSession, data_dir: str, factors: FactorSet, seed: int = SEED, **options
) -> Split:
    """Split the valid sites (balanced, 70/30 by default), passing `options` to `split_classes`."""
    sites = usable_sites(read_sites(spark, data_dir, factors), factors)
    return split_classes(sites, "site_id", seed, **options)


def rule_scored_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid grid cells with `score` and `probability` from the eight-factor rule."""
    return score_valid_rows(
        read_table(spark, data_dir, "grid_cells", *CELL_POSITION_COLS, *FACTORS)
    )


def load_stored_model(spark: SparkSession, data_dir: str) -> TreeEnsemble:
    """Load the tree ensemble from the `tree_nodes` table."""
    return TreeEnsemble.from_nodes(read_table(spark, data_dir, "tree_nodes"))


def load_saved_model(spark: SparkSession, model_dir: str) -> TreeEnsemble:
    """Load the boosted model from a job's output directory, preferring a study's tuned model."""
    for name in _SAVED_MODEL_TABLES:
        if (table := Workspace(spark, model_dir).table(name)).exists():
            return TreeEnsemble.from_nodes(table.read())
    raise FileNotFoundError(f"no model has been saved in {model_dir}")


def staged_model(
    workspace: Workspace,
    name: str,
    train: DataFrame,
    factors: FactorSet,
    settings: BoostSettings,
    seed: int,
) -> TreeEnsemble:
    """Load the boosted model from table `name`, training and saving it first if it is missing."""
    nodes = workspace.stage(
        name,
        lambda: fit_model(train, factors, settings, seed).to_nodes(workspace.spark),
    )
    return TreeEnsemble.from_nodes(nodes)


def build_model_map(cells: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Predict each cell's probability with its actual lithology and with it set to mudstone."""
    return model.score_pinned(
        spread(cells, "cell_id"), "lithology", WEAKEST_ROCK
    ).select(
        *CELL_POSITION_COLS,
        col("margin").isNotNull().alias("is_scored"),
        "probability",
        logistic("pinned_margin").alias("mudstone_probability"),
    )


def write_rasters(workspace: Workspace, scored_cells: DataFrame) -> DataFrame:
    """Write cell probabilities to `rasters` as dense raster rows, sorted by grid row."""
    rows = dense_rows(scored_cells, "probability")
    renamed = rows.withColumnsRenamed(
        {"n_values": "n_scored", "values": "probabilities"}
    )
    return workspace.area_map("rasters", order=["grid_row"]).replace(renamed)


def write_evaluation(
    scored: DataFrame,
    group_cols: Sequence[str],
    write_table: Callable[[str, Callable[[], DataFrame]], DataFrame],
) -> DataFrame:
    """Write the evaluation tables for materialised rows with a `label` and a probability `score`.

    `write_table` is `Workspace.stage` or `Workspace.rebuild`. Writes `metrics`,
    `confusion_matrix`, `classification_report` and `roc_points`, and returns `metrics`.
    """
    spark = scored.sparkSession
    with stash_scope(spark):
        label_counts, confusion_counts = run_all_concurrently(
            spark,
            lambda: checkpoint_to_parquet(
                roc.count_labels_by_score(scored, group_cols)
            ),
            lambda: checkpoint_to_parquet(metrics.confusion_counts(scored, group_cols)),
        )
        report_builders = {
            "metrics": partial(roc.summarise, label_counts, group_cols),
            "roc_points": partial(roc.curve_points, label_counts, group_cols),
            "confusion_matrix": partial(
                metrics.confusion_cells, confusion_counts, group_cols
            ),
            "classification_report": partial(
                metrics.class_report, confusion_counts, group_cols
            ),
        }
        write_tasks = (
            partial(write_table, name, build) for name, build in report_builders.items()
        )
        return run_all_concurrently(spark, *write_tasks)[0]
