"""Jobs that apply, evaluate and explain a pretrained boosted ensemble (`tree_nodes`)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from slopewise.factors import FACTORS, NUMERIC_FACTORS, WEAKEST_ROCK
from slopewise.functions.labels import CONFUSION_COUNTS, class_count_aggs
from slopewise.functions.numeric import is_finite, logistic
from slopewise.models.ensemble import find_node_errors
from slopewise.models.explanations import tipping_point, with_shap_values
from slopewise.models.inspection import pinned_means, shuffled_aucs
from slopewise.operators.roc import summarise_margins
from slopewise.operators.sampling import SEED, require_both_classes
from slopewise.operators.validation import usable_sites
from slopewise.plans.steps import read_sites, load_stored_model
from slopewise.runtime import run_all_concurrently, spread
from slopewise.sources.tables import read_table
from slopewise.sources.workspace import Workspace


def stored_model_map(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every grid cell with the stored model and write the result to the `map` table.

    Also writes `model_problems`: the model's unknown features and missing or non-finite nodes.
    """
    cells = read_table(spark, data_dir, "grid_cells", "cell_id", "area_id", *FACTORS)
    scored = (
        load_stored_model(spark, data_dir)
        .score(spread(cells, "cell_id"))
        .drop(*FACTORS)
    )
    node_errors = find_node_errors(read_table(spark, data_dir, "tree_nodes"))
    workspace = Workspace(spark, output_dir)
    map_df, _ = run_all_concurrently(
        spark,
        lambda: workspace.area_map("map").replace(scored),
        lambda: workspace.write("model_problems", node_errors),
    )
    return map_df


def mudstone_scenario_map(
    spark: SparkSession,
    data_dir: str,
    *,
    factor: str = "lithology",
    value: str | float = WEAKEST_ROCK,
) -> DataFrame:
    """Rescore the map with `factor` set to `value` and flag cells that become hazardous.

    By default, lithology is set to mudstone.
    """
    cells = read_table(spark, data_dir, "grid_cells", "cell_id", *FACTORS)
    valid_cells = spread(cells, "cell_id").filter(is_finite(*NUMERIC_FACTORS))
    return (
        load_stored_model(spark, data_dir)
        .score_pinned(valid_cells, factor, value)
        .select(
            "cell_id",
            "probability",
            logistic("pinned_margin").alias("scenario_probability"),
            ((col("margin") <= 0) & (col("pinned_margin") > 0)).alias(
                "turns_hazardous"
            ),
        )
    )


def cell_hazard_explanation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-factor SHAP values for each valid cell's margin, with sites as the background."""
    is_valid = is_finite(*NUMERIC_FACTORS)
    cells = read_table(spark, data_dir, "grid_cells", "cell_id", "area_id", *FACTORS)
    sites = read_table(spark, data_dir, "sites", "site_id", *FACTORS)
    shap_values = with_shap_values(
        spread(cells, "cell_id").filter(is_valid),
        load_stored_model(spark, data_dir),
        spread(sites, "site_id").filter(is_valid),
    )
    effect_cols = (f"{name}_effect" for name in FACTORS)
    return shap_values.select(
        "cell_id", "area_id", "base_margin", "margin", *effect_cols
    )


def critical_rainfall_map(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the rainfall threshold at which the stored model predicts each valid cell as hazardous.

    Already hazardous cells keep their current rainfall; cells that never become hazardous get null.
    Writes `thresholds`, partitioned by area.
    """
    cells = read_table(spark, data_dir, "grid_cells", "cell_id", "area_id", *FACTORS)
    valid_cells = spread(cells, "cell_id").filter(is_finite(*NUMERIC_FACTORS))
    with_threshold = valid_cells.withColumn(
        "tip", tipping_point(load_stored_model(spark, data_dir), "rainfall")
    )
    thresholds = with_threshold.select(
        "cell_id",
        "area_id",
        "rainfall",
        col("tip.value").alias("critical_rainfall"),
        col("tip.margin").alias("critical_margin"),
    )
    return Workspace(spark, output_dir).area_map("thresholds").replace(thresholds)


def stored_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the stored model on all valid sites before using it for mapping."""
    sites = usable_sites(spread(read_sites(spark, data_dir), "site_id"))
    summary = summarise_margins(load_stored_model(spark, data_dir).score(sites))
    return summary.select(*CONFUSION_COUNTS, "accuracy", "auc", "kappa")


def partial_dependence(
    spark: SparkSession, data_dir: str, *, steps: int = 5
) -> DataFrame:
    """Compute the mean predicted probability with each factor fixed at values across its range."""
    sites = spread(read_table(spark, data_dir, "sites", "site_id", *FACTORS), "site_id")
    means = pinned_means(sites, load_stored_model(spark, data_dir), steps)
    return means.withColumnRenamed("n_rows", "n_sites")


def permutation_importance(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Measure the drop in the stored model's AUC when each factor is permuted across sites."""
    sites = usable_sites(read_sites(spark, data_dir))
    require_both_classes(sites.agg(*class_count_aggs()).first())
    return shuffled_aucs(sites, load_stored_model(spark, data_dir), seed)
