"""Pipelines that train a model on the landslide inventory and evaluate, explain or apply it."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    count_if,
    lit,
    nullifzero,
)

from slopewise.factors import BASIC_FACTORS, EXTENDED_FACTORS, WEAKEST_ROCK, FactorSet
from slopewise.functions.labels import CONFUSION_COUNTS, apply_prior_correction
from slopewise.functions.numeric import is_finite
from slopewise.models.boosting import fit_model
from slopewise.models.ensemble import TreeEnsemble
from slopewise.models.forest import fit_forest
from slopewise.models.groves import ForestSettings
from slopewise.models.histograms import BoostSettings
from slopewise.models.inspection import loss_curve
from slopewise.operators.encoding import learn_rock_types
from slopewise.operators.rasters import GRID_SIDE, Terrain, regular_grid
from slopewise.operators.revisions import is_active
from slopewise.operators.roc import summarise_margins
from slopewise.operators.sampling import SEED, Split
from slopewise.operators.validation import find_invalid_sites
from slopewise.plans.steps import (
    CELL_POSITION_COLS,
    balanced_split,
    build_model_map,
    read_sites,
    load_saved_model,
    write_evaluation,
    write_rasters,
)
from slopewise.runtime import run_all_concurrently, spread, stash_scope
from slopewise.sources.tables import read_table
from slopewise.sources.workspace import Workspace

_MEMBERSHIP = ("site_id", "label", "subset")


def base_model_evaluation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    factors: FactorSet = EXTENDED_FACTORS,
    settings: BoostSettings = BoostSettings(),
    seed: int = SEED,
) -> DataFrame:
    """Train boosted trees on class-balanced sites, then score and evaluate the test set.

    Writes `model`, `test_scores`, `metrics`, `confusion_matrix`, `classification_report`,
    `roc_points`, `importances` and `quarantine`. Returns every valid site with its subset.
    """
    split = balanced_split(spark, data_dir, factors, seed)
    model = fit_model(split.train, factors, settings, seed)
    invalid_df = find_invalid_sites(read_sites(spark, data_dir, factors), factors)
    workspace = Workspace(spark, output_dir)
    result_df, *_ = run_all_concurrently(
        spark,
        lambda: _evaluate(workspace, split, model.score(split.test)),
        lambda: workspace.write("model", model.to_nodes(spark)),
        lambda: workspace.write("importances", model.importances(spark)),
        lambda: workspace.write("quarantine", invalid_df),
    )
    return result_df


def forest_model_evaluation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    factors: FactorSet = EXTENDED_FACTORS,
    settings: ForestSettings = ForestSettings(),
    seed: int = SEED,
) -> DataFrame:
    """Train a random forest on class-balanced sites, then score and evaluate the test set.

    Writes `forest`, `test_scores`, `metrics`, `confusion_matrix`, `classification_report`,
    `roc_points` and `importances`. Returns every valid site with its subset.
    """
    split = balanced_split(spark, data_dir, factors, seed)
    workspace = Workspace(spark, output_dir)
    with stash_scope(spark):
        forest = fit_forest(split.train, factors, settings, seed)
        result_df, *_ = run_all_concurrently(
            spark,
            lambda: _evaluate(workspace, split, forest.score(split.test)),
            lambda: forest.save(workspace, "forest"),
            lambda: workspace.write("importances", forest.importances()),
        )
    return result_df


def factor_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    factors: FactorSet = EXTENDED_FACTORS,
    settings: BoostSettings = BoostSettings(),
    seed: int = SEED,
) -> DataFrame:
    """Rank the encoded factors by their mean split gain in the boosted model."""
    split = balanced_split(spark, data_dir, factors, seed)
    importances_df = fit_model(split.train, factors, settings, seed).importances(spark)
    return split.with_sizes(importances_df).select(
        "feature", "n_train", "importance", "place"
    )


def boosting_loss_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    factors: FactorSet = EXTENDED_FACTORS,
    settings: BoostSettings = BoostSettings(),
    seed: int = SEED,
) -> DataFrame:
    """Compute training and test log loss per boosting round to find the best number of trees."""
    split = balanced_split(spark, data_dir, factors, seed)
    model = fit_model(split.train, factors, settings, seed)
    curve_df = split.with_sizes(
        loss_curve(spread(split.kept, "site_id"), model, settings.trees)
    )
    return curve_df.select(
        "round_no", "n_train", "n_test", "train_loss", "test_loss", "is_best"
    )


def factor_set_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: BoostSettings = BoostSettings(),
    seed: int = SEED,
) -> DataFrame:
    """Compare models trained on the basic and extended factor sets using the same split."""
    split = balanced_split(spark, data_dir, EXTENDED_FACTORS, seed)

    def fit_and_score(name: str, factors: FactorSet) -> DataFrame:
        scored_df = fit_model(split.train, factors, settings, seed).score(split.test)
        return scored_df.withColumns(
            {"factor_set": lit(name), "n_features": lit(len(factors.features))}
        )

    basic_df, extended_df = run_all_concurrently(
        spark,
        partial(fit_and_score, "basic", BASIC_FACTORS),
        partial(fit_and_score, "extended", EXTENDED_FACTORS),
    )
    group_cols = ["factor_set", "n_features"]
    summary_df = split.with_sizes(
        summarise_margins(basic_df.unionByName(extended_df), group_cols)
    )
    return summary_df.select(
        *group_cols, "n_train", "n_test", *CONFUSION_COUNTS, "accuracy", "kappa", "auc"
    )


def prior_corrected_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    factors: FactorSet = EXTENDED_FACTORS,
    settings: BoostSettings = BoostSettings(),
    seed: int = SEED,
) -> DataFrame:
    """Split first, balance only the training set, and apply prior correction to the test scores.

    A model trained on balanced classes assumes a 50% landslide prior. The correction restores
    the class odds that the training set had before balancing.
    """
    split = balanced_split(spark, data_dir, factors, seed, balance="train")
    n_safe, n_landslide = (
        n - n_test
        for n, n_test in zip(split.class_sizes, split.test_sizes, strict=True)
    )
    corrected_probability = apply_prior_correction(
        "probability", n_landslide / n_safe
    ).alias("corrected_probability")
    scored_df = fit_model(split.train, factors, settings, seed).score(split.test)
    return _append_non_test_rows(
        split, scored_df.select(*_MEMBERSHIP, "probability", corrected_probability)
    )


def susceptibility_map(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    factors: FactorSet = EXTENDED_FACTORS,
    settings: BoostSettings = BoostSettings(),
    seed: int = SEED,
) -> DataFrame:
    """Map each cell's landslide probability for its actual lithology and an all-mudstone scenario.

    Writes `map`, stored by area. Trains on the inventory unless `model_dir` is given, in which
    case the model saved there by a study or search is used with its own factors.
    """
    model = _load_or_train_model(spark, data_dir, model_dir, factors, settings, seed)
    cells_df = read_table(
        spark, data_dir, "grid_cells", *CELL_POSITION_COLS, *model.factors.columns
    )
    return (
        Workspace(spark, output_dir)
        .area_map("map")
        .replace(build_model_map(cells_df, model))
    )


def extent_susceptibility_map(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    terrain: Terrain = Terrain(),
    side: int = GRID_SIDE,
    factors: FactorSet = EXTENDED_FACTORS,
    settings: BoostSettings = BoostSettings(),
    seed: int = SEED,
) -> DataFrame:
    """Map susceptibility from study area extents alone, for areas that have no raster yet.

    Builds a regular grid with synthetic factors from `terrain`, assuming zero curvature and,
    conservatively, the weakest rock type. Scores it with the model in `model_dir`, or else one
    trained on the inventory. Writes the points as `map` and `rasters`, and returns `map`.
    """
    grid_df = regular_grid(
        spread(read_table(spark, data_dir, "study_areas"), "area_id"), side
    )
    assumed_factors = {"curvature": lit(0.0), "lithology": lit(WEAKEST_ROCK)}
    model = _load_or_train_model(spark, data_dir, model_dir, factors, settings, seed)
    scored_df = model.score(grid_df.withColumns(terrain.layers() | assumed_factors))
    workspace = Workspace(spark, output_dir)
    map_df = workspace.area_map("map").replace(
        scored_df.select(*grid_df.columns, "probability")
    )
    write_rasters(workspace, map_df)
    return map_df


def rock_type_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    factors: FactorSet = EXTENDED_FACTORS,
    settings: BoostSettings = BoostSettings(),
    seed: int = SEED,
) -> DataFrame:
    """Train on all rock types in the balanced sites and report the mean probability per type.

    Writes `model` with the learnt vocabulary, its `importances` and test `metrics`, and the `map`
    of all complete cells. Rock types found only in cells get no indicator, so `level_no` is null.
    """
    cells_df = read_table(
        spark, data_dir, "grid_cells", "cell_id", "area_id", *factors.columns
    )
    split = balanced_split(spark, data_dir, factors, seed)
    factors = learn_rock_types(factors, split.kept)
    model = fit_model(split.train, factors, settings, seed)
    scored_df = model.score(
        spread(cells_df, "cell_id").filter(is_finite(*factors.numeric))
    )
    workspace = Workspace(spark, output_dir)
    map_df, *_ = run_all_concurrently(
        spark,
        lambda: workspace.area_map("map").replace(scored_df.drop(*factors.numeric)),
        lambda: workspace.write("model", model.to_nodes(spark)),
        lambda: workspace.write("importances", model.importances(spark)),
        lambda: workspace.write("metrics", summarise_margins(model.score(split.test))),
    )

    rock_types = lit(list(factors.rock_types)).cast("array<string>")
    level_no = nullifzero(array_position(rock_types, col("lithology"))).cast("int") - 1
    return (
        split.rows.select("lithology", "subset")
        .unionByName(
            map_df.select("lithology", "probability"), allowMissingColumns=True
        )
        .dropna(subset="lithology")
        .groupBy("lithology")
        .agg(
            count("subset").alias("n_sites"),
            count_if(col("subset") != "dropped").alias("n_balanced"),
            count("probability").alias("n_cells"),
            level_no.alias("level_no"),
            avg("probability").alias("mean_probability"),
        )
    )


def saved_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    factors: FactorSet = EXTENDED_FACTORS,
    settings: BoostSettings = BoostSettings(),
    seed: int = SEED,
) -> DataFrame:
    """Train on all balanced sites, save the `model` table, and score the revisions with it."""
    balanced_df = balanced_split(spark, data_dir, factors, seed, test_share=0).train
    workspace = Workspace(spark, output_dir)
    workspace.write(
        "model", fit_model(balanced_df, factors, settings, seed).to_nodes(spark)
    )
    return score_revisions(spark, data_dir, model_dir=workspace.path)


def score_revisions(spark: SparkSession, data_dir: str, *, model_dir: str) -> DataFrame:
    """Score deduplicated active revisions with the model in `model_dir`, without retraining."""
    model = load_saved_model(spark, model_dir)
    key_cols = ("revision_id", "site_id", "label")
    revisions_df = read_table(
        spark,
        data_dir,
        "site_revisions",
        *key_cols,
        "withdrawn",
        *model.factors.columns,
    )
    return model.score(revisions_df.filter(is_active()).distinct()).select(
        *key_cols,
        col("margin").isNotNull().alias("is_scored"),
        "probability",
        "prediction",
    )


def _load_or_train_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None,
    factors: FactorSet,
    settings: BoostSettings,
    seed: int,
) -> TreeEnsemble:
    if model_dir:
        return load_saved_model(spark, model_dir)
    return fit_model(
        balanced_split(spark, data_dir, factors, seed).train, factors, settings, seed
    )


def _evaluate(
    workspace: Workspace, split: Split, scored_test_df: DataFrame
) -> DataFrame:
    columns = (*_MEMBERSHIP, "probability", "prediction")
    stored_df = workspace.write("test_scores", scored_test_df.select(*columns))
    write_evaluation(
        stored_df.withColumnRenamed("probability", "score"), [], workspace.rebuild
    )
    return _append_non_test_rows(split, stored_df)


def _append_non_test_rows(split: Split, scored_test_df: DataFrame) -> DataFrame:
    non_test_df = split.rows.filter(col("subset") != "test").select(*_MEMBERSHIP)
    return scored_test_df.unionByName(non_test_df, allowMissingColumns=True)
