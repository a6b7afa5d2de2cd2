"""Jobs that score sites with hazard rules and evaluate the rules against the labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from slopewise.factors import FACTORS
from slopewise.functions.rules import BASIC_RULE, EXTENDED_RULE, hazard_probability
from slopewise.models.rule_weights import fit_weights
from slopewise.operators import hazard
from slopewise.operators.roc import summarise_margins
from slopewise.operators.validation import usable_sites
from slopewise.plans.steps import read_sites
from slopewise.runtime import create_local_df
from slopewise.sources.tables import read_table
from slopewise.sources.workspace import Workspace

PRESETS = {"basic": BASIC_RULE, "extended": EXTENDED_RULE}


def hazard_score_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four-factor hazard score, probability and predicted class for each site."""
    sites = read_table(spark, data_dir, "sites", "site_id", *BASIC_RULE.factors)
    scored = hazard.with_hazard(sites, BASIC_RULE)
    return scored.select("site_id", "score", "probability", "prediction")


def hazard_score_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eight-factor hazard score and per-factor contributions for each site."""
    sites = read_table(spark, data_dir, "sites", "site_id", *EXTENDED_RULE.factors)
    contribution_cols = (
        EXTENDED_RULE.only(name)
        .points()
        .alias(name.removesuffix("_distance") + "_points")
        for name in EXTENDED_RULE.factors
    )
    return hazard.with_hazard(sites).select(
        "site_id", *contribution_cols, "score", "probability"
    )


def custom_rule_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every site with each user-defined rule set in `rule_terms`.

    Writes `ignored_terms`: the terms that could not be applied, each with the reason.
    """
    terms = read_table(spark, data_dir, "rule_terms")
    Workspace(spark, output_dir).write("ignored_terms", hazard.ignored_terms(terms))
    sites = read_table(spark, data_dir, "sites", "site_id", *FACTORS)
    scores = hazard.scores_by_rule(sites, hazard.compile_rules(terms), ["site_id"])
    return scores.withColumn("probability", hazard_probability(col("score")))


def rule_preset_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the four-factor and eight-factor rules by accuracy, AUC and kappa."""
    sites = usable_sites(read_sites(spark, data_dir))
    scores = hazard.scores_by_rule(sites, PRESETS, ["label"], "preset")
    presets = create_local_df(spark, zip(PRESETS), "preset string")
    return presets.join(
        summarise_margins(scores, ["preset"], "score"), "preset", "left"
    ).select(
        "preset", zeroifnull("n_rows").alias("n_sites"), "accuracy", "auc", "kappa"
    )


def rule_weight_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the eight-factor rule's weights to the landslide inventory by maximum likelihood."""
    return fit_weights(usable_sites(read_sites(spark, data_dir)))
