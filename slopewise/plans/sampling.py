"""Jobs for seeded site sampling, class balancing, train/test splits and fold assignment."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from slopewise.factors import EXTENDED_FACTORS, FactorSet
from slopewise.functions.features import feature_array
from slopewise.functions.labels import class_count_aggs, select_by_label
from slopewise.operators import sampling
from slopewise.operators.sampling import FOLDS, SEED, TEST_SHARE
from slopewise.operators.validation import find_invalid_sites, usable_sites
from slopewise.plans.steps import read_sites
from slopewise.runtime import run_all_concurrently, create_local_df
from slopewise.sources.tables import read_table
from slopewise.sources.workspace import Workspace


def sample_exact(
    spark: SparkSession, data_dir: str, *, size: int | None = None, seed: int = SEED
) -> DataFrame:
    """Sample exactly `size` sites without replacement (default: 10% of sites, rounded up)."""
    sites = read_table(spark, data_dir, "sites", "site_id", "area_id", "label")
    n_sites = sites.count()
    size = math.ceil(n_sites / 10) if size is None else size
    if not 0 <= size <= n_sites:
        raise ValueError(f"cannot draw {size} of {n_sites} sites")
    return sampling.sample(sites, "site_id", size, seed).select(
        "draw_no", lit(n_sites).cast("bigint").alias("n_sites"), *sites.columns
    )


def balance_classes(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Randomly undersample the majority class to exactly the size of the minority class."""
    sites = read_table(spark, data_dir, "sites", "site_id", "area_id", "label")
    sampling.require_both_classes(sites.agg(*class_count_aggs()).first())
    n_before = select_by_label(col("n_safe"), col("n_landslide")).alias("n_before")
    balanced = sampling.with_random_class_rank(
        sites, "site_id", seed=seed, balance=True
    )
    return balanced.select("label", "draw_no", n_before, "site_id", "area_id")


def balance_by_area(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Flag the sites retained after undersampling the majority class within each study area."""
    sites = read_table(spark, data_dir, "sites", "site_id", "area_id", "label")
    ranked = sampling.with_random_class_rank(
        sites.dropna(subset="area_id"), "site_id", ["area_id"], seed
    )
    is_kept = (col("draw_no") <= col("n_keep")).alias("is_kept")
    return ranked.select(*sites.columns, "n_keep", is_kept)


def shuffle_and_index(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Assign a contiguous zero-based index to all sites in random order."""
    sites = read_table(spark, data_dir, "sites", "site_id", "label")
    return sampling.with_shuffled_index(sites, "site_id", seed)


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    *,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Split the labelled sites into stratified train and test sets with exact per-class sizes."""
    sites = read_table(spark, data_dir, "sites", "site_id", "label")
    split = sampling.split_classes(
        sites, "site_id", seed, test_share=test_share, balance="none"
    )
    return split.rows.select(
        *sites.columns,
        select_by_label(*split.class_sizes).cast("bigint").alias("class_rows"),
        select_by_label(*split.test_sizes).cast("bigint").alias("class_test_rows"),
        "subset",
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, *, folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Assign the labelled sites to equal-sized folds that preserve class proportions."""
    sites = read_table(spark, data_dir, "sites", "site_id", "label")
    split = sampling.split_classes(
        sites, "site_id", seed, test_share=0, folds=folds, balance="none"
    )
    class_rows = select_by_label(*split.class_sizes).cast("bigint").alias("class_rows")
    return split.rows.select(*sites.columns, class_rows, "fold")


def training_set_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    factors: FactorSet = EXTENDED_FACTORS,
    folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Build a training set by validating, balancing, splitting, encoding and shuffling raw sites.

    Writes `samples` (the train and test rows, identified by `subset`), `feature_names`,
    `class_counts` and `quarantine`. Returns all valid sites, including those dropped by balancing.
    """
    sites = read_sites(spark, data_dir, factors)
    split = sampling.split_classes(
        usable_sites(sites, factors), "site_id", seed, folds=folds
    )
    encoded = split.rows.select(
        "site_id", "label", feature_array(factors), "subset", "fold"
    )
    is_dropped = col("subset") == "dropped"
    shuffled = sampling.with_shuffled_index(
        encoded.filter(~is_dropped), "site_id", seed
    )
    names = create_local_df(
        spark, enumerate(factors.features), "position int, feature string"
    )

    workspace = Workspace(spark, output_dir)
    samples, *_ = run_all_concurrently(
        spark,
        lambda: workspace.write("samples", shuffled),
        lambda: workspace.write("feature_names", names),
        lambda: workspace.write("class_counts", split.class_counts()),
        lambda: workspace.write("quarantine", find_invalid_sites(sites, factors)),
    )
    valid_sites = samples.unionByName(
        encoded.filter(is_dropped), allowMissingColumns=True
    )
    return valid_sites.select(
        "site_id", "label", "features", "subset", "row_no", "fold"
    )
