"""Factor diagnostics: data quality, distribution, coverage and collinearity."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from slopewise.factors import FACTORS, NUMERIC_FACTORS
from slopewise.functions.numeric import is_finite
from slopewise.operators import correlation, validation
from slopewise.operators.correlation import COLLINEAR_R, MAX_VIF
from slopewise.operators.sampling import SEED, split_classes
from slopewise.plans.steps import read_sites
from slopewise.sources.tables import read_table
from slopewise.sources.workspace import Workspace

VARIABLES = (*NUMERIC_FACTORS, "relief")
PERCENTS = (1, 5, 25, 50, 75, 95, 99)


def factor_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values and summary statistics per numeric factor in sites and grid cells."""
    return _describe_sites_and_cells(spark, data_dir, validation.factor_profile)


def approx_factor_quantiles(
    spark: SparkSession, data_dir: str, *, percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Compare the factor distributions of sites and grid cells using approximate percentiles."""
    compute_percentiles = partial(validation.factor_percentiles, percents=percents)
    return _describe_sites_and_cells(spark, data_dir, compute_percentiles)


def factor_frequency_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the landslide frequency ratio per factor decile, as evidence for hazard rules."""
    sites = read_table(spark, data_dir, "sites", "label", *NUMERIC_FACTORS)
    return validation.frequency_ratios(sites)


def map_extrapolation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cells per area whose factors fall outside the range of the valid training sites."""
    cells = read_table(spark, data_dir, "grid_cells", "area_id", *FACTORS)
    training_sites = validation.usable_sites(read_sites(spark, data_dir))
    return validation.extrapolation_counts(cells, training_sites)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of numeric factors and relief over pairwise-complete sites."""
    return correlation.full_matrix(
        read_table(spark, data_dir, "sites", *VARIABLES), VARIABLES
    )


def collinearity_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_r: float = COLLINEAR_R,
    seed: int = SEED,
) -> DataFrame:
    """Correlate the factors and relief over class-balanced sites, and flag collinear pairs.

    Writes `correlations`.
    """
    sites = read_table(spark, data_dir, "sites", "site_id", "label", *VARIABLES)
    balanced_split = split_classes(
        sites.filter(is_finite(*VARIABLES)), "site_id", seed, test_share=0
    )
    is_highly_correlated = coalesce(F.abs("r") >= min_r, lit(False))
    matrix = (
        correlation.full_matrix(balanced_split.kept, VARIABLES)
        .withColumnRenamed("n_pairs", "n_rows")
        .withColumn(
            "is_collinear", is_highly_correlated & (col("factor_a") != col("factor_b"))
        )
    )
    return Workspace(spark, output_dir).write("correlations", matrix)


def collinear_pairs_by_area(
    spark: SparkSession, data_dir: str, *, min_r: float = COLLINEAR_R
) -> DataFrame:
    """List the factor layers that are strongly correlated within a study area's raster."""
    cells = read_table(spark, data_dir, "grid_cells", "area_id", *NUMERIC_FACTORS)
    pairs = correlation.collinear_pairs(cells, NUMERIC_FACTORS, ["area_id"], min_r)
    return pairs.withColumnRenamed("n_pairs", "n_cells")


def collinear_factor_pruning(
    spark: SparkSession, data_dir: str, *, max_vif: float = MAX_VIF
) -> DataFrame:
    """Iteratively drop the variable with the highest VIF until no multicollinearity remains."""
    sites = read_table(spark, data_dir, "sites", *VARIABLES)
    report = correlation.prune_by_vif(sites, VARIABLES, max_vif)
    return report.withColumnRenamed("n_rows", "n_sites")


def _describe_sites_and_cells(
    spark: SparkSession, data_dir: str, describe: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    site_stats, cell_stats = (
        describe(read_table(spark, data_dir, table, *NUMERIC_FACTORS)).select(
            lit(table).alias("origin"), "*"
        )
        for table in ("sites", "grid_cells")
    )
    return site_stats.unionByName(cell_stats)
