"""Jobs that encode and derive model features."""

from pyspark.sql import DataFrame, SparkSession

from slopewise.factors import FACTORS, NUMERIC_FACTORS
from slopewise.functions.labels import is_labelled
from slopewise.functions.numeric import finite_or_null, linear, round_score
from slopewise.operators.encoding import align_features, encode, learn_vocabulary
from slopewise.sources.tables import read_table
from slopewise.sources.workspace import Workspace


def lithology_one_hot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode each site's lithology, keeping every observed category.

    Writes `vocabulary`, so that the same encoding can be applied to other tables.
    """
    sites = read_table(spark, data_dir, "sites", "site_id", "lithology")
    vocabulary = Workspace(spark, output_dir).write(
        "vocabulary", learn_vocabulary(sites)
    )
    return encode(sites, vocabulary).select(
        "site_id", "lithology", "level_no", "indicators"
    )


def aligned_cell_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each grid cell's feature vector using the labelled sites' feature order and vocabulary.

    Writes `vocabulary`, which names the one-hot indicators at the end of the vector.
    """
    sites = read_table(spark, data_dir, "sites", "lithology", "label").filter(
        is_labelled()
    )
    cells = read_table(spark, data_dir, "grid_cells", "cell_id", *FACTORS)
    vocabulary = Workspace(spark, output_dir).write(
        "vocabulary", learn_vocabulary(sites)
    )
    aligned = align_features(cells, NUMERIC_FACTORS, vocabulary)
    return aligned.select("cell_id", "features", "is_unseen")


def derived_relief(
    spark: SparkSession, data_dir: str, *, intercept: float = 0.0, gradient: float = 2.0
) -> DataFrame:
    """Derive relief linearly from slope, and compute the residual (measured minus derived)."""
    sites = read_table(spark, data_dir, "sites", "site_id", "slope", "relief")
    residual = round_score(finite_or_null("relief") - finite_or_null("derived_relief"))
    derived = sites.withColumn("derived_relief", linear("slope", gradient, intercept))
    return derived.select("site_id", "derived_relief", residual.alias("residual"))
