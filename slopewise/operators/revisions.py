"""Site versioning: inventory rows, re-surveys and withdrawals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, lit, max_by, struct, when

from slopewise.functions.features import clean_factors

# The latest survey takes precedence. Nulls sort first, so on equal timestamps a revision
# supersedes the inventory row.
VERSION_ORDER = ("surveyed_at", "revision_id")


def is_active() -> Column:
    """True unless the row marks its site as withdrawn."""
    return ~col("withdrawn").eqNullSafe(True)


def to_site_versions(df: DataFrame) -> DataFrame:
    """Convert inventory rows or revisions to one schema; inventory rows get a null `revision_id`."""
    if "revision_id" not in df.columns:
        df = df.withColumns(
            {"revision_id": lit(None).cast("bigint"), "withdrawn": lit(False)}
        )
    return df.select(
        "site_id",
        "revision_id",
        "area_id",
        "surveyed_at",
        "withdrawn",
        *clean_factors(),
        "label"
    )


def get_latest_records(
    df: DataFrame, key: str, order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each key's latest record by `order_by`, plus any `aggregates` over all its rows.

    Using an aggregation reduces hot keys before the shuffle and also works on streaming DataFrames.
    """
    latest = max_by(struct(*df.columns), struct(*order_by)).alias("_last")
    # Wrapping the key in a struct forces a separate shuffle, so an upstream join can still split
    # skewed keys.
    aggregated = df.groupBy(struct(key).alias("_key")).agg(latest, *aggregates)
    return aggregated.select("_last.*", "*").drop("_key", "_last")


def merge_revisions(sites: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert `revisions` into `sites`, dropping withdrawn sites and adding the merge `outcome`."""
    is_original = col("revision_id").isNull()
    versions = to_site_versions(sites).unionByName(to_site_versions(revisions))
    current = get_latest_records(
        versions, "site_id", VERSION_ORDER, bool_or(is_original).alias("is_known")
    )
    outcome = (
        when(is_original, "kept").when(col("is_known"), "updated").otherwise("inserted")
    )
    return (
        current.filter(is_active())
        .withColumn("outcome", outcome)
        .drop("is_known", "withdrawn")
    )
