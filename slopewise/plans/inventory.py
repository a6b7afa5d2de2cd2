"""Jobs that ingest, inspect and update the site inventory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, least, lit, struct, try_divide

from slopewise.factors import FACTORS, INDICATOR_PREFIX, NUMERIC_FACTORS, ROCK_TYPES
from slopewise.functions.features import clean_factors, rock_indicator
from slopewise.functions.labels import class_count_aggs
from slopewise.operators.revisions import merge_revisions
from slopewise.runtime import run_all_concurrently, stash_scope, checkpoint_to_parquet
from slopewise.sources.survey_files import parse_lines, read_lines
from slopewise.sources.tables import read_table
from slopewise.sources.workspace import Workspace


def factor_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the sites as a typed factor table, normalising missing numeric values to null.

    Writes `factor_table` and returns the stored table.
    """
    sites = read_table(spark, data_dir, "sites", "site_id", *FACTORS, "label")
    cleaned_sites = sites.select("site_id", *clean_factors(), "label")
    return Workspace(spark, output_dir).write("factor_table", cleaned_sites)


def site_preview(spark: SparkSession, data_dir: str, *, count: int = 5) -> DataFrame:
    """Return the first `count` sites by id, with lithology as text and as one-hot indicators."""
    sites = read_table(spark, data_dir, "sites", "site_id", *FACTORS, "label")
    indicators = (
        rock_indicator(r).alias(INDICATOR_PREFIX + r.lower()) for r in ROCK_TYPES
    )
    preview = sites.orderBy("site_id").limit(count)
    return preview.select("site_id", *clean_factors(), "label", *indicators)


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count safe, landslide and unlabelled sites before and after class balancing."""
    sites = read_table(spark, data_dir, "sites", "label")
    n_safe = col("n_safe")
    n_landslide = col("n_landslide")
    total = col("total")
    counts_by_class = {
        "safe": (n_safe, least(n_safe, n_landslide)),
        "landslide": (n_landslide, least(n_safe, n_landslide)),
        "unlabelled": (total - n_safe - n_landslide, lit(0).cast("bigint")),
    }
    class_structs = (
        struct(
            lit(name).alias("class_name"),
            n_before.alias("n_before"),
            try_divide(n_before, total).alias("share"),
            n_after.alias("n_after"),
        )
        for name, (n_before, n_after) in counts_by_class.items()
    )
    counts = sites.agg(*class_count_aggs(), F.count("*").alias("total"))
    return counts.select(inline(array(*class_structs)))


def landslide_site_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    label: int = 1,
    factors: Sequence[str] = NUMERIC_FACTORS,
) -> DataFrame:
    """Extract the sites of one class (landslides by default) with the selected factors."""
    sites = read_table(
        spark, data_dir, "sites", "site_id", "area_id", *factors, "label"
    )
    matching_sites = sites.filter(col("label") == label)
    return matching_sites.select("site_id", "area_id", *clean_factors(factors))


def union_site_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the sites and their revisions by column name, without deduplicating."""

    def read_with_origin(table: str, factors: Sequence[str]) -> DataFrame:
        df = read_table(spark, data_dir, table, "site_id", *factors, "label")
        origin = lit(table).alias("origin")
        return df.select(origin, "site_id", *clean_factors(factors), "label")

    revisions = read_with_origin("site_revisions", FACTORS)
    return read_with_origin("sites", (*FACTORS, "relief")).unionByName(
        revisions, allowMissingColumns=True
    )


def site_revision_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge site revisions (updates, inserts and deletes) into the inventory.

    Keeps the entire most recently surveyed record for each site. The result atomically replaces
    the `merged_sites` table, so the previous version stays readable until the write commits.
    """
    merged = merge_revisions(
        read_table(spark, data_dir, "sites"),
        read_table(spark, data_dir, "site_revisions"),
    )
    columns = (
        "site_id",
        "revision_id",
        "outcome",
        "area_id",
        "surveyed_at",
        *FACTORS,
        "label",
    )
    return Workspace(spark, output_dir).write("merged_sites", merged.select(*columns))


def site_file_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    text_folder: str | None = None,
) -> DataFrame:
    """Ingest survey files into one typed table, quarantining invalid lines.

    Reads from `text_folder` if given, otherwise from the `site_lines` table. Writes valid rows to
    `ingested_sites` and invalid lines to `quarantine`. Re-ingesting a file replaces all of its
    earlier rows in both tables. Returns every ingested line with its status.
    """
    workspace = Workspace(spark, output_dir)
    key_cols = ["file_id"]
    sites_table = workspace.table("ingested_sites", key_cols)
    quarantine_table = workspace.table("quarantine", key_cols)
    with stash_scope(spark):
        if text_folder:
            lines = read_lines(spark, text_folder)
        else:
            lines = read_table(spark, data_dir, "site_lines")
        parsed = checkpoint_to_parquet(parse_lines(lines))
        file_ids = lines.select(key_cols)
        is_valid = col("status") == "ok"
        rejected = parsed.filter(~is_valid).select(
            "file_id", "line_no", "status", "line_text"
        )
        run_all_concurrently(
            spark,
            lambda: sites_table.replace_keys(
                file_ids, parsed.filter(is_valid).drop("line_text")
            ),
            lambda: quarantine_table.replace_keys(file_ids, rejected),
        )
    return sites_table.read().unionByName(
        quarantine_table.read().drop("line_text"), allowMissingColumns=True
    )
