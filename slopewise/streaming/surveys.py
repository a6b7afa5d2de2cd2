"""Streaming jobs for site revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least

from slopewise.factors import NUMERIC_FACTORS
from slopewise.functions.labels import CLASS_COUNTS, is_labelled
from slopewise.operators import correlation
from slopewise.operators.hazard import score_valid_rows
from slopewise.operators.revisions import VERSION_ORDER, is_active, get_latest_records
from slopewise.operators.validation import missing_factor_reason
from slopewise.sources.tables import read_stream
from slopewise.sources.workspace import Workspace
from slopewise.streaming.runner import (
    process_available_batches,
    increment_totals,
    deduplicate_stream,
)


def stream_site_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score each incoming survey exactly once with the eight-factor rule.

    Appends scores to `site_scores` and incomplete surveys to `quarantine`. Returns `site_scores`.
    """
    workspace = Workspace(spark, output_dir)
    scores_table = workspace.table("site_scores")
    quarantine_table = workspace.table("quarantine")
    columns = (
        "revision_id",
        "site_id",
        "surveyed_at",
        "score",
        "probability",
        "prediction",
    )

    def process_batch(batch_df: DataFrame, batch_id: int | None) -> None:
        scores_table.append(score_valid_rows(batch_df).select(*columns), batch_id)
        validated_df = batch_df.withColumn(
            "reason", missing_factor_reason(NUMERIC_FACTORS)
        )
        quarantine_table.append(validated_df.dropna(subset="reason"), batch_id)

    process_available_batches(
        _read_distinct_surveys(spark, data_dir, files_per_batch),
        workspace,
        "site_scores",
        process_batch,
    )
    return scores_table.read()


def stream_class_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update class counts per area as sites are revised, moved and withdrawn.

    Streaming state holds each site's latest revision. For each site in a batch, the previously
    counted revision (`counted_sites`) is retracted and the latest one is added, so only the
    affected areas are updated in `class_counts`.
    """
    workspace = Workspace(spark, output_dir)
    sites_table = workspace.table("counted_sites", key=["site_id"])
    counts_table = workspace.table("class_counts", key=["area_id"])

    def compute_count_deltas(revisions: DataFrame, sign: int) -> DataFrame:
        valid_df = revisions.filter(is_active() & is_labelled()).dropna(
            subset="area_id"
        )
        label = col("label").cast("bigint")
        return valid_df.select(
            "area_id",
            (sign * (1 - label)).alias("n_safe"),
            (sign * label).alias("n_landslide"),
        )

    def process_batch(batch_df: DataFrame, batch_id: int | None) -> None:
        deltas = compute_count_deltas(batch_df, +1)
        if sites_table.exists():
            deltas = deltas.unionByName(
                compute_count_deltas(sites_table.read_matching(batch_df), -1)
            )
        totals = increment_totals(counts_table, deltas)
        # Write the counts first: a retry must still see the pre-batch state of the sites.
        counts_table.upsert(
            totals.withColumn("n_balanced", 2 * least(*CLASS_COUNTS)),
            batch_id,
            delete_if=greatest(*CLASS_COUNTS) == 0,
        )
        sites_table.upsert(batch_df, batch_id)

    revisions = read_stream(spark, data_dir, "site_revisions", files_per_batch).select(
        "site_id", *VERSION_ORDER, "area_id", "label", "withdrawn"
    )
    latest_df = get_latest_records(revisions, "site_id", VERSION_ORDER)
    process_available_batches(
        latest_df, workspace, "class_counts", process_batch, "update"
    )
    return counts_table.read()


def stream_factor_correlation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain pairwise factor correlations over incoming surveys in `correlations`."""
    workspace = Workspace(spark, output_dir)
    correlations_table = workspace.table("correlations")
    pairs = correlation.distinct_pairs(NUMERIC_FACTORS)

    def process_batch(batch_df: DataFrame, batch_id: int | None) -> None:
        correlations_table.replace(correlation.name_pairs(batch_df, pairs), batch_id)

    surveys = _read_distinct_surveys(spark, data_dir, files_per_batch)
    running_correlations = correlation.pair_correlations(surveys, pairs)
    process_available_batches(
        running_correlations, workspace, "correlations", process_batch, "complete"
    )
    return correlations_table.read()


def _read_distinct_surveys(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    """Read the revision stream, excluding withdrawals and deduplicating by `revision_id`."""
    revisions = read_stream(spark, data_dir, "site_revisions", files_per_batch)
    return deduplicate_stream(revisions.filter(is_active()), "revision_id")
