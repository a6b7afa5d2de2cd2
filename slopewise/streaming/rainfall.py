"""Streaming jobs for rainfall readings. Each reading replaces a cell's rainfall value."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    min_by,
    struct,
    unix_micros,
    unix_seconds,
    when,
)

from slopewise.factors import FACTORS, NUMERIC_FACTORS
from slopewise.functions.numeric import is_finite
from slopewise.operators.hazard import with_hazard, with_score
from slopewise.operators.ordering import running_totals, with_composite_buckets
from slopewise.operators.revisions import get_latest_records
from slopewise.runtime import (
    join_lookup_table,
    run_all_concurrently,
    checkpoint_to_parquet,
)
from slopewise.sources.store import StoredTable, key_range_predicate
from slopewise.sources.tables import read_stream, read_table
from slopewise.sources.workspace import Workspace
from slopewise.streaming.runner import process_available_batches, deduplicate_stream

_READING_ORDER = ("observed_at", "update_id")


def stream_map_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the map by rescoring each monitored cell with its latest rainfall.

    Each batch is joined to the grid once and compared with the readings stored in `map`, so an
    older reading never overwrites a newer one. Only changed cells are upserted; invalid readings
    are written to `quarantine` with a reason.
    """
    static_factors = [name for name in FACTORS if name != "rainfall"]
    cells = read_table(
        spark, data_dir, "grid_cells", "cell_id", "area_id", *static_factors
    )
    workspace = Workspace(spark, output_dir)
    map_table = workspace.table("map", key=["cell_id"])
    quarantine_table = workspace.table("quarantine", key=["update_id"])
    columns = (
        "cell_id",
        "area_id",
        "update_id",
        "observed_at",
        "rainfall",
        "score",
        "probability",
    )

    def process_batch(batch_df: DataFrame, batch_id: int | None) -> None:
        known_cells = cells.filter(key_range_predicate(batch_df, "cell_id")).withColumn(
            "is_known", lit(True)
        )
        reason = coalesce(
            _reading_validation_error(), when(isnull("is_known"), "cell is unknown")
        )
        validated_df = checkpoint_to_parquet(
            batch_df.join(known_cells, "cell_id", "left").withColumn("reason", reason)
        )
        invalid_df = (
            validated_df.dropna(subset="reason")
            .select(*batch_df.columns, "reason")
            .distinct()
        )
        latest_df = get_latest_records(
            validated_df.filter(isnull("reason")), "cell_id", _READING_ORDER
        )
        if map_table.exists():
            existing_df = map_table.read_matching(batch_df).select(
                "cell_id", _reading_sort_key().alias("mapped")
            )
            is_newer = isnull("mapped") | (_reading_sort_key() > col("mapped"))
            latest_df = latest_df.join(existing_df, "cell_id", "left").filter(is_newer)
        run_all_concurrently(
            spark,
            lambda: quarantine_table.upsert(invalid_df, batch_id),
            lambda: map_table.upsert(with_hazard(latest_df).select(*columns), batch_id),
        )

    readings = read_stream(spark, data_dir, "rain_updates", files_per_batch)
    process_available_batches(readings, workspace, "refresh", process_batch)
    return map_table.read()


def stream_rainfall_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Emit an alert whenever a rainfall reading changes a cell from safe to hazardous.

    Each batch replays its cells from their earliest new reading, so late data can insert, update
    or delete rows in `alerts`. `readings` stores the score before each reading and `last_scores`
    stores each cell's latest score, so readings older than the batch are never read again.
    """
    cells = read_table(spark, data_dir, "grid_cells", "cell_id", *FACTORS)
    cells = with_score(cells.filter(is_finite(*NUMERIC_FACTORS)), name="mapped_score")
    workspace = Workspace(spark, output_dir)
    history_table = workspace.table(
        "readings", key=["update_id"], sorted_by=["second", "update_id"]
    )
    last_scores_table = workspace.table("last_scores", key=["cell_id"])
    alerts_table = workspace.table("alerts", key=["update_id"])

    def process_batch(batch_df: DataFrame, batch_id: int | None) -> None:
        known_cells = cells.filter(key_range_predicate(batch_df, "cell_id")).drop(
            "rainfall"
        )
        scored_df = with_score(batch_df.join(known_cells, "cell_id"))
        scored_df = checkpoint_to_parquet(
            scored_df.select("cell_id", *_READING_ORDER, "mapped_score", "score")
        )
        replayed_df = checkpoint_to_parquet(
            _with_previous_scores(
                _readings_to_replay(scored_df, history_table, last_scores_table)
            )
        )
        was_hazardous = col("previous_score") > 0
        # Write order matters: a retry after an interruption must still see the pre-batch history.
        alerts_table.upsert(
            replayed_df.filter(col("score") > 0), batch_id, delete_if=was_hazardous
        )
        # Parquet stores no statistics for Spark timestamps, so use epoch seconds for data skipping.
        history_table.upsert(
            replayed_df.withColumn("second", unix_seconds("observed_at")), batch_id
        )
        latest_df = get_latest_records(replayed_df, "cell_id", _READING_ORDER)
        last_scores_table.upsert(
            latest_df.select("cell_id", col("score").alias("last_score")), batch_id
        )

    readings = read_stream(spark, data_dir, "rain_updates", files_per_batch)
    valid_df = deduplicate_stream(
        readings.filter(_reading_validation_error().isNull()), "update_id"
    )
    process_available_batches(valid_df, workspace, "alerts", process_batch)
    return alerts_table.read()


def _reading_validation_error() -> Column:
    return when(isnull("observed_at"), "observed_at is missing").when(
        ~is_finite("rainfall"), "rainfall is not finite"
    )


def _reading_sort_key() -> Column:
    return struct(*_READING_ORDER)


def _readings_to_replay(
    new_readings: DataFrame, history_table: StoredTable, last_scores_table: StoredTable
) -> DataFrame:
    """Return each affected cell's readings from its earliest new one on, with the prior score."""
    columns = ("cell_id", *_READING_ORDER, "score")
    if not last_scores_table.exists():
        return new_readings.select(*columns, col("mapped_score").alias("opening_score"))
    start_time = F.min("observed_at").alias("since")
    mapped_score = F.min("mapped_score").alias("mapped_score")
    replay_starts = checkpoint_to_parquet(
        new_readings.groupBy("cell_id").agg(start_time, mapped_score)
    )
    (min_epoch_seconds,) = replay_starts.agg(unix_seconds(F.min("since"))).first()
    recent_history = history_table.read_where(col("second") >= min_epoch_seconds)
    affected_history = recent_history.join(replay_starts, "cell_id").filter(
        col("observed_at") >= col("since")
    )
    affected_history = checkpoint_to_parquet(
        affected_history.select(*columns, "previous_score")
    )

    prior_scores = affected_history.groupBy("cell_id").agg(
        min_by("previous_score", _reading_sort_key()).alias("before")
    )
    initial_scores = (
        replay_starts.join(prior_scores, "cell_id", "left")
        .join(last_scores_table.read_matching(replay_starts), "cell_id", "left")
        .withColumn("opening_score", coalesce("before", "last_score", "mapped_score"))
        .select("cell_id", "opening_score")
    )
    readings = new_readings.select(*columns).union(affected_history.select(*columns))
    return checkpoint_to_parquet(
        join_lookup_table(readings, initial_scores, ["cell_id"])
    )


def _with_previous_scores(readings: DataFrame) -> DataFrame:
    bucketed_df = with_composite_buckets(
        readings, unix_micros("observed_at"), col("update_id")
    )
    previous_score = coalesce("score_previous", "opening_score").alias("previous_score")
    lagged_df = running_totals(
        bucketed_df, ["cell_id"], _READING_ORDER, carry=["score"]
    )
    return lagged_df.select(
        "update_id", "cell_id", "observed_at", previous_score, "score"
    )
