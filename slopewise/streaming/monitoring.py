"""Streaming aggregations over incoming raster cells and model scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    floor,
    try_divide,
    unix_micros,
)

from slopewise.functions.labels import accuracy, kappa
from slopewise.operators.metrics import confusion_counts
from slopewise.plans.steps import CELL_POSITION_COLS, load_stored_model
from slopewise.sources.tables import read_stream
from slopewise.sources.workspace import Workspace
from slopewise.streaming.runner import process_available_batches, increment_totals

_MICROS_PER_DAY = 24 * 60 * 60 * 10**6
_CELL_COUNTS = ("n_cells", "n_scored", "n_hazardous")


def stream_cell_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score incoming raster cells with the stored model and maintain running totals per area.

    Appends every cell to `map` and upserts the affected areas into `area_totals`.
    """
    workspace = Workspace(spark, output_dir)
    map_table = workspace.area_map("map")
    totals_table = workspace.table("area_totals", key=["area_id"])

    def process_batch(batch_df: DataFrame, batch_id: int | None) -> None:
        map_table.append(batch_df, batch_id)
        batch_totals = batch_df.groupBy("area_id").agg(
            count("*").alias("n_cells"),
            count("probability").alias("n_scored"),
            count_if(col("prediction") == 1).alias("n_hazardous"),
            F.sum("probability").alias("probability_sum"),
        )
        totals_table.upsert(increment_totals(totals_table, batch_totals), batch_id)

    cells = read_stream(spark, data_dir, "grid_cells", files_per_batch)
    scored_df = load_stored_model(spark, data_dir).score(cells)
    process_available_batches(
        scored_df.select(*CELL_POSITION_COLS, "probability", "prediction"),
        workspace,
        "map",
        process_batch,
    )
    mean_probability = try_divide("probability_sum", "n_scored").alias(
        "mean_probability"
    )
    return totals_table.read().select("area_id", *_CELL_COUNTS, mean_probability)


def stream_daily_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Monitor each model's confusion counts, accuracy and kappa per UTC day as scores arrive.

    Late-arriving scores update their event date. Changed days are upserted into `daily_metrics`.
    """
    workspace = Workspace(spark, output_dir)
    metrics_table = workspace.table("daily_metrics", key=["candidate_id", "score_date"])
    utc_day = date_from_unix_date(floor(unix_micros("scored_at") / _MICROS_PER_DAY))
    scores = read_stream(spark, data_dir, "holdout_scores", files_per_batch)
    counts = confusion_counts(
        scores.withColumn("score_date", utc_day), metrics_table.key
    )
    process_available_batches(
        counts.select("*", accuracy(), kappa()),
        workspace,
        "days",
        metrics_table.upsert,
        "update",
    )
    return metrics_table.read()
