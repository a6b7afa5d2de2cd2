"""Shared streaming helpers: micro-batch processing, deduplication and incremental aggregation."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.runtime import (
    shared_folder,
    create_local_df,
    stash_scope,
    checkpoint_to_parquet,
)
from slopewise.sources.files import Folder
from slopewise.sources.store import StoredTable
from slopewise.sources.workspace import Workspace


def process_available_batches(
    stream: DataFrame,
    workspace: Workspace,
    checkpoint_name: str,
    handler: Callable[[DataFrame, int | None], object],
    output_mode: str = "append",
) -> None:
    """Call `handler(batch_df, batch_id)` for each batch not yet committed to the named checkpoint.

    The last batch is replayed after an interruption, so `handler` must pass the batch ID to every
    write. If no file has ever arrived, it is called once with no rows or ID to create its tables.
    """
    spark = workspace.spark
    checkpoint_dir = f"{workspace.path}/_checkpoints/{checkpoint_name}"

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialise the batch so its stateful operators run exactly once. Reading it back gives
        # the handler a DataFrame of known size in the job's session, where AQE is enabled.
        with Folder(spark, shared_folder(spark)).scratch() as temp_dir, stash_scope(
            spark
        ):
            batch_df.write.parquet(f"{temp_dir}/batch")
            handler(
                spark.read.schema(batch_df.schema).parquet(f"{temp_dir}/batch"),
                batch_id,
            )

    query = (
        stream.writeStream.foreachBatch(run_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not any(Folder(spark, checkpoint_dir).last_names("commits/[0-9]*")):
        handler(create_local_df(spark, [], stream.schema.toDDL()), None)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by an integer `key`. With no watermark, all keys are kept in state.

    Streaming deduplication has no map-side step, so each Arrow batch is deduplicated before the
    shuffle. Otherwise a hot key would overload a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key], return_index=True)[1])

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def increment_totals(totals_table: StoredTable, deltas: DataFrame) -> DataFrame:
    """Return the stored totals plus the summed non-key columns for each key in `deltas`."""
    sum_exprs = [
        F.sum(name).alias(name)
        for name in deltas.columns
        if name not in totals_table.key
    ]
    if totals_table.exists():
        deltas = checkpoint_to_parquet(deltas.groupBy(totals_table.key).agg(*sum_exprs))
        deltas = deltas.unionByName(
            totals_table.read_matching(deltas).select(deltas.columns)
        )
    return deltas.groupBy(totals_table.key).agg(*sum_exprs)
