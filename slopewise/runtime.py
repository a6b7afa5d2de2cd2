"""Spark session setup and execution helpers shared by the operators."""

import pickle
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import Context, ContextVar, copy_context
from functools import partial

import pyarrow as pa
from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slopewise.sources.files import Folder

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Speeds up short Python tasks. Workers that exit when idle then log a harmless broken pipe.
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
_SCOPE_FOLDER: ContextVar[str | None] = ContextVar("stash_scope", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. Jobs also run in any other classic session."""
    builder = SparkSession.builder.appName("slopewise")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    A local session without one gets a temporary folder; a cluster without one is an error.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="slopewise-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` as Parquet, which is compact and gives the planner accurate size stats.

    A small checkpointed side of a join is therefore broadcast before the other side is shuffled.
    Within a `stash_scope`, the checkpoint is deleted when the scope exits.
    """
    return _materialise_parquet(_SCOPE_FOLDER.get(), rows)


@contextmanager
def stash_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the Parquet checkpoints created in a `with` block when it exits.

    Yields a function that checkpoints a result in the enclosing scope so it outlives the block.
    """
    checkpoint_in_outer_scope = partial(_materialise_parquet, _SCOPE_FOLDER.get())
    with Folder(spark, shared_folder(spark)).scratch() as folder:
        token = _SCOPE_FOLDER.set(folder)
        try:
            yield checkpoint_in_outer_scope
        finally:
            _SCOPE_FOLDER.reset(token)


def _materialise_parquet(folder: str | None, rows: DataFrame) -> DataFrame:
    path = f"{folder or shared_folder(rows.sparkSession)}/slopewise-stash-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently[T](
    spark: SparkSession, actions: Sequence[Callable[[], T]], at_once: int
) -> Iterator[T]:
    """Run independent Spark actions, up to `at_once` at a time, and yield their results in order.

    If one fails, actions that have already started finish before its error is raised.
    """
    with ThreadPoolExecutor(at_once) as pool:
        thread_targets = [
            inheritable_thread_target(spark)(action) for action in actions
        ]
        yield from pool.map(
            Context.run, [copy_context() for _ in actions], thread_targets
        )


def run_all_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently, one per thread, and return their results."""
    return list(run_concurrently(spark, actions, len(actions)))


def broadcast_with_class[T](spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast an object of bounded size with its class definition, which executors may lack."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def core_count(spark: SparkSession) -> int:
    """Return the number of tasks the session can run concurrently (its default parallelism)."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of partitions to use for a large shuffle."""
    return max(core_count(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))


def spread(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a small scan by `key` so that expensive per-row work uses every core.

    A scan that already has enough partitions is returned as is, so large inputs are never shuffled.
    """
    n_cores = core_count(rows.sparkSession)
    return (
        rows
        if rows.rdd.getNumPartitions() >= n_cores
        else rows.repartition(n_cores, key)
    )


def coalesce_for_sketching(rows: DataFrame) -> DataFrame:
    """Coalesce a large scan's partitions to bound the number of sketches to merge."""
    return rows.coalesce(get_shuffle_partitions(rows.sparkSession))


def join_lookup_table(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, whose join keys may be skewed, to a lookup table with few rows per key.

    Adaptive query execution broadcasts `lookup_df` if it is small, and otherwise splits the skewed
    partitions of `rows`. Splitting requires both sides to come directly from a shuffle, which an
    aggregate on the join key does not; the rebalance hint adds that shuffle to `lookup_df`.
    """
    return rows.join(lookup_df.hint("rebalance"), list(on), how)


def collect_settings(
    settings_df: DataFrame, max_rows: int, table_name: str
) -> list[Row]:
    """Collect a settings table to the driver, raising if it is too large to compile into a plan."""
    rows = settings_df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{table_name} has more than {max_rows} rows")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from tuples as a local relation, readable without Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
