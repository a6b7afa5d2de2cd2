"""Approximate nearest-neighbour search by inner product, using one HNSW graph per shard.

Rows are hash-partitioned by id into bounded-size shards, so clusters and frequent vectors cannot
cause skew. Each shard is stored as one index row, with its graph serialised as flat arrays. Queries
run against every shard in blocks, and the per-shard results are merged.

A row is skipped if its id is null, or its vector is null, empty, zero, or contains a null or
non-finite component. A query only matches vectors of the same dimension, and never its own id.
Identical vectors in a shard share a node. Duplicate ids keep their highest score. Scores are
computed in double precision from the original vectors, and ties are broken by the smaller id.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    exists,
    explode,
    forall,
    greatest,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from slopewise.llm.hnsw import NO_NODE, HnswGraph, build_graph, to_scaled_float32
from slopewise.runtime import get_shuffle_partitions, stash_scope, checkpoint_to_parquet
from slopewise.sources.files import escape_glob

QUERIES_PER_BLOCK = 4_096
_DOT_PRODUCT_BATCH_SIZE = 2**21
# A shard's arrays are serialised to bytes using these little-endian dtypes.
_ARRAY_DTYPES = {
    "vectors": "<f8",
    "ids": "<i8",
    "id_starts": "<i8",
    "layer_sizes": "<i8",
    "neighbours": "<i4",
}
_SHARD_SCHEMA = "width int, shard_no bigint, degree bigint, " + ", ".join(
    f"{name} binary" for name in _ARRAY_DTYPES
)

Shard = dict[str, np.ndarray]


@dataclass(frozen=True)
class GraphSettings:
    """Index build settings: at least `min_shards` graphs, each of up to about `shard_rows` rows."""

    degree: int = 16
    build_beam: int = 64
    shard_rows: int = 20_000
    min_shards: int = 8
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            not 2 <= self.degree <= self.build_beam
            or min(self.shard_rows, self.min_shards) < 1
        ):
            raise ValueError(f"invalid settings: {self}")


def write_index(
    df: DataFrame,
    path: str,
    settings: GraphSettings = GraphSettings(),
    *,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Index all valid rows, write one file per shard to a new `path`, and return the index."""

    def index_shard(shard: pa.Table) -> pa.Table:
        arrays = _build_shard(shard["id"].to_numpy(), _to_matrix(shard), settings)
        serialised = {
            name: [arrays[name].astype(dtype).tobytes()]
            for name, dtype in _ARRAY_DTYPES.items()
        }
        shard_key = {name: shard[name][:1] for name in ("width", "shard_no")}
        return pa.table({**shard_key, "degree": [settings.degree], **serialised})

    spark = df.sparkSession
    valid_df = _filter_valid_vectors(df, key, vector)
    n_shards = greatest(
        ceil(F.count("*") / settings.shard_rows), lit(settings.min_shards)
    )
    with stash_scope(spark):
        shard_counts = checkpoint_to_parquet(
            valid_df.groupBy("width").agg(n_shards.alias("n_shards"))
        )
        sharded_df = valid_df.join(shard_counts, "width").withColumn(
            "shard_no", _hash_bucket("n_shards")
        )
        shards = _partition_round_robin(sharded_df, col("shard_no")).groupBy(
            "task", "width", "shard_no"
        )
        writer = shards.applyInArrow(index_shard, _SHARD_SCHEMA).write
        writer.option("maxRecordsPerFile", 1).parquet(path)
    return read_index(spark, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read an index written by `write_index`."""
    return spark.read.schema(_SHARD_SCHEMA).parquet(escape_glob(path))


def nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    count: int,
    beam: int = 128,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    block_rows: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Find the `count` approximate nearest neighbours of each query.

    Returns `query_id`, a 1-based `rank`, `key` and `score`. A larger `beam` improves recall but
    slows the search.
    """

    def search_graph(
        shard: Shard, degree: int, query_vectors: np.ndarray
    ) -> np.ndarray:
        vectors = to_scaled_float32(shard["vectors"])
        graph = HnswGraph(vectors, degree, shard["layer_sizes"], shard["neighbours"])
        return graph.search(query_vectors, max(beam, count + 1))

    return _search_index(
        index,
        _filter_valid_vectors(queries, key, vector),
        search_graph,
        count,
        key,
        block_rows,
    )


def exact_neighbours(
    index: DataFrame,
    queries: DataFrame,
    count: int,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Compute the brute-force ground truth for measuring the `recall` of `nearest_neighbours`."""

    def search_brute_force(
        shard: Shard, degree: int, query_vectors: np.ndarray
    ) -> np.ndarray:
        nodes_by_id = np.argsort(_min_id_per_node(shard))
        vectors = shard["vectors"][nodes_by_id]
        batches = np.array_split(
            query_vectors,
            len(query_vectors) * len(vectors) // _DOT_PRODUCT_BATCH_SIZE + 1,
        )
        rankings = (np.argsort(-batch @ vectors.T, kind="stable") for batch in batches)
        return np.vstack(
            [nodes_by_id[ranking[:, : _shortlist_size(count)]] for ranking in rankings]
        )

    return _search_index(
        index,
        _filter_valid_vectors(queries, key, vector),
        search_brute_force,
        count,
        key,
        QUERIES_PER_BLOCK,
    )


def recall(
    approx_df: DataFrame, exact_df: DataFrame, *, key: str = "vec_id"
) -> float | None:
    """Return the fraction of exact neighbours in `approx_df`, or None if `exact_df` is empty."""
    hits = approx_df.select("query_id", key, lit(1.0).alias("hit"))
    joined_df = exact_df.join(hits, ["query_id", key], "left")
    return joined_df.agg(avg(coalesce("hit", lit(0.0)))).first()[0]


def _filter_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    df = df.select(col(key).cast("bigint").alias("id"), col(vector).alias("vector"))
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    is_valid = isnotnull("id") & is_finite & exists("vector", lambda value: value != 0)
    return df.filter(is_valid).withColumn("width", size("vector"))


def _hash_bucket(n_buckets_col: str) -> Column:
    return pmod(xxhash64("id"), n_buckets_col)


def _partition_round_robin(df: DataFrame, group_index: Column) -> DataFrame:
    """Partition groups round-robin, as they are too few and expensive to balance by hashing."""
    n_partitions = get_shuffle_partitions(df.sparkSession)
    partition_id = pmod(group_index + col("width"), lit(n_partitions)).cast("int")
    return df.withColumn("task", partition_id).repartitionById(n_partitions, "task")


def _group_by_shard_and_block(df: DataFrame) -> GroupedData:
    """Group one side of the cogroup between index shards and query blocks."""
    partitioned_df = _partition_round_robin(
        df, col("shard_no") * col("n_blocks") + col("block_no")
    )
    # Both sides share lineage, so re-alias the columns to avoid ambiguous references.
    aliased_df = partitioned_df.toDF(*partitioned_df.columns)
    return aliased_df.groupBy(*map(col, ("task", "width", "shard_no", "block_no")))


def _to_matrix(table: pa.Table) -> np.ndarray:
    values = table["vector"].combine_chunks().flatten().to_numpy()
    return values.reshape(len(table), -1).astype(np.float64)


def _build_shard(
    ids: np.ndarray, vectors: np.ndarray, settings: GraphSettings
) -> Shard:
    """Build a shard's arrays. Node n's ids start at offset `id_starts[n]`, in ascending order."""
    rng = np.random.default_rng(settings.seed)
    unique_vectors, inverse_indices = np.unique(vectors, axis=0, return_inverse=True)
    order = rng.permutation(len(unique_vectors))
    nodes, ids = np.unique(
        np.stack([np.argsort(order)[inverse_indices.ravel()], ids]), axis=1
    )
    graph = build_graph(
        unique_vectors[order], settings.degree, settings.build_beam, rng
    )
    return {
        "vectors": unique_vectors[order],
        "ids": ids,
        "id_starts": np.searchsorted(nodes, np.arange(len(unique_vectors) + 1)),
        "layer_sizes": graph.layer_sizes,
        "neighbours": graph.neighbours,
    }


def _search_index(
    index: DataFrame,
    queries: DataFrame,
    find_nodes: Callable[[Shard, int, np.ndarray], np.ndarray],
    count: int,
    key: str,
    block_rows: int,
) -> DataFrame:
    def search_shard(query_block: pa.Table, shard_table: pa.Table) -> pa.Table:
        shard = {
            name: np.frombuffer(shard_table[name][0].as_py(), dtype)
            for name, dtype in _ARRAY_DTYPES.items()
        }
        query_vectors = _to_matrix(query_block)
        shard["vectors"] = shard["vectors"].reshape(-1, query_vectors.shape[1])
        nodes = find_nodes(shard, shard_table["degree"][0].as_py(), query_vectors)
        return _select_top_k_rows(
            shard, query_block["id"].to_numpy(), query_vectors, nodes, count
        )

    with stash_scope(index.sparkSession) as persist_result:
        queries = checkpoint_to_parquet(queries.distinct())
        n_blocks = ceil(F.count("*") / block_rows).alias("n_blocks")
        block_counts = checkpoint_to_parquet(queries.groupBy("width").agg(n_blocks))
        query_blocks = queries.join(block_counts, "width").withColumn(
            "block_no", _hash_bucket("n_blocks")
        )
        shard_ids = index.groupBy("width").agg(
            collect_list("shard_no").alias("shard_no")
        )
        shard_ids = checkpoint_to_parquet(shard_ids)
        replicated_queries = query_blocks.join(shard_ids, "width").withColumn(
            "shard_no", explode("shard_no")
        )
        block_ids = sequence(lit(0), col("n_blocks") - 1)
        replicated_shards = index.join(block_counts, "width").withColumn(
            "block_no", explode(block_ids)
        )
        cogrouped = _group_by_shard_and_block(replicated_queries).cogroup(
            _group_by_shard_and_block(replicated_shards)
        )
        candidates = cogrouped.applyInArrow(
            search_shard, "query_id bigint, id bigint, score double"
        )

        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "id")
        )
        top_k_df = candidates.withColumn("rank", rank).filter(col("rank") <= count)
        return persist_result(
            top_k_df.select("query_id", "rank", col("id").alias(key), "score")
        )


def _min_id_per_node(shard: Shard) -> np.ndarray:
    return shard["ids"][shard["id_starts"][:-1]]


def _shortlist_size(count: int) -> int:
    """Return how many nodes to keep for `count` rows, allowing for self-matches and duplicates."""
    return 2 * (count + 1)


def _select_top_k_rows(
    shard: Shard,
    query_ids: np.ndarray,
    query_vectors: np.ndarray,
    nodes: np.ndarray,
    count: int,
) -> pa.Table:
    """Expand candidate `nodes` to row ids and return the top `count` rows for each query."""
    scores = np.stack(
        [(shard["vectors"][column] * query_vectors).sum(axis=1) for column in nodes.T],
        1,
    )
    top_indices = np.lexsort(
        (_min_id_per_node(shard)[nodes], -scores, nodes == NO_NODE)
    )[:, : _shortlist_size(count)]
    nodes, scores = (
        np.take_along_axis(values, top_indices, axis=1) for values in (nodes, scores)
    )
    is_found = nodes != NO_NODE
    query_indices, nodes, scores = (
        np.nonzero(is_found)[0],
        nodes[is_found],
        scores[is_found],
    )

    id_counts = np.minimum(np.diff(shard["id_starts"])[nodes], count + 1)
    offsets = np.repeat(
        shard["id_starts"][nodes] - (id_counts.cumsum() - id_counts), id_counts
    )
    ids = shard["ids"][np.arange(len(offsets)) + offsets]
    query_ids, scores = np.repeat(query_ids[query_indices], id_counts), np.repeat(
        scores, id_counts
    )

    pairs = pa.table({"query_id": query_ids, "id": ids, "score": scores}).filter(
        ids != query_ids
    )
    pairs = pairs.group_by(["query_id", "id"], use_threads=False).aggregate(
        [("score", "max")]
    )
    pairs = pairs.rename_columns({"score_max": "score"}).sort_by(
        [("query_id", "ascending"), ("score", "descending"), ("id", "ascending")]
    )
    sorted_query_ids = pairs["query_id"].to_numpy()
    return pairs.filter(
        np.arange(len(pairs)) - np.searchsorted(sorted_query_ids, sorted_query_ids)
        < count
    )
