"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018).

Each iteration merges every node into its minimum neighbour under a random ordering, which removes a
constant fraction of the nodes regardless of graph topology. Neighbours are aggregated rather than
collected into lists, so nodes may have any degree.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from slopewise.runtime import stash_scope, checkpoint_to_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each `node` in the edges `(a, b)` a `component`, identified by one of its nodes."""
    with stash_scope(edges.sparkSession) as persist_result:
        edges, mappings = checkpoint_to_parquet(_normalize_edges(edges)), []
        while not mappings or not edges.isEmpty():
            mappings.append(
                checkpoint_to_parquet(_find_min_neighbours(edges, seed=len(mappings)))
            )
            edges = checkpoint_to_parquet(
                _normalize_edges(_contract_edges(edges, mappings[-1]))
            )
        return persist_result(reduce(_compose_mappings, reversed(mappings)))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.filter(col("a") != col("b")).select(*endpoints).distinct()


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str):
        return xxhash64(lit(seed), node_col)

    min_node = when(hash_node("a") < hash_node("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_node.alias("first")
    )
    return candidates.groupBy("node").agg(
        min_by("first", hash_node("first")).alias("component")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = edges.join(mapping.withColumnRenamed("node", endpoint), endpoint)
        edges = edges.drop(endpoint).withColumnRenamed("component", endpoint)
    return edges


def _compose_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    joined = earlier.join(later.toDF("component", "final"), "component", "left")
    return joined.select("node", coalesce("final", "component").alias("component"))
