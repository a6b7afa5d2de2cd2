"""Test HNSW nearest-neighbour search against brute-force inner product search."""

import numpy as np
import pytest

from slopewise.llm import jobs
from slopewise.llm.hnsw import NO_NODE, build_graph
from slopewise.llm.neighbours import (
    GraphSettings,
    exact_neighbours,
    nearest_neighbours,
    recall,
    write_index,
)
from slopewise.runtime import create_local_df
from tests.llm.corpus import read_table_rows, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_neighbours(
    vectors: np.ndarray, query_ids: range, k: int
) -> dict[tuple[int, int], float]:
    top_scores = {}
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        ranked_ids = [
            n for n in np.argsort(-scores, kind="stable").tolist() if n != query_id
        ]
        top_scores |= {(query_id, n): scores[n] for n in ranked_ids[:k]}
    return top_scores


def make_vectors(shape: str, size: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(size, 32))
    if shape == "clustered":
        vectors[::2] = (
            0.05 * vectors[::2] + rng.normal(size=(4, 32))[np.arange(size // 2) % 4]
        )
    elif shape == "uneven":
        vectors *= rng.lognormal(0, 0.7, size=(size, 1))
    return vectors[rng.permutation(size)]


@pytest.mark.parametrize("shape", ["even", "clustered", "uneven"])
def test_single_graph_has_high_recall(shape):
    vectors = make_vectors(shape, 3_200)
    queries = vectors[:200]
    indexed_vectors = vectors[200:]
    graph = build_graph(indexed_vectors, 16, 64, np.random.default_rng(1))
    exact = np.argsort(-queries @ indexed_vectors.T)[:, :10]
    approx = graph.search(queries, 128)[:, :10]
    assert (exact[:, :, None] == approx[:, None, :]).any(axis=2).mean() > 0.95
    assert len(graph.layer_sizes) > 2
    for level, size in enumerate(graph.layer_sizes):
        for node, links in enumerate(graph.layer(level).tolist()):
            links = [link for link in links if link != NO_NODE]
            assert (
                node not in links
                and len(set(links)) == len(links)
                and max([0, *links]) < size
            )


def test_job_meets_recall_target_with_exact_scores(spark, medium_dir):
    rows = sorted(
        (row["vec_id"], row["embedding"])
        for row in read_table_rows(medium_dir, "embeddings")
    )
    exact = brute_force_neighbours(
        np.array([vector for _, vector in rows]), range(0, len(rows), 20), 20
    )
    approx = sorted(jobs.embedding_neighbours(spark, medium_dir).collect())
    hits = [row for row in approx if (row.query_id, row.vec_id) in exact]
    assert len(approx) == len(exact) and len(hits) >= 0.95 * len(exact)
    assert all(row.score == exact[row.query_id, row.vec_id] for row in hits)
    assert approx == sorted(
        approx, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )


def test_duplicate_vectors_break_ties_by_id_across_shards_and_blocks(spark, tmp_path):
    vectors = make_vectors("even", 1_500).astype(np.float32).astype(float)
    vectors[::3] = vectors[0]
    embeddings_df = create_local_df(
        spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA
    )
    index = write_index(
        embeddings_df,
        str(tmp_path / "index"),
        GraphSettings(shard_rows=500, min_shards=1),
    )
    queries_df = embeddings_df.filter("vec_id % 50 = 0")
    approx_df = nearest_neighbours(index, queries_df, 5, block_rows=8)
    exact_df = exact_neighbours(index, queries_df, 5)
    assert index.count() == 3
    expected = brute_force_neighbours(vectors, range(0, 1_500, 50), 5)
    assert {
        (row.query_id, row.vec_id): row.score for row in exact_df.collect()
    } == expected
    assert recall(approx_df, exact_df) > 0.97
    assert [row.vec_id for row in sorted(approx_df.collect())[:5]] == [3, 6, 9, 12, 15]


@pytest.mark.parametrize("search", [exact_neighbours, nearest_neighbours])
def test_distinct_vectors_with_equal_scores_break_ties_by_id(spark, tmp_path, search):
    rows = [(0, [1.0, 0.0]), *((n, [1.0, n / 128]) for n in range(1, 30))]
    embeddings_df = create_local_df(spark, rows, EMBEDDINGS_SCHEMA)
    index = write_index(
        embeddings_df, str(tmp_path / "index"), GraphSettings(min_shards=1)
    )
    actual = sorted(search(index, embeddings_df.filter("vec_id = 0"), 3).collect())
    assert [row.vec_id for row in actual] == [1, 2, 3]


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark, tmp_path
):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [(1, [1.0, 0.0]), (2, [-2.0, 1.0]), (2, [-2.0, 1.0]), (3, [2.0**100, 0.0])]
    rows += [
        (None, [1.0, 1.0]),
        (4, [1.0, 1.0, 1.0]),
        *enumerate(invalid_vectors, start=10),
    ]
    embeddings_df = with_conflicting_columns(
        create_local_df(spark, rows, EMBEDDINGS_SCHEMA)
    )
    index = write_index(
        embeddings_df, str(tmp_path / "index"), GraphSettings(min_shards=2)
    )
    actual = nearest_neighbours(
        index, embeddings_df.filter("vec_id IS DISTINCT FROM 3"), 20
    ).collect()
    expected = [
        (1, 1, 3, 2.0**100),
        (1, 2, 2, -2.0),
        (2, 1, 1, -2.0),
        (2, 2, 3, -(2.0**101)),
    ]
    assert sorted(actual) == expected


def test_empty_index_or_queries_return_no_neighbours(spark, tmp_path):
    embeddings_df = create_local_df(spark, [(1, [1.0]), (2, [2.0])], EMBEDDINGS_SCHEMA)
    empty_df = embeddings_df.limit(0)
    assert nearest_neighbours(
        write_index(empty_df, str(tmp_path / "none")), embeddings_df, 3
    ).isEmpty()
    assert nearest_neighbours(
        write_index(embeddings_df, str(tmp_path / "some")), empty_df, 3
    ).isEmpty()
