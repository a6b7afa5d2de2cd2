"""Test sharding against a reference implementation that splits hash buckets recursively."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from slopewise.llm import jobs
from slopewise.llm.sharding import (
    assign_shards,
    build_directory,
    lookup_rows_by_key,
    text_bytes,
    write_shards,
)
from slopewise.runtime import create_local_df
from tests.llm.corpus import (
    documents,
    normalise_row_order,
    edge_case_documents,
    edge_case_rows,
    read_table_rows,
)
from tests.support import get_final_plan

SIZES_SCHEMA = "doc_id bigint, size bigint"


def reference_shards(rows, max_bytes, prefix=""):
    if len(rows) < 2 or sum(row.size for row in rows) <= max_bytes:
        return {row.doc_id: f"b{prefix}" for row in rows}
    shards = {}
    for child_prefix in (prefix + "0", prefix + "1"):
        child_rows = [
            row for row in rows if f"{row.hash % 2**64:064b}".startswith(child_prefix)
        ]
        shards |= reference_shards(child_rows, max_bytes, child_prefix)
    return shards


@pytest.mark.parametrize(
    "max_bytes, is_deep", [(10**9, False), (20_000, False), (1_500, True)]
)
def test_only_oversized_buckets_split(spark, max_bytes, is_deep):
    rng = random.Random(0)
    sizes = [
        5_000,
        1_500,
        1_501,
        *(int(rng.lognormvariate(4, 1.2)) for _ in range(800)),
    ]
    sizes_df = create_local_df(spark, enumerate(sizes), SIZES_SCHEMA).withColumn(
        "hash", xxhash64("doc_id")
    )
    actual = assign_shards(sizes_df.repartition(5), col("size"), max_bytes).collect()
    assert {row.doc_id: row.shard for row in actual} == reference_shards(
        actual, max_bytes
    )
    assert len(actual) == len(sizes)
    assert (
        len(build_directory(sizes_df, col("size"), max_bytes, "doc_id").pages) > 1
    ) == is_deep


def test_hot_key_overflow_shards_respect_size_limit(spark):
    rows = [(None if n % 3 == 0 else n, n % 70) for n in range(900)] + [
        (None, 5_000)
    ] * 2
    actual = assign_shards(
        create_local_df(spark, rows, SIZES_SCHEMA), col("size"), 1_000
    ).collect()
    shard_bytes = Counter()
    row_counts = Counter(row.shard for row in actual)
    for row in actual:
        shard_bytes[row.shard] += row.size
    assert normalise_row_order(row[:2] for row in actual) == normalise_row_order(rows)
    assert all(
        total <= 1_000 or row_counts[shard] == 1 for shard, total in shard_bytes.items()
    )


def test_writes_one_file_per_shard(spark, medium_dir, tmp_path):
    result_df = jobs.document_shards(
        spark, medium_dir, str(tmp_path), max_bytes=200_000
    )
    sizes = [
        (r["doc_id"], len(r["text"].encode()))
        for r in read_table_rows(medium_dir, "documents")
    ]
    shard_bytes = dict(result_df.groupBy("shard").sum("n_bytes").collect())
    assert sorted(result_df.select("doc_id", "n_bytes").collect()) == sorted(sizes)
    assert max(shard_bytes.values()) <= 200_000
    assert len(list(tmp_path.glob("shards/shard=b*/*.parquet"))) == len(shard_bytes)


def test_key_lookup_reads_only_matching_shards(spark, tmp_path):
    rows = [(n, 10) for n in range(-20, 20)] + [(None, 60)] * 5
    sharded_df = write_shards(
        create_local_df(spark, rows, SIZES_SCHEMA), f"{tmp_path}/all", col("size"), 100
    )
    for doc_id in (-3, 7, None, 99):
        matches = lookup_rows_by_key(sharded_df, doc_id).collect()
        assert [row[:2] for row in matches] == [row for row in rows if row[0] == doc_id]

    matches = lookup_rows_by_key(sharded_df, 7).collect()
    # Corrupt the other shards so the lookup fails if it opens any of them.
    for file in tmp_path.glob("all/*/*.parquet"):
        if file.parent.name != f"shard={matches[0].shard}":
            file.write_bytes(b"broken")
    assert lookup_rows_by_key(sharded_df, 7).collect() == matches


def test_writes_all_edge_case_rows_without_python_udfs(spark, tmp_path):
    docs = edge_case_documents(spark).withColumn("shard", lit(7))
    written_rows = write_shards(
        docs, str(tmp_path / "odd"), text_bytes(), 1_000
    ).collect()
    row_counts = Counter(row.shard for row in written_rows)
    assert normalise_row_order(row[:5] for row in written_rows) == normalise_row_order(
        edge_case_rows()
    )
    assert [
        row_counts[row.shard] for row in written_rows if len(row.text or "") > 1_000
    ] == [1, 1]
    assert "Python" not in get_final_plan(assign_shards(docs, text_bytes(), 1_000))


def test_empty_table_produces_no_shards(spark, tmp_path):
    assert write_shards(
        documents(spark, []), str(tmp_path / "none"), text_bytes(), 10
    ).isEmpty()
