"""Near-duplicate detection with SimHash (Charikar, 2002), using Golay-code keys for bucketing.

Identical fingerprints are deduplicated before any join, so exact duplicates cost one row. Distinct
fingerprints are bucketed by their fuzzy keys, and candidate pairs are verified by Hamming distance.
No match is lost: a bucket too large to self-join is resolved with finer-grained keys.

Texts are split into words on ASCII whitespace, with A-Z lowercased. A null or blank text has
fingerprint 0, which is matched like any other. Repeated rows are treated as duplicates. A null id
is never the id of a group that has a non-null id.
"""

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    lit,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from slopewise.llm.components import connected_components
from slopewise.llm.golay import MAX_DISTANCE, bit_patterns, fuzzy_keys
from slopewise.llm.rows import iter_encoded_texts, pack_rows, row_key, join_decisions
from slopewise.models.blocks import list_column
from slopewise.runtime import stash_scope, checkpoint_to_parquet

_VOTE_BATCH_SIZE = 2**16 - 1


@dataclass(frozen=True)
class SimHashSettings:
    """Fingerprinting and matching settings. `bucket_rows` affects performance, not the result."""

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42
    bucket_rows: int = 64

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance <= MAX_DISTANCE:
            raise ValueError(f"invalid settings: {self}")


def fingerprint(
    text: Column | str, settings: SimHashSettings = SimHashSettings()
) -> Column:
    """Compute a text's 64-bit SimHash: the bits set in more than half of its word shingle hashes."""
    shingle_words = settings.shingle_words
    seed = settings.seed

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(t, shingle_words, seed) for t in iter_encoded_texts(texts)],
            pa.int64(),
        )

    return simhash(text)


def near_duplicate_groups(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each document's `key`, `fingerprint` and `component_id` (its group's smallest id)."""
    with stash_scope(docs.sparkSession) as checkpoint_result:
        members = _assign_components(docs, settings, key, text)
        return checkpoint_result(
            members.select(col("id").alias(key), "fingerprint", "component_id")
        )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per group, chosen by smallest id and then smallest text hash."""
    with stash_scope(docs.sparkSession) as checkpoint_result:
        members = _assign_components(docs, settings, key, text)
        min_id_members = members.filter(col("id").eqNullSafe(col("component_id")))
        representatives = min_id_members.groupBy("component", "id").agg(
            F.min("text_hash").alias("text_hash"), (count("*") > 1).alias("is_repeated")
        )
        keys_to_keep = checkpoint_result(
            representatives.select(row_key("id", "text_hash"), "is_repeated")
        )
    keyed_docs = pack_rows(docs, row_key(key, xxhash64(text)))
    deduplicated = join_decisions(keyed_docs, keys_to_keep, "key", "left_semi")
    if not keys_to_keep.filter("is_repeated").isEmpty():
        deduplicated = deduplicated.dropDuplicates(["key"])
    return deduplicated.select("row.*")


def find_fingerprint_edges(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return enough edges `(a, b)` to connect all fingerprints within `max_distance` of each other."""
    max_distance = settings.max_distance

    @arrow_udf("array<bigint>")
    def golay_keys(values: pa.Array) -> pa.Array:
        return list_column(fuzzy_keys(values.to_numpy(), max_distance))

    bucket = explode(array_distinct(golay_keys("fingerprint"))).alias("bucket")
    bucketed = checkpoint_to_parquet(fingerprints.select("fingerprint", bucket))
    bucket_sizes = checkpoint_to_parquet(
        bucketed.groupBy("bucket").count().filter("count > 1")
    )
    candidates = checkpoint_to_parquet(bucketed.join(bucket_sizes, "bucket"))

    is_large_bucket = col("count") > settings.bucket_rows
    small_bucket_rows = candidates.filter(~is_large_bucket).select(
        "bucket", "fingerprint"
    )
    is_within_distance = bit_count(col("a").bitwiseXOR(col("b"))) <= max_distance
    pairs = small_bucket_rows.toDF("bucket", "a").join(
        small_bucket_rows.toDF("bucket", "b"), "bucket"
    )
    verified_edges = pairs.filter((col("a") < col("b")) & is_within_distance).select(
        "a", "b"
    )
    large_bucket_fingerprints = (
        candidates.filter(is_large_bucket).select("fingerprint").distinct()
    )
    return verified_edges.unionByName(
        _find_edges_via_midpoints(large_bucket_fingerprints, max_distance)
    )


def _fingerprint(text: bytes, shingle_words: int, seed: int) -> int:
    words = text.lower().split()
    shifted = (words[start:] for start in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), "<u8")
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * votes > len(hashes)).view("<i8").item()


def _find_edges_via_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Find edges between fingerprints that share a Hamming midpoint, without Golay decoding.

    Few fingerprints can share a midpoint (65 at distance two), and each is linked to just one of
    them, so the cost stays linear however dense a group of near-duplicates is.
    """
    radius = max_distance // 2
    flip_masks = np.array(bit_patterns(64, max_distance - radius), np.uint64).view(
        np.int64
    )
    with_masks = fingerprints.select(
        col("fingerprint").alias("a"), explode(lit(flip_masks))
    )
    representative = F.min(when(bit_count("col") <= radius, col("a")))
    midpoint_window = Window.partitionBy(col("a").bitwiseXOR(col("col")))
    return with_masks.select(
        "a", representative.over(midpoint_window).alias("b")
    ).filter(col("a") != col("b"))


def _assign_components(
    docs: DataFrame, settings: SimHashSettings, key: str, text: str
) -> DataFrame:
    """Return each document's `id`, `text_hash`, `fingerprint`, `component` and `component_id`."""
    doc_fingerprints = checkpoint_to_parquet(
        docs.select(
            col(key).alias("id"),
            xxhash64(text).alias("text_hash"),
            fingerprint(text, settings).alias("fingerprint"),
        )
    )
    unique_fingerprints = checkpoint_to_parquet(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    )
    components = connected_components(
        find_fingerprint_edges(unique_fingerprints, settings)
    )
    components = components.withColumnRenamed("node", "fingerprint")
    members = components.join(unique_fingerprints, "fingerprint")
    min_ids = checkpoint_to_parquet(
        members.groupBy("component").agg(F.min("first_id").alias("least_id"))
    )
    assignments = unique_fingerprints.join(
        components.join(min_ids, "component"), "fingerprint", "left"
    ).select(
        "fingerprint",
        coalesce("component", "fingerprint").alias("component"),
        coalesce("least_id", "first_id").alias("component_id"),
    )
    return doc_fingerprints.join(checkpoint_to_parquet(assignments), "fingerprint")
