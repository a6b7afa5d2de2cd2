"""Shard rows by extendible hashing (Fagin et al., 1979), using only built-in Spark functions.

Each shard corresponds to a bit prefix of the key's hash. Starting from the empty prefix, a bucket
splits on the next bit only if it exceeds the byte limit. As a corpus grows, a document therefore
moves only if its own shard splits.

The directory maps each slot (a fixed-depth prefix) to its shard. Slots that are still too large get
an additional directory page, so a few deep buckets do not double the whole directory. A single
aggregation determines all the splits in a page.

Null keys are hashed like any other key, and a null size counts as 0. A row above the limit gets its
own shard. Rows with the same key cannot be split by hash, so if their total size exceeds the limit
they go into overflow shards, whose number depends on the input partitioning.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    greatest,
    left,
    length,
    lit,
    lpad,
    min_by,
    octet_length,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    substring_index,
    xxhash64,
)

from slopewise.llm.rows import pack_rows
from slopewise.runtime import join_lookup_table, stash_scope, checkpoint_to_parquet
from slopewise.sources.files import escape_glob

_HASH_BITS = 64
# Extra bits of depth per page, beyond what its largest bucket would need if evenly distributed.
_SPARE_BITS = 4


@dataclass(frozen=True)
class ShardDirectory:
    """Directory pages keyed by depth, each with `slot`, `shard` and `overflows` columns.

    A shard's name is `b` followed by its hash prefix, such as `b011`.
    """

    pages: dict[int, DataFrame]

    def locate(self, df: DataFrame, key_hash: Column) -> DataFrame:
        """Add the directory `entry` for `key_hash`, or null if its slot was empty at build time."""
        for depth, page in self.pages.items():
            entries = page.select(
                "slot", struct("shard", "overflows").alias(f"entry_{depth}")
            )
            df = df.withColumn("slot", _hash_slot(key_hash, depth)).join(
                entries, "slot", "left"
            )
        entry_cols = [f"entry_{depth}" for depth in self.pages]
        return df.withColumn("entry", coalesce(*entry_cols)).drop("slot", *entry_cols)

    def overflows(self) -> bool:
        """Return whether any key has multiple rows whose total size exceeds the byte limit."""
        return any(
            not page.filter("overflows").isEmpty() for page in self.pages.values()
        )


def text_bytes(text: Column | str = "text") -> Column:
    """Return the UTF-8 byte length of a text, or 0 for null."""
    return _non_negative_size(octet_length(text))


def build_directory(
    df: DataFrame, size: Column, max_bytes: int, key: str
) -> ShardDirectory:
    """Split buckets until each has a total `size` within `max_bytes` or holds a single key."""
    if max_bytes < 1:
        raise ValueError("the byte limit must be positive")
    with stash_scope(df.sparkSession) as persist_result:
        pending_df = checkpoint_to_parquet(
            df.select(
                xxhash64(key).alias("hash"), _non_negative_size(size).alias("bytes")
            )
        )
        largest_bucket_bytes = pending_df.agg(F.sum("bytes")).first()[0] or 0
        pages, depth = {}, 0
        while largest_bucket_bytes is not None:
            min_depth = depth
            depth = min(
                _HASH_BITS,
                depth + (largest_bucket_bytes // max_bytes).bit_length() + _SPARE_BITS,
            )
            pending_df = pending_df.withColumn("slot", _hash_slot(col("hash"), depth))
            slot_stats = checkpoint_to_parquet(
                pending_df.groupBy("slot").agg(
                    F.sum("bytes").alias("bytes"),
                    count("*").alias("n_rows"),
                    F.min("hash").alias("low"),
                    F.max("hash").alias("high"),
                )
            )
            pages[depth] = persist_result(
                _build_directory_page(slot_stats, min_depth, depth, max_bytes)
            )
            pending_df = pending_df.join(pages[depth], "slot", "left_anti")
            largest_bucket_bytes = (
                slot_stats.join(pages[depth], "slot", "left_anti")
                .agg(F.max("bytes"))
                .first()[0]
            )
    return ShardDirectory(pages)


def assign_shards(
    df: DataFrame,
    size: Column,
    max_bytes: int,
    *,
    key: str = "doc_id",
    output: str = "shard",
) -> DataFrame:
    """Add or replace the `output` column with each row's shard name."""
    directory = build_directory(df, size, max_bytes, key)
    packed_df = pack_rows(
        df, xxhash64(key).alias("hash"), _non_negative_size(size).alias("bytes")
    )
    assigned_df = directory.locate(packed_df, col("hash")).select(
        "row", "bytes", "entry.*"
    )
    if directory.overflows():
        overflow_df = _assign_overflow_shards(
            assigned_df.filter("overflows"), max_bytes
        )
        assigned_df = assigned_df.filter("NOT overflows").unionByName(overflow_df)
    row_with_shard = col("row").withField(f"`{output}`", col("shard"))
    return assigned_df.select(row_with_shard.alias("row")).select("row.*")


def write_shards(
    df: DataFrame, path: str, size: Column, max_bytes: int, *, key: str = "doc_id"
) -> DataFrame:
    """Write one Parquet file per shard under `path/shard=NAME` and return the data read back."""
    sharded_df = assign_shards(df, size, max_bytes, key=key)
    sharded_df.repartition("shard").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return df.sparkSession.read.schema(sharded_df.schema).parquet(escape_glob(path))


def lookup_rows_by_key(
    sharded_df: DataFrame, value: object, *, key: str = "doc_id"
) -> DataFrame:
    """Return the rows of a `write_shards` dataset whose `key` equals `value` (null-safe).

    Shard names encode the directory, so partition pruning reads only the shards whose prefix
    matches the value's hash.
    """
    lookup_key = lit(value).cast(sharded_df.schema[key].dataType)
    hash_bits = concat(lit("b"), lpad(F.bin(xxhash64(lookup_key)), _HASH_BITS, "0"))
    matches_prefix = hash_bits.startswith(substring_index("shard", "-", 1))
    return sharded_df.filter(matches_prefix & col(key).eqNullSafe(lookup_key))


def _non_negative_size(size: Column) -> Column:
    return greatest(size.cast("bigint"), lit(0))


def _hash_slot(key_hash: Column, depth: int) -> Column:
    return shiftrightunsigned(key_hash, _HASH_BITS - depth)


def _build_directory_page(
    slot_stats: DataFrame, min_depth: int, depth: int, max_bytes: int
) -> DataFrame:
    """Map each slot to its shallowest bucket that fits within `max_bytes` or cannot be split."""
    prefix = left(lpad(F.bin("slot"), depth, "0"), col("local_depth"))
    depths = explode(sequence(lit(min_depth), lit(depth)))
    slot_prefixes = slot_stats.withColumn("local_depth", depths).withColumn(
        "shard", concat(lit("b"), prefix)
    )
    is_within_limit = F.sum("bytes") <= max_bytes
    has_one_key = F.min("low") == F.max("high")
    buckets = slot_prefixes.groupBy("shard").agg(
        (is_within_limit | has_one_key).alias("is_final"),
        (~is_within_limit & (F.sum("n_rows") > 1)).alias("overflows"),
    )
    candidate_shards = join_lookup_table(
        slot_prefixes, buckets.filter("is_final"), ["shard"]
    )
    return candidate_shards.groupBy("slot").agg(
        *(min_by(name, "local_depth").alias(name) for name in ("shard", "overflows"))
    )


def _assign_overflow_shards(df: DataFrame, max_bytes: int) -> DataFrame:
    """Split a hot key's rows by input partition and size class, so no single task gets them all."""
    size_class = length(F.bin(greatest(col("bytes") - 1, lit(0))))
    salted_df = df.withColumns({"part": spark_partition_id(), "size_class": size_class})
    row_number = F.row_number().over(
        Window.partitionBy("shard", "part", "size_class").orderBy("bytes")
    )
    rows_per_shard = greatest(floor(max_bytes / F.pow(2.0, "size_class")), lit(1))
    shard_name = concat_ws(
        "-", "shard", "part", "size_class", floor((row_number - 1) / rows_per_shard)
    )
    return salted_df.withColumn("shard", shard_name).select(df.columns)
