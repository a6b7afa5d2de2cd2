"""Helpers for joining per-row decisions back to a corpus and iterating over Arrow text batches."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct


def row_key(*parts: Column | str) -> Column:
    """Build a null-safe composite join key as a struct column named `key`."""
    columns = (col(part) if isinstance(part, str) else part for part in parts)
    return struct(
        *(column.alias(f"part_{i}") for i, column in enumerate(columns))
    ).alias("key")


def pack_rows(df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Nest all columns in a `row` struct, so their names cannot collide with `extra_cols`."""
    return df.select(struct("*").alias("row"), *extra_cols)


def join_decisions(df: DataFrame, decisions: DataFrame, on: str, how: str) -> DataFrame:
    """Join corpus rows to a decision table that covers a large fraction of them.

    The table grows with the corpus, so it is never broadcast. A shuffle hash join avoids sorting
    the texts.
    """
    return df.join(decisions.hint("shuffle_hash"), on, how)


def exclude_keys(df: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows whose `row_key` is not in `excluded_keys`."""
    return pack_rows(df, key).join(excluded_keys, "key", "left_anti").select("row.*")


def iter_encoded_texts(texts: pa.Array) -> Iterator[bytes]:
    """Iterate over a batch of texts as UTF-8 bytes, treating null as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def iter_decoded_texts(texts: pa.Array) -> Iterator[str]:
    """Iterate over a batch as strings, treating null as empty and replacing invalid UTF-8."""
    return (text.decode(errors="replace") for text in iter_encoded_texts(texts))
