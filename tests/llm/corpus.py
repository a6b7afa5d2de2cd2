"""Small test corpora and helpers. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from slopewise.runtime import create_local_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names that the operators use internally.
CONFLICTING_COLS = (
    "key row id size hash bytes slot entry fingerprint component count copies target host"
    " declared language document line lines dropped matches hex rule verdict vector width"
).split()


def random_text(seed: int, n_words: int) -> str:
    """Generate a deterministic word sequence that is unlikely to repeat across seeds."""
    choose = random.Random(seed).choice
    syllables = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeiou"]
    return " ".join(choose(syllables) + choose(syllables) for _ in range(n_words))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of English documents from a single source, with IDs starting at 0."""
    rows = (
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    )
    return create_local_df(spark, rows, DOCUMENTS_SCHEMA)


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, blank and long texts, and duplicate rows and IDs."""
    return [
        (1, random_text(1, 40), "en", "web", 199),
        (1, random_text(1, 40), "en", "web", 199),
        (1, random_text(2, 40), "en", "news", None),
        (None, random_text(3, 30), None, None, 149),
        (None, None, None, None, None),
        (4, None, "en", "web", None),
        (5, "", "de", "", 0),
        (6, " \t\r\n\x0b\x0c", "fr", "web", 6),
        (7, "One", "en", "Web", 3),
        (8, "Two  WORDS", "en", "wéb", 10),
        (
            9,
            "ÉTÉ été 東京 😀 a\x00b\x1cc <|endoftext|> it's é İ ΟΔΟΣ",
            "fr",
            "web",
            48,
        ),
        (-10, random_text(4, 150_000), "en", "books", 749_999),
        (2**63 - 1, "x" * 20_000, "es", "books", 20_000),
    ]


def edge_case_documents(spark: SparkSession) -> DataFrame:
    """Return `edge_case_rows` as a multi-partition DataFrame with `CONFLICTING_COLS` added."""
    return with_conflicting_columns(
        create_local_df(spark, edge_case_rows(), DOCUMENTS_SCHEMA)
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant column for each name in `CONFLICTING_COLS`, plus one with a dotted name."""
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in (*CONFLICTING_COLS, "a.b"))
    )


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read all rows of an input table as dictionaries."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def normalise_row_order(rows: Iterable[Sequence]) -> list[tuple]:
    """Return rows as sorted tuples for order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)


def reference_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to its connected component, computed by merging sets."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components
