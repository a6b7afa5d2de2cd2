"""Naive Bayes language identification model over hashed byte trigrams of a text's words."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from slopewise.llm.rows import iter_decoded_texts
from slopewise.llm.samples import bounded_sample
from slopewise.runtime import (
    collect_settings,
    spread,
    stash_scope,
    checkpoint_to_parquet,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 250
_BUCKET_BITS = 16
_NGRAM_SIZE = 3
_NGRAM_BATCH_SIZE = 2**16
# Minimum probability mass reserved for out-of-sample trigrams, e.g. from names or other topics.
_FOREIGN_SHARE = 0.2
_NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())
_TO_SPACES = bytes.maketrans(_NON_LETTERS, b" " * len(_NON_LETTERS))


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Log probabilities with a row per trigram bucket and a column per language.

    The last language is `UNDETERMINED`, which has a uniform trigram distribution. It scores
    highest when a text matches none of the other languages.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def likelihoods(self, text: Column | str) -> Column:
        """Return per-language likelihoods normalised to sum to 1; null if `text` has no letters."""
        log_probs = self.log_probabilities

        @arrow_udf("array<double>")
        def text_likelihoods(texts: pa.Array) -> pa.Array:
            results = [
                _likelihoods(log_probs, _trigrams(text))
                for text in iter_decoded_texts(texts)
            ]
            return pa.array(results, pa.list_(pa.float64()))

        return text_likelihoods(text)


def train_language_model(
    labelled_docs: DataFrame,
    *,
    text: str = "text",
    language: str = "lang",
    sample_rows: int = 10_000,
) -> LanguageModel:
    """Train a model on a hash-based sample of about `sample_rows` labelled texts.

    Rows with a missing text or label are ignored, and duplicates count once. If no rows remain,
    the model contains only `UNDETERMINED`.
    """
    examples = labelled_docs.select(
        col(language).alias("language"), col(text).alias("text")
    )
    examples = examples.filter(col("language") != UNDETERMINED)
    with stash_scope(labelled_docs.sparkSession):
        sample = checkpoint_to_parquet(bounded_sample(examples, sample_rows).dropna())
        labels = collect_settings(
            sample.select("language").distinct(), MAX_LANGUAGES, "languages"
        )
        languages = sorted(label for (label,) in labels)
        partial_counts = spread(sample, "text").mapInArrow(
            _count_trigrams, "language string, bucket bigint, n bigint"
        )
        totals = (
            partial_counts.groupBy("language", "bucket")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )

    counts = np.zeros((1 << _BUCKET_BITS, len(languages) + 1))
    language_to_column = {name: column for column, name in enumerate(languages)}
    columns = np.array(
        [language_to_column[name] for name in totals["language"].to_pylist()], int
    )
    counts[totals["bucket"].to_numpy(), columns] = totals["n"].to_numpy()
    # Witten-Bell smoothing: weight unseen trigrams by the number of distinct trigrams observed.
    n_total = counts.sum(axis=0)
    n_distinct = np.maximum((counts > 0).sum(axis=0), 1)
    unseen_mass = np.maximum(n_distinct / (n_total + n_distinct), _FOREIGN_SHARE)
    smoothed_probs = (1 - unseen_mass) * counts / np.maximum(
        n_total, 1
    ) + unseen_mass / len(counts)
    return LanguageModel(
        (*languages, UNDETERMINED), np.log(smoothed_probs).astype(np.float32)
    )


def _trigrams(text: str) -> np.ndarray:
    words = text.lower().encode().translate(_TO_SPACES).split()
    byte_values = np.frombuffer(b" %b " % b" ".join(words), np.uint8).astype(np.uint32)
    trigrams = byte_values[:-2] << 16 | byte_values[1:-1] << 8 | byte_values[2:]
    return trigrams * np.uint32(0x9E3779B1) >> 32 - _BUCKET_BITS


def _likelihoods(log_probs: np.ndarray, buckets: np.ndarray) -> np.ndarray | None:
    if not len(buckets):
        return None
    scores = np.zeros(log_probs.shape[1])
    for start in range(0, len(buckets), _NGRAM_BATCH_SIZE):
        batch_log_probs = log_probs.take(
            buckets[start : start + _NGRAM_BATCH_SIZE], axis=0
        )
        scores += np.ones(len(batch_log_probs), np.float32) @ batch_log_probs
    # Rescale because overlapping trigrams count every byte three times.
    odds = np.exp((scores - scores.max()) / _NGRAM_SIZE)
    return odds / odds.sum()


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = {}
    for batch in batches:
        texts = iter_decoded_texts(batch["text"])
        for language, text in zip(batch["language"].to_pylist(), texts, strict=True):
            if language not in counts:
                counts[language] = np.zeros(1 << _BUCKET_BITS, np.int64)
            np.add.at(counts[language], _trigrams(text), 1)
    for language, bucket_counts in counts.items():
        buckets = np.flatnonzero(bucket_counts)
        labels = pa.repeat(language, len(buckets))
        yield pa.record_batch(
            {"language": labels, "bucket": buckets, "n": bucket_counts[buckets]}
        )
