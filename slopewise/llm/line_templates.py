"""Remove boilerplate lines using templates mined with a fixed-depth parse tree.

As in log parsing (He et al., 2017), tokens containing a digit, `@` or `/` are masked first, and
each line is routed to a leaf by its token count and leading tokens. Within a leaf, a token's support
is the number of distinct lines that contain it at the same position. A token with at most half the
support reached by most tokens in its line is also treated as a variable field. For example, "Posted
by Ann in World News" becomes "Posted by <*> in World News", regardless of input order. Lines whose
template occurs in enough documents are dropped from all of them, so deduplicate documents first.

Lines are split on line feeds and tokens on ASCII whitespace. Blank lines are always kept, and a
line made up entirely of variable tokens only matches itself. Null text stays null. Rows with the
same id and text (including nulls) count as one document, but all are preserved in the output.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from slopewise.llm.rows import iter_encoded_texts, pack_rows, join_decisions
from slopewise.runtime import (
    join_lookup_table,
    get_shuffle_partitions,
    stash_scope,
    checkpoint_to_parquet,
)

WILDCARD = b"<*>"
_FIELD_MARKS = b"0123456789@/"
_TEMPLATE_SCHEMA = "line binary, template binary"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class TemplateSettings:
    """Settings for template mining and boilerplate detection.

    A template keeps at least a `similarity` fraction of its line's tokens, and no fewer than
    `min_kept`. It is boilerplate if it occurs in at least `min_documents` documents. Leaves are
    processed in tasks of about `task_bytes`, and larger leaves are aggregated with a shuffle. This
    affects performance only, not the result.
    """

    leading_tokens: int = 2
    similarity: float = 0.7
    min_kept: int = 4
    min_documents: int = 5
    task_bytes: int = 2 * 2**20

    def __post_init__(self) -> None:
        counts = (
            self.leading_tokens,
            self.min_kept,
            self.min_documents - 1,
            self.task_bytes,
        )
        if min(counts) < 1 or not 0 < self.similarity <= 1:
            raise ValueError(f"invalid settings: {self}")


def drop_template_lines(
    docs: DataFrame,
    settings: TemplateSettings = TemplateSettings(),
    *,
    key: str = "doc_id",
    text: str = "text",
    output: str = "dropped_lines",
) -> DataFrame:
    """Return all documents with boilerplate lines removed from `text`.

    The zero-based numbers of the dropped lines go in column `output`, replacing it if it exists.
    """
    doc_hash = xxhash64(key, text).alias("document")
    with stash_scope(docs.sparkSession) as persist_result:
        boilerplate_lines = _find_boilerplate_lines(
            _parse_lines(docs.select(doc_hash, text), settings), settings
        )
        line_numbers = sort_array(collect_set("line_no")).alias("dropped")
        lines_to_drop = persist_result(
            boilerplate_lines.groupBy("document").agg(line_numbers)
        )

    original_text = col("row")[text]
    joined_docs = join_decisions(
        pack_rows(docs, doc_hash), lines_to_drop, "document", "left"
    )
    joined_docs = joined_docs.withColumn(
        "lines", when(isnotnull("dropped"), split(original_text, "\n"))
    )
    kept_line_numbers = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    cleaned_text = array_join(
        transform(kept_line_numbers, lambda line_no: get("lines", line_no)), "\n"
    )
    row = col("row").withField(f"`{text}`", coalesce(cleaned_text, original_text))
    row = row.withField(f"`{output}`", coalesce("dropped", array().cast("array<int>")))
    return joined_docs.select(row.alias("row")).select("row.*")


def _parse_lines(docs: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return `document`, `line_no`, the masked `line` and its `leaf` for each non-blank line."""
    leading_tokens = settings.leading_tokens
    arrow_type = pa.list_(
        pa.struct({"line_no": pa.int32(), "line": pa.binary(), "leaf": pa.int64()})
    )

    @arrow_udf("array<struct<line_no: int, line: binary, leaf: bigint>>")
    def parse_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                list(_iter_masked_lines(text, leading_tokens))
                for text in iter_encoded_texts(texts)
            ],
            arrow_type,
        )

    return docs.toDF("document", "text").select("document", inline(parse_texts("text")))


def _iter_masked_lines(
    text: bytes, leading_tokens: int
) -> Iterator[tuple[int, bytes, int]]:
    for line_no, line in enumerate(text.split(b"\n")):
        tokens = line.split()
        if _has_field_mark(line) and not all(map(_has_field_mark, tokens)):
            tokens = [WILDCARD if _has_field_mark(token) else token for token in tokens]
        if tokens:
            leaf = xxh64_intdigest(b" ".join(tokens[:leading_tokens]), len(tokens)) >> 1
            yield line_no, b" ".join(tokens), leaf


def _has_field_mark(text: bytes) -> bool:
    return len(text.translate(None, _FIELD_MARKS)) < len(text)


def _find_boilerplate_lines(lines: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return the `document` and `line_no` of each line whose template meets `min_documents`."""
    line_bytes = octet_length("line").alias("bytes")
    hashed_lines = checkpoint_to_parquet(
        lines.select("document", "line_no", "leaf", line_bytes, _hash_column("line"))
    )
    line_templates = _map_lines_to_templates(lines, hashed_lines, settings)
    template = coalesce("template", "line").alias("template")
    occurrences = checkpoint_to_parquet(
        hashed_lines.join(line_templates, "line", "left").select(
            "document", "line_no", template
        )
    )
    doc_frequencies = occurrences.groupBy("template").agg(
        count_distinct("document").alias("n_documents")
    )
    frequent_templates = checkpoint_to_parquet(
        doc_frequencies.filter(col("n_documents") >= settings.min_documents)
    )
    return occurrences.join(frequent_templates, "template", "left_semi")


@contextmanager
def _shuffle_file_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as each query finishes, so only one copy of the lines is on disk."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def _hash_column(name: str) -> Column:
    return xxhash64(name).alias(name)


def _map_lines_to_templates(
    lines: DataFrame, hashed_lines: DataFrame, settings: TemplateSettings
) -> DataFrame:
    """Return the `line` and `template` hashes for each distinct line with a variable field."""

    def extract_small_leaf_templates(table: pa.Table) -> pa.Table:
        is_small_leaf = table["is_large"].is_null()
        templates = _extract_templates(
            *_compute_local_supports(table.filter(is_small_leaf)), settings
        )
        deferred_lines = _deduplicate_lines(table.filter(pc.invert(is_small_leaf)))
        return pa.concat_tables([deferred_lines, templates], promote_options="default")

    def extract_large_leaf_templates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = pc.split_pattern(batch["line"], " ")
            supports = batch["supports"].flatten()
            yield from _extract_templates(
                tokens, supports.to_numpy(), settings
            ).to_batches()

    tasks = _group_leaves_into_tasks(lines, hashed_lines, settings.task_bytes)
    with _shuffle_file_cleanup(lines.sparkSession):
        task_results = checkpoint_to_parquet(
            tasks.applyInArrow(
                extract_small_leaf_templates, f"leaf bigint, {_TEMPLATE_SCHEMA}"
            )
        )
    large_leaf_lines = (
        task_results.filter(isnull("template")).select("leaf", "line").distinct()
    )
    large_leaf_templates = _compute_distributed_supports(
        checkpoint_to_parquet(large_leaf_lines)
    ).mapInArrow(extract_large_leaf_templates, _TEMPLATE_SCHEMA)
    templates = (
        task_results.dropna(subset="template")
        .drop("leaf")
        .unionByName(large_leaf_templates)
    )
    return checkpoint_to_parquet(
        templates.select(_hash_column("line"), _hash_column("template"))
    )


def _group_leaves_into_tasks(
    lines: DataFrame, hashed_lines: DataFrame, task_bytes: int
) -> GroupedData:
    """Group lines into tasks by leaf, distributing oversized (`is_large`) leaves over all tasks."""
    leaf_sizes = checkpoint_to_parquet(
        hashed_lines.groupBy("leaf").agg(F.sum("bytes").alias("bytes"))
    )
    n_tasks = math.ceil((leaf_sizes.agg(F.sum("bytes")).first()[0] or 1) / task_bytes)
    large_leaves = leaf_sizes.filter(col("bytes") > task_bytes).select(
        "leaf", lit(True).alias("is_large")
    )
    partition_key = when(col("is_large"), xxhash64("document", "line_no")).otherwise(
        col("leaf")
    )
    n_partitions = min(n_tasks, get_shuffle_partitions(lines.sparkSession))
    return (
        lines.join(checkpoint_to_parquet(large_leaves), "leaf", "left")
        .select(
            "leaf", "line", "is_large", pmod(partition_key, lit(n_tasks)).alias("task")
        )
        .withColumn("part", (col("task") % n_partitions).cast("int"))
        .repartitionById(n_partitions, "part")
        .groupBy("part", "task")
    )


def _deduplicate_lines(table: pa.Table) -> pa.Table:
    return table.group_by(["leaf", "line"], use_threads=False).aggregate([])


def _compute_local_supports(table: pa.Table) -> tuple[pa.ListArray, np.ndarray]:
    """Return the tokens and support counts of the distinct lines in complete leaves.

    Leaves with only one distinct line are skipped.
    """
    distinct_lines = _deduplicate_lines(table)
    _, leaf_idx, n_lines = np.unique(
        distinct_lines["leaf"], return_inverse=True, return_counts=True
    )
    in_multiline_leaf = n_lines[leaf_idx] > 1
    tokens = pc.split_pattern(
        distinct_lines["line"].combine_chunks().filter(in_multiline_leaf), " "
    )
    leaf_idx = leaf_idx[in_multiline_leaf]
    lengths = tokens.value_lengths().to_numpy()
    starts = lengths.cumsum() - lengths
    # Identify each (leaf, position) pair by its flat token offset in one representative line.
    leaf_start = np.zeros(len(n_lines), np.int64)
    leaf_start[leaf_idx] = starts
    position_ids = np.arange(lengths.sum()) + np.repeat(
        leaf_start[leaf_idx] - starts, lengths
    )
    token_ids = tokens.flatten().dictionary_encode().indices.to_numpy()
    _, pair_idx, counts = np.unique(
        position_ids << 32 | token_ids, return_inverse=True, return_counts=True
    )
    return tokens, counts[pair_idx]


def _compute_distributed_supports(lines: DataFrame) -> DataFrame:
    """Compute token `supports` for distinct lines with a shuffle, so leaves can be of any size."""
    exploded_tokens = posexplode(split(col("line").cast("string"), " ")).alias(
        "place", "token"
    )
    tokens = lines.select(
        "leaf", xxhash64("line").alias("line_hash"), exploded_tokens
    ).select("line_hash", "place", xxhash64("leaf", "place", "token").alias("kind"))
    ordered_supports = sort_array(collect_list(struct("place", "count")))[
        "count"
    ].alias("supports")
    supports_by_line = join_lookup_table(
        tokens, tokens.groupBy("kind").count(), ["kind"]
    ).groupBy("line_hash")
    lines_with_hash = lines.withColumn("line_hash", xxhash64("line"))
    return lines_with_hash.join(
        supports_by_line.agg(ordered_supports), "line_hash"
    ).select("line", "supports")


def _extract_templates(
    tokens: pa.ListArray, supports: np.ndarray, settings: TemplateSettings
) -> pa.Table:
    """Replace low-support tokens with wildcards and return each changed line with its template.

    A token is replaced if it has at most half the support reached by most tokens in its line.
    """
    lengths = tokens.value_lengths().to_numpy()
    line_idx = np.repeat(np.arange(len(lengths)), lengths)
    ends = lengths.cumsum()
    min_constant_tokens = np.maximum(
        np.ceil(settings.similarity * lengths - 1e-9), settings.min_kept
    ).astype(int)
    sorted_supports = np.sort(line_idx << 40 | supports) & (1 << 40) - 1
    is_variable = (
        2 * supports
        <= sorted_supports[ends - np.minimum(min_constant_tokens, lengths)][line_idx]
    )

    is_changed = np.bincount(line_idx[is_variable], minlength=len(lengths)) > 0
    changed_lines = tokens.filter(is_changed)
    masked_tokens = pc.if_else(
        is_variable[is_changed[line_idx]], WILDCARD, changed_lines.flatten()
    )
    templates = pa.ListArray.from_arrays(changed_lines.offsets, masked_tokens)
    columns = (
        pc.binary_join(token_lists, b" ") for token_lists in (changed_lines, templates)
    )
    return pa.table(list(columns), names=["line", "template"])
