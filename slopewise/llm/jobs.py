"""Jobs that run each corpus operator on a full table with production settings.

The data directory contains the following tables, each stored as `<table>.parquet`:

- `documents`: `doc_id`, `text`, `lang` (the language, if known) and `source`
- `pages`: raw web pages with `page_id`, `url` and `html`
- `benchmark`: test items that must be excluded from training, with `item_id` and `text`
- `embeddings`: `vec_id` and `embedding`

Jobs that write files use `output_dir`, which defaults to a new subdirectory of the shared directory.
"""

import os
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    substring_index,
    transform,
)

from slopewise.llm.decontamination import EditMatching, find_benchmark_matches
from slopewise.llm.language import Evidence, FusionSettings, identify_languages
from slopewise.llm.language_model import train_language_model
from slopewise.llm.line_templates import TemplateSettings, drop_template_lines
from slopewise.llm.mixing import MixSettings, cycled_weights, plan_mix
from slopewise.llm.neighbours import GraphSettings, nearest_neighbours, write_index
from slopewise.llm.randomness import labelled_samples, train_randomness_model
from slopewise.llm.secret_scan import PATTERNS, find_secrets
from slopewise.llm.sharding import text_bytes, write_shards
from slopewise.llm.simhash import SimHashSettings, near_duplicate_groups
from slopewise.llm.token_files import read_token_files, write_token_files
from slopewise.llm.url_filter import ALLOW, BLOCK, classify_urls, create_rule_table
from slopewise.runtime import spread
from slopewise.sources.files import escape_glob
from slopewise.sources.workspace import Workspace

SHARD_BYTES = 16 * 2**20
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
# Default URL rules as (verdict, host and path prefix) pairs.
URL_RULES = (
    (ALLOW, "com/"),
    (BLOCK, "example.com/en/"),
    (ALLOW, "www.example.com/en/"),
    (BLOCK, "net/es/"),
    (BLOCK, "net/fr/"),
)
# Documents have no markup or URL, so the source is used as the host.
DOCUMENT_EVIDENCE = Evidence(text="text", host="source")


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{table}.parquet"))


def default_tokenizer() -> str:
    """Return the path to `TOKENIZER_FILE` in the directory set by the `TOKENIZER_DIR` env var."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def document_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Write documents to `shards` of at most `max_bytes` of text and return their assignments."""
    docs = read_corpus_table(spark, data_dir, "documents")
    shards_dir = f"{Workspace(spark, output_dir).path}/shards"
    sharded_docs = write_shards(docs, shards_dir, text_bytes(), max_bytes)
    depth = (length(substring_index("shard", "-", 1)) - 1).alias("local_depth")
    return sharded_docs.select("doc_id", "shard", depth, text_bytes().alias("n_bytes"))


def near_duplicates(
    spark: SparkSession, data_dir: str, *, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(_read_documents(spark, data_dir), settings)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def url_verdicts(
    spark: SparkSession, data_dir: str, *, rules: Iterable[tuple[str, str]] = URL_RULES
) -> DataFrame:
    """Allow or block each page by its longest matching URL rule. Unmatched URLs are allowed."""
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages"), create_rule_table(spark, rules)
    )


def benchmark_leaks(
    spark: SparkSession, data_dir: str, *, settings: EditMatching = EditMatching()
) -> DataFrame:
    """Return one row per matching document and benchmark item, with the position of the match."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_benchmark_matches(_read_documents(spark, data_dir), benchmark, settings)


def texts_without_boilerplate(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Remove lines with recurring templates; return the cleaned text and dropped line numbers."""
    return drop_template_lines(
        _read_documents(spark, data_dir).select("doc_id", "text"), settings
    )


def token_digests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Export all documents to `tokens` and return a summary of each; see `export_tokens`."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return export_tokens(docs, output_dir, tokenizer_path)


def export_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_path: str | None = None
) -> DataFrame:
    """Write token files, and read back each document's `start`, `n_tokens` and `ids_crc32`."""
    tokens_dir = f"{Workspace(docs.sparkSession, output_dir).path}/tokens"
    write_token_files(
        docs, tokens_dir, tokenizer_path or default_tokenizer(), END_OF_DOCUMENT
    )
    tokenized_docs = read_token_files(docs.sparkSession, tokens_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def embedding_neighbours(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    count: int = 20,
    query_every: int = 20,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Write an `index` of all embeddings and query it for each id divisible by `query_every`."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    index = write_index(
        embeddings, f"{Workspace(spark, output_dir).path}/index", settings
    )
    return nearest_neighbours(
        index, embeddings.filter(col("vec_id") % query_every == 0), count
    )


def corpus_languages(
    spark: SparkSession, data_dir: str, *, settings: FusionSettings = FusionSettings()
) -> DataFrame:
    """Train on the labelled documents, then identify the language of every page and document.

    Each output row has either a `doc_id` or a `page_id`.
    """
    docs = _read_documents(spark, data_dir)
    pages = spread(read_corpus_table(spark, data_dir, "pages"), "page_id")
    model = train_language_model(docs)
    doc_predictions = identify_languages(docs, model, DOCUMENT_EVIDENCE, settings)
    page_predictions = identify_languages(
        pages, model, Evidence.of_page(), settings, key="page_id"
    )
    predictions = doc_predictions.unionByName(
        page_predictions, allowMissingColumns=True
    )
    return predictions.select(
        "doc_id", "page_id", "language", "confidence", "is_accepted"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as `spans` of `kind:start:end`, without exposing the values.

    Pattern-matched spans are also counted by kind and hashed into `base_sha256`.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    scanned_docs = find_secrets(docs, train_randomness_model(labelled_samples(docs)))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return scanned_docs.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """Plan a data mix, assigning `weights` to the sources in round-robin order."""
    plan = plan_mix(_read_documents(spark, data_dir), cycled_weights(weights), settings)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_corpus_table(spark, data_dir, "documents"), "doc_id")
