"""Build training token files from raw documents: filter, deduplicate, decontaminate, mix, export.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory. All stages
but the last return rows of `docs` unchanged, preserving extra columns. Empty input produces empty
output. See the operator modules for how nulls, ties and duplicate rows are handled.

To persist the results, run `python corpus_pipeline.py build_corpus --data DIR --output DIR`.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from slopewise.cli import run_command
from slopewise.llm.decontamination import drop_contaminated
from slopewise.llm.jobs import (
    DOCUMENT_EVIDENCE,
    END_OF_DOCUMENT,
    SOURCE_WEIGHTS,
    default_tokenizer,
    export_tokens,
    read_corpus_table,
)
from slopewise.llm.language import filter_languages
from slopewise.llm.language_model import UNDETERMINED, train_language_model
from slopewise.llm.mixing import cycled_weights, mix_sources
from slopewise.llm.simhash import drop_near_duplicates
from slopewise.llm.token_files import read_manifest, write_token_files
from slopewise.runtime import create_local_df, spread, stash_scope
from slopewise.sources.files import escape_glob
from slopewise.sources.tables import table_versions
from slopewise.sources.workspace import Workspace

_REPORT = (
    "stage_no int, stage string, n_documents bigint, n_tokens bigint, folder string"
)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the corpus's labelled languages or contain no letters.

    If the corpus has no labelled text to train on, all documents are kept.
    """
    model = train_language_model(read_corpus_table(spark, sf_dir, "documents"))
    if model.languages == (UNDETERMINED,):
        return docs
    return filter_languages(spread(docs, "doc_id"), model, DOCUMENT_EVIDENCE)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(spread(docs, "doc_id"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item or passage. Null and empty texts are kept."""
    return drop_contaminated(
        spread(docs, "doc_id"), read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times so each source's word share matches its weight."""
    return mix_sources(spread(docs, "doc_id"), cycled_weights(SOURCE_WEIGHTS))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows, including duplicates, to token files, then read back and summarize each."""
    return export_tokens(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each result to Parquet for the next stage."""
    return _run_first_stages(spark, sf_dir, len(STAGES))


def build_corpus(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    *,
    tokenizer_path: str | None = None
) -> DataFrame:
    """Build the corpus in `output_dir` and report each stage's output counts and `folder`.

    Each stage's output is persisted as plain Parquet or token files. Restarting an interrupted run
    resumes after the last completed stage, and fails if the input tables have changed.
    """
    workspace = Workspace(spark, output_dir)
    tokenizer_path = tokenizer_path or default_tokenizer()
    input_versions = table_versions(spark, data_dir, "documents", "benchmark")
    workspace.pin_settings(inputs=input_versions, tokenizer=tokenizer_path)
    *selection_stages, (export_name, _) = STAGES

    docs = read_corpus_table(spark, data_dir, "documents")
    report = []
    for name, stage in selection_stages:
        folder = workspace.folder_stage(
            name, partial(_run_stage, stage, docs, data_dir)
        )
        docs = spark.read.parquet(escape_glob(folder))
        report.append((name, docs.count(), None, folder))

    export = partial(
        write_token_files, docs, tokenizer_path=tokenizer_path, end_id=END_OF_DOCUMENT
    )
    folder = workspace.folder_stage(export_name, export)
    totals = (coalesce(F.sum(name), lit(0)) for name in ("n_documents", "n_tokens"))
    report.append(
        (export_name, *read_manifest(spark, folder).agg(*totals).first(), folder)
    )
    return create_local_df(
        spark, ((i, *row) for i, row in enumerate(report, 1)), _REPORT
    ).coalesce(1)


def _run_stage(stage: Stage, docs: DataFrame, data_dir: str, folder: str) -> None:
    with stash_scope(docs.sparkSession):
        stage(docs.sparkSession, docs, data_dir).write.parquet(folder)


def _run_first_stages(spark: SparkSession, sf_dir: str, n_stages: int) -> DataFrame:
    """Run the first `n_stages` stages, checkpoint the result and delete the previous checkpoint."""
    if not n_stages:
        return read_corpus_table(spark, sf_dir, "documents")
    _, stage = STAGES[n_stages - 1]
    with stash_scope(spark) as persist_result:
        return persist_result(
            stage(spark, _run_first_stages(spark, sf_dir, n_stages - 1), sf_dir)
        )


if __name__ == "__main__":
    run_command(
        "corpus_pipeline",
        "From documents to token files.",
        {"build_corpus": build_corpus},
    )
