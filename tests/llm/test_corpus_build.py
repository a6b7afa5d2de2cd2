"""Tests for building a corpus in an output directory and for the corpus jobs CLI."""

from pathlib import Path

import pytest

import corpus_pipeline
from slopewise import cli
from slopewise.llm.__main__ import main
from slopewise.llm.token_files import read_token_files
from slopewise.runtime import create_local_df
from slopewise.sources.workspace import Workspace
from tests.llm.corpus import documents, normalise_row_order, read_table_rows


def test_interrupted_build_resumes_and_matches_full_run(
    spark, small_dir, tmp_path, monkeypatch
):
    def fail_after_partial_write(docs, folder, **_):
        Path(folder).mkdir(parents=True)
        # Simulate a truncated token file.
        Path(folder, "tokens-0000000-00000.bin").write_bytes(b"cut short")
        raise InterruptedError

    with monkeypatch.context() as interrupt_patch, pytest.raises(InterruptedError):
        interrupt_patch.setattr(
            corpus_pipeline, "write_token_files", fail_after_partial_write
        )
        corpus_pipeline.build_corpus(spark, small_dir, str(tmp_path))

    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    with monkeypatch.context() as resume_patch:
        failing_stages = [
            (name, lambda *_: pytest.fail("a finished stage ran again"))
            for name in stage_names
        ]
        resume_patch.setattr(corpus_pipeline, "STAGES", failing_stages)
        report = sorted(
            corpus_pipeline.build_corpus(spark, small_dir, str(tmp_path)).collect()
        )

    expected = corpus_pipeline.run(spark, small_dir).collect()
    stored_df = read_token_files(spark, report[-1].folder)
    digests = stored_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids)"
    ).collect()
    assert normalise_row_order(digests) == normalise_row_order(expected)
    assert [row.stage for row in report] == stage_names
    assert report[-2].n_documents == report[-1].n_documents == len(expected)
    assert report[-1].n_tokens == sum(row.n_tokens for row in expected)


def test_builds_empty_corpus_and_rejects_changed_input(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "output")
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    benchmark = create_local_df(spark, [], "item_id bigint, text string")
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    report = corpus_pipeline.build_corpus(spark, data_dir, output_dir).collect()
    assert [row.n_documents for row in report] == [0] * len(corpus_pipeline.STAGES)

    documents(spark, ["a late text"]).write.parquet(
        f"{data_dir}/documents.parquet", mode="append"
    )
    with pytest.raises(ValueError, match="other settings or inputs"):
        corpus_pipeline.build_corpus(spark, data_dir, output_dir)


def test_cli_runs_job_with_setting_overrides(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    path_args = "--data", small_dir, "--output", str(tmp_path)
    main(["source_mix", *path_args, "--set", "settings.max_repeats=1"])
    copies = [
        row.copies
        for row in Workspace(spark, tmp_path).table("result").read().collect()
    ]
    assert copies == [1] * len(read_table_rows(small_dir, "documents"))
