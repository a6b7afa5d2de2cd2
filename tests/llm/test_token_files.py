"""Test that token files round-trip exactly and match tokenizing each text individually."""

import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from slopewise.llm import jobs, pfor
from slopewise.llm.token_files import TokenFile, read_token_files, write_token_files
from slopewise.llm.tokenizing import TextEncoder
from tests.llm.corpus import (
    documents,
    normalise_row_order,
    edge_case_documents,
    edge_case_rows,
    random_text,
    read_table_rows,
)
from tests.support import session_settings

EDGE_CASE_FRAGMENTS = [*"aZéßµª's1.,<| \n\x1c\x85\xa0\u0301İΣ", "<|endoftext|>"]


@pytest.fixture(scope="module")
def word_tokenizer():
    return str(Path(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE))


@pytest.fixture(scope="module", params=[jobs.TOKENIZER_FILE, "byte_bpe_50k.json"])
def encoders(request):
    path = str(Path(os.environ["TOKENIZER_DIR"], request.param))
    return TextEncoder(path, end_id=1), Tokenizer.from_file(path)


def reference_token_ids(tokenizer_path: str, texts: list[str | None]) -> list[bytes]:
    texts = [text or "" for text in texts]
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        texts, add_special_tokens=False
    )
    return [np.array([*encoding.ids, 1], "<u4").tobytes() for encoding in encodings]


def make_reader(data: bytes, read_sizes: list[int]):
    def read_at(offset, size):
        read_sizes.append(size)
        return data[offset : offset + size]

    return read_at


@pytest.mark.parametrize("percentile", [1, 50, 90, 100])
@pytest.mark.parametrize("kind", [np.uint16, np.uint32])
def test_blocks_of_every_bit_width_round_trip(kind, percentile):
    rng = np.random.default_rng(0)
    max_value = np.iinfo(kind).max
    blocks = [
        rng.integers(2**bits, size=pfor.BLOCK)
        for bits in range(max_value.bit_length() + 1)
    ]
    values = np.concatenate(
        [*blocks, [max_value] * 300, [0, max_value] * 20, [5]]
    ).astype(kind)
    for size in (0, 1, pfor.BLOCK, pfor.BLOCK + 1, len(values)):
        read_at = make_reader(pfor.encode(values[:size], percentile), [])
        assert pfor.decode(read_at).tolist() == values[:size].tolist()
        start, stop = sorted(rng.integers(size + 1, size=2).tolist())
        assert pfor.decode(read_at, start, stop).tolist() == values[start:stop].tolist()


def test_outliers_do_not_increase_bit_width_and_range_reads_skip_other_blocks():
    values = (np.arange(100_000) % 16 + 40_000).astype(np.uint32)
    values[::50] = 4_000_000
    data, read_sizes = pfor.encode(values), []
    assert 8 * len(data) / len(values) < 5.5
    assert np.array_equal(
        pfor.decode(make_reader(data, read_sizes), 70_000, 70_010),
        values[70_000:70_010],
    )
    assert sum(read_sizes) < 300
    with pytest.raises(IndexError):
        pfor.decode(make_reader(data, []), 0, 100_001)


@settings(max_examples=1_500, deadline=None)
@given(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text()))
def test_word_cache_matches_full_text_tokenization(encoders, parts):
    encoder, tokenizer = encoders
    actual = np.frombuffer(encoder.encode("".join(parts).encode()), encoder.id_type)
    assert actual.tolist() == [
        *tokenizer.encode("".join(parts), add_special_tokens=False).ids,
        1,
    ]


def test_word_cache_is_enabled_only_when_tokenizer_drops_whitespace(encoders):
    encoder, tokenizer = encoders
    assert encoder.is_by_word == (
        tokenizer.encode("a  b").ids == tokenizer.encode("a b").ids
    )


def test_corpus_round_trips_in_doc_id_order(spark, medium_dir, word_tokenizer):
    rows = sorted(
        (row["doc_id"], row["text"]) for row in read_table_rows(medium_dir, "documents")
    )
    encoded = reference_token_ids(word_tokenizer, [text for _, text in rows])
    starts = accumulate((len(ids) // 4 for ids in encoded), initial=0)
    expected = [
        (doc_id, start, len(ids) // 4, zlib.crc32(ids))
        for (doc_id, _), ids, start in zip(rows, encoded, starts, strict=False)
    ]
    assert sorted(jobs.token_digests(spark, medium_dir).collect()) == expected


def test_edge_case_rows_round_trip_with_contiguous_offsets(
    spark, tmp_path, word_tokenizer
):
    write_token_files(
        edge_case_documents(spark), str(tmp_path), word_tokenizer, 1, file_tokens=100
    )
    actual = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    doc_ids, texts, *_ = zip(*edge_case_rows(), strict=True)
    expected = zip(doc_ids, reference_token_ids(word_tokenizer, texts), strict=True)
    assert normalise_row_order(
        (row.doc_id, bytes(row.ids)) for row in actual
    ) == normalise_row_order(expected)
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(filter(None, doc_ids)),
    ]
    assert [row.start for row in actual[1:]] == list(
        accumulate(row.n_tokens for row in actual[:-1])
    )


def test_files_are_readable_in_name_order_without_spark(
    spark, tmp_path, word_tokenizer
):
    texts = [random_text(n, 200) for n in range(30)]
    output_dir = tmp_path / "a [b]"
    docs = documents(spark, texts).repartition(3)
    manifest = write_token_files(
        docs, f"file://{output_dir}", word_tokenizer, 1, file_tokens=1_000
    )
    actual = []
    for path in sorted(output_dir.glob("*.bin")):
        with pa.OSFile(str(path)) as source:
            token_file = TokenFile(source)
            actual += [
                token_file.token_ids(n, n + 1).tobytes()
                for n in range(len(token_file.doc_ids))
            ]
    assert actual == reference_token_ids(word_tokenizer, texts)
    assert manifest.count() == len(list(output_dir.glob("*.bin"))) > 5
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(output_dir), word_tokenizer, 1)


def test_tasks_write_to_hadoop_resolved_output_path(spark, tmp_path):
    docs = documents(spark, ["one text", "and one more"])
    expected = normalise_row_order(jobs.export_tokens(docs).collect())
    mount_conf = {"fs.viewfs.mounttable.corpus.link./results": tmp_path.as_uri()}
    with session_settings(spark, mount_conf):
        exported = jobs.export_tokens(
            docs, "viewfs://corpus/results/run #1 é"
        ).collect()
    assert normalise_row_order(exported) == expected
    assert any((tmp_path / "run #1 é" / "tokens").glob("tokens-*.bin"))


def test_empty_table_produces_no_files(spark):
    assert jobs.export_tokens(documents(spark, [])).isEmpty()
