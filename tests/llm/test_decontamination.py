"""Tests for benchmark matching against a reference dynamic programming edit distance."""

import random
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from slopewise.llm import jobs
from slopewise.llm.decontamination import (
    EditMatching,
    find_benchmark_matches,
    find_best_match_end,
    drop_contaminated,
)
from slopewise.runtime import create_local_df
from tests.llm.corpus import (
    documents,
    normalise_row_order,
    edge_case_documents,
    edge_case_rows,
    random_text,
    read_table_rows,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_match_end(pattern, words):
    column = list(range(len(pattern) + 1))
    candidates = [(column[-1], 0)]
    for end, word in enumerate(words, start=1):
        prev_column, column = column, [0]
        for i, pattern_word in enumerate(pattern):
            column.append(
                min(
                    prev_column[i] + (word != pattern_word),
                    prev_column[i + 1] + 1,
                    column[i] + 1,
                )
            )
        candidates.append((column[-1], end))
    return min(candidates)


@given(st.text("abc", min_size=1, max_size=80), st.text("abcd", max_size=120))
def test_bit_parallel_distance_matches_reference(pattern, words):
    assert find_best_match_end(pattern, words) == reference_match_end(pattern, words)


def test_finds_all_matches_within_max_distance_for_any_block_size(spark):
    rng = random.Random(0)
    items = [rng.choices("abc", k=rng.randrange(5, 22)) for _ in range(25)]
    texts = [rng.choices("abc", k=rng.randrange(70)) for _ in range(60)]
    distances = (
        (doc_id, item_id, len(item), reference_match_end(item, words)[0])
        for doc_id, words in enumerate(texts)
        for item_id, item in enumerate(items)
    )
    expected = normalise_row_order(row for row in distances if row[3] <= row[2] // 5)
    docs = documents(spark, map(" ".join, texts))
    benchmark = create_local_df(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    for block_words in (120, 10_000):
        matches = find_benchmark_matches(
            docs, benchmark, EditMatching(block_words=block_words)
        ).collect()
        assert normalise_row_order(row[:4] for row in matches) == expected
    assert {row[3] for row in expected} >= {0, 1, 2, 3}


def test_span_covers_edited_passage_ignoring_case_and_punctuation(spark):
    item = "Which river flows through the old town of Köln and Bonn?"
    passage = "WHICH river\nflows (slowly) through the town of KÖLN—and Bonn"
    docs = documents(
        spark, [f"😀 Quiz: {passage}? Say.", "Which river flows through Paris?"]
    )
    (match,) = find_benchmark_matches(
        docs, create_local_df(spark, [(7, item)], ITEMS_SCHEMA)
    ).collect()
    assert match == (0, 7, 11, 2, 8, 8 + len(passage), 0, 11)


def test_matches_any_passage_of_long_item_but_not_short_phrases(spark):
    item = random_text(0, 100).split()
    excerpts = [item[start : start + size] for size in (25, 12) for start in range(76)]
    texts = [
        f"{random_text(1, 30)} {' '.join(excerpt)} {random_text(2, 30)}"
        for excerpt in excerpts
    ]
    docs = documents(spark, texts)
    benchmark = create_local_df(spark, [(7, " ".join(item))], ITEMS_SCHEMA)
    matches = sorted(find_benchmark_matches(docs, benchmark).collect())
    assert [row.doc_id for row in matches] == list(range(76))
    for row in matches:
        matched_words = texts[row.doc_id][row.start : row.end].split()
        assert (
            reference_match_end(item[row.item_start : row.item_end], matched_words)[0]
            == row.distance
        )
    assert find_benchmark_matches(
        docs, benchmark, EditMatching(passage_pieces=None)
    ).isEmpty()


def reference_match(item, words, passage_pieces):
    """Return the edit distance and word offsets of the full item, or else its closest passages."""
    n_pieces = len(item) // 5 + 1
    offsets = [len(item) * i // n_pieces for i in range(n_pieces + 1)]
    for size in (n_pieces, passage_pieces):
        bounds = zip(offsets, offsets[size:], strict=False)
        candidates = [
            (reference_match_end(item[start:end], words)[0], start, end)
            for start, end in bounds
        ]
        if matches := [candidate for candidate in candidates if candidate[0] < size]:
            return {match for match in matches if match[0] == min(matches)[0]}
    return set()


def test_reports_full_item_or_falls_back_to_closest_passage(spark):
    rng = random.Random(1)
    settings = EditMatching(passage_pieces=3, block_words=200)
    items = [rng.choices("abc", k=rng.randrange(8, 40)) for _ in range(15)]
    texts = [rng.choices("abc", k=rng.randrange(90)) for _ in range(40)]
    docs = documents(spark, map(" ".join, texts))
    benchmark = create_local_df(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    matches = {
        row[:2]: row
        for row in find_benchmark_matches(docs, benchmark, settings).collect()
    }
    for (doc_id, words), (item_id, item) in product(enumerate(texts), enumerate(items)):
        best_matches, row = reference_match(item, words, 3), matches.get(
            (doc_id, item_id)
        )
        assert (
            (row.distance, row.item_start, row.item_end) in best_matches
            if row
            else not best_matches
        )
    assert (
        len(
            {
                row.item_end - row.item_start == row.item_words
                for row in matches.values()
            }
        )
        == 2
    )


def test_rejects_single_piece_passages():
    with pytest.raises(ValueError, match="passage"):
        EditMatching(passage_pieces=1)


def test_benchmark_leaks_finds_all_verbatim_matches_with_few_extras(spark, medium_dir):
    def normalise_text(row):
        return "".join(filter(str.isalnum, row["text"].lower()))

    items = {
        row["item_id"]: normalise_text(row)
        for row in read_table_rows(medium_dir, "benchmark")
    }
    texts = {
        row["doc_id"]: normalise_text(row)
        for row in read_table_rows(medium_dir, "documents")
    }
    verbatim_pairs = {
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item in items.items()
        if item in text
    }
    matches = jobs.benchmark_leaks(spark, medium_dir).collect()
    assert (
        verbatim_pairs
        and {row[:2] for row in matches if row.distance == 0} == verbatim_pairs
    )
    assert len(matches) <= 1.2 * len(verbatim_pairs)


def test_handles_edge_case_documents_and_items(spark):
    long_doc_suffix = " ".join(random_text(4, 150_000).split()[-20:])
    items = [(1, random_text(1, 40))] * 2 + [
        (None, random_text(3, 30)),
        (2, long_doc_suffix),
    ]
    benchmark = create_local_df(
        spark, [*items, (3, None), (4, ""), (5, "One")], ITEMS_SCHEMA
    )
    docs = edge_case_documents(spark)
    matches = (
        find_benchmark_matches(docs, benchmark).select("doc_id", "item_id").collect()
    )
    assert normalise_row_order(matches) == normalise_row_order(
        [(1, 1), (1, 1), (None, None), (-10, 2)]
    )

    clean_df = drop_contaminated(docs, benchmark)
    expected = [row for i, row in enumerate(edge_case_rows()) if i not in (0, 1, 3, 11)]
    assert clean_df.columns == docs.columns
    assert normalise_row_order(
        row[:5] for row in clean_df.collect()
    ) == normalise_row_order(expected)


def test_handles_empty_tables(spark):
    benchmark = create_local_df(spark, [(1, random_text(1, 9))], ITEMS_SCHEMA)
    empty_benchmark = benchmark.limit(0)
    assert (
        drop_contaminated(documents(spark, ["some text"]), empty_benchmark).count() == 1
    )
    assert find_benchmark_matches(documents(spark, []), benchmark).isEmpty()
