"""Test source mixing targets against exact fractions, and that sampling is balanced and unbiased."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from slopewise.llm import jobs
from slopewise.llm.cube import (
    run_flight_phase,
    run_longest_first_flight,
    run_landing_phase,
)
from slopewise.llm.mixing import (
    MixSettings,
    cycled_weights,
    mix_sources,
    named_weights,
    plan_mix,
)
from slopewise.runtime import create_local_df
from tests.llm.corpus import (
    documents,
    normalise_row_order,
    edge_case_documents,
    edge_case_rows,
    read_table_rows,
)

CYCLED_WEIGHTS = cycled_weights([1, 2, 3])


def reference_targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: n % 3 + 1 for n, source in enumerate(sources)}
    targets = {}
    while True:
        scale = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        capped = [
            source for source in weights if weights[source] * scale > 3 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: float(weights[source] * scale) for source in weights
            }
        for source in capped:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_meets_targets(plan, texts_by_source):
    sizes = Counter()
    for source, text in texts_by_source:
        sizes[source] += len((text or "").encode().split())
    assert len(plan) == len(texts_by_source)
    for source, target in reference_targets(sizes).items():
        source_rows = [row for row in plan if row.source == source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert source_rows[0].target == pytest.approx(target)
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )
        assert all(
            row.taken == row.copies * row.size and 0 <= row.copies <= 3
            for row in source_rows
        )


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = random.Random(0)
    word_counts = [rng.randrange(500) for _ in range(25)] + [7] * 5
    row_counts = [1] * 29 + [3]
    probs = [rng.random() for _ in word_counts]
    results = [
        run_flight_phase(
            probs, row_counts, word_counts, [rng.random() for _ in word_counts]
        )
        for _ in range(3_000)
    ]
    assert np.allclose(np.dot(results, word_counts), np.dot(probs, word_counts))
    assert np.allclose(np.dot(results, row_counts), np.dot(probs, row_counts))
    assert max(sum(0 < prob < 1 for prob in result) for result in results) <= 2
    assert np.allclose(np.mean(results, axis=0), probs, atol=0.035)


def test_longest_units_are_resolved_first_and_keep_inclusion_probabilities():
    rng = np.random.default_rng(0)
    word_counts = [900, 700, *rng.integers(300, size=38)]
    row_counts = [1] * 40
    probs = [0.4] * 40
    results = [
        run_longest_first_flight(probs, row_counts, word_counts, rng.random(8))
        for _ in range(3_000)
    ]
    assert {prob for result in results for prob in result[:2]} == {0.0, 1.0}
    assert np.allclose(np.mean(results, axis=0), probs, atol=0.035)


@given(
    st.lists(
        st.tuples(st.floats(0, 1, width=32), st.integers(1, 3), st.integers(0, 10**6)),
        min_size=1,
    ),
    st.booleans(),
)
def test_longest_first_flight_preserves_row_and_word_totals(units, will_land):
    probs, row_counts, word_counts = zip(*units, strict=True)
    draws = np.random.default_rng(0).random(len(units))
    result = run_longest_first_flight(
        probs, row_counts, word_counts, draws, will_land=will_land
    )
    assert all(0 <= prob <= 1 for prob in result)
    assert np.allclose(
        np.dot([row_counts, word_counts], result),
        np.dot([row_counts, word_counts], probs),
        atol=0.01,
    )


@pytest.mark.parametrize(("chance", "outcome"), [(0.2, 0.0), (0.8, 1.0)])
def test_unit_too_large_to_balance_is_rounded_deterministically(chance, outcome):
    word_counts = [2_000, *range(0, 300, 10)]
    for draw in (0.0, 0.999):
        result = run_longest_first_flight(
            [chance] * 31, [1] * 31, word_counts, [draw] * 31, will_land=True
        )
        assert result[0] == outcome


def test_landing_phase_minimises_word_count_error():
    assert run_landing_phase([1.0, 0.3, 0.6, 0.0], [1] * 4, [50, 100, 40, 9]) == [
        1.0,
        0.0,
        1.0,
        0.0,
    ]


def test_corpus_mix_meets_targets(spark, medium_dir):
    texts = [
        (row["source"], row["text"]) for row in read_table_rows(medium_dir, "documents")
    ]
    plan = jobs.source_mix(spark, medium_dir).collect()
    assert_meets_targets(plan, texts)
    for source, target in {(row.source, row.target) for row in plan}:
        assert sum(row.taken for row in plan if row.source == source) == pytest.approx(
            target, 0.03
        )


def test_block_sampling_of_skewed_source_is_balanced_and_independent_of_partitioning(
    spark,
):
    rng = random.Random(1)
    sources = ["hot"] * 1_500 + ["middling"] * 300 + ["small"] * 40 + ["tiny", None]
    texts = [(source, "w " * int(rng.lognormvariate(3, 1))) for source in sources]
    rows = ((doc_id, *row) for doc_id, row in enumerate(texts))
    docs = create_local_df(spark, rows, "doc_id bigint, source string, text string")
    plan, repartitioned_plan = (
        plan_mix(
            docs.repartition(n), CYCLED_WEIGHTS, MixSettings(block_rows=30)
        ).collect()
        for n in (2, 7)
    )
    assert_meets_targets(plan, texts)
    assert normalise_row_order(plan) == normalise_row_order(repartitioned_plan)
    hot_rows = [row for row in plan if row.source == "hot"]
    assert abs(sum(row.copies - row.target / row.source_size for row in hot_rows)) < 2
    assert {row.copies for row in plan if row.source == "small"} == {3}


def test_named_weights_exclude_unlisted_sources(spark):
    rows = [(n, "abc"[n % 3], "two words") for n in range(90)]
    docs = create_local_df(spark, rows, "doc_id bigint, source string, text string")
    mixed_df = mix_sources(
        docs, named_weights({"a": 1, "b": 4}), MixSettings(share=0.5)
    )
    assert Counter(row.source for row in mixed_df.collect()) == {"a": 9, "b": 36}


def test_edge_case_rows_meet_targets_and_are_replicated_as_planned(spark):
    docs = edge_case_documents(spark)
    plan = plan_mix(docs, CYCLED_WEIGHTS).collect()
    assert_meets_targets(
        plan, [(source, text) for _, text, _, source, _ in edge_case_rows()]
    )
    mixed_df = mix_sources(docs, CYCLED_WEIGHTS)
    expected = [(row.doc_id, row.source) for row in plan for _ in range(row.copies)]
    assert mixed_df.columns == docs.columns
    assert normalise_row_order(
        mixed_df.select("doc_id", "source").collect()
    ) == normalise_row_order(expected)


def test_handles_empty_table_and_empty_texts(spark):
    assert plan_mix(documents(spark, []), CYCLED_WEIGHTS).isEmpty()
    plan = plan_mix(documents(spark, [None, ""]), CYCLED_WEIGHTS)
    assert plan.select("target", "taken").collect() == [(0.0, 0)] * 2
