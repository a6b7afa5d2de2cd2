"""Test secret scanning against Python's regular expressions and on held-out strings.

All keys and passwords in this file are synthetic test data.
"""

import hashlib
import random
import re
import string

import pytest

from slopewise.llm import jobs
from slopewise.llm.randomness import labelled_samples, train_randomness_model
from slopewise.llm.secret_scan import find_secrets
from slopewise.runtime import create_local_df
from tests.llm.corpus import (
    documents,
    normalise_row_order,
    edge_case_documents,
    edge_case_rows,
    read_table_rows,
)
from tests.support import get_final_plan

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
SECRET_PATTERNS = (
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.ASCII | re.IGNORECASE), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]+"), 0, 24),
)
IDENTIFIERS = """
    getElementsByTagName AbstractSingletonProxyFactoryBean maximum_retry_attempts
    XMLHttpRequestUpload isEligibleForDiscount
    DEFAULT_TIMEOUT_SECONDS internationalization src/main/resources/templates onBeforeUnloadListener
    release-notes-2024-03-15 4000123412341234 sha256_checksum_verifier Donaudampfschifffahrt
    background-attachment ArrayIndexOutOfBoundsException quarterly_revenue_2023
""".split()


@pytest.fixture(scope="module")
def model(spark, medium_dir):
    docs = jobs.read_corpus_table(spark, medium_dir, "documents")
    return train_randomness_model(labelled_samples(docs))


def plain_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in SECRET_PATTERNS
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_secret_spans(spark, model, texts) -> list[list[tuple]]:
    rows = sorted(find_secrets(documents(spark, texts), model).collect())
    return [list(map(tuple, row.secrets)) for row in rows]


def test_corpus_scan_matches_reference_without_python_udfs_or_shuffle(
    spark, medium_dir
):
    result_df = jobs.document_secrets(spark, medium_dir)
    spans = {
        row["doc_id"]: plain_spans(row["text"])
        for row in read_table_rows(medium_dir, "documents")
    }
    rows = result_df.collect()
    assert len(rows) == len(spans) and any(spans.values())
    for doc_id, *counts, digest, spans_csv in rows:
        expected = [":".join(map(str, span)) for span in spans[doc_id]]
        assert counts == [
            sum(span[0] == kind for span in spans[doc_id])
            for kind, *_ in SECRET_PATTERNS
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [
            s for s in spans_csv.split(",") if s and not s.startswith("random")
        ] == expected
        assert ("random" in spans_csv) == bool(expected)
    assert not re.search("Python|Arrow|Exchange", get_final_plan(result_df))


def test_overlapping_matches_use_code_point_offsets(spark, model):
    rng = random.Random(0)
    parts = [
        "token",
        "PassWord",
        "API_key",
        "apikey",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
    ]
    parts += ["😀", "x", "AKIA", "ABCD1234", "0123456789ab", "abc"]
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(300)]
    texts += [
        "token=token: abcdefgh",
        "a" * 24,
        "AKIA" + "A" * 15,
        "AKIA" + "A" * 16,
        None,
        "",
    ]
    actual = [
        [s for s in spans if s[0] != "random"]
        for spans in collect_secret_spans(spark, model, texts)
    ]
    assert actual == list(map(plain_spans, texts))


def test_assignment_span_includes_name_but_min_length_applies_to_value(spark, model):
    texts = ['é token = "hunter22" end', "password = short"]
    assert collect_secret_spans(spark, model, texts) == [[("assign", 2, 19)], []]


def test_detects_held_out_keys_but_not_identifiers(spark, model):
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters + string.digits + symbols for symbols in ("", "+/", "-_")
    ]
    alphabets += [
        string.ascii_lowercase + string.digits,
        string.ascii_uppercase + "234567",
    ]
    keys = ["".join(rng.choices(a, k=rng.randrange(24, 48))) for a in alphabets * 60]
    actual = collect_secret_spans(
        spark, model, [f"é ({word}) end" for word in keys + IDENTIFIERS]
    )
    hits = [
        ("random", 3, 3 + len(key)) in spans
        for key, spans in zip(keys, actual, strict=False)
    ]
    assert sum(hits) > 0.97 * len(keys)
    assert [
        w for w, spans in zip(IDENTIFIERS, actual[len(keys) :], strict=True) if spans
    ] == []


def test_model_predictions_match_training_labels(spark):
    rows = [
        ("xyxyxyxyxy", True),
        ("xxyyxxyyxx", False),
        (None, True),
        ("zzzz", None),
    ] * 50
    model = train_randomness_model(
        create_local_df(spark, rows, "sample string, is_random boolean")
    )
    assert collect_secret_spans(spark, model, ["xy" * 20, "xxyy" * 10]) == [
        [("random", 0, 40)],
        [],
    ]


def test_handles_many_secrets_in_one_document(spark, model):
    text = "é token=hunter22 " * 30_000
    assert collect_secret_spans(spark, model, [text]) == [plain_spans(text)]


def test_handles_edge_case_rows_and_empty_tables(spark):
    docs = edge_case_documents(spark)
    empty_df = documents(spark, [])
    result_df = find_secrets(docs, train_randomness_model(labelled_samples(docs)))
    assert result_df.columns == [*docs.columns, "secrets"]
    assert normalise_row_order(
        row[:5] for row in result_df.collect()
    ) == normalise_row_order(edge_case_rows())
    assert {
        len(row.secrets) for row in result_df.filter("NOT source <=> 'books'").collect()
    } == {0}
    assert find_secrets(
        empty_df, train_randomness_model(labelled_samples(empty_df))
    ).isEmpty()
