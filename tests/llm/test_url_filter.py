"""Test URL rules against SQL and Python references, and that the Bloom filter cascade is exact."""

import random

import duckdb
import pytest
from pyspark.sql.functions import col

from slopewise.llm import jobs, url_filter
from slopewise.llm.bloom import MAX_CASCADE_BYTES, build_cascade
from slopewise.llm.jobs_sql import URL_VERDICTS
from slopewise.llm.url_filter import (
    MAX_RULE_SHAPES,
    filter_urls,
    classify_urls,
    create_rule_table,
)
from slopewise.runtime import create_local_df
from tests.llm.corpus import normalise_row_order, with_conflicting_columns
from tests.support import assert_same_rows, get_final_plan

PAGES_SCHEMA = "page_id bigint, url string"
RULES_SCHEMA = "host string, path string, verdict string"
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://com",
    "http://com/",
    "HTTP://WWW.Example.COM/en/x?y=/fr/#z",
    "http://example.com/EN/",
    "http://a.www.example.com/en/",
    "http://notexample.com/en/",
    "http://example.com:80/en/",
    "http://example.com?x=/en/",
    "http://É.example.com/en/\nmore",
    "x?u=http://a.net/es/?v=http://b.com/",
    "http://a.net/es",
    "http://.net/fr/",
    "http://a.net./fr/",
    f"http://{'a.' * 20_000}net/fr/{'b' * 100_000}",
]


@pytest.fixture(
    params=[
        (MAX_CASCADE_BYTES, MAX_RULE_SHAPES),
        (MAX_CASCADE_BYTES, 1),
        (1, MAX_RULE_SHAPES),
    ],
    ids=["within_limits", "too_many_shapes", "cascade_too_large"],
)
def max_bytes(request, monkeypatch):
    n_bytes, n_shapes = request.param
    monkeypatch.setattr(url_filter, "MAX_RULE_SHAPES", n_shapes)
    return n_bytes


def assert_matches_sql(result_df, pages_df):
    with duckdb.connect() as connection:
        connection.register("pages", pages_df.toArrow())
        assert_same_rows(
            result_df.toArrow(), connection.sql(URL_VERDICTS).to_arrow_table()
        )


def test_crawl_verdicts_match_sql_without_join_or_shuffle(spark, medium_dir):
    result_df = jobs.url_verdicts(spark, medium_dir)
    assert_matches_sql(result_df, jobs.read_corpus_table(spark, medium_dir, "pages"))
    assert not {"Join", "Exchange"} & set(
        get_final_plan(result_df).replace("Join", " Join ").split()
    )


def test_edge_case_urls_match_sql(spark, max_bytes):
    pages_df = create_local_df(spark, enumerate(EDGE_CASE_URLS), PAGES_SCHEMA)
    rules_df = create_rule_table(spark, jobs.URL_RULES)
    assert_matches_sql(
        classify_urls(
            with_conflicting_columns(pages_df), rules_df, max_bytes=max_bytes
        ),
        pages_df,
    )


def test_bloom_cascade_is_exact_over_universe_despite_high_false_positive_rate(spark):
    universe_df = spark.range(20_000).select(
        "id", col("id").cast("string").alias("key")
    )
    included_df = universe_df.filter("id % 7 = 0").select("key")
    cascade = build_cascade(included_df, universe_df.select("key"), error_rate=0.5)
    members = universe_df.filter(cascade.contains(col("key"))).collect()
    assert sorted(row.id for row in members) == list(range(0, 20_000, 7))
    with pytest.raises(ValueError, match="more than 100 bytes"):
        build_cascade(included_df, universe_df.select("key"), max_bytes=100)


def test_longest_matching_rule_takes_precedence(spark, max_bytes):
    rng = random.Random(0)

    def make_host_and_path():
        host = ".".join(rng.choices("abc", k=rng.randrange(1, 5)))
        return host, "".join(rng.choices(["/x", "/y", "/"], k=rng.randrange(4)))

    rules = [(*make_host_and_path(), rng.choice(["allow", "block"])) for _ in range(60)]
    url_parts = [make_host_and_path() for _ in range(600)]
    expected = []
    for host, path in url_parts:
        matching_rules = (
            (len(h + p), len(h), h + p, verdict)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        )
        expected.append(max(matching_rules, default=(None, "block"))[-2:])
    pages_df = create_local_df(
        spark, enumerate(f"https://{h}{p}" for h, p in url_parts), PAGES_SCHEMA
    )
    rules_df = create_local_df(spark, rules, RULES_SCHEMA)
    result_df = classify_urls(
        pages_df, rules_df, "block", error_rate=0.25, max_bytes=max_bytes
    )
    assert [row[-2:] for row in sorted(result_df.collect())] == expected


def test_filtering_preserves_duplicates_and_ignores_invalid_rules(spark):
    invalid_rules = [(None, "/", "block"), ("b.com", "/", None), ("", "", "block")]
    rules = [("A.com", None, "block"), *invalid_rules]
    rows = [
        (1, "http://a.com"),
        (None, "http://b.com/"),
        (None, "http://b.com/"),
        (2, None),
    ]
    pages_df = with_conflicting_columns(create_local_df(spark, rows, PAGES_SCHEMA))
    filtered_df = filter_urls(pages_df, create_local_df(spark, rules, RULES_SCHEMA))
    assert filtered_df.columns == pages_df.columns
    assert normalise_row_order(
        row[:2] for row in filtered_df.collect()
    ) == normalise_row_order(rows[1:])


def test_handles_empty_rules_and_empty_pages(spark):
    pages_df = create_local_df(spark, [(1, "http://a.com/")], PAGES_SCHEMA)
    assert classify_urls(pages_df, create_rule_table(spark, [])).collect() == [
        (1, "a.com", "/", None, "allow")
    ]
    assert classify_urls(
        pages_df.limit(0), create_rule_table(spark, jobs.URL_RULES)
    ).isEmpty()
