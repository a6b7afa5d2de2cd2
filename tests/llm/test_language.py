"""Tests for language identification: holdout accuracy and the effect of each evidence source."""

import pytest
from pyspark.sql.functions import avg, col, lit, pmod, xxhash64

from slopewise.llm import jobs
from slopewise.llm.language import (
    Evidence,
    FusionSettings,
    filter_languages,
    identify_languages,
)
from slopewise.llm.language_model import train_language_model
from slopewise.llm.web import declared_language, visible_text
from slopewise.runtime import create_local_df
from tests.llm.corpus import (
    documents,
    normalise_row_order,
    edge_case_documents,
    edge_case_rows,
    read_table_rows,
)

# Synthetic sentences in which "hotel" is equally likely in both languages.
ENGLISH = "the quiet hotel with which they"
GERMAN = "das ruhig hotel und gleich dazu"
PAGES_SCHEMA = "page_id bigint, url string, html string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        ("en", f"{ENGLISH} " * 50),
        ("de", f"{GERMAN} " * 50),
        (None, "other"),
        ("fr", None),
    ]
    return train_language_model(
        create_local_df(spark, rows, "lang string, text string")
    )


def collect_languages(spark, model, pages):
    pages_df = create_local_df(
        spark, ((page_id, *page) for page_id, page in enumerate(pages)), PAGES_SCHEMA
    )
    predictions = identify_languages(
        pages_df, model, Evidence.of_page(), key="page_id"
    ).collect()
    return [row.language for row in sorted(predictions)]


def test_classifies_held_out_documents_accurately(spark, medium_dir):
    docs = jobs.read_corpus_table(spark, medium_dir, "documents")
    is_held_out = pmod(xxhash64("text"), lit(2)) == 0
    model = train_language_model(docs.filter(~is_held_out), sample_rows=300)
    predictions = identify_languages(
        docs.filter(is_held_out), model, jobs.DOCUMENT_EVIDENCE
    )
    is_correct = (col("language") == col("lang")) & col("is_accepted")
    assert (
        predictions.join(docs, "doc_id").agg(avg(is_correct.cast("int"))).first()[0]
        > 0.99
    )

    # Natural prose differs from the synthetic training data but must not be classified as unknown.
    texts = [
        "The committee published its annual report on Monday, saying that growth would slow.",
        "Die Regierung hat am Montag ein neues Gesetz beschlossen, das die Steuern senken soll.",
    ]
    predictions = identify_languages(documents(spark, texts), model).collect()
    assert [row.language for row in sorted(predictions)] == ["en", "de"]


def test_identifies_every_page_and_document(spark, medium_dir):
    predictions = jobs.corpus_languages(spark, medium_dir).collect()
    urls = {row["page_id"]: row["url"] for row in read_table_rows(medium_dir, "pages")}
    assert len(predictions) == len(urls) + len(read_table_rows(medium_dir, "documents"))
    n_correct = sum(
        f"/{row.language}/" in urls[row.page_id]
        for row in predictions
        if row.doc_id is None
    )
    assert n_correct > 0.97 * len(urls)


def test_markup_and_tld_resolve_ambiguous_text_without_overriding_clear_text(
    spark, model
):
    pages = [
        ("http://a.example/", '<html lang="de-AT">hotel'),
        ("http://b.example/", "<HTML class=x LANG=en>hotel"),
        ("http://c.de/", "hotel"),
        ("http://d.co.uk/", "hotel"),
        ("http://e.de/", f'<html lang="de">{ENGLISH}'),
    ]
    assert collect_languages(spark, model, pages) == ["de", "en", "de", "en", "en"]


def test_uses_host_prior_and_falls_back_to_domain_for_new_hosts(spark, model):
    known_pages = [("http://www.german.example/", GERMAN)] * 30
    known_pages += [("http://en.german.example/", ENGLISH)] * 15 + [
        ("http://a.example/", ENGLISH)
    ] * 80
    hosts = [
        "www.german.example",
        "new.german.example",
        "en.german.example",
        "unseen.example",
    ]
    pages = [(f"http://{host}/", "hotel") for host in hosts]
    assert collect_languages(spark, model, pages + known_pages)[:4] == [
        "de",
        "de",
        "en",
        "en",
    ]


def test_tld_parsing_ignores_userinfo_port_and_trailing_dot(spark, model):
    urls = [
        "http://a.uk:8080/",
        "http://b.uk./",
        "http://ann@c.uk.:/",
        "http://d.de:80/",
    ]
    assert collect_languages(spark, model, [(url, "hotel") for url in urls]) == [
        "en",
        "en",
        "en",
        "de",
    ]


def test_unrelated_sites_do_not_share_domain_prior(spark, model):
    known_pages = [
        ("http://www.german.co.za/", GERMAN),
        ("http://10.0.3.4/", GERMAN),
    ] * 20
    known_pages += [("http://www.english.co.za/", ENGLISH)] * 90
    pages = [("http://new.german.co.za/", "hotel"), ("http://192.168.3.4/", "hotel")]
    assert collect_languages(spark, model, pages + known_pages)[:2] == ["de", "en"]


def test_unknown_scripts_and_texts_without_letters_are_rejected(spark, model):
    docs = documents(
        spark, [ENGLISH, GERMAN, "это совсем другой язык", "12 + 34", "", None]
    )
    assert model.languages == ("de", "en", "und")
    assert sorted(row.doc_id for row in filter_languages(docs, model).collect()) == [
        0,
        1,
    ]
    german_df = filter_languages(docs, model, settings=FusionSettings(wanted=["de"]))
    assert [row.doc_id for row in german_df.collect()] == [1]


def test_extracts_visible_text_and_declared_language_from_html(spark):
    pages = [
        '<html xml:lang="FR"><script>a="</p>"</script><nav>b</nav><!-- c -->1 < 2&nbsp;<b>d</b>',
        '<meta content="es" http-equiv="Content-Language">e<style>never closed',
        '<html data-lang="de"><p lang="it">f',
    ]
    pages_df = create_local_df(spark, zip(pages), "html string")
    actual = pages_df.select(visible_text("html"), declared_language("html")).collect()
    expected = [(["1", "<", "2", "d"], "fr"), (["e"], "es"), (["f"], None)]
    assert [(text.split(), language) for text, language in actual] == expected


def test_returns_prediction_for_every_edge_case_row(spark):
    docs = edge_case_documents(spark)
    model = train_language_model(docs)
    evidence = Evidence("text", "source", "lang")
    predictions = identify_languages(docs, model, evidence).collect()
    assert normalise_row_order(row[:1] for row in predictions) == normalise_row_order(
        row[:1] for row in edge_case_rows()
    )
    assert {row[1:] for row in predictions if row.doc_id in (4, 5, 6)} == {
        ("und", 0.0, False)
    }
    filtered_df = filter_languages(docs, model, evidence)
    assert filtered_df.columns == docs.columns
    accepted_ids = normalise_row_order(
        row[:1] for row in predictions if row.is_accepted
    )
    assert normalise_row_order(filtered_df.select("doc_id").collect()) == accepted_ids
    assert accepted_ids.count((1,)) == 3


def test_handles_empty_tables_and_null_pages(spark, model):
    untrained_model = train_language_model(documents(spark, []))
    assert filter_languages(documents(spark, [ENGLISH]), untrained_model).isEmpty()
    assert identify_languages(documents(spark, []), model).isEmpty()
    assert collect_languages(spark, model, [(None, None), (None, GERMAN)]) == [
        "und",
        "de",
    ]
