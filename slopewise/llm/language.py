"""Language identification by Bayesian fusion of four signals.

A language's posterior is the product of the text likelihood, the likelihood of the language
declared in the markup, the likelihood of the top-level domain (TLD), and a host prior. The prior is
smoothed hierarchically: the corpus informs a domain, the domain's other hosts inform a host, and
the host's other pages inform a page. All counts are sums of text likelihoods over the whole input.
The text likelihood dominates for long texts; the other signals resolve short or ambiguous ones.

Text that is null or has no letters is labelled `und` with confidence 0. Text that matches no known
language is also `und`. A null or empty host falls back to the corpus prior, and a null or unknown
declared language is ignored. Ties are broken by language sort order. Duplicate rows are preserved.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    get,
    greatest,
    lit,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

from slopewise.llm.language_model import UNDETERMINED, LanguageModel
from slopewise.llm.rows import row_key, exclude_keys
from slopewise.llm.web import (
    declared_language,
    host_name,
    registered_domain,
    visible_text,
)
from slopewise.runtime import stash_scope, checkpoint_to_parquet

# TLDs whose pages are mostly in a single language.
SUFFIXES = {
    "de": ("at", "de", "li"),
    "en": ("au", "edu", "gov", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe", "uy", "ve"),
    "fr": ("fr", "mc", "sn"),
    "it": ("it", "sm"),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}
# Prior pseudo-counts for declared-language reliability: 9 correct, 1 incorrect.
_PRESUMED_RIGHT, _PRESUMED_WRONG = 9.0, 1.0


@dataclass(frozen=True)
class FusionSettings:
    """Signal weights and acceptance criteria for language identification.

    Each level of the host prior gives its parent level the weight of `smoothing` pages. A country
    TLD is `suffix_odds` times more likely for its language than for any other. A row is accepted
    if its language is known, is in `wanted` (if set), and meets `min_confidence`.
    """

    smoothing: float = 10.0
    suffix_odds: float = 8.0
    min_confidence: float = 0.5
    wanted: Collection[str] | None = None


@dataclass(frozen=True, eq=False)
class Evidence:
    """Input columns for language identification. `host` and `declared` are optional."""

    text: Column | str = "text"
    host: Column | str | None = None
    declared: Column | str | None = None

    @classmethod
    def of_page(cls, url: str = "url", html: str = "html") -> "Evidence":
        """Derive the input columns from a raw web page's URL and HTML."""
        return cls(visible_text(html), host_name(url), declared_language(html))

    def context(self) -> list[Column]:
        """Return the `host` and `declared` columns, with empty strings for missing values."""
        columns = {"host": self.host, "declared": self.declared}
        return [
            (lit("") if value is None else coalesce(value, lit(""))).alias(name)
            for name, value in columns.items()
        ]


def identify_languages(
    df: DataFrame,
    model: LanguageModel,
    evidence: Evidence = Evidence(),
    settings: FusionSettings = FusionSettings(),
    *,
    key: str = "doc_id",
) -> DataFrame:
    """Return `key`, `language`, `confidence` (the posterior) and `is_accepted` for each row."""
    with stash_scope(df.sparkSession) as persist_result:
        predictions = _classify_languages(
            df, col(key).alias("key"), model, evidence, settings
        )
        return persist_result(predictions.withColumnRenamed("key", key))


def filter_languages(
    df: DataFrame,
    model: LanguageModel,
    evidence: Evidence = Evidence(),
    settings: FusionSettings = FusionSettings(),
    *,
    key: str = "doc_id",
) -> DataFrame:
    """Return the input rows that `identify_languages` accepts, unchanged."""
    join_key = row_key(key, xxhash64(evidence.text, *evidence.context()))
    with stash_scope(df.sparkSession) as persist_result:
        predictions = _classify_languages(df, join_key, model, evidence, settings)
        return exclude_keys(
            df,
            join_key,
            persist_result(predictions.filter("NOT is_accepted").select("key")),
        )


def _classify_languages(
    df: DataFrame,
    key: Column,
    model: LanguageModel,
    evidence: Evidence,
    settings: FusionSettings,
) -> DataFrame:
    languages = model.languages
    likelihoods = model.likelihoods(evidence.text).alias("text")
    pages = checkpoint_to_parquet(df.select(key, likelihoods, *evidence.context()))
    corpus_prior, reliability = _corpus_statistics(pages, languages)
    pages = pages.join(
        _host_statistics(pages, corpus_prior, settings.smoothing), "host", "left"
    )

    host_prior = _smooth_counts(
        "host_counts", "text", col("domain_prior"), settings.smoothing
    )
    declared_odds = reliability * max(len(languages) - 1, 1) / (1 - reliability)
    tld = substring_index("host", ".", -1)
    joint_scores = (
        col("text")[i]
        * col("prior")[i]
        * when(col("declared") == language, declared_odds).otherwise(1.0)
        * when(tld.isin(*SUFFIXES.get(language, ())), settings.suffix_odds).otherwise(
            1.0
        )
        for i, language in enumerate(languages)
    )
    with_priors = pages.withColumn("prior", coalesce(host_prior, lit(corpus_prior)))
    scored_pages = with_priors.select("key", array(*joint_scores).alias("joint"))

    best_score = array_max("joint")
    best_language = get(
        lit(list(languages)), array_position("joint", best_score).cast("int") - 1
    )
    predictions = scored_pages.select(
        "key",
        coalesce(best_language, lit(UNDETERMINED)).alias("language"),
        coalesce(F.round(best_score / _total(col("joint")), 6), lit(0.0)).alias(
            "confidence"
        ),
    )
    allowed_languages = languages[:-1] if settings.wanted is None else settings.wanted
    is_accepted = col("language").isin(*allowed_languages) & (
        col("confidence") >= settings.min_confidence
    )
    # Checkpoint so that downstream filters do not recompute the fusion for each column reference.
    return checkpoint_to_parquet(predictions).withColumn("is_accepted", is_accepted)


def _corpus_statistics(
    pages: DataFrame, languages: Sequence[str]
) -> tuple[list[float], float]:
    """Return the corpus language prior and the rate at which declared languages match the text."""
    declared_idx = array_position(lit(list(languages)), col("declared")).cast("int") - 1
    agreement = get("text", declared_idx)
    counts, agreement_sum, n_declared = pages.agg(
        _sum_elementwise("text", len(languages)), F.sum(agreement), F.count(agreement)
    ).first()
    counts = [(count or 0.0) + 1 for count in counts]
    n_correct = (agreement_sum or 0.0) + _PRESUMED_RIGHT
    reliability = n_correct / (n_declared + _PRESUMED_RIGHT + _PRESUMED_WRONG)
    return [count / sum(counts) for count in counts], reliability


def _host_statistics(
    pages: DataFrame, corpus_prior: list[float], smoothing: float
) -> DataFrame:
    """Compute each host's `host_counts` and a `domain_prior` from its domain's other hosts."""
    n_languages = len(corpus_prior)
    valid_pages = pages.filter((col("host") != "") & col("text").isNotNull())
    hosts = valid_pages.groupBy("host").agg(
        _sum_elementwise("text", n_languages).alias("host_counts")
    )
    hosts = checkpoint_to_parquet(
        hosts.withColumn("domain", registered_domain(col("host")))
    )
    domains = checkpoint_to_parquet(
        hosts.groupBy("domain").agg(
            _sum_elementwise("host_counts", n_languages).alias("counts")
        )
    )
    prior = _smooth_counts("counts", "host_counts", lit(corpus_prior), smoothing).alias(
        "domain_prior"
    )
    return checkpoint_to_parquet(
        hosts.join(domains, "domain").select("host", "host_counts", prior)
    )


def _smooth_counts(
    counts_col: str, excluded_col: str, parent_prior: Column, smoothing: float
) -> Column:
    """Return the Dirichlet posterior mean of `counts_col - excluded_col` given `parent_prior`."""
    remaining_counts = zip_with(
        counts_col,
        excluded_col,
        lambda total, excluded: greatest(total - excluded, lit(0.0)),
    )
    smoothed_counts = zip_with(
        remaining_counts, parent_prior, lambda count, prior: count + smoothing * prior
    )
    return aggregate(
        smoothed_counts,
        lit(0.0),
        lambda acc, count: acc + count,
        lambda total: transform(smoothed_counts, lambda count: count / total),
    )


def _sum_elementwise(array_col: str, size: int) -> Column:
    return array(*(F.sum(col(array_col)[i]) for i in range(size)))


def _total(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)
