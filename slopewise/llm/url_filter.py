"""URL allowlists and blocklists, applied without joining or shuffling the pages.

A rule has a `host`, a `path` and a `verdict` (`allow` or `block`). It matches its host and all
subdomains if its path is a prefix of the URL's. The longest matching rule takes precedence, with
ties broken by the longer host; a rule listed with both verdicts blocks. Rules without a host or
with any other verdict are ignored, and a null path matches every path.

Each URL is expanded into a few candidate rule keys. A Bloom filter cascade, built over the universe
of all URLs' candidate keys, identifies exactly which are rules; a second cascade identifies the
blocking rules. If a cascade is too large to broadcast, a join is used instead, with the same
verdicts.

A null URL, or one without `://`, has an empty host and path, which no rule matches. Duplicate rows
are each classified.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    flatten,
    from_json,
    isnull,
    least,
    left,
    length,
    lit,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from slopewise.llm.bloom import (
    ERROR_RATE,
    MAX_CASCADE_BYTES,
    CascadeTooLarge,
    build_cascade,
)
from slopewise.llm.rows import pack_rows
from slopewise.llm.web import ascii_lower, url_host, url_path
from slopewise.runtime import join_lookup_table, create_local_df

ALLOW, BLOCK = "allow", "block"
MAX_RULE_SHAPES = 10_000


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Create a rule table from pairs such as `("block", "example.com/private/")`."""
    parts = ((verdict, *rule.partition("/")) for verdict, rule in rules)
    rows = ((host, slash + path, verdict) for verdict, host, slash, path in parts)
    return create_local_df(spark, rows, "host string, path string, verdict string")


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    *,
    key: str = "page_id",
    url: str = "url",
    error_rate: float = ERROR_RATE,
    max_bytes: int = MAX_CASCADE_BYTES,
) -> DataFrame:
    """Return each page's `key`, `host`, `path`, best matching `rule` (or null) and `verdict`.

    Unmatched pages get the `default`. The Bloom filters' `error_rate` trades their size against
    their number, and no cascade over `max_bytes` is broadcast. Neither setting affects verdicts.
    """
    urls_df = pages.select(col(key).alias("id"), col(url).alias("url"))
    classified = _apply_rules(urls_df, rules, default, error_rate, max_bytes)
    return classified.select(col("id").alias(key), "host", "path", "rule", "verdict")


def filter_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, *, url: str = "url"
) -> DataFrame:
    """Return the pages that `classify_urls` allows, unchanged."""
    packed_pages = pack_rows(pages, col(url).alias("url"))
    classified = _apply_rules(
        packed_pages, rules, default, ERROR_RATE, MAX_CASCADE_BYTES
    )
    return classified.filter(col("verdict") == ALLOW).select("row.*")


def _apply_rules(
    df: DataFrame, rules: DataFrame, default: str, error_rate: float, max_bytes: int
) -> DataFrame:
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default must be {ALLOW} or {BLOCK}")
    rules = _prepare_rules(rules)
    df = df.withColumns({"host": url_host("url"), "path": url_path("url")})
    df = df.withColumn("keys", _candidate_keys(rules))
    try:
        with_rules = _match_rules_by_cascades(df, rules, error_rate, max_bytes)
    except CascadeTooLarge:
        with_rules = _match_rules_by_join(df, rules)
    verdict = when(isnull("rule"), default).when(col("blocks"), BLOCK)
    return with_rules.withColumn("verdict", verdict.otherwise(ALLOW))


def _match_rules_by_cascades(
    df: DataFrame, rules: DataFrame, error_rate: float, max_bytes: int
) -> DataFrame:
    """Add the best matching `rule` among each row's `keys`, and whether it `blocks`."""
    universe = df.select(explode_outer("keys"))
    block_keys = rules.filter(col("verdict") == BLOCK).select("key")
    rule_cascade = build_cascade(rules.select("key"), universe, error_rate, max_bytes)
    block_cascade = build_cascade(
        block_keys, rules.select("key"), error_rate, max_bytes
    )
    return (
        df.withColumn("fitting", rule_cascade.members(col("keys")))
        .withColumn("rule", array_max(transform("fitting", _precedence))["rule"])
        .withColumn("blocks", block_cascade.contains(col("rule")))
    )


def _match_rules_by_join(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Like `_match_rules_by_cascades`, for any number of rules. Equal `keys` are matched only once."""
    candidates = df.select("keys").distinct().withColumn("key", explode("keys"))
    ranked_rule = _precedence(col("key")).withField("blocks", col("verdict") == BLOCK)
    matches = join_lookup_table(
        candidates, rules.select("key", "verdict").distinct(), ["key"]
    )
    best_matches = matches.groupBy("keys").agg(F.max(ranked_rule).alias("winner"))
    return join_lookup_table(
        df,
        best_matches.select("keys", "winner.rule", "winner.blocks"),
        ["keys"],
        "left",
    )


def _precedence(rule: Column) -> Column:
    host = substring_index(rule, "/", 1)
    return struct(length(rule), length(host), rule.alias("rule"))


def _prepare_rules(rules: DataFrame) -> DataFrame:
    host = ascii_lower("host")
    path = coalesce("path", lit(""))
    can_match = (
        (host != "") & ~host.contains("/") & ((path == "") | path.startswith("/"))
    )
    return rules.filter(can_match & col("verdict").isin(ALLOW, BLOCK)).select(
        concat(host, path).alias("key"),
        size(split(host, r"\.")).alias("n_labels"),
        length(path).alias("path_length"),
        "verdict",
    )


def _candidate_keys(rules: DataFrame) -> Column:
    """Build a URL's lookup keys: a host suffix plus a path prefix for each rule shape."""

    def build_key(shape: Column) -> Column:
        host_suffix = call_function("substring_index", col("host"), lit("."), -shape[0])
        return concat(host_suffix, left("path", shape[1]))

    return array_distinct(transform(_rule_shapes(rules), build_key))


def _rule_shapes(rules: DataFrame) -> Column:
    """Return the distinct rule shapes as `[n_labels, path_length]` pairs.

    Above `MAX_RULE_SHAPES`, enumerate all shapes of the URL instead, up to the rules' maximum
    label count and path length.
    """
    shapes = (
        rules.select("n_labels", "path_length").distinct().take(MAX_RULE_SHAPES + 1)
    )
    if len(shapes) <= MAX_RULE_SHAPES:
        return from_json(lit(str(list(map(list, shapes)))), "array<array<int>>")
    max_labels, max_path_length = rules.agg(
        F.max("n_labels"), F.max("path_length")
    ).first()
    label_counts = sequence(lit(1), least(size(split("host", r"\.")), lit(max_labels)))
    path_lengths = sequence(lit(0), least(length("path"), lit(max_path_length)))
    return flatten(
        transform(
            label_counts, lambda n: transform(path_lengths, lambda k: array(n, k))
        )
    )
