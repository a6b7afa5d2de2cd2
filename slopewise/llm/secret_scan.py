"""Finding secrets in texts, in one narrow pass of built-in functions.

Three patterns find secrets by their form or context, and a `RandomnessModel` adds strings that look
random wherever they stand. Each kind's matches are the leftmost ones that do not overlap each
other; different kinds may overlap. A null or empty text has no secrets, and every row is scanned on
its own, so ids and repeats do not matter.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    get,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from slopewise.llm.randomness import RandomnessModel
from slopewise.llm.rows import pack_rows


@dataclass(frozen=True)
class SecretPattern:
    """A whole match of `regex` is reported if its `group` has `min_length` characters or more."""

    regex: str
    group: int = 0
    min_length: int = 1

    def secret(self, match: Column) -> Column:
        """The part of a whole match by which it is judged."""
        return regexp_extract(match, self.regex, self.group) if self.group else match


# A telling name with its assigned value, a cloud access key id, and a long hexadecimal string.
PATTERNS = {
    "assign": SecretPattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    "access": SecretPattern("AKIA[A-Z0-9]{16,}"),
    "hex": SecretPattern("[0-9a-f]{24,}"),
}
RANDOM = "random"
_CANDIDATE = SecretPattern("[A-Za-z0-9+/_-]{16,}={0,2}")
_SPANS_SCHEMA = "array<struct<start: int, kind_no: int, end: int, kind: string>>"


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    *,
    min_log_ratio: float = 8.0,
    min_per_character: float = 0.25,
    text: str = "text",
    output: str = "secrets",
) -> DataFrame:
    """Add `output`, replacing any such column: an array of `kind`, `start` and `end`.

    Positions are code points from 0, the end exclusive. Spans are sorted by start, then by kind in
    the order of `PATTERNS` with `RANDOM` last. A string of 16 or more characters is random if its
    log-likelihood ratio reaches `min_log_ratio`, and `min_per_character` for each character.
    """

    def looks_random(string: Column) -> Column:
        needed = greatest(lit(min_log_ratio), F.length(string) * min_per_character)
        return model.log_ratio(string) >= needed

    def is_long_enough(pattern: SecretPattern) -> Callable[[Column], Column]:
        return lambda string: F.length(string) >= pattern.min_length

    kinds = {
        kind: (pattern, is_long_enough(pattern)) for kind, pattern in PATTERNS.items()
    }
    kinds[RANDOM] = _CANDIDATE, looks_random
    rows = pack_rows(docs, coalesce(text, lit("")).alias("text"))
    for kind_no, (kind, (pattern, is_secret)) in enumerate(kinds.items()):
        rows = _with_spans(rows, kind, kind_no, pattern, is_secret)
    spans = transform(
        sort_array(concat(*kinds)),
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return rows.select(col("row").withField(f"`{output}`", spans).alias("row")).select(
        "row.*"
    )


def _with_spans(
    rows: DataFrame,
    kind: str,
    kind_no: int,
    pattern: SecretPattern,
    is_secret: Callable[[Column], Column],
) -> DataFrame:
    """Add the column `kind`. Matches are located by summing their lengths and those of the gaps."""

    def length_if_secret(match: Column) -> Column:
        return when(is_secret(pattern.secret(match)), F.length(match))

    def span(end: Column, length: Column) -> Column:
        return struct(end - length, lit(kind_no), end, lit(kind))

    rows = rows.withColumn("matches", regexp_extract_all("text", lit(pattern.regex), 0))
    rows = rows.withColumn("lengths", transform("matches", length_if_secret))
    gaps = split("text", pattern.regex)
    steps = zip_with(
        gaps, "matches", lambda gap, match: F.length(gap) + F.length(match)
    )
    located = zip_with(_running_sums(steps, F.size("matches")), "lengths", span).cast(
        _SPANS_SCHEMA
    )
    spans = F.filter(located, lambda found: found["start"].isNotNull())
    has_any = array_max("lengths").isNotNull()
    return rows.withColumn(
        kind, when(has_any, spans).otherwise(array().cast(_SPANS_SCHEMA))
    )


def _running_sums(values: Column, size: Column) -> Column:
    """Prefix sums by doubling strides (Hillis and Steele, 1986); appending would be quadratic."""

    def add_earlier(sums: Column, power: Column) -> Column:
        stride = call_function("shiftleft", lit(1), power)
        return transform(
            sums, lambda x, at: x + coalesce(get(sums, at - stride), lit(0))
        )

    return aggregate(sequence(lit(0), F.length(F.bin(size)) - 1), values, add_earlier)
