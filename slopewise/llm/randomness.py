"""Distinguish random strings from ordinary identifiers using two character-level Markov models.

One first-order chain is trained on strings labelled random and one on ordinary strings. A string's
score is its log-likelihood ratio under the two models. Counting and scoring use only built-in Spark
functions, and only the fixed-size transition table is collected to the driver.
"""

import math
from collections import Counter
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    base64,
    col,
    concat,
    concat_ws,
    date_from_unix_date,
    elt,
    explode,
    get,
    greatest,
    initcap,
    inline,
    least,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sha2,
    split,
    struct,
    translate,
    unhex,
    upper,
    xxhash64,
)

from slopewise.llm.samples import bounded_sample

# Rare transitions are smoothed using the transitions between these character classes.
_CLASSES = (ascii_lowercase, ascii_uppercase, digits, "_-", "/", "+")
ALPHABET = "".join(_CLASSES)
_CLASS_OF = {char: char_class for char_class in _CLASSES for char in char_class}
_CLASS_WEIGHT = 0.1
_FIRST = ord(min(ALPHABET))
_LAST = ord(max(ALPHABET))
# Common source code words, used to generate ordinary identifiers.
CODE_WORDS = """
    abstract access account action adapter add api application array async back base batch block
    body box buffer build by byte cache call change check child class click client code column
    config connection content context controller copy count create current data date default delete
    display document driver element empty end entry error event exception execute export factory
    field file filter find first fix flow for format frame from function get global graph group
    handler has hash header height helper http id image impl index info init input instance is item
    java job json key label layout length level line link list load local lock log main manager map
    max message method min model module name network new next node null number object of on open
    option order output page parse path plugin policy pool project property provider proxy public
    query queue read remove request resource response result row run schema search select server
    service session set show size source sql start state stream string style sync system table tag
    task test text thread time to type update url user util value version view web width window
    with work wrapper write xml zone
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios, log(P(random) / P(ordinary)), for each character bigram."""

    log_ratios: dict[str, float]

    def log_ratio(self, string: Column) -> Column:
        """Return the log-likelihood ratio. Bigrams with a character outside `ALPHABET` score 0."""
        # Pad the table with a border of zeros for the initial state and out-of-range characters.
        code_points = range(_FIRST - 1, _LAST + 2)
        flat_ratios = [
            self.log_ratios.get(chr(a) + chr(b), 0.0)
            for a in code_points
            for b in code_points
        ]
        lookup_table = lit(np.array(flat_ratios))

        def accumulate_score(state: Column, char: Column) -> Column:
            code_point = least(
                greatest(F.ascii(char), lit(code_points[0])), lit(code_points[-1])
            )
            char_index = code_point - code_points[0]
            total = state["total"] + get(
                lookup_table, state["row"] * len(code_points) + char_index
            )
            return struct(char_index.alias("row"), total.alias("total"))

        initial_state = struct(lit(0).alias("row"), lit(0.0).alias("total"))
        return aggregate(
            split(string, ""),
            initial_state,
            accumulate_score,
            lambda state: state["total"],
        )


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Train a model on the `sample` and `is_random` columns, skipping rows where either is null."""
    bigrams = regexp_extract_all("sample", lit("(?=([A-Za-z0-9+/_-]{2}))"), 1)
    bigrams_df = samples.dropna(subset="is_random").select(
        "is_random", explode(bigrams).alias("pair")
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, bigram, count in (
        bigrams_df.groupBy("is_random", "pair").count().collect()
    ):
        counts[is_random][bigram] = count
    random_probs = _transition_probabilities(counts[True])
    ordinary_probs = _transition_probabilities(counts[False])
    return RandomnessModel(
        {
            bigram: round(math.log(random_probs[bigram] / ordinary_probs[bigram]), 2)
            for bigram in random_probs
        }
    )


def labelled_samples(
    docs: DataFrame, *, text: str = "text", sample_rows: int = 200
) -> DataFrame:
    """Generate training data (`sample`, `is_random`) for an unlabelled corpus.

    Ordinary samples are `CODE_WORDS` and words from about `sample_rows` texts, plus synthetic
    identifiers, paths and numbers. Random samples are hash digests in encodings commonly used for
    secret keys.
    """
    texts = bounded_sample(docs.select(col(text).alias("text")), sample_rows)
    tokens = texts.select(explode(regexp_extract_all("text", lit("[A-Za-z]{2,40}"), 0)))
    corpus_words = tokens.distinct().select(
        col("col").alias("word"), xxhash64("col").alias("id")
    )
    code_words = docs.sparkSession.range(50 * len(CODE_WORDS)).withColumn(
        "word", _random_code_word(0)
    )
    examples = [
        struct(sample.alias("sample"), lit(is_random).alias("is_random"))
        for sample, is_random in (
            (col("word"), False),
            (_random_identifier(), False),
            (_key(), True),
        )
    ]
    return corpus_words.unionByName(code_words).select(inline(array(*examples)))


def _transition_probabilities(counts: Counter) -> dict[str, float]:
    """Estimate P(second | first) for all bigrams, interpolated with character-class estimates."""
    char_counts = Counter()
    class_counts = Counter()
    class_pair_counts = Counter()
    for (first, second), count in counts.items():
        char_counts[first] += count
        class_counts[_CLASS_OF[first]] += count
        class_pair_counts[_CLASS_OF[first], _CLASS_OF[second]] += count

    def estimate_probability(first: str, second: str) -> float:
        from_class = _CLASS_OF[first]
        to_class = _CLASS_OF[second]
        class_prob = (
            (class_pair_counts[from_class, to_class] + 1)
            / (class_counts[from_class] + len(_CLASSES))
            / len(to_class)
        )
        alphabet_size = len(ALPHABET)
        char_prob = (counts[first + second] + alphabet_size * class_prob) / (
            char_counts[first] + alphabet_size
        )
        return (1 - _CLASS_WEIGHT) * char_prob + _CLASS_WEIGHT * class_prob

    return {
        first + second: estimate_probability(first, second)
        for first in ALPHABET
        for second in ALPHABET
    }


def _draw(salt: int, n_values: int) -> Column:
    return pmod(xxhash64("id", lit(salt)), lit(n_values))


def _random_choice(salt: int, *choices: Column) -> Column:
    return elt(_draw(salt, len(choices)).cast("int") + 1, *choices)


def _random_code_word(salt: int) -> Column:
    words = split(lit(" ".join(CODE_WORDS)), " ")
    return get(words, _draw(salt, len(CODE_WORDS)).cast("int"))


def _random_identifier() -> Column:
    words = [_random_code_word(1), lower("word"), _random_code_word(2)]
    capitalised = [initcap(word) for word in words]
    small_number = _draw(3, 100).cast("string")
    large_number = _draw(4, 10**12).cast("string")
    date = date_from_unix_date(_draw(5, 25_000).cast("int")).cast("string")
    return _random_choice(
        6,
        concat(*words),
        concat(*capitalised),
        concat(words[0], *capitalised[1:]),
        concat(words[0], *capitalised[1:], small_number),
        concat_ws("_", *words),
        concat_ws("_", *words, small_number),
        upper(concat_ws("_", *words)),
        concat_ws("-", *words, date),
        concat_ws("/", *words, small_number),
        large_number,
    )


def _key() -> Column:
    digest = sha2(col("id").cast("string"), 256)
    base64_digest = base64(unhex(digest))
    alphanumeric = translate(base64_digest, "+/=", "")
    return _random_choice(
        7,
        digest,
        upper(digest),
        base64_digest,
        translate(base64_digest, "+/=", "-_"),
        alphanumeric,
        lower(alphanumeric),
        upper(alphanumeric),
    )
