"""Hazard scoring with preset rules, user-defined rule sets and what-if scenarios."""

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    from_json,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from slopewise.factors import NUMERIC_FACTORS
from slopewise.functions.labels import predicted_class
from slopewise.functions.numeric import finite_or_null, is_finite, round_score
from slopewise.functions.rules import (
    EXTENDED_RULE,
    Bands,
    Category,
    Linear,
    Rule,
    hazard_probability,
)
from slopewise.runtime import collect_settings

MAX_RULE_TERMS = 10_000
MAX_SCENARIOS = 10_000


def with_score(
    df: DataFrame, rule: Rule = EXTENDED_RULE, name: str = "score"
) -> DataFrame:
    """Add the rule's score, rounded to six decimals, or null if a numeric input is missing."""
    return df.withColumn(name, round_score(rule.points()))


def with_hazard(df: DataFrame, rule: Rule = EXTENDED_RULE) -> DataFrame:
    """Add `score`, `probability` and `prediction`."""
    score = col("score")
    return with_score(df, rule).withColumns(
        {
            "probability": hazard_probability(score),
            "prediction": predicted_class(score, 0.0),
        }
    )


def score_valid_rows(df: DataFrame, rule: Rule = EXTENDED_RULE) -> DataFrame:
    """Filter to rows where the rule's numeric factors are finite, then apply `with_hazard`."""
    return with_hazard(df.filter(is_finite(*rule.numeric_factors)), rule)


def scores_by_rule(
    df: DataFrame,
    rules: Mapping[str, Rule],
    keep_cols: Sequence[str],
    name: str = "rule_set",
) -> DataFrame:
    """Return `keep_cols`, the rule name and `score` for each row and rule, in a single scan."""
    scores = array(*(struct(lit(key), rule.points()) for key, rule in rules.items()))
    typed_scores = scores.cast(f"array<struct<{name}: string, score: double>>")
    return df.select(*keep_cols, inline(typed_scores)).withColumn(
        "score", round_score("score")
    )


def ignored_terms(df: DataFrame) -> DataFrame:
    """Return the rule terms that fail validation, with the error in a `reason` column."""
    return df.withColumn("reason", _term_validation_error()).filter(
        col("reason").isNotNull()
    )


def compile_rules(df: DataFrame) -> dict[str, Rule]:
    """Compile the valid terms in `df` into rules, keyed by rule set name."""
    valid_terms = collect_settings(
        df.filter(_term_validation_error().isNull()), MAX_RULE_TERMS, "rule_terms"
    )
    terms_by_rule_set = defaultdict(list)
    for term in sorted(valid_terms, key=lambda term: term.term_id):
        terms_by_rule_set[term.rule_set].append(term)
    return {name: _build_rule(terms) for name, terms in terms_by_rule_set.items()}


def apply_scenarios(cells_df: DataFrame, scenarios_df: DataFrame) -> DataFrame:
    """Return one row per cell and scenario, with `scenario_id` and its factor overrides applied.

    Scenario settings are inlined as literals, so cells are exploded map-side without a join.
    """
    settings_df = scenarios_df.select(
        "scenario_id",
        "lithology",
        finite_or_null("road_distance"),
        coalesce(finite_or_null("rain_scale"), lit(1.0)).alias("rain_scale"),
        coalesce(finite_or_null("rain_shift"), lit(0.0)).alias("rain_shift"),
    )
    scenario_rows = collect_settings(settings_df, MAX_SCENARIOS, "scenarios")
    literals = from_json(
        lit(json.dumps([row.asDict() for row in scenario_rows])),
        ArrayType(settings_df.schema),
    )
    scenario = col("_scenario")
    return (
        cells_df.withColumn("_scenario", explode(literals))
        .withColumns(
            {
                "scenario_id": scenario.scenario_id,
                "lithology": coalesce(scenario.lithology, "lithology"),
                "road_distance": coalesce(scenario.road_distance, "road_distance"),
                "rainfall": scenario.rain_shift + scenario.rain_scale * col("rainfall"),
            }
        )
        .drop("_scenario")
    )


def _term_validation_error() -> Column:
    kind, factor = col("kind"), col("factor")
    category_error = when(factor != "lithology", "factor is not lithology").when(
        col("category").isNull(), "category is missing"
    )
    numeric_error = when(
        ~factor.isin(*NUMERIC_FACTORS), "factor is not a numeric one"
    ).when(~is_finite("anchor"), "anchor is not finite")
    return (
        when(~kind.isin("linear", "band", "category"), "kind is unknown")
        .when(~is_finite("weight"), "weight is not finite")
        .when(kind == "category", category_error)
        .otherwise(numeric_error)
    )


def _build_rule(terms: Sequence[Row]) -> Rule:
    """Build a rule from terms sorted by `term_id`, keeping the first of duplicate band bounds."""
    compiled, bands = [], defaultdict(dict)
    for term in terms:
        if term.kind == "linear":
            compiled.append(Linear(term.factor, term.weight, term.anchor))
        elif term.kind == "category":
            compiled.append(Category(term.factor, term.category, term.weight))
        else:
            bands[term.factor].setdefault(term.anchor, term.weight)
    compiled += [
        Bands(factor, tuple(sorted(steps.items()))) for factor, steps in bands.items()
    ]
    return Rule(tuple(compiled))
