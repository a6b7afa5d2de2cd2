"""DuckDB SQL queries for the final results of the revision streams."""

from slopewise.plans.steps_sql import (
    ALL_FINITE,
    NUMERIC_COLS_SQL,
    RULE_PROBABILITY,
    RULE_SCORE,
    factor_pairs_sql,
    pair_correlations,
)

_SURVEYS_CTE = (
    "surveys AS (SELECT DISTINCT * FROM site_revisions WHERE withdrawn IS NOT TRUE)"
)

STREAM_SITE_SCORING = f"""
WITH {_SURVEYS_CTE}
SELECT revision_id, site_id, surveyed_at, {RULE_SCORE} AS score,
       {RULE_PROBABILITY} AS probability, (score > 0)::INT AS prediction
FROM surveys WHERE {ALL_FINITE}
"""

STREAM_CLASS_COUNTS = """
WITH newest AS (
    SELECT * FROM site_revisions
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY surveyed_at DESC, revision_id DESC) = 1
)
SELECT area_id, count(*) FILTER (label = 0) AS n_safe, count(*) FILTER (label = 1) AS n_landslide,
       2 * least(n_safe, n_landslide) AS n_balanced
FROM newest WHERE area_id IS NOT NULL AND label IN (0, 1) AND withdrawn IS NOT TRUE
GROUP BY area_id
"""

STREAM_FACTOR_CORRELATION = f"""
WITH {_SURVEYS_CTE}
SELECT factor_a, factor_b, coalesce(n_pairs, 0) AS n_pairs, r
FROM {factor_pairs_sql(NUMERIC_COLS_SQL)}
LEFT JOIN {pair_correlations("surveys", "revision_id")} USING (factor_a, factor_b)
WHERE factor_a < factor_b
"""
