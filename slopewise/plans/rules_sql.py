"""DuckDB reference queries for the rule jobs."""

from slopewise.plans.steps_sql import (
    BASIC_POINTS,
    EXTENDED_POINTS,
    FAULT_POINTS,
    LITHOLOGY_POINTS,
    RIVER_POINTS,
    ROAD_POINTS,
    RULE_PROBABILITY,
    RULE_SCORE,
    IS_VALID_SITE,
    unpivot_factors_sql,
    finite,
    classification_metrics_sql,
)

HAZARD_SCORE_BASIC = f"""
SELECT site_id,
       CASE WHEN isfinite(slope) AND isfinite(rainfall) AND isfinite(fault_distance)
            THEN round({BASIC_POINTS}, 6) END AS score,
       {RULE_PROBABILITY} AS probability, (score > 0)::INT AS prediction
FROM sites
"""

HAZARD_SCORE_EXTENDED = f"""
SELECT site_id,
       0.5 * ({finite("slope")} - 20) AS slope_points,
       0.2 * ({finite("rainfall")} - 80) AS rainfall_points,
       ({LITHOLOGY_POINTS})::DOUBLE AS lithology_points,
       (CASE WHEN isfinite(fault_distance) THEN {FAULT_POINTS} END)::DOUBLE AS fault_points,
       {finite("twi")} - 8 AS twi_points,
       (CASE WHEN isfinite(river_distance) THEN {RIVER_POINTS} END)::DOUBLE AS river_points,
       (CASE WHEN isfinite(road_distance) THEN {ROAD_POINTS} END)::DOUBLE AS road_points,
       -5 * {finite("curvature")} AS curvature_points,
       {RULE_SCORE} AS score, {RULE_PROBABILITY} AS probability
FROM sites
"""

CUSTOM_RULE_SCORES = f"""
WITH terms AS (SELECT * FROM rule_terms WHERE isfinite(weight)), numeric_terms AS (
    SELECT *, row_number() OVER (
        PARTITION BY site_id, rule_set, factor, kind, anchor > value ORDER BY anchor, term_id
    ) AS closeness
    FROM {unpivot_factors_sql("sites", "site_id")} JOIN terms USING (factor)
    WHERE kind IN ('linear', 'band') AND isfinite(anchor)
), points AS (
    SELECT site_id, rule_set,
           CASE WHEN isfinite(value) IS NOT TRUE THEN NULL
                WHEN kind = 'linear' THEN weight * (value - anchor)
                WHEN anchor > value AND closeness = 1 THEN weight
                ELSE 0 END AS points
    FROM numeric_terms
    UNION ALL
    SELECT site_id, rule_set, CASE WHEN lithology = category THEN weight ELSE 0 END
    FROM (SELECT *, 'lithology' AS factor FROM sites) JOIN terms USING (factor)
    WHERE kind = 'category' AND category IS NOT NULL
)
SELECT site_id, rule_set,
       CASE WHEN count(points) = count(*) THEN round(sum(points), 6) END AS score,
       {RULE_PROBABILITY} AS probability
FROM points GROUP BY site_id, rule_set
"""

RULE_PRESET_COMPARISON = f"""
WITH scored AS (
    SELECT 'basic' AS preset, label, round({BASIC_POINTS}, 6) AS score FROM sites WHERE {IS_VALID_SITE}
    UNION ALL
    SELECT 'extended', label, round({EXTENDED_POINTS}, 6) FROM sites WHERE {IS_VALID_SITE}
)
SELECT preset, coalesce(n_rows, 0) AS n_sites, accuracy, auc, kappa
FROM (VALUES ('basic'), ('extended')) AS presets(preset)
LEFT JOIN {classification_metrics_sql("scored", "preset", threshold=0)} USING (preset)
"""
