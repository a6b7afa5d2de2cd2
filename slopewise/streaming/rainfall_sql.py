"""DuckDB SQL queries for the final results of the rainfall streams."""

from slopewise.plans.steps_sql import RULE_PROBABILITY, RULE_SCORE

_READINGS_CTE = f"""readings AS (
    SELECT *, {RULE_SCORE} AS score
    FROM (SELECT DISTINCT * FROM rain_updates WHERE observed_at IS NOT NULL AND isfinite(rainfall))
    JOIN (SELECT * EXCLUDE (rainfall), {RULE_SCORE} AS mapped_score FROM grid_cells) USING (cell_id)
)"""

STREAM_MAP_REFRESH = f"""
WITH {_READINGS_CTE}
SELECT cell_id, area_id, update_id, observed_at, rainfall, score, {RULE_PROBABILITY} AS probability
FROM readings
QUALIFY row_number() OVER (PARTITION BY cell_id ORDER BY observed_at DESC, update_id DESC) = 1
"""

STREAM_RAINFALL_ALERTS = f"""
WITH {_READINGS_CTE}
SELECT update_id, cell_id, observed_at,
       coalesce(
           lag(score) OVER (PARTITION BY cell_id ORDER BY observed_at, update_id), mapped_score
       ) AS previous_score,
       score
FROM readings WHERE mapped_score IS NOT NULL
QUALIFY score > 0 AND previous_score <= 0
"""
