"""DuckDB reference queries for the layer jobs, using a brute-force nearest-feature search."""

from slopewise.plans.steps_sql import ALL_FINITE, RULE_SCORE, finite

_IS_POINT = "isfinite(f.x) AND isfinite(f.y)"
_IS_LINE = "(isfinite(f.x) AND f.y IS NULL OR isfinite(f.y) AND f.x IS NULL)"


def _nearest_features_sql(geometry_filter: str) -> str:
    return f"""(
        SELECT cell_id, min(metres) FILTER (kind = 'fault') AS fault_m,
               first(feature_id ORDER BY metres, feature_id) FILTER (kind = 'fault') AS fault_id,
               min(metres) FILTER (kind = 'river') AS river_m,
               min(metres) FILTER (kind = 'road') AS road_m
        FROM (
            SELECT cell_id, kind, feature_id, round(
                50 * sqrt(coalesce(c.x - f.x, 0) ** 2 + coalesce(c.y - f.y, 0) ** 2), 3
            ) AS metres
            FROM grid_cells c JOIN map_features f USING (area_id)
            WHERE isfinite(c.x) AND isfinite(c.y) AND ({geometry_filter})
        )
        GROUP BY cell_id
    )"""


PREDICTION_GRID = """
SELECT area_id, cell_no, (cell_no // 50)::INT AS grid_row, (cell_no % 50)::INT AS grid_col,
       round(x_min + grid_col * (x_max - x_min) / 49, 6) AS x,
       round(y_min + grid_row * (y_max - y_min) / 49, 6) AS y
FROM (SELECT *, unnest(range(2500)) AS cell_no FROM study_areas)
WHERE isfinite(x_min) AND isfinite(x_max) AND isfinite(y_min) AND isfinite(y_max)
"""

COORDINATE_FACTOR_LAYERS = f"""
SELECT cell_id, round(0.6 * x, 6) AS slope_trend, round(2.5 * y, 6) AS rainfall_trend,
       round(8 + 0.02 * y, 6) AS twi_trend,
       round(50 * sqrt((x - 50) ** 2 + (y - 50) ** 2), 6) AS fault_m,
       round(50 * abs(x - 10), 6) AS river_m, round(50 * abs(y - 20), 6) AS road_m
FROM (SELECT cell_id, {finite("x")} AS x, {finite("y")} AS y FROM grid_cells)
"""

NEAREST_FAULT_DISTANCE = f"""
SELECT cell_id, area_id, fault_id AS feature_id, fault_m AS distance_m
FROM grid_cells LEFT JOIN {_nearest_features_sql(_IS_POINT)} USING (cell_id)
"""

RIVER_ROAD_DISTANCE = f"""
SELECT cell_id, area_id, river_m, road_m
FROM grid_cells LEFT JOIN {_nearest_features_sql(_IS_LINE)} USING (cell_id)
"""

NEW_FEATURE_IMPACT = f"""
WITH lowered AS (
    SELECT * REPLACE (
        least(fault_distance, fault_m) AS fault_distance,
        least(river_distance, river_m) AS river_distance,
        least(road_distance, road_m) AS road_distance
    )
    FROM (SELECT *, {RULE_SCORE} AS score_before FROM grid_cells WHERE {ALL_FINITE})
    JOIN {_nearest_features_sql(f"{_IS_POINT} OR {_IS_LINE}")} USING (cell_id)
)
SELECT cell_id, area_id, score_before, {RULE_SCORE} AS score_after,
       1 / (1 + exp(-score_after / 10)) AS probability_after
FROM lowered WHERE score_after <> score_before
"""
