"""DuckDB reference queries for the rule-based map jobs."""

from slopewise.plans.steps_sql import (
    RULE_MAP,
    RULE_PROBABILITY,
    RULE_SCORE,
    SCORED_CELLS,
    finite,
)

_CELLS_WITH_SITE_COUNTS = f"""(
    SELECT c.cell_id, c.area_id, score, probability, count(site_id) AS n_sites,
           count(*) FILTER (label = 0) AS n_safe, count(*) FILTER (label = 1) AS n_landslide
    FROM {SCORED_CELLS} c LEFT JOIN sites USING (cell_id) GROUP BY ALL
)"""

RULE_SUSCEPTIBILITY_MAP = f"""
SELECT cell_id, area_id, grid_row, grid_col, score, probability FROM {RULE_MAP}
"""

RASTER_ROWS = f"""
WITH cells AS (
    SELECT *, min(grid_col) OVER area AS first_col, max(grid_col) OVER area AS last_col
    FROM {RULE_MAP} WINDOW area AS (PARTITION BY area_id)
), folded AS (
    SELECT area_id, grid_row, first_col, last_col, count(probability) AS n_scored,
           map_from_entries(list((grid_col, probability))) AS by_col
    FROM cells GROUP BY ALL
)
SELECT area_id, grid_row, first_col, n_scored,
       [by_col[col] FOR col IN generate_series(first_col, last_col)] AS probabilities
FROM folded
"""

SCENARIO_SWEEP = f"""
WITH variants AS (
    SELECT * EXCLUDE (score) REPLACE (
        coalesce(s.lithology, lithology) AS lithology,
        coalesce({finite("s.road_distance")}, road_distance) AS road_distance,
        coalesce({finite("s.rain_shift")}, 0)
            + coalesce({finite("s.rain_scale")}, 1) * rainfall AS rainfall
    ), score AS mapped_score
    FROM (SELECT *, unnest((SELECT list(scenarios) FROM scenarios)) AS s FROM {SCORED_CELLS})
)
SELECT s.scenario_id, area_id, count(*) AS n_cells, avg({RULE_PROBABILITY}) AS mean_probability,
       count(*) FILTER (score > 0) AS n_hazardous,
       count(*) FILTER (score > 0 AND mapped_score <= 0) AS n_newly_hazardous
FROM (SELECT *, {RULE_SCORE} AS score FROM variants)
GROUP BY ALL
"""

AREA_SUSCEPTIBILITY_SUMMARY = f"""
SELECT area_id, area_name, count(cell_id) AS n_cells, count(score) AS n_scored,
       count(*) FILTER (score > 0) AS n_hazardous, avg(probability) AS mean_probability,
       median(probability) AS median_probability, max(probability) AS max_probability
FROM study_areas LEFT JOIN {RULE_MAP} USING (area_id)
GROUP BY area_id, area_name
"""

TOP_HAZARD_CELLS = f"""
SELECT area_id,
       (row_number() OVER (PARTITION BY area_id ORDER BY score DESC, cell_id))::INT AS place,
       cell_id, score, probability, n_sites
FROM {_CELLS_WITH_SITE_COUNTS} QUALIFY place <= 20
"""

MAP_OVERVIEW_TILES = f"""
SELECT area_id, tile_size, floor(grid_row / tile_size)::INT AS tile_row,
       floor(grid_col / tile_size)::INT AS tile_col, count(*) AS n_cells,
       avg(probability) AS mean_probability, max(probability) AS max_probability
FROM (SELECT *, unnest([4, 16, 64]) AS tile_size FROM {SCORED_CELLS})
GROUP BY ALL
"""

MAP_INVENTORY_VALIDATION = f"""
WITH classed AS (
    SELECT *, 1 + (probability > 0.2)::INT + (probability > 0.4)::INT + (probability > 0.6)::INT
              + (probability > 0.8)::INT AS class_no
    FROM {_CELLS_WITH_SITE_COUNTS}
), classes AS (
    SELECT class_no, count(cell_id) AS n_cells,
           coalesce(sum(n_landslide), 0)::BIGINT AS n_landslide,
           coalesce(sum(n_safe), 0)::BIGINT AS n_safe
    FROM (SELECT unnest([1, 2, 3, 4, 5]) AS class_no) LEFT JOIN classed USING (class_no)
    GROUP BY class_no
)
SELECT *, (n_landslide / nullif(sum(n_landslide) OVER (), 0))
          / (nullif(n_cells, 0) / sum(n_cells) OVER ()) AS frequency_ratio
FROM classes
"""

MAP_SUCCESS_RATE = f"""
WITH ranked AS (
    SELECT score, row_number() OVER down AS place, count(*) OVER down AS n_cells,
           sum(n_landslide) OVER down AS captured, sum(n_landslide) OVER () AS known
    FROM {_CELLS_WITH_SITE_COUNTS} WINDOW down AS (ORDER BY score DESC)
), cutoffs AS (
    SELECT top_percent, (top_percent * (SELECT count(*) FROM ranked) + 99) // 100 AS place
    FROM generate_series(1, 100) AS percents(top_percent)
)
SELECT top_percent::INT AS top_percent, score AS cutoff_score, n_cells,
       captured::BIGINT AS n_landslide, captured / nullif(known, 0) AS captured_share
FROM cutoffs JOIN ranked USING (place)
"""
