"""DuckDB reference queries for the feature jobs."""

from slopewise.plans.steps_sql import ALL_FINITE, NUMERIC_COLS_SQL, finite

_LEVELS = "SELECT coalesce(list_sort(list(DISTINCT lithology)), []) FROM sites"
_INDICATORS = "[(level IS NOT DISTINCT FROM lithology)::INT FOR level IN levels]"

LITHOLOGY_ONE_HOT = f"""
SELECT site_id, lithology, (list_position(levels, lithology) - 1)::INT AS level_no,
       {_INDICATORS} AS indicators
FROM (SELECT *, ({_LEVELS} WHERE lithology IS NOT NULL) AS levels FROM sites)
"""

ALIGNED_CELL_FEATURES = f"""
SELECT cell_id, CASE WHEN {ALL_FINITE} THEN [{NUMERIC_COLS_SQL}] || {_INDICATORS} END AS features,
       lithology IS NOT NULL AND NOT list_contains(levels, lithology) AS is_unseen
FROM (
    SELECT *, ({_LEVELS} WHERE lithology IS NOT NULL AND label IN (0, 1)) AS levels FROM grid_cells
)
"""

DERIVED_RELIEF = f"""
SELECT site_id, 2 * {finite("slope")} AS derived_relief,
       round({finite("relief")} - {finite("derived_relief")}, 6) AS residual
FROM sites
"""
