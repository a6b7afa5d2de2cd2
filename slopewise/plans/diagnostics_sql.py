"""DuckDB reference queries for the factor diagnostics jobs."""

from slopewise.plans.steps_sql import (
    NUMERIC_COLS_SQL,
    NUMERIC_NAMES,
    IS_VALID_SITE,
    factor_pairs_sql,
    unpivot_factors_sql,
    finite,
    pair_correlations,
)

FACTOR_VALIDATION_REPORT = " UNION ALL ".join(f"""
    SELECT '{table}' AS origin, '{name}' AS factor, count(*) FILTER ({name} IS NULL) AS n_null,
           count(*) FILTER (isnan({name})) AS n_nan, count(*) FILTER (isinf({name})) AS n_infinite,
           count(value) AS n_finite, min(value) AS min_value, max(value) AS max_value,
           avg(value) AS mean_value, stddev_samp(value) AS std_value
    FROM (SELECT {name}, {finite(name)} AS value FROM {table})
    """ for table in ("sites", "grid_cells") for name in NUMERIC_NAMES)

FACTOR_FREQUENCY_RATIO = f"""
WITH placed AS (
    SELECT *, avg(label) OVER (PARTITION BY factor) AS overall_share,
           10 * (rank() OVER (PARTITION BY factor ORDER BY value) - 1)
               // count(*) OVER (PARTITION BY factor) AS decile
    FROM {unpivot_factors_sql("sites", "label")} WHERE label IN (0, 1) AND isfinite(value)
)
SELECT factor, decile::INT AS decile, min(value) AS min_value, max(value) AS max_value,
       count(*) AS n_sites, sum(label)::BIGINT AS n_landslide,
       avg(label) / nullif(max(overall_share), 0) AS frequency_ratio
FROM placed GROUP BY factor, decile
"""

MAP_EXTRAPOLATION_CHECK = f"""
WITH usable AS (SELECT * FROM sites WHERE {IS_VALID_SITE}), ranges AS (
    SELECT factor, min(value) AS low, max(value) AS high
    FROM {unpivot_factors_sql("usable", "site_id")} GROUP BY factor
)
SELECT area_id, factor, count(*) AS n_cells,
       count(*) FILTER (isfinite(value) IS NOT TRUE) AS n_missing,
       count(*) FILTER (isfinite(value) AND (value BETWEEN low AND high) IS NOT TRUE) AS n_outside
FROM {unpivot_factors_sql("grid_cells", "area_id")} LEFT JOIN ranges USING (factor)
GROUP BY area_id, factor
UNION ALL
SELECT area_id, 'lithology', count(*), count(*) - count(lithology), count(lithology) - count(rock)
FROM grid_cells LEFT JOIN (SELECT DISTINCT lithology AS rock FROM usable) ON lithology = rock
GROUP BY area_id
"""

CORRELATION_MATRIX = f"""
SELECT factor_a, factor_b, coalesce(n_pairs, 0) AS n_pairs, r
FROM {factor_pairs_sql(f"{NUMERIC_COLS_SQL}, relief")}
LEFT JOIN {pair_correlations("sites", "site_id", f"{NUMERIC_COLS_SQL}, relief")} USING (factor_a, factor_b)
"""

COLLINEAR_PAIRS_BY_AREA = f"""
SELECT grp AS area_id, factor_a, factor_b, n_pairs AS n_cells, r
FROM {pair_correlations("grid_cells", "cell_id", by="area_id")}
WHERE factor_a < factor_b AND n_pairs >= 3 AND abs(r) >= 0.8
"""
