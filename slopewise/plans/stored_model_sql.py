"""DuckDB reference queries for the stored-model jobs, traversing trees with a recursive CTE."""

from slopewise.plans.steps_sql import (
    ALL_FINITE,
    IS_VALID_SITE,
    model_margins_sql,
    classification_metrics_sql,
)

_COMPLETE_CELLS_CTE = f"complete AS (SELECT * FROM grid_cells WHERE {ALL_FINITE})"

STORED_MODEL_MAP = f"""
WITH {_COMPLETE_CELLS_CTE}
SELECT cell_id, area_id, margin, 1 / (1 + exp(-margin)) AS probability,
       (margin > 0)::INT AS prediction
FROM grid_cells LEFT JOIN {model_margins_sql("complete", "cell_id")} USING (cell_id)
"""

MUDSTONE_SCENARIO_MAP = f"""
WITH {_COMPLETE_CELLS_CTE}, mudstone AS (SELECT * REPLACE ('Mudstone' AS lithology) FROM complete)
SELECT cell_id, 1 / (1 + exp(-mapped.margin)) AS probability,
       1 / (1 + exp(-pinned.margin)) AS scenario_probability,
       mapped.margin <= 0 AND pinned.margin > 0 AS turns_hazardous
FROM {model_margins_sql("complete", "cell_id")} mapped
JOIN {model_margins_sql("mudstone", "cell_id")} pinned USING (cell_id)
"""

STORED_MODEL_EVALUATION = f"""
WITH usable AS (SELECT * FROM sites WHERE {IS_VALID_SITE}), scored AS (
    SELECT 'stored' AS model, label, margin AS score
    FROM usable JOIN {model_margins_sql("usable", "site_id")} USING (site_id)
)
SELECT coalesce(tn, 0) AS tn, coalesce(fp, 0) AS fp, coalesce(fn, 0) AS fn, coalesce(tp, 0) AS tp,
       accuracy, auc, kappa
FROM (SELECT 'stored' AS model) LEFT JOIN {classification_metrics_sql("scored", "model", threshold=0)} USING (model)
"""
