"""DuckDB SQL queries for the final results of the monitoring streams."""

from slopewise.plans.steps_sql import (
    HAS_VALID_LABEL_AND_SCORE,
    classification_metrics_sql,
)
from slopewise.plans.stored_model_sql import STORED_MODEL_MAP

STREAM_CELL_SCORING = f"""
SELECT area_id, count(*) AS n_cells, count(margin) AS n_scored,
       count(*) FILTER (margin > 0) AS n_hazardous, avg(probability) AS mean_probability
FROM ({STORED_MODEL_MAP}) GROUP BY area_id
"""

STREAM_DAILY_METRICS = f"""
WITH dated AS (
    SELECT *, make_timestamp(epoch_us(scored_at))::DATE AS score_date
    FROM holdout_scores WHERE {HAS_VALID_LABEL_AND_SCORE}
)
SELECT candidate_id, score_date, tn, fp, fn, tp, accuracy, kappa
FROM {classification_metrics_sql("dated", "candidate_id, score_date")}
"""
