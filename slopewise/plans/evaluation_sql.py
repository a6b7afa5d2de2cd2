"""DuckDB reference queries for the evaluation jobs."""

from slopewise.plans.steps_sql import (
    HAS_VALID_LABEL_AND_SCORE,
    classification_metrics_sql,
)

_VALID_SCORES_CTE = (
    f"counted AS (SELECT * FROM holdout_scores WHERE {HAS_VALID_LABEL_AND_SCORE})"
)
_ROC_CURVE_CTES = """
steps AS (
    SELECT candidate_id, score AS threshold, sum(1 - label) AS fp_step, sum(label) AS tp_step
    FROM counted GROUP BY ALL
    UNION ALL
    SELECT DISTINCT candidate_id, NULL, 0, 0 FROM counted
), curve AS (
    SELECT candidate_id, row_number() OVER down - 1 AS point_no, threshold,
           (sum(fp_step) OVER down)::BIGINT AS fp, (sum(tp_step) OVER down)::BIGINT AS tp,
           sum(fp_step) OVER whole AS n_safe, sum(tp_step) OVER whole AS n_landslide,
           lead(fp_step) OVER down = fp_step AND lead(tp_step) OVER down = tp_step AS goes_straight
    FROM steps
    WINDOW whole AS (PARTITION BY candidate_id),
           down AS (PARTITION BY candidate_id ORDER BY threshold DESC NULLS FIRST)
)
"""

CONFUSION_MATRIX = f"""
WITH {_VALID_SCORES_CTE}
SELECT candidate_id, unnest([0, 0, 1, 1]) AS label, unnest([0, 1, 0, 1]) AS prediction,
       unnest([tn, fp, fn, tp]) AS n_rows
FROM {classification_metrics_sql("counted", "candidate_id")}
"""

CLASSIFICATION_REPORT = f"""
WITH {_VALID_SCORES_CTE}, counts AS {classification_metrics_sql("counted", "candidate_id")}, classes AS (
    SELECT candidate_id, report_row, coalesce(hits / nullif(predicted, 0), 0) AS "precision",
           coalesce(hits / nullif(support, 0), 0) AS recall,
           coalesce(2 * hits / nullif(predicted + support, 0), 0) AS f1, support
    FROM (
        SELECT candidate_id, 'safe' AS report_row, tn AS hits, tn + fn AS predicted,
               tn + fp AS support
        FROM counts
        UNION ALL
        SELECT candidate_id, 'landslide', tp, tp + fp, tp + fn FROM counts
    )
)
SELECT * FROM classes
UNION ALL
SELECT candidate_id, 'accuracy', NULL, NULL, accuracy, n_rows FROM counts
UNION ALL
SELECT candidate_id, 'macro_avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY candidate_id
UNION ALL
SELECT candidate_id, 'weighted_avg', weighted_avg("precision", support),
       weighted_avg(recall, support), weighted_avg(f1, support), sum(support)::BIGINT
FROM classes GROUP BY candidate_id
"""

ROC_CURVE = f"""
WITH {_VALID_SCORES_CTE}, {_ROC_CURVE_CTES}
SELECT candidate_id, point_no, threshold, fp, tp, fp / nullif(n_safe, 0) AS fpr,
       tp / nullif(n_landslide, 0) AS tpr, point_no <= 1 OR goes_straight IS NOT TRUE AS is_corner
FROM curve
"""

FOLD_METRICS = f"""
WITH {_VALID_SCORES_CTE}
SELECT candidate_id, fold, n_rows, n_landslide, accuracy, auc, kappa
FROM {classification_metrics_sql("counted", "candidate_id, fold")} WHERE fold IS NOT NULL
"""

BEST_CANDIDATE = f"""
WITH {_VALID_SCORES_CTE}, means AS (
    SELECT candidate_id, count(auc) AS n_aucs,
           CASE WHEN count(auc) = 5 THEN round(avg(auc), 9) END AS mean_auc
    FROM {classification_metrics_sql("counted", "candidate_id, fold")} WHERE fold BETWEEN 0 AND 4 GROUP BY ALL
)
SELECT candidates.*, coalesce(n_aucs, 0)::INT AS n_folds, mean_auc,
       CASE WHEN mean_auc IS NOT NULL
            THEN row_number() OVER (ORDER BY mean_auc DESC NULLS LAST, candidate_id)
       END::INT AS place,
       place IS NOT DISTINCT FROM 1 AS is_best
FROM candidates LEFT JOIN means USING (candidate_id)
"""

BEST_THRESHOLD = f"""
WITH {_VALID_SCORES_CTE}, {_ROC_CURVE_CTES}
SELECT candidate_id, threshold, tp, fp, tp / n_landslide AS tpr, fp / n_safe AS fpr
FROM curve WHERE point_no > 0 AND n_safe > 0 AND n_landslide > 0
QUALIFY row_number() OVER (
    PARTITION BY candidate_id ORDER BY tp * n_safe - fp * n_landslide DESC, threshold DESC
) = 1
"""

AREA_MODEL_METRICS = f"""
WITH {_VALID_SCORES_CTE}, located AS (
    SELECT counted.*, area_id FROM counted JOIN sites USING (site_id) WHERE area_id IS NOT NULL
)
SELECT candidate_id, area_id, n_rows, n_sites, accuracy, auc, kappa
FROM {classification_metrics_sql("located", "candidate_id, area_id")}
JOIN (SELECT candidate_id, area_id, count(DISTINCT site_id) AS n_sites FROM located GROUP BY ALL)
USING (candidate_id, area_id)
"""

CALIBRATION_TABLE = """
SELECT candidate_id, len([step FOR step IN range(1, 10) IF step / 10 <= score])::INT AS bin_no,
       count(*) AS n_rows, avg(score) AS mean_score, avg(label) AS landslide_share,
       avg(-ln(greatest(CASE label WHEN 1 THEN score ELSE 1 - score END, 1e-15))) AS log_loss
FROM holdout_scores WHERE label IN (0, 1) AND score BETWEEN 0 AND 1
GROUP BY candidate_id, bin_no
"""

MODEL_COMPARISON_REPORT = f"""
WITH {_VALID_SCORES_CTE}
SELECT candidate_id, trees, max_depth, learning_rate, coalesce(n_rows, 0) AS n_rows,
       coalesce(n_all, 0) - coalesce(n_rows, 0) AS n_skipped, accuracy, auc, kappa
FROM candidates
FULL JOIN (SELECT candidate_id, count(*) AS n_all FROM holdout_scores GROUP BY ALL)
    USING (candidate_id)
LEFT JOIN {classification_metrics_sql("counted", "candidate_id")} USING (candidate_id)
"""
