import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from slopewise.operators import metrics, roc
from slopewise.plans import evaluation
from slopewise.runtime import create_local_df
from tests.support import read_pandas_table, pairwise_auc, write_tables

LABELS = (1, 1, 1, 0, 0, 0, 1, 0, 0, 0, 0)
SCORES = (0.9, 0.8, 0.7, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1, 0.05)


@pytest.fixture(scope="module")
def worked_example(spark):
    return create_local_df(
        spark, zip(LABELS, SCORES, strict=True), "label int, score double"
    )


@pytest.fixture(scope="module")
def hard_scores_dir(tmp_path_factory):
    """Write score sets that are smooth, clustered, tied, far outside [0, 1], small or one-class."""
    rng = np.random.default_rng(3)
    labels = rng.integers(0, 2, 30_000)
    signal = rng.normal(labels, 1.0)
    candidates = [
        (labels, signal),
        (labels, 0.5 + signal * 1e-12),
        (labels, np.round(signal)),
        (labels, np.where(signal < 0.5, -7.0, np.exp(20 * signal))),
        (labels[:5000], np.full(5000, 0.5)),
        ([0, 1, 0, 1, 0], [0.1, 0.2, 0.2, 0.9, 0.95]),
        ([1, 1, 0, 2], [0.3, 0.4, np.nan, 0.1]),
    ]
    rows = (
        {"candidate_id": candidate_id, "label": label, "score": score}
        for candidate_id, columns in enumerate(candidates)
        for label, score in zip(*columns, strict=True)
    )
    return write_tables(tmp_path_factory.mktemp("scores"), holdout_scores=rows)


def collect_by_candidate(df):
    return {row.candidate_id: row for row in df.collect()}


def load_valid_scores_by_candidate(data_dir):
    scores = read_pandas_table(data_dir, "holdout_scores")
    return scores[scores.label.isin([0, 1]) & np.isfinite(scores.score)].groupby(
        "candidate_id"
    )


def exact_roc_curve(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    cum_counts = rows.groupby("score").label.agg(["size", "sum"]).iloc[::-1].cumsum()
    fp = np.r_[0, cum_counts["size"] - cum_counts["sum"]]
    tp = np.r_[0, cum_counts["sum"]]
    return fp / fp[-1], tp / tp[-1]


def test_summary_metrics_match_worked_example(worked_example):
    summary = roc.summarise_probabilities(worked_example).first()
    assert (summary.tn, summary.fp, summary.fn, summary.tp) == (5, 2, 1, 3)
    assert (summary.accuracy, summary.kappa, summary.auc) == pytest.approx(
        (8 / 11, 26 / 59, 0.875)
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    assert summary.auc == pytest.approx(evaluator.evaluate(worked_example))


def test_classification_report_matches_worked_example(worked_example):
    report = metrics.class_report(metrics.confusion_counts(worked_example)).collect()
    assert {row[0]: row[1:] for row in report} == {
        "safe": pytest.approx((5 / 6, 5 / 7, 10 / 13, 7)),
        "landslide": pytest.approx((0.6, 0.75, 2 / 3, 4)),
        "accuracy": pytest.approx((None, None, 8 / 11, 11)),
        "macro_avg": pytest.approx((0.716667, 0.732143, 0.717949, 11), abs=1e-6),
        "weighted_avg": pytest.approx((0.748485, 0.727273, 0.731935, 11), abs=1e-6),
    }


def test_roc_curve_matches_worked_example(worked_example):
    points = sorted(
        roc.curve_points(roc.count_labels_by_score(worked_example)).collect()
    )
    assert [point.fp for point in points] == [0, 0, 0, 1, 2, 3, 3, 4, 5, 6, 7]
    assert [point.tp for point in points] == [0, 1, 2, 3, 3, 3, 4, 4, 4, 4, 4]
    assert [point.threshold for point in points if not point.is_corner] == [
        0.6,
        0.3,
        0.2,
        0.1,
    ]


def test_approx_auc_is_within_error_bound(spark, hard_scores_dir):
    actual = collect_by_candidate(evaluation.approx_roc_auc(spark, hard_scores_dir))
    assert len(actual) == 7
    for candidate_id, rows in load_valid_scores_by_candidate(hard_scores_dir):
        _, n_safe, n_landslide, auc = actual[candidate_id]
        assert [n_safe, n_landslide] == list(np.bincount(rows.label, minlength=2))
        if n_safe:
            fpr, tpr = exact_roc_curve(rows)
            assert auc == pytest.approx(np.trapezoid(tpr, fpr), abs=0.0014)
        else:
            assert auc is None


def test_approx_roc_points_are_close_to_exact_curve(spark, hard_scores_dir):
    points = (
        evaluation.approx_roc_points(spark, hard_scores_dir)
        .toPandas()
        .sort_values("step_no")
    )
    assert set(points.candidate_id) == set(range(6))
    for candidate_id, curve in points.groupby("candidate_id"):
        assert list(curve.fpr) == [step / 100 for step in range(101)]
        assert curve.tpr.is_monotonic_increasing and curve.tpr.iloc[-1] == 1
        fpr, tpr = exact_roc_curve(
            load_valid_scores_by_candidate(hard_scores_dir).get_group(candidate_id)
        )
        # fpr + tpr increases along the curve, and the nearest point on it has the same sum.
        assert (
            np.abs(np.interp(curve.fpr + curve.tpr, fpr + tpr, tpr) - curve.tpr).max()
            <= 0.0007
        )


def test_auc_standard_error_matches_bootstrap(spark, odd_dir):
    actual = collect_by_candidate(evaluation.auc_confidence_interval(spark, odd_dir))
    assert set(actual) == {1, 2, 3, 4, 6}
    assert actual[4].std_error == 0
    rng = np.random.default_rng(0)
    for candidate_id, row in actual.items():
        rows = (
            load_valid_scores_by_candidate(odd_dir)
            .get_group(candidate_id)
            .sort_values("label")
        )
        class_scores = [rows.score[rows.label == label].to_numpy() for label in (0, 1)]
        resamples = (
            np.concatenate([rng.choice(c, len(c)) for c in class_scores])
            for _ in range(1500)
        )
        bootstrap_std = np.std(
            [pairwise_auc(rows.label, scores) for scores in resamples]
        )
        assert row.auc == pytest.approx(pairwise_auc(rows.label, rows.score))
        assert row.std_error == pytest.approx(bootstrap_std, rel=0.08)
        assert row.auc_high - row.auc_low == pytest.approx(2 * 1.96 * row.std_error)
