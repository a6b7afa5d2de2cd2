import math

import numpy as np
import pytest

from slopewise.functions.rules import BASIC_RULE
from slopewise.operators import hazard
from slopewise.plans import rules
from slopewise.sources.workspace import Workspace
from tests.support import (
    NEUTRAL_FACTORS,
    make_arrow_table,
    load_valid_sites,
    write_tables,
)


def test_thresholds_are_strict_and_bands_are_mutually_exclusive(spark):
    cases = [
        ((20, 80, "Limestone", 500, 8, 800, 500, 0), (0, 0, 0.5)),
        ((20, 80, "Limestone", 500, 8, 300, 200, 0), (0, 9, 0.710950)),
        ((30, 100, "Mudstone", 499, 10, 299, 199, -1), (44, 69, 0.998993)),
        ((10, 30, "Granite", 4000, 6, 2000, 1500, 1), (-25, -32, 0.039166)),
        ((20, 80, None, 500, math.nan, 800, 500, 0), (0, None, None)),
        ((-1e308, 80, "mudstone", 500, 8, 800, 500, 0), (-5e307, -5e307, 0.0)),
    ]
    sites = make_arrow_table(
        "sites",
        (dict(zip(NEUTRAL_FACTORS, values, strict=True)) for values, _ in cases),
    )
    scored = hazard.with_hazard(
        hazard.with_score(spark.createDataFrame(sites), BASIC_RULE, "basic")
    )
    actual = scored.select("basic", "score", "probability").collect()
    for row, (_, expected) in zip(actual, cases, strict=True):
        assert tuple(row) == pytest.approx(expected, abs=1e-6)


def test_ignored_terms_are_reported_with_a_reason(spark, odd_dir, tmp_path):
    rules.custom_rule_scores(spark, odd_dir, tmp_path)
    ignored = Workspace(spark, tmp_path).table("ignored_terms").read()
    assert sorted(row.reason for row in ignored.collect()) == [
        "anchor is not finite",
        "category is missing",
        "factor is not a numeric one",
        "factor is not lithology",
        "kind is unknown",
        "weight is not finite",
    ]


def test_rule_set_supports_1000_terms(spark, tmp_path):
    base_term = {"rule_set": "long", "kind": "linear", "factor": "slope", "weight": 0.5}
    terms = [base_term | {"term_id": i, "anchor": float(i)} for i in range(1000)]
    data_dir = write_tables(
        tmp_path, rule_terms=terms, sites=[NEUTRAL_FACTORS | {"site_id": 1}]
    )
    score = rules.custom_rule_scores(spark, data_dir).first().score
    assert score == sum(0.5 * (20 - i) for i in range(1000))


def test_fitted_weights_maximise_the_likelihood(spark, small_dir, tmp_path):
    sites = load_valid_sites(small_dir).query("lithology != 'Granite'")
    records = sites[["site_id", "label", *NEUTRAL_FACTORS]].to_dict("records")
    fitted = rules.rule_weight_fit(
        spark, write_tables(tmp_path, sites=records)
    ).toPandas()
    terms = {
        "intercept": np.ones(len(sites)),
        "slope": sites.slope - 20,
        "rainfall": sites.rainfall - 80,
        "twi": sites.twi - 8,
        "curvature": sites.curvature,
        "mudstone": sites.lithology == "Mudstone",
        "granite": np.zeros(len(sites)),
        "fault_near": sites.fault_distance < 500,
        "river_near": sites.river_distance < 300,
        "river_mid": sites.river_distance.between(300, 800, "left"),
        "road_near": sites.road_distance < 200,
        "road_mid": sites.road_distance.between(200, 500, "left"),
    }
    assert sorted(fitted.term) == sorted(terms)
    design = np.array([terms[name] for name in fitted.term], float)
    labels = sites.label.to_numpy()
    probabilities = 1 / (1 + np.exp(-fitted.weight.to_numpy() @ design / 10))
    assert np.abs(design @ (labels - probabilities)).max() < 1e-6
    assert fitted.weight[fitted.term == "granite"].item() == 0
    assert set(fitted.n_sites) == {len(sites)}
    expected_loss = -np.log(
        np.where(labels == 1, probabilities, 1 - probabilities)
    ).mean()
    assert fitted.log_loss.to_numpy() == pytest.approx(expected_loss)


def test_weight_fit_handles_separable_data_and_collinear_terms(spark, tmp_path):
    sites = [
        NEUTRAL_FACTORS
        | {
            "site_id": n,
            "slope": float(n),
            "lithology": "Mudstone",
            "label": int(n > 5),
        }
        for n in range(12)
    ]
    fitted = rules.rule_weight_fit(
        spark, write_tables(tmp_path, sites=sites)
    ).toPandas()
    assert len(fitted) == 12 and np.isfinite(fitted.weight).all()
    assert fitted.log_loss.max() < 0.01
