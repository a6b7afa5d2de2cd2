"""Check Shapley values and critical rainfall thresholds against brute-force implementations."""

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from slopewise.factors import FACTORS, NUMERIC_FACTORS
from slopewise.plans import stored_model
from tests.support import (
    NEUTRAL_FACTORS,
    read_pandas_table,
    compute_reference_margins,
    write_tables,
)

# Edge cases: splits that no site reaches, a factor repeated on one path, an unknown feature,
# missing nodes and an infinite node value.
NODES = [
    (1, 1, "rainfall", 90.0),
    (1, 2, "lithology_Granite", 0.5),
    (1, 3, "rainfall", 140.0),
    (1, 4, "lithology_Mudstone", 0.5),
    (1, 5, None, -2.0),
    (1, 6, "slope", 20.0),
    (1, 7, None, -0.4),
    (1, 8, None, -0.3),
    (1, 9, None, 0.6),
    (1, 13, None, 1.5),
    (2, 1, "twi", 1000.0),
    (2, 2, "curvature", math.inf),
    (2, 3, "aspect", 1.0),
    (2, 6, "slope", 25.0),
    (2, 7, None, 9.0),
    (2, 12, None, -1.0),
    (2, 13, None, 0.2),
    (3, 1, None, 0.1),
    (4, 2, None, 5.0),
]


@pytest.fixture(scope="module")
def tangled_dir(tmp_path_factory):
    rng = np.random.default_rng(0)

    def sample_factors(twi_values):
        return NEUTRAL_FACTORS | {
            "slope": float(rng.choice([10, 20, 30])),
            "rainfall": float(rng.choice([50, 90, 120, 200])),
            "lithology": rng.choice(["Granite", "Mudstone", "Schist", None]),
            "twi": float(rng.choice(twi_values)),
        }

    node_cols = ("tree_id", "node_no", "feature", "node_value")
    return write_tables(
        tmp_path_factory.mktemp("tangled"),
        tree_nodes=[dict(zip(node_cols, node, strict=True)) for node in NODES],
        sites=[sample_factors([8, math.nan]) | {"site_id": n} for n in range(80)],
        grid_cells=[
            sample_factors([8, 2000, math.inf]) | {"cell_id": n, "area_id": 1}
            for n in range(90)
        ],
    )


def complete(data_dir, table_name):
    rows = read_pandas_table(data_dir, table_name)
    return rows[np.isfinite(rows[list(NUMERIC_FACTORS)]).all(axis=1)]


def coalition_value(cells, sites, coalition):
    def get_feature_values(rows, feature):
        if feature.startswith("lithology_"):
            return (rows.lithology == feature.removeprefix("lithology_")).to_numpy(
                float
            )
        return rows[feature].to_numpy() if feature in FACTORS else np.zeros(len(rows))

    def traverse(tree_id, node_no, node_sites):
        feature, value = nodes.get((tree_id, node_no), (None, 0.0))
        if feature is None or not math.isfinite(value):
            return value if math.isfinite(value) else 0.0
        goes_left = get_feature_values(node_sites, feature) < value
        left_weight = get_feature_values(cells, feature) < value
        if (
            feature.replace("_Granite", "").replace("_Mudstone", "")
            in set(FACTORS) - coalition
        ):
            left_weight = goes_left.mean() if len(node_sites) else 0.5
        left_value = traverse(tree_id, 2 * node_no, node_sites[goes_left])
        return left_weight * left_value + (1 - left_weight) * traverse(
            tree_id, 2 * node_no + 1, node_sites[~goes_left]
        )

    nodes = {node[:2]: node[2:] for node in NODES}
    return sum(traverse(tree_id, 1, sites) for tree_id in range(1, 5))


def test_effects_match_brute_force_shapley_values(spark, tangled_dir):
    cells = complete(tangled_dir, "grid_cells")
    sites = complete(tangled_dir, "sites")
    actual = (
        stored_model.cell_hazard_explanation(spark, tangled_dir)
        .orderBy("cell_id")
        .toPandas()
    )
    coalitions = [
        frozenset(subset) for size in range(9) for subset in combinations(FACTORS, size)
    ]
    payoffs = {
        coalition: coalition_value(cells, sites, coalition) for coalition in coalitions
    }
    np.testing.assert_allclose(actual.base_margin, payoffs[frozenset()])
    np.testing.assert_allclose(actual.margin, payoffs[frozenset(FACTORS)], atol=1e-6)
    for factor in FACTORS:
        expected = sum(
            (payoffs[coalition | {factor}] - payoffs[coalition])
            / (8 * math.comb(7, len(coalition)))
            for coalition in coalitions
            if factor not in coalition
        )
        np.testing.assert_allclose(actual[f"{factor}_effect"], expected, atol=1e-12)


def test_full_model_effects_and_base_margin_sum_to_margin(spark, small_dir):
    actual = stored_model.cell_hazard_explanation(spark, small_dir).toPandas()
    assert len(actual) == len(complete(small_dir, "grid_cells"))
    assert actual.base_margin.nunique() == 1
    total = actual.base_margin + actual.filter(like="_effect").sum(axis=1)
    np.testing.assert_allclose(total, actual.margin, atol=1e-6)


@pytest.mark.parametrize("folder", ["tangled_dir", "small_dir", "odd_dir"])
def test_critical_rainfall_is_lowest_with_positive_margin(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    cells, nodes = complete(data_dir, "grid_cells"), read_pandas_table(
        data_dir, "tree_nodes"
    )
    actual = (
        stored_model.critical_rainfall_map(spark, data_dir)
        .toPandas()
        .set_index("cell_id")
    )
    assert sorted(actual.index) == sorted(cells.cell_id)

    cells = cells.sample(min(len(cells), 100), random_state=0)
    thresholds = nodes.node_value[
        (nodes.feature == "rainfall") & np.isfinite(nodes.node_value)
    ]
    scenarios = (
        cells.assign(rainfall=np.maximum(cells.rainfall, threshold))
        for threshold in thresholds.unique()
    )
    candidates = pd.concat([cells, *scenarios]).sort_values("rainfall")
    positives = candidates.assign(
        margin=compute_reference_margins(nodes, candidates)
    ).query("margin > 0")
    expected = (
        positives.groupby("cell_id")[["rainfall", "margin"]]
        .first()
        .reindex(cells.cell_id)
    )
    critical_values = actual.loc[
        cells.cell_id, ["critical_rainfall", "critical_margin"]
    ]
    np.testing.assert_allclose(critical_values, expected, atol=1e-9)
