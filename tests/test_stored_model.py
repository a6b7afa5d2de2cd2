import numpy as np
import pandas as pd
import pytest

from slopewise.factors import FACTORS, NUMERIC_FACTORS
from slopewise.models import ensemble, leaf_tables
from slopewise.plans import stored_model
from slopewise.sources.tables import read_table
from tests.support import (
    read_pandas_table,
    pairwise_auc,
    load_valid_sites,
    compute_reference_margins,
)


def test_node_table_errors_are_reported(spark, odd_dir):
    errors = ensemble.find_node_errors(
        read_table(spark, odd_dir, "tree_nodes").where("tree_id < 8")
    )
    assert sorted(errors.drop("feature").collect()) == [
        (3, 1, "unknown_feature"),
        (3, 2, "unknown_feature"),
        (4, 2, "absent_node"),
        (5, 1, "absent_node"),
        (6, 2, "non_finite_value"),
        (6, 3, "non_finite_value"),
        (7, 4, "absent_node"),
        (7, 5, "absent_node"),
    ]


def test_rejects_model_exceeding_max_nodes(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(ensemble, "MAX_NODES", 10)
    with pytest.raises(ValueError, match="over 10 nodes"):
        stored_model.stored_model_evaluation(spark, odd_dir)


def test_scores_tree_with_hundreds_of_leaves(spark, odd_dir):
    rng = np.random.default_rng(9)
    node_numbers = np.arange(1, 1024)
    nodes = pd.DataFrame(
        {
            "tree_id": 5,
            "node_no": node_numbers,
            "feature": np.where(
                node_numbers < 512, rng.choice(["slope", "rainfall"], 1023), None
            ),
            "node_value": rng.uniform(0, 90, 1023),
        }
    )
    sites = load_valid_sites(odd_dir)[list(FACTORS)]
    model = ensemble.TreeEnsemble.from_nodes(spark.createDataFrame(nodes))
    scored = model.score(spark.createDataFrame(sites)).toPandas()
    np.testing.assert_allclose(scored.margin, compute_reference_margins(nodes, sites))


def test_staged_margins_match_reference_across_multiple_leaf_tables(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(leaf_tables, "_WORDS_PER_TABLE", 32)
    sites = load_valid_sites(small_dir)
    nodes = read_pandas_table(small_dir, "tree_nodes")
    model = ensemble.TreeEnsemble.from_nodes(read_table(spark, small_dir, "tree_nodes"))
    one_hot = (sites.lithology == rock_type for rock_type in model.factors.rock_types)
    features = np.array(
        [*(sites[name] for name in model.factors.numeric), *one_hot], dtype=float
    )
    tree_counts = (1, 32, 75, 200)
    for n_trees, margins in zip(
        tree_counts, model.margins(features, tree_counts).T, strict=True
    ):
        first_trees = nodes[nodes.tree_id.rank(method="dense") <= n_trees]
        np.testing.assert_allclose(
            margins, compute_reference_margins(first_trees, sites), atol=1e-9
        )


@pytest.mark.parametrize(
    "pin", [("lithology", "Mudstone"), ("lithology", "Chalk"), ("slope", 5)]
)
def test_single_udf_call_returns_baseline_and_pinned_margins(spark, odd_dir, pin):
    model = ensemble.TreeEnsemble.from_nodes(read_table(spark, odd_dir, "tree_nodes"))
    cells = read_table(spark, odd_dir, "grid_cells")
    scored = model.score_pinned(cells, *pin).select(
        "cell_id", "margin", "pinned_margin"
    )
    plan = scored._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("both_margins(") == 1
    expected = cells.select("cell_id", model.margin(), model.margin(**dict([pin])))
    assert sorted(scored.collect()) == sorted(expected.collect())


def test_scenario_map_can_override_numeric_factor(spark, odd_dir):
    scenario = stored_model.mudstone_scenario_map(
        spark, odd_dir, factor="slope", value=5
    ).toPandas()
    cells = scenario.merge(read_pandas_table(odd_dir, "grid_cells")).assign(slope=5.0)
    margins = compute_reference_margins(read_pandas_table(odd_dir, "tree_nodes"), cells)
    np.testing.assert_allclose(cells.scenario_probability, 1 / (1 + np.exp(-margins)))
    with pytest.raises(ValueError, match="cannot pin snow"):
        stored_model.mudstone_scenario_map(spark, odd_dir, factor="snow", value=1)


def test_partial_dependence_matches_brute_force_rescoring(spark, odd_dir):
    sites = read_pandas_table(odd_dir, "sites")
    nodes = read_pandas_table(odd_dir, "tree_nodes")
    sites = sites[np.isfinite(sites[list(NUMERIC_FACTORS)]).all(axis=1)]
    actual = stored_model.partial_dependence(spark, odd_dir).collect()
    assert len({row[:2] for row in actual}) == 35
    for factor, step_no, pinned_value, n_sites, mean_probability in actual:
        margins = compute_reference_margins(
            nodes, sites.assign(**{factor: pinned_value})
        )
        grid_values = np.linspace(sites[factor].min(), sites[factor].max(), 5)
        assert pinned_value == pytest.approx(grid_values[step_no], abs=1e-6)
        assert n_sites == len(sites)
        assert mean_probability == pytest.approx((1 / (1 + np.exp(-margins))).mean())


def test_partial_dependence_without_sites_has_no_rows(spark, empty_dir):
    assert stored_model.partial_dependence(spark, empty_dir).isEmpty()


def test_permutation_importance_is_close_to_the_mean_over_permutations(
    spark, small_dir
):
    sites = load_valid_sites(small_dir)
    nodes = read_pandas_table(small_dir, "tree_nodes")
    rng = np.random.default_rng(0)

    def compute_shuffled_auc(factor):
        shuffled = sites.assign(**{factor: rng.permutation(sites[factor].to_numpy())})
        return pairwise_auc(sites.label, compute_reference_margins(nodes, shuffled))

    actual = stored_model.permutation_importance(spark, small_dir).collect()
    base_auc = pairwise_auc(sites.label, compute_reference_margins(nodes, sites))
    assert sorted(row.factor for row in actual) == sorted(FACTORS)
    assert max(actual, key=lambda row: row.auc_drop).factor == "lithology"
    for row in actual:
        mean_shuffled_auc = np.mean(
            [compute_shuffled_auc(row.factor) for _ in range(3)]
        )
        assert row.base_auc == pytest.approx(base_auc)
        assert row.shuffled_auc == pytest.approx(mean_shuffled_auc, abs=0.05)
        assert row.auc_drop == row.base_auc - row.shuffled_auc
