import subprocess
import sys

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark import RDD
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, least, lit, pmod

from slopewise.factors import BASIC_FACTORS, EXTENDED_FACTORS, FactorSet
from slopewise.models import boosting
from slopewise.models.boosting import FitSpec
from slopewise.models.ensemble import NODE_FIELDS, TreeEnsemble
from slopewise.models.histograms import (
    MAX_BLOCK_ROWS,
    Block,
    BoostSettings,
    Tree,
    init_trees,
)
from slopewise.models.leaf_tables import LEAF
from slopewise.models.tallies import PackedPairs, cross_sums
from slopewise.operators.validation import usable_sites
from slopewise.plans import training
from slopewise.plans.steps import read_sites
from tests.support import compute_reference_margins

SMALL_BOOST_SETTINGS = BoostSettings(trees=3, max_depth=3)


@pytest.fixture(scope="module")
def sites(spark, small_dir):
    valid_df = usable_sites(read_sites(spark, small_dir, EXTENDED_FACTORS, "area_id"))
    return valid_df.withColumn("fold", pmod("site_id", lit(3)).cast("int"))


def assert_same_model(a: TreeEnsemble, b: TreeEnsemble):
    for name in NODE_FIELDS:
        np.testing.assert_array_equal(getattr(a, name), getattr(b, name))


def fit_exact_greedy_tree(x, gradient, hessian, depth, gains):
    """Fit a second-order tree by exhaustive split search and return each row's leaf value."""

    def score_node(mask):
        return gradient[mask].sum() ** 2 / (hessian[mask].sum() + 1)

    values = np.full(len(x), -gradient.sum() / (hessian.sum() + 1))
    splits = [
        (score_node(left) + score_node(~left) - score_node(left | ~left), feature, left)
        for feature in range(x.shape[1] if depth else 0)
        for left in (
            x[:, feature] < threshold for threshold in np.unique(x[:, feature])
        )
        if min(hessian[left].sum(), hessian[~left].sum()) >= 1
    ]
    gain, feature, left = max(
        splits, key=lambda split: split[0], default=(0, None, None)
    )
    if gain > 1e-6:
        gains[feature].append(gain)
        for side in (left, ~left):
            values[side] = fit_exact_greedy_tree(
                x[side], gradient[side], hessian[side], depth - 1, gains
            )
    return values


def test_model_and_importances_match_exact_greedy_boosting(spark):
    rng = np.random.default_rng(1)
    x = rng.integers(0, 12, (600, 3)).astype(float)
    labels = (rng.random(600) < 1 / (1 + np.exp(2 - x[:, 0] * x[:, 1] / 12))).astype(
        int
    )
    margins = np.full(600, np.log((labels.sum() + 0.5) / (600.5 - labels.sum())))
    gains = [[], [], []]
    for _ in range(6):
        probs = 1 / (1 + np.exp(-margins))
        margins += 0.3 * fit_exact_greedy_tree(
            x, probs - labels, probs * (1 - probs), 3, gains
        )

    factors = FactorSet(("a", "b", "c"), rock_types=())
    train_pdf = pd.DataFrame(x, columns=factors.numeric).assign(
        label=labels, lithology=""
    )
    train_df = spark.createDataFrame(train_pdf.reset_index(names="site_id"))
    settings = BoostSettings(6, 3, 0.3, row_share=1, column_share=1, staggered=False)
    model = boosting.fit_model(train_df, factors, settings)
    np.testing.assert_allclose(
        model.score(train_df).toPandas().margin, margins, atol=1e-3
    )
    mean_gains = np.array([np.mean(feature_gains or 0) for feature_gains in gains])
    importances = [row.importance for row in sorted(model.importances(spark).collect())]
    assert importances == pytest.approx(mean_gains / mean_gains.sum(), abs=1e-3)


def test_staggered_trees_take_exact_newton_steps_and_reach_similar_loss(spark, sites):
    def fit_node_table(**options):
        settings = BoostSettings(20, row_share=1, **options)
        return (
            boosting.fit_model(sites, EXTENDED_FACTORS, settings)
            .to_nodes(spark)
            .toPandas()
        )

    def compute_log_loss(nodes):
        return np.logaddexp(
            0, (1 - 2 * rows.label) * compute_reference_margins(nodes, rows)
        ).mean()

    rows, nodes = sites.toPandas(), fit_node_table()
    for tree_id in range(1, 20):
        probs = 1 / (
            1 + np.exp(-compute_reference_margins(nodes[nodes.tree_id < tree_id], rows))
        )
        terms = pd.DataFrame(
            {"gradient": probs - rows.label, "curvature": probs * (1 - probs)}
        )
        sums = terms.groupby(
            compute_reference_margins(nodes[nodes.tree_id == tree_id], rows)
        ).sum()
        newton_steps = -0.1 * sums.gradient / (sums.curvature + 1)
        np.testing.assert_allclose(sums.index, newton_steps, atol=1e-4)
    assert compute_log_loss(nodes) == pytest.approx(
        compute_log_loss(fit_node_table(staggered=False)), rel=0.03
    )


def test_base_job_aggregates_across_partitions_once_per_tree(
    spark, medium_dir, monkeypatch
):
    def record_partition_count(histograms, *args):
        partition_counts.append(histograms.getNumPartitions())
        return tree_reduce(histograms, *args)

    partition_counts, tree_reduce = [], RDD.treeReduce
    monkeypatch.setattr(RDD, "treeReduce", record_partition_count)
    training.base_model_evaluation(
        spark, medium_dir, settings=BoostSettings(trees=10, max_depth=4)
    )
    assert partition_counts == [2] * 13


def test_base_job_partitions_blocks_without_python_shuffle(
    spark, small_dir, monkeypatch
):
    def record_lineage(histograms, *args):
        lineages.append(histograms.toDebugString())
        return tree_reduce(histograms, *args)

    lineages, tree_reduce = [], RDD.treeReduce
    monkeypatch.setattr(RDD, "treeReduce", record_lineage)
    training.base_model_evaluation(
        spark, small_dir, settings=BoostSettings(trees=1, max_depth=1)
    )
    assert [b"PairwiseRDD" in lineage for lineage in lineages] == [False]


def test_pass_runs_one_task_per_core_with_few_folds_per_task(sites, monkeypatch):
    def record_fits(histograms, *args):
        passes.append(
            histograms.mapPartitions(lambda sums: [set().union(*sums)]).collect()
        )
        return tree_reduce(histograms, *args)

    passes, tree_reduce = [], RDD.treeReduce
    monkeypatch.setattr(RDD, "treeReduce", record_fits)
    monkeypatch.setattr(boosting, "core_count", lambda spark: 3)
    fit_specs = [
        FitSpec(BoostSettings(trees=1, max_depth=1), fold) for fold in range(3)
    ]
    boosting.fit_models(sites, BASIC_FACTORS, fit_specs, block_rows=150)
    assert [list(map(len, tasks)) for tasks in passes] == [[1, 1, 1]]


def test_passes_prefer_executor_with_cached_blocks(sites, monkeypatch):
    def record_location(histograms, *args):
        # The scheduler only resolves cache locations when a job starts, so query it afterwards.
        sums = tree_reduce(histograms, *args)
        sc = histograms.context._jsc.sc()
        locations.append(sc.getPreferredLocs(histograms._jrdd.rdd(), 0).mkString())
        return sums

    locations, tree_reduce = [], RDD.treeReduce
    monkeypatch.setattr(RDD, "treeReduce", record_location)
    boosting.fit_model(sites, BASIC_FACTORS, BoostSettings(trees=9, max_depth=1))
    assert [location.partition("_")[0] for location in locations[1:]] == [
        "executor"
    ] * 8


def test_pass_reads_cached_blocks_and_margins_without_extra_worker(sites, monkeypatch):
    def record_storage_levels(histograms, *args):
        deps = histograms._jrdd.rdd().dependencies().head().rdd().dependencies()
        storage_levels[:] = (
            deps.apply(i).rdd().getStorageLevel() for i in range(deps.size())
        )
        return tree_reduce(histograms, *args)

    storage_levels, tree_reduce = [], RDD.treeReduce
    monkeypatch.setattr(RDD, "treeReduce", record_storage_levels)
    boosting.fit_model(sites, BASIC_FACTORS, SMALL_BOOST_SETTINGS)
    assert [level.useMemory() for level in storage_levels] == [True, True]


@pytest.mark.parametrize("n_rows", [0, 50, 70_000])
def test_batched_histograms_match_per_tree_histograms(n_rows):
    rng = np.random.default_rng(2)
    trees, columns = (
        [(rng.integers(size, size=n_rows, dtype=np.uint8), size) for size in sizes]
        for sizes in ((17, 8, 5, 3, 1), (64, 1, 256, 7, 2, 2, 2))
    )
    values = rng.integers(-(2**40), 2**40, n_rows)
    cols_by_tree = [sorted(rng.permutation(len(columns))[:5]) for _ in trees]
    actual = cross_sums(values, trees, columns, cols_by_tree)
    for sums, (slots, n_slots), tree_cols in zip(
        actual, trees, cols_by_tree, strict=True
    ):
        expected = [
            np.zeros((n_slots, columns[column][1]), np.int64) for column in tree_cols
        ]
        for histogram, column in zip(expected, tree_cols, strict=True):
            np.add.at(histogram, (slots, columns[column][0]), values)
        np.testing.assert_array_equal(sums, np.hstack(expected))


@pytest.mark.parametrize("n_rows", [0, 50, MAX_BLOCK_ROWS])
@pytest.mark.parametrize(
    "highs", [(0, 0), (-(2**14), 2**14), (2**14, 2**14), (-(2**14), -16_000)]
)
def test_packed_pair_sums_are_exact_for_skewed_bins(n_rows, highs):
    rng = np.random.default_rng(3)
    trees, columns = (
        [
            (rng.integers(n_used, size=n_rows, dtype=np.uint8), size)
            for n_used, size in sizes
        ]
        for sizes in (
            [(17, 17), (2, 9), (5, 5), (1, 1)],
            [(64, 64), (1, 64), (256, 256), (2, 2)],
        )
    )
    lows, highs = (
        rng.integers(*bounds, n_rows, endpoint=True) for bounds in ((0, 2**12), highs)
    )
    pairs = PackedPairs(lows.astype(np.float32), highs.astype(np.float32))
    cols_by_tree = [range(4)] * 4
    actual = cross_sums(pairs, trees, columns, cols_by_tree)
    for sums, (slots, n_slots) in zip(actual, trees, strict=True):
        expected = [np.zeros((n_slots, size), np.int64) for _, size in columns]
        for histogram, (bins, _) in zip(expected, columns, strict=True):
            np.add.at(histogram, (slots, bins), (highs << 32) + lows)
        np.testing.assert_array_equal(sums, np.hstack(expected), strict=True)


def test_rock_indicators_share_bincount_calls_with_numeric_factors(monkeypatch):
    def record_bincount(indices, *args):
        input_sizes.append(len(indices))
        return bincount(indices, *args)

    rng = np.random.default_rng(5)
    n_bins = [64] * 7 + [2] * 3
    n_rows = 1000
    *bins, labels = (
        rng.integers(size, size=n_rows, dtype=np.uint8) for size in [*n_bins, 2]
    )
    block = Block(
        np.array(bins),
        n_bins,
        labels,
        rng.integers(2**32, size=n_rows, dtype=np.uint32),
    )
    tree = next(init_trees(BoostSettings(column_share=1), 0, len(n_bins)))
    input_sizes, bincount = [], np.bincount
    monkeypatch.setattr(np, "bincount", record_bincount)
    block.histograms(block.advanced(0.0, []), [tree])
    assert input_sizes == [n_rows] * 7


def test_histograms_from_many_tasks_are_shuffled_only_when_large(sites, monkeypatch):
    def record_depth(histograms, merge_fn, depth):
        passes.append((histograms.getNumPartitions(), depth))
        return tree_reduce(histograms, merge_fn, depth)

    passes, tree_reduce = [], RDD.treeReduce
    monkeypatch.setattr(RDD, "treeReduce", record_depth)
    monkeypatch.setattr(boosting, "core_count", lambda spark: 20)
    fit_specs = [
        FitSpec(BoostSettings(trees=1, max_depth=1), fold) for fold in range(3)
    ]
    with boosting.trainer(sites, BASIC_FACTORS, fit_specs, block_rows=100) as train:
        direct_models = train(fit_specs)
        assert passes == [(20, 1)]
        monkeypatch.setattr(boosting, "_SUMS_PER_MERGE", 100)
        shuffled_models = train(fit_specs)
    assert passes == [(20, 1), (20, 2)]
    for pair in zip(direct_models, shuffled_models, strict=True):
        assert_same_model(*pair)


@pytest.mark.parametrize("n_splits", [0, 1, 7, 254, 255, 300])
def test_rows_reach_correct_leaves_in_unbalanced_trees(n_splits):
    rng = np.random.default_rng(4)
    bins = rng.integers(64, size=(12, 2000), dtype=np.uint8)
    nodes = np.ones(2000, int)
    tree = Tree([], 1, 0, np.arange(2**16, dtype=np.float32), [1])
    for _ in range(n_splits):
        leaf_index = rng.choice(np.flatnonzero(np.array(tree.leaves) < 2**15))
        node, column, last_bin = (
            tree.leaves[leaf_index],
            *rng.integers([12, 64]).tolist(),
        )
        tree.leaves[leaf_index : leaf_index + 1] = 2 * node, 2 * node + 1
        tree.splits.append((node, column, last_bin, 1.0))
        nodes = np.where(nodes == node, 2 * node + (bins[column] > last_bin), nodes)
    block = Block(bins, [64] * 12, np.zeros(2000, np.uint8), np.zeros(2000, np.uint32))
    np.testing.assert_array_equal(block.advanced(0.0, [tree]), nodes)


def test_worker_reuses_array_memory(pytestconfig):
    worker_script = """
import resource
import numpy as np
from slopewise.models import boosting

list(boosting._histograms({}, []))
before = resource.getrusage(resource.RUSAGE_SELF).ru_minflt
for _ in range(100):
    [np.ones(80_000) for _ in range(20)]
print(resource.getrusage(resource.RUSAGE_SELF).ru_minflt - before)
"""
    page_faults = subprocess.check_output(
        [sys.executable, "-c", worker_script], cwd=pytestconfig.rootpath
    )
    assert int(page_faults) < 20_000


@pytest.mark.parametrize("n_kept", [0, 803])
def test_rock_indicators_are_cached_as_bits(n_kept):
    row_ids = np.arange(1000)
    features = np.column_stack([row_ids % 50, np.eye(31)[row_ids % 31]])
    columns = {
        "label": row_ids % 2,
        "fold": (row_ids < n_kept).astype(int),
        "draw": row_ids,
    }
    table = pa.table({"features": list(features), **columns})
    edges = [np.arange(1.0, 50), *[np.ones(1)] * 31]
    (view,) = boosting._iter_binned_views(
        table, {FitSpec(SMALL_BOOST_SETTINGS, held_out=0).binning: edges}
    )
    assert (
        sum(len(value) for value in view.values() if isinstance(value, bytes))
        == 9 * n_kept
    )
    block = boosting._view_to_block(view)
    np.testing.assert_array_equal(block.bins.T, features[:n_kept])
    np.testing.assert_array_equal(block.labels, columns["label"][:n_kept])


def test_bin_count_limits_split_thresholds(sites):
    model = boosting.fit_model(
        sites, BASIC_FACTORS, BoostSettings(trees=10, bins=4, edge_sample_rows=100)
    )
    assert len(set(model.node_value[model.feature_no == 0])) in (2, 3)


def test_models_are_unaffected_by_block_count_and_cache_eviction(sites, monkeypatch):
    fit_specs = [
        FitSpec(BoostSettings(trees=14, max_depth=2), 1),
        FitSpec(SMALL_BOOST_SETTINGS),
    ]
    expected = boosting.fit_models(sites, EXTENDED_FACTORS, fit_specs)

    def reduce_and_evict_cache(histograms, *args):
        sums = tree_reduce(histograms, *args)
        for cached_rdd in histograms.context._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        return sums

    tree_reduce = RDD.treeReduce
    monkeypatch.setattr(RDD, "treeReduce", reduce_and_evict_cache)
    monkeypatch.setattr(boosting, "_PASSES_PER_CHECKPOINT", 8)
    actual = boosting.fit_models(
        sites.repartition(3), EXTENDED_FACTORS, fit_specs, block_rows=150
    )
    for pair in zip(actual, expected, strict=True):
        assert_same_model(*pair)


def test_held_out_fold_does_not_affect_model(sites):
    without_fold, with_fold = boosting.fit_models(
        sites,
        BASIC_FACTORS,
        [FitSpec(SMALL_BOOST_SETTINGS, 0), FitSpec(SMALL_BOOST_SETTINGS)],
    )
    assert_same_model(
        without_fold,
        boosting.fit_model(
            sites.where("fold <> 0"), BASIC_FACTORS, SMALL_BOOST_SETTINGS
        ),
    )
    assert not np.array_equal(without_fold.node_value, with_fold.node_value)


def test_every_tree_respects_max_depth_and_column_subsampling(sites):
    model = boosting.fit_model(
        sites, EXTENDED_FACTORS, BoostSettings(trees=30, column_share=0.3)
    )
    splits = pd.DataFrame({"tree": model.tree_id, "feature": model.feature_no})
    features_per_tree = splits[splits.feature != LEAF].groupby("tree").feature.nunique()
    assert len(features_per_tree) == 30 and features_per_tree.max() == 3
    assert model.node_no.max() in range(16, 32)


def test_group_models_match_separate_fits_for_small_and_large_groups(sites):
    grouped_df = sites.withColumn("part", least(col("fold"), lit(1)))
    models = boosting.fit_group_models(
        grouped_df, "part", BASIC_FACTORS, SMALL_BOOST_SETTINGS, block_rows=450
    )
    scored_df = boosting.group_margins(
        grouped_df, models, "part", BASIC_FACTORS
    ).select("site_id", "margin")
    expected = []
    for subset_df in (grouped_df.where("part = 0"), grouped_df.where("part = 1")):
        model = boosting.fit_model(subset_df, BASIC_FACTORS, SMALL_BOOST_SETTINGS)
        expected += model.score(subset_df).select(scored_df.columns).collect()
    assert sorted(scored_df.collect()) == sorted(expected)


def test_training_on_invalid_rows_raises_clear_error(spark, odd_dir):
    with pytest.raises(PySparkException, match="finite factors"):
        boosting.fit_model(
            read_sites(spark, odd_dir), EXTENDED_FACTORS, SMALL_BOOST_SETTINGS
        )


@pytest.mark.parametrize(
    "change", [{"trees": 0}, {"max_depth": 40}, {"row_share": 1.5}]
)
def test_invalid_settings_are_rejected(change):
    with pytest.raises(ValueError, match="invalid settings"):
        BoostSettings(**change)
