import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc

from slopewise.factors import EXTENDED_FACTORS
from slopewise.operators import sampling
from slopewise.plans import sampling as jobs
from slopewise.sources.workspace import Workspace
from tests.support import (
    read_pandas_table,
    session_settings,
    load_valid_sites,
    write_tables,
)

class_sizes = st.tuples(st.integers(0, 10**12), st.integers(0, 10**12))


def make_labelled_df(spark, n_safe, n_landslide):
    return spark.range(n_safe + n_landslide).withColumn(
        "label", (col("id") >= n_safe).cast("int")
    )


def count_range(counts):
    return counts.max() - counts.min()


@settings(deadline=None, database=None)
@given(class_sizes, st.fractions(0, 1))
def test_quotas_sum_to_total_and_are_proportional_within_rounding(sizes, fraction):
    total = math.ceil(sum(sizes) * fraction)
    quotas = sampling.allocate_proportionally(sizes, total)
    assert sum(quotas) == total
    for size, quota in zip(sizes, quotas, strict=True):
        assert quota <= size
        assert abs(quota * sum(sizes) - size * total) <= sum(sizes) / 2


@settings(deadline=None, database=None)
@given(class_sizes, st.integers(1, 12))
def test_fold_sizes_differ_by_at_most_one_overall_and_per_class(sizes, n_folds):
    counts = np.array(sampling.fold_sizes(sizes, n_folds))
    assert tuple(counts.sum(axis=1)) == sizes
    assert (
        max(
            count_range(counts[0]),
            count_range(counts[1]),
            count_range(counts.sum(axis=0)),
        )
        <= 1
    )


def test_allocation_breaks_remainder_ties_in_favour_of_safe_class():
    assert sampling.allocate_proportionally((5, 5), 3) == (2, 1)


@pytest.mark.parametrize(
    ("sizes", "balance", "test_sizes", "train_sizes"),
    [
        ((40, 310), "all", (12, 12), (28, 28)),
        ((310, 5), "all", (2, 1), (3, 4)),
        ((40, 310), "train", (12, 93), (28, 28)),
        ((1, 1), "all", (1, 0), (0, 1)),
        ((0, 10), "none", (0, 3), (0, 7)),
    ],
)
def test_split_row_counts_match_reported_sizes(
    spark, sizes, balance, test_sizes, train_sizes
):
    split = sampling.split_classes(
        make_labelled_df(spark, *sizes), "id", folds=5, balance=balance
    )
    assert split.class_sizes == sizes
    assert (split.test_sizes, split.train_sizes) == (test_sizes, train_sizes)
    pdf = split.rows.toPandas()
    for subset, expected in (("test", test_sizes), ("train", train_sizes)):
        assert (
            tuple(np.bincount(pdf.label[pdf.subset == subset], minlength=2)) == expected
        )
    assert pdf.fold.notna().equals(pdf.subset == "train")
    assert count_range(np.bincount(pdf.fold.dropna().astype(int), minlength=5)) <= 1


def test_sampling_depends_on_seed_but_not_on_row_order_or_partitioning(spark):
    def split_and_shuffle(df, seed):
        split = sampling.split_classes(df, "id", seed, folds=3).rows
        return (
            sampling.with_shuffled_index(split, "id", seed)
            .toPandas()
            .set_index("id")
            .sort_index()
        )

    df = make_labelled_df(spark, 150, 450)
    baseline = split_and_shuffle(df, 42)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "13"}):
        assert baseline.equals(
            split_and_shuffle(df.orderBy(desc("id")).repartition(5), 42)
        )
    reseeded = split_and_shuffle(df, 43)
    assert (baseline.subset != reseeded.subset).mean() > 0.3
    assert abs(baseline.row_no.corr(reseeded.row_no)) < 0.2


def test_sample_has_exact_size_and_is_not_biased_by_id(spark, medium_dir):
    sites = read_pandas_table(medium_dir, "sites")
    sample = jobs.sample_exact(spark, medium_dir).toPandas()
    assert sorted(sample.draw_no) == list(range(1, math.ceil(len(sites) / 10) + 1))
    assert set(sample.n_sites) == {len(sites)}
    assert sample.site_id.is_unique
    assert len(sample.merge(sites, on=["site_id", "area_id", "label"])) == len(sample)
    assert (sample.site_id < sites.site_id.median()).mean() == pytest.approx(
        0.5, abs=0.06
    )


def test_rejects_sample_larger_than_table(spark, odd_dir):
    with pytest.raises(ValueError, match="cannot draw"):
        jobs.sample_exact(spark, odd_dir, size=10_000)


def test_balancing_keeps_all_minority_class_rows(spark, odd_dir):
    sites = read_pandas_table(odd_dir, "sites")
    balanced = jobs.balance_classes(spark, odd_dir).toPandas()
    n_minority = (sites.label == 0).sum()
    for label in (0, 1):
        sample = balanced[balanced.label == label]
        class_ids = sites.site_id[sites.label == label]
        assert sorted(sample.draw_no) == list(range(1, n_minority + 1))
        assert sample.site_id.is_unique and sample.site_id.isin(class_ids).all()
        assert set(sample.n_before) == {len(class_ids)}


@pytest.mark.parametrize("job", [jobs.balance_classes, jobs.training_set_build])
def test_balancing_requires_both_classes(spark, tmp_path, job):
    data_dir = write_tables(
        tmp_path, sites=[{"site_id": 1, "label": 1}, {"site_id": 2, "label": 2}]
    )
    with pytest.raises(sampling.EmptyClassError, match="safe"):
        job(spark, data_dir)


def test_each_area_is_balanced_independently(spark, small_dir):
    sites = read_pandas_table(small_dir, "sites")
    flagged = jobs.balance_by_area(spark, small_dir).toPandas()
    assert len(flagged) == (sites.label.isin([0, 1]) & sites.area_id.notna()).sum()
    for _, area in flagged.groupby("area_id"):
        n_minority = np.bincount(area.label, minlength=2).min()
        assert set(area.n_keep) == {n_minority}
        assert list(np.bincount(area.label[area.is_kept], minlength=2)) == [
            n_minority,
            n_minority,
        ]


def test_shuffled_index_is_contiguous_and_uncorrelated_with_id(spark, small_dir):
    shuffled = jobs.shuffle_and_index(spark, small_dir).toPandas()
    assert sorted(shuffled.row_no) == list(
        range(len(read_pandas_table(small_dir, "sites")))
    )
    assert abs(shuffled.row_no.corr(shuffled.site_id.rank())) < 0.12


def test_stratified_split_meets_its_quotas(spark, odd_dir):
    split = jobs.stratified_split(spark, odd_dir).toPandas()
    assert (split.subset == "test").sum() == math.ceil(3 * len(split) / 10)
    for _, group in split.groupby("label"):
        assert set(group.class_rows) == {len(group)}
        assert set(group.class_test_rows) == {(group.subset == "test").sum()}


def test_stratified_folds_are_evenly_sized(spark, odd_dir):
    folds = jobs.stratified_folds(spark, odd_dir).toPandas()
    for group in (folds, folds[folds.label == 0], folds[folds.label == 1]):
        assert count_range(np.bincount(group.fold, minlength=5)) <= 1


def test_training_set_is_encoded_indexed_and_stored(spark, odd_dir, tmp_path):
    dataset = (
        jobs.training_set_build(spark, odd_dir, tmp_path)
        .toPandas()
        .set_index("site_id")
    )
    valid_sites = load_valid_sites(odd_dir).set_index("site_id")
    assert sorted(dataset.index) == sorted(valid_sites.index)
    for site_id, site in valid_sites.iterrows():
        one_hot = [
            site.lithology == rock_type for rock_type in EXTENDED_FACTORS.rock_types
        ]
        assert list(dataset.features[site_id]) == [
            *site[list(EXTENDED_FACTORS.numeric)],
            *one_hot,
        ]
    balanced = dataset[dataset.subset != "dropped"]
    assert sorted(balanced.row_no) == list(
        range(2 * valid_sites.label.value_counts().min())
    )
    assert dataset.row_no.count() == len(balanced)

    get_table = Workspace(spark, tmp_path).table
    assert sorted(get_table("feature_names").read().collect()) == list(
        enumerate(EXTENDED_FACTORS.features)
    )
    assert {row.n_after for row in get_table("class_counts").read().collect()} == {
        len(balanced) // 2
    }
    reasons = get_table("quarantine").read().toPandas().reason
    assert len(reasons) + len(valid_sites) == len(read_pandas_table(odd_dir, "sites"))
    assert {"label is not 0 or 1", "twi is not finite"} <= set(reasons)
