import numpy as np
import pytest
from pyspark.sql.functions import col, least, lit, when

from slopewise.factors import BASIC_FACTORS
from slopewise.models import boosting, small_groups
from slopewise.models.ensemble import NODE_FIELDS
from slopewise.models.histograms import BoostSettings, packed_gradients
from slopewise.models.training_rows import prepare_training_rows
from slopewise.operators.validation import usable_sites
from slopewise.plans.steps import read_sites


@pytest.mark.parametrize("staggered", [True, False])
def test_grouped_fit_shares_passes_and_matches_separate_fits(
    spark, small_dir, staggered, monkeypatch
):
    def record_gradient_pass(margins, labels):
        pass_sizes.append(len(labels))
        return packed_gradients(margins, labels)

    group_key = when(col("site_id") % 200 == 0, 7).otherwise(
        least(col("site_id") % 9, lit(1))
    )
    sites = usable_sites(read_sites(spark, small_dir)).withColumn("part", group_key)
    pass_sizes = []
    settings = BoostSettings(
        trees=4, max_depth=3, min_child_weight=5, staggered=staggered
    )
    rows = prepare_training_rows(sites, BASIC_FACTORS, "site_id", 1, "part").toArrow()
    monkeypatch.setattr(small_groups, "packed_gradients", record_gradient_pass)
    models = boosting._fit_small_groups(rows, boosting.FitSpec(settings), 1)
    assert pass_sizes == [len(rows)] * (6 if staggered else 12) and len(models) == 3
    for model in models.to_pylist():
        expected = boosting.fit_model(
            sites.filter(col("part") == model["group"]), BASIC_FACTORS, settings, 1
        )
        for name in NODE_FIELDS:
            np.testing.assert_array_equal(model[name], getattr(expected, name))
