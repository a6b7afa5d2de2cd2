import math

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from slopewise.cli import run_job
from slopewise.factors import BASIC_FACTORS, EXTENDED_FACTORS
from slopewise.models.ensemble import TreeEnsemble
from slopewise.plans import training
from slopewise.schema import SchemaError
from slopewise.sources.workspace import Workspace
from tests.support import (
    NEUTRAL_FACTORS,
    make_arrow_table,
    read_pandas_table,
    pairwise_auc,
    compute_reference_margins,
    write_tables,
)


def result(workspace: Workspace) -> pd.DataFrame:
    return workspace.table("result").read().toPandas()


def test_factor_importance_is_zero_for_model_without_splits(spark, tmp_path):
    sites = [NEUTRAL_FACTORS | {"site_id": n, "label": n % 2} for n in range(2)]
    importances = training.factor_importance(
        spark, write_tables(tmp_path, sites=sites)
    ).toPandas()
    assert list(importances.feature) == sorted(EXTENDED_FACTORS.features)
    assert set(importances.importance) == {0} and set(importances.n_train) == {1}


def test_hazard_on_synthetic_grid_increases_to_the_east_and_north(
    spark, medium_dir, tmp_path
):
    area = {"area_id": 1, "x_min": 0.0, "x_max": 100.0, "y_min": 0.0, "y_max": 100.0}
    sites = pq.read_table(f"{medium_dir}/sites.parquet")
    grid = training.extent_susceptibility_map(
        spark, write_tables(tmp_path, sites=sites, study_areas=[area])
    )
    raster = grid.toPandas().pivot(
        index="grid_row", columns="grid_col", values="probability"
    )
    quadrant_means = raster.to_numpy().reshape(2, 25, 2, 25).mean((1, 3))
    (south_west, south_east), (north_west, north_east) = quadrant_means
    assert (
        south_west < min(south_east, north_west)
        and max(south_east, north_west) < north_east
    )


def test_saved_model_scores_each_revision_once_using_training_factors(
    spark, medium_dir, tmp_path
):
    model_dir = tmp_path / "model"
    scored = training.saved_model_scoring(
        spark, medium_dir, model_dir, factors=BASIC_FACTORS
    ).toPandas()
    revisions = read_pandas_table(medium_dir, "site_revisions").drop_duplicates(
        "revision_id"
    )
    revisions = revisions[revisions.withdrawn.ne(True)]
    assert sorted(scored.revision_id) == sorted(revisions.revision_id)
    scored = scored[scored.is_scored].merge(
        revisions[["revision_id", *BASIC_FACTORS.columns]]
    )
    nodes = Workspace(spark, model_dir).table("model").read().toPandas()
    np.testing.assert_allclose(
        scored.probability,
        1 / (1 + np.exp(-compute_reference_margins(nodes, scored))),
        atol=1e-6,
    )
    assert 0.68 < pairwise_auc(scored.label, scored.probability) < 0.90

    incomplete_revisions = make_arrow_table("site_revisions", []).drop_columns(
        ["twi", "rainfall"]
    )
    with pytest.raises(SchemaError, match=r"column rainfall is missing$"):
        training.score_revisions(
            spark,
            write_tables(tmp_path, site_revisions=incomplete_revisions),
            model_dir=model_dir,
        )
