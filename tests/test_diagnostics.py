import numpy as np
import pandas as pd
import pytest
from slopewise.plans import diagnostics
from tests.support import read_pandas_table, load_valid_sites


def brute_force_vif(pdf: pd.DataFrame, column: str) -> float:
    design_matrix = np.c_[np.ones(len(pdf)), pdf.drop(columns=column)]
    residuals = (
        pdf[column] - design_matrix @ np.linalg.lstsq(design_matrix, pdf[column])[0]
    )
    return pdf[column].var() / residuals.var()


def test_collinearity_check_flags_slope_and_relief(spark, small_dir):
    matrix = diagnostics.collinearity_check(spark, small_dir).toPandas()
    sites = load_valid_sites(small_dir, diagnostics.VARIABLES)
    n_rows = 2 * sites.label.value_counts().min()
    assert len(matrix) == 64 and set(matrix.n_rows) == {n_rows}
    flagged = matrix[matrix.is_collinear]
    assert sorted(flagged.factor_a + "-" + flagged.factor_b) == [
        "relief-slope",
        "slope-relief",
    ]

    actual_corr = matrix.pivot(index="factor_a", columns="factor_b", values="r")
    weights = 1 / sites.groupby("label").label.transform("size")
    covariance = np.cov(sites[actual_corr.index].T, aweights=weights)
    std_devs = np.sqrt(covariance.diagonal())
    weighted_corr = covariance / np.outer(std_devs, std_devs)
    assert np.abs(actual_corr.to_numpy() - weighted_corr).max() < 5 / n_rows**0.5


def test_pruning_matches_brute_force_vif(spark, small_dir):
    report = (
        diagnostics.collinear_factor_pruning(spark, small_dir)
        .toPandas()
        .set_index("factor")
    )
    sites = read_pandas_table(small_dir, "sites")[list(diagnostics.VARIABLES)]
    sites = sites[np.isfinite(sites).all(axis=1)]
    initial_vifs = {name: brute_force_vif(sites, name) for name in sites}
    max_vif_factor = max(initial_vifs, key=initial_vifs.get)
    pruned_sites = sites.drop(columns=max_vif_factor)
    assert set(report.n_sites) == {len(sites)}
    assert report.first_vif.to_dict() == pytest.approx(initial_vifs)
    assert report.dropped_round.dropna().to_dict() == {max_vif_factor: 1}
    assert report.last_vif.to_dict() == pytest.approx(
        initial_vifs
        | {name: brute_force_vif(pruned_sites, name) for name in pruned_sites}
    )


def test_pruning_empty_input_drops_every_variable(spark, empty_dir):
    report = diagnostics.collinear_factor_pruning(spark, empty_dir).collect()
    assert [row[1:] for row in report] == [
        (0, None, 8 - index, None) for index in range(8)
    ]


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir", "empty_dir"])
def test_approx_percentiles_are_input_values_within_rank_tolerance(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    tables = {
        name: read_pandas_table(data_dir, name) for name in ("sites", "grid_cells")
    }
    report = diagnostics.approx_factor_quantiles(spark, data_dir).collect()
    assert len({row[:3] for row in report}) == 98
    for table_name, factor, pct, n_values, estimate in report:
        values = tables[table_name][factor].to_numpy()
        values = values[np.isfinite(values)]
        assert n_values == len(values)
        if n_values:
            target_rank = pct * n_values / 100
            tolerance = 0.001 * n_values + 1
            assert estimate in values
            min_rank = (values < estimate).sum() + 1
            max_rank = (values <= estimate).sum()
            assert min_rank - tolerance <= target_rank <= max_rank + tolerance
        else:
            assert estimate is None
