"""Check every job that has reference SQL against DuckDB, on typical and edge-case inputs."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from slopewise.cli import jobs
from tests.support import assert_same_rows, run_sql, get_reference_sql

JOBS_WITH_SQL = [name for name in jobs() if get_reference_sql(name)]
# Jobs that return rows or need special handling when the input is empty.
EMPTY_INPUT_JOBS = [
    "class_counts",
    "correlation_matrix",
    "custom_rule_scores",
    "factor_validation_report",
    "map_inventory_validation",
    "roc_curve",
    "rule_preset_comparison",
    "rule_susceptibility_map",
    "scenario_sweep",
    "stored_model_evaluation",
    "stream_factor_correlation",
]
CASES = [
    *((name, folder) for name in JOBS_WITH_SQL for folder in ("odd_dir", "small_dir")),
    *((name, "empty_dir") for name in EMPTY_INPUT_JOBS),
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future per selected case, run concurrently since jobs mostly wait on tiny stages."""
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(name, data_dir):
        return jobs()[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(run_job, case[0], request.getfixturevalue(case[1]))
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "folder"), CASES)
def test_job_matches_reference_sql(request, results, name, folder):
    expected = run_sql(request.getfixturevalue(folder), get_reference_sql(name))
    assert len(expected) or folder == "empty_dir"
    assert_same_rows(results[name, folder].result(), expected)
