"""Streaming results must match batch results regardless of micro-batch boundaries or failures."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from slopewise.models.histograms import BoostSettings
from slopewise.sources.files import Folder
from slopewise.sources.workspace import Workspace
from slopewise.streaming import monitoring, rainfall, retraining, surveys
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    NEUTRAL_FACTORS,
    make_arrow_table,
    assert_matches_sql,
    make_timestamp,
    get_reference_sql,
    write_tables,
)

# Each entry is (job, source table, last table written by a micro-batch).
STREAMS = [
    (surveys.stream_site_scoring, "site_revisions", "quarantine"),
    (surveys.stream_class_counts, "site_revisions", "counted_sites"),
    (surveys.stream_factor_correlation, "site_revisions", "correlations"),
    (rainfall.stream_map_refresh, "rain_updates", "map"),
    (rainfall.stream_rainfall_alerts, "rain_updates", "alerts"),
    (rainfall.stream_rainfall_alerts, "rain_updates", "last_scores"),
    (monitoring.stream_cell_scoring, "grid_cells", "area_totals"),
    (monitoring.stream_daily_metrics, "holdout_scores", "daily_metrics"),
]


def write_input_file(data_dir, table_name, arrow_table):
    folder = data_dir / f"{table_name}.parquet"
    folder.mkdir(exist_ok=True)
    pq.write_table(
        arrow_table, folder / f"delivery-{len(list(folder.iterdir()))}.parquet"
    )


def fail_before_commit(patch, table_name, batch):
    """Inject a failure after the batch is written to `table_name` but before it is committed."""
    original_create_text = Folder.create_text

    def fail_on_commit_marker(folder, name, text):
        if folder.path.endswith(f"/{table_name}") and name.endswith(f"-{batch}"):
            raise OSError("stopped on purpose")
        original_create_text(folder, name, text)

    patch.setattr(Folder, "create_text", fail_on_commit_marker)


@pytest.mark.parametrize(("job", "table", "last_write"), STREAMS)
def test_stream_recovers_from_failed_commit(
    spark, tmp_path, monkeypatch, job, table, last_write
):
    tables = make_edge_case_tables()
    rows = tables.pop(table)
    data_dir = write_tables(tmp_path, **tables)
    for offset in (0, 1):
        write_input_file(tmp_path, table, make_arrow_table(table, rows[offset::3]))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        fail_before_commit(patch, last_write, batch=1)
        job(spark, data_dir, tmp_path / "out", files_per_batch=1)

    write_input_file(tmp_path, table, make_arrow_table(table, rows[2::3]))
    result = job(spark, data_dir, tmp_path / "out", files_per_batch=1)
    assert_matches_sql(result, data_dir, get_reference_sql(job.__name__))


def test_stream_without_input_files_returns_empty_result(spark, tmp_path):
    (tmp_path / "site_revisions.parquet").mkdir()
    counts = surveys.stream_class_counts(spark, tmp_path, tmp_path / "out")
    assert counts.columns == ["area_id", "n_safe", "n_landslide", "n_balanced"]
    assert counts.isEmpty()


def test_late_reading_replaces_existing_alert(spark, tmp_path):
    def process_readings(*readings):
        rows = (
            {
                "update_id": hour,
                "cell_id": 1,
                "observed_at": make_timestamp(hour),
                "rainfall": rainfall_mm,
            }
            for hour, rainfall_mm in readings
        )
        write_input_file(
            tmp_path, "rain_updates", make_arrow_table("rain_updates", rows)
        )
        alerts = rainfall.stream_rainfall_alerts(spark, data_dir, tmp_path / "out")
        return alerts.select("update_id", "previous_score", "score").collect()

    data_dir = write_tables(tmp_path, grid_cells=[NEUTRAL_FACTORS | {"cell_id": 1}])
    assert process_readings((1, 30.0), (5, 130.0)) == [(5, -10, 10)]
    assert process_readings((3, 90.0)) == [(3, -10, 2)]


def test_alerts_reprocess_only_readings_affected_by_late_data(spark, tmp_path):
    data_dir = write_tables(tmp_path, grid_cells=[NEUTRAL_FACTORS | {"cell_id": 1}])
    for hours in (range(0, 200, 2), [200, 202], [197]):
        rows = (
            {
                "update_id": h,
                "cell_id": 1,
                "observed_at": make_timestamp(h),
                "rainfall": 70.0 + h % 3 * 9,
            }
            for h in hours
        )
        write_input_file(
            tmp_path, "rain_updates", make_arrow_table("rain_updates", rows)
        )
        alerts = rainfall.stream_rainfall_alerts(spark, data_dir, tmp_path / "out")
    assert_matches_sql(alerts, data_dir, get_reference_sql("stream_rainfall_alerts"))
    versions = sorted(tmp_path.glob("out/readings/version=*"))
    assert [len(pq.read_table(version)) for version in versions] == [100, 2, 4]


def test_invalid_readings_are_quarantined_once_with_a_reason(spark, tmp_path):
    valid = {
        "update_id": 0,
        "cell_id": 1,
        "observed_at": make_timestamp(0),
        "rainfall": 1.0,
    }
    bad_fields = [{"observed_at": None}, {"rainfall": float("inf")}, {"cell_id": 2}]
    updates = [
        valid,
        *(valid | field | {"update_id": n} for n, field in enumerate(bad_fields, 1)),
    ]
    data_dir = write_tables(
        tmp_path,
        grid_cells=[NEUTRAL_FACTORS | {"cell_id": 1}],
        rain_updates=updates * 2,
    )
    rainfall.stream_map_refresh(spark, data_dir, tmp_path / "out")
    quarantine = Workspace(spark, tmp_path / "out").table("quarantine").read()
    assert sorted(quarantine.select("update_id", "reason").collect()) == [
        (1, "observed_at is missing"),
        (2, "rainfall is not finite"),
        (3, "cell is unknown"),
    ]


def test_retraining_does_not_cache_input_dataframe(spark, small_dir, monkeypatch):
    def record_plan(workspace, name, train_df, *args):
        plans.append(train_df._jdf.queryExecution().optimizedPlan().toString())
        return original_staged_model(workspace, name, train_df, *args)

    plans = []
    original_staged_model = retraining.staged_model
    monkeypatch.setattr(retraining, "staged_model", record_plan)
    retraining.stream_model_retraining(spark, small_dir, settings=BoostSettings(1, 1))
    assert ["InMemoryRelation" in plan for plan in plans] == [False, False]


def test_retraining_waits_for_labels_and_promotes_only_better_models(
    spark, medium_dir, tmp_path, monkeypatch
):
    sites = pq.read_table(f"{medium_dir}/sites.parquet").to_pylist()

    def write_revisions(rows):
        revisions = (
            row | {"revision_id": row["site_id"], "surveyed_at": make_timestamp(0)}
            for row in rows
        )
        write_input_file(
            tmp_path, "site_revisions", make_arrow_table("site_revisions", revisions)
        )

    def run_retraining(trees):
        settings = BoostSettings(trees=trees)
        training_log = retraining.stream_model_retraining(
            spark, data_dir, tmp_path / "out", settings=settings
        )
        return sorted(training_log.collect())

    data_dir = write_tables(tmp_path, sites=sites[:60])
    write_revisions(sites[60:90])
    run_retraining(trees=40)
    write_revisions(sites[90:3000])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        fail_before_commit(patch, "training_log", batch=1)
        run_retraining(trees=40)
    write_revisions(sites[3000:3200])
    initial, skipped, better, worse = run_retraining(trees=1)

    assert (initial.is_promoted, skipped.n_train, skipped.mapping_model_no) == (
        True,
        None,
        0,
    )
    assert better.auc > max(0.7, better.incumbent_auc) and better.mapping_model_no == 2
    assert worse.auc < worse.incumbent_auc and worse.mapping_model_no == 2
    mapping_model = retraining.load_mapping_model(Workspace(spark, tmp_path / "out"))
    assert len(set(mapping_model.tree_id)) == 40
