from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import isnull, lit, raise_error

from slopewise import runtime
from slopewise.functions.rules import BASIC_RULE
from slopewise.plans import diagnostics, features, inventory, layers, maps
from slopewise.runtime import (
    run_all_concurrently,
    create_local_df,
    stash_scope,
    checkpoint_to_parquet,
)
from slopewise.schema import SchemaError
from slopewise.sources import store
from slopewise.sources.files import Folder
from slopewise.sources.survey_files import read_lines
from slopewise.sources.tables import read_table
from slopewise.sources.workspace import Workspace
from tests.odd_tables import HEADER
from tests.support import (
    NEUTRAL_FACTORS,
    make_arrow_table,
    session_settings,
    write_tables,
)


@pytest.fixture
def table(spark, tmp_path):
    return Workspace(spark, tmp_path / "with space [1]").table("pairs", key=["key"])


def pairs(spark, *rows):
    return create_local_df(spark, rows, "key int, value string")


def test_schema_error_lists_every_missing_or_mistyped_column(spark, tmp_path):
    sites = make_arrow_table("sites", []).drop_columns(["twi", "slope"])
    data_dir = write_tables(
        tmp_path, sites=sites.append_column("slope", pa.array([], pa.string()))
    )
    with pytest.raises(
        SchemaError, match="sites: column slope is string.*column twi is missing"
    ):
        diagnostics.factor_validation_report(spark, data_dir)


def test_cells_must_have_every_training_factor(spark, tmp_path):
    cells = make_arrow_table("grid_cells", []).drop_columns("curvature")
    with pytest.raises(SchemaError, match="curvature"):
        features.aligned_cell_features(
            spark, write_tables(tmp_path, sites=[], grid_cells=cells)
        )


def test_columns_are_matched_by_name_and_widened(spark, tmp_path):
    sites = pa.table(
        {"Slope": pa.array([3], pa.int16()), "site_id": pa.array([1], pa.int32())}
    )
    df = read_table(
        spark, write_tables(tmp_path, sites=sites), "sites", "site_id", "slope"
    )
    assert df.dtypes == [("site_id", "bigint"), ("slope", "double")]


def test_failed_write_leaves_previous_version_readable(spark, table):
    assert not table.exists()
    table.replace(pairs(spark, (1, "old")))
    failing_df = spark.range(1).select(
        lit(1).alias("key"), raise_error("stop").cast("string").alias("value")
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert table.read().collect() == [(1, "old")]
    assert table.replace(pairs(spark, (2, "new"))).collect() == [(2, "new")]


def test_upserts_update_delete_and_ignore_replays_across_compaction(
    spark, table, monkeypatch
):
    monkeypatch.setitem(store.COMPACTION_THRESHOLDS, "upsert", 2)
    table.upsert(pairs(spark, (1, "a"), (2, "a"), (3, "a")), batch=0)
    table.upsert(pairs(spark, (2, "b"), (3, None)), batch=1, delete_if=isnull("value"))
    assert sorted(table.read().collect()) == [(1, "a"), (2, "b")]
    table.upsert(pairs(spark, (3, "c")), batch=2)
    table.upsert(pairs(spark, (1, "replayed")), batch=1)
    assert sorted(table.read().collect()) == [(1, "a"), (2, "b"), (3, "c")]
    assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) == 1
    assert table.read_matching(
        pairs(spark, (2, "x"), (2, "y"), (4, "z"))
    ).collect() == [(2, "b")]


def count_scanned_rows(df) -> int:
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    parquet_scans = (
        scan for scan in scans if scan.nodeName().startswith("Scan parquet")
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in parquet_scans)


def test_small_batches_avoid_full_table_rewrite_and_scan(spark, tmp_path, monkeypatch):
    monkeypatch.setitem(store.COMPACTION_THRESHOLDS, "upsert", 3)
    table = Workspace(spark, tmp_path).table("pairs", key=["key"])
    large_df = spark.range(200_000).selectExpr("int(id) AS key", "'old' AS value")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for batch_id in range(3):
            table.upsert(pairs(spark, (batch_id, "early")), batch_id)
        table.upsert(large_df.repartition(4), 3)
        for batch_id in range(4, 12):
            changes = pairs(spark, (batch_id, "new"), (100 + batch_id, None))
            table.upsert(changes, batch_id, delete_if=isnull("value"))
        matched_df = table.read_matching(
            pairs(spark, (3, ""), (4, ""), (11, ""), (104, ""))
        )
        assert sorted(matched_df.collect()) == [(3, "old"), (4, "new"), (11, "new")]
        assert 0 < count_scanned_rows(matched_df) < 25_000
    row_counts = [
        len(pq.read_table(version)) for version in tmp_path.glob("pairs/version=*")
    ]
    assert table.read().count() == 200_000 - 8
    assert (
        sorted(row_counts)[-2:] == [200_000] * 2 and sum(sorted(row_counts)[:-2]) < 100
    )


def test_stash_scope_deletes_checkpoints_from_all_threads_and_retains_result(spark):
    with stash_scope(spark) as retain:
        main_df = checkpoint_to_parquet(spark.range(3))
        thread_dfs = run_all_concurrently(spark, lambda: checkpoint_to_parquet(main_df))
        files = [
            Path(df.inputFiles()[0].removeprefix("file://"))
            for df in (main_df, *thread_dfs)
        ]
        assert all(file.exists() for file in files)
        retained_df = retain(main_df)
    assert retained_df.count() == 3 and not any(file.exists() for file in files)


@pytest.mark.parametrize("job", [inventory.site_file_ingest, layers.new_feature_impact])
def test_job_with_stored_result_cleans_up_checkpoints(
    spark, odd_dir, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(runtime, "shared_folder", lambda _: str(tmp_path / "shared"))
    job(spark, odd_dir, tmp_path / "out").collect()
    assert list((tmp_path / "shared").iterdir()) == []


def test_keyed_table_is_readable_without_specifying_key(spark, tmp_path):
    keyed_table = Workspace(spark, tmp_path).table("pairs", key=["key"])
    keyed_table.replace(pairs(spark, (1, "a"), (2, "a")))
    keyed_table.upsert(pairs(spark, (2, "b")))
    df = Workspace(spark, tmp_path).table("pairs").read()
    assert sorted(df.collect()) == [(1, "a"), (2, "b")]


def test_scratch_folder_cleanup_preserves_other_files(spark, tmp_path):
    (tmp_path / "kept.txt").touch()
    with Folder(spark, tmp_path).scratch() as scratch_dir:
        Path(scratch_dir, "batch").touch()
    assert [path.name for path in tmp_path.iterdir()] == ["kept.txt"]


def test_resumed_run_requires_same_settings(spark, tmp_path):
    Workspace(spark, tmp_path).pin_settings(seed=1)
    Workspace(spark, tmp_path).pin_settings(seed=1)
    with pytest.raises(ValueError, match="other settings"):
        Workspace(spark, tmp_path).pin_settings(seed=2)


def test_map_area_can_be_overwritten_and_read_independently(spark, odd_dir, tmp_path):
    before = set(maps.rule_susceptibility_map(spark, odd_dir, tmp_path).collect())
    after = maps.rule_susceptibility_map(
        spark, odd_dir, tmp_path, rule=BASIC_RULE, areas=[2]
    ).collect()
    assert len(after) == len(before)
    assert {row.area_id for row in set(after) - before} == {2}
    area_df = Workspace(spark, tmp_path).area_map("map").read_area(2)
    assert sorted(area_df.collect()) == sorted(row for row in after if row.area_id == 2)


def test_rasters_are_written_in_row_order(spark, odd_dir, tmp_path):
    maps.raster_rows(spark, odd_dir, tmp_path)
    parts = [pq.read_table(path) for path in sorted(tmp_path.rglob("part-*.parquet"))]
    keys = [
        (row["area_id"], row["grid_row"]) for part in parts for row in part.to_pylist()
    ]
    assert keys and keys == sorted(keys)


def test_revision_merge_is_idempotent(spark, odd_dir, tmp_path):
    first_run = sorted(
        inventory.site_revision_merge(spark, odd_dir, tmp_path).collect()
    )
    assert (
        sorted(inventory.site_revision_merge(spark, odd_dir, tmp_path).collect())
        == first_run
    )


def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path):
    (tmp_path / "long.csv").write_text("".join(f"line {n}\r\n" for n in range(1, 1001)))
    (tmp_path / "short.csv").write_text("line 1\nline 2")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines = read_lines(spark, tmp_path).collect()
    assert len(set(lines)) == 1002
    assert all(line.line_text == f"line {line.line_no}" for line in lines)


def test_incremental_ingest_adds_only_new_files(spark, tmp_path):
    def ingest():
        ingested = inventory.site_file_ingest(
            spark, "", tmp_path / "out", text_folder=input_dir
        )
        return sorted((row.status, row.site_id) for row in ingested.collect())

    input_dir = tmp_path / "deliveries"
    input_dir.mkdir()
    # The truncated line is synthetic test data.
    (input_dir / "a.csv").write_text(f"{HEADER}\n1,2,3,Granite,4,1\n2,cut\n")
    assert ingest() == [("bad_width", None), ("ok", 1)]
    (input_dir / "b.csv").write_text(f"{HEADER.upper()}\n3,2,3,,4,0\n")
    assert ingest() == [("bad_width", None), ("ok", 1), ("ok", 3)]
    quarantine = Workspace(spark, tmp_path / "out").table("quarantine").read()
    assert quarantine.first().line_text == "2,cut"


def test_corrected_file_replaces_its_valid_and_quarantined_rows(spark, tmp_path):
    def ingest(file_id, *data_lines):
        numbered = enumerate([HEADER, *data_lines], start=1)
        lines = [
            {"file_id": file_id, "line_no": n, "line_text": text}
            for n, text in numbered
        ]
        data_dir = write_tables(tmp_path, site_lines=lines)
        ingested = inventory.site_file_ingest(spark, data_dir, tmp_path / "out")
        return sorted(
            ingested.select("file_id", "line_no", "status", "slope").collect()
        )

    # The truncated lines are synthetic test data.
    ingest(1, "1,2,3,Granite,4,1", "2,cut", "3,9,3,Granite,4,1")
    ingest(2, "4,cut")
    corrected = ingest(1, "1,5,3,Granite,4,1", "2,6,3,Granite,4,0")
    assert corrected == [(1, 2, "ok", 5), (1, 3, "ok", 6), (2, 2, "bad_width", None)]


def test_feature_impact_rerun_on_changed_grid_matches_fresh_run(spark, tmp_path):
    def run_impact_job(output_name, cell_ids, **overrides):
        cells = [
            NEUTRAL_FACTORS | {"cell_id": n, "area_id": 1, "x": float(n), "y": 0.0}
            for n in cell_ids
        ]
        data_dir = write_tables(tmp_path, grid_cells=[cells[0] | overrides, *cells[1:]])
        return sorted(
            layers.new_feature_impact(spark, data_dir, tmp_path / output_name).collect()
        )

    fault = {"feature_id": 1, "area_id": 1, "kind": "fault", "x": 0.0, "y": 0.0}
    write_tables(tmp_path, map_features=[fault])
    run_impact_job("rerun", range(4))
    rerun = run_impact_job("rerun", range(1, 20), slope=40.0)
    assert rerun == run_impact_job("fresh", range(1, 20), slope=40.0)
    assert [row.cell_id for row in rerun] == list(range(1, 10))


def test_folder_stage_ignores_interrupted_write_and_reuses_completed_output(
    spark, tmp_path
):
    def write_then_fail(folder):
        spark.range(1).write.parquet(folder)
        raise InterruptedError

    workspace = Workspace(spark, tmp_path)
    with pytest.raises(InterruptedError):
        workspace.folder_stage("numbers", write_then_fail)
    folder = workspace.folder_stage("numbers", spark.range(3).write.parquet)
    assert spark.read.parquet(folder).count() == 3
    assert workspace.folder_stage("numbers", write_then_fail) == folder
