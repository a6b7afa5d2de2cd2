"""Tests for the physical plan properties that determine job scalability."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from slopewise import cli
from slopewise.operators import roc
from slopewise.operators.sampling import with_random_class_rank
from slopewise.plans import evaluation, inventory, maps, rules, sampling, stored_model
from slopewise.runtime import join_lookup_table, shared_folder, spread
from slopewise.sources.workspace import Workspace
from tests.support import get_final_plan, session_settings, write_tables


@pytest.mark.parametrize(
    "job",
    [rules.hazard_score_extended, rules.custom_rule_scores, sampling.stratified_split],
)
def test_row_wise_jobs_avoid_shuffles_and_python_udfs(spark, small_dir, job):
    plan = get_final_plan(job(spark, small_dir))
    assert "Exchange" not in plan and "Python" not in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_final_plan(
        inventory.landslide_site_extract(spark, small_dir, factors=["twi"])
    )
    assert "EqualTo(label,1)" in plan
    assert "struct<site_id:bigint,area_id:bigint,twi:double,label:int>" in plan


def test_scenario_sweep_avoids_joins_and_uses_partial_aggregation(spark, small_dir):
    plan = get_final_plan(maps.scenario_sweep(spark, small_dir))
    assert "Join" not in plan and "Cartesian" not in plan
    assert plan.count("Exchange") == 1 and "partial_count" in plan


def test_scores_are_sorted_by_slice_and_not_by_model(spark, small_dir):
    plan = get_final_plan(evaluation.fold_metrics(spark, small_dir))
    score_sorts = [
        line for line in plan.splitlines() if " Sort [" in line and "score#" in line
    ]
    assert score_sorts and all("_slice" in line for line in score_sorts)
    assert plan.count("FileScan") == 1


def test_model_scoring_uses_single_arrow_eval_node(spark, small_dir):
    assert (
        get_final_plan(stored_model.mudstone_scenario_map(spark, small_dir)).count(
            "EvalPython"
        )
        == 1
    )


def test_lookup_uses_skew_join_when_table_is_too_large_to_broadcast(spark):
    join_key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    df = spark.range(0, 60_000, numPartitions=8).withColumn("key", join_key)
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with session_settings(spark, skew_join_conf):
        assert "skew=true" in get_final_plan(
            join_lookup_table(df, df.groupBy("key").count(), ["key"], "left")
        )


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: with_random_class_rank(df, "id", ["group"]),
        lambda df: roc.curve_points(
            roc.count_labels_by_score(df, ["group"]), ["group"]
        ),
    ],
    ids=["draws", "roc"],
)
def test_skewed_group_is_sorted_across_many_partitions(spark, operator):
    df = spark.range(20_000).selectExpr(
        "id",
        "int(id < 10) AS group",
        "int(id % 2) AS label",
        "0.5 + id * 1e-12 AS score",
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, shuffle_conf):
        partition_ids = (
            operator(df).withColumn("task", spark_partition_id()).toPandas().task
        )
    assert partition_ids.value_counts(normalize=True).max() < 0.2


def test_spread_skips_repartition_when_input_has_enough_partitions(spark):
    partitioned_df = spark.range(0, 100, numPartitions=50)
    assert spread(partitioned_df, "id") is partitioned_df
    assert (
        spread(spark.range(0, 100, numPartitions=1), "id").rdd.getNumPartitions() == 4
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_cli_passes_options_and_writes_result(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    cli.main(
        [
            "site_preview",
            "--data",
            odd_dir,
            "--output",
            str(tmp_path),
            "--set",
            "count=2",
        ]
    )
    result_df = Workspace(spark, tmp_path).table("result").read()
    assert sorted(row.site_id for row in result_df.collect()) == [-10, -7]


def test_dotted_option_overrides_single_field_of_default(spark, tmp_path):
    data_dir = write_tables(tmp_path, grid_cells=[{"cell_id": 1, "x": 4.0, "y": 21.0}])
    options = {"terrain.river_x": 1, "terrain.metres_per_unit": 10}
    cell = cli.run_job(
        spark, "coordinate_factor_layers", data_dir, tmp_path, **options
    ).first()
    assert (cell.river_m, cell.road_m) == (30, 10)


def test_docs_list_every_job():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert re.findall(r"^\| `(\w+)`", jobs_doc, re.MULTILINE) == list(cli.jobs())
