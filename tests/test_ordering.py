import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, md5, when

from slopewise.operators import ordering
from slopewise.runtime import create_local_df
from tests.support import session_settings


def test_running_totals_match_pandas_with_skewed_and_null_groups(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {
            "group": rng.choice(
                np.array(["hot", "hot", "cold", None], dtype=object), 900
            ),
            "value": np.concatenate(
                [rng.normal(0, 1e-9, 600), rng.integers(-5, 5, 300) * 1e200]
            ),
        }
    )
    df = spark.createDataFrame(pdf).repartition(3)
    counts = ordering.tally(df, ["group"], "value", [count("*").alias("n")])
    assert (
        counts.groupBy(ordering.BUCKET_COL).count().agg(F.max("count")).first()[0] < 100
    )

    totals = ordering.running_totals(
        counts, ["group"], ["value"], ["n"], carry=["value"]
    )
    result = totals.toPandas().sort_values("value")
    groups = result.groupby("group", dropna=False)
    assert result.n.sum() == 900
    assert result.n_before.equals(groups.n.cumsum() - result.n)
    assert result.n_total.equals(groups.n.transform("sum"))
    assert result.value_previous.equals(groups.value.shift())


def test_rounded_score_buckets_preserve_order_of_extreme_scores(spark):
    scores = [-1e300, -5000.0, -0.000001, 0.0, 0.124999, 0.125, 5000.0, 1e300]
    df = create_local_df(spark, zip(scores), "score double")
    buckets = [
        row[0] for row in df.select(ordering.bucket_by_rounded_score("score")).collect()
    ]
    assert buckets == sorted(buckets)
    assert buckets[2:6] == [-1, 0, 0, 1]


def test_composite_buckets_split_skewed_time_by_id(spark):
    skewed_time = when(col("id") % 2 == 0, 50).otherwise(col("id") % 101)
    df = spark.range(2000).withColumn("time", skewed_time)
    bucketed = ordering.with_composite_buckets(df, col("time"), col("id")).toPandas()
    buckets = bucketed.sort_values(["time", "id"])[ordering.BUCKET_COL]
    assert buckets.is_monotonic_increasing
    assert buckets.value_counts().max() < 250


def test_sorted_index_has_no_gaps_across_partitions(spark):
    words = spark.range(500).select(md5(col("id").cast("string")).alias("word"))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        indexed = ordering.with_sorted_index(words, ["word"], "number").collect()
    assert [row.number for row in sorted(indexed)] == list(range(500))


def test_top_n_per_group_handles_groups_smaller_than_n(spark):
    df = spark.range(3000).withColumn("group", (col("id") < 5).cast("int"))
    top_rows = ordering.top_n_per_group(
        df, ["group"], [desc("id")], "id", 1200
    ).collect()
    expected = [(3000 - rank, 0, rank) for rank in range(1, 1201)]
    assert sorted(top_rows) == sorted(
        [*expected, *((5 - rank, 1, rank) for rank in range(1, 6))]
    )
