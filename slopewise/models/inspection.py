"""Diagnostics for a fitted ensemble: partial dependence, permutation importance and loss curves."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from slopewise.functions.features import feature_array
from slopewise.functions.numeric import SCORE_DECIMALS, is_finite
from slopewise.models.blocks import feature_matrix
from slopewise.models.ensemble import TreeEnsemble
from slopewise.operators.roc import summarise_margins
from slopewise.operators.sampling import SEED, with_shuffled_index
from slopewise.runtime import get_shuffle_partitions

_UNSHUFFLED = ""
_SUBSETS = ["train", "test"]


def pinned_means(df: DataFrame, model: TreeEnsemble, steps: int = 5) -> DataFrame:
    """Compute the partial dependence of the predicted probability on each numeric factor.

    Each factor in turn is fixed at `steps` evenly spaced values across its range.
    """
    if steps < 2:
        raise ValueError("a range needs at least two steps")
    numeric_cols = model.factors.numeric
    df = df.filter(is_finite(*numeric_cols))
    ranges = df.agg(*(array(F.min(c), F.max(c)).alias(c) for c in numeric_cols)).first()
    grid_points = (
        struct(
            lit(name).alias("factor"),
            lit(step).alias("step_no"),
            F.round(low + step * (high - low) / (steps - 1), SCORE_DECIMALS).alias(
                "pinned_value"
            ),
        )
        for name in numeric_cols
        for low, high in [[lit(bound).cast("double") for bound in ranges[name]]]
        for step in range(steps)
    )
    variants_df = _replace_factor(
        df.select(*model.factors.columns, inline(array(*grid_points))),
        dict.fromkeys(numeric_cols, col("pinned_value")),
    )
    return (
        model.score(variants_df)
        .groupBy("factor", "step_no", "pinned_value")
        .agg(count("*").alias("n_rows"), avg("probability").alias("mean_probability"))
    )


def shuffled_aucs(
    sites_df: DataFrame, model: TreeEnsemble, seed: int = SEED, key: str = "site_id"
) -> DataFrame:
    """Compute each factor's permutation importance as the drop in AUC when it is permuted.

    `sites_df` must contain only usable sites. Joining two independent random orderings on the row
    number pairs every site with a donor row. This gives an exact permutation, which is reused for
    all factors.
    """
    columns = model.factors.columns
    base_df = with_shuffled_index(
        sites_df.select(key, "label", *columns), key, seed, "taker"
    )
    donor_df = with_shuffled_index(sites_df.select(key, *columns), key, seed, "donor")
    paired_df = base_df.repartition(
        get_shuffle_partitions(sites_df.sparkSession), "row_no"
    ).join(donor_df.select("row_no", struct(*columns).alias("donor")), "row_no")
    variants_df = _replace_factor(
        paired_df.withColumn("factor", explode(lit([_UNSHUFFLED, *columns]))),
        {name: col("donor")[name] for name in columns},
    )
    is_baseline = col("factor") == _UNSHUFFLED
    base_auc = F.max(when(is_baseline, col("auc"))).over(Window.partitionBy())
    return (
        summarise_margins(model.score(variants_df), ["factor"])
        .select("factor", base_auc.alias("base_auc"), col("auc").alias("shuffled_auc"))
        .filter(~is_baseline)
        .withColumn("auc_drop", col("base_auc") - col("shuffled_auc"))
    )


def loss_curve(df: DataFrame, model: TreeEnsemble, n_trees: int) -> DataFrame:
    """Compute the `train` and `test` log loss after each of the first `n_trees` trees.

    Losses are pre-aggregated per Arrow batch to avoid duplicating each row for every tree.
    """
    rounds = np.arange(1, n_trees + 1, dtype=np.int32)

    def sum_batch_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for subset in _SUBSETS:
                subset_batch = batch.filter(batch[subset])
                total_loss = np.zeros(n_trees)
                if len(subset_batch):
                    margins = model.margins(
                        feature_matrix(subset_batch["features"]), rounds
                    )
                    margins *= 1 - 2 * subset_batch["label"].to_numpy()[:, None]
                    total_loss = (
                        margins.clip(0) + np.log1p(np.exp(-np.abs(margins)))
                    ).sum(axis=0)
                counts = {
                    "subset": [subset] * n_trees,
                    "n_rows": [len(subset_batch)] * n_trees,
                }
                yield pa.record_batch(
                    {**counts, "round_no": rounds, "total": total_loss}
                )

    masks = (
        ((col("subset") == name) & isnotnull("label")).alias(name) for name in _SUBSETS
    )
    losses_df = (
        df.select("label", feature_array(model.factors), *masks)
        .mapInArrow(
            sum_batch_losses, "subset string, n_rows bigint, round_no int, total double"
        )
        .groupBy("round_no")
        .pivot("subset", _SUBSETS)
        .agg(try_divide(F.sum("total"), F.sum("n_rows")))
        .withColumnsRenamed({"train": "train_loss", "test": "test_loss"})
    )
    return losses_df.withColumn(
        "is_best", row_number().over(Window.orderBy("test_loss", "round_no")) == 1
    )


def _replace_factor(df: DataFrame, replacements: Mapping[str, Column]) -> DataFrame:
    """In each row, replace the value of the factor named in the `factor` column."""
    return df.withColumns(
        {
            name: when(col("factor") == name, value).otherwise(col(name))
            for name, value in replacements.items()
        }
    )
