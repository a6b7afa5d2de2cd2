"""Additive tree ensembles: scoring, feature importances, and conversion to and from node tables.

A node table has the columns `tree_id`, `node_no`, `feature` and `node_value`. The root is node 1
and the children of n are 2n and 2n + 1. A split routes values below `node_value` to 2n; a leaf has
a null feature and a value in log-odds. Native and externally trained models share this format.
"""

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    get,
    lit,
    try_multiply,
    when,
)

from slopewise.factors import INDICATOR_PREFIX, NUMERIC_FACTORS, FactorSet
from slopewise.functions.features import feature_array
from slopewise.functions.labels import predicted_class
from slopewise.functions.numeric import SCORE_DECIMALS, is_finite, logistic
from slopewise.models.blocks import feature_matrix, list_column
from slopewise.models.leaf_tables import LEAF, LeafTables
from slopewise.runtime import create_local_df
from slopewise.schema import require_factors

MAX_NODES = 2_000_000
NODE_FIELDS = {
    "tree_id": "bigint",
    "node_no": "bigint",
    "feature_no": "bigint",
    "node_value": "double",
    "gain": "double",
}


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """A tree ensemble stored as parallel node arrays, sorted by tree and then by node number."""

    factors: FactorSet
    tree_id: np.ndarray
    node_no: np.ndarray
    feature_no: np.ndarray
    node_value: np.ndarray
    gain: np.ndarray

    @classmethod
    def from_packed(
        cls, factors: FactorSet, packed: pa.Table, index: int = 0
    ) -> "TreeEnsemble":
        """Load a model from one row of a table that has an array column per node field."""
        return cls(
            factors, *(packed[name][index].values.to_numpy() for name in NODE_FIELDS)
        )

    @classmethod
    def from_nodes(cls, nodes_df: DataFrame) -> "TreeEnsemble":
        """Load a node table. Unknown features are read as 0, non-finite nodes as 0-value leaves."""
        table = nodes_df.limit(MAX_NODES + 1).toArrow()
        if len(table) > MAX_NODES:
            raise ValueError(
                f"a model with over {MAX_NODES} nodes cannot be sent to every task"
            )
        table = table.sort_by([("tree_id", "ascending"), ("node_no", "ascending")])
        factors = _infer_factors(table)
        index_by_name = {name: index for index, name in enumerate(factors.features)} | {
            None: LEAF
        }
        names = table["feature"].to_pylist()
        feature_no = np.array(
            [index_by_name.get(name, 0) for name in names], dtype=np.int64
        )
        is_unknown = np.array([name not in index_by_name for name in names], dtype=bool)
        raw_values = table["node_value"].to_numpy()
        # A split on a constant-zero feature routes all rows one way, like an infinite threshold.
        values = np.where(
            is_unknown, np.where(raw_values > 0, np.inf, -np.inf), raw_values
        )
        is_valid = np.isfinite(raw_values)
        return cls(
            factors,
            table["tree_id"].to_numpy(),
            table["node_no"].to_numpy(),
            np.where(is_valid, feature_no, LEAF),
            np.where(is_valid, values, 0.0),
            (
                table["gain"].to_numpy()
                if "gain" in table.column_names
                else np.zeros(len(table))
            ),
        )

    def to_nodes(self, spark: SparkSession) -> DataFrame:
        """Return the model as a node table that also records the feature order and rock types."""
        df = spark.createDataFrame(
            pa.table({name: getattr(self, name) for name in NODE_FIELDS})
        )
        return with_feature_names(df, self.factors)

    def margin(self, **overrides: float | str) -> Column:
        """Return each row's log-odds to six decimals, or null if any factor is not finite."""

        @scoring_udf("double")
        def ensemble_margin(features: pa.Array) -> pa.Array:
            return pa.array(self.margins(feature_matrix(features)).ravel())

        all_finite = is_finite(*self.factors.numeric)
        return when(
            all_finite, ensemble_margin(feature_array(self.factors, **overrides))
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add `margin`, `probability` and `prediction`. Raise if a factor column is missing."""
        require_factors(df, self.factors)
        return with_probability(df.withColumn("margin", self.margin()))

    def score_pinned(self, df: DataFrame, factor: str, value: float | str) -> DataFrame:
        """Add the `score` columns and `pinned_margin`, the margin with `factor` set to `value`."""
        require_factors(df, self.factors)
        overridden = feature_array(self.factors, **{factor: value})
        numeric = self.factors.numeric
        source_factors = [*numeric, *["lithology"] * len(self.factors.rock_types)]
        indices = [index for index, name in enumerate(source_factors) if name == factor]

        @scoring_udf("array<double>")
        def both_margins(features: pa.Array, overrides: pa.Array) -> pa.Array:
            features = feature_matrix(features)
            overrides = feature_matrix(overrides)
            margins = self.margins(features).repeat(2, axis=1)
            changed_rows = np.flatnonzero((features[indices] != overrides).any(axis=0))
            features = features.take(changed_rows, axis=1)
            features[indices] = overrides.take(changed_rows, axis=1)
            margins[changed_rows, 1:] = self.margins(features)
            return list_column(margins)

        overrides = array(*(overridden[index] for index in indices)).cast(
            "array<double>"
        )
        margin_pair = when(
            is_finite(*numeric), both_margins(feature_array(self.factors), overrides)
        )
        margin_cols = {
            "margin": col("_margins")[0],
            "pinned_margin": col("_margins")[1],
        }
        scored_df = (
            df.withColumn("_margins", margin_pair)
            .withColumns(margin_cols)
            .drop("_margins")
        )
        return with_probability(scored_df)

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return each feature's mean gain per split, normalised to sum to 1, and rank (`place`)."""
        is_split = self.feature_no != LEAF
        split_features = self.feature_no[is_split]
        n_features = len(self.factors.features)
        split_counts = np.maximum(np.bincount(split_features, minlength=n_features), 1)
        mean_gain = (
            np.bincount(split_features, self.gain[is_split], n_features) / split_counts
        )
        return ranked_importances(spark, self.factors, mean_gain.tolist())

    def margins(
        self, features: np.ndarray, n_trees: Sequence[float] = (math.inf,)
    ) -> np.ndarray:
        """Return rounded margins with one row per input row and one column per ascending count."""
        return (
            self._tables.margins(features, np.array(n_trees)).round(SCORE_DECIMALS)
            + 0.0
        )

    @cached_property
    def _tables(self) -> LeafTables:
        nodes = (self.tree_id, self.node_no, self.feature_no, self.node_value)
        return LeafTables(*nodes, len(self.factors.features))


def with_probability(df: DataFrame) -> DataFrame:
    """Add `probability` and `prediction` columns derived from `margin`."""
    return df.withColumns(
        {
            "probability": logistic("margin"),
            "prediction": predicted_class("margin", 0.0),
        }
    )


def ranked_importances(
    spark: SparkSession, factors: FactorSet, gains: Sequence[float]
) -> DataFrame:
    """Rank features by descending fraction of total gain, breaking ties by name."""
    total = sum(gains) or 1.0
    ranked = sorted(
        zip(factors.features, gains, strict=True), key=lambda f: (-f[1], f[0])
    )
    return create_local_df(
        spark,
        (
            (name, gain / total, rank)
            for rank, (name, gain) in enumerate(ranked, start=1)
        ),
        "feature string, importance double, place int",
    )


def staged_margins(
    models_by_fold: Sequence[Sequence[TreeEnsemble]],
    n_trees: Sequence[int],
    fold: Column,
) -> Column:
    """Return a row's margins from each model of its fold, at each ascending count in `n_trees`."""
    n_outputs = len(models_by_fold[0]) * len(n_trees)

    @scoring_udf("array<double>")
    def fold_margins(features: pa.Array, folds: pa.Array) -> pa.Array:
        matrix = feature_matrix(features)
        folds = folds.to_numpy()
        margins = np.empty((len(folds), n_outputs))
        for fold_no in np.unique(folds):
            rows = np.flatnonzero(folds == fold_no)
            subset = matrix.take(rows, axis=1)
            margins[rows] = np.hstack(
                [m.margins(subset, n_trees) for m in models_by_fold[fold_no]]
            )
        return list_column(margins)

    return fold_margins(feature_array(models_by_fold[0][0].factors), fold)


def with_feature_names(nodes_df: DataFrame, factors: FactorSet) -> DataFrame:
    """Replace `feature_no` with the `feature` name and add the `factors` as a JSON column."""
    return nodes_df.withColumns(
        {
            "feature": get(lit(list(factors.features)), col("feature_no").cast("int")),
            "factors": lit(json.dumps(asdict(factors))),
        }
    ).drop("feature_no")


def find_node_errors(nodes_df: DataFrame) -> DataFrame:
    """The flaws of a node table: unknown features, non-finite values and absent nodes."""
    feature = col("feature")
    is_known = feature.isin(*NUMERIC_FACTORS) | feature.startswith(INDICATOR_PREFIX)
    is_valid = is_finite("node_value")
    error_type = when(~is_valid, "non_finite_value").when(~is_known, "unknown_feature")
    checked_df = nodes_df.select(
        "tree_id", "node_no", feature, error_type.alias("problem")
    )

    left_child = try_multiply("node_no", lit(2))
    children_df = nodes_df.filter(feature.isNotNull() & is_valid).select(
        "tree_id", explode(array(left_child, left_child + 1)).alias("node_no")
    )
    roots_df = nodes_df.select("tree_id", lit(1).alias("node_no")).distinct()
    missing_df = roots_df.unionByName(children_df).join(
        nodes_df, ["tree_id", "node_no"], "left_anti"
    )
    return checked_df.dropna(subset="problem").unionByName(
        missing_df.withColumn("problem", lit("absent_node")), allowMissingColumns=True
    )


def scoring_udf(return_type: str) -> Callable[[Callable], Callable[..., Column]]:
    """Return a decorator that creates an Arrow UDF evaluated only once per row.

    The UDF is deterministic, but is marked nondeterministic to stop the optimiser from duplicating
    it during filter pushdown.
    """
    return lambda func: arrow_udf(func, return_type).asNondeterministic()


def _infer_factors(nodes: pa.Table) -> FactorSet:
    """Return the stored factors, or all numeric factors plus an external model's rock types."""
    if "factors" in nodes.column_names and len(nodes):
        stored_factors = json.loads(nodes["factors"][0].as_py())
        return FactorSet(
            **{name: tuple(values) for name, values in stored_factors.items()}
        )
    names = sorted(nodes["feature"].drop_null().unique().to_pylist())
    indicators = (name for name in names if name.startswith(INDICATOR_PREFIX))
    rock_types = (name.removeprefix(INDICATOR_PREFIX) for name in indicators)
    return FactorSet(NUMERIC_FACTORS, tuple(rock_types))
