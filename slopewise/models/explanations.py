"""Tree ensemble explanations: SHAP values and single-factor counterfactuals (tipping points)."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from slopewise.functions.features import feature_array
from slopewise.functions.numeric import SCORE_DECIMALS
from slopewise.models.blocks import feature_matrix, list_column
from slopewise.models.ensemble import TreeEnsemble, scoring_udf
from slopewise.models.leaf_tables import LEAF, leaf_boxes

MAX_EXPLAINED_FACTORS = 12
_MARGIN_BATCH_SIZE = 2**22


def with_shap_values(
    df: DataFrame, model: TreeEnsemble, background_df: DataFrame
) -> DataFrame:
    """Add `base_margin`, `margin` and a `<factor>_effect` each. Both tables need finite factors.

    The effects are exact Shapley values (Lundberg et al., 2020), and lead from the base margin to
    the row's own. Where a factor is withheld, a split on it averages its branches by how many rows
    of the `background` take each. All rock indicators are the one factor `lithology`.
    """
    names = model.factors.columns
    if len(names) > MAX_EXPLAINED_FACTORS:
        raise ValueError(
            f"exact effects are limited to {MAX_EXPLAINED_FACTORS} factors"
        )
    left_fractions = _left_branch_fractions(model, background_df)

    @scoring_udf("array<double>")
    def base_and_effects(features: pa.Array) -> pa.Array:
        return list_column(
            _compute_shap_values(model, left_fractions, feature_matrix(features))
        )

    shap_df = df.withColumn("_parts", base_and_effects(feature_array(model.factors)))
    return shap_df.select(
        *df.columns,
        col("_parts")[0].alias("base_margin"),
        model.margin().alias("margin"),
        *(
            col("_parts")[i].alias(f"{name}_effect")
            for i, name in enumerate(names, start=1)
        ),
    )


def tipping_point(model: TreeEnsemble, factor: str) -> Column:
    """Return the smallest factor `value`, at or above the row's, that gives a positive `margin`.

    The result is null if no such value exists. The margin changes only at the factor's split
    thresholds, so all of them are evaluated. The row's factor values must be finite.
    """
    factor_no = model.factors.numeric.index(factor)
    tree_no = np.unique(model.tree_id, return_inverse=True)[1]
    nodes = tree_no, model.node_no, model.feature_no, model.node_value
    leaves, low, high = leaf_boxes(*nodes, len(model.factors.features))
    leaf_values = model.node_value[leaves]
    bounds = np.unique([-np.inf, np.inf, *low[:, factor_no], *high[:, factor_no]])

    def find_first_crossings(features: np.ndarray) -> pa.Array:
        deltas = np.zeros((len(bounds), features.shape[1]))
        for value, lower, upper in zip(leaf_values, low, high, strict=True):
            in_leaf = np.ones(features.shape[1], bool)
            for dim in np.flatnonzero((lower > -np.inf) | (upper < np.inf)):
                if dim != factor_no:
                    in_leaf &= (lower[dim] <= features[dim]) & (
                        features[dim] < upper[dim]
                    )
            start, end = np.searchsorted(bounds, [lower[factor_no], upper[factor_no]])
            deltas[start] += (delta := value * in_leaf)
            deltas[end] -= delta
        margins = deltas.cumsum(axis=0)[:-1].round(SCORE_DECIMALS)
        current = features[factor_no]
        is_candidate = (margins > 0) & (bounds[1:, None] > current)
        first = is_candidate.argmax(axis=0)
        fields = (
            np.maximum(bounds[first], current),
            margins[first, np.arange(len(current))],
        )
        return pa.StructArray.from_arrays(
            fields, ["value", "margin"], mask=pa.array(~is_candidate.any(0))
        )

    @scoring_udf("struct<value: double, margin: double>")
    def tipping_points(features: pa.Array) -> pa.Array:
        n_batches = min(
            len(features), math.ceil(len(features) * len(bounds) / _MARGIN_BATCH_SIZE)
        )
        batches = np.array_split(feature_matrix(features), n_batches, axis=1)
        return pa.concat_arrays(list(map(find_first_crossings, batches)))

    return tipping_points(feature_array(model.factors))


def _traverse_to_leaves[T](
    model: TreeEnsemble, root_state: T, visit_split: Callable[[int, T], tuple[T, T]]
) -> Iterator[tuple[int, T]]:
    """Yield each leaf's index and state. `visit_split` maps a split's state to its children's."""
    nodes = list(zip(model.tree_id.tolist(), model.node_no.tolist(), strict=True))
    index_by_node = {node: index for index, node in enumerate(nodes)}
    stack = [(node, root_state) for node in nodes if node[1] == 1]
    while stack:
        (tree_id, node_no), state = stack.pop()
        if (index := index_by_node.get((tree_id, node_no))) is None:
            continue
        if model.feature_no[index] == LEAF:
            yield index, state
        else:
            children = (tree_id, 2 * node_no), (tree_id, 2 * node_no + 1)
            stack += zip(children, visit_split(index, state), strict=True)


def _left_branch_fractions(model: TreeEnsemble, background_df: DataFrame) -> np.ndarray:
    """Return the fraction of background rows going left at each split, or 0.5 if none reach it."""

    def count_branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, len(model.node_no)), np.int64)

        def visit_split(
            index: int, in_node: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            goes_left = features[model.feature_no[index]] < model.node_value[index]
            child_masks = in_node & goes_left, in_node & ~goes_left
            counts[:, index] += list(map(np.count_nonzero, child_masks))
            return child_masks

        for batch in batches:
            features = feature_matrix(batch["features"])
            for _ in _traverse_to_leaves(model, np.ones(len(batch), bool), visit_split):
                pass
        visited = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            [visited, *counts[:, visited].copy()], ["index", "n_left", "n_right"]
        )

    counts_df = background_df.select(feature_array(model.factors)).mapInArrow(
        count_branches, "index bigint, n_left bigint, n_right bigint"
    )
    left_fraction = F.sum("n_left") / F.sum(col("n_left") + col("n_right"))
    observed = counts_df.groupBy("index").agg(left_fraction.alias("share")).toArrow()
    fractions = np.full(len(model.node_no), 0.5)
    fractions[observed["index"].to_numpy()] = observed["share"].to_numpy()
    # An infinite threshold encodes a constant-zero feature, not a factor to marginalise out.
    return np.where(np.isinf(model.node_value), model.node_value > 0, fractions)


def _shapley_weights(in_coalition: np.ndarray) -> np.ndarray:
    """Return the weight of each coalition's value in the base margin and in each SHAP value."""
    n_factors = in_coalition.shape[1]
    sizes = in_coalition.sum(axis=1, keepdims=True)
    by_size = np.array(
        [1 / n_factors / math.comb(n_factors - 1, k) for k in range(n_factors)]
    )
    return np.hstack(
        [sizes == 0, np.where(in_coalition, 1, -1) * by_size[sizes - in_coalition]]
    )


def _compute_shap_values(
    model: TreeEnsemble, left_fractions: np.ndarray, features: np.ndarray
) -> np.ndarray:
    """Compute each row's base margin and SHAP values by summing the contributions of all leaves.

    A leaf's contribution depends only on which factors route the row off the path to that leaf.
    """
    n_factors = len(model.factors.columns)
    coalitions = np.arange(1 << n_factors, dtype=np.uint16)
    in_coalition = coalitions[:, None] >> np.arange(n_factors) & 1 == 1
    weights = _shapley_weights(in_coalition)

    def visit_split(
        index: int, state: tuple[np.ndarray, np.ndarray]
    ) -> tuple[tuple, tuple]:
        off_path, probs = state
        factor_no = min(model.feature_no.item(index), n_factors - 1)
        goes_left = features[model.feature_no[index]] < model.node_value[index]
        is_factor = np.arange(n_factors) == factor_no
        bit = np.uint16(1 << factor_no)
        return (
            (
                off_path | ~goes_left * bit,
                probs * np.where(is_factor, left_fractions[index], 1),
            ),
            (
                off_path | goes_left * bit,
                probs * np.where(is_factor, 1 - left_fractions[index], 1),
            ),
        )

    totals = np.zeros((features.shape[1], n_factors + 1))
    lookup = np.zeros_like(weights)
    root_state = np.zeros(len(totals), np.uint16), np.ones(n_factors)
    for index, (off_path, probs) in _traverse_to_leaves(model, root_state, visit_split):
        bitmasks = coalitions[coalitions & ~np.bitwise_or.reduce(off_path) == 0]
        coalition_values = model.node_value[index] * np.where(
            in_coalition, 1, probs
        ).prod(axis=1)
        lookup[bitmasks] = (
            (bitmasks[:, None] & coalitions == 0) * coalition_values @ weights
        )
        totals += lookup.take(off_path, axis=0)
    return totals
