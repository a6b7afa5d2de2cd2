"""Feature binning. Bin edges are the candidate split thresholds for tree models."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, lit

from slopewise.models.blocks import feature_matrix

EDGE_SAMPLE_ROWS = 20_000

Edges = Sequence[np.ndarray]


@dataclass(frozen=True)
class Binning:
    """Up to `bins` quantile bins per feature, fitted on a sample that excludes the `held_out` fold."""

    bins: int
    sample_rows: int
    held_out: int | None

    def edges(self, table: pa.Table, group_size: int) -> Edges:
        """Compute each feature's interior bin edges. `table` must include the group's sample."""
        is_sampled = _is_sampled(table["lot"].to_numpy(), group_size, self.sample_rows)
        is_sampled &= table["fold"].to_numpy() != self.held_out
        quantiles = np.arange(self.bins) / self.bins
        edges = []
        for values in feature_matrix(table["features"])[:, is_sampled]:
            lower_bounds = np.unique(values)
            if len(lower_bounds) > self.bins:
                lower_bounds = np.unique(
                    np.quantile(values, quantiles, method="higher")
                )
            edges.append(lower_bounds[1:])
        return edges


def estimate_bin_edges(
    train_df: DataFrame, group_sizes: Mapping[int, int], binnings: Collection[Binning]
) -> dict[int, dict[Binning, Edges]]:
    """Estimate the edges of each binning for every training group in `group_sizes`."""
    binnings = list(binnings)

    def find_edges(sample: pa.Table) -> pa.Table:
        group = sample["group"][0].as_py()
        edges = [
            [list(e) for e in binning.edges(sample, group_sizes[group])]
            for binning in binnings
        ]
        edges_type = pa.list_(pa.list_(pa.list_(pa.float64())))
        return pa.table({"group": [group], "edges": pa.array([edges], edges_type)})

    max_sample_rows = max(binning.sample_rows for binning in binnings)
    edges_df = (
        train_df.filter(
            _is_sampled(col("lot"), select_by_group(group_sizes), max_sample_rows)
        )
        .groupBy("group")
        .applyInArrow(find_edges, "group bigint, edges array<array<array<double>>>")
    )
    return {
        group: {
            b: list(map(np.array, edges))
            for b, edges in zip(binnings, group_edges, strict=True)
        }
        for group, group_edges in edges_df.collect()
    }


def to_bins(features: np.ndarray, edges: Edges) -> np.ndarray:
    """Map each feature value to its bin index."""
    bin_indices = [
        np.searchsorted(e, x, side="right")
        for e, x in zip(edges, features, strict=True)
    ]
    return np.array(bin_indices, dtype=np.min_scalar_type(max(map(len, edges))))


def select_by_group(values: Mapping[int, int]) -> Column:
    """Return a column that looks up each row's `group` in `values`."""
    entries = (lit(item).cast("bigint") for pair in values.items() for item in pair)
    return create_map(*entries)[col("group")]


def _is_sampled(
    sample_key: Column | np.ndarray, group_size: Column | int, sample_rows: int
) -> Column | np.ndarray:
    return sample_key / 2**32 * group_size < sample_rows
