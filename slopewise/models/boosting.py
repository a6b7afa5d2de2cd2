"""Distributed gradient-boosted tree training on Spark, with many models fitted at once.

Training rows are partitioned into blocks of bounded size, which are binned and cached once per
held-out fold. Each pass computes gradient histograms per block and aggregates them; only these
aggregates, whose size is independent of the row count, leave the executors. All fits in a call
(folds, candidates, study areas) share the same passes.
"""

import gc
import math
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, batched, count

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.serializers import BatchedSerializer, CPickleSerializer
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    greatest,
    inline,
    lit,
    pmod,
    xxhash64,
)

from slopewise.factors import FactorSet
from slopewise.functions.features import feature_array
from slopewise.functions.labels import class_count_aggs
from slopewise.functions.numeric import integer_divide
from slopewise.models.binning import (
    Binning,
    Edges,
    select_by_group,
    estimate_bin_edges,
    to_bins,
)
from slopewise.models.blocks import (
    BLOCK_ROWS,
    feature_matrix,
    enable_memory_reuse,
    score_per_group,
)
from slopewise.models.ensemble import NODE_FIELDS, TreeEnsemble, with_feature_names
from slopewise.models.histograms import (
    MAX_BLOCK_ROWS,
    Block,
    Booster,
    BoostSettings,
    Tree,
)
from slopewise.models.small_groups import fit_batched_models
from slopewise.models.training_rows import prepare_training_rows, count_training_rows
from slopewise.operators.sampling import SEED
from slopewise.runtime import (
    core_count,
    run_concurrently,
    get_shuffle_partitions,
    stash_scope,
    checkpoint_to_parquet,
)

GROUPS_PER_WAVE = 64
CONCURRENT_WAVES = 4
_SMALL_GROUPS_PER_BATCH = 48
_ROWS_PER_BATCH = 20_000
# Create extra blocks for idle cores, as long as each is large enough to justify the task overhead.
_MIN_BLOCKS, _WORTHWHILE_ROWS = 2, 16_000
# A pass runs one task per core, since launching a task costs more than aggregating a block. Spark
# caches each partition as a unit, so more tasks are added once each would exceed this many blocks.
_BLOCKS_PER_TASK = 64
_PASSES_PER_CACHE = 4
_PASSES_PER_CHECKPOINT = 40
# Fan-in of the tree reduction, raised when the histograms are small enough to fit the size budget.
_RESULTS_PER_MERGE = 16
_SUMS_PER_MERGE = 2_000_000
_OBJECTS_OF_IMPORTS = 40_000
# Cache deserialised: the serialised storage levels would be decompressed again on every pass.
_CACHE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER
_VIEWS = (
    "number bigint, group bigint, view_no bigint, n_bins array<bigint>,"
    " bins binary, flags binary, draw binary"
)
_PACKED = "group bigint, fit_no bigint, " + ", ".join(
    f"{name} array<{dtype}>" for name, dtype in NODE_FIELDS.items()
)

FitId = tuple[int, int]


@dataclass(frozen=True)
class FitSpec:
    """Specification of one model, trained on all rows outside the `held_out` fold."""

    settings: BoostSettings
    held_out: int | None = None

    @property
    def binning(self) -> Binning:
        """The binning configuration for the model's features."""
        return Binning(
            self.settings.bins, self.settings.edge_sample_rows, self.held_out
        )


Trainer = Callable[[Sequence[FitSpec]], list[TreeEnsemble]]


def fit_model(
    rows: DataFrame, factors: FactorSet, settings: BoostSettings, seed: int = SEED
) -> TreeEnsemble:
    """Train one model on usable sites."""
    return fit_models(rows, factors, [FitSpec(settings)], seed)[0]


def fit_models(
    rows: DataFrame,
    factors: FactorSet,
    fits: Sequence[FitSpec],
    seed: int = SEED,
    **options,
) -> list[TreeEnsemble]:
    """Train one model per fit spec. `options` are passed to `trainer`."""
    with trainer(rows, factors, fits, seed, **options) as train:
        return train(fits)


@contextmanager
def trainer(
    rows: DataFrame,
    factors: FactorSet,
    fits: Collection[FitSpec],
    seed: int = SEED,
    *,
    key: str = "site_id",
    block_rows: int = BLOCK_ROWS,
) -> Iterator[Trainer]:
    """Prepare the data once and yield a thread-safe function that trains any subset of `fits`.

    Fits that hold out a fold require a `fold` column.
    """

    def train(some: Sequence[FitSpec]) -> list[TreeEnsemble]:
        packed = blocks.fit(some, seed)
        return [
            TreeEnsemble.from_packed(factors, packed, index)
            for index in range(len(some))
        ]

    with stash_scope(rows.sparkSession):
        training_df = checkpoint_to_parquet(
            prepare_training_rows(rows, factors, key, seed)
        )
        with _Blocks(
            training_df, count_training_rows(training_df), fits, block_rows
        ) as blocks:
            yield train


def fit_group_models(
    rows: DataFrame,
    group: str,
    factors: FactorSet,
    settings: BoostSettings,
    seed: int = SEED,
    *,
    key: str = "site_id",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Train a model per value of the integer column `group`; return each as a row of node arrays.

    Groups that fit in one block are too numerous to coordinate from the driver and need no
    cross-block aggregation, so each batch of them is trained within a single task. Larger groups
    use regular distributed training.
    """
    spark, fit = rows.sparkSession, FitSpec(settings)

    def fit_large_groups(group_sizes: Mapping[int, int]) -> DataFrame:
        with _Blocks(training_df, group_sizes, [fit], block_rows) as blocks:
            return checkpoint_to_parquet(spark.createDataFrame(blocks.fit([fit], seed)))

    def fit_small_group_batch(batch: pa.Table) -> pa.Table:
        return _fit_small_groups(batch, fit, seed)

    with stash_scope(spark) as materialize:
        training_df = prepare_training_rows(rows, factors, key, seed, group)
        sizes_df = checkpoint_to_parquet(training_df.groupBy("group").count())
        large_df = sizes_df.filter(col("count") > block_rows)
        load = greatest(
            col("count") / _ROWS_PER_BATCH, lit(1 / _SMALL_GROUPS_PER_BATCH)
        )
        n_batches = (
            sizes_df.filter(col("count") <= block_rows)
            .agg(ceil(F.sum(load)))
            .first()[0]
        )
        batch_no = pmod(xxhash64("group"), lit(max(core_count(spark), n_batches or 0)))
        small_df = training_df.join(large_df, "group", "left_anti").withColumn(
            "batch_no", batch_no
        )
        by_batch = small_df.repartition(
            get_shuffle_partitions(spark), "batch_no"
        ).groupBy("batch_no")
        models_df = by_batch.applyInArrow(fit_small_group_batch, _PACKED)
        large_batches = batched(large_df.toLocalIterator(), GROUPS_PER_WAVE)
        actions = [partial(fit_large_groups, dict(batch)) for batch in large_batches]
        for batch_models_df in run_concurrently(spark, actions, CONCURRENT_WAVES):
            models_df = models_df.unionByName(batch_models_df)
        return materialize(models_df.select(col("group").alias(group), *NODE_FIELDS))


def group_margins(
    rows: DataFrame,
    models_df: DataFrame,
    group: str,
    factors: FactorSet,
    key: str = "site_id",
) -> DataFrame:
    """Add a `margin` column by scoring each row with its group's model from `fit_group_models`."""

    def predict(model: pa.Table, block: pa.Table) -> pa.Array:
        if not len(model):
            return pa.nulls(len(block), pa.float64())
        features = feature_matrix(block["features"])
        return pa.array(
            TreeEnsemble.from_packed(factors, model).margins(features).ravel()
        )

    features_df = rows.select("*", feature_array(factors))
    return score_per_group(
        features_df, models_df, [group], key, predict, "margin double"
    )


def group_nodes(models_df: DataFrame, group: str, factors: FactorSet) -> DataFrame:
    """Explode the models from `fit_group_models` into one node table with a `group` column."""
    return with_feature_names(
        models_df.select(group, inline(arrays_zip(*NODE_FIELDS))), factors
    )


@dataclass(eq=False, repr=False)
class _HistogramRequest:
    """One fit's input to a pass: its growing trees and those finished since margins were cached."""

    view_no: int
    prior: float
    finished: Sequence[Tree]
    growing: Sequence[Tree]


class _Blocks:
    """Context manager that caches the binned blocks of the groups in `sizes`.

    The blocks are an RDD because their NumPy arrays are reused across hundreds of jobs. Margins are
    a second RDD with one record per block. Both are immutable: each pass reapplies the few trees
    finished since the margins were cached, and lost margins are rebuilt from the last checkpoint.
    """

    def __init__(
        self,
        rows: DataFrame,
        sizes: Mapping[int, int],
        fits: Collection[FitSpec],
        block_rows: int,
    ):
        rows = rows.filter(col("group").isin(*sizes))
        self._binnings = list({fit.binning for fit in fits})
        self._edges = estimate_bin_edges(rows, sizes, self._binnings)
        self._counts = rows.groupBy("group", "fold").agg(*class_count_aggs()).collect()
        self._blocks = _build_binned_blocks(
            rows, sizes, self._edges, len(self._binnings), block_rows
        )

    def __enter__(self) -> "_Blocks":
        self._blocks.persist(_CACHE_LEVEL)
        return self

    def __exit__(self, *_) -> None:
        self._blocks.unpersist()

    def fit(self, fits: Sequence[FitSpec], seed: int) -> pa.Table:
        """Train the models and return one row of node arrays per group and fit."""
        boosters = {
            (group, i): Booster(
                fit.settings, seed, edges[fit.binning], self._prior(group, fit)
            )
            for group, edges in self._edges.items()
            for i, fit in enumerate(fits)
        }
        _run_boosting_passes(
            self._blocks, boosters, [self._binnings.index(fit.binning) for fit in fits]
        )
        return pa.concat_tables(
            _serialize_model(fit_id, booster) for fit_id, booster in boosters.items()
        )

    def _prior(self, group: int, fit: FitSpec) -> float:
        counts = [
            row
            for row in self._counts
            if row.group == group and row.fold != fit.held_out
        ]
        return _prior(
            sum(row.n_safe for row in counts), sum(row.n_landslide for row in counts)
        )


def _prior(n_safe: int, n_landslide: int) -> float:
    """Return the initial log-odds, smoothed to stay finite when only one class is present."""
    return math.log((n_landslide + 0.5) / (n_safe + 0.5))


def _serialize_model(fit_id: FitId, booster: Booster) -> pa.Table:
    """Serialise a trained model to a single row with one array per node field."""
    group, fit_no = fit_id
    fields = zip(NODE_FIELDS, zip(*booster.nodes(), strict=True), strict=True)
    arrays = {name: [np.array(values)] for name, values in fields}
    return pa.table({"group": [group], "fit_no": [fit_no], **arrays})


def _iter_binned_views(
    rows: pa.Table, edges: Mapping[Binning, Edges]
) -> Iterator[dict]:
    """Yield one view of a block per binning, using its bin edges and excluding its held-out fold.

    Rows are sorted deterministically so that a recomputed block stays aligned with its margins.
    Indicators and labels are bit-packed into `flags`, since every pass reads them.
    """
    if len(rows) > MAX_BLOCK_ROWS:
        raise ValueError(f"a block holds at most {MAX_BLOCK_ROWS} rows")
    merged_edges = [
        np.unique(np.concatenate(e)) for e in zip(*edges.values(), strict=True)
    ]
    bins = to_bins(feature_matrix(rows["features"]), merged_edges)
    dtypes = {"label": "u1", "fold": "<i2", "draw": "<u4"}
    columns = {
        name: rows[name].to_numpy().astype(dtype) for name, dtype in dtypes.items()
    }
    order = np.lexsort([*bins, *columns.values()])
    lower_bounds = [np.append(-np.inf, values) for values in merged_edges]
    for view_no, (binning, view_edges) in enumerate(edges.items()):
        indices = order[columns["fold"][order] != binning.held_out]
        bin_maps = [
            to_bins([low], [e])[0]
            for low, e in zip(lower_bounds, view_edges, strict=True)
        ]
        view_bins = np.array(
            [m.take(b.take(indices)) for m, b in zip(bin_maps, bins, strict=True)]
        )
        n_bins = np.array([len(e) + 1 for e in view_edges])
        yield {
            "view_no": view_no,
            "n_bins": n_bins.tolist(),
            "bins": view_bins[n_bins > 2].tobytes(),
            "flags": np.packbits(
                [*view_bins[n_bins <= 2], columns["label"][indices]]
            ).tobytes(),
            "draw": columns["draw"][indices].tobytes(),
        }


def _view_to_block(view: Mapping) -> Block:
    row_hashes = np.frombuffer(view["draw"], "<u4")
    is_nonbinary = np.append(view["n_bins"], 2) > 2
    matrix = np.empty((len(is_nonbinary), len(row_hashes)), np.uint8)
    bins = np.frombuffer(view["bins"], "u1")
    flags = np.unpackbits(
        np.frombuffer(view["flags"], "u1"), count=matrix.size - bins.size
    )
    for mask, values in ((is_nonbinary, bins), (~is_nonbinary, flags)):
        matrix[mask] = values.reshape(mask.sum(), len(row_hashes))
    return Block(matrix[:-1], view["n_bins"], matrix[-1], row_hashes)


def _fit_small_groups(rows: pa.Table, fit: FitSpec, seed: int) -> pa.Table:
    """Train a model for each group in `rows` and return one row of node arrays per group."""
    groups = rows["group"].combine_chunks().dictionary_encode("encode")
    group_indices = groups.indices.to_numpy()
    blocks = []
    edges = []
    for group_index in range(len(groups.dictionary)):
        group_rows = rows.filter(group_indices == group_index)
        edges.append(fit.binning.edges(group_rows, len(group_rows)))
        blocks.append(
            _view_to_block(
                next(_iter_binned_views(group_rows, {fit.binning: edges[-1]}))
            )
        )
    priors = [
        _prior(*np.bincount(block.labels, minlength=2).tolist()) for block in blocks
    ]
    model_indices, *fields = fit_batched_models(
        blocks, edges, priors, fit.settings, seed
    )
    offsets = np.searchsorted(model_indices, range(len(blocks) + 1)).astype(np.int32)
    arrays = [pa.ListArray.from_arrays(offsets, values) for values in fields]
    columns = [groups.dictionary, pa.repeat(0, len(blocks)), *arrays]
    return pa.table(columns, names=["group", "fit_no", *NODE_FIELDS])


def _build_binned_blocks(
    rows: DataFrame,
    sizes: Mapping[int, int],
    edges: Mapping[int, Mapping[Binning, Edges]],
    n_views: int,
    block_rows: int,
) -> RDD:
    """Build an RDD of uniquely numbered block views, distributed evenly across partitions.

    Views with the same group and binning are numbered consecutively, so each task returns
    histograms for few fits. Views are sorted so a recomputed partition still matches its margins.
    """
    n_cores = core_count(rows.sparkSession)

    def bin_block(block: pa.Table) -> pa.Table:
        group, block_no = (block[name][0].as_py() for name in ("group", "block_no"))
        view_ids = count(
            end_offsets[group] * n_views - block_no - 1, -block_counts[group]
        )
        views = _iter_binned_views(block, edges[group])
        return pa.Table.from_pylist(
            [{"number": next(view_ids), "group": group} | v for v in views]
        )

    def get_block_count(n_rows: int) -> int:
        parallelism = min(n_cores // n_views, n_rows // _WORTHWHILE_ROWS)
        return max(_MIN_BLOCKS, parallelism, math.ceil(n_rows / block_rows))

    block_counts = {group: get_block_count(size) for group, size in sizes.items()}
    end_offsets = dict(
        zip(block_counts, accumulate(block_counts.values()), strict=True)
    )
    total_views = sum(block_counts.values()) * n_views
    n_partitions = min(
        total_views, n_cores * math.ceil(total_views / n_cores / _BLOCKS_PER_TASK)
    )
    views_df = (
        rows.withColumn("block_no", col("lot") % select_by_group(block_counts))
        .repartition(sum(block_counts.values()), "group", "block_no")
        .groupBy("group", "block_no")
        .applyInArrow(bin_block, _VIEWS)
        .repartitionById(
            n_partitions,
            integer_divide(col("number") * n_partitions, total_views).cast("int"),
        )
        .sortWithinPartitions("number")
    )
    return _disable_batching(views_df.rdd.map(Row.asDict))


def _disable_batching(rdd: RDD) -> RDD:
    """Pickle records individually, or `zip` would rebatch both sides in extra Python workers."""
    return rdd._reserialize(BatchedSerializer(CPickleSerializer(), 1))


def _run_boosting_passes(
    blocks: RDD, boosters: Mapping[FitId, Booster], view_nos: Sequence[int]
) -> None:
    """Run boosting passes until every booster has finished training."""
    n_cached = dict.fromkeys(boosters, 0)
    n_passes = 0
    n_tasks = blocks.getNumPartitions()
    state = blocks.map(lambda view: (view, {}))
    cached_rdds = []
    try:
        while active := {
            fit: booster for fit, booster in boosters.items() if booster.growing
        }:
            n_passes += 1
            requests = {
                fit: _HistogramRequest(
                    view_nos[fit[1]], b.prior, b.finished[n_cached[fit] :], b.growing
                )
                for fit, b in active.items()
            }
            if n_passes % _PASSES_PER_CACHE == 0:
                margins = _disable_batching(
                    state.mapPartitions(partial(_margins, requests))
                )
                cached_rdds.append(margins.persist(_CACHE_LEVEL))
                if n_passes % _PASSES_PER_CHECKPOINT == 0:
                    margins.checkpoint()
                # Unlike union, zip preserves locality: each task runs where its blocks are cached.
                state = blocks.zip(margins)
                for fit, booster in active.items():
                    n_cached[fit] = len(booster.finished)
                    requests[fit] = _HistogramRequest(
                        view_nos[fit[1]], booster.prior, [], booster.growing
                    )
            depth = _tree_reduce_depth(
                n_tasks, sum(booster.n_sums() for booster in active.values())
            )
            sums = state.mapPartitions(partial(_histograms, requests)).treeReduce(
                _merge_sums, depth
            )
            while len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            for fit, booster in active.items():
                booster.grow(sums[fit])
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()


def _tree_reduce_depth(n_tasks: int, n_sums: int) -> int:
    """Return the `treeReduce` depth for a pass. Every level except the last costs a shuffle."""
    fan_in = max(_RESULTS_PER_MERGE, _SUMS_PER_MERGE // n_sums)
    return max(1, math.ceil(math.log(n_tasks, fan_in)))


def _update_margins(
    requests: Mapping[FitId, _HistogramRequest], partition: Iterable[tuple[dict, dict]]
) -> Iterator[dict[FitId, tuple[Block, np.ndarray]]]:
    """Decode each view, update its cached margins, and yield the block and margins by fit."""
    # Workers run GC after every task, and scanning objects from imports takes longer than a pass.
    if len(gc.get_objects()) > _OBJECTS_OF_IMPORTS:
        gc.freeze()
    enable_memory_reuse()
    for view, cached_margins in partition:
        block = _view_to_block(view)
        yield {
            fit: (
                block,
                block.advanced(
                    cached_margins.get(fit, request.prior), request.finished
                ),
            )
            for fit, request in requests.items()
            if (fit[0], request.view_no) == (view["group"], view["view_no"])
        }


def _margins(
    requests: Mapping[FitId, _HistogramRequest], partition: Iterable
) -> Iterator[dict]:
    for by_fit in _update_margins(requests, partition):
        yield {fit: margins for fit, (_, margins) in by_fit.items()}


def _histograms(
    requests: Mapping[FitId, _HistogramRequest], partition: Iterable
) -> Iterator[dict]:
    for by_fit in _update_margins(requests, partition):
        yield {
            f: b.histograms(margins, requests[f].growing)
            for f, (b, margins) in by_fit.items()
        }


def _merge_sums(
    some: Mapping[FitId, np.ndarray], more: Mapping[FitId, np.ndarray]
) -> dict:
    merged = {
        fit: np.add(some[fit], more[fit], dtype=np.int64) for fit in some.keys() & more
    }
    return {**some, **more, **merged}
