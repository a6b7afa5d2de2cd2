"""Exact distance from each cell to the nearest point or line feature in its area.

Joining all cells of an area to all its features would be quadratic. Instead, the area is
recursively split into tiles, and each tile keeps only the features that can be nearest somewhere
inside it (the filtering test of Kanungo et al., 2002). Splitting stops once a tile has few features
or few cells, and each cell is then compared only with its own tile's candidates. Features are
pruned in salted buckets of bounded size, so pruned candidates are never shuffled or stored.

A line has one null coordinate. Its tiles are strips, split along the other axis only.
"""

import math
import operator
from collections.abc import Callable, Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    rint,
    row_number,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from slopewise.functions.geometry import METRES_PER_UNIT
from slopewise.functions.numeric import is_finite, integer_divide, round_score
from slopewise.runtime import (
    join_lookup_table,
    get_shuffle_partitions,
    stash_scope,
    checkpoint_to_parquet,
)

DISTANCE_DECIMALS = 3
SPLIT_THRESHOLD = 64
_FAN_OUT = 8
_SALT_BUCKET_SIZE = 256
_CANDIDATES_PER_ROW = 4
_MAX_TILES_PER_AXIS = _FAN_OUT**16
_N_IDS = Decimal(2**64)
_LEAST_ID = Decimal(-(2**63))
# Keep any feature that could tie with the nearest one after distances are rounded.
_TIE_TOLERANCE = 2 * 10.0**-DISTANCE_DECIMALS / METRES_PER_UNIT

_AXES = ("x", "y")
_GRID_KEYS = ["area_id", "x_parts", "y_parts"]
_TILE_KEYS = [*_GRID_KEYS, "x_tile", "y_tile"]
_GEOMETRY_KEYS = ["kind", "has_x", "has_y"]
_CANDIDATE_GROUP_KEYS = [*_TILE_KEYS, *_GEOMETRY_KEYS]
_FEATURE_COLS = ["feature_id", "feature_x", "feature_y"]
_EXTENT_COLS = ["x_origin", "x_span", "y_origin", "y_span"]
_BBOX_COLS = ["n_cells", "x_low", "y_low", "x_high", "y_high"]
_CANDIDATE_COLS = [*_CANDIDATE_GROUP_KEYS, *_FEATURE_COLS, *_EXTENT_COLS]


def is_point() -> Column:
    """True for a feature with two finite coordinates."""
    return is_finite("x", "y")


def is_line() -> Column:
    """True for an infinite axis-parallel line: one finite coordinate, the other null."""
    return (is_finite("x") & isnull("y")) | (is_finite("y") & isnull("x"))


def with_nearest_features(
    cells: DataFrame,
    features: DataFrame,
    kinds: Sequence[str],
    few: int = SPLIT_THRESHOLD,
) -> DataFrame:
    """Add `<kind>_m` and `<kind>_id` for the nearest feature of each kind to distinct `cells`.

    Ties in rounded distance are broken by the smallest id. Both columns are null if the area has
    no such feature or the cell has no finite position. `few` is the tile split threshold and never
    affects results. Every column of `cells` is duplicated per candidate, so pass only an id and
    the position.
    """
    valid_cells = cells.filter(is_point()).select("area_id", *_AXES)
    valid_features = features.filter(
        col("kind").isin(*kinds) & (is_point() | is_line())
    )
    with stash_scope(cells.sparkSession) as checkpoint:
        candidates = checkpoint(
            _pack_candidates(find_tile_candidates(valid_cells, valid_features, few))
        )

    def squared_distance(slot: int) -> Column:
        is_present = coalesce(*(f"feature_{axis}_{slot}" for axis in _AXES)).isNotNull()
        distance_sq = _squared_length(
            lambda axis: col(axis) - col(f"feature_{axis}_{slot}")
        )
        return when(is_present, distance_sq)

    def to_metres(distance_sq: Column) -> Column:
        return when(is_point(), METRES_PER_UNIT * sqrt(distance_sq))

    ranks = (
        _rank(to_metres(squared_distance(n)), col(f"feature_id_{n}"))
        for n in range(_CANDIDATES_PER_ROW)
    )
    row_minima = {
        "_metres": to_metres(least(*map(squared_distance, range(_CANDIDATES_PER_ROW)))),
        "_rank": least(*ranks),
    }
    pairs = _assign_tiles(cells, candidates, "left").join(
        candidates.drop(*_EXTENT_COLS), _TILE_KEYS, "left"
    )
    nearest_aggs = []
    for kind in kinds:
        distance, rank = (
            F.min(when(col("kind") == kind, col(name))) for name in row_minima
        )
        nearest_aggs += [
            _round_distance(distance).alias(f"{kind}_m"),
            _decode_feature_id(rank).alias(f"{kind}_id"),
        ]
    return pairs.withColumns(row_minima).groupBy(cells.columns).agg(*nearest_aggs)


def find_tile_candidates(
    cells: DataFrame, features: DataFrame, few: int = SPLIT_THRESHOLD
) -> DataFrame:
    """Return one row per leaf tile and feature that may be nearest to one of its cells."""
    deduplicated = features.groupBy("area_id", "kind", *_AXES).agg(
        F.min("feature_id").alias("feature_id")
    )
    root_tile_cols = {"n_offered": lit(None).cast("bigint")}
    for axis in _AXES:
        root_tile_cols |= {
            f"has_{axis}": col(axis).isNotNull(),
            f"feature_{axis}": col(axis),
            f"{axis}_parts": lit(1).cast("bigint"),
            f"{axis}_tile": lit(0).cast("bigint"),
            f"{axis}_origin": col(f"{axis}_low"),
            f"{axis}_span": col(f"{axis}_high") - col(f"{axis}_low"),
        }
    candidates = join_lookup_table(
        deduplicated, _compute_bounding_boxes(cells, ["area_id"]), ["area_id"]
    ).withColumns(root_tile_cols)

    leaf_candidates = []
    with stash_scope(cells.sparkSession) as checkpoint:
        while True:
            candidates = checkpoint_to_parquet(
                candidates.select(*_CANDIDATE_COLS, *_BBOX_COLS, "n_offered")
            )
            tiles_to_split = checkpoint_to_parquet(
                _find_tiles_to_split(candidates, few)
            )
            if tiles_to_split.isEmpty():
                leaf_dfs = (
                    df.select(_CANDIDATE_COLS) for df in [*leaf_candidates, candidates]
                )
                return checkpoint(reduce(DataFrame.union, leaf_dfs))
            leaf_candidates.append(
                candidates.join(tiles_to_split, _CANDIDATE_GROUP_KEYS, "left_anti")
            )
            candidates = _split_tiles(candidates, tiles_to_split, cells)


def _pack_candidates(candidates: DataFrame) -> DataFrame:
    """Pack several candidates per row by tile and kind; a row costs more than computing a distance."""
    index = (
        row_number().over(Window.partitionBy(*_TILE_KEYS, "kind").orderBy("feature_id"))
        - 1
    )
    keys = [*_TILE_KEYS, *_EXTENT_COLS, "kind"]
    fields = (
        get("own", n)[f].alias(f"{f}_{n}")
        for n in range(_CANDIDATES_PER_ROW)
        for f in _FEATURE_COLS
    )
    return (
        candidates.withColumn("row_no", integer_divide(index, _CANDIDATES_PER_ROW))
        .groupBy(*keys, "row_no")
        .agg(collect_list(struct(*_FEATURE_COLS)).alias("own"))
        .select(*keys, *fields)
    )


def _round_distance(metres: Column) -> Column:
    """Round like `round_score`, falling back to decimal rounding only where a tie is possible."""
    scaled = metres * 10**DISTANCE_DECIMALS
    is_unambiguous = (F.abs(scaled - rint(scaled)) < 0.49) & (scaled < 2.0**40)
    exact = round_score(metres, DISTANCE_DECIMALS)
    return when(is_unambiguous, rint(scaled) / 10**DISTANCE_DECIMALS).otherwise(exact)


def _rank(metres: Column, feature_id: Column) -> Column:
    """Build a sort key that orders by rounded distance, then by `feature_id`.

    Both are packed into one decimal, which unlike a struct avoids a sort-based aggregation.
    """
    scaled = floor(metres * 10**DISTANCE_DECIMALS + 0.5)
    return (scaled - 2**62) * lit(_N_IDS) + (feature_id - lit(_LEAST_ID))


def _decode_feature_id(rank: Column) -> Column:
    return (pmod(rank, lit(_N_IDS)) + lit(_LEAST_ID)).cast("bigint")


def _compute_bounding_boxes(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    return cells.groupBy(*keys).agg(
        count("*").alias("n_cells"),
        *(F.min(axis).alias(f"{axis}_low") for axis in _AXES),
        *(F.max(axis).alias(f"{axis}_high") for axis in _AXES),
    )


def _assign_tiles(cells: DataFrame, tiles: DataFrame, how: str) -> DataFrame:
    """Assign each cell to a tile in every grid that `tiles` defines for its area."""
    tile_cols = {}
    for axis in _AXES:
        n_tiles = col(f"{axis}_parts")
        normalised = try_divide(col(axis) - col(f"{axis}_origin"), col(f"{axis}_span"))
        clamped = least(greatest(normalised, lit(0.0)), lit(1.0))
        tile_cols[f"{axis}_tile"] = least(floor(clamped * n_tiles), n_tiles - 1)
    grids = tiles.select(*_GRID_KEYS, *_EXTENT_COLS).distinct()
    return join_lookup_table(cells, grids, ["area_id"], how).withColumns(tile_cols)


def _find_tiles_to_split(candidates: DataFrame, few: int) -> DataFrame:
    """Find tiles with more than `few` cells and candidates, where a split may prune candidates.

    A split can help if the cells differ along a relevant axis. Otherwise, it continues as long as
    pruning in new buckets halves the `n_offered` candidates that a tile inherited from its parent.
    """
    x_differs, y_differs = (
        col(f"has_{axis}") & (col(f"{axis}_low") < col(f"{axis}_high"))
        for axis in _AXES
    )
    is_shrinking = isnull("n_offered") | (2 * col("count") <= col("n_offered"))
    return (
        candidates.filter(
            (col("n_cells") > few)
            & (greatest("x_parts", "y_parts") < _MAX_TILES_PER_AXIS)
        )
        .groupBy(*_CANDIDATE_GROUP_KEYS, *_EXTENT_COLS, *_BBOX_COLS, "n_offered")
        .count()
        .filter((col("count") > few) & (x_differs | y_differs | is_shrinking))
        .select(*_CANDIDATE_GROUP_KEYS, *_EXTENT_COLS, "count")
    )


def _split_tiles(
    candidates: DataFrame, tiles_to_split: DataFrame, cells: DataFrame
) -> DataFrame:
    """Split the given tiles and propagate their candidates to the child tiles that contain cells.

    A tile's candidates are salted into buckets to avoid skew, even when it covers a whole hot area.
    """
    child_grid_cols = {}
    parent_renames = {}
    parent_cols = {}
    for axis in _AXES:
        fan_out = when(col(f"has_{axis}"), _FAN_OUT).otherwise(1)
        child_grid_cols[f"{axis}_parts"] = col(f"{axis}_parts") * fan_out
        parent_renames[f"{axis}_tile"] = f"{axis}_parent"
        parent_cols[f"{axis}_parent"] = integer_divide(col(f"{axis}_tile"), _FAN_OUT)
    parent_keys = [*_GRID_KEYS, *parent_cols]
    bucket_keys = [*parent_keys, *_GEOMETRY_KEYS, "bundle"]
    n_buckets = ceil(col("count") / _SALT_BUCKET_SIZE)

    parents = tiles_to_split.withColumns(child_grid_cols).withColumnsRenamed(
        parent_renames
    )
    children = (
        _compute_bounding_boxes(_assign_tiles(cells, parents, "inner"), _TILE_KEYS)
        .withColumns(parent_cols)
        .join(parents, parent_keys)
        .withColumn("bundle", explode(sequence(lit(0), n_buckets - 1)))
        .withColumnRenamed("count", "n_offered")
    )
    buckets = (
        candidates.select(*_CANDIDATE_GROUP_KEYS, *_FEATURE_COLS)
        .join(tiles_to_split, _CANDIDATE_GROUP_KEYS)
        .withColumns(
            {**child_grid_cols, "bundle": pmod(xxhash64("feature_id"), n_buckets)}
        )
        .withColumnsRenamed(parent_renames)
        .repartition(get_shuffle_partitions(cells.sparkSession), *bucket_keys)
        .groupBy(bucket_keys)
        .agg(collect_list(struct(*_FEATURE_COLS)).alias("features"))
    )
    return _prune_dominated_features(children.join(buckets.hint("merge"), bucket_keys))


def _prune_dominated_features(buckets: DataFrame) -> DataFrame:
    """Explode each bucket's `features`, dropping those dominated by its reference feature.

    The reference is the feature nearest to the tile's centre. It dominates any feature that is
    farther away everywhere in the tile.
    """

    def bounds(axis: str) -> list[Column]:
        return [col(f"{axis}_low"), col(f"{axis}_high")]

    def centre_distance_key(feature: Column) -> Column:
        distance_sq = _squared_length(
            lambda axis: feature[f"feature_{axis}"] - sum(bounds(axis)) / 2
        )
        return struct(
            distance_sq, *(feature[f"feature_{axis}"].alias(axis) for axis in _AXES)
        )

    def may_be_nearest(feature: Column) -> Column:
        coords = {axis: feature[f"feature_{axis}"] for axis in _AXES}

        def min_axis_diff(axis: str) -> Column:
            reference = col("favourite")[axis]
            diffs = (
                (coords[axis] - reference) * (coords[axis] + reference - 2 * b)
                for b in bounds(axis)
            )
            return zeroifnull(least(*diffs))

        # A difference of two squared distances is linear in the position, so a corner minimises it.
        min_diff = min_axis_diff("x") + min_axis_diff("y")
        max_distance = sqrt(
            _squared_length(
                lambda axis: greatest(*(F.abs(coords[axis] - b) for b in bounds(axis)))
            )
        )
        return ~((min_diff > 2 * max_distance * _TIE_TOLERANCE) & (min_diff < math.inf))

    with_reference = buckets.withColumn(
        "favourite", array_min(transform("features", centre_distance_key))
    )
    return with_reference.select("*", inline(F.filter("features", may_be_nearest)))


def _squared_length(offset: Callable[[str], Column]) -> Column:
    """Sum the squared per-axis offsets, treating the null offset along a line as 0."""
    return reduce(
        operator.add, (zeroifnull(offset(axis) * offset(axis)) for axis in _AXES)
    )
