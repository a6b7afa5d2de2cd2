"""Jobs that build and update the factor layers of a map."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, least, xxhash64

from slopewise.factors import NUMERIC_FACTORS
from slopewise.functions.numeric import count_true, is_finite
from slopewise.functions.rules import hazard_probability
from slopewise.operators.hazard import with_score
from slopewise.operators.nearest import is_line, is_point, with_nearest_features
from slopewise.operators.rasters import GRID_SIDE, Terrain, regular_grid
from slopewise.runtime import spread, stash_scope
from slopewise.sources.store import StoredTable
from slopewise.sources.tables import read_table
from slopewise.sources.workspace import Workspace

FEATURE_KINDS = ("fault", "river", "road")
_POSITION = ("cell_id", "area_id", "x", "y")
_LAYER_NAMES = {
    "slope": "slope_trend",
    "rainfall": "rainfall_trend",
    "twi": "twi_trend",
    "fault_distance": "fault_m",
    "river_distance": "river_m",
    "road_distance": "road_m",
}


def prediction_grid(
    spark: SparkSession, data_dir: str, *, side: int = GRID_SIDE
) -> DataFrame:
    """Generate a regular grid of `side` by `side` points over every study area's extent."""
    return regular_grid(
        spread(read_table(spark, data_dir, "study_areas"), "area_id"), side
    )


def coordinate_factor_layers(
    spark: SparkSession, data_dir: str, *, terrain: Terrain = Terrain()
) -> DataFrame:
    """Derive trends and the distances to one fault, river and road from each cell's coordinates."""
    cells = read_table(spark, data_dir, "grid_cells", "cell_id", "x", "y")
    layers = (
        layer.alias(_LAYER_NAMES[factor]) for factor, layer in terrain.layers().items()
    )
    return cells.select("cell_id", *layers)


def nearest_fault_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each cell's nearest newly mapped fault point within its area, and the distance to it."""
    points = read_table(spark, data_dir, "map_features").filter(is_point())
    return with_nearest_features(
        _read_cell_positions(spark, data_dir), points, ["fault"]
    ).select(
        "cell_id",
        "area_id",
        col("fault_id").alias("feature_id"),
        col("fault_m").alias("distance_m"),
    )


def river_road_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's distance to the nearest newly mapped river and road line in its area."""
    lines = read_table(spark, data_dir, "map_features").filter(is_line())
    cells_with_distances = with_nearest_features(
        _read_cell_positions(spark, data_dir), lines, ["river", "road"]
    )
    return cells_with_distances.select("cell_id", "area_id", "river_m", "road_m")


def new_feature_impact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the distance layers with newly mapped features, and return cells whose hazard rises.

    `layers` is a copy of the grid with each cell's `score_before`. Each run first syncs the cells
    inserted, updated or deleted since the previous run. It then upserts only the cells where a
    feature is closer than the stored distance, so the job is idempotent.
    """
    layers_table = Workspace(spark, output_dir).table("layers", key=["cell_id"])
    cells = _sync_layers(layers_table, read_table(spark, data_dir, "grid_cells"))
    features = read_table(spark, data_dir, "map_features")
    positions = cells.filter(is_finite(*NUMERIC_FACTORS)).select(*_POSITION)
    min_distances = {
        f"{kind}_distance": least(f"{kind}_distance", f"{kind}_m")
        for kind in FEATURE_KINDS
    }
    is_closer = (
        count_true(distance < col(name) for name, distance in min_distances.items()) > 0
    )
    with stash_scope(spark):
        nearest = with_nearest_features(positions, features, FEATURE_KINDS)
        cells_with_distances = cells.join(
            nearest.drop("area_id", "x", "y").hint("shuffle_hash"), "cell_id"
        )
        layers_table.upsert(
            cells_with_distances.filter(is_closer)
            .withColumns(min_distances)
            .select(cells.columns)
        )

    score_after = col("score_after")
    return (
        with_score(layers_table.read(), name="score_after")
        .filter(score_after != col("score_before"))
        .select(
            "cell_id",
            "area_id",
            "score_before",
            score_after,
            hazard_probability(score_after).alias("probability_after"),
        )
    )


def _sync_layers(layers_table: StoredTable, grid: DataFrame) -> DataFrame:
    """Sync the stored layers with `grid` and return them, using `grid_hash` to detect changes."""
    row_hash = xxhash64(*grid.columns, *map(isnull, grid.columns))
    scored_grid = with_score(grid, name="score_before").withColumn(
        "grid_hash", row_hash
    )
    if not layers_table.exists():
        return layers_table.replace(scored_grid)
    stored_hashes = layers_table.read().select(
        "cell_id", col("grid_hash").alias("copied_hash")
    )
    is_unchanged = col("grid_hash").eqNullSafe(col("copied_hash"))
    changes = (
        scored_grid.join(stored_hashes, "cell_id", "full")
        .filter(~is_unchanged)
        .drop("copied_hash")
    )
    layers_table.upsert(changes, delete_if=isnull("grid_hash"))
    return layers_table.read()


def _read_cell_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "grid_cells", *_POSITION)
