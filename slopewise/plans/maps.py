"""Jobs that build the rule-based susceptibility map and its derived products."""

from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, col, count_if, desc

from slopewise.factors import FACTORS
from slopewise.functions.rules import EXTENDED_RULE, Rule
from slopewise.operators import breaks, hazard, map_statistics, rasters
from slopewise.operators.ordering import top_n_per_group
from slopewise.operators.zones import with_zone_ids
from slopewise.plans.steps import CELL_POSITION_COLS, rule_scored_cells, write_rasters
from slopewise.runtime import create_local_df
from slopewise.sources.tables import read_table
from slopewise.sources.workspace import Workspace


def rule_susceptibility_map(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rule: Rule = EXTENDED_RULE,
    areas: Sequence[int] | None = None,
) -> DataFrame:
    """Score every grid cell with a hazard rule and write the result to the `map` table.

    If `areas` is given, only those areas are rescored and overwritten; the rest are unchanged.
    """
    cells = read_table(
        spark, data_dir, "grid_cells", *CELL_POSITION_COLS, *rule.factors
    )
    scored = hazard.with_hazard(cells, rule).select(
        *CELL_POSITION_COLS, "score", "probability"
    )
    map_table = Workspace(spark, output_dir).area_map("map")
    if areas is None:
        return map_table.replace(scored)
    map_table.upsert(scored.filter(col("area_id").isin(*areas)))
    return map_table.read()


def raster_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the map to dense raster rows for export, with null for missing or unscored cells.

    Writes `rasters`, partitioned by area and sorted by grid row.
    """
    cells = read_table(spark, data_dir, "grid_cells", *CELL_POSITION_COLS, *FACTORS)
    return write_rasters(Workspace(spark, output_dir), hazard.with_hazard(cells))


def scenario_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hazard statistics for each what-if scenario and study area."""
    cells = rule_scored_cells(spark, data_dir).select(
        "area_id", *FACTORS, (col("prediction") == 0).alias("was_safe")
    )
    scenario_cells = hazard.apply_scenarios(
        cells, read_table(spark, data_dir, "scenarios")
    )
    is_hazardous = col("prediction") == 1
    return (
        hazard.with_hazard(scenario_cells)
        .groupBy("scenario_id", "area_id")
        .agg(
            F.count("*").alias("n_cells"),
            avg("probability").alias("mean_probability"),
            count_if(is_hazardous).alias("n_hazardous"),
            count_if(is_hazardous & col("was_safe")).alias("n_newly_hazardous"),
        )
    )


def area_susceptibility_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise cell counts and susceptibility for every area in `study_areas`."""
    by_area = read_table(spark, data_dir, "grid_cells", "area_id").groupBy("area_id")
    return (
        read_table(spark, data_dir, "study_areas", "area_id", "area_name")
        .join(by_area.agg(F.count("*").alias("n_cells")), "area_id", "left")
        .join(
            map_statistics.area_statistics(rule_scored_cells(spark, data_dir)),
            "area_id",
            "left",
        )
        .fillna(0, ["n_cells", "n_scored", "n_hazardous"])
    )


def top_hazard_cells(
    spark: SparkSession, data_dir: str, *, count: int = 20
) -> DataFrame:
    """Return the top `count` cells per area by hazard score, with their site counts."""
    cells = rule_scored_cells(spark, data_dir).select(
        "area_id", "cell_id", "score", "probability"
    )
    top = top_n_per_group(
        cells, ["area_id"], [desc("score"), asc("cell_id")], "cell_id", count
    )
    return _with_site_counts(spark, data_dir, top).select(
        "area_id", "place", "cell_id", "score", "probability", "n_sites"
    )


def map_overview_tiles(
    spark: SparkSession, data_dir: str, *, sizes: Sequence[int] = (4, 16, 64)
) -> DataFrame:
    """Downsample the map to coarser zoom levels so that large rasters can be rendered."""
    return rasters.overview_tiles(rule_scored_cells(spark, data_dir), sizes)


def map_inventory_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    bounds: Sequence[float] = (0.2, 0.4, 0.6, 0.8),
) -> DataFrame:
    """Check whether known landslides concentrate in the map's higher probability classes."""
    cells = _with_site_counts(spark, data_dir, rule_scored_cells(spark, data_dir))
    ratios = map_statistics.class_frequency_ratios(cells, bounds)
    return ratios.select(
        "class_no", "n_cells", "n_landslide", "n_safe", "frequency_ratio"
    )


def map_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the success-rate curve: the share of known landslides in the top 1-100% of cells."""
    cells = _with_site_counts(spark, data_dir, rule_scored_cells(spark, data_dir))
    return map_statistics.success_rates(cells)


def hazard_zones(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_probability: float = 0.8,
) -> DataFrame:
    """Group cells above `min_probability` into zones (connected components) and summarise each.

    Writes `cell_zones`, with the `zone_id` of every cell above the threshold.
    """
    hazardous = rule_scored_cells(spark, data_dir).filter(
        col("probability") > min_probability
    )
    zoned = with_zone_ids(hazardous.select(*CELL_POSITION_COLS, "probability"))
    cell_zones = Workspace(spark, output_dir).write("cell_zones", zoned)
    return cell_zones.groupBy("zone_id", "area_id").agg(
        F.count("*").alias("n_cells"),
        F.min("grid_row").alias("min_row"),
        F.max("grid_row").alias("max_row"),
        F.min("grid_col").alias("min_col"),
        F.max("grid_col").alias("max_col"),
        avg("probability").alias("mean_probability"),
    )


def natural_break_classes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    centres: Sequence[float] = (0.1, 0.3, 0.5, 0.7, 0.9),
) -> DataFrame:
    """Classify the map's probabilities by natural breaks, using `centres` as initial centroids.

    Writes `cell_classes`, with the `class_no` of every scored cell.
    """
    cells = rule_scored_cells(spark, data_dir)
    classes = breaks.natural_breaks(cells, "probability", centres)
    class_no = breaks.nearest_class(
        "probability", [cluster.centre for cluster in classes]
    )
    Workspace(spark, output_dir).write(
        "cell_classes", cells.select(*CELL_POSITION_COLS, class_no.alias("class_no"))
    )
    return create_local_df(
        spark,
        ((index, *astuple(cluster)) for index, cluster in enumerate(classes, start=1)),
        "class_no int, centre double, n_cells bigint,"
        " min_probability double, max_probability double",
    )


def _with_site_counts(
    spark: SparkSession, data_dir: str, cells: DataFrame
) -> DataFrame:
    sites = read_table(spark, data_dir, "sites", "cell_id", "label")
    return map_statistics.with_site_counts(cells, sites)
