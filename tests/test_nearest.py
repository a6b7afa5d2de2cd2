import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from slopewise.operators import nearest
from tests.support import make_arrow_table, get_final_plan


def make_raster_cells(area_id, side, first_id=0):
    return [
        {
            "cell_id": first_id + n,
            "area_id": area_id,
            "x": float(n % side),
            "y": float(n // side),
        }
        for n in range(side * side)
    ]


def make_feature_rows(features):
    columns = ("area_id", "kind", "x", "y")
    return [
        {
            "feature_id": (index * 7919) % 10007,
            **dict(zip(columns, feature, strict=True)),
        }
        for index, feature in enumerate(features)
    ]


def make_dataframe(spark, table_name, rows):
    return spark.createDataFrame(make_arrow_table(table_name, rows)).select(*rows[0])


def test_tiled_search_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    circle = np.exp(2j * np.pi * np.arange(24) / 24)
    cells = [
        *make_raster_cells(1, 30),
        *make_raster_cells(2, 6, 1000),
        *make_raster_cells(3, 2, 2000),
        {"cell_id": 3000, "area_id": 1, "x": np.nan, "y": 1.0},
        {"cell_id": 3001, "area_id": 2, "x": 90.0, "y": -40.0},
    ]
    features = make_feature_rows(
        [
            *(
                (1, "fault", x, y)
                for x, y in rng.integers(-3, 14, (90, 2)).astype(float)
            ),
            *((1, "fault", 22 + 5 * z.real, 22 + 5 * z.imag) for z in circle),
            *((1, "river", x, None) for x in rng.uniform(-5, 35, 25)),
            *((1, "river", None, y) for y in rng.uniform(20, 21, 25)),
            *((1, "river", x, y) for x, y in rng.uniform(0, 30, (20, 2))),
            *((2, "fault", x, y) for x, y in rng.normal(500, 1e-7, (30, 2))),
            (3, "river", np.nan, 1.0),
            (9, "fault", 1.0, 1.0),
        ]
    )
    actual = nearest.with_nearest_features(
        make_dataframe(spark, "grid_cells", cells),
        make_dataframe(spark, "map_features", features),
        ["fault", "river"],
        few=6,
    )
    actual = actual.toPandas().set_index("cell_id").sort_index()
    assert len(actual) == len(cells)

    valid_features = pd.DataFrame(features).query("area_id != 3")
    pairs = pd.DataFrame(cells).dropna().merge(valid_features, on="area_id")
    offsets = ((pairs[f"{axis}_x"] - pairs[f"{axis}_y"]).fillna(0) for axis in "xy")
    pairs["metres"] = (50 * np.hypot(*offsets)).round(3)
    for kind, kind_pairs in pairs.sort_values(["metres", "feature_id"]).groupby("kind"):
        expected = kind_pairs.groupby("cell_id").first().reindex(actual.index)
        np.testing.assert_allclose(actual[f"{kind}_m"], expected.metres, atol=1e-9)
        np.testing.assert_array_equal(actual[f"{kind}_id"], expected.feature_id)


@pytest.mark.parametrize("spread", [60.0, 12.0])
def test_tiling_prunes_most_candidate_features_per_cell(spark, spread):
    points = np.random.default_rng(4).uniform(0, spread, (1500, 2))
    features_df = make_dataframe(
        spark, "map_features", make_feature_rows((1, "fault", x, y) for x, y in points)
    )
    candidates_df = nearest.find_tile_candidates(
        make_dataframe(spark, "grid_cells", make_raster_cells(1, 60)), features_df
    )
    area_fraction = 1 / (col("x_parts") * col("y_parts"))
    assert candidates_df.agg(F.sum(area_fraction)).first()[0] < len(points) / 8


def test_tiling_prunes_parallel_lines_for_single_row_of_cells(spark):
    cells = [{"cell_id": n, "area_id": 1, "x": float(n), "y": 0.0} for n in range(200)]
    lines = make_feature_rows((1, "road", None, float(y)) for y in range(3, 3000))
    candidates_df = nearest.find_tile_candidates(
        make_dataframe(spark, "grid_cells", cells),
        make_dataframe(spark, "map_features", lines),
        few=4,
    )
    assert [row.feature_y for row in candidates_df.collect()] == [3.0]


def test_extreme_feature_ids_break_ties_without_sort_aggregate(spark):
    min_id, max_id = -(2**63), 2**63 - 1
    faults = [
        *((1, min_id, 1.0), (1, max_id, -1.0)),
        *((2, min_id + 1, 1.0001), (2, max_id - 1, 1.0)),
        *((3, -7, 1e200), (4, max_id - 2, 0.0)),
    ]
    features = [
        {
            "feature_id": feature_id,
            "area_id": area_id,
            "kind": "fault",
            "x": x,
            "y": 0.0,
        }
        for area_id, feature_id, x in faults
    ]
    cells = [
        cell
        for area_id in range(1, 6)
        for cell in make_raster_cells(area_id, 1, area_id)
    ]
    actual_df = nearest.with_nearest_features(
        make_dataframe(spark, "grid_cells", cells),
        make_dataframe(spark, "map_features", features),
        ["fault"],
    )
    nearest_ids = [row.fault_id for row in sorted(actual_df.collect())]
    assert nearest_ids == [min_id, max_id - 1, -7, max_id - 2, None]
    assert "SortAggregate" not in get_final_plan(actual_df)


def test_candidates_are_packed_and_distances_round_half_up(spark):
    offsets = [0.00001 * odd for odd in (1, 3, 5, 7, 9)] + [0.1234567, 3e12]
    cells_df = make_dataframe(
        spark,
        "grid_cells",
        [make_raster_cells(n, 1, n)[0] for n in range(len(offsets))],
    )
    lines = make_feature_rows(
        (n, "road", x + shift, None)
        for n, x in enumerate(offsets)
        for shift in range(5)
    )
    features_df = make_dataframe(spark, "map_features", lines)
    assert nearest._pack_candidates(
        nearest.find_tile_candidates(cells_df, features_df)
    ).count() == 2 * len(offsets)
    actual_df = nearest.with_nearest_features(cells_df, features_df, ["road"]).select(
        "area_id", "road_m"
    )
    expected_df = features_df.groupBy("area_id").agg(F.round(50 * F.min("x"), 3))
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())
