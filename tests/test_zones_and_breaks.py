import numpy as np
import pandas as pd
import pytest

from slopewise.operators.breaks import natural_breaks
from slopewise.operators.zones import with_zone_ids
from slopewise.plans import maps, maps_sql
from slopewise.sources.workspace import Workspace
from tests.support import run_sql

INITIAL_CENTRES = (0.1, 0.3, 0.5, 0.7, 0.9)


def flood_fill(cells: pd.DataFrame) -> dict[int, int]:
    sorted_cells = cells.sort_values("cell_id").itertuples()
    unvisited = {(c.area_id, c.grid_row, c.grid_col): c.cell_id for c in sorted_cells}
    zone_ids = {}
    for start, zone_id in list(unvisited.items()):
        frontier = [start]
        while frontier:
            area_id, row, col = position = frontier.pop()
            if position in unvisited:
                zone_ids[unvisited.pop(position)] = zone_id
                frontier += [(area_id, row + offset, col) for offset in (-1, 1)]
                frontier += [(area_id, row, col + offset) for offset in (-1, 1)]
    return zone_ids


def lloyd_kmeans(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    centres, labels = np.array(INITIAL_CENTRES), None
    while not np.array_equal(
        labels, labels := np.abs(values[:, None] - centres).argmin(axis=1)
    ):
        for label in set(labels):
            centres[label] = values[labels == label].mean()
    return centres, labels


def compute_rule_susceptibility_map(data_dir: str) -> pd.DataFrame:
    return run_sql(data_dir, maps_sql.RULE_SUSCEPTIBILITY_MAP).to_pandas().dropna()


def test_zones_connect_across_tiles_but_not_across_areas(spark):
    rng = np.random.default_rng(6)
    row, col = np.indices((41, 41))
    zigzag_mask = (row % 2 == 0) | (col == np.where(row % 4 == 1, 40, 0))
    masks = np.array([zigzag_mask, rng.random(row.shape) < 0.6, (row + col) % 2 == 0])
    cells = pd.DataFrame(
        np.argwhere(masks), columns=["area_id", "grid_row", "grid_col"]
    )
    cells["cell_id"] = rng.permutation(len(cells))
    actual = with_zone_ids(spark.createDataFrame(cells), tile_bits=2).select(
        "cell_id", "zone_id"
    )
    assert sorted(actual.collect()) == sorted(flood_fill(cells).items())


def test_hazard_zones_match_flood_fill_reference(spark, odd_dir, tmp_path):
    high_hazard_cells = compute_rule_susceptibility_map(odd_dir).query(
        "probability > 0.8"
    )
    zone_ids = flood_fill(high_hazard_cells)
    expected = high_hazard_cells.groupby(high_hazard_cells.cell_id.map(zone_ids)).agg(
        area_id=("area_id", "first"),
        n_cells=("cell_id", "size"),
        min_row=("grid_row", "min"),
        max_row=("grid_row", "max"),
        min_col=("grid_col", "min"),
        max_col=("grid_col", "max"),
        mean_probability=("probability", "mean"),
    )
    zones = (
        maps.hazard_zones(spark, odd_dir, tmp_path).toPandas().sort_values("zone_id")
    )
    np.testing.assert_allclose(zones, expected.reset_index())
    stored = Workspace(spark, tmp_path).table("cell_zones").read()
    assert dict(stored.select("cell_id", "zone_id").collect()) == zone_ids


def test_hazard_zones_are_empty_without_high_hazard_cells(spark, empty_dir):
    assert maps.hazard_zones(spark, empty_dir).isEmpty()


@pytest.mark.parametrize(
    "values",
    [np.random.default_rng(8).beta(2, 1.2, 3000), np.array([0.6, 0.6, 0.61, 0.8, 1.0])],
    ids=["dense", "with empty classes"],
)
def test_breaks_are_exact_even_from_a_coarse_histogram(spark, values):
    df = spark.createDataFrame(pd.DataFrame({"p": values}))
    actual = natural_breaks(df, "p", INITIAL_CENTRES, first_bits=3)
    centres, labels = lloyd_kmeans(values)
    assert [cluster.centre for cluster in actual] == pytest.approx(centres, abs=1e-12)
    assert [cluster.count for cluster in actual] == list(
        np.bincount(labels, minlength=5)
    )


def test_natural_break_classes_are_stored_per_cell(spark, odd_dir, tmp_path):
    cells = compute_rule_susceptibility_map(odd_dir)
    cells["class_no"] = 1 + lloyd_kmeans(cells.probability.to_numpy())[1]
    expected = cells.groupby("class_no").probability.agg(["mean", "size", "min", "max"])
    actual = maps.natural_break_classes(spark, odd_dir, tmp_path).toPandas()
    np.testing.assert_allclose(actual, expected.reset_index())
    stored = (
        Workspace(spark, tmp_path)
        .table("cell_classes")
        .read()
        .select("cell_id", "class_no")
    )
    assert dict(stored.collect()) == cells.set_index("cell_id").class_no.to_dict()


def test_empty_map_keeps_initial_centres(spark, empty_dir):
    actual = maps.natural_break_classes(spark, empty_dir).collect()
    assert [row[1:] for row in actual] == [
        (centre, 0, None, None) for centre in INITIAL_CENTRES
    ]
