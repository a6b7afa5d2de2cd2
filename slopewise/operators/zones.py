"""Connected-component labelling of raster cells into zones.

Components are first labelled locally within fixed-size tiles. After that, only links across tile
borders matter: tiles are merged in 8x8 blocks, each merge resolving the links inside the block,
until no links remain. The number of iterations is logarithmic in the raster's side length,
regardless of a zone's size or shape.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, inline, lit, shiftright, struct, when

from slopewise.runtime import (
    checkpoint_reliably,
    join_lookup_table,
    get_shuffle_partitions,
    checkpoint_to_parquet,
)

TILE_BITS = 8
_MERGE_BITS = 3
_AXES = ("grid_row", "grid_col")
_NEIGHBOUR_OFFSETS = ((1, 0), (0, 1), (-1, 0), (0, -1))


def with_zone_ids(cells: DataFrame, tile_bits: int = TILE_BITS) -> DataFrame:
    """Add `zone_id`, the smallest `cell_id` in each cell's 4-connected component.

    Tiles have `2 ** tile_bits` cells per side. Zones never cross areas.
    """
    tile_keys = {f"_tile_{axis}": shiftright(axis, tile_bits) for axis in _AXES}
    labelled_cells = checkpoint_to_parquet(
        cells.withColumns(tile_keys)
        .repartition(get_shuffle_partitions(cells.sparkSession), "area_id", *tile_keys)
        .groupBy("area_id", *tile_keys)
        .applyInArrow(
            lambda tile: _label_tile(
                tile.drop_columns([f"_tile_{axis}" for axis in _AXES])
            ),
            f"{cells.schema.toDDL()}, zone_id bigint",
        )
    )
    links = checkpoint_reliably(_find_border_links(labelled_cells, tile_bits))
    id_mapping = None
    while not links.isEmpty():
        tile_bits += _MERGE_BITS
        links, new_mapping = _merge_tiles(links, tile_bits)
        id_mapping = (
            new_mapping
            if id_mapping is None
            else _remap_component_ids(id_mapping, "into", new_mapping).unionByName(
                new_mapping
            )
        )
    return (
        labelled_cells
        if id_mapping is None
        else _remap_component_ids(labelled_cells, "zone_id", id_mapping)
    )


def label_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, given undirected edges `src`-`dst`."""
    root = np.arange(n_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _label_tile(tile: pa.Table) -> pa.Table:
    tile = tile.sort_by("cell_id")
    row, col = (tile[axis].to_numpy().astype(np.int64) for axis in _AXES)
    row, col = row - row.min(), col - col.min()
    # One extra row and column pad all four sides, because index -1 wraps around.
    index_grid = np.full((row.max() + 2, col.max() + 2), -1)
    index_grid[row, col] = np.arange(len(row))
    neighbours = np.stack(
        [index_grid[row + dr, col + dc] for dr, dc in _NEIGHBOUR_OFFSETS]
    )
    direction, cell_index = np.nonzero(neighbours >= 0)
    root = label_connected_components(
        len(row), cell_index, neighbours[direction, cell_index]
    )
    return tile.append_column("zone_id", tile["cell_id"].take(root))


def _resolve_links(links: pa.Table) -> pa.Table:
    endpoints = np.concatenate([links["near"].to_numpy(), links["far"].to_numpy()])
    ids, nodes = np.unique(endpoints, return_inverse=True)
    root_ids = ids[label_connected_components(len(ids), *nodes.reshape(2, -1))]
    return pa.table({"piece": ids[ids != root_ids], "into": root_ids[ids != root_ids]})


def _find_border_links(labelled_cells: DataFrame, tile_bits: int) -> DataFrame:
    """Find components `near` and `far` adjacent across a tile border, at the far cell's position."""
    tile_mask = (1 << tile_bits) - 1

    def select_border_cells(id_col: str, border_index: int, offset: int) -> DataFrame:
        axis_structs = (
            struct(
                lit(axis).alias("axis"),
                *(
                    (F.col(a).cast("bigint") + offset * (a == axis)).alias(a)
                    for a in _AXES
                ),
                (F.col(axis).bitwiseAND(tile_mask) == border_index).alias("is_on_edge"),
            )
            for axis in _AXES
        )
        candidates = labelled_cells.select(
            "area_id", F.col("zone_id").alias(id_col), inline(array(*axis_structs))
        )
        return candidates.filter("is_on_edge").drop("is_on_edge")

    return select_border_cells("near", tile_mask, 1).join(
        select_border_cells("far", 0, 0), ["area_id", "axis", *_AXES]
    )


def _merge_tiles(links: DataFrame, tile_bits: int) -> tuple[DataFrame, DataFrame]:
    """Resolve links within tiles of the given size; return the remaining links and id mapping."""

    def get_tile_index(position: Column) -> Column:
        # Without the offset, negative and non-negative positions would never share a tile.
        return shiftright(position + 2**31, tile_bits)

    border_position = when(F.col("axis") == "grid_row", F.col("grid_row")).otherwise(
        F.col("grid_col")
    )
    is_internal = get_tile_index(border_position) == get_tile_index(border_position - 1)
    id_mapping = checkpoint_reliably(
        links.filter(is_internal)
        .select(
            "area_id",
            *(get_tile_index(F.col(axis)).alias(axis) for axis in _AXES),
            "near",
            "far",
        )
        .distinct()
        .groupBy("area_id", *_AXES)
        .applyInArrow(_resolve_links, "piece bigint, into bigint")
    )
    remaining_links = _remap_component_ids(
        _remap_component_ids(links.filter(~is_internal), "near", id_mapping),
        "far",
        id_mapping,
    )
    return checkpoint_reliably(remaining_links), id_mapping


def _remap_component_ids(
    df: DataFrame, id_col: str, id_mapping: DataFrame
) -> DataFrame:
    """Replace component ids in `id_col` with their merged ids, leaving unmapped ids unchanged."""
    lookup = id_mapping.select(
        F.col("piece").alias(id_col), F.col("into").alias("_new_name")
    )
    joined = join_lookup_table(df, lookup, [id_col], "left")
    return joined.withColumn(id_col, coalesce("_new_name", id_col)).select(df.columns)
