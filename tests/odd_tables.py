"""Small edge-case input tables: missing values, ties, duplicates, hot keys and malformed trees.

All data is synthetic, including the deliberately corrupted survey lines.
"""

import math
import random

from slopewise.factors import NUMERIC_FACTORS
from tests.support import NEUTRAL_FACTORS, make_timestamp

MISSING_VALUES = (None, math.nan, math.inf, -math.inf)
LITHOLOGY_VALUES = ("Granite", "Limestone", "Mudstone") * 4 + (
    None,
    "",
    "mudstone",
    " Granite",
    "泥岩",
    "Grès",
)
# These two values sort differently in code point order and UTF-16 order.
HIGH_CODEPOINT_LITHOLOGIES = ("ａ", "\U00020000")
HEADER = "site_id,slope,rainfall,lithology,fault_distance,label"


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    cells = _make_grid_cells(rng)
    return {
        "sites": _sites(rng, len(cells)),
        "site_revisions": _make_site_revisions(rng),
        "site_lines": _make_site_lines(),
        "study_areas": _make_study_areas(),
        "grid_cells": cells,
        "map_features": _make_map_features(rng),
        "rain_updates": _make_rain_updates(rng),
        "holdout_scores": _make_holdout_scores(rng),
        "candidates": [
            {"candidate_id": n, "trees": 100 * n or None} for n in (0, 1, 2, 3, 4, 5, 9)
        ],
        "tree_nodes": _make_tree_nodes(),
        "rule_terms": _make_rule_terms(),
        "scenarios": _make_scenarios(),
    }


def _to_records(column_names: str, rows) -> list[dict]:
    return [dict(zip(column_names.split(), row, strict=True)) for row in rows]


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _factors(rng: random.Random) -> dict:
    if rng.random() < 0.05:
        return dict(NEUTRAL_FACTORS)
    values = {
        "slope": rng.choice([round(rng.uniform(-5, 60), 2), 20.0, -0.0, 0.0]),
        "rainfall": round(rng.uniform(-10, 200), 1),
        "lithology": rng.choice(LITHOLOGY_VALUES),
        "fault_distance": rng.choice([0.0, 499.0, 500.0, float(rng.randrange(5000))]),
        "twi": round(rng.uniform(2, 14), 2),
        "river_distance": rng.choice([299.0, 300.0, 800.0, float(rng.randrange(3000))]),
        "road_distance": rng.choice([199.0, 200.0, 500.0, float(rng.randrange(2000))]),
        "curvature": round(rng.uniform(-1, 1), 3),
    }
    if rng.random() < 0.2:
        values[rng.choice(NUMERIC_FACTORS)] = rng.choice(MISSING_VALUES)
    return values


def _random_label(rng: random.Random) -> int | None:
    return rng.choice([0, 1, 1] * 5 + [None, -1, 2])


def _sites(rng: random.Random, n_cells: int) -> list[dict]:
    sites = [
        {
            "site_id": 3 * i - 10,
            "area_id": rng.choice([1, 1, 1, 2, 3, 4, 5, 77, None]),
            "cell_id": rng.choice(
                [5, rng.randrange(n_cells + 20), rng.randrange(n_cells), None]
            ),
            "surveyed_at": rng.choice([None, make_timestamp(0), make_timestamp(2)]),
            **_factors(rng),
            "relief": rng.choice(
                [round(rng.uniform(0, 120), 1)] * 12 + list(MISSING_VALUES)
            ),
            "label": _random_label(rng),
        }
        for i in range(240)
    ]
    for site, lithology in zip(sites, HIGH_CODEPOINT_LITHOLOGIES, strict=False):
        site.update(lithology=lithology, label=1)
    rng.shuffle(sites)
    return sites


def _make_site_revisions(rng: random.Random) -> list[dict]:
    revisions = [
        {
            "revision_id": revision_id,
            "site_id": rng.choice([2, rng.randrange(60), rng.randrange(60)]),
            "area_id": rng.choice([1, 1, 2, 3, 40 + revision_id, None]),
            "surveyed_at": make_timestamp(rng.randrange(-1, 4)),
            "withdrawn": rng.choice([False, False, None, True]),
            **_factors(rng),
            "label": _random_label(rng),
        }
        for revision_id in range(150)
    ]
    return _with_duplicates(rng, revisions)


def _make_site_lines() -> list[dict]:
    numbers = (
        "1. .5 +1e3 -2E-2 1e999 1e-999 NaN Infinity 1d 0x10 １２ 1e . - 12mm".split()
    )
    site_ids = ["", "-1", "007", "9" * 18, "9" * 19, "٣", "1\n"]
    files = {
        1: [
            HEADER,
            *(
                f"7,{number},1,Granite,2,1"
                for number in [*numbers, "5\n", "\t5", "9" * 5000 + "x"]
            ),
            *(f"{site_id},1,1,Granite,2,0" for site_id in site_ids),
            *(f"8,1,1,Granite,2,{label}" for label in ["", "2", "1.0", " 1 ", "01"]),
            " 9 , , 3 , grey  Granite ,,0",
            '9,1,1,"Granite, weathered",2,1',
            HEADER,
            "",
            None,
        ],
        2: [
            " LABEL ,Slope,note,slope,Rainfall,TWI,Lithology,Fault_Distance,Site_ID",
            "1,2,x,y,3,4,,5,6",
        ],
        3: ["site_id,slope,lithology,fault_distance,label", "1,2,Granite,3,1"],
        4: [None, "1,2,3,Granite,4,1"],
        5: [HEADER.replace("site_id", "sİte_id"), "1,2,3,Granite,4,1"],
        6: [HEADER],
    }
    rows = [
        (file_id, n, line)
        for file_id, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]
    return _to_records(
        "file_id line_no line_text", [*rows, (7, 2, "1,2,3,Granite,4,1")]
    )


def _make_study_areas() -> list[dict]:
    return _to_records(
        "area_id area_name x_min x_max y_min y_max",
        [
            (1, "Ridge", 0.0, 100.0, 0.0, 100.0),
            (2, "Ridge", 30.5, -7.25, 4.0, 4.0),
            (3, None, None, 10.0, 0.0, 10.0),
            (5, "No scores", 0.0, math.inf, 0.0, math.nan),
            (9, "No cells", -1.0, 1.0, -1.0, 1.0),
        ],
    )


def _make_grid_cells(rng: random.Random) -> list[dict]:
    shapes = {1: (14, 18), 2: (1, 70), 3: (5, 4), 4: (3, 3), 5: (1, 2)}
    cells = []
    for area_id, (height, width) in shapes.items():
        for row in range(height):
            for col in range(area_id - 1, width + area_id - 1):
                if area_id == 5 or rng.random() < 0.9:
                    position = {
                        "grid_row": row,
                        "grid_col": col,
                        "x": 2.0 * col,
                        "y": 1.5 * row,
                    }
                    cells.append(
                        {
                            "cell_id": len(cells),
                            "area_id": area_id,
                            **position,
                            **_factors(rng),
                        }
                    )
    for cell in cells:
        if cell["area_id"] == 3:
            cell.update(twi=0.1, slope=2.0 * cell["x"], rainfall=100 - 3.0 * cell["x"])
        if cell["area_id"] == 5:
            cell.update(slope=None, lithology="Basalt")
    cells[5].update(NEUTRAL_FACTORS)
    cells[11]["x"], cells[12]["y"], cells[13]["slope"] = math.nan, math.inf, 1e7
    rng.shuffle(cells)
    return cells


def _make_map_features(rng: random.Random) -> list[dict]:
    def random_coordinate() -> float | None:
        return rng.choice(
            [float(rng.randrange(-4, 40))] * 6 + [None, None, math.nan, 9000.5]
        )

    kinds = ("fault", "fault", "river", "road", "Fault", None)
    area_ids = (1, 1, 2, 4, 8)
    rows = [
        (
            rng.choice(area_ids),
            rng.choice(kinds),
            random_coordinate(),
            random_coordinate(),
        )
        for _ in range(70)
    ]
    return _to_records(
        "feature_id area_id kind x y",
        ((100 - n, *r) for n, r in enumerate(rows + rows[:9])),
    )


def _make_rain_updates(rng: random.Random) -> list[dict]:
    updates = [
        {
            "update_id": update_id,
            "cell_id": rng.choice(
                [5, 5, 5, rng.randrange(40), rng.randrange(40), 9999]
            ),
            "observed_at": rng.choice(
                [make_timestamp(rng.randrange(30))] * 5
                + [make_timestamp(7)] * 3
                + [None]
            ),
            "rainfall": rng.choice(
                [float(rng.randrange(200))] * 16 + [80.0, 80.0, *MISSING_VALUES]
            ),
        }
        for update_id in range(300)
    ]
    return _with_duplicates(rng, updates)


def _make_holdout_scores(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(150):
        label = _random_label(rng)
        base_score = min(1.0, rng.random() * 0.8 + 0.25 * (label == 1))
        scores = {
            1: rng.choice([base_score] * 20 + [1.7, -0.2, -0.0, 0.0, *MISSING_VALUES]),
            2: round(base_score, 1),
            3: round(base_score, 1),
            4: 0.5,
            5: base_score if label == 1 else None,
            6: 1 - base_score,
            7: math.nan,
            8: 0.9 if label == 1 else math.inf,
        }
        site_id = rng.choice(
            [2, 3 * rng.randrange(260) - 10, 3 * rng.randrange(260) - 10]
        )
        fold = rng.choice([0, 1, 2, 3, 4] * 3 + [None, 7])
        scored_at = make_timestamp(rng.randrange(-30, 30))
        rows += [
            (site_id, candidate_id, fold, label, score, scored_at)
            for candidate_id, score in scores.items()
        ]
    return _with_duplicates(
        rng, _to_records("site_id candidate_id fold label score scored_at", rows)
    )


def _make_tree_nodes() -> list[dict]:
    trees = {
        "on a bound": {1: ("slope", 20), 2: -0.4, 3: ("rainfall", 80), 6: 0.1, 7: 0.5},
        "rocks": {
            1: ("lithology_Mudstone", 0.5),
            2: ("lithology_泥岩", 1),
            3: 0.7,
            4: -0.3,
            5: 0.6,
        },
        "empty rock": {1: ("lithology_", 0.5), 2: 0.0, 3: 0.2},
        "unknown features": {1: ("snow", 0.5), 2: ("Slope", 0), 3: 9, 4: 9, 5: -0.15},
        "absent child": {1: ("twi", 8), 3: 0.25, 4: 9},
        "absent root": {2: 9, 3: 9},
        "not finite": {
            1: ("curvature", 0),
            2: math.inf,
            3: ("twi", math.nan),
            6: 9,
            7: 9,
        },
        "nodes below a leaf": {1: -0.3, 2: ("slope", 1), 3: 9},
        "deep": {
            **{2**n: ("rainfall", 200 - 5 * n) for n in range(40)},
            2**20 + 1: 0.35,
        },
    }
    rows = [
        (tree_id, node_no, *(node if isinstance(node, tuple) else (None, node)))
        for tree_id, nodes in enumerate(trees.values())
        for node_no, node in nodes.items()
    ]
    return _to_records("tree_id node_no feature node_value", reversed(rows))


def _make_rule_terms() -> list[dict]:
    rows = [
        ("wet", "linear", "rainfall", 95.0, None, 0.35),
        ("wet", "linear", "rainfall", 95.0, None, 0.35),
        ("wet", "band", "river_distance", 800.0, None, 2.0),
        ("wet", "band", "river_distance", 300.0, None, 12.0),
        ("wet", "band", "river_distance", 300.0, None, 7.0),
        ("wet", "band", "twi", None, None, 1.0),
        ("wet", "linear", "snow", 1.0, None, 1.0),
        ("rock's", "category", "lithology", None, "泥岩", 14.0),
        ("rock's", "category", "lithology", None, "", 2.5),
        ("rock's", "category", "lithology", None, "", 2.5),
        ("rock's", "category", "lithology", None, None, 3.0),
        ("rock's", "linear", "slope", 1.0, None, math.nan),
        ("void", "square", "slope", 30.0, None, 0.01),
        ("void", "category", "slope", None, "steep", 1.0),
    ]
    rows_with_ids = ((50 - i, *row) for i, row in enumerate(rows))
    return _to_records(
        "term_id rule_set kind factor anchor category weight", rows_with_ids
    )


def _make_scenarios() -> list[dict]:
    return _to_records(
        "scenario_id lithology road_distance rain_scale rain_shift",
        [
            (1, None, None, None, None),
            (2, "Mudstone", 0.0, 1.5, 39.0),
            (3, "mudstone", math.nan, math.inf, -10.0),
            (2**40, "", 200.0, 0.0, math.nan),
        ],
    )
