"""DuckDB SQL fragments shared by the other `*_sql` modules."""

NUMERIC_COLS_SQL = (
    "slope, rainfall, fault_distance, twi, river_distance, road_distance, curvature"
)
NUMERIC_NAMES = NUMERIC_COLS_SQL.split(", ")
ALL_FINITE = (
    "coalesce("
    + " AND ".join(f"isfinite({name})" for name in NUMERIC_NAMES)
    + ", false)"
)
IS_VALID_SITE = f"label IN (0, 1) AND {ALL_FINITE}"
HAS_VALID_LABEL_AND_SCORE = "label IN (0, 1) AND isfinite(score)"


def finite(col_name: str) -> str:
    """Build a SQL expression that replaces non-finite values with null."""
    return f"CASE WHEN isfinite({col_name}) THEN {col_name} END"


CLEAN_FACTORS = ", ".join(
    name if name == "lithology" else f"{finite(name)} AS {name}"
    for name in [*NUMERIC_NAMES[:2], "lithology", *NUMERIC_NAMES[2:]]
)

LITHOLOGY_POINTS = (
    "CASE lithology WHEN 'Mudstone' THEN 20 WHEN 'Granite' THEN -10 ELSE 0 END"
)
FAULT_POINTS = "CASE WHEN fault_distance < 500 THEN 15 ELSE 0 END"
RIVER_POINTS = (
    "CASE WHEN river_distance < 300 THEN 10 WHEN river_distance < 800 THEN 5 ELSE 0 END"
)
ROAD_POINTS = (
    "CASE WHEN road_distance < 200 THEN 8 WHEN road_distance < 500 THEN 4 ELSE 0 END"
)
BASIC_POINTS = (
    f"0.5 * (slope - 20) + 0.2 * (rainfall - 80) + {LITHOLOGY_POINTS} + {FAULT_POINTS}"
)
EXTENDED_POINTS = (
    f"{BASIC_POINTS} + (twi - 8) + {RIVER_POINTS} + {ROAD_POINTS} - 5 * curvature"
)
RULE_SCORE = f"CASE WHEN {ALL_FINITE} THEN round({EXTENDED_POINTS}, 6) END"
RULE_PROBABILITY = "1 / (1 + exp(-score / 10))"
RULE_MAP = f"""(
    SELECT *, {RULE_PROBABILITY} AS probability
    FROM (SELECT *, {RULE_SCORE} AS score FROM grid_cells)
)"""
SCORED_CELLS = f"(SELECT * FROM {RULE_MAP} WHERE score IS NOT NULL)"


def unpivot_factors_sql(
    table: str, id_cols: str, factors: str = NUMERIC_COLS_SQL
) -> str:
    """Build a subquery that unpivots `factors` into `factor` and `value`, keeping `id_cols`."""
    selects = (
        f"SELECT {id_cols}, '{name}' AS factor, {name} AS value FROM {table}"
        for name in factors.split(", ")
    )
    return f"({' UNION ALL '.join(selects)})"


def pair_correlations(
    table: str, key: str, factors: str = NUMERIC_COLS_SQL, by: str = "0"
) -> str:
    """Build SQL for `n_pairs` and `r` per `grp` and ordered factor pair; `key` must be unique."""
    unpivoted = unpivot_factors_sql(table, f"{key}, {by} AS grp", factors)
    return f"""(
        SELECT a.grp, a.factor AS factor_a, b.factor AS factor_b, count(*) AS n_pairs,
               CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
                    THEN round(corr(a.value, b.value), 9) END AS r
        FROM {unpivoted} a JOIN {unpivoted} b USING ({key})
        WHERE isfinite(a.value) AND isfinite(b.value)
        GROUP BY ALL
    )"""


def factor_pairs_sql(factors: str) -> str:
    """Build a VALUES table of all ordered pairs of `factors`, as `factor_a` and `factor_b`."""
    pairs = ", ".join(
        f"('{a}', '{b}')" for a in factors.split(", ") for b in factors.split(", ")
    )
    return f"(VALUES {pairs}) AS pairs(factor_a, factor_b)"


def classification_metrics_sql(
    scored_table: str, by: str, threshold: float = 0.5
) -> str:
    """Build a subquery for confusion counts, accuracy, rank-sum AUC and kappa per group.

    `scored_table` must have `label` and `score` columns.
    """
    return f"""(
        SELECT *, (tn + tp) / n_rows AS accuracy,
               (rank_sum - n_landslide * (n_landslide + 1) / 2)
                   / nullif(n_landslide * (n_rows - n_landslide), 0) AS auc,
               ((tn + fp) * (tn + fn) + (tp + fn) * (tp + fp)) / (n_rows * n_rows) AS chance,
               round((accuracy - chance) / nullif(1 - chance, 0), 9) AS kappa
        FROM (
            SELECT {by}, count(*) AS n_rows, count(*) FILTER (label = 1) AS n_landslide,
                   count(*) FILTER (label = 0 AND score <= {threshold}) AS tn,
                   count(*) FILTER (label = 0 AND score > {threshold}) AS fp,
                   count(*) FILTER (label = 1 AND score <= {threshold}) AS fn,
                   count(*) FILTER (label = 1 AND score > {threshold}) AS tp,
                   sum(label * mid_rank) AS rank_sum
            FROM (
                SELECT *, rank() OVER (PARTITION BY {by} ORDER BY score)
                          + (count(*) OVER (PARTITION BY {by}, score) - 1) / 2 AS mid_rank
                FROM {scored_table}
            )
            GROUP BY ALL
        )
    )"""


def model_margins_sql(table: str, key: str) -> str:
    """The stored model's `margin` for each `key` of `rows`, which must have finite factors."""
    when_clauses = " ".join(
        f"WHEN feature = '{name}' THEN {name}" for name in NUMERIC_NAMES
    )
    value_expr = f"CASE {when_clauses} WHEN feature = 'lithology_' || lithology THEN 1 ELSE 0 END"
    return f"""(
        WITH RECURSIVE walk AS (
            SELECT {key}, unnest((SELECT list(DISTINCT tree_id) FROM tree_nodes)) AS tree_id,
                   1::BIGINT AS node_no
            FROM {table}
            UNION ALL
            SELECT {key}, tree_id, 2 * node_no + ({value_expr} >= node_value)::INT
            FROM walk JOIN tree_nodes USING (tree_id, node_no) JOIN {table} USING ({key})
            WHERE feature IS NOT NULL AND isfinite(node_value)
        )
        SELECT {key},
               round(coalesce(sum({finite("node_value")}) FILTER (feature IS NULL), 0), 6) AS margin
        FROM walk LEFT JOIN tree_nodes USING (tree_id, node_no)
        GROUP BY ALL
    )"""
