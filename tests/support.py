"""Test helpers for writing input tables and checking results against DuckDB or brute force."""

import datetime
import importlib
import importlib.util
import io
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from slopewise.cli import jobs
from slopewise.factors import NUMERIC_FACTORS
from slopewise.schema import TABLE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# Factor values that score 0 points on every term of the eight-factor rule.
NEUTRAL_FACTORS = {
    "slope": 20.0,
    "rainfall": 80.0,
    "lithology": "Limestone",
    "fault_distance": 500.0,
    "twi": 8.0,
    "river_distance": 800.0,
    "road_distance": 500.0,
    "curvature": 0.0,
}


def make_timestamp(hours: float) -> datetime.datetime:
    """Return the timestamp `hours` hours after 2025-06-01 00:00 UTC."""
    return datetime.datetime(2025, 6, 1, tzinfo=datetime.UTC) + datetime.timedelta(
        hours=hours
    )


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input schema, filling missing columns with nulls."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in TABLE_SCHEMAS[table_name].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_tables(data_dir: Path, **tables: Iterable[Mapping] | pa.Table) -> str:
    """Write input tables to `data_dir` as Parquet and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        arrow_table = (
            rows if isinstance(rows, pa.Table) else make_arrow_table(name, rows)
        )
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def get_reference_sql(job_name: str) -> str | None:
    """Return the SQL constant named after a job in its sibling `_sql` module, or None if absent."""
    module_name = f"{jobs()[job_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job_name.upper(), None)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as the SQL result."""
    assert_same_rows(result_df.toArrow(), run_sql(data_dir, sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables are equal within floating-point tolerance, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    sortable_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    sortable_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in sortable_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(
            actual[name].combine_chunks(), expected[name].combine_chunks(), name
        )


def _assert_same_values(actual: pa.Array, expected: pa.Array, column: str) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls differ in {column}"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(
            pc.list_value_length(expected)
        ), column
        _assert_same_values(actual.flatten(), expected.flatten(), column)
        return
    assert (
        actual.type == expected.type
    ), f"{column} is {actual.type}, not {expected.type}"
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual.drop_null(),
            expected.drop_null(),
            rtol=1e-10,
            atol=1.5e-9,
            err_msg=column,
        )
    else:
        assert actual.to_pylist() == expected.to_pylist(), column


def pairwise_auc(labels: Iterable[int], scores: Iterable[float]) -> float:
    """Compute AUC as the fraction of correctly ranked landslide/safe pairs; ties count as half."""
    labels = np.array(list(labels))
    scores = np.array(list(scores))
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2


def read_pandas_table(data_dir: str, table_name: str) -> pd.DataFrame:
    """Read an input table into pandas for brute-force checks."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pandas()


def load_valid_sites(
    data_dir: str, numeric_cols: Sequence[str] = NUMERIC_FACTORS
) -> pd.DataFrame:
    """Load the sites with label 0 or 1 and finite values in all `numeric_cols`."""
    sites = read_pandas_table(data_dir, "sites")
    return sites[
        sites.label.isin([0, 1]) & np.isfinite(sites[list(numeric_cols)]).all(axis=1)
    ]


def compute_reference_margins(nodes: pd.DataFrame, rows: pd.DataFrame) -> np.ndarray:
    """Compute each row's margin by recursively traversing the trees in a node table."""

    def get_feature_values(feature: str) -> np.ndarray:
        if feature.startswith("lithology_"):
            return (rows.lithology == feature.removeprefix("lithology_")).to_numpy(
                float
            )
        return (
            rows[feature].to_numpy()
            if feature in NUMERIC_FACTORS
            else np.zeros(len(rows))
        )

    def traverse(tree_id: int, node_no: int) -> np.ndarray | float:
        node = nodes_by_key.get((tree_id, node_no))
        if node is None or not np.isfinite(node.node_value):
            return 0.0
        if node.feature is None:
            return node.node_value
        goes_left = columns[node.feature] < node.node_value
        return np.where(
            goes_left,
            traverse(tree_id, 2 * node_no),
            traverse(tree_id, 2 * node_no + 1),
        )

    columns = {
        feature: get_feature_values(feature)
        for feature in nodes.feature.dropna().unique()
    }
    nodes_by_key = {(node.tree_id, node.node_no): node for node in nodes.itertuples()}
    return np.round(sum(traverse(tree_id, 1) for tree_id in nodes.tree_id.unique()), 6)


def get_final_plan(df: DataFrame) -> str:
    """Execute a query and return its final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue().split("== Initial Plan ==")[0]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
