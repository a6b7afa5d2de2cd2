"""Input table schemas and DataFrame schema validation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from slopewise.factors import FACTORS, FactorSet

FACTOR_TYPES = {name: "string" if name == "lithology" else "double" for name in FACTORS}

TABLE_SCHEMAS = {
    "sites": {
        "site_id": "bigint",
        "area_id": "bigint",
        "cell_id": "bigint",
        "surveyed_at": "timestamp",
        **FACTOR_TYPES,
        "relief": "double",
        "label": "int",
    },
    "site_revisions": {
        "revision_id": "bigint",
        "site_id": "bigint",
        "area_id": "bigint",
        "surveyed_at": "timestamp",
        "withdrawn": "boolean",
        **FACTOR_TYPES,
        "label": "int",
    },
    "site_lines": {"file_id": "bigint", "line_no": "bigint", "line_text": "string"},
    "study_areas": {
        "area_id": "bigint",
        "area_name": "string",
        "x_min": "double",
        "x_max": "double",
        "y_min": "double",
        "y_max": "double",
    },
    "grid_cells": {
        "cell_id": "bigint",
        "area_id": "bigint",
        "grid_row": "int",
        "grid_col": "int",
        "x": "double",
        "y": "double",
        **FACTOR_TYPES,
    },
    "map_features": {
        "feature_id": "bigint",
        "area_id": "bigint",
        "kind": "string",
        "x": "double",
        "y": "double",
    },
    "rain_updates": {
        "update_id": "bigint",
        "cell_id": "bigint",
        "observed_at": "timestamp",
        "rainfall": "double",
    },
    "holdout_scores": {
        "site_id": "bigint",
        "candidate_id": "bigint",
        "fold": "int",
        "label": "int",
        "score": "double",
        "scored_at": "timestamp",
    },
    "candidates": {
        "candidate_id": "bigint",
        "trees": "int",
        "max_depth": "int",
        "learning_rate": "double",
        "row_share": "double",
        "column_share": "double",
    },
    "tree_nodes": {
        "tree_id": "bigint",
        "node_no": "bigint",
        "feature": "string",
        "node_value": "double",
    },
    "rule_terms": {
        "term_id": "bigint",
        "rule_set": "string",
        "kind": "string",
        "factor": "string",
        "anchor": "double",
        "category": "string",
        "weight": "double",
    },
    "scenarios": {
        "scenario_id": "bigint",
        "lithology": "string",
        "road_distance": "double",
        "rain_scale": "double",
        "rain_shift": "double",
    },
}

_COMPATIBLE_TYPES = {
    "double": NumericType,
    "bigint": IntegralType,
    "int": IntegralType,
    "string": StringType,
    "boolean": BooleanType,
    "timestamp": (TimestampType, TimestampNTZType),
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an incompatible type."""


def declared_types(table: str, columns: tuple[str, ...] = ()) -> dict[str, str]:
    """Return the types of `columns` (default: all); undeclared columns are numeric factors."""
    return {
        name: TABLE_SCHEMAS[table].get(name, "double")
        for name in columns or TABLE_SCHEMAS[table]
    }


def require_columns(
    df: DataFrame, expected_types: Mapping[str, str], table_name: str = "input"
) -> None:
    """Raise a `SchemaError` listing every column that is missing or has an incompatible type."""
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    errors = []
    for name, expected in expected_types.items():
        actual = actual_types.get(name.lower())
        if actual is None:
            errors.append(f"column {name} is missing")
        elif not isinstance(actual, _COMPATIBLE_TYPES[expected]):
            errors.append(f"column {name} is {actual.simpleString()}, not {expected}")
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")


def require_factors(df: DataFrame, factors: FactorSet) -> None:
    """Validate that `df` has every column required by `factors`, with a compatible type."""
    require_columns(
        df, {name: FACTOR_TYPES.get(name, "double") for name in factors.columns}
    )
