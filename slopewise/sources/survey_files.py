"""Read and parse comma-separated survey files whose headers vary between files."""

import math
import operator
import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_size,
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    nullif,
    split,
    transform,
    translate,
    trim,
    when,
    xxhash64,
)

from slopewise.factors import BASIC_FACTORS, FACTORS, NUMERIC_FACTORS
from slopewise.runtime import checkpoint_to_parquet
from slopewise.schema import declared_types

FIELDS = ("site_id", *FACTORS, "label")
REQUIRED_FIELDS = ("site_id", *BASIC_FACTORS.columns, "label")

_SITE_ID_PATTERN = r"\A[0-9]{1,18}\z"
# Possessive quantifiers keep matching linear on very long fields.
_NUMBER_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory of text files as `file_id` (a hash of the path), `line_no` and `line_text`.

    Lines are numbered within each input split and then offset by the line count of the preceding
    splits, so a large file can still be read in parallel.
    """
    lines_df = checkpoint_to_parquet(
        spark.read.text(str(input_dir)).select(
            xxhash64("_metadata.file_path").alias("file_id"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("position"),
            col("value").alias("line_text"),
        )
    )
    splits_df = lines_df.groupBy("file_id", "split").agg(
        count("*").alias("n_lines"), F.max("position").alias("last_position")
    )
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_id").orderBy("split")
    )
    offsets_df = splits_df.select(
        "file_id", "split", (cumulative_lines - col("last_position")).alias("shift")
    )
    return lines_df.join(offsets_df, ["file_id", "split"]).select(
        "file_id", (col("position") + col("shift")).alias("line_no"), "line_text"
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each non-header line into typed columns and assign a validation `status`.

    The status is the first match among `bad_header`, `bad_width`, `bad_value` and `ok`. Only `ok`
    lines have parsed values; empty fields and columns missing from the file are null.
    """
    body_df = lines_df.filter(col("line_no") != 1).join(
        checkpoint_to_parquet(_parse_headers(lines_df)), "file_id", "left"
    )
    body_df = body_df.withColumn("fields", split("line_text", ","))
    body_df = body_df.withColumns({name: _field_text(name) for name in FIELDS})
    status = (
        when(col("width").isNull(), "bad_header")
        .when(~array_size("fields").eqNullSafe(col("width")), "bad_width")
        .when(_has_valid_values(), "ok")
        .otherwise("bad_value")
    )
    typed_cols = (
        when(col("status") == "ok", col(name).try_cast(dtype)).alias(name)
        for name, dtype in declared_types("sites", FIELDS).items()
    )
    return body_df.withColumn("status", status).select(
        "file_id", "line_no", "line_text", "status", *typed_cols
    )


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    """Return the column count (`width`) and known field indices of each valid file header."""
    lowercase_header = translate(
        "line_text", string.ascii_uppercase, string.ascii_lowercase
    )
    field_names = transform(split(lowercase_header, ","), lambda name: trim(name))
    missing_fields = array_except(lit(list(REQUIRED_FIELDS)), "names")
    return (
        lines_df.filter(col("line_no") == 1)
        .select("file_id", field_names.alias("names"))
        .filter(array_size(missing_fields) == 0)
        .select(
            "file_id",
            array_size("names").alias("width"),
            *(
                (array_position("names", n) - 1).cast("int").alias(f"{n}_at")
                for n in FIELDS
            ),
        )
    )


def _field_text(name: str) -> Column:
    return nullif(trim(get("fields", col(f"{name}_at"))), lit(""))


def _has_valid_values() -> Column:
    numeric_checks = (
        text.isNull()
        | (text.rlike(_NUMBER_PATTERN) & (F.abs(text.try_cast("double")) < math.inf))
        for text in map(col, NUMERIC_FACTORS)
    )
    has_valid_id_and_label = col("site_id").rlike(_SITE_ID_PATTERN) & col("label").isin(
        "0", "1"
    )
    return reduce(operator.and_, numeric_checks, has_valid_id_and_label)
