"""Readers for input tables at `<data_dir>/<table>.parquet`, each a Parquet file or directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, substring_index, xxhash64

from slopewise.runtime import core_count
from slopewise.schema import declared_types, require_columns
from slopewise.sources.files import Folder, escape_glob

BATCH_BYTES_PER_CORE = 256 * 2**20


def read_table(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> DataFrame:
    """Read `columns` (default: all), validate the schema, and cast to the declared types."""
    column_types = declared_types(table, columns)
    df = spark.read.parquet(escape_glob(f"{data_dir}/{table}.parquet"))
    require_columns(df, column_types, table)
    return df.selectExpr(
        *(
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in column_types.items()
        )
    )


def table_versions(spark: SparkSession, data_dir: str, *tables: str) -> dict[str, int]:
    """Hash each table's file names, sizes and modification times so reruns can detect changes."""
    fingerprints = {}
    for table in tables:
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
        files_df = reader.load(escape_glob(f"{data_dir}/{table}.parquet"))
        relative_path = substring_index("path", f"{table}.parquet", -1)
        fingerprints[table] = files_df.agg(
            bit_xor(xxhash64(relative_path, "length", "modificationTime"))
        )
    return {
        table: fingerprint_df.first()[0]
        for table, fingerprint_df in fingerprints.items()
    }


def read_stream(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream with its declared schema.

    Micro-batches are limited to `files_per_batch` files, or else to a size scaled by core count.
    """
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in declared_types(table).items()
    )
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger", BATCH_BYTES_PER_CORE * core_count(spark)
        )
    name = f"{table}.parquet"
    # The file source requires a directory or a glob, so pass a single file as a glob pattern.
    pattern = f"{{{name}}}" if Folder(spark, data_dir).is_file(name) else name
    return reader.parquet(f"{escape_glob(str(data_dir))}/{pattern}")
