"""Parquet tables in a folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.sources.schemas import SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema.

    Column pruning and filters reach the Parquet scan; unknown tables are
    read with the schema stored in the files.
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str,
                 files_per_trigger: int | None = None) -> DataFrame:
    """Rows of table ``name`` as its Parquet files arrive in ``folder``.

    Files named ``<name>*.parquet`` are picked up, and so are the part files in
    folders of such names, which is how Spark writes tables.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")
