"""Plain text input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text file(s) at ``path``, in a ``value`` column.

    Large files are split across tasks at line boundaries.
    """
    return spark.read.text(path)
