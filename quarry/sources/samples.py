"""Labelled metric samples, as a batch table or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table, stream_table


def read_samples(spark: SparkSession, folder: str, table: str, stream: bool = False,
                 files_per_trigger: int | None = None) -> DataFrame:
    """Samples of ``table``: labels, ``ts`` and ``value``; a missing label reads as ``''``.

    With ``stream=True`` files are read in order of arrival, ``files_per_trigger``
    in one micro-batch.
    """
    rows = (stream_table(spark, folder, table, files_per_trigger) if stream
            else read_table(spark, folder, table))
    return rows.select(*[c if c in ("ts", "value") else F.coalesce(c, F.lit("")).alias(c)
                         for c in rows.columns])
