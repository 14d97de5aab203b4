"""Labelled digit images."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.schemas import DIGIT_IMAGES


def read_images(spark: SparkSession, path: str, split: str | None = "train") -> DataFrame:
    """Images of one split (``train`` or ``test``) as ``image_id, label, pixels``.

    ``split=None`` keeps every row and the ``split`` column.  The split filter
    is pushed into the Parquet scan.
    """
    df = spark.read.schema(DIGIT_IMAGES).parquet(path)
    if split is None:
        return df
    return df.filter(F.col("split") == F.lit(split)).select("image_id", "label", "pixels")
