"""Profiling: missing values, row counts, summaries and schema listings.

Each profile is one aggregation pass (one scan, partial aggregation on every
task, a single-row final merge) followed by a transpose of that one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from quarry.operators.clean import REQUIRED, incomplete_condition


def _missing(df: DataFrame, name: str):
    c = F.col(f"`{name}`")
    dtype = df.schema[name].dataType
    if isinstance(dtype, StringType):
        return c.isNull() | (F.trim(c) == F.lit(""))
    if isinstance(dtype, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_profile(df: DataFrame) -> DataFrame:
    """Per column: ``column_name, missing_count, missing_ratio``.

    Missing means NULL; for strings also blank after stripping U+0020; for
    floating columns also NaN.  The ratio is rounded half-up to 4 places and is
    0.0 for an empty table.  Sorted by ratio descending, then name.
    """
    names = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(_missing(df, n)).alias(f"__m{i}") for i, n in enumerate(names)]
    wide = df.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(n).alias("column_name"),
                               F.col(f"__m{i}").alias("missing_count"))
                      for i, n in enumerate(names)])
    rows = F.col("__rows")
    return (wide.select(rows, F.inline(pairs))
            .withColumn("missing_ratio",
                        F.when(rows > 0,
                               F.expr("(missing_count * 20000 + __rows) div (2 * __rows)") / 10000)
                        .otherwise(F.lit(0.0)))
            .select("column_name", "missing_count", "missing_ratio")
            .orderBy(F.desc("missing_ratio"), F.asc("column_name")))


def cleaning_audit(raw: DataFrame, required: Sequence[str] = REQUIRED) -> DataFrame:
    """One row: ``rows_before, rows_after, rows_removed`` for ``drop_incomplete``."""
    bad = incomplete_condition(raw, required)
    return (raw.agg(F.count(F.lit(1)).alias("rows_before"),
                    F.count_if(~bad).alias("rows_after"))
            .withColumn("rows_removed", F.col("rows_before") - F.col("rows_after")))


def numeric_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: ``count, mean, stddev`` (sample), ``min, max``, all as double.

    The typed counterpart of ``describe``; stddev is NULL below two values and
    the other statistics are NULL without values.
    """
    aggs = []
    for i, n in enumerate(cols):
        c = F.col(n).cast("double")
        aggs += [F.count(c).alias(f"c{i}"), F.avg(c).alias(f"a{i}"),
                 F.stddev_samp(c).alias(f"s{i}"), F.min(c).alias(f"lo{i}"),
                 F.max(c).alias(f"hi{i}")]
    rows = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"c{i}").alias("count"),
                              F.col(f"a{i}").alias("mean"), F.col(f"s{i}").alias("stddev"),
                              F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
                     for i, n in enumerate(cols)])
    return df.agg(*aggs).select(F.inline(rows))


def non_null_counts(df: DataFrame) -> DataFrame:
    """One row holding each column's count of non-NULL values under its own name."""
    return df.agg(*[F.count(F.col(f"`{n}`")).alias(n) for n in df.columns])


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows the scan yields, values untruncated."""
    return df.limit(n)


def schema_table(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``position, column_name, data_type``: the schema of ``df`` as rows.

    Built from the plan's schema alone; no data is read.
    """
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")
