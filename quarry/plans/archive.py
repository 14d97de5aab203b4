"""Monitoring history that outlives the samples.

The monitoring server drops samples after a few hours.  The archive keeps one
row per series and five minutes, in folders per day.  A row also holds the first
and last sample of its five minutes, so growth over longer spans can be computed
when the samples are gone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import metrics as M
from quarry.plans.metrics import NOT_NAN
from quarry.session import scratch_path
from quarry.sources.samples import read_samples
from quarry.streaming.tables import DAY, exists

SERIES = ("metric", "instance", "cpu", "mode", "namespace", "pod", "container")
COUNTERS = ("node_cpu_seconds_total", "container_cpu_usage_seconds_total")
#: Sample tables and the metric they hold; node memory names its own.
TABLES = {"cpu_samples": "node_cpu_seconds_total", "node_memory_samples": None,
          "container_cpu_samples": "container_cpu_usage_seconds_total",
          "container_memory_samples": "container_memory_working_set_bytes"}
BUCKET_S = 300
_ROW = (", ".join(f"{name} string" for name in SERIES) + ", bucket_us long, samples long, "
        "min_value double, max_value double, sum_value double, first_us long, first_value double, "
        f"last_us long, last_value double, inner_increase double, {DAY} int")


def all_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Samples of every table under one set of labels; rows equal in all columns count once."""
    def labelled(table: str, metric: str | None) -> DataFrame:
        rows = read_samples(spark, folder, table)
        rows = rows if metric is None else rows.withColumn("metric", F.lit(metric))
        missing = {name: F.lit("") for name in SERIES if name not in rows.columns}
        return rows.withColumns(missing).select(*SERIES, "ts", "value")

    return reduce(DataFrame.unionByName, (labelled(*t) for t in TABLES.items())).dropDuplicates()


def store_summaries(samples: DataFrame, archive: str) -> None:
    """Add the five-minute summaries of ``samples`` to ``archive``.

    A summary that the archive holds already, made from as many samples or more,
    is not added again: a second run changes nothing, samples that arrived late
    improve their summary, and a summary stays when its samples expire.  Only
    the days of ``samples`` are looked up.  A crash leaves at most some of the new
    summaries, each of them whole; the next run adds the others.
    """
    spark = samples.sparkSession
    day = F.expr(f"bucket_us div {86400 * M.US}").cast("int")
    new = M.summarize(samples, SERIES, BUCKET_S).withColumn(DAY, day)
    if exists(spark, archive):
        first, last = samples.agg(F.min(F.unix_micros("ts")), F.max(F.unix_micros("ts"))).first()
        days = [None if us is None else us // (86400 * M.US) for us in (first, last)]
        stored = (spark.read.schema(_ROW).parquet(archive).filter(F.col(DAY).between(*days))
                  .groupBy(*SERIES, "bucket_us").agg(F.max("samples").alias("stored")))
        new = (new.join(stored, [*SERIES, "bucket_us"], "left")
               .filter(F.col("stored").isNull() | (F.col("samples") > F.col("stored"))).drop("stored"))
    (new.repartitionByRange(DAY, *SERIES).sortWithinPartitions(DAY, *SERIES, "bucket_us")
     .write.mode("append").partitionBy(DAY).parquet(archive))


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Summaries of every series and five minutes, with the growth of counters since the
    series' sample before."""
    keys = [*SERIES, "bucket_us"]
    rows = spark.read.schema(_ROW).parquet(archive).drop(DAY)
    others = [c for c in rows.columns if c not in keys]
    fullest = rows.groupBy(*keys).agg(F.max(F.struct(*others)).alias("row")).select(*keys, "row.*")
    return M.bucket_increases(fullest, SERIES).select(
        *SERIES, F.timestamp_micros("bucket_us").alias("bucket"), "samples", "min_value", "max_value",
        (F.col("sum_value") / F.col("samples")).alias("mean_value"), "last_value",
        F.when(F.col("metric").isin(*COUNTERS), F.col("increase")).alias("increase"))


def metric_archive(spark: SparkSession, folder: str, archive: str | None = None) -> DataFrame:
    """Add the samples of all tables to the archive and return its content.

    ``archive`` is the archive of earlier runs; by default a new one is written
    under the checkpoint root.
    """
    archive = archive or scratch_path(spark, "metric-archive")
    store_summaries(all_samples(spark, folder), archive)
    return read_archive(spark, archive)


# --- results as DuckDB SQL -----------------------------------------------------

def _duck_table(table: str, metric: str | None, labels: tuple[str, ...]) -> str:
    columns = [f"'{metric}' AS metric" if name == "metric" and metric
               else f"coalesce({name}, '') AS {name}" if name in labels else f"'' AS {name}"
               for name in SERIES]
    return f"SELECT DISTINCT {', '.join(columns)}, epoch_us(ts) AS us, value FROM {table}"


_CONTAINER = ("instance", "namespace", "pod", "container")
METRIC_ARCHIVE_SQL = f"""
WITH s AS ({' UNION ALL '.join(_duck_table(t, m, labels) for (t, m), labels in zip(
    TABLES.items(), (("instance", "cpu", "mode"), ("metric", "instance"), _CONTAINER, _CONTAINER)))}),
p AS (SELECT *, lag(value) OVER (PARTITION BY {', '.join(SERIES)} ORDER BY us, value) AS before
      FROM s WHERE {NOT_NAN})
SELECT {', '.join(SERIES)}, make_timestamp(us // 300000000 * 300000000) AS bucket, count(*) AS samples,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       arg_max(value, us) AS last_value,
       CASE WHEN metric IN {COUNTERS} THEN sum(CASE WHEN before IS NULL THEN 0
            WHEN value < before THEN value ELSE value - before END) END AS increase
FROM p GROUP BY {', '.join(SERIES)}, us // 300000000
"""
