"""Live dashboard panels from streams of metric samples.

The stateful part of each panel only summarises: one row per series and 30
seconds, so a sample is in the state once, however many panel values it
counts for.  Buckets cover ``(t - 30 s, t]``, hence ten of them make up exactly
the ``(t - 300 s, t]`` range of a batch panel.  The watermark trails the newest
sample by eleven minutes: samples up to ten minutes behind newer ones still
change their bucket, then its state is dropped.

The query runs in update mode: every micro-batch emits the buckets it changed
with their complete content.  ``foreachBatch`` stores them in a latest-wins table
(``quarry.streaming.tables``) and merges the buckets around them into the panel
values that can have changed.  The end result after the stream has been read
equals the batch panel, including the newest values.

Each panel query has its own checkpoint; a restarted query resumes from its
committed offsets and state, and replays of a batch overwrite that batch's
output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import metrics as M
from quarry.plans.metrics import (CONTAINER_LABELS, MEM_AVAILABLE, MEM_TOTAL)
from quarry.sources.tables import stream_table
from quarry.streaming import tables

WATERMARK = "11 minutes"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
BUCKET_S, RANGE_S = 30, 300
#: From the first panel time that a bucket counts for to the last, in microseconds.
REACH = (RANGE_S - BUCKET_S) * M.US
CONTAINER = ["namespace", "pod", "container", "instance"]


@dataclass
class PanelPaths:
    """Where one panel query keeps its progress and output.

    The summaries of a panel's samples are stored beside its output.  Every ``compact_every`` micro-batches the output tables are folded into a
    snapshot (see ``quarry.streaming.tables.compact``).
    """
    checkpoint: str
    output: str
    ranking: str | None = None
    compact_every: int = 200

    @property
    def summaries(self) -> str:
        return f"{self.output.rstrip('/')}_summaries"


def _maybe_compact(spark, paths: PanelPaths, batch_id: int, series, output_keys=None):
    if paths.compact_every and batch_id > 0 and batch_id % paths.compact_every == 0:
        tables.compact(spark, paths.summaries, [*series, "t_us"])
        if output_keys is not None:
            tables.compact(spark, paths.output, output_keys)
        else:
            tables.compact(spark, paths.ranking, ["t_us"], whole_groups=True)


def _buckets(df: DataFrame, *series):
    """Group by series and 30 seconds; shifted by a microsecond, a bucket includes its end."""
    event = F.col("ts") - F.expr("INTERVAL 1 MICROSECOND")
    return (df.withColumn("_event", event).withWatermark("_event", WATERMARK)
            .groupBy(*series, F.window("_event", f"{BUCKET_S} seconds").alias("w")))


def _bucket_end():
    return F.unix_micros(F.col("w.end")).alias("t_us")


def _reached(end: str = "t_us"):
    """The panel times whose range contains the bucket."""
    return F.explode(F.sequence(F.col(end), F.col(end) + F.lit(REACH), F.lit(BUCKET_S * M.US)))


def _store(spark, buckets: DataFrame, table: str, batch_id: int, series):
    """Store changed buckets.  Returns them, and the current content of all buckets
    that count for the same panel times; None if the batch only moved the watermark.

    Files are written per batch and sorted by time, so their statistics let the
    second scan skip the rest of the history.
    """
    tables.write_batch(buckets.sortWithinPartitions("t_us"), table, batch_id)
    changed = spark.read.schema(buckets.schema).parquet(f"{table}/{tables.BATCH}={batch_id}")
    first, last = changed.agg(F.min("t_us"), F.max("t_us")).first()
    if first is None:
        return None
    around = tables.read_current(spark, table).filter(
        F.col("t_us").between(first - REACH, last + REACH))
    return changed, tables.latest(around, [*series, "t_us"])


# --- CPU --------------------------------------------------------------------

def cpu_buckets(samples: DataFrame) -> DataFrame:
    """Per CPU and 30 seconds: first and last idle counter value and the growth between them.

    Growth depends on the order of the samples, which may arrive in any; so an open
    bucket holds its own samples (one or two at usual scrape intervals).
    """
    idle = samples.filter((F.col("mode") == "idle") & F.col("value").isNotNull()
                          & ~F.isnan("value"))
    sets = _buckets(idle, "instance", "cpu").agg(
        F.array_sort(F.collect_set(F.struct(F.unix_micros("ts").alias("us"), "value"))).alias("s"))
    s, pairs = F.col("s"), F.size("s") - 1
    steps = F.zip_with(F.slice(s, F.lit(1), pairs), F.slice(s, F.lit(2), pairs),
                       lambda a, b: M.counter_step(a["value"], b["value"]))
    first, last = F.element_at(s, 1), F.element_at(s, -1)
    return sets.select(
        "instance", "cpu", _bucket_end(), first["us"].alias("first_us"), first["value"].alias("first_value"),
        last["us"].alias("last_us"), last["value"].alias("last_value"),
        F.aggregate(steps, F.lit(0.0), lambda total, step: total + step).alias("inner_increase"))


def cpu_values(buckets: DataFrame) -> DataFrame:
    """Busy percent per node and panel time.

    A range only ever gains samples, so a time that once had a value keeps one:
    no deletion markers needed.
    """
    rates = M.rate_of_summaries(buckets, ["instance", "cpu"], RANGE_S, BUCKET_S)
    return rates.groupBy("instance", "t_us").agg(
        (F.lit(100.0) * (F.lit(1.0) - F.avg("rate"))).alias("value"))


# --- memory -----------------------------------------------------------------

def memory_buckets(samples: DataFrame) -> DataFrame:
    """Per node and 30 seconds, the newest available and total gauge values with their times."""
    m = F.col("metric")
    pair = samples.filter(m.isin(MEM_AVAILABLE, MEM_TOTAL))
    newest = [c for name, metric in (("available", MEM_AVAILABLE), ("total", MEM_TOTAL))
              for at in [F.when(m == metric, F.unix_micros("ts"))]
              for c in (F.max_by("value", at).alias(name), F.max(at).alias(f"{name}_us"))]
    return _buckets(pair, "instance").agg(*newest).select(
        "instance", _bucket_end(), "available", "available_us", "total", "total_us")


def memory_values(buckets: DataFrame) -> DataFrame:
    """Used percent per node and panel time; ``present`` is false when a gauge went stale."""
    a, t = F.col("available"), F.col("total")
    ok = a.isNotNull() & ~F.isnan(a) & t.isNotNull() & ~F.isnan(t)
    newest = buckets.withColumn("t_us", _reached()).groupBy("instance", "t_us").agg(
        F.max_by("available", "available_us").alias("available"),
        F.max_by("total", "total_us").alias("total"))
    return newest.select(
        "instance", "t_us",
        F.when(ok & (t != 0), F.lit(100.0) * (F.lit(1.0) - a / t)).alias("value"),
        ok.alias("present"))


# --- pod memory -------------------------------------------------------------

def container_buckets(samples: DataFrame) -> DataFrame:
    """Per real container and 30 seconds, its newest value with its time."""
    real = M.normalize_labels(samples, CONTAINER_LABELS).filter(
        (F.col("container") != "") & (F.col("pod") != ""))
    return _buckets(real, *CONTAINER).agg(
        F.max_by("value", "ts").alias("value"), F.max(F.unix_micros("ts")).alias("last_us")
    ).select(*CONTAINER, _bucket_end(), "value", "last_us")


def pod_values(buckets: DataFrame) -> DataFrame:
    """Working set (MiB) per pod and panel time."""
    newest = (buckets.withColumn("t_us", _reached()).groupBy(*CONTAINER, "t_us")
              .agg(F.max_by("value", "last_us").alias("value")).filter(~F.isnan("value")))
    return newest.groupBy("namespace", "pod", "t_us").agg(
        (F.sum("value") / F.lit(float(M.MIB))).alias("value"))


def rank_pods(values: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` pods per ``t_us``, ties by namespace then pod."""
    w = Window.partitionBy("t_us").orderBy(F.desc("value"), "namespace", "pod")
    return (values.withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") <= k).drop("_rank"))


# --- running the panels ------------------------------------------------------

def _run(buckets: DataFrame, handler, checkpoint: str, trigger_once: bool,
         state_partitions: int | None = None):
    """Start the summarising query in update mode with ``foreachBatch``.

    The number of state partitions and the state store are fixed when a
    checkpoint is created.  A query that keeps running must be given the
    number, sized for the state it will hold; a single run, whose checkpoint is
    not used again, takes the cluster's parallelism.  The store is RocksDB
    (state off the JVM heap) unless the session names one.
    The query runs on a copy of the session taken at start, so the caller's
    settings are put back right after.
    """
    spark = buckets.sparkSession
    if state_partitions is None and not trigger_once:
        raise ValueError("a continuous panel needs state_partitions: they cannot change later")
    parts = state_partitions or spark.sparkContext.defaultParallelism
    writer = (buckets.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(handler))
    writer = writer.trigger(availableNow=True) if trigger_once else \
        writer.trigger(processingTime="30 seconds")
    previous = spark.conf.get(SHUFFLE_PARTITIONS)
    store = spark.conf.get(STATE_STORE, None)
    spark.conf.set(SHUFFLE_PARTITIONS, str(parts))
    if store is None:
        spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, previous)
        if store is None:
            spark.conf.unset(STATE_STORE)


def _start_node_panel(buckets: DataFrame, series, values, paths: PanelPaths, trigger_once, state_partitions):
    spark = buckets.sparkSession

    def handle(batch, batch_id):
        stored = _store(spark, batch, paths.summaries, batch_id, series)
        if stored is not None:
            changed, around = stored
            touched = changed.select("instance", _reached().alias("t_us")).distinct()
            tables.write_batch(values(around).join(touched, ["instance", "t_us"], "left_semi"),
                               paths.output, batch_id)
            _maybe_compact(spark, paths, batch_id, series, ["instance", "t_us"])
    return _run(buckets, handle, paths.checkpoint, trigger_once, state_partitions)


def start_cpu_panel(spark: SparkSession, source: str, paths: PanelPaths,
                    files_per_trigger: int | None = None, trigger_once: bool = True,
                    state_partitions: int | None = None):
    """CPU busy percent per node; changed values go to ``paths.output``."""
    stream = stream_table(spark, source, "cpu_samples", files_per_trigger)
    return _start_node_panel(cpu_buckets(stream), ["instance", "cpu"], cpu_values, paths,
                             trigger_once, state_partitions)


def start_memory_panel(spark: SparkSession, source: str, paths: PanelPaths,
                       files_per_trigger: int | None = None, trigger_once: bool = True,
                       state_partitions: int | None = None):
    """Memory used percent per node; changed values go to ``paths.output``."""
    stream = stream_table(spark, source, "node_memory_samples", files_per_trigger)
    return _start_node_panel(memory_buckets(stream), ["instance"], memory_values, paths,
                             trigger_once, state_partitions)


def start_pod_panel(spark: SparkSession, source: str, paths: PanelPaths,
                    files_per_trigger: int | None = None, trigger_once: bool = True,
                    k: int = 20, state_partitions: int | None = None):
    """Each refresh's ranking of every panel time it touched goes to ``paths.ranking``,
    with one marker row per time so a time whose pods all vanished is re-ranked as empty."""
    stream = stream_table(spark, source, "container_memory_samples", files_per_trigger)

    def handle(batch, batch_id):
        stored = _store(spark, batch, paths.summaries, batch_id, CONTAINER)
        if stored is not None:
            changed, around = stored
            touched = changed.select(_reached().alias("t_us")).distinct()
            current = pod_values(around).join(touched, "t_us", "left_semi")
            ranked = rank_pods(current, k).select("t_us", "namespace", "pod", "value")
            markers = touched.select("t_us", F.lit(None).cast("string").alias("namespace"),
                                     F.lit(None).cast("string").alias("pod"),
                                     F.lit(None).cast("double").alias("value"))
            tables.write_batch(ranked.unionByName(markers), paths.ranking, batch_id)
            _maybe_compact(spark, paths, batch_id, CONTAINER)
    return _run(container_buckets(stream), handle, paths.checkpoint, trigger_once, state_partitions)


# --- reading the panel tables -------------------------------------------------

def node_panel_table(spark: SparkSession, output: str) -> DataFrame:
    """Current ``instance, t, value`` rows of a CPU or memory panel table."""
    df = tables.read_current(spark, output)
    if df is None:
        return spark.createDataFrame([], "instance string, t timestamp, value double")
    return M.with_time(tables.latest(df, ["instance", "t_us"])).select("instance", "t", "value")


def pod_ranking_table(spark: SparkSession, ranking: str) -> DataFrame:
    """Current ``t, namespace, pod, value`` rows: each time's newest ranking."""
    df = tables.read_current(spark, ranking)
    if df is None:
        return spark.createDataFrame([], "t timestamp, namespace string, pod string, value double")
    newest = df.groupBy("t_us").agg(F.max(tables.BATCH).alias(tables.BATCH))
    rows = df.join(newest, ["t_us", tables.BATCH]).filter(F.col("pod").isNotNull())
    return rows.select(F.timestamp_micros("t_us").alias("t"), "namespace", "pod", "value")
