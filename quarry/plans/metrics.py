"""Dashboard and validation jobs over the metric sample tables.

The three dashboard panels are node CPU busy percent, node memory used
percent and the twenty pods using the most working-set memory; the other jobs
are their building blocks and data-quality reports.  Times come back as
timestamps; ``t`` is always a multiple of 30 s.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import metrics as M
from quarry.session import scratch_path
from quarry.sources.schemas import CONTAINER_MEMORY_SAMPLES
from quarry.sources.tables import read_table, table_path

CPU_SERIES = ("instance", "cpu", "mode")
MEMORY_SERIES = ("metric", "instance")
CONTAINER_LABELS = ("namespace", "pod", "container")
CONTAINER_SERIES = ("namespace", "pod", "container", "instance")
MEM_AVAILABLE = "node_memory_MemAvailable_bytes"
MEM_TOTAL = "node_memory_MemTotal_bytes"
STEP_S, RANGE_S = 30, 300
log = logging.getLogger(__name__)


# --- building blocks over DataFrames ----------------------------------------

def idle_rates(cpu: DataFrame, t_range=None, extrapolate: bool = False) -> DataFrame:
    """Rate of every idle CPU counter at every grid time."""
    idle = M.dedupe(cpu.filter(F.col("mode") == "idle"), CPU_SERIES)
    return M.counter_rate(idle, CPU_SERIES, RANGE_S, STEP_S, t_range=t_range,
                          extrapolate=extrapolate)


def cpu_panel(cpu: DataFrame, t_range=None, extrapolate: bool = False) -> DataFrame:
    """``instance, t_us, value``: 100 * (1 - mean idle rate) per node."""
    rates = idle_rates(cpu, t_range, extrapolate)
    return rates.groupBy("instance", "t_us").agg(
        (F.lit(100.0) * (F.lit(1.0) - F.avg("rate"))).alias("value"))


def memory_panel(mem: DataFrame, t_range=None) -> DataFrame:
    """``instance, t_us, value``: 100 * (1 - available / total) per node.

    Both gauges come from one table, so instead of joining two instant
    vectors they are pivoted by a conditional aggregate per node and time.
    """
    pair = M.dedupe(mem.filter(F.col("metric").isin(MEM_AVAILABLE, MEM_TOTAL)), MEMORY_SERIES)
    latest = M.instant_vector(pair, MEMORY_SERIES, STEP_S, RANGE_S, t_range=t_range)
    m = F.col("metric")
    both = latest.groupBy("instance", "t_us").agg(
        F.max(F.when(m == MEM_AVAILABLE, F.col("value"))).alias("available"),
        F.max(F.when(m == MEM_TOTAL, F.col("value"))).alias("total"))
    a, t = F.col("available"), F.col("total")
    return (both.filter(a.isNotNull() & t.isNotNull())
            .select("instance", "t_us",
                    F.when(t != 0, F.lit(100.0) * (F.lit(1.0) - a / t)).alias("value")))


def pod_cpu_utilization_panel(spark: SparkSession, folder: str) -> DataFrame:
    """CPU seconds per second used by every pod over five-minute windows, every 30 s.

    Pod-level totals, which have no container name, are not added again."""
    series = real_containers(container_series(read_table(spark, folder, "container_cpu_samples")))
    rates = M.counter_rate(series, CONTAINER_SERIES)
    return M.with_time(M.aggregate_by(rates, ["namespace", "pod"], "sum", "rate")
                       ).select("namespace", "pod", "t", "value")


def container_series(containers: DataFrame) -> DataFrame:
    """Container samples with labels normalised and copies removed."""
    return M.dedupe(M.normalize_labels(containers, CONTAINER_LABELS), CONTAINER_SERIES)


def real_containers(df: DataFrame) -> DataFrame:
    return df.filter((F.col("container") != "") & (F.col("pod") != ""))


def pod_memory_at(containers: DataFrame, now_us: int, k: int = 20) -> DataFrame:
    """``namespace, pod, value``: the ``k`` pods with most working set (MiB) at ``now``.

    Only the lookback slice before ``now`` is read.
    """
    recent = M.select_series(M.normalize_labels(containers, CONTAINER_LABELS),
                             start_us=now_us - RANGE_S * M.US, end_us=now_us)
    newest = (real_containers(recent)
              .groupBy(*CONTAINER_SERIES).agg(F.max_by("value", "ts").alias("value"))
              .filter(~F.isnan("value")))
    per_pod = newest.groupBy("namespace", "pod").agg(
        (F.sum("value") / F.lit(float(M.MIB))).alias("value"))
    return M.top_series(per_pod, k, "value", ["namespace", "pod"])


# --- jobs -------------------------------------------------------------------

def _cpu(spark, folder):
    return read_table(spark, folder, "cpu_samples")


def _mem(spark, folder):
    return read_table(spark, folder, "node_memory_samples")


def _containers(spark, folder):
    return read_table(spark, folder, "container_memory_samples")


def cpu_utilization_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Per node, CPU busy percent every 30 s over five-minute windows."""
    return M.with_time(cpu_panel(_cpu(spark, folder)))


def cpu_rate_extrapolated(spark: SparkSession, folder: str) -> DataFrame:
    """The CPU panel with the monitoring server's extrapolated rate."""
    return M.with_time(cpu_panel(_cpu(spark, folder), extrapolate=True))


def memory_utilization_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Per node, memory used percent every 30 s."""
    return M.with_time(memory_panel(_mem(spark, folder)))


def top_pod_memory_panel(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The pods with the largest working set in MiB at the latest evaluation time."""
    containers = _containers(spark, folder)
    now = M.latest_grid_time(containers, STEP_S)
    if now is None:
        return spark.createDataFrame([], "namespace string, pod string, value double")
    return pod_memory_at(containers, now, k)


def cpu_counter_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per-second rate of every CPU time counter over sliding five-minute windows."""
    cpu = M.dedupe(_cpu(spark, folder), CPU_SERIES)
    return M.with_time(M.counter_rate(cpu, CPU_SERIES, RANGE_S, STEP_S))


def cpu_mode_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Per node and mode, the percent of CPU time in that mode every 30 s."""
    cpu = M.dedupe(_cpu(spark, folder), CPU_SERIES)
    rates = M.counter_rate(cpu, CPU_SERIES, RANGE_S, STEP_S)
    out = rates.groupBy("instance", "mode", "t_us").agg(
        (F.lit(100.0) * F.avg("rate")).alias("percent"))
    return M.with_time(out).select("instance", "mode", "t", "percent")


def cluster_cpu_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-cluster CPU busy percent every 30 s, each CPU weighing the same."""
    rates = idle_rates(_cpu(spark, folder))
    out = rates.groupBy("t_us").agg((F.lit(100.0) * (F.lit(1.0) - F.avg("rate"))).alias("value"))
    return M.with_time(out)


def instant_vector_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Newest value of every node memory series at each 30 s time, five-minute lookback."""
    mem = M.dedupe(_mem(spark, folder), MEMORY_SERIES)
    latest = M.instant_vector(mem, MEMORY_SERIES, STEP_S, RANGE_S)
    return latest.select("metric", "instance", F.timestamp_micros("t_us").alias("t"), "value",
                         F.timestamp_micros("sample_us").alias("sample_ts"))


def pod_memory_by_namespace(spark: SparkSession, folder: str) -> DataFrame:
    """Working set in MiB per namespace every 30 s, real containers of real pods only."""
    series = real_containers(container_series(_containers(spark, folder)))
    latest = M.instant_vector(series, CONTAINER_SERIES, STEP_S, RANGE_S)
    out = latest.groupBy("namespace", "t_us").agg(
        (F.sum("value") / F.lit(float(M.MIB))).alias("value_mib"))
    return M.with_time(out).select("namespace", "t", "value_mib")


def node_cache_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per node, the share of its memory that the file cache holds, every 30 s."""
    mem = M.dedupe(_mem(spark, folder), MEMORY_SERIES)
    cached, total = (M.instant_vector(M.select_series(mem, eq={"metric": name}), MEMORY_SERIES, STEP_S, RANGE_S)
                     for name in ("node_memory_Cached_bytes", MEM_TOTAL))
    return M.with_time(M.series_ratio(cached, total, ["instance"])).select("instance", "t", "value")


def counter_reset_events(spark: SparkSession, folder: str) -> DataFrame:
    """CPU counters that restarted: number of resets and time of the first."""
    cpu = M.dedupe(_cpu(spark, folder), CPU_SERIES)
    resets = M.counter_pairs(cpu, CPU_SERIES).filter(F.col("reset"))
    return (resets.groupBy(*CPU_SERIES)
            .agg(F.count(F.lit(1)).alias("resets"),
                 F.timestamp_micros(F.min("cur_us")).alias("first_reset_ts")))


def stale_series_report(spark: SparkSession, folder: str, stale_s: int = 300) -> DataFrame:
    """Container series whose newest non-NaN sample is over five minutes old."""
    containers = M.normalize_labels(_containers(spark, folder), CONTAINER_LABELS)
    end = containers.select(F.max(F.unix_micros("ts"))).scalar()
    last = (containers.filter(~F.isnan("value"))
            .groupBy(*CONTAINER_SERIES)
            .agg(F.max("ts").alias("last_ts"), F.max_by("value", "ts").alias("last_value")))
    return last.filter(end - F.unix_micros("last_ts") > F.lit(stale_s * M.US))


def scrape_gap_report(spark: SparkSession, folder: str, interval_s: int = 30) -> DataFrame:
    """Missed scrapes per node: consecutive scrape times more than 1.5 intervals apart."""
    times = _cpu(spark, folder).select("instance", F.unix_micros("ts").alias("us")).distinct()
    w = Window.partitionBy("instance").orderBy("us")
    gaps = (times.select("instance", F.lag("us").over(w).alias("start_us"), F.col("us").alias("end_us"))
            .filter(F.col("start_us").isNotNull()
                    & ((F.col("end_us") - F.col("start_us")) * 2 > F.lit(3 * interval_s * M.US))))
    missed = F.round((F.col("end_us") - F.col("start_us")) / F.lit(float(interval_s * M.US))) - 1
    return gaps.select("instance", F.timestamp_micros("start_us").alias("gap_start"),
                       F.timestamp_micros("end_us").alias("gap_end"),
                       missed.cast("bigint").alias("missed"))


def select_metric_series(spark: SparkSession, folder: str, minutes: int = 30) -> DataFrame:
    """Container samples of real containers of real pods in the last 30 minutes."""
    containers = _containers(spark, folder)
    newest = containers.agg(F.max(F.unix_micros("ts"))).first()[0]
    if newest is None:
        return M.normalize_labels(containers, CONTAINER_LABELS)
    window = M.select_series(containers, ne={"container": "", "pod": ""},
                             start_us=newest - minutes * 60 * M.US, end_us=newest)
    return M.normalize_labels(window, CONTAINER_LABELS)


def container_samples_clean(containers: DataFrame) -> DataFrame:
    """Labels normalised and exact repeated rows removed (NaN equals NaN)."""
    return M.normalize_labels(containers, CONTAINER_LABELS).dropDuplicates()


def container_sample_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest job: load container samples into a clean table under the
    checkpoint root, log rows read, written and removed, and return the table."""
    target = scratch_path(spark, "container-samples")
    report = ingest_container_samples(spark, table_path(folder, "container_memory_samples"),
                                      target)
    log.info("container_sample_ingest: %s into %s", report, target)
    return spark.read.parquet(target)


def ingest_container_samples(spark: SparkSession, source: str, target: str,
                             overwrite: bool = False) -> dict:
    """Load container samples from ``source`` into a clean Parquet table at ``target``.

    Rows are range-partitioned and sorted by time before writing, so each
    file covers a narrow time range and time-range reads skip most files and
    row groups by their statistics.  An existing table is replaced only with
    ``overwrite``.  Returns rows read, written and removed.
    """
    raw = spark.read.schema(CONTAINER_MEMORY_SAMPLES).parquet(source)
    clean = container_samples_clean(raw)
    (clean.repartitionByRange("ts").sortWithinPartitions("ts")
          .write.mode("overwrite" if overwrite else "errorifexists").parquet(target))
    read = raw.count()
    written = spark.read.parquet(target).count()
    return {"rows_read": read, "rows_written": written, "repeats_removed": read - written}


# --- dashboard legend -------------------------------------------------------

def dashboard_stats(spark: SparkSession, folder: str, span_s: int = 1800) -> DataFrame:
    """Last and mean value of every panel series over the last 30 minutes, with a band.

    Each panel reads only the samples its last 30 minutes need (plus the
    five-minute lookback), by time bounds that reach the scan.
    """
    parts = []
    for panel, table, build in (("cpu", "cpu_samples", cpu_panel),
                                ("memory", "node_memory_samples", memory_panel)):
        samples = read_table(spark, folder, table)
        now = M.latest_grid_time(samples, STEP_S)
        if now is None:
            continue
        lo = now - span_s * M.US
        window = M.select_series(samples, start_us=lo - RANGE_S * M.US, end_us=now)
        values = build(window, t_range=(lo + STEP_S * M.US, now))
        summary = M.series_summary(values, ["instance"])
        parts.append(summary.select(F.lit(panel).alias("panel"),
                                    F.col("instance").alias("series"),
                                    "last_value", "mean_value",
                                    M.threshold_band("last_value", 70, 90).alias("band")))
    containers = _containers(spark, folder)
    now = M.latest_grid_time(containers, STEP_S)
    if now is not None:
        pods = pod_memory_at(containers, now)
        parts.append(pods.select(F.lit("pod_memory").alias("panel"),
                                 F.concat_ws("/", "namespace", "pod").alias("series"),
                                 F.col("value").alias("last_value"),
                                 F.lit(None).cast("double").alias("mean_value"),
                                 M.threshold_band("value", 300, 600).alias("band")))
    if not parts:
        return spark.createDataFrame(
            [], "panel string, series string, last_value double, mean_value double, band string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- results as DuckDB SQL -----------------------------------------------------
# Brute force: every grid time is joined with every sample of its window and
# the window's samples are ordered explicitly, independent of the pair
# expansion the Spark jobs use.  Times are epoch microseconds.

def _duck_rates(mode_filter: str) -> str:
    return f"""
s AS (SELECT DISTINCT instance, cpu, mode, epoch_us(ts) AS us, value FROM cpu_samples
      WHERE NOT isnan(value) {mode_filter}),
g AS (SELECT DISTINCT instance, cpu, mode, (us // 30000000 + k) * 30000000 AS t
      FROM s, range(0, 11) r(k)),
w AS (SELECT g.instance, g.cpu, g.mode, g.t, s.us, s.value FROM g JOIN s
      ON s.instance = g.instance AND s.cpu = g.cpu AND s.mode = g.mode
      AND s.us > g.t - 300000000 AND s.us <= g.t),
p AS (SELECT *, lag(value) OVER (PARTITION BY instance, cpu, mode, t ORDER BY us) AS pv FROM w),
r AS (SELECT instance, cpu, mode, t,
             sum(CASE WHEN pv IS NULL THEN 0 WHEN value < pv THEN value ELSE value - pv END)
               / ((max(us) - min(us)) / 1e6) AS rate
      FROM p GROUP BY instance, cpu, mode, t HAVING count(*) >= 2)"""


CPU_UTILIZATION_PANEL_SQL = f"""
WITH {_duck_rates("AND mode = 'idle'")}
SELECT instance, make_timestamp(t) AS t, 100 * (1 - avg(rate)) AS value FROM r GROUP BY instance, t
"""

CPU_COUNTER_RATE_SQL = f"""
WITH {_duck_rates("")}
SELECT instance, cpu, mode, make_timestamp(t) AS t, rate FROM r
"""

CPU_MODE_BREAKDOWN_SQL = f"""
WITH {_duck_rates("")}
SELECT instance, mode, make_timestamp(t) AS t, 100 * avg(rate) AS percent FROM r
GROUP BY instance, mode, t
"""

CLUSTER_CPU_UTILIZATION_SQL = f"""
WITH {_duck_rates("AND mode = 'idle'")}
SELECT make_timestamp(t) AS t, 100 * (1 - avg(rate)) AS value FROM r GROUP BY t
"""

_DUCK_MEMORY_LATEST = """
s AS (SELECT DISTINCT metric, instance, epoch_us(ts) AS us, value FROM node_memory_samples),
g AS (SELECT DISTINCT metric, instance, (us // 30000000 + k) * 30000000 AS t
      FROM s, range(0, 11) r(k)),
v AS (SELECT g.metric, g.instance, g.t, arg_max(s.value, s.us) AS value, max(s.us) AS sample_us
      FROM g JOIN s ON s.metric = g.metric AND s.instance = g.instance
      AND s.us > g.t - 300000000 AND s.us <= g.t
      GROUP BY g.metric, g.instance, g.t)"""

INSTANT_VECTOR_GRID_SQL = f"""
WITH {_DUCK_MEMORY_LATEST}
SELECT metric, instance, make_timestamp(t) AS t, value, make_timestamp(sample_us) AS sample_ts
FROM v WHERE NOT isnan(value)
"""

MEMORY_UTILIZATION_PANEL_SQL = f"""
WITH {_DUCK_MEMORY_LATEST},
pv AS (SELECT instance, t,
              max(value) FILTER (WHERE metric = '{MEM_AVAILABLE}') AS a,
              max(value) FILTER (WHERE metric = '{MEM_TOTAL}') AS tot
       FROM v WHERE NOT isnan(value) GROUP BY instance, t)
SELECT instance, make_timestamp(t) AS t, CASE WHEN tot <> 0 THEN 100 * (1 - a / tot) END AS value
FROM pv WHERE a IS NOT NULL AND tot IS NOT NULL
"""

NODE_CACHE_SHARE_SQL = f"""
WITH {_DUCK_MEMORY_LATEST}
SELECT c.instance, make_timestamp(c.t) AS t, CASE WHEN m.value <> 0 THEN c.value / m.value END AS value
FROM v c JOIN v m USING (instance, t)
WHERE c.metric = 'node_memory_Cached_bytes' AND m.metric = '{MEM_TOTAL}'
  AND NOT isnan(c.value) AND NOT isnan(m.value)
"""

# Parquet statistics leave NaN out, which makes DuckDB skip isnan() on scanned columns.
NOT_NAN = "CAST(value AS VARCHAR) <> 'nan'"

_DUCK_POD_CPU = f"""
cs AS (SELECT DISTINCT coalesce(namespace, '') AS namespace, coalesce(pod, '') AS pod,
              coalesce(container, '') AS container, instance, epoch_us(ts) AS us, value
       FROM container_cpu_samples
       WHERE coalesce(container, '') <> '' AND coalesce(pod, '') <> '' AND {NOT_NAN}),
cg AS (SELECT DISTINCT namespace, pod, container, instance, (us // 30000000 + k) * 30000000 AS t
       FROM cs, range(0, 11) r(k)),
cw AS (SELECT cg.*, cs.us, cs.value FROM cg JOIN cs USING (namespace, pod, container, instance)
       WHERE cs.us > cg.t - 300000000 AND cs.us <= cg.t),
cp AS (SELECT *, lag(value) OVER (PARTITION BY namespace, pod, container, instance, t ORDER BY us) AS pv
       FROM cw),
cr AS (SELECT namespace, pod, container, instance, t,
              sum(CASE WHEN pv IS NULL THEN 0 WHEN value < pv THEN value ELSE value - pv END)
                / ((max(us) - min(us)) / 1e6) AS rate
       FROM cp GROUP BY ALL HAVING count(*) >= 2),
pod_cpu AS (SELECT namespace, pod, t, sum(rate) AS value FROM cr GROUP BY ALL)"""

POD_CPU_UTILIZATION_PANEL_SQL = f"""
WITH {_DUCK_POD_CPU}
SELECT namespace, pod, make_timestamp(t) AS t, value FROM pod_cpu
"""

_DUCK_CONTAINERS = """
c AS (SELECT DISTINCT coalesce(namespace, '') AS namespace, coalesce(pod, '') AS pod,
             coalesce(container, '') AS container, instance, epoch_us(ts) AS us, value
      FROM container_memory_samples)"""

POD_MEMORY_BY_NAMESPACE_SQL = f"""
WITH {_DUCK_CONTAINERS},
s AS (SELECT * FROM c WHERE container <> '' AND pod <> ''),
g AS (SELECT DISTINCT namespace, pod, container, instance, (us // 30000000 + k) * 30000000 AS t
      FROM s, range(0, 11) r(k)),
v AS (SELECT g.namespace, g.pod, g.container, g.instance, g.t, arg_max(s.value, s.us) AS value
      FROM g JOIN s ON s.namespace = g.namespace AND s.pod = g.pod AND s.container = g.container
      AND s.instance = g.instance AND s.us > g.t - 300000000 AND s.us <= g.t
      GROUP BY ALL)
SELECT namespace, make_timestamp(t) AS t, sum(value) / 1048576 AS value_mib FROM v
WHERE NOT isnan(value) GROUP BY namespace, t
"""

TOP_POD_MEMORY_PANEL_SQL = f"""
WITH {_DUCK_CONTAINERS},
now AS (SELECT max(us) // 30000000 * 30000000 AS t FROM c),
v AS (SELECT namespace, pod, container, instance, arg_max(value, us) AS value
      FROM c, now WHERE container <> '' AND pod <> '' AND us > now.t - 300000000 AND us <= now.t
      GROUP BY ALL)
SELECT namespace, pod, sum(value) / 1048576 AS value FROM v WHERE NOT isnan(value)
GROUP BY namespace, pod ORDER BY value DESC, namespace, pod LIMIT 20
"""

COUNTER_RESET_EVENTS_SQL = """
WITH s AS (SELECT DISTINCT instance, cpu, mode, ts, value FROM cpu_samples WHERE NOT isnan(value)),
p AS (SELECT *, lag(value) OVER (PARTITION BY instance, cpu, mode ORDER BY ts) AS pv FROM s)
SELECT instance, cpu, mode, count(*) AS resets, min(ts)::TIMESTAMP AS first_reset_ts FROM p
WHERE value < pv GROUP BY instance, cpu, mode
"""

STALE_SERIES_REPORT_SQL = f"""
WITH {_DUCK_CONTAINERS},
e AS (SELECT max(us) AS us FROM c),
l AS (SELECT namespace, pod, container, instance, max(us) AS last_us, arg_max(value, us) AS last_value
      FROM c WHERE NOT isnan(value) GROUP BY ALL)
SELECT namespace, pod, container, instance, make_timestamp(last_us) AS last_ts, last_value
FROM l, e WHERE e.us - l.last_us > 300000000
"""

SCRAPE_GAP_REPORT_SQL = """
WITH t AS (SELECT DISTINCT instance, epoch_us(ts) AS us FROM cpu_samples),
p AS (SELECT instance, lag(us) OVER (PARTITION BY instance ORDER BY us) AS s, us AS e FROM t)
SELECT instance, make_timestamp(s) AS gap_start, make_timestamp(e) AS gap_end,
       CAST(round((e - s) / 30000000.0) AS BIGINT) - 1 AS missed
FROM p WHERE s IS NOT NULL AND e - s > 45000000
"""

SELECT_METRIC_SERIES_SQL = """
WITH e AS (SELECT max(ts) AS ts FROM container_memory_samples)
SELECT coalesce(namespace, '') AS namespace, coalesce(pod, '') AS pod,
       coalesce(container, '') AS container, instance, c.ts::TIMESTAMP AS ts, value
FROM container_memory_samples c, e
WHERE c.ts > e.ts - INTERVAL 30 MINUTE AND c.ts <= e.ts
  AND coalesce(container, '') <> '' AND coalesce(pod, '') <> ''
"""

CONTAINER_SAMPLE_INGEST_SQL = """
SELECT DISTINCT coalesce(namespace, '') AS namespace, coalesce(pod, '') AS pod,
       coalesce(container, '') AS container, instance, ts::TIMESTAMP AS ts, value
FROM container_memory_samples
"""


TOP_POD_MEMORY_STREAM_SQL = f"""
WITH {_DUCK_CONTAINERS},
s AS (SELECT * FROM c WHERE container <> '' AND pod <> ''),
g AS (SELECT DISTINCT namespace, pod, container, instance, (us // 30000000 + k) * 30000000 AS t
      FROM s, range(0, 11) r(k)),
v AS (SELECT g.namespace, g.pod, g.container, g.instance, g.t, arg_max(s.value, s.us) AS value
      FROM g JOIN s ON s.namespace = g.namespace AND s.pod = g.pod AND s.container = g.container
      AND s.instance = g.instance AND s.us > g.t - 300000000 AND s.us <= g.t
      GROUP BY ALL),
p AS (SELECT t, namespace, pod, sum(value) / 1048576 AS value FROM v WHERE NOT isnan(value)
      GROUP BY t, namespace, pod),
r AS (SELECT *, row_number() OVER (PARTITION BY t ORDER BY value DESC, namespace, pod) AS rk FROM p)
SELECT make_timestamp(t) AS t, namespace, pod, value FROM r WHERE rk <= 20
"""

LIVE_DASHBOARD_STREAM_SQL = f"""
SELECT 'cpu' AS panel, instance AS series, t, value FROM ({CPU_UTILIZATION_PANEL_SQL})
UNION ALL
SELECT 'memory' AS panel, instance AS series, t, value FROM ({MEMORY_UTILIZATION_PANEL_SQL})
UNION ALL
SELECT 'pod_memory' AS panel, namespace || '/' || pod AS series, t, value
FROM ({TOP_POD_MEMORY_STREAM_SQL})
"""


def _duck_legend(panel: str, sql: str, table: str) -> str:
    return f"""
SELECT '{panel}' AS panel, p.instance AS series, arg_max(p.value, p.t) AS last_value,
       avg(p.value) AS mean_value
FROM ({sql}) p, (SELECT max(epoch_us(ts)) // 30000000 * 30000000 AS now FROM {table}) n
WHERE p.value IS NOT NULL AND epoch_us(p.t) > n.now - 1800000000 AND epoch_us(p.t) <= n.now
GROUP BY p.instance"""


DASHBOARD_STATS_SQL = f"""
WITH legend AS (
  {_duck_legend('cpu', CPU_UTILIZATION_PANEL_SQL, 'cpu_samples')}
  UNION ALL
  {_duck_legend('memory', MEMORY_UTILIZATION_PANEL_SQL, 'node_memory_samples')}
  UNION ALL
  SELECT 'pod_memory' AS panel, namespace || '/' || pod AS series, value AS last_value,
         CAST(NULL AS DOUBLE) AS mean_value
  FROM ({TOP_POD_MEMORY_PANEL_SQL}))
SELECT panel, series, last_value, mean_value,
       CASE WHEN panel = 'pod_memory' THEN
              CASE WHEN last_value >= 600 THEN 'red' WHEN last_value >= 300 THEN 'orange'
                   ELSE 'green' END
            ELSE CASE WHEN last_value >= 90 THEN 'red' WHEN last_value >= 70 THEN 'orange'
                      ELSE 'green' END END AS band
FROM legend
"""

CPU_RATE_EXTRAPOLATED_SQL = """
WITH s AS (SELECT DISTINCT instance, cpu, mode, epoch_us(ts) AS us, value FROM cpu_samples
           WHERE NOT isnan(value) AND mode = 'idle'),
g AS (SELECT DISTINCT instance, cpu, mode, (us // 30000000 + k) * 30000000 AS t
      FROM s, range(0, 11) r(k)),
w AS (SELECT g.instance, g.cpu, g.mode, g.t, s.us, s.value FROM g JOIN s
      ON s.instance = g.instance AND s.cpu = g.cpu AND s.mode = g.mode
      AND s.us > g.t - 300000000 AND s.us <= g.t),
p AS (SELECT *, lag(value) OVER (PARTITION BY instance, cpu, mode, t ORDER BY us) AS pv FROM w),
a AS (SELECT instance, cpu, mode, t, count(*) AS n,
             sum(CASE WHEN pv IS NULL THEN 0 WHEN value < pv THEN value ELSE value - pv END) AS inc,
             (max(us) - min(us)) / 1e6 AS sampled, arg_min(value, us) AS first_v,
             (min(us) - (t - 300000000)) / 1e6 AS to_start0, (t - max(us)) / 1e6 AS to_end
      FROM p GROUP BY instance, cpu, mode, t HAVING count(*) >= 2),
e AS (SELECT *, sampled / (n - 1) AS avg_gap,
             CASE WHEN inc > 0 AND first_v >= 0 AND sampled * (first_v / inc) < to_start0
                  THEN sampled * (first_v / inc) ELSE to_start0 END AS to_start FROM a),
r AS (SELECT instance, t, inc * ((sampled
               + CASE WHEN to_start < avg_gap * 1.1 THEN to_start ELSE avg_gap / 2 END
               + CASE WHEN to_end < avg_gap * 1.1 THEN to_end ELSE avg_gap / 2 END) / sampled)
             / 300.0 AS rate FROM e)
SELECT instance, make_timestamp(t) AS t, 100 * (1 - avg(rate)) AS value FROM r GROUP BY instance, t
"""
