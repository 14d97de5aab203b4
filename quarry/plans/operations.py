"""Reports for the people who run the cluster: overload, health of the back end,
demand for replicas, container restarts and availability of nodes.

They combine the dashboard's panels with the request log.  All grid times are
multiples of 30 s, or of five minutes where a report says so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import metrics as M
from quarry.plans import metrics as panels
from quarry.sources.tables import read_table

#: Bands of the node panels.
ORANGE, RED = 70, 90
BACKEND_NAMESPACE = "default"
#: CPU that every back-end pod requests, and the autoscaler's settings.
REQUESTED_CPU, TARGET_PERCENT, LEAST_REPLICAS, MOST_REPLICAS = 0.1, 60, 1, 4
#: What the containers of the application request and may use: CPU seconds per second, MiB.
WORKLOADS = {"backend": {"cpu": (0.1, 0.5), "memory": (128.0, 512.0)},
             "frontend": {"cpu": (0.05, 0.2), "memory": (64.0, 256.0)},
             "redis": {"cpu": (0.1, 0.5), "memory": (128.0, 512.0)}}


def overload_episodes(panel: DataFrame, name: str) -> DataFrame:
    """Unbroken spells of a node panel (``instance, t_us, value``) in the orange or red band."""
    high = panel.filter((F.col("value") >= ORANGE) & ~F.isnan("value"))
    return (M.unbroken_runs(high, ["instance"], panels.STEP_S).groupBy("instance", "run")
            .agg(F.min("t_us").alias("from_us"), F.max("t_us").alias("to_us"),
                 F.count(F.lit(1)).alias("points"), F.max("value").alias("peak"))
            .select(F.lit(name).alias("panel"), "instance", F.timestamp_micros("from_us").alias("from_t"),
                    F.timestamp_micros("to_us").alias("to_t"), "points", "peak",
                    M.threshold_band("peak", ORANGE, RED).alias("band")))


def node_overload_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """When nodes were overloaded: unbroken spells of CPU or memory use of 70 % or more, with their peak."""
    cpu = panels.cpu_panel(read_table(spark, folder, "cpu_samples"))
    memory = panels.memory_panel(read_table(spark, folder, "node_memory_samples"))
    return overload_episodes(cpu, "cpu").unionByName(overload_episodes(memory, "memory"))


def request_health(requests: DataFrame, step_s: int = 300) -> DataFrame:
    """Per pod and ``t``: requests in the ``step_s`` seconds up to ``t``, failures, latency.

    Output ``pod, t_us, requests, failures, latency_p95_ms``.  Copies of a request count once.
    """
    once = (requests.filter(F.col("pod").isNotNull())
            .select("request_id", "pod", "status", "latency_ms", M.grid_time_after("ts", step_s).alias("t_us"))
            .dropDuplicates(["request_id"]))
    keys = ["pod", "t_us"]
    counts = once.groupBy(*keys).agg(F.count(F.lit(1)).alias("requests"),
                                     F.count_if(F.col("status") >= 500).alias("failures"))
    slow = M.exact_percentile(once, keys, "latency_ms", 95)
    return counts.join(slow.withColumnRenamed("latency_ms", "latency_p95_ms"), keys, "left")


def backend_pod_health(spark: SparkSession, folder: str, step_s: int = 300) -> DataFrame:
    """Per back-end pod and five minutes: requests, failures and latency beside CPU and memory.

    CPU and memory are only computed for the grid times of the report.
    """
    def of_backend(table):
        series = panels.real_containers(panels.container_series(read_table(spark, folder, table)))
        return series.filter(F.col("namespace") == BACKEND_NAMESPACE)

    keys = ["pod", "t_us"]
    cpu = M.counter_rate(of_backend("container_cpu_samples"), panels.CONTAINER_SERIES, panels.RANGE_S, step_s)
    memory = M.instant_vector(of_backend("container_memory_samples"), panels.CONTAINER_SERIES, step_s,
                              panels.RANGE_S)
    health = (request_health(read_table(spark, folder, "api_requests"), step_s)
              .join(M.aggregate_by(cpu, ["pod"], "sum", "rate", "cpu"), keys, "left")
              .join(M.aggregate_by(memory, ["pod"], "sum", "value", "bytes"), keys, "left"))
    return M.with_time(health).select("pod", "t", "requests", "failures", "latency_p95_ms", "cpu",
                                      (F.col("bytes") / F.lit(float(M.MIB))).alias("memory_mib"))


def backend_replica_demand(spark: SparkSession, folder: str) -> DataFrame:
    """How many back-end replicas the autoscaler's target would have asked for, every 30 seconds.

    Quotients within 1e-9 of a whole number count as that number.
    """
    pods = panels.pod_cpu_utilization_panel(spark, folder).filter(
        (F.col("namespace") == BACKEND_NAMESPACE) & F.col("pod").startswith("backend-"))
    total = pods.groupBy("t").agg(F.count(F.lit(1)).alias("pods"), F.sum("value").alias("cpu"))
    percent = F.lit(100.0) * F.col("cpu") / (F.lit(REQUESTED_CPU) * F.col("pods"))
    wanted = F.col("pods") * F.col("utilization") / F.lit(TARGET_PERCENT)
    whole = F.when(F.abs(wanted - F.round(wanted)) <= 1e-9, F.round(wanted)).otherwise(F.ceil(wanted))
    return (total.withColumn("utilization", percent).withColumn("whole", whole)
            .select("t", "pods", "cpu", "utilization",
                    F.least(F.greatest("whole", F.lit(LEAST_REPLICAS)), F.lit(MOST_REPLICAS)).cast("int")
                    .alias("wanted_replicas"), (F.col("whole") > MOST_REPLICAS).alias("capped")))


def workload_resource_review(spark: SparkSession, folder: str) -> DataFrame:
    """What back end, front end and store really use, against the CPU and memory they request and may use.

    CPU is the rate over five minutes, memory the newest value within them, both
    for every container series every 30 seconds.
    """
    def containers(table):
        samples = M.normalize_labels(read_table(spark, folder, table), panels.CONTAINER_LABELS)
        return M.dedupe(samples.filter(F.col("container").isin(*WORKLOADS) & (F.col("pod") != "")
                                       & (F.col("namespace") == BACKEND_NAMESPACE)), panels.CONTAINER_SERIES)

    limits = F.create_map(*[F.lit(x) for name, resources in WORKLOADS.items()
                            for resource, (low, high) in resources.items()
                            for x in (f"{name} {resource}", [low, high])])
    cpu = M.counter_rate(containers("container_cpu_samples"), panels.CONTAINER_SERIES)
    memory = M.instant_vector(containers("container_memory_samples"), panels.CONTAINER_SERIES)
    used = cpu.select("container", F.lit("cpu").alias("resource"), F.col("rate").alias("value")).unionByName(
        memory.select("container", F.lit("memory").alias("resource"), (F.col("value") / M.MIB).alias("value")))
    limit = limits[F.concat_ws(" ", "container", "resource")]
    return M.usage_review(used.withColumns({"low": limit[0], "high": limit[1]}),
                          ["container", "resource"], "value", "low", "high")


def container_restart_report(spark: SparkSession, folder: str, before_s: int = 300) -> DataFrame:
    """Every container restart, and the memory in use in the five minutes before it.

    A restart shows as a CPU counter that falls.  Restarts and memory samples of
    a series are merged in time order, so each restart looks back over the
    samples just before it and no samples are paired.
    """
    series = list(panels.CONTAINER_SERIES)

    def of_containers(table):
        return panels.real_containers(panels.container_series(read_table(spark, folder, table)))

    number = F.row_number().over(Window.partitionBy(*series).orderBy("cur_us"))
    restarts = M.counter_pairs(of_containers("container_cpu_samples"), series).filter("reset").select(
        *series, F.col("cur_us").alias("us"), F.col("prev_us").alias("last_seen_us"),
        number.alias("restart_no"))
    memory = of_containers("container_memory_samples").filter(~F.isnan("value")).join(
        restarts.select(*series).distinct(), series, "left_semi")
    rows = restarts.unionByName(memory.select(*series, F.unix_micros("ts").alias("us"), "value"),
                                allowMissingColumns=True)
    recent = (Window.partitionBy(*series).orderBy("us").rangeBetween(-before_s * M.US + 1, -1))
    mib = F.lit(float(M.MIB))
    return (rows.withColumns({"newest": F.max_by("value", F.when(F.col("value").isNotNull(), F.col("us")))
                              .over(recent), "peak": F.max("value").over(recent)})
            .filter(F.col("restart_no").isNotNull())
            .select(*series, F.timestamp_micros("us").alias("restarted_at"),
                    F.timestamp_micros("last_seen_us").alias("last_seen"), "restart_no",
                    (F.col("newest") / mib).alias("memory_mib"), (F.col("peak") / mib).alias("peak_mib")))


def node_availability(cpu: DataFrame, interval_s: int = 30) -> DataFrame:
    """Reboots, time down and time unobserved per node, from its CPU counters.

    A scrape at which any counter fell is a reboot.  A gap before a reboot is
    time down; any other gap is time in which the node ran on unobserved.
    """
    samples = M.dedupe(cpu, panels.CPU_SERIES)
    reboots = (M.counter_pairs(samples, panels.CPU_SERIES).filter("reset")
               .select("instance", F.col("cur_us").alias("us"), F.lit(True).alias("reboot")))
    scrapes = (samples.select("instance", F.unix_micros("ts").alias("us"), F.lit(False).alias("reboot"))
               .unionByName(reboots).groupBy("instance", "us").agg(F.bool_or("reboot").alias("reboot")))
    gap = F.col("us") - F.lag("us").over(Window.partitionBy("instance").orderBy("us"))
    lost = F.when(gap * 2 > 3 * interval_s * M.US, gap - interval_s * M.US).otherwise(0)
    span = (F.max("us") - F.min("us")) / F.lit(M.US)

    def seconds(where: Column) -> Column:
        return F.coalesce(F.sum(F.when(where, F.col("lost"))), F.lit(0)) / F.lit(M.US)

    return (scrapes.withColumn("lost", lost).groupBy("instance")
            .agg(F.timestamp_micros(F.min("us")).alias("first_seen"),
                 F.timestamp_micros(F.max("us")).alias("last_seen"),
                 F.count_if("reboot").alias("reboots"),
                 F.timestamp_micros(F.max(F.when(F.col("reboot"), F.col("us")))).alias("last_reboot"),
                 seconds(F.col("reboot")).alias("down_seconds"),
                 seconds(~F.col("reboot")).alias("unobserved_seconds"), span.alias("span"))
            .withColumn("availability", F.when(F.col("span") > 0, 1 - F.col("down_seconds") / F.col("span"))
                        .otherwise(F.lit(1.0))).drop("span"))


def node_availability_report(spark: SparkSession, folder: str) -> DataFrame:
    """Availability of each worker node: reboots, time down and time unobserved."""
    return node_availability(read_table(spark, folder, "worker_cpu_samples"))


# --- results as DuckDB SQL -----------------------------------------------------

NODE_OVERLOAD_EPISODES_SQL = f"""
WITH p AS (SELECT 'cpu' AS panel, * FROM ({panels.CPU_UTILIZATION_PANEL_SQL})
           UNION ALL SELECT 'memory' AS panel, * FROM ({panels.MEMORY_UTILIZATION_PANEL_SQL})),
h AS (SELECT * FROM p WHERE value >= 70 AND NOT isnan(value)),
b AS (SELECT h.*, NOT EXISTS (SELECT 1 FROM h o WHERE o.panel = h.panel AND o.instance = h.instance
                              AND o.t = h.t - INTERVAL 30 SECOND) AS begins FROM h),
e AS (SELECT *, sum(begins::INT) OVER (PARTITION BY panel, instance ORDER BY t) AS episode FROM b)
SELECT panel, instance, min(t) AS from_t, max(t) AS to_t, count(*) AS points, max(value) AS peak,
       CASE WHEN max(value) >= 90 THEN 'red' ELSE 'orange' END AS band
FROM e GROUP BY panel, instance, episode
"""

BACKEND_POD_HEALTH_SQL = f"""
WITH {panels._DUCK_POD_CPU}, {panels._DUCK_CONTAINERS},
r AS (SELECT DISTINCT ON (request_id) pod, status, latency_ms,
             (epoch_us(ts) + 299999999) // 300000000 * 300000000 AS t
      FROM api_requests WHERE pod IS NOT NULL),
h AS (SELECT pod, t, count(*) AS requests, count(*) FILTER (WHERE status >= 500) AS failures,
             quantile_disc(latency_ms, 0.95) FILTER (WHERE NOT isnan(latency_ms)) AS latency_p95_ms
      FROM r GROUP BY pod, t),
n AS (SELECT c.namespace, c.pod, c.container, c.instance, g.t, arg_max(c.value, c.us) AS value
      FROM (SELECT DISTINCT t FROM h) g JOIN c ON c.us > g.t - 300000000 AND c.us <= g.t
      WHERE c.container <> '' AND c.namespace = 'default' GROUP BY ALL),
m AS (SELECT pod, t, sum(value) / 1048576 AS memory_mib FROM n WHERE NOT isnan(value) GROUP BY pod, t)
SELECT h.pod, make_timestamp(h.t) AS t, requests, failures, latency_p95_ms, p.value AS cpu, memory_mib
FROM h LEFT JOIN pod_cpu p ON p.namespace = 'default' AND p.pod = h.pod AND p.t = h.t
LEFT JOIN m ON m.pod = h.pod AND m.t = h.t
"""

BACKEND_REPLICA_DEMAND_SQL = f"""
WITH {panels._DUCK_POD_CPU},
s AS (SELECT t, count(*) AS pods, sum(value) AS cpu FROM pod_cpu
      WHERE namespace = 'default' AND starts_with(pod, 'backend-') GROUP BY t),
w AS (SELECT *, 100 * cpu / (0.1 * pods) AS utilization FROM s),
c AS (SELECT *, ceil(pods * utilization / 60 - 1e-9) AS whole FROM w)
SELECT make_timestamp(t) AS t, pods, cpu, utilization,
       CAST(least(greatest(whole, 1), 4) AS INTEGER) AS wanted_replicas, whole > 4 AS capped FROM c
"""

WORKLOAD_RESOURCE_REVIEW_SQL = f"""
WITH {panels._DUCK_POD_CPU},
{panels._DUCK_CONTAINERS.strip()},
s AS (SELECT * FROM c WHERE namespace = 'default' AND pod <> '' AND container IN ('backend', 'frontend', 'redis')),
g AS (SELECT DISTINCT pod, container, instance, (us // 30000000 + k) * 30000000 AS t FROM s, range(0, 11) r(k)),
m AS (SELECT g.pod, g.container, g.instance, g.t, arg_max(s.value, s.us) / 1048576 AS value
      FROM g JOIN s ON s.pod = g.pod AND s.container = g.container AND s.instance = g.instance
      AND s.us > g.t - 300000000 AND s.us <= g.t GROUP BY ALL),
u AS (SELECT container, 'cpu' AS resource, rate AS value FROM cr
      WHERE namespace = 'default' AND container IN ('backend', 'frontend', 'redis')
      UNION ALL SELECT container, 'memory', value FROM m WHERE NOT isnan(value)),
l AS (SELECT *, CASE WHEN container = 'frontend' THEN 0.5 ELSE 1.0 END AS part,
             row_number() OVER (PARTITION BY container, resource ORDER BY value) AS place,
             count(*) OVER (PARTITION BY container, resource) AS n FROM u),
r AS (SELECT *, CAST(CASE resource WHEN 'cpu' THEN 0.1 ELSE 128 END * part AS DOUBLE) AS requested,
             CAST(CASE WHEN resource = 'memory' THEN 512 * part WHEN container = 'frontend' THEN 0.2
                  ELSE 0.5 END AS DOUBLE) AS allowed FROM l)
SELECT container, resource, requested, allowed, count(*) AS points,
       min(value) FILTER (WHERE place * 100 >= n * 95) AS p95, max(value) AS peak,
       count(*) FILTER (WHERE value > requested) / count(*) AS above_request,
       count(*) FILTER (WHERE value > allowed) / count(*) AS above_limit
FROM r GROUP BY ALL
"""

CONTAINER_RESTART_REPORT_SQL = f"""
WITH {panels._DUCK_CONTAINERS},
s AS (SELECT DISTINCT coalesce(namespace, '') AS namespace, coalesce(pod, '') AS pod,
             coalesce(container, '') AS container, instance, epoch_us(ts) AS us, value
      FROM container_cpu_samples WHERE coalesce(container, '') <> '' AND coalesce(pod, '') <> ''
        AND {panels.NOT_NAN}),
p AS (SELECT *, lag(value) OVER w AS pv, lag(us) OVER w AS pus FROM s
      WINDOW w AS (PARTITION BY namespace, pod, container, instance ORDER BY us)),
r AS (SELECT *, row_number() OVER (PARTITION BY namespace, pod, container, instance ORDER BY us) AS no
      FROM p WHERE value < pv)
SELECT r.namespace, r.pod, r.container, r.instance, make_timestamp(r.us) AS restarted_at,
       make_timestamp(any_value(r.pus)) AS last_seen, CAST(any_value(r.no) AS INTEGER) AS restart_no,
       arg_max(c.value, c.us) / 1048576 AS memory_mib, max(c.value) / 1048576 AS peak_mib
FROM r LEFT JOIN c ON c.namespace = r.namespace AND c.pod = r.pod AND c.container = r.container
     AND c.instance = r.instance AND c.us > r.us - 300000000 AND c.us < r.us AND NOT isnan(c.value)
GROUP BY r.namespace, r.pod, r.container, r.instance, r.us
"""

NODE_AVAILABILITY_REPORT_SQL = f"""
WITH s AS (SELECT DISTINCT instance, cpu, mode, epoch_us(ts) AS us, value FROM worker_cpu_samples),
f AS (SELECT DISTINCT instance, us FROM (
        SELECT *, lag(value) OVER (PARTITION BY instance, cpu, mode ORDER BY us) AS pv
        FROM s WHERE {panels.NOT_NAN}) WHERE value < pv),
t AS (SELECT d.instance, d.us, f.us IS NOT NULL AS reboot,
             d.us - lag(d.us) OVER (PARTITION BY d.instance ORDER BY d.us) AS gap
      FROM (SELECT DISTINCT instance, us FROM s) d LEFT JOIN f USING (instance, us)),
g AS (SELECT *, CASE WHEN gap > 45000000 THEN (gap - 30000000) / 1e6 ELSE 0 END AS lost FROM t)
SELECT instance, make_timestamp(min(us)) AS first_seen, make_timestamp(max(us)) AS last_seen,
       count(*) FILTER (WHERE reboot) AS reboots,
       make_timestamp(max(us) FILTER (WHERE reboot)) AS last_reboot,
       coalesce(sum(lost) FILTER (WHERE reboot), 0) AS down_seconds,
       coalesce(sum(lost) FILTER (WHERE NOT reboot), 0) AS unobserved_seconds,
       CASE WHEN max(us) = min(us) THEN 1.0
            ELSE 1 - coalesce(sum(lost) FILTER (WHERE reboot), 0) / ((max(us) - min(us)) / 1e6) END
         AS availability
FROM g GROUP BY instance
"""
