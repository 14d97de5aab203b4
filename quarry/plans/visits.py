"""Visit counting and request rates over the request log.

A visit is a successful (status 200) request whose path, up to any ``?``, is
exactly the counter endpoint; routes are case-sensitive.  A request
re-delivered by the log shipper keeps its ``request_id``, so visits are
counted as distinct request ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

COUNTER_PATH = "/api/redis"


def is_visit(path: str = COUNTER_PATH) -> Column:
    return (F.col("status") == 200) & (F.substring_index(F.col("path"), "?", 1) == F.lit(path))


def visits(requests: DataFrame, path: str = COUNTER_PATH) -> DataFrame:
    """Request log rows that are visits to ``path``."""
    return requests.filter(is_visit(path))


def count_visits(requests: DataFrame, by: tuple[str, ...] = (), path: str = COUNTER_PATH
                 ) -> DataFrame:
    """Distinct visiting request ids, overall or per ``by`` columns.

    Distinct counting is planned as an aggregation on (keys, request_id)
    followed by a count per key, both partially combined before shuffles.
    """
    v = visits(requests, path)
    return v.groupBy(*by).agg(F.count_distinct("request_id").alias("visit_count"))


def request_rates(requests: DataFrame, by: tuple[str, ...] = ("status",), step_s: int = 30,
                  range_s: int = 300) -> DataFrame:
    """Requests per second per ``by`` group over ``(t - range, t]``, every ``step``.

    Copies of a request count once.  A request served at ``ts`` falls in the
    windows of exactly ``range / step`` grid times, starting at the first grid
    time at or after ``ts``; requests are therefore counted per group and
    first grid time first (a two-phase aggregate), and only those counts are
    expanded to the windows and summed.  Output ``by..., t, rate``.
    """
    step, windows = step_s * 1_000_000, range_s // step_s
    us = F.unix_micros(F.col("ts"))
    first = us + F.lit(step - 1) - F.pmod(us + F.lit(step - 1), F.lit(step))
    once = requests.dropDuplicates(["request_id"])
    buckets = once.groupBy(*by, first.alias("_first")).agg(F.count(F.lit(1)).alias("_n"))
    spread = buckets.select(*by, "_n", F.explode(F.sequence(
        F.col("_first"), F.col("_first") + F.lit((windows - 1) * step), F.lit(step))).alias("_t"))
    return (spread.groupBy(*by, "_t").agg((F.sum("_n") / F.lit(float(range_s))).alias("rate"))
            .select(*by, F.timestamp_micros("_t").alias("t"), "rate"))


def request_rate_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per second per HTTP status every 30 s over the previous five minutes."""
    return request_rates(read_table(spark, folder, "api_requests").select("request_id", "ts", "status"))


def visit_count_by_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Successful visits to the counter endpoint per minute of request time,
    and the running total of the counter at the end of each minute.

    The running total is a window over the per-minute counts (one row per
    minute of the log's span), not over requests.
    """
    requests = read_table(spark, folder, "api_requests")
    minute = F.date_trunc("minute", F.col("ts")).alias("minute")
    per_minute = (visits(requests).groupBy(minute)
                  .agg(F.count_distinct("request_id").alias("visits")))
    running = F.sum("visits").over(Window.orderBy("minute").rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    return per_minute.select("minute", "visits", running.alias("visit_count"))


def visit_count(spark: SparkSession, folder: str) -> DataFrame:
    """Batch total of successful visits to the counter endpoint."""
    return count_visits(read_table(spark, folder, "api_requests"))


def visit_count_by_pod(spark: SparkSession, folder: str) -> DataFrame:
    """Successful visits to the counter endpoint per serving pod (NULL is a group)."""
    return count_visits(read_table(spark, folder, "api_requests"), by=("pod",))


# --- results as DuckDB SQL over ``api_requests`` -------------------------------

_DUCK_VISIT = "status = 200 AND split_part(path, '?', 1) = '/api/redis'"

VISIT_COUNT_SQL = f"SELECT count(DISTINCT request_id) AS visit_count FROM api_requests WHERE {_DUCK_VISIT}"

VISIT_COUNT_BY_POD_SQL = f"""
SELECT pod, count(DISTINCT request_id) AS visit_count FROM api_requests WHERE {_DUCK_VISIT}
GROUP BY pod
"""

REQUEST_LOG_DEDUP_SQL = "SELECT DISTINCT ON (request_id) * FROM api_requests"

REQUEST_RATE_BY_STATUS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) status, epoch_us(ts) AS us FROM api_requests),
g AS (SELECT DISTINCT (us // 30000000 + k) * 30000000 AS t FROM r, range(0, 11) x(k))
SELECT r.status, make_timestamp(g.t) AS t, count(*) / 300.0 AS rate
FROM g JOIN r ON r.us > g.t - 300000000 AND r.us <= g.t
GROUP BY r.status, g.t
"""

VISIT_COUNT_BY_MINUTE_SQL = f"""
WITH m AS (SELECT date_trunc('minute', ts)::TIMESTAMP AS minute, count(DISTINCT request_id) AS visits
           FROM api_requests WHERE {_DUCK_VISIT} GROUP BY 1)
SELECT minute, visits, CAST(sum(visits) OVER (ORDER BY minute) AS BIGINT) AS visit_count FROM m
"""
