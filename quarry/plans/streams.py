"""Streaming jobs run over a table folder until the data present has been
read, then answered from the tables they wrote.

Each job takes its source folder, where files named after the table arrive,
and keeps its checkpoint and output under the shared checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import scratch_path
from quarry.streaming import dashboard as D
from quarry.streaming import requests as R


def _paths(spark, name, ranking=False):
    base = scratch_path(spark, name)
    return D.PanelPaths(f"{base}/checkpoint", f"{base}/output",
                        f"{base}/ranking" if ranking else None)


def cpu_utilization_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The CPU panel kept current from a stream of CPU samples."""
    paths = _paths(spark, "cpu-panel")
    D.start_cpu_panel(spark, folder, paths).awaitTermination()
    return D.node_panel_table(spark, paths.output)


def memory_utilization_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The memory panel kept current from a stream of node memory samples."""
    paths = _paths(spark, "memory-panel")
    D.start_memory_panel(spark, folder, paths).awaitTermination()
    return D.node_panel_table(spark, paths.output)


def top_pod_memory_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The top-20 pod gauge, one ranking per 30-second evaluation time."""
    paths = _paths(spark, "pod-panel", ranking=True)
    D.start_pod_panel(spark, folder, paths).awaitTermination()
    return D.pod_ranking_table(spark, paths.ranking)


def live_dashboard_stream(spark: SparkSession, folder: str) -> DataFrame:
    """All three panels from one job: three checkpointed queries, one result."""
    cpu, mem, pod = (_paths(spark, "live-cpu"), _paths(spark, "live-memory"),
                     _paths(spark, "live-pods", ranking=True))
    running = [D.start_cpu_panel(spark, folder, cpu), D.start_memory_panel(spark, folder, mem),
               D.start_pod_panel(spark, folder, pod)]
    for q in running:
        q.awaitTermination()
    def node(name, p):
        return D.node_panel_table(spark, p.output).select(
            F.lit(name).alias("panel"), F.col("instance").alias("series"), "t", "value")

    pods = D.pod_ranking_table(spark, pod.ranking).select(
        F.lit("pod_memory").alias("panel"), F.concat_ws("/", "namespace", "pod").alias("series"),
        "t", "value")
    return node("cpu", cpu).unionByName(node("memory", mem)).unionByName(pods)


def request_log_dedup_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The request log ingested from a stream, one row per request."""
    base = scratch_path(spark, "request-ingest")
    R.start_request_ingest(spark, folder, f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return R.ingested_requests(spark, f"{base}/table")


def visit_counter_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The persistent visit counter kept from a stream of request-log rows."""
    base = scratch_path(spark, "visit-counter")
    R.start_visit_counter(spark, folder, f"{base}/visits", f"{base}/total",
                          f"{base}/checkpoint").awaitTermination()
    return R.visit_total(spark, f"{base}/total")
