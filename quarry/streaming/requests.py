"""Request-log streams: de-duplicated ingestion and the persistent visit counter.

The log shipper may deliver a request more than once, far apart in the
stream.  Each micro-batch is merged into a table keyed by ``request_id``:
copies inside the batch collapse, and ids already stored are removed with an
anti-join.  Copies share ``ts``, so the anti-join reads only the stored days
and times of the batch, and only partitions of earlier batches, which
keeps a replayed batch from seeing its own earlier output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from quarry.plans.visits import is_visit
from quarry.sources.schemas import API_REQUESTS
from quarry.sources.tables import stream_table
from quarry.sources.versions import VersionedTable
from quarry.streaming import tables

_STORED = StructType([*API_REQUESTS.fields, StructField(tables.DAY, IntegerType()),
                      StructField(tables.BATCH, IntegerType())])
_STORED_VISITS = StructType([f for f in _STORED.fields
                             if f.name in ("request_id", "ts", tables.DAY, tables.BATCH)])
TOTAL_SCHEMA = "visit_count bigint"


def merge_new(spark: SparkSession, batch: DataFrame, table: str, batch_id: int) -> DataFrame:
    """Rows of ``batch`` whose ``request_id`` is not yet in ``table``, one per id.

    Copies share ``ts``, so only the days of the batch are looked up, and in
    them only its time range, in microseconds so that no time zone matters.
    """
    fresh = batch.dropDuplicates(["request_id"]).withColumn(tables.DAY, tables.day_of("ts"))
    days = [row[0] for row in fresh.select(tables.DAY).distinct().collect()]
    low, high = fresh.agg(F.min(F.unix_micros("ts")), F.max(F.unix_micros("ts"))).first()
    stored = tables.read_days(spark, table, fresh.schema, days, before=batch_id)
    if stored is None or low is None:
        return fresh
    seen = stored.filter(F.col("ts").between(F.timestamp_micros(F.lit(low)),
                                             F.timestamp_micros(F.lit(high)))).select("request_id")
    return fresh.join(seen, "request_id", "left_anti")


def start_request_ingest(spark: SparkSession, source: str, table: str, checkpoint: str,
                         files_per_trigger: int | None = None, trigger_once: bool = True):
    """Ingest the request log into ``table``, one row per request."""
    def handle(batch, batch_id):
        # Sorted by time within each file, so later merges that look up a
        # time range skip most row groups by their statistics.
        fresh = merge_new(spark, batch, table, batch_id).sortWithinPartitions("ts")
        tables.write_days(fresh, table, batch_id)
    writer = (stream_table(spark, source, "api_requests", files_per_trigger).writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(handle))
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


def start_visit_counter(spark: SparkSession, source: str, visits_table: str, total_table: str,
                        checkpoint: str, files_per_trigger: int | None = None,
                        trigger_once: bool = True):
    """Keep the running total of distinct visiting requests in ``total_table``.

    Visit ids are merged into ``visits_table`` as in ``start_request_ingest``.
    After every micro-batch ``total_table`` is replaced in one step by one row
    with the current total, so readers see the old or the new total at any
    moment.  The total of earlier batches is kept in memory and, after a restart,
    counted from ``visits_table``, so a replayed batch comes out the same, wherever
    the run before it stopped.
    """
    last = {}
    published = VersionedTable(spark, total_table, keep=10)

    def total_before(batch_id: int) -> int:
        if last.get("batch") == batch_id - 1:
            return last["total"]
        stored = tables.read_batches(spark, visits_table, _STORED_VISITS, before=batch_id)
        return 0 if stored is None else stored.count()

    def handle(batch, batch_id):
        visits = batch.filter(is_visit()).select("request_id", "ts")
        fresh = merge_new(spark, visits, visits_table, batch_id).sortWithinPartitions("ts").persist()
        total = total_before(batch_id) + fresh.count()
        tables.write_days(fresh, visits_table, batch_id)
        fresh.unpersist()
        published.replace(spark.createDataFrame([(total,)], TOTAL_SCHEMA))
        last.update(batch=batch_id, total=total)
    writer = (stream_table(spark, source, "api_requests", files_per_trigger).writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(handle))
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


def ingested_requests(spark: SparkSession, table: str) -> DataFrame:
    stored = tables.read_batches(spark, table, _STORED)
    if stored is None:
        return spark.createDataFrame([], API_REQUESTS)
    return stored.select(*API_REQUESTS.fieldNames())


def visit_total(spark: SparkSession, total_table: str) -> DataFrame:
    """The current total; 0 before the first micro-batch."""
    total = VersionedTable(spark, total_table).read()
    return spark.createDataFrame([(0,)], TOTAL_SCHEMA) if total is None else total
