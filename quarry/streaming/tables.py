"""Tables written one micro-batch at a time.

Every micro-batch writes its rows into its own ``batch_id=<n>`` partition,
replacing whatever an earlier attempt of the same batch left there, so a
replay after a failure is idempotent.  A *latest-wins* table keeps, for each
key, the row of the newest batch; a row whose ``present`` flag is false is a
deletion marker for that key.  ``compact`` folds the batches written so far
into a snapshot, so readers need not read every batch of a long-running
stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

BATCH = "batch_id"
DAY = "day"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there; other storage errors are raised."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def day_of(ts: str) -> Column:
    """Days since 1970 in UTC, whatever the session's time zone."""
    return F.expr(f"unix_micros({ts}) div 86400000000").cast("int")


def write_days(df: DataFrame, table: str, batch_id: int) -> None:
    """Write rows with a ``day`` under ``day=<d>/batch_id=<n>``, replacing an earlier attempt.

    A batch without rows writes nothing."""
    if not df.isEmpty():
        (df.withColumn(BATCH, F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(DAY, BATCH).parquet(table))


def read_days(spark: SparkSession, table: str, schema: StructType, days: Sequence[int],
              before: int) -> DataFrame | None:
    """Rows of the given days from batches before ``before``; other days are not listed."""
    paths = [p for p in (f"{table}/{DAY}={d}" for d in days) if exists(spark, p)]
    if not paths:
        return None
    return (spark.read.schema(StructType([*schema.fields, StructField(BATCH, IntegerType())]))
            .option("basePath", table).parquet(*paths).filter(F.col(BATCH) < before))


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write ``df`` as partition ``batch_id`` of ``table``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{table}/{BATCH}={batch_id}")


def read_batches(spark: SparkSession, table: str, schema: StructType | None = None,
                 before: int | None = None) -> DataFrame | None:
    """All partitions of ``table`` (optionally only batches before ``before``).

    Returns None when nothing has been written yet.  A writer that may have
    stopped during its very first write must pass ``schema``, partition columns
    included: such a table has a folder but no file to take the schema from.
    """
    if not exists(spark, table):
        return None
    df = (spark.read if schema is None else spark.read.schema(schema)).parquet(table)
    if before is not None:
        df = df.filter(F.col(BATCH) < F.lit(before))
    return df


def latest(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the row of the newest batch; deletion markers removed.

    A two-phase aggregate (``max_by`` over the batch id), so a key updated by
    many batches is combined on every task before the shuffle.
    """
    values = [c for c in df.columns if c not in (*keys, BATCH)]
    newest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH)).alias("_row"))
    out = newest.select(*keys, "_row.*")
    if "present" in values:
        out = out.filter(F.col("present")).drop("present")
    return out


SNAPSHOTS = "_compacted"


def _newest_snapshot(spark: SparkSession, table: str):
    if not exists(spark, f"{table}/{SNAPSHOTS}"):
        return None, None
    snaps = spark.read.parquet(f"{table}/{SNAPSHOTS}")
    through = snaps.agg(F.max("through")).first()[0]
    if through is None:
        return None, None
    return snaps.filter(F.col("through") == through).drop("through"), through


def read_current(spark: SparkSession, table: str) -> DataFrame | None:
    """The rows readers of a latest-wins table need: the newest snapshot
    written by ``compact`` plus the batches after it (or every batch)."""
    batches = read_batches(spark, table)
    snapshot, through = _newest_snapshot(spark, table)
    if snapshot is None:
        return batches
    if batches is None:
        return snapshot
    return snapshot.unionByName(batches.filter(F.col(BATCH) > F.lit(through)))


def compact(spark: SparkSession, table: str, keys: Sequence[str],
            whole_groups: bool = False) -> int | None:
    """Write the current content of a latest-wins table as a new snapshot.

    Per key the newest row is kept, deletion markers and batch ids included,
    so newer batches still win over it.  With ``whole_groups`` the keys name
    groups (such as one ranking per time) and all rows of each group's newest
    batch are kept.  The snapshot goes to a new folder under
    ``<table>/_compacted`` (hidden from readers of the batch partitions);
    nothing is deleted.  Returns the last batch the snapshot covers.
    """
    current = read_current(spark, table)
    if current is None:
        return None
    through = current.agg(F.max(BATCH)).first()[0]
    if whole_groups:
        newest = current.groupBy(*keys).agg(F.max(BATCH).alias(BATCH))
        kept = current.join(newest, [*keys, BATCH])
    else:
        values = [c for c in current.columns if c not in (*keys, BATCH)]
        kept = (current.groupBy(*keys)
                .agg(F.max_by(F.struct(*values, BATCH), F.col(BATCH)).alias("_row"))
                .select(*keys, "_row.*"))
    kept.select(*current.columns).write.mode("overwrite").parquet(
        f"{table}/{SNAPSHOTS}/through={through}")
    return through
