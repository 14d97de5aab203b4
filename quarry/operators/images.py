"""Digit image preparation, validation and statistics.

Pixels are ``array<int>`` of 784 values (row-major 28x28).  Per-pixel work
is done with higher-order array functions inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir

MEAN, STD = 0.1307, 0.3081
PIXELS = 784


def normalize_pixels(df: DataFrame, mean: float = MEAN, std: float = STD,
                     col: str = "pixels", out: str = "values") -> DataFrame:
    """Replace ``pixels`` by ``values``: ``(p / 255 - mean) / std`` as doubles."""
    expr = F.transform(F.col(col), lambda p: (p.cast("double") / F.lit(255.0) - F.lit(mean))
                       / F.lit(std))
    cols = [expr.alias(out) if c == col else F.col(c) for c in df.columns]
    return df.select(*cols)


def take_first(df: DataFrame, n: int = 0, order: str = "image_id") -> DataFrame:
    """The first ``n`` rows by ``order`` (not a random sample); ``n <= 0`` keeps all.

    Planned as a per-task top-``n`` followed by a final merge, no global sort.
    """
    if n <= 0:
        return df
    return df.orderBy(order).limit(n)


def validate_images(df: DataFrame) -> DataFrame:
    """``image_id, reason`` for every row failing a check (first failure only).

    Checks in order: picture shape, pixel range, label range, split value,
    repeated id.  Rows per id are counted with a two-phase aggregate and
    joined back, so an id repeated very many times is counted on every task
    and its rows can be split across tasks by adaptive skew-join handling.
    """
    px = F.col("pixels")
    bad_shape = px.isNull() | (F.size(px) != PIXELS)
    bad_pixel = F.exists(px, lambda p: p.isNull() | (p < 0) | (p > 255))
    label = F.col("label")
    bad_label = label.isNull() | (label < 0) | (label > 9)
    bad_split = F.col("split").isNull() | ~F.col("split").isin("train", "test")
    copies = df.groupBy("image_id").agg(F.count(F.lit(1)).alias("_copies"))
    reason = (F.when(bad_shape, F.lit("pixels_shape"))
              .when(bad_pixel, F.lit("pixel_range"))
              .when(bad_label, F.lit("label_range"))
              .when(bad_split, F.lit("split_value")))
    # NULL ids are never equal to each other, so they join to no count.
    # Pictures are judged before the join, which then moves only ids and reasons.
    return (df.select("image_id", reason.alias("reason")).join(copies, "image_id", "left")
            .select("image_id", F.coalesce("reason", F.when(F.col("_copies") > 1, F.lit("duplicate_id")))
                    .alias("reason"))
            .filter(F.col("reason").isNotNull()))


def label_distribution(df: DataFrame) -> DataFrame:
    """Per (split, label): ``images`` and their ``share`` of the split.

    Counts are aggregated first; the split totals are a window over that small
    result (one row per split and label).
    """
    counts = df.groupBy("split", "label").agg(F.count(F.lit(1)).alias("images"))
    total = F.sum("images").over(Window.partitionBy("split"))
    return counts.withColumn("share", F.col("images") / total)


def pixel_mean_std(df: DataFrame) -> DataFrame:
    """Mean and population standard deviation of ``pixel / 255`` over all images.

    Per-image sums are taken inside each row, so the aggregation sees one row
    per image, not one per pixel.
    """
    scaled = F.transform(F.col("pixels"), lambda p: p.cast("double") / F.lit(255.0))
    per_image = df.select(
        F.size("pixels").cast("bigint").alias("n"),
        F.aggregate(scaled, F.lit(0.0), lambda acc, v: acc + v).alias("s"),
        F.aggregate(scaled, F.lit(0.0), lambda acc, v: acc + v * v).alias("ss"))
    agg = per_image.agg(F.count(F.lit(1)).alias("images"), F.sum("n").alias("pixel_values"),
                        F.sum("s").alias("s"), F.sum("ss").alias("ss"))
    n = F.col("pixel_values")
    mean = F.col("s") / n
    var = F.greatest(F.col("ss") / n - mean * mean, F.lit(0.0))
    return agg.select(F.col("images"), F.coalesce(n, F.lit(0)).cast("bigint").alias("pixel_values"),
                      F.when(n > 0, mean).alias("mean"), F.when(n > 0, F.sqrt(var)).alias("std"))


def assign_batches(df: DataFrame, world_size: int, batch_size: int = 128, seed: int = 2026,
                   epoch: int = 1, id_col: str = "image_id") -> DataFrame:
    """Deal one epoch of rows into ``world_size`` equal shards of mini-batches.

    Rows are shuffled by a hash of (seed, epoch, id): the same parameters give
    the same order, another epoch another order.  The global position in that
    order comes from range partitioning plus per-partition offsets, never a
    single-partition window.  Like a distributed sampler that keeps the last
    partial batch, the shuffled list is padded to a multiple of the world size
    by repeating its first rows; position ``pos`` goes to rank
    ``pos % world_size`` at ``pos // world_size`` within the shard, and
    ``step = position // batch_size``.  Adds ``rank, position, step``.
    """
    ensure_checkpoint_dir(df.sparkSession)
    key = F.xxhash64(F.lit(seed), F.lit(epoch), F.col(id_col)).alias("_h")
    ordered = (df.select("*", key)
               .repartitionByRange("_h", id_col)
               .sortWithinPartitions("_h", id_col)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id())
               .checkpoint())
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded, broadcastable table of offsets.
    offsets = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n"))
                            .alias("_off"))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    per_rank = -(-total // world_size)
    padding = per_rank * world_size - total
    pos = (F.col("_off") + F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33))
    placed = ordered.join(F.broadcast(offsets), "_pid").withColumn("_pos", pos)
    padded = placed.filter(F.col("_pos") < padding).withColumn("_pos", F.col("_pos") + total)
    allpos = placed.unionByName(padded)
    out = (allpos.withColumn("rank", (F.col("_pos") % world_size).cast("int"))
           .withColumn("position", (F.col("_pos") / world_size).cast("int"))
           .withColumn("step", (F.col("position") / batch_size).cast("int")))
    return out.drop("_h", "_pid", "_mid", "_off", "_pos")
