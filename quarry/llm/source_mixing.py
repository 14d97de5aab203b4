"""Mixing sources to target weights, in exact shares, over output shards.

Every source is cut into blocks of documents by a hash of their ids.  A source
whose target exceeds its size is drawn several times; the last draw ends where
the target is reached.  The number of block draws per source is then divided
among the output shards by a splitting tree: each node sends a random half of
its draws to either side, so the counts per source follow a multivariate
hypergeometric law and add up exactly.  Shards take their quotas from each
source's blocks in a random order, no draw twice, and shuffle what they got.
All choices are hashes of ids and the seed, so reruns agree.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import scratch_path

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: No source or document is used more often than this.
MOST_COPIES = 3
#: Words of an output shard, and of a block of all sources together, on average.
WORDS_PER_SHARD, WORDS_PER_BLOCK = 20_000_000, 2_000_000
WORDS = r"[^\x20\x09-\x0D]+"


def text_size(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def order_key(seed: int) -> Column:
    """A document's place in the random order of its source."""
    return F.xxhash64(F.lit(seed), F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)))


def block_of(place: Column, seed: int, blocks: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed + 1), place), F.lit(blocks)).cast("int")


def parts_for(words: int, words_per_part: int, least: int) -> int:
    """A power of two, so that a part has at most ``words_per_part`` words."""
    return max(least, 1 << max(0, -(-words // words_per_part) - 1).bit_length())


@dataclass(frozen=True)
class Mix:
    """Sizes of the documents, what is taken of each block, and the numbers of both kinds of parts."""
    sizes: DataFrame
    plan: DataFrame
    shards: int
    blocks: int


def source_targets(sources: DataFrame, weights=WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` to one row per source (``source, source_size``).

    The words of all sources together are shared by weight; a target stops at
    ``most`` times its source and the excess goes to the others by weight.
    That is one common level of words per unit of weight, found by going
    through the sources in the order in which they reach their limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))),
                          (F.row_number().over(by_name) - 1) % len(weights) + 1)
    everything = Window.partitionBy()
    by_limit = Window.orderBy("reach", F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (sources.withColumn("weight", weight)
            .withColumn("limit", F.lit(float(most)) * F.col("source_size"))
            .withColumn("reach", F.col("limit") / F.col("weight"))
            .withColumn("level", (F.sum(F.col("source_size").cast("double")).over(everything)
                                  - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
                        / F.sum("weight").over(after))
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("reach"),
                                              F.struct("reach", "level"))).over(everything)["level"])
            .select("source", "source_size",
                    F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))
                    .alias("target")))


def split_draws(draws: DataFrame, shards: int, seed: int) -> DataFrame:
    """Divide block draws (``source, block, copy``) among ``shards`` (a power of two).

    Going down the tree, half of a node's tickets, drawn at random, go left.
    The tickets of a shard are its quotas; each is then exchanged for the next
    block draw of its source in a random order of the source's draws."""
    by_chance = [F.xxhash64(F.lit(seed + 2), "source", "block", "copy"), "source", "block", "copy"]
    slot = F.row_number().over(Window.partitionBy("source").orderBy(*by_chance))
    draws = draws.withColumn("slot", slot)
    tickets = draws.select("source", "slot", F.lit(0).alias("shard"))
    for level in range((shards - 1).bit_length()):
        node = Window.partitionBy("shard")
        chance = node.orderBy(F.xxhash64(F.lit(seed + 3 + level), "source", "slot"), "source", "slot")
        right = F.row_number().over(chance) * 2 > F.count("*").over(node) + level % 2
        tickets = tickets.withColumn("shard", F.col("shard") * 2 + right.cast("int"))
    quota_order = Window.partitionBy("source").orderBy("shard", "slot")
    quotas = tickets.select(F.col("source").alias("of"), "shard",
                            F.row_number().over(quota_order).alias("place"))
    return draws.join(quotas, draws.source.eqNullSafe(quotas.of)
                      & (draws.slot == quotas.place)).drop("of", "place", "slot")


def plan_mix(docs: DataFrame, weights=WEIGHTS, most: int = MOST_COPIES, shards: int | None = None,
             blocks: int | None = None, seed: int = 2026) -> Mix:
    """Decide how often and where every block of documents is used.

    ``shards`` (a power of two) and ``blocks`` per source follow from the number of
    words unless given, so that the work on each stays bounded.
    Returns the documents' sizes (``doc_id, source, size, place, block``) and
    the plan: for every source and block ``source_size``, ``target`` and
    ``draws``, an array of the shard of each draw and, for the draw that
    reaches the target, the last ``place`` it includes.

    Null texts have size 0; a null source is one of its own, last in order.
    Rows that share a ``doc_id`` and source are drawn together.  Sources without
    words are not drawn; an empty table gives an empty plan.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "mix")
    docs.select(F.col("doc_id").cast("long"), "source", text_size(F.col("text")).alias("size"),
                order_key(seed).alias("place")).write.parquet(f"{path}/sizes")
    sizes = spark.read.parquet(f"{path}/sizes")
    words = sizes.agg(F.sum("size")).first()[0] or 0
    shards = shards or parts_for(words, WORDS_PER_SHARD, 8)
    blocks = blocks or parts_for(words, WORDS_PER_BLOCK, 64)
    sizes = sizes.withColumn("block", block_of(F.col("place"), seed, blocks))

    held = sizes.groupBy("source", "block").agg(F.sum("size").alias("words"))
    targets = source_targets(held.groupBy("source").agg(F.sum("words").alias("source_size")),
                             weights, most).withColumnRenamed("source", "of")
    in_order = (Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed), "block"), "block")
                .rowsBetween(Window.unboundedPreceding, -1))
    whole = F.when(F.col("source_size") > 0,
                   F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    held = (held.join(targets, held.source.eqNullSafe(targets.of)).drop("of")
            .withColumn("whole", whole)
            .withColumn("left", F.col("target") - F.col("whole") * F.col("source_size")
                        - F.coalesce(F.sum("words").over(in_order), F.lit(0))))

    # The one block per source in which the target is reached is cut at a document.
    ends = held.where("left > 0 and left < words").select(
        F.col("source").alias("of"), F.col("block").alias("in"), "left")
    so_far = (Window.partitionBy("source", "block").orderBy("place")
              .rowsBetween(Window.unboundedPreceding, -1))
    cuts = (sizes.join(ends, sizes.source.eqNullSafe(ends.of) & (sizes.block == ends["in"]))
            .withColumn("before", F.coalesce(F.sum("size").over(so_far), F.lit(0)))
            .where(F.col("before") + F.col("size") / 2 <= F.col("left"))
            .groupBy("of", "in").agg(F.max("place").alias("until")))
    held = held.join(cuts, held.source.eqNullSafe(cuts.of) & (held.block == cuts["in"]),
                     "left").drop("of", "in")
    last = F.when((F.col("left") >= F.col("words")) & (F.col("left") > 0)
                  | F.col("until").isNotNull(), 1).otherwise(0)
    held = held.withColumn("copies", F.col("whole") + last)
    draws = held.where("copies > 0").select(
        "source", "block", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    dealt = (split_draws(draws, shards, seed).groupBy(F.col("source").alias("of"),
                                                      F.col("block").alias("in"))
             .agg(F.array_sort(F.collect_list(F.struct("copy", "shard"))).alias("dealt")))
    until = F.when(F.col("until").isNotNull(), F.struct(F.col("whole") + 1, F.col("until")))
    plan = (held.join(dealt, held.source.eqNullSafe(dealt.of) & (held.block == dealt["in"]), "left")
            .withColumn("until", until)
            .select("source", "block", "source_size", "target", F.transform(
                F.coalesce("dealt", F.array().cast("array<struct<copy:int,shard:int>>")),
                lambda d: F.struct(d["copy"].alias("copy"), d["shard"].alias("shard"), F.when(
                    d["copy"] == F.col("until.col1"), F.col("until.until")).alias("until")))
                .alias("draws")))
    plan.write.parquet(f"{path}/plan")
    return Mix(sizes, spark.read.parquet(f"{path}/plan"), shards, blocks)


def drawn_shards() -> Column:
    """The shards that take a document of a planned block at ``place``."""
    taken = F.filter("draws", lambda d: d["until"].isNull() | (F.col("place") <= d["until"]))
    return F.transform(taken, lambda d: d["shard"])


def with_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Join documents that have ``source``, ``block`` and ``place`` with their plan."""
    plan = plan.withColumnsRenamed({"source": "_source", "block": "_block"})
    return docs.join(plan, docs.source.eqNullSafe(plan["_source"])
                     & (docs.block == plan["_block"])).drop("_source", "_block")


def mixing_report(docs: DataFrame, **settings) -> DataFrame:
    """How much the mix takes of every document: ``doc_id, size, source_size, target, taken``."""
    mix = plan_mix(docs, **settings)
    return with_plan(mix.sizes, mix.plan).select(
        "doc_id", "size", "source_size", "target",
        (F.size(drawn_shards()) * F.col("size")).alias("taken"), "source")


def mix_sources(docs: DataFrame, seed: int = 2026, **settings) -> DataFrame:
    """The mixed corpus with the columns of ``docs``; repeated documents are repeated rows.

    Every output shard is one partition, its rows in random order.
    """
    mix = plan_mix(docs, seed=seed, **settings)
    names = docs.columns
    inner = [f"c{i}" for i in range(len(names))]        # clear of any column of the plan
    keyed = docs.select(*[F.col(f"`{n}`").alias(i) for n, i in zip(names, inner)],
                        "source", block_of(order_key(seed), seed, mix.blocks).alias("block"),
                        order_key(seed).alias("place"))
    mixed = with_plan(keyed, mix.plan).select(
        *inner, "place", F.posexplode(drawn_shards()).alias("copy", "shard"))
    return (mixed.repartitionById(mix.shards, "shard")
            .sortWithinPartitions("shard", F.xxhash64(F.lit(seed), "place", "copy"))
            .select(*[F.col(i).alias(n) for i, n in zip(inner, names)]))
