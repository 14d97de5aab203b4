"""The items most alike by the traits they share, found without pairing all holders of a trait.

Items with the same traits are one set.  Two sets that share a rare trait are
paired through it: a rare trait has few holders.  All other pairs share common
traits only.  For these, every combination of a set's common traits keeps the few
smallest sets that have all of them: whatever has exactly these traits in common with a
set is less like it than any smaller set that has them, too.  So the work grows with the number of sets and not with its square,
even if a trait is held by a third of all items.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A trait that more sets hold is common.
RARE = 50
#: Sets with more common traits have too many combinations; they are paired through each trait.
MOST_COMBINED = 10


def _combinations(values: Column) -> Column:
    """All non-empty selections from an array, each in the array's order."""
    none = F.array(F.array().cast("array<bigint>"))
    every = F.aggregate(values, none, lambda found, value: F.concat(
        found, F.transform(found, lambda one: F.concat(one, F.array(value)))))
    return F.filter(every, lambda one: F.size(one) > 0)


def most_alike(items: DataFrame, store: Callable[[DataFrame], DataFrame], k: int = 10,
               rare: int = RARE, most_combined: int = MOST_COMBINED) -> DataFrame:
    """For every item the ``k`` others with the largest likeness above 0.

    ``items`` has ``id`` (unique), ``traits`` (an array of different strings) and
    ``rank`` (any type that sorts; smaller wins among equally alike items, then the
    smaller ``id``).  Likeness is the number of shared traits over the number of
    traits of either.  Items without traits, or NULL ones, give no rows.  ``store``
    writes an intermediate table and reads it again.  Output ``id, position,
    related_id, likeness``; neither ``rare`` nor ``most_combined`` changes it.
    """
    items = items.where(F.size("traits") > 0).withColumn("traits", F.array_sort("traits"))
    one = F.struct("rank", "id")
    place = F.row_number().over(Window.partitionBy("traits").orderBy("rank", "id"))
    sets = store(items.withColumn("place", place).where(F.col("place") <= k + 1)
                 .groupBy("traits").agg(F.array_sort(F.collect_list(one)).alias("best"))
                 .withColumn("set", F.col("best")[0]["id"]))

    held = sets.select("set", F.explode("traits").alias("name"))
    # Numbers stand for the traits from here on: they take less room than names.
    traits = store(held.groupBy("name").agg((F.count(F.lit(1)) > rare).alias("common"))
                   .withColumn("trait", F.monotonically_increasing_id()))
    held = store(held.join(traits, "name").select("set", "trait", "common"))
    common = (held.where("common").groupBy("set").agg(F.array_sort(F.collect_list("trait")).alias("common")))
    wide = held.join(common.where(F.size("common") > most_combined), "set", "left_semi")

    sizes = sets.select("set", F.size("traits").alias("size"), F.col("best")[0].alias("first"))
    few_common = store(common.where(F.size("common") <= most_combined).join(sizes, "set")
                       .select("size", "first", "common"))
    # Made anew for each use, as the combinations are many times larger than the sets.
    combined = few_common.select("size", "first", F.explode(_combinations(F.col("common"))).alias("shared"))
    order = Window.partitionBy("shared").orderBy("size", "first")
    leaders = (combined.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
               .select("shared", F.col("size").alias("their_size"), F.col("first").alias("theirs")))
    # Two sets are at least as much alike as any combination they share shows, so the
    # same holds here: what comes after k + 1 others cannot be among the best.
    n = F.size("shared")
    shown = (combined.join(leaders, "shared").where("first.id <> theirs.id")
             .groupBy(F.col("first.id").alias("set"), "theirs")
             .agg(F.max(n / (F.col("size") + F.col("their_size") - n)).alias("shown"))
             .withColumn("other", F.col("theirs.id")))
    by_shown = Window.partitionBy("set").orderBy(F.desc("shown"), "theirs")
    hopeful = shown.withColumn("place", F.row_number().over(by_shown)).where(F.col("place") <= k + 1)

    def through_trait(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.select("set", "trait").join(
            right.select(F.col("set").alias("other"), "trait"), "trait").select("set", "other")

    few = held.where("NOT common")
    pairs = (hopeful.select("set", "other").union(sets.select("set", F.col("set").alias("other")))
             .union(through_trait(few, few)).union(through_trait(wide, held))
             .union(through_trait(held, wide)).distinct())

    others = sets.select(F.col("set").alias("other"), F.col("traits").alias("theirs"), "best")
    shared = F.size(F.array_intersect("traits", "theirs"))
    likeness = shared / (F.size("traits") + F.size("theirs") - shared)
    found = (pairs.join(sets.select("set", "traits"), "set").join(others, "other")
             .select("set", likeness.alias("likeness"), F.explode("best").alias("item")))
    by_likeness = Window.partitionBy("set").orderBy(F.desc("likeness"), "item")
    top = (found.withColumn("place", F.row_number().over(by_likeness)).where(F.col("place") <= k + 1)
           .groupBy("set").agg(F.array_sort(F.collect_list(F.struct("place", "item.id", "likeness"))).alias("top")))

    related = F.slice(F.filter("top", lambda other: other["id"] != F.col("id")), 1, k)
    return (items.select("id", "traits").join(sets.select("traits", "set"), "traits").join(top, "set")
            .select("id", F.posexplode(related).alias("position", "other"))
            .select("id", (F.col("position") + 1).alias("position"), F.col("other.id").alias("related_id"),
                    F.col("other.likeness").alias("likeness")))
