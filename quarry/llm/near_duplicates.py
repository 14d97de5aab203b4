"""Groups of near-duplicate documents, by b-bit MinHash and exact confirmation.

A document is its set of five-word shingles.  Documents with equal sets form a
class and are handled once.  Per class, 128 minima are hashed in bands; classes
that agree in a band share a bucket and are candidates.  The minima's four low
bits, packed into machine words, estimate the similarity of a candidate pair by
counting equal bits, corrected for chance; pairs that may reach the threshold
are confirmed on their full shingle sets.

Buckets are not expanded into all pairs.  First, each member is compared with
the smallest one, then with members that come first in a few random orders, and after
each step confirmed links are merged into components.  Only members of one
bucket that are still in different components meet each other in the last step,
so no link is lost and large groups of copies cost a few comparisons each.
Two exact bounds keep that step small among versions of one text.  Shingles that
are in one document only count against its similarity to all others.  And every
member is compared with the centre of its bucket, the one with the fewest such
shingles: what sets two members apart from the centre sets them apart from each
other, except for differences they may share, and they cannot share their own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrow_text import (SPACED_LOWER, mix, slices, split_words, window_hashes,
                                   window_starts)
from quarry.session import scratch_path

SHINGLE_WORDS = 5
MINIMA = 128
BAND_ROWS = 5
LOW_BITS = 4
#: How far below the threshold an estimate may lie: about six standard errors.
MARGIN = 0.2
#: The second step picks by this many random orders of all documents, so that the
#: buckets of one group agree on a few picks, and compares with the likeliest.
ORDERS, PICKS = 4, 6

#: 64 of the minima's bits per column, first by bit, then by minimum.
_LOW = [f"low_{k}" for k in range(LOW_BITS * MINIMA // 64)]
_SKETCH = ("doc_id long, n_shingles int, set_a long, set_b long, bands array<long>, "
           + ", ".join(f"{c} long" for c in _LOW))


def _multipliers() -> tuple[np.ndarray, np.ndarray]:
    """A fixed family of hash functions x -> a * x + b on 32 bits, a odd."""
    values = mix(mix(np.arange(1, 2 * MINIMA + 1, dtype=np.uint64)))
    a, b = (values >> np.uint64(32)).astype(np.uint32).reshape(2, MINIMA)
    return a | np.uint32(1), b


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's different shingles, ascending, and the borders between texts."""
    words = split_words(texts, SPACED_LOWER)
    hashes, counts = words.hashes(), words.counts()
    starts = window_starts(words.bounds, size)
    found = window_hashes(hashes, starts, size)
    borders = np.searchsorted(starts, words.bounds)
    sets = []
    for k, n in enumerate(counts.tolist()):
        if 0 < n < size:
            one = window_hashes(hashes, words.bounds[k:k + 1], n)
        else:
            one = np.sort(found[borders[k]:borders[k + 1]])
            one = one[np.concatenate([[True], one[1:] != one[:-1]])[:len(one)]]
        sets.append(one)
    return (np.concatenate(sets) if sets else found,
            np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)]))


def sketch_texts(texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
    """Set size, set hash, band keys and packed low bits of the minima of every text."""
    shingles, borders = shingle_sets(texts)
    sizes = np.diff(borders)
    full = sizes > 0
    starts = borders[:-1][full]
    minima = np.zeros((len(sizes), MINIMA), np.uint32)
    set_hash = np.zeros((2, len(sizes)), np.uint64)
    if len(starts):
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        for k, (a, b) in enumerate(zip(*_multipliers())):
            minima[full, k] = np.minimum.reduceat(short * a + b, starts)
        set_hash[0, full] = np.add.reduceat(mix(shingles), starts)
        set_hash[1, full] = np.add.reduceat(mix(shingles ^ np.uint64(0x5BD1E995)), starts)
    wide = mix(minima.astype(np.uint64) + np.arange(MINIMA, dtype=np.uint64) * np.uint64(1 << 32))
    n_bands = MINIMA // BAND_ROWS
    bands = np.zeros((len(sizes), n_bands), np.uint64)
    for row in range(BAND_ROWS):
        bands = mix(bands + wide[:, row:n_bands * BAND_ROWS:BAND_ROWS])
    low = [np.packbits((wide >> np.uint64(bit) & np.uint64(1)).astype(np.uint8), axis=1)
           .view(np.int64) for bit in range(LOW_BITS)]
    low = np.ascontiguousarray(np.concatenate(low, axis=1).T)
    return {"n_shingles": sizes.astype(np.int32), "set_a": set_hash[0].view(np.int64),
            "set_b": set_hash[1].view(np.int64),
            "bands": pa.ListArray.from_arrays(
                np.arange(len(sizes) + 1, dtype=np.int32) * n_bands,
                pa.array(bands.ravel().view(np.int64))),
            **dict(zip(_LOW, low))}


def estimated_similarity(a: str, b: str) -> Column:
    """Similarity of the sketches in structs ``a`` and ``b`` from their equal low bits."""
    unequal = [F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}")) for c in _LOW]
    words = MINIMA // 64
    differ = sum(F.bit_count(reduce(Column.bitwiseOR, unequal[k::words])) for k in range(words))
    chance = 0.5 ** LOW_BITS
    return (1 - differ / MINIMA - chance) / (1 - chance)


class _Scratch:
    """Tables of one run in the shared scratch folder; writing one cuts its lineage."""

    def __init__(self, spark):
        self.spark, self.folder, self.n = spark, scratch_path(spark, "near-duplicates"), 0

    def store(self, table: DataFrame) -> DataFrame:
        self.n += 1
        table.write.parquet(f"{self.folder}/{self.n}")
        return self.spark.read.schema(table.schema).parquet(f"{self.folder}/{self.n}")


def connected_components(links: DataFrame, store) -> DataFrame:
    """The smallest node that each linked node reaches: ``node, component``.

    ``links`` has pairs ``a, b``.  Every step first ties the larger neighbours of
    a node to its smallest one, then the smaller ones, until nothing changes;
    the number of steps grows with the logarithm of the longest chain.
    """
    def hook(links: DataFrame, larger: bool) -> DataFrame:
        both = links.union(links.select("b", "a")) if larger else links.select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select(
            F.col("a").alias("of"), F.least("a", "least").alias("least"))
        tied = both.join(least, both.a == least["of"])
        if larger:
            return tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        return (tied.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
                .where("a != b").distinct())

    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    before = None
    while True:
        links = store(hook(hook(links, larger=True), larger=False))
        after = state(links)
        if after == before or not after[0]:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())


def find_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Link documents whose sets share at least ``percent`` percent of their union.

    Returns ``doc_id``; ``n_shingles``, the size of its set; ``component_id``, the
    smallest ``doc_id`` reachable over links; ``kept``, true for that document.
    Words are runs of anything but ASCII white space, A-Z in lower case.  Texts
    of one to four words have one shingle; null and empty texts have none and
    are linked with nothing.  A null ``doc_id`` takes part as -2**63.  Repeated
    rows are in one component and equally kept.  Other columns are ignored.
    """
    scratch = _Scratch(docs.sparkSession)
    store = scratch.store
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-2 ** 63)).alias("doc_id"),
                       "text")

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"),
                                                  **sketch_texts(part.column("text"))})

    sketches = store(docs.mapInArrow(sketch, _SKETCH))
    low = F.struct(*_LOW).alias("low")
    classes = store(sketches.where("n_shingles > 0").groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"),
        F.first(low).alias("low")))
    members = classes.select(F.posexplode("bands").alias("band", "key"), "id")
    shared = members.groupBy("band", "key").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    members = store(members.join(shared.where("first < last").drop("last"), ["band", "key"]))

    sketch_of = classes.select("id", "n", "low")
    needed = F.greatest("x.n", "y.n") * percent <= F.least("x.n", "y.n") * 100
    likely = needed & (estimated_similarity("x.low", "y.low") >= percent / 100 - MARGIN)

    def promising(pairs: DataFrame) -> DataFrame:
        """Pairs ``a, b`` whose sizes and estimates allow a link, and the estimate."""
        x = sketch_of.select(F.col("id").alias("a"), F.struct("n", "low").alias("x"))
        y = sketch_of.select(F.col("id").alias("b"), F.struct("n", "low").alias("y"))
        return pairs.distinct().join(x, "a").join(y, "b").where(likely).select(
            "a", "b", estimated_similarity("x.low", "y.low").alias("similarity"))

    def shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                values, borders = shingle_sets(part.column("text"))
                yield pa.RecordBatch.from_pydict({
                    "id": part.column("doc_id"), "set": pa.ListArray.from_arrays(
                        borders.astype(np.int32), pa.array(values.view(np.int64)))})

    involved = members.select("id").distinct()
    sets = store(docs.join(involved, docs.doc_id == involved.id, "left_semi")
                 .mapInArrow(shingles, "id long, set array<long>").dropDuplicates(["id"]))

    def within(apart: Column, total: Column) -> Column:
        """Whether sets with ``total`` shingles, ``apart`` of them in one set only, are linked."""
        return (100 + percent) * apart <= (100 - percent) * total

    def compared(pairs: DataFrame) -> DataFrame:
        """Pairs ``a, b``, how many shingles only one of them has, and whether that links them."""
        x = sets.select(F.col("id").alias("a"), F.col("set").alias("x"))
        y = sets.select(F.col("id").alias("b"), F.col("set").alias("y"))
        total = F.size("x") + F.size("y")
        return (pairs.join(x, "a").join(y, "b")
                .select("a", "b", total.alias("total"),
                        (total - 2 * F.size(F.array_intersect("x", "y"))).alias("apart"))
                .select("a", "b", "apart", within(F.col("apart"), F.col("total")).alias("linked")))

    def confirmed(pairs: DataFrame) -> DataFrame:
        return compared(pairs).where("linked").select("a", "b")

    def labelled(members: DataFrame, components: DataFrame) -> DataFrame:
        """Members of buckets that hold more than one component."""
        known = components.withColumnRenamed("node", "id")
        members = (members.join(known, "id", "left")
                   .withColumn("component", F.coalesce("component", "id")))
        open_ = members.groupBy("band", "key").agg(
            F.min("component").alias("low"), F.max("component").alias("high"),
            F.min(F.struct(F.xxhash64("id", F.col("band") % ORDERS).alias("chance"), "id", "component")).alias("pick"))
        return members.join(open_.where("low < high").drop("low", "high"), ["band", "key"])

    # Step 1: everyone with the smallest member of the bucket.
    tried = store(promising(members.where("id != first").select(F.col("first").alias("a"),
                                                                F.col("id").alias("b")))
                  .select("a", "b"))
    links = store(confirmed(tried))
    components = connected_components(links, store)

    # A document cannot be linked when too many of its shingles are in no other open one.
    open_ = store(labelled(members.drop("first"), components))
    own = (sets.join(open_.select("id").distinct(), "id", "left_semi")
           .select("id", F.explode("set").alias("shingle"))
           .groupBy("shingle").agg(F.count("*").alias("documents"), F.min("id").alias("id"))
           .where("documents = 1").groupBy("id").agg(F.count("*").alias("own")))
    hopeful = store(sketch_of.join(open_.select("id").distinct(), "id").join(own, "id", "left")
                    .withColumn("own", F.coalesce("own", F.lit(0)))
                    .where(100 * (F.col("n") - F.col("own")) >= percent * F.col("n")))

    # Step 2: with the centre of the bucket, and with members that come first in
    # other orders, the likeliest few.
    members = open_.select("band", "key", "id").join(hopeful.select("id", "own"), "id")
    centres = members.groupBy("band", "key").agg(F.min(F.struct("own", "id")).id.alias("centre"))
    open_ = store(labelled(members.drop("own").join(centres, ["band", "key"]), components))
    picks = promising(open_.where("component != pick.component").select(
        F.col("id").alias("a"), F.col("pick.id").alias("b")))
    picks = picks.groupBy("a").agg(F.slice(F.sort_array(F.collect_list(
        F.struct("similarity", "b")), asc=False), 1, PICKS).alias("best"))
    more = (picks.select("a", F.explode("best.b").alias("b"))
            .union(open_.where("id != centre").select("id", "centre"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    more = store(compared(more))
    tried = tried.union(more.select("a", "b"))
    found = more.where("linked").select("a", "b")
    if not found.isEmpty():
        links = links.union(found)
        components = connected_components(links, store)
        open_ = store(labelled(open_.drop("component", "pick"), components))

    # Step 3: members of one bucket that are still apart, with each other.
    rest = (open_.where("id != centre")
            .select("band", "key", "id", "component", F.least("id", "centre").alias("a"),
                    F.greatest("id", "centre").alias("b"))
            .join(more.select("a", "b", F.col("apart").alias("away")), ["a", "b"])
            .join(hopeful, "id"))
    one = F.struct("id", "component", "n", "own", "away", "low")
    x, y = (rest.select("band", "key", one.alias(name)) for name in ("x", "y"))
    total = F.col("x.n") + F.col("y.n")
    # What is in no other document is not shared but counts for the union.
    possible = [100 * (F.col(f"{a}.n") - F.col(f"{a}.own"))
                >= percent * (F.col(f"{a}.n") + F.col(f"{b}.own")) for a, b in ("xy", "yx")]
    # Of b's differences from the centre, a can share all but b's own shingles.
    possible += [within(F.col(f"{a}.away") - F.col(f"{b}.away") + 2 * F.col(f"{b}.own"), total)
                 for a, b in ("xy", "yx")]
    pairs = (x.join(y, ["band", "key"])
             .where((F.col("x.id") < F.col("y.id")) & (F.col("x.component") != F.col("y.component"))
                    & reduce(Column.__and__, possible) & likely)
             .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct())
    found = store(confirmed(pairs.join(tried, ["a", "b"], "left_anti")))
    if not found.isEmpty():
        components = connected_components(links.union(found), store)

    groups = classes.select("set_a", "set_b", "id").join(
        components, F.col("id") == F.col("node"), "left").select(
        "set_a", "set_b", F.coalesce("component", "id").alias("component_id"))
    alone = sketches.where("n_shingles = 0").select("doc_id", "n_shingles",
                                                    F.col("doc_id").alias("component_id"))
    return (sketches.where("n_shingles > 0").select("doc_id", "n_shingles", "set_a", "set_b")
            .join(groups, ["set_a", "set_b"]).select("doc_id", "n_shingles", "component_id")
            .union(alone)
            .select("doc_id", F.col("n_shingles").cast("long"), "component_id",
                    (F.col("doc_id") == F.col("component_id")).alias("kept")))


def drop_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One document of every group of near-duplicates, with the columns of ``docs``."""
    kept = find_near_duplicates(docs, percent).where("kept").select(F.col("doc_id").alias("_kept"))
    own = F.coalesce(docs.doc_id.cast("long"), F.lit(-2 ** 63))
    return docs.join(kept, own == kept["_kept"], "left_semi")
