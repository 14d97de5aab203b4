"""Shared beginnings of conversations as a prefix trie.

Conversations that begin with the same turns can share the work done on them.
Sorted by their turns, conversations with a common beginning lie side by side,
and the number of turns that neighbours share (the longest common prefix)
describes the whole trie.  Neighbours are joined with union-find, the longest
common prefixes first: every join of two groups is a branch of the trie.

Each sorted partition builds its own forest.  Only the nodes on its two edges
can go on in the next partition; their partial sums are merged by a hash of
their turns, and everything below them is final at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir, scratch_path

#: Characters of the hash of one turn.
TURN = 32
#: Conversation ids that are written together when a node spans partitions.
IDS_PER_PIECE = 1000

_FOREST = ("part int, depth int, conv_id long, parent_conv_id long, n_convs long, n_children long, "
           "n_leaves long, shared_bytes long, bytes_before long, ends_sha256 string, node string, "
           "parent string, piece long, ends string")
_COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
            "saved_tokens", "ends_sha256")


def shared_turns(a: str, b: str) -> int:
    """How many turns two sorted conversations have in common at the start."""
    low, high = 0, min(len(a), len(b)) // TURN
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle * TURN] == b[:middle * TURN] else (low, middle - 1)
    return low


@dataclass
class Forest:
    """Branches and ends of a trie; node ``i`` covers the rows ``first[i]`` to ``last[i]``."""
    depth: np.ndarray
    first: np.ndarray
    last: np.ndarray
    least: np.ndarray              # the smallest conversation id of the node
    parent: np.ndarray             # -1 for the topmost node
    children: np.ndarray


def join_neighbours(ids: np.ndarray, lengths: np.ndarray, shared: np.ndarray) -> Forest:
    """Build the trie of sorted conversations of ``lengths`` turns.

    ``shared[i]`` is what row ``i`` has in common with the row before it.
    """
    n = len(ids)
    depth, first, last = lengths.tolist(), list(range(n)), list(range(n))
    least, parent, children = ids.tolist(), [-1] * n, [0] * n
    same = list(range(n))                          # the node that a node became part of
    above, top = list(range(n)), list(range(n))    # union-find over rows; topmost node of a group

    def find(row: int) -> int:
        while above[row] != row:
            above[row] = above[above[row]]
            row = above[row]
        return row

    for row in (np.argsort(-shared[1:], kind="stable") + 1).tolist():
        left, right, common = find(row - 1), find(row), int(shared[row])
        a, b = top[left], top[right]
        if depth[a] == depth[b] == common:
            node = same[b] = a
            children[a] += children[b]
        elif depth[a] == common:
            node = parent[b] = a
            children[a] += 1
        elif depth[b] == common:
            node = parent[a] = b
            children[b] += 1
        else:
            node = parent[a] = parent[b] = len(depth)
            for values, value in ((depth, common), (first, 0), (last, 0), (least, 0), (parent, -1),
                                  (children, 2), (same, node)):
                values.append(value)
        first[node], last[node], least[node] = first[a], last[b], min(least[a], least[b])
        above[right], top[left] = left, node
    same, parent = np.array(same, np.int64), np.array(parent, np.int64)
    kept = np.flatnonzero(same == np.arange(len(same)))
    place = np.full(len(same) + 1, -1)
    place[kept] = np.arange(len(kept))             # the last place answers for parent -1
    parent = np.where(parent[kept] < 0, -1, place[same[parent[kept]]])
    return Forest(*(np.array(v, np.int64)[kept] for v in (depth, first, last, least)), parent,
                  np.array(children, np.int64)[kept])


def edge_nodes(key: str, deepest: int) -> np.ndarray:
    """Names of the nodes from the root to depth ``deepest`` on the path of a conversation."""
    names, name = [], b""
    for depth in range(deepest + 1):
        if depth:
            name = hashlib.md5(name + key[(depth - 1) * TURN:depth * TURN].encode()).digest()
        names.append(name.hex() or "root")
    return np.array(names, object)


def partition_nodes(keys: list[str], ids: np.ndarray, sizes: np.ndarray, before: int, after: int
                    ) -> dict[str, np.ndarray]:
    """All trie nodes of one sorted partition, with ``before`` and ``after`` turns in common
    with the neighbouring partitions (-1 without one).

    ``sizes`` has the bytes of every turn, conversation by conversation.  Nodes
    that may go on in a neighbour have a ``node`` name and partial sums.
    """
    n = len(keys)
    lengths = np.fromiter((len(k) // TURN for k in keys), np.int64, n)
    shared = np.array([before] + [shared_turns(a, b) for a, b in zip(keys, keys[1:])])
    start = np.cumsum(lengths) - lengths
    total = np.concatenate([[0], np.cumsum(sizes)])

    def bytes_until(row, depth):
        return total[start[row] + depth] - total[start[row]]

    forest = join_neighbours(ids, lengths, shared)
    # A node stands for the chain of single children above it, too.
    above = np.where(forest.parent < 0, -1, forest.depth[forest.parent])
    count = forest.depth - above
    node = np.repeat(np.arange(len(count)), count)
    depth = forest.depth[node] - (np.cumsum(count)[node] - 1 - np.arange(len(node)))
    first, last = forest.first[node], forest.last[node]
    parent = np.where(depth - 1 > above[node], node, forest.parent[node])
    on_top, on_end = edge_nodes(keys[0], before), edge_nodes(keys[-1], after)

    def name(which: np.ndarray, depth: np.ndarray) -> np.ndarray:
        names = np.full(len(which), None, object)
        for names_there, there in (
                (on_end, (forest.last[which] == n - 1) & (depth <= after)),
                (on_top, (forest.first[which] == 0) & (depth <= before))):
            there &= (which >= 0) & (depth >= 0)
            names[there] = names_there[depth[there]]
        return names

    names = name(node, depth)
    from_before = (first == 0) & (depth <= before)
    in_common = np.concatenate([[0], np.cumsum(bytes_until(np.arange(n), np.maximum(shared, 0)))])
    following = np.append(shared[1:], after)
    leaves = np.concatenate([[0], np.cumsum(following < lengths)])
    return {
        "depth": depth, "conv_id": forest.least[node], "n_convs": last - first + 1,
        "parent_conv_id": np.where(depth > 0, forest.least[parent], 0),
        "n_children": (np.where(depth == forest.depth[node], forest.children[node], 1)
                       - (from_before & (before > depth))),
        "n_leaves": leaves[last + 1] - leaves[first],
        "shared_bytes": in_common[last + 1] - in_common[np.where(from_before, first, first + 1)],
        "bytes_before": bytes_until(first, np.maximum(depth - 1, 0)),
        "node": names, "parent": name(parent, depth - 1),
        # Conversations that end at a node come first in it.
        "n_ends": np.where(lengths[first] == depth, _equal_from(lengths, shared)[first], 0),
        "first": first}


def _equal_from(lengths: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """For every row how many rows from it on are equal."""
    n = len(lengths)
    new = np.append((shared[1:] != lengths[1:]) | (lengths[1:] != lengths[:-1]), True)
    ends = np.flatnonzero(new)
    return ends[np.searchsorted(ends, np.arange(n))] - np.arange(n) + 1


def digest_ids(ids: Iterable[int]) -> str:
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def _build(edges: dict[int, tuple[int, int]]):
    """The forest of every partition as Arrow batches."""
    schema = pa.schema([(name, {"int": pa.int32(), "long": pa.int64(), "string": pa.string()}[kind])
                        for name, kind in (c.split() for c in _FOREST.split(", "))])

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if len(b)]
        if not rows:
            return
        part, table = TaskContext.get().partitionId(), pa.Table.from_batches(rows).combine_chunks()
        ids = table["conv_id"].to_numpy()
        nodes = partition_nodes(table["key"].to_pylist(), ids,
                                table["sizes"].combine_chunks().flatten().to_numpy(), *edges[part])
        first, n_ends = nodes.pop("first"), nodes.pop("n_ends")
        whole = np.equal(nodes["node"], None)
        digests = np.where(whole, digest_ids([]), None)
        for i in np.flatnonzero(whole & (n_ends > 0)):
            digests[i] = digest_ids(ids[first[i]:first[i] + n_ends[i]].tolist())
        size = len(first)
        nodes |= {"part": np.full(size, part), "ends_sha256": digests}
        out = [pa.array(nodes[f.name], f.type, mask=nodes["depth"] == 0 if f.name == "parent_conv_id"
                        else None) if f.name in nodes else pa.nulls(size, f.type) for f in schema]
        for at in range(0, size, 100_000):
            yield pa.RecordBatch.from_arrays([c.slice(at, 100_000) for c in out], schema=schema)
        for i in np.flatnonzero(~whole & (n_ends > 0)):
            for at in range(0, n_ends[i], IDS_PER_PIECE):
                ends = ids[first[i] + at:first[i] + min(at + IDS_PER_PIECE, n_ends[i])]
                yield pa.RecordBatch.from_pylist([{
                    "part": part, "node": nodes["node"][i], "piece": at,
                    "ends": ",".join(map(str, ends.tolist()))}], schema)

    return build


def _digest_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of ids that come piece by piece, node after node."""
    current, digest = None, None
    for batch in batches:
        for node, ends in zip(batch["node"].to_pylist(), batch["ends"].to_pylist()):
            if node != current:
                if current is not None:
                    yield pa.RecordBatch.from_pydict({"of": [current], "digest": [digest.hexdigest()]})
                current, digest = node, hashlib.sha256(ends.encode())
            else:
                digest.update(b"," + ends.encode())
    if current is not None:
        yield pa.RecordBatch.from_pydict({"of": [current], "digest": [digest.hexdigest()]})


def _partition_edges(rows: DataFrame) -> dict[int, tuple[int, int]]:
    """How many turns every partition shares with the one before and the one after it."""
    def ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for batch in batches:
            if len(batch):
                last = batch["key"][-1].as_py()
                first = batch["key"][0].as_py() if first is None else first
        if first is not None:
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "first": [first], "last": [last]})

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({
                "part": batch["part"], "shared": pa.array(
                    [-1 if b is None else shared_turns(a, b) for a, b in zip(
                        batch["first"].to_pylist(), batch["before"].to_pylist())], pa.int32())})

    before = F.lag("last").over(Window.orderBy("part")).alias("before")    # one row per partition
    shared = (rows.select("key").mapInArrow(ends, "part int, first string, last string")
              .select("part", "first", before).mapInArrow(compare, "part int, shared int").collect())
    shared = sorted((row.part, row.shared) for row in shared)
    after = [s for _, s in shared[1:]] + [-1]
    return {part: (s, a) for (part, s), a in zip(shared, after)}


def gather_turns(turns: DataFrame) -> DataFrame:
    """Rows of ``conv_id, turn, role, text`` as one row per conversation: ``conv_id, turns``.

    Turns are in ascending order of ``turn``, null first, then role and text.
    Null roles and texts are empty; repeated rows are repeated turns.
    """
    turn = F.struct(F.col("turn").isNotNull().alias("later"), "turn",
                    F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.array_sort(F.collect_list(turn))
    return turns.groupBy("conv_id").agg(F.transform(
        ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def build_trie(conversations: DataFrame) -> DataFrame:
    """One row per different beginning of conversations, the empty one included.

    ``conversations`` has ``conv_id`` and ``turns``, an array of ``role`` and ``text``;
    ``gather_turns`` makes it from rows of turns.  Columns: ``conv_id``, the
    smallest that begins so; ``depth``, the number of turns; ``parent_conv_id``
    of the beginning with one turn less; ``n_convs`` that begin so;
    ``n_children``; ``n_leaves``, complete conversations below that no other one
    continues; ``saved_tokens``, bytes of text below and at the node that need
    not be handled again for later conversations; ``ends_sha256`` over the
    comma-joined ids of the conversations that end here.

    Null turns, roles and texts are empty.  A conversation without ``conv_id`` is
    left out, since no node could name it.  Repeated rows count as several
    conversations.  Without conversations there are no nodes.
    """
    spark = conversations.sparkSession
    ensure_checkpoint_dir(spark)

    def written(turn):
        role, text = (F.coalesce(turn[name], F.lit("")) for name in ("role", "text"))
        return F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))

    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    # The checkpoint fixes the partitions, which the following jobs refer to by number.
    rows = (conversations.where("conv_id is not null")
            .select(F.col("conv_id").cast("long"),
                    F.array_join(F.transform(turns, written), "").alias("key"),
                    F.transform(turns, lambda t: F.coalesce(F.octet_length(t["text"]), F.lit(0))
                                .cast("long")).alias("sizes"))
            .repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").checkpoint())
    path = scratch_path(spark, "trie")
    rows.mapInArrow(_build(_partition_edges(rows)), _FOREST).write.parquet(path)
    forest = spark.read.parquet(path)

    inner = forest.where("node is null")
    partial = forest.where("node is not null and piece is null")
    digests = (forest.where("piece is not null").select("node", "part", "piece", "ends")
               .repartition("node").sortWithinPartitions("node", "part", "piece")
               .mapInArrow(_digest_pieces, "of string, digest string"))
    merged = partial.groupBy("node").agg(
        F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "shared_bytes")],
        F.max("bytes_before").alias("bytes_before"), F.max("parent").alias("parent"))
    above = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    spanning = (merged.join(above, "parent", "left").join(digests, F.col("node") == F.col("of"), "left")
                .withColumn("ends_sha256", F.coalesce("digest", F.lit(digest_ids([])))))
    # Each partition has its own rows of the nodes above, so the many children of one
    # node, such as the root, are not joined in one task.
    below = (inner.where("parent is not null").drop("parent_conv_id")
             .join(partial.select("part", F.col("node").alias("parent")).join(above, "parent"),
                   ["part", "parent"]))
    saved = F.col("shared_bytes") - (F.col("n_convs") - 1) * F.col("bytes_before")
    parts = [df.withColumn("saved_tokens", saved).select(*_COLUMNS)
             for df in (inner.where("parent is null"), below, spanning)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
