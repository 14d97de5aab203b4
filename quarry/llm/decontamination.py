"""Benchmark passages inside training documents, found with suffix arrays.

Training texts are handled in shards of a few megabytes.  The words of a shard
are ordered as a suffix array: all positions, sorted by the words that follow.
Every suffix of every benchmark item is looked up by binary search, which gives
all places where its next words occur verbatim.  How far each match goes on is
found by binary search in the sorted suffixes of the benchmark, so repeated
passages on either side are never paired.

The benchmark is indexed in blocks of bounded size in shared storage; a task
holds one block at a time, so the benchmark may be larger than a task's memory.
"""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrow_text import ALPHANUMERIC_LOWER, slices, split_words
from quarry.llm.token_files import open_file
from quarry.session import scratch_path

#: Characters of benchmark text in one block.
BLOCK_CHARS = 2_000_000

_MATCHES = ("doc_id long, n_words long, n_hit long, items array<string>, longest_match int, "
            "longest_at int")


@dataclass
class Windows:
    """Different runs of ``codes.shape[1]`` words and the items that have them."""
    codes: np.ndarray              # one row per window
    items: np.ndarray              # for every window the number of its set of items


class Suffixes:
    """Sorted suffixes of texts that end with a 0, to find the longest match of other words.

    ``ranks[k][i]`` orders the texts' runs of 2 ** k words by where they begin.
    """

    def __init__(self, codes: np.ndarray, longest: int):
        n = len(codes)
        self.ranks = [codes.astype(np.int32)]
        while 1 << (len(self.ranks) - 1) < longest:
            half, last = 1 << (len(self.ranks) - 1), self.ranks[-1].astype(np.int64)
            following = np.concatenate([last[half:], np.zeros(min(half, n), np.int64)])
            _, rank = np.unique(last * (n + last.max(initial=0) + 1) + following, return_inverse=True)
            self.ranks.append(rank.astype(np.int32) + 1)
        self.order = np.argsort(self.ranks[-1], kind="stable")

    def narrow(self, low: np.ndarray, high: np.ndarray, offset: np.ndarray | int, level: int,
               wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Within suffixes equal up to ``offset``, those that go on with the run ``wanted``."""
        rank, n = self.ranks[level], len(self.order)

        def bound(after: int) -> np.ndarray:
            left, right = low.copy(), high.copy()
            while (open_ := left < right).any():
                middle = np.minimum((left + right) // 2, n - 1)
                place = self.order[middle] + offset
                found = np.where(place < n, rank[np.minimum(place, n - 1)], 0)
                smaller = open_ & (found < wanted + after)
                left = np.where(smaller, middle + 1, left)
                right = np.where(open_ & ~smaller, middle, right)
            return left

        return bound(0), bound(1)

    def longest_matches(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """How many words from every start also follow each other in the texts.

        Codes that the texts do not have, and gaps, are -1."""
        n, runs = len(self.order), [codes]
        for level in range(len(self.ranks) - 1):
            half, last = 1 << level, runs[-1]
            following = np.concatenate([last[half:], np.full(min(half, len(last)), -1)])
            low, high = np.zeros(len(last), np.int64), np.full(len(last), n)
            low, high = self.narrow(low, high, 0, level, last)
            low, high = self.narrow(low, high, half, level, following)
            known = (low < high) & (last > 0) & (following > 0)
            runs.append(np.where(known, self.ranks[level + 1][self.order[np.minimum(low, n - 1)]], -1))
        length = np.zeros(len(starts), np.int64)
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), n)
        for level in range(len(self.ranks) - 1, -1, -1):
            place = starts + length
            wanted = np.where(place < len(codes), runs[level][np.minimum(place, len(codes) - 1)], -1)
            first, last = self.narrow(low, high, length, level, wanted)
            longer = (first < last) & (wanted > 0)
            low, high = np.where(longer, first, low), np.where(longer, last, high)
            length += longer << level
        return length


@dataclass
class BenchmarkBlock:
    vocabulary: pa.Array
    windows: list[Windows]
    item_sets: list[list[str]]
    suffixes: Suffixes


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of every range, end to end."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)


def benchmark_block(items: list[tuple[str, str]], size: int) -> BenchmarkBlock:
    """Index items ``(item_id, text)``; an item of fewer than ``size`` words is one window."""
    words = split_words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC_LOWER)
    same: dict[bytes, int] = {}
    ids: list[list[str]] = []
    chosen = []
    for k, (item_id, _) in enumerate(items):
        text = words.codes[words.bounds[k]:words.bounds[k + 1]]
        if len(text):
            number = same.setdefault(text.tobytes(), len(ids))
            if number == len(ids):
                ids.append([])
                chosen.append(text)
            ids[number].append(item_id)
    codes = np.concatenate(chosen) if chosen else np.zeros(0, np.int64)
    counts = np.array([len(text) for text in chosen], np.int64)
    starts = np.cumsum(counts) - counts
    text_of = np.repeat(np.arange(len(ids)), counts)
    # Most windows belong to one text; sets of several texts are stored once each.
    sets, several = [sorted(i) for i in ids], {}
    windows = []
    for length in range(1, size + 1):
        here = counts == length if length < size else counts >= size
        places = spread(starts[here], counts[here] - length + 1)
        if len(places):
            rows, inverse = np.unique(codes[places[:, None] + np.arange(length)], axis=0,
                                      return_inverse=True)
            pairs = np.unique(np.stack([inverse.ravel(), text_of[places]], axis=1), axis=0)
            bounds = np.searchsorted(pairs[:, 0], np.arange(len(rows) + 1))
            items = pairs[bounds[:-1], 1]
            for row in np.flatnonzero(np.diff(bounds) > 1):
                texts = pairs[bounds[row]:bounds[row + 1], 1]
                key = texts.tobytes()
                if key not in several:
                    several[key] = len(sets)
                    sets.append(sorted({i for text in texts.tolist() for i in ids[text]}))
                items[row] = several[key]
            windows.append(Windows(rows, items))
    separated = np.zeros(len(codes) + len(counts), np.int64)
    separated[np.arange(len(codes)) + text_of] = codes + 1
    return BenchmarkBlock(words.vocabulary, windows, sets, Suffixes(separated, counts.max(initial=1)))


def suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Positions ordered by at least the first ``depth`` codes from there on.

    The first sort packs as many codes as fit into 64 bits; then positions that
    are still tied are sorted by the rank of what follows, doubling the depth.
    """
    n = len(codes)
    bits = int(codes.max(initial=1)).bit_length()
    covered = max(1, min(depth, 63 // bits))
    padded = np.concatenate([codes, np.zeros(covered, np.int64)])
    keys = np.zeros(n, np.int64)
    for k in range(covered):
        keys = (keys << bits) | padded[k:k + n]
    order = np.argsort(keys)
    slots, keys = np.arange(n), keys[order]
    rank = np.zeros(n + 1, np.int64)               # the end of the text comes first
    group = np.zeros(n, np.int64)
    while True:
        first = np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)]
        group[slots] = np.maximum.accumulate(np.where(first, slots, 0))
        rank[order[slots]] = group[slots] + 1
        tied = ~first
        tied[:-1] |= ~first[1:]
        slots = slots[tied]
        if covered >= depth or not len(slots):
            return order
        at = order[slots]
        keys = group[slots] * (n + 1) + rank[np.minimum(at + covered, n)]
        again = np.argsort(keys)
        order[slots], keys = at[again], keys[again]
        covered *= 2


def find_windows(order: np.ndarray, codes: np.ndarray,
                 windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every window the range of the suffix array that begins with it."""
    padded = np.concatenate([codes, np.zeros(windows.shape[1], np.int64)])
    steps, rows = np.arange(windows.shape[1]), np.arange(len(windows))

    def bound(after: bool) -> np.ndarray:
        low, high = np.zeros(len(windows), np.int64), np.full(len(windows), len(order))
        while (open_ := low < high).any():
            middle = np.minimum((low + high) // 2, len(order) - 1)
            gap = padded[order[middle][:, None] + steps] - windows
            gap = gap[rows, (gap != 0).argmax(axis=1)]
            right = open_ & ((gap <= 0) if after else (gap < 0))
            low = np.where(right, middle + 1, low)
            high = np.where(open_ & ~right, middle, high)
        return low

    return bound(False), bound(True)


@lru_cache(maxsize=1)
def _load(path: str) -> BenchmarkBlock:
    with open_file(path) as f:
        return pickle.loads(f.read())


def match_texts(texts: pa.Array, blocks: Iterable[BenchmarkBlock], depth: int) -> dict:
    """Compare one shard of texts with all benchmark blocks."""
    words = split_words(texts, ALPHANUMERIC_LOWER)
    n = len(texts)
    # Codes from 1, and a 0 after every text, which no window has.
    place = np.arange(len(words.codes)) + words.documents()
    codes = np.zeros(len(words.codes) + n, np.int64)
    codes[place] = words.codes + 1
    document = np.repeat(np.arange(n), words.counts() + 1)
    order = suffix_array(codes, depth)
    change = np.zeros(len(codes) + 1, np.int64)
    items: list[set[str]] = [set() for _ in range(n)]
    longest, longest_at = np.zeros(n, np.int32), np.full(n, -1, np.int32)
    for block in blocks:
        local = pc.index_in(block.vocabulary, value_set=words.vocabulary)
        local = pc.fill_null(local, -1).to_numpy(zero_copy_only=False).astype(np.int64) + 1
        found, spans, covered = [], [], np.zeros(len(codes) + 1, np.int64)
        for group in block.windows:
            length = group.codes.shape[1]
            wanted = local[group.codes]
            known = np.flatnonzero(wanted.all(axis=1))
            if not len(known) or not len(order):
                continue
            low, high = find_windows(order, codes, wanted[known])
            at = order[spread(low, high - low)]
            covered += np.bincount(at, minlength=len(change))
            covered -= np.bincount(at + length, minlength=len(change))
            sets = group.items[np.repeat(known, high - low)]
            for doc, number in np.unique(np.stack([document[at], sets], axis=1), axis=0).tolist():
                items[doc].update(block.item_sets[number])
            found.append(at)
            spans.append(np.full(len(at), length))
        if not found or not len(at := np.concatenate(found)):
            continue
        change += covered
        # Matches lie within the words found; these are compared alone, with gaps between them.
        near = np.flatnonzero(np.cumsum(covered[:-1]) > 0)
        packed = np.arange(len(near)) + np.cumsum(np.diff(near, prepend=near[0] - 1) != 1)
        known = np.zeros(len(words.vocabulary) + 1, np.int64)
        known[local] = np.arange(1, len(local) + 1)
        text = np.full(packed[-1] + 1, -1)
        text[packed] = np.where(known[codes[near]] > 0, known[codes[near]], -1)
        span = np.maximum(np.concatenate(spans), block.suffixes.longest_matches(
            text, packed[np.searchsorted(near, at)]))
        first = np.lexsort((at, -span, document[at]))
        first = first[np.diff(document[at][first], prepend=-1) != 0]
        at, span = at[first], span[first]
        better = span > longest[document[at]]
        at, span = at[better], span[better]
        longest[document[at]] = span
        longest_at[document[at]] = at - (words.bounds[document[at]] + document[at])
    hit = (np.cumsum(change[:-1]) > 0)[place]
    return {"n_words": words.counts().astype(np.int64),
            "n_hit": np.diff(np.concatenate([[0], np.cumsum(hit)])[words.bounds]),
            "items": pa.array([sorted(i) for i in items], pa.list_(pa.string())),
            "longest_match": longest, "longest_at": longest_at}


def store_benchmark(benchmark: DataFrame, size: int) -> list[str]:
    """Index the benchmark in blocks, in tasks; returns the paths of the blocks."""
    folder = scratch_path(benchmark.sparkSession, "benchmark")
    store, name = fs.FileSystem.from_uri(folder)
    store.create_dir(name, recursive=True)

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, size=BLOCK_CHARS):
                items = list(zip(part.column("item_id").to_pylist(), part.column("text").to_pylist()))
                path = f"{folder}/{uuid.uuid4().hex}.block"
                with open_file(path, write=True) as f:
                    f.write(pickle.dumps(benchmark_block(items, size)))
                yield pa.RecordBatch.from_pydict({"path": [path]})

    items = benchmark.where("text is not null").select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    n_chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = items.coalesce(n_chars // BLOCK_CHARS + 1).mapInArrow(index, "path string")
    return [row.path for row in blocks.collect()]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Verbatim benchmark passages of at least ``size`` words in every document.

    Words are runs of letters, digits and non-ASCII characters with A-Z in
    lower case.  Returns ``doc_id``; ``n_words``; ``n_hit``, words inside a
    passage; ``items``, the ``item_id`` s found, as sorted strings;
    ``longest_match`` in words and ``longest_at``, the number of words before
    the first such match (0 and -1 without one).  An item of fewer words counts when all of it
    occurs.  Null and empty texts match nothing on either side; a null
    ``item_id`` is an empty string; repeated rows are searched one by one; other
    columns are ignored; without documents there are no rows.
    """
    paths = store_benchmark(benchmark, size)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"),
                    **match_texts(part.column("text"), map(_load, paths), size)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, _MATCHES)


def contamination_report(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Counts and a digest of the benchmark items found in every document."""
    found = find_benchmark_passages(docs, benchmark, size)
    return found.select("doc_id", "n_words", "n_hit",
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "longest_match", "longest_at")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """The documents without any benchmark passage, unchanged.

    Rows that share a ``doc_id`` stay or go together.
    """
    hit = (find_benchmark_passages(docs, benchmark, size).where("n_hit > 0")
           .select(F.col("doc_id").alias("_hit")).distinct())
    return docs.join(hit, docs.doc_id.cast("long").eqNullSafe(hit["_hit"]), "left_anti")
