"""Ranked word search: the best documents for every text of a query table.

Scores follow BM25 in whole numbers: a term counts for more the fewer documents
hold it, and its gain in a document grows with its share of the text.

Documents are searched in shards of a few megabytes.  Each shard has, for every
query term, a list of its documents by falling gain, and is searched with the
NRA method (no random access): lists are only read from the top, which keeps a
lower and an upper bound of every document's score.  The best documents of the
shards before set the score to beat, so most lists are left after a few reads.

Queries are kept in blocks of bounded size in shared storage; a task holds one
block at a time.
"""

from __future__ import annotations

import math
import pickle
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quarry.llm.arrow_text import ALPHANUMERIC_LOWER, Words, slices, split_words
from quarry.llm.token_files import open_file
from quarry.session import scratch_path

#: Bytes of query text in one block.
BLOCK_BYTES = 4 << 20
#: Entries of every list that are read first; each later read takes twice as many.
FIRST_READ = 64
#: Stands for a null ``doc_id``, which comes before all others.
NO_ID = np.iinfo(np.int64).min

NAME_TERMS, LENGTH_PERCENT = 1000, 75


@dataclass
class QueryBlock:
    """Queries; number ``i`` has the terms ``bounds[i]:bounds[i + 1]``."""
    item_ids: pa.Array
    vocabulary: pa.Array
    terms: np.ndarray              # codes in the vocabulary, each once per query
    repeats: np.ndarray            # how often the query has the term
    bounds: np.ndarray
    weights: np.ndarray | None = None


@dataclass
class Totals:
    """Documents with a term, and all their terms with repeats."""
    documents: int
    terms: int


def document_terms(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every different word of every text: text number, word code, occurrences."""
    size = max(len(words.vocabulary), 1)
    pairs, times = np.unique(words.documents() * size + words.codes, return_counts=True)
    return pairs // size, pairs % size, times


def query_block(item_ids: pa.Array, texts: pa.Array) -> QueryBlock:
    words = split_words(texts, ALPHANUMERIC_LOWER)
    query, terms, repeats = document_terms(words)
    return QueryBlock(item_ids, words.vocabulary, terms, repeats,
                      np.searchsorted(query, np.arange(len(texts) + 1)))


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of all ``documents`` have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


@dataclass
class Lists:
    """For every term of a block its documents in a shard, the largest gain first."""
    documents: np.ndarray
    gains: np.ndarray
    bounds: np.ndarray


def impact_lists(words: Words, postings: tuple, block: QueryBlock, totals: Totals) -> Lists:
    documents, codes, times = postings
    local = pc.fill_null(pc.index_in(words.vocabulary, value_set=block.vocabulary), -1)
    terms = local.to_numpy(zero_copy_only=False).astype(np.int64)[codes]
    known = np.flatnonzero((terms >= 0) & (block.weights[terms] > 0))
    documents, terms, times = documents[known], terms[known], times[known].astype(np.int64)
    length = (100 - LENGTH_PERCENT
              + LENGTH_PERCENT * words.counts() * totals.documents // max(totals.terms, 1))
    gains = (block.weights[terms]
             * (1_000_000_000 * times // (1000 * times + 8 * length[documents])))
    order = np.lexsort((-gains, terms))
    return Lists(documents[order], gains[order],
                 np.searchsorted(terms[order], np.arange(len(block.vocabulary) + 1)))


def best_scores(lists: Lists, terms: np.ndarray, repeats: np.ndarray, n: int, k: int,
                to_beat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a shard of ``n`` that may be among the ``k`` best, with exact scores.

    ``to_beat`` has scores that other documents reached.  Lists are read from
    the top, all to the same depth.  What is left of a list adds at most its
    next entry to a document, so a document's score lies between the sum of its
    entries read and that sum plus the next entries of the lists that have not
    shown it.  Once no unseen document can reach the ``k`` th best lower bound,
    documents whose upper bound is below it are out, and the lists are read to
    their ends for the others, since only there a missing entry shows.
    """
    starts, ends = lists.bounds[terms], lists.bounds[terms + 1]
    low = np.zeros(n, np.int64)
    reads: list[tuple[np.ndarray, np.ndarray]] = []
    at, width = starts, FIRST_READ
    while True:
        open_ = at < ends
        following = np.zeros(len(terms), np.int64)
        following[open_] = lists.gains[at[open_]] * repeats[open_]
        unseen = int(following.sum())
        floor = _kth(np.concatenate([low, to_beat]), k)
        if unseen < floor or not unseen:
            break
        until = np.minimum(at + width, ends)
        reads.append(_read(lists, at, until, repeats, low))
        at, width = until, 2 * width
    shown = np.zeros(n, np.int64)
    for documents, term in reads:
        np.add.at(shown, documents, following[term])
    alive = (low > 0) & (low + unseen - shown >= floor)
    if alive.any():
        _read(lists, at, ends, repeats, low, alive)
    found = np.flatnonzero(alive & (low >= _kth(to_beat, k)))
    return found, low[found]


def _read(lists: Lists, starts: np.ndarray, ends: np.ndarray, repeats: np.ndarray,
          low: np.ndarray, alive: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Add a range of every list to the lower bounds; returns documents and list numbers."""
    counts = ends - starts
    total = np.cumsum(counts)
    where = np.arange(total[-1] if len(total) else 0) + np.repeat(starts - (total - counts), counts)
    term = np.repeat(np.arange(len(starts)), counts)
    if alive is not None:
        wanted = alive[lists.documents[where]]
        where, term = where[wanted], term[wanted]
    documents = lists.documents[where]
    np.add.at(low, documents, lists.gains[where] * repeats[term])
    return documents, term


def _kth(scores: np.ndarray, k: int) -> int:
    """The ``k`` th largest score; 0 if there are fewer."""
    return int(np.partition(scores, len(scores) - k)[len(scores) - k]) if len(scores) >= k else 0


def search_shard(texts: pa.Array, doc_ids: np.ndarray, blocks: Iterable[tuple[str, QueryBlock]],
                 totals: Totals, k: int, best: dict[str, list]) -> None:
    """Search one shard; ``best`` has scores and ids of the best documents of every query so far."""
    words = split_words(texts, ALPHANUMERIC_LOWER)
    postings = document_terms(words)
    for path, block in blocks:
        lists = impact_lists(words, postings, block, totals)
        none = np.zeros(0, np.int64)
        results = best.setdefault(path, [(none, none)] * len(block.item_ids))
        for i, (scores, ids) in enumerate(results):
            mine = slice(block.bounds[i], block.bounds[i + 1])
            found, new = best_scores(lists, block.terms[mine], block.repeats[mine],
                                     len(texts), k, scores)
            if len(found):
                scores, ids = np.concatenate([scores, new]), np.concatenate([ids, doc_ids[found]])
                first = np.lexsort((ids, -scores))[:k]
                results[i] = scores[first], ids[first]


@lru_cache(maxsize=2)
def _load(path: str) -> QueryBlock:
    with open_file(path) as f:
        return pickle.loads(f.read())


def _save(folder: str, block: QueryBlock) -> str:
    path = f"{folder}/{uuid.uuid4().hex}.queries"
    with open_file(path, write=True) as f:
        f.write(pickle.dumps(block))
    return path


def _store_queries(queries: DataFrame, folder: str) -> list[str]:
    """Write all queries in blocks, in tasks; returns the paths of the blocks."""
    def store(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, size=BLOCK_BYTES):
                block = query_block(part.column("item_id"), part.column("text"))
                yield pa.RecordBatch.from_pydict({"path": [_save(folder, block)]})

    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = queries.coalesce(size // BLOCK_BYTES + 1).mapInArrow(store, "path string")
    return [row.path for row in blocks.collect()]


def _count_terms(docs: DataFrame, paths: list[str], folder: str) -> DataFrame:
    """How many documents hold every query term: ``block, term, n``.

    Block -1 has the number of documents with a term and the number of all terms."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"), ALPHANUMERIC_LOWER)
                held = np.bincount(document_terms(words)[1], minlength=len(words.vocabulary))
                counts = words.counts()
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([-1, -1], pa.int32()), "term": np.arange(2),
                    "n": np.array([np.count_nonzero(counts), counts.sum()])})
                for number, path in enumerate(paths):
                    there = pc.index_in(words.vocabulary, value_set=_load(path).vocabulary)
                    known = there.is_valid().to_numpy(zero_copy_only=False)
                    yield pa.RecordBatch.from_pydict({
                        "block": np.full(known.sum(), number, np.int32),
                        "term": there.drop_null().cast(pa.int64()), "n": held[known]})

    (docs.select("text").mapInArrow(count, "block int, term long, n long")
         .groupBy("block", "term").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/terms"))
    return docs.sparkSession.read.parquet(f"{folder}/terms")


def _weigh_queries(counts: DataFrame, paths: list[str], totals: Totals, folder: str) -> list[str]:
    """Write every block again with the weights of its terms."""
    def weigh(key: tuple, held: pa.Table) -> pa.Table:
        block = _load(paths[key[0].as_py()])
        weights = np.zeros(len(block.vocabulary), np.int64)
        weights[held["term"].to_numpy()] = [term_weight(totals.documents, n)
                                            for n in held["n"].to_pylist()]
        block = QueryBlock(block.item_ids, block.vocabulary, block.terms, block.repeats,
                           block.bounds, weights)
        return pa.table({"path": [_save(folder, block)]})

    weighed = counts.where("block >= 0").groupBy("block").applyInArrow(weigh, "path string")
    return [row.path for row in weighed.collect()]


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of every query: ``item_id, rank, doc_id, score``.

    Terms are runs of ASCII letters and digits and of non-ASCII characters, with
    A-Z in lower case.  ``docs`` has ``doc_id`` and ``text``, ``queries`` has
    ``item_id`` and ``text``; other columns are ignored.  Only documents with a
    score above 0 are returned, equal scores by ascending ``doc_id``.  Null and
    empty texts have no terms and find or match nothing.  Repeated queries count
    once, and different texts under one ``item_id`` are ranked apart; repeated
    documents are ranked one by one; a null ``doc_id`` comes first among equals.
    Without documents or queries there are no rows.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "search")
    store, name = fs.FileSystem.from_uri(folder)
    store.create_dir(name, recursive=True)
    item_type = queries.schema["item_id"].dataType
    paths = _store_queries(queries.select("item_id", "text").where("text is not null").distinct(),
                           folder)
    counts = _count_terms(docs, paths, folder)
    sums = {row.term: row.n for row in counts.where("block = -1").collect()}
    totals = Totals(sums.get(0, 0), sums.get(1, 0))
    weighed = _weigh_queries(counts, paths, totals, folder)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[str, list] = {}
        for batch in batches:
            for part in slices(batch, size=8 << 20):
                ids = pc.fill_null(part.column("doc_id"), NO_ID).to_numpy()
                search_shard(part.column("text"), ids, ((p, _load(p)) for p in weighed),
                             totals, k, best)
        for path, results in best.items():
            n = [len(scores) for scores, _ in results]
            query = np.repeat(np.arange(len(n)), n)
            ids = np.concatenate([ids for _, ids in results])
            yield pa.RecordBatch.from_pydict({
                "item_id": _load(path).item_ids.take(pa.array(query)),
                "block": [path] * len(query), "query": query,
                "doc_id": pa.array(ids, mask=ids == NO_ID),
                "score": np.concatenate([scores for scores, _ in results])})

    schema = StructType([StructField("item_id", item_type), *StructType.fromDDL(
        "block string, query long, doc_id long, score long").fields])
    found = docs.select(F.col("doc_id").cast(LongType()), "text").mapInArrow(search, schema)
    order = Window.partitionBy("block", "query").orderBy(F.desc("score"), F.asc("doc_id"))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
