"""Quality rules: document statistics and lines that many documents of a host share.

Menus, licence notes and signatures repeat from document to document.  Lines
are hashed after folding case and white space, the different documents that
carry a line are counted per host (``source``), and lines above the limit are
removed.  A document that loses most of its words, is very short or mostly
repeats itself is rejected.

Copies of one text must not make its own lines look like boilerplate.  Hence
documents count as different by a hash of all their lines in order, which only
copies share, however many lines different documents have in common.

Many versions of one text look like documents that share lines, too, and would
all lose them.  One of them is kept whole: a document that loses most of its
words stays as it is if it has the smallest ``doc_id`` of the documents that
carry most of what it would lose.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrow_text import (SEPARATOR, SPACED, Words, binary_array, mix, number_pieces,
                                   slices, split_words, text_buffer, window_hashes, window_starts)
from quarry.session import scratch_path

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_PROFILE = ("row long, doc_id long, source string, n_words long, word_chars long, n_symbols long, "
            "n_dup_lines long, n_repeat_words long, lines array<long>, line_words array<int>")


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules."""
    least_words: int = 50
    most_repeated_percent: int = 50
    #: More different documents of one host than this make a line boilerplate.
    most_documents_per_line: int = 10
    #: Share of its words that a document must keep when such lines go.
    least_kept_share: float = 0.3


@dataclass
class Lines:
    """Lines with a word: where they lie, whose they are, what they say."""
    starts: np.ndarray
    ends: np.ndarray
    documents: np.ndarray
    exact: np.ndarray          # equal for lines of equal characters
    hashes: np.ndarray         # equal for lines of equal words, whatever their case
    n_words: np.ndarray


def split_lines(texts: pa.Array, words: Words) -> Lines:
    data, borders = text_buffer(texts)
    breaks = data == 0x0A
    start = np.zeros(len(data) + 1, bool)
    start[borders] = True
    start[1:] |= breaks
    cuts = np.flatnonzero(start)                   # an empty last line has no words anyway
    packed = cuts - np.concatenate([[0], np.cumsum(breaks)])[cuts]
    exact, _ = number_pieces(binary_array(data[~breaks], packed))
    first = np.searchsorted(words.starts, cuts)
    n_words = np.diff(first)
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w.lower()) for w in words.vocabulary.to_pylist()),
                         np.uint64, len(words.vocabulary))[words.codes]
    place = np.arange(len(hashes)) - np.repeat(first[:-1], n_words)
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mix(hashes + mix(place.astype(np.uint64) + np.uint64(1))), out=total[1:])
    full = np.flatnonzero(n_words)
    return Lines(cuts[full], cuts[full + 1], np.searchsorted(borders, cuts[full], "right") - 1,
                 exact[full], (total[first[1:]] - total[first[:-1]])[full], n_words[full])


def per_document(flags: np.ndarray, borders: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[borders])


def repeated_words(words: Words, size: int = 3) -> np.ndarray:
    """Words per document inside windows that the document has more than once."""
    starts = window_starts(words.bounds, size)
    keys = window_hashes(words.codes.astype(np.uint64), starts, size)
    keys = mix(keys + words.documents()[starts].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    repeated = starts[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
                      ] if len(order) else starts
    covered = np.zeros(len(words.codes), bool)
    for k in range(size):
        covered[repeated + k] = True
    return per_document(covered, words.bounds)


def profile_texts(texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
    """Statistics and lines of every text."""
    words = split_words(texts, SPACED)
    lines = split_lines(texts, words)
    data, borders = text_buffer(texts)
    n = len(texts)
    letters = (SPACED[data] != SEPARATOR) & (data & 0xC0 != 0x80)
    keys = np.unique(lines.documents * (lines.exact.max(initial=0) + 1) + lines.exact)
    different = np.bincount(keys // (lines.exact.max(initial=0) + 1), minlength=n)
    n_lines = np.bincount(lines.documents, minlength=n)
    ends = np.concatenate([[0], np.cumsum(n_lines)]).astype(np.int32)
    return {"n_words": words.counts().astype(np.int64), "word_chars": per_document(letters, borders),
            "n_symbols": per_document(SYMBOLS[data], borders), "n_dup_lines": n_lines - different,
            "n_repeat_words": repeated_words(words),
            "lines": pa.ListArray.from_arrays(ends, pa.array(lines.hashes.view(np.int64))),
            "line_words": pa.ListArray.from_arrays(ends, pa.array(lines.n_words.astype(np.int32)))}


def _profile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row = TaskContext.get().partitionId() << 40
    for batch in batches:
        for part in slices(batch):
            yield pa.RecordBatch.from_pydict({
                "row": np.arange(row, row + len(part)), "doc_id": part.column("doc_id"),
                "source": part.column("source"), **profile_texts(part.column("text"))})
            row += len(part)


def judge_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Statistics and verdict of every document.

    Columns: ``doc_id``; ``n_words``; ``word_chars``, code points in words;
    ``n_symbols``; ``n_dup_lines``, lines equal to an earlier one;
    ``n_repeat_words``; ``base_failed``, too short or too repetitive; ``kept``;
    ``removed_words`` and ``removed_lines``, the hashes of shared lines.
    Of many versions of a text the first is kept with all its lines.  Null and
    empty texts have no words and are rejected.  A null source is a
    host of its own.  Repeated rows are judged one by one, alike.  An empty
    table gives no rows; other columns are ignored.
    """
    path = f"{scratch_path(docs.sparkSession, 'quality')}/profile"
    (docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text")
     .mapInArrow(_profile, _PROFILE).write.parquet(path))
    profile = docs.sparkSession.read.schema(_PROFILE).parquet(path)

    lines = (profile
             .select("row", "doc_id", "n_words", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("host"),
                     F.xxhash64("lines").alias("content"),
                     F.explode(F.arrays_zip("lines", "line_words")).alias("line"))
             .select("row", "doc_id", "n_words", "host", "content", F.col("line.lines").alias("line"),
                     F.col("line.line_words").alias("words")))
    shared = (lines.groupBy("host", "line", "content").agg(F.min("doc_id").alias("first"))
              .groupBy("host", "line").agg(F.count("*").alias("documents"), F.min("first").alias("first"))
              .where(F.col("documents") > rules.most_documents_per_line).drop("documents"))
    left = F.col("n_words") - F.col("removed_words")
    depleted = left < rules.least_kept_share * F.col("n_words")
    removed = (lines.join(shared, ["host", "line"]).groupBy("row")
               .agg(F.sum("words").alias("removed_words"), F.collect_set("line").alias("removed_lines"),
                    F.sum(F.when(F.col("doc_id") == F.col("first"), F.col("words"))).alias("first_words"),
                    F.max("n_words").alias("n_words"))
               .where(~depleted | F.coalesce(2 * F.col("first_words") <= F.col("removed_words"), F.lit(True)))
               .drop("first_words", "n_words"))
    failed = ((F.col("n_words") < rules.least_words)
              | (100 * F.col("n_repeat_words") > rules.most_repeated_percent * F.col("n_words")))
    return (profile.drop("lines", "line_words").join(removed, "row", "left")
            .withColumn("removed_words", F.coalesce("removed_words", F.lit(0)))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & ~depleted)
            .select("doc_id", *STATISTICS, "base_failed", "kept", "removed_words", "removed_lines"))


def drop_lines(text: str, removed: set[int]) -> str:
    """A text without the lines whose hashes are in ``removed``."""
    column = pa.array([text])
    lines = split_lines(column, split_words(column, SPACED))
    data, keep = text.encode(), bytearray()
    last = 0
    for start, end, line in zip(lines.starts, lines.ends, lines.hashes.view(np.int64).tolist()):
        if line in removed:
            keep += data[last:start]
            last = end
    return (keep + data[last:]).decode()


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The kept documents without lines that many documents of their host share.

    The columns are those of ``docs``; ``n_chars``, if there, follows the text.
    Documents without such lines are unchanged.  Rows that share a ``doc_id``
    stay or go together.
    """
    verdicts = (judge_documents(docs, rules).where("kept")
                .groupBy("doc_id").agg(F.first("removed_lines", ignorenulls=True).alias("removed")))
    # Whole rows as one column, so that no column name of ``docs`` can clash.
    whole = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"))
    joined = whole.join(verdicts, F.col("document.doc_id").cast("long").eqNullSafe(F.col("doc_id")))
    schema = docs.schema

    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for joined_batch in batches:
            removed = joined_batch.column("removed")
            batch = pa.RecordBatch.from_struct_array(joined_batch.column("document"))
            place = batch.schema.get_field_index("text")
            texts = [drop_lines(t.as_py(), set(r.as_py())) if r.is_valid else t.as_py()
                     for t, r in zip(batch.column("text"), removed)]
            column = pa.array(texts, batch.schema.field(place).type)
            batch = batch.set_column(place, "text", column)
            if (k := batch.schema.get_field_index("n_chars")) >= 0:
                batch = batch.set_column(k, "n_chars", pc.utf8_length(column).cast(
                    batch.schema.field(k).type))
            yield batch.select(schema.names)

    return joined.select("document", "removed").mapInArrow(clean, schema)
