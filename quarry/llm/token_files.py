"""Token files: a corpus as token ids in compressed files that open anywhere.

A file holds one zstandard frame per document, one frame with the index
(``doc_id`` and number of ids of every document, an Arrow stream) and a closing
seek table in zstandard's seekable format: compressed size, size and checksum
of every frame.  A reader fetches the table, the index and the frames of the
documents it wants; ordinary zstandard tools read the files as well.

Files are written under new names and listed in a Parquet manifest that Spark
commits at the end, so files of failed or repeated tasks are never read.
"""

from __future__ import annotations

import os
import string
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.arrow_text import binary_array, number_pieces, slices, text_buffer

SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
_FOOTER = struct.Struct("<IBI")

#: Encoded pieces of text that a Python worker remembers between batches.
REMEMBERED_PIECES = 250_000

MANIFEST_SCHEMA = "shard int, path string, n_documents long, n_tokens long"


class TokenFileWriter:
    """Writes one token file; documents are added in order."""

    def __init__(self, sink, id_bytes: int, level: int = 1):
        self.sink = sink
        self.dtype = np.dtype(f"<u{id_bytes}")
        self.packer = zstandard.ZstdCompressor(level=level)
        self.frames: list[tuple[int, int, int]] = []
        self.doc_ids: list[int | None] = []
        self.n_tokens: list[int] = []

    def _frame(self, data: bytes) -> None:
        packed = self.packer.compress(data)
        self.sink.write(packed)
        self.frames.append((len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self._frame(ids.astype(self.dtype).tobytes())
        self.doc_ids.append(doc_id)
        self.n_tokens.append(len(ids))

    def close(self) -> None:
        index = pa.table({"doc_id": pa.array(self.doc_ids, pa.int64()),
                          "n_tokens": pa.array(self.n_tokens, pa.int64())})
        index = index.replace_schema_metadata({"id_bytes": str(self.dtype.itemsize)})
        stream = pa.BufferOutputStream()
        with pa.ipc.new_stream(stream, index.schema) as out:
            out.write_table(index)
        self._frame(stream.getvalue().to_pybytes())
        table = np.array(self.frames, _ENTRY).tobytes()
        table += _FOOTER.pack(len(self.frames), HAS_CHECKSUMS, SEEKABLE_MAGIC)
        self.sink.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        self.sink.close()


class TokenFileReader:
    """Random access to the documents of one token file."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        n, flags, magic = _FOOTER.unpack(source.read_at(_FOOTER.size, size - _FOOTER.size))
        if magic != SEEKABLE_MAGIC or not flags & HAS_CHECKSUMS:
            raise ValueError("not a token file: it has no seek table with checksums")
        length = n * _ENTRY.itemsize
        self.frames = np.frombuffer(
            source.read_at(length, size - _FOOTER.size - length), _ENTRY)
        self.offsets = np.concatenate([[0], np.cumsum(self.frames["packed"], dtype=np.int64)])
        self.unpacker = zstandard.ZstdDecompressor()
        index = pa.ipc.open_stream(self._frame(n - 1)).read_all()
        self.dtype = np.dtype(f"<u{int(index.schema.metadata[b'id_bytes'])}")
        self.doc_ids = index["doc_id"].to_pylist()
        self.n_tokens = index["n_tokens"].to_pylist()

    def _frame(self, i: int) -> bytes:
        packed = self.source.read_at(int(self.frames["packed"][i]), int(self.offsets[i]))
        data = self.unpacker.decompress(packed, max_output_size=int(self.frames["size"][i]))
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != self.frames["checksum"][i]:
            raise ValueError(f"frame {i} is damaged: its checksum differs")
        return data

    def ids(self, i: int) -> np.ndarray:
        """Token ids of the file's document number ``i``; reads only its frame."""
        return np.frombuffer(self._frame(i), self.dtype)


def open_file(path: str, write: bool = False):
    """A file at a local path or at a URI of any store that Arrow reaches."""
    store, name = fs.FileSystem.from_uri(path)
    return (store.open_output_stream(name, compression=None) if write
            else store.open_input_file(name))


# ---- encoding ---------------------------------------------------------------

def _bytes(text: str) -> np.ndarray:
    """Which bytes are among the ASCII characters of ``text``."""
    return np.isin(np.arange(256), list(text.encode()))


_VISIBLE = _bytes("".join(map(chr, range(0x21, 0x7F))))
_LETTER_OR_DIGIT = _bytes(string.ascii_letters + string.digits)
#: Lead bytes that non-ASCII white space can have.
_MAYBE_SPACE = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])


def cut_points(data: np.ndarray, special: str) -> np.ndarray:
    """Places at which byte-level tokenizers always begin a new word.

    These are a space before a visible character, a full stop, comma or the
    like after a letter or digit, and a character after a single line break.
    ``special`` has the characters of special tokens, which are never cut and
    whose surroundings stay together."""
    special = _bytes(special)
    text = (_VISIBLE | (np.arange(256) >= 0x80) & ~_MAYBE_SPACE) & ~(special & ~_LETTER_OR_DIGIT)
    word = (data[:-1] == 0x20) & text[data[1:]]
    stop = (_LETTER_OR_DIGIT[data[:-1]]) & (_bytes(",.;:!?") & ~special)[data[1:]]
    line = (data[1:-1] == 0x0A) & _VISIBLE[data[:-2]] & text[data[2:]]
    return np.concatenate([np.flatnonzero(word), np.flatnonzero(stop) + 1,
                           np.flatnonzero(line) + 2])


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str):
    """The tokenizer and the encoded pieces this Python worker remembers."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(tokenizer_json)
    special = "".join(t.content for t in tokenizer.get_added_tokens_decoder().values())
    return tokenizer, special, {}


def encode_texts(texts: pa.Array, tokenizer_json: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts, end to end, and the borders between the texts.

    Texts are cut where the tokenizer begins a new word anyway and each
    different piece is encoded once, which gives the ids of whole texts."""
    tokenizer, special, known = _encoder(tokenizer_json)
    data, borders = text_buffer(texts)
    cut = np.zeros(len(data) + 1, bool)
    cut[borders] = cut[cut_points(data, special)] = True
    cuts = np.flatnonzero(cut)
    codes, pieces = number_pieces(binary_array(data, cuts))
    pieces = pieces.to_pylist()
    new = [p for p in pieces if p not in known]
    encoded = tokenizer.encode_batch_fast([p.decode() for p in new], add_special_tokens=False)
    found = {p: np.array(e.ids, "<u4").tobytes() for p, e in zip(new, encoded)}
    ids = [found[p] if p in found else known[p] for p in pieces]
    if len(known) + len(found) <= REMEMBERED_PIECES:
        known.update(found)
    lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    starts = np.cumsum(lengths) - lengths
    flat = np.frombuffer(b"".join(ids), "<u4")
    n = lengths[codes]
    ends = np.concatenate([[0], np.cumsum(n)])
    where = np.repeat(starts[codes] - ends[:-1], n) + np.arange(ends[-1])
    return flat[where], ends[np.searchsorted(cuts, borders)]


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str,
                      end_id: int = 0) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) into token files in ascending ``doc_id`` order.

    Every document ends with ``end_id``.  Null and empty texts hold only that
    id; a null ``doc_id`` comes first; repeated rows are kept one by one; other
    columns are ignored; an empty table gives an empty manifest.  ``folder``
    must be new and on storage that all executors reach.  Returns the
    manifest: shard, path, number of documents and of ids.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = docs.sparkSession.sparkContext.broadcast(f.read())
    files = f"{folder}/files"
    store, name = fs.FileSystem.from_uri(files)
    store.create_dir(name, recursive=True)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, out = TaskContext.get().partitionId(), None
        for batch in batches:
            for part in slices(batch, size=8 << 20):
                if out is None:
                    path = f"{files}/{shard:06d}-{uuid.uuid4().hex}.zst"
                    tokenizer = _encoder(tokenizer_json.value)[0]
                    wide = max(tokenizer.get_vocab_size() - 1, end_id) > 0xFFFF
                    out = TokenFileWriter(open_file(path, write=True), 4 if wide else 2)
                ids, ends = encode_texts(part.column("text"), tokenizer_json.value)
                for k, doc_id in enumerate(part.column("doc_id").to_pylist()):
                    out.add(doc_id, np.append(ids[ends[k]:ends[k + 1]], np.uint32(end_id)))
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int32()), "path": [path],
                "n_documents": [len(out.n_tokens)], "n_tokens": [sum(out.n_tokens)]})

    (docs.select(F.col("doc_id").cast("long"), "text")
         .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
         .mapInArrow(write, MANIFEST_SCHEMA)
         .write.parquet(f"{folder}/manifest"))
    return docs.sparkSession.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read every document of the token files in ``folder`` and describe it.

    Columns: ``doc_id``; ``start``, the number of ids of all documents before
    it; ``n_tokens``, with the end id; ``ids_crc32`` over its ids as
    little-endian unsigned 32-bit integers; ``path`` and ``position`` of the
    document, with which ``TokenFileReader.ids`` fetches it alone.
    """
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = manifest.select(
        "path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_file(row["path"]) as source:
                    file = TokenFileReader(source)
                    n = len(file.doc_ids)
                    crc = [zlib.crc32(file.ids(i).astype("<u4").tobytes()) for i in range(n)]
                    ends = np.cumsum(file.n_tokens, dtype=np.int64)
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(file.doc_ids, pa.int64()),
                        "start": row["start"] + ends - np.array(file.n_tokens),
                        "n_tokens": pa.array(file.n_tokens, pa.int64()),
                        "ids_crc32": pa.array(crc, pa.int64()),
                        "path": [row["path"]] * n,
                        "position": np.arange(n)})

    return shards.repartition(max(1, manifest.count())).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long, path string, position long")
