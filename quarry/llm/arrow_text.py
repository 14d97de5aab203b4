"""Words of Arrow text columns, split and numbered a column at a time.

A text column is one byte buffer with document borders, so splitting, lower
casing and numbering words are array operations.  Separators are always ASCII
characters, which never occur inside a multi-byte UTF-8 character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Bytes of text handled at once; a longer single text is handled alone.
SLICE_BYTES = 4 << 20

#: Stands for separators in mapped text; UTF-8 has no such byte.
SEPARATOR = 0xFF

_WHITE_SPACE = [0x20, *range(0x09, 0x0E)]
_NOT_ALPHANUMERIC = [b for b in range(0x80) if not chr(b).isalnum()]


def byte_classes(separators: list[int], lower: bool) -> np.ndarray:
    """For every byte its replacement; ``lower`` folds A-Z."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[0x41:0x5B] += 0x20
    table[separators] = SEPARATOR
    return table


#: Words are runs of anything but ASCII white space.
SPACED = byte_classes(_WHITE_SPACE, lower=False)
SPACED_LOWER = byte_classes(_WHITE_SPACE, lower=True)
#: Words are runs of ASCII letters and digits and of all non-ASCII characters.
ALPHANUMERIC_LOWER = byte_classes(_NOT_ALPHANUMERIC, lower=True)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column, end to end, and its borders (nulls are empty)."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, borders, data = texts.buffers()
    borders = np.frombuffer(borders, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[borders[0]:borders[-1]], borders - borders[0]


def binary_array(data: np.ndarray, borders: np.ndarray) -> pa.Array:
    """Pieces of ``data`` between ``borders`` as an Arrow column, without copying."""
    return pa.Array.from_buffers(pa.large_binary(), len(borders) - 1, [
        None, pa.py_buffer(np.ascontiguousarray(borders, np.int64)), pa.py_buffer(data)])


def number_pieces(pieces: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """For every piece its number in the list of different pieces, and that list."""
    encoded = pieces.dictionary_encode()
    return encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64), encoded.dictionary


def slices(batch: pa.RecordBatch, column: str = "text",
           size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``size`` bytes of text each."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
    part = np.cumsum(lengths.to_numpy(zero_copy_only=False)) // size
    starts = np.flatnonzero(np.diff(part, prepend=-1)) if len(part) else []
    for start, end in zip(starts, [*starts[1:], len(part)]):
        yield batch.slice(start, end - start)


@dataclass
class Words:
    """Words of some documents: document ``i`` has ``codes[bounds[i]:bounds[i + 1]]``."""
    codes: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray
    n_bytes: np.ndarray
    starts: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def documents(self) -> np.ndarray:
        """For every word the number of its document."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, the same in every task."""
        return hash_pieces(self.vocabulary)[self.codes]


def hash_pieces(pieces: pa.Array) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(w) for w in pieces.to_pylist()),
                       np.uint64, len(pieces))


def split_words(texts: pa.Array, classes: np.ndarray) -> Words:
    """Split every text at the separators of ``classes``; null has no words."""
    data, borders = text_buffer(texts)
    data = classes[data]
    inside = data != SEPARATOR
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    before[borders] = False                       # a word ends with its document
    starts = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    after[borders] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    n_bytes = ends - starts
    codes, vocabulary = number_pieces(
        binary_array(data[inside], np.concatenate([[0], np.cumsum(n_bytes)])))
    return Words(codes, vocabulary, np.searchsorted(starts, borders), n_bytes, starts)


def window_starts(bounds: np.ndarray, size: int) -> np.ndarray:
    """Positions at which ``size`` consecutive words of one document begin."""
    counts = np.diff(bounds)
    left = np.repeat(bounds[1:], counts) - np.arange(bounds[-1])
    return np.flatnonzero(left >= size)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (an invertible multiply-and-shift finaliser)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def window_hashes(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each start, depending on their order."""
    out = np.zeros(len(starts), np.uint64)
    for k in range(size):
        out = mix(out + hashes[starts + k])
    return out
