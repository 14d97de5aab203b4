"""Token counts without tokenizing: how many tokens a text would take.

Byte-pair merging starts from the bytes of a word and joins the adjacent pair
of lowest rank until none is left.  Every merge removes one symbol, so the
number of tokens is the number of bytes less the number of merges, and no token
ids are looked up.  Each different word is merged once per Python worker.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrow_text import SPACED, slices, split_words

#: Counted words that a Python worker remembers between batches.
REMEMBERED_WORDS = 1_000_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies:
    visible Latin-1 characters for themselves, the others from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in visible else chr(next(hidden)) for b in range(256)]


class MergeCounter:
    """Counts tokens by the merge ranks of a word-level byte-pair tokenizer file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        self.ranks = {tuple(m if isinstance(m, list) else m.split(" ")): rank
                      for rank, m in enumerate(model["merges"])}
        self.word_end = model["end_of_word_suffix"] or ""
        self.symbols = byte_symbols()
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"])
                                  or r"(?!)")
        self.known: dict[str, int] = {}

    def merge(self, symbols: list[str]) -> int:
        """Number of symbols left after all merges."""
        left = list(range(-1, len(symbols) - 1))
        right = [*range(1, len(symbols)), -1]
        ranks = self.ranks
        heap = [(ranks[pair], i, pair) for i, pair in enumerate(zip(symbols, symbols[1:]))
                if pair in ranks]
        heapq.heapify(heap)
        merges = 0
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = right[i]
            if j < 0 or (symbols[i], symbols[j]) != pair:
                continue                          # one of the two was merged before
            merges += 1
            symbols[i] += symbols[j]
            symbols[j] = ""
            right[i] = k = right[j]
            if k >= 0:
                left[k] = i
                if (new := (symbols[i], symbols[k])) in ranks:
                    heapq.heappush(heap, (ranks[new], i, new))
            if (h := left[i]) >= 0 and (new := (symbols[h], symbols[i])) in ranks:
                heapq.heappush(heap, (ranks[new], h, new))
        return len(left) - merges

    def plain(self, text: str) -> int:
        """Tokens of a text without special tokens."""
        text = unicodedata.normalize("NFC", text)
        text = text.lower() if text.isascii() else "".join(c.lower() for c in text)
        return sum(map(self.word, self.words.findall(text)))

    def word(self, word: str) -> int:
        n = self.known.get(word)
        if n is None:
            symbols = [self.symbols[b] for b in word.encode()]
            symbols[-1] += self.word_end
            n = self.merge(symbols)
            if len(self.known) < REMEMBERED_WORDS:
                self.known[word] = n
        return n

    def count(self, run: bytes) -> int:
        """Tokens of a run of text without white space; a special token is one."""
        text = run.decode()
        if self.special.search(text) is None:
            return self.plain(text)
        return len(self.special.findall(text)) + sum(map(self.plain, self.special.split(text)))


@lru_cache(maxsize=1)
def _counter(tokenizer_json: str) -> MergeCounter:
    """The counter that this Python worker keeps."""
    return MergeCounter(tokenizer_json)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """Count the tokens of every text: ``doc_id, n_bytes, n_tokens, over_limit``.

    White space always separates words of this kind of tokenizer, so words are
    counted alone.  Null and empty texts have no bytes and no tokens; repeated
    rows are counted one by one; other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = docs.sparkSession.sparkContext.broadcast(f.read())

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer_json.value)
        for batch in batches:
            for part in slices(batch, size=8 << 20):
                words = split_words(part.column("text"), SPACED)
                each = np.fromiter(map(counter.count, words.vocabulary.to_pylist()), np.int64,
                                   len(words.vocabulary))
                total = np.concatenate([[0], np.cumsum(each[words.codes])])[words.bounds]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"),
                    "n_bytes": pc.fill_null(pc.binary_length(part.column("text")), 0).cast("int64"),
                    "n_tokens": np.diff(total)})

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
