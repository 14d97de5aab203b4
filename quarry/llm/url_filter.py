"""Judging web addresses by rules and by the words they contain.

Host names run words together, so a host is first split into the likeliest
sequence of known words (a unigram model solved by dynamic programming).  A
multinomial naive Bayes model, counted from the labelled phrases below, then
scores the words of host and path.  The unigram model counts the words of all
documents, since a name such as essex only stays whole if its word is known.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import scratch_path

#: Words typical of addresses to block and of addresses to allow.
BLOCKED_PHRASES = """
cheap pills online pharmacy no prescription
buy viagra cialis discount meds
spam farm link farm free backlinks seo
online casino bonus free spins slots
poker betting jackpot win cash now
xxx porn adult sex cams live girls
hot singles dating hookup tonight
replica watches outlet sale cheap handbags
payday loans fast cash bad credit
miracle weight loss diet pills
crack keygen serial warez torrent download free
get rich quick crypto giveaway double bitcoin
malware phishing scam fake prize winner claim
www example com org net online shop store home
""".strip().splitlines()
ALLOWED_PHRASES = """
news world politics science sports weather
university library research journal papers
blog travel photo food recipes garden
software open source docs guide tutorial help
museum history art music books review
health hospital medicine clinic doctor
school education course students teacher
city council government public service
garden farm market fresh food local
bank insurance finance economy business report
game chess club football league results
blog forum wiki archive article post page index about contact
www example com org net online shop store home
""".strip().splitlines()

_HEAD = re.compile(r"://([^/?#]*)([^?#]*)")
_TOKEN = re.compile(r"[^\W\d_]+")
_TO_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


#: Longer words are looked up by their first letters.
KEY_LETTERS = 8
#: Memory that the words of the documents may take in every worker, and what a word takes
#: besides its letters.
SHARED_BYTES, WORD_BYTES = 200_000_000, 200


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with all its subdomains, below a path."""
    pattern: str
    verdict: str

    @property
    def host(self) -> str:
        return self.pattern.partition("/")[0]

    @property
    def path(self) -> str:
        return "/" + self.pattern.partition("/")[2]


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z in lower case) and path; both empty without ``://``."""
    found = _HEAD.search(url or "")
    return (found[1].translate(_TO_LOWER), found[2]) if found else ("", "")


class Rules:
    """Finds the longest rule that fits, by looking up the host's own suffixes."""

    def __init__(self, rules: Iterable[Rule]):
        self.by_host: dict[str, list[Rule]] = {}
        for rule in sorted(rules, key=lambda r: -len(r.pattern)):
            self.by_host.setdefault(rule.host, []).append(rule)

    def match(self, host: str, path: str) -> Rule | None:
        labels = host.split(".")
        fits = (rule for k in range(len(labels))
                for rule in self.by_host.get(".".join(labels[k:]), ())
                if path.startswith(rule.path))
        return max(fits, key=lambda r: len(r.pattern), default=None)


class WordModel:
    """Splits run-together names into words by their frequencies."""

    def __init__(self, counts: Mapping[str, int], total: int | None = None):
        total = total or sum(counts.values())
        self.cost = {w: math.log(total / n) for w, n in counts.items()}
        self.long_words: dict[str, list[str]] = {}
        for word in counts:
            if len(word) > KEY_LETTERS:
                self.long_words.setdefault(word[:KEY_LETTERS], []).append(word)
        self.unknown_start, self.unknown_letter = math.log(total) + 2, 2.5

    def split(self, name: str) -> list[str]:
        """The cheapest split; letters outside known words stay together.

        States are the cost of the best split up to a letter that ends with a
        known word or inside an unknown run."""
        known, unknown = [0.0] + [math.inf] * len(name), [math.inf] * (len(name) + 1)
        word_start, run_start = [0] * (len(name) + 1), [0] * (len(name) + 1)
        for begin in range(len(name)):
            here = min(known[begin], unknown[begin])
            key = name[begin:begin + KEY_LETTERS]
            words = [key[:n] for n in range(1, len(key) + 1)] + [
                w for w in self.long_words.get(key, ()) if name.startswith(w, begin)]
            for word in words:
                cost = self.cost.get(word)
                if cost is not None and here + cost < known[begin + len(word)]:
                    known[begin + len(word)], word_start[begin + len(word)] = here + cost, begin
            fresh, longer = known[begin] + self.unknown_start, unknown[begin]
            unknown[begin + 1] = min(fresh, longer) + self.unknown_letter
            run_start[begin + 1] = begin if fresh <= longer else run_start[begin]
        words, end = [], len(name)
        while end:
            begin = (run_start if known[end] > unknown[end] else word_start)[end]
            words.append(name[begin:end])
            end = begin
        return words[::-1]


class UrlClassifier:
    """Naive Bayes over the words of segmented hosts and paths."""

    def __init__(self, blocked: Iterable[str] = BLOCKED_PHRASES,
                 allowed: Iterable[str] = ALLOWED_PHRASES, smoothing: float = 0.5,
                 counts: Mapping[str, int] | None = None, total: int = 0):
        """``counts``: how often words occur among ``total`` words of text."""
        bad, good = (Counter(" ".join(p).split()) for p in (blocked, allowed))
        self.labelled = dict.fromkeys(bad + good, 1)
        if counts is None:
            self.words = WordModel(bad + good)
        else:
            self.use_words(counts, total)
        size = len(bad + good)
        self.weight = {w: math.log((bad[w] + smoothing) / (bad.total() + smoothing * size))
                       - math.log((good[w] + smoothing) / (good.total() + smoothing * size))
                       for w in bad + good}

    def use_words(self, counts: Mapping[str, int], total: int) -> None:
        """Split names by these words; only those inside the next names are needed."""
        self.words = WordModel(self.labelled | dict(counts), total + len(self.labelled))

    def tokens(self, host: str, path: str) -> list[str]:
        names = _TOKEN.findall(host)
        return ([w for name in names for w in self.words.split(name)]
                + _TOKEN.findall(path.lower()))

    def score(self, host: str, path: str) -> float:
        """Log odds of a bad address; words never seen count for neither side."""
        return sum(self.weight.get(w, 0.0) for w in self.tokens(host, path))


def _letter_runs(text: Column) -> Column:
    return F.explode(F.split(F.lower(text), r"[^\p{L}]+"))


def _host_names(pages: DataFrame) -> DataFrame:
    """``host, name``: the runs of letters in every host."""
    host = F.regexp_extract("url", _HEAD.pattern, 1).alias("host")
    return (pages.select(host).distinct().select("host", _letter_runs(F.col("host")).alias("name"))
            .where("length(name) > 1"))


def _with_keys(names: DataFrame) -> DataFrame:
    """Each name with the first letters (``key``) of all words that may be inside it.

    Names are only cut into pieces of that length, however long they are.
    """
    return (names.select("*", F.explode(F.expr("sequence(1, length(name) - 1)")).alias("start"))
            .select(*names.columns, F.explode(F.expr(
                f"transform(sequence(2, least({KEY_LETTERS}, length(name) - start + 1)), "
                "size -> substring(name, start, size))")).alias("key")).distinct())


def count_name_words(pages: DataFrame, docs: DataFrame) -> tuple[DataFrame, int]:
    """How often the words that may be inside host names occur in the documents
    (``word, n``), and the number of all words.

    Words of one letter are left out: they would take every name apart.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "words")
    (docs.select(_letter_runs(F.col("text")).alias("word")).where("length(word) > 1")
     .groupBy("word").agg(F.count("*").alias("n")).write.parquet(f"{path}/counts"))
    counts = spark.read.schema("word string, n long").parquet(f"{path}/counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    keys = _with_keys(_host_names(pages).select("name").distinct()).select("key").distinct()
    (counts.join(keys, _first_letters() == F.col("key"), "left_semi")
     .write.parquet(f"{path}/inside"))
    return spark.read.schema("word string, n long").parquet(f"{path}/inside"), total


def _first_letters() -> Column:
    return F.substring("word", 1, KEY_LETTERS)


def add_host_words(pages: DataFrame, counts: DataFrame) -> DataFrame:
    """``pages`` with ``words``: the counted words inside the names of each page's host."""
    inside = (_with_keys(_host_names(pages)).join(counts, _first_letters() == F.col("key"))
              .where(F.contains("name", "word"))
              .groupBy("host").agg(F.map_from_entries(F.collect_set(F.struct("word", "n"))).alias("words")))
    return (pages.withColumn("host", F.regexp_extract("url", _HEAD.pattern, 1))
            .join(inside, "host", "left").drop("host"))


def judge_urls(pages: DataFrame, rules: list[Rule], limit: float = 1.0,
               docs: DataFrame | None = None, shared_bytes: int = SHARED_BYTES) -> DataFrame:
    """Allow or block every page: ``page_id, host, path, rule, verdict, score``.

    The longest fitting rule decides; without one, the address is blocked when
    its log odds exceed ``limit``.  Null urls and urls without ``://`` have an
    empty host and path and are allowed; repeated rows are judged one by one; an
    empty table gives no rows; columns besides ``page_id`` and ``url`` are ignored.

    Host names are split by the words of ``docs``; without it, by those of the
    labelled phrases alone.  Every worker gets the words that may be inside names
    if they take at most ``shared_bytes``; otherwise a join gives each host its own.
    The verdicts are the same.
    """
    pages = pages.selectExpr("cast(page_id AS long) page_id", "url")
    counts, total = None, 0
    if docs is not None:
        words, total = count_name_words(pages, docs)
        size = words.agg(F.sum(F.octet_length("word") + WORD_BYTES)).first()[0] or 0
        if size <= shared_bytes:
            counts = {r.word: r.n for r in words.toLocalIterator()}
        else:
            pages = add_host_words(pages, words)
    shared = pages.sparkSession.sparkContext.broadcast((counts, total))

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, total = shared.value
        known, classifier = Rules(rules), UrlClassifier(counts=counts, total=total)
        for batch in batches:
            out = []
            for page_id, url, *words in zip(*(column.to_pylist() for column in batch.columns)):
                host, path = split_url(url)
                if words:
                    classifier.use_words(dict(words[0] or ()), total)
                rule, score = known.match(host, path), classifier.score(host, path)
                verdict = rule.verdict if rule else "block" if score > limit else "allow"
                out.append((page_id, host, path, rule and rule.pattern, verdict, score))
            columns = list(zip(*out)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [
                    pa.int64(), *[pa.string()] * 4, pa.float64()])],
                ["page_id", "host", "path", "rule", "verdict", "score"])

    return pages.mapInArrow(
        judge, "page_id long, host string, path string, rule string, verdict string, score double")
