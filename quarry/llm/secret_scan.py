"""Credentials left in texts, including keys that only their neighbours give away.

Three kinds show by themselves: assignments to names such as ``password``,
access key ids and long hexadecimal strings.  A bare secret key looks like any
other encoded string, so it is a weak candidate.  It is reported, as ``linked``,
only if a complementary part of a credential (an access identifier or an
endpoint) lies within its scope: an interval join of the parts of one text.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                        r"""([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS_ID = re.compile(r"AKIA[A-Z0-9]+")
HEXADECIMAL = re.compile(r"[0-9a-f]{24,}")
SHORTEST_VALUE, SHORTEST_ACCESS_ID = 6, 20

#: A bare key: base64, also in its form for addresses, with capitals, small letters and digits.
BARE_KEY = re.compile(r"(?<![A-Za-z0-9+/_-])([A-Za-z0-9+/_-]{22,86}+)(={0,2}+)(?![A-Za-z0-9+/=_-])")
#: What 16, 18, 20, 24, 27, 30, 32, 36, 48 and 64 bytes take in base64, without padding.
KEY_LENGTHS = frozenset([22, 24, 27, 32, 36, 40, 43, 48, 64, 86])
ACCOUNT = re.compile(r"""(?:client_?id|user(?:name)?|login|account)["']?\x20*[:=]\x20*["']?"""
                     r"""[A-Za-z0-9_.@-]{3,}""", re.IGNORECASE | re.ASCII)
#: A host is only tried from its first character on, which keeps long runs of letters cheap.
ENDPOINT = re.compile(r"""[a-z][a-z0-9+]{1,15}://[^\s"'<>]+|(?<![a-z0-9.-])[a-z0-9.-]+\.amazonaws\.com""")

#: How many characters may lie between the parts of one credential.
SCOPE = 400

KINDS = ("assign", "access", "hex", "linked")
SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def plain_secrets(text: str) -> list[tuple[str, int, int]]:
    """Secrets that show by themselves, as kind, start and end in code points."""
    return ([("assign", *m.span()) for m in ASSIGNMENT.finditer(text)
             if len(m[2]) >= SHORTEST_VALUE]
            + [("access", *m.span()) for m in ACCESS_ID.finditer(text)
               if len(m[0]) >= SHORTEST_ACCESS_ID]
            + [("hex", *m.span()) for m in HEXADECIMAL.finditer(text)])


def near(span: tuple[int, int], starts: list[int], ends: list[int], scope: int) -> bool:
    """Whether one of the disjoint, sorted intervals lies within ``scope`` of ``span``."""
    return bisect_right(starts, span[1] + scope) > bisect_left(ends, span[0] - scope)


def bare_keys(text: str, endpoints: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Strings that may be keys.  Inside an address, slashes separate the parts of a
    path, so only the 40 characters of the commonest keys may have them there."""
    keys = []
    for m in BARE_KEY.finditer(text):
        key, padding = m.groups()
        if (len(key) in KEY_LENGTHS and len(padding) in (0, -len(key) % 4)
                and re.search("[A-Z]", key) and re.search("[a-z]", key) and re.search("[0-9]", key)
                and not (re.search("[+/]", key) and re.search("[_-]", key))
                and (len(key) == 40 or "/" not in key
                     or not any(s <= m.start() < e for s, e in endpoints))):
            keys.append(m.span())
    return keys


def linked_secrets(text: str, found: list[tuple[str, int, int]],
                   scope: int = SCOPE) -> list[tuple[str, int, int]]:
    """Bare keys with an access identifier or endpoint in their scope."""
    endpoints = [m.span() for m in ENDPOINT.finditer(text)] if BARE_KEY.search(text) else []
    keys = bare_keys(text, endpoints)
    taken = sorted(f[1:] for f in found if f[0] != "access")
    keys = [k for k in keys if not any(near(k, [s], [e], -1) for s, e in taken[
        max(0, bisect_left(taken, k) - 1):bisect_right(taken, (k[1],))])]
    if not keys:
        return []
    parts = [[f[1:] for f in found if f[0] == "access"],
             [m.span() for m in ACCOUNT.finditer(text)], endpoints]
    parts = [([s for s, _ in p], [e for _, e in p]) for p in parts]
    return [("linked", *key) for key in keys if any(near(key, *p, scope) for p in parts)]


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """All secrets of a text by start, then kind in the order of ``KINDS``."""
    found = plain_secrets(text or "")
    found += linked_secrets(text or "", found)
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0])))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every document: ``doc_id, secrets`` (kind, start, end; end exclusive).

    Positions count code points.  Null and empty texts have none; an empty table
    gives no rows; repeated rows are scanned one by one; columns besides ``doc_id`` and ``text`` are ignored.
    """
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), f)) for f in find_secrets(t.as_py())]
                     for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, SPANS)],
                                             ["doc_id", "secrets"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, secrets array<struct<kind:string,start:int,end:int>>")


def written_spans(secrets: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(
        ":", s["kind"], s["start"], s["end"])), ",")


def of_kind(kind: str) -> Column:
    return F.filter("secrets", lambda s: s["kind"] == kind)


def secret_report(docs: DataFrame) -> DataFrame:
    """Number of plain secrets of each kind, a digest of them, and all spans."""
    found = scan_secrets(docs)
    number = [F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in KINDS[:3]]
    plain = F.filter("secrets", lambda s: s["kind"] != "linked")
    return found.select("doc_id", *number, F.sha2(written_spans(plain), 256).alias("base_sha256"),
                        written_spans(F.col("secrets")).alias("spans"))
