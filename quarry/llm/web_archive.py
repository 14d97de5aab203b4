"""Web archives (WARC 1.1) that store every page content once.

Pages with equal content are common: copies under other addresses and repeated
visits.  Only headers are compared: they are grouped by the digest of their
payload, the newest page of a group becomes the original, and every other one
is written as a revisit record, which has headers of its own and names the
original instead of repeating the content.

An archive is a chain of gzip members, one per record, as archive tools expect.
Archives are written under new names and listed in a Parquet manifest that
Spark commits at the end, so files of failed or repeated tasks are never read.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from base64 import b32decode, b32encode
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.arrow_text import slices
from quarry.llm.token_files import open_file

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_ADDRESS = "about:blank"
END = b"\r\n\r\n"
#: Bytes read from an archive at once.
CHUNK = 1 << 18
#: Parts in which the headers of one payload are joined with their original.
PARTS = 32

MANIFEST_SCHEMA = "path string, n_records long"
RECORD_SCHEMA = ("page_id long, url string, payload_bytes long, payload_digest string, "
                 "record_type string, refers_to long, path string, position long")


def resolve_revisits(headers: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Page headers that revisit another page, with that page's id and address.

    ``headers`` has ``page_id``, ``url``, ``content`` (a digest) and
    ``payload_bytes``.  The original of a content is the page with the largest
    ``page_id``.  Copies are combined before the shuffle, and the join deals
    the headers of one content over ``PARTS`` keys, so a content that a third of
    all pages share loads no single task.
    """
    large = headers.where(F.col("payload_bytes") >= least_bytes)
    originals = (large.groupBy("content")
                 .agg(F.max(F.struct("page_id", "url")).alias("original"), F.count("*").alias("n"))
                 .where((F.col("n") > 1) & F.col("original.page_id").isNotNull())
                 .select("content", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"),
                         F.col("original.page_id").alias("refers_to"),
                         F.col("original.url").alias("refers_to_url")))
    part = F.pmod(F.hash("page_id"), F.lit(PARTS))
    return (large.select("page_id", "content", part.alias("part")).distinct()
            .join(originals, ["content", "part"])
            .where(~F.col("page_id").eqNullSafe(F.col("refers_to"))).drop("part"))


def record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}')}>"


def header_lines(fields: dict[str, object]) -> bytes:
    return "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None).encode()


def address(url: str | None) -> str:
    """An address fit for a header: white space, control and non-ASCII characters encoded."""
    return quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else NO_ADDRESS


def write_record(page: dict, date: str) -> bytes:
    """One record: the page with its payload, or a revisit of ``refers_to`` without it."""
    payload = (page["html"] or "").encode()
    digest, revisit = page["payload_digest"], page["refers_to"] is not None
    block = b"HTTP/1.1 200 OK\r\n" + header_lines({
        "Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)}) + b"\r\n"
    if not revisit:
        block += payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(page["page_id"], digest), "WARC-Date": date,
        "WARC-Target-URI": address(page["url"]),
        "WARC-Payload-Digest": "sha1:" + b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block),
        "Page-ID": page["page_id"]}
    if revisit:
        fields |= {"WARC-Profile": REVISIT_PROFILE,
                   "WARC-Refers-To": record_id(page["refers_to"], digest),
                   "WARC-Refers-To-Target-URI": address(page["refers_to_url"]),
                   "Refers-To-Page-ID": page["refers_to"]}
    return b"WARC/1.1\r\n" + header_lines(fields) + b"\r\n" + block + END


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 1000,
                   level: int = 6) -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) as archives, each content once.

    Pages with equal payloads of at least ``least_bytes`` bytes revisit the one
    with the largest ``page_id``; smaller ones are all written whole.  Null html
    is an empty payload.  Rows that repeat the original's ``page_id`` and content
    are written whole too.  A page without an id never is an original.  Other
    columns are ignored; an empty table gives an empty manifest.  ``folder``
    must be new and on storage that all executors reach.  Returns the manifest:
    path and number of records.
    """
    files = f"{folder}/files"
    store, name = fs.FileSystem.from_uri(files)
    store.create_dir(name, recursive=True)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    # SHA-1 is what archives state; equality is decided by a digest without known collisions.
    pages = pages.select(F.col("page_id").cast("long"), "url", "html",
                         F.sha2(html, 256).alias("content"))
    revisits = resolve_revisits(pages.select("page_id", "url", "content",
                                             F.octet_length(html).alias("payload_bytes")), least_bytes)
    revisits = revisits.withColumnsRenamed({"page_id": "of", "content": "of_content"})
    resolved = pages.join(revisits, pages.page_id.eqNullSafe(revisits.of)
                          & (pages.content == revisits.of_content), "left")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, n = None, 0
        for batch in batches:
            for page in (p for part in slices(batch, "html") for p in part.to_pylist()):
                if out is None:
                    path = f"{files}/{uuid.uuid4().hex}.warc.gz"
                    out = open_file(path, write=True)
                packer = zlib.compressobj(level, wbits=31)
                out.write(packer.compress(write_record(page, date)) + packer.flush())
                n += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [n]})

    (resolved.select("page_id", "url", "html", F.sha1(html).alias("payload_digest"), "refers_to",
                     "refers_to_url")
     .mapInArrow(write, MANIFEST_SCHEMA).write.parquet(f"{folder}/manifest"))
    return pages.sparkSession.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def gzip_members(source) -> Iterator[tuple[int, bytes]]:
    """Position and content of every gzip member of an open file, one in memory at a time."""
    data, position = source.read(CHUNK), 0
    while data:
        unpacker, content, size = zlib.decompressobj(wbits=31), bytearray(), 0
        while not unpacker.eof:
            if not data and not (data := source.read(CHUNK)):
                raise ValueError("the archive ends inside a record")
            content += unpacker.decompress(data)
            size += len(data) - len(unpacker.unused_data)
            data = unpacker.unused_data
        yield position, bytes(content)
        position += size
        data = data or source.read(CHUNK)


def parse_fields(lines: bytes) -> dict[str, str]:
    return dict(re.findall(r"^([^:\r\n]+): ([^\r\n]*)", lines.decode(), re.MULTILINE))


def read_record(record: bytes) -> dict:
    """The page of one record; a payload that differs from its digest is an error."""
    head, block = record.split(END, 1)
    fields = parse_fields(head)
    block = block[:int(fields["Content-Length"])]
    http, payload = block.split(END, 1)
    digest = b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    if fields["WARC-Type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    number = {name: int(fields[name]) if name in fields else None
              for name in ("Page-ID", "Refers-To-Page-ID")}
    return {"page_id": number["Page-ID"], "url": fields["WARC-Target-URI"],
            "payload_bytes": int(parse_fields(http)["Content-Length"]), "payload_digest": digest,
            "record_type": fields["WARC-Type"], "refers_to": number["Refers-To-Page-ID"],
            "html": payload.decode() if fields["WARC-Type"] == "response" else None}


def read_archives(spark: SparkSession, folder: str, with_html: bool = False) -> DataFrame:
    """Every record of the archives in ``folder``, payloads checked against their digests.

    Columns: ``page_id``; ``url`` as in the archive; ``payload_bytes`` and
    ``payload_digest`` (SHA-1, hexadecimal) of the whole payload, also for
    revisits; ``record_type``; ``refers_to``, the ``page_id`` that a revisit
    repeats; ``path`` and ``position`` of the record's gzip member.
    ``with_html`` adds ``html``, null for revisits.
    """
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    schema = RECORD_SCHEMA + ", html string" * with_html
    names = [field.split()[0] for field in schema.split(", ")]

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with open_file(path) as source:
                    rows, held = [], 0
                    for position, record in gzip_members(source):
                        page = read_record(record) | {"path": path, "position": position}
                        rows.append({name: page[name] for name in names})
                        held += len(record) if with_html else 500
                        if held > CHUNK * 16:
                            yield _batch(rows)
                            rows, held = [], 0
                    if rows:
                        yield _batch(rows)

    return manifest.repartition(max(1, manifest.count())).mapInArrow(read, schema)


def _batch(rows: list[dict]) -> pa.RecordBatch:
    kinds = {"page_id": pa.int64(), "refers_to": pa.int64(), "html": pa.string()}
    return pa.RecordBatch.from_pydict({
        name: pa.array([row[name] for row in rows], kinds.get(name)) for name in rows[0]})
