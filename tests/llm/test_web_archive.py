"""Web archives: exact round trip, revisits against a plain re-statement of the rule."""

import gzip
import hashlib
from collections import defaultdict

import pytest

from quarry.llm import web_archive
from quarry.session import scratch_path

PAGES = "page_id long, url string, html string, content string, refers_to long"


def archive(spark, rows, **options):
    folder = scratch_path(spark, "archives")
    pages = spark.createDataFrame([(*r, "x", 1) for r in rows], PAGES).repartition(3)
    web_archive.write_archives(pages, folder, **options)
    return folder


def test_round_trip_and_revisits(spark):
    long = "<p>\r\n\r\nWARC/1.1\r\n\r\n é 😀 \x00</p>" * 60
    rows = [(i, f"http://a.example/{i}", long if i % 3 else f"page {i}") for i in range(200)]
    rows += [(300, None, None), (301, "", ""), (302, "http://b.example/ü x\r\nWARC-Type: warcinfo", "b" * 999),
             (303, "u", "b" * 999), (304, "u", "c" * 1000), (305, "u", "c" * 1000),
             (306, "u", "é" * 500), (307, "u", "é" * 500), (308, "u", "d" * 3_000_000),
             (None, "u", "c" * 1000), (None, "u", "e" * 1000)]
    same = defaultdict(list)
    for i, _, html in rows:
        if i is not None:
            same[html].append(i)
    folder = archive(spark, rows)
    got = web_archive.read_archives(spark, folder, with_html=True).collect()
    assert len(got) == len(rows)
    html_of = {r.page_id: r.html for r in got if r.record_type == "response"}
    want = {(i, h): h or "" for i, _, h in rows}
    found = {}
    for r in got:
        html = r.html if r.record_type == "response" else html_of[r.refers_to]
        found[r.page_id, html] = r
    for (i, _), html in want.items():
        r, data = found[i, html], html.encode()
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        newest = max(same[html], default=None)
        original = newest if len(data) >= 1000 and newest != i else None
        assert (r.record_type, r.refers_to) == ("revisit" if original else "response", original)
    # Ordinary tools read the archives, and an address cannot add header lines.
    for row in spark.read.parquet(f"{folder}/manifest").collect():
        with gzip.open(row.path.removeprefix("file:")) as f:
            assert f.read().count(b"\r\nWARC-Record-ID: ") == row.n_records
    assert not any("\n" in r.url for r in got)


def test_repeated_rows_of_the_original_stay_whole(spark):
    got = web_archive.read_archives(spark, archive(spark, [(5, "u", "z" * 2000)] * 2 + [(4, "u", "z" * 2000)]))
    assert sorted((r.page_id, r.record_type, r.refers_to) for r in got.collect()) == [
        (4, "revisit", 5), (5, "response", None), (5, "response", None)]


def test_empty_table(spark):
    assert web_archive.read_archives(spark, archive(spark, [])).count() == 0


def test_damage_is_noticed():
    page = {"page_id": 1, "url": "u", "html": "text", "refers_to": None, "refers_to_url": None,
            "payload_digest": hashlib.sha1(b"text").hexdigest()}
    record = web_archive.write_record(page, "2026-01-01T00:00:00Z")
    assert web_archive.read_record(record)["html"] == "text"
    with pytest.raises(ValueError):
        web_archive.read_record(record.replace(b"text\r\n\r\n", b"tent\r\n\r\n"))
