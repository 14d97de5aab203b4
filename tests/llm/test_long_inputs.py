"""Very long and very repetitive inputs take time in proportion to their length, and
splitting, matching and scanning give the same as trying everything."""

import itertools
import math
import random
import re
import time

import numpy as np
import pyarrow as pa

from quarry.llm import decontamination, secret_scan, url_filter


def seconds(work):
    start = time.perf_counter()
    work()
    return time.perf_counter() - start


def match(texts, items, size=10):
    return decontamination.match_texts(pa.array(texts), [decontamination.benchmark_block(items, size)], size)


def test_repeated_passages():
    word = "again " * 40_000
    found = {}
    assert seconds(lambda: found.update(match([word, "x " + word], [("a", word)]))) < 60
    assert found["longest_match"].tolist() == [40_000] * 2 and found["longest_at"].tolist() == [0, 1]
    instruction = " ".join(f"step{k}" for k in range(60))
    items = [(str(k), f"{instruction} question {k} of all") for k in range(20_000)]
    text = f"{instruction} and {instruction} question 7 of all " * 400
    assert seconds(lambda: found.update(match([text], items))) < 60
    assert found["items"][0].as_py() == sorted(str(k) for k in range(20_000))
    assert found["longest_match"][0] == 64 and found["longest_at"][0] == 61


def test_longest_matches_equal_brute_force():
    draw = random.Random(5)
    for _ in range(80):
        items = [draw.choices("abc", k=draw.randint(0, 25)) for _ in range(4)]
        text = draw.choices("abcd", k=60)
        got = match([" ".join(text)], [(str(i), " ".join(t)) for i, t in enumerate(items)], 3)
        spans = [(b - a, -a) for a, b in itertools.combinations(range(61), 2)
                 if b - a >= 3 and any(text[a:b] == t[k:k + b - a] for t in items for k in range(len(t)))]
        if spans:
            length, at = max(spans)
            assert (got["longest_match"][0], got["longest_at"][0]) == (length, -at)


def test_secret_scan_of_long_runs():
    for text in ("a" * 1_000_000, "aB3" * 300_000, "a." * 500_000, "password" * 100_000, "AKIA" * 200_000,
                 "user=" * 200_000, "https://" * 100_000):
        assert seconds(lambda: secret_scan.find_secrets(text)) < 20


def test_endpoints_are_those_of_the_plain_pattern():
    plain = re.compile(r"""[a-z][a-z0-9+]{1,15}://[^\s"'<>]+|[a-z0-9.-]+\.amazonaws\.com""")
    draw = random.Random(6)
    pieces = [".amazonaws.com", "s3", "://", "a", "-", ".", " ", "X", "http", "9"]
    for _ in range(50_000):
        text = "".join(draw.choices(pieces, k=draw.randint(1, 9)))
        assert [m.span() for m in plain.finditer(text)] == [m.span() for m in secret_scan.ENDPOINT.finditer(text)]


def test_names_split_as_cheaply_as_possible():
    draw = random.Random(7)
    words = {"".join(draw.choices("ab", k=draw.randint(1, 12))): draw.randint(1, 50) for _ in range(60)}
    model = url_filter.WordModel(words)

    def cheapest(name):
        """Cost of the best split, over all cuts and all choices of unknown runs."""
        best = math.inf
        for cuts in itertools.product([0, 1], repeat=len(name) - 1):
            ends = [k + 1 for k, cut in enumerate(cuts) if cut] + [len(name)]
            parts = [name[a:b] for a, b in zip([0] + ends, ends)]
            best = min(best, sum(price(p) for p in parts))
        return best

    def price(part):
        return min(model.cost.get(part, math.inf), model.unknown_start + model.unknown_letter * len(part))

    for _ in range(60):
        name = "".join(draw.choices("abc", [5, 5, 1], k=draw.randint(1, 11)))
        parts = model.split(name)
        assert "".join(parts) == name and math.isclose(sum(map(price, parts)), cheapest(name))


def test_long_host_names(spark):
    hosts = ["freecasino" * 400, "x" * 4000, "snow.org", "freecasinobonus.org"]
    docs = spark.createDataFrame([(1, "Snow and a very long wordwithoutanyspaces. " * 9), (2, "casino " * 3000)],
                                 "doc_id long, text string")
    pages = spark.createDataFrame([(i, f"http://{h}/") for i, h in enumerate(hosts)], "page_id long, url string")
    got = {}
    assert seconds(lambda: got.update({r.page_id: r.verdict for r in url_filter.judge_urls(
        pages, [], docs=docs).collect()})) < 60
    assert got == {0: "block", 1: "allow", 2: "allow", 3: "block"}
    assert url_filter.judge_urls(pages.limit(0), [], docs=docs).count() == 0


def test_no_secrets_in_an_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string, secrets int")
    assert secret_scan.secret_report(none).count() == 0
    assert np.array_equal(match([], [("a", "b")])["n_hit"], [])
