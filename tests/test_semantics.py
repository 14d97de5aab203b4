"""Edge cases of cleaning, tags, words, profiles and thresholds, on small
tables built here (all rows are made up for the tests)."""

from collections import Counter

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from quarry.functions.numbers import lenient_int
from quarry.operators import clean, profile
from quarry.operators.text import top_words, word_count
from quarry.sources.schemas import MOVIE_CATALOG


def test_lenient_year(spark):
    values = [" 1994 ", "1994.7", "1994.0", "(1994)", "1994–1995", "未知", "", None, "1e3",
              "3000000000", "-0.5", "abc"]
    df = spark.createDataFrame([(v,) for v in values], "y string")
    got = [r[0] for r in df.select(lenient_int(F.col("y"))).collect()]
    assert got == [1994, 1994, 1994, None, None, None, None, None, None, None, 0, None]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from("aBİΣσ ,.\t\n　 \u001cxY"), max_size=30),
                max_size=8))
def test_word_count_matches_python(spark, lines):
    df = spark.createDataFrame([(l,) for l in lines], "value string")
    got = {r["word"]: r["count"] for r in word_count(df).collect()}
    want = Counter(w.lower() for l in lines for w in l.split())
    assert got == dict(want)


def test_top_words_tie_break(spark):
    df = spark.createDataFrame([("b a c b a c d",)], "value string")
    got = [(r.word, r["count"]) for r in top_words(word_count(df), 2).collect()]
    assert got == [("a", 2), ("b", 2)]


def _movies(spark, rows):
    full = []
    for r in rows:
        d = dict(movie_id=1, title="t", original_title=None, year="2000", rating_score=7.0,
                 rating_count=6000.0, collect_count=1, genres="g", directors=None,
                 countries=None, summary=None)
        d.update(r)
        full.append(tuple(d[f] for f in MOVIE_CATALOG.fieldNames()))
    return spark.createDataFrame(full, MOVIE_CATALOG)


def test_missing_meanings(spark):
    nan = float("nan")
    raw = _movies(spark, [dict(genres=None), dict(rating_score=nan), dict(genres="  "),
                          dict(genres="\t"), dict(year="")])
    missing = {r.column_name: r.missing_count for r in profile.missing_profile(raw).collect()}
    assert missing["genres"] == 2 and missing["rating_score"] == 1 and missing["year"] == 1
    kept = clean.drop_incomplete(raw).collect()
    assert len(kept) == 3                      # blank genres and blank year stay
    filled = clean.fill_defaults(raw).first()
    assert filled.summary == "暂无简介" and filled.directors == "未知导演"
    counts = profile.non_null_counts(clean.clean_movies(raw)).first()
    assert counts.year == 2 and counts.rating_score == 3


def test_empty_table(spark):
    raw = spark.createDataFrame([], MOVIE_CATALOG)
    prof = profile.missing_profile(raw).collect()
    assert len(prof) == 11 and all(r.missing_count == 0 and r.missing_ratio == 0.0 for r in prof)
    audit = profile.cleaning_audit(raw).first()
    assert (audit.rows_before, audit.rows_after, audit.rows_removed) == (0, 0, 0)


# Made-up field values chosen to break naive CSV handling.
_TRICKY = st.one_of(st.none(), st.text(alphabet=st.sampled_from(
    ' a"b,\n\r\t　é中\\'), max_size=12))


def test_word_count_over_text_files(spark, tmp_path):
    from quarry.plans.text import top_words_in_files
    # Made-up notes for the test.
    (tmp_path / "notes.txt").write_text("Spark on Kubernetes\nspark  cloud\n\nSPARK, cloud\n")
    got = [(r.word, r["count"]) for r in top_words_in_files(spark, str(tmp_path)).collect()]
    assert got == [("cloud", 2), ("spark", 2), ("kubernetes", 1), ("on", 1), ("spark,", 1)]


def _python_genre_stats(rows, min_count, limit):
    """Query 1 by the rule, in plain Python with exact decimal rounding."""
    import re
    from decimal import ROUND_HALF_UP, Decimal
    groups = {}
    for r in rows:
        if r["genres"] is None or r["year"] is None or r["rating_score"] is None \
                or r["rating_score"] != r["rating_score"]:
            continue
        votes = r["rating_count"]
        votes = None if votes is None or votes != votes else int(votes)
        for tag in r["genres"].split("/"):
            tag = tag.strip(" ")
            if tag:
                groups.setdefault(tag, []).append((r["rating_score"], votes))
    def mean(values, places):
        values = [Decimal(repr(v)) for v in values if v is not None]
        if not values:
            return None
        q = Decimal(1).scaleb(-places)
        return float((sum(values) / len(values)).quantize(q, rounding=ROUND_HALF_UP))
    out = [(g, len(v), mean([s for s, _ in v], 3), mean([c for _, c in v], 1))
           for g, v in groups.items() if len(v) >= min_count]
    return sorted(out, key=lambda x: (-x[1], x[0].encode("utf-8")))[:limit]


# Made-up catalogue fields for the test: tag lists with padding, empties,
# repeats, tabs and U+3000, one-decimal scores, NaN and NULL.
_GENRES = st.one_of(st.none(), st.lists(st.sampled_from(
    ["a", " a", "b ", "", "  ", "\tc", "　d", "A"]), max_size=4).map("/".join))
_SCORE = st.one_of(st.none(), st.just(float("nan")),
                   st.integers(0, 99).map(lambda i: i / 10))
_VOTES = st.one_of(st.none(), st.just(float("nan")), st.integers(0, 10_000).map(float),
                   st.just(2.5))


def _python_lenient_int(text):
    import re
    from decimal import Decimal
    if text is None:
        return None
    core = text.strip(" ")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", core):
        return None
    value = int(Decimal(core))                    # truncates toward zero
    return value if -2**31 <= value < 2**31 else None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=st.sampled_from("0123456789.+- \tx"),
                                             max_size=14)), min_size=1, max_size=30))
def test_lenient_int_matches_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "y string")
    got = [r[0] for r in df.select(lenient_int(F.col("y"))).collect()]
    assert got == [_python_lenient_int(t) for t in texts]
