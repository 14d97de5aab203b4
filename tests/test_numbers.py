"""Lenient numbers, exact ratios and means at their limits."""

from pyspark.sql import functions as F

from quarry.functions.numbers import lenient_bigint, lenient_int
from quarry.operators.profile import missing_profile
from quarry.plans import movies
from tests.conftest import data_dir


def test_text_is_cut_to_an_integer(spark):
    cases = {"1994\n": None, "1994.99999999999": 1994, " 1994 ": 1994, "-1.9": -1, ".5": 0,
             "-.5": 0, "+7.": 7, "": None, ".": None, "(1994)": None, "99999999999": None, None: None}
    rows = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: r.n for r in rows.select("v", lenient_int("v").alias("n")).collect()}
    assert got == cases
    big = rows.where("v = '99999999999'").select(lenient_bigint("v")).first()[0]
    assert big == 99999999999


def test_missing_ratio_is_rounded_once(spark):
    rows = spark.range(201).select(F.when(F.col("id") < 2, F.col("id")).alias("x"))
    assert missing_profile(rows).first().missing_ratio == 0.99


def test_schema_report_lists_the_stored_columns(spark):
    from quarry.session import scratch_path
    folder = scratch_path(spark, "schema")
    spark.sql("SELECT 1L AS Movie_ID, 'x' AS extra").write.parquet(f"{folder}/movie_catalog.parquet")
    got = [tuple(r) for r in movies.movie_schema_report(spark, folder).collect()]
    assert got == [(1, "Movie_ID", "bigint"), (2, "extra", "string")]


def test_sql_analysis_gives_the_four_results(spark):
    folder = data_dir("sf0.01")
    _, results = movies.movie_sql_analysis_job(spark, folder)
    for name, result in results.items():
        assert result.collect() == getattr(movies, name)(spark, folder).collect(), name


def test_csv_report_equals_the_analyses_of_the_table(spark):
    folder = data_dir("sf0.01")
    rows = movies.movie_csv_analysis(spark, folder).collect()
    for name, score in (("genre_stats", "avg_rating"), ("top_rated_movies", "rating_score"),
                        ("yearly_trend", "avg_rating"), ("top_movies_per_genre", "rating_score")):
        want = sorted(r[score] for r in getattr(movies, name)(spark, folder).collect())
        assert sorted(r.score for r in rows if r.report == name) == want
