"""The stored current catalogue, versioned tables and the CSV cleaning job."""

import math
import os

import pytest
from pyspark.sql import functions as F

from quarry.plans import movies
from quarry.session import scratch_path
from quarry.sources.schemas import MOVIE_CATALOG
from tests.conftest import data_dir, rows_equal


def movie(movie_id, votes, title="t", **more):
    values = {"movie_id": movie_id, "title": title, "rating_count": votes, **more}
    return tuple(values.get(name) for name in MOVIE_CATALOG.fieldNames())


def table(spark, *rows):
    return spark.createDataFrame(list(rows), MOVIE_CATALOG)


def votes(df):
    return {r.movie_id: r.rating_count for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_catalogue_of_one_row_per_movie(spark, folder):
    raw = movies.raw_movies(spark, data_dir(folder))
    current = movies.current_movie_catalog(spark, data_dir(folder))
    assert current.count() == raw.select("movie_id").distinct().count()
    assert current.join(raw, [current[c].eqNullSafe(raw[c]) for c in raw.columns], "left_anti").count() == 0


def test_csv_cleaning_equals_cleaning_of_the_table(spark):
    for folder in ("sf0.01", "odd"):
        got = movies.clean_movie_csv(spark, data_dir(folder))
        ok, extra, missing = rows_equal(got.collect(), movies.cleaned_movies(spark, data_dir(folder)).collect())
        assert ok, (extra, missing)


def test_year_digits_decide_whether_a_number_is_readable(spark):
    years = {"1994.99999999999": 1994, "9" * 30: None, "+7.": 7, "-.5": 0, "(1994)": "dropped", "": "dropped"}
    folder = scratch_path(spark, "years")
    table(spark, *[movie(i, 1.0, year=y, rating_score=1.0, genres="a") for i, y in enumerate(years)]
          ).write.parquet(f"{folder}/movie_catalog.parquet")
    got = {r.movie_id: r.year for r in movies.coerce_numeric_movies(spark, folder).collect()}
    assert [got.get(i, "dropped") for i in range(len(years))] == list(years.values())
    assert {r.year for r in movies.movie_quarantine(spark, folder).collect()} == {"(1994)", ""}
    stats = movies.genre_stats_coerced(spark, folder, min_count=1).first()
    assert stats.movie_count == 4
