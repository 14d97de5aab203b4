"""Movie catalogue jobs: profiling, cleaning, the four analytical queries and
their variants.

All jobs read ``movie_catalog`` with its declared schema.  Only the columns a
job needs reach the scan, and the NOT NULL checks of cleaning are pushed into
it.
"""

from __future__ import annotations

import itertools
import logging
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.strings import split_tags
from quarry.operators import catalog, clean, profile
from quarry.operators.merge import largest_rows, merge_rows, number_order
from quarry.operators.related import most_alike
from quarry.operators.text import word_count
from quarry.plans.text import DUCK_WORD_SEPARATORS, duck_lower
from quarry.session import scratch_path
from quarry.sources.csv import read_csv, write_csv
from quarry.sources.schemas import MOVIE_CATALOG
from quarry.sources.tables import read_table, table_path
from quarry.sources.versions import VersionedTable

TABLE = "movie_catalog"
log = logging.getLogger(__name__)
NUMERIC_COLUMNS = ("year", "rating_score", "rating_count", "collect_count")


def raw_movies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


def cleaned_movies(spark: SparkSession, folder: str, coerce_first: bool = False) -> DataFrame:
    return clean.clean_movies(raw_movies(spark, folder), coerce_first=coerce_first)


def tagged_movies(spark: SparkSession, folder: str, coerce_first: bool = False) -> DataFrame:
    return catalog.explode_tags(cleaned_movies(spark, folder, coerce_first))


# --- simple steps -----------------------------------------------------------

def movie_schema_report(spark: SparkSession, folder: str) -> DataFrame:
    """The stored catalogue's columns with 1-based position and Spark type name."""
    return profile.schema_table(spark, spark.read.parquet(table_path(folder, TABLE)))


def movie_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Five raw rows for a first look."""
    return profile.preview(raw_movies(spark, folder), 5)


def drop_incomplete_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows without NULL genres or year and without NULL/NaN score."""
    return clean.drop_incomplete(raw_movies(spark, folder))


def fill_movie_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with NULL summary, directors and countries given default texts."""
    return clean.fill_defaults(raw_movies(spark, folder))


def cast_movie_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with year as int and vote columns as bigint, leniently cast."""
    return clean.cast_columns(raw_movies(spark, folder))


def coerce_numeric_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Single-machine cleaning: parse numbers first, drop rows lacking them, cast."""
    raw = raw_movies(spark, folder)
    df = clean.drop_incomplete(clean.coerce_numeric(raw))
    return clean.cast_columns(df).select(*raw.columns)


def explode_genres(spark: SparkSession, folder: str) -> DataFrame:
    """One row per genre tag of every raw row: ``movie_id, genres, genre``."""
    return catalog.explode_tags(raw_movies(spark, folder), keep=["movie_id", "genres"])


def movies_in_year_range(spark: SparkSession, folder: str, lo: int = 2000,
                         hi: int = 2021) -> DataFrame:
    """Cleaned rows with ``lo <= year <= hi``."""
    return clean.filter_range(cleaned_movies(spark, folder), "year", lo, hi)


# --- profiles ---------------------------------------------------------------

def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows before and after cleaning and how many it removed."""
    return profile.cleaning_audit(raw_movies(spark, folder))


def missing_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per raw column, with their share of rows."""
    return profile.missing_profile(raw_movies(spark, folder))


def movie_numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of the cleaned numeric columns."""
    return profile.numeric_summary(cleaned_movies(spark, folder), NUMERIC_COLUMNS)


def non_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Non-NULL values per cleaned column."""
    return profile.non_null_counts(cleaned_movies(spark, folder))


# --- the four analytical queries and variants -------------------------------

def genre_stats(spark: SparkSession, folder: str, min_count: int = 100,
                limit: int = 15) -> DataFrame:
    """Query 1: the largest genres (at least ``min_count`` rows) with mean score and votes."""
    return catalog.tag_stats(tagged_movies(spark, folder), "genre", min_count, limit)


def genre_stats_coerced(spark: SparkSession, folder: str, min_count: int = 100,
                        limit: int = 15) -> DataFrame:
    """Query 1 with single-machine cleaning; counts rows with a non-NULL movie_id."""
    tagged = tagged_movies(spark, folder, coerce_first=True)
    return catalog.tag_stats(tagged, "genre", min_count, limit, count_col="movie_id")


def timed_genre_stats(spark: SparkSession, folder: str) -> tuple[DataFrame, dict]:
    """Query 1 from raw read to collected rows, timed.

    Returns the collected rows as a DataFrame and a report with the elapsed
    seconds (session start excluded) and the number of executors.
    """
    start = time.perf_counter()
    rows = genre_stats(spark, folder).collect()
    elapsed = time.perf_counter() - start
    sc = spark.sparkContext
    # One entry is the driver, which in local mode is the only executor.
    executors = max(len(sc._jsc.sc().statusTracker().getExecutorInfos()) - 1, 1)
    report = {"seconds": elapsed, "executors": executors, "rows": len(rows),
              "parallelism": sc.defaultParallelism}
    schema = "genre string, movie_count bigint, avg_rating double, avg_rating_count double"
    return spark.createDataFrame(rows, schema), report


def genre_stats_timed(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark form of Query 1: same rows as ``genre_stats``, timed end to end.

    The elapsed seconds and executor count are logged; ``timed_genre_stats``
    returns them.
    """
    df, report = timed_genre_stats(spark, folder)
    log.info("genre_stats_timed: %.3f s on %d executor(s)", report["seconds"], report["executors"])
    return df


def yearly_trend(spark: SparkSession, folder: str, lo: int = 2000, hi: int = 2021) -> DataFrame:
    """Query 3: per release year in the range, count, mean score and mean votes."""
    return catalog.yearly_trend(cleaned_movies(spark, folder), lo, hi)


def top_rated_movies(spark: SparkSession, folder: str, min_votes: int = 5000,
                     n: int = 10) -> DataFrame:
    """Query 2: the best-scored movies with at least ``min_votes`` votes."""
    return catalog.top_rated(cleaned_movies(spark, folder), min_votes, n)


def top_movies_per_genre(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """Query 4: the ``n`` best-scored movies of every genre."""
    return catalog.top_per_tag(tagged_movies(spark, folder), "genre", n)


def genre_yearly_trend(spark: SparkSession, folder: str, lo: int = 2000,
                       hi: int = 2021) -> DataFrame:
    """Per genre and year in the range: count, mean score and mean votes."""
    tagged = clean.filter_range(tagged_movies(spark, folder), "year", lo, hi)
    return catalog.group_stats(tagged, ["genre", "year"])


def country_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per production country of the cleaned catalogue: count, mean score and votes."""
    exploded = catalog.explode_tags(cleaned_movies(spark, folder), "countries", "country")
    return catalog.group_stats(exploded, ["country"])


def director_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per director of the cleaned catalogue: count and mean score."""
    exploded = catalog.explode_tags(cleaned_movies(spark, folder), "directors", "director")
    return catalog.group_stats(exploded, ["director"], with_votes=False)


def duplicate_movie_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Movie ids in more than one raw row, with row and distinct-version counts."""
    return catalog.duplicate_ids(raw_movies(spark, folder))


def quarantined_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows that cleaning rejects or whose year is unreadable, with the reason."""
    return catalog.quarantine(raw_movies(spark, folder))


def movie_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine job: write the rejected rows to their own table, log the count
    per reason, and return the rows as written."""
    out = scratch_path(spark, "movie-quarantine")
    counts = write_quarantine(spark, folder, out).collect()
    log.info("movie_quarantine: %s written to %s",
             {r["reason"]: r["rows"] for r in counts}, out)
    return spark.read.parquet(out)


def write_quarantine(spark: SparkSession, folder: str, out: str,
                     overwrite: bool = False) -> DataFrame:
    """Write the quarantined rows to their own Parquet table at ``out``.

    An existing table is replaced only with ``overwrite``.  Returns the count
    per reason, read back from what was written.
    """
    (quarantined_movies(spark, folder).write
     .mode("overwrite" if overwrite else "errorifexists").parquet(out))
    written = spark.read.parquet(out)
    return written.groupBy("reason").agg(F.count(F.lit(1)).alias("rows")).orderBy("reason")


def summary_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts over the raw synopses, with the text word-count rule."""
    summaries = raw_movies(spark, folder).select(F.col("summary").alias("value"))
    return word_count(summaries.filter(F.col("value").isNotNull()), "value")


# --- CSV round trip and the two whole jobs ------------------------------------

def movie_csv_round_trip(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Export the raw catalogue as a CSV folder with a header and read it back.

    The folder is new (under the checkpoint root unless ``out`` is given) and
    is read with the table's declared schema, not inferred.
    """
    out = out or scratch_path(spark, "movie-csv")
    write_csv(raw_movies(spark, folder), out)
    return read_csv(spark, out, MOVIE_CATALOG)


def read_movie_csv(spark: SparkSession, path: str) -> DataFrame:
    """The raw catalogue from a CSV export, its columns found by their names in the header.

    Other columns are ignored; a number that cannot be read is NULL.
    """
    text = read_csv(spark, path, infer=False)
    return text.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in MOVIE_CATALOG])


def clean_movie_catalog_job(spark: SparkSession, source: str, output: str | None = None,
                            overwrite: bool = False, source_format: str = "parquet"
                            ) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The cleaning job: profile the raw rows, clean, report, write CSV.

    ``source`` is the raw table, Parquet or (``source_format="csv"``) a CSV export
    with a header; ``output`` the CSV folder (skipped when empty), replaced only
    when ``overwrite`` is set.  When the cleaned rows are written, their reports
    and the returned rows come from the written files, so nothing is recomputed
    from the source.
    """
    raw = (read_movie_csv(spark, source) if source_format == "csv"
           else spark.read.schema(MOVIE_CATALOG).parquet(source))
    cleaned = clean.clean_movies(raw)
    reports = {"schema": profile.schema_table(spark, raw),
               "preview": profile.preview(raw, 5),
               "missing": profile.missing_profile(raw),
               "audit": profile.cleaning_audit(raw)}
    if write_csv(cleaned, output, "overwrite" if overwrite else "errorifexists"):
        cleaned = read_csv(spark, output, cleaned.schema)
    reports["summary"] = profile.numeric_summary(cleaned, NUMERIC_COLUMNS)
    reports["non_null"] = profile.non_null_counts(cleaned)
    return cleaned, reports


def clean_movie_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Profile, clean and write the catalogue as CSV; log the reports and
    return the cleaned rows as read back from the CSV folder."""
    out = scratch_path(spark, "clean-movies")
    cleaned, reports = clean_movie_catalog_job(spark, table_path(folder, TABLE), out)
    log_reports("clean_movie_catalog", reports)
    return cleaned


def log_reports(job: str, reports: dict[str, DataFrame]) -> None:
    """Log reports of at most one row per column of the table, and the preview's five rows."""
    for name, report in reports.items():
        log.info("%s %s: %s", job, name, [r.asDict() for r in report.collect()])


def clean_movie_csv(spark: SparkSession, folder: str, csv: str | None = None,
                    output: str | None = None) -> DataFrame:
    """The cleaning job from CSV to CSV; logs the reports and returns the cleaned rows.

    ``csv`` is an export of the catalogue; without it the table in ``folder`` is
    exported first.  ``output`` must be new; by default it lies under the
    checkpoint root.
    """
    if csv is None:
        csv = scratch_path(spark, "movie-csv")
        write_csv(raw_movies(spark, folder), csv)
    cleaned, reports = clean_movie_catalog_job(
        spark, csv, output or scratch_path(spark, "clean-movie-csv"), source_format="csv")
    log_reports("clean_movie_csv", reports)
    return cleaned


def merge_fetches(table: VersionedTable, fetches: DataFrame) -> DataFrame:
    """Merge fetched movie pages into a stored catalogue of one row per movie.

    A later fetch of a page shows more votes, so the row with the largest
    ``rating_count`` is the current one (a number beats NaN, NaN beats NULL).
    Rows are kept whole.  Returns the new content.
    """
    return merge_rows(table, fetches, ["movie_id"], number_order("rating_count"))


def current_movie_catalog(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Merge the fetched pages into the stored current catalogue: one row per movie.

    ``table`` is the stored catalogue of earlier runs; by default a new one is
    written under the checkpoint root.
    """
    stored = VersionedTable(spark, table or scratch_path(spark, "current-movies"))
    return merge_fetches(stored, raw_movies(spark, folder))


def related_movies(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For every movie the ten others most like it in genres, directors and countries.

    Among equally alike movies those with more votes come first.
    """
    path, parts = scratch_path(spark, "related-movies"), itertools.count()

    def store(df: DataFrame) -> DataFrame:
        part = f"{path}/{next(parts)}"
        df.write.parquet(part)
        return spark.read.schema(df.schema).parquet(part)

    current = largest_rows(raw_movies(spark, folder), ["movie_id"], number_order("rating_count"))
    traits = F.concat(*[
        F.transform(F.coalesce(split_tags(F.col(c), "/"), F.array().cast("array<string>")),
                    lambda piece, c=c: F.concat(F.lit(f"{c}:"), piece))
        for c in ("genres", "directors", "countries")])
    votes = F.nanvl(F.coalesce("rating_count", F.lit(float("nan"))), F.lit(float("-inf")))
    items = current.select(F.col("movie_id").alias("id"), F.array_distinct(traits).alias("traits"),
                           (-votes).alias("rank"))
    return most_alike(items, store, k).withColumnRenamed("id", "movie_id")


MOVIES_VIEW = "movies"
GENRE_VIEW = "genre_movies"


def register_views(movies: DataFrame) -> DataFrame:
    """Expose cleaned rows as ``movies`` and their genre rows as ``genre_movies``."""
    tagged = catalog.explode_tags(movies)
    movies.createOrReplaceTempView(MOVIES_VIEW)
    tagged.createOrReplaceTempView(GENRE_VIEW)
    return tagged


def movie_sql_analysis_job(spark: SparkSession, folder: str) -> tuple[DataFrame, dict]:
    """Clean, register the SQL views and run the four analytical queries.

    Returns the per-genre relation and the four results by name.
    """
    tagged = register_views(cleaned_movies(spark, folder))
    results = {
        "genre_stats": catalog.tag_stats(spark.table(GENRE_VIEW)),
        "top_rated_movies": catalog.top_rated(spark.table(MOVIES_VIEW)),
        "yearly_trend": catalog.yearly_trend(spark.table(MOVIES_VIEW)),
        "top_movies_per_genre": catalog.top_per_tag(spark.table(GENRE_VIEW)),
    }
    return tagged, results


def movie_sql_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Run the SQL analysis, writing its four results as Parquet tables under the
    checkpoint root, and return the per-genre relation (one row per cleaned
    row and tag)."""
    tagged, results = movie_sql_analysis_job(spark, folder)
    out = scratch_path(spark, "movie-analysis")
    for name, result in results.items():
        result.write.parquet(f"{out}/{name}")
    log.info("movie_sql_analysis: results written under %s", out)
    return tagged


def movie_csv_analysis(spark: SparkSession, folder: str, csv: str | None = None) -> DataFrame:
    """The four analyses from a CSV export of the catalogue, as one report.

    ``csv`` is an existing export; without it the table in ``folder`` is
    exported first.  One row per result row: ``report``, ``group_name`` (genre or
    year), ``position``, ``title``, ``movies``, ``score``, ``votes``.
    """
    if csv is None:
        csv = scratch_path(spark, "movie-csv")
        write_csv(raw_movies(spark, folder), csv)
    movies = clean.clean_movies(read_csv(spark, csv, MOVIE_CATALOG))
    tagged = register_views(movies)

    def report(name, rows, group, position, single):
        mean = "" if single else "avg_"
        return rows.select(
            F.lit(name).alias("report"), group.cast("string").alias("group_name"),
            position.cast("int").alias("position"),
            (F.col("title") if single else F.lit(None).cast("string")).alias("title"),
            (F.lit(None).cast("long") if single else F.col("movie_count")).alias("movies"),
            F.col(f"{mean}rating" if not single else "rating_score").alias("score"),
            F.col(f"{mean}rating_count").cast("double").alias("votes"))

    # Each window orders a finished result of at most a few dozen rows.
    by_size = F.row_number().over(Window.orderBy(F.desc("movie_count"), "genre"))
    by_year = F.row_number().over(Window.orderBy("year"))
    best = [F.desc("rating_score"), F.desc_nulls_last("rating_count"), F.asc("title")]
    in_genre = F.row_number().over(Window.partitionBy("genre").orderBy(*best))
    return (report("genre_stats", catalog.tag_stats(tagged), F.col("genre"), by_size, False)
            .union(report("top_rated_movies", catalog.top_rated(movies), F.lit(""),
                          F.row_number().over(Window.orderBy(*best)), True))
            .union(report("yearly_trend", catalog.yearly_trend(movies), F.col("year"), by_year, False))
            .union(report("top_movies_per_genre", catalog.top_per_tag(tagged), F.col("genre"),
                          in_genre, True)))


# --- results as DuckDB SQL ---------------------------------------------------
# The same results stated in DuckDB SQL over the raw table ``movie_catalog``,
# used by the tests as an independent check.  Means are rounded half-up from
# exact integer sums (in units of 1e-10), since DuckDB averages decimals in
# floating point.

def _duck_mean(col: str, places: int) -> str:
    num = f"sum(CAST(round({col} * 1e10) AS HUGEINT))"
    den = f"(count({col}) * CAST(1e{10 - places} AS HUGEINT))"
    return (f"CASE WHEN count({col}) > 0 THEN CAST(sign({num}) * ((2 * abs({num}) + {den}) "
            f"// (2 * {den})) AS DOUBLE) / 1e{places} END")


_DUCK_YEAR = ("CASE WHEN regexp_full_match(trim(year, ' '), "
              "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
              "THEN TRY_CAST(regexp_replace(trim(year, ' '), '^([+-]?)([0-9]*).*$', '\\10\\2') AS INTEGER) END")
_DUCK_KEPT = ("genres IS NOT NULL AND year IS NOT NULL AND rating_score IS NOT NULL "
              "AND NOT isnan(rating_score)")
_DUCK_CLEAN = f"""
clean AS (
  SELECT movie_id, title, original_title, {_DUCK_YEAR} AS year, rating_score,
         TRY_CAST(trunc(rating_count) AS BIGINT) AS rating_count, collect_count, genres,
         coalesce(directors, '未知导演') AS directors, coalesce(countries, '未知地区') AS countries,
         coalesce(summary, '暂无简介') AS summary
  FROM movie_catalog WHERE {_DUCK_KEPT})"""


def _duck_tags(col: str) -> str:
    return (f"unnest(list_filter(list_transform(string_split({col}, '/'), "
            f"lambda x: trim(x, ' ')), lambda x: x <> ''))")


_DUCK_MEASURES = (f"count(*) AS movie_count, {_duck_mean('rating_score', 3)} AS avg_rating, "
                  f"{_duck_mean('rating_count', 1)} AS avg_rating_count")

GENRE_STATS_SQL = f"""
WITH {_DUCK_CLEAN},
tagged AS (SELECT *, {_duck_tags('genres')} AS genre FROM clean)
SELECT genre, {_DUCK_MEASURES} FROM tagged GROUP BY genre HAVING count(*) >= 100
ORDER BY movie_count DESC, genre LIMIT 15
"""

GENRE_STATS_COERCED_SQL = f"""
WITH parsed AS (
  SELECT movie_id, genres,
         regexp_full_match(trim(year, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AS has_year,
         CASE WHEN NOT isnan(rating_score) THEN rating_score END AS rating_score,
         TRY_CAST(trunc(rating_count) AS BIGINT) AS rating_count
  FROM movie_catalog),
tagged AS (SELECT *, {_duck_tags('genres')} AS genre FROM parsed
           WHERE genres IS NOT NULL AND has_year AND rating_score IS NOT NULL)
SELECT genre, count(movie_id) AS movie_count, {_duck_mean('rating_score', 3)} AS avg_rating,
       {_duck_mean('rating_count', 1)} AS avg_rating_count
FROM tagged GROUP BY genre HAVING count(movie_id) >= 100
ORDER BY movie_count DESC, genre LIMIT 15
"""

YEARLY_TREND_SQL = f"""
WITH {_DUCK_CLEAN}
SELECT year, {_DUCK_MEASURES} FROM clean WHERE year BETWEEN 2000 AND 2021
GROUP BY year ORDER BY year
"""

TOP_RATED_MOVIES_SQL = f"""
WITH {_DUCK_CLEAN}
SELECT title, original_title, year, rating_score, rating_count, collect_count FROM clean
WHERE rating_count >= 5000
ORDER BY rating_score DESC, rating_count DESC, movie_id, title NULLS FIRST,
         original_title NULLS FIRST, year NULLS FIRST, collect_count NULLS FIRST
LIMIT 10
"""

TOP_MOVIES_PER_GENRE_SQL = f"""
WITH {_DUCK_CLEAN},
tagged AS (SELECT *, {_duck_tags('genres')} AS genre FROM clean),
ranked AS (SELECT genre, title, original_title, year, rating_score, rating_count,
                  CAST(row_number() OVER (PARTITION BY genre ORDER BY rating_score DESC,
                      rating_count DESC NULLS LAST, movie_id, title NULLS FIRST,
                      original_title NULLS FIRST, year NULLS FIRST) AS INTEGER) AS rank_in_genre
           FROM tagged)
SELECT genre, rank_in_genre, title, original_title, year, rating_score, rating_count
FROM ranked WHERE rank_in_genre <= 3
"""

GENRE_YEARLY_TREND_SQL = f"""
WITH {_DUCK_CLEAN},
tagged AS (SELECT *, {_duck_tags('genres')} AS genre FROM clean)
SELECT genre, year, {_DUCK_MEASURES} FROM tagged WHERE year BETWEEN 2000 AND 2021
GROUP BY genre, year
"""

COUNTRY_STATS_SQL = f"""
WITH {_DUCK_CLEAN},
tagged AS (SELECT *, {_duck_tags('countries')} AS country FROM clean)
SELECT country, {_DUCK_MEASURES} FROM tagged GROUP BY country
"""

DIRECTOR_STATS_SQL = f"""
WITH {_DUCK_CLEAN},
tagged AS (SELECT *, {_duck_tags('directors')} AS director FROM clean)
SELECT director, count(*) AS movie_count, {_duck_mean('rating_score', 3)} AS avg_rating
FROM tagged GROUP BY director
"""

DUPLICATE_MOVIE_IDS_SQL = """
WITH versions AS (SELECT DISTINCT * FROM movie_catalog)
SELECT r.movie_id, r.rows, v.versions
FROM (SELECT movie_id, count(*) AS rows FROM movie_catalog GROUP BY movie_id HAVING count(*) > 1) r
JOIN (SELECT movie_id, count(*) AS versions FROM versions GROUP BY movie_id) v USING (movie_id)
"""

MOVIE_QUARANTINE_SQL = """
SELECT *, CASE WHEN genres IS NULL THEN 'genres_missing'
               WHEN year IS NULL THEN 'year_missing'
               WHEN rating_score IS NULL OR isnan(rating_score) THEN 'score_missing'
               ELSE 'year_unreadable' END AS reason
FROM movie_catalog
WHERE genres IS NULL OR year IS NULL OR rating_score IS NULL OR isnan(rating_score)
   OR NOT regexp_full_match(trim(year, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
"""

DROP_INCOMPLETE_MOVIES_SQL = f"SELECT * FROM movie_catalog WHERE {_DUCK_KEPT}"

FILL_MOVIE_DEFAULTS_SQL = """
SELECT movie_id, title, original_title, year, rating_score, rating_count, collect_count, genres,
       coalesce(directors, '未知导演') AS directors, coalesce(countries, '未知地区') AS countries,
       coalesce(summary, '暂无简介') AS summary
FROM movie_catalog
"""

CAST_MOVIE_COLUMNS_SQL = f"""
SELECT movie_id, title, original_title, {_DUCK_YEAR} AS year, rating_score,
       TRY_CAST(trunc(rating_count) AS BIGINT) AS rating_count, collect_count, genres,
       directors, countries, summary
FROM movie_catalog
"""

COERCE_NUMERIC_MOVIES_SQL = f"""
SELECT movie_id, title, original_title, {_DUCK_YEAR} AS year, rating_score,
       TRY_CAST(trunc(rating_count) AS BIGINT) AS rating_count, collect_count, genres,
       directors, countries, summary
FROM movie_catalog
WHERE genres IS NOT NULL AND rating_score IS NOT NULL AND NOT isnan(rating_score)
  AND regexp_full_match(trim(year, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
"""

EXPLODE_GENRES_SQL = f"SELECT movie_id, genres, {_duck_tags('genres')} AS genre FROM movie_catalog"

MOVIES_IN_YEAR_RANGE_SQL = f"WITH {_DUCK_CLEAN} SELECT * FROM clean WHERE year BETWEEN 2000 AND 2021"

CLEANED_MOVIES_SQL = f"WITH {_DUCK_CLEAN} SELECT * FROM clean"

GENRE_MOVIES_SQL = f"WITH {_DUCK_CLEAN} SELECT *, {_duck_tags('genres')} AS genre FROM clean"

CLEANING_AUDIT_SQL = f"""
SELECT count(*) AS rows_before, count(*) FILTER (WHERE {_DUCK_KEPT}) AS rows_after,
       count(*) - count(*) FILTER (WHERE {_DUCK_KEPT}) AS rows_removed
FROM movie_catalog
"""

_DUCK_MISSING = {
    "movie_id": "movie_id IS NULL", "title": "title IS NULL OR trim(title, ' ') = ''",
    "original_title": "original_title IS NULL OR trim(original_title, ' ') = ''",
    "year": "year IS NULL OR trim(year, ' ') = ''",
    "rating_score": "rating_score IS NULL OR isnan(rating_score)",
    "rating_count": "rating_count IS NULL OR isnan(rating_count)",
    "collect_count": "collect_count IS NULL",
    "genres": "genres IS NULL OR trim(genres, ' ') = ''",
    "directors": "directors IS NULL OR trim(directors, ' ') = ''",
    "countries": "countries IS NULL OR trim(countries, ' ') = ''",
    "summary": "summary IS NULL OR trim(summary, ' ') = ''",
}
MISSING_VALUE_PROFILE_SQL = "WITH m AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {cond}) AS missing_count, "
    f"count(*) AS n FROM movie_catalog" for c, cond in _DUCK_MISSING.items()) + """)
SELECT column_name, missing_count,
       CASE WHEN n = 0 THEN 0.0
            ELSE CAST((2 * missing_count * 10000 + n) // (2 * n) AS DOUBLE) / 10000 END AS missing_ratio
FROM m ORDER BY missing_ratio DESC, column_name
"""

MOVIE_NUMERIC_SUMMARY_SQL = f"WITH {_DUCK_CLEAN} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"stddev_samp(CAST({c} AS DOUBLE)) AS stddev, CAST(min({c}) AS DOUBLE) AS min, "
    f"CAST(max({c}) AS DOUBLE) AS max FROM clean"
    for c in NUMERIC_COLUMNS)

NON_NULL_COUNTS_SQL = f"WITH {_DUCK_CLEAN} SELECT " + ", ".join(
    f"count({c}) AS {c}" for c in MOVIE_CATALOG.fieldNames()) + " FROM clean"

# Of rows that tie on the votes, the one with the largest other values.
CURRENT_MOVIE_CATALOG_SQL = """
SELECT * FROM movie_catalog
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY
    CASE WHEN rating_count IS NULL THEN 0 WHEN isnan(rating_count) THEN 1 ELSE 2 END DESC,
    rating_count DESC, title DESC, original_title DESC NULLS LAST, year DESC NULLS LAST,
    rating_score DESC NULLS LAST, collect_count DESC NULLS LAST, genres DESC NULLS LAST,
    directors DESC NULLS LAST, countries DESC NULLS LAST, summary DESC NULLS LAST) = 1
"""

RELATED_MOVIES_SQL = f"""
WITH m AS ({CURRENT_MOVIE_CATALOG_SQL}),
p AS (SELECT movie_id, 'g' AS kind, unnest(string_split(genres, '/')) AS piece FROM m
      UNION ALL SELECT movie_id, 'd', unnest(string_split(directors, '/')) FROM m
      UNION ALL SELECT movie_id, 'c', unnest(string_split(countries, '/')) FROM m),
t AS (SELECT DISTINCT movie_id, kind, trim(piece, ' ') AS piece FROM p WHERE trim(piece, ' ') <> ''),
n AS (SELECT movie_id, count(*) AS n FROM t GROUP BY 1),
s AS (SELECT a.movie_id, b.movie_id AS related_id, count(*) AS shared
      FROM t a JOIN t b ON a.kind = b.kind AND a.piece = b.piece AND a.movie_id <> b.movie_id GROUP BY ALL),
l AS (SELECT s.movie_id, related_id, shared / (x.n + y.n - shared) AS likeness,
             CASE WHEN CAST(rating_count AS VARCHAR) <> 'nan' THEN rating_count END AS votes
      FROM s JOIN n x ON x.movie_id = s.movie_id JOIN n y ON y.movie_id = related_id
      JOIN m ON m.movie_id = related_id)
SELECT movie_id, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY likeness DESC, votes DESC NULLS LAST,
       related_id) AS INTEGER) AS position, related_id, likeness
FROM l QUALIFY position <= 10
"""

MOVIE_CSV_ROUND_TRIP_SQL = "SELECT * FROM movie_catalog"

SUMMARY_WORD_COUNT_SQL = f"""
WITH w AS (SELECT unnest(string_split_regex(summary, '{DUCK_WORD_SEPARATORS}')) AS piece
           FROM movie_catalog WHERE summary IS NOT NULL)
SELECT {duck_lower('piece')} AS word, count(*) AS count FROM w WHERE piece <> ''
GROUP BY 1
"""

MOVIE_SCHEMA_REPORT_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint'
                      WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int'
                      ELSE lower(data_type) END AS data_type
FROM information_schema.columns WHERE table_name = 'movie_catalog' ORDER BY ordinal_position
"""
