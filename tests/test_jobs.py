"""Whole jobs that write tables, the ratio operator, and results that do not
depend on how the data is partitioned."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from quarry.operators import metrics as M
from quarry.plans import metrics, movies
from quarry.session import scratch_path
from quarry.sources.tables import table_path
from tests.conftest import data_dir, rows_equal


def test_quarantine_job_writes_its_own_table(spark):
    out = scratch_path(spark, "quarantine")
    counts = {r.reason: r.rows for r in movies.write_quarantine(spark, data_dir("odd"), out).collect()}
    direct = movies.quarantined_movies(spark, data_dir("odd"))
    assert sum(counts.values()) == direct.count()
    assert set(counts) <= {"genres_missing", "year_missing", "score_missing", "year_unreadable"}
    with pytest.raises(AnalysisException):
        movies.write_quarantine(spark, data_dir("odd"), out)      # never replaced silently


def test_container_ingest_job(spark):
    target = scratch_path(spark, "containers")
    report = metrics.ingest_container_samples(
        spark, table_path(data_dir("odd"), "container_memory_samples"), target)
    assert report["rows_read"] - report["rows_written"] == report["repeats_removed"] > 0
    written = spark.read.parquet(target)
    keys = ["namespace", "pod", "container", "instance", "ts"]
    assert written.groupBy(*keys).count().filter("count > 1").count() == 0
    assert written.filter(F.col("pod").isNull()).count() == 0


def test_cleaning_job_reports(spark):
    out = scratch_path(spark, "clean-csv")
    cleaned, reports = movies.clean_movie_catalog_job(
        spark, table_path(data_dir("odd"), "movie_catalog"), out)
    audit = reports["audit"].first()
    assert cleaned.count() == audit.rows_after
    assert reports["summary"].count() == 4 and reports["missing"].count() == 11


def test_series_ratio(spark):
    left = spark.createDataFrame([("a", 0, 1.0), ("a", 30, 2.0), ("b", 0, 3.0)],
                                 "i string, t_us long, value double")
    right = spark.createDataFrame([("a", 0, 4.0), ("a", 30, 0.0)],
                                  "i string, t_us long, value double")
    got = sorted(tuple(r) for r in M.series_ratio(left, right, ["i"]).collect())
    assert got == [("a", 0, 0.25), ("a", 30, None)]


@pytest.mark.parametrize("job", [movies.genre_stats, movies.top_movies_per_genre,
                                 metrics.cpu_utilization_panel, metrics.memory_utilization_panel])
def test_independent_of_partitioning(spark, job):
    folder = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = job(spark, folder).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = job(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    ok, extra, missing = rows_equal(few, many)
    assert ok, (extra, missing)


def test_command_line(spark, capsys):
    from quarry.__main__ import find_job, main
    assert find_job("genre_stats") is movies.genre_stats
    out = scratch_path(spark, "cli")
    assert main(["yearly_trend", data_dir("sf0.01"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == movies.yearly_trend(spark, data_dir("sf0.01")).count()
    with pytest.raises(SystemExit):
        find_job("no_such_job")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_preview_rows_come_from_the_table(spark, folder):
    from collections import Counter
    d = data_dir(folder)
    shown = movies.movie_preview(spark, d).collect()
    raw = movies.raw_movies(spark, d)
    assert len(shown) == min(5, raw.count())
    key = lambda r: tuple(repr(v) for v in r)
    available = Counter(map(key, raw.collect()))
    assert not Counter(map(key, shown)) - available


@pytest.mark.parametrize("world_size,batch", [(2, 128), (3, 16)])
def test_dealing_the_training_split(spark, world_size, batch):
    from collections import Counter
    from quarry.plans import digits
    d = data_dir("sf0.01")
    rows = digits.assign_training_batches(spark, d, world_size, batch).collect()
    n = digits.load_image_split(spark, d).count()
    per_rank = -(-n // world_size)
    assert len(rows) == world_size * per_rank
    for rank in range(world_size):
        mine = sorted(r.position for r in rows if r.rank == rank)
        assert mine == list(range(per_rank))
    assert all(r.step == r.position // batch for r in rows)
    seen = Counter(r.image_id for r in rows)
    assert len(seen) == n and max(seen.values()) <= 2
    assert sum(1 for c in seen.values() if c == 2) == world_size * per_rank - n


@pytest.mark.parametrize("job", [movies.cast_movie_columns, movies.genre_stats_coerced,
                                 movies.missing_value_profile, metrics.memory_utilization_panel,
                                 metrics.scrape_gap_report])
def test_independent_of_ansi_mode(spark, job):
    folder = data_dir("odd")
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        strict = job(spark, folder).collect()
        spark.conf.set("spark.sql.ansi.enabled", "false")
        lenient = job(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    ok, extra, missing = rows_equal(strict, lenient)
    assert ok, (extra, missing)
