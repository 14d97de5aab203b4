"""Every query with a SQL statement of its result is checked against DuckDB
running that statement over the same Parquet files."""

import pytest

from quarry.plans import archive, digits, metrics, movies, operations, streams, text, visits
from tests.conftest import data_dir, duck, rows_equal

CASES = [
    (movies.genre_stats, movies.GENRE_STATS_SQL, True),
    (movies.genre_stats_coerced, movies.GENRE_STATS_COERCED_SQL, True),
    (movies.genre_stats_timed, movies.GENRE_STATS_SQL, True),
    (movies.yearly_trend, movies.YEARLY_TREND_SQL, True),
    (movies.top_rated_movies, movies.TOP_RATED_MOVIES_SQL, True),
    (movies.top_movies_per_genre, movies.TOP_MOVIES_PER_GENRE_SQL, False),
    (movies.genre_yearly_trend, movies.GENRE_YEARLY_TREND_SQL, False),
    (movies.country_stats, movies.COUNTRY_STATS_SQL, False),
    (movies.director_stats, movies.DIRECTOR_STATS_SQL, False),
    (movies.duplicate_movie_ids, movies.DUPLICATE_MOVIE_IDS_SQL, False),
    (movies.movie_quarantine, movies.MOVIE_QUARANTINE_SQL, False),
    (movies.quarantined_movies, movies.MOVIE_QUARANTINE_SQL, False),
    (movies.drop_incomplete_movies, movies.DROP_INCOMPLETE_MOVIES_SQL, False),
    (movies.fill_movie_defaults, movies.FILL_MOVIE_DEFAULTS_SQL, False),
    (movies.cast_movie_columns, movies.CAST_MOVIE_COLUMNS_SQL, False),
    (movies.coerce_numeric_movies, movies.COERCE_NUMERIC_MOVIES_SQL, False),
    (movies.explode_genres, movies.EXPLODE_GENRES_SQL, False),
    (movies.movies_in_year_range, movies.MOVIES_IN_YEAR_RANGE_SQL, False),
    (movies.clean_movie_catalog, movies.CLEANED_MOVIES_SQL, False),
    (movies.movie_sql_analysis, movies.GENRE_MOVIES_SQL, False),
    (movies.cleaning_audit, movies.CLEANING_AUDIT_SQL, False),
    (movies.missing_value_profile, movies.MISSING_VALUE_PROFILE_SQL, True),
    (movies.movie_numeric_summary, movies.MOVIE_NUMERIC_SUMMARY_SQL, False),
    (movies.non_null_counts, movies.NON_NULL_COUNTS_SQL, False),
    (movies.clean_movie_csv, movies.CLEANED_MOVIES_SQL, False),
    (movies.current_movie_catalog, movies.CURRENT_MOVIE_CATALOG_SQL, False),
    (movies.related_movies, movies.RELATED_MOVIES_SQL, False),
    (movies.movie_csv_round_trip, movies.MOVIE_CSV_ROUND_TRIP_SQL, False),
    (movies.summary_word_count, movies.SUMMARY_WORD_COUNT_SQL, False),
    (text.word_count, text.WORD_COUNT_SQL, False),
    (text.word_count_top10, text.WORD_COUNT_TOP10_SQL, True),
    (visits.visit_count, visits.VISIT_COUNT_SQL, False),
    (visits.visit_count_by_pod, visits.VISIT_COUNT_BY_POD_SQL, False),
    (visits.request_rate_by_status, visits.REQUEST_RATE_BY_STATUS_SQL, False),
    (visits.visit_count_by_minute, visits.VISIT_COUNT_BY_MINUTE_SQL, False),
    (metrics.cpu_utilization_panel, metrics.CPU_UTILIZATION_PANEL_SQL, False),
    (metrics.pod_cpu_utilization_panel, metrics.POD_CPU_UTILIZATION_PANEL_SQL, False),
    (metrics.node_cache_share, metrics.NODE_CACHE_SHARE_SQL, False),
    (archive.metric_archive, archive.METRIC_ARCHIVE_SQL, False),
    (operations.node_overload_episodes, operations.NODE_OVERLOAD_EPISODES_SQL, False),
    (operations.backend_pod_health, operations.BACKEND_POD_HEALTH_SQL, False),
    (operations.backend_replica_demand, operations.BACKEND_REPLICA_DEMAND_SQL, False),
    (operations.workload_resource_review, operations.WORKLOAD_RESOURCE_REVIEW_SQL, False),
    (operations.container_restart_report, operations.CONTAINER_RESTART_REPORT_SQL, False),
    (operations.node_availability_report, operations.NODE_AVAILABILITY_REPORT_SQL, False),
    (metrics.cpu_counter_rate, metrics.CPU_COUNTER_RATE_SQL, False),
    (metrics.cpu_mode_breakdown, metrics.CPU_MODE_BREAKDOWN_SQL, False),
    (metrics.cluster_cpu_utilization, metrics.CLUSTER_CPU_UTILIZATION_SQL, False),
    (metrics.instant_vector_grid, metrics.INSTANT_VECTOR_GRID_SQL, False),
    (metrics.memory_utilization_panel, metrics.MEMORY_UTILIZATION_PANEL_SQL, False),
    (metrics.pod_memory_by_namespace, metrics.POD_MEMORY_BY_NAMESPACE_SQL, False),
    (metrics.top_pod_memory_panel, metrics.TOP_POD_MEMORY_PANEL_SQL, True),
    (metrics.counter_reset_events, metrics.COUNTER_RESET_EVENTS_SQL, False),
    (metrics.stale_series_report, metrics.STALE_SERIES_REPORT_SQL, False),
    (metrics.scrape_gap_report, metrics.SCRAPE_GAP_REPORT_SQL, False),
    (metrics.select_metric_series, metrics.SELECT_METRIC_SERIES_SQL, False),
    (metrics.container_sample_ingest, metrics.CONTAINER_SAMPLE_INGEST_SQL, False),
    (streams.cpu_utilization_stream, metrics.CPU_UTILIZATION_PANEL_SQL, False),
    (streams.memory_utilization_stream, metrics.MEMORY_UTILIZATION_PANEL_SQL, False),
    (streams.visit_counter_stream, visits.VISIT_COUNT_SQL, False),
    (streams.top_pod_memory_stream, metrics.TOP_POD_MEMORY_STREAM_SQL, False),
    (streams.live_dashboard_stream, metrics.LIVE_DASHBOARD_STREAM_SQL, False),
    (metrics.dashboard_stats, metrics.DASHBOARD_STATS_SQL, False),
    (metrics.cpu_rate_extrapolated, metrics.CPU_RATE_EXTRAPOLATED_SQL, False),
    (movies.movie_schema_report, movies.MOVIE_SCHEMA_REPORT_SQL, True),
    (streams.request_log_dedup_stream, visits.REQUEST_LOG_DEDUP_SQL, False),
    (digits.load_image_split, digits.LOAD_IMAGE_SPLIT_SQL, False),
    (digits.normalize_pixels, digits.NORMALIZE_PIXELS_SQL, False),
    (digits.first_n_images, digits.FIRST_N_IMAGES_SQL, False),
    (digits.validate_digit_images, digits.VALIDATE_DIGIT_IMAGES_SQL, False),
    (digits.label_distribution, digits.LABEL_DISTRIBUTION_SQL, False),
    (digits.pixel_mean_std, digits.PIXEL_MEAN_STD_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, folder, job, sql, ordered):
    d = data_dir(folder)
    got = job(spark, d)
    want = duck(d).execute(sql)
    names = [c[0] for c in want.description]
    assert got.columns == names
    ok, extra, missing = rows_equal(got.collect(), want.fetchall(), ordered)
    assert ok, f"only in Spark: {extra}; only in DuckDB: {missing}"
