"""Physical plan shapes the jobs rely on at scale."""

from quarry.plans import metrics, movies, text, visits
from tests.conftest import data_dir


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_without_global_sort(spark):
    folder = data_dir("sf0.01")
    for df in (movies.genre_stats(spark, folder), movies.top_rated_movies(spark, folder),
               text.word_count_top10(spark, folder)):
        assert "TakeOrderedAndProject" in _plan(df)


def test_top_k_per_genre_limits_before_shuffle(spark):
    df = movies.top_movies_per_genre(spark, data_dir("sf0.01"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_scan_prunes_columns_and_pushes_filters(spark):
    df = movies.genre_stats(spark, data_dir("sf0.01"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(genres), IsNotNull(rating_score), IsNotNull(year)]" in plan
    assert "summary" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_no_python_in_sql_jobs(spark):
    folder = data_dir("sf0.01")
    for df in (movies.genre_stats(spark, folder), text.word_count(spark, folder),
               visits.visit_count(spark, folder), metrics.cpu_utilization_panel(spark, folder),
               metrics.memory_utilization_panel(spark, folder)):
        plan = _plan(df)
        assert "PythonEval" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan
