"""Archive, overload, health and restart reports on rows built here."""

import math
import random
from datetime import datetime, timedelta

from quarry.operators import metrics as M
from quarry.plans import archive, metrics, operations
from quarry.session import scratch_path
from quarry.sources.schemas import CPU_SAMPLES
from tests.conftest import data_dir, rows_equal

T0 = datetime(2026, 3, 2, 0, 0)
NAN = math.nan


def at(seconds):
    return T0 + timedelta(seconds=seconds)


def series(spark, points, metric="node_cpu_seconds_total"):
    rows = [(metric, "n", "0", "idle", "", "", "", at(s), v) for s, v in points]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in archive.SERIES)
                                 + ", ts timestamp, value double")


def archived(spark, path):
    return {int((r.bucket - T0).total_seconds()): r for r in archive.read_archive(spark, path).collect()}


def test_archive_carries_growth_over_runs(spark):
    path = scratch_path(spark, "archive")
    points = [(s, float(s % 700)) for s in range(0, 1500, 30)]           # restarts at 720 and 1410
    growth = sum(b if b < a else b - a for (_, a), (_, b) in zip(points, points[1:]))
    archive.store_summaries(series(spark, points[:25]), path)            # ends inside the third bucket
    archive.store_summaries(series(spark, points[20:] + [(1499, NAN)]), path)   # earlier samples expired
    rows = archived(spark, path)
    assert sum(r.increase for r in rows.values()) == growth and len(rows) == 5
    assert rows[600].samples == 10 and rows[600].last_value == points[29][1]
    files = spark.read.parquet(path).count()
    archive.store_summaries(series(spark, points[20:]), path)
    archive.store_summaries(series(spark, points[:3]), path)             # a part of what is known
    assert spark.read.parquet(path).count() == files and archived(spark, path) == rows


def test_archive_of_the_tables_twice(spark):
    path = scratch_path(spark, "archive")
    first = archive.metric_archive(spark, data_dir("sf0.001"), path).collect()
    again = archive.metric_archive(spark, data_dir("sf0.001"), path).collect()
    assert first and rows_equal(first, again)[0]


def test_overload_points_add_up_to_the_panels(spark):
    folder = data_dir("sf0.1")
    episodes = operations.node_overload_episodes(spark, folder).collect()
    for name, panel in (("cpu", metrics.cpu_utilization_panel), ("memory", metrics.memory_utilization_panel)):
        high = panel(spark, folder).where("value >= 70").count()
        assert sum(e.points for e in episodes if e.panel == name) == high


def test_gaps_low_and_missing_values_split_episodes(spark):
    values = {0: 70.0, 30: 95.0, 60: 69.9, 90: 80.0, 150: 71.0, 180: None, 210: NAN, 240: 90.0}
    rows = spark.createDataFrame([("n", s * M.US, v) for s, v in values.items()]
                                 + [("m", 0, 75.0)], "instance string, t_us long, value double")
    got = sorted((e.instance, e.from_t.minute * 60 + e.from_t.second, e.points, e.peak, e.band)
                 for e in operations.overload_episodes(rows, "cpu").collect())
    assert got == [("m", 0, 1, 75.0, "orange"), ("n", 0, 2, 95.0, "red"), ("n", 90, 1, 80.0, "orange"),
                   ("n", 150, 1, 71.0, "orange"), ("n", 240, 1, 90.0, "red")]


def test_percentile_is_exact(spark):
    draw = random.Random(4)
    groups = {g: [draw.choice([None, NAN, 1.0, 2.0, draw.random() * 9]) for _ in range(n)]
              for g, n in enumerate((1, 2, 19, 20, 21, 100, 399))} | {99: [None, NAN]}
    rows = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs], "g int, v double")
    got = {r.g: r.v for r in M.exact_percentile(rows, ["g"], "v", 95).collect()}
    for g, values in groups.items():
        values = sorted(v for v in values if v is not None and v == v)
        want = next((v for v in values if 100 * sum(x <= v for x in values) >= 95 * len(values)), None)
        assert got.get(g) == want


def test_requests_belong_to_the_five_minutes_up_to_t(spark):
    rows = [("a", at(0), "p", 200, 1.0), ("b", at(1), "p", 500, NAN), ("b", at(1), "p", 500, NAN),
            ("c", at(300), "p", 503, 3.0), ("d", at(301), "p", 404, None), ("e", at(1), None, 499, None)]
    health = operations.request_health(spark.createDataFrame(
        rows, "request_id string, ts timestamp, pod string, status int, latency_ms double"))
    got = {r.t_us // M.US % 86400: (r.requests, r.failures, r.latency_p95_ms) for r in health.collect()}
    assert got == {0: (1, 0, 1.0), 300: (2, 2, 3.0), 600: (1, 0, None)}


def test_node_availability(spark):
    def scrapes(cpu, points, instance="n"):
        return [(instance, cpu, "idle", at(s), v) for s, v in points]
    rows = spark.createDataFrame(
        scrapes("0", [(0, 50.0), (30, 80.0), (60, NAN), (160, 5.0), (190, 6.0), (290, 7.0), (290, 7.0)])
        + scrapes("1", [(0, 50.0), (30, 80.0), (160, 5.0), (190, 6.0), (320, 1.0)])
        + scrapes("0", [(5, 1.0)], "single"), CPU_SAMPLES)
    got = {r.instance: r for r in operations.node_availability(rows).collect()}
    r = got["n"]
    assert (r.reboots, r.down_seconds, r.unobserved_seconds, r.last_reboot) == (2, 70.0, 70.0, at(320))
    assert abs(r.availability - (1 - 70 / 320)) < 1e-12
    assert (got["single"].reboots, got["single"].last_reboot, got["single"].availability) == (0, None, 1.0)


def test_usage_review_is_exact_for_large_groups(spark):
    """Ties, small groups and many values: the percentile is that of the sorted values."""
    rng = random.Random(3)
    groups = {"one": [4.0], "two": [1.0, 2.0], "same": [7.0] * 500,
              "ties": [float(rng.randrange(9)) for _ in range(1999)],
              "many": [rng.lognormvariate(0, 2) for _ in range(40_000)]}
    rows = [(name, v, 1.5, 7.0) for name, values in groups.items() for v in values]
    rng.shuffle(rows)
    values = spark.createDataFrame(rows, "g string, v double, low double, high double").repartition(7)
    for percent in (50, 95, 100):
        got = {r.g: r for r in M.usage_review(values, ["g"], "v", "low", "high", percent).collect()}
        for name, vs in groups.items():
            assert got[name][f"p{percent}"] == sorted(vs)[-(-len(vs) * percent // 100) - 1]
            assert got[name].points == len(vs) and got[name].peak == max(vs)
            assert got[name].above_limit == sum(v > 7 for v in vs) / len(vs)
