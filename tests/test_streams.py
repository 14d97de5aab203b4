"""Streams over a table delivered in several files, stopped and resumed:
the end result equals the batch job over the whole table."""

import os

import pyarrow.parquet as pq

from quarry.plans import metrics, visits
from quarry.session import scratch_path
from quarry.streaming import dashboard as D
from quarry.streaming import requests as R
from tests.conftest import data_dir, rows_equal


def _deliver(spark, table, parts):
    """Split ``table`` of the small folder into ``parts`` files, in row order."""
    t = pq.read_table(os.path.join(data_dir("sf0.001"), f"{table}.parquet"))
    folder = scratch_path(spark, f"src-{table}").replace("file:", "")
    os.makedirs(folder)
    size = -(-t.num_rows // parts)
    files = []
    for i in range(parts):
        files.append((os.path.join(folder, f"{table}-{i:03d}.parquet"), t.slice(i * size, size)))
    return folder, files


def _run_in_two_goes(spark, table, parts, start):
    folder, files = _deliver(spark, table, parts)
    for path, chunk in files[: parts // 2]:
        pq.write_table(chunk, path)
    start(folder).awaitTermination()          # first run stops at the data present
    for path, chunk in files[parts // 2:]:
        pq.write_table(chunk, path)
    start(folder).awaitTermination()          # resumed from the same checkpoint


def _panel_equal(stream_df, batch_df):
    ok, extra, missing = rows_equal(stream_df.collect(), batch_df.collect())
    assert ok, (extra, missing)


def test_cpu_stream_resumes(spark):
    paths = D.PanelPaths(scratch_path(spark, "ck"), scratch_path(spark, "out"))
    _run_in_two_goes(spark, "cpu_samples", 6,
                     lambda src: D.start_cpu_panel(spark, src, paths, files_per_trigger=1))
    _panel_equal(D.node_panel_table(spark, paths.output),
                 metrics.cpu_utilization_panel(spark, data_dir("sf0.001")))


def test_memory_stream_resumes(spark):
    # Compacting every second batch: readers combine snapshots and later batches.
    paths = D.PanelPaths(scratch_path(spark, "ck"), scratch_path(spark, "out"), compact_every=2)
    _run_in_two_goes(spark, "node_memory_samples", 4,
                     lambda src: D.start_memory_panel(spark, src, paths, files_per_trigger=1))
    _panel_equal(D.node_panel_table(spark, paths.output),
                 metrics.memory_utilization_panel(spark, data_dir("sf0.001")))


def test_pod_stream_ranks_every_time(spark):
    paths = D.PanelPaths(scratch_path(spark, "ck"), scratch_path(spark, "out"),
                         scratch_path(spark, "rank"), compact_every=2)
    _run_in_two_goes(spark, "container_memory_samples", 4,
                     lambda src: D.start_pod_panel(spark, src, paths, files_per_trigger=1))
    ranking = D.pod_ranking_table(spark, paths.ranking)
    folder = data_dir("sf0.001")
    from quarry.operators import metrics as M
    from quarry.sources.tables import read_table
    containers = read_table(spark, folder, "container_memory_samples")
    now = M.latest_grid_time(containers)
    at_now = ranking.filter(ranking.t == M.F.timestamp_micros(M.F.lit(now))).drop("t")
    _panel_equal(at_now, metrics.pod_memory_at(containers, now))
    earlier = now - 3600 * M.US
    at_earlier = ranking.filter(ranking.t == M.F.timestamp_micros(M.F.lit(earlier))).drop("t")
    _panel_equal(at_earlier, metrics.pod_memory_at(containers, earlier))


def test_visit_counter_resumes_without_double_counting(spark):
    base = scratch_path(spark, "visits")
    _run_in_two_goes(spark, "api_requests", 4, lambda src: R.start_visit_counter(
        spark, src, f"{base}/v", f"{base}/total", f"{base}/ck", files_per_trigger=1))
    got = R.visit_total(spark, f"{base}/total").first()[0]
    assert got == visits.visit_count(spark, data_dir("sf0.001")).first()[0]


def test_request_ingest_one_row_per_request(spark):
    base = scratch_path(spark, "ingest")
    _run_in_two_goes(spark, "api_requests", 4, lambda src: R.start_request_ingest(
        spark, src, f"{base}/t", f"{base}/ck", files_per_trigger=1))
    table = R.ingested_requests(spark, f"{base}/t")
    raw = spark.read.parquet(os.path.join(data_dir("sf0.001"), "api_requests.parquet"))
    assert table.count() == raw.select("request_id").distinct().count()
    _panel_equal(table, raw.dropDuplicates(["request_id"]))


def test_late_sample_still_counts(spark):
    """A sample delivered after newer ones (within the lateness bound) changes
    the windows it belongs to exactly as in the batch panel."""
    from datetime import datetime, timedelta
    import pandas as pd
    import pyarrow as pa
    from quarry.sources.schemas import CPU_SAMPLES
    start = datetime(2026, 3, 2, 0, 0, 7)
    # Made-up idle counter of one CPU, scraped every 30 s.
    rows = [("n1:9100", "0", "idle", start + timedelta(seconds=30 * i), 25.0 * i)
            for i in range(60)]
    late = rows.pop(40)            # arrives 9.5 minutes behind the newest sample
    first, second = rows[:55], rows[55:] + [late]
    folder = scratch_path(spark, "late-src").replace("file:", "")
    os.makedirs(folder)
    schema = pa.schema([("instance", pa.string()), ("cpu", pa.string()), ("mode", pa.string()),
                        ("ts", pa.timestamp("us", tz="UTC")), ("value", pa.float64())])
    frame = lambda rs: pa.Table.from_pandas(pd.DataFrame(rs, columns=schema.names).assign(
        ts=lambda d: pd.to_datetime(d.ts).dt.tz_localize("UTC")), schema=schema, preserve_index=False)
    paths = D.PanelPaths(scratch_path(spark, "ck"), scratch_path(spark, "out"))
    pq.write_table(frame(first), os.path.join(folder, "cpu_samples-000.parquet"))
    D.start_cpu_panel(spark, folder, paths).awaitTermination()
    pq.write_table(frame(second), os.path.join(folder, "cpu_samples-001.parquet"))
    D.start_cpu_panel(spark, folder, paths).awaitTermination()
    whole = spark.createDataFrame(first + second, CPU_SAMPLES)
    from quarry.operators import metrics as M
    batch = M.with_time(metrics.cpu_panel(whole))
    _panel_equal(D.node_panel_table(spark, paths.output), batch)


def test_compaction_keeps_the_latest_view(spark):
    from quarry.streaming import tables
    table = scratch_path(spark, "latest")
    rows = "k string, v double, present boolean"
    tables.write_batch(spark.createDataFrame([("a", 1.0, True), ("b", 2.0, True)], rows), table, 0)
    tables.write_batch(spark.createDataFrame([("a", 3.0, True)], rows), table, 1)
    assert tables.compact(spark, table, ["k"]) == 1
    tables.write_batch(spark.createDataFrame([("b", None, False), ("c", 5.0, True)], rows),
                       table, 2)
    view = lambda: sorted(tuple(r) for r in tables.latest(tables.read_current(spark, table),
                                                          ["k"]).collect())
    assert view() == [("a", 3.0), ("c", 5.0)]
    assert tables.compact(spark, table, ["k"]) == 2
    assert view() == [("a", 3.0), ("c", 5.0)]
    snapshot = spark.read.parquet(f"{table}/_compacted").filter("through = 2")
    assert snapshot.count() == 3                   # the marker for b is kept


def test_streams_read_tables_stored_as_part_files(spark):
    """Spark writes a table as a folder of part files; streams read those too."""
    from quarry.plans import streams
    folder = scratch_path(spark, "parts")
    for table in ("cpu_samples", "api_requests"):
        (spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{table}.parquet"))
         .repartition(3).write.parquet(f"{folder}/{table}.parquet"))
    _panel_equal(streams.cpu_utilization_stream(spark, folder),
                 metrics.cpu_utilization_panel(spark, data_dir("sf0.001")))
    _panel_equal(streams.visit_counter_stream(spark, folder),
                 visits.visit_count(spark, data_dir("sf0.001")))


def test_redelivered_requests_are_found_in_the_repeated_hour(spark, monkeypatch):
    """When clocks go back, local times repeat; stored requests are still recognised."""
    import time
    rows = spark.sql("""SELECT 'a' AS request_id, timestamp'2026-10-25 00:30:00Z' AS ts
                        UNION ALL SELECT 'b', timestamp'2026-10-25 01:30:00Z'""")
    table = scratch_path(spark, "merge")
    monkeypatch.setenv("TZ", "Europe/Berlin")
    time.tzset()
    try:
        R.tables.write_days(R.merge_new(spark, rows, table, 0), table, 0)
        assert R.merge_new(spark, rows, table, 1).count() == 0
        assert R.merge_new(spark, rows, table, 0).count() == 2      # a replayed batch
    finally:
        monkeypatch.undo()
        time.tzset()


class Crash(Exception):
    """Stands for the end of the process."""


def test_visit_counter_survives_a_crash_anywhere(spark, monkeypatch):
    """The run is stopped before, during and after each write; the published total is
    always that of whole micro-batches and the last run ends with the right one."""
    folder, files = _deliver(spark, "api_requests", 3)
    for path, chunk in files:
        pq.write_table(chunk, path)
    base = scratch_path(spark, "crash")
    rows = [spark.read.parquet(*[p for p, _ in files[:n]]) for n in (1, 2, 3)]
    totals = [0] + [visits.count_visits(r).first()[0] for r in rows]
    run = lambda: R.start_visit_counter(spark, folder, f"{base}/v", f"{base}/total", f"{base}/ck",
                                        files_per_trigger=1).awaitTermination()
    total = lambda: R.visit_total(spark, f"{base}/total").first()[0]
    write, replace = R.tables.write_days, R.VersionedTable.replace

    def stop(*args):
        raise Crash

    def leave_staging_folder(df, table, batch_id):
        os.makedirs(f"{table.removeprefix('file:')}/.spark-staging-x/day=1", exist_ok=True)
        raise Crash

    def write_then_stop(df, table, batch_id):
        write(df, table, batch_id)
        raise Crash

    def leave_version_without_marker(self, df):
        df.write.parquet(f"{self.path}/versions/999999999999.{len(seen)}")
        raise Crash

    def replace_then_stop(self, df):
        replace(self, df)
        raise Crash

    seen = [total()]
    for target, name, crash in [(R.tables, "write_days", leave_staging_folder), (R.tables, "write_days", stop),
                                (R.tables, "write_days", write_then_stop), (R.VersionedTable, "replace", stop),
                                (R.VersionedTable, "replace", leave_version_without_marker),
                                (R.VersionedTable, "replace", replace_then_stop),
                                (R.VersionedTable, "replace", replace_then_stop)]:
        with monkeypatch.context() as patch:
            patch.setattr(target, name, crash)
            try:
                run()
            except Exception as error:
                assert "Crash" in str(error)
        seen.append(total())
    run()
    assert total() == totals[3]
    assert seen == sorted(seen) and set(seen) <= set(totals)


def test_summaries_give_the_rates_of_their_samples(spark):
    """Samples in any order, with restarts of the counter at and inside buckets, gaps
    and copies; the rate merged from 30-second summaries equals the samples' own."""
    import random
    from datetime import datetime, timedelta
    from quarry.operators import metrics as M
    from quarry.sources.schemas import CPU_SAMPLES
    rng, start, rows = random.Random(5), datetime(2026, 3, 2), []
    for cpu in "01234":
        second, value = 0.0, 50.0
        for _ in range(150):
            second += rng.choice([0.000001, 7, 15, 30, 30 - second % 30, 400 if rng.random() < 0.1 else 15])
            value = rng.random() if rng.random() < 0.15 else value + rng.random() * 20
            rows.append(("n", cpu, "idle", start + timedelta(seconds=second), value))
    rows += rng.sample(rows, 50)
    rng.shuffle(rows)
    samples = spark.createDataFrame(rows, CPU_SAMPLES)
    merged = M.rate_of_summaries(D.cpu_buckets(samples), ["instance", "cpu"])
    direct = M.counter_rate(M.dedupe(samples, ["instance", "cpu"]), ["instance", "cpu"])
    _panel_equal(merged, direct)


def test_state_holds_every_sample_once(spark):
    """Buckets do not overlap: the rows in state do not multiply with the length of the range."""
    samples = spark.read.parquet(os.path.join(data_dir("sf0.001"), "node_memory_samples.parquet"))
    buckets = D.memory_buckets(samples)
    assert buckets.count() <= samples.select("instance", "ts").distinct().count()
