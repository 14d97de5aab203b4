"""Time-series operators over labelled metric samples.

A sample is ``(labels..., ts, value)``; a series is one combination of label
values.  Evaluation times ``t`` are multiples of ``step`` seconds of Unix time
and a range or lookback covers ``(t - range, t]``.  All time arithmetic is in
integer microseconds, so window edges are exact.

Plan shape shared by every operator:

1. exact copies are removed with a hash aggregate, which collapses copies on
   every task before the shuffle (a heavily repeated sample costs one row per
   task, not one task);
2. a window ordered by time, partitioned by series only, pairs each sample
   with its neighbour (a series holds at most one sample per distinct time);
3. each sample or consecutive pair is expanded to the few grid times whose
   window contains it (``range / step`` of them at most), replacing a range
   join by an equi-grouping;
4. grouping by series and ``t`` reuses the window's partitioning; grouping
   across series (per node, per namespace, cluster-wide) is a two-phase
   aggregation of those per-series rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

US = 1_000_000
MIB = 1024 * 1024


def _micros(col: str = "ts") -> Column:
    return F.unix_micros(F.col(col))


def _floor_to(x: Column, step: int) -> Column:
    """Largest multiple of ``step`` at or below ``x`` (exact integer arithmetic)."""
    return x - F.pmod(x, F.lit(step))


def _ceil_to(x: Column, step: int) -> Column:
    """Smallest multiple of ``step`` at or above ``x``."""
    return _floor_to(x + F.lit(step - 1), step)


def grid_time_after(ts: str, step_s: int) -> Column:
    """The first grid time at or after ``ts``, in microseconds."""
    return _ceil_to(_micros(ts), step_s * US)


def _grid(first: Column, last: Column, step: int) -> Column:
    """Grid times from ``first`` to ``last`` inclusive; empty when ``first > last``."""
    return F.when(first <= last, F.sequence(first, last, F.lit(step))).otherwise(
        F.array().cast("array<bigint>"))


def latest_grid_time(samples: DataFrame, step_s: int = 30, ts: str = "ts"):
    """The latest multiple of ``step_s`` at or before the newest sample, as
    microseconds (None for an empty table).  One small aggregation job."""
    newest = samples.agg(F.max(_micros(ts))).first()[0]
    if newest is None:
        return None
    step = step_s * US
    return (newest // step) * step


def normalize_labels(samples: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Missing label values read as ``''``."""
    return samples.withColumns({n: F.coalesce(F.col(n), F.lit("")) for n in labels})


def dedupe(samples: DataFrame, series: Sequence[str], ts: str = "ts") -> DataFrame:
    """One row per series and time.

    Rows equal in series labels and time are copies of one sample, so any one
    of them stands for all.  Implemented as a hash aggregate, partially
    applied on every task before the shuffle.
    """
    return samples.dropDuplicates([*series, ts])


def select_series(samples: DataFrame, eq: dict | None = None, ne: dict | None = None,
                  start_us: int | None = None, end_us: int | None = None,
                  ts: str = "ts") -> DataFrame:
    """Samples matching ``label == x`` and ``label != x`` filters in ``(start, end]``.

    A missing label equals ``''``.  Bounds are literals so they reach the scan.
    """
    cond = F.lit(True)
    for k, v in (eq or {}).items():
        cond = cond & (F.coalesce(F.col(k), F.lit("")) == F.lit(v))
    for k, v in (ne or {}).items():
        cond = cond & (F.coalesce(F.col(k), F.lit("")) != F.lit(v))
    if start_us is not None:
        cond = cond & (F.col(ts) > F.timestamp_micros(F.lit(start_us)))
    if end_us is not None:
        cond = cond & (F.col(ts) <= F.timestamp_micros(F.lit(end_us)))
    return samples.filter(cond)


def instant_vector(samples: DataFrame, series: Sequence[str], step_s: int = 30,
                   lookback_s: int = 300, ts: str = "ts", value: str = "value",
                   t_range: tuple[int, int] | None = None) -> DataFrame:
    """Newest sample of every series at every grid time ``t`` within the lookback.

    Output ``series..., t_us, value, sample_us``.  A sample is the newest for
    ``t`` in ``[ts, min(next ts, ts + lookback))``, so each (series, t) comes
    from exactly one sample and no aggregation is needed.  A NaN newest sample
    (staleness marker) yields no row.  ``t_range`` (inclusive, microseconds)
    limits the grid.  Input should be free of copies (see ``dedupe``).
    """
    step, look = step_s * US, lookback_s * US
    us = _micros(ts)
    w = Window.partitionBy(*series).orderBy(us)
    nxt = F.lead(us).over(w)
    end = F.least(F.coalesce(nxt, us + F.lit(look)), us + F.lit(look))
    first = _ceil_to(us, step)
    last = _floor_to(end - F.lit(1), step)
    if t_range is not None:
        first = F.greatest(first, F.lit(t_range[0]))
        last = F.least(last, F.lit(t_range[1]))
    return (samples.select(*series, F.col(value).alias("value"), us.alias("sample_us"),
                           first.alias("_first"), last.alias("_last"))
            .select(*series, "value", "sample_us",
                    F.explode(_grid(F.col("_first"), F.col("_last"), step)).alias("t_us"))
            .filter(~F.isnan("value"))
            .select(*series, "t_us", "value", "sample_us"))


def counter_pairs(samples: DataFrame, series: Sequence[str], ts: str = "ts",
                  value: str = "value") -> DataFrame:
    """Consecutive non-NaN samples of every counter series, with the increase.

    Output ``series..., prev_us, cur_us, prev_v, cur_v, reset, increase``.  The increase is
    ``v - prev``, or ``v`` after a counter reset (``v < prev``).  Copies of a
    sample meet as a pair with no elapsed time and are dropped.
    """
    valid = samples.filter(F.col(value).isNotNull() & ~F.isnan(value))
    us = _micros(ts)
    w = Window.partitionBy(*series).orderBy(us)
    v = F.col(value)
    return (valid.select(*series, us.alias("cur_us"), v.alias("cur_v"),
                         F.lag(us).over(w).alias("prev_us"), F.lag(v).over(w).alias("prev_v"))
            .filter(F.col("prev_us").isNotNull() & (F.col("cur_us") > F.col("prev_us")))
            .select(*series, "prev_us", "cur_us", "prev_v", "cur_v",
                    (F.col("cur_v") < F.col("prev_v")).alias("reset"))
            .withColumn("increase", F.when(F.col("reset"), F.col("cur_v"))
                        .otherwise(F.col("cur_v") - F.col("prev_v"))))


def counter_rate(samples: DataFrame, series: Sequence[str], range_s: int = 300,
                 step_s: int = 30, ts: str = "ts", value: str = "value",
                 extrapolate: bool = False, t_range: tuple[int, int] | None = None
                 ) -> DataFrame:
    """Per-second rate of every counter series at every grid time.

    Uses the series' non-NaN samples in ``(t - range, t]``: the sum of the
    increases of consecutive pairs over the seconds from the first to the
    last sample; fewer than two samples give no row.  A pair lies wholly in
    the window of ``t`` exactly when ``cur <= t < prev + range``, and the
    in-window pairs are consecutive, so their elapsed times add up to
    last - first.  With ``extrapolate`` the increase is extended to the window
    edges the way the Prometheus server does.  Output ``series..., t_us, rate``.
    Input should be free of copies (see ``dedupe``).
    """
    step, rng = step_s * US, range_s * US
    pairs = counter_pairs(samples, series, ts, value)
    first = _ceil_to(F.col("cur_us"), step)
    last = _floor_to(F.col("prev_us") + F.lit(rng - 1), step)
    if t_range is not None:
        first = F.greatest(first, F.lit(t_range[0]))
        last = F.least(last, F.lit(t_range[1]))
    expanded = pairs.select("*", F.explode(_grid(first, last, step)).alias("t_us"))
    per_t = expanded.groupBy(*series, "t_us").agg(
        F.sum("increase").alias("increase"),
        (F.sum(F.col("cur_us") - F.col("prev_us")) / F.lit(US)).alias("elapsed"),
        F.count(F.lit(1)).alias("pairs"),
        F.min("prev_us").alias("first_us"),
        F.max("cur_us").alias("last_us"),
        F.min_by("prev_v", "prev_us").alias("first_v"))
    if not extrapolate:
        rate = F.col("increase") / F.col("elapsed")
    else:
        rate = _extrapolated_rate(range_s)
    return per_t.select(*series, "t_us", rate.alias("rate"))


def _extrapolated_rate(range_s: int) -> Column:
    """Prometheus' ``rate``: the increase extended toward the window edges.

    Each side is extended by the gap to the edge when that gap is below 1.1
    average sample intervals, else by half an interval; a counter is never
    extended below zero.
    """
    inc, sampled = F.col("increase"), F.col("elapsed")
    avg_gap = sampled / F.col("pairs")
    to_start = (F.col("first_us") - (F.col("t_us") - F.lit(range_s * US))) / F.lit(US)
    to_end = (F.col("t_us") - F.col("last_us")) / F.lit(US)
    to_zero = sampled * (F.col("first_v") / inc)
    to_start = F.when((inc > 0) & (F.col("first_v") >= 0) & (to_zero < to_start),
                      to_zero).otherwise(to_start)
    threshold = avg_gap * F.lit(1.1)
    extend = (sampled
              + F.when(to_start < threshold, to_start).otherwise(avg_gap / 2)
              + F.when(to_end < threshold, to_end).otherwise(avg_gap / 2))
    return inc * (extend / sampled) / F.lit(float(range_s))


def aggregate_by(series: DataFrame, by: Sequence[str], fn: str, col: str,
                 out: str = "value") -> DataFrame:
    """``avg by``, ``sum by`` and the like: ``fn`` of ``col`` across series at every ``t_us``."""
    return series.groupBy(*by, "t_us").agg(getattr(F, fn)(col).alias(out))


def counter_step(before: Column, value: Column) -> Column:
    """What a counter grew from one sample to the next; a smaller value means a restart at 0."""
    return F.when(value < before, value).otherwise(value - before)


def summarize(samples: DataFrame, series: Sequence[str], bucket_s: int = 300, ts: str = "ts",
              value: str = "value") -> DataFrame:
    """One row per series and ``bucket_s`` seconds, from which longer spans can be computed.

    Output ``series..., bucket_us, samples, min_value, max_value, sum_value,
    first_us, first_value, last_us, last_value, inner_increase``.  NULL and NaN
    samples are left out.  ``inner_increase`` is the growth between the bucket's own
    samples; the step from the bucket before follows from the first and last
    values (see ``bucket_increases``), so the samples need not be kept.
    """
    valid = samples.filter(F.col(value).isNotNull() & ~F.isnan(value)).select(
        *series, _micros(ts).alias("us"), F.col(value).alias("v"))
    valid = valid.withColumn("bucket_us", _floor_to(F.col("us"), bucket_s * US))
    keys = [*series, "bucket_us"]
    before = F.lag("v").over(Window.partitionBy(*keys).orderBy("us", "v"))
    return valid.withColumn("step", counter_step(before, F.col("v"))).groupBy(*keys).agg(
        F.count("v").alias("samples"), F.min("v").alias("min_value"), F.max("v").alias("max_value"),
        F.sum("v").alias("sum_value"), F.min("us").alias("first_us"),
        F.min_by("v", F.struct("us", "v")).alias("first_value"), F.max("us").alias("last_us"),
        F.max_by("v", F.struct("us", "v")).alias("last_value"),
        F.coalesce(F.sum("step"), F.lit(0.0)).alias("inner_increase"))


def bucket_increases(summaries: DataFrame, series: Sequence[str]) -> DataFrame:
    """``summaries`` with ``increase``: the growth since the last sample of the bucket before.

    A series' first bucket counts from its first sample, so increases add up to
    the growth of the whole series.
    """
    before = F.lag("last_value").over(Window.partitionBy(*series).orderBy("bucket_us"))
    return summaries.withColumn("increase", F.col("inner_increase") + F.coalesce(
        counter_step(before, F.col("first_value")), F.lit(0.0)))


def rate_of_summaries(summaries: DataFrame, series: Sequence[str], range_s: int = 300,
                      bucket_s: int = 30) -> DataFrame:
    """Per-second rate at every grid time, merged from ``bucket_s``-second summaries.

    ``summaries`` holds, per series and bucket end ``t_us``, the first and last sample
    and ``inner_increase``.  A range takes the growth inside its buckets, and the
    step from the bucket before wherever it contains that one too.  Output
    ``series..., t_us, rate``, equal to ``counter_rate`` of the samples.
    """
    reach = (range_s - bucket_s) * US
    order = Window.partitionBy(*series).orderBy("t_us")
    before = {f"_{c}": F.lag(c).over(order) for c in ("t_us", "last_us", "last_value")}
    linked = F.coalesce(F.col("_t_us") + F.lit(reach) >= F.col("t"), F.lit(False))
    increase = F.col("inner_increase") + F.when(
        linked, counter_step(F.col("_last_value"), F.col("first_value"))).otherwise(0.0)
    elapsed = F.col("last_us") - F.when(linked, F.col("_last_us")).otherwise(F.col("first_us"))
    times = F.sequence(F.col("t_us"), F.col("t_us") + F.lit(reach), F.lit(bucket_s * US))
    return (summaries.withColumns(before).withColumn("t", F.explode(times))
            .groupBy(*series, F.col("t").alias("t_us"))
            .agg(F.sum(increase).alias("_increase"), F.sum(elapsed).alias("_elapsed"))
            .filter(F.col("_elapsed") > 0)
            .select(*series, "t_us", (F.col("_increase") / (F.col("_elapsed") / F.lit(US))).alias("rate")))


def unbroken_runs(points: DataFrame, series: Sequence[str], step_s: int = 30) -> DataFrame:
    """Number the longest runs of grid times without a gap: ``points`` with ``run``.

    In a run, time and row number grow in step, so their difference is the same.
    """
    place = F.row_number().over(Window.partitionBy(*series).orderBy("t_us")).cast("long")
    return points.withColumn("run", F.col("t_us") - place * F.lit(step_s * US))


def exact_percentile(rows: DataFrame, by: Sequence[str], value: str, percent: int) -> DataFrame:
    """Per group the smallest value that at least ``percent`` % of its values do not exceed.

    Output ``by..., value``; NULL and NaN values are left out.  Equal values are
    counted in every task first, so only different ones are sorted.
    """
    counts = (rows.filter(F.col(value).isNotNull() & ~F.isnan(value))
              .groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n")))
    group = Window.partitionBy(*by)
    up_to = group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (counts.withColumns({"_up_to": F.sum("_n").over(up_to), "_all": F.sum("_n").over(group)})
            .filter(F.col("_up_to") * 100 >= F.col("_all") * percent)
            .groupBy(*by).agg(F.min(value).alias(value)))


def usage_review(values: DataFrame, by: Sequence[str], value: str, requested: str, allowed: str,
                 percent: int = 95) -> DataFrame:
    """Compare many values of few groups with what each group requests and may use.

    Output ``by..., requested, allowed, points, p<percent>, peak, above_request, above_limit``;
    the last two are shares.  The percentile is the smallest value that at least
    ``percent`` % of the values do not exceed.  It is exact without sorting a group:
    approximate bounds, ten times wider than their error, leave 0.2 % of the
    values to be sorted, and the rest is only counted.  There must be few enough
    groups for one row of each to fit into every task.  Values may not be NULL or NaN.
    """
    v, n, part = F.col(value), F.count(F.lit(1)), percent / 100
    near = [F.lit(max(part - 0.001, 0.0)), F.lit(min(part + 0.001, 1.0))]
    groups = values.groupBy(*by).agg(
        F.any_value(requested).alias("requested"), F.any_value(allowed).alias("allowed"),
        n.alias("points"), F.max(v).alias("peak"),
        (F.count_if(v > F.col(requested)) / n).alias("above_request"),
        (F.count_if(v > F.col(allowed)) / n).alias("above_limit"),
        F.percentile_approx(v, F.array(*near), 10_000).alias("_near"))
    bounds = groups.select(*by, "points", "_near")
    counts = (values.select(*by, v.alias("_v")).join(F.broadcast(bounds), list(by))
              .filter(F.col("_v") <= F.col("_near")[1])
              .groupBy(*by, "points", F.when(F.col("_v") >= F.col("_near")[0], F.col("_v")).alias("_v"))
              .agg(n.alias("_n")))
    up_to = F.sum("_n").over(Window.partitionBy(*by).orderBy(F.asc_nulls_first("_v")))
    found = (counts.withColumn("_up_to", up_to).filter(F.col("_up_to") * 100 >= F.col("points") * percent)
             .groupBy(*by).agg(F.min("_v").alias(f"p{percent}")))
    return groups.join(found, list(by)).select(
        *by, "requested", "allowed", "points", f"p{percent}", "peak", "above_request", "above_limit")


def series_ratio(left: DataFrame, right: DataFrame, labels: Sequence[str],
                 value: str = "value") -> DataFrame:
    """``left / right`` for series matched on ``labels`` and ``t_us``.

    Unmatched rows drop out; a zero divisor gives NULL.  When both series
    come from one table, a conditional aggregate per labels and time (as the
    memory panel does) avoids this join altogether.
    """
    keys = [*labels, "t_us"]
    l = left.select(*keys, F.col(value).alias("_num"))
    r = right.select(*keys, F.col(value).alias("_den"))
    return l.join(r, keys).select(*keys, F.when(F.col("_den") != 0, F.col("_num") / F.col("_den"))
                                  .alias(value))


def top_series(df: DataFrame, k: int, value: str, labels: Sequence[str],
               by: Sequence[str] = ()) -> DataFrame:
    """The ``k`` largest rows per ``by`` group (or overall), ties by labels ascending."""
    order = [F.desc(value), *[F.asc(c) for c in labels]]
    if not by:
        return df.orderBy(*order).limit(k)
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= k).drop("_rank")


def series_summary(panel: DataFrame, labels: Sequence[str], value: str = "value",
                   t: str = "t_us") -> DataFrame:
    """Per series over a time range: the last non-NULL value and the mean."""
    present = panel.filter(F.col(value).isNotNull())
    return present.groupBy(*labels).agg(F.max_by(value, t).alias("last_value"),
                                        F.avg(value).alias("mean_value"))


def threshold_band(col: str, orange: float, red: float) -> Column:
    """``green`` below ``orange``, ``orange`` from it, ``red`` from ``red``."""
    c = F.col(col)
    return (F.when(c >= F.lit(red), F.lit("red"))
            .when(c >= F.lit(orange), F.lit("orange"))
            .when(c.isNotNull(), F.lit("green")))


def with_time(df: DataFrame, us_col: str = "t_us", out: str = "t") -> DataFrame:
    """Replace a microsecond column by a timestamp column."""
    cols = [F.timestamp_micros(F.col(c)).alias(out) if c == us_col else F.col(c)
            for c in df.columns]
    return df.select(*cols)
