"""Counter rates, instant vectors and grid edges on small series built here."""

from datetime import datetime, timezone

from hypothesis import given, settings, strategies as st


from quarry.operators import metrics as M

T0 = 1_700_000_010  # a multiple of 30 s


def _samples(spark, points, series="a"):
    rows = [(series, datetime.fromtimestamp(T0 + s, timezone.utc).replace(tzinfo=None), v)
            for s, v in points]
    return spark.createDataFrame(rows, "s string, ts timestamp, value double")


def test_rate_with_reset(spark):
    df = _samples(spark, [(30, 10.0), (60, 40.0), (90, 5.0), (120, 35.0)])
    rates = {r.t_us // M.US - T0: r.rate for r in M.counter_rate(df, ["s"]).collect()}
    assert abs(rates[120] - 65 / 90) < 1e-12
    assert 30 not in rates                    # one sample gives no rate
    assert abs(rates[60] - 30 / 30) < 1e-12


def test_rate_window_is_left_open(spark):
    df = _samples(spark, [(0, 0.0), (30, 3.0), (300, 30.0), (330, 60.0)])
    rates = {r.t_us // M.US - T0: r.rate for r in M.counter_rate(df, ["s"]).collect()}
    assert abs(rates[300] - 0.1) < 1e-12      # (0, 300]: the sample at 0 is out
    assert abs(rates[330] - 1.0) < 1e-12      # (30, 330]: only 300 and 330


def test_copies_and_nan(spark):
    df = _samples(spark, [(30, 1.0), (30, 1.0), (60, float("nan")), (90, 7.0)])
    rates = {r.t_us // M.US - T0: r.rate for r in M.counter_rate(M.dedupe(df, ["s"]), ["s"]).collect()}
    assert abs(rates[90] - 0.1) < 1e-12


def test_instant_vector_staleness(spark):
    df = _samples(spark, [(5, 1.0), (40, float("nan")), (100, 3.0)])
    got = {r.t_us // M.US - T0: r.value for r in M.instant_vector(df, ["s"]).collect()}
    assert got[30] == 1.0
    assert 60 not in got and 90 not in got    # newest is the NaN marker
    assert got[120] == 3.0 and got[390] == 3.0 and 420 not in got


def test_bands(spark):
    df = spark.createDataFrame([(69.9,), (70.0,), (90.0,), (None,)], "v double")
    got = [r[0] for r in df.select(M.threshold_band("v", 70, 90)).collect()]
    assert got == ["green", "orange", "red", None]


def _brute_rates(points, step=30, rng=300):
    """Rate per grid time from first principles: the window's non-NaN samples
    in time order, increases with resets, over the seconds they span."""
    samples = sorted({s: v for s, v in points if v == v}.items())
    out = {}
    if not samples:
        return out
    for t in range(0, max(s for s, _ in samples) + rng + step, step):
        inside = [(s, v) for s, v in samples if t - rng < s <= t]
        if len(inside) < 2:
            continue
        inc = sum(v if v < p else v - p for (_, p), (_, v) in zip(inside, inside[1:]))
        out[t] = inc / (inside[-1][0] - inside[0][0])
    return out


def _brute_latest(points, step=30, look=300):
    samples = sorted({s: v for s, v in points}.items())
    out = {}
    for t in range(0, max((s for s, _ in samples), default=0) + look + step, step):
        inside = [(s, v) for s, v in samples if t - look < s <= t]
        if inside and inside[-1][1] == inside[-1][1]:
            out[t] = inside[-1][1]
    return out


_POINTS = st.dictionaries(st.integers(0, 900), st.one_of(
    st.floats(0, 1000, allow_nan=False), st.just(float("nan"))), min_size=1, max_size=25)


@settings(max_examples=12, deadline=None)
@given(_POINTS, st.lists(st.integers(0, 900), max_size=5))
def test_rates_match_brute_force(spark, by_time, repeat):
    points = list(by_time.items()) + [(s, by_time[s]) for s in repeat if s in by_time]
    df = _samples(spark, points)
    got = {r.t_us // M.US - T0: r.rate for r in
           M.counter_rate(M.dedupe(df, ["s"]), ["s"]).collect()}
    want = _brute_rates(points)
    assert got.keys() == want.keys()
    assert all(abs(got[t] - want[t]) <= 1e-9 * max(1.0, abs(want[t])) for t in want)


@settings(max_examples=12, deadline=None)
@given(_POINTS)
def test_instant_vector_matches_brute_force(spark, by_time):
    points = list(by_time.items())
    got = {r.t_us // M.US - T0: r.value for r in
           M.instant_vector(M.dedupe(_samples(spark, points), ["s"]), ["s"]).collect()}
    assert got == _brute_latest(points)
