import math
import os
import time
from collections import Counter
from datetime import datetime

import duckdb
import pytest

os.environ["TZ"] = "UTC"
time.tzset()

DATA_ROOT = os.environ["TEST_DATA_DIR"]
TABLES = ("movie_catalog", "text_lines", "api_requests", "cpu_samples", "node_memory_samples",
          "container_memory_samples", "container_cpu_samples", "worker_cpu_samples", "digit_images")


def data_dir(name: str) -> str:
    """A table folder: ``sf0.001``, ``sf0.01``, ``sf0.1`` or the odd-rows copy ``odd``."""
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    from quarry.session import build_session
    s = build_session("quarry-tests", master="local[8]", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    yield s


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places=9):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places) if abs(v) < 1e6 else float(f"{v:.{places + 3}g}")
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), places)
    return v


def rows_equal(spark_rows, duck_rows, ordered=False, places=9):
    """Compare Spark rows with DuckDB tuples as multisets (or in order)."""
    a = [tuple(_norm(v, places) for v in r) for r in spark_rows]
    b = [tuple(_norm(v, places) for v in r) for r in duck_rows]
    if ordered:
        return a == b, a[:5], b[:5]
    ca, cb = Counter(a), Counter(b)
    return ca == cb, list((ca - cb).items())[:5], list((cb - ca).items())[:5]
