"""Cleaning of the scraped movie catalogue.

"Missing" has several meanings and they are kept apart:

============  ==================  ==========  ==========
value         ``drop_incomplete``  ``fill``    profiling
============  ==================  ==========  ==========
NULL          dropped             filled      missing
NaN           dropped             kept        missing
blank string  kept                kept        missing
============  ==================  ==========  ==========
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegerType, LongType

from quarry.functions.numbers import lenient_bigint, lenient_int, present_number

REQUIRED = ("genres", "rating_score", "year")

# Default texts for missing descriptive fields: "no synopsis",
# "unknown director", "unknown region".
DEFAULTS = {"summary": "暂无简介", "directors": "未知导演", "countries": "未知地区"}

# Target types of the lenient casts.
CASTS = {"year": IntegerType(), "rating_score": DoubleType(),
         "rating_count": LongType(), "collect_count": LongType()}

NUMERIC_FOR_COERCION = ("year", "rating_score", "rating_count")


def _is_float(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def incomplete_condition(df: DataFrame, required: Sequence[str] = REQUIRED):
    """True for rows with NULL (or NaN, for floating columns) in a required column."""
    cond = F.lit(False)
    for name in required:
        c = F.col(name)
        bad = c.isNull() | F.isnan(c) if _is_float(df, name) else c.isNull()
        cond = cond | bad
    return cond


def drop_incomplete(df: DataFrame, required: Sequence[str] = REQUIRED) -> DataFrame:
    """Drop rows with NULL, or NaN in floating columns, in any required column.

    Blank strings count as present.  The NOT NULL part reaches the Parquet scan.
    """
    for name in required:
        df = df.filter(F.col(name).isNotNull())
    for name in required:
        if _is_float(df, name):
            df = df.filter(~F.isnan(F.col(name)))
    return df


def fill_defaults(df: DataFrame, defaults: Mapping[str, str] | None = None) -> DataFrame:
    """Replace NULL (only NULL) in the given string columns with default texts."""
    defaults = DEFAULTS if defaults is None else defaults
    present = {k: v for k, v in defaults.items() if k in df.columns}
    return df.fillna(present) if present else df


def cast_columns(df: DataFrame, types: Mapping[str, object] | None = None) -> DataFrame:
    """Cast leniently: fractions truncate toward zero, junk and overflow become NULL.

    Text is read as a plain decimal number after removing surrounding spaces.
    Columns already of the target type are left alone (NaN stays NaN).
    """
    types = CASTS if types is None else types
    out = {}
    for name, dtype in types.items():
        if name not in df.columns:
            continue
        src = df.schema[name].dataType
        if src == dtype:
            continue
        if isinstance(dtype, IntegerType):
            out[name] = lenient_int(F.col(name), src)
        elif isinstance(dtype, LongType):
            out[name] = lenient_bigint(F.col(name), src)
        else:
            out[name] = F.col(name).try_cast(dtype)
    return df.withColumns(out) if out else df


def coerce_numeric(df: DataFrame, cols: Sequence[str] = NUMERIC_FOR_COERCION) -> DataFrame:
    """Parse columns as numbers first: junk text and NaN become NULL.

    Used before ``drop_incomplete`` so rows with unreadable required numbers
    are dropped instead of kept with a NULL.
    """
    out = {n: present_number(F.col(n), df.schema[n].dataType) for n in cols if n in df.columns}
    return df.withColumns(out)


def filter_range(df: DataFrame, col: str, lo=None, hi=None) -> DataFrame:
    """Rows with ``lo <= col <= hi`` (either bound optional); NULL fails."""
    c = F.col(col)
    cond = c.isNotNull()
    if lo is not None:
        cond = cond & (c >= F.lit(lo))
    if hi is not None:
        cond = cond & (c <= F.lit(hi))
    return df.filter(cond)


def clean_movies(raw: DataFrame, coerce_first: bool = False, fill: bool = True) -> DataFrame:
    """The full cleaning: (coerce) -> drop incomplete -> fill defaults -> cast.

    Every column is kept, in the input's order.  With ``coerce_first`` junk in
    a required number drops the row (the single-machine rule); otherwise the
    row stays with a NULL after the cast.
    """
    df = raw
    if coerce_first:
        df = coerce_numeric(df)
    df = drop_incomplete(df)
    if fill:
        df = fill_defaults(df)
    df = cast_columns(df)
    return df.select(*raw.columns)
