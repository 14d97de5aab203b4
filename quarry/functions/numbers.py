"""Lenient number parsing that does not depend on the ANSI setting.

Scraped numbers arrive as text such as ``1994``, `` 1994 ``, ``1994.0``,
``(1994)`` or ``未知``.  Only a plain decimal number, once surrounding U+0020
spaces are removed, is a number; everything else becomes NULL without
failing the query.  Text is never turned into a double, so large integers keep
every digit, and conversion to an integer cuts off the fraction; values outside
the target range become NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

# Optional sign, then digits with an optional fraction, or a bare fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_text(c) -> Column:
    """Text without surrounding spaces if it is a plain decimal number, else NULL.

    It stays text, so no digit is lost and its length does not matter."""
    text = F.trim(_col(c))
    return F.when(text.rlike(PLAIN_DECIMAL), text)


def not_nan(c) -> Column:
    """A double column with NaN turned into NULL."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def _integral(c, dtype, target: str) -> Column:
    col = _col(c)
    if isinstance(dtype, StringType):
        text = F.trim(col)
        whole = F.regexp_extract(text, "^[+-]?[0-9]*", 0)      # cut, never rounded
        return F.when(text.rlike(PLAIN_DECIMAL), F.when(whole.isin("", "+", "-"), F.lit(0).cast(target))
                      .otherwise(whole.try_cast(target)))
    # Doubles truncate toward zero; NaN, infinities and overflow give NULL.
    return col.try_cast(target)


def lenient_int(c, dtype=StringType()) -> Column:
    """``c`` as int: plain decimal text or a number truncated toward zero, else NULL."""
    return _integral(c, dtype, "int")


def lenient_bigint(c, dtype=StringType()) -> Column:
    """``c`` as bigint, truncated toward zero; junk, NaN and overflow give NULL."""
    return _integral(c, dtype, "bigint")


def present_number(c, dtype) -> Column:
    """``c`` parsed as a number the strict way: NULL for junk text and NaN.

    Readable text stays text; doubles keep their type with NaN removed.
    """
    if isinstance(dtype, StringType):
        return decimal_text(c)
    if isinstance(dtype, NumericType) and dtype.typeName() in ("double", "float"):
        return not_nan(c)
    return _col(c)
