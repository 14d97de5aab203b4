"""Word counting.

Words are whitespace-separated pieces, lower-cased with the full Unicode
mapping; punctuation stays attached.  Counting is a two-phase hash
aggregation, so very common words are combined on each task before the
shuffle, and the top-k report avoids a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.strings import split_words


def words(df: DataFrame, col: str = "value") -> DataFrame:
    """One row per word occurrence, in a ``word`` column."""
    return df.select(F.explode(split_words(F.col(col))).alias("word"))


def word_count(df: DataFrame, col: str = "value") -> DataFrame:
    """``word, count`` for every distinct word of column ``col``."""
    return words(df, col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(counts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent words, ties broken by the word in code-point order."""
    return counts.orderBy(F.desc("count"), F.asc("word")).limit(n)
