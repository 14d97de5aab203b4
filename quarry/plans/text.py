"""Text jobs over the ``text_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.text import top_words, word_count as count_words
from quarry.sources.tables import read_table
from quarry.sources.text import read_lines


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    # Only the text column is read from the table.
    return read_table(spark, folder, "text_lines").select("value")


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every lower-cased whitespace-separated word in all lines."""
    return count_words(_lines(spark, folder))


def word_count_top10(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The word-count job: the ten most frequent words of all lines."""
    return top_words(count_words(_lines(spark, folder)), n)


def top_words_in_files(spark: SparkSession, path: str, n: int = 10) -> DataFrame:
    """The word-count job over plain text file(s) at ``path``, one line per row."""
    return top_words(count_words(read_lines(spark, path)), n)


# --- results as DuckDB SQL over ``text_lines`` ---------------------------------

# Whitespace as a regular-expression class in DuckDB's dialect.
DUCK_WORD_SEPARATORS = r"[\s\p{Z}\x0b\x1c-\x1f\x85]+"


def duck_lower(word: str) -> str:
    """Full Unicode lower-casing in DuckDB: its ``lower`` maps U+0130 to a bare
    ``i`` and ignores the final-sigma rule, so both are applied first."""
    cased = r"\p{Lu}\p{Ll}\p{Lt}"
    sigma = (f"regexp_replace({word}, '([{cased}])Σ([^{cased}]|$)', '\\1ς\\2', 'g')")
    return f"lower(replace({sigma}, 'İ', 'i' || chr(775)))"

WORD_COUNT_SQL = f"""
WITH w AS (SELECT unnest(string_split_regex(value, '{DUCK_WORD_SEPARATORS}')) AS piece FROM text_lines)
SELECT {duck_lower('piece')} AS word, count(*) AS count FROM w WHERE piece <> ''
GROUP BY 1
"""

WORD_COUNT_TOP10_SQL = WORD_COUNT_SQL + "ORDER BY count DESC, word LIMIT 10\n"
