"""Keyed merges that keep whole rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.sources.versions import VersionedTable


def number_order(name: str) -> Column:
    """Orders a numeric column with NULL before NaN and NaN before every number."""
    value = F.col(name)
    return F.struct(F.when(value.isNull(), 0).when(F.isnan(value), 1).otherwise(2),
                    F.nanvl(value.cast("double"), F.lit(0.0)))


def largest_rows(rows: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """One row per key, whole and unchanged: the one that is largest by ``order``.

    Among equally large rows the largest by all columns stays, so the result
    does not depend on the order of the input.  Copies are combined in every
    task before the shuffle.
    """
    others = [F.col(c) for c in rows.columns if c not in keys]
    best = rows.groupBy(*keys).agg(F.max(F.struct(order.alias("order"), F.struct(*others).alias("row")))
                                   .alias("best"))
    return best.select(*keys, "best.row.*").select(*rows.columns)


def merge_rows(table: VersionedTable, rows: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """Merge ``rows`` into a stored table by the rule of ``largest_rows``; returns the new content.

    Merging rows that the table has already changes nothing in it.
    """
    stored = table.read(rows.schema)
    merged = largest_rows(rows if stored is None else stored.unionByName(rows), keys, order)
    table.replace(merged)
    return table.read(rows.schema)
