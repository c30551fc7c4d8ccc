"""Top-1-per-group selection (deduplication and latest snapshot).

Both are a `row_number() == 1` filter over a window. Spark plans this with a
partial `WindowGroupLimit` before the shuffle, so every map task forwards at
most one row per key: a key holding a third of all rows costs one row per
task on the wire, not a third of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def desc_nulls_lowest(col: str | Column) -> Column:
    """Descending order where NULL ranks below every value."""
    c = F.col(col) if isinstance(col, str) else col
    return c.desc_nulls_last()


def top_one_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per `keys` group: the first row under `order`.

    NULL keys form a group of their own. `order` should be total within a
    group for the result to be independent of row order.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    rank = "__pricemart_rank"
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) == 1).drop(rank)


def dedup_latest(df: DataFrame, keys: Sequence[str], order_columns: Sequence[str]) -> DataFrame:
    """Keep the greatest row per key, comparing `order_columns` in turn,
    each descending with NULL lowest."""
    return top_one_per_group(df, keys, [desc_nulls_lowest(c) for c in order_columns])


def latest_snapshot(df: DataFrame, key: str, order_columns: Sequence[str]) -> DataFrame:
    """The whole newest row per `key`; its NULLs are not back-filled."""
    return dedup_latest(df, [key], order_columns)
