"""Per-key aggregates: sums, counts, lists, sets, distinct counts and first rows.

All of them are partial-then-final aggregates, so a hot key is reduced inside each task before
the shuffle. Collected lists and sets are sorted, so results never depend on arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sum_by_key(df: DataFrame, key: str | list[str], value: str, alias: str = "total") -> DataFrame:
    """Per-key 64-bit sum of non-null values; null when a key has only nulls."""
    return df.groupBy(key).agg(F.sum(F.col(value).cast("bigint")).alias(alias))


def count_by_key(df: DataFrame, key: str | list[str], alias: str = "n_rows") -> DataFrame:
    """Rows per key, repeats included."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(alias))


def count_distinct_by_key(df: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    """Exact number of distinct non-null values per key, 0 when there are none.

    Spark plans this as a first aggregate on ``(key, value)`` and a second on ``key``, so the
    first shuffle spreads a hot key over many tasks.
    """
    return df.groupBy(key).agg(F.count_distinct(F.col(value)).alias(alias))


def set_by_key(df: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    """The distinct non-null values of each key, ascending; empty when there are none."""
    return df.groupBy(key).agg(F.sort_array(F.collect_set(F.col(value))).alias(alias))


def list_by_key(df: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    """All non-null values of each key with repeats, ascending; empty when there are none.

    Values are first counted per ``(key, value)``, so the shuffle carries one row per distinct
    value instead of one per input row; the list is then rebuilt from the counts.
    """
    counted = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    pairs = F.sort_array(
        F.collect_list(
            F.when(F.col(value).isNotNull(), F.struct(F.col(value).alias("v"), F.col("_n").alias("n")))
        )
    )
    return counted.groupBy(key).agg(
        F.flatten(F.transform(pairs, lambda p: F.array_repeat(p["v"], p["n"].cast("int")))).alias(
            alias
        )
    )


def first_per_key(
    df: DataFrame,
    key: str | list[str],
    order_by: Column | str | list[Column | str],
    descending: bool = False,
) -> DataFrame:
    """For each key, the row that comes first in ``order_by`` (ascending by default; a list
    orders by each column in turn, so later columns settle ties).

    Planned as a group limit of 1: every task keeps only its best row per key before the
    shuffle, so repeats and resends never cross the network.
    """
    orders = order_by if isinstance(order_by, list) else [order_by]
    cols = [F.col(o) if isinstance(o, str) else o for o in orders]
    keys = [key] if isinstance(key, str) else key
    ranked = Window.partitionBy(*keys).orderBy(*[c.desc() if descending else c.asc() for c in cols])
    return df.withColumn("_rn", F.row_number().over(ranked)).where(F.col("_rn") == 1).drop("_rn")


def exact_percentiles(df: DataFrame, key: list[str], value: str, percents: dict[str, int]) -> DataFrame:
    """Per key its rows (``n_rows``) and exact percentiles: the smallest value that at least that share of
    the rows do not exceed, never interpolated. ``percents`` maps result columns to percentages.

    Rows are counted per distinct value first; a running sum over the counts finds the values, so no group
    is ever held as a list. Null values are left out.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*key, value).agg(F.count("*").alias("_n"))
    in_order = Window.partitionBy(*key).orderBy(value)
    placed = counts.withColumns({"_upto": F.sum("_n").over(in_order), "_all": F.sum("_n").over(Window.partitionBy(*key))})
    reached = lambda percent: F.col("_upto") * 100 >= F.col("_all") * percent
    return placed.groupBy(*key).agg(
        F.sum("_n").alias("n_rows"), *[F.min(F.when(reached(p), F.col(value))).alias(name) for name, p in percents.items()]
    )
