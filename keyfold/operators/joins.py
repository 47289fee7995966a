"""Equi-joins on one key with defaults for missing matches.

Join strategy is left to Catalyst and adaptive execution: a side is broadcast only when its
measured size is under ``spark.sql.autoBroadcastJoinThreshold``, otherwise the join is a
sort-merge join whose skewed partitions (hot buyers, null keys) adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.operators.relational import fill_missing


def left_join(left: DataFrame, right: DataFrame, on: str, defaults: dict | None = None) -> DataFrame:
    """Left outer join on equal ``on``; duplicate right keys fan out.

    Unmatched rows, and matched rows whose value is null, take ``defaults``. Null keys never
    match.
    """
    joined = left.join(right, on=on, how="left")
    for column, default in (defaults or {}).items():
        joined = fill_missing(joined, column, default)
    return joined


def inner_join(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Inner join on equal ``on``; rows without a match are dropped and duplicates multiply."""
    return left.join(right, on=on, how="inner")


def one_per_key(
    right: DataFrame, on: str, values: list[str], order_by: str, keep: str = "last"
) -> DataFrame:
    """Reduce ``right`` to one row per key: the row with the greatest (``keep="last"``) or
    smallest (``keep="first"``) ``order_by``.

    Rows that tie on ``order_by`` are settled by the values themselves, so the choice never
    depends on arrival order. The reduction is a partial-then-final aggregate: a hot key costs
    one row per task before the shuffle.
    """
    if keep not in ("first", "last"):
        raise ValueError("keep must be 'first' or 'last'")
    pick = F.max_by if keep == "last" else F.min_by
    chosen = pick(F.struct(*values), F.struct(order_by, *values)).alias("_chosen")
    return (
        right.where(F.col(on).isNotNull())
        .groupBy(on)
        .agg(chosen)
        .select(on, *[F.col(f"_chosen.{v}").alias(v) for v in values])
    )


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    values: list[str],
    order_by: str,
    keep: str = "last",
    defaults: dict | None = None,
) -> DataFrame:
    """Left join taking at most one right row per key, so the left row count is unchanged."""
    return left_join(left, one_per_key(right, on, values, order_by, keep), on, defaults)


def cogroup(
    left: DataFrame,
    right: DataFrame,
    on: str,
    left_col: str,
    right_col: str,
    left_name: str | None = None,
    right_name: str | None = None,
) -> DataFrame:
    """One row per non-null key on either side, with each side's values as a sorted list.

    Lists keep repeats, skip nulls and are empty (never null) for a side without rows. Both
    sides are tagged and stacked, and repeats are counted per (key, side, value) before the
    per-key shuffle, so a key with a huge number of repeated values ships one row per distinct
    value; the lists are rebuilt from the counts.
    """
    left_name = left_name or left_col
    right_name = right_name or right_col
    stacked = left.select(
        F.col(on), F.lit(True).alias("_is_left"), F.col(left_col).alias("_v")
    ).unionByName(right.select(F.col(on), F.lit(False).alias("_is_left"), F.col(right_col).alias("_v")))
    counted = (
        stacked.where(F.col(on).isNotNull())
        .groupBy(on, "_is_left", "_v")
        .agg(F.count(F.lit(1)).alias("_n"))
    )

    def side(is_left: bool):
        pairs = F.sort_array(
            F.collect_list(
                F.when(
                    (F.col("_is_left") == F.lit(is_left)) & F.col("_v").isNotNull(),
                    F.struct(F.col("_v").alias("v"), F.col("_n").alias("n")),
                )
            )
        )
        return F.flatten(F.transform(pairs, lambda p: F.array_repeat(p["v"], p["n"].cast("int"))))

    return counted.groupBy(on).agg(side(True).alias(left_name), side(False).alias(right_name))
