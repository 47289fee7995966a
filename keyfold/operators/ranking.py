"""Top-N and bottom-N under three tie rules, total sorts and per-group top-N.

The tie rules differ; with scores a=9, b=9, c=7 and N=2:

* ``top_n_distinct``: the N highest distinct scores, one row each (9 with a or b, 7 with c);
* ``top_n_with_ties``: every row at the N highest distinct scores (9 with a and b, 7 with c);
* ``top_n_rows``: the first N rows of a total order (a and b, both at 9).

The distinct-score rules first find the N winning scores with a cheap distinct aggregate on the
score column alone and a bounded ``TakeOrderedAndProject``, then keep matching rows through a
broadcast semi-join of at most N rows. Only rows at winning scores reach the expensive string
aggregation, and no global window ever forces a single-partition exchange.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyfold.operators.aggregates import sum_by_key
from keyfold.sources.workspace import staged


def top_values(df: DataFrame, score: str, n: int) -> DataFrame:
    """The ``n`` highest distinct non-null values of ``score`` (at most ``n`` rows)."""
    return df.where(F.col(score).isNotNull()).select(score).distinct().orderBy(F.desc(score)).limit(n)


def keep_top_values(df: DataFrame, score: str, n: int) -> DataFrame:
    """Rows whose ``score`` is among the ``n`` highest distinct scores (dense rank <= n)."""
    # The broadcast side is a limit of n rows, so its size is bounded by construction.
    return df.join(F.broadcast(top_values(df, score, n)), score, "left_semi")


def top_n_distinct(
    df: DataFrame, score: str, n: int, pick_by: str, payload: list[str]
) -> DataFrame:
    """One row per score among the ``n`` highest distinct scores, in ascending score.

    ``payload`` comes from the row with the greatest ``pick_by`` at that score (ties on
    ``pick_by`` are settled by the payload itself).
    """
    values = [c for c in payload if c != score]
    chosen = F.max_by(F.struct(*values), F.struct(pick_by, *values)).alias("_c")
    return (
        keep_top_values(df, score, n)
        .groupBy(score)
        .agg(chosen)
        .select(score, *[F.col(f"_c.{c}").alias(c) for c in values])
        .orderBy(score)
    )


def top_n_with_ties(
    df: DataFrame, score: str, n: int, collect: str, alias: str, count_alias: str | None = None
) -> DataFrame:
    """One row per score among the ``n`` highest distinct scores, in descending score, with the
    sorted ``collect`` values of all its rows (and their number as ``count_alias``)."""
    aggs = []
    if count_alias:
        aggs.append(F.count(F.lit(1)).alias(count_alias))
    aggs.append(F.sort_array(F.collect_list(collect)).alias(alias))
    return keep_top_values(df, score, n).groupBy(score).agg(*aggs).orderBy(F.desc(score))


def top_n_rows(df: DataFrame, order: list[Column], n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows of a total order, numbered 1..n in ``rank``.

    ``orderBy().limit()`` plans as ``TakeOrderedAndProject``: each task keeps its own best n
    rows and only those are merged; the rank is then numbered over at most n rows.
    """
    top = take_n(df, n, *order)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order))).orderBy(rank)


def sort_by_key(df: DataFrame, *order: Column) -> DataFrame:
    """A total order across partitions: reading partitions in order gives sorted rows."""
    return df.orderBy(*order)


def take_n(df: DataFrame, n: int, *order: Column) -> DataFrame:
    """The first ``n`` rows of an ordered table."""
    return df.orderBy(*order).limit(n)


def top_n_per_group(
    df: DataFrame, group: str, order: list[Column], n: int, rank: str = "rank"
) -> DataFrame:
    """The first ``n`` rows of every group under ``order``, numbered 1..n.

    A rank filter over a partitioned window plans as a group limit: every task trims each group
    to n rows before the shuffle.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def totals(df: DataFrame, key: str, value: str, alias: str = "total") -> DataFrame:
    """Per-key 64-bit sums with keys whose values are all null left out."""
    return sum_by_key(df, key, value, alias).where(F.col(alias).isNotNull())


def top_n_totals_distinct(df: DataFrame, key: str, value: str, n: int = 10) -> DataFrame:
    """Sum per key, then the ``n`` highest distinct totals with the greatest key each, ascending."""
    return top_n_distinct(totals(df, key, value), "total", n, pick_by=key, payload=[key])


def top_n_totals_with_ties(
    df: DataFrame, key: str, value: str, n: int = 10, alias: str = "keys"
) -> DataFrame:
    """Sum per key, then every key at the ``n`` highest distinct totals, descending."""
    return top_n_with_ties(totals(df, key, value), "total", n, collect=key, alias=alias)


def top_n_totals(df: DataFrame, key: str, value: str, n: int = 5) -> DataFrame:
    """Sum per key, then the ``n`` keys with the highest totals; ties go to the smaller key."""
    return top_n_rows(totals(df, key, value), [F.desc("total"), F.asc(key)], n)


def bottom_n_totals(df: DataFrame, key: str, value: str, n: int = 5) -> DataFrame:
    """Sum per key, then the ``n`` keys with the lowest totals; ties go to the smaller key."""
    return top_n_rows(totals(df, key, value), [F.asc("total"), F.asc(key)], n)


def score_edges(df: DataFrame, value: str, scores: int) -> list[Column]:
    """The values from which a row of ``df`` scores 2, 3, ... up to ``scores``, null where none does.

    A row scores one more than the whole ``scores``-ths of all rows that have a strictly lower value.
    Distinct values are counted and range-partitioned; each partition adds up its own counts, and one row
    per partition carries the sums before it. No task sorts all rows, and only the edges come to the driver.
    """
    counts = df.groupBy(value).agg(F.count("*").alias("_n"))
    spread = staged(
        counts.repartitionByRange(value).withColumn("_part", F.spark_partition_id()), "value_counts"
    )
    parts = spread.groupBy("_part").agg(F.sum("_n").alias("_rows"))
    total = F.sum("_rows").over(Window.partitionBy(F.lit(0)))
    before = F.sum("_rows").over(Window.partitionBy(F.lit(0)).orderBy("_part")) - F.col("_rows")
    parts = parts.select("_part", before.alias("_before"), total.alias("_total"))
    running = F.sum("_n").over(Window.partitionBy("_part").orderBy(value)) - F.col("_n")
    below = spread.withColumn("_running", running).join(parts, "_part")
    reached = (F.col("_before") + F.col("_running")) * scores
    edges = below.agg(
        *[F.min(F.when(reached >= F.col("_total") * k, F.col(value))).cast("string").alias(f"_{k}") for k in range(1, scores)]
    ).first()
    return [F.lit(edge).cast(df.schema[value].dataType) for edge in edges]


def score_of(value: str, edges: list[Column]) -> Column:
    """The score of a value by the edges of :func:`score_edges`."""
    steps = [F.when(F.col(value) >= edge, 1).otherwise(0) for edge in edges]
    return reduce(Column.__add__, steps, F.lit(1)).cast("int")
