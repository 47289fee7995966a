"""Time-ordered series per key: latest values, grouped points and secondary-sort layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def newest_per_time(df: DataFrame, key: str, time: str, value: str, tiebreak: str) -> DataFrame:
    """One row per ``(key, time)`` with the ``value`` of the row with the greatest ``tiebreak``.

    Rows with a null time or value are left out first. The aggregate is partial-then-final and
    shuffles on ``(key, time)``, so repeats are dropped inside each task and a hot key is spread
    over many tasks.
    """
    kept = df.where(F.col(time).isNotNull() & F.col(value).isNotNull())
    return kept.groupBy(key, time).agg(
        F.max_by(F.col(value), F.struct(tiebreak, value)).alias(value)
    )


def secondary_sort(
    df: DataFrame,
    key: str,
    time: str,
    value: str,
    tiebreak: str,
    points: str = "points",
) -> DataFrame:
    """Per key, its ``(time, value)`` pairs ascending by time, one value per time.

    The whole series of a key is one array value; use :func:`secondary_sort_rows` for series
    too long to hold in one row.
    """
    deduped = newest_per_time(df, key, time, value, tiebreak)
    return deduped.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(time, value))).alias(points)
    )


def secondary_sort_rows(df: DataFrame, key: str, time: str, value: str, tiebreak: str) -> DataFrame:
    """The deduplicated series as rows: every key's rows in one partition, ascending by
    ``(key, time)`` inside each partition; no group is held in one value.

    Deduplication shuffles on ``(key, time)`` after a partial step; only the deduplicated rows
    are then moved into their key's partition.
    """
    deduped = newest_per_time(df, key, time, value, tiebreak)
    return deduped.repartition(key).sortWithinPartitions(key, time)


def latest_per_key(df: DataFrame, key: str, time: str, value: str, tiebreak: str) -> DataFrame:
    """Per key, the value at its greatest time, the greatest ``tiebreak`` winning a tie."""
    kept = df.where(F.col(time).isNotNull() & F.col(value).isNotNull())
    latest = F.max(F.struct(F.col(time), F.col(tiebreak), F.col(value))).alias("_m")
    return kept.groupBy(key).agg(latest).select(
        key, F.col(f"_m.{time}").alias(time), F.col(f"_m.{value}").alias(value)
    )


def trailing_average(df: DataFrame, key: str, time: str, value: str, span: int, slice_spans: int = 10) -> DataFrame:
    """Each row of a series with the number (``n_points``) and ``average`` of the values in the ``span``
    time units that end at it.

    A series is cut into slices of ``slice_spans`` spans, and each slice also gets the rows of the last span
    before it, so that a long series is spread over many tasks for about a tenth more rows.
    """
    at = F.col(time).cast("bigint")
    own = F.floor(at / F.lit(span * slice_spans)).cast("bigint")
    reaches_next = F.floor((at + span - 1) / F.lit(span * slice_spans)).cast("bigint")
    sliced = df.select(key, time, value, own.alias("_own"), F.explode(F.array_distinct(F.array(own, reaches_next))).alias("_slice"))
    window = Window.partitionBy(key, "_slice").orderBy(at).rangeBetween(-(span - 1), 0)
    averaged = sliced.withColumns(
        {"n_points": F.count(value).over(window), "average": F.sum(F.col(value).cast("bigint")).over(window) / F.count(value).over(window)}
    )
    return averaged.where("_slice = _own").select(key, time, value, "n_points", "average")
