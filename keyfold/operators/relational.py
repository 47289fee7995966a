"""Row-level operators: projection, tagging, filters, defaults, unnesting and bag union."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.functions.columns import equals_ignore_case


def project(df: DataFrame, *cols: Column | str) -> DataFrame:
    """Select, reorder or rename columns (covers swapping a key and a value)."""
    return df.select(*cols)


def tag_source(df: DataFrame, tag: str, column: str = "tag") -> DataFrame:
    """Mark every row with the input it came from."""
    return df.withColumn(column, F.lit(tag))


def filter_equal(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; nulls never match.

    A plain comparison, so Catalyst pushes it into the Parquet scan.
    """
    return df.where(F.col(column) == F.lit(value))


def filter_equal_ignore_case(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose ``column`` equals ``value`` after Unicode lower-casing; nulls never match."""
    return df.where(equals_ignore_case(F.col(column), F.lit(value)))


def fill_missing(df: DataFrame, column: str, default) -> DataFrame:
    """Replace nulls in ``column`` with ``default``."""
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(default)))


def unnest(df: DataFrame, array_col: str, alias: str) -> DataFrame:
    """One row per array element, other columns repeated; an empty or null array gives no row."""
    others = [c for c in df.columns if c != array_col]
    return df.select(*others, F.explode(array_col).alias(alias))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates are kept."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def distinct_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Distinct rows over ``cols`` (all columns by default); nulls compare equal.

    Planned as a hash aggregate with a map-side partial step, so repeats are removed before the
    shuffle.
    """
    return (df.select(*cols) if cols else df).distinct()
