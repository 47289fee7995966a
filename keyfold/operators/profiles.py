"""Column profiles of any table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column of ``df``: rows, nulls, distinct values, rows of the most frequent value, and the
    least and greatest value as text.

    Every column is read on its own and counted per value first, so a frequent value is reduced inside each
    task and all columns together read the table once. An empty table has counts of 0.
    """

    def profile(name: str) -> DataFrame:
        counts = df.groupBy(df[f"`{name}`"].alias("value")).agg(F.count("*").alias("n"))
        rows_where = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
        known = F.col("value").isNotNull()
        return counts.agg(
            F.lit(table_name).alias("table_name"),
            F.lit(name).alias("column_name"),
            rows_where(F.lit(True)).alias("n_rows"),
            rows_where(~known).alias("n_null"),
            F.count("value").alias("n_distinct"),
            F.coalesce(F.max(F.when(known, F.col("n"))), F.lit(0)).alias("top_count"),
            F.min("value").cast("string").alias("smallest"),
            F.max("value").cast("string").alias("greatest"),
        )

    return reduce(DataFrame.unionByName, [profile(name) for name in df.columns])
