"""Jobs that judge deliveries: a daily audit of the purchase feed, mistyped quantities and table profiles.

Each job writes its result as a table to the shared folder and returns that table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.operators.aggregates import exact_percentiles
from keyfold.operators.profiles import profile_columns
from keyfold.plans.common import PURCHASE_COLUMNS, purchases, shoppers
from keyfold.plans.purchase_stats import first_arrivals
from keyfold.sources.tables import read_table
from keyfold.sources.workspace import fresh_folder, staged

#: A quantity is taken for a typing error beyond this many times the usual size for its product.
SUSPICIOUS_TIMES = 100


def purchase_feed_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per day of arrival: rows, new transactions, copies and resends, and how many of the new ones are
    incomplete or name a buyer that the directory does not hold.

    Rows are added up per day and buyer before the directory is joined, so a busy buyer is one row there.
    """
    incomplete = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in ("product_id", "user_id", "quantity", "price")])
    deliveries = (
        purchases(spark, folder)
        .groupBy("transaction_id", "received_at")
        .agg(F.count("*").alias("n"), F.min(F.struct(incomplete.alias("incomplete"), "user_id")).alias("row"))
    )
    first = F.row_number().over(Window.partitionBy("transaction_id").orderBy("received_at")) == 1
    number_of = lambda condition: F.sum(condition.cast("bigint"))
    by_buyer = (
        deliveries.withColumn("first", first)
        .groupBy(F.to_date("received_at").alias("received_day"), F.col("row.user_id").alias("user_id"))
        .agg(
            F.sum("n").alias("n_rows"),
            number_of(F.col("first")).alias("n_new"),
            F.sum(F.col("n") - 1).alias("n_copies"),
            number_of(~F.col("first")).alias("n_resends"),
            number_of(F.col("first") & F.col("row.incomplete")).alias("n_incomplete"),
        )
    )
    known = shoppers(spark, folder).select("user_id", F.lit(True).alias("known")).distinct()
    unknown = F.col("user_id").isNotNull() & F.col("known").isNull()
    sums = [F.sum(c).alias(c) for c in ("n_rows", "n_new", "n_copies", "n_resends", "n_incomplete")]
    audit = (
        by_buyer.join(known, "user_id", "left")
        .groupBy("received_day")
        .agg(*sums, F.coalesce(F.sum(F.when(unknown, F.col("n_new"))), F.lit(0)).alias("n_unknown_buyers"))
    )
    return staged(audit, "purchase_feed_audit")


PURCHASE_FEED_AUDIT_JOB_SQL = """
WITH numbered AS (
  SELECT *, CAST(received_at AS DATE) AS received_day,
         row_number() OVER (PARTITION BY transaction_id, received_at) AS copy,
         dense_rank() OVER (PARTITION BY transaction_id ORDER BY received_at) AS delivery
  FROM purchases)
SELECT received_day, count(*) AS n_rows,
       count(*) FILTER (copy = 1 AND delivery = 1) AS n_new,
       count(*) FILTER (copy > 1) AS n_copies,
       count(*) FILTER (copy = 1 AND delivery > 1) AS n_resends,
       count(*) FILTER (copy = 1 AND delivery = 1
                        AND (product_id IS NULL OR user_id IS NULL OR quantity IS NULL OR price IS NULL)) AS n_incomplete,
       count(*) FILTER (copy = 1 AND delivery = 1 AND user_id IS NOT NULL
                        AND user_id NOT IN (SELECT user_id FROM shoppers)) AS n_unknown_buyers
FROM numbered GROUP BY received_day
"""


def set_aside_mistyped(rows: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write every transaction of ``rows`` once, to ``part=clean`` or ``part=quarantine`` below ``path``, and
    return both tables.

    A transaction is suspicious if its quantity, sign aside, exceeds SUSPICIOUS_TIMES the size that half of
    its product's transactions do not exceed.
    """
    firsts = staged(first_arrivals(rows).withColumn("size", F.abs(F.col("quantity").cast("bigint"))), "first_arrivals")
    usual = exact_percentiles(firsts.where(F.col("product_id").isNotNull()), ["product_id"], "size", {"usual": 50})
    # Written first, its size is known: Spark sends a small table to all tasks and can split a busy product
    # when it joins a large one.
    usual = staged(usual.select("product_id", F.greatest("usual", F.lit(1)).alias("usual_size")), "usual_sizes")
    suspicious = F.coalesce(F.col("size") > SUSPICIOUS_TIMES * F.col("usual_size"), F.lit(False))
    judged = firsts.join(usual, "product_id", "left").select(
        *rows.columns, "usual_size", F.when(suspicious, "quarantine").otherwise("clean").alias("part")
    )
    judged.write.mode("errorifexists").partitionBy("part").parquet(path)
    back = rows.sparkSession.read.schema(judged.schema).parquet(path)
    return back.where("part = 'clean'").select(rows.columns), back.where("part = 'quarantine'").drop("part")


def mistyped_quantities_job(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases whose quantity is far beyond what is usual for their product; all others go to a clean table."""
    out = fresh_folder(spark, "mistyped_quantities")
    _, suspicious = set_aside_mistyped(purchases(spark, folder).select(*PURCHASE_COLUMNS), out)
    return suspicious.select("transaction_id", "product_id", "quantity", "usual_size")


JUDGED_SQL = """
firsts AS (SELECT * FROM purchases QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at) = 1),
usual AS (
  SELECT product_id, greatest(quantile_disc(abs(CAST(quantity AS BIGINT)), 0.5), 1) AS usual_size
  FROM firsts WHERE product_id IS NOT NULL AND quantity IS NOT NULL GROUP BY product_id),
judged AS (
  SELECT f.*, usual_size, coalesce(abs(CAST(quantity AS BIGINT)) > 100 * usual_size, false) AS suspicious
  FROM firsts f LEFT JOIN usual u ON f.product_id = u.product_id)"""

MISTYPED_QUANTITIES_JOB_SQL = f"""
WITH {JUDGED_SQL}
SELECT transaction_id, product_id, quantity, usual_size FROM judged WHERE suspicious
"""

#: The tables that a new delivery consists of, with their columns.
DELIVERED_TABLES = {
    "purchases": PURCHASE_COLUMNS,
    "shoppers": ["user_id", "location", "seq"],
    "scores": ["id", "name", "score"],
    "key_counts": ["item", "amount", "file_name"],
    "readings": ["name", "tick", "reading", "seq"],
    "raw_lines": ["line_id", "source", "file", "line_no", "line"],
}


def table_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every column of the delivered tables with its rows, nulls, distinct values, most frequent count and range."""
    profiles = [profile_columns(read_table(spark, folder, name), name) for name in DELIVERED_TABLES]
    return staged(reduce(DataFrame.unionByName, profiles), "table_profile")


TABLE_PROFILE_JOB_SQL = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows,
       CAST(coalesce(sum(n) FILTER (v IS NULL), 0) AS BIGINT) AS n_null, count(v) AS n_distinct,
       coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_count,
       CAST(min(v) AS VARCHAR) AS smallest, CAST(max(v) AS VARCHAR) AS greatest
FROM (SELECT {column} AS v, count(*) AS n FROM {table} GROUP BY 1)"""
    for table, columns in DELIVERED_TABLES.items()
    for column in columns
)
