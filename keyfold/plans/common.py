"""Column lists and shared steps used by the table queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyfold.operators.reports import locate_buyers
from keyfold.sources.tables import read_table

PURCHASE_COLUMNS = [
    "transaction_id",
    "product_id",
    "user_id",
    "quantity",
    "price",
    "purchased_at",
    "received_at",
]
JOINED_COLUMNS = ["transaction_id", "product_id", "user_id", "received_at", "location"]


def purchases(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "purchases")


def shoppers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shoppers")


def with_newest_location(purchase_rows: DataFrame, shopper_rows: DataFrame, keep: str = "last") -> DataFrame:
    """Give every purchase row its buyer's location from the shopper row with the greatest
    (``keep="last"``) or smallest (``keep="first"``) seq; 'unknown' when the buyer is null,
    unmatched or the chosen location is null. The purchase row count is unchanged."""
    return locate_buyers(purchase_rows, shopper_rows, "seq", keep)


# A DuckDB fragment shared by several of the statements beside the queries: each user's newest location.
NEWEST_LOCATION_SQL = """
newest AS (
  SELECT user_id, arg_max_null(location, seq) AS location FROM shoppers GROUP BY user_id
),
located AS (
  SELECT p.*, coalesce(n.location, 'unknown') AS location
  FROM purchases p LEFT JOIN newest n ON p.user_id = n.user_id
  WHERE p.product_id IS NOT NULL
)"""
