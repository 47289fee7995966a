"""Purchases joined to the shopper directory, and the two tables stacked or grouped together.

Each query takes the Spark session and the folder holding the tables. The ``*_SQL`` constants
state the same results in DuckDB over tables registered under their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.operators.joins import cogroup, inner_join, left_join
from keyfold.operators.relational import project, tag_source, union_all
from keyfold.operators.reports import UNKNOWN
from keyfold.plans.common import JOINED_COLUMNS, purchases, shoppers, with_newest_location
from keyfold.plans.lines import parse_user_lines


def _purchase_keys(spark: SparkSession, folder: str) -> DataFrame:
    return purchases(spark, folder).select("transaction_id", "product_id", "user_id", "received_at")


def left_join_shoppers(spark: SparkSession, folder: str) -> DataFrame:
    """Every purchase with each matching shopper location; duplicate shopper rows fan out and a
    purchase without a match keeps one row with location 'unknown'."""
    joined = left_join(
        _purchase_keys(spark, folder),
        shoppers(spark, folder).select("user_id", "location"),
        "user_id",
        defaults={"location": UNKNOWN},
    )
    return joined.select(*JOINED_COLUMNS)


LEFT_JOIN_SHOPPERS_SQL = """
SELECT p.transaction_id, p.product_id, p.user_id, p.received_at,
       coalesce(s.location, 'unknown') AS location
FROM purchases p LEFT JOIN shoppers s ON p.user_id = s.user_id
"""


def lookup_location_last(spark: SparkSession, folder: str) -> DataFrame:
    """Every purchase with its buyer's newest location (greatest seq), one row per purchase."""
    return with_newest_location(_purchase_keys(spark, folder), shoppers(spark, folder), "last").select(
        *JOINED_COLUMNS
    )


LOOKUP_LOCATION_LAST_SQL = """
SELECT p.transaction_id, p.product_id, p.user_id, p.received_at,
       coalesce(n.location, 'unknown') AS location
FROM purchases p LEFT JOIN (
  SELECT user_id, arg_max_null(location, seq) AS location FROM shoppers GROUP BY user_id
) n ON p.user_id = n.user_id
"""


def lookup_location_first(spark: SparkSession, folder: str) -> DataFrame:
    """Every purchase with its buyer's oldest recorded location (smallest seq)."""
    return with_newest_location(_purchase_keys(spark, folder), shoppers(spark, folder), "first").select(
        *JOINED_COLUMNS
    )


LOOKUP_LOCATION_FIRST_SQL = """
SELECT p.transaction_id, p.product_id, p.user_id, p.received_at,
       coalesce(n.location, 'unknown') AS location
FROM purchases p LEFT JOIN (
  SELECT user_id, arg_min_null(location, seq) AS location FROM shoppers GROUP BY user_id
) n ON p.user_id = n.user_id
"""


def inner_join_shoppers(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases paired with every matching shopper row; purchases of unknown buyers drop out."""
    joined = inner_join(
        _purchase_keys(spark, folder), shoppers(spark, folder).select("user_id", "location"), "user_id"
    )
    return joined.select(*JOINED_COLUMNS)


INNER_JOIN_SHOPPERS_SQL = """
SELECT p.transaction_id, p.product_id, p.user_id, p.received_at, s.location
FROM purchases p JOIN shoppers s ON p.user_id = s.user_id
"""


def cogroup_users_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """One row per user id in either table with the user's locations and products as sorted
    lists (repeats kept, empty for a side without rows)."""
    return cogroup(
        shoppers(spark, folder),
        purchases(spark, folder),
        "user_id",
        left_col="location",
        right_col="product_id",
        left_name="locations",
        right_name="products",
    )


COGROUP_USERS_PURCHASES_SQL = """
WITH l AS (
  SELECT user_id, list(location ORDER BY location) FILTER (WHERE location IS NOT NULL) AS locations
  FROM shoppers WHERE user_id IS NOT NULL GROUP BY user_id
), r AS (
  SELECT user_id, list(product_id ORDER BY product_id) FILTER (WHERE product_id IS NOT NULL) AS products
  FROM purchases WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT coalesce(l.user_id, r.user_id) AS user_id,
       coalesce(l.locations, []::VARCHAR[]) AS locations,
       coalesce(r.products, []::VARCHAR[]) AS products
FROM l FULL JOIN r ON l.user_id = r.user_id
"""


def tagged_user_purchase_union(spark: SparkSession, folder: str) -> DataFrame:
    """Shopper rows tagged 'L' with their location and purchase rows tagged 'P' with their
    product, stacked by user as one bag."""
    users = project(shoppers(spark, folder), "user_id", F.col("location").alias("payload"))
    bought = project(purchases(spark, folder), "user_id", F.col("product_id").alias("payload"))
    return project(union_all(tag_source(users, "L"), tag_source(bought, "P")), "user_id", "tag", "payload")


TAGGED_USER_PURCHASE_UNION_SQL = """
SELECT user_id, 'L' AS tag, location AS payload FROM shoppers
UNION ALL
SELECT user_id, 'P' AS tag, product_id AS payload FROM purchases
"""


def all_user_locations(spark: SparkSession, folder: str) -> DataFrame:
    """The shopper table and the users text lines as one bag, each row marked with its origin."""
    table = project(shoppers(spark, folder), "user_id", "location")
    text = project(parse_user_lines(spark, folder), "user_id", "location")
    return union_all(tag_source(table, "table", "origin"), tag_source(text, "text", "origin"))


ALL_USER_LOCATIONS_SQL = """
SELECT user_id, location, 'table' AS origin FROM shoppers
UNION ALL
SELECT f[1] AS user_id, f[2] AS location, 'text' AS origin
FROM (SELECT string_split(regexp_replace(line, '\\t+$', ''), chr(9)) AS f
      FROM raw_lines WHERE source = 'users')
WHERE len(f) >= 2
"""
