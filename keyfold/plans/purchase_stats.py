"""Per-product and per-user figures over the purchase feed and the shopper directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.operators.aggregates import (
    count_by_key,
    count_distinct_by_key,
    first_per_key,
    list_by_key,
    set_by_key,
    sum_by_key,
)
from keyfold.operators.ranking import top_n_rows
from keyfold.operators.relational import (
    distinct_rows,
    filter_equal,
    filter_equal_ignore_case,
)
from keyfold.plans.common import PURCHASE_COLUMNS, purchases, shoppers
from keyfold.sources.workspace import cut_lineage, fresh_folder, reads_from


def user_product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct (user, product) pair with both present: every user's product set unnested."""
    rows = purchases(spark, folder).where(
        F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
    )
    return distinct_rows(rows, ["user_id", "product_id"])


USER_PRODUCT_PAIRS_SQL = """
SELECT DISTINCT user_id, product_id FROM purchases
WHERE user_id IS NOT NULL AND product_id IS NOT NULL
"""


def quantity_sum_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Per product (null products form one row), the 64-bit sum of quantities."""
    return sum_by_key(purchases(spark, folder), "product_id", "quantity", "total")


QUANTITY_SUM_BY_PRODUCT_SQL = """
SELECT product_id, CAST(sum(quantity) AS BIGINT) AS total FROM purchases GROUP BY product_id
"""


def quantity_list_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, all its non-null quantities ascending with repeats."""
    return list_by_key(purchases(spark, folder), "product_id", "quantity", "quantities")


QUANTITY_LIST_BY_PRODUCT_SQL = """
SELECT product_id,
       coalesce(list(quantity ORDER BY quantity) FILTER (WHERE quantity IS NOT NULL), []::INTEGER[])
         AS quantities
FROM purchases GROUP BY product_id
"""


def product_set_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Per user (null users form one row), the distinct products bought, ascending."""
    return set_by_key(purchases(spark, folder), "user_id", "product_id", "products")


PRODUCT_SET_BY_USER_SQL = """
SELECT user_id, coalesce(list_sort(list_distinct(list(product_id))), []::VARCHAR[]) AS products
FROM purchases GROUP BY user_id
"""


def distinct_product_count_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Per user, the exact number of distinct products bought."""
    return count_distinct_by_key(purchases(spark, folder), "user_id", "product_id", "n_products")


DISTINCT_PRODUCT_COUNT_BY_USER_SQL = """
SELECT user_id, count(DISTINCT product_id) AS n_products FROM purchases GROUP BY user_id
"""


def purchase_count_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, the number of purchase rows, repeats and resends included."""
    return count_by_key(purchases(spark, folder), "product_id", "n_rows")


PURCHASE_COUNT_BY_PRODUCT_SQL = """
SELECT product_id, count(*) AS n_rows FROM purchases GROUP BY product_id
"""


def distinct_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases without exact repeated rows (resends differ in received_at and stay)."""
    return distinct_rows(purchases(spark, folder).select(*PURCHASE_COLUMNS))


DISTINCT_PURCHASES_SQL = "SELECT DISTINCT * FROM purchases"


def purchases_of(spark: SparkSession, folder: str, product_id: str) -> DataFrame:
    """The purchase rows of one product, compared exactly; pushed into the Parquet scan."""
    return filter_equal(purchases(spark, folder).select(*PURCHASE_COLUMNS), "product_id", product_id)


# The product the ready-made filter query selects: the busiest product in the feed.
FEATURED_PRODUCT = "p000042"


def purchases_of_product(spark: SparkSession, folder: str) -> DataFrame:
    """The purchase rows of the featured product."""
    return purchases_of(spark, folder, FEATURED_PRODUCT)


PURCHASES_OF_PRODUCT_SQL = "SELECT * FROM purchases WHERE product_id = 'p000042'"


def shoppers_in_location(spark: SparkSession, folder: str, location: str) -> DataFrame:
    """Shopper rows whose location equals ``location`` ignoring case (spaces still count)."""
    return filter_equal_ignore_case(
        shoppers(spark, folder).select("user_id", "location", "seq"), "location", location
    )


def shoppers_in_location_any_case(spark: SparkSession, folder: str) -> DataFrame:
    """Shopper rows located in 'north', in any letter case."""
    return shoppers_in_location(spark, folder, "north")


SHOPPERS_IN_LOCATION_ANY_CASE_SQL = """
SELECT user_id, location, seq FROM shoppers WHERE lower(location) = lower('north')
"""


def daily_product_units(spark: SparkSession, folder: str) -> DataFrame:
    """Per product and purchase day: rows and 64-bit units, a daily series per product."""
    rows = purchases(spark, folder).where(F.col("product_id").isNotNull())
    return rows.groupBy("product_id", F.to_date("purchased_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(F.col("quantity").cast("bigint")).alias("units")
    )


DAILY_PRODUCT_UNITS_SQL = """
SELECT product_id, CAST(purchased_at AS DATE) AS day, count(*) AS n_rows,
       CAST(sum(quantity) AS BIGINT) AS units
FROM purchases WHERE product_id IS NOT NULL GROUP BY 1, 2
"""


def top_buyers_by_units(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 buyers with the most units, ranked; ties go to the smaller user id."""
    rows = purchases(spark, folder).where(
        F.col("user_id").isNotNull() & F.col("quantity").isNotNull()
    )
    units = sum_by_key(rows, "user_id", "quantity", "units")
    return top_n_rows(units, [F.desc("units"), F.asc("user_id")], 10).select(
        "rank", "user_id", "units"
    )


TOP_BUYERS_BY_UNITS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY units DESC, user_id) AS INTEGER) AS rank, user_id, units
FROM (SELECT user_id, CAST(sum(quantity) AS BIGINT) AS units FROM purchases
      WHERE user_id IS NOT NULL AND quantity IS NOT NULL GROUP BY user_id)
ORDER BY units DESC, user_id LIMIT 10
"""


def unmatched_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers with no shopper row, with their purchase rows and distinct products.

    Purchases are first reduced to one row per (user, product), so the anti-join sees a few
    rows per buyer instead of every purchase, and hot buyers cost nothing extra.
    """
    rows = purchases(spark, folder).where(F.col("user_id").isNotNull())
    pairs = rows.groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("_n"))
    per_user = pairs.groupBy("user_id").agg(
        F.sum("_n").alias("n_rows"), F.count("product_id").alias("n_products")
    )
    known = shoppers(spark, folder).select("user_id")
    return per_user.join(known, "user_id", "left_anti")


UNMATCHED_BUYERS_SQL = """
SELECT user_id, count(*) AS n_rows, count(DISTINCT product_id) AS n_products
FROM purchases p
WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.user_id = p.user_id)
GROUP BY user_id
"""


def moved_shoppers(spark: SparkSession, folder: str) -> DataFrame:
    """Users recorded at two or more distinct locations, with their newest location."""
    grouped = shoppers(spark, folder).groupBy("user_id").agg(
        F.sort_array(F.collect_set("location")).alias("locations"),
        F.max_by(F.col("location"), F.struct("seq", "location")).alias("newest"),
    )
    return grouped.select(
        "user_id", "locations", F.size("locations").alias("n_locations"), "newest"
    ).where(F.col("n_locations") >= 2)


MOVED_SHOPPERS_SQL = """
SELECT user_id, list_sort(list_distinct(list(location))) AS locations,
       CAST(count(DISTINCT location) AS INTEGER) AS n_locations,
       arg_max_null(location, seq) AS newest
FROM shoppers GROUP BY user_id HAVING count(DISTINCT location) >= 2
"""


def first_arrivals(rows: DataFrame) -> DataFrame:
    """One row per transaction: its first arrival (smallest received_at).

    Rows sharing a transaction and arrival time are copies; the other columns still settle
    such a tie, so the choice never depends on the order rows arrive in.
    """
    others = [c for c in rows.columns if c not in ("transaction_id", "received_at")]
    return first_per_key(rows, "transaction_id", ["received_at", *others])


def write_deduplicated(rows: DataFrame, path: str) -> DataFrame:
    """Write the first arrival of every transaction as a Parquet table at ``path`` and read it
    back. Rerunning replaces the table; running on the output again gives the same rows.

    When ``rows`` read from ``path`` itself, the result is first checkpointed to the shared
    folder, so replacing the table never deletes what is still being read.
    """
    firsts = first_arrivals(rows)
    if reads_from(rows, path):
        firsts = cut_lineage(firsts)
    firsts.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.parquet(path)


def deduplicated_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """The clean purchase table, one row per transaction, written to the shared folder."""
    out = fresh_folder(spark, "deduplicated_purchases")
    return write_deduplicated(purchases(spark, folder).select(*PURCHASE_COLUMNS), out)


DEDUPLICATED_PURCHASES_SQL = """
SELECT * FROM purchases
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at) = 1
"""
