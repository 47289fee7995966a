"""Product-by-location reports over the purchases and shoppers tables.

The report logic lives in :mod:`keyfold.operators.reports`; these functions bind it to the
tables in a folder. Buyer locations come from the shopper row with the greatest ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from keyfold.operators import reports
from keyfold.plans.common import NEWEST_LOCATION_SQL, purchases, shoppers


def product_location_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, the set of its buyers' newest locations ('unknown' for unmatched buyers)."""
    return reports.product_location_sets(purchases(spark, folder), shoppers(spark, folder))


PRODUCT_LOCATION_SETS_SQL = f"""
WITH {NEWEST_LOCATION_SQL}
SELECT product_id, list_sort(list_distinct(list(location))) AS locations
FROM located GROUP BY product_id
"""


def product_location_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The newest-location set of every product together with its size."""
    return reports.product_location_summary(purchases(spark, folder), shoppers(spark, folder))


PRODUCT_LOCATION_SUMMARY_SQL = f"""
WITH {NEWEST_LOCATION_SQL}
SELECT product_id, list_sort(list_distinct(list(location))) AS locations,
       CAST(count(DISTINCT location) AS INTEGER) AS n_locations
FROM located GROUP BY product_id
"""


def product_location_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, distinct buyer locations after a fan-out left join, 'unknown' counted once."""
    return reports.product_location_counts(purchases(spark, folder), shoppers(spark, folder))


PRODUCT_LOCATION_COUNTS_SQL = """
SELECT p.product_id, count(DISTINCT coalesce(s.location, 'unknown')) AS n_locations
FROM purchases p LEFT JOIN shoppers s ON p.user_id = s.user_id
WHERE p.product_id IS NOT NULL GROUP BY p.product_id
"""


def product_buyer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, the number of distinct buyers."""
    return reports.product_buyer_counts(purchases(spark, folder))


PRODUCT_BUYER_COUNTS_SQL = """
SELECT product_id, count(DISTINCT user_id) AS n_buyers
FROM purchases WHERE product_id IS NOT NULL GROUP BY product_id
"""


def product_known_location_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per product with a known buyer, the number of distinct locations (null is one value)."""
    return reports.product_known_location_counts(purchases(spark, folder), shoppers(spark, folder))


PRODUCT_KNOWN_LOCATION_COUNTS_SQL = """
SELECT product_id, count(*) AS n_locations
FROM (SELECT DISTINCT p.product_id, s.location
      FROM purchases p JOIN shoppers s ON p.user_id = s.user_id
      WHERE p.product_id IS NOT NULL)
GROUP BY product_id
"""


def product_location_quantities(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, 64-bit units and revenue per product and buyer location (newest location)."""
    return reports.product_location_quantities(purchases(spark, folder), shoppers(spark, folder))


PRODUCT_LOCATION_QUANTITIES_SQL = f"""
WITH {NEWEST_LOCATION_SQL}
SELECT product_id, location, count(*) AS n_rows, CAST(sum(quantity) AS BIGINT) AS units,
       sum(quantity * price) AS revenue
FROM located GROUP BY product_id, location
"""


def top_products_per_location(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """For every buyer location, the ``n`` products with the most units (ties to the smaller
    product id), ranked 1..n."""
    return reports.top_products_per_location(purchases(spark, folder), shoppers(spark, folder), n)


TOP_PRODUCTS_PER_LOCATION_SQL = f"""
WITH {NEWEST_LOCATION_SQL},
units AS (
  SELECT location, product_id, CAST(sum(quantity) AS BIGINT) AS units
  FROM located WHERE quantity IS NOT NULL GROUP BY location, product_id
)
SELECT location, CAST(rank AS INTEGER) AS rank, product_id, units FROM (
  SELECT *, row_number() OVER (PARTITION BY location ORDER BY units DESC, product_id) AS rank
  FROM units)
WHERE rank <= 3
"""
