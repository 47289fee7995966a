"""Product-by-location reports on any purchases and user-directory DataFrames.

``txns`` needs ``product_id`` and ``user_id`` (plus ``quantity`` and ``price`` for the
quantities report); ``users`` needs ``user_id``, ``location`` and an arrival order column.
The reports differ in how a buyer's location is found:

* newest location (``product_location_sets``, ``product_location_summary``,
  ``product_location_quantities``): one location per buyer, from the user row latest in
  ``order_by``, 'unknown' when there is none;
* fan-out (``product_location_counts``): every user row of the buyer counts;
* matched only (``product_known_location_counts``): buyers without a user row drop out;
* none (``product_buyer_counts``): distinct buyers, which the directory cannot change.

Rows with a null product are left out of every report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.functions.columns import collection_size
from keyfold.operators.aggregates import count_distinct_by_key
from keyfold.operators.joins import inner_join, left_join, lookup_join
from keyfold.operators.ranking import top_n_per_group

# The location given to a buyer with no known location.
UNKNOWN = "unknown"


def locate_buyers(
    txns: DataFrame, users: DataFrame, order_by: str = "seq", keep: str = "last", default: str = UNKNOWN
) -> DataFrame:
    """Every transaction row with its buyer's location from the user row latest (``keep="last"``)
    or earliest (``keep="first"``) in ``order_by``; ``default`` when the buyer is null, unmatched
    or that location is null. The transaction row count is unchanged."""
    return lookup_join(
        txns,
        users.select("user_id", "location", order_by),
        "user_id",
        values=["location"],
        order_by=order_by,
        keep=keep,
        defaults={"location": default},
    )


def _with_product(txns: DataFrame, *columns: str) -> DataFrame:
    keep = ["product_id", "user_id", *[c for c in columns if c not in ("product_id", "user_id")]]
    return txns.where(F.col("product_id").isNotNull()).select(*keep)


def _sorted_sets(located: DataFrame) -> DataFrame:
    # Distinct (product, location) pairs first, shuffled on both columns, so a hot product is
    # spread over many tasks before its short location list is assembled.
    pairs = located.select("product_id", "location").distinct()
    return pairs.groupBy("product_id").agg(F.sort_array(F.collect_list("location")).alias("locations"))


def product_location_sets(txns: DataFrame, users: DataFrame, order_by: str = "seq") -> DataFrame:
    """Per product, the ascending set of its buyers' newest locations."""
    return _sorted_sets(locate_buyers(_with_product(txns), users, order_by))


def product_location_summary(txns: DataFrame, users: DataFrame, order_by: str = "seq") -> DataFrame:
    """Per product, the newest-location set and its size."""
    sets = product_location_sets(txns, users, order_by)
    return sets.select("product_id", "locations", collection_size("locations").alias("n_locations"))


def product_location_counts(txns: DataFrame, users: DataFrame) -> DataFrame:
    """Per product, distinct buyer locations after a fan-out left join, 'unknown' counted once."""
    joined = left_join(
        _with_product(txns), users.select("user_id", "location"), "user_id", {"location": UNKNOWN}
    )
    return count_distinct_by_key(joined, "product_id", "location", "n_locations")


def product_buyer_counts(txns: DataFrame) -> DataFrame:
    """Per product, the number of distinct non-null buyers."""
    return count_distinct_by_key(_with_product(txns), "product_id", "user_id", "n_buyers")


def product_known_location_counts(txns: DataFrame, users: DataFrame) -> DataFrame:
    """Per product with a matched buyer, the number of distinct locations (null is one value)."""
    joined = inner_join(_with_product(txns), users.select("user_id", "location"), "user_id")
    pairs = joined.select("product_id", "location").distinct()
    return pairs.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_locations"))


def product_location_quantities(txns: DataFrame, users: DataFrame, order_by: str = "seq") -> DataFrame:
    """Rows, 64-bit units and revenue per product and newest buyer location."""
    located = locate_buyers(_with_product(txns, "quantity", "price"), users, order_by)
    return located.groupBy("product_id", "location").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        F.sum(F.col("quantity") * F.col("price")).alias("revenue"),
    )


def top_products_per_location(txns: DataFrame, users: DataFrame, n: int = 3, order_by: str = "seq") -> DataFrame:
    """For every newest buyer location, the ``n`` products with the most units (ties to the
    smaller product id), ranked 1..n. Rows with a null quantity are left out."""
    rows = _with_product(txns, "quantity").where(F.col("quantity").isNotNull())
    units = locate_buyers(rows, users, order_by).groupBy("location", "product_id").agg(
        F.sum(F.col("quantity").cast("bigint")).alias("units")
    )
    ranked = top_n_per_group(units, "location", [F.desc("units"), F.asc("product_id")], n)
    return ranked.select("location", "rank", "product_id", "units")
