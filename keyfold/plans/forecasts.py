"""Demand forecasts from the purchase history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.plans.audits import JUDGED_SQL, set_aside_mistyped
from keyfold.plans.common import PURCHASE_COLUMNS, purchases
from keyfold.sources.workspace import fresh_folder, staged

#: Days that a forecast looks back on (whole weeks) and ahead.
DAYS_BACK, DAYS_AHEAD = 28, 7


def forecast_units(rows: DataFrame, first_day: dt.date | None) -> DataFrame:
    """Expected units of every product on each of the DAYS_AHEAD days from ``first_day`` on.

    A product's mean per day over the DAYS_BACK days before is scaled by how the weekday compares with the
    mean day over all products, as single products sell too little to show a pattern of their own. Returns
    are subtracted; a forecast is never below 0. Products sold only before or after that time get 0.
    """
    start = F.lit(first_day).cast("date")
    day = F.to_date("purchased_at")
    recent = (day < start) & (day >= F.date_sub(start, DAYS_BACK))
    units = F.coalesce(F.when(recent, F.col("quantity").cast("bigint")), F.lit(0))
    # One row per product and weekday, which both sums below start from.
    sold = staged(
        rows.where(F.col("product_id").isNotNull()).groupBy("product_id", F.weekday(day).alias("weekday")).agg(F.sum(units).alias("units")),
        "units_by_weekday",
    )
    weekdays = {r["weekday"]: r["units"] for r in sold.groupBy("weekday").agg(F.sum("units").alias("units")).collect()}
    mean = sum(weekdays.values()) / 7
    factors = F.array(*[F.lit(max(0.0, weekdays.get(k, 0) / mean) if mean > 0 else 1.0) for k in range(7)])
    ahead = F.transform(F.sequence(F.lit(0), F.lit(DAYS_AHEAD - 1)), lambda k: F.date_add(start, k))
    return (
        sold.groupBy("product_id")
        .agg(F.greatest(F.sum("units") / DAYS_BACK, F.lit(0.0)).alias("level"))
        .select("product_id", F.explode(ahead).alias("day"), "level")
        .select("product_id", "day", (F.col("level") * F.get(factors, F.weekday("day"))).alias("units"))
    )


def product_demand_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every product's expected units for each day of the week after the last purchase, written as a table.

    Each transaction counts once, and mistyped quantities are set aside first.
    """
    out = fresh_folder(spark, "trusted_purchases")
    trusted, _ = set_aside_mistyped(purchases(spark, folder).select(*PURCHASE_COLUMNS), out)
    last_day = trusted.agg(F.max(F.to_date("purchased_at"))).first()[0]
    first_day = last_day + dt.timedelta(days=1) if last_day else None
    return staged(forecast_units(trusted, first_day), "product_demand_forecast")


PRODUCT_DEMAND_FORECAST_JOB_SQL = f"""
WITH {JUDGED_SQL},
trusted AS (
  SELECT product_id, CAST(purchased_at AS DATE) AS day, quantity,
         (SELECT max(CAST(purchased_at AS DATE)) FROM judged WHERE NOT suspicious) AS last_day
  FROM judged WHERE NOT suspicious),
recent AS (SELECT * FROM trusted WHERE product_id IS NOT NULL AND day > last_day - 28),
weekdays AS (
  SELECT isodow(day) AS weekday, greatest(sum(quantity) * 7 / (SELECT sum(quantity) FROM recent), 0) AS factor
  FROM recent GROUP BY 1),
levels AS (
  SELECT product_id, any_value(last_day) AS last_day,
         greatest(coalesce(sum(quantity) FILTER (day > last_day - 28), 0) / 28, 0) AS level
  FROM trusted WHERE product_id IS NOT NULL GROUP BY product_id),
ahead AS (SELECT product_id, level, last_day + CAST(unnest(range(1, 8)) AS INTEGER) AS day FROM levels)
SELECT product_id, day, level * coalesce(factor, 0) AS units FROM ahead LEFT JOIN weekdays ON weekday = isodow(day)
"""
