"""Data-quality and history views over the raw lines, purchases and shopper tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.operators.aggregates import exact_percentiles
from keyfold.functions.columns import event_time, hour_start, split_fields
from keyfold.plans.common import purchases, shoppers
from keyfold.plans.lines import TRANSACTION_SCHEMA, split_sql
from keyfold.sources.delimited import (
    COMMA,
    TAB,
    TRANSACTIONS_LAYOUT,
    USERS_LAYOUT,
    Field,
    broken_rule,
    header_line,
    schema_fields,
)
from keyfold.sources.tables import read_table

# The rules each text source's lines must meet, as used by the whole text jobs.
SOURCE_RULES = {
    "transactions": dict(
        sep=TAB,
        fields=schema_fields(TRANSACTION_SCHEMA),
        min_fields=5,
        header=header_line(TRANSACTIONS_LAYOUT),
    ),
    "users": dict(
        sep=TAB,
        fields=[Field(0, "user_id"), Field(1, "location")],
        min_fields=2,
        header=header_line(USERS_LAYOUT),
    ),
    "scores": dict(sep=COMMA, fields=[Field(1, "name"), Field(2, "score", "int")], min_fields=3),
    "counts": dict(sep=COMMA, fields=[Field(0, "key"), Field(1, "count", "int")], min_fields=2),
    "series": dict(
        sep=COMMA,
        fields=[Field(0, "name"), Field(1, "time", "int"), Field(2, "value", "int")],
        min_fields=3,
    ),
}


def quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw line that breaks its source's rules, with the source, location, text and the
    first rule broken: a data-quality report across all text sources.

    One scan of the lines table: each line is split by its source's separator and checked
    against its source's rules in a single expression.
    """
    lines = read_table(spark, folder, "raw_lines")
    source = F.col("source")
    reason = F.lit(None).cast("string")
    for name, rules in SOURCE_RULES.items():
        check = broken_rule(
            split_fields("line", rules["sep"]),
            F.col("line"),
            rules["fields"],
            min_fields=rules["min_fields"],
            header=rules.get("header"),
        )
        reason = F.when(source == name, check).otherwise(reason)
    checked = lines.select("source", "file", "line_no", "line", reason.alias("reason"))
    return checked.where(F.col("reason").isNotNull())


def _reason_sql(source: str) -> str:
    rules = SOURCE_RULES[source]
    sep_sql = "chr(9)" if rules["sep"] == TAB else "','"
    whens = []
    if rules.get("header"):
        header = " || chr(9) || ".join(f"'{p}'" for p in rules["header"].split("\t"))
        whens.append(f"WHEN line = {header} THEN 'header line'")
    whens.append(f"WHEN len(f) < {rules['min_fields']} THEN 'fewer than {rules['min_fields']} fields'")
    for fld in rules["fields"]:
        text = f"trim(f[{fld.index + 1}], ' \t\r\n')"
        if fld.kind == "int":
            ok = f"(regexp_matches({text}, '^-?[0-9]+$') AND TRY_CAST({text} AS INTEGER) IS NOT NULL)"
            whens.append(f"WHEN NOT coalesce({ok}, false) THEN '{fld.name}: not a 32-bit integer'")
        elif fld.kind == "double":
            ok = (
                f"(regexp_matches({text}, '^[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?$') "
                f"AND isfinite(TRY_CAST({text} AS DOUBLE)))"
            )
            whens.append(f"WHEN NOT coalesce({ok}, false) THEN '{fld.name}: not a finite number'")
    return f"""
SELECT '{source}' AS source, file, line_no, line, CASE {' '.join(whens)} END AS reason
FROM (SELECT file, line_no, line, {split_sql(sep_sql)} AS f FROM raw_lines WHERE source = '{source}')"""


QUARANTINED_LINES_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    _reason_sql(s) for s in SOURCE_RULES
) + ") WHERE reason IS NOT NULL"


def product_daily_running_units(spark: SparkSession, folder: str) -> DataFrame:
    """Per product and purchase day, that day's units and the running units up to that day.

    Days are summed first (one row per product and day), so the running window only sees the
    short daily series of each product, never its purchase rows.
    """
    rows = purchases(spark, folder).where(F.col("product_id").isNotNull())
    daily = rows.groupBy("product_id", F.to_date("purchased_at").alias("day")).agg(
        F.sum(F.col("quantity").cast("bigint")).alias("units")
    )
    upto = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("running_units", F.sum("units").over(upto))


PRODUCT_DAILY_RUNNING_UNITS_SQL = """
SELECT product_id, day, units,
       CAST(sum(units) OVER (PARTITION BY product_id ORDER BY day
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_units
FROM (SELECT product_id, CAST(purchased_at AS DATE) AS day, CAST(sum(quantity) AS BIGINT) AS units
      FROM purchases WHERE product_id IS NOT NULL GROUP BY 1, 2)
"""


def shopper_location_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per user, each recorded change of location in seq order, with the location before it.

    Repeated rows (same seq) count once; a row whose location equals the previous one (nulls
    compared as equal) is not a change. The first row of every user is a change from null.
    """
    rows = shoppers(spark, folder).select("user_id", "seq", "location").distinct()
    by_seq = Window.partitionBy("user_id").orderBy("seq")
    with_prev = rows.withColumn("previous_location", F.lag("location").over(by_seq)).withColumn(
        "_first", F.row_number().over(by_seq) == 1
    )
    changed = F.col("_first") | ~F.col("location").eqNullSafe(F.col("previous_location"))
    return with_prev.where(changed).select("user_id", "seq", "location", "previous_location")


SHOPPER_LOCATION_HISTORY_SQL = """
SELECT user_id, seq, location, previous_location FROM (
  SELECT user_id, seq, location,
         lag(location) OVER (PARTITION BY user_id ORDER BY seq) AS previous_location,
         row_number() OVER (PARTITION BY user_id ORDER BY seq) AS rn
  FROM (SELECT DISTINCT user_id, seq, location FROM shoppers))
WHERE rn = 1 OR location IS DISTINCT FROM previous_location
"""


def late_purchases(spark: SparkSession, folder: str, lateness: str = "1 hour") -> DataFrame:
    """Purchases that arrived more than ``lateness`` after they were made, per product and
    hour of arrival: rows, 64-bit units and the longest delay in seconds. It sizes the side
    output of the hourly stream and shows when late deliveries come in."""
    rows = purchases(spark, folder).where(F.col("product_id").isNotNull())
    late = rows.where(F.col("received_at") > F.col("purchased_at") + F.expr(f"INTERVAL {lateness}"))
    delay = F.unix_micros(event_time("received_at")) - F.unix_micros(event_time("purchased_at"))
    return late.groupBy("product_id", hour_start("received_at").alias("arrival_hour")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        F.max(F.floor(delay / 1_000_000)).alias("max_delay_seconds"),
    )


LATE_PURCHASES_SQL = """
SELECT product_id, date_trunc('hour', received_at) AS arrival_hour, count(*) AS n_rows,
       CAST(sum(quantity) AS BIGINT) AS units,
       max(CAST(floor(epoch_us(received_at - purchased_at) / 1000000) AS BIGINT)) AS max_delay_seconds
FROM purchases
WHERE product_id IS NOT NULL AND received_at > purchased_at + INTERVAL 1 HOUR
GROUP BY 1, 2
"""


def product_hourly_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per product and purchase hour the median and 99th percentile of the delay until arrival, in
    microseconds. Waiting for the latter after each purchase catches 99% of the hour's rows."""
    rows = purchases(spark, folder).where(F.col("product_id").isNotNull())
    lag = F.unix_micros(event_time("received_at")) - F.unix_micros(event_time("purchased_at"))
    delays = rows.select("product_id", hour_start("purchased_at").alias("hour_start"), lag.alias("lag"))
    return exact_percentiles(delays, ["product_id", "hour_start"], "lag", {"median_lag_us": 50, "p99_lag_us": 99})


PRODUCT_HOURLY_ARRIVAL_LAG_SQL = """
SELECT product_id, date_trunc('hour', purchased_at) AS hour_start, count(*) AS n_rows,
       quantile_disc(epoch_us(received_at) - epoch_us(purchased_at), 0.5) AS median_lag_us,
       quantile_disc(epoch_us(received_at) - epoch_us(purchased_at), 0.99) AS p99_lag_us
FROM purchases WHERE product_id IS NOT NULL GROUP BY 1, 2
"""
