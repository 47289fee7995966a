"""Series queries over the readings table: newest values and secondary sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.operators.series import (
    latest_per_key,
    newest_per_time,
    secondary_sort,
    secondary_sort_rows,
    trailing_average,
)
from keyfold.sources.tables import read_table

#: Ticks are minute numbers.
DAY = 24 * 60


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "readings").select("name", "tick", "reading", "seq")


def latest_reading_per_series(spark: SparkSession, folder: str) -> DataFrame:
    """Per series, the reading at its greatest tick, the newest record winning a repeat."""
    return latest_per_key(readings(spark, folder), "name", "tick", "reading", "seq")


LATEST_READING_PER_SERIES_SQL = """
SELECT name, tick, reading FROM readings
WHERE tick IS NOT NULL AND reading IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY name ORDER BY tick DESC, seq DESC) = 1
"""


def secondary_sort_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Per series, its (tick, reading) points ascending by tick, the newest record per tick."""
    return secondary_sort(readings(spark, folder), "name", "tick", "reading", "seq")


DEDUPLICATED_READINGS_SQL = """
points AS (
  SELECT name, tick, arg_max(reading, seq) AS reading FROM readings
  WHERE tick IS NOT NULL AND reading IS NOT NULL GROUP BY name, tick
)"""

SECONDARY_SORT_READINGS_SQL = f"""
WITH {DEDUPLICATED_READINGS_SQL}
SELECT name, list({{'tick': tick, 'reading': reading}} ORDER BY tick) AS points
FROM points GROUP BY name
"""


def secondary_sort_readings_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The deduplicated series as rows, each name in one partition, ascending by tick."""
    return secondary_sort_rows(readings(spark, folder), "name", "tick", "reading", "seq")


SECONDARY_SORT_READINGS_ROWS_SQL = f"""
WITH {DEDUPLICATED_READINGS_SQL}
SELECT name, tick, reading FROM points ORDER BY name, tick
"""


def series_trailing_average(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading with the average over the day that ends at it, the newest record per tick."""
    points = newest_per_time(readings(spark, folder), "name", "tick", "reading", "seq")
    return trailing_average(points, "name", "tick", "reading", DAY)


SERIES_TRAILING_AVERAGE_SQL = f"""
WITH {DEDUPLICATED_READINGS_SQL}
SELECT name, tick, reading, count(*) OVER day AS n_points, avg(reading) OVER day AS average FROM points
WINDOW day AS (PARTITION BY name ORDER BY CAST(tick AS BIGINT) RANGE BETWEEN 1439 PRECEDING AND CURRENT ROW)
"""


def series_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Per series and day the first, last, lowest, highest and mean reading, the newest record per tick."""
    points = newest_per_time(readings(spark, folder), "name", "tick", "reading", "seq")
    return points.groupBy("name", F.floor(F.col("tick") / DAY).cast("int").alias("day")).agg(
        F.count("*").alias("n_points"),
        F.min_by("reading", "tick").alias("first_reading"),
        F.max_by("reading", "tick").alias("last_reading"),
        F.min("reading").alias("lowest"),
        F.max("reading").alias("highest"),
        F.avg("reading").alias("mean"),
    )


SERIES_DAILY_BARS_SQL = f"""
WITH {DEDUPLICATED_READINGS_SQL}
SELECT name, CAST(floor(tick / 1440) AS INTEGER) AS day, count(*) AS n_points,
       arg_min(reading, tick) AS first_reading, arg_max(reading, tick) AS last_reading,
       min(reading) AS lowest, max(reading) AS highest, avg(reading) AS mean
FROM points GROUP BY ALL
"""
