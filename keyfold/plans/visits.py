"""The job that turns user events into visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.operators.visits import with_visit
from keyfold.sources.tables import read_table
from keyfold.sources.workspace import staged


def event_sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every visit of every user with its first and last moment, distinct events and distinct purchases.

    A pause of more than 30 minutes ends a visit. The result is written as a table.
    """
    events = read_table(spark, folder, "events").select("user_id", "ts", "event_id", "event_type")
    bought = F.coalesce(F.col("event_type") == "purchase", F.lit(False))
    # Repeats of an event go first, spread over its visit.
    once = with_visit(events, "user_id", "ts").groupBy("user_id", "started_at", "event_id").agg(
        F.max("ts").alias("ended_at"), F.max(bought).alias("bought")
    )
    visits = once.groupBy("user_id", "started_at").agg(
        F.max("ended_at").alias("ended_at"),
        F.count("event_id").alias("n_events"),
        F.sum((F.col("bought") & F.col("event_id").isNotNull()).cast("bigint")).alias("n_purchases"),
    )
    return staged(visits, "event_sessions")


EVENT_SESSIONS_JOB_SQL = """
WITH marked AS (
  SELECT *, ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE AS begins
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
numbered AS (
  SELECT *, count(*) FILTER (begins) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM marked)
SELECT user_id, min(ts) AS started_at, max(ts) AS ended_at, count(DISTINCT event_id) AS n_events,
       count(DISTINCT event_id) FILTER (event_type = 'purchase') AS n_purchases
FROM numbered GROUP BY user_id, visit
"""
