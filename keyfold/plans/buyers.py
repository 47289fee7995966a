"""Jobs about buyers: what they also buy, what to offer them, how much they are worth and who comes back.

Each job writes its result as a table to the shared folder and returns that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.operators.affinity import held_items, top_companions, top_offers
from keyfold.operators.ranking import score_edges, score_of
from keyfold.operators.relational import unnest
from keyfold.plans.common import purchases
from keyfold.plans.purchase_stats import first_arrivals
from keyfold.sources.workspace import staged

#: From this price on a price is taken for a typing error and adds nothing to a buyer's spend.
PRICE_LIMIT = 1e12


def also_bought_job(spark: SparkSession, folder: str) -> DataFrame:
    """For every product the 5 other products whose buyers overlap most with its own."""
    best = top_companions(purchases(spark, folder), "user_id", "product_id", 5)
    named = best.select(
        F.col("item").alias("product_id"), "rank", F.col("other").alias("other_product_id"), "n_shared", "overlap"
    )
    return staged(named, "also_bought")


COMPANIONS_SQL = """
held AS (SELECT DISTINCT user_id, product_id FROM purchases WHERE user_id IS NOT NULL AND product_id IS NOT NULL),
sizes AS (SELECT product_id, count(*) AS n FROM held GROUP BY product_id),
shared AS (
  SELECT a.product_id, b.product_id AS other_product_id, count(*) AS n_shared
  FROM held a JOIN held b ON a.user_id = b.user_id AND a.product_id <> b.product_id GROUP BY ALL),
companions AS (
  SELECT s.product_id, other_product_id, n_shared, n_shared / (a.n + b.n - n_shared) AS overlap,
         CAST(row_number() OVER (PARTITION BY s.product_id ORDER BY n_shared / (a.n + b.n - n_shared) DESC,
                                 other_product_id) AS INTEGER) AS rank
  FROM shared s JOIN sizes a ON a.product_id = s.product_id JOIN sizes b ON b.product_id = other_product_id
  QUALIFY rank <= 5)"""

ALSO_BOUGHT_JOB_SQL = f"""
WITH {COMPANIONS_SQL}
SELECT product_id, rank, other_product_id, n_shared, overlap FROM companions
"""


def buyer_offers_job(spark: SparkSession, folder: str) -> DataFrame:
    """For every buyer up to 5 products not bought yet that go with what they bought."""
    rows = purchases(spark, folder)
    held = held_items(rows, "user_id", "product_id")
    companions = staged(top_companions(rows, "user_id", "product_id", 5, held), "companions")
    offers = top_offers(rows, "user_id", "product_id", companions, 5, held)
    named = offers.select(F.col("owner").alias("user_id"), "rank", F.col("item").alias("product_id"), "n_votes")
    return staged(named, "buyer_offers")


BUYER_OFFERS_JOB_SQL = f"""
WITH {COMPANIONS_SQL},
votes AS (
  SELECT h.user_id, c.other_product_id AS product_id, count(*) AS n_votes, sum(c.rank) AS places
  FROM held h JOIN companions c USING (product_id) GROUP BY ALL)
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY n_votes DESC, places, product_id) AS INTEGER) AS rank,
       product_id, n_votes
FROM votes v ANTI JOIN held h ON v.user_id = h.user_id AND v.product_id = h.product_id
QUALIFY rank <= 5
"""


def buyer_value_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every buyer's last purchase, number of transactions and spend, each scored from 1 to 5.

    A transaction counts once, by its first arrival. A score is one more than the number of fifths of
    all buyers that lie strictly below, so equal values get equal scores.
    """
    rows = purchases(spark, folder).select(
        "transaction_id", "received_at", "user_id", "quantity", "price", "purchased_at"
    )
    # The printed digits of a price are rounded, not its binary value.
    cents = F.when(F.abs("price") < PRICE_LIMIT, F.col("price").cast("string").cast("decimal(15,2)"))
    amount = F.coalesce(F.col("quantity").cast("decimal(10,0)") * cents, F.lit(0).cast("decimal(26,2)"))
    buyers = staged(
        first_arrivals(rows)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.max("purchased_at").alias("last_purchase"),
            F.count("*").alias("n_transactions"),
            F.sum(amount).cast("decimal(38,2)").alias("spend"),
        ),
        "buyers",
    )
    measures = {"recency_score": "last_purchase", "frequency_score": "n_transactions", "spend_score": "spend"}
    scores = {score: score_of(value, score_edges(buyers, value, 5)) for score, value in measures.items()}
    return staged(buyers.withColumns(scores), "buyer_value_scores")


BUYER_VALUE_SCORES_JOB_SQL = """
WITH firsts AS (
  SELECT * FROM purchases QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at) = 1),
buyers AS (
  SELECT user_id, max(purchased_at) AS last_purchase, count(*) AS n_transactions,
         CAST(sum(CASE WHEN quantity IS NULL OR price IS NULL OR isnan(price) OR abs(price) >= 1e12 THEN 0
                  ELSE quantity * CAST(CAST(price AS VARCHAR) AS DECIMAL(15, 2)) END) AS DECIMAL(38, 2)) AS spend
  FROM firsts WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT *,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY last_purchase) - 1) / count(*) OVER ()) AS INTEGER),
       CAST(1 + floor(5 * (rank() OVER (ORDER BY n_transactions) - 1) / count(*) OVER ()) AS INTEGER),
       CAST(1 + floor(5 * (rank() OVER (ORDER BY spend) - 1) / count(*) OVER ()) AS INTEGER)
FROM buyers
"""


def buyer_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers grouped by the week of their first purchase, and how many buy again in each later week.

    Weeks begin on Monday. A buyer's distinct weeks are few, so they are gathered per buyer.
    """
    day = F.to_date("purchased_at")
    week = F.date_sub(day, F.weekday(day))
    weeks = purchases(spark, folder).where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.collect_set(week).alias("weeks"))
    active = unnest(weeks.select(F.array_min("weeks").alias("cohort_week"), "weeks"), "weeks", "week")
    later = (F.date_diff("week", "cohort_week") / 7).cast("int")
    counted = active.groupBy("cohort_week", later.alias("weeks_later")).agg(F.count("*").alias("n_active"))
    # Everyone is active in the first week, so that row holds the size of the cohort.
    first = F.first("n_active").over(Window.partitionBy("cohort_week").orderBy("weeks_later"))
    sized = counted.withColumn("cohort_size", first).withColumn("share", F.col("n_active") / F.col("cohort_size"))
    return staged(sized, "buyer_retention")


BUYER_RETENTION_JOB_SQL = """
WITH active AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', purchased_at) AS DATE) AS week FROM purchases
  WHERE user_id IS NOT NULL),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM active GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, count(*) AS n_active, cohort_size,
       count(*) / cohort_size AS share
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, weeks_later, cohort_size
"""
