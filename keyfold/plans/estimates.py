"""Approximate figures for keys too large to count exactly, with stated error bounds.

Distinct counts use HyperLogLog sketches, which merge across tasks in a partial aggregate, so
a hot product costs one small sketch per task instead of a set of every buyer. Quantiles use
Spark's mergeable quantile summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.operators.joins import left_join
from keyfold.operators.reports import UNKNOWN
from keyfold.plans.common import purchases, shoppers
from keyfold.sources.tables import read_table

# Sketches of 2^13 buckets have a standard error of about 1.2%, so the largest error stays far below
# 10%. They start as short lists, so products with few buyers cost little.
DISTINCT_BITS = 13

# Rank accuracy of the quantile summaries: ranks within n / QUANTILE_ACCURACY of the target.
QUANTILE_ACCURACY = 10000

# The probabilities reported by approx_score_quantiles.
SCORE_PROBABILITIES = [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99]


def approx_distinct_buyers_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, the estimated number of distinct buyers (0 when no buyer is known)."""
    rows = purchases(spark, folder).where(F.col("product_id").isNotNull())
    return rows.groupBy("product_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", DISTINCT_BITS)).alias("n_buyers")
    )


def approx_distinct_locations_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, the estimated number of distinct buyer locations after the fan-out join."""
    rows = purchases(spark, folder).where(F.col("product_id").isNotNull()).select("product_id", "user_id")
    joined = left_join(
        rows, shoppers(spark, folder).select("user_id", "location"), "user_id", {"location": UNKNOWN}
    )
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("location", DISTINCT_BITS))
    return joined.groupBy("product_id").agg(F.greatest(estimate, F.lit(1)).alias("n_locations"))


def heavy_items(rows: DataFrame, key: str, value: str, share: float = 0.01) -> DataFrame:
    """Keys whose total makes up at least ``share`` of the grand total of ``value``.

    Totals are partial-then-final sums, so the shuffle carries at most one row per key and task;
    the grand total is one more aggregate over those totals. Reported totals are exact, so they
    meet any approximation bound; no row is sampled or dropped.
    """
    totals = rows.groupBy(key).agg(F.sum(F.col(value).cast("bigint")).alias("est_total"))
    grand = totals.agg(F.sum("est_total").alias("_grand"))
    # One row, so the cross join is a broadcast of a single value.
    return (
        totals.crossJoin(F.broadcast(grand))
        .where(F.col("est_total").isNotNull() & (F.col("est_total") >= F.lit(share) * F.col("_grand")))
        .select(key, "est_total")
    )


def approx_heavy_items(spark: SparkSession, folder: str) -> DataFrame:
    """Items carrying at least 1% of all counts."""
    rows = read_table(spark, folder, "key_counts").select("item", "amount")
    return heavy_items(rows, "item", "amount")


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate score quantiles at the standard probabilities, one row per probability."""
    scores = read_table(spark, folder, "scores").select("score")
    probs = F.array(*[F.lit(p) for p in SCORE_PROBABILITIES])
    values = F.percentile_approx("score", probs, QUANTILE_ACCURACY)
    return scores.agg(F.arrays_zip(probs.alias("p"), values.alias("value")).alias("_q")).select(
        F.explode("_q").alias("_r")
    ).select(F.col("_r.p").alias("p"), F.col("_r.value").alias("value"))
