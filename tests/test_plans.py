"""Physical plans: filters and projections reach the scan, no Python in the hot path, and the
top-N rules never push the whole input through a single partition."""

from __future__ import annotations

from helpers import data_dir

from keyfold.plans import product_reports, purchase_joins, purchase_stats, rankings, readings


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_and_columns_pushed_into_scan(spark):
    plan = _plan(purchase_stats.purchases_of_product(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(product_id), EqualTo(product_id,p000042)]" in plan


def test_projection_pruned(spark):
    plan = _plan(product_reports.product_buyer_counts(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<product_id:string,user_id:string>" in plan


def test_no_python_evaluation(spark):
    folder = data_dir("sf0.01")
    for fn in (
        purchase_joins.left_join_shoppers,
        product_reports.product_location_sets,
        product_reports.top_products_per_location,
        rankings.top_scores_distinct,
        rankings.top_item_totals_with_ties,
        readings.secondary_sort_readings,
    ):
        plan = _plan(fn(spark, folder))
        assert "Python" not in plan and "ArrowEval" not in plan, fn.__name__


def test_top_n_plans_stay_parallel(spark):
    folder = data_dir("sf0.01")
    for fn in (rankings.top_scores_distinct, rankings.top_scores_with_ties, rankings.top_item_totals):
        plan = _plan(fn(spark, folder))
        assert "TakeOrderedAndProject" in plan, fn.__name__
    ties = _plan(rankings.top_scores_with_ties(spark, folder))
    assert "BroadcastExchange" in ties and "LeftSemi" in ties


def test_per_location_top_n_limits_before_shuffle(spark):
    plan = _plan(product_reports.top_products_per_location(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan


def test_skewed_join_is_split_at_run_time(spark):
    """A buyer holding a third of all rows (made up for the test) is split by adaptive execution."""
    from pyspark.sql import functions as F

    from keyfold.operators import left_join

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        ids = spark.range(60000)
        buyer = F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("u"), (F.col("id") % 5000).cast("string")))
        purchases = ids.select(buyer.alias("user_id"), F.col("id").alias("n"))
        users = spark.range(5000).select(F.concat(F.lit("u"), F.col("id").cast("string")).alias("user_id"), F.lit("north").alias("location"))
        users = users.unionByName(spark.createDataFrame([("hot", "south")], "user_id string, location string"))
        joined = left_join(purchases, users, "user_id", {"location": "unknown"})
        assert len(joined.collect()) == 60000
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin(skew=true)" in plan, plan
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_total_sort_can_split_a_tied_score(spark):
    plan = _plan(rankings.scores_sorted_desc(spark, data_dir("sf0.01")))
    assert "rangepartitioning(score#" in plan and "id#" in plan.split("rangepartitioning(")[1].split(")")[0]
