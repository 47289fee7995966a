"""Laws that hold on any input, checked on small random tables made up by hypothesis."""

from __future__ import annotations

import datetime as dt

from helpers import data_dir, norm
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyfold.operators import (
    lookup_join,
    product_buyer_counts,
    product_known_location_counts,
    product_location_counts,
    product_location_sets,
    top_n_distinct,
    top_n_with_ties,
)
from keyfold.plans import rankings

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

ids = st.sampled_from(["u1", "u2", "u3", "u4", "U1", "u1 ", None])
products = st.sampled_from(["p1", "p2", "p3", None])
locations = st.sampled_from(["north", "North", "south", "unknown", " east", None])

txn_rows = st.lists(st.tuples(products, ids, st.integers(-3, 9)), min_size=0, max_size=25)
user_rows = st.lists(st.tuples(ids.filter(lambda u: u is not None), locations), min_size=0, max_size=10)


def _txns(spark, rows, parts):
    t0 = dt.datetime(2026, 3, 1)
    data = [(f"t{i}", p, u, q, t0) for i, (p, u, q) in enumerate(rows)]
    df = spark.createDataFrame(data, "transaction_id string, product_id string, user_id string, quantity int, received_at timestamp_ntz")
    return df.repartition(parts)


def _users(spark, rows, unique=False):
    data = [(u, loc, i) for i, (u, loc) in enumerate(rows)]
    df = spark.createDataFrame(data, "user_id string, location string, seq bigint")
    if unique:
        df = df.dropDuplicates(["user_id"])
    return df


def _rows(df):
    return sorted(norm(tuple(r)) for r in df.collect())


@SETTINGS
@given(txn_rows, user_rows)
def test_results_do_not_depend_on_partitioning(spark, txns, users):
    one = _txns(spark, txns, 1)
    many = _txns(spark, list(reversed(txns)), 5)
    u = _users(spark, users)
    for report in (product_location_sets, product_location_counts, product_known_location_counts):
        assert _rows(report(one, u)) == _rows(report(many, u))
    assert _rows(product_buyer_counts(one)) == _rows(product_buyer_counts(many))


@SETTINGS
@given(txn_rows, user_rows)
def test_lookup_join_keeps_row_count(spark, txns, users):
    left = _txns(spark, txns, 3)
    for keep in ("first", "last"):
        joined = lookup_join(left, _users(spark, users), "user_id", ["location"], "seq", keep=keep)
        assert joined.count() == len(txns)


@SETTINGS
@given(txn_rows, user_rows)
def test_report_ordering_with_unique_users(spark, txns, users):
    t = _txns(spark, txns, 2)
    u = _users(spark, users, unique=True)
    known = {r[0]: r[1] for r in product_known_location_counts(t, u).collect()}
    fanned = {r[0]: r[1] for r in product_location_counts(t, u).collect()}
    buyers = {r[0]: r[1] for r in product_buyer_counts(t).collect()}
    sets = {r[0]: len(r[1]) for r in product_location_sets(t, u).collect()}
    for p, n in known.items():
        assert n <= buyers[p]
    for p, n in sets.items():
        assert n <= fanned[p]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(-5, 5)), min_size=0, max_size=30), st.integers(1, 6))
def test_tie_rules_select_the_same_scores(spark, scores, n):
    df = spark.createDataFrame([(f"c{i:03d}", "x", s) for i, s in enumerate(scores)], "id string, name string, score int")
    distinct = [r["score"] for r in top_n_distinct(df, "score", n, "id", ["id", "name"]).collect()]
    ties = [r["score"] for r in top_n_with_ties(df, "score", n, "id", "ids").collect()]
    assert sorted(distinct) == sorted(ties)
    want = sorted({s for s in scores if s is not None}, reverse=True)[:n]
    assert sorted(distinct, reverse=True) == want


def test_sorted_scores_are_ordered_across_partitions(spark):
    df = rankings.scores_sorted_desc(spark, data_dir("sf0.01"))
    parts = df.rdd.glom().map(lambda p: [r["score"] for r in p]).collect()
    flat = [s for part in parts for s in part]
    present = [s for s in flat if s is not None]
    assert present == sorted(present, reverse=True)
    assert all(s is None for s in flat[len(present):])


def test_first_scores_in_position_order(spark):
    df = rankings.first_scores(spark, data_dir("sf0.01"))
    rows = df.collect()
    assert [r["position"] for r in rows] == list(range(1, 11))
    keys = [(-r["score"], r["id"]) for r in rows]
    assert keys == sorted(keys)
    assert df.where(F.col("score").isNull()).count() == 0
