"""Hand-derived results on small tables built by the tests.

The rows separate the three tie rules, the four ways of finding a buyer's location, repeated
times in a series and malformed text lines. All names, ids and values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from keyfold.operators import (
    bottom_n_totals,
    cogroup,
    inner_join,
    left_join,
    lookup_join,
    secondary_sort,
    secondary_sort_rows,
    sum_by_key,
    top_n_distinct,
    top_n_rows,
    top_n_totals,
    top_n_totals_distinct,
    top_n_totals_with_ties,
    top_n_with_ties,
)
from keyfold.plans import product_reports, rankings

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)

USERS = [("u1", "north"), ("u2", "south"), ("u3", "south"), ("u4", "east")]
TXNS = [
    ("t1", "p1", "u1", 2, 10.0),
    ("t2", "p1", "u1", 1, 10.0),
    ("t3", "p1", "u2", 1, 10.0),
    ("t4", "p1", "u3", 4, 9.5),
    ("t5", "p2", "u2", 1, 3.25),
    ("t6", "p2", "u8", 1, 3.25),
    ("t7", "p2", "u9", 2, 3.25),
    ("t8", "p3", "u9", 1, 7.0),
]
SCORES = [
    ("1", "ash", 9),
    ("2", "birch", 7),
    ("3", "cedar", 9),
    ("4", "ash", 3),
    ("5", "elm", 7),
    ("6", "fir", 5),
    ("7", "birch", 2),
    ("8", "gum", -1),
]


def _purchases(spark, txns):
    rows = [
        (t, p, u, q, pr, T0 + dt.timedelta(minutes=i), T0 + dt.timedelta(minutes=i, seconds=5))
        for i, (t, p, u, q, pr) in enumerate(txns)
    ]
    schema = (
        "transaction_id string, product_id string, user_id string, quantity int, price double, "
        "purchased_at timestamp_ntz, received_at timestamp_ntz"
    )
    return spark.createDataFrame(rows, schema)


def _shoppers(spark, users):
    rows = [(u, loc, i) for i, (u, loc) in enumerate(users)]
    return spark.createDataFrame(rows, "user_id string, location string, seq bigint")


def _write_tables(spark, folder, **tables):
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture
def shop_folder(spark, scratch):
    return _write_tables(
        spark, scratch, purchases=_purchases(spark, TXNS), shoppers=_shoppers(spark, USERS)
    )


@pytest.fixture
def moved_folder(spark, scratch):
    return _write_tables(
        spark,
        scratch,
        purchases=_purchases(spark, TXNS),
        shoppers=_shoppers(spark, USERS + [("u1", "west")]),
    )


def _as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_reports_disagree_as_designed(spark, shop_folder):
    sets = _as_dict(product_reports.product_location_sets(spark, shop_folder), "product_id", "locations")
    assert sets == {"p1": ["north", "south"], "p2": ["south", "unknown"], "p3": ["unknown"]}
    counts = _as_dict(product_reports.product_location_counts(spark, shop_folder), "product_id", "n_locations")
    assert counts == {"p1": 2, "p2": 2, "p3": 1}
    buyers = _as_dict(product_reports.product_buyer_counts(spark, shop_folder), "product_id", "n_buyers")
    assert buyers == {"p1": 3, "p2": 3, "p3": 1}
    known = _as_dict(
        product_reports.product_known_location_counts(spark, shop_folder), "product_id", "n_locations"
    )
    assert known == {"p1": 2, "p2": 1}
    sizes = _as_dict(product_reports.product_location_summary(spark, shop_folder), "product_id", "n_locations")
    assert sizes == {"p1": 2, "p2": 2, "p3": 1}


def test_join_row_counts(spark):
    txns = _purchases(spark, TXNS)
    users = _shoppers(spark, USERS)
    assert left_join(txns, users.select("user_id", "location"), "user_id").count() == 8
    looked = lookup_join(txns, users, "user_id", ["location"], "seq", defaults={"location": "unknown"})
    assert looked.count() == 8
    assert inner_join(txns, users.select("user_id", "location"), "user_id").count() == 5
    grouped = {r["user_id"]: r for r in cogroup(users, txns, "user_id", "location", "product_id").collect()}
    assert set(grouped) == {"u1", "u2", "u3", "u4", "u8", "u9"}
    assert grouped["u4"]["product_id"] == [] and grouped["u8"]["location"] == []
    assert grouped["u1"]["product_id"] == ["p1", "p1"]


def test_duplicate_user(spark, moved_folder):
    txns = _purchases(spark, TXNS)
    users = _shoppers(spark, USERS + [("u1", "west")])
    assert left_join(txns, users.select("user_id", "location"), "user_id").count() == 10
    for keep, where in (("first", "north"), ("last", "west")):
        looked = lookup_join(txns, users, "user_id", ["location"], "seq", keep=keep)
        assert looked.count() == 8
        assert {r["location"] for r in looked.where("user_id = 'u1'").collect()} == {where}
    sets = _as_dict(product_reports.product_location_sets(spark, moved_folder), "product_id", "locations")
    assert sets["p1"] == ["south", "west"]
    for fn, col in (
        (product_reports.product_location_counts, "n_locations"),
        (product_reports.product_buyer_counts, "n_buyers"),
        (product_reports.product_known_location_counts, "n_locations"),
    ):
        assert _as_dict(fn(spark, moved_folder), "product_id", col)["p1"] == 3


@pytest.fixture
def scores_df(spark):
    return spark.createDataFrame(SCORES, "id string, name string, score int")


@pytest.fixture
def counts_df(spark):
    return spark.createDataFrame([(n, s) for _, n, s in SCORES], "item string, amount int")


def test_three_tie_rules_on_scores(scores_df):
    t1 = [(r["score"], r["name"]) for r in top_n_distinct(scores_df, "score", 3, "id", ["id", "name"]).collect()]
    assert t1 == [(5, "fir"), (7, "elm"), (9, "cedar")]
    t2 = [(r["score"], r["ids"]) for r in top_n_with_ties(scores_df, "score", 3, "id", "ids").collect()]
    assert t2 == [(9, ["1", "3"]), (7, ["2", "5"]), (5, ["6"])]


def test_three_tie_rules_on_totals(counts_df):
    sums = {r["item"]: r["total"] for r in sum_by_key(counts_df, "item", "amount").collect()}
    assert sums == {"ash": 12, "birch": 9, "cedar": 9, "elm": 7, "fir": 5, "gum": -1}
    t3 = [(r["total"], r["item"]) for r in top_n_totals_distinct(counts_df, "item", "amount", 3).collect()]
    assert t3 == [(7, "elm"), (9, "cedar"), (12, "ash")]
    t4 = [(r["total"], r["keys"]) for r in top_n_totals_with_ties(counts_df, "item", "amount", 3).collect()]
    assert t4 == [(12, ["ash"]), (9, ["birch", "cedar"]), (7, ["elm"])]
    t5 = [(r["item"], r["total"]) for r in top_n_totals(counts_df, "item", "amount", 3).collect()]
    assert t5 == [("ash", 12), ("birch", 9), ("cedar", 9)]
    t5b = [(r["item"], r["total"]) for r in top_n_totals(counts_df, "item", "amount", 2).collect()]
    assert t5b == [("ash", 12), ("birch", 9)]
    t6 = [(r["item"], r["total"]) for r in bottom_n_totals(counts_df, "item", "amount", 2).collect()]
    assert t6 == [("gum", -1), ("fir", 5)]


def test_ranking_edges(spark):
    empty = spark.createDataFrame([], "id string, name string, score int")
    assert top_n_distinct(empty, "score", 10, "id", ["id", "name"]).count() == 0
    assert top_n_with_ties(empty, "score", 10, "id", "ids").count() == 0
    few = spark.createDataFrame([("a", "x", 1), ("b", "y", None)], "id string, name string, score int")
    assert [r["score"] for r in top_n_distinct(few, "score", 10, "id", ["id", "name"]).collect()] == [1]
    same = spark.createDataFrame([(str(i), "n", 4) for i in range(7)], "id string, name string, score int")
    assert [r["id"] for r in top_n_distinct(same, "score", 3, "id", ["id", "name"]).collect()] == ["6"]
    assert top_n_with_ties(same, "score", 3, "id", "ids").first()["ids"] == [str(i) for i in range(7)]
    ranked = top_n_rows(same, [F.desc("score"), F.asc("id")], 3)
    assert [(r["rank"], r["id"]) for r in ranked.collect()] == [(1, "0"), (2, "1"), (3, "2")]


def test_sums_do_not_wrap(spark):
    df = spark.createDataFrame([("k", 2147483647), ("k", 1), ("k", None)], "item string, amount int")
    assert sum_by_key(df, "item", "amount").first()["total"] == 2147483648


def test_top_scores_query_on_fixture(spark, scratch, scores_df):
    folder = _write_tables(spark, scratch, scores=scores_df)
    top = rankings.top_scores_distinct(spark, folder, 3)
    assert [(r["score"], r["id"], r["name"]) for r in top.collect()] == [
        (5, "6", "fir"),
        (7, "5", "elm"),
        (9, "3", "cedar"),
    ]


SERIES = [("x", 3, 30), ("y", 2, 5), ("x", 1, 10), ("x", 10, 7), ("y", 1, 8), ("x", 3, 31)]


def test_secondary_sort(spark):
    df = spark.createDataFrame(
        [(n, t, v, i) for i, (n, t, v) in enumerate(SERIES)], "name string, tick int, reading int, seq bigint"
    )
    got = {r["name"]: [tuple(p) for p in r["points"]] for r in secondary_sort(df, "name", "tick", "reading", "seq").collect()}
    assert got == {"x": [(1, 10), (3, 31), (10, 7)], "y": [(1, 8), (2, 5)]}
    rows = secondary_sort_rows(df, "name", "tick", "reading", "seq")
    per_part = rows.rdd.glom().map(lambda p: [(r["name"], r["tick"]) for r in p]).collect()
    for part in per_part:
        assert part == sorted(part)
    names = [{n for n, _ in part} for part in per_part]
    for a in range(len(names)):
        for b in range(a + 1, len(names)):
            assert not (names[a] & names[b])


# Lines made up for the test, covering each malformed shape.
COUNT_LINES = [
    ("a,1,extra", ("a", 1)),
    (",1", ("", 1)),
    ('"a,1', ('"a', 1)),
    ("a, 1", ("a", 1)),
    ("a,-7,,", ("a", -7)),
    ("a", None),
    ("a,", None),
    ("", None),
    (",,,", None),
    ("a,x", None),
    ("a,7.0", None),
    ("a,2147483648", None),
    ("a,+5", None),
    ("a,1\r", ("a", 1)),
]
