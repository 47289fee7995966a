"""Approximate queries against exact answers computed by DuckDB on the same tables."""

from __future__ import annotations

from helpers import data_dir, duck

from keyfold.plans import estimates


def _within(est, exact, rel):
    return abs(est - exact) <= rel * exact


def _check_distinct(got, exact, floor=0):
    assert set(got) == set(exact)
    close = sum(1 for k in exact if _within(got[k], exact[k], 0.04))
    assert close >= 0.95 * len(exact)
    for k, v in exact.items():
        assert _within(got[k], v, 0.10), (k, got[k], v)
        if v == 0:
            assert got[k] == floor


def test_distinct_buyers(spark):
    folder = data_dir("sf0.01")
    got = {r[0]: r[1] for r in estimates.approx_distinct_buyers_by_product(spark, folder).collect()}
    exact = dict(
        duck(folder)
        .sql("SELECT product_id, count(DISTINCT user_id) FROM purchases WHERE product_id IS NOT NULL GROUP BY 1")
        .fetchall()
    )
    _check_distinct(got, exact)


def test_distinct_locations(spark):
    folder = data_dir("sf0.01")
    got = {r[0]: r[1] for r in estimates.approx_distinct_locations_by_product(spark, folder).collect()}
    exact = dict(
        duck(folder)
        .sql(
            "SELECT p.product_id, count(DISTINCT coalesce(s.location, 'unknown')) FROM purchases p "
            "LEFT JOIN shoppers s ON p.user_id = s.user_id WHERE p.product_id IS NOT NULL GROUP BY 1"
        )
        .fetchall()
    )
    _check_distinct(got, exact)
    assert min(got.values()) >= 1


def test_heavy_items(spark):
    for scale in ("sf0.01", "odd"):
        folder = data_dir(scale)
        got = {r[0]: r[1] for r in estimates.approx_heavy_items(spark, folder).collect()}
        con = duck(folder)
        g = con.sql("SELECT sum(amount) FROM key_counts").fetchall()[0][0]
        exact = dict(con.sql("SELECT item, sum(amount) FROM key_counts GROUP BY 1 HAVING sum(amount) IS NOT NULL").fetchall())
        for item, total in exact.items():
            if total >= 0.01 * g:
                assert item in got
            if total < 0.005 * g:
                assert item not in got
        for item, est in got.items():
            assert abs(est - exact[item]) <= 0.001 * g


def test_score_quantiles(spark):
    folder = data_dir("sf0.01")
    got = [(r["p"], r["value"]) for r in estimates.approx_score_quantiles(spark, folder).orderBy("p").collect()]
    scores = sorted(s for (s,) in duck(folder).sql("SELECT score FROM scores WHERE score IS NOT NULL").fetchall())
    n = len(scores)
    assert [p for p, _ in got] == estimates.SCORE_PROBABILITIES
    values = [v for _, v in got]
    assert values == sorted(values)
    for p, v in got:
        first = scores.index(v) + 1
        last = n - scores[::-1].index(v)
        target = p * n
        assert first - 0.001 * n <= target <= last + 0.001 * n
