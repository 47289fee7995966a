"""Streaming jobs: final tables equal the batch answers, whatever the batch cuts and restarts.

The purchase feed is made up for the test: exact repeats, a resend that arrives later, late
arrivals, a null product and a null quantity.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from keyfold.streaming import jobs

T0 = dt.datetime(2026, 3, 1, 0, 0, 0)


def _m(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


# (transaction, product, user, quantity, price, purchased minute, received minute)
FEED = [
    ("tx1", "p1", "u1", 2, 1.5, 0, 1),
    ("tx2", "p1", "u2", 3, 1.5, 5, 6),
    ("tx2", "p1", "u2", 3, 1.5, 5, 6),  # exact repeat
    ("tx3", "p2", "u1", 1, 2.0, 10, 11),
    ("tx4", "p2", None, 4, 2.0, 20, 150),  # late: arrives over an hour after purchase
    ("tx3", "p2", "u1", 9, 2.0, 10, 200),  # resend of tx3 with a different quantity
    ("tx5", None, "u3", 1, 2.0, 70, 201),
    ("tx6", "p1", "u3", None, 1.5, 75, 202),
    ("tx7", "p3", "u4", 5, 9.0, 130, 203),
    ("tx8", "p1", "u1", 2_000_000_000, 1.0, 140, 204),
    ("tx9", "p1", "u1", 2_000_000_000, 1.0, 141, 205),
]

SCHEMA = (
    "transaction_id string, product_id string, user_id string, quantity int, price double, "
    "purchased_at timestamp_ntz, received_at timestamp_ntz"
)


def _rows(feed):
    return [(t, p, u, q, pr, _m(a), _m(b)) for t, p, u, q, pr, a, b in feed]


def _stage(spark, folder, cuts, rows=None):
    """Write rows, by default the feed in arrival order, as one folder per cut, one after another."""
    ordered = rows or sorted(FEED, key=lambda r: r[6])
    bounds = [0, *cuts, len(ordered)]
    for k in range(len(bounds) - 1):
        chunk = _rows(ordered[bounds[k] : bounds[k + 1]])
        spark.createDataFrame(chunk, SCHEMA).coalesce(1).write.parquet(f"{folder}/{k:03d}")
    return f"{folder}/*"


def _first_arrivals():
    first = {}
    for r in sorted(FEED, key=lambda r: r[6]):
        first.setdefault(r[0], r)
    return first


def _expected_units():
    units, count = defaultdict(int), defaultdict(int)
    seen_q = defaultdict(bool)
    for t, p, u, q, *_ in _first_arrivals().values():
        if p is None:
            continue
        count[p] += 1
        if q is not None:
            units[p] += q
            seen_q[p] = True
    return {p: (units[p] if seen_q[p] else None, count[p]) for p in count}


@pytest.mark.parametrize("cuts", [[], [3, 6], [1, 2, 3, 4, 5, 6, 7, 8, 9, 10]])
def test_product_units_independent_of_batches(spark, scratch, cuts):
    feed = _stage(spark, f"{scratch}/feed", cuts)
    got = jobs.run_product_units(spark, feed, f"{scratch}/job")
    assert {r["product_id"]: (r["units"], r["n_transactions"]) for r in got.collect()} == _expected_units()


def test_product_units_after_a_batch_without_products(spark, scratch):
    no_product = [r for r in FEED if r[1] is None]
    rest = [r for r in FEED if r[1] is not None]
    spark.createDataFrame(_rows(no_product), SCHEMA).coalesce(1).write.parquet(f"{scratch}/feed/000")
    spark.createDataFrame(_rows(rest), SCHEMA).coalesce(1).write.parquet(f"{scratch}/feed/001")
    got = jobs.run_product_units(spark, f"{scratch}/feed/*", f"{scratch}/job")
    assert {r["product_id"]: (r["units"], r["n_transactions"]) for r in got.collect()} == _expected_units()


def test_product_units_restart_does_not_double_count(spark, scratch):
    ordered = sorted(FEED, key=lambda r: r[6])
    first, rest = ordered[:6], ordered[6:]
    spark.createDataFrame(_rows(first), SCHEMA).coalesce(1).write.parquet(f"{scratch}/feed/000")
    jobs.run_product_units(spark, f"{scratch}/feed/*", f"{scratch}/job")
    spark.createDataFrame(_rows(rest), SCHEMA).coalesce(1).write.parquet(f"{scratch}/feed/001")
    again = jobs.run_product_units(spark, f"{scratch}/feed/*", f"{scratch}/job")
    again = jobs.run_product_units(spark, f"{scratch}/feed/*", f"{scratch}/job")
    assert {r["product_id"]: (r["units"], r["n_transactions"]) for r in again.collect()} == _expected_units()


def test_dedup_keeps_first_arrival_once(spark, scratch):
    ordered = sorted(FEED, key=lambda r: r[6])
    spark.createDataFrame(_rows(ordered[:4]), SCHEMA).coalesce(1).write.parquet(f"{scratch}/feed/000")
    jobs.run_dedup_purchases(spark, f"{scratch}/feed/*", f"{scratch}/job")
    spark.createDataFrame(_rows(ordered[4:]), SCHEMA).coalesce(1).write.parquet(f"{scratch}/feed/001")
    got = jobs.run_dedup_purchases(spark, f"{scratch}/feed/*", f"{scratch}/job")
    want = {t: _m(r[6]) for t, r in _first_arrivals().items()}
    rows = got.collect()
    assert len(rows) == len(want)
    assert {r["transaction_id"]: r["received_at"] for r in rows} == want


@pytest.mark.parametrize("cuts", [[5, 6], [3, 4, 5, 6, 7]])
def test_dedup_independent_of_batches(spark, scratch, cuts):
    feed = _stage(spark, f"{scratch}/feed", cuts)
    got = jobs.run_dedup_purchases(spark, feed, f"{scratch}/job").collect()
    want = {t: _m(r[6]) for t, r in _first_arrivals().items()}
    assert len(got) == len(want)
    assert {r["transaction_id"]: r["received_at"] for r in got} == want


@pytest.mark.parametrize("backwards", [False, True])
def test_hourly_rows_and_late_side_output(spark, scratch, backwards):
    """On-time rows count even when their file is read after files of much later hours."""
    day = [("late-night", "p9", "u1", 1, 1.0, 60 * 30, 60 * 30 + 1)] if backwards else []
    rows = sorted(FEED + day, key=lambda r: r[6], reverse=backwards)
    feed = _stage(spark, f"{scratch}/feed", [2, 5, 8], rows)
    got = jobs.run_hourly_product_rows(spark, feed, f"{scratch}/job", max_files_per_trigger=1)
    want = defaultdict(lambda: [0, None])
    late = 0
    for t, p, u, q, pr, a, b in rows:
        if b - a > 60:
            late += 1
            continue
        if p is None:
            continue
        hour = T0 + dt.timedelta(hours=int(a // 60))
        want[(p, hour)][0] += 1
        if q is not None:
            want[(p, hour)][1] = (want[(p, hour)][1] or 0) + q
    assert {(r["product_id"], r["hour_start"]): [r["n_rows"], r["units"]] for r in got.collect()} == dict(want)
    assert jobs.late_rows(spark, f"{scratch}/job").count() == late


def test_top_item_totals_and_series_points(spark, scratch):
    counts = [("/a", 5), ("/b", 7), ("/a", 5), ("/c", None), ("/d", -3), ("/b", 1), ("/e", 8)]
    df = spark.createDataFrame(counts, "item string, amount int")
    for k, part in enumerate([df.limit(3), df.subtract(df.limit(3))]):
        part.coalesce(1).write.parquet(f"{scratch}/counts/{k:03d}")
    # Repeated rows vanish in subtract, so compare with the rows actually staged.
    staged = spark.read.parquet(f"{scratch}/counts/*")
    want = {}
    for r in staged.collect():
        if r["amount"] is not None:
            want[r["item"]] = want.get(r["item"], 0) + r["amount"]
    top = sorted(want.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
    got = jobs.run_top_item_totals(spark, f"{scratch}/counts/*", f"{scratch}/job")
    assert [(r["item"], r["total"]) for r in got.orderBy("rank").collect()] == top

    readings = [("x", 3, 30, 0), ("y", 2, 5, 1), ("x", 1, 10, 2), ("x", 3, 31, 3), ("x", None, 1, 4), ("y", 2, None, 5)]
    rdf = spark.createDataFrame(readings, "name string, tick int, reading int, seq bigint")
    rdf.where(F.col("seq") < 3).coalesce(1).write.parquet(f"{scratch}/readings/000")
    rdf.where(F.col("seq") >= 3).coalesce(1).write.parquet(f"{scratch}/readings/001")
    points = jobs.run_series_points(spark, f"{scratch}/readings/*", f"{scratch}/series")
    assert sorted(tuple(r) for r in points.collect()) == [("x", 1, 10), ("x", 3, 31), ("y", 2, 5)]


def test_wall_clock_helpers_ignore_the_session_zone(spark):
    from keyfold.streaming.tables import event_time, hour_start

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        # 02:30 on this day does not exist in that zone's wall clock.
        df = spark.createDataFrame([(dt.datetime(2026, 3, 8, 2, 30, 15, 250000),)], "t timestamp_ntz")
        row = df.select(hour_start("t").alias("h"), F.unix_micros(event_time("t")).alias("us")).first()
        assert row["h"] == dt.datetime(2026, 3, 8, 2, 0)
        want = int((dt.datetime(2026, 3, 8, 2, 30, 15, 250000) - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
        assert row["us"] == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
