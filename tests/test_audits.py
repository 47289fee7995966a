"""Visits, profiles, credentials, mistyped quantities and forecasts on small rows built here."""

from __future__ import annotations

import datetime as dt
import random

from keyfold.operators.profiles import profile_columns
from keyfold.operators.visits import with_visit
from keyfold.plans.audits import set_aside_mistyped
from keyfold.plans.credentials import credentials_in
from keyfold.plans.forecasts import forecast_units

START = dt.datetime(2026, 3, 2)


def test_visits_match_a_walk_through_the_events(spark):
    rng = random.Random(5)
    rows = {(user, START + dt.timedelta(seconds=rng.randrange(0, 400_000, 300))) for user in (1, 2, 3) for _ in range(200)}
    expected, last = set(), {}
    for user, at in sorted(rows):
        start, before = last.get(user, (None, None))
        start = start if before and at - before <= dt.timedelta(minutes=30) else at
        last[user] = start, at
        expected.add((user, at, start))
    extra = [(None, START), (4, None)]
    events = spark.createDataFrame([*rows, *rows, *extra], "who long, at timestamp_ntz")
    got = [tuple(r) for r in with_visit(events, "who", "at").select("who", "at", "started_at").collect()]
    assert len(got) == 2 * len(rows) and set(got) == expected


def test_profile_of_odd_columns(spark):
    rows = [(0.0, "b"), (-0.0, "a"), (float("nan"), None), (float("nan"), "é"), (None, "b")]
    df = spark.createDataFrame(rows, "`a.b` double, value string")
    got = {r.column_name: tuple(r)[2:] for r in profile_columns(df, "t").collect()}
    assert got == {"a.b": (5, 1, 2, 2, "0.0", "NaN"), "value": (5, 1, 3, 2, "a", "é")}
    assert [tuple(r)[2:] for r in profile_columns(df.where("false"), "t").collect()] == [(0, 0, 0, 0, None, None)] * 2


def test_credentials_of_a_text(spark):
    """All credentials are made up for the test."""
    one, two = "abcdefgh12345678token", "Zyxwvuts-98765_432"
    cases = {
        f"my_API_KEY' \t=  '{one}'": [one],
        f'password="{one}" : "{two}"': [one, two],
        f"secretoken='{two}' token='{two}'": [two],
        f"token = \"{one}'": [],
        f"token == '{one}' token\n= '{one}'": [],
        "token='abcdefghijklmnopqrst' secret='1234567890123456' token='short1'": [],
        "token='" + "a1" * 50_000 + "'": ["a1" * 50_000],
    }
    df = spark.createDataFrame([(t,) for t in [*cases, None]], "text string")
    assert [r[0] or [] for r in df.select(credentials_in(df.text)).collect()] == [*cases.values(), []]


def test_mistyped_quantities_are_set_aside(spark, scratch):
    quantities = [("a", q) for q in (0, 0, 0, 100, 101)] + [("b", q) for q in (3, -3, 4, -(2**31), None)] + [(None, 10**9)]
    rows = [(f"t{i}", START, product, q) for i, (product, q) in enumerate(quantities)]
    resent = [("t0", START + dt.timedelta(days=1), "a", 10**9), rows[1]]
    df = spark.createDataFrame(rows + resent, "transaction_id string, received_at timestamp_ntz, product_id string, quantity int")
    clean, suspicious = set_aside_mistyped(df, scratch)
    assert {(r.transaction_id, r.usual_size) for r in suspicious.collect()} == {("t4", 1), ("t8", 3)}
    assert sorted(map(tuple, clean.collect()), key=str) == sorted((r for r in rows if r[0] not in ("t4", "t8")), key=str)
    none, neither = set_aside_mistyped(df.where("false"), scratch + "-empty")
    assert none.count() == neither.count() == 0


def test_forecast_finds_the_weekly_pattern(spark):
    """Held-out week: sales that double at weekends are forecast within the noise."""
    rng = random.Random(3)
    mean = lambda day: 40 if day.weekday() >= 5 else 20
    days = [START + dt.timedelta(days=k) for k in range(35)]
    sold = {(p, d.date()): p * (mean(d) + rng.randint(-3, 3)) for p in (1, 2) for d in days}
    rows = [(str(p), dt.datetime.combine(d, dt.time(12)), n) for (p, d), n in sold.items()] + [("old", START - dt.timedelta(days=60), 5)]
    df = spark.createDataFrame(rows, "product_id string, purchased_at timestamp_ntz, quantity int")
    got = {(r.product_id, r.day): r.units for r in forecast_units(df, days[28].date()).collect()}
    assert len(got) == 21 and {v for (p, _), v in got.items() if p == "old"} == {0.0}
    assert all(abs(got[str(p), d.date()] / sold[p, d.date()] - 1) < 0.25 for p in (1, 2) for d in days[28:])
    assert forecast_units(df.where("false"), None).count() == 0
