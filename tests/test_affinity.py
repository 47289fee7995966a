"""Shared owners, scores by rank, trailing windows and exact percentiles against plain Python."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from keyfold.operators import affinity
from keyfold.operators.affinity import top_companions
from keyfold.operators.aggregates import exact_percentiles
from keyfold.operators.ranking import score_edges, score_of
from keyfold.operators.series import trailing_average


def plain_companions(pairs: set[tuple[str, str]], n: int) -> list[tuple]:
    owners = defaultdict(set)
    for owner, item in pairs:
        owners[item].add(owner)
    out = []
    for item, own in owners.items():
        shared = {other: len(own & held) for other, held in owners.items() if other != item and own & held}
        overlap = {other: Fraction(k, len(own | owners[other])) for other, k in shared.items()}
        for rank, other in enumerate(sorted(shared, key=lambda o: (-overlap[o], o))[:n], 1):
            out.append((item, rank, other, shared[other], float(overlap[other])))
    return sorted(out)


@pytest.mark.parametrize("wide", [0, 3, 10])
def test_companions_match_all_pairs(spark, monkeypatch, wide):
    """Owners described by bits, owners cut into parts and small owners all count the same."""
    monkeypatch.setattr(affinity, "WIDE_OWNERS", wide)
    monkeypatch.setattr(affinity, "WIDE_ITEMS", 20)
    monkeypatch.setattr(affinity, "PART_ITEMS", 15)
    draw = random.Random(wide)
    items = [f"p{i:03}" for i in range(150)]
    rows = [(f"u{i}", draw.choice(items[:100])) for i in range(120) for _ in range(draw.randint(1, 4))]
    rows += [(f"wide{i}", item) for i in range(6) for item in draw.sample(items, 25 * (i + 1) - 5)]
    table = spark.createDataFrame([*rows, *rows[:50], (None, "p001"), ("u1", None)], "owner string, item string")
    found = sorted(tuple(r) for r in top_companions(table, "owner", "item", 4).collect())
    assert found == plain_companions(set(rows), 4)
    assert top_companions(table.where("false"), "owner", "item").collect() == []


def test_pairs_travel_as_lists(spark):
    """An owner's items move as one row each, not as one row for every pair of them."""
    held = spark.range(40).select(F.lit("u").alias("owner"), affinity.known(F.col("id"), F.col("id") + 1, F.lit(0)).alias("known"))
    met = affinity.met_items(held).collect()
    assert len(met) == 39 and sorted(len(row.others) for row in met) == list(range(1, 40))


@pytest.mark.parametrize("values", [[5], [1, 1, 1, 2], [3] * 50 + [4], list(range(103)), [7, 7, 8, 9, 9, 9, 10, 11]])
def test_scores_match_ranks(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(3)
    found = Counter(tuple(r) for r in df.select("v", score_of("v", score_edges(df, "v", 5))).collect())
    assert found == Counter((v, 1 + 5 * sum(o < v for o in values) // len(values)) for v in values)


def test_trailing_average_across_slices(spark):
    draw = random.Random(2)
    ends = [-(2**31), 2**31 - 1]
    points = {t: draw.randint(-9, 9) for t in [*draw.sample(range(-400, 400), 300), *ends]}
    df = spark.createDataFrame([("s", t, v) for t, v in points.items()], "name string, tick int, reading int")
    found = {r.tick: (r.reading, r.n_points, r.average) for r in trailing_average(df, "name", "tick", "reading", 10, 3).collect()}
    assert len(found) == len(points)
    for tick, value in points.items():
        window = [v for t, v in points.items() if tick - 10 < t <= tick]
        assert found[tick] == (value, len(window), pytest.approx(sum(window) / len(window)))


def test_percentiles_are_values_of_the_group(spark):
    groups = {"a": [5], "b": [1, 2], "c": [9] * 99 + [100], "d": list(range(1000))}
    df = spark.createDataFrame([(k, v) for k, vs in groups.items() for v in [*vs, None]], "k string, v long")
    found = {r.k: tuple(r)[1:] for r in exact_percentiles(df, ["k"], "v", {"mid": 50, "high": 99}).collect()}
    assert found == {"a": (1, 5, 5), "b": (2, 1, 2), "c": (100, 9, 9), "d": (1000, 499, 989)}
