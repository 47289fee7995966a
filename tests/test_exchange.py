"""Text files that read back exactly, and typed loading with a quarantine."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.functions.columns import parse_typed
from keyfold.plans.exchange import exchange_table
from keyfold.sources.delimited import apply_schema
from keyfold.sources.exchange import parse_exchange

SCHEMA = T.StructType(
    [
        T.StructField("key", T.LongType(), nullable=False),
        T.StructField("text", T.StringType()),
        T.StructField("number", T.DoubleType()),
        T.StructField("price", T.DecimalType(12, 2)),
        T.StructField("day", T.DateType()),
        T.StructField("at", T.TimestampNTZType()),
        T.StructField("sure", T.BooleanType()),
        T.StructField("small", T.FloatType()),
    ]
)


def test_round_trip_is_exact(spark, scratch):
    texts = ["", None, "\\N", "\\", "\\\\t", "\t", "a\tb\nc\r\n", "\\t\\\\\t\\", '"quoted"', "  é 😀 ", "\ufeff", "\\n\n\\\n"]
    numbers = [0.1, -0.0, float("inf"), float("-inf"), 5e-324, 1.7976931348623157e308, 1 / 3, None, 1e21, 123456789.12345679]
    rows = [
        (2**63 - 1 - i, text, numbers[i % len(numbers)], Decimal("-1234567890.05"), dt.date(1, 2, 3), dt.datetime(2026, 3, 29, 2, 30, 0, i + 1), i % 2 == 0, 0.1)
        for i, text in enumerate(texts)
    ]
    rows += [(-(2**63), None, None, None, None, None, None, None)] * 2
    table = spark.createDataFrame(rows, SCHEMA)
    back, bad = exchange_table(table, SCHEMA, scratch)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, table.collect()))
    assert [f.dataType for f in back.schema] == [f.dataType for f in SCHEMA]
    assert bad.isEmpty()
    nan = spark.createDataFrame([(1, float("nan"))], "key long, number double").select("key", *[F.lit(None).cast(f.dataType).alias(f.name) if f.name != "number" else "number" for f in SCHEMA[1:]])
    assert repr(exchange_table(nan, SCHEMA, f"{scratch}-nan")[0].first().number) == "nan"
    assert exchange_table(table.where("false"), SCHEMA, f"{scratch}-none")[0].collect() == []


def test_broken_lines_name_the_field(spark):
    good = "1\tx\t1.5\t2.50\t2026-01-02\t2026-01-02 03:04:05\ttrue\t1"
    lines = {
        good: None,
        good.replace("1\tx", "\\N\tx"): "key",
        good.replace("1\tx", "9223372036854775808\tx"): "key",
        good.replace("2.50", "2.505"): "price",
        good.replace("2.50", "99999999999.00"): "price",
        good.replace("2026-01-02\t", "2026-02-30\t"): "day",
        good.replace("03:04:05", "25:04:05"): "at",
        good.replace("true", "yes"): "sure",
        good.replace("1.5", ""): "number",
        "1\tx": None,
    }
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file string, line_no long, line string")
    found = parse_exchange(df, SCHEMA).orderBy("line_no").collect()
    assert [r.field for r in found] == list(lines.values())
    assert [r.reason is None for r in found] == [True] + [False] * 9


def test_delimited_lines_take_any_declared_type(spark):
    schema = T.StructType([SCHEMA["key"], SCHEMA["price"], T.StructField("day", T.DateType(), nullable=False), SCHEMA["at"], SCHEMA["sure"]])
    lines = [" 12 ,1.5,2026-01-31,2026-01-31T01:02:03.5,TRUE", "1,1,2026-1-31,x,true", "1,1,2026-01-31,2026-01-31 01:02:03,1"]
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file string, line_no long, line string")
    rows, bad = apply_schema(df, ",", schema)
    assert [tuple(r)[2:] for r in rows.collect()] == [(12, Decimal("1.50"), dt.date(2026, 1, 31), dt.datetime(2026, 1, 31, 1, 2, 3, 500000), True)]
    assert [(r.field, r.reason) for r in bad.orderBy("line_no").collect()] == [("day", "day: not a date"), ("sure", "sure: not a boolean")]
    assert not rows.schema["day"].nullable
    with pytest.raises(ValueError, match="binary"):
        parse_typed("key", "binary")
