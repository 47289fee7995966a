"""Column helpers and delimited scans on lines made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from keyfold.functions import format_fields, format_list, parse_number, split_fields
from keyfold.sources import Field, scan_csv, scan_tsv


def test_split_fields_drops_trailing_empty_fields(spark):
    rows = [("a,b,,",), ("",), (",,,",), ("a,,b",), ("x,\r",)]
    df = spark.createDataFrame(rows, "line string")
    got = [r[0] for r in df.select(split_fields("line", ",")).collect()]
    assert got == [["a", "b"], [], [], ["a", "", "b"], ["x", "\r"]]
    assert [r[0] for r in df.select(split_fields("line", ",", 1)).collect()] == ["b", None, None, "", "\r"]


def test_parse_number_modes(spark):
    df = spark.createDataFrame([(" 12 ",), ("-0",), ("1e3",), ("2147483648",), (None,)], "t string")
    assert [r[0] for r in df.select(parse_number("t")).collect()] == [12, 0, None, None, None]
    doubles = [r[0] for r in df.select(parse_number("t", "double")).collect()]
    assert doubles == [12.0, -0.0, 1000.0, 2147483648.0, None]
    with pytest.raises(Exception, match="not a 32-bit integer"):
        df.select(parse_number("t", "int", on_error="fail")).collect()


def test_format_fields(spark):
    df = spark.createDataFrame([(12, "ash", ["a", "b"]), (None, "gum", [])], "total bigint, key string, xs array<string>")
    got = [r[0] for r in df.select(format_fields("%s--%s \t %s", "total", "key", format_list("xs"))).collect()]
    assert got == ["12--ash \t a,b", "null--gum \t "]


def test_scan_csv_and_tsv(spark, scratch):
    root = scratch[len("file:"):] if scratch.startswith("file:") else scratch
    os.makedirs(root, exist_ok=True)
    # Made-up score and user lines.
    with open(os.path.join(root, "s.csv"), "w") as f:
        f.write("1,ash,9\n2,birch, 7 ,extra\n")
    with open(os.path.join(root, "u.tsv"), "w") as f:
        f.write("u1\tnorth\nu2\t south\n")
    scores = scan_csv(spark, f"{scratch}/s.csv", [Field(0, "id"), Field(1, "name"), Field(2, "score", "int")])
    assert [(r["id"], r["score"]) for r in scores.orderBy("line_no").collect()] == [("1", 9), ("2", 7)]
    users = scan_tsv(spark, f"{scratch}/u.tsv", [Field(0, "user_id"), Field(1, "location")])
    assert [r["location"] for r in users.orderBy("line_no").collect()] == ["north", " south"]
    with open(os.path.join(root, "bad.csv"), "w") as f:
        f.write("1,ash,nine\n")
    with pytest.raises(Exception, match="bad line"):
        scan_csv(spark, f"{scratch}/bad.csv", [Field(2, "score", "int")]).collect()
    dropped = scan_csv(spark, f"{scratch}/bad.csv", [Field(2, "score", "int")], on_error="drop")
    assert dropped.count() == 0
    assert dropped.where(F.col("score").isNull()).count() == 0
