"""Reading text files with line numbers, and writing lines back, as exact round trips."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from keyfold.sources.text import read_lines, scan_text, write_formatted, write_lines

# File contents made up for the test: a byte-order mark, carriage returns, empty lines,
# a missing final newline and separators only.
FILES = {
    "a/one.tsv": "﻿t1\tp1\tu1\r\nt2\tp2\tu2\n\n\t\t\nlast\n",
    "a/b/two.tsv": "x\ny\nno newline at end",
    "three.tsv": "\n",
    "four.tsv": "﻿only line",
}


def _expected():
    out = set()
    for name, text in FILES.items():
        lines = text.split("\n")
        if text.endswith("\n"):
            lines = lines[:-1]
        for i, line in enumerate(lines):
            out.add((name, i + 1, line))
    return out


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _write_files(root: str) -> None:
    for name, text in FILES.items():
        path = os.path.join(_local(root), name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(text.encode("utf-8"))


def test_scan_text_keeps_lines_exactly(spark, scratch):
    _write_files(scratch)
    got = scan_text(spark, scratch, relative_to=scratch)
    assert {(r["file"], r["line_no"], r["line"]) for r in got.collect()} == _expected()


def test_line_numbers_survive_many_splits(spark, scratch):
    _write_files(scratch)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        got = scan_text(spark, scratch, relative_to=scratch)
        assert {(r["file"], r["line_no"], r["line"]) for r in got.collect()} == _expected()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_glob_equals_union_of_files_and_partition_cap(spark, scratch):
    _write_files(scratch)
    whole = scan_text(spark, f"{scratch}/a/*", relative_to=scratch)
    parts = scan_text(spark, f"{scratch}/a/one.tsv", relative_to=scratch).unionByName(
        scan_text(spark, f"{scratch}/a/b/two.tsv", relative_to=scratch)
    )
    assert sorted(whole.collect()) == sorted(parts.collect())
    capped = scan_text(spark, scratch, max_partitions=2, relative_to=scratch)
    assert capped.rdd.getNumPartitions() <= 2
    assert capped.count() == len(_expected())


def test_write_lines_round_trip(spark, scratch):
    rows = spark.createDataFrame([(i, f"{i}--item {i}\r") for i in range(50)], "n int, line string")
    write_lines(rows, "line", f"{scratch}/out", order_by=[F.asc("n")])
    back = read_lines(spark, f"{scratch}/out")
    assert sorted(r["line"] for r in back.collect()) == sorted(r["line"] for r in rows.collect())


def test_write_formatted(spark, scratch):
    rows = spark.createDataFrame([(12, "ash"), (None, "gum")], "total bigint, key string")
    write_formatted(rows, "%s--%s", ["total", "key"], f"{scratch}/fmt", order_by=[F.asc("key")])
    assert sorted(r["line"] for r in read_lines(spark, f"{scratch}/fmt").collect()) == ["12--ash", "null--gum"]


def test_compressed_files_and_names_with_spaces(spark, tmp_path):
    import gzip

    from keyfold.sources.text import scan_text

    folder = tmp_path / "x y"
    folder.mkdir()
    for name, text in {"a b.csv.gz": "k,1\n", "large+1.csv.gz": "k,1\n" * 5000}.items():
        with gzip.open(folder / name, "wb") as file:
            file.write(text.encode())
    rows = scan_text(spark, str(tmp_path), relative_to=str(tmp_path)).where("line_no = 1").collect()
    assert {(r.file, r.line) for r in rows} == {("x y/a b.csv.gz", "k,1"), ("x y/large+1.csv.gz", "k,1")}
