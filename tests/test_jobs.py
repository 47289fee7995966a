"""Whole text jobs run on files given by path: results, quarantine and written lines.

All file contents are made up for the tests, including the malformed lines.
"""

from __future__ import annotations

import glob
import os

from keyfold.plans import jobs

SCORE_FILES = {
    "scores/a.csv": "id,name,score\n1,ash,9\n2,birch,7\n3,cedar,9\nbad line\n4,elm, 12 \n",
    "scores/b.csv": "﻿5,fir,7,extra\n6,gum,x\n7,holly,12\n",
}
USER_FILES = {"users/u.tsv": "userId\tlocation\nu1\tnorth\nu2\tsouth\nu1\twest\n"}
TXN_FILES = {
    "txns/t.tsv": "transactionId\tproductId\tuserId\tquantity\tprice\n"
    "t1\tp1\tu1\t1\t2.0\nt2\tp1\tu2\t1\t2.0\nt3\tp2\tu9\t1\t2.0\nt4\tp2\n"
}
SERIES_FILES = {"series/s.csv": "x,3,30\ny,2,5\nx,1,10\nx,10,7\ny,1,8\nx,3,31\nx,,1\n"}


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _write(root: str, files: dict) -> None:
    for name, text in files.items():
        path = os.path.join(_local(root), name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as f:
            f.write(text)


def _lines_in_order(folder: str) -> list[str]:
    out = []
    for part in sorted(glob.glob(os.path.join(_local(folder), "part-*"))):
        with open(part, encoding="utf-8") as f:
            out.extend(f.read().splitlines())
    return out


def test_top_scores_job_on_files(spark, scratch):
    _write(scratch, SCORE_FILES)
    out = f"{scratch}/out"
    got = jobs.run_top_scores_distinct(spark, f"{scratch}/scores/*.csv", out, n=2)
    assert [(r["score"], r["name"]) for r in got.collect()] == [(9, "cedar"), (12, "holly")]
    assert _lines_in_order(f"{out}/lines") == ["9---cedar", "12---holly"]
    bad = spark.read.parquet(f"{out}/quarantine")
    assert sorted(r["line"] for r in bad.collect()) == ["6,gum,x", "bad line", "id,name,score"]


def test_grouped_scores_job_keeps_line_order(spark, scratch):
    _write(scratch, SCORE_FILES)
    out = f"{scratch}/out"
    got = jobs.run_top_score_groups(spark, f"{scratch}/scores", out, n=2)
    rows = {r["score"]: (r["n_lines"], r["fields"]) for r in got.collect()}
    assert rows[12] == (2, ["4", "elm", " 12 ", "7", "holly", "12"])
    assert rows[9] == (2, ["1", "ash", "9", "3", "cedar", "9"])
    assert _lines_in_order(f"{out}/lines")[0].startswith("12 \t ")


def test_product_location_sets_job_on_files(spark, scratch):
    _write(scratch, {**USER_FILES, **TXN_FILES})
    out = f"{scratch}/out"
    got = jobs.run_product_location_sets(spark, f"{scratch}/txns", f"{scratch}/users", out)
    assert {r["product_id"]: r["locations"] for r in got.collect()} == {
        "p1": ["south", "west"],
        "p2": ["unknown"],
    }
    assert _lines_in_order(f"{out}/lines") == ["p1, [south, west]", "p2, [unknown]"]
    quarantined = spark.read.parquet(f"{out}/quarantine_transactions")
    assert sorted(r["reason"] for r in quarantined.collect()) == ["fewer than 3 fields", "header line"]


def test_series_job_on_files(spark, scratch):
    _write(scratch, SERIES_FILES)
    out = f"{scratch}/out"
    got = jobs.run_series_secondary_sort(spark, f"{scratch}/series/s.csv", out)
    points = {r["name"]: [tuple(p) for p in r["points"]] for r in got.collect()}
    assert points == {"x": [(1, 10), (3, 31), (10, 7)], "y": [(1, 8), (2, 5)]}
    written = _lines_in_order(f"{out}/lines")
    assert sorted(written) == sorted(["x,1,10", "x,3,31", "x,10,7", "y,1,8", "y,2,5"])
    x_lines = [line for line in written if line.startswith("x,")]
    assert x_lines == ["x,1,10", "x,3,31", "x,10,7"]


def test_command_line_runs_a_job(spark, scratch):
    from keyfold.cli import main

    _write(scratch, SCORE_FILES)
    out = f"{scratch}/cli"
    main(["top-scores-distinct", "--input", f"{scratch}/scores", "--output", out])
    assert _lines_in_order(f"{out}/lines")[-1] == "12---holly"


def test_jobs_accept_input_without_good_lines(spark, scratch):
    _write(scratch, {"scores/empty.csv": "id,name,score\n"})
    got = jobs.run_top_scores_distinct(spark, f"{scratch}/scores", f"{scratch}/out")
    assert got.count() == 0
    assert spark.read.parquet(f"{scratch}/out/quarantine").count() == 1
