"""Laws of the clean purchase table and the strict parsing modes."""

from __future__ import annotations

import pytest
from helpers import data_dir, norm
from keyfold.plans.common import PURCHASE_COLUMNS, purchases
from keyfold.plans.purchase_stats import write_deduplicated


def _rows(df):
    return sorted(norm(tuple(r)) for r in df.select(*PURCHASE_COLUMNS).collect())


def test_clean_table_is_stable_under_reruns(spark, scratch):
    source = purchases(spark, data_dir("sf0.01")).select(*PURCHASE_COLUMNS)
    first = write_deduplicated(source, f"{scratch}/one")
    again = write_deduplicated(first, f"{scratch}/two")
    assert _rows(first) == _rows(again)
    seen = write_deduplicated(source.unionByName(first), f"{scratch}/three")
    assert _rows(first) == _rows(seen)
    assert first.count() == first.select("transaction_id").distinct().count()
    in_place = write_deduplicated(spark.read.parquet(f"{scratch}/one"), f"{scratch}/one")
    assert _rows(in_place) == _rows(seen)
