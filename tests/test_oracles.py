"""Every table query against its DuckDB statement, on sf0.01 and on the odd-rows tables."""

from __future__ import annotations

import importlib

import pytest
from helpers import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark

MODULES = [
    "keyfold.plans.purchase_joins",
    "keyfold.plans.purchase_stats",
    "keyfold.plans.product_reports",
    "keyfold.plans.rankings",
    "keyfold.plans.readings",
    "keyfold.plans.lines",
    "keyfold.plans.jobs",
    "keyfold.plans.quality",
    "keyfold.plans.buyers",
    "keyfold.plans.rollups",
    "keyfold.plans.exchange",
    "keyfold.plans.audits",
    "keyfold.plans.forecasts",
    "keyfold.plans.visits",
    "keyfold.plans.credentials",
]


def _cases():
    out = []
    for name in MODULES:
        mod = importlib.import_module(name)
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and attr.isupper():
                fn = attr[: -len("_SQL")].lower()
                if callable(getattr(mod, fn, None)):
                    out.append((name, fn, attr))
    return out


CASES = _cases()


def test_every_query_module_has_cases():
    assert len(CASES) >= 55


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    folder = data_dir(request.param)
    return folder, duck(folder)


@pytest.mark.parametrize("module,fn,sql", CASES, ids=[c[1] for c in CASES])
def test_query_matches_reference_sql(spark, tables, module, fn, sql):
    folder, con = tables
    mod = importlib.import_module(module)
    got = rows_of_spark(getattr(mod, fn)(spark, folder))
    assert_same_rows(got, rows_of_duck(con, getattr(mod, sql)))
