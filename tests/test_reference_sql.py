"""Every query that has reference SQL returns exactly what the SQL returns."""

from __future__ import annotations

import pytest

from marketlake.plans import filings, landing, news, research, runs, stocks
from marketlake.plans.reference_sql import reference_sql

from helpers import duck, spark_rows, sql_rows

PLAN_MODULES = (filings, stocks, news, landing, runs, research)


def query_fn(name):
    for mod in PLAN_MODULES:
        fn = getattr(mod, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_query_matches_reference_sql(spark, request, name, which):
    base = request.getfixturevalue(which)
    df = query_fn(name)(spark, base)
    got = spark_rows(df)
    want = sql_rows(duck(base), SQL[name], df.columns)
    assert got == want
