"""Every job that SQL can state equals its DuckDB statement over the same tables."""

from __future__ import annotations

import pytest

from pricelens.plans import estimation, landing, panel, serving
from pricelens.plans.sql import statements
from tests.sql_compare import compare

STATEMENTS = statements()
MODULES = (estimation, serving, panel, landing)


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_statement_on_sf001(spark, sf001, name):
    problems = compare(job(name)(spark, sf001), sf001, STATEMENTS[name])
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_statement_on_odd_rows(spark, odd, name):
    problems = compare(job(name)(spark, odd), odd, STATEMENTS[name])
    assert not problems, "\n".join(problems)
