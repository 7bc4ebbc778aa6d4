"""Every query with a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from recoverykit.plans.reference_sql import ORACLE_SQL
from recoverykit.reports import report
from tests.compare import assert_same

NAMES = sorted(ORACLE_SQL)


@pytest.mark.parametrize("name", NAMES)
def test_matches_statement_sf001(spark, sf001, name):
    assert_same(report(name)(spark, sf001), sf001, ORACLE_SQL[name])


@pytest.mark.parametrize("name", NAMES)
def test_matches_statement_odd(spark, odd, name):
    assert_same(report(name)(spark, odd), odd, ORACLE_SQL[name])
