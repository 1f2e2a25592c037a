"""Each shipped SQL statement against its Spark query, over the sf0.001 and sf0.01
tables and the small tables with NULLs, repeated rows and repeated keys.

The SQL states a query's result independently of the DataFrame code, so the
two agreeing row for row is a check on both.
"""

from __future__ import annotations

import pytest

from stowkpi.plans import boards, contact, helpdesk, receivables, revenue, sales, transcripts
from stowkpi.plans.reference_sql import reference_sql
from stowkpi.sources.tables import SCHEMAS

from .compare import diff, duck_connection, duck_rows, spark_rows

PLAN_MODULES = [boards, receivables, revenue, sales, contact, helpdesk, transcripts]
ALIASES = {"map_roster": "map_roster_run"}


def plan_function(name: str):
    attr = ALIASES.get(name, name)
    for module in PLAN_MODULES:
        if hasattr(module, attr):
            return getattr(module, attr)
    raise KeyError(name)


STATEMENTS = reference_sql()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_sql(spark, sf01, name):
    con = duck_connection(sf01, SCHEMAS)
    expected = duck_rows(con, STATEMENTS[name])
    got = spark_rows(plan_function(name)(spark, sf01))
    assert got == expected, diff(got, expected)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_sql_on_odd_rows(spark, odd, name):
    con = duck_connection(odd, SCHEMAS)
    expected = duck_rows(con, STATEMENTS[name])
    got = spark_rows(plan_function(name)(spark, odd))
    assert got == expected, diff(got, expected)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_sql_on_smallest_tables(spark, sf001, name):
    con = duck_connection(sf001, SCHEMAS)
    expected = duck_rows(con, STATEMENTS[name])
    got = spark_rows(plan_function(name)(spark, sf001))
    assert got == expected, diff(got, expected)
