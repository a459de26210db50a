"""Every job that has reference SQL returns the same rows as that SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from frames import assert_same_rows, duck
from firmlens.plans import catalog
from firmlens.plans.reference_sql import all_sql

SQL = all_sql()


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, sf_dir, con, name):
    df = catalog.JOBS[name](spark, sf_dir)
    assert_same_rows(df, con, SQL[name])


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    df = catalog.JOBS[name](spark, odd_dir)
    assert_same_rows(df, duck(odd_dir), SQL[name])
