"""Each query with reference SQL returns the same rows as DuckDB on that SQL."""

import pytest

from chronicle.plans import runs
from chronicle.plans.sql import available, reference_sql
from tests.compare import assert_same_rows, duckdb_result


NAMES = [n for n in available() if hasattr(runs, n)]


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, sf001, name):
    got = getattr(runs, name)(spark, sf001).toPandas()
    want = duckdb_result(reference_sql(name), sf001)
    assert_same_rows(got, want)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    got = getattr(runs, name)(spark, odd_dir).toPandas()
    want = duckdb_result(reference_sql(name), odd_dir)
    assert_same_rows(got, want)
