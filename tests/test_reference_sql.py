"""Every job that SQL can state is compared with its reference SQL run in DuckDB."""

import pytest
from jobs import job
from oracle import assert_same

from uptake.plans.reference_sql import available, reference_sql

NAMES = available()


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf_dir, name):
    assert_same(job(name)(spark, sf_dir), sf_dir, reference_sql(name), digits=6)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    assert_same(job(name)(spark, odd_dir), odd_dir, reference_sql(name), digits=6)
