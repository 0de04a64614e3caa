"""Each job with reference SQL returns exactly the rows that SQL states.

The SQL runs in DuckDB over the same Parquet tables; the comparison ignores
row order and allows float noise in the last digits.
"""

from __future__ import annotations

import pytest

from opstally.plans import explore_jobs, finance_jobs, inventory_jobs, modelling_jobs
from opstally.plans.reference_sql import load_reference_sql
from tests.oracle import assert_same_rows

JOB_MODULES = [inventory_jobs, finance_jobs, explore_jobs, modelling_jobs]
SQL = load_reference_sql()


def job_for(name):
    for module in JOB_MODULES:
        fn = getattr(module, f"{name}_job", None)
        if fn is not None:
            return fn
    return None


COMPARED = sorted(n for n in SQL if job_for(n) is not None)


@pytest.mark.parametrize("name", COMPARED)
def test_matches_reference_sql(spark, sf001, name):
    assert_same_rows(job_for(name)(spark, sf001), sf001, SQL[name])


@pytest.mark.parametrize("name", COMPARED)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    assert_same_rows(job_for(name)(spark, odd_dir), odd_dir, SQL[name])
