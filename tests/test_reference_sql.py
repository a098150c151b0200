"""Each job with reference SQL agrees with it, row for row, on the sf0.01 tables."""

from __future__ import annotations

import pytest

from compare import compare
from regmart.plans import build, checks, jobs
from regmart.plans.oracle import ORACLE_SQL


def job(name):
    for module in (jobs, checks, build):
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, sf001, name):
    ok, msg = compare(job(name)(spark, sf001), ORACLE_SQL[name], sf001)
    assert ok, msg
