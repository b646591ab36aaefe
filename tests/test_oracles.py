"""Jobs whose result SQL can state, compared with DuckDB over the same tables."""

import os

import pytest

from freightlens import jobs
from freightlens.sql import oracle_queries

from oracle import diff, run_sql, spark_rows

ORACLES = oracle_queries()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    problem = diff(spark_rows(getattr(jobs, name)(spark, data_dir)), run_sql(ORACLES[name], data_dir))
    assert problem is None, problem
