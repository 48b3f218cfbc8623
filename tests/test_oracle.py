"""Each job with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from clickmart import jobs
from clickmart.oracle import oracle_queries
from tests.compare import compare

QUERIES = oracle_queries()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_reference_sql(spark, data_root, name):
    root = f"{data_root}/sf0.01"
    compare(getattr(jobs, name)(spark, root), QUERIES[name], root)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, name):
    root = f"{data_root}/odd"
    import os

    if not os.path.exists(f"{root}/raw_event.parquet"):
        pytest.skip("no odd tables")
    compare(getattr(jobs, name)(spark, root), QUERIES[name], root)
