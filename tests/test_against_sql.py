"""Tests that every job with reference SQL matches it on realistic, edge-case and empty datasets."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from flagfall.catalog import discover_queries, load_query_sql
from tests.compare import assert_matches_sql

QUERIES_WITH_SQL = {
    name: query for name, query in discover_queries().items() if load_query_sql(query)
}
DATA_DIR_FIXTURES = ("sample_dir", "awkward_dir", "empty_dir")


@pytest.fixture(scope="module")
def sessions(spark) -> dict[str, SparkSession]:
    """Create one session per dataset so that concurrent jobs do not share temporary views."""
    return {folder: spark.newSession() for folder in DATA_DIR_FIXTURES}


@pytest.fixture(scope="module", params=list(QUERIES_WITH_SQL))
def comparisons(request, sessions) -> dict[str, Future]:
    """Compare a job with its SQL on each dataset. Batch jobs run concurrently, since each leaves most cores idle."""
    query = QUERIES_WITH_SQL[request.param]

    def compare(session: SparkSession, data_dir: str) -> None:
        assert_matches_sql(query(session, data_dir), data_dir, load_query_sql(query))

    with ThreadPoolExecutor(
        1 if request.param.startswith("stream_") else len(DATA_DIR_FIXTURES)
    ) as pool:
        return {
            folder: pool.submit(
                compare, sessions[folder], request.getfixturevalue(folder)
            )
            for folder in DATA_DIR_FIXTURES
        }


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_job_matches_reference_sql(comparisons, folder):
    comparisons[folder].result()
