"""Tests that every query expressible in SQL matches its SQL statement in rows, column names and types."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from roadledger import queries
from roadledger.statements import load_statement, statement_files
from tests.building import CLUSTER_PLAN_SETTINGS
from tests.comparing import assert_matches_sql

# Maps each dataset's fixture name to the Spark config used to query it.
SPARK_CONF_BY_DATASET = {
    "sample_dir": {},
    "awkward_dir": {
        **CLUSTER_PLAN_SETTINGS,
        "spark.sql.session.timeZone": "Pacific/Chatham",
    },
    "empty_dir": {},
}


@pytest.fixture(scope="module", params=SPARK_CONF_BY_DATASET)
def comparisons(request, spark):
    """Run all comparisons for one dataset in a thread pool, since a single small query leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    session = spark.newSession()
    for key, value in SPARK_CONF_BY_DATASET[request.param].items():
        session.conf.set(key, value)

    def compare_with_sql(name):
        assert_matches_sql(
            getattr(queries, name)(session, data_dir), data_dir, load_statement(name)
        )

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(compare_with_sql, name) for name in statement_files()}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", statement_files())
def test_query_matches_sql_statement(comparisons, name):
    comparisons[name].result()
