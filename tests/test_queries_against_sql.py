"""Check that named queries return the same columns and rows as their DuckDB SQL, where defined."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallygrove.plans import (
    census,
    census_sql,
    score_log,
    score_log_sql,
    text,
    text_sql,
)
from tests.support import assert_matches_sql

pytestmark = pytest.mark.slow

# Each SQL constant is named after its query function, in uppercase.
CASES = [
    pytest.param(getattr(query_module, name.lower()), statement, id=name.lower())
    for query_module, sql_module in (
        (text, text_sql),
        (census, census_sql),
        (score_log, score_log_sql),
    )
    for name, statement in vars(sql_module).items()
    if name.isupper()
    and getattr(getattr(query_module, name.lower(), None), "__module__", None)
    == query_module.__name__
]


@pytest.fixture(scope="module")
def comparisons(request, spark, typical_dir, awkward_dir, empty_dir):
    """Run the selected comparisons concurrently, since small jobs leave most cores idle."""
    # Disable partition coalescing and auto-broadcast so small tables are planned like large ones.
    stress_session = spark.newSession()
    stress_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    stress_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    stress_session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    scenarios = {
        "typical": (spark, typical_dir),
        "awkward": (stress_session, awkward_dir),
        "empty": (spark, empty_dir),
    }

    def compare(query, statement, tables):
        session, data_dir = scenarios[tables]
        assert_matches_sql(query(session, data_dir), data_dir, statement)

    selected = [test for test in request.session.items if test.module is request.module]
    pool = ThreadPoolExecutor(6)
    yield {test.name: pool.submit(compare, **test.callspec.params) for test in selected}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "statement"), CASES)
@pytest.mark.parametrize("tables", ["typical", "awkward", "empty"])
def test_query_matches_reference_sql(request, comparisons, query, statement, tables):
    comparisons[request.node.name].result()
