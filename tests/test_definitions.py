"""Test that every job with a SQL definition returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ardoise.catalog import JOBS
from ardoise.definitions import list_definition_names
from ardoise.session import clone_session
from ardoise.settings import HUGE_TABLE_BYTES
from tests.support import STRESS_CONF, assert_matches_sql_definition, session_with

DEFINED_JOBS = [name for name in JOBS if name in list_definition_names()]


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, hostile_dir):
    """Run the selected comparisons concurrently, as one job leaves cores idle on small tables."""
    stress_session = session_with(spark, STRESS_CONF | {HUGE_TABLE_BYTES: "0"})
    inputs = {
        "sample": (spark, data_root / "sf0.01"),
        "hostile": (stress_session, hostile_dir),
    }

    def compare(tables, name):
        session, data_dir = inputs[tables]
        assert_matches_sql_definition(
            JOBS[name](clone_session(session), str(data_dir)), name, data_dir
        )

    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        item.name: pool.submit(compare, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", DEFINED_JOBS)
@pytest.mark.parametrize("tables", ["sample", "hostile"])
def test_job_matches_sql_definition(request, comparisons, tables, name):
    comparisons[request.node.name].result()
