import inspect
import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from ardoise.session import build_session
from ardoise.settings import BLOCK_ROWS, HUGE_TABLE_BYTES
from tests.hostile import write_adversarial_tables
from tests.shop import Shop
from tests.support import STRESS_CONF, session_with


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.driver.memory": "8g",
        # Tests run many code paths only briefly, so the optimizing JIT compiler is not worth its cost.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained(spark):
    """A session that forces small tables through the code paths large ones take on a cluster."""
    return session_with(spark, STRESS_CONF)


@pytest.fixture(scope="session")
def huge(spark):
    """A session that treats every table as huge, which forces multi-level block grouping."""
    return session_with(spark, {BLOCK_ROWS: "2", HUGE_TABLE_BYTES: "0"})


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def hostile_dir(spark, tmp_path_factory):
    """A directory with a small, adversarial version of every input table."""
    return write_adversarial_tables(tmp_path_factory.mktemp("hostile"), seed=1)


@pytest.fixture
def shop(spark, tmp_path):
    return Shop(spark, tmp_path)


def _get_concurrent_test_params(item) -> dict | None:
    """Return a test's parameters if it only needs a shop and can run concurrently, else None."""
    params = item.callspec.params if hasattr(item, "callspec") else {}
    fixtures = inspect.signature(item.function).parameters.keys() - params.keys()
    needs_only_shop = {"shop"} <= fixtures <= {"shop", "spark", "tmp_path"}
    return params if needs_only_shop and not item.get_closest_marker("alone") else None


@pytest.fixture(scope="session")
def shop_runs(request, spark, tmp_path_factory):
    """Run the eligible ``shop`` tests concurrently and return their futures.

    On tiny tables, a single job would leave cores idle.
    """

    def run_test(item, tmp_dir):
        test_args = {"spark": spark, "tmp_path": tmp_dir, "shop": Shop(spark, tmp_dir)}
        test_args |= _get_concurrent_test_params(item)
        item.function(
            *(test_args[name] for name in inspect.signature(item.function).parameters)
        )

    concurrent_tests = [
        item
        for item in request.session.items
        if _get_concurrent_test_params(item) is not None
    ]
    with ThreadPoolExecutor(5) as pool:
        return {
            item: pool.submit(run_test, item, tmp_path_factory.mktemp("shop"))
            for item in concurrent_tests
        }


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    if _get_concurrent_test_params(pyfuncitem) is None:
        return None
    pyfuncitem.funcargs["request"].getfixturevalue("shop_runs")[pyfuncitem].result()
    return True
