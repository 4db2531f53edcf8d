import os
from pathlib import Path

import pytest

from matchform.scaling.groups import GROUP_ROWS_SETTING
from matchform.session import build_session
from tests import awkward_tables
from tests.helpers import UNSCALABLE_PLAN_PATTERN, Dataset


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.ui.retainedExecutions": "100000",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data(data_root, tmp_path_factory) -> Dataset:
    """The smallest sample tables, with edge-case rows added to each."""
    data_dir = tmp_path_factory.mktemp("tables")
    awkward_tables.write(data_root / "sf0.001", data_dir)
    return Dataset(data_dir)


@pytest.fixture(scope="session")
def larger_data(data_root) -> Dataset:
    """Sample tables with enough matches to evaluate a model."""
    return Dataset(data_root / "sf0.01")


@pytest.fixture
def crowded(spark):
    """Lower the group size threshold so all but the smallest groups count as oversized."""
    spark.conf.set(GROUP_ROWS_SETTING, "8")
    yield
    spark.conf.unset(GROUP_ROWS_SETTING)


@pytest.fixture(autouse=True)
def only_scalable_plans(request):
    """Fail any test during which Spark ran an unscalable plan, including intermediate queries."""
    if "spark" not in request.fixturenames:
        yield
        return
    session = request.getfixturevalue("spark")._jsparkSession
    status_store = session.sharedState().statusStore()

    def get_execution_count() -> int:
        session.sparkContext().listenerBus().waitUntilEmpty()
        return status_store.executionsCount()

    initial_count = get_execution_count()
    yield
    executions = status_store.executionsList(
        initial_count, max(get_execution_count() - initial_count, 1)
    )
    for index in range(executions.size()):
        assert not UNSCALABLE_PLAN_PATTERN.findall(
            executions.apply(index).physicalPlanDescription()
        )
