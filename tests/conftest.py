import os
from pathlib import Path

import pytest

from loanloom.operators.slices import WHOLE_GROUP_SETTING
from loanloom.session import get_session
from loanloom.sources.store import TableStore
from tests.helpers import write_extracts
from tests.hostile import write_fuzzed_extracts


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_values = {}

    def set_conf(name: str, value) -> None:
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def tiny_slices(configure):
    """Lower the skew threshold so that any group of more than a few rows is sliced."""
    configure(WHOLE_GROUP_SETTING, 4)


@pytest.fixture(params=["whole", "sliced"])
def either_way(request):
    """Run a test both with and without group slicing."""
    if request.param == "sliced":
        request.getfixturevalue("tiny_slices")


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(spark, tmp_path_factory) -> str:
    return write_fuzzed_extracts(tmp_path_factory.mktemp("hostile"), seed=1)


@pytest.fixture(params=["sample", "hostile"])
def any_dir(request) -> str:
    """Run a test on the sample extracts, and on the fuzzed extracts with large groups sliced."""
    if request.param == "hostile":
        request.getfixturevalue("tiny_slices")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def extracts(spark, tmp_path_factory):
    """Return a function that writes rows given as dicts to a new extracts directory."""
    return lambda **tables: write_extracts(
        tmp_path_factory.mktemp("extracts"), **tables
    )


@pytest.fixture
def stored(spark, store):
    """Return a function that reads a table from the test's store through a new `TableStore`."""
    return lambda table: TableStore(spark, store.root).read(table)
