"""Shared fixtures for the Spark session and test data directories."""

import pytest

from shoptrail.plans.workspace import Workspace
from shoptrail.session import session_builder
from tests import odd_tables, support


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("shoptrail-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a zone far from UTC with daylight saving to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def workspace(tmp_path):
    return Workspace(str(tmp_path / "workspace"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session config for one test, then restore the original values."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def generated():
    return support.get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    return support.write_data_folder(
        tmp_path_factory.mktemp("odd"), **odd_tables.build()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    centres = odd_tables.build()["start_centres"]
    return support.write_data_folder(
        tmp_path_factory.mktemp("empty"), start_centres=centres
    )


@pytest.fixture(params=["generated", "odd"])
def data_dir(request):
    """Parametrize a test over the non-empty data directories."""
    return request.getfixturevalue(request.param)
