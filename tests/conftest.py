import pytest

from castlake.operators import ordering
from castlake.session import build_session
from castlake.sources.warehouse import Warehouse
from tests.odd_catalogue import write_edge_case_catalogue


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    """Write a small catalogue of edge cases."""
    return write_edge_case_catalogue(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def tiny_slices(monkeypatch):
    """Lower the minimum slice size so that small inputs are split like large groups."""
    monkeypatch.setattr(ordering, "MIN_SLICE_ROWS", 2)


@pytest.fixture
def configure(spark):
    """Set Spark SQL options for the duration of one test."""
    original_options = {}

    def set_options(options):
        for key, value in options.items():
            original_options.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_options
    for key, value in original_options.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
