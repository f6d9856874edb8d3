"""Shared fixtures. ``TEST_DATA_DIR`` is the sample data folder, ``TEST_SCALE`` the scale factor."""

import os

import numpy as np
import pytest

from grantcast.session import build_session
from tests.support import Tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Use a non-UTC zone, since results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables(spark):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    scale = os.environ.get("TEST_SCALE", "sf0.001")
    return Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture
def own_tables(spark, tmp_path):
    """Provide an empty input table folder for the test to populate."""
    return Tables(spark, str(tmp_path / "tables"))


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing so that small tables shuffle into many partitions, like large ones."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def random():
    return np.random.default_rng(7)
