import os
import tempfile

import pytest

from orderflow.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
    }
    session = build_session("local[4]", "orderflow-tests", **conf)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="orderflow-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        path = os.path.join(data_root(), "sf0.001")
    return path


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


def message_frame(spark, values, partition=0, first_offset=0, topic="food-orders"):
    """A topic DataFrame holding ``values`` at consecutive offsets of one
    partition; broker times follow the offsets one second apart."""
    import datetime

    from orderflow.schema import MESSAGE_SCHEMA

    base = datetime.datetime(2024, 1, 2, 0, 0, 0)
    rows = [
        (None, v, topic, partition, first_offset + i, base + datetime.timedelta(seconds=i))
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)
