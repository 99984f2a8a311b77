"""Shared fixtures for the Spark session and test datasets."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from ratinglab.session import build_session, session_settings
from ratinglab.sources.tables import TableStore
from tests.made_up import build_edge_case_tables, write_tables
from tests.support import NO_BROADCAST_CONF, recording_writer, get_sample_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    # Allow one task retry, and use a time zone far from UTC to expose time zone dependencies.
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "6g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(session.range(0)), "write", property(recording_writer))
        yield session
    session.stop()


@pytest.fixture(params=["broadcast", "shuffle"])
def join_strategy(request, spark) -> Iterator[str]:
    """Run a test with broadcast joins enabled, then disabled to simulate large tables."""
    with session_settings(
        spark, NO_BROADCAST_CONF if request.param == "shuffle" else {}
    ):
        yield request.param


@pytest.fixture(scope="session")
def sample(spark) -> TableStore:
    return TableStore(spark, get_sample_data_dir("sf0.001"))


@pytest.fixture(scope="session")
def larger_sample(spark) -> TableStore:
    return TableStore(spark, get_sample_data_dir("sf0.01"))


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory) -> TableStore:
    return TableStore(
        spark, write_tables(build_edge_case_tables(), tmp_path_factory.mktemp("odd"))
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> TableStore:
    return TableStore(spark, write_tables({}, tmp_path_factory.mktemp("empty")))


@pytest.fixture(params=["sample", "odd"])
def tables(request) -> TableStore:
    return request.getfixturevalue(request.param)
