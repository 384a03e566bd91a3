from __future__ import annotations

from collections.abc import Iterator
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from deskpulse.session import build_session, default_settings
from deskpulse.sinks.jdbc import database_address
from deskpulse.sinks.tables import Table
from tests.edge_tables import EDGE_TABLES
from tests.support import LARGE_INPUT_SETTINGS, make_source, write_unless_stopped


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session in a time zone with DST and a half-hour offset to expose time-zone-dependent results."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        # The suite runs hundreds of tiny queries, too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # Disable artifact isolation so generated code is compiled once for all tests and streams.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session", autouse=True)
def stoppable_writes() -> Iterator[None]:
    with patch.object(Table, "_write", write_unless_stopped):
        yield


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with default_settings(spark, LARGE_INPUT_SETTINGS):
        yield


@pytest.fixture(scope="session")
def edge_source(tmp_path_factory) -> str:
    return make_source(tmp_path_factory.mktemp("edge"), **EDGE_TABLES)


@pytest.fixture
def jdbc_url(spark) -> Iterator[str]:
    with database_address(spark) as url:
        yield url


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
