"""Shared fixtures for Spark sessions and test data directories."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from cartlake.session import build_session
from tests.awkward_shop import generate_edge_case_tables
from tests.support import make_constrained_session, write_shop

# The event log is only needed for task metrics, and these events would account for most of its size.
UNLOGGED_EVENTS = (
    "SparkListenerJobStart",
    "SparkListenerStageSubmitted",
    "SparkListenerStageCompleted",
    "SparkListenerTaskStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a local session with a large UTC offset to expose time zone dependencies."""
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.eventLog.compress": "false",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.enabled": "true",
        "spark.eventLog.excludedPatterns": ",".join(UNLOGGED_EVENTS),
        "spark.eventLog.includeTaskMetricsAccumulators": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.shuffle.partitions": "4",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def cramped(spark) -> SparkSession:
    """Return a constrained session that forces small inputs through the large-table code paths."""
    return make_constrained_session(spark)


@pytest.fixture(params=["roomy", "cramped"])
def any_spark(request, spark) -> SparkSession:
    """Parametrize a test over the small-table and large-table code paths."""
    return make_constrained_session(spark) if request.param == "cramped" else spark


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write the edge-case shop dataset and return its directory."""
    return write_shop(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())
