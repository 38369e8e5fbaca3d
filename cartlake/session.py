"""SparkSession factory with the library's default configuration.

Every job also runs in a caller-provided session: no result depends on the session time zone or
on any config set here.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One delivery or micro-batch generates more classes than the default codegen cache holds (100),
    # so every batch would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds jars to its session, and an isolated class loader slows every compilation.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, it is taken from spark-submit."""
    builder = SparkSession.builder.appName("cartlake").config(
        map=DEFAULT_SPARK_CONF | dict(extra_conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
