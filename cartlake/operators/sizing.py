"""DataFrame size estimates, and broadcast and parallelism decisions based on the session config."""

import re

from pyspark.sql import DataFrame, SparkSession

_BYTE_UNITS = ("", "k", "m", "g", "t", "p")


def _get_bytes_setting(spark: SparkSession, config_key: str) -> int:
    number, unit = re.match(
        r"\s*(-?\d+)([kmgtp]?)", spark.conf.get(config_key).lower()
    ).groups()
    return int(number) * 1024 ** _BYTE_UNITS.index(unit)


def get_split_bytes(spark: SparkSession) -> int:
    """Return the maximum input split size in bytes."""
    return _get_bytes_setting(spark, "spark.sql.files.maxPartitionBytes")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, preferring the AQE initial count if it is set."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size shown by `explain("cost")`, derived from the files without running a job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the session's broadcast threshold."""
    threshold = _get_bytes_setting(
        df.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )
    return estimate_size_bytes(df) <= threshold


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition `df` ahead of expensive work if it has too few input files to use all cores.

    Serializing a row to text costs far more than shuffling it, and a compressed file may be a
    single split. An input with a full split for every core is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = estimate_size_bytes(df) < num_cores * get_split_bytes(df.sparkSession)
    return (
        df.repartition(num_cores)
        if is_small and len(df.inputFiles()) < num_cores
        else df
    )
