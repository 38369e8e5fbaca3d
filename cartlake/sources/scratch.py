"""Intermediate tables in the shared folder that the cluster names in `spark.checkpoint.dir`.

They outlive any executor, so a lost one costs a reread rather than the whole lineage.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from cartlake.sources.files import resolve_hadoop_path

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cartlake-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a directory, deleted when the enclosing `scratch_scope` or the application exits."""
    path = f"{get_checkpoint_dir(spark)}/cartlake-{purpose}-{uuid.uuid4().hex}"
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    scope = _scope.get()
    if scope is None:
        file_system.deleteOnExit(hadoop_path)
    else:
        scope.callback(file_system.delete, hadoop_path, True)
    return path


def resolve_output_dir(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return `<output_dir>/<name>`, or a new scratch directory if `output_dir` is not set.

    Using a subdirectory lets jobs share an `output_dir` without overwriting its other contents.
    """
    return f"{output_dir}/{name}" if output_dir else scratch_folder(spark, name)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete scratch directories created in the block. Required for long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def store(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with `rows` as Parquet and return a DataFrame that reads from it."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table to compute them once and truncate their lineage.

    Unlike a checkpoint, the Parquet table supports column pruning and has accurate size statistics,
    which downstream joins use to decide whether to broadcast it.
    """
    return store(rows, f"{scratch_folder(rows.sparkSession, 'step')}/rows")


@contextmanager
def cached_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Lazily persist `rows` on executor-local disk and unpersist them when the block exits.

    For DataFrames with a short lineage, this avoids the extra write pass of `materialize`.
    """
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()
