"""Utilities for limiting the disk and CPU usage of long query plans."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    flatten,
    floor,
    inline,
    lit,
    sort_array,
    struct,
)

from cartlake.sources.files import resolve_hadoop_path
from cartlake.sources.scratch import materialize, scratch_folder, scratch_scope, store

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SLOTS_PER_CHUNK = 4096


@contextmanager
def with_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value for queries run inside the block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def _eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files when each query finishes instead of waiting for garbage collection."""
    return with_setting(spark, _SHUFFLE_CLEANUP, "true")


def stored_search(search: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame function to eagerly store its result and delete intermediate files."""

    @wraps(search)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        output_dir = scratch_folder(spark, "findings")
        with scratch_scope(), _eager_shuffle_cleanup(spark):
            return store(search(df, *args, **kwargs), f"{output_dir}/rows")

    return wrapper


def run_stages(docs: DataFrame, stages: Iterable[Stage], data_dir: str) -> DataFrame:
    """Run the stages in order, each reading the previous stage's Parquet output.

    A stage's output is deleted once the next stage completes, so at most two exist at a time.
    """
    spark, previous_dir = docs.sparkSession, None
    for stage in stages:
        stage_dir = scratch_folder(spark, "stage")
        with scratch_scope(), _eager_shuffle_cleanup(spark):
            docs = store(stage(spark, docs, data_dir), f"{stage_dir}/rows")
        if previous_dir:
            file_system, path = resolve_hadoop_path(spark, previous_dir)
            file_system.delete(path, True)
        previous_dir = stage_dir
    return docs


def settled(df: DataFrame) -> DataFrame:
    """Add an optimizer barrier that blocks predicate pushdown without changing the rows.

    A pushed-down filter inlines every expression it depends on. For arrays derived from other
    arrays, this re-evaluates those expressions once per element.
    """
    return df.select(inline(array(struct("*"))))


def build_lookup_array(values: DataFrame, slots: int) -> Column:
    """Build a lookup array of length `slots` from `(slot, value)` rows.

    Missing slots default to zero. The array is sent to tasks as a scalar subquery, so per-word
    lookups need no explode, join and re-aggregation. Access it through `with_lookup_column`.
    """
    zero = lit(0).cast(values.schema["value"].dataType)
    all_slots = values.sparkSession.range(slots).toDF("slot")
    filled = all_slots.join(values, "slot", "left").withColumn(
        "value", coalesce("value", zero)
    )
    ordered_values = sort_array(collect_list(struct("slot", "value")))["value"]
    chunk_id = floor(col("slot") / _SLOTS_PER_CHUNK)
    chunks = filled.groupBy(chunk_id).agg(ordered_values).toDF("slot", "value")
    return materialize(chunks.agg(flatten(ordered_values).alias("values"))).scalar()


def with_lookup_column(
    df: DataFrame, lookup_array: Column, name: str, compute: Callable[[Column], Column]
) -> DataFrame:
    """Add column `name` by applying `compute` to an array from `build_lookup_array`.

    `compute` must reference the array only once. Spark allows a subquery inside a lambda only
    through a column. Between two optimizer barriers, that column is inlined into its single use;
    otherwise the array could be copied into every row.
    """
    with_array = settled(df).withColumn("_table", lookup_array)
    return settled(with_array.select(*df.columns, compute(col("_table")).alias(name)))
