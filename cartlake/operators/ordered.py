"""Running aggregates over ordered groups, including groups far too large for one task.

A window function processes each group in a single task, so it is applied directly only to
non-skewed groups. Skewed groups are range-partitioned into evenly sized slices. The same window is
evaluated within each slice, and the result is combined with a one-row summary of each other slice.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    isnull,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from cartlake.functions.names import ColumnOrName, as_column
from cartlake.operators.skew import find_skewed_buckets, key_bucket
from cartlake.sources.scratch import materialize

SLICE = "_slice"
POSITION = "_position"
_GROUP = "_group"


@dataclass(frozen=True)
class RunningAggregate:
    """A window aggregate over an ordered group that can be computed slice by slice.

    `over` evaluates it over a window. `summarize` reduces a slice to a partial aggregate, which
    represents it in the same window across slices. `combine` merges the within-slice and
    cross-slice results.
    """

    value: Column
    over: Callable[[str, WindowSpec], Column]
    summarize: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _position_if_present(name: str) -> Column:
    return when(col(name).isNotNull(), col(POSITION))


def last_before(value_col: ColumnOrName) -> RunningAggregate:
    """Return an aggregate for the last non-null value in the group's preceding rows."""
    return RunningAggregate(
        as_column(value_col),
        lambda name, window: last(name, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        lambda name: max_by(name, _position_if_present(name)),
        coalesce,
    )


def first_after(value_col: ColumnOrName) -> RunningAggregate:
    """Return an aggregate for the first non-null value in the group's following rows."""
    return RunningAggregate(
        as_column(value_col),
        lambda name, window: expr(f"lead({name}) IGNORE NULLS").over(window),
        lambda name: min_by(name, _position_if_present(name)),
        coalesce,
    )


def sum_before(value_col: ColumnOrName) -> RunningAggregate:
    """Return an aggregate for the sum over the group's preceding rows, or 0 if there are none."""
    return RunningAggregate(
        as_column(value_col),
        lambda name, window: coalesce(
            F.sum(name).over(_preceding_frame(window)), lit(0)
        ),
        F.sum,
        operator.add,
    )


def group_sum(value_col: ColumnOrName) -> RunningAggregate:
    """Return an aggregate for the sum over all rows of the group."""
    return RunningAggregate(
        as_column(value_col),
        lambda name, window: F.sum(name).over(_unbounded_frame(window)),
        F.sum,
        lambda slice_total, group_total: group_total,
    )


def sort_into_slices(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition and sort `df`, adding the partition id `SLICE` and an increasing `POSITION`.

    Positions are consecutive within a slice. The result is materialized because partition
    boundaries vary between range shuffles, and all consumers must see the same ones.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_cols = {
        SLICE: spark_partition_id(),
        POSITION: monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(position_cols))


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    *steps: Mapping[str, RunningAggregate],
    census: DataFrame | None = None,
) -> DataFrame:
    """Add each step's running aggregates as columns. Later steps may use earlier steps' columns.

    `order_by` should be unique within a group, as tied rows cannot be split across slices. If
    `keys` is empty, all rows form one group. If given, `census` is used for skew detection: it can
    be any DataFrame that has the same keys as `df` but is cheaper to scan.
    """
    if not keys:
        return _scan_slices(df.withColumn(_GROUP, lit(0)), order_by, steps)
    census = df if census is None else census
    skewed_buckets = find_skewed_buckets(census, keys)
    if not skewed_buckets:
        return _scan_whole_groups(df, keys, order_by, steps)
    is_skewed = key_bucket(census.sparkSession, keys).isin(*skewed_buckets)
    skewed_result = _scan_slices(
        df.filter(is_skewed).withColumn(_GROUP, struct(*keys)),
        [*keys, *order_by],
        steps,
    )
    return _scan_whole_groups(df.filter(~is_skewed), keys, order_by, steps).unionByName(
        skewed_result
    )


def _input_columns(step: Mapping[str, RunningAggregate]) -> dict[str, Column]:
    return {name: aggregate.value for name, aggregate in step.items()}


def _window_columns(
    step: Mapping[str, RunningAggregate], window: WindowSpec
) -> dict[str, Column]:
    return {name: aggregate.over(name, window) for name, aggregate in step.items()}


def _scan_whole_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    steps: Sequence[Mapping[str, RunningAggregate]],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    for step in steps:
        df = df.withColumns(_input_columns(step)).withColumns(
            _window_columns(step, window)
        )
    return df


def _aggregate_other_slices(
    df: DataFrame, step: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Compute the cross-slice aggregates (`_others`) for each slice of a multi-slice group.

    Only a slice's first and last groups can cross its boundaries, so the result has at most two
    rows per slice.
    """
    summaries = df.groupBy(_GROUP, SLICE).agg(
        *(aggregate.summarize(name).alias(name) for name, aggregate in step.items())
    )
    cross_slice_window = Window.partitionBy(_GROUP).orderBy(SLICE)
    spans_slices = count("*").over(_unbounded_frame(cross_slice_window)) > 1
    cross_slice_aggs = summaries.withColumns(
        _window_columns(step, cross_slice_window) | {"_is_cut": spans_slices}
    ).filter("_is_cut")
    return cross_slice_aggs.select(_GROUP, SLICE, struct(*step).alias("_others"))


def _scan_slices(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    steps: Sequence[Mapping[str, RunningAggregate]],
) -> DataFrame:
    df = sort_into_slices(df, order_by)
    num_slices = len(df.inputFiles()) or 1
    slice_window = Window.partitionBy(_GROUP, SLICE).orderBy(POSITION)
    for step in steps:
        df = df.withColumns(_input_columns(step))
        cross_slice_aggs = _aggregate_other_slices(df, step)
        if step is steps[0]:
            # Use one partition per slice. Hash partitioning would put several in some partitions.
            df = df.repartitionById(num_slices, SLICE)
        combined_cols = {
            name: when(isnull("_others"), col(name)).otherwise(
                aggregate.combine(col(name), col("_others")[name])
            )
            for name, aggregate in step.items()
        }
        df = (
            df.withColumns(_window_columns(step, slice_window))
            .join(broadcast(cross_slice_aggs), [_GROUP, SLICE], "left")
            .withColumns(combined_cols)
            .drop("_others")
        )
    return df.drop(_GROUP, SLICE, POSITION)
