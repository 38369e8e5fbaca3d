"""Grouping of overlapping or nearby time intervals into runs (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when


def with_run_start(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: int,
    output_col: str,
) -> DataFrame:
    """Add `output_col` with the start of the run that each interval belongs to.

    An interval extends its key's run if it starts at most `max_gap` after all earlier intervals
    have ended. Intervals may overlap. Each key is processed by one task, so callers should
    pre-aggregate events to at most one interval per `max_gap` of time. The rows per key are then
    bounded by the time range rather than the event volume.
    """
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = coalesce(col(start_col) - prev_max_end > max_gap, lit(True))
    with_starts = intervals.withColumn(output_col, when(is_run_start, col(start_col)))
    return with_starts.withColumn(output_col, F.max(output_col).over(window))
