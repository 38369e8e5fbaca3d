"""Ranking operators: top-N, top-N per group and global row numbering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc_nulls_last,
    row_number,
)

from cartlake.functions.names import ColumnOrName
from cartlake.operators.ordered import POSITION, SLICE, sort_into_slices
from cartlake.sources.scratch import materialize

# Rows to fetch per requested row when the input may contain duplicates.
_OVERFETCH_FACTOR = 20


def descending_order(metric: ColumnOrName, *tiebreakers: ColumnOrName) -> list[Column]:
    """Return a sort order of `metric` descending, then `tiebreakers` ascending, all nulls last."""
    return [desc_nulls_last(metric), *map(asc_nulls_last, tiebreakers)]


def top_rows(df: DataFrame, order_by: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return the top `n` rows with their `rank`. A per-partition top-N avoids a full sort."""
    rank = row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(n).withColumn("rank", rank)


def top_distinct_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Like `top_rows`, but deduplicate the rows and materialize the result.

    Overfetching the top rows needs no shuffle and nearly always yields enough distinct ones. The
    whole table is deduplicated only as a fallback when it does not.
    """
    candidates = df.orderBy(*order_by).limit(n * _OVERFETCH_FACTOR)
    top_df = materialize(top_rows(candidates.distinct(), order_by, n))
    return (
        top_df
        if top_df.count() == n
        else materialize(top_rows(df.distinct(), order_by, n))
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the top `n` rows of each group with their `rank`.

    Spark applies the limit in every task before the shuffle (`WindowGroupLimit`), so even a skewed
    group shuffles at most `n` rows per task.
    """
    ranked = df.withColumn(
        "rank", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col("rank") <= n).withColumn(
        "rank", col("rank").cast("bigint")
    )


def with_rank(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str = "rank"
) -> DataFrame:
    """Add consecutive row numbers starting at 1, using a distributed sort."""
    sorted_df = sort_into_slices(df, order_by)
    slice_stats = sorted_df.groupBy(SLICE).agg(
        count("*").alias("size"), F.max(POSITION).alias("last")
    )
    # One row per shuffle partition, which bounds both this window and the broadcast.
    last_rank = F.sum("size").over(Window.orderBy(SLICE))
    offsets = slice_stats.select(SLICE, (last_rank - col("last")).alias("_offset"))
    with_offsets = sorted_df.join(broadcast(offsets), SLICE)
    return with_offsets.select(
        *df.columns, (col(POSITION) + col("_offset")).alias(output_col)
    )
