"""Exact quantiles for groups of any size.

Spark's `percentile` holds all of a group's values in one task's memory. This module ranks the
values instead and keeps only the two on either side of each quantile's position.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, lit, when

from cartlake.operators.ordered import group_sum, scan_groups, sum_before


def _interpolate_quantile(value_col: str, probability: float) -> Column:
    position = (col("n") - 1) * probability
    lower = F.max(when(col("_before") == floor(position), col(value_col)))
    upper = F.max(when(col("_before") == ceil(position), col(value_col)))
    weight = position - floor(position)
    return when(lower == upper, lower).otherwise(lower * (1 - weight) + upper * weight)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    row_id_col: str,
    quantiles: Mapping[str, float],
    census: DataFrame | None = None,
) -> DataFrame:
    """Return each group's row count `n` and the named quantiles of the non-null `value_col`.

    Quantile p is linearly interpolated at position p * (n - 1) of the sorted values. `row_id_col`
    is only a tiebreaker that lets long runs of equal values be split across tasks. For `census`,
    see `scan_groups`.
    """
    rank_aggregates = {"_before": sum_before(lit(1)), "n": group_sum(lit(1))}
    ranked = scan_groups(
        df.select(*keys, value_col, row_id_col),
        keys,
        [value_col, row_id_col],
        rank_aggregates,
        census=census,
    )
    return ranked.groupBy(*keys, "n").agg(
        *(
            _interpolate_quantile(value_col, probability).alias(name)
            for name, probability in quantiles.items()
        )
    )
