"""General-purpose DataFrame helpers."""

import json
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, inline, lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, dfs)


def with_suffix(df: DataFrame, suffix: str, keep: Iterable[str] = ()) -> DataFrame:
    """Append `suffix` to every column name not in `keep`, to disambiguate a self-join."""
    keep = set(keep)
    return df.toDF(*(name if name in keep else name + suffix for name in df.columns))


def within_range(df: DataFrame, column: str) -> Column:
    """Return a predicate that `column` is between its minimum and maximum in `df`.

    The bounds are collected eagerly because Parquet predicate pushdown works with literals but not
    with subqueries.
    """
    min_value, max_value = df.agg(F.min(column), F.max(column)).first()
    return col(column).between(lit(min_value), lit(max_value))


def literal_rows(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Build a small metadata DataFrame. Unlike `createDataFrame`, this needs no Python workers."""
    parsed = from_json(lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return literal_rows(spark, [], schema).limit(0)
