"""Null counting and removal of null-heavy columns."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, count_if, expr, isnull

from cartlake.functions.names import quoted
from cartlake.operators.frames import literal_rows, union_all
from cartlake.operators.idsets import bitmap_word_index, bitmap_cardinality
from cartlake.sources.scratch import materialize

# A column is dropped when at least this percentage of its values is null.
NULL_LIMIT_PCT = 70
_FLAGS_PER_MASK = 32


class NullScope(NamedTuple):
    """A DataFrame and the columns to count nulls in.

    If `once_per` is set, rows with the same value in that integer column are duplicates and are
    counted once.
    """

    rows: DataFrame
    columns: Sequence[str]
    once_per: str | None = None


def _encode_null_flags(
    scope_index: int, scope: NullScope, mask_cols: Sequence[str]
) -> DataFrame:
    """Encode each row as one null bit per column, to keep the shuffle small even for wide rows."""
    flag_exprs = {mask_col: ["0L"] for mask_col in mask_cols}
    for col_index, name in enumerate(scope.columns):
        mask_index, bit_offset = divmod(col_index, _FLAGS_PER_MASK)
        flag_exprs[mask_cols[mask_index]].append(
            f"shiftleft(bigint({quoted(name)} IS NULL), {bit_offset})"
        )
    return scope.rows.selectExpr(
        f"{scope_index} AS scope",
        f"bigint({quoted(scope.once_per) if scope.once_per else 'NULL'}) AS id",
        *(
            f"{' | '.join(exprs)} AS {mask_col}"
            for mask_col, exprs in flag_exprs.items()
        ),
    )


def _aggregate_null_counts(scopes: Sequence[NullScope]) -> DataFrame:
    """Return the index (`scope`), `n_rows` and per-column `nulls` of each non-empty scope."""
    max_columns = max(len(scope.columns) for scope in scopes)
    mask_cols = [
        f"mask{mask_index}" for mask_index in range(max_columns // _FLAGS_PER_MASK + 1)
    ]
    null_flags = union_all(
        _encode_null_flags(scope_index, scope, mask_cols)
        for scope_index, scope in enumerate(scopes)
    )
    row_count = bitmap_cardinality("id") + count_if(isnull("id"))
    pattern_counts = null_flags.groupBy(
        "scope", *mask_cols, bitmap_word_index("id")
    ).agg(row_count.alias("weight"))
    sums_sql = ", ".join(
        f"sum(weight * bit_get({mask_cols[col_index // _FLAGS_PER_MASK]}, {col_index % _FLAGS_PER_MASK}))"
        for col_index in range(max_columns)
    )
    return pattern_counts.groupBy("scope").agg(
        F.sum("weight").alias("n_rows"), expr(f"array({sums_sql}) AS nulls")
    )


def count_nulls(scopes: Mapping[str, NullScope]) -> DataFrame:
    """Compute `n_rows` and `n_nulls` for each `table` and `column_name` in a single pass."""
    totals = _aggregate_null_counts(list(scopes.values()))
    column_metadata = literal_rows(
        totals.sparkSession,
        (
            {
                "scope": scope_index,
                "table": table,
                "place": col_index,
                "column_name": name,
            }
            for scope_index, (table, scope) in enumerate(scopes.items())
            for col_index, name in enumerate(scope.columns)
        ),
        "scope int, table string, place int, column_name string",
    )
    # Safe to broadcast: the totals have one row per table.
    return column_metadata.join(broadcast(totals), "scope", "left").selectExpr(
        "table",
        "column_name",
        "nvl(n_rows, 0L) AS n_rows",
        "nvl(nulls[place], 0L) AS n_nulls",
    )


def is_null_heavy(
    n_nulls: Column | int, n_rows: Column | int, threshold_pct: float = NULL_LIMIT_PCT
) -> Column | bool:
    """Return whether the null percentage is at least `threshold_pct`. False for zero rows."""
    return (n_rows > 0) & (n_nulls * 100 >= n_rows * threshold_pct)


def drop_null_heavy(
    scopes: Mapping[str, NullScope], threshold_pct: float = NULL_LIMIT_PCT
) -> dict[str, DataFrame]:
    """Drop each table's in-scope columns that are at least `threshold_pct` percent null.

    Columns outside the scope are always retained, so downstream steps can rely on them.
    """
    pruned_tables = {table: scope.rows for table, scope in scopes.items()}
    for scope_index, n_rows, null_counts in _aggregate_null_counts(
        list(scopes.values())
    ).collect():
        table = list(scopes)[scope_index]
        column_null_counts = zip(scopes[table].columns, null_counts)
        null_heavy_cols = [
            name
            for name, n_nulls in column_null_counts
            if is_null_heavy(n_nulls, n_rows, threshold_pct)
        ]
        pruned_tables[table] = pruned_tables[table].drop(*null_heavy_cols)
    return pruned_tables


def materialize_without_null_heavy(
    df: DataFrame, columns: Sequence[str], threshold_pct: float = NULL_LIMIT_PCT
) -> DataFrame:
    """Like `materialize` followed by `drop_null_heavy`, but count the nulls during the write.

    Spark records each write task's observed metrics once, even if the task is retried.
    """
    observation = Observation()
    null_count_exprs = [
        count_if(isnull(quoted(name))).alias(f"nulls_{name}") for name in columns
    ]
    materialized = materialize(
        df.observe(observation, count("*").alias("n_rows"), *null_count_exprs)
    )
    metrics = observation.get
    null_heavy_cols = [
        c
        for c in columns
        if is_null_heavy(metrics[f"nulls_{c}"], metrics["n_rows"], threshold_pct)
    ]
    return materialized.drop(*null_heavy_cols)
