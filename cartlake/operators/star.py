"""Join dimensions to a fact table, preserving all fact rows and avoiding column name collisions."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from cartlake.functions.names import quoted
from cartlake.operators.frames import union_all
from cartlake.operators.sizing import fits_broadcast
from cartlake.operators.skew import lookup

DIMENSION_KEY = "id"


class DuplicateKeyError(ValueError):
    """Raised when a dimension has duplicate ids, which would fan out fact rows in a join."""


class ColumnMapping(NamedTuple):
    """Mappings from output column name to dimension column name."""

    added: dict[str, str]
    filled: dict[str, str]


def resolve_column_names(
    fact_columns: Sequence[str],
    dimension_columns: Sequence[str],
    suffix: str,
    fills: bool = False,
) -> ColumnMapping:
    """Resolve the output name of each dimension column. Matching is case-insensitive, as in Spark.

    Names that collide with a fact column get `suffix` appended. If `fills` is set, colliding
    columns other than the dimension key are used to fill nulls in the fact column instead.
    """
    fact_names = {name.lower(): name for name in fact_columns}
    used_names = {*fact_names, *(name.lower() for name in dimension_columns)}
    mapping = ColumnMapping({}, {})
    for name in dimension_columns:
        if name.lower() not in fact_names:
            mapping.added[name] = name
        elif fills and name.lower() != DIMENSION_KEY:
            mapping.filled[fact_names[name.lower()]] = name
        else:
            unique_name = name + suffix
            while unique_name.lower() in used_names:
                unique_name += suffix
            used_names.add(unique_name.lower())
            mapping.added[unique_name] = name
    return mapping


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    join_key: str,
    suffix: str,
    fills: bool = False,
    **join_options,
) -> DataFrame:
    """Join `facts` to `dimension` on `join_key` = id. By default, unmatched facts get nulls.

    Output columns are named by `resolve_column_names`. `join_options` are passed to `lookup`.
    """
    added, filled = resolve_column_names(
        facts.columns, dimension.columns, suffix, fills
    )
    aliases = {
        name: f"_dimension{index}" for index, name in enumerate(dimension.columns)
    }
    aliased_dimension = dimension.selectExpr(
        f"{DIMENSION_KEY} AS {quoted(join_key)}",
        *(f"{quoted(name)} AS {alias}" for name, alias in aliases.items()),
    )
    exprs = {name: quoted(name) for name in facts.columns}
    exprs |= {
        name: f"coalesce({quoted(name)}, {aliases[src]})"
        for name, src in filled.items()
    }
    exprs |= {name: aliases[src] for name, src in added.items()}
    joined = lookup(facts, aliased_dimension, join_key, **join_options)
    return joined.selectExpr(
        *(f"{expr} AS {quoted(name)}" for name, expr in exprs.items())
    )


def prune_dimension(dimension: DataFrame, facts: DataFrame, join_key: str) -> DataFrame:
    """Filter a large dimension to the rows referenced by a small fact batch, without a shuffle.

    The dimension is returned unchanged if it can be broadcast or if the fact keys cannot.
    """
    fact_keys = facts.select(col(join_key).alias(DIMENSION_KEY))
    if fits_broadcast(dimension) or not fits_broadcast(fact_keys):
        return dimension
    return dimension.join(broadcast(fact_keys), DIMENSION_KEY, "left_semi")


def _hash_rows(name: str, dimension: DataFrame) -> DataFrame:
    # Spark's hash skips nulls, so include a null indicator for each column.
    hash_args = ", ".join(
        f"{column}, {column} IS NULL" for column in map(quoted, dimension.columns)
    )
    return dimension.select(
        lit(name).alias("name"),
        col(DIMENSION_KEY).alias("key"),
        F.expr(f"xxhash64({hash_args})").alias("row_hash"),
    )


def find_duplicate_keys(dimensions: Mapping[str, DataFrame]) -> dict[str, int]:
    """Return the smallest id with conflicting rows for each dimension that has one.

    Exact duplicates are ignored, since deduplication resolves them. Row hashes are shuffled
    instead of full rows.
    """
    if not dimensions:
        return {}
    hashed = union_all(_hash_rows(name, df) for name, df in dimensions.items())
    conflict = (F.min("row_hash") != F.max("row_hash")).alias("differ")
    duplicates = (
        hashed.dropna(subset="key")
        .groupBy("name", "key")
        .agg(conflict)
        .filter("differ")
    )
    return dict(duplicates.groupBy("name").agg(F.min("key")).collect())


def require_unique_keys(dimensions: Mapping[str, DataFrame]) -> None:
    """Raise `DuplicateKeyError` if any dimension has conflicting rows for the same id."""
    errors = [
        f"{name} repeats id {key}"
        for name, key in find_duplicate_keys(dimensions).items()
    ]
    if errors:
        raise DuplicateKeyError("; ".join(sorted(errors)))
