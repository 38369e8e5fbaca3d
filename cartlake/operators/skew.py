"""Skew-aware joins that distribute hot keys across many tasks."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    explode,
    lit,
    map_from_arrays,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from cartlake.functions.names import ColumnOrName, as_column, quoted
from cartlake.operators.sizing import fits_broadcast, get_shuffle_partitions

# Session config: groups with at most this many rows are never worth splitting.
HOT_ROWS_SETTING = "spark.cartlake.hotGroupRows"
DEFAULT_HOT_ROWS = 50_000
# Session config: target average number of wide rows per shuffle task.
WIDE_ROWS_SETTING = "spark.cartlake.wideRowsPerTask"
DEFAULT_WIDE_ROWS = 100_000

MIN_KEY_BUCKETS = 8192
# A bucket must exceed this multiple of the mean bucket size to count as skewed.
SKEW_FACTOR = 4
SALT = "_salt"


def _bucket_count(spark: SparkSession) -> int:
    """Return the bucket count: at least one per task, so keys that fill several tasks stand out."""
    return max(MIN_KEY_BUCKETS, get_shuffle_partitions(spark))


def key_bucket(spark: SparkSession, keys: Sequence[str]) -> Column:
    """Return the hash bucket of a row's key. Null keys are bucketed like any other value."""
    return pmod(xxhash64(*keys), lit(_bucket_count(spark))).cast("int")


class KeyHistogram:
    """Row counts per hash bucket for several key sets, computed lazily in one pass.

    Counting buckets rather than keys reads only the key columns, and both the shuffle and the
    result have at most one row per key set, bucket and task, regardless of key cardinality.

    Set `wide` if the rows to be joined have dozens of columns, so that few fit in a task's memory.
    """

    def __init__(
        self,
        rows: DataFrame,
        key_sets: Iterable[Sequence[str]] = (),
        wide: bool = False,
    ):
        self.rows = rows
        self.wide = wide
        self._expected = iter(key_sets)
        self._sizes: dict[tuple[str, ...], dict[int, int]] = {}

    def sizes(self, keys: Sequence[str]) -> dict[int, int]:
        """Return row counts per bucket for `keys`. The first call also counts all `key_sets`."""
        if tuple(keys) not in self._sizes:
            key_sets = list(dict.fromkeys(map(tuple, [keys, *self._expected])))
            buckets = array(
                *(key_bucket(self.rows.sparkSession, key_set) for key_set in key_sets)
            )
            counts = (
                self.rows.select(posexplode(buckets))
                .groupBy("pos", "col")
                .count()
                .collect()
            )
            for index, key_set in enumerate(key_sets):
                self._sizes[key_set] = {
                    bucket: size for pos, bucket, size in counts if pos == index
                }
        return self._sizes[tuple(keys)]

    def tasks(self) -> int | None:
        """Return the number of shuffle partitions the rows need, or None to let Spark choose.

        Spark sizes partitions by session config and compressed bytes, but a task buffers its rows
        uncompressed, once per sort and aggregation. Wide rows are therefore partitioned by row
        count, so a larger table gets more partitions rather than larger ones.
        """
        if not self.wide:
            return None
        spark = self.rows.sparkSession
        cached_sizes = next(iter(self._sizes.values()), None)
        total_rows = (
            self.rows.count() if cached_sizes is None else sum(cached_sizes.values())
        )
        num_partitions = math.ceil(
            total_rows / int(spark.conf.get(WIDE_ROWS_SETTING, str(DEFAULT_WIDE_ROWS)))
        )
        return (
            max(num_partitions, spark.sparkContext.defaultParallelism)
            if num_partitions > 1
            else None
        )


def _as_histogram(rows: DataFrame | KeyHistogram) -> KeyHistogram:
    return rows if isinstance(rows, KeyHistogram) else KeyHistogram(rows)


def find_skewed_buckets(
    rows: DataFrame | KeyHistogram, keys: Sequence[str]
) -> dict[int, int]:
    """Map each skewed key bucket to the number of tasks it needs, largest bucket first."""
    histogram = _as_histogram(rows)
    spark = histogram.rows.sparkSession
    bucket_sizes = histogram.sizes(keys)
    total_rows = sum(bucket_sizes.values())
    hot_key_threshold = int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))
    rows_per_task = max(
        hot_key_threshold,
        total_rows / (4 * (histogram.tasks() or get_shuffle_partitions(spark))),
    )
    skew_threshold = max(rows_per_task, SKEW_FACTOR * total_rows / _bucket_count(spark))
    skewed_buckets = sorted(
        (bucket for bucket in bucket_sizes if bucket_sizes[bucket] > skew_threshold),
        key=bucket_sizes.get,
    )
    return {
        bucket: math.ceil(bucket_sizes[bucket] / rows_per_task)
        for bucket in reversed(skewed_buckets)
    }


def _row_salt(columns: Sequence[str], num_salts: Column) -> Column:
    """Return a salt in [0, `num_salts`), hashed from the row so task retries are deterministic."""
    salt = pmod(xxhash64(*map(quoted, columns)), num_salts).cast("int")
    return when(num_salts > 1, salt).otherwise(0)


def _explode_salts(num_salts: Column) -> Column:
    return explode(sequence(lit(0), num_salts.cast("int") - 1))


def _salt_join_inputs(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    census: DataFrame | KeyHistogram,
    salt_source_cols: list[str],
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both join inputs and the join keys, adding `SALT` to each if any key is skewed."""
    skewed_buckets = find_skewed_buckets(census, keys)
    if not skewed_buckets:
        return rows, table, keys
    if any(rows.schema[key].dataType != table.schema[key].dataType for key in keys):
        raise TypeError(f"{keys} must have the same types on both sides to hash alike")
    bucket = key_bucket(rows.sparkSession, keys)
    tasks_by_bucket = map_from_arrays(
        lit(list(skewed_buckets)), lit(list(skewed_buckets.values()))
    )
    num_salts = when(bucket.isin(*skewed_buckets), tasks_by_bucket[bucket]).otherwise(1)
    salted = rows.withColumn(SALT, _row_salt(salt_source_cols, num_salts))
    return salted, table.withColumn(SALT, _explode_salts(num_salts)), [*keys, SALT]


def _repartition_if_needed(
    rows: DataFrame, census: KeyHistogram, keys: Sequence[str]
) -> DataFrame:
    """Repartition by `keys` before a join or aggregation if `census.tasks()` specifies a count."""
    num_partitions = census.tasks()
    return (
        rows.repartition(num_partitions, *map(quoted, keys)) if num_partitions else rows
    )


def _deduplicate(
    rows: DataFrame, census: KeyHistogram, keys: Sequence[str], once_per: str
) -> DataFrame:
    """Deduplicate rows, using a single shuffle by `keys` unless `once_per` is itself skewed."""
    if find_skewed_buckets(census, [once_per]):
        return _repartition_if_needed(rows.distinct(), census, keys)
    return (
        _repartition_if_needed(rows, census, keys)
        if census.tasks()
        else rows.repartition(*keys)
    ).distinct()


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    census: DataFrame | KeyHistogram | None = None,
    once_per: str | None = None,
) -> DataFrame:
    """Join `rows`, whose join key may be skewed, to a lookup `table` with few rows per key.

    A table within the broadcast threshold is broadcast. Otherwise rows with skewed keys, including
    null, are salted and the matching lookup rows are replicated for every salt. If given, `census`
    is used for skew detection: it can be any DataFrame that has the same keys as `rows` but is
    cheaper to scan. `how` is 'left', 'inner', 'left_semi' or 'left_anti'.

    If `once_per` is set, rows with the same value in that column are assumed to be exact duplicates
    and only one is kept. Deduplication reuses the join's shuffle to avoid a second one, unless a
    row has too many duplicates for one task.
    """
    keys = [on] if isinstance(on, str) else list(on)
    census = _as_histogram(rows if census is None else census)
    if fits_broadcast(table):
        if once_per and census.tasks():
            rows = _deduplicate(rows, census, [once_per], once_per)
        elif once_per:
            rows = rows.distinct()
        return rows.join(broadcast(table), keys, how)
    rows, table, keys = _salt_join_inputs(
        rows, table, keys, census, [once_per] if once_per else rows.columns
    )
    rows = (
        _deduplicate(rows, census, keys, once_per)
        if once_per
        else _repartition_if_needed(rows, census, keys)
    )
    return rows.join(table, keys, how).drop(SALT)


def skew_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames whose keys may be skewed on either or both sides.

    Each side's skewed keys are salted and the matching rows on the other side are replicated, so a
    key skewed on both sides is split across a grid of tasks. Both inputs are scanned twice and
    should be cheap to read.
    """
    keys = list(on)
    salted_left, salted_right, _ = _salt_join_inputs(
        left, right, keys, left, left.columns
    )
    salted_left, salted_right = (
        side.withColumnRenamed(SALT, "_down") for side in (salted_left, salted_right)
    )
    salted_right, salted_left, _ = _salt_join_inputs(
        salted_right, salted_left, keys, right, right.columns
    )
    salt_cols = [
        salt_col for salt_col in ("_down", SALT) if salt_col in salted_left.columns
    ]
    return salted_left.join(salted_right, [*keys, *salt_cols]).drop(*salt_cols)


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_count_col: ColumnOrName,
    right_count_col: ColumnOrName,
    tile_rows: int = 1000,
) -> DataFrame:
    """Perform a many-to-many inner join for keys that have many rows on both sides.

    Both inputs must carry `left_count_col` and `right_count_col`, the key's row count on each side.
    A key's matches are split into tiles of about `tile_rows` by `tile_rows`, which are distributed
    across tasks. The partition count is set explicitly because Spark would derive it from the small
    input rather than the large output.
    """
    num_left_salts = ceil(as_column(left_count_col) / tile_rows)
    num_right_salts = ceil(as_column(right_count_col) / tile_rows)
    left = left.withColumn("_down", _row_salt(left.columns, num_left_salts))
    right = right.withColumn("_across", _row_salt(right.columns, num_right_salts))
    tile_keys = [*on, "_down", "_across"]
    num_partitions = get_shuffle_partitions(left.sparkSession)
    left = left.withColumn("_across", _explode_salts(num_right_salts)).repartition(
        num_partitions, *tile_keys
    )
    right = right.withColumn("_down", _explode_salts(num_left_salts)).repartition(
        num_partitions, *tile_keys
    )
    return left.join(right.hint("merge"), tile_keys).drop("_down", "_across")
