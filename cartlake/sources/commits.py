"""Parquet tables with named, atomic commits.

A commit is a plain Parquet directory that becomes visible only once its marker file exists. A
failed job therefore leaves no partial commit, and replaying a delivery or micro-batch is
idempotent. A table supports only one writer at a time.
"""

from collections.abc import Callable, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.types import IntegerType, IntegralType, StructField, StructType

from cartlake.functions.names import quoted
from cartlake.operators.frames import empty_frame, union_all, within_range
from cartlake.operators.idsets import exclude_ids, bitmap_word_index
from cartlake.operators.sieve import (
    BLOOM_FILTER_BITS,
    flag_bloom_matches,
    split_by_bloom_filter,
)
from cartlake.operators.sizing import fits_broadcast
from cartlake.operators.skew import KeyHistogram, lookup
from cartlake.sources.files import count_entries, exists, list_names, write_marker
from cartlake.sources.scratch import materialize, scratch_scope, store

TOMBSTONE_COLUMN = "removed"
# Maximum 64-bit words in a broadcast bitmap of changed ids; matches the Bloom filter's size limit.
MAX_ID_WORDS = BLOOM_FILTER_BITS // 64


class Commit(NamedTuple):
    """A commit's sequence number, kind ('full' or 'part') and name."""

    number: int
    kind: str
    name: str


class AppendTable:
    """A table that accumulates the rows of its commits.

    If `schema` is given, reading before the first commit returns an empty DataFrame.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        self.spark = spark
        self.path = path
        self._schema = StructType.fromDDL(schema) if schema else None
        markers = (name.split("-", 2) for name in list_names(spark, f"{path}/_commits"))
        self._commits = [
            Commit(int(number), kind, name) for number, kind, name in markers
        ]

    def append(self, name: str, build_df: Callable[[], DataFrame]) -> None:
        """Commit the rows returned by `build_df`. No-op if commit `name` already exists."""
        self._commit(name, "part", build_df)

    def replace(self, name: str, build_df: Callable[[], DataFrame]) -> None:
        """Like `append`, but commit a full snapshot that supersedes all earlier rows."""
        self._commit(name, "full", build_df)

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self._commits)

    def has_commit(self, name: str) -> bool:
        """Return whether a commit with this name exists."""
        return any(commit.name == name for commit in self._commits)

    @property
    def columns(self) -> list[str]:
        """The names of the stored columns."""
        return self._stored_schema().names

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        return self._scan(self._live()).drop("commit")

    def read_commit(self, name: str) -> DataFrame:
        """Return the rows written by commit `name`."""
        commits = [commit for commit in self._commits if commit.name == name]
        if not commits:
            raise FileNotFoundError(f"{self.path} has no commit named {name}")
        return self._scan(commits).drop("commit")

    def redact(self, name: str, redact_fn: Callable[[DataFrame], DataFrame]) -> None:
        """Apply `redact_fn` to all stored rows, including superseded ones. Idempotent per `name`.

        The current rows are recommitted first, so a failure can corrupt only superseded commits.
        """
        self.replace(name, lambda: redact_fn(self._whole_rows()))
        marker_path = f"{self.path}/_redacted/{name}"
        if exists(self.spark, marker_path):
            return
        base_commit = self._live()[0]
        for commit in takewhile(lambda commit: commit.name != name, self._commits):
            if not exists(self.spark, self._folder(commit)):
                continue
            if commit.kind == "full" and base_commit == Commit(
                commit.number + 1, "full", name
            ):
                # The new commit derives from this one alone, so its redacted rows can be reused.
                store(self.read_commit(name), self._folder(commit))
            else:
                with scratch_scope():
                    redacted_df = materialize(
                        redact_fn(self._scan([commit]).drop("commit"))
                    )
                    store(redacted_df, self._folder(commit))
        write_marker(self.spark, marker_path)

    def _whole_rows(self) -> DataFrame:
        """Return the rows for a full snapshot that replaces all live commits."""
        return self.read()

    def _commit(self, name: str, kind: str, build_df: Callable[[], DataFrame]) -> None:
        if any(commit.name == name for commit in self._commits):
            return
        commit = Commit(len(self._commits), kind, name)
        if count_entries(self.spark, f"{self.path}/_commits") != commit.number:
            raise RuntimeError(f"{self.path} has been changed by another writer")
        with scratch_scope():
            df = build_df()
            df.write.mode("overwrite").parquet(self._folder(commit))
        write_marker(
            self.spark, f"{self.path}/_commits/{commit.number:09d}-{kind}-{name}"
        )
        self._commits.append(commit)
        self._schema = df.schema

    def _folder(self, commit: Commit) -> str:
        return f"{self.path}/commit={commit.number}"

    def _live(self) -> list[Commit]:
        """Return the latest full commit and all subsequent commits."""
        start = max(
            (commit.number for commit in self._commits if commit.kind == "full"),
            default=0,
        )
        return self._commits[start:]

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        schema = StructType(
            [*self._stored_schema(), StructField("commit", IntegerType())]
        )
        if not commits:
            return empty_frame(self.spark, schema.toDDL())
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, commits))

    def _stored_schema(self) -> StructType:
        if self._schema is None:
            if not self._commits:
                raise FileNotFoundError(f"nothing has been committed to {self.path}")
            self._schema = self.spark.read.parquet(
                self._folder(self._commits[-1])
            ).schema
        return self._schema


class KeyedTable(AppendTable):
    """A merge-on-read table with one current row per key.

    A merge writes only the changed rows, each with the tombstone flag `removed`; readers see the
    latest row per key. After `compact_after` merges, the table is compacted into a full snapshot
    to bound read cost.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: str | None = None,
        compact_after: int = 50,
    ):
        super().__init__(
            spark, path, schema and f"{schema}, {TOMBSTONE_COLUMN} boolean"
        )
        self.keys = list(keys)
        self.compact_after = compact_after
        self._counted: tuple[Commit, KeyHistogram] | None = None

    def create(self, build_df: Callable[[], DataFrame]) -> None:
        """Write the initial snapshot. No-op if the table already exists."""
        if not self.exists():
            self._write_whole(
                "start", lambda: build_df().withColumn(TOMBSTONE_COLUMN, lit(False))
            )

    def merge(self, name: str, build_df: Callable[[], DataFrame]) -> None:
        """Upsert changed rows, at most one per key, unless commit `name` already exists.

        Missing columns default to null, except `removed`, which defaults to false.
        """
        self.append(name, lambda: self._conformed(build_df()))
        if len(self._live()) > self.compact_after:
            self._write_whole(f"compaction-{len(self._commits)}", self._newest_rows)

    def read(self, sifted_by: DataFrame | None = None) -> DataFrame:
        """Return the table's current rows.

        With `sifted_by`, keep only rows that match its Bloom filter (false positives are possible).
        """
        df = (
            self._newest_rows()
            if sifted_by is None
            else self._newest_suspects(sifted_by)
        )
        return df.filter(~col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN)

    def has_merges(self) -> bool:
        """Return whether any merges were committed since the last full snapshot."""
        return len(self._live()) > 1

    def find(self, keys_df: DataFrame, among: Column | None = None) -> DataFrame:
        """Return the latest rows, including tombstones, whose first key column matches `keys_df`.

        Snapshots are stored in runs sorted by key, so Parquet skips data outside the requested key
        range. Changes mostly affect recent ids, so this skips most of the table. Stored rows that
        fail the `among` predicate are treated as never written, and may also be skipped.
        """
        if not self.exists():
            return self._newest_rows()
        key = self.keys[0]
        stored_df = self._scan(self._live())
        if not fits_broadcast(stored_df):
            stored_df = stored_df.filter(within_range(keys_df, key))
        if among is not None:
            stored_df = stored_df.filter(among)
        distinct_keys = keys_df.select(key).distinct()
        # Only a prefix of a composite key can be skewed and need salting.
        join_fn = lookup if len(self.keys) > 1 else DataFrame.join
        return self._newest_of(join_fn(stored_df, distinct_keys, key, "left_semi"))

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Like `find`, but exclude tombstones."""
        return self.find(keys_df).filter(~col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN)

    def _conformed(self, df: DataFrame) -> DataFrame:
        types = {
            field.name: field.dataType.simpleString() for field in self._stored_schema()
        }
        unknown_columns = set(df.columns) - set(types)
        if unknown_columns:
            raise ValueError(f"{self.path} has no columns {sorted(unknown_columns)}")
        exprs = dict.fromkeys(types, "NULL") | {
            name: quoted(name) for name in df.columns
        }
        exprs[TOMBSTONE_COLUMN] = f"nvl({exprs[TOMBSTONE_COLUMN]}, false)"
        return df.selectExpr(
            *(f"CAST({exprs[n]} AS {types[n]}) AS {quoted(n)}" for n in types)
        )

    def _write_whole(self, name: str, build_df: Callable[[], DataFrame]) -> None:
        self.replace(name, lambda: build_df().sortWithinPartitions(*self.keys))

    def _whole_rows(self) -> DataFrame:
        # The rows are already in sorted runs. Sorting again would buffer a whole split in memory.
        return self._newest_rows()

    def _newest_of(self, stored_df: DataFrame) -> DataFrame:
        # A key has at most one row per commit, so the window partitions are small.
        latest_commit = F.max("commit").over(Window.partitionBy(*self.keys))
        annotated_df = stored_df.withColumn("_newest", latest_commit)
        return annotated_df.filter(col("commit") == col("_newest")).drop(
            "commit", "_newest"
        )

    def _newest_rows(self) -> DataFrame:
        live_commits = self._live()
        base_df = self._scan(live_commits[:1]).drop("commit")
        return (
            self._merged(base_df, self._scan(live_commits[1:]))
            if self.has_merges()
            else base_df
        )

    def _newest_suspects(self, filter_df: DataFrame) -> DataFrame:
        live_commits = self._live()
        base_df = split_by_bloom_filter(
            self._scan(live_commits[:1]).drop("commit"), filter_df, filter_df.columns
        ).suspects
        if not self.has_merges():
            return base_df
        # Merged rows rejected by the Bloom filter still supersede earlier versions. Convert them to
        # tombstones to keep their values out of the shuffle.
        value_columns = [
            quoted(name)
            for name in self.columns
            if name not in (*self.keys, TOMBSTONE_COLUMN)
        ]
        flagged_df = flag_bloom_matches(
            self._scan(live_commits[1:]), filter_df, filter_df.columns, "_suspect"
        )
        changes_df = flagged_df.selectExpr(
            *map(quoted, [*self.keys, "commit"]),
            *(f"if(_suspect, {name}, NULL) AS {name}" for name in value_columns),
            f"{TOMBSTONE_COLUMN} OR NOT _suspect AS {TOMBSTONE_COLUMN}",
        )
        return self._merged(base_df, changes_df)

    def _merged(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Return the latest row per key. `changes_df` has one row per row of the live merges."""
        histogram = self._merge_census()
        # Use the full file size, since Spark badly underestimates the key columns of wide rows.
        if fits_broadcast(histogram.rows):
            unchanged_df = self._keyed(base_df).join(
                self._keys_of(histogram.rows), "_key", "left_anti"
            )
            return unchanged_df.drop("_key").unionByName(self._newest_of(changes_df))
        num_changes = sum(histogram.sizes(["commit"]).values())
        num_partitions = histogram.tasks()
        latest_df = self._newest_of(
            changes_df.repartition(num_partitions, *self.keys)
            if num_partitions
            else changes_df
        )
        return self._untouched(base_df, histogram.rows, num_changes).unionByName(
            latest_df
        )

    def _merge_census(self) -> KeyHistogram:
        """Return the key histogram of the live merges, cached until the next commit."""
        if self._counted is None or self._counted[0] != self._commits[-1]:
            self._counted = self._commits[-1], KeyHistogram(
                self._scan(self._live()[1:]), wide=True
            )
        return self._counted[1]

    def _keyed(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_key", struct(*self.keys))

    def _keys_of(self, df: DataFrame) -> DataFrame:
        return self._keyed(df).select("_key")

    def _untouched(
        self, base_df: DataFrame, changes_df: DataFrame, total: int
    ) -> DataFrame:
        """Anti-join `base_df` to `changes_df` (`total` rows) by key, keeping task size bounded."""
        key, *other_keys = self.keys
        is_integer_key = not other_keys and isinstance(
            base_df.schema[key].dataType, IntegralType
        )
        # Each row needs at most one bitmap word, so skip the count if `total` is within the limit.
        if is_integer_key and (
            total <= MAX_ID_WORDS
            or changes_df.select(bitmap_word_index(key)).distinct().count()
            <= MAX_ID_WORDS
        ):
            return exclude_ids(base_df, changes_df, key)
        # Rows outside the changed key range or rejected by the Bloom filter bypass the shuffle.
        in_key_range = coalesce(within_range(changes_df, key), lit(True))
        candidates_df, unmatched_df = split_by_bloom_filter(
            base_df.filter(in_key_range), changes_df, self.keys
        )
        keyed_df = self._keyed(candidates_df)
        changed_keys = self._keys_of(changes_df)
        if num_partitions := KeyHistogram(
            keyed_df.select("_key").union(changed_keys), wide=True
        ).tasks():
            keyed_df = keyed_df.repartition(num_partitions, "_key")
            changed_keys = changed_keys.repartition(num_partitions, "_key")
        false_positives_df = keyed_df.join(
            changed_keys.hint("merge"), "_key", "left_anti"
        ).drop("_key")
        return union_all(
            [false_positives_df, unmatched_df, base_df.filter(~in_key_range)]
        )


def read_current(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Read the current rows of plain Parquet, an `AppendTable` or a `KeyedTable` with `keys`."""
    table = AppendTable(spark, path)
    if not table.exists():
        return spark.read.parquet(path)
    return (
        KeyedTable(spark, path, keys) if TOMBSTONE_COLUMN in table.columns else table
    ).read()
