"""Tests for CSV dialects, table commits and scratch directories."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from cartlake.sources.commits import AppendTable, KeyedTable
from cartlake.sources.delimited import RAW_DIALECT, Dialect, read_csv, write_csv
from cartlake.sources.scratch import materialize, scratch_folder, scratch_scope
from tests.support import make_df, collect_sorted

SCHEMA = "id bigint, value string"
# Synthetic values that exercise CSV writer edge cases.
EDGE_CASE_STRINGS = [
    " 007\t",
    "a,b;c",
    '"',
    '""x',
    "\\",
    '\\"',
    "end\\",
    "one\ntwo\n",
    "#x",
    "í",
    "value",
]


@pytest.mark.parametrize("dialect", [RAW_DIALECT, Dialect(";")])
def test_csv_round_trip_preserves_strings_but_reads_empty_as_null(
    spark, tmp_path, dialect
):
    rows = list(enumerate([*EDGE_CASE_STRINGS, "x" * 100_000, None]))
    write_csv(make_df(spark, SCHEMA, [*rows, (99, "")]), str(tmp_path), dialect)
    assert collect_sorted(read_csv(spark, str(tmp_path), SCHEMA, dialect)) == [
        *rows,
        (99, None),
    ]


def test_csv_with_mismatched_header_is_rejected(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("value,id\na,1\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), SCHEMA).collect()


def commit(table: KeyedTable, name: str, *rows: tuple) -> None:
    table.merge(name, lambda: make_df(table.spark, f"{SCHEMA}, removed boolean", rows))


def test_named_commit_is_idempotent(spark, tmp_path):
    for value in ("first", "again"):
        table = AppendTable(spark, str(tmp_path))
        table.append("only", lambda value=value: make_df(spark, SCHEMA, [(1, value)]))
    assert collect_sorted(table.read()) == [(1, "first")]


def test_files_without_commit_marker_are_ignored_and_overwritten(spark, tmp_path):
    make_df(spark, SCHEMA, [(9, "half written")]).write.parquet(
        str(tmp_path / "commit=0")
    )
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert collect_sorted(table.read()) == []
    table.append("retry", lambda: make_df(spark, SCHEMA, [(1, "whole")]))
    assert collect_sorted(table.read()) == [(1, "whole")]


def test_commit_fails_after_concurrent_write(spark, tmp_path):
    stale_writer, other_writer = (
        KeyedTable(spark, str(tmp_path), ["id"], SCHEMA) for _ in range(2)
    )
    commit(other_writer, "theirs", (1, "a", False))
    with pytest.raises(RuntimeError, match="another writer"):
        commit(stale_writer, "mine", (1, "b", False))


@pytest.mark.parametrize("compact_after", [2, 50])
def test_merge_keeps_latest_row_per_key(any_spark, tmp_path, compact_after):
    spark = any_spark
    table = KeyedTable(spark, str(tmp_path), ["id"], compact_after=compact_after)
    table.create(lambda: make_df(spark, SCHEMA, [*enumerate("zabc"), (None, "n")]))
    commit(table, "one", (1, "a2", False), (2, None, True), (4, "d", False))
    commit(table, "two", (1, None, False), (4, "gone", True), (None, "n2", False))
    commit(table, "three", (2, "back", False))

    reopened = KeyedTable(spark, str(tmp_path), ["id"])
    assert collect_sorted(reopened.read()) == [
        (0, "z"),
        (1, None),
        (2, "back"),
        (3, "c"),
        (None, "n2"),
    ]
    lookup_keys = make_df(spark, "id bigint", [(3,), (4,), (4,), (7,)])
    assert collect_sorted(reopened.find(lookup_keys)) == [
        (3, "c", False),
        (4, "gone", True),
    ]
    assert collect_sorted(reopened.read_matching(lookup_keys)) == [(3, "c")]


def test_merge_rejects_unknown_column(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], SCHEMA)
    with pytest.raises(ValueError, match="other"):
        table.merge(
            "one", lambda: make_df(spark, "id bigint, other string", [(1, "x")])
        )
    assert not table.exists()


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(5).withColumn("twice", col("id") * 2))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_scope_removes_only_its_own_directories(spark):
    outer = Path(scratch_folder(spark, "outer"))
    with scratch_scope():
        inner = Path(scratch_folder(spark, "inner"))
        assert inner.is_dir()
    assert outer.is_dir() and not inner.exists()
