"""Helpers for building test tables and comparing results against reference SQL statements."""

import json
import math
import os
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cartlake.operators.skew import HOT_ROWS_SETTING
from cartlake.sources.catalog import (
    CART_CHANGES,
    CLIENT_CHANGES,
    ERASURE_REQUESTS,
    EXPORT_RECORDS,
    SOURCE_TABLES,
    Table,
)
from cartlake.sources.files import write_marker
from cartlake.statements import build_statement

ALL_TABLES = (
    *SOURCE_TABLES,
    CART_CHANGES,
    CLIENT_CHANGES,
    EXPORT_RECORDS,
    ERASURE_REQUESTS,
)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


class Interrupted(Exception):
    """Raised to simulate a job failure."""


@contextmanager
def stop_before_commit(pattern: str) -> Iterator[None]:
    """Raise `Interrupted` between writing data and writing a commit marker matching `pattern`."""

    def write_marker_or_fail(spark: SparkSession, path: str) -> None:
        if re.search(pattern, path):
            raise Interrupted(path)
        write_marker(spark, path)

    with patch("cartlake.sources.commits.write_marker", write_marker_or_fail):
        yield


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of rows read from files, per the Spark event log."""
    [log_path] = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    listener_bus.waitUntilEmpty()
    with log_path.open() as log_file:
        log_file.seek(0, os.SEEK_END)
        action()
        listener_bus.waitUntilEmpty()
        tasks = [
            json.loads(line) for line in log_file if '"SparkListenerTaskEnd"' in line
        ]
    return sum(task["Task Metrics"]["Input Metrics"]["Records Read"] for task in tasks)


def sample_dir(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    base_dir = os.environ.get("TEST_DATA_DIR")
    if not base_dir:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{base_dir}/{scale}"


def make_constrained_session(spark: SparkSession) -> SparkSession:
    """Create a session with a low skew threshold and no auto-broadcast or partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(HOT_ROWS_SETTING, "5")
    return session


def make_arrow_table(columns: Mapping[str, str], rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the given column types, filling missing values with null."""
    rows = list(rows)
    assert all(set(row) <= set(columns) for row in rows)
    schema = pa.schema((name, ARROW_TYPES[dtype]) for name, dtype in columns.items())
    return pa.Table.from_pylist(rows, schema)


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from tuples."""
    columns = dict(column.split() for column in schema.split(","))
    table = make_arrow_table(
        columns, (dict(zip(columns, row, strict=True)) for row in rows)
    )
    return spark.createDataFrame(table, schema).repartition(3)


def write_shop(
    data_dir: Path,
    tables: Mapping[Table, Iterable[Mapping]],
    leave_out: Table | None = None,
) -> str:
    """Write every table except `leave_out` as Parquet; those missing from `tables` are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in set(ALL_TABLES) - {leave_out}:
        arrow_table = make_arrow_table(table.columns, tables.get(table, []))
        pq.write_table(arrow_table, data_dir / f"{table.name}.parquet")
    return str(data_dir)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for table in ALL_TABLES:
        path = Path(data_dir) / f"{table.name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {table.name} AS FROM read_parquet('{files}')")
    return connection


def query(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query, which may use the deduplicated `carts` view and its `paid` flag."""
    connection = connect(data_dir)
    connection.sql(f"CREATE VIEW carts AS {build_statement('flagged_carts')}")
    return connection.sql(sql).fetchall()


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each file under `directory`."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def expected_rows(name: str, data_dir: str) -> pa.Table:
    """Return the result of running the named reference SQL statement on `data_dir`."""
    return pa.table(connect(data_dir).sql(build_statement(name)))


def _sort_key(row: tuple) -> tuple:
    non_float_key = tuple(
        (value is None, value) for value in row if not isinstance(value, float)
    )
    return repr(non_float_key), [value for value in row if isinstance(value, float)]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by all columns, with nulls last."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def collect_sorted(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, sorted with `sort_rows`."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
    return left == right


def diff_results(actual: pa.Table, expected: pa.Table) -> str | None:
    """Describe the first schema or row mismatch, ignoring row order, or return None if equal."""
    schemas = [
        [(field.name, str(field.type)) for field in t.schema]
        for t in (actual, expected)
    ]
    if schemas[0] != schemas[1]:
        return f"columns {schemas[0]} instead of {schemas[1]}"
    if actual.num_rows != expected.num_rows:
        return f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        *(sorted(collect_sorted(t), key=_sort_key) for t in (actual, expected))
    ):
        if not all(map(_values_equal, actual_row, expected_row)):
            return f"row {actual_row} instead of {expected_row}"
    return None


def assert_matches_statement(result: DataFrame, name: str, data_dir: str) -> None:
    """Assert that `result` matches the output of the named reference SQL statement."""
    difference = diff_results(result.toArrow(), expected_rows(name, data_dir))
    assert difference is None, difference
