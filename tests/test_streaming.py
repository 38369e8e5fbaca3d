"""Streaming tests covering out-of-order rows, incremental input and mid-batch failures."""

from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cartlake.plans.load.raw_zone import read_raw_text
from cartlake.sources.catalog import (
    CART_CHANGES,
    CARTS,
    EXPORT_RECORDS,
    SOURCE_TABLES,
    Table,
)
from cartlake.sources.periods import PERIOD_SECONDS
from cartlake.sources.records import split_records
from cartlake.sources.tables import read_table, stream_table
from cartlake.streaming.alerts import PAYMENT_WINDOW_SECONDS, stream_unpaid_cart_alerts
from cartlake.streaming.raw_zone import stream_origin_to_raw
from cartlake.streaming.totals import (
    stream_campaign_daily_revenue,
    stream_payment_state_share,
)
from cartlake.streaming.trusted import stream_trusted_ingest
from cartlake.streaming.visits import read_visits, start_visits, stream_client_sessions
from tests.awkward_shop import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_matches_statement,
    get_file_mtimes,
    stop_before_commit,
    collect_sorted,
    write_shop,
)


def write_incremental_files(
    base_dir: Path, tables: dict, table: Table, batches: list[list]
) -> Iterator[str]:
    """Write one file to `table` per batch, yielding the data directory after each write."""
    data_dir = write_shop(base_dir, tables, leave_out=table)
    table_dir = base_dir / f"{table.name}.parquet"
    table_dir.mkdir()
    for batch_id, rows in enumerate(batches):
        pq.write_table(
            make_arrow_table(table.columns, rows), table_dir / f"{batch_id}.parquet"
        )
        yield data_dir


@pytest.mark.parametrize(
    ("job", "table", "last_written"),
    [
        (stream_origin_to_raw, EXPORT_RECORDS, "tally"),
        (stream_trusted_ingest, CARTS, "trusted-stream"),
        (stream_campaign_daily_revenue, CARTS, "daily-revenue"),
        (stream_client_sessions, CARTS, "visits"),
        (stream_payment_state_share, CART_CHANGES, "totals"),
        (stream_unpaid_cart_alerts, CART_CHANGES, "alerts"),
    ],
)
def test_result_is_independent_of_order_batching_and_restarts(
    spark, tmp_path, job, table, last_written
):
    tables = generate_edge_case_tables(seed=2)
    output = str(tmp_path / "out")
    batch_writer = write_incremental_files(
        tmp_path / "data", tables, table, [tables[table][n::3] for n in range(3)]
    )

    job(spark, next(batch_writer), output)
    with stop_before_commit(f"/{last_written}/_commits"):
        with pytest.raises(StreamingQueryException, match="Interrupted"):
            job(spark, next(batch_writer), output)
    data_dir = next(batch_writer)

    assert_matches_statement(job(spark, data_dir, output), job.__name__, data_dir)
    if job is stream_origin_to_raw:
        records = read_table(spark, data_dir, EXPORT_RECORDS)
        for source in SOURCE_TABLES:
            raw_df = read_raw_text(spark, f"{output}/raw-stream/raw", source)
            assert collect_sorted(raw_df) == collect_sorted(
                split_records(records, source)
            )


def test_late_cart_merges_two_sessions_in_running_query(spark, tmp_path):
    def make_cart(cart_id: int, event_time: int) -> dict:
        return {
            "id": cart_id,
            "id_cliente": 1,
            "fecha_unix": event_time,
            "monto_dls": 0.1,
        }

    batches = [
        [make_cart(1, 1000), make_cart(2, 4600)],
        [make_cart(3, 2800), make_cart(1, 1000)],
    ]
    batch_writer = write_incremental_files(tmp_path / "data", {}, CARTS, batches)
    output = str(tmp_path / "out")
    query = start_visits(
        stream_table(spark, next(batch_writer), CARTS), output, "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert read_visits(spark, output).count() == 2
        next(batch_writer)
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted(read_visits(spark, output)) == [(1, 1000, 4600, 3, 0.3)]


def test_superseded_session_stays_deleted_when_only_recent_sessions_are_read(
    spark, tmp_path
):
    event_times = [[100, 10_000, 13_600], [11_800], [15_400]]
    batches = [
        [{"id": ts, "id_cliente": 1, "fecha_unix": ts} for ts in batch]
        for batch in event_times
    ]
    for data_dir in write_incremental_files(tmp_path / "data", {}, CARTS, batches):
        sessions = stream_client_sessions(spark, data_dir, str(tmp_path / "out"))
    assert collect_sorted(sessions) == [
        (1, 100, 100, 1, None),
        (1, 10_000, 15_400, 4, None),
    ]


def test_alert_fires_after_deadline_and_is_retracted_by_late_event(spark, tmp_path):
    def make_change(
        change_id: int, operation: str, cart_id: int, event_time: int
    ) -> dict:
        return {
            "id_novedad": change_id,
            "operacion": operation,
            "id": cart_id,
            "momento_unix": event_time,
        }

    deadline = PAYMENT_WINDOW_SECONDS
    batches = [
        [make_change(1, "I", 1, 0), make_change(2, "U", 2, deadline)],
        [make_change(3, "U", 2, deadline + 1)],
        [make_change(4, "D", 1, deadline)],
    ]
    active_alerts = [
        collect_sorted(
            stream_unpaid_cart_alerts(spark, data_dir, str(tmp_path / "out"))
        )
        for data_dir in write_incremental_files(
            tmp_path / "data", {}, CART_CHANGES, batches
        )
    ]
    assert active_alerts == [[], [(1, None, deadline, None)], []]


def test_session_can_span_period_boundary(spark, tmp_path):
    event_times = [[PERIOD_SECONDS - 1800, PERIOD_SECONDS + 1800], [PERIOD_SECONDS]]
    batches = [
        [{"id": ts, "id_cliente": 1, "fecha_unix": ts} for ts in batch]
        for batch in event_times
    ]
    cart_counts = [
        [
            row[3]
            for row in collect_sorted(
                stream_client_sessions(spark, data_dir, str(tmp_path / "out"))
            )
        ]
        for data_dir in write_incremental_files(tmp_path / "data", {}, CARTS, batches)
    ]
    assert cart_counts == [[1, 1], [3]]


@pytest.mark.parametrize(
    ("job", "table", "moment", "values"),
    [
        (stream_client_sessions, CARTS, "fecha_unix", {"id_cliente": 1}),
        (stream_unpaid_cart_alerts, CART_CHANGES, "momento_unix", {"operacion": "I"}),
    ],
)
def test_batch_rewrites_only_affected_partition(
    spark, tmp_path, job, table, moment, values
):
    rows = [
        values | {"id": n, moment: min(n, 9) * PERIOD_SECONDS + n + 1}
        for n in range(11)
    ]
    batch_writer = write_incremental_files(
        tmp_path / "data", {}, table, [rows[:10], rows[10:]]
    )
    output = tmp_path / "o"
    job(spark, next(batch_writer), str(output))
    mtimes_before = get_file_mtimes(output)
    job(spark, next(batch_writer), str(output))
    changed_paths = {
        path for path, _ in get_file_mtimes(output).items() ^ mtimes_before.items()
    }
    assert {
        part for path in changed_paths for part in path.parts if "period=" in part
    } == {"period=9"}
