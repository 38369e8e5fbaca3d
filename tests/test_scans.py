"""Tests that tables are not scanned redundantly and results stay correct on edge-case rows."""

from contextlib import suppress
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, when

from cartlake.plans.changes.erasure import client_erasure
from cartlake.plans.changes.feed import with_null_version, get_unapplied_changes
from cartlake.plans.changes.history import client_history, sync_history
from cartlake.plans.changes.trusted_store import TrustedStore, get_or_create_store
from cartlake.plans.load.discovery import run_trusted_stage
from cartlake.plans.load.raw_zone import write_raw_zone
from cartlake.plans.reports.definitions import build_all_reports
from cartlake.plans.trusted.cleaning import prune_columns
from cartlake.sources.catalog import (
    CART_CHANGES,
    CARTS,
    CLIENT_CHANGES,
    CLIENTS,
    PAYMENT_STATES,
)
from cartlake.sources.commits import KeyedTable
from cartlake.sources.tables import read_table
from tests.support import (
    Interrupted,
    make_df,
    sort_rows,
    count_rows_read,
    collect_sorted,
    write_shop,
)

ROW_COUNT = 1000
VERSIONED_SCHEMA = "id bigint, momento_unix bigint, id_novedad bigint"


def make_change(change_id: int, batch_id: int, **values) -> dict:
    return {
        "id_novedad": change_id,
        "lote": batch_id,
        "momento_unix": batch_id,
    } | values


def make_merged_store(spark: SparkSession, base_dir: Path) -> TrustedStore:
    """Build a store of paid carts, each updated once, with one client change still pending."""
    carts = [
        {"id": n, "id_cliente": n % 50, "estado_pago": 1} for n in range(ROW_COUNT)
    ]
    tables = {
        CARTS: carts,
        CLIENTS: [{"id": n} for n in range(ROW_COUNT)],
        PAYMENT_STATES: [{"id": 1, "estado": "Pago"}],
        CART_CHANGES: [
            make_change(cart["id"], 1, operacion="U", **cart) for cart in carts
        ],
        CLIENT_CHANGES: [make_change(1, 2, id=7, sexo="F")],
    }
    data_dir = write_shop(base_dir, tables)
    store = get_or_create_store(spark, data_dir, data_dir)
    store.apply_cart_changes("1", read_table(spark, data_dir, CART_CHANGES))
    return store


def test_merged_row_count_is_cached_until_next_commit(cramped, tmp_path):
    table = KeyedTable(cramped, str(tmp_path), ["id"])
    table.create(lambda: cramped.range(ROW_COUNT))
    for merge_count in (1, 2):
        table.merge(str(merge_count), lambda: cramped.range(100))
        assert [count_rows_read(cramped, table.read) for _ in range(2)] == [
            100 * merge_count,
            0,
        ]


def test_change_batch_is_compared_only_with_previously_changed_rows(
    any_spark, tmp_path
):
    spark = any_spark
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.create(lambda: with_null_version(spark.range(ROW_COUNT)))
    table.merge(
        "1",
        lambda: make_df(
            spark, VERSIONED_SCHEMA, [(1, 5, 1), (2, None, 5), (3, 5, None)]
        ),
    )
    older = [(1, 4, 9), (2, None, 4), (3, 4, 9), (4, None, None)]
    newer = [(0, None, 1), (ROW_COUNT - 1, 1, None), (ROW_COUNT, 1, 1), (None, 1, 1)]

    unapplied_df = get_unapplied_changes(
        make_df(spark, VERSIONED_SCHEMA, 2 * (older + newer)), table
    ).drop("stored")

    assert count_rows_read(spark, unapplied_df.collect) < ROW_COUNT / 10
    assert collect_sorted(unapplied_df) == newer


def test_filtered_read_excludes_superseded_and_deleted_rows(any_spark, tmp_path):
    spark = any_spark
    schema = "id bigint, owner bigint, removed boolean"
    table = KeyedTable(spark, str(tmp_path), ["id"])
    initial_rows = [
        (1, 7),
        (1, 7),
        (2, 7),
        (3, 8),
        (4, 7),
        (5, None),
        (6, 8),
        (None, 7),
    ]
    table.create(lambda: make_df(spark, "id bigint, owner bigint", initial_rows))
    table.merge(
        "a",
        lambda: make_df(spark, schema, [(2, 8, False), (3, 7, False), (6, 7, False)]),
    )
    table.merge(
        "b",
        lambda: make_df(spark, schema, [(4, 7, True), (6, 8, False), (None, 8, False)]),
    )

    filtered_df = table.read(
        sifted_by=make_df(spark, "owner bigint", [(7,), (7,), (None,)])
    )

    assert collect_sorted(filtered_df) == [(1, 7), (1, 7), (3, 7), (5, None)]
    assert (
        collect_sorted(table.read(sifted_by=make_df(spark, "owner bigint", []))) == []
    )


def test_merged_table_is_not_recomputed_for_each_step(cramped, tmp_path):
    store = make_merged_store(cramped, tmp_path)
    # Three scans of the initial commit; the merge commit is scanned once for ids, twice for rows.
    assert (
        count_rows_read(cramped, build_all_reports(store.wide.read()).collect)
        <= 6 * ROW_COUNT
    )

    changes = read_table(cramped, str(tmp_path), CLIENT_CHANGES)
    # One scan of the initial commit; the merge commit is scanned once for ids, once for rows.
    assert (
        count_rows_read(cramped, lambda: store.apply_client_changes("2", changes))
        < 4 * ROW_COUNT
    )
    assert store.wide.read().filter(col("sexo") == "F").count() == ROW_COUNT // 50


def test_trusted_stage_parses_each_table_once_and_releases_cache(cramped, tmp_path):
    tables = {
        CARTS: [{"id": n, "id_cliente": n} for n in range(ROW_COUNT)],
        CLIENTS: [{"id": n, "sexo": "F"} for n in range(ROW_COUNT)],
    }
    data_dir = write_shop(tmp_path, tables)
    raw_dir = f"{tmp_path}/raw"
    trusted_dir = f"{tmp_path}/trusted"
    write_raw_zone(cramped, raw_dir, lambda table: read_table(cramped, data_dir, table))
    cramped.catalog.clearCache()

    # One text scan per table, plus two reads of the deduplicated carts: for keys and for the join.
    assert (
        count_rows_read(
            cramped, lambda: run_trusted_stage(cramped, raw_dir, trusted_dir)
        )
        < 4.1 * ROW_COUNT
    )
    assert (
        cramped.read.parquet(trusted_dir).filter(col("sexo") == "F").count()
        == ROW_COUNT
    )
    assert cramped._jsparkSession.sharedState().cacheManager().isEmpty()


@pytest.mark.parametrize(
    ("rows", "limit_pct", "stays"),
    [
        ([], 0, True),
        ([(1, None)] * 9 + [(2, "a")], 51, True),
        ([(1, None), (1, "a"), (1, ""), (None, None)], 51, True),
        ([(1, None), (1, "a"), (1, ""), (None, None)], 50, False),
    ],
)
def test_null_rate_of_unkeyed_carts_uses_distinct_rows(spark, rows, limit_pct, stays):
    carts = make_df(spark, "id bigint, other string", rows).toDF("id", "an odd.name")
    pruned_df = prune_columns(
        {CARTS: carts}, keyed_carts=False, null_limit_pct=limit_pct
    )[CARTS]
    assert ("an odd.name" in pruned_df.columns) == stays
    assert pruned_df.count() == len(set(rows))


def test_table_without_merges_is_redacted_once_for_both_commits(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    rows = [(None, 1), (0, None), (0, None), *((n, n) for n in range(3, ROW_COUNT))]
    table.create(lambda: make_df(spark, "id bigint, value int", rows))

    def redact_odd_values() -> None:
        even_or_null = when(col("value") % 2 == 0, col("value"))
        table.redact("odd", lambda df: df.withColumn("value", even_or_null))

    assert count_rows_read(spark, redact_odd_values) == 2 * ROW_COUNT
    expected = sort_rows(
        (key, value if value and value % 2 == 0 else None) for key, value in rows
    )
    for commit_name in ("start", "odd"):
        assert (
            collect_sorted(table.read_commit(commit_name).select("id", "value"))
            == expected
        )


def test_erasure_merges_history_backlog_in_single_commit(spark, tmp_path):
    feed = [make_change(n, n, id=7, nombre=str(n)) for n in (1, 2, 3)]
    data_dir = write_shop(tmp_path, {CLIENTS: [{"id": 7}], CLIENT_CHANGES: feed})
    client_erasure(spark, data_dir, data_dir)

    versions = client_history(spark, data_dir, data_dir).select("version_no", "nombre")

    assert collect_sorted(versions) == [(1, None), (2, "1"), (3, "2"), (4, "3")]
    assert len(list(tmp_path.glob("history/_commits/[0-9]*-part-*"))) == 1


@pytest.mark.parametrize("other_id", [8, None])
def test_backlog_merge_matches_incremental_history_after_interruption(
    spark, tmp_path, other_id
):
    feed = [
        *2 * [make_change(1, 1, id=7, nombre="a")],
        make_change(2, 1, id=7, nombre="a", momento_unix=9),
        make_change(3, 2, id=7, nombre=None),
        make_change(4, 2, id=7, nombre="", momento_unix=1),
        make_change(5, 2, id=7, nombre="b", momento_unix=None),
        make_change(6, 1, id=other_id, nombre="c"),
        make_change(7, 2, id=other_id, nombre="d"),
    ]
    data_dir = write_shop(tmp_path, {CLIENTS: 2 * [{"id": 7}], CLIENT_CHANGES: feed})
    with patch("cartlake.plans.changes.history.write_marker", side_effect=Interrupted):
        with suppress(Interrupted):
            sync_history(spark, data_dir, data_dir, at_once=True)

    history = sync_history(spark, data_dir, data_dir, at_once=True)

    assert collect_sorted(history.read()) == collect_sorted(
        client_history(spark, data_dir)
    )
