"""Tests that task size stays bounded as the wide table grows, regardless of session config."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import spark_partition_id

from cartlake.plans.changes import trusted_store
from cartlake.sources import catalog, commits
from tests.support import assert_matches_statement, make_df, write_shop

CART_COUNT = 1200
TASK_ROWS = 60


@pytest.fixture
def few_tasks(spark) -> SparkSession:
    """Return a session with far too few shuffle partitions for the cart volume."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    session.conf.set("spark.cartlake.hotGroupRows", "5")
    session.conf.set("spark.cartlake.wideRowsPerTask", str(TASK_ROWS))
    return session


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory) -> str:
    """Write skewed data: one client has a third of the carts, and every cart and client changes."""
    carts = [{"id": n, "id_cliente": n if n % 3 else 0} for n in range(CART_COUNT)]
    clients = [{"id": n} for n in range(4 * CART_COUNT)]

    def make_changes(rows: list[dict], **values) -> list[dict]:
        batch_fields = {"lote": 1, "momento_unix": 1, **values}
        return [row | batch_fields | {"id_novedad": row["id"]} for row in rows]

    tables = {
        catalog.CARTS: carts + carts[:100],
        catalog.CLIENTS: clients,
        catalog.CART_CHANGES: make_changes(carts, operacion="U"),
        catalog.CLIENT_CHANGES: make_changes(clients, sexo="F"),
    }
    return write_shop(tmp_path_factory.mktemp("busy"), tables)


def assert_written_by_small_tasks(output: Path, commit: int) -> None:
    files = (output / f"trusted-store/wide/commit={commit}").glob("*.parquet")
    row_counts = [pq.read_metadata(file).num_rows for file in files]
    assert sum(row_counts) == CART_COUNT and max(row_counts) <= 3 * TASK_ROWS


@pytest.mark.parametrize("broadcast_limit", ["8k", "10m"])
def test_wide_table_write_has_bounded_task_size(
    few_tasks, busy_dir, tmp_path, broadcast_limit
):
    few_tasks.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    result = trusted_store.trusted_cart_upsert(few_tasks, busy_dir, str(tmp_path))
    assert_written_by_small_tasks(tmp_path, commit=0)
    assert_matches_statement(result, "trusted_cart_upsert", busy_dir)


def test_client_refresh_has_bounded_task_size(few_tasks, busy_dir, tmp_path):
    result = trusted_store.trusted_client_refresh(few_tasks, busy_dir, str(tmp_path))
    assert_written_by_small_tasks(tmp_path, commit=1)
    assert_matches_statement(result, "trusted_client_refresh", busy_dir)


def test_bulk_client_erasure_has_bounded_task_size(
    few_tasks, busy_dir, tmp_path, capsys
):
    store = trusted_store.get_or_create_store(few_tasks, busy_dir, str(tmp_path))
    store.wide._whole_rows().explain()
    assert "Sort" not in capsys.readouterr().out
    all_client_ids = few_tasks.range(4 * CART_COUNT)
    store.erase(all_client_ids.selectExpr("id AS id_cliente", "id AS momento_unix"))
    assert_written_by_small_tasks(tmp_path, commit=1)


def test_large_batch_merge_has_bounded_task_size(few_tasks, busy_dir, tmp_path):
    trusted_store.deliveries_to_reports(few_tasks, busy_dir, str(tmp_path))
    for commit in range(3):
        assert_written_by_small_tasks(tmp_path, commit)


@pytest.mark.parametrize("id_words", [0, 1000])
def test_merge_on_read_has_bounded_task_size(
    few_tasks, tmp_path, monkeypatch, capsys, id_words
):
    monkeypatch.setattr(commits, "MAX_ID_WORDS", id_words)
    ids = [None, -(2**63), 2**63 - 1, *range(-CART_COUNT, CART_COUNT)]
    table = commits.KeyedTable(few_tasks, str(tmp_path), ["id"])
    schema = "id bigint, version int"
    table.create(lambda: make_df(few_tasks, schema, [(key, 0) for key in ids]))
    table.merge("a", lambda: make_df(few_tasks, schema, [(key, 1) for key in ids[::2]]))
    table.merge(
        "b", lambda: make_df(few_tasks, schema, [(key, 2) for key in ids[1::3]])
    )

    snapshot_df = table.read().withColumn("task", spark_partition_id())
    rows = snapshot_df.collect()
    latest_versions = (
        dict.fromkeys(ids, 0) | dict.fromkeys(ids[::2], 1) | dict.fromkeys(ids[1::3], 2)
    )
    assert Counter((row.id, row.version) for row in rows) == Counter(
        latest_versions.items()
    )
    assert (
        max(Counter(row.task for row in rows if row.version).values()) <= 3 * TASK_ROWS
    )
    snapshot_df.explain()
    broadcasts = [
        line for line in capsys.readouterr().out.split("\n") if "BroadcastExch" in line
    ]
    assert not any("struct" in line for line in broadcasts)
