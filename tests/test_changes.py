"""Tests for applying replayed, late-arriving and interrupted change batches to stored tables."""

import shutil
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from cartlake.cli import main
from cartlake.functions.dates import SECONDS_PER_DAY
from cartlake.plans.changes.erasure import client_erasure
from cartlake.plans.changes.history import client_history
from cartlake.plans.changes.monthly_store import (
    read_months,
    refresh_months,
    write_months,
)
from cartlake.plans.changes.running_totals import campaign_totals_incremental
from cartlake.plans.changes.trusted_store import (
    TrustedStore,
    deliveries_to_reports,
    trusted_cart_upsert,
    trusted_client_refresh,
)
from cartlake.sources.catalog import (
    CART_CHANGES,
    CARTS,
    CLIENT_CHANGES,
    CLIENTS,
    ERASURE_REQUESTS,
)
from cartlake.sources.files import write_marker
from cartlake.sources.tables import read_table, read_tables
from cartlake.statements import build_statement
from tests.awkward_shop import generate_edge_case_tables
from tests.support import (
    Interrupted,
    assert_matches_statement,
    get_file_mtimes,
    query,
    stop_before_commit,
    collect_sorted,
    write_shop,
)


@pytest.mark.parametrize(
    ("job", "commit"),
    [
        (trusted_cart_upsert, "wide/_commits/.*carts-2"),
        (trusted_client_refresh, "wide/_commits/.*clients-"),
        (campaign_totals_incremental, "totals/_commits/.*-2$"),
        (client_history, "_commits/.*-2$"),
    ],
)
def test_job_resumes_after_failure_and_is_idempotent(
    spark, awkward_dir, tmp_path, job, commit
):
    with stop_before_commit(commit), pytest.raises(Interrupted):
        job(spark, awkward_dir, str(tmp_path))
    job(spark, awkward_dir, str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)

    assert_matches_statement(
        job(spark, awkward_dir, str(tmp_path)), job.__name__, awkward_dir
    )
    assert get_file_mtimes(tmp_path) == mtimes_before


def make_change(change_id: int, batch_id: int, timestamp: int, **values) -> dict:
    return {
        "id_novedad": change_id,
        "lote": batch_id,
        "momento_unix": timestamp,
    } | values


def test_interleaved_cart_and_client_batches_ignore_stale_changes(spark, tmp_path):
    # The email addresses are synthetic.
    tables = {
        CARTS: [
            {"id": 1, "id_cliente": 7},
            {"id": 2, "id_cliente": 7, "email": "own@a.example"},
        ],
        CLIENTS: [{"id": 7, "email": "old@a.example"}],
        CART_CHANGES: [
            make_change(1, 1, 50, operacion="D", id=1),
            make_change(2, 2, 40, operacion="U", id=1, id_cliente=7),
            make_change(3, 2, 60, operacion="I", id=3, id_cliente=7),
        ],
        CLIENT_CHANGES: [
            make_change(1, 1, 50, id=7, email="new@a.example"),
            make_change(2, 2, 40, id=7, email="late@a.example"),
        ],
    }
    data_dir = write_shop(tmp_path / "data", tables)
    store = TrustedStore(spark, str(tmp_path / "store"))
    store.create(read_tables(spark, data_dir))
    cart_changes, client_changes = (
        read_table(spark, data_dir, feed) for feed in (CART_CHANGES, CLIENT_CHANGES)
    )
    for batch_id in (1, 2):
        store.apply_client_changes(
            str(batch_id), client_changes.filter(f"lote = {batch_id}")
        )
        store.apply_cart_changes(
            str(batch_id), cart_changes.filter(f"lote = {batch_id}")
        )

    emails = collect_sorted(store.wide.read().select("id", "email"))
    assert emails == [(2, "own@a.example"), (3, "new@a.example")]


def test_refresh_rewrites_only_affected_partitions_and_clears_emptied_ones(
    spark, tmp_path
):
    january, february, march = (day * SECONDS_PER_DAY for day in (1, 32, 60))
    tables = {
        CARTS: [
            {"id": 1, "fecha_unix": january},
            {"id": 2, "fecha_unix": february},
            {"id": 3},
        ],
        CART_CHANGES: [make_change(1, 1, 9, operacion="U", id=2, fecha_unix=march)],
    }
    data_dir = write_shop(tmp_path / "data", tables)
    store_dir = tmp_path / "months"
    write_months(read_table(spark, data_dir, CARTS), str(store_dir))
    unaffected_partitions = [
        store_dir / "cart_month=1970-01",
        store_dir / "cart_month=none",
    ]
    mtimes_before = [get_file_mtimes(partition) for partition in unaffected_partitions]

    rewritten_months = refresh_months(
        read_table(spark, data_dir, CART_CHANGES), str(store_dir)
    )

    assert rewritten_months == ["1970-02", "1970-03"]
    assert [
        get_file_mtimes(partition) for partition in unaffected_partitions
    ] == mtimes_before
    stored_df = read_months(spark, str(store_dir)).select("id", "cart_month")
    assert collect_sorted(stored_df) == [(1, "1970-01"), (2, "1970-03"), (3, "none")]


def test_refresh_restores_partition_after_interrupted_swap(spark, tmp_path):
    tables = {
        CARTS: [{"id": n, "fecha_unix": 1} for n in (1, 2, 3)],
        CART_CHANGES: [make_change(n, n, 9, operacion="D", id=n) for n in (1, 2)],
    }
    data_dir = write_shop(tmp_path / "data", tables)
    store_dir = tmp_path / "months"
    changes = read_table(spark, data_dir, CART_CHANGES)
    write_months(read_table(spark, data_dir, CARTS), str(store_dir))

    def fail_after_partition_delete(session, marker_path: str) -> None:
        write_marker(session, marker_path)
        shutil.rmtree(store_dir / "cart_month=1970-01")
        raise Interrupted(marker_path)

    with patch(
        "cartlake.plans.changes.monthly_store.write_marker", fail_after_partition_delete
    ):
        with pytest.raises(Interrupted):
            refresh_months(changes.filter("lote = 1"), str(store_dir))

    refresh_months(changes.filter("lote = 2"), str(store_dir))
    assert collect_sorted(
        read_months(spark, str(store_dir)).select("id", "cart_month")
    ) == [(3, "1970-01")]


def test_stale_update_does_not_restore_deleted_row_or_add_files(cramped, tmp_path):
    tables = {
        CARTS: [{"id": n, "fecha_unix": n * SECONDS_PER_DAY} for n in range(90)],
        CART_CHANGES: [
            make_change(1, 1, 9, operacion="D", id=1),
            make_change(2, 2, 8, operacion="U", id=1),
        ],
    }
    data_dir = write_shop(tmp_path / "data", tables)
    store_dir = tmp_path / "months"
    changes = read_table(cramped, data_dir, CART_CHANGES)
    write_months(read_table(cramped, data_dir, CARTS), str(store_dir))
    rewritten_months = [
        refresh_months(changes.filter(f"lote = {n}"), str(store_dir)) for n in (1, 2)
    ]
    assert rewritten_months == [["1970-01"], []]
    assert read_months(cramped, str(store_dir)).count() == 89
    assert len(list(store_dir.glob("cart_month=*/*.parquet"))) == 3


def test_rerun_applies_late_arriving_batch_with_lower_id(spark, tmp_path):
    tables = {
        CARTS: [{"id": 1, "id_cliente": 7}],
        CLIENTS: [{"id": 7, "nombre": "old"}],
    }
    feed = [
        make_change(1, 2, 10, id=8, nombre="other"),
        make_change(2, 1, 20, id=7, nombre="new"),
    ]
    names = []
    for count in (1, 2):
        data_dir = write_shop(
            tmp_path / str(count), tables | {CLIENT_CHANGES: feed[:count]}
        )
        refreshed_df = trusted_client_refresh(spark, data_dir, str(tmp_path / "out"))
        names += collect_sorted(refreshed_df.select("nombre"))
    assert names == [("Old",), ("New",)]


def test_weekly_reports_match_full_rebuild_after_failure(spark, awkward_dir, tmp_path):
    with stop_before_commit("wide/_commits/.*carts-2"), pytest.raises(Interrupted):
        deliveries_to_reports(spark, awkward_dir, str(tmp_path))
    reports = deliveries_to_reports(spark, awkward_dir, str(tmp_path))
    tables = generate_edge_case_tables()

    for batch_id in (1, 2, 5):
        cumulative_changes = {
            feed: [row for row in tables[feed] if row["lote"] <= batch_id]
            for feed in (CART_CHANGES, CLIENT_CHANGES)
        }
        data_dir = write_shop(
            tmp_path / f"through-{batch_id}", tables | cumulative_changes
        )
        weekly_report = reports.filter(f"lote = {batch_id}").drop("lote")
        assert_matches_statement(weekly_report, "current_reports", data_dir)

    [expected_count] = query(
        awkward_dir, f"SELECT count(*) FROM ({build_statement('current_carts')})"
    )
    assert collect_sorted(spark.sql("SELECT count(*) FROM wide_carts")) == [
        expected_count
    ]
    main(
        [
            "report",
            str(tmp_path / "trusted-store/wide"),
            "--result",
            str(tmp_path / "result"),
        ]
    )
    result = spark.read.parquet(str(tmp_path / "result"))
    assert_matches_statement(result, "current_reports", awkward_dir)


def test_erased_pii_is_purged_from_files_and_not_reintroduced(spark, tmp_path):
    # The PII is synthetic. Every value that must be erased contains the word "secret".
    pii_fields = dict.fromkeys(["nombre", "apellido", "localidad", "sexo"], "secret")
    client = pii_fields | {"id": 7, "email": "secret@a.example"}
    tables = {
        CARTS: [
            {"id": 1, "id_cliente": 7},
            {
                "id": 2,
                "id_cliente": 7,
                "email": "own.secret@a.example",
                "provincia": "Sur",
            },
            {"id": 3, "id_cliente": 8},
        ],
        CLIENTS: [
            client | {"telefono": "secret"},
            {"id": 8, "nombre": "stays", "telefono": "1"},
        ],
        CLIENT_CHANGES: [make_change(1, 1, 10, **client | {"nombre": "new secret"})],
        ERASURE_REQUESTS: [{"id_solicitud": 1, "id_cliente": 7, "momento_unix": 5}],
    }
    later_changes = {
        CLIENT_CHANGES: [make_change(2, 2, 20, **client)],
        CART_CHANGES: [
            make_change(
                1, 2, 20, operacion="I", id=4, id_cliente=7, email="secret@b.test"
            )
        ],
    }
    output_dir = tmp_path / "out"
    data_dir = write_shop(tmp_path / "data", tables)
    with stop_before_commit("wide/_redacted"), pytest.raises(Interrupted):
        client_erasure(spark, data_dir, str(output_dir))
    client_erasure(spark, data_dir, str(output_dir))
    mtimes_before = get_file_mtimes(output_dir)
    client_erasure(spark, data_dir, str(output_dir))
    assert get_file_mtimes(output_dir) == mtimes_before

    data_dir = write_shop(tmp_path / "later", tables | later_changes)
    deliveries_to_reports(spark, data_dir, str(output_dir))
    result = client_erasure(spark, data_dir, str(output_dir))
    assert collect_sorted(result.select("id", "nombre", "place", "requested_unix")) == [
        (1, None, None, 5),
        (2, None, "SUR", 5),
        (3, "Stays", None, None),
        (4, None, None, 5),
        (8, "stays", None, None),
    ]
    for path in output_dir.rglob("*.parquet"):
        assert (
            "secret" not in str(pq.ParquetFile(path).read().to_pylist()).lower()
        ), path
