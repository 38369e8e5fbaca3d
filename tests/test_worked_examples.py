"""Tests for audits and summaries on small synthetic datasets with hand-computed results."""

import pytest

from cartlake.functions.dates import SECONDS_PER_DAY, SECONDS_PER_HOUR
from cartlake.plans.changes.audit import feed_delivery_audit
from cartlake.plans.clients.identity import merged_client_records
from cartlake.plans.load.diagnosis import damaged_number_audit
from cartlake.plans.quality.drift import optional_column_drift
from cartlake.plans.reports.summaries import trusted_reports
from cartlake.plans.sales.campaigns import campaign_buyers_by_sex
from cartlake.plans.sales.fulfilment import payment_delay_by_method
from cartlake.plans.trusted.cleaning import clean_carts
from cartlake.sources.catalog import (
    CAMPAIGNS,
    CARTS,
    CLIENT_CHANGES,
    CLIENTS,
    EXPORT_RECORDS,
    PAYMENT_METHODS,
    PAYMENT_STATES,
)
from tests.awkward_shop import make_export_records
from tests.support import collect_sorted, write_shop

PAID_STATE = {PAYMENT_STATES: [{"id": 1, "estado": "Pago"}]}


def test_malformed_numbers_are_counted_by_column_and_error_type(spark, tmp_path):
    carts = [
        {"id": 1, "monto": "1.5"},
        {"id": 2, "monto": "1,5", "cantidad": "2.5"},
        {"id": 3, "monto": "7,25", "fecha_unix": "3/4/2023"},
        {"id": 4, "cantidad": 2**31, "descuento": " 5", "estado": "two"},
    ]
    data_dir = write_shop(
        tmp_path, {EXPORT_RECORDS: make_export_records({CARTS: carts})}
    )
    assert collect_sorted(damaged_number_audit(spark, data_dir).drop("tabla")) == [
        ("cantidad", "fraction", 1, 2),
        ("cantidad", "out_of_range", 1, 4),
        ("descuento", "padded", 1, 4),
        ("estado", "other", 1, 4),
        ("fecha_unix", "date", 1, 3),
        ("monto", "decimal_comma", 2, 2),
    ]


def test_drift_counts_undated_carts_consistently_with_cleaning(spark, tmp_path):
    february_ts = 40 * SECONDS_PER_DAY
    rows = [(0, None), *[(1, "A")] * 3, *[(february_ts, None)] * 6]
    carts = [
        {"id": n, "fecha_unix": ts, "cupon": coupon}
        for n, (ts, coupon) in enumerate(rows)
    ]
    data_dir = write_shop(tmp_path, {CARTS: carts})
    drift = optional_column_drift(spark, data_dir).filter("column_name = 'cupon'")
    assert collect_sorted(drift.drop("column_name")) == [
        ("1970-01", 3, 0, 0, 25, True),
        ("1970-02", 6, 6, 100, 70, False),
        (None, 1, 1, 100, 100, False),
    ]
    assert collect_sorted(clean_carts(spark, data_dir).select("cupon").distinct()) == [
        (None,)
    ]


def test_audit_counts_id_as_stale_when_earlier_batch_has_newer_version(spark, tmp_path):
    rows = [
        (1, 1, 7, 50),
        (1, 1, 7, 50),
        (2, 1, 8, 10),
        (3, 2, 7, 40),
        (4, 2, 8, 5),
        (5, 2, 8, 20),
    ]
    feed = [
        dict(zip(["id_novedad", "lote", "id", "momento_unix"], row)) for row in rows
    ]
    audit = feed_delivery_audit(spark, write_shop(tmp_path, {CLIENT_CHANGES: feed}))
    assert collect_sorted(audit.drop("feed")) == [(1, 3, 2, 2, 0), (2, 3, 3, 2, 1)]


def test_merged_record_uses_latest_non_blank_value_per_field(spark, tmp_path):
    clients = [
        {"id": 1, "nombre": "ana", "apellido": "paz", "documento": "11"},
        {
            "id": 2,
            "nombre": "anna",
            "apellido": " ",
            "documento": "11",
            "telefono": "22",
        },
        {"id": 3, "localidad": " villa ", "telefono": "22"},
        {"id": 4, "nombre": "luz"},
    ]
    merged_df = merged_client_records(spark, write_shop(tmp_path, {CLIENTS: clients}))
    assert collect_sorted(
        merged_df.select("cluster_id", "accounts", "nombre", "apellido", "localidad")
    ) == [
        (1, 3, "Anna", "Paz", "VILLA"),
        (4, 1, "Luz", None, None),
    ]


def test_lift_compares_campaign_buyers_with_overall_baseline(spark, tmp_path):
    rows = [(1, 1, 1), (1, 1, 1), (1, 2, 1), (1, 3, None), (2, 1, 1), (2, 3, 1)]
    carts = [
        {"id": n, "monto_dls": 10.0}
        | dict(zip(["id_campania", "id_cliente", "estado_pago"], row))
        for n, row in enumerate(rows)
    ]
    clients = [{"id": n, "sexo": sex} for n, sex in enumerate(["F", " f", "M"], 1)]
    data_dir = write_shop(tmp_path, PAID_STATE | {CARTS: carts, CLIENTS: clients})
    assert collect_sorted(campaign_buyers_by_sex(spark, data_dir)) == [
        (1, "F", 2, 30, 1, pytest.approx(4 / 3)),
        (2, "F", 1, 10, 0.5, pytest.approx(2 / 3)),
        (2, "M", 1, 10, 0.5, 2),
    ]


def test_payment_delays_exclude_payments_before_order_time(spark, tmp_path):
    cart = {"id_fpago": 1, "estado_pago": 1, "fecha_unix": SECONDS_PER_DAY}
    carts = [
        cart | {"id": h, "fecha_pago": SECONDS_PER_DAY + h * SECONDS_PER_HOUR}
        for h in (-1, 0, 2, 12)
    ]
    tables = PAID_STATE | {
        CARTS: carts,
        PAYMENT_METHODS: [{"id": 1, "formapago": "Efectivo"}],
    }
    delays = payment_delay_by_method(spark, write_shop(tmp_path, tables))
    assert collect_sorted(delays) == [("Efectivo", 3, 2, pytest.approx(10))]


def test_top_campaigns_exclude_campaigns_without_paid_carts(spark, tmp_path):
    tables = {
        CARTS: [
            {"id": n, "id_campania": n, "estado_pago": n, "monto_dls": 5.0}
            for n in (1, 2)
        ],
        CAMPAIGNS: [{"id": 1, "campania": "paid"}, {"id": 2, "campania": "unpaid"}],
    }
    reports = trusted_reports(spark, write_shop(tmp_path, PAID_STATE | tables))
    assert collect_sorted(reports.filter("report = 'campaigns'")) == [
        ("campaigns", 1, "paid", 5, None)
    ]
