"""Tests for cleaning and joins: column pruning, column naming and build failures."""

import datetime as dt

import pytest

from cartlake.operators.star import DuplicateKeyError, resolve_column_names
from cartlake.plans.quality.audits import ReconciliationError, reconcile
from cartlake.plans.reports.definitions import WIDE_VIEW
from cartlake.plans.reports.summaries import trusted_reports
from cartlake.plans.trusted.cleaning import clean_tables, normalize_carts
from cartlake.plans.trusted.wide import raw_to_trusted, trusted_column_lineage
from cartlake.sources.catalog import ARTICLES, CAMPAIGNS, CARTS, CLIENTS
from cartlake.sources.tables import read_table, read_tables
from tests.support import get_file_mtimes, make_df, collect_sorted, write_shop


def write_and_clean_table(spark, base_dir, table, rows):
    return clean_tables(
        read_tables(spark, write_shop(base_dir, {table: rows}), [table])
    )[table]


def test_only_optional_columns_are_dropped_at_seventy_percent_null(spark, tmp_path):
    carts = [
        {"id": n, "cupon": "" if n < 4 else None, "descuento": 5 if n < 3 else None}
        for n in range(10)
    ]
    columns = write_and_clean_table(spark, tmp_path, CARTS, carts).columns
    assert columns == [name.replace("fecha_unix", "fecha") for name in CARTS.core] + [
        "cupon"
    ]


@pytest.mark.parametrize(
    ("table", "column", "stays"),
    [
        (CARTS, "cupon", True),
        (CAMPAIGNS, "nota", True),
        (CLIENTS, "empresa", False),
        (ARTICLES, "color", False),
    ],
)
def test_null_rate_includes_duplicates_only_for_clients_and_articles(
    spark, tmp_path, table, column, stays
):
    result = write_and_clean_table(
        spark, tmp_path, table, [{"id": 1, column: "x"}] + [{"id": 2}] * 9
    )
    assert (column in result.columns) is stays
    assert result.count() == 2


def test_empty_table_keeps_optional_columns(spark, tmp_path):
    assert write_and_clean_table(spark, tmp_path, ARTICLES, []).columns == [
        *ARTICLES.core,
        *ARTICLES.optional,
    ]


def test_carts_differing_only_in_unused_columns_are_deduplicated(spark, tmp_path):
    carts = [{"id": 1, "comentarios": text} for text in ("call first", "ring twice")]
    assert write_and_clean_table(spark, tmp_path, CARTS, carts).count() == 1


def test_rows_differing_only_in_sparse_column_are_deduplicated(spark, tmp_path):
    articles = [{"id": 0, "color": "rojo"}, *({"id": n} for n in range(9))]
    assert write_and_clean_table(spark, tmp_path, ARTICLES, articles).count() == 9


def test_dates_are_parsed_from_epochs_and_strings(spark):
    schema = "fecha_unix bigint, fecha_pago string, email string, provincia string, courier string"
    date_strings = ["86400", "1970-01-02", "1970-01-02 23:59:59", "soon"]
    carts = normalize_carts(
        make_df(spark, schema, ((-1, s, None, None, None) for s in date_strings))
    )
    order_date = dt.date(1969, 12, 31)
    payment_date = dt.date(1970, 1, 2)
    assert collect_sorted(carts.select("fecha", "fecha_pago")) == [
        (order_date, payment_date)
    ] * 3 + [(order_date, None)]


def test_cleaning_rejects_unsupported_date_column_type(spark):
    schema = "fecha_unix boolean, email string, provincia string, courier string"
    with pytest.raises(TypeError, match="fecha_unix"):
        normalize_carts(make_df(spark, schema, []))


def test_conflicting_column_names_are_suffixed_case_insensitively():
    column_mapping = resolve_column_names(
        ["id", "Estado", "estado_x"], ["ID", "estado", "nota"], "_x"
    )
    assert column_mapping.added == {
        "ID_x": "ID",
        "estado_x_x": "estado",
        "nota": "nota",
    }


def test_fill_mode_coalesces_shared_columns_except_join_key():
    column_mapping = resolve_column_names(
        ["email", "id"], ["EMAIL", "id", "sexo"], "_x", fills=True
    )
    assert column_mapping == ({"id_x": "id", "sexo": "sexo"}, {"email": "EMAIL"})


def test_duplicate_dimension_key_fails_build_and_preserves_existing_table(
    spark, tmp_path
):
    carts = [{"id": 1, "id_articulo_ppal": 1}]
    trusted_dir = tmp_path / "trusted"
    raw_to_trusted(
        spark, write_shop(tmp_path / "sound", {CARTS: carts}), str(trusted_dir)
    )
    mtimes_before = get_file_mtimes(trusted_dir)

    articles = [{"id": 1, "nombre": "x"}, {"id": 1, "rubro": "x"}]
    data_dir = write_shop(tmp_path / "broken", {CARTS: carts, ARTICLES: articles})
    with pytest.raises(DuplicateKeyError, match="articulos"):
        raw_to_trusted(spark, data_dir, str(trusted_dir))
    assert get_file_mtimes(trusted_dir) == mtimes_before


def test_wide_view_is_queryable_and_matches_lineage_columns(
    spark, awkward_dir, tmp_path
):
    trusted_reports(spark, awkward_dir, str(tmp_path))
    lineage = collect_sorted(trusted_column_lineage(spark, awkward_dir))
    assert spark.sql(f"SELECT * FROM {WIDE_VIEW}").columns == [
        row[1] for row in lineage
    ]


def test_reconciliation_fails_on_missing_cart(spark, tmp_path):
    data_dir = write_shop(
        tmp_path, {CARTS: [{"id": n, "fecha_unix": 1} for n in (1, 2)]}
    )
    wide_df = make_df(
        spark, "fecha date, monto_dls double", [(dt.date(1970, 1, 1), None)]
    )
    with pytest.raises(ReconciliationError, match="1970-01"):
        reconcile(read_table(spark, data_dir, CARTS), wide_df)
