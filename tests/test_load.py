"""Tests for loading exports into zones. Records are synthetic, and some are deliberately malformed."""

from functools import partial
from pathlib import Path

import pytest

from cartlake.cli import main
from cartlake.plans.load.discovery import (
    discover_schemas,
    run_trusted_stage,
    trusted_with_inferred_schema,
)
from cartlake.plans.load.pipeline import Load, Zones, read_quarantine, zone_row_counts
from cartlake.plans.load.raw_zone import write_raw_zone
from cartlake.plans.load.replay import quarantine_replay, replay_quarantine
from cartlake.plans.load.validation import validate_records
from cartlake.sources.catalog import (
    ARTICLES,
    CAMPAIGNS,
    CART_STATES,
    CARTS,
    EXPORT_RECORDS,
    PAYMENT_STATES,
    SOURCE_TABLES,
    Table,
)
from cartlake.sources.records import split_records
from cartlake.sources.tables import read_table
from tests.awkward_shop import generate_edge_case_tables, make_export_records
from tests.support import (
    Interrupted,
    assert_matches_statement,
    get_file_mtimes,
    make_df,
    query,
    collect_sorted,
    write_shop,
)


def make_records_df(spark, table: Table, texts: list[str], start_line: int = 1):
    rows = [
        (n, table.name, "file.csv", n, text) for n, text in enumerate(texts, start_line)
    ]
    return make_df(spark, EXPORT_RECORDS.schema, rows)


def test_validation_assigns_first_matching_verdict(any_spark):
    expected = [
        ("x;Pago", "field_count"),
        ("1;Pago;;", "field_count"),
        ('1;"Pago;parcial"', "field_count"),
        ("1,0;Pago;", "bad_number"),
        ("9223372036854775808;Pago;", "bad_number"),
        (";Pago;", "no_id"),
        ('"";Pago;', "no_id"),
        ('1;"a;\\"b\\"\nc";', "ok"),
        ("1;Pago;", "conflict"),
        ('1;"a;\\"b\\"\nc";', "ok"),
        ('"01";Pago;', "conflict"),
        ("-1;;", "ok"),
    ]
    records_df = make_records_df(
        any_spark, PAYMENT_STATES, [text for text, _ in expected]
    )
    validated_df = validate_records(records_df).dimensions.select(
        "id_linea", "texto", "verdict"
    )
    assert [row[1:] for row in collect_sorted(validated_df)] == expected


def test_split_records_drops_any_number_of_extra_fields(spark):
    records_df = make_records_df(
        spark, PAYMENT_STATES, ['1;"a;b";c' + ";x" * 30_000, "2;" + "y" * 30_000]
    )
    rows = collect_sorted(split_records(records_df, PAYMENT_STATES))
    assert rows == [("1", "a;b", "c"), ("2", "y" * 30_000, None)]


class FailingLoad(Load):
    """A load that raises `Interrupted` after a partial write to the `stop_at` path."""

    stop_at: str

    def write_raw(self, df, path):
        super().write_raw(df.limit(3) if path == self.stop_at else df, path)
        self._stop(path)

    def write_parquet(self, df, path):
        super().write_parquet(df.limit(3) if path == self.stop_at else df, path)
        self._stop(path)

    def _stop(self, path):
        if path == self.stop_at:
            raise Interrupted(path)


def test_resumed_load_rewrites_only_incomplete_outputs(spark, awkward_dir, tmp_path):
    records_df = read_table(spark, awkward_dir, EXPORT_RECORDS)
    zones = Zones.under(str(tmp_path))
    completed_mtimes = {}
    for stop_at in (f"{zones.raw}/carritos", zones.trusted):
        load = FailingLoad(records_df, zones, "nightly")
        load.stop_at = stop_at
        with pytest.raises(Interrupted):
            load.run()
        mtimes = get_file_mtimes(tmp_path)
        assert completed_mtimes.items() <= mtimes.items()
        completed_mtimes = {
            path: mtimes[path] for path in mtimes if Path(stop_at) not in path.parents
        }

    Load(records_df, zones, "nightly").run()
    assert completed_mtimes.items() <= get_file_mtimes(tmp_path).items()
    assert_matches_statement(
        zone_row_counts(spark, zones), "zone_row_counts", awkward_dir
    )


def test_new_load_overwrites_all_zones(spark, awkward_dir, tmp_path):
    zones = Zones.under(str(tmp_path))
    Load(read_table(spark, awkward_dir, EXPORT_RECORDS), zones).run()
    Load(make_records_df(spark, PAYMENT_STATES, ["1;Pago;", "2;Pago"]), zones).run()
    row_counts = collect_sorted(zone_row_counts(spark, zones).filter("n_rows > 0"))
    assert row_counts == [("raw", "estados_pago", 1), ("rejected", "estados_pago", 1)]
    assert collect_sorted(read_quarantine(spark, zones)) == [
        (2, "estados_pago", "file.csv", 2, "2;Pago", "field_count")
    ]


def test_wide_table_uses_inferred_schema(spark, tmp_path):
    carts = Table(
        CARTS.name, CARTS.core | dict.fromkeys(["puntos", "vacia", "hermes"], "int")
    )
    rows = [
        {"id": 1, "id_articulo_ppal": 7, "monto": 10.5, "puntos": 3, "hermes": 1},
        {
            "id": 2,
            "id_articulo_ppal": "seven",
            "monto": "10,5",
            "puntos": 4,
            "hermes": 1,
        },
    ]
    records = make_export_records(
        {carts: rows, ARTICLES: [{"id": 7, "rubro": "Hogar"}]}
    )
    wide_df = trusted_with_inferred_schema(
        spark, write_shop(tmp_path, {EXPORT_RECORDS: records})
    )

    assert collect_sorted(wide_df.select("id", "monto", "puntos", "rubro")) == [
        (1, 10.5, 3, "Hogar"),
        (2, None, 4, None),
    ]
    assert not {"vacia", "hermes"} & set(wide_df.columns)


def test_discover_schemas_rejects_mismatched_headers(spark):
    header_dfs = [
        make_records_df(spark, PAYMENT_STATES, [h], 0)
        for h in ("id;estado", "id;nota;estado")
    ]
    with pytest.raises(ValueError, match="estados_pago"):
        discover_schemas(header_dfs[0].union(header_dfs[1]))


@pytest.mark.parametrize("header", ["id;nota", "1;Pago;", "id;estado;estado"])
def test_discover_schemas_rejects_invalid_header(spark, header):
    with pytest.raises(ValueError, match="header of estados_pago"):
        discover_schemas(make_records_df(spark, PAYMENT_STATES, [header], 0))


def test_load_resolves_columns_by_name_and_preserves_leading_zeros(spark, tmp_path):
    def reverse_columns(table: Table) -> Table:
        return Table(
            table.name, dict(reversed(table.core.items())), separator=table.separator
        )

    tables = {
        reverse_columns(CARTS): [
            {"id": 1, "id_cliente": 777, "id_campania": 5, "estado_pago": 2}
        ],
        reverse_columns(CAMPAIGNS): [
            {"id": 5, "campania": "007"},
            {"id": 5, "campania": "8"},
        ],
        reverse_columns(PAYMENT_STATES): [{"id": 2, "estado": "Pago"}, {"estado": "3"}],
    }
    data_dir = write_shop(tmp_path, {EXPORT_RECORDS: make_export_records(tables)})
    wide_df = trusted_with_inferred_schema(spark, data_dir, str(tmp_path / "zones"))
    actual_df = wide_df.select("id", "id_cliente", "campania", "estado_shestp")
    assert collect_sorted(actual_df) == [(1, 777, "007", "Pago")]
    rejected_df = read_quarantine(spark, Zones.under(str(tmp_path / "zones")))
    assert collect_sorted(rejected_df.select("texto", "verdict")) == [
        ("3;", "no_id"),
        ("8,5", "conflict"),
    ]


def test_replay_recovers_repairable_records_exactly_once_after_interruption(
    spark, tmp_path
):
    tables = {
        CARTS: [
            {"id": 1, "id_articulo_ppal": 7},
            {
                "id": 2,
                "monto": "10,5",
                "fecha_unix": "2/1/1970",
                "hermes": "yes",
                "courier": "a;b",
            },
            {"id": 3, "fecha_unix": "30/2/2023"},
            {"id": 4, "monto": "1,000,5"},
            {"id": 5, "cantidad": "1,0"},
            {"monto": "1,5"},
        ],
        ARTICLES: [
            {"id": 7, "rubro": "first", "precio": "9,5"},
            {"id": "07", "rubro": "second", "precio": "9,5"},
            {"id": 8, "rubro": "mendable", "regalia": "x"},
            {"id": 8, "rubro": "accepted"},
        ],
    }
    data_dir = write_shop(
        tmp_path / "data", {EXPORT_RECORDS: make_export_records(tables)}
    )
    replay = partial(
        quarantine_replay, spark, data_dir, str(tmp_path / "zones"), "monday"
    )
    zones = Zones.under(str(tmp_path / "zones"))
    Load(read_table(spark, data_dir, EXPORT_RECORDS), zones, "monday").run()
    failing_load = FailingLoad(make_records_df(spark, CARTS, []), zones, "monday")
    failing_load.stop_at = zones.quarantine
    with pytest.raises(Interrupted):
        replay_quarantine(failing_load)

    assert collect_sorted(
        replay().selectExpr("id", "monto", "string(fecha)", "courier", "rubro")
    ) == [
        (1, None, None, None, "first"),
        (2, 10.5, "1970-01-02", "A;B", None),
    ]
    assert collect_sorted(
        zone_row_counts(spark, zones).filter("n_rows > 0 AND zone_name != 'trusted'")
    ) == [
        ("raw", "articulos", 2),
        ("raw", "carritos", 2),
        ("rejected", "articulos", 2),
        ("rejected", "carritos", 4),
    ]
    completed_mtimes = get_file_mtimes(tmp_path)
    replay()
    assert get_file_mtimes(tmp_path) == completed_mtimes


def test_trusted_stage_runs_standalone_with_custom_null_limit(spark, tmp_path):
    tables = {
        CARTS: [
            {"id": n, "estado": 1, "cupon": "007" if n == 0 else None} for n in range(4)
        ],
        CART_STATES: [{"id": 1, "nota": "only note"}],
    }
    data_dir = write_shop(tmp_path / "data", tables)
    zones = Zones.under(str(tmp_path))
    write_raw_zone(spark, zones.raw, partial(read_table, spark, data_dir))
    raw_mtimes = get_file_mtimes(Path(zones.raw))
    result_path = str(tmp_path / "result")

    main(
        [
            "trust",
            zones.raw,
            zones.trusted,
            "--null-limit-pct",
            "80",
            "--result",
            result_path,
        ]
    )
    actual_df = spark.read.parquet(result_path).select(
        "cupon", "descuento", "nota_shest", "nota_shcam"
    )
    assert collect_sorted(actual_df.distinct()) == [
        (c, None, "only note", None) for c in ("007", None)
    ]
    run_trusted_stage(spark, zones.raw, zones.trusted)
    assert "cupon" not in spark.read.parquet(zones.trusted).columns
    with pytest.raises(ValueError, match="no part of a wide table"):
        run_trusted_stage(spark, zones.raw, str(tmp_path))
    assert get_file_mtimes(Path(zones.raw)) == raw_mtimes


def test_reports_from_csv_files_match_reports_from_tables(spark, awkward_dir, tmp_path):
    tables = {table: generate_edge_case_tables()[table] for table in SOURCE_TABLES}
    records = make_export_records(tables)
    for table in SOURCE_TABLES:
        text = "".join(
            record["texto"] + "\n"
            for record in records
            if record["tabla"] == table.name
        )
        file_name = "orders.txt" if table is CARTS else f"{table.name}.csv"
        (tmp_path / file_name).write_text(text, encoding="utf-8")

    zones_dir = str(tmp_path / "zones")
    result_path = str(tmp_path / "result")
    main(
        [
            "load",
            str(tmp_path),
            zones_dir,
            "--file",
            "carritos",
            "orders.txt",
            "--result",
            result_path,
        ]
    )

    reference_dir = write_shop(tmp_path / "records", {EXPORT_RECORDS: records})
    assert_matches_statement(
        spark.read.parquet(result_path), "origin_to_reports", reference_dir
    )
    trusted_count = spark.read.parquet(Zones.under(zones_dir).trusted).count()
    assert [(trusted_count,)] == query(awkward_dir, "SELECT count(*) FROM carts")
