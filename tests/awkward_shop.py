"""Generate a small shop dataset covering edge cases and data quality issues.

All names, addresses and numbers are synthetic, and the invalid data is intentional. Values are
sampled from short lists so that ties, collisions and boundary values are common.
"""

import datetime as dt
import random

from cartlake.functions.dates import SECONDS_PER_DAY, date_to_epoch
from cartlake.sources.catalog import (
    ARTICLES,
    CAMPAIGNS,
    CART_CHANGES,
    CART_STATES,
    CARTS,
    CLIENT_CHANGES,
    CLIENTS,
    ERASURE_REQUESTS,
    EXPORT_DATE,
    EXPORT_RECORDS,
    PAYMENT_METHODS,
    PAYMENT_STATES,
    SOURCE_TABLES,
    Table,
)

Rows = list[dict]

EXPORT_TIME = date_to_epoch(EXPORT_DATE)
CART_IDS = [-65, -1, 0, *range(1, 400), 2**40, 2**40 + 63, 2**62]
ORDER_DAYS = [
    EXPORT_TIME - days * SECONDS_PER_DAY
    for days in (700, 400, 185, 184, 93, 35, 29, 8, 1)
]
SECONDS_APART = [0, 0, 1, 600, 601, 1200, 1800, 1801, 3601, 10_799, 604_800, 604_801]
EMAILS = [
    None,
    "",
    "no-at",
    "Ana@Mail.Example",
    "Ana@MAIL.example",
    "a@B@C",
    "@x",
    "y@",
    " b@c ",
]
PROVINCES = [
    *(
        None,
        None,
        "",
        " ",
        "-",
        "Norte",
        " norte ",
        "NORTE\t",
        "Nórte",
        "No\u0301rte",
        "Norta",
    ),
    *("Nort", "Sur", "Sur\u00a0", "Súr", "Río Seco", "Rio Seco", "RioSeca"),
]
LONG_TEXT = "x" * 20_000
FREE_TEXT = [
    None,
    "",
    " 007 ",
    "a;b",
    "a,b",
    'said "no"',
    "two\nlines",
    "#1",
    "ñandú",
    LONG_TEXT,
]
PAYMENT_LABELS = ["Pendiente", "Pago", "PAGO", "Pago", "Pago parcial", None]


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def key(self, max_key: int) -> int | None:
        """Return a skewed key: 1 a third of the time, otherwise a valid, orphan or null key."""
        return self.pick(
            [
                1,
                1,
                1,
                None,
                max_key + 1,
                *self.random.choices(range(1, max_key + 1), k=4),
            ]
        )

    def with_copies(self, rows: Rows) -> Rows:
        """Return the rows shuffled, with some duplicated and one repeated many times."""
        duplicates = self.random.sample(rows, len(rows) // 5)
        rows = rows + duplicates + [self.pick(rows)] * (len(rows) // 3)
        self.random.shuffle(rows)
        return rows

    def cart_core(self, cart_id: int) -> dict:
        typical_order_time = self.pick(ORDER_DAYS) + self.pick(SECONDS_APART)
        return {
            "id": cart_id,
            "id_cliente": self.key(40),
            "id_campania": self.key(12),
            "id_articulo_ppal": self.key(14),
            "id_fpago": self.key(7),
            "estado": self.key(3),
            "estado_pago": self.pick([1, 2, 2, 2, 3, 4, 4, 5, 6, 7, None]),
            "fecha_unix": self.pick(
                [typical_order_time] * 30 + [None, 0, -1, EXPORT_TIME, 2**31 - 1]
            ),
            "email": self.pick(EMAILS),
            "provincia": self.pick(PROVINCES),
            "courier": self.pick([None, "Veloz", " veloz ", "Lento\t"]),
            "monto": self.pick(
                [None, 0.0, -5.5, 1000.0, 1000.0, 1000.0, 999.99, 12_345_678.91]
            ),
            "monto_dls": self.pick(
                [None, None, 0.0, -0.1, 0.1, 0.2, 10.0, 10.0, 10.05, 1005.0]
            ),
            "cantidad": self.pick([None, -1, 0, 1, 1, 2, 3]),
        }

    def cart(self, cart_id: int) -> dict:
        core = self.cart_core(cart_id)
        order_time = min(core["fecha_unix"] or 0, EXPORT_TIME)
        return core | {
            "fecha_pago": self.pick(
                [None, order_time - 1, order_time, order_time + 5000]
            ),
            "fecha_devolucion": self.pick(
                [None] * 8 + [order_time - 1, order_time + 900_000]
            ),
            "fecha_entrega": self.pick(
                [None, *(order_time + n for n in (-1, 0, 90_000, 500_000))]
            ),
            "descuento": self.pick([None, 0, 10]),
            "cupon": self.pick([None] * 8 + ["", "PROMO"]),
            "cp": self.pick([None, "", "0042"]),
            "comentarios": self.pick(FREE_TEXT),
            "campania": "a code, not the name",
            "inbound": self.pick([None, 0, 1]),
            "costo_logistica": self.pick([None, 0.5, 1e7]),
        }

    def client_core(self, client_id: int) -> dict:
        return {
            "id": client_id,
            "nombre": self.pick(
                [None, "", "ana", " ANA ", "Ána", "ana maría", "Anna", "an"]
            ),
            "apellido": self.pick(
                [None, "o'paz-díaz", "O'PAZ-DÍAZ", "paz", "paz", "pas"]
            ),
            "email": self.pick([*EMAILS, *(f"{n}@Shop.example" for n in range(20))]),
            "localidad": self.pick(
                [None, "", "Villa Uno", " villa uno ", "Villa Uno", "Dos"]
            ),
            "sexo": self.pick([None, "F", "f", "M", "-"]),
        }

    def client(self, client_id: int) -> dict:
        return self.client_core(client_id) | {
            "documento": self.pick([None, "", "0", *map(str, range(1, 40))]),
            "telefono": self.pick(
                [None, None, None, "0", str(self.random.randrange(1, 12))]
            ),
            "fecha_nacimiento": self.pick([None, dt.date(1990, 2, 28)]),
            "provincia": "never used",
            "created": self.pick([None, dt.datetime(2021, 5, 31, 23, 30)]),
        }

    def article(self, article_id: int) -> dict:
        # A parent chain from 7 to 1, a cycle between 8 and 9 with child 10, and two invalid parents.
        parents = {n: n - 1 for n in range(2, 8)} | {
            8: 9,
            9: 8,
            10: 9,
            11: 11,
            12: 99,
            13: 2,
        }
        return {
            "id": article_id,
            "nombre": self.pick([None, 'Mesa 20", roble', "Silla"]),
            "rubro": self.pick([None, "Hogar", "hogar", "Cocina"]),
            "precio": self.pick([None, 10.5]),
            "estado": self.pick([0, 1]),
            "parent_articulo": parents.get(article_id),
        }

    def source_tables(self, cart_ids: list[int]) -> dict[Table, Rows]:
        campaign_names = [None, "Verano", "VERANO", "Verano", *"abcdefgh"]
        payment_methods = [
            "Efectivo",
            "Tarjeta; 3 cuotas",
            "Efectivo",
            None,
            "a",
            "B",
            "c",
        ]
        tables = {
            CARTS: [self.cart(n) for n in cart_ids],
            CLIENTS: [self.client(n) for n in [*range(1, 41), 50, 51]],
            ARTICLES: [self.article(n) for n in range(1, 15)],
            CAMPAIGNS: [
                {"id": n, "campania": name, "dbsize": self.pick([None, 0, 7])}
                for n, name in [*enumerate(campaign_names, 1), (99, "Idle")]
            ],
            PAYMENT_METHODS: [
                {"id": n, "formapago": name}
                for n, name in enumerate(payment_methods, 1)
            ],
            CART_STATES: [
                {"id": n, "estado": f"State {n}", "nota": ""} for n in (1, 2, 3)
            ],
            PAYMENT_STATES: [
                {"id": n, "estado": label, "nota": "note" if n < 4 else None}
                for n, label in enumerate(PAYMENT_LABELS, 1)
            ],
        }
        return {table: self.with_copies(rows) for table, rows in tables.items()}

    def changes(self, rows: Rows) -> Rows:
        """Build a change feed whose sequence numbers and batches are out of event-time order."""
        hour_offsets = [0, 0, 1, 24, 47, 48, 49, 72, 96, 150]
        return self.with_copies(
            [
                row
                | {
                    "id_novedad": change_id,
                    "lote": self.pick([1, 2, 5]),
                    "momento_unix": EXPORT_TIME + 3600 * self.pick(hour_offsets),
                }
                for change_id, row in enumerate(rows)
            ]
        )

    def cart_change(self) -> dict:
        cart_id = self.pick(
            [380, self.random.randrange(360, 440), self.random.randrange(360, 440)]
        )
        operation = self.pick("IIUUUD")
        cart = {"id": cart_id} if operation == "D" else self.cart_core(cart_id)
        return cart | {"operacion": operation}

    def erasure_requests(self) -> Rows:
        """Generate requests covering repeated, unknown and null client IDs and clients with no carts."""
        requests = enumerate([1, 7, 7, 12, 41, 43, 50, 999, None])
        return self.with_copies(
            [
                {"id_solicitud": n, "id_cliente": client_id, "momento_unix": 100 - n}
                for n, client_id in requests
            ]
        )

    def damaged(self, fields: list[str]) -> list[str]:
        """Return the fields unchanged most of the time, otherwise with one random corruption."""
        first, second, *rest = fields
        malformed_number = self.pick(
            ["1,5", "many", " 1", "+1", "1e3", "2023-01-01", "9" * 20]
        )
        return self.pick(
            [fields] * 14
            + [
                fields[:-1],
                [*fields, "extra"],
                ["", second, *rest],
                [malformed_number, second, *rest],
                [f"0{first}".replace("0-", "-0"), second, *rest],
                [first, "7", *rest],
            ]
        )

    def export_records(self) -> Rows:
        records = [{"tabla": "other", "archivo": "other.csv", "nro": 1, "texto": "1;2"}]
        for table, rows in self.source_tables(CART_IDS[:150]).items():
            data_lines = [
                format_export_record(
                    table, self.damaged(format_export_fields(table, row))
                )
                for row in rows
            ]
            for part in (0, 1):
                lines = [
                    format_export_record(table, list(table.columns)),
                    *data_lines[part::2],
                    "",
                    None,
                ]
                file_metadata = {
                    "tabla": table.name,
                    "archivo": f"{table.name}_{part}.csv",
                }
                records += [
                    file_metadata | {"nro": n, "texto": text}
                    for n, text in enumerate(lines)
                ]
        self.random.shuffle(records)
        return [
            record | {"id_linea": line_id} for line_id, record in enumerate(records)
        ]


def format_export_fields(table: Table, row: dict) -> list[str]:
    """Serialize a row's values in column order, writing nulls as empty strings."""
    return ["" if row.get(name) is None else str(row[name]) for name in table.columns]


def format_export_record(table: Table, fields: list[str]) -> str:
    """Join fields into a delimited export record, quoting them where needed."""

    def quote_field(field: str) -> str:
        special_chars = set(field) & {table.separator, '"', "\n"}
        return '"' + field.replace('"', '\\"') + '"' if special_chars else field

    return table.separator.join(map(quote_field, fields))


def make_export_records(tables: dict[Table, Rows]) -> Rows:
    """Build well-formed export records from the rows, with a header for every source table."""
    records = []
    tables_by_name = {table.name: table for table in (*SOURCE_TABLES, *tables)}
    for table in tables_by_name.values():
        lines = [
            list(table.columns),
            *(format_export_fields(table, r) for r in tables.get(table, [])),
        ]
        file_metadata = {"tabla": table.name, "archivo": f"{table.name}.csv"}
        records += [
            file_metadata | {"nro": n, "texto": format_export_record(table, f)}
            for n, f in enumerate(lines)
        ]
    return [record | {"id_linea": line_id} for line_id, record in enumerate(records)]


def generate_edge_case_tables(seed: int = 1) -> dict[Table, Rows]:
    """Generate edge-case rows for all eleven tables."""
    generator = _EdgeCaseGenerator(seed)
    return generator.source_tables(CART_IDS) | {
        CART_CHANGES: generator.changes([generator.cart_change() for _ in range(240)]),
        CLIENT_CHANGES: generator.changes(
            [generator.client_core(generator.key(44) or 2) for _ in range(90)]
        ),
        EXPORT_RECORDS: generator.export_records(),
        ERASURE_REQUESTS: generator.erasure_requests(),
    }
