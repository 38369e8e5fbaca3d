"""Parallel CSV reading tests. Synthetic records target tasks whose split starts mid-record."""

import random

import pytest

from cartlake.plans.load.validation import validate_records
from cartlake.sources.catalog import PAYMENT_STATES
from cartlake.sources.csv_records import read_records
from cartlake.sources.records import split_records
from tests.awkward_shop import format_export_record
from tests.support import collect_sorted

FIELDS = [
    "",
    "plain",
    "a;b",
    'say "x"',
    "\n",
    "one\n\ntwo",
    '1;"\n2;x;y\n"',
    ";\n;",
    "ñ\n" * 300,
]


@pytest.fixture
def small_splits(cramped):
    cramped.conf.set("spark.sql.files.maxPartitionBytes", "700")
    return cramped


def write_export(path, seed: int, line_end: str = "\n") -> list[str]:
    """Write a CSV file of edge-case records and return them, including the header."""
    choices = random.Random(seed).choices
    rows = [
        list(PAYMENT_STATES.columns),
        *([str(n), *choices(FIELDS, k=2)] for n in range(60)),
    ]
    records = [format_export_record(PAYMENT_STATES, fields) for fields in rows]
    records[20:20] = ['98;a 20" screen;x', "", '99;5" by 7" or 9";"a\nb"']
    path.write_bytes("".join(record + line_end for record in records).encode())
    return records


@pytest.fixture(params=["one task", "many tasks"])
def reader(request, spark, small_splits):
    return small_splits if request.param == "many tasks" else spark


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_records_preserves_text_order_and_line_numbers(reader, tmp_path, line_end):
    file_names = enumerate(["a.csv", "b.csv"])
    records_by_file = {
        name: write_export(tmp_path / name, seed, line_end) for seed, name in file_names
    }
    records_df = read_records(reader, {PAYMENT_STATES: str(tmp_path)})
    actual_df = records_df.selectExpr(
        "id_linea", "substring_index(archivo, '/', -1)", "nro", "texto"
    )
    assert [row[1:] for row in collect_sorted(actual_df)] == [
        (name, sum(previous.count("\n") + 1 for previous in texts[:index]), text)
        for name, texts in records_by_file.items()
        for index, text in enumerate(texts)
    ]


def test_mixed_line_endings_and_unclosed_quotes_do_not_drop_records(reader, tmp_path):
    valid_records = [(f"{n};Pago;", "ok") for n in range(10, 400)]
    expected = [
        ("1;a\rb;c", "ok"),
        ('2;"a\r\nb";c', "ok"),
        ('3;"stray;c', "open_quote"),
        *valid_records[:20],
        ('4;"two\nlines";c', "ok"),
        ('5;"too long;c', "open_quote"),
        *valid_records[20:370],
        ('6;20";c', "ok"),
        ('7;x;"never closed', "open_quote"),
        *valid_records[370:],
    ]
    lines = ["", "id;estado;nota", *(text for text, _ in expected)]
    (tmp_path / "states.csv").write_bytes("\n".join(lines).encode())
    records_df = read_records(
        reader, {PAYMENT_STATES: str(tmp_path)}, max_record_bytes=1000
    )
    validated = validate_records(records_df)
    actual = collect_sorted(validated.dimensions.select("nro", "texto", "verdict"))
    assert [row[1:] for row in actual] == expected
    fields = collect_sorted(
        split_records(validated.accepted(PAYMENT_STATES), PAYMENT_STATES).filter(
            "id < 3"
        )
    )
    assert fields == [("1", "a\rb", "c"), ("2", "a\r\nb", "c")]
