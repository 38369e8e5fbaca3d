"""Edge-case tests for column expressions. All names and addresses are synthetic."""

import datetime as dt
import unicodedata

import pytest
from pyspark.sql import Column
from pyspark.sql.functions import expr, lit

from cartlake.functions.dates import utc_date, zoned_date
from cartlake.functions.money import money_sum, percentage, report_sum
from cartlake.functions.parsing import build_parse_sql
from cartlake.functions.text import (
    to_ascii_letters,
    clean_email,
    capitalize_name,
    upper_trimmed,
)
from tests.support import make_df, collect_sorted


def assert_expression_results(
    spark, data_type: str, expression: Column, expected: dict
) -> None:
    input_df = make_df(spark, f"value {data_type}", ((value,) for value in expected))
    assert (
        dict(collect_sorted(input_df.select("value", expression.alias("result"))))
        == expected
    )


def test_clean_email_preserves_local_part_and_lowercases_domain(spark):
    expected = {
        "Ab@X.EXAMPLE": "Ab@x.example",
        " a@É.example ": " a@é.example ",
        "a@B@C": "a@b",
        "a@@C": "a@",
        "@": "@",
        "no-at": None,
        "": None,
        None: None,
    }
    assert_expression_results(spark, "string", clean_email("value"), expected)


def test_upper_trimmed_strips_only_ascii_spaces(spark):
    expected = {"  río seco ": "RÍO SECO", " sur\t": "SUR\t", "sur ": "SUR ", " ": ""}
    assert_expression_results(spark, "string", upper_trimmed("value"), expected)


def test_capitalize_name_splits_words_on_spaces_only(spark):
    expected = {
        "JUAN pérez-lópez o'neil": "Juan Pérez-lópez O'neil",
        " éva  ñu\tx": " Éva  Ñu\tx",
    }
    assert_expression_results(spark, "string", capitalize_name("value"), expected)


def test_to_ascii_letters_matches_nfd_normalization(spark):
    texts = ["RÍO SECO", "RÍO", "ÑANDÚ-2", "Ø-", "ÅNGSTRÖM", "ẤB", ""]
    expected = {
        text: "".join(c for c in unicodedata.normalize("NFD", text) if "A" <= c <= "Z")
        for text in texts
    }
    assert_expression_results(spark, "string", to_ascii_letters("value"), expected)


def test_dates_ignore_session_time_zone(spark):
    epoch = dt.date(1970, 1, 1)
    day_before_epoch = dt.date(1969, 12, 31)
    expected_utc = {
        0: epoch,
        -1: day_before_epoch,
        86_399: epoch,
        2**31 - 1: dt.date(2038, 1, 19),
        2**62: None,
    }
    assert_expression_results(spark, "bigint", utc_date("value"), expected_utc)
    assert_expression_results(
        spark,
        "bigint",
        zoned_date("value", "-03:00"),
        {10_799: day_before_epoch, 10_800: epoch},
    )


def test_money_sum_is_exact(spark):
    amounts_df = make_df(
        spark, "amount double", [(0.1,)] * 1000 + [(0.2,), (None,), (-0.07,)]
    )
    assert amounts_df.agg(money_sum("amount")).first()[0] == 100.13
    assert (
        amounts_df.filter("amount IS NULL").agg(money_sum("amount")).first()[0] is None
    )


def test_report_sum_preserves_fractional_cents(spark):
    amounts_df = make_df(
        spark, "amount double", [(0.0041,)] * 1000 + [(1.2346,), (None,)]
    )
    assert amounts_df.agg(report_sum("amount")).first()[0] == 5.335
    assert (
        amounts_df.filter("amount IS NULL").agg(report_sum("amount")).first()[0] is None
    )


def test_percentages_round_half_up(spark):
    assert_expression_results(
        spark, "int", percentage("value", lit(64)), {1: 1.563, 64: 100.0}
    )


@pytest.mark.parametrize(("data_type", "bits"), [("int", 32), ("bigint", 64)])
def test_out_of_range_and_malformed_integers_parse_to_null(spark, data_type, bits):
    limit = 2 ** (bits - 1)
    boundary_values = [
        sign * (limit + offset)
        for sign in (1, -1)
        for offset in (-(10**6), -10, -1, 0, 1, 10**6)
    ]
    expected = {str(n): n if -limit <= n < limit else None for n in boundary_values}
    expected |= {"0" * 30 + "7": 7, "-0": 0}
    expected |= dict.fromkeys(["", " 1", "1\n", "+1", "1.0", "1e3", "-", "١"])
    assert_expression_results(
        spark, "string", expr(build_parse_sql("value", data_type)), expected
    )


def test_doubles_and_dates_are_parsed_strictly(spark):
    doubles = {"-1.50": -1.5, "7": 7.0} | dict.fromkeys(
        ["1,5", ".5", "5.", "NaN", "9" * 400]
    )
    assert_expression_results(
        spark, "string", expr(build_parse_sql("value", "double")), doubles
    )
    dates = {"2024-02-29": dt.date(2024, 2, 29)} | dict.fromkeys(
        ["2023-02-29", "2023-1-1", "2023"]
    )
    assert_expression_results(
        spark, "string", expr(build_parse_sql("value", "date")), dates
    )
