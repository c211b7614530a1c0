"""Edge cases of the column expressions, evaluated by Spark with ANSI mode on and off."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from spendwise.functions import (
    age_band, currency_code, dti_band, format_percent, growth_ratio, integer_key,
    mask_card_number, month_year_end, normal_city, parse_amount, score_band, trim_spaces,
)


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", before)


def one_col(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {type_}")
    return [r[0] for r in df.select(expr("x")).collect()]


def test_parse_amount_whole_values(ansi):
    got = one_col(ansi, ["$1234.56", "$-123.45", "$1234567.89", "$1.005", "€5", "12.50",
                         "-12.50", "$+3", "$.5"], parse_amount)
    assert got == [D("1234.56"), D("-123.45"), D("1234567.89"), D("1.01"), D("5.00"),
                   D("12.50"), D("-12.50"), D("3.00"), D("0.50")]


def test_parse_amount_unreadable_is_null(ansi):
    got = one_col(ansi, ["$1,200", "$abc", "$", "-$5.00", None, " $5.00", "", "$1e3", "$ 5",
                         "$5.00.1"], parse_amount)
    assert got == [None] * 10


def test_parse_amount_can_cut_like_older_output(ansi):
    got = one_col(ansi, ["$1234.56", "$-123.45", "$1234567.89"],
                  lambda c: parse_amount(c, max_chars=6))
    assert got == [D("1234.50"), D("-123.40"), D("123456.00")]


def test_currency_code(ansi):
    got = one_col(ansi, ["$5", "€5", "12.50", None, "-$5", " $5", ""], currency_code)
    assert got == ["USD", "€", None, None, None, " ", None]


def test_month_texts(ansi):
    got = one_col(ansi, ["02/2024", "02-2024", "02/2023", "07/2023 ", "11-2022", "13/2020",
                         "2/2024", "02/24", "", None, "00/2019"], month_year_end)
    assert got == [dt.date(2024, 2, 29), dt.date(2024, 2, 29), dt.date(2023, 2, 28),
                   dt.date(2023, 7, 31), dt.date(2022, 11, 30)] + [None] * 6


def test_integer_keys(ansi):
    assert one_col(ansi, ["0742", "742", "x", "5.9", "", None, "99999999999"],
                   integer_key) == [742, 742, None, None, None, None, None]


def test_trim_spaces_keeps_tabs(ansi):
    assert one_col(ansi, [" Grocery ", "Insurance\t", "\tX "], trim_spaces) == \
        ["Grocery", "Insurance\t", "\tX"]


def test_age_bands(ansi):
    got = one_col(ansi, [17, 18, 24, 25, 64, 65, 90, None], age_band, "int")
    assert got == ["<18", "18-24", "18-24", "25-34", "55-64", ">65", ">65", None]


def test_score_bands(ansi):
    got = one_col(ansi, [300, 579, 580, 669, 670, 740, 799, 800, None], score_band, "int")
    assert got == ["<580", "<580", "580-669", "580-669", "670-739", "740-799", "740-799",
                   "800+", None]


def test_dti_bands(ansi):
    got = one_col(ansi, [0.0, 0.5, 1.0, 2.5, 3.0, None], dti_band, "double")
    assert got == ["none", "<1", "1-2", "2-3", ">=3", None]


def test_growth_ratio(ansi):
    df = ansi.createDataFrame([(D("50.00"), D("-100.00")), (D("1.00"), D("0.00")),
                               (D("2.00"), None)], "c decimal(28,2), p decimal(28,2)")
    got = [r[0] for r in df.select(growth_ratio("c", "p")).collect()]
    assert got == [pytest.approx(-1.5), None, None]


def test_format_percent(ansi):
    got = one_col(ansi, [0.125, 0.00125, None, -1.0], format_percent, "double")
    assert got == ["12.50%", "0.13%", None, "-100.00%"]


def test_mask_card_number(ansi):
    got = one_col(ansi, ["0000000000000010", "1234", "12", None, "12345"], mask_card_number)
    assert got == ["************0010", "1234", "12", None, "*2345"]


def test_normal_city(ansi):
    got = one_col(ansi, [" Lakeview ", "LAKEVIEW", "Aé", "AE\t"], normal_city)
    assert got == ["lakeview", "lakeview", "aé", "ae"]
