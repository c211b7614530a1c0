"""Hand-computed marts over the small golden fixture."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from rawdata import GOLDEN, land

from spendwise import reports
from spendwise.operators import marts

d = dt.date


@pytest.fixture(scope="module")
def golden_dir(spark, tmp_path_factory):
    return land(spark, str(tmp_path_factory.mktemp("golden")), **GOLDEN)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_client_summary(spark, golden_dir):
    got = rows(reports.client_summary(spark, golden_dir))
    want = sorted([
        (2019, 1, "Female", "18-24", 2, D("80.00"), 40.0, d(2019, 1, 5), d(2019, 1, 20)),
        (2019, 1, "Male", ">65", 1, D("20.00"), 20.0, d(2019, 1, 25), d(2019, 1, 25)),
        (2020, 2, "Female", "<18", 1, None, None, d(2020, 2, 10), d(2020, 2, 10)),
        (2020, 2, "Male", ">65", 1, D("1234.56"), 1234.56, d(2020, 2, 29), d(2020, 2, 29)),
        (2022, 3, None, None, 1, D("0.00"), 0.0, d(2022, 3, 1), d(2022, 3, 1)),
        (2023, 12, "Female", "18-24", 1, D("50.00"), 50.0, d(2023, 12, 31), d(2023, 12, 31)),
    ], key=repr)
    assert got == want


def test_merchant_summary(spark, golden_dir):
    df = reports.merchant_summary(spark, golden_dir)
    assert df.columns == list(marts.MERCHANT_SUMMARY_LABELS.values())
    got = {(r[0], r[1], r[2], r[3]): tuple(r[4:]) for r in df.collect()}
    assert got[(2019, 1, "Austin", "Grocery")][:2] == (3, D("100.00"))
    assert got[(2019, 1, "Austin", "Grocery")][2] == pytest.approx(100 / 3)
    assert got[(2019, 1, "Austin", "Grocery")][3] == 2
    assert got[(2020, 2, "Boston", "Restaurants")] == (1, None, None, 1)
    assert got[(2020, 2, "N/A", "N/A")] == (1, D("1234.56"), 1234.56, 1)
    assert got[(2022, 3, "Boston", "Restaurants")] == (1, D("0.00"), 0.0, 1)
    assert got[(2023, 12, "Austin", "Grocery")] == (1, D("50.00"), 50.0, 1)
    assert len(got) == 5


def test_card_summary(spark, golden_dir):
    got = rows(reports.card_summary(spark, golden_dir))
    want = sorted([
        (2019, 1, "Credit", "Beta", 1, D("20.00"), 20.0, D("20.00"), D("20.00")),
        (2019, 1, "Debit", "Alpha", 2, D("80.00"), 40.0, D("100.00"), D("-20.00")),
        (2020, 2, "Credit", "Beta", 1, D("1234.56"), 1234.56, D("1234.56"), D("1234.56")),
        (2020, 2, "Debit", "Alpha", 1, None, None, None, None),
        (2022, 3, None, None, 1, D("0.00"), 0.0, D("0.00"), D("0.00")),
        (2023, 12, "Debit", "Alpha", 1, D("50.00"), 50.0, D("50.00"), D("50.00")),
    ], key=repr)
    assert got == want


def test_yoy_growth(spark, golden_dir):
    got = {r[0]: tuple(r[1:]) for r in reports.yoy_growth(spark, golden_dir).collect()}
    assert got[2019] == (D("100.00"), None, None)
    assert got[2020][:2] == (D("1234.56"), D("100.00"))
    assert got[2020][2] == pytest.approx(11.3456)
    assert got[2022] == (D("0.00"), D("1234.56"), pytest.approx(-1.0))
    assert got[2023] == (D("50.00"), D("0.00"), None)


def test_client_recency(spark, golden_dir):
    got = rows(reports.client_recency(spark, golden_dir, as_of=d(2024, 1, 1)))
    assert got == sorted([
        (1, 3, d(2023, 12, 31), 1),
        (2, 2, d(2020, 2, 29), 1402),
        (3, 1, d(2020, 2, 10), 1421),
        (99, 1, d(2022, 3, 1), 671),
    ], key=repr)


def test_roll_ups_equal_mart_totals(spark, golden_dir):
    by_age = {r[0]: r[1] for r in reports.spend_by_age(spark, golden_dir).collect()}
    assert by_age == {"18-24": D("130.00"), ">65": D("1254.56"), "<18": None, None: D("0.00")}
    by_year = {(r[0], r[1]): r[2] for r in reports.spend_by_year_gender(spark, golden_dir).collect()}
    assert by_year[(2019, "Female")] == D("80.00")
    assert by_year[(2020, "Male")] == D("1234.56")


def test_growth_as_percent(spark, golden_dir):
    got = {r[0]: r[3] for r in reports.yoy_growth_percent(spark, golden_dir).collect()}
    assert got[2020] == "1134.56%"
    assert got[2022] == "-100.00%"
    assert got[2019] is None


def _types(schema):
    return [(f.name, f.dataType) for f in schema.fields]


def test_clean_tables_match_declared_schemas(spark, golden_dir):
    from spendwise import schemas
    assert _types(reports.clean_transactions(spark, golden_dir).schema) == _types(schemas.TRANSACTIONS)
    assert _types(reports.clean_cardholders(spark, golden_dir).schema) == _types(schemas.USERS_DATA)
    assert _types(reports.clean_payment_cards(spark, golden_dir).schema) == _types(schemas.CARD_DATA)


def test_unknown_code_and_missing_text(spark, golden_dir):
    tx = {r["id"]: r for r in reports.clean_transactions(spark, golden_dir).collect()}
    assert tx[4]["mcc_id"] is None and tx[4]["merchant_industry"] == "N/A"
    assert tx[4]["merchant_city"] == "N/A" and tx[4]["merchant_state"] == "N/A"
    assert tx[5]["amount"] is None and tx[5]["currency"] == "N/A"
    assert tx[2]["date"] == d(2019, 1, 20) and tx[2]["amount"] == D("-20.00")
    assert tx[1]["merchant_industry"] == "Grocery"
    assert tx[5]["merchant_industry"] == "Restaurants"


def test_users_and_cards(spark, golden_dir):
    users = {r["id"]: r for r in reports.clean_cardholders(spark, golden_dir).collect()}
    assert users[2]["currency"] is None and users[2]["yearly_income"] == D("50000.00")
    assert users[1]["currency"] == "USD"
    cards = {r["id"]: r for r in reports.clean_payment_cards(spark, golden_dir).collect()}
    assert cards[10]["acct_open_date"] == d(2012, 9, 30)
    assert cards[10]["expires_date"] == d(2024, 2, 29)
    assert cards[10]["card_number"] == "0000000000000010"
    assert cards[30]["expires_date"] is None and cards[30]["credit_limit"] is None
    assert "cvv" not in reports.clean_payment_cards(spark, golden_dir).columns


def test_period_filter_keeps_both_ends(spark, golden_dir):
    ids = {r["id"] for r in reports.spend_in_period(spark, golden_dir, 2019, 1).collect()}
    assert ids == {1, 2, 3, 4, 5}
