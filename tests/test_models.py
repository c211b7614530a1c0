"""Held-out checks of the trend fit and forecast on monthly spend histories built here."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spendwise.operators import trend


def monthly_tx(spark, series):
    """One clean-transaction-like row per (industry, year, month) carrying that month's spend."""
    rows = [(1, ind, y, m, Decimal(str(round(v, 2)))) for ind, pts in series.items()
            for (y, m), v in pts]
    return spark.createDataFrame(rows, "id long, merchant_industry string, year int, month int, "
                                       "amount decimal(18,2)")


def months(start_year, n):
    return [(start_year + i // 12, i % 12 + 1) for i in range(n)]


def test_linear_history_is_forecast_exactly(spark):
    pts = [((y, m), 1000 + 25 * i) for i, (y, m) in enumerate(months(2015, 36))]
    fc = trend.monthly_spend_forecast(monthly_tx(spark, {"Groceries": pts})).orderBy("year", "month")
    got = [(r["year"], r["month"], r["forecast_spent"]) for r in fc.collect()]
    assert [(y, m) for y, m, _ in got] == months(2018, 12)
    for i, (_, _, v) in enumerate(got):
        assert v == pytest.approx(1000 + 25 * (36 + i), rel=1e-9)
    fit = trend.industry_spend_trend(monthly_tx(spark, {"Groceries": pts})).first()
    assert fit["slope"] == pytest.approx(25.0) and fit["r2"] == pytest.approx(1.0)


def test_seasonal_forecast_beats_flat_mean_on_held_out_year(spark):
    season = [math.sin(2 * math.pi * k / 12) * 300 for k in range(12)]
    history = [((y, m), 2000 + 10 * i + season[m - 1]) for i, (y, m) in enumerate(months(2014, 60))]
    train, held = history[:48], history[48:]
    fc = trend.monthly_spend_forecast(monthly_tx(spark, {"Travel": train}))
    got = {(r["year"], r["month"]): r["forecast_spent"] for r in fc.collect()}
    model_err = sum(abs(got[k] - v) for k, v in held)
    mean = sum(v for _, v in train) / len(train)
    flat_err = sum(abs(mean - v) for _, v in held)
    assert model_err < 0.25 * flat_err


def test_flat_and_single_month_industries(spark):
    flat = [((y, m), 500) for y, m in months(2016, 6)]
    single = [((2019, 5), 42)]
    df = trend.industry_spend_trend(monthly_tx(spark, {"Flat": flat, "Once": single}))
    got = {r["merchant_industry"]: r for r in df.collect()}
    assert got["Flat"]["slope"] == pytest.approx(0.0) and got["Flat"]["r2"] is None
    assert got["Once"]["slope"] is None and got["Once"]["intercept"] is None
    assert got["Once"]["months"] == 1
    fc = trend.monthly_spend_forecast(monthly_tx(spark, {"Once": single}))
    assert fc.where(F.col("forecast_spent") != 42).count() == 0


def test_segments_separate_distinct_spend_profiles(spark):
    import datetime as dt

    from spendwise.operators import segments
    rows, users = [], []
    for c in range(40):
        big = c % 2 == 0
        for k in range(30 if big else 2):
            rows.append((c * 100 + k, c, dt.date(2019, 12, 1 + k % 28),
                         Decimal("900.00") if big else Decimal("10.00")))
        users.append((c, 40 if big else 22, Decimal("150000.00") if big else Decimal("20000.00")))
    tx = spark.createDataFrame(rows, "id long, client_id long, date date, amount decimal(18,2)")
    people = spark.createDataFrame(users, "id long, current_age int, yearly_income decimal(18,2)")
    seg = segments.client_segments_kmeans(tx, people, dt.date(2020, 1, 1), k=2)
    got = {r["client_id"]: r["segment"] for r in seg.collect()}
    assert len(got) == 40
    assert len({got[c] for c in got if c % 2 == 0}) == 1
    assert len({got[c] for c in got if c % 2 == 1}) == 1
    assert got[0] != got[1]
