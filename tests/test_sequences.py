"""Block-split window operators against plain SQL windows on hand-built bursts."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import compare, duck_rows, spark_rows
from pyspark.sql import Window
from pyspark.sql import functions as F
from rawdata import T, land, purchase

from spendwise import reports, schemas
from spendwise.operators import sequences


def _burst_rows():
    rows = []
    n = 1
    # Card 1: six purchases in 50 minutes across midnight, with a tie on one minute.
    base = T(2019, 3, 1, 23, 40)
    for minutes in [0, 10, 10, 20, 45, 50]:
        rows.append(purchase(n, base + dt.timedelta(minutes=minutes), 1, 1, f"${n}.00"))
        n += 1
    # Card 2: gaps of exactly 30 minutes (same session) then 31 (new session).
    base = T(2019, 5, 2, 9, 0)
    for minutes in [0, 30, 60, 91, 121, 151]:
        rows.append(purchase(n, base + dt.timedelta(minutes=minutes), 2, 2, "$10.00"))
        n += 1
    # Card 3: five purchases spanning exactly 60 minutes: the last is outside the first's window.
    base = T(2019, 6, 3, 12, 0)
    for minutes in [0, 15, 30, 45, 60]:
        rows.append(purchase(n, base + dt.timedelta(minutes=minutes), 3, 3, None))
        n += 1
    # A hot card: many purchases a few minutes apart over several days.
    base = T(2019, 7, 1, 0, 0)
    for i in range(400):
        rows.append(purchase(n, base + dt.timedelta(minutes=7 * i), 4, 4, f"${i % 13}.50",
                             merchant_id=i % 5))
        n += 1
    rows.append(purchase(n, base + dt.timedelta(minutes=3), 4, 4, "$500.00"))
    n += 1
    # Undated and card-less rows, and a corrected copy of an id received later.
    rows.append(purchase(n, None, 1, 1, "$1.00"))
    rows.append(purchase(n + 1, T(2019, 3, 2, 0, 5), 1, None, "$1.00"))
    rows.append(purchase(1, base, 1, 1, "$99.00", received_at=T(2021, 1, 1)))
    return rows


@pytest.fixture(scope="module")
def bursts_dir(spark, tmp_path_factory):
    return land(spark, str(tmp_path_factory.mktemp("bursts")), card_purchases=_burst_rows())


@pytest.mark.parametrize("name,sql", [
    ("card_velocity_alerts", sequences.CARD_VELOCITY_ALERTS_SQL),
    ("card_bursts", sequences.CARD_BURSTS_SQL),
    ("client_running_spend", sequences.CLIENT_RUNNING_SPEND_SQL),
    ("client_spend_anomalies", sequences.CLIENT_SPEND_ANOMALIES_SQL),
])
def test_matches_plain_windows(spark, bursts_dir, name, sql):
    df = getattr(reports, name)(spark, bursts_dir)
    cols, want = duck_rows(bursts_dir, sql)
    assert df.columns == cols
    assert len(want) > 0
    assert compare(spark_rows(df), want) is None


def test_exact_window_edges(spark, bursts_dir):
    alerts = reports.card_velocity_alerts(spark, bursts_dir).collect()
    card1 = {r["id"]: r["window_count"] for r in alerts if r["card_id"] == 1}
    assert card1 == {2: 5, 3: 5}  # id 1 was corrected to a later time, so it left this run
    card3 = [r for r in alerts if r["card_id"] == 3]
    assert card3 == []  # the fifth purchase is exactly 60 minutes later, outside [t, t + 60)
    sessions = [r for r in reports.card_bursts(spark, bursts_dir).collect() if r["card_id"] == 2]
    assert sorted(r["purchases"] for r in sessions) == [3, 3]


@pytest.mark.parametrize("gap,least", [(7, 1), (30, 1), (30, 2), (31, 3), (24 * 60, 3), (3 * 24 * 60, 1)])
def test_sessions_of_any_gap_and_size(spark, bursts_dir, gap, least):
    latest = reports.latest_purchases(spark, bursts_dir)
    got = sequences.card_bursts(latest, gap, least)
    sql = (sequences.CARD_BURSTS_SQL.replace("INTERVAL 30 MINUTE", f"INTERVAL {gap} MINUTE")
           .replace("count(*) >= 3", f"count(*) >= {least}"))
    _, want = duck_rows(bursts_dir, sql)
    assert len(want) > 0
    assert compare(spark_rows(got), want) is None


def test_sessions_across_midnight(spark):
    midnight = T(2019, 3, 2)
    minutes = {
        1: [-30, 0, 30],                    # each exactly the gap after the one before
        2: [-31, 0, 30],                    # one minute more: the first is alone
        3: [-1, 1, 29],
        4: range(-1440, 2 * 1440, 30),      # never idle for three days
    }
    rows = [(card, midnight + dt.timedelta(minutes=m)) for card, ms in minutes.items() for m in ms]
    # Purchases without a merchant, an amount, a card or a date.
    rows += [(5, midnight)] * 3 + [(None, midnight)] * 3 + [(6, None)] * 3
    bought = [purchase(i, date, 1, card, None, merchant_id=None) for i, (card, date) in enumerate(rows)]
    found = sequences.card_bursts(spark.createDataFrame(bought, schemas.CARD_PURCHASES)).collect()
    assert {r.card_id: r.purchases for r in found} == {1: 3, 3: 3, 4: 144, 5: 3}
    assert {(r.merchants, r.total_spent) for r in found} == {(0, None)}
    assert sequences.card_bursts(spark.createDataFrame([], schemas.CARD_PURCHASES)).count() == 0


@pytest.mark.parametrize("block_minutes", [1, 7, 60, 24 * 60])
def test_running_totals_any_block_size(spark, block_minutes):
    rows = [(k % 3, i, (i * 37) % 1000 * 60_000_000, None if i % 11 == 0 else i % 7 - 3)
            for k, i in enumerate(range(300))]
    df = spark.createDataFrame(rows, "key int, id int, _t long, v int")
    got = sequences.running_totals(df, "key", ["_t", "id"], {"run": F.col("v")},
                                   block_micros=block_minutes * 60_000_000, seq_name="seq")
    w = Window.partitionBy("key").orderBy("_t", "id")
    want = df.select("key", "id", F.row_number().over(w).alias("seq"),
                     F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"))
    a = sorted(tuple(r) for r in got.select("key", "id", "seq", "run").collect())
    b = sorted(tuple(r) for r in want.collect())
    assert a == b
