"""Property tests: the Spark money and month rules against a plain Python statement of them."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from spendwise.functions import currency_code, month_year_end, parse_amount

PLAIN = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def money_rule(text):
    if text is None:
        return None, None
    symbol = text[0] if text and not (text[0].isascii() and (text[0].isdigit() or text[0] in "+-.")) else ""
    currency = "USD" if symbol == "$" else (symbol or None)
    rest = text[1:] if symbol else text
    if not PLAIN.fullmatch(rest):
        return currency, None
    value = Decimal(rest if rest not in ("+", "-") else "0").quantize(Decimal("0.01"), ROUND_HALF_UP)
    if abs(value) >= Decimal(10) ** 16:
        return currency, None
    return currency, value


def month_rule(text):
    if text is None or len(text) < 7:
        return None
    m = re.match(r"(0[1-9]|1[0-2]).([0-9]{4})", text, re.S)
    if not m or m.group(2) == "0000":
        return None
    year, month = int(m.group(2)), int(m.group(1))
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    return nxt - dt.timedelta(days=1)


money_text = st.one_of(
    st.none(),
    st.text(alphabet="$€-+.,0123456789 e", max_size=12),
    st.builds(lambda s, v: f"{s}{v}", st.sampled_from(["$", "€", "", "-", " ", "$-"]),
              st.decimals(min_value=-10**9, max_value=10**9, places=3, allow_nan=False)),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(money_text, min_size=1, max_size=40))
def test_money_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    got = [(r[0], r[1]) for r in df.select(currency_code("x"), parse_amount("x")).collect()]
    assert got == [money_rule(t) for t in texts]


month_text = st.one_of(
    st.none(),
    st.text(alphabet="0123456789/- ", max_size=9),
    st.builds(lambda m, sep, y, tail: f"{m:02d}{sep}{y:04d}{tail}", st.integers(0, 14),
              st.sampled_from(["/", "-", " ", "x"]), st.integers(0, 9999),
              st.sampled_from(["", " ", "x"])),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(month_text, min_size=1, max_size=40))
def test_month_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    got = [r[0] for r in df.select(month_year_end("x")).collect()]
    assert got == [month_rule(t) for t in texts]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(0, 40)), min_size=1, max_size=60))
def test_components_match_union_find(spark, edges):
    from spendwise.operators import graph
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    want = {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}
    df = spark.createDataFrame(edges, "u long, v long")
    got = {r[0]: r[1] for r in graph.connected_components(df).collect()}
    assert got == want


purchase_minutes = st.lists(
    st.tuples(st.integers(1, 3), st.sampled_from([0, 1, 29, 30, 31, 59, 60, 61, 90, 600])),
    min_size=1, max_size=40)


@settings(max_examples=12, deadline=None)
@given(purchase_minutes)
def test_velocity_and_sessions_match_brute_force(spark, steps):
    from spendwise import schemas
    from spendwise.operators import sequences
    base = dt.datetime(2019, 3, 1, 23, 0)
    clock, rows = {}, []
    for i, (card, gap) in enumerate(steps):
        clock[card] = clock.get(card, 0) + gap
        rows.append((i, base + dt.timedelta(minutes=clock[card]), 1, card, "$1.00", "Chip", i % 3,
                     "A", "B", "1", 1, base))
    df = spark.createDataFrame(rows, schemas.CARD_PURCHASES)
    by_card = {}
    for r in rows:
        by_card.setdefault(r[3], []).append((r[1], r[0]))
    want_alerts, want_sessions = {}, set()
    for card, items in by_card.items():
        items.sort()
        for t, i in items:
            n = sum(1 for u, _ in items if t <= u < t + dt.timedelta(minutes=60))
            if n >= 5:
                want_alerts[i] = n
        session = []
        for t, i in items + [(None, None)]:
            if t is None or (session and t - session[-1] > dt.timedelta(minutes=30)):
                if len(session) >= 3:
                    want_sessions.add((card, session[0], session[-1], len(session)))
                session = []
            if t is not None:
                session.append(t)
    got_alerts = {r["id"]: r["window_count"] for r in sequences.card_velocity_alerts(df).collect()}
    got_sessions = {(r["card_id"], r["session_start"], r["session_end"], r["purchases"])
                    for r in sequences.card_bursts(df).collect()}
    assert got_alerts == want_alerts
    assert got_sessions == want_sessions
