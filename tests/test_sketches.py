"""Estimates within their stated bounds, exact sampling, rankings and graph groups."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F
from rawdata import T, land, purchase

from spendwise import reports
from spendwise.operators import graph, ranking


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_heavy_hitters(spark, request, folder):
    from compare import duck_rows

    from spendwise.operators import sketches
    data_dir = request.getfixturevalue(folder)
    got = {r[0]: r[1] for r in reports.approx_top_merchants(spark, data_dir).collect()}
    rows = reports.tables.card_purchases(spark, data_dir).where("merchant_id IS NOT NULL")
    n = rows.count()
    exact = {r[0]: r[1] for r in rows.groupBy("merchant_id").count().collect()}
    _, heavy = duck_rows(data_dir, sketches.EXACT_TOP_MERCHANTS_SQL)
    assert {m for m, _ in heavy} <= set(got)
    assert all(exact[m] >= 0.009 * n and abs(exact[m] - c) <= 0.001 * n for m, c in got.items())


def test_heavy_hitters_with_few_counters(spark):
    from spendwise.operators import sketches
    # Made-up merchant ids: one merchant with a third of the rows, the rest spread thin.
    ids = [7] * 3000 + [1000 + i % 4000 for i in range(6000)] + [8] * 200
    df = spark.createDataFrame([(i,) for i in ids], "merchant_id long").repartition(5)
    got = {r[0]: r[1] for r in sketches.approx_top_merchants(df, 0.01, counters=50).collect()}
    n = len(ids)
    assert 7 in got and abs(got[7] - 3000) <= n / 51
    assert 8 in got and all(m in (7, 8) for m in got)


def test_daily_distinct_clients_bounds(spark, small_dir):
    got = {(r[0], r[1]): r[2] for r in reports.approx_daily_distinct_clients(spark, small_dir).collect()}
    p = reports.tables.card_purchases(spark, small_dir).where("client_id IS NOT NULL AND date IS NOT NULL")
    day = p.groupBy(F.to_date("date").alias("d")).agg(F.count_distinct("client_id"))
    month = p.groupBy(F.trunc(F.to_date("date"), "month").alias("d")).agg(F.count_distinct("client_id"))
    exact = {("day", r[0]): r[1] for r in day.collect()}
    exact.update({("month", r[0]): r[1] for r in month.collect()})
    assert set(got) == set(exact)
    errs = [abs(got[k] - v) / v for k, v in exact.items()]
    assert max(errs) <= 0.15
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_quantiles_within_rank_bounds(spark, small_dir):
    tx = reports.clean_transactions(spark, small_dir).where("amount IS NOT NULL")
    got = {(r[0], r[1]): r for r in reports.amount_quantiles_by_industry(spark, small_dir).collect()}
    groups = {}
    for r in tx.select("year", "merchant_industry", "amount").collect():
        groups.setdefault((r[0], r[1]), []).append(r[2])
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[key][col]]
            assert any(abs(k - target) <= 0.01 * n + 1e-9 for k in ranks), (key, col)


def test_column_profiles(spark, odd_dir):
    exact = {(r[0], r[1]): r for r in reports.raw_column_profile(spark, odd_dir).collect()}
    approx = {(r[0], r[1]): r for r in reports.approx_column_profile(spark, odd_dir).collect()}
    assert set(exact) == set(approx) and len(exact) == 12 + 13 + 11
    for key, r in exact.items():
        a = approx[key]
        assert (a["rows"], a["null_count"]) == (r["rows"], r["null_count"])
        if r["distinct_count"] <= 1:
            assert a["approx_distinct"] == r["distinct_count"]
        else:
            assert abs(a["approx_distinct"] - r["distinct_count"]) <= 0.15 * r["distinct_count"]
    amount = exact[("card_purchases", "amount")]
    p = reports.tables.card_purchases(spark, odd_dir)
    assert amount["distinct_count"] == p.select("amount").where("amount IS NOT NULL").distinct().count()
    assert amount["min_text"] == p.agg(F.min("amount")).first()[0]


def test_stratified_sample(spark, small_dir):
    a = reports.stratified_transaction_sample(spark, small_dir)
    b = reports.stratified_transaction_sample(spark, small_dir)
    ra, rb = sorted(map(repr, a.collect())), sorted(map(repr, b.collect()))
    assert ra == rb
    tx = reports.clean_transactions(spark, small_dir)
    n = {(r[0], r[1]): r[2] for r in tx.groupBy("year", "merchant_industry").count().collect()}
    s = {(r[0], r[1]): r[2] for r in a.groupBy("year", "merchant_industry").count().collect()}
    for key, size in n.items():
        k = s.get(key, 0)
        expect = 0.01 * size
        assert expect - 3 * math.sqrt(expect) - 1 <= k <= expect + 3 * math.sqrt(expect) + 1
    assert a.subtract(tx).count() == 0
    bigger = ranking.stratified_sample(tx, ["year", "merchant_industry"], 0.2, 7)
    assert bigger.count() == sum(int(0.2 * v + 1e-9) for v in n.values())
    assert bigger.exceptAll(tx).count() == 0


def test_global_positions_are_consecutive(spark):
    df = spark.range(0, 5000).withColumn("k", (F.col("id") * 7919) % 1000)
    pos = ranking.global_positions(df.repartition(13), [F.col("k"), F.col("id")], "p")
    got = [r["id"] for r in pos.orderBy("p").collect()]
    want = [r["id"] for r in df.orderBy("k", "id").collect()]
    assert got == want
    assert pos.agg(F.min("p"), F.max("p")).first() == (1, 5000)


def test_tiles_like_ntile(spark):
    for count in (1, 4, 5, 7, 23):
        df = spark.range(1, count + 1).withColumn("n", F.lit(count))
        got = [r[0] for r in df.select(ranking.tile_of(F.col("id"), F.col("n"), 5)).collect()]
        q, r = divmod(count, 5)
        sizes = [q + 1] * r + [q] * (5 - r)
        want = [g + 1 for g, size in enumerate(sizes) for _ in range(size)]
        assert got == want


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_shared_card_groups_match_union_find(spark, small_dir):
    got = {r[0]: tuple(r[1:]) for r in reports.shared_card_client_groups(spark, small_dir).collect()}
    p = reports.tables.card_purchases(spark, small_dir)
    c = reports.tables.payment_cards(spark, small_dir)
    edges = [(("c", r[0]), ("k", r[1])) for r in
             p.where("client_id IS NOT NULL AND card_id IS NOT NULL").select("client_id", "card_id").collect()]
    edges += [(("c", r[0]), ("k", r[1])) for r in
              c.where("client_id IS NOT NULL").select("client_id", "id").collect()]
    comp = _union_find(edges)
    members = {}
    for node, root in comp.items():
        members.setdefault(root, []).append(node)
    want = {}
    for nodes in members.values():
        clients = sorted(i for t, i in nodes if t == "c")
        cards = [i for t, i in nodes if t == "k"]
        if len(clients) >= 2:
            for cl in clients:
                want[cl] = (clients[0], len(clients), len(cards))
    assert got == want


def test_components_on_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(0, 200)], "u long, v long")
    comp = graph.connected_components(edges)
    assert {r[0] for r in comp.select("component").distinct().collect()} == {0}
    assert comp.count() == 201


def test_affinity_pairs_are_ordered_and_consistent(spark, small_dir):
    pairs = reports.industry_affinity_pairs(spark, small_dir).collect()
    assert pairs and all(r["industry_a"] != r["industry_b"] for r in pairs)
    keyed = {(r["industry_a"], r["industry_b"]): r for r in pairs}
    for (a, b), r in keyed.items():
        assert keyed[(b, a)]["both_clients"] == r["both_clients"]
        assert r["lift"] == pytest.approx(keyed[(b, a)]["lift"])


def test_models_cover_every_client_and_purchase(spark, small_dir, workdir):
    seg = reports.client_segments_kmeans(spark, small_dir)
    tx = reports.clean_transactions(spark, small_dir)
    assert seg.count() == tx.where("client_id IS NOT NULL").select("client_id").distinct().count()
    assert seg.select("segment").distinct().count() > 1
    scores = reports.transaction_anomaly_scores(spark, small_dir)
    assert scores.count() == reports.dedup_transactions(spark, small_dir).count()
    assert scores.where("score IS NULL").count() == 0
    fc = reports.monthly_spend_forecast(spark, small_dir)
    industries = tx.where("amount IS NOT NULL AND year IS NOT NULL").select("merchant_industry").distinct().count()
    assert fc.count() == 12 * industries


def test_anomaly_score_ranks_an_outlier_high(spark, workdir):
    rows = [purchase(i, T(2019, 1, 1 + i % 28, 12), 1, 1, "$20.00", merchant_id=1) for i in range(60)]
    rows.append(purchase(99, T(2019, 2, 1, 3), 1, 1, "$5000.00", merchant_id=77, state="ZZ"))
    raw = land(spark, os.path.join(workdir, "raw"), card_purchases=rows)
    top = reports.transaction_anomaly_scores(spark, raw).orderBy(F.col("score").desc()).first()
    assert top["id"] == 99


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_city_variants_match_python(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    cities = [r[0] for r in reports.tables.card_purchases(spark, data_dir)
              .where("merchant_city IS NOT NULL").select("merchant_city").collect()]
    counts = {}
    for c in cities:
        counts[c] = counts.get(c, 0) + 1
    forms = {}
    for c in counts:
        forms.setdefault(c.strip().lower(), set()).add(c)
    want = {(f, c, counts[c]) for f, spellings in forms.items() if len(spellings) >= 2
            for c in spellings}
    got = {tuple(r) for r in reports.merchant_city_variants(spark, data_dir).collect()}
    assert got == want


def test_sample_does_not_depend_on_partitioning(spark, small_dir):
    tx = reports.transactions(spark, small_dir)
    a = ranking.stratified_sample(tx.repartition(3), ["year", "merchant_industry"], 0.05, 11)
    b = ranking.stratified_sample(tx.repartition(7, "id"), ["year", "merchant_industry"], 0.05, 11)
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))
    c = ranking.stratified_sample(tx, ["year", "merchant_industry"], 0.05, 12)
    assert sorted(map(repr, a.collect())) != sorted(map(repr, c.collect()))
