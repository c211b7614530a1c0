"""Refunds and travel where time blocks matter, against plain searches. The purchases are made up."""

from __future__ import annotations

import math
import random

import pytest
from rawdata import T, purchase

from spendwise import schemas
from spendwise.operators import refunds, travel


def test_origins_in_earlier_blocks(spark):
    random.seed(2)
    rows, cents = [], {}
    for i in range(600):
        amount = random.choice([-1, 1, 1]) * random.randint(1, 900)
        time = T(random.randint(2012, 2019), random.randint(1, 12), random.randint(1, 28), random.randint(0, 2))
        card, merchant = random.choice([1, 1, 2]), random.choice([5, 5, 6])
        cents[i] = (time, card, merchant, amount)
        rows.append(purchase(i, time, 1, card, f"${amount / 100:.2f}", merchant_id=merchant))
    found = refunds.refund_origins(spark.createDataFrame(rows, schemas.CARD_PURCHASES)).collect()
    assert len(found) == sum(x[3] < 0 for x in cents.values())
    for r in found:
        time, card, merchant, amount = cents[r.id]
        origins = [(t, i) for i, (t, c, m, a) in cents.items() if (c, m) == (card, merchant) and t < time and a >= -amount]
        assert r.purchase_id == (max(origins)[1] if origins else None)


@pytest.mark.parametrize("place, km", [((0.0, 90.0), math.pi / 2 * 6371), ((0.0, 180.0), math.pi * 6371), ((0.0, 0.0), 0.0)])
def test_distances_on_the_sphere(spark, place, km):
    columns = [travel.F.lit(x) for x in (0.0, 0.0, *place)]
    assert math.isclose(spark.range(1).select(travel.sphere_distance_km(*columns)).first()[0], km, abs_tol=1e-6)


def test_previous_rows_cross_blocks(spark):
    times = sorted(random.Random(1).sample(range(10_000), 200))
    rows = [(key, at, at) for key in ("a", "b") for at in times]
    found = travel.with_previous(spark.createDataFrame(rows, "key string, at bigint, id bigint"), "key", ["at", "id"], 300)
    before = dict(zip(times, [None, *times]))
    assert {(r.key, r.at, r.previous and r.previous["at"]) for r in found.collect()} == {
        (key, at, before[at]) for key, at, _ in rows}
