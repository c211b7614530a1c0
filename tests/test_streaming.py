"""Streaming jobs: exactly-once results across stops and restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from compare import compare, spark_rows
from pyspark.sql import Window
from pyspark.sql import functions as F
from rawdata import GOLDEN, document, land, purchase

from spendwise import reports, schemas
from spendwise.operators import cleaning
from spendwise.operators.quality import dedup_transactions
from spendwise.operators.sequences import card_velocity_alerts
from spendwise.sources import storage, tables
from spendwise.streaming import jobs


def _land_files(spark, purchases, folder, parts):
    """Land purchases as ``parts`` files in receipt order."""
    ranked = purchases.withColumn("_r", F.ntile(parts).over(Window.orderBy("received_at", "id")))
    for i in range(1, parts + 1):
        (ranked.where(F.col("_r") == i).drop("_r").coalesce(1)
         .write.mode("append").parquet(folder))


def test_clean_stream_restart_is_exactly_once(spark, small_dir, workdir):
    purchases = tables.card_purchases(spark, small_dir)
    codes = reports.mcc_codes(spark, small_dir)
    src = os.path.join(workdir, "landing")
    _land_files(spark, purchases, src, 2)
    table, ckpt = os.path.join(workdir, "tx"), os.path.join(workdir, "ckpt")
    jobs.start_clean_stream(spark, src, codes, table, ckpt, max_files_per_trigger=1).awaitTermination()
    # More files land; the restarted query picks up only the new ones.
    _land_files(spark, purchases, src, 3)
    jobs.start_clean_stream(spark, src, codes, table, ckpt, max_files_per_trigger=1).awaitTermination()
    # A restart with nothing new writes nothing.
    jobs.start_clean_stream(spark, src, codes, table, ckpt).awaitTermination()
    got = storage.read_partitioned(spark, table, schemas.TRANSACTIONS)
    once = cleaning.clean_transactions(purchases, codes)
    want = once.unionByName(once)
    assert compare(spark_rows(got), spark_rows(want)) is None


def test_daily_spend_stream_matches_batch(spark, workdir):
    raw = land(spark, os.path.join(workdir, "raw"), **GOLDEN)
    purchases = tables.card_purchases(spark, raw)
    codes = reports.mcc_codes(spark, raw)
    src = os.path.join(workdir, "landing")
    sink, ckpt = os.path.join(workdir, "daily"), os.path.join(workdir, "ckpt")
    # The first part lands and is processed; the query stops; the rest lands, including
    # late records for days already reported; the restarted query continues its totals.
    _land_files(spark, purchases.where("id <= 3"), src, 1)
    jobs.start_daily_spend_stream(spark, src, codes, sink, ckpt, 1).awaitTermination()
    _land_files(spark, purchases.where("id > 3"), src, 2)
    _land_files(spark, purchases.where("id = 1"), src, 1)
    jobs.start_daily_spend_stream(spark, src, codes, sink, ckpt, 1).awaitTermination()
    jobs.start_daily_spend_stream(spark, src, codes, sink, ckpt, 1).awaitTermination()
    got = jobs.read_daily_spend(spark, sink)
    landed = purchases.unionByName(purchases.where("id = 1"))
    batch = cleaning.clean_transactions(landed, codes, keep=["received_at"])
    want = jobs.daily_spend_updates(batch)
    assert compare(spark_rows(got), spark_rows(want)) is None


def test_streams_of_odd_purchases(spark, workdir):
    day = dt.datetime(2019, 5, 1)
    twice = purchase(1, day, 1, 1, "$2.00", mcc=742)  # a code that the document lists as two keys
    rows = [twice, twice, purchase(2, day, 1, 1, None, mcc=None), purchase(3, day, None, None, "two", mcc=1),
            purchase(4, None, 1, 1, "$4.00")]
    codes = document('{"742": "Vets", "0742": "Animal care", "letters": "None"}')
    raw = land(spark, os.path.join(workdir, "raw"), card_purchases=rows, mcc_code_documents=[codes])
    src = os.path.join(workdir, "landing")
    _land_files(spark, tables.card_purchases(spark, raw), src, 2)
    got = jobs.stream_daily_spend(spark, src, reports.mcc_codes(spark, raw), workdir, 1).collect()
    assert [(r.day, r.transactions, r.total_spent) for r in got] == [(day.date(), 6, 8)]
    got = jobs.stream_clean_transactions(spark, src, reports.mcc_codes(spark, raw), workdir, 1)
    assert compare(spark_rows(got), spark_rows(reports.transactions(spark, raw))) is None
    assert got.count() == 7


@pytest.mark.parametrize("start", [jobs.start_daily_spend_stream, jobs.start_clean_stream])
def test_micro_batches_do_not_parse_the_category_document(spark, workdir, capsys, start):
    raw = land(spark, os.path.join(workdir, "raw"), **GOLDEN)
    src = os.path.join(workdir, "landing")
    _land_files(spark, tables.card_purchases(spark, raw), src, 2)
    query = start(spark, src, reports.mcc_codes(spark, raw), os.path.join(workdir, "out"),
                  os.path.join(workdir, "ckpt"), 1)
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "posexplode" not in plan


def _burst(card, start, minutes, first_id, delay=dt.timedelta(0)):
    """Purchases of one card at the given minutes after ``start``, received ``delay`` later."""
    times = [start + dt.timedelta(minutes=m) for m in minutes]
    return [purchase(first_id + i, t, 1, card, "$2.00", received_at=t + delay)
            for i, t in enumerate(times)]


def test_velocity_alerts_equal_the_batch_rule(spark, workdir):
    nine = dt.datetime(2019, 5, 1, 9)
    again = purchase(1, nine, 1, 1, "$9.00")
    steps = [
        [again] * 5,                                                # one purchase landing five times
        _burst(2, nine, [5, 20, 40], 10),                           # a burst in two steps
        [*_burst(2, nine, [50, 59], 13), *_burst(3, nine, range(0, 50, 10), 20)],
        _burst(4, nine + dt.timedelta(hours=1), range(5), 30),      # the last burst of the stream
    ]
    src, out = os.path.join(workdir, "landing"), os.path.join(workdir, "out")
    for i, rows in enumerate(steps):
        spark.createDataFrame(rows, schemas.CARD_PURCHASES).coalesce(1).write.mode("append").parquet(src)
        jobs.start_velocity_alert_stream(spark, src, out).awaitTermination()
        got = jobs.read_velocity_alerts(spark, out)
        landed = spark.createDataFrame(sum(steps[:i + 1], []), schemas.CARD_PURCHASES)
        want = card_velocity_alerts(dedup_transactions(landed))
        assert compare(spark_rows(got), spark_rows(want)) is None
    assert sorted(r["id"] for r in got.collect()) == [10, 20, 30]
    # Too late to act on: a burst received three days after it.
    late = _burst(5, nine - dt.timedelta(days=1), range(5), 40, delay=dt.timedelta(days=3))
    spark.createDataFrame(late, schemas.CARD_PURCHASES).coalesce(1).write.mode("append").parquet(src)
    assert jobs.stream_card_velocity_alerts(spark, src, out).count() == 3


def test_velocity_alerts_do_not_depend_on_the_order_of_files(spark, workdir):
    nine, hours = dt.datetime(2019, 5, 1, 9), dt.timedelta(hours=5)
    moved = purchase(20, nine, 1, 3, "$2.00", received_at=nine + hours)
    steps = [
        # The last version of purchase 20 lands before two older ones.
        [*_burst(1, nine + dt.timedelta(days=200), range(5), 1, hours), moved],
        _burst(2, nine, [50, 59], 13, hours),
        [*_burst(2, nine, [5, 20, 40], 10, hours), *_burst(3, nine, range(1, 4), 21, hours),
         purchase(20, nine + dt.timedelta(minutes=4), 1, 3, "$2.00", received_at=nine + hours / 2)],
        _burst(4, nine, range(4), 30, hours),
        [purchase(20, nine + dt.timedelta(minutes=5), 1, 4, "$2.00", received_at=nine + hours / 4)],
    ]
    src, out = os.path.join(workdir, "landing"), os.path.join(workdir, "out")
    for rows in steps:
        spark.createDataFrame(rows, schemas.CARD_PURCHASES).coalesce(1).write.mode("append").parquet(src)
        got = jobs.stream_card_velocity_alerts(spark, src, out)
    want = card_velocity_alerts(dedup_transactions(
        spark.createDataFrame(sum(steps, []), schemas.CARD_PURCHASES)))
    assert compare(spark_rows(got), spark_rows(want)) is None
    assert sorted(r["id"] for r in got.collect()) == [1, 10]


def test_velocity_alerts_do_not_shuffle_earlier_purchases(spark, workdir):
    nine = dt.datetime(2019, 5, 1, 9)
    # A lone purchase every two hours, and one burst.
    earlier = [row for i in range(200) for row in _burst(1, nine + dt.timedelta(hours=2 * i), [0], i)]
    records = spark.createDataFrame(earlier + _burst(2, nine, range(5), 1000), schemas.CARD_PURCHASES)
    records.write.parquet(f"{workdir}/records")
    records = spark.read.schema(schemas.CARD_PURCHASES).parquet(f"{workdir}/records")
    storage.write_table(jobs._crowded_purchases(records), f"{workdir}/ids")
    ids = storage.read_table(spark, f"{workdir}/ids", "id bigint")
    versions = jobs._versions_of(ids, records)
    assert sorted(r.id for r in versions.collect()) == list(range(1000, 1005))
    assert "Exchange hashpartitioning" not in versions._jdf.queryExecution().toString()
