"""Physical plan checks: broadcasts only where bounded, pushdown, pruning, no Python rows."""

from __future__ import annotations

import os
import re

from spendwise import reports
from spendwise.plans import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_category_lookup_is_broadcast(spark, small_dir):
    p = plan(reports.transactions(spark, small_dir))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p


def test_cleaning_stays_in_the_jvm(spark, small_dir):
    for q in (reports.transactions, reports.users, reports.cards,
              reports.merchant_summary, reports.card_velocity_alerts, reports.client_running_spend):
        p = plan(q(spark, small_dir))
        assert "PythonUDF" not in p and "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_scans_read_only_needed_columns(spark, small_dir):
    p = plan(reports.amount_parse_failures(spark, small_dir))
    schema = p.split("ReadSchema: ")[1].split("\n")[0]
    assert schema == "struct<amount:string>"
    p = plan(reports.late_arrival_report(spark, small_dir))
    schema = p.split("ReadSchema: ")[1].split("\n")[0]
    assert "merchant_city" not in schema and "amount" not in schema


def test_filters_reach_the_scan(spark, small_dir):
    p = plan(reports.card_owner_mismatch(spark, small_dir))
    assert "PushedFilters: [IsNotNull(card_id), IsNotNull(client_id)]" in p


def test_period_prunes_partitions(spark, small_dir, workdir):
    clean = os.path.join(workdir, "clean")
    jobs.build_clean_layer(spark, small_dir, clean).collect()
    tx = jobs.read_clean_layer(spark, clean, 2016, 2)["transactions"]
    p = plan(tx)
    assert "PartitionFilters: [isnotnull(year" in p
    files = {r[0] for r in tx.selectExpr("input_file_name()").distinct().collect()}
    assert files and all(any(f"year={y}" in f for y in (2016, 2017, 2018)) for f in files)


def test_hot_card_windows_partition_by_time_block(spark, small_dir):
    p = plan(reports.card_velocity_alerts(spark, small_dir))
    assert "hashpartitioning(card_id" in p and "_b" in p.split("hashpartitioning(card_id")[1][:60]
    p = plan(reports.client_running_spend(spark, small_dir))
    assert "_blk" in p.split("hashpartitioning(client_id")[1][:60]


def test_card_sessions_deal_out_purchases_by_card_once(spark, small_dir, capsys):
    reports.card_bursts(spark, small_dir).explain("formatted")
    text = capsys.readouterr().out
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", text)
    assert len([columns for columns in shuffled if re.search(r"\bid#.*\bmerchant_id#", columns)]) == 1
    assert "Union" not in text


def test_anomaly_scores_shuffle_purchases_three_times(spark, small_dir, capsys):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, -1)  # as with tables too large to broadcast
    try:
        reports.transaction_anomaly_scores(spark, small_dir).explain("formatted")
    finally:
        spark.conf.set(threshold, before)
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert len([columns for columns in shuffled if re.search(r"\bid#.*\bamount#", columns)]) == 3
