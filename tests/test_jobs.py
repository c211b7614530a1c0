"""Jobs that write tables: round trips, full overwrite, failure isolation, restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from compare import compare, spark_rows
from rawdata import GOLDEN, T, document, land, purchase

from spendwise import reports, schemas
from spendwise.operators import cleaning, marts
from spendwise.plans import jobs, maintenance
from spendwise.sources import category_document, commits, storage, tables, versions

AS_OF = dt.date(2020, 1, 1)


def same_rows(a, b):
    return compare(spark_rows(a), spark_rows(b)) is None


def test_clean_layer_round_trip(spark, odd_dir, workdir):
    clean = os.path.join(workdir, "clean")
    summary = {r["table_name"]: r for r in jobs.build_clean_layer(spark, odd_dir, clean).collect()}
    back = jobs.read_clean_layer(spark, clean)
    tx = reports.clean_transactions(spark, odd_dir)
    assert summary["transactions"]["rows"] == tx.count()
    assert same_rows(back["transactions"], tx)
    assert back["transactions"].where("year IS NULL").count() == tx.where("year IS NULL").count()
    assert same_rows(back["users_data"], reports.clean_cardholders(spark, odd_dir))
    assert same_rows(back["card_data"], reports.clean_payment_cards(spark, odd_dir))
    total = tx.agg({"amount": "sum"}).collect()[0][0]
    assert summary["transactions"]["amount_total"] == total
    again = {r["table_name"]: r for r in jobs.build_clean_layer(spark, odd_dir, clean).collect()}
    assert again == summary


def test_overwrite_removes_old_partitions(spark, workdir):
    raw1 = land(spark, os.path.join(workdir, "raw1"), **GOLDEN)
    only_2019 = {**GOLDEN, "card_purchases": [p for p in GOLDEN["card_purchases"]
                                              if p[1] is not None and p[1].year == 2019]}
    raw2 = land(spark, os.path.join(workdir, "raw2"), **only_2019)
    clean = os.path.join(workdir, "clean")
    jobs.build_clean_layer(spark, raw1, clean).collect()
    jobs.build_clean_layer(spark, raw2, clean).collect()
    years = {r[0] for r in jobs.read_clean_layer(spark, clean)["transactions"]
             .select("year").distinct().collect()}
    assert years == {2019}


def test_malformed_document_fails_before_writing(spark, workdir):
    broken = {**GOLDEN, "mcc_code_documents": [document('{"5411": ')]}
    raw = land(spark, os.path.join(workdir, "raw"), **broken)
    clean = os.path.join(workdir, "clean")
    with pytest.raises(Exception):
        jobs.build_clean_layer(spark, raw, clean)
    assert not os.path.exists(clean)


def test_empty_document_gives_no_codes(spark, workdir):
    raw = land(spark, os.path.join(workdir, "raw"), **{**GOLDEN, "mcc_code_documents": [document("{}")]})
    assert reports.clean_mcc_codes(spark, raw).count() == 0
    assert reports.clean_transactions(spark, raw).where("merchant_industry = 'N/A'").count() == 7


def test_repeated_and_equal_keys(spark, workdir):
    body = '{"0742": "A", "742": "B", "742": "C", "x": "D", "5.9": "E"}'
    raw = land(spark, os.path.join(workdir, "raw"), **{
        **GOLDEN, "mcc_code_documents": [document(body)],
        "card_purchases": [purchase(1, T(2019, 1, 1), 1, 10, "$1.00", mcc=742)]})
    codes = sorted((r[0] if r[0] is not None else -1, r[1])
                   for r in reports.clean_mcc_codes(spark, raw).collect())
    assert codes == [(-1, "D"), (-1, "E"), (742, "A"), (742, "C")]
    assert reports.clean_transactions(spark, raw).count() == 2
    conflicts = reports.mcc_lookup_conflicts(spark, raw).collect()
    assert [(r["mcc_id"], r["entries"], list(r["key_texts"]), list(r["names"])) for r in conflicts] \
        == [(742, 3, ["0742", "742"], ["A", "B", "C"])]


def test_marts_round_trip_keep_labels(spark, small_dir, workdir):
    clean = os.path.join(workdir, "clean")
    out = os.path.join(workdir, "marts")
    jobs.build_clean_layer(spark, small_dir, clean).collect()
    summary = {r["table_name"]: r for r in jobs.build_marts(spark, clean, out, AS_OF).collect()}
    assert set(summary) == set(marts.MART_NAMES)
    ms = storage.read_table(spark, os.path.join(out, "merchant_summary"))
    assert ms.columns == list(marts.MERCHANT_SUMMARY_LABELS.values())
    assert same_rows(ms, reports.merchant_summary(spark, small_dir))
    assert same_rows(storage.read_table(spark, os.path.join(out, "client_recency")),
                     reports.client_recency(spark, small_dir, AS_OF))
    assert summary["client_recency"]["total_spent"] is None
    assert summary["yoy_growth"]["total_spent"] == \
        reports.clean_transactions(spark, small_dir).agg({"amount": "sum"}).collect()[0][0]


def test_refresh_keeps_marts_when_cleaning_fails(spark, workdir):
    good = land(spark, os.path.join(workdir, "good"), **GOLDEN)
    bad = land(spark, os.path.join(workdir, "bad"),
               **{**GOLDEN, "mcc_code_documents": [document("not json")]})
    clean, out = os.path.join(workdir, "clean"), os.path.join(workdir, "marts")
    first = sorted(tuple(r) for r in jobs.full_refresh(spark, good, clean, out, AS_OF).collect())
    assert len(first) == 8 and {r[1] for r in first} == {"clean", "mart"}
    before = spark_rows(storage.read_table(spark, os.path.join(out, "yoy_growth")))
    with pytest.raises(Exception):
        jobs.full_refresh(spark, bad, clean, out, AS_OF)
    after = spark_rows(storage.read_table(spark, os.path.join(out, "yoy_growth")))
    assert compare(before, after) is None
    second = sorted(tuple(r) for r in jobs.full_refresh(spark, good, clean, out, AS_OF).collect())
    assert first == second


def test_period_marts_read_only_their_years(spark, small_dir, workdir):
    clean = os.path.join(workdir, "clean")
    jobs.build_clean_layer(spark, small_dir, clean).collect()
    tx = jobs.read_clean_layer(spark, clean, 2016, 2)["transactions"]
    plan = tx._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "year" in plan.split("PartitionFilters")[1][:200]
    summary = {r["table_name"]: r for r in jobs.build_marts_for_period(
        spark, clean, os.path.join(workdir, "period"), 2016, 2, AS_OF).collect()}
    period = reports.spend_in_period(spark, small_dir, 2016, 2)
    assert summary["merchant_summary"]["rows"] == marts.merchant_summary(period).count()
    yoy = storage.read_table(spark, os.path.join(workdir, "period", "yoy_growth"))
    first = yoy.orderBy("Year").first()
    assert first["Year"] == 2016 and first["prev_year_spent"] is None


def _scatter(spark, clean, n=3):
    """Rewrite the clean transactions with ``n`` files in each partition."""
    path = os.path.join(clean, "transactions")
    rows = spark.createDataFrame(storage.read_partitioned(spark, path).collect(), schemas.TRANSACTIONS)
    rows.repartition(n).write.mode("overwrite").partitionBy("year", "month").parquet(path)


def test_compaction_merges_only_what_gains(spark, small_dir, workdir):
    clean = os.path.join(workdir, "clean")
    jobs.build_clean_layer(spark, small_dir, clean).collect()
    _scatter(spark, clean)
    held = versions.read_current_transactions(spark, clean)
    before = {(r["year"], r["month"]): r for r in maintenance.partition_file_stats(held).collect()}
    out = maintenance.compact_transactions(spark, clean).collect()
    assert {(r["year"], r["month"]) for r in out} == set(before)
    for r in out:
        assert r["rows_before"] == r["rows_after"] == before[r["year"], r["month"]]["rows"]
        assert r["files_after"] == 1
    several = {key for key, r in before.items() if r["files"] > 1}
    _, parts = versions.current_version(spark, clean)
    assert several and set(parts[-1].partitions) == several
    # The reader that resolved the old version still sees it whole; both hold the same rows.
    assert same_rows(versions.read_current_transactions(spark, clean), held)
    # Nothing is left to merge, so nothing is written.
    number = versions.current_version(spark, clean)[0]
    maintenance.compact_transactions(spark, clean).collect()
    assert versions.current_version(spark, clean)[0] == number


def test_compaction_to_several_files_keeps_rows(spark, small_dir, workdir):
    clean = os.path.join(workdir, "clean")
    jobs.build_clean_layer(spark, small_dir, clean).collect()
    _scatter(spark, clean, 6)
    held = versions.read_current_transactions(spark, clean)
    files = {(r["year"], r["month"]): r["files"] for r in maintenance.partition_file_stats(held).collect()}
    out = maintenance.compact_transactions(spark, clean, target_file_bytes=9000).collect()
    assert all(r["files_after"] <= files[r["year"], r["month"]] for r in out)
    assert same_rows(versions.read_current_transactions(spark, clean), held)


def test_refresh_after_compaction_is_what_readers_see(spark, small_dir, workdir):
    clean, out = os.path.join(workdir, "clean"), os.path.join(workdir, "marts")
    jobs.build_clean_layer(spark, small_dir, clean).collect()
    _scatter(spark, clean)
    maintenance.compact_transactions(spark, clean).collect()
    raw = land(spark, os.path.join(workdir, "raw"), **GOLDEN)
    jobs.full_refresh(spark, raw, clean, out, AS_OF).collect()
    want = reports.clean_transactions(spark, raw)
    assert same_rows(versions.read_current_transactions(spark, clean), want)
    _scatter(spark, clean)
    assert sum(r["rows_after"] for r in maintenance.compact_transactions(spark, clean).collect()) == 7
    assert same_rows(versions.read_current_transactions(spark, clean), want)
    assert same_rows(jobs.read_clean_layer(spark, clean)["transactions"], want)


def test_purge_leaves_no_deleted_data_in_any_file(spark, workdir):
    raw = land(spark, os.path.join(workdir, "raw"), **GOLDEN)
    clean = os.path.join(workdir, "clean")
    jobs.build_clean_layer(spark, raw, clean)
    _scatter(spark, clean)
    maintenance.compact_transactions(spark, clean)
    cutoff = dt.date(2020, 2, 15)  # clients 1 and 2 bought later, client 99 is unknown
    counts = {r[0]: tuple(r)[1:] for r in maintenance.purge_inactive_clients(spark, clean, cutoff).collect()}
    assert counts == {"transactions": (7, 1, 6), "users_data": (3, 1, 2), "card_data": (3, 1, 2)}
    files = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
    assert files.schema(schemas.TRANSACTIONS).parquet(clean).where("client_id = 3").count() == 0
    assert sorted(r.id for r in versions.read_current_transactions(spark, clean).collect()) == [1, 2, 3, 4, 6, 7]
    again = maintenance.purge_inactive_clients(spark, clean, cutoff).collect()
    assert {r.rows_removed for r in again} == {0} and {r.rows_after for r in again} == {6, 2}


def _late_rows():
    rows = [p for p in GOLDEN["card_purchases"]]
    rows.append(purchase(8, T(2019, 1, 7), 1, 10, "$5.00", received_at=T(2023, 12, 31, 23)))
    rows.append(purchase(9, None, 1, 10, "$6.00", received_at=T(2019, 2, 1)))
    rows.append(purchase(1, T(2019, 1, 5), 1, 10, "$100.00"))
    return rows


def test_incremental_load_restarts_without_loss(spark, workdir):
    raw = land(spark, os.path.join(workdir, "raw"), **{**GOLDEN, "card_purchases": _late_rows()})
    purchases, codes = tables.card_purchases(spark, raw), reports.mcc_codes(spark, raw)
    want = cleaning.clean_transactions(purchases, codes)
    days = list(maintenance.batch_days(purchases, None))
    for stop in range(len(days) + 1):
        table = os.path.join(workdir, f"tx{stop}")
        maintenance.incremental_clean_load(spark, purchases, codes, table, stop_after_days=stop)
        log = commits.recorded(spark, os.path.join(table, "_progress"), maintenance.PROGRESS)
        due = list(maintenance.batch_days(purchases, maintenance.first_open_day(log)))
        assert due == (days[stop:] or days[-1:])
        # A run that stops between its write and its progress record leaves a batch behind.
        maintenance.load_days(purchases, codes, table, due[0], due[-1])
        if stop % 2:
            maintenance.incremental_clean_load(spark, purchases, codes, table, stop_after_days=1)
        assert same_rows(maintenance.incremental_clean_load(spark, purchases, codes, table), want)
        assert same_rows(maintenance.incremental_clean_load(spark, purchases, codes, table), want)


def test_a_long_catch_up_is_recorded_in_steps(spark, workdir):
    raw = land(spark, os.path.join(workdir, "raw"), **{**GOLDEN, "card_purchases": _late_rows()})
    purchases, codes = tables.card_purchases(spark, raw), reports.mcc_codes(spark, raw)
    table = os.path.join(workdir, "tx")
    maintenance.incremental_clean_load(spark, purchases, codes, table, step_rows=3)
    log = commits.recorded(spark, os.path.join(table, "_progress"), maintenance.PROGRESS)
    assert len(log) == 4 and [r.open for r in log] == [False, False, False, True]
    assert all(a.last_day < b.first_day for a, b in zip(log, log[1:]))
    assert same_rows(maintenance.read_loaded(spark, table), cleaning.clean_transactions(purchases, codes))


def test_incremental_load_takes_rows_that_land_later_the_same_day(spark, workdir):
    first = purchase(1, T(2019, 1, 30), 1, 10, "$1.00", received_at=T(2019, 1, 31, 9))
    evening = purchase(2, T(2019, 1, 31), 1, 10, "$2.00", received_at=T(2019, 1, 31, 20))
    after = purchase(3, T(2019, 1, 31), 1, 10, "$3.00", received_at=T(2019, 2, 1, 8))
    table = os.path.join(workdir, "tx")
    for i, rows in enumerate([[first], [first, evening], [first, evening, after]]):
        raw = land(spark, os.path.join(workdir, f"raw{i}"), **{**GOLDEN, "card_purchases": rows})
        got = maintenance.incremental_clean_load(
            spark, tables.card_purchases(spark, raw), reports.mcc_codes(spark, raw), table)
        assert sorted(r["id"] for r in got.collect()) == [r[0] for r in rows]


@pytest.mark.parametrize("body", [
    "", "not json", "null", "[1]", '{"5411": "a"} x', '{"5411": "a"}{"5812": "b"}',
    '{"5411": "a"}, {"5812": "b"}', "{'5411': 'a'}", '{"5411": NaN}',
])
def test_every_malformed_document_fails(spark, workdir, body):
    raw = land(spark, os.path.join(workdir, "raw"), **{**GOLDEN, "mcc_code_documents": [document(body)]})
    with pytest.raises(Exception):
        jobs.build_clean_layer(spark, raw, os.path.join(workdir, "clean"))
    assert not os.path.exists(os.path.join(workdir, "clean"))
    path = os.path.join(workdir, "codes.json")
    with open(path, "w", encoding="utf-8") as file:
        file.write(body)
    with pytest.raises(Exception):
        category_document.read_json_lookup(spark, path).collect()


def test_refresh_from_exported_files(spark, workdir):
    raw = os.path.join(workdir, "raw")
    os.mkdir(raw)
    files = {
        "card_purchases.csv": """id,date,client_id,card_id,amount,use_chip,merchant_id,merchant_city,merchant_state,zip,mcc
1,2019-01-05 10:00:00,1,10,"$1,300.00",Chip Transaction,500,"say ""hi"", x",TX,73301.0,5411
2,2019-01-20 08:15:00,1,10,$-20.00,Swipe Transaction,500," two
lines ",,"",5411
""",
        "cardholders.csv": "id,current_age,retirement_age,birth_year,birth_month,gender,address,latitude,"
                           "longitude,per_capita_income,yearly_income,total_debt,credit_score,"
                           "\n1,24,67,1999,6,Female,\"1, Example St\",30.25,-97.75,$3,$60000,$1500,720\n",
        "payment_cards.csv": "id,client_id,card_brand,card_type,card_number,expires,cvv,has_chip,"
                             "num_cards_issued,credit_limit,acct_open_date"
                             "\n10,1,Alpha,Debit,0000000000000010,02/2024,111,YES,1,$5000,09/2012\n",
        "mcc_code_documents.json": '{\n  "5411": " Grocery "\n}\n',
    }
    for name, text in files.items():
        with open(os.path.join(raw, name), "w", encoding="utf-8") as file:
            file.write(text)
    clean, out = os.path.join(workdir, "clean"), os.path.join(workdir, "marts")
    rows = jobs.refresh_totals(spark, raw, clean, out, AS_OF, source="files").collect()
    assert {r["table_name"]: r["rows"] for r in rows if r["layer"] == "clean"} == {
        "transactions": 2, "users_data": 1, "card_data": 1}
    got = versions.read_current_transactions(spark, clean).orderBy("id").collect()
    assert [r["merchant_city"] for r in got] == ['say "hi", x', " two\nlines "]
    assert [r["merchant_state"] for r in got] == ["TX", "N/A"]
    assert [r["merchant_industry"] for r in got] == ["Grocery", "Grocery"]


def test_command_line_refresh(spark, workdir):
    from spendwise.plans import cli
    raw = land(spark, os.path.join(workdir, "raw"), **GOLDEN)
    args = cli.build_parser().parse_args(
        ["refresh", "--raw", raw, "--clean", os.path.join(workdir, "clean"),
         "--marts", os.path.join(workdir, "marts"), "--as-of", "2024-01-01"])
    rows = {r["table_name"]: r for r in cli.run(spark, args).collect()}
    assert len(rows) == 8 and rows["transactions"]["rows"] == 7
    args = cli.build_parser().parse_args(["compact", "--clean", os.path.join(workdir, "clean")])
    assert sum(r["rows_after"] for r in cli.run(spark, args).collect()) == 7


@pytest.mark.parametrize("name", [
    "client_segments_kmeans", "incremental_clean_load", "merchant_summary", "client_rfm_scores",
    "shared_card_client_groups", "industry_affinity_pairs", "monthly_spend_forecast",
    "stratified_transaction_sample", "daily_spend_series", "card_bursts", "approx_top_merchants",
])
def test_empty_inputs_give_empty_results(spark, tmp_path_factory, name):
    raw = land(spark, str(tmp_path_factory.mktemp("empty")),
               mcc_code_documents=[document('{"5411": "Grocery"}')])
    assert getattr(reports, name)(spark, raw).count() == 0


def test_clean_stream_over_empty_folder(spark, workdir):
    from spendwise.streaming import jobs as stream_jobs
    src = os.path.join(workdir, "landing")
    spark.createDataFrame([], schemas.CARD_PURCHASES).write.parquet(src)
    raw = land(spark, os.path.join(workdir, "raw"), **GOLDEN)
    out = stream_jobs.stream_clean_transactions(spark, src, reports.mcc_codes(spark, raw), workdir)
    assert out.count() == 0 and out.columns == schemas.names(schemas.TRANSACTIONS)
