"""Landed CSV lines: permissive typed parsing and quarantine with reasons.

The CSV lines below are made up for the tests.
"""

from __future__ import annotations

import csv
import datetime as dt
import os
import re
from decimal import Decimal

import pytest
from rawdata import document, land, purchase

from spendwise import reports
from spendwise.plans import landing as landing_job
from spendwise.plans import maintenance
from spendwise.sources import storage, tables, versions

HEADER = "id,date,client_id,card_id,amount,use_chip,merchant_id,merchant_city,merchant_state,zip,mcc"
F1 = "landing/transactions/2019-01-02/tx_1.csv"
F2 = "landing/transactions/2019-01-03/tx_2.csv.partial"
LINES = [
    (F1, 1, HEADER),
    (F1, 2, '10,2019-01-02,5,7,$1.50,Chip Transaction,9,Austin,TX,73301.0,5411'),
    (F1, 3, '11,2019-01-02 10:15:00,5,7,"$1,300.00",Swipe,9,"Lake, Upper",TX,73301,5411'),
    (F1, 4, ''),
    (F1, 5, 'x12,2019-01-02,5,7,$1.00,Chip,9,A,TX,1,5411'),
    (F1, 6, '13,2019/01/02,5,7,$1.00,Chip,9,A,TX,1,5411'),
    (F1, 7, '14,2019-13-02,5,7,$1.00,Chip,9,A,TX,1,5411'),
    (F1, 8, '15,2019-01-02,5,7,$1.00,Chip,9,A,TX,1,5411.5'),
    (F1, 9, '16,2019-01-02,5,7,$1.00,Chip,9,A'),
    (F1, 10, '17,2019-01-02,5,7,$1.00,Chip,9,A,TX,1,5411,extra'),
    (F1, 11, '18,2019-01-02,,,,,,"say ""hi""",,,'),
    (F2, 1, HEADER),
    (F2, 2, '19,2019-01-03,5,7,$1.00,Chip,9,A,TX,1,5411'),
]


@pytest.fixture(scope="module")
def landing_dir(spark, tmp_path_factory):
    return land(spark, str(tmp_path_factory.mktemp("landing")), landing_lines=LINES)


def test_parse_typed_records(spark, landing_dir):
    rows = {r["line_no"]: r for r in reports.parse_landing_files(spark, landing_dir).collect()}
    assert sorted(rows) == [2, 3, 5, 6, 7, 8, 9, 10, 11]
    assert rows[2]["id"] == 10 and rows[2]["date"] == dt.date(2019, 1, 2) and rows[2]["zip"] is None
    assert rows[3]["amount"] == "$1,300.00" and rows[3]["merchant_city"] == "Lake, Upper"
    assert rows[3]["date"] == dt.date(2019, 1, 2) and rows[3]["zip"] == 73301
    assert rows[5]["id"] is None
    assert rows[6]["date"] is None and rows[7]["date"] is None
    assert rows[8]["mcc"] is None
    assert rows[9]["merchant_city"] == "A" and rows[9]["merchant_state"] is None
    assert rows[10]["mcc"] == 5411
    assert rows[11]["merchant_city"] == 'say "hi"' and rows[11]["client_id"] is None


def test_quarantine_reasons(spark, landing_dir, workdir):
    out = landing_job.quarantine_landing(spark, tables.landing_lines(spark, landing_dir), workdir)
    reasons = {r["line_no"]: r["reason"] for r in out.collect()}
    assert reasons == {3: "amount", 5: "id", 6: "date", 7: "date", 8: "mcc",
                       9: "field_count", 10: "field_count"}
    loaded = spark.read.parquet(os.path.join(workdir, "loaded"))
    assert sorted(r["line_no"] for r in loaded.collect()) == [2, 11]
    assert out.where("line_no = 3").first()["line"] == LINES[2][2]


def test_an_empty_first_field_moves_no_other(spark, workdir):
    lines = [(F1, 2, ',2019-01-02,5,7,$1.50,Chip,9,Austin,TX,73301,5411'),
             (F1, 3, ',,5,7,$1.50,Chip,9,Austin,TX,73301,'),
             (F1, 4, '"",2019-01-02,5,7,"$1,300.00",Chip,9,Austin,TX,73301,5411')]
    folder = land(spark, os.path.join(workdir, "raw"), landing_lines=lines)
    rows = {r["line_no"]: tuple(r)[2:] for r in reports.parse_landing_files(spark, folder).collect()}
    day, rest = dt.date(2019, 1, 2), ("Chip", 9, "Austin", "TX", 73301)
    assert rows == {2: (None, day, 5, 7, "$1.50", *rest, 5411), 3: (None, None, 5, 7, "$1.50", *rest, None),
                    4: (None, day, 5, 7, "$1,300.00", *rest, 5411)}
    out = landing_job.quarantine_landing(spark, tables.landing_lines(spark, folder), workdir)
    assert {r["line_no"]: r["reason"] for r in out.collect()} == {2: "id", 3: "id", 4: "id"}


def test_very_long_fields(spark, workdir):
    texts = ["x" * 1_000_000, 'say "hi", ' * 100_000]
    quoted = ['"' + text.replace('"', '""') + '"' for text in texts]
    lines = [(F1, i, f"{i},2019-01-02,5,7,$1.50,Chip,9,{text},TX,73301,5411")
             for i, text in enumerate([*quoted, texts[0]], start=2)]
    folder = land(spark, os.path.join(workdir, "raw"), landing_lines=lines)
    rows = {r["line_no"]: r for r in reports.parse_landing_files(spark, folder).collect()}
    assert [rows[i]["merchant_city"] for i in (2, 3, 4)] == [*texts, texts[0]]
    assert all(r["mcc"] == 5411 for r in rows.values())
    out = landing_job.quarantine_landing(spark, tables.landing_lines(spark, folder), workdir)
    assert out.count() == 0


# --- whole-table checks against a plain Python reading of the same lines ---------

INTEGER = re.compile(r"[+-]?[0-9]+")
MONEY_OK = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
NAMES = ["id", "date", "client_id", "card_id", "amount", "use_chip", "merchant_id",
         "merchant_city", "merchant_state", "zip", "mcc"]
BITS = {"id": 64, "client_id": 64, "card_id": 64, "merchant_id": 64, "zip": 32, "mcc": 32}


def _int(text, bits):
    if text is None or not INTEGER.fullmatch(text):
        return None
    value = int(text)
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


def _date(text):
    m = re.fullmatch(r"([0-9]{4}-[0-9]{2}-[0-9]{2})( .*)?", text or "", re.S)
    try:
        return dt.date.fromisoformat(m.group(1)) if m else None
    except ValueError:
        return None


def _money_ok(text):
    symbol = text[0] if not (text[0].isascii() and (text[0].isdigit() or text[0] in "+-.")) else ""
    return bool(MONEY_OK.fullmatch(text[1:] if symbol else text))


def _python_reading(lines):
    records, reasons = {}, {}
    for name, no, line in lines:
        if name.endswith(".partial") or no == 1 or line.strip(" ") == "":
            continue
        fields = [f if f != "" else None for f in next(csv.reader([line]))]
        get = dict(zip(NAMES, fields + [None] * 11))
        typed = tuple(_date(get[n]) if n == "date" else _int(get[n], BITS[n]) if n in BITS
                      else get[n] for n in NAMES)
        records[(name, no)] = typed
        reason = ("field_count" if len(fields) != 11 else "id" if typed[0] is None
                  else "date" if typed[1] is None
                  else "amount" if get["amount"] is not None and not _money_ok(get["amount"])
                  else "mcc" if get["mcc"] is not None and typed[10] is None else None)
        if reason:
            reasons[(name, no)] = reason
    return records, reasons


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_whole_tables_match_python_reading(spark, request, folder, workdir):
    data_dir = request.getfixturevalue(folder)
    lines = [tuple(r) for r in tables.landing_lines(spark, data_dir).collect()]
    records, reasons = _python_reading(lines)
    got = {(r[0], r[1]): tuple(r[2:]) for r in reports.parse_landing_files(spark, data_dir).collect()}
    assert got == records and len(got) > 0
    out = landing_job.quarantine_landing(spark, tables.landing_lines(spark, data_dir), workdir)
    assert {(r[0], r[1]): r[3] for r in out.collect()} == reasons
    loaded = spark.read.parquet(os.path.join(workdir, "loaded"))
    assert loaded.count() + out.count() == len(records)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_ingested_files_match_python_reading(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    lines = [tuple(r) for r in tables.landing_lines(spark, data_dir).collect()]
    records, reasons = _python_reading(lines)
    found = {r["file_name"]: r for r in reports.ingest_landing_files(spark, data_dir).collect()}
    assert found.keys() == {name for name, _, _ in lines if not name.endswith(".partial")}
    for name, r in found.items():
        assert r["records"] == sum(key[0] == name for key in records)
        assert r["quarantined"] == sum(key[0] == name for key in reasons)
        assert r["loaded"] == r["records"] - r["quarantined"] <= r["rows_added"]


def test_no_file_is_loaded_twice(spark, workdir, monkeypatch):
    body = '{"5411": "Grocery", "05411": "Food"}'
    lines = [*LINES, ("landing/empty.csv", 1, HEADER)]
    raw = land(spark, os.path.join(workdir, "raw"), landing_lines=lines, mcc_code_documents=[document(body)],
               card_purchases=[purchase(1, dt.datetime(2019, 1, 5), 1, 10, "$100.00")])
    clean, codes = os.path.join(workdir, "clean"), reports.mcc_codes(spark, raw)
    storage.write_partitioned(reports.transactions(spark, raw), versions.base_path(clean))
    job = (spark, tables.landing_lines(spark, raw), codes, clean)

    def stop(*args):
        raise KeyboardInterrupt

    def stored():
        return sorted(r["id"] for r in versions.read_current_transactions(spark, clean).collect())

    with monkeypatch.context() as patched:
        patched.setattr(versions, "publish", stop)
        with pytest.raises(KeyboardInterrupt):
            landing_job.ingest_landing_files(*job)
    assert stored() == [1, 1] and landing_job.loaded_files(spark, clean).count() == 0
    for _ in range(2):
        found = {r["file_name"]: tuple(r)[1:] for r in landing_job.ingest_landing_files(*job).collect()}
        assert found == {F1: (9, 2, 7, 3, Decimal("1.50")), "landing/empty.csv": (0, 0, 0, 0, None)}
        assert stored() == [1, 1, 10, 10, 18]
        assert landing_job.quarantined_lines(spark, clean).count() == 7
    # The files stay loaded after compaction, and one that lands later is added.
    maintenance.compact_transactions(spark, clean)
    late = spark.createDataFrame([(F2[:-8], 2, LINES[-1][2])], lines_schema(spark, raw))
    assert landing_job.ingest_landing_files(spark, job[1].union(late), codes, clean).count() == 3
    assert stored() == [1, 1, 10, 10, 18, 19, 19]


def lines_schema(spark, raw):
    return tables.landing_lines(spark, raw).schema
