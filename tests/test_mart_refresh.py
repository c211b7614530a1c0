"""Marts kept up to date in steps equal marts built over all history. The purchases are made up."""

from __future__ import annotations

import os

import pytest
from compare import compare, spark_rows
from rawdata import GOLDEN, T, land, purchase

from spendwise import reports
from spendwise.operators import marts
from spendwise.plans import mart_refresh
from spendwise.sources import tables

AS_OF = T(2024, 1, 1).date()
LATE = [purchase(20, T(2019, 1, 6), 2, 10, "$7.00", received_at=T(2023, 12, 31, 12)),
        purchase(21, None, 2, None, "$1.00", received_at=T(2023, 12, 31, 13)),
        purchase(22, T(2019, 1, 6), None, 10, None, city="Boston", received_at=T(2023, 12, 31, 14, 0, 0, 123456))]


@pytest.fixture()
def inputs(spark, workdir):
    raw = land(spark, os.path.join(workdir, "raw"),
               **{**GOLDEN, "card_purchases": [*GOLDEN["card_purchases"], *LATE, LATE[0]]})
    return (tables.card_purchases(spark, raw), reports.mcc_codes(spark, raw), reports.users(spark, raw),
            reports.cards(spark, raw), os.path.join(workdir, "marts")), raw


def check_marts(spark, inputs, raw, until=None):
    """The stored marts against those built at once."""
    purchases = inputs[0] if until is None else inputs[0].where(inputs[0].received_at < until)
    transactions = reports.cleaning.clean_transactions(purchases, inputs[1])
    expected = marts.build_all(transactions, inputs[2], inputs[3], AS_OF)
    found = mart_refresh.read_marts(spark, inputs[4])
    for name, mart in expected.items():
        assert found[name].columns == mart.columns
        assert compare(spark_rows(found[name]), spark_rows(mart)) is None, name


@pytest.mark.parametrize("max_parts", [1, 12])
def test_steps_equal_one_build(spark, inputs, monkeypatch, max_parts):
    monkeypatch.setattr(mart_refresh, "MAX_PARTS", max_parts)
    inputs, raw = inputs
    for until in (T(2019, 1, 21), T(2023, 12, 31, 13), None):
        mart_refresh.refresh_marts(spark, *inputs, until=until, as_of=AS_OF)
    check_marts(spark, inputs, raw)
    again = mart_refresh.refresh_marts(spark, *inputs, as_of=AS_OF)
    assert {r.changed_rows for r in again.collect()} == {0}


def test_a_stopped_refresh_counts_nothing_twice(spark, inputs, monkeypatch):
    inputs, raw = inputs
    mart_refresh.refresh_marts(spark, *inputs, until=T(2020, 1, 1), as_of=AS_OF)

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(mart_refresh, "record", stop)
        with pytest.raises(KeyboardInterrupt):
            mart_refresh.refresh_marts(spark, *inputs, as_of=AS_OF)
    check_marts(spark, inputs, raw, T(2020, 1, 1))
    mart_refresh.refresh_marts(spark, *inputs, as_of=AS_OF)
    check_marts(spark, inputs, raw)


def test_a_later_run_date_changes_recency_only(spark, inputs):
    inputs, _ = inputs
    mart_refresh.refresh_marts(spark, *inputs, as_of=AS_OF)
    rows = mart_refresh.refresh_marts(spark, *inputs, as_of=T(2024, 1, 2).date()).collect()
    assert {r.table_name for r in rows if r.changed_rows} == {"client_recency"}


def test_marts_without_purchases(spark, workdir):
    raw = land(spark, os.path.join(workdir, "raw"), **{**GOLDEN, "card_purchases": []})
    rows = reports.refresh_marts_incrementally(spark, raw).collect()
    assert len(rows) == 5 and all((r["rows"], r.total_spent, r.changed_rows) == (0, None, 0) for r in rows)
