"""Keeping the five marts up to date without reading old purchases again.

Each refresh reduces the purchases that were received since the last one to partial results: counts,
sums and dates per month and client, per month and card, and per month, merchant city, industry
and client. The last ones keep distinct clients exact. Partial results of several refreshes simply
add up, so the marts are built from them.

A refresh writes its partial results and the new marts to folders of its own. One row in the log then
names them, together with the time up to which purchases are included. A run that stops earlier
leaves the marts and that time as they were, and the next one starts over from there.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendwise.operators import cleaning, marts
from spendwise.operators.measures import TOTAL_TYPE, merged_total, partial_spend
from spendwise.settings import join_path
from spendwise.sources import storage, versions
from spendwise.sources.commits import record, recorded

LOG = "loaded_until timestamp_ntz, as_of date, parts array<string>, marts string"
#: Partial results and what they are kept by.
PARTIALS = {
    "by_client": ("year", "month", "client_id"),
    "by_card": ("year", "month", "card_id"),
    "by_merchant": ("year", "month", "merchant_city", "merchant_industry", "client_id"),
}
MEASURES = ("_count bigint, _sum decimal(28,2), _amounts bigint, _first date, _last date, "
            "_least decimal(18,2), _most decimal(18,2)")
KEY_TYPES = {"year": "int", "month": "int", "client_id": "bigint", "card_id": "bigint",
             "merchant_city": "string", "merchant_industry": "string"}
#: Refreshes whose partial results stay apart. Beyond that they are added up into one.
MAX_PARTS = 12


def _log_path(marts_dir: str) -> str:
    return join_path(marts_dir, "_log")


def read_marts(spark: SparkSession, marts_dir: str) -> dict[str, DataFrame]:
    """The marts of the last complete refresh by name; none before the first."""
    log = recorded(spark, _log_path(marts_dir), LOG)
    return {name: storage.read_table(spark, join_path(log[-1]["marts"], name)) for name in marts.MART_NAMES} \
        if log else {}


def _read_partials(spark: SparkSession, parts: list[str], name: str) -> DataFrame:
    schema = ", ".join(f"{key} {KEY_TYPES[key]}" for key in PARTIALS[name]) + ", " + MEASURES
    return reduce(DataFrame.unionByName, [spark.read.schema(schema).parquet(join_path(part, name)) for part in parts])


def _added_up(partials: DataFrame, name: str) -> DataFrame:
    """One row per key of ``name`` from partial results by the same or more keys."""
    return partials.groupBy(*PARTIALS[name]).agg(
        F.sum("_count").alias("_count"), merged_total().alias("_sum"), F.sum("_amounts").alias("_amounts"),
        F.min("_first").alias("_first"), F.max("_last").alias("_last"),
        F.min("_least").alias("_least"), F.max("_most").alias("_most"))


def _write_partials(spark: SparkSession, by_merchant: DataFrame, by_card: DataFrame, folder: str) -> None:
    """Store partial results below ``folder``. Those by client are added up from those by merchant."""
    # Single months are read of this one alone, which is the largest.
    storage.write_partitioned(by_merchant, join_path(folder, "by_merchant"))
    storage.write_table(by_card, join_path(folder, "by_card"))
    storage.write_table(_added_up(_read_partials(spark, [folder], "by_merchant"), "by_client"),
                        join_path(folder, "by_client"))


def refresh_marts(spark: SparkSession, purchases: DataFrame, mcc_codes: DataFrame, users: DataFrame,
                  cards: DataFrame, marts_dir: str, until: dt.datetime | None = None,
                  as_of: dt.date | None = None) -> DataFrame:
    """Add the purchases received since the last refresh to the marts at ``marts_dir``.

    ``purchases`` are raw records. Those received before ``until`` are included; by default, all there
    are. Purchases that land later with a time before that are not looked for. Client and card
    attributes are the current ones for every month. Returns for each mart its rows, the sum of its
    ``Total Spent``, and how many rows differ from all rows that the earlier mart had.
    """
    as_of = as_of or dt.date.today()
    log = recorded(spark, _log_path(marts_dir), LOG)
    before = read_marts(spark, marts_dir)
    new = purchases
    if log:
        new = new.where(F.col("received_at") >= F.lit(log[-1]["loaded_until"]))
    if until is not None:
        new = new.where(F.col("received_at") < F.lit(until))
    latest = new.agg(F.max("received_at")).first()[0]
    if not log or latest is not None or log[-1]["as_of"] != as_of:
        folder = join_path(marts_dir, f"refresh-{uuid.uuid4().hex}")
        transactions = cleaning.clean_transactions(new, mcc_codes)
        _write_partials(spark, *(partial_spend(transactions, *PARTIALS[name]).withColumn(
            "_sum", F.col("_sum").cast(TOTAL_TYPE)) for name in ("by_merchant", "by_card")), folder)
        parts = [*(log[-1]["parts"] if log else []), folder]
        changed = [(r["year"], r["month"]) for r in
                   _read_partials(spark, [folder], "by_client").select("year", "month").distinct().collect()]
        if len(parts) > MAX_PARTS:
            folded = join_path(folder, "added_up")
            _write_partials(spark, *(_added_up(_read_partials(spark, parts, name), name)
                                     for name in ("by_merchant", "by_card")), folded)
            parts = [folded]
        by_client = _read_partials(spark, parts, "by_client")
        by_merchant = _read_partials(spark, parts, "by_merchant")
        if before:
            # Only the months of new purchases are read, and counted again.
            other_months = before["merchant_summary"].where(~versions.in_partitions(changed, "Year", "Month"))
            of_merchants = marts.merchant_summary_of(
                by_merchant.where(versions.in_partitions(changed))).unionByName(other_months)
        else:
            of_merchants = marts.merchant_summary_of(by_merchant)
        built = {
            "client_summary": marts.client_summary_of(by_client, users),
            "merchant_summary": of_merchants,
            "card_summary": marts.card_summary_of(_read_partials(spark, parts, "by_card"), cards),
            "yoy_growth": marts.yoy_growth_of(by_client.groupBy("year").agg(merged_total().alias("total_spent"))),
            "client_recency": marts.client_recency_of(by_client, as_of),
        }
        for name, mart in built.items():
            storage.write_table(mart, join_path(folder, "marts", name))
        included = until or (latest + dt.timedelta(microseconds=1) if latest else None)
        if included is None:
            included = log[-1]["loaded_until"] if log else dt.datetime.min
        record(spark, _log_path(marts_dir), LOG, included, as_of, parts, join_path(folder, "marts"))
    return _changes(before, read_marts(spark, marts_dir))


def _changes(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """table_name, rows, total_spent and changed_rows of every mart."""
    out = []
    for name, mart in after.items():
        totals = storage.count_and_total(mart, "Total Spent" if "Total Spent" in mart.columns else None)
        changed = (mart.exceptAll(before[name]) if before else mart).agg(F.count(F.lit(1)).alias("changed_rows"))
        table = F.lit(name).alias("table_name")
        out.append(totals.select(table, "rows", F.col("amount_total").alias("total_spent"))
                   .join(changed.select(table, "changed_rows"), "table_name"))
    return reduce(DataFrame.unionByName, out)


def _changed_rows_sql() -> str:
    selects = [marts.client_summary_select, marts.merchant_summary_select, marts.card_summary_select,
               marts.yoy_growth_select, marts.client_recency_select]
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, count(*) AS changed_rows FROM (({select('tx')}) EXCEPT ALL ({select('early')}))"
        for name, select in zip(marts.MART_NAMES, selects))


REFRESH_MARTS_SQL = cleaning.with_clean(
    f"SELECT table_name, rows, total_spent, changed_rows FROM ({marts.mart_totals_select('tx')})"
    f" JOIN ({_changed_rows_sql()}) USING (table_name)",
    early=f"SELECT * EXCLUDE received_at FROM ({cleaning.clean_transactions_sql(', p.received_at')})"
          " WHERE received_at < TIMESTAMP '2019-12-01'")
