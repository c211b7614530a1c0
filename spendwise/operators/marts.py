"""The five summary marts and the two dashboard roll-ups.

Every mart is a single ``groupBy`` over the clean transactions, optionally
after a dimension lookup, so Spark aggregates partially on the map side and
shuffles only one small row per group and task. Keys that are NULL form
their own group. Mart columns carry display labels, applied last.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendwise.functions.bands import age_band, age_band_sql
from spendwise.functions.calendar import days_since
from spendwise.functions.money import format_percent, growth_ratio
from spendwise.operators.cleaning import with_clean
from spendwise.operators.lookup import lookup
from spendwise.operators.measures import (
    average, distinct_count, merged_average, merged_count, merged_total, partial_spend, total, tx_count,
)

# Display labels of mart columns, in output order. Three measures keep plain names.
CLIENT_SUMMARY_LABELS = {
    "year": "Year", "month": "Month", "gender": "Gender", "age_band": "Client Age",
    "transactions": "Transaction Count", "total_spent": "Total Spent",
    "avg_amount": "AVG Transaction", "first_date": "First Transaction",
    "last_date": "Last Transaction",
}
MERCHANT_SUMMARY_LABELS = {
    "year": "Year", "month": "Month", "merchant_city": "Merchant City",
    "merchant_industry": "Merchant Industry", "transactions": "Transaction Count",
    "total_spent": "Total Spent", "avg_amount": "AVG Transaction", "clients": "Client Count",
}
CARD_SUMMARY_LABELS = {
    "year": "Year", "month": "Month", "card_type": "Card Type", "card_brand": "Card Brand",
    "transactions": "transaction_count", "total_spent": "Total Spent",
    "avg_amount": "AVG Transaction", "max_amount": "Max Amount", "min_amount": "Min Amount",
}
YOY_GROWTH_LABELS = {
    "year": "Year", "total_spent": "Total Spent", "prev_year_spent": "prev_year_spent",
    "growth": "YoY Growth",
}
CLIENT_RECENCY_LABELS = {
    "client_id": "client_id", "transactions": "Transaction Frequency",
    "last_date": "Last Transaction Date", "recency_days": "Recency",
}

MART_NAMES = ["client_summary", "merchant_summary", "card_summary", "yoy_growth", "client_recency"]


def labelled(df: DataFrame, labels: dict[str, str]) -> DataFrame:
    """Select ``labels``' keys in order, renamed to their display labels."""
    return df.select(*[F.col(k).alias(v) for k, v in labels.items()])


def with_client(transactions: DataFrame, users: DataFrame, *columns: str) -> DataFrame:
    """Attach client attributes by ``client_id = users.id`` (left join).

    Unknown clients get NULLs; a repeated user id multiplies its purchases.
    """
    dim = users.select(F.col("id").alias("client_id"), *columns)
    return lookup(transactions, dim, "client_id")


def with_card(transactions: DataFrame, cards: DataFrame, *columns: str) -> DataFrame:
    """Attach card attributes by ``card_id = cards.id`` (left join); ownership is not checked."""
    dim = cards.select(F.col("id").alias("card_id"), *columns)
    return lookup(transactions, dim, "card_id")


def client_summary(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Per year, month, gender and age band: count, total, average, first and last date.

    Bands use the client's current age, not the age at purchase.
    """
    return client_summary_of(partial_spend(transactions, "year", "month", "client_id"), users)


def client_summary_of(parts: DataFrame, users: DataFrame) -> DataFrame:
    """``client_summary`` from ``partial_spend`` per year, month and client."""
    joined = with_client(parts, users, "gender", "current_age")
    out = (joined.groupBy("year", "month", "gender", age_band("current_age").alias("age_band"))
           .agg(merged_count().alias("transactions"), merged_total().alias("total_spent"),
                merged_average().alias("avg_amount"), F.min("_first").alias("first_date"),
                F.max("_last").alias("last_date")))
    return labelled(out, CLIENT_SUMMARY_LABELS)


def merchant_summary(transactions: DataFrame) -> DataFrame:
    """Per year, month, merchant city and industry: count, total, average, exact distinct clients.

    The state is not a key, so same-named cities in different states merge.
    """
    out = (transactions.groupBy("year", "month", "merchant_city", "merchant_industry")
           .agg(tx_count().alias("transactions"), total().alias("total_spent"),
                average().alias("avg_amount"), distinct_count("client_id").alias("clients")))
    return labelled(out, MERCHANT_SUMMARY_LABELS)


def merchant_summary_of(parts: DataFrame) -> DataFrame:
    """``merchant_summary`` from ``partial_spend`` per year, month, merchant city, industry and client."""
    out = (parts.groupBy("year", "month", "merchant_city", "merchant_industry")
           .agg(merged_count().alias("transactions"), merged_total().alias("total_spent"),
                merged_average().alias("avg_amount"), distinct_count("client_id").alias("clients")))
    return labelled(out, MERCHANT_SUMMARY_LABELS)


def card_summary(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Per year, month, card type and brand: count, total, average, largest and smallest amount."""
    return card_summary_of(partial_spend(transactions, "year", "month", "card_id"), cards)


def card_summary_of(parts: DataFrame, cards: DataFrame) -> DataFrame:
    """``card_summary`` from ``partial_spend`` per year, month and card."""
    joined = with_card(parts, cards, "card_type", "card_brand")
    out = (joined.groupBy("year", "month", "card_type", "card_brand")
           .agg(merged_count().alias("transactions"), merged_total().alias("total_spent"),
                merged_average().alias("avg_amount"), F.max("_most").alias("max_amount"),
                F.min("_least").alias("min_amount")))
    return labelled(out, CARD_SUMMARY_LABELS)


def yearly_spend(transactions: DataFrame) -> DataFrame:
    """Total amount per year (NULL year a group); partial years are not scaled."""
    return transactions.groupBy("year").agg(total().alias("total_spent"))


def yoy_growth(transactions: DataFrame) -> DataFrame:
    """Yearly total, the total of the previous year present in the data, and growth.

    The window runs over one row per year, so its single partition is tiny.
    A NULL year sorts first and serves as the base of the first real year; a
    zero base gives NULL growth.
    """
    return yoy_growth_of(yearly_spend(transactions))


def yoy_growth_of(yearly: DataFrame) -> DataFrame:
    """``yoy_growth`` from ``yearly_spend``."""
    w = Window.orderBy(F.col("year").asc_nulls_first())
    out = (yearly.withColumn("prev_year_spent", F.lag("total_spent").over(w))
           .withColumn("growth", growth_ratio("total_spent", "prev_year_spent")))
    return labelled(out, YOY_GROWTH_LABELS)


def client_recency(transactions: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Per client with transactions: count, latest date and whole days from it to ``as_of``.

    ``as_of`` defaults to today.
    """
    return _client_recency(transactions, tx_count(), F.max("date"), as_of)


def client_recency_of(parts: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """``client_recency`` from ``partial_spend`` per client, or per client and more keys."""
    return _client_recency(parts, merged_count(), F.max("_last"), as_of)


def _client_recency(rows: DataFrame, count: Column, last_date: Column, as_of: dt.date | str | None) -> DataFrame:
    out = (rows.groupBy("client_id").agg(count.alias("transactions"), last_date.alias("last_date"))
           .withColumn("recency_days", days_since("last_date", as_of)))
    return labelled(out, CLIENT_RECENCY_LABELS)


def spend_by_age(client_summary_df: DataFrame) -> DataFrame:
    """The client mart's net total rolled up by age band."""
    return (client_summary_df.groupBy("Client Age")
            .agg(F.sum("Total Spent").cast("decimal(28,2)").alias("Total Spent")))


def spend_by_year_gender(client_summary_df: DataFrame) -> DataFrame:
    """The client mart's net total rolled up by year and gender."""
    return (client_summary_df.groupBy("Year", "Gender")
            .agg(F.sum("Total Spent").cast("decimal(28,2)").alias("Total Spent")))


def growth_report(yoy: DataFrame) -> DataFrame:
    """The growth mart with growth shown as percentage text (``12.50%``)."""
    return yoy.withColumn("YoY Growth", format_percent("YoY Growth"))


def build_all(transactions: DataFrame, users: DataFrame, cards: DataFrame,
              as_of: dt.date | str | None = None) -> dict[str, DataFrame]:
    """The five marts over the given clean tables, by mart name."""
    return {
        "client_summary": client_summary(transactions, users),
        "merchant_summary": merchant_summary(transactions),
        "card_summary": card_summary(transactions, cards),
        "yoy_growth": yoy_growth(transactions),
        "client_recency": client_recency(transactions, as_of),
    }


# --- oracle SQL (DuckDB, over the raw tables as views) ----------------------
# Each mart is a SELECT over a named clean transaction relation, so the same
# SQL serves the marts over all history and over an analysis period.

_AVG_SQL = "CAST(sum(amount) AS DOUBLE) / nullif(count(amount), 0)"
RECENCY_AS_OF_SQL = "DATE '2020-01-01'"


def client_summary_select(tx: str = "tx") -> str:
    return f"""
SELECT year AS "Year", month AS "Month", u.gender AS "Gender",
       {age_band_sql('u.current_age')} AS "Client Age",
       count(t.id) AS "Transaction Count", CAST(sum(amount) AS DECIMAL(28,2)) AS "Total Spent",
       {_AVG_SQL} AS "AVG Transaction", min(date) AS "First Transaction",
       max(date) AS "Last Transaction"
FROM {tx} t LEFT JOIN users u ON t.client_id = u.id
GROUP BY ALL
"""


def merchant_summary_select(tx: str = "tx") -> str:
    return f"""
SELECT year AS "Year", month AS "Month", merchant_city AS "Merchant City",
       merchant_industry AS "Merchant Industry", count(id) AS "Transaction Count",
       CAST(sum(amount) AS DECIMAL(28,2)) AS "Total Spent", {_AVG_SQL} AS "AVG Transaction",
       count(DISTINCT client_id) AS "Client Count"
FROM {tx} GROUP BY ALL
"""


def card_summary_select(tx: str = "tx") -> str:
    return f"""
SELECT year AS "Year", month AS "Month", c.card_type AS "Card Type", c.card_brand AS "Card Brand",
       count(t.id) AS transaction_count, CAST(sum(amount) AS DECIMAL(28,2)) AS "Total Spent",
       {_AVG_SQL} AS "AVG Transaction", max(amount) AS "Max Amount", min(amount) AS "Min Amount"
FROM {tx} t LEFT JOIN cards c ON t.card_id = c.id
GROUP BY ALL
"""


def yoy_growth_select(tx: str = "tx") -> str:
    return f"""
SELECT year AS "Year", total AS "Total Spent", prev AS prev_year_spent,
       CAST(total - prev AS DOUBLE) / nullif(CAST(prev AS DOUBLE), 0) AS "YoY Growth"
FROM (SELECT year, total, lag(total) OVER (ORDER BY year NULLS FIRST) AS prev
      FROM (SELECT year, CAST(sum(amount) AS DECIMAL(28,2)) AS total FROM {tx} GROUP BY year))
"""


def client_recency_select(tx: str = "tx") -> str:
    return f"""
SELECT client_id, count(id) AS "Transaction Frequency", max(date) AS "Last Transaction Date",
       CAST(date_diff('day', max(date), {RECENCY_AS_OF_SQL}) AS INTEGER) AS "Recency"
FROM {tx} GROUP BY client_id
"""


def mart_totals_select(tx: str = "tx") -> str:
    """One row per mart: its row count and the sum of its ``Total Spent`` (NULL if none)."""
    marts_sql = [("client_summary", client_summary_select(tx), True),
                 ("merchant_summary", merchant_summary_select(tx), True),
                 ("card_summary", card_summary_select(tx), True),
                 ("yoy_growth", yoy_growth_select(tx), True),
                 ("client_recency", client_recency_select(tx), False)]
    parts = []
    for name, sql, has_total in marts_sql:
        total = 'sum("Total Spent")' if has_total else "NULL"
        parts.append(f"SELECT '{name}' AS table_name, count(*) AS rows, "
                     f"CAST({total} AS DECIMAL(28,2)) AS total_spent FROM ({sql})")
    return "\nUNION ALL\n".join(parts)


CLIENT_SUMMARY_SELECT_SQL = client_summary_select()
CLIENT_SUMMARY_SQL = with_clean(CLIENT_SUMMARY_SELECT_SQL)
MERCHANT_SUMMARY_SQL = with_clean(merchant_summary_select())
CARD_SUMMARY_SQL = with_clean(card_summary_select())
YEARLY_SPEND_SQL = with_clean(
    "SELECT year, CAST(sum(amount) AS DECIMAL(28,2)) AS total_spent FROM tx GROUP BY year")
YOY_GROWTH_SQL = with_clean(yoy_growth_select())
CLIENT_RECENCY_SQL = with_clean(client_recency_select())

SPEND_BY_AGE_SQL = with_clean("""
SELECT "Client Age", CAST(sum("Total Spent") AS DECIMAL(28,2)) AS "Total Spent"
FROM cs GROUP BY ALL
""", cs=CLIENT_SUMMARY_SELECT_SQL)

SPEND_BY_YEAR_GENDER_SQL = with_clean("""
SELECT "Year", "Gender", CAST(sum("Total Spent") AS DECIMAL(28,2)) AS "Total Spent"
FROM cs GROUP BY ALL
""", cs=CLIENT_SUMMARY_SELECT_SQL)
