"""Cleaners: raw inputs to the typed clean tables.

Each cleaner is one projection (plus, for purchases, one lookup join), so
Catalyst collapses it into a single whole-stage-generated pass over the scan.
No cleaner drops or deduplicates rows; repeated ids stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwise import schemas
from spendwise.functions.calendar import calendar_date, month_year_end, month_year_end_sql
from spendwise.functions.money import (
    currency_code, currency_code_sql, parse_amount, parse_amount_sql,
)
from spendwise.functions.text import integer_key, trim_spaces
from spendwise.operators.lookup import checked_broadcast
from spendwise.sources.category_document import latest_entries


def clean_mcc_codes(documents: DataFrame) -> DataFrame:
    """Category documents to (mcc_id int, merchant_industry string) rows.

    A key given twice in a document keeps its later name. Keys read as
    digits-only base-10 integers (``0735`` is 735; ``5.9`` or letters give
    NULL); keys equal as numbers stay separate rows. Names lose outer spaces
    only. A malformed document fails the job.
    """
    entries = latest_entries(documents)
    return entries.select(
        integer_key("key").alias("mcc_id"),
        trim_spaces("name").alias("merchant_industry"),
    )


def fill_missing_text(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """NULL -> ``N/A`` in the given string columns; other NULLs stay."""
    columns = columns or schemas.FILLED_TRANSACTION_COLUMNS
    return df.na.fill(schemas.MISSING_TEXT, subset=columns)


def label_industry(purchases: DataFrame, mcc_codes: DataFrame) -> DataFrame:
    """Left join purchases to the category lookup on ``mcc = mcc_id``.

    The lookup is broadcast after a row-count check. An unknown or NULL code
    keeps the purchase once with NULL ``mcc_id`` and industry; a code listed
    under two keys (``0742`` and ``742``) yields the purchase twice.
    """
    lookup = checked_broadcast(mcc_codes.select("mcc_id", "merchant_industry"))
    return purchases.join(lookup, purchases["mcc"] == lookup["mcc_id"], "left")


def clean_transactions(purchases: DataFrame, mcc_codes: DataFrame,
                       keep: list[str] | None = None) -> DataFrame:
    """Raw purchase records to the clean transaction table (14 columns).

    ``date`` is the calendar date of the purchase time, ``year``/``month``
    come from it. Money follows the money rule. Afterwards NULL use_chip,
    merchant_city, merchant_state, merchant_industry and currency become
    ``N/A``. ``zip`` and ``mcc`` are dropped. ``keep`` names raw columns to
    carry along after the clean ones (such as ``received_at``).
    """
    joined = label_industry(purchases, mcc_codes)
    day = calendar_date(F.col("date"))
    typed = joined.select(
        F.col("id"),
        day.alias("date"),
        F.col("client_id"),
        F.col("card_id"),
        parse_amount("amount").alias("amount"),
        F.col("use_chip"),
        F.col("merchant_id"),
        F.col("mcc_id"),
        F.col("merchant_city"),
        F.col("merchant_state"),
        F.col("merchant_industry"),
        currency_code("amount").alias("currency"),
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        *[F.col(c) for c in (keep or [])],
    )
    return fill_missing_text(typed)


def clean_cardholders(raw: DataFrame) -> DataFrame:
    """Raw client records to the clean client table; the street address is dropped.

    Incomes and debt follow the money rule; ``currency`` is that of
    ``total_debt`` alone. No ``N/A`` filling; text is copied as given.
    """
    return raw.select(
        "id", "current_age", "retirement_age", "birth_year", "birth_month",
        "gender", "latitude", "longitude",
        parse_amount("per_capita_income").alias("per_capita_income"),
        parse_amount("yearly_income").alias("yearly_income"),
        parse_amount("total_debt").alias("total_debt"),
        "credit_score",
        currency_code("total_debt").alias("currency"),
    )


def clean_payment_cards(raw: DataFrame) -> DataFrame:
    """Raw card records to the clean card table.

    Expiry and account opening month texts become the last day of their
    month; the credit limit follows the money rule. The security code, the
    raw expiry text and the issue count are dropped; the card number keeps
    its leading zeros.
    """
    return raw.select(
        "id", "client_id", "card_brand", "card_type", "card_number",
        month_year_end("expires").alias("expires_date"),
        "has_chip",
        parse_amount("credit_limit").alias("credit_limit"),
        currency_code("credit_limit").alias("currency"),
        month_year_end("acct_open_date").alias("acct_open_date"),
    )


def filter_period(transactions: DataFrame, start_year: int, no_of_years: int) -> DataFrame:
    """Rows with ``start_year <= year <= start_year + no_of_years`` (both ends included).

    That is ``no_of_years + 1`` calendar years; NULL years drop. On a table
    laid out by year, the predicate prunes partitions at the scan.
    """
    return transactions.where(F.col("year").between(start_year, start_year + no_of_years))


# --- oracle SQL (DuckDB, over the raw tables as views) ----------------------

CLEAN_MCC_CODES_SQL = """
SELECT CASE WHEN regexp_full_match(key, '[0-9]+') THEN TRY_CAST(key AS INTEGER) END AS mcc_id,
       trim(name, ' ') AS merchant_industry
FROM (SELECT d.file_name, e.key, arg_max(e.value ->> '$', e.id) AS name
      FROM mcc_code_documents d, json_each(d.body) e
      GROUP BY d.file_name, e.key)
"""

def clean_transactions_sql(keep: str = "") -> str:
    """DuckDB SQL of the clean transaction table; ``keep`` adds raw columns (``, p.received_at``)."""
    return f"""
SELECT p.id, CAST(p.date AS DATE) AS date, p.client_id, p.card_id,
       {parse_amount_sql('p.amount')} AS amount,
       coalesce(p.use_chip, 'N/A') AS use_chip, p.merchant_id, m.mcc_id,
       coalesce(p.merchant_city, 'N/A') AS merchant_city,
       coalesce(p.merchant_state, 'N/A') AS merchant_state,
       coalesce(m.merchant_industry, 'N/A') AS merchant_industry,
       coalesce({currency_code_sql('p.amount')}, 'N/A') AS currency,
       CAST(year(p.date) AS INTEGER) AS year, CAST(month(p.date) AS INTEGER) AS month{keep}
FROM card_purchases p LEFT JOIN ({CLEAN_MCC_CODES_SQL}) m ON p.mcc = m.mcc_id
"""


CLEAN_TRANSACTIONS_SQL = clean_transactions_sql()

CLEAN_CARDHOLDERS_SQL = f"""
SELECT id, current_age, retirement_age, birth_year, birth_month, gender, latitude, longitude,
       {parse_amount_sql('per_capita_income')} AS per_capita_income,
       {parse_amount_sql('yearly_income')} AS yearly_income,
       {parse_amount_sql('total_debt')} AS total_debt,
       credit_score, {currency_code_sql('total_debt')} AS currency
FROM cardholders
"""

CLEAN_PAYMENT_CARDS_SQL = f"""
SELECT id, client_id, card_brand, card_type, card_number,
       {month_year_end_sql('expires')} AS expires_date, has_chip,
       {parse_amount_sql('credit_limit')} AS credit_limit,
       {currency_code_sql('credit_limit')} AS currency,
       {month_year_end_sql('acct_open_date')} AS acct_open_date
FROM payment_cards
"""


def with_clean(sql: str, **ctes: str) -> str:
    """Prefix ``sql`` with CTEs ``tx``, ``users`` and ``cards`` of the clean tables, then ``ctes``."""
    parts = {"tx": CLEAN_TRANSACTIONS_SQL, "users": CLEAN_CARDHOLDERS_SQL,
             "cards": CLEAN_PAYMENT_CARDS_SQL, **ctes}
    return "WITH " + ", ".join(f"{k} AS ({v})" for k, v in parts.items()) + " " + sql


SPEND_IN_PERIOD_SQL = with_clean("SELECT * FROM tx WHERE year BETWEEN 2016 AND 2018")
