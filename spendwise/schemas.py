"""Declared schemas of the raw inputs, the clean tables and the marts.

Raw readers always pass these schemas, so no job infers types from data.
"""

from __future__ import annotations

from pyspark.sql import types as T

# --- raw inputs, in source column order -----------------------------------

CARD_PURCHASES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("card_id", T.LongType()),
    T.StructField("amount", T.StringType()),
    T.StructField("use_chip", T.StringType()),
    T.StructField("merchant_id", T.LongType()),
    T.StructField("merchant_city", T.StringType()),
    T.StructField("merchant_state", T.StringType()),
    T.StructField("zip", T.StringType()),
    T.StructField("mcc", T.IntegerType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

CARDHOLDERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("current_age", T.IntegerType()),
    T.StructField("retirement_age", T.IntegerType()),
    T.StructField("birth_year", T.IntegerType()),
    T.StructField("birth_month", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("latitude", T.FloatType()),
    T.StructField("longitude", T.FloatType()),
    T.StructField("per_capita_income", T.StringType()),
    T.StructField("yearly_income", T.StringType()),
    T.StructField("total_debt", T.StringType()),
    T.StructField("credit_score", T.IntegerType()),
])

PAYMENT_CARDS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("card_brand", T.StringType()),
    T.StructField("card_type", T.StringType()),
    T.StructField("card_number", T.StringType()),
    T.StructField("expires", T.StringType()),
    T.StructField("cvv", T.IntegerType()),
    T.StructField("has_chip", T.StringType()),
    T.StructField("num_cards_issued", T.IntegerType()),
    T.StructField("credit_limit", T.StringType()),
    T.StructField("acct_open_date", T.StringType()),
])

MERCHANT_LOCATIONS = T.StructType([
    T.StructField("merchant_id", T.LongType()),
    T.StructField("latitude", T.FloatType()),
    T.StructField("longitude", T.FloatType()),
])

MCC_CODE_DOCUMENTS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("body", T.StringType()),
])

LANDING_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

RAW_TABLES = {
    "live_purchases": CARD_PURCHASES,
    "merchant_locations": MERCHANT_LOCATIONS,
    "card_purchases": CARD_PURCHASES,
    "cardholders": CARDHOLDERS,
    "payment_cards": PAYMENT_CARDS,
    "mcc_code_documents": MCC_CODE_DOCUMENTS,
    "landing_lines": LANDING_LINES,
}

# Fields of one landed CSV record, in file order (the first eleven purchase columns).
LANDING_FIELDS = [
    "id", "date", "client_id", "card_id", "amount", "use_chip", "merchant_id",
    "merchant_city", "merchant_state", "zip", "mcc",
]

# --- clean tables ---------------------------------------------------------

MONEY = T.DecimalType(18, 2)

TRANSACTIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("card_id", T.LongType()),
    T.StructField("amount", MONEY),
    T.StructField("use_chip", T.StringType()),
    T.StructField("merchant_id", T.LongType()),
    T.StructField("mcc_id", T.IntegerType()),
    T.StructField("merchant_city", T.StringType()),
    T.StructField("merchant_state", T.StringType()),
    T.StructField("merchant_industry", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
])

USERS_DATA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("current_age", T.IntegerType()),
    T.StructField("retirement_age", T.IntegerType()),
    T.StructField("birth_year", T.IntegerType()),
    T.StructField("birth_month", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("latitude", T.FloatType()),
    T.StructField("longitude", T.FloatType()),
    T.StructField("per_capita_income", MONEY),
    T.StructField("yearly_income", MONEY),
    T.StructField("total_debt", MONEY),
    T.StructField("credit_score", T.IntegerType()),
    T.StructField("currency", T.StringType()),
])

CARD_DATA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("card_brand", T.StringType()),
    T.StructField("card_type", T.StringType()),
    T.StructField("card_number", T.StringType()),
    T.StructField("expires_date", T.DateType()),
    T.StructField("has_chip", T.StringType()),
    T.StructField("credit_limit", MONEY),
    T.StructField("currency", T.StringType()),
    T.StructField("acct_open_date", T.DateType()),
])

MCC_CODES = T.StructType([
    T.StructField("mcc_id", T.IntegerType()),
    T.StructField("merchant_industry", T.StringType()),
])

CLEAN_TABLES = {
    "transactions": TRANSACTIONS,
    "users_data": USERS_DATA,
    "card_data": CARD_DATA,
}

# String columns of the clean transaction table that get the `N/A` fill.
FILLED_TRANSACTION_COLUMNS = [
    "use_chip", "merchant_city", "merchant_state", "merchant_industry", "currency",
]
MISSING_TEXT = "N/A"


def names(schema: T.StructType) -> list[str]:
    """Column names of a schema, in order."""
    return [f.name for f in schema.fields]
