"""Build small raw tables in a folder, laid out like the bundled data (``<name>.parquet``).

Every row here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from spendwise import schemas

T = dt.datetime


def land(spark: SparkSession, folder: str, **tables: list[tuple]) -> str:
    """Write each named table's rows (tuples in raw column order) as ``folder/<name>.parquet``.

    Tables not given are written empty, so every reader finds its input.
    """
    for name, schema in schemas.RAW_TABLES.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder


def purchase(id, date, client_id, card_id, amount, use_chip="Chip Transaction",
             merchant_id=500, city="Austin", state="TX", zip_="73301.0", mcc=5411,
             received_at=None):
    received = received_at or (date if date is not None else T(2020, 1, 1))
    return (id, date, client_id, card_id, amount, use_chip, merchant_id, city, state, zip_, mcc,
            received)


def holder(id, age, birth_year, birth_month, gender, debt="$1500", income="$60000",
           score=720, lat=30.25, lon=-97.75):
    return (id, age, 67, birth_year, birth_month, gender, "1 Example St", lat, lon,
            "$30000", income, debt, score)


def card(id, client_id, brand, ctype, expires="02/2024", limit="$5000", opened="09/2012",
         chip="YES"):
    return (id, client_id, brand, ctype, f"{id:016d}", expires, 111, chip, 1, limit, opened)


def document(body: str, name: str = "codes.json"):
    return (name, body)


# The golden fixture: seven purchases, three clients, three cards, two codes.
GOLDEN = {
    "card_purchases": [
        purchase(1, T(2019, 1, 5), 1, 10, "$100.00"),
        purchase(2, T(2019, 1, 20, 8, 15), 1, 10, "$-20.00", use_chip="Swipe Transaction"),
        purchase(3, T(2019, 1, 25), 2, 20, "$20.00", merchant_id=501),
        purchase(4, T(2020, 2, 29), 2, 20, "$1234.56", use_chip="Online Transaction",
                 merchant_id=502, city=None, state=None, zip_=None, mcc=9999),
        purchase(5, T(2020, 2, 10), 3, 30, None, merchant_id=503, city="Boston", state="MA",
                 zip_="2108.0", mcc=5812),
        purchase(6, T(2022, 3, 1), 99, 99, "$0.00", merchant_id=503, city="Boston", state="MA",
                 zip_="2108.0", mcc=5812),
        purchase(7, T(2023, 12, 31), 1, 10, "$50.00"),
    ],
    "cardholders": [
        holder(1, 24, 1999, 6, "Female"),
        holder(2, 65, 1958, 2, "Male", debt=None, income="$50000"),
        holder(3, 17, 2006, 3, "Female", debt="$0", income="$0"),
    ],
    "payment_cards": [
        card(10, 1, "Alpha", "Debit"),
        card(20, 2, "Beta", "Credit", expires="02/2023", limit="$12000", opened="12/2010",
             chip="NO"),
        card(30, 3, "Alpha", "Debit", expires="13/2025", limit=None, opened=None),
    ],
    "mcc_code_documents": [
        document('{\n  "5411": " Grocery ",\n  "5812": "Diner",\n  "5812": "Restaurants"\n}'),
    ],
}
