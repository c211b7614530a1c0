"""Tracing refunds to the purchases they reverse.

A refund's origin is the latest earlier purchase on the same card at the same merchant that is at least
as large. No join on card and merchant is needed for that, which would pair every refund with all purchases
there. Instead rows are read in order of time, and of the purchases so far only those are held that no
later one exceeds; their amounts fall with time, so the origin is found by bisection.

Time is cut into blocks, so that no card or merchant is left to one task: a refund is looked up in its own
block first, then among the largest amounts of earlier blocks, then in the block found there.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwise.functions.calendar import epoch_micros
from spendwise.functions.money import parse_amount, parse_amount_sql
from spendwise.operators.quality import DEDUP_TRANSACTIONS_SQL
from spendwise.settings import ensure_checkpoint_dir

MICROS_PER_DAY = 86_400 * 1_000_000
BLOCK_DAYS = 60
KEYS = ["card_id", "merchant_id", "block"]
FOUND = "refund bigint, found bigint"


def latest_sufficient(rows: DataFrame, keys: list[str]) -> DataFrame:
    """For each row with ``refund``, the ``item`` of the latest earlier row whose ``cents`` suffice.

    Rows are told apart by ``keys`` and ordered by ``at``, then ``item``. Those with a ``refund`` ask
    and the others answer. Columns: refund and found, NULL where nothing suffices.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, items, amounts = None, [], []  # amounts: negative, so that they ascend
        for batch in batches:
            refunds, found = [], []
            *own, refund, item, cents = (column.to_pylist() for column in batch.columns)
            for *key, asking, answer, amount in zip(*own, refund, item, cents):
                if key != group:
                    group, items, amounts = key, [], []
                if asking is None:
                    # Purchases that a later one equals or exceeds can't be found any more.
                    kept = bisect_left(amounts, -amount)
                    items[kept:], amounts[kept:] = [answer], [-amount]
                else:
                    last = bisect_left(amounts, 1 - amount)
                    refunds.append(asking)
                    found.append(items[last - 1] if last else None)
            yield pa.RecordBatch.from_arrays(
                [pa.array(refunds, pa.int64()), pa.array(found, pa.int64())], ["refund", "found"])

    # At one time, questions come before answers: an origin has to be earlier.
    return (rows.repartition(*keys).sortWithinPartitions(*keys, "at", F.col("refund").isNull(), "item")
            .select(*keys, "refund", "item", "cents").mapInArrow(search, FOUND))


def refund_origins(latest: DataFrame) -> DataFrame:
    """Every refund with the purchase it reverses, if there is one.

    ``latest`` has one raw row per purchase id. A refund is a row with a negative amount. Among
    purchases at the same time the greatest id is taken, and refunds may share an origin.
    """
    ensure_checkpoint_dir(latest.sparkSession)
    rows = latest.select("id", "card_id", "merchant_id", "date", parse_amount("amount").alias("amount")).checkpoint()
    refunds = rows.where("amount < 0")
    usable = rows.where("card_id IS NOT NULL AND merchant_id IS NOT NULL AND date IS NOT NULL AND amount != 0")
    at = epoch_micros("date")
    events = usable.select(
        "card_id", "merchant_id", F.floor(at / (BLOCK_DAYS * MICROS_PER_DAY)).alias("block"), at.alias("at"),
        F.when(F.col("amount") < 0, F.col("id")).alias("refund"),
        F.when(F.col("amount") > 0, F.col("id")).alias("item"),
        F.abs(F.col("amount") * 100).cast("bigint").alias("cents"))
    purchases, asking = events.where("refund IS NULL"), events.where("refund IS NOT NULL")
    in_own_block = latest_sufficient(events, KEYS).checkpoint()

    open_refunds = asking.join(in_own_block.where("found IS NULL"), "refund").select(*events.columns)
    largest = purchases.groupBy(*KEYS).agg(F.max("cents").alias("cents"))
    block = F.col("block")
    in_blocks = latest_sufficient(
        largest.select("card_id", "merchant_id", block.alias("at"), F.lit(None).cast("bigint").alias("refund"),
                       block.alias("item"), "cents")
        .unionByName(open_refunds.withColumn("at", block).drop("block")), KEYS[:2])

    end = F.lit(2 ** 63 - 1)
    moved = (open_refunds.drop("block").join(in_blocks.where("found IS NOT NULL"), "refund")
             .withColumnRenamed("found", "block").withColumn("at", end))
    wanted = purchases.join(moved.select(*KEYS).distinct(), KEYS, "left_semi")
    in_earlier_block = latest_sufficient(wanted.unionByName(moved), KEYS)

    found = in_own_block.where("found IS NOT NULL").unionByName(in_earlier_block)
    origins = found.join(rows.select(F.col("id").alias("found"), F.col("amount").alias("purchase_amount"),
                                     F.col("date").alias("purchase_date")), "found")
    return refunds.join(origins, F.col("id") == F.col("refund"), "left").select(
        "id", "card_id", "merchant_id", F.col("amount").alias("refund_amount"), F.col("found").alias("purchase_id"),
        "purchase_amount", F.date_diff("date", "purchase_date").alias("days_between"))


# --- oracle SQL (DuckDB, over the raw tables as views) ----------------------

#: One row per id over the archived and the live purchases.
ALL_PURCHASES_SQL = ("WITH all_purchases AS (SELECT * FROM card_purchases UNION ALL SELECT * FROM live_purchases), "
                     f"latest AS ({DEDUP_TRANSACTIONS_SQL.replace('card_purchases', 'all_purchases')})")

REFUND_ORIGINS_SQL = f"""{ALL_PURCHASES_SQL},
p AS (SELECT id, card_id, merchant_id, date, {parse_amount_sql('amount')} AS amount FROM latest)
SELECT r.id, any_value(r.card_id) AS card_id, any_value(r.merchant_id) AS merchant_id,
       any_value(r.amount) AS refund_amount,
       arg_max(p.id, (p.date, p.id)) AS purchase_id, arg_max(p.amount, (p.date, p.id)) AS purchase_amount,
       CAST(any_value(CAST(r.date AS DATE)) - CAST(max(p.date) AS DATE) AS INTEGER) AS days_between
FROM p r LEFT JOIN p ON p.card_id = r.card_id AND p.merchant_id = r.merchant_id AND p.date < r.date
                    AND p.amount >= -r.amount
WHERE r.amount < 0 GROUP BY r.id
"""
