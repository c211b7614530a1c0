"""Shared spend measures, so every mart counts and sums the same way.

Counts are of the transaction id, so a row with a NULL id adds to the total
but not to the count. Totals are exact ``decimal(28,2)`` sums that skip NULL
amounts (NULL when a group has none); refunds net off. Averages divide the
exact total, as a double, by the number of non-NULL amounts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(28,2)"


def tx_count(id_col: str = "id") -> Column:
    """Purchases counted by transaction id (a NULL id is not counted)."""
    return F.count(id_col)


def total(amount: str | Column = "amount") -> Column:
    """Exact net total of the amounts, NULL when a group has none."""
    return F.sum(amount).cast(TOTAL_TYPE)


def average(amount: str = "amount") -> Column:
    """Exact total divided, as a double, by the number of non-NULL amounts."""
    return F.try_divide(F.sum(amount).cast("double"), F.count(amount))


def distinct_count(col: str) -> Column:
    """Exact count of distinct non-NULL values."""
    return F.count_distinct(col)


# --- the same measures from partial results -------------------------------

def partial_spend(transactions: DataFrame, *keys: str) -> DataFrame:
    """Counts and sums per ``keys``, to join a dimension to instead of single purchases.

    A repeated dimension key then multiplies a partial result exactly as it
    would multiply the purchases behind it.
    """
    return transactions.groupBy(*keys).agg(
        tx_count().alias("_count"), F.sum("amount").alias("_sum"), F.count("amount").alias("_amounts"),
        F.min("date").alias("_first"), F.max("date").alias("_last"),
        F.min("amount").alias("_least"), F.max("amount").alias("_most"))


def merged_count() -> Column:
    """``tx_count`` over partial results."""
    return F.sum("_count")


def merged_total() -> Column:
    """``total`` over partial results."""
    return F.sum("_sum").cast(TOTAL_TYPE)


def merged_average() -> Column:
    """``average`` over partial results."""
    return F.try_divide(F.sum("_sum").cast("double"), F.sum("_amounts"))
