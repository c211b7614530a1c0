"""The merchant dimension, derived from the purchases themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwise.functions.text import normal_city
from spendwise.schemas import MISSING_TEXT
from spendwise.settings import ensure_checkpoint_dir


def _usual(counted: DataFrame, column: str) -> DataFrame:
    """Each merchant's most frequent value; a missing one only if there is no other."""
    values = counted.groupBy("merchant_id", column).agg(F.sum("n").alias("n"))
    best = F.min(F.struct((F.col(column) == MISSING_TEXT).alias("missing"), (-F.col("n")).alias("less"),
                          F.col(column).alias("value")))
    return values.groupBy("merchant_id").agg(best["value"].alias(column))


def _usual_city(counted: DataFrame) -> DataFrame:
    """Cities are chosen by their normal form, and shown in its most frequent spelling."""
    spelling = F.regexp_replace("merchant_city", r"(?U)^\s+|\s+$", "")
    spellings = (counted.groupBy("merchant_id", normal_city("merchant_city").alias("form"),
                                 spelling.alias("spelling")).agg(F.sum("n").alias("n")))
    forms = spellings.groupBy("merchant_id", "form").agg(
        F.sum("n").alias("n"), F.min(F.struct((-F.col("n")).alias("less"), "spelling")).alias("top"))
    best = F.min(F.struct((F.col("form") == MISSING_TEXT.lower()).alias("missing"),
                          (-F.col("n")).alias("less"), "form", F.col("top.spelling").alias("spelling")))
    return forms.groupBy("merchant_id").agg(best["spelling"].alias("merchant_city"))


def merchant_directory(transactions: DataFrame) -> DataFrame:
    """One row per merchant: usual city, state and industry, first and last sale, purchases.

    Each attribute is the merchant's most frequent value on its own, ties going
    to the least text. Purchases are counted once per merchant and combination
    of attributes, and everything else works on those counts.
    """
    ensure_checkpoint_dir(transactions.sparkSession)
    counted = (transactions.where(F.col("merchant_id").isNotNull())
               .groupBy("merchant_id", "merchant_city", "merchant_state", "merchant_industry")
               .agg(F.count(F.lit(1)).alias("n"), F.min("date").alias("first"), F.max("date").alias("last"))
               .checkpoint(eager=True))
    sales = counted.groupBy("merchant_id").agg(
        F.min("first").alias("first_sale"), F.max("last").alias("last_sale"),
        F.sum("n").alias("transactions"))
    return (_usual_city(counted).join(_usual(counted, "merchant_state"), "merchant_id")
            .join(_usual(counted, "merchant_industry"), "merchant_id").join(sales, "merchant_id"))
