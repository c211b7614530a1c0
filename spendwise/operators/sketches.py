"""Approximate summaries: heavy hitters, mergeable distinct-count sketches, quantiles.

All three are mergeable aggregates: each task summarises its rows into a
small fixed-size state and only those states are shuffled and merged, so
the cost grows with the data only through the scan.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwise.functions.calendar import calendar_date

# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY (0.1%, ten times tighter
# than the 1% the report promises, with sketches a tenth of the default size).
QUANTILE_ACCURACY = 1_000
QUANTILES = [0.5, 0.9, 0.99]
# HyperLogLog sketch size: 2^14 registers, about 0.8% relative standard error.
HLL_LG_K = 14
HEAVY_HITTER_SHARE = 0.01
# Counters per task of the heavy-hitter summary: estimates within N / 1001 of the truth.
HEAVY_HITTER_COUNTERS = 1000


def _with_total(df: DataFrame, total: DataFrame) -> DataFrame:
    """Attach the single row of ``total`` to every row (a broadcast of one row)."""
    return df.withColumn("_one", F.lit(1)).join(
        F.broadcast(total.withColumn("_one", F.lit(1))), "_one").drop("_one")


def _misra_gries(counters: int):
    """Per-task Misra-Gries summary of ``merchant_id`` with at most ``counters`` counters.

    Each batch's exact counts are added to the running summary; whenever more
    than ``counters`` merchants are held, the (counters + 1)-th largest count
    is subtracted from all and non-positive ones are dropped. Every estimate
    is at most the true count and at least the true count minus
    rows / (counters + 1). The task's row count is emitted on a row with a
    NULL merchant.
    """
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            ids = batch["merchant_id"]
            rows += len(ids)
            summary = summary.add(ids.value_counts(), fill_value=0)
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        out = pd.DataFrame({"merchant_id": summary.index.astype("int64"),
                            "est": summary.to_numpy().astype("int64")})
        total = pd.DataFrame({"merchant_id": pd.array([None], dtype="Int64"), "est": [rows]})
        yield pd.concat([out.astype({"merchant_id": "Int64"}), total], ignore_index=True)
    return summarize


def approx_top_merchants(purchases: DataFrame, share: float = HEAVY_HITTER_SHARE,
                         counters: int = HEAVY_HITTER_COUNTERS) -> DataFrame:
    """Merchants carrying at least ``share`` of all purchase records, with estimated row counts.

    Each task keeps a Misra-Gries summary of at most ``counters`` merchants
    (mergeable summaries, Agarwal et al., PODS 2012), so a task sends at
    most ``counters`` rows however many merchants it sees. Summed over
    tasks, an estimate is below the true count by at most N / (counters +
    1), N being all rows with a merchant. Merchants whose estimate reaches
    share * N - N / (counters + 1) are reported: every merchant with at least
    ``share`` of the rows is in, and none with less than ``share`` minus
    1 / (counters + 1) of them.
    """
    rows = purchases.where(F.col("merchant_id").isNotNull()).select("merchant_id")
    partial = rows.mapInPandas(_misra_gries(counters), "merchant_id long, est long")
    merged = partial.groupBy("merchant_id").agg(F.sum("est").alias("est_rows"))
    total = merged.where(F.col("merchant_id").isNull()).select(F.col("est_rows").alias("_n"))
    floor = F.lit(share) * F.col("_n") - F.col("_n") / F.lit(counters + 1)
    return (_with_total(merged.where(F.col("merchant_id").isNotNull()), total)
            .where(F.col("est_rows") >= floor)
            .select("merchant_id", F.col("est_rows").cast("bigint").alias("est_rows")))


def approx_daily_distinct_clients(purchases: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct clients per day and per month; months merge the daily sketches.

    Daily HyperLogLog sketches are built once from the records; monthly
    figures union those sketches without rereading any record.
    """
    rows = purchases.where(F.col("client_id").isNotNull() & F.col("date").isNotNull())
    daily = (rows.groupBy(calendar_date("date").alias("period_start"))
             .agg(F.hll_sketch_agg("client_id", lg_k).alias("_sketch")))
    monthly = (daily.groupBy(F.trunc("period_start", "month").alias("period_start"))
               .agg(F.hll_union_agg("_sketch").alias("_sketch")))
    day_rows = daily.select(F.lit("day").alias("grain"), "period_start",
                            F.hll_sketch_estimate("_sketch").alias("est_clients"))
    month_rows = monthly.select(F.lit("month").alias("grain"), "period_start",
                                F.hll_sketch_estimate("_sketch").alias("est_clients"))
    return day_rows.unionByName(month_rows)


def amount_quantiles_by_industry(tx: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile amount per year and industry, from a quantile sketch.

    Each estimate is an amount of the group whose rank is within
    ``n / accuracy`` of the target rank.
    """
    rows = tx.where(F.col("amount").isNotNull())
    out = (rows.groupBy("year", "merchant_industry")
           .agg(F.count("amount").alias("n"),
                F.percentile_approx("amount", QUANTILES, accuracy).alias("_q")))
    return out.select("year", "merchant_industry", "n",
                      *[F.col("_q")[i].cast("decimal(18,2)").alias(name)
                        for i, name in enumerate(["p50", "p90", "p99"])])


# --- exact counts the estimates are checked against (DuckDB) ----------------

EXACT_TOP_MERCHANTS_SQL = """
SELECT merchant_id, count(*) AS est_rows FROM card_purchases WHERE merchant_id IS NOT NULL
GROUP BY merchant_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM card_purchases WHERE merchant_id IS NOT NULL)
"""
