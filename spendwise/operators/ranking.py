"""Global ordering without a single-partition window: quantile scores; and exact sampling.

``Window.orderBy(...)`` with no partition moves every row into one task.
Instead, ``global_positions`` sorts with a range-partitioned ``orderBy`` (Spark
samples the key distribution, so partitions come out balanced), numbers rows
within each sorted partition, and adds the row count of all earlier
partitions. Only one small row per partition goes through a window. The
numbered table is checkpointed to the shared folder so both passes see the
same assignment, even after an executor is lost.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendwise.functions.calendar import days_since
from spendwise.operators.cleaning import with_clean
from spendwise.operators.lookup import checked_broadcast
from spendwise.operators.measures import TOTAL_TYPE, total, tx_count
from spendwise.settings import ensure_checkpoint_dir

SCORE_GROUPS = 5
PARTITION_SHIFT = 33
# The random order of a stratum is counted in this many equal ranges (as a power of two).
SAMPLE_RANGE_BITS = 12


def global_positions(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` (which must be total)."""
    ensure_checkpoint_dir(df.sparkSession)
    mid = F.monotonically_increasing_id()
    numbered = (df.orderBy(*order)
                .withColumn("_mid", mid)
                .withColumn("_pid", F.shiftright("_mid", PARTITION_SHIFT))
                .checkpoint(eager=True))
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid"), PARTITION_SHIFT)
    return (numbered.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_off") + local + 1)
            .drop("_mid", "_pid", "_off"))


def tile_of(position: Column, count: Column, groups: int) -> Column:
    """Group (1..groups) of a 1-based position when ``count`` rows are cut into ``groups``.

    Sizes differ by at most one, larger groups first (as SQL ``ntile``).
    """
    q = F.floor(count / groups)
    r = count % groups
    big = r * (q + 1)
    return (F.when(position <= big, F.floor((position - 1) / (q + 1)) + 1)
            .otherwise(r + F.floor((position - big - 1) / q) + 1)).cast("int")


def _score(df: DataFrame, order: list[Column], name: str, count: Column,
           groups: int) -> DataFrame:
    ranked = global_positions(df, order, "_pos")
    return ranked.withColumn(name, (groups + 1 - tile_of(F.col("_pos"), count, groups)).cast("int")) \
        .drop("_pos")


def client_rfm_scores(tx: DataFrame, as_of: dt.date, groups: int = SCORE_GROUPS) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 per client, relative to all clients.

    Clients are sorted and cut into ``groups`` groups of sizes differing by
    at most one, larger groups first; the first group scores highest. Ties
    break by client id ascending; a NULL recency sorts last.
    """
    per = (tx.where(F.col("client_id").isNotNull()).groupBy("client_id")
           .agg(F.max("date").alias("_last"), tx_count().alias("frequency"),
                F.coalesce(total(), F.lit(0).cast(TOTAL_TYPE)).alias("monetary"))
           .withColumn("recency_days", days_since("_last", as_of))
           .drop("_last"))
    n = per.agg(F.count(F.lit(1)).alias("_n"))
    per = per.withColumn("_one", F.lit(1)).join(
        F.broadcast(n.withColumn("_one", F.lit(1))), "_one").drop("_one")
    cid = F.col("client_id").asc()
    scored = _score(per, [F.col("recency_days").asc_nulls_last(), cid], "r_score", F.col("_n"), groups)
    scored = _score(scored, [F.col("frequency").desc(), cid], "f_score", F.col("_n"), groups)
    scored = _score(scored, [F.col("monetary").desc(), cid], "m_score", F.col("_n"), groups)
    return scored.select("client_id", "recency_days", "frequency", "monetary",
                         "r_score", "f_score", "m_score")


def row_fingerprint(df: DataFrame, seed: int) -> Column:
    """A seeded 64-bit hash of the whole row, stable across runs and partitionings."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])


def stratified_sample(df: DataFrame, strata: list[str], fraction: float, seed: int) -> DataFrame:
    """A reproducible sample of each stratum of ``floor(fraction * n)`` rows, no row twice.

    Rows have a seeded pseudo-random order within their stratum (by a hash of the
    whole row), and the first ones are taken. Rows are counted in ranges of that
    order; only the range in which a stratum's sample ends is sorted. Equal copies
    of a row are next to each other and count singly. The same input, fraction and
    seed give the same rows.
    """
    cols = df.columns
    keyed = df.withColumn("_h", F.shiftrightunsigned(row_fingerprint(df, seed), 1))
    keyed = keyed.withColumn("_range", F.shiftright("_h", 63 - SAMPLE_RANGE_BITS))
    stratum = Window.partitionBy(*strata)
    counts = (keyed.groupBy(*strata, "_range").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_through", F.sum("_n").over(stratum.orderBy("_range")))
              .withColumn("_wanted", F.floor(F.sum("_n").over(stratum) * F.lit(fraction))))
    ends = (counts.where(F.col("_through") > F.col("_wanted")).groupBy(*strata)
            .agg(F.min("_range").alias("_end"),
                 F.min_by(F.col("_wanted") - F.col("_through") + F.col("_n"), "_range").alias("_rest")))
    same = [F.col(f"a.{s}").eqNullSafe(F.col(f"b.{s}")) for s in strata]
    joined = (keyed.alias("a").join(checked_broadcast(ends).alias("b"), same, "left")
              .select(*[F.col(f"a.{c}").alias(c) for c in cols], "_h", "_range", "_end", "_rest")
              .where(F.col("_end").isNull() | (F.col("_range") <= F.col("_end"))))
    whole = joined.where(F.col("_end").isNull() | (F.col("_range") < F.col("_end")))
    order = [F.col("_h"), *(F.col(c).asc_nulls_first() for c in cols)]
    last = (joined.where((F.col("_range") == F.col("_end")) & (F.col("_rest") > 0))
            .withColumn("_number", F.row_number().over(stratum.orderBy(*order)))
            .where(F.col("_number") <= F.col("_rest")))
    return whole.select(*cols).unionByName(last.select(*cols))


# --- oracle SQL (DuckDB, over the raw tables as views) ----------------------

CLIENT_RFM_SCORES_SQL = with_clean("""
SELECT client_id, recency_days, frequency, monetary,
       CAST(6 - ntile(5) OVER (ORDER BY recency_days ASC NULLS LAST, client_id) AS INTEGER) AS r_score,
       CAST(6 - ntile(5) OVER (ORDER BY frequency DESC, client_id) AS INTEGER) AS f_score,
       CAST(6 - ntile(5) OVER (ORDER BY monetary DESC, client_id) AS INTEGER) AS m_score
FROM c
""", c="""SELECT client_id, CAST(date_diff('day', max(date), DATE '2020-01-01') AS INTEGER) AS recency_days,
  count(id) AS frequency, coalesce(CAST(sum(amount) AS DECIMAL(28,2)), 0) AS monetary
  FROM tx WHERE client_id IS NOT NULL GROUP BY client_id""")
