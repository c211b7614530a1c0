"""Per-card and per-client sequences: running totals, bursts, velocity, outliers.

A plain ``Window.partitionBy(card_id)`` sends every row of a card to one
task, so a single hot card or client would become one huge task. These
operators split each key's timeline into time blocks instead:

* running totals use block prefix sums - totals per (key, block), a window
  over the much smaller block table for offsets, then a window within each
  (key, block) plus its offset;
* look-ahead and look-back windows (velocity, sessions) copy rows that are
  near a neighbouring block into it, so every row sees all rows it needs
  inside one (key, block) partition; at most twice the rows move.

The join on (key, block) hash-partitions both sides, and the window that
follows reuses that partitioning without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendwise.functions.calendar import epoch_micros
from spendwise.functions.money import parse_amount, parse_amount_sql
from spendwise.operators.quality import DEDUP_TRANSACTIONS_SQL
from spendwise.operators.measures import TOTAL_TYPE

MICROS_PER_MINUTE = 60 * 1_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

VELOCITY_WINDOW_MINUTES = 60
VELOCITY_MIN_PURCHASES = 5
SESSION_GAP_MINUTES = 30
SESSION_MIN_PURCHASES = 3
OUTLIER_SIGMAS = 3.0
OUTLIER_MIN_AMOUNTS = 10


def running_totals(df: DataFrame, key: str, order: list[str], values: dict[str, Column],
                   block_micros: int = MICROS_PER_DAY, time_col: str = "_t",
                   seq_name: str | None = None, block_col: str | None = None) -> DataFrame:
    """Add running sums of ``values`` (and a 1-based position) per ``key`` in ``order``.

    ``order`` must start with ``time_col`` (microseconds) and give a total
    order. A running sum is NULL until the first non-NULL value, like a
    window sum. Work per task is bounded by one key's rows in one block.
    ``block_col`` names a column that already holds each row's time block;
    rows partitioned by it and ``key`` aren't shuffled again.
    """
    names = list(values)
    d = df.withColumn("_blk", F.col(block_col) if block_col else F.floor(F.col(time_col) / block_micros))
    for i, n in enumerate(names):
        d = d.withColumn(f"_v{i}", values[n])
    blocks = d.groupBy(key, "_blk").agg(
        F.count(F.lit(1)).alias("_bn"),
        *[F.sum(f"_v{i}").alias(f"_bs{i}") for i in range(len(names))])
    before = Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        key, "_blk", F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_n0"),
        *[F.sum(f"_bs{i}").over(before).alias(f"_s{i}") for i in range(len(names))])
    joined = d.join(offsets, [key, "_blk"])
    within = Window.partitionBy(key, "_blk").orderBy(*order)
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = joined
    if seq_name:
        out = out.withColumn(seq_name, F.col("_n0") + F.row_number().over(within))
    for i, n in enumerate(names):
        inside = F.sum(f"_v{i}").over(upto)
        prior = F.col(f"_s{i}")
        out = out.withColumn(n, F.when(prior.isNull() & inside.isNull(), F.lit(None))
                             .otherwise(F.coalesce(prior, F.lit(0)) + F.coalesce(inside, F.lit(0))))
    return out.drop("_blk", "_n0", *[f"_v{i}" for i in range(len(names))],
                    *[f"_s{i}" for i in range(len(names))])


def _timed(latest: DataFrame, key: str) -> DataFrame:
    return (latest.where(F.col(key).isNotNull() & F.col("date").isNotNull())
            .withColumn("_t", epoch_micros("date")))


def client_running_spend(latest: DataFrame) -> DataFrame:
    """Each client's running net spend, attached to every purchase in time then id order."""
    rows = _timed(latest, "client_id").withColumn("amount", parse_amount("amount"))
    out = running_totals(rows, "client_id", ["_t", "id"],
                         {"running_total": F.col("amount")}, seq_name="seq")
    return out.select("id", "client_id", F.col("date").alias("purchase_time"), "amount",
                      F.col("seq").cast("bigint").alias("seq"),
                      F.col("running_total").cast(TOTAL_TYPE).alias("running_total"))


def _with_neighbour_copies(rows: DataFrame, bucket_micros: int, shift: int, reach_micros: int) -> DataFrame:
    """Each row once in its own time bucket (``_own`` true), and a copy in bucket ``+shift`` if near it.

    ``shift`` is 1 or -1. Near are rows at most ``reach_micros`` from that bucket. ``_b`` is where a bucket starts.
    """
    into = F.pmod("_t", F.lit(bucket_micros))
    own = F.col("_t") - into
    near = into >= bucket_micros - reach_micros if shift > 0 else into < reach_micros
    buckets = F.when(near, F.array(own, own + shift * bucket_micros)).otherwise(F.array(own))
    return rows.withColumn("_b", F.explode(buckets)).withColumn("_own", F.col("_b") == own)


def card_velocity_alerts(latest: DataFrame, minutes: int = VELOCITY_WINDOW_MINUTES,
                         min_purchases: int = VELOCITY_MIN_PURCHASES) -> DataFrame:
    """Purchases opening a run of ``min_purchases`` or more on one card within ``minutes``.

    For each purchase at time t, counts the card's purchases in [t, t +
    minutes). Rows of the next time bucket are copied back one bucket, so
    each (card, bucket) partition holds everything its rows look ahead to.
    """
    width = minutes * MICROS_PER_MINUTE
    rows = _timed(latest, "card_id").select(
        "id", "card_id", "date", "_t", parse_amount("amount").alias("_amount"))
    both = _with_neighbour_copies(rows, width, -1, width)
    ahead = Window.partitionBy("card_id", "_b").orderBy("_t").rangeBetween(0, width - 1)
    counted = (both.withColumn("window_count", F.count(F.lit(1)).over(ahead))
               .withColumn("window_total", F.sum("_amount").over(ahead))
               .where(F.col("_own")))
    return (counted.where(F.col("window_count") >= min_purchases)
            .select("id", "card_id", F.col("date").alias("window_start"), "window_count",
                    F.col("window_total").cast(TOTAL_TYPE).alias("window_total")))


def card_bursts(latest: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES,
                min_purchases: int = SESSION_MIN_PURCHASES) -> DataFrame:
    """Sessions of a card's purchases split by idle gaps longer than ``gap_minutes``.

    A row starts a session when its predecessor (in time, then id order) is
    more than ``gap_minutes`` earlier, or absent. Rows in the last
    ``gap_minutes`` of a day are copied into the next one, so the check is local
    to a card's day. Purchases that are alone in their session are left out
    there. Session numbers are running counts of session starts (block prefix
    sums) over the same days.
    """
    width = gap_minutes * MICROS_PER_MINUTE
    block = max(MICROS_PER_DAY, width)
    rows = _timed(latest, "card_id").select(
        "id", "card_id", "date", "merchant_id", "_t", parse_amount("amount").alias("_amount"))
    both = _with_neighbour_copies(rows, block, 1, width)
    w = Window.partitionBy("card_id", "_b").orderBy("_t", "id")
    # Without a later purchase in this block, the next one comes after its end at the earliest.
    to_next = F.coalesce(F.lead("_t").over(w) - F.col("_t"), block - F.pmod("_t", F.lit(block)))
    flagged = (both.withColumn("_start", F.coalesce(F.col("_t") - F.lag("_t").over(w) > width, F.lit(True)))
               .withColumn("_alone", F.col("_start") & (to_next > width))
               .where(F.col("_own") & (~F.col("_alone") | F.lit(min_purchases <= 1)))
               .drop("_own", "_alone"))
    numbered = running_totals(flagged, "card_id", ["_t", "id"], {"_session": F.col("_start").cast("int")},
                              block_col="_b")
    sessions = (numbered.groupBy("card_id", "_session")
                .agg(F.min("date").alias("session_start"), F.max("date").alias("session_end"),
                     F.count(F.lit(1)).alias("purchases"),
                     F.count_distinct("merchant_id").alias("merchants"),
                     F.sum("_amount").cast(TOTAL_TYPE).alias("total_spent")))
    return (sessions.where(F.col("purchases") >= min_purchases)
            .select("card_id", "session_start", "session_end", "purchases", "merchants",
                    "total_spent"))


def client_spend_anomalies(latest: DataFrame, sigmas: float = OUTLIER_SIGMAS,
                           min_amounts: int = OUTLIER_MIN_AMOUNTS) -> DataFrame:
    """Purchases more than ``sigmas`` population standard deviations above the client's mean.

    Only clients with at least ``min_amounts`` amounts and a positive
    deviation are scored. Client statistics are a partial aggregation; the
    join back is a shuffled join that adaptive execution splits for hot clients.
    """
    rows = (latest.where(F.col("client_id").isNotNull())
            .select("id", "client_id", parse_amount("amount").alias("amount"))
            .where(F.col("amount").isNotNull()))
    x = F.col("amount").cast("double")
    stats = (rows.groupBy("client_id")
             .agg(F.count(F.lit(1)).alias("_n"), F.avg(x).alias("client_mean"),
                  F.stddev_pop(x).alias("client_stddev"))
             .where((F.col("_n") >= min_amounts) & (F.col("client_stddev") > 0)))
    scored = rows.join(stats, "client_id").withColumn(
        "z", (F.col("amount").cast("double") - F.col("client_mean")) / F.col("client_stddev"))
    return (scored.where(F.col("amount").cast("double")
                         > F.col("client_mean") + sigmas * F.col("client_stddev"))
            .select("id", "client_id", "amount", "client_mean", "client_stddev", "z"))


# --- oracle SQL (DuckDB, over the raw tables as views) ----------------------

CLIENT_RUNNING_SPEND_SQL = f"""
SELECT id, client_id, date AS purchase_time, amount,
       row_number() OVER w AS seq,
       CAST(sum(amount) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2))
         AS running_total
FROM (SELECT id, client_id, date, {parse_amount_sql('amount')} AS amount
      FROM ({DEDUP_TRANSACTIONS_SQL}) WHERE client_id IS NOT NULL AND date IS NOT NULL)
WINDOW w AS (PARTITION BY client_id ORDER BY date, id)
"""

CARD_VELOCITY_ALERTS_SQL = f"""
WITH d AS (SELECT id, card_id, date, {parse_amount_sql('amount')} AS amount
           FROM ({DEDUP_TRANSACTIONS_SQL}) WHERE card_id IS NOT NULL AND date IS NOT NULL)
SELECT a.id, a.card_id, a.date AS window_start, count(*) AS window_count,
       CAST(sum(b.amount) AS DECIMAL(28,2)) AS window_total
FROM d a JOIN d b ON a.card_id = b.card_id AND b.date >= a.date
                 AND b.date < a.date + INTERVAL 60 MINUTE
GROUP BY a.id, a.card_id, a.date HAVING count(*) >= 5
"""

CARD_BURSTS_SQL = f"""
WITH d AS (SELECT id, card_id, date, merchant_id, {parse_amount_sql('amount')} AS amount,
                  lag(date) OVER (PARTITION BY card_id ORDER BY date, id) AS prev
           FROM ({DEDUP_TRANSACTIONS_SQL}) WHERE card_id IS NOT NULL AND date IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR date - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY card_id ORDER BY date, id ROWS UNBOUNDED PRECEDING) AS sid
      FROM d)
SELECT card_id, min(date) AS session_start, max(date) AS session_end, count(*) AS purchases,
       count(DISTINCT merchant_id) AS merchants, CAST(sum(amount) AS DECIMAL(28,2)) AS total_spent
FROM s GROUP BY card_id, sid HAVING count(*) >= 3
"""

CLIENT_SPEND_ANOMALIES_SQL = f"""
WITH d AS (SELECT id, client_id, {parse_amount_sql('amount')} AS amount
           FROM ({DEDUP_TRANSACTIONS_SQL}) WHERE client_id IS NOT NULL),
a AS (SELECT * FROM d WHERE amount IS NOT NULL),
s AS (SELECT client_id, count(*) AS n, avg(CAST(amount AS DOUBLE)) AS m,
             stddev_pop(CAST(amount AS DOUBLE)) AS sd FROM a GROUP BY client_id)
SELECT a.id, a.client_id, a.amount, s.m AS client_mean, s.sd AS client_stddev,
       (CAST(a.amount AS DOUBLE) - s.m) / s.sd AS z
FROM a JOIN s USING (client_id)
WHERE s.n >= 10 AND s.sd > 0 AND CAST(a.amount AS DOUBLE) > s.m + 3 * s.sd
"""
