"""Spend analytics over the clean transaction table.

Aggregations group on fine keys with map-side partial aggregation, so a hot
merchant or client costs one partial row per task, not a hot reducer.
Windows run over already-aggregated rows (one per key and month), whose
size per partition key is bounded by the number of months, not by the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendwise.functions.bands import age_band, age_band_sql, dti_band, score_band
from spendwise.functions.calendar import age_at, calendar_date, month_index
from spendwise.functions.money import growth_ratio, parse_amount, parse_amount_sql, safe_ratio
from spendwise.functions.text import mask_card_number
from spendwise.operators.cleaning import with_clean
from spendwise.operators.marts import with_client
from spendwise.operators.quality import DEDUP_TRANSACTIONS_SQL
from spendwise.operators.measures import (
    TOTAL_TYPE, average, merged_count, merged_total, partial_spend, total, tx_count,
)

TOP_MERCHANTS = 10
TOP_INDUSTRIES = 5
ROLLING_MONTHS = 3

# Payment channels as they appear in use_chip, with their output column.
CHANNELS = [
    ("Swipe Transaction", "swipe_spent"),
    ("Chip Transaction", "chip_spent"),
    ("Online Transaction", "online_spent"),
    ("N/A", "unknown_spent"),
]


def _dated(tx: DataFrame) -> DataFrame:
    return tx.where(F.col("year").isNotNull() & F.col("month").isNotNull())


def _ranked(df: DataFrame, partition: list[str], order: list, limit: int) -> DataFrame:
    """Rank rows within ``partition`` by ``order`` (1, 2, ... without gaps) and keep ``limit``.

    A row-number filter lets Spark cut each partition to its top rows before
    the shuffle, so only ``limit`` rows per key and task move.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= limit)


def client_monthly_spend(tx: DataFrame) -> DataFrame:
    """Per client, year and month: purchases, net total, average amount and refunds."""
    return (tx.groupBy("client_id", "year", "month")
            .agg(tx_count().alias("transactions"), total().alias("total_spent"),
                 average().alias("avg_amount"),
                 F.count(F.when(F.col("amount") < 0, 1)).alias("refunds")))


def top_merchants_by_month(tx: DataFrame, limit: int = TOP_MERCHANTS) -> DataFrame:
    """The ``limit`` merchants with the highest net spend per month (NULL totals last, ties by id)."""
    per = (_dated(tx).where(F.col("merchant_id").isNotNull())
           .groupBy("year", "month", "merchant_id")
           .agg(total().alias("total_spent"), tx_count().alias("transactions")))
    ranked = _ranked(per, ["year", "month"],
                     [F.col("total_spent").desc_nulls_last(), F.col("merchant_id").asc()], limit)
    return ranked.select("year", "month", "rank", "merchant_id", "total_spent", "transactions")


def top_industries_by_state(tx: DataFrame, limit: int = TOP_INDUSTRIES) -> DataFrame:
    """The ``limit`` industries with the highest net spend per merchant state, with their share."""
    per = (tx.groupBy("merchant_state", "merchant_industry")
           .agg(total().alias("total_spent")))
    state_total = F.sum("total_spent").over(Window.partitionBy("merchant_state"))
    per = per.withColumn("share", safe_ratio("total_spent", state_total))
    ranked = _ranked(per, ["merchant_state"],
                     [F.col("total_spent").desc_nulls_last(), F.col("merchant_industry").asc()],
                     limit)
    return ranked.select("merchant_state", "rank", "merchant_industry", "total_spent", "share")


def industry_share_by_month(tx: DataFrame) -> DataFrame:
    """Each industry's net spend as a share of its month's net spend."""
    per = tx.groupBy("year", "month", "merchant_industry").agg(total().alias("total_spent"))
    month_total = F.sum("total_spent").over(Window.partitionBy("year", "month")).cast(TOTAL_TYPE)
    return (per.withColumn("month_total", month_total)
            .withColumn("share", safe_ratio("total_spent", "month_total")))


def monthly_spend(tx: DataFrame) -> DataFrame:
    """Net spend per calendar month with rows, keyed also by a consecutive month index."""
    return (_dated(tx).groupBy("year", "month")
            .agg(total().alias("total_spent"))
            .withColumn("_m", month_index("year", "month")))


def mom_growth(tx: DataFrame) -> DataFrame:
    """Month-over-month growth against the immediately preceding calendar month.

    The previous month is found by month index, so a gap month gives a NULL
    base rather than comparing with an older month.
    """
    cur = monthly_spend(tx)
    prev = cur.select((F.col("_m") + 1).alias("_m"), F.col("total_spent").alias("prev_month_spent"))
    return (cur.join(prev, "_m", "left")
            .select("year", "month", "total_spent", "prev_month_spent",
                    growth_ratio("total_spent", "prev_month_spent").alias("growth")))


def merchant_rolling_spend(tx: DataFrame, months: int = ROLLING_MONTHS) -> DataFrame:
    """Per merchant and month sold: month spend and spend and count over a trailing window of months.

    The range frame is over month indexes, so months without rows still
    count as part of the window.
    """
    per = (_dated(tx).where(F.col("merchant_id").isNotNull())
           .groupBy("merchant_id", "year", "month")
           .agg(total().alias("month_spent"), tx_count().alias("_n"))
           .withColumn("_m", month_index("year", "month")))
    w = Window.partitionBy("merchant_id").orderBy("_m").rangeBetween(-(months - 1), 0)
    return per.select("merchant_id", "year", "month", "month_spent",
                      F.sum("month_spent").over(w).cast(TOTAL_TYPE).alias("rolling_3m_spent"),
                      F.sum("_n").over(w).alias("rolling_3m_transactions"))


def channel_pivot_by_year(tx: DataFrame) -> DataFrame:
    """Yearly net spend per payment channel, one column each, other texts in ``other_spent``."""
    known = [text for text, _ in CHANNELS]
    cols = [F.sum(F.when(F.col("use_chip") == text, F.col("amount"))).cast(TOTAL_TYPE).alias(name)
            for text, name in CHANNELS]
    other = F.sum(F.when(~F.col("use_chip").isin(known) | F.col("use_chip").isNull(),
                         F.col("amount"))).cast(TOTAL_TYPE).alias("other_spent")
    return tx.groupBy("year").agg(*cols, other)


def refund_summary(tx: DataFrame) -> DataFrame:
    """Monthly refunds (negative amounts) and sales (positive amounts) per industry."""
    amt = F.col("amount")
    out = (tx.groupBy("year", "month", "merchant_industry")
           .agg(F.count(amt).alias("_amounts"),
                F.count(F.when(amt < 0, 1)).alias("refund_count"),
                F.sum(F.when(amt < 0, amt)).cast(TOTAL_TYPE).alias("refund_total"),
                F.count(F.when(amt > 0, 1)).alias("sale_count"),
                F.sum(F.when(amt > 0, amt)).cast(TOTAL_TYPE).alias("sale_total")))
    rate = safe_ratio("refund_count", F.col("refund_count") + F.col("sale_count"))
    return (out.where(F.col("_amounts") > 0)
            .select("year", "month", "merchant_industry", "refund_count", "refund_total",
                    "sale_count", "sale_total", rate.alias("refund_rate")))


def state_spend_summary(tx: DataFrame) -> DataFrame:
    """Yearly spend per merchant state with exact distinct merchants and clients."""
    return (tx.groupBy("year", "merchant_state")
            .agg(tx_count().alias("transactions"), total().alias("total_spent"),
                 F.count_distinct("merchant_id").alias("merchants"),
                 F.count_distinct("client_id").alias("clients")))


def city_state_spend(tx: DataFrame) -> DataFrame:
    """Monthly spend per merchant city within its state (same-named cities kept apart)."""
    return (tx.groupBy("year", "month", "merchant_state", "merchant_city")
            .agg(tx_count().alias("transactions"), total().alias("total_spent"),
                 F.count_distinct("client_id").alias("clients")))


def card_utilization(tx: DataFrame, clean_cards: DataFrame) -> DataFrame:
    """Per card and month, net spend as a fraction of the card's greatest credit limit."""
    limits = (clean_cards.groupBy(F.col("id").alias("card_id"))
              .agg(F.max("credit_limit").alias("credit_limit")))
    per = (_dated(tx).where(F.col("card_id").isNotNull())
           .groupBy("card_id", "year", "month").agg(total().alias("month_spent")))
    return (per.join(limits, "card_id", "left")
            .select("card_id", "year", "month", "month_spent", "credit_limit",
                    safe_ratio("month_spent", "credit_limit").alias("utilization")))


def client_debt_to_income(users: DataFrame) -> DataFrame:
    """Per client record: total debt as a multiple of yearly income, and its band."""
    ratio = safe_ratio("total_debt", "yearly_income")
    return (users.select("id", "yearly_income", "total_debt", ratio.alias("debt_to_income"))
            .withColumn("dti_band", dti_band("debt_to_income")))


def client_cohort_retention(tx: DataFrame) -> DataFrame:
    """Clients by month of first purchase, and how many buy in each later month."""
    active = (_dated(tx).where(F.col("client_id").isNotNull())
              .select("client_id", month_index("year", "month").alias("_m")).distinct())
    cohorts = active.groupBy("client_id").agg(F.min("_m").alias("_c"))
    sizes = cohorts.groupBy("_c").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = (active.join(cohorts, "client_id")
              .groupBy("_c", (F.col("_m") - F.col("_c")).cast("int").alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_clients")))
    return (counts.join(sizes, "_c")
            .select((F.floor(F.col("_c") / 12)).cast("int").alias("cohort_year"),
                    (F.col("_c") % 12 + 1).cast("int").alias("cohort_month"),
                    "months_since", "active_clients", "cohort_size",
                    safe_ratio("active_clients", "cohort_size").alias("retention")))


def new_merchants_by_month(tx: DataFrame) -> DataFrame:
    """Per month: merchants making their first sale then, and their first-month spend."""
    per = (_dated(tx).where(F.col("merchant_id").isNotNull())
           .groupBy("merchant_id", "year", "month").agg(total().alias("_spent"))
           .withColumn("_m", month_index("year", "month")))
    first = per.withColumn("_first", F.min("_m").over(Window.partitionBy("merchant_id")))
    return (first.where(F.col("_m") == F.col("_first"))
            .groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("new_merchants"),
                 F.sum("_spent").cast(TOTAL_TYPE).alias("first_month_spent")))


def dormant_cards(purchases: DataFrame, payment_cards: DataFrame,
                  as_of: dt.date, months: int = 12) -> DataFrame:
    """Cards with no purchase in the ``months`` before ``as_of``, with their last earlier purchase."""
    as_of_col = F.lit(as_of)
    day = calendar_date("date")
    before = purchases.where(F.col("card_id").isNotNull() & (day < as_of_col)) \
        .select("card_id", day.alias("_day"))
    per_card = before.groupBy("card_id").agg(
        F.max("_day").alias("last_purchase_date"))
    recent = per_card.where(F.col("last_purchase_date") >= F.add_months(as_of_col, -months))
    cards = payment_cards.groupBy(F.col("id").alias("card_id")) \
        .agg(F.min("client_id").alias("client_id"))
    return (cards.join(recent.select("card_id"), "card_id", "left_anti")
            .join(per_card, "card_id", "left")
            .select("card_id", "client_id", "last_purchase_date"))


def weekday_hour_spend(latest: DataFrame) -> DataFrame:
    """Purchases and net spend by weekday (1 = Monday) and hour of the purchase time."""
    rows = latest.where(F.col("date").isNotNull())
    return (rows.groupBy((F.weekday("date") + 1).alias("weekday"), F.hour("date").alias("hour"))
            .agg(F.count(F.lit(1)).alias("transactions"),
                 total(parse_amount("amount")).alias("total_spent")))


def daily_spend_series(tx: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last purchase date, zero-filled.

    The day list is generated from the date range, so its size follows the
    span of dates, not the number of purchases.
    """
    dated = tx.where(F.col("date").isNotNull())
    daily = dated.groupBy(F.col("date").alias("day")).agg(
        tx_count().alias("transactions"), total().alias("total_spent"))
    days = (dated.agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
            .where(F.col("_lo").isNotNull())
            .select(F.explode(F.sequence("_lo", "_hi")).alias("day")))
    return (days.join(daily, "day", "left")
            .select("day", F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"),
                    F.coalesce("total_spent", F.lit(0).cast(TOTAL_TYPE)).alias("total_spent")))


def age_at_purchase_spend(tx: DataFrame, users: DataFrame) -> DataFrame:
    """Yearly spend by the client's age band at the time of purchase."""
    joined = with_client(partial_spend(tx, "year", "month", "client_id"), users,
                         "birth_year", "birth_month")
    age = age_at("year", "month", "birth_year", "birth_month")
    return (joined.groupBy("year", age_band(age).alias("age_band"))
            .agg(merged_count().alias("transactions"), merged_total().alias("total_spent")))


def credit_band_spend(tx: DataFrame, users: DataFrame) -> DataFrame:
    """Yearly spend by the purchaser's credit-score band."""
    joined = with_client(partial_spend(tx, "year", "client_id"), users, "credit_score")
    return (joined.groupBy("year", score_band("credit_score").alias("score_band"))
            .agg(merged_count().alias("transactions"),
                 F.count_distinct("client_id").alias("clients"),
                 merged_total().alias("total_spent")))


def home_grid_spend(tx: DataFrame, users: DataFrame) -> DataFrame:
    """Yearly spend by the purchaser's home location on a one-degree grid."""
    joined = with_client(partial_spend(tx, "year", "client_id"), users, "latitude", "longitude")
    return (joined.groupBy("year",
                           F.floor(F.col("latitude").cast("double")).cast("int").alias("lat_cell"),
                           F.floor(F.col("longitude").cast("double")).cast("int").alias("lon_cell"))
            .agg(F.count_distinct("client_id").alias("clients"), merged_total().alias("total_spent")))


def client_card_portfolio(clean_cards: DataFrame) -> DataFrame:
    """Per client: distinct cards by type, distinct brands, summed greatest limits and chip cards.

    Exact repeated rows count once. A card's limit is its greatest among the
    client's rows for it.
    """
    rows = clean_cards.where(F.col("client_id").isNotNull()).distinct()
    per_card = (rows.groupBy("client_id", "id")
                .agg(F.max("credit_limit").alias("_limit"),
                     F.max((F.col("card_type") == "Credit").cast("int")).alias("_credit"),
                     F.max(F.col("card_type").startswith("Debit").cast("int")).alias("_debit"),
                     F.max((F.col("has_chip") == "YES").cast("int")).alias("_chip")))
    per_client = (per_card.groupBy("client_id")
                  .agg(F.count(F.lit(1)).alias("cards"),
                       F.count(F.when(F.col("_credit") == 1, 1)).alias("credit_cards"),
                       F.count(F.when(F.col("_debit") == 1, 1)).alias("debit_cards"),
                       F.sum("_limit").cast(TOTAL_TYPE).alias("total_limit"),
                       F.count(F.when(F.col("_chip") == 1, 1)).alias("chip_cards")))
    brands = rows.groupBy("client_id").agg(F.count_distinct("card_brand").alias("brands"))
    return (per_client.join(brands, "client_id")
            .select("client_id", "cards", "credit_cards", "debit_cards", "brands",
                    "total_limit", "chip_cards"))


def mask_card_export(clean_cards: DataFrame) -> DataFrame:
    """The clean card table with card numbers masked to their last four characters."""
    return clean_cards.withColumn("card_number", mask_card_number("card_number"))


# --- oracle SQL (DuckDB, over the raw tables as views) ----------------------

_TOTAL = "CAST(sum(amount) AS DECIMAL(28,2))"

CLIENT_MONTHLY_SPEND_SQL = with_clean(f"""
SELECT client_id, year, month, count(id) AS transactions, {_TOTAL} AS total_spent,
       CAST(sum(amount) AS DOUBLE) / nullif(count(amount), 0) AS avg_amount,
       count(*) FILTER (WHERE amount < 0) AS refunds
FROM tx GROUP BY ALL
""")

TOP_MERCHANTS_BY_MONTH_SQL = with_clean("""
SELECT year, month, rank, merchant_id, total_spent, transactions FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY year, month
                 ORDER BY total_spent DESC NULLS LAST, merchant_id) AS INTEGER) AS rank
  FROM m) WHERE rank <= 10
""", m=f"""SELECT year, month, merchant_id, {_TOTAL} AS total_spent, count(id) AS transactions
  FROM tx WHERE year IS NOT NULL AND month IS NOT NULL AND merchant_id IS NOT NULL GROUP BY ALL""")

TOP_INDUSTRIES_BY_STATE_SQL = with_clean("""
SELECT merchant_state, rank, merchant_industry, total_spent, share FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY merchant_state
                 ORDER BY total_spent DESC NULLS LAST, merchant_industry) AS INTEGER) AS rank,
         CAST(total_spent AS DOUBLE) / nullif(CAST(sum(total_spent) OVER (PARTITION BY merchant_state)
              AS DOUBLE), 0) AS share
  FROM s) WHERE rank <= 5
""", s=f"SELECT merchant_state, merchant_industry, {_TOTAL} AS total_spent FROM tx GROUP BY ALL")

INDUSTRY_SHARE_BY_MONTH_SQL = with_clean("""
SELECT year, month, merchant_industry, total_spent, month_total,
       CAST(total_spent AS DOUBLE) / nullif(CAST(month_total AS DOUBLE), 0) AS share
FROM (SELECT *, CAST(sum(total_spent) OVER (PARTITION BY year, month) AS DECIMAL(28,2)) AS month_total
      FROM s)
""", s=f"SELECT year, month, merchant_industry, {_TOTAL} AS total_spent FROM tx GROUP BY ALL")

MOM_GROWTH_SQL = with_clean("""
SELECT a.year, a.month, a.total_spent, b.total_spent AS prev_month_spent,
       CAST(a.total_spent - b.total_spent AS DOUBLE) / nullif(CAST(b.total_spent AS DOUBLE), 0) AS growth
FROM m a LEFT JOIN m b ON b.idx = a.idx - 1
""", m=f"""SELECT year, month, year * 12 + month - 1 AS idx, {_TOTAL} AS total_spent
  FROM tx WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY ALL""")

MERCHANT_ROLLING_SPEND_SQL = with_clean("""
SELECT merchant_id, year, month, month_spent,
       CAST(sum(month_spent) OVER w AS DECIMAL(28,2)) AS rolling_3m_spent,
       sum(n) OVER w AS rolling_3m_transactions
FROM m WINDOW w AS (PARTITION BY merchant_id ORDER BY idx RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)
""", m=f"""SELECT merchant_id, year, month, year * 12 + month - 1 AS idx,
  {_TOTAL} AS month_spent, count(id) AS n
  FROM tx WHERE year IS NOT NULL AND month IS NOT NULL AND merchant_id IS NOT NULL GROUP BY ALL""")

CHANNEL_PIVOT_BY_YEAR_SQL = with_clean("""
SELECT year,
  CAST(sum(amount) FILTER (WHERE use_chip = 'Swipe Transaction') AS DECIMAL(28,2)) AS swipe_spent,
  CAST(sum(amount) FILTER (WHERE use_chip = 'Chip Transaction') AS DECIMAL(28,2)) AS chip_spent,
  CAST(sum(amount) FILTER (WHERE use_chip = 'Online Transaction') AS DECIMAL(28,2)) AS online_spent,
  CAST(sum(amount) FILTER (WHERE use_chip = 'N/A') AS DECIMAL(28,2)) AS unknown_spent,
  CAST(sum(amount) FILTER (WHERE use_chip NOT IN ('Swipe Transaction', 'Chip Transaction',
       'Online Transaction', 'N/A')) AS DECIMAL(28,2)) AS other_spent
FROM tx GROUP BY year
""")

REFUND_SUMMARY_SQL = with_clean("""
SELECT year, month, merchant_industry,
       count(*) FILTER (WHERE amount < 0) AS refund_count,
       CAST(sum(amount) FILTER (WHERE amount < 0) AS DECIMAL(28,2)) AS refund_total,
       count(*) FILTER (WHERE amount > 0) AS sale_count,
       CAST(sum(amount) FILTER (WHERE amount > 0) AS DECIMAL(28,2)) AS sale_total,
       CAST(count(*) FILTER (WHERE amount < 0) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE amount <> 0), 0) AS refund_rate
FROM tx GROUP BY ALL HAVING count(amount) > 0
""")

STATE_SPEND_SUMMARY_SQL = with_clean(f"""
SELECT year, merchant_state, count(id) AS transactions, {_TOTAL} AS total_spent,
       count(DISTINCT merchant_id) AS merchants, count(DISTINCT client_id) AS clients
FROM tx GROUP BY ALL
""")

CITY_STATE_SPEND_SQL = with_clean(f"""
SELECT year, month, merchant_state, merchant_city, count(id) AS transactions,
       {_TOTAL} AS total_spent, count(DISTINCT client_id) AS clients
FROM tx GROUP BY ALL
""")

CARD_UTILIZATION_SQL = with_clean(f"""
SELECT m.card_id, m.year, m.month, m.month_spent, l.credit_limit,
       CAST(m.month_spent AS DOUBLE) / nullif(CAST(l.credit_limit AS DOUBLE), 0) AS utilization
FROM (SELECT card_id, year, month, {_TOTAL} AS month_spent FROM tx
      WHERE card_id IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL GROUP BY ALL) m
LEFT JOIN (SELECT id, max(credit_limit) AS credit_limit FROM cards GROUP BY id) l ON m.card_id = l.id
""")

CLIENT_DEBT_TO_INCOME_SQL = with_clean("""
SELECT id, yearly_income, total_debt, r AS debt_to_income,
       CASE WHEN r = 0 THEN 'none' WHEN r >= 3 THEN '>=3' WHEN r >= 2 THEN '2-3'
            WHEN r >= 1 THEN '1-2' WHEN r IS NOT NULL THEN '<1' END AS dti_band
FROM (SELECT *, CAST(total_debt AS DOUBLE) / nullif(CAST(yearly_income AS DOUBLE), 0) AS r FROM users)
""")

CLIENT_COHORT_RETENTION_SQL = with_clean("""
SELECT CAST(floor(c / 12) AS INTEGER) AS cohort_year, CAST(c % 12 + 1 AS INTEGER) AS cohort_month,
       CAST(m - c AS INTEGER) AS months_since, count(*) AS active_clients,
       any_value(size) AS cohort_size, CAST(count(*) AS DOUBLE) / any_value(size) AS retention
FROM (SELECT a.client_id, a.m, f.c, f.size FROM a JOIN
        (SELECT client_id, c, count(*) OVER (PARTITION BY c) AS size
         FROM (SELECT client_id, min(m) AS c FROM a GROUP BY client_id)) f USING (client_id))
GROUP BY c, m - c
""", a="""SELECT DISTINCT client_id, year * 12 + month - 1 AS m FROM tx
  WHERE client_id IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL""")

NEW_MERCHANTS_BY_MONTH_SQL = with_clean(f"""
SELECT year, month, count(*) AS new_merchants, CAST(sum(spent) AS DECIMAL(28,2)) AS first_month_spent
FROM (SELECT *, min(idx) OVER (PARTITION BY merchant_id) AS first FROM
        (SELECT merchant_id, year, month, year * 12 + month - 1 AS idx, {_TOTAL} AS spent
         FROM tx WHERE merchant_id IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
         GROUP BY ALL))
WHERE idx = first GROUP BY year, month
""")

DORMANT_CARDS_SQL = """
SELECT c.id AS card_id, min(c.client_id) AS client_id,
       (SELECT max(CAST(p.date AS DATE)) FROM card_purchases p
        WHERE p.card_id = c.id AND CAST(p.date AS DATE) < DATE '2020-01-01') AS last_purchase_date
FROM payment_cards c
WHERE NOT EXISTS (SELECT 1 FROM card_purchases p WHERE p.card_id = c.id
                  AND CAST(p.date AS DATE) >= DATE '2019-01-01'
                  AND CAST(p.date AS DATE) < DATE '2020-01-01')
GROUP BY c.id
"""

WEEKDAY_HOUR_SPEND_SQL = f"""
SELECT CAST(isodow(date) AS INTEGER) AS weekday, CAST(hour(date) AS INTEGER) AS hour,
       count(*) AS transactions, CAST(sum({parse_amount_sql('amount')}) AS DECIMAL(28,2)) AS total_spent
FROM ({DEDUP_TRANSACTIONS_SQL}) WHERE date IS NOT NULL GROUP BY ALL
"""

DAILY_SPEND_SERIES_SQL = with_clean(f"""
SELECT CAST(d.day AS DATE) AS day, coalesce(s.transactions, 0) AS transactions,
       coalesce(s.total_spent, CAST(0 AS DECIMAL(28,2))) AS total_spent
FROM (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS day
      FROM tx WHERE date IS NOT NULL) d
LEFT JOIN (SELECT date, count(id) AS transactions, {_TOTAL} AS total_spent
           FROM tx WHERE date IS NOT NULL GROUP BY date) s ON CAST(d.day AS DATE) = s.date
""")

AGE_AT_PURCHASE_SPEND_SQL = with_clean(f"""
SELECT year, {age_band_sql('age')} AS age_band, count(t.id) AS transactions, {_TOTAL} AS total_spent
FROM (SELECT t.*, t.year - u.birth_year - CASE WHEN t.month < u.birth_month THEN 1
                                                  WHEN t.month >= u.birth_month THEN 0 END AS age
      FROM tx t LEFT JOIN users u ON t.client_id = u.id) t
GROUP BY ALL
""")

CREDIT_BAND_SPEND_SQL = with_clean(f"""
SELECT year, CASE WHEN credit_score >= 800 THEN '800+' WHEN credit_score >= 740 THEN '740-799'
                  WHEN credit_score >= 670 THEN '670-739' WHEN credit_score >= 580 THEN '580-669'
                  WHEN credit_score IS NOT NULL THEN '<580' END AS score_band,
       count(t.id) AS transactions, count(DISTINCT t.client_id) AS clients, {_TOTAL} AS total_spent
FROM tx t LEFT JOIN users u ON t.client_id = u.id GROUP BY ALL
""")

HOME_GRID_SPEND_SQL = with_clean(f"""
SELECT year, CAST(floor(CAST(u.latitude AS DOUBLE)) AS INTEGER) AS lat_cell,
       CAST(floor(CAST(u.longitude AS DOUBLE)) AS INTEGER) AS lon_cell,
       count(DISTINCT t.client_id) AS clients, {_TOTAL} AS total_spent
FROM tx t LEFT JOIN users u ON t.client_id = u.id GROUP BY ALL
""")

CLIENT_CARD_PORTFOLIO_SQL = with_clean("""
SELECT client_id, count(*) AS cards, count(*) FILTER (WHERE credit) AS credit_cards,
       count(*) FILTER (WHERE debit) AS debit_cards, any_value(brands) AS brands,
       CAST(sum(lim) AS DECIMAL(28,2)) AS total_limit, count(*) FILTER (WHERE chip) AS chip_cards
FROM (SELECT client_id, id, max(credit_limit) AS lim, bool_or(card_type = 'Credit') AS credit,
             bool_or(starts_with(card_type, 'Debit')) AS debit, bool_or(has_chip = 'YES') AS chip,
             any_value(b.brands) AS brands
      FROM (SELECT DISTINCT * FROM cards WHERE client_id IS NOT NULL) c
      JOIN (SELECT client_id, count(DISTINCT card_brand) AS brands
            FROM (SELECT DISTINCT * FROM cards WHERE client_id IS NOT NULL) GROUP BY client_id) b
      USING (client_id)
      GROUP BY client_id, id)
GROUP BY client_id
""")

MASK_CARD_EXPORT_SQL = with_clean("""
SELECT id, client_id, card_brand, card_type,
       CASE WHEN length(card_number) <= 4 THEN card_number
            ELSE repeat('*', length(card_number) - 4) || right(card_number, 4) END AS card_number,
       expires_date, has_chip, credit_limit, currency, acct_open_date
FROM cards
""")
