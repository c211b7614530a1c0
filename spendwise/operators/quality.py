"""Data-quality reports over the raw inputs.

These run on every refresh to watch input quality: repeated records, keys
without a matching dimension row, unreadable money, spelling variants, and dates that
contradict a card's life. Each is a shuffle-light plan: per-key aggregations
with map-side partial aggregation, and anti/semi joins against key sets that
Spark broadcasts only while they are measured to be small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwise import schemas
from spendwise.functions.calendar import (
    calendar_date, epoch_micros, month_year_end_sql, parse_month_year,
)
from spendwise.functions.money import is_unreadable_money, parse_amount_sql
from spendwise.operators.cleaning import CLEAN_MCC_CODES_SQL, CLEAN_PAYMENT_CARDS_SQL
from spendwise.functions.text import integer_key, normal_city
from spendwise.sources.category_document import document_pairs

MICROS_PER_DAY = 86_400 * 1_000_000
LATE_AFTER_DAYS = 2


# --- repeated records -----------------------------------------------------

def dedup_transactions(purchases: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Keep the latest received version of each purchase id.

    Per id, the row with the greatest ``received_at``; among rows sharing it,
    the greatest whole row compared column by column in table order (NULL
    lowest, text by code point), so exact copies give one row. One ``max``
    over a struct per id: Spark aggregates partially before the shuffle, so
    each task sends at most one row per id.

    ``columns`` limits the result to these columns. Columns behind the last of
    them then aren't read: they only decide between rows that are equal in all others.
    """
    cols = schemas.names(schemas.CARD_PURCHASES)
    columns = columns or cols
    last = max(cols.index(c) for c in columns if c != "received_at")
    compared = [c for c in cols[:last + 1] if c != "id"]
    order_key = F.struct("received_at", *[c for c in compared if c != "received_at"])
    latest = purchases.groupBy("id").agg(F.max(order_key).alias("_row"))
    return latest.select(*["id" if c == "id" else F.col(f"_row.{c}").alias(c) for c in columns])


def _versions(df: DataFrame, key: str, extra_aggs: list) -> DataFrame:
    """Per ``key``: copies (rows) and versions (distinct whole rows, NULLs equal)."""
    cols = df.columns
    distinct_rows = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return (distinct_rows.groupBy(key)
            .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("versions"), *extra_aggs)
            .where(F.col("copies") > 1))


def duplicate_transaction_ids(purchases: DataFrame) -> DataFrame:
    """Purchase ids received more than once: copies, distinct versions, first and last receipt."""
    repeated = (purchases.groupBy("id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
                .select("id"))
    # Only rows of repeated ids are compared at full width.
    rows = purchases.join(repeated, "id", "left_semi")
    out = _versions(rows, "id", [F.min("received_at").alias("first_received"),
                                      F.max("received_at").alias("last_received")])
    return out.select("id", F.col("copies").cast("bigint"), "versions",
                      "first_received", "last_received")


def duplicate_dimension_keys(cardholders: DataFrame, payment_cards: DataFrame) -> DataFrame:
    """Client and card ids that occur more than once in their dimension tables."""
    parts = []
    for name, df in (("cardholders", cardholders), ("payment_cards", payment_cards)):
        parts.append(_versions(df, "id", []).select(
            F.lit(name).alias("table_name"), "id",
            F.col("copies").cast("bigint").alias("copies"), "versions"))
    return parts[0].unionByName(parts[1])


# --- keys without matching dimension rows ---------------------------------

def _flag_known(fact: DataFrame, fact_key: str, keys: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag``: the fact key is NULL or matches no key in ``keys``."""
    known = keys.where(F.col("_k").isNotNull()).distinct().withColumn(f"_{flag}", F.lit(True))
    joined = fact.join(known, fact[fact_key] == known["_k"], "left").drop("_k")
    return joined.withColumn(flag, F.col(f"_{flag}").isNull()).drop(f"_{flag}")


def orphan_transactions(purchases: DataFrame, cardholders: DataFrame,
                        payment_cards: DataFrame, mcc_codes: DataFrame) -> DataFrame:
    """Purchases whose client, card or category code has no matching dimension row (repeats kept)."""
    facts = purchases.select("id", "received_at", "client_id", "card_id", "mcc")
    facts = _flag_known(facts, "client_id", cardholders.select(F.col("id").alias("_k")),
                        "missing_client")
    facts = _flag_known(facts, "card_id", payment_cards.select(F.col("id").alias("_k")),
                        "missing_card")
    facts = _flag_known(facts, "mcc", mcc_codes.select(F.col("mcc_id").alias("_k")),
                        "missing_category")
    return (facts.where(F.col("missing_client") | F.col("missing_card") | F.col("missing_category"))
            .select("id", "received_at", "missing_client", "missing_card", "missing_category"))


def card_owner_mismatch(purchases: DataFrame, payment_cards: DataFrame) -> DataFrame:
    """Purchases with a known card whose rows name none of the purchaser as client.

    An anti join on (card, client) pairs removes purchases by any listed
    owner; the rest join to the card's least listed client id.
    """
    p = purchases.where(F.col("card_id").isNotNull() & F.col("client_id").isNotNull()) \
        .select("id", "received_at", "card_id", "client_id")
    pairs = (payment_cards.where(F.col("client_id").isNotNull())
             .select(F.col("id").alias("card_id"), "client_id").distinct())
    owners = payment_cards.groupBy(F.col("id").alias("card_id")) \
        .agg(F.min("client_id").alias("owner_client_id"))
    return (p.join(pairs, ["card_id", "client_id"], "left_anti")
            .join(owners, "card_id", "inner")
            .select("id", "received_at", "card_id", "client_id", "owner_client_id"))


# --- unreadable or inconsistent text --------------------------------------

def amount_parse_failures(purchases: DataFrame) -> DataFrame:
    """Present amount texts that the money rule cannot read, by exact text, with row counts."""
    return (purchases.where(is_unreadable_money("amount"))
            .groupBy("amount").agg(F.count(F.lit(1)).alias("rows")))


def merchant_city_variants(purchases: DataFrame) -> DataFrame:
    """Raw city spellings whose normal form (trimmed, lower case) has two or more spellings."""
    spellings = (purchases.where(F.col("merchant_city").isNotNull())
                 .groupBy("merchant_city").agg(F.count(F.lit(1)).alias("rows"))
                 .withColumn("normal_city", normal_city("merchant_city")))
    per_form = spellings.groupBy("normal_city").agg(F.count(F.lit(1)).alias("_spellings"))
    return (spellings.join(per_form.where(F.col("_spellings") >= 2), "normal_city")
            .select("normal_city", "merchant_city", "rows"))


def mcc_lookup_conflicts(documents: DataFrame) -> DataFrame:
    """Category codes given by more than one key-value pair of the documents.

    Repeated keys and keys equal as numbers (``0742`` and ``742``) both count;
    keys that are not integers are ignored. Texts and raw names are listed
    distinct and sorted by code point.
    """
    pairs = document_pairs(documents).withColumn("mcc_id", integer_key("key"))
    return (pairs.where(F.col("mcc_id").isNotNull()).groupBy("mcc_id")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.array_sort(F.collect_set("key")).alias("key_texts"),
                 F.array_sort(F.collect_set("name")).alias("names"))
            .where(F.col("entries") > 1))


# --- dates against a card's life ------------------------------------------

def expired_card_purchases(purchases: DataFrame, clean_cards: DataFrame) -> DataFrame:
    """Purchases dated after the latest expiry among the card's rows."""
    expiry = (clean_cards.groupBy(F.col("id").alias("card_id"))
              .agg(F.max("expires_date").alias("expires_date"))
              .where(F.col("expires_date").isNotNull()))
    p = (purchases.where(F.col("date").isNotNull())
         .select("id", "received_at", "card_id", calendar_date("date").alias("purchase_date")))
    return (p.join(expiry, "card_id")
            .where(F.col("purchase_date") > F.col("expires_date"))
            .select("id", "received_at", "card_id", "purchase_date", "expires_date",
                    F.datediff("purchase_date", "expires_date").alias("days_after")))


def pre_open_card_purchases(purchases: DataFrame, payment_cards: DataFrame) -> DataFrame:
    """Purchases dated before the first day of the card's earliest opening month."""
    opened = (payment_cards.groupBy(F.col("id").alias("card_id"))
              .agg(F.min(parse_month_year("acct_open_date")).alias("open_month_start"))
              .where(F.col("open_month_start").isNotNull()))
    p = (purchases.where(F.col("date").isNotNull())
         .select("id", "received_at", "card_id", calendar_date("date").alias("purchase_date")))
    return (p.join(opened, "card_id")
            .where(F.col("purchase_date") < F.col("open_month_start"))
            .select("id", "received_at", "card_id", "purchase_date", "open_month_start"))


# --- column profiles ------------------------------------------------------

def _profile(df: DataFrame, table_name: str, exact: bool, lg_k: int = 14) -> DataFrame:
    """One row per column of ``df``: rows, nulls, distinct values, and (exact) min/max text.

    Exact distinct counts are one group-by per column, each reading only
    that column, so no row is copied once per column as a multi-column
    ``count(DISTINCT)`` would do. Estimates use one HyperLogLog sketch per
    column in a single pass: values are sketched as text, which is one
    text per value for every column type here; small cardinalities are kept
    exactly by the sketch.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count(F.col(c)).alias(f"_nn{i}"))
        if exact:
            aggs.append(F.min(F.col(c)).cast("string").alias(f"_min{i}"))
            aggs.append(F.max(F.col(c)).cast("string").alias(f"_max{i}"))
        else:
            # The sketch skips empty texts, so each text gets a character in front.
            text = F.concat(F.lit("="), F.col(c).cast("string"))
            aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(text, lg_k)).alias(f"_d{i}"))
    one = df.agg(*aggs)
    entries = []
    for i, c in enumerate(df.columns):
        fields = [F.lit(c).alias("column_name"),
                  (F.col("_rows") - F.col(f"_nn{i}")).alias("null_count")]
        if exact:
            fields += [F.col(f"_min{i}").alias("min_text"), F.col(f"_max{i}").alias("max_text")]
        else:
            fields.append(F.col(f"_d{i}").cast("bigint").alias("distinct_count"))
        entries.append(F.struct(*fields))
    stats = one.select(F.col("_rows").alias("rows"), F.explode(F.array(*entries)).alias("_e")) \
        .select("rows", "_e.*")
    if exact:
        distinct = None
        for c in df.columns:
            part = (df.select(F.col(c).alias("_v")).where(F.col("_v").isNotNull())
                    .distinct().agg(F.count(F.lit(1)).alias("distinct_count"))
                    .select(F.lit(c).alias("column_name"), "distinct_count"))
            distinct = part if distinct is None else distinct.unionByName(part)
        stats = stats.join(distinct, "column_name")
    cols = ["column_name", "rows", "null_count", "distinct_count"]
    if exact:
        cols += ["min_text", "max_text"]
    return stats.select(F.lit(table_name).alias("table_name"), *cols)


def raw_column_profile(named_tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, NULLs, exact distinct non-NULL values, least and greatest value as text."""
    parts = [_profile(df, name, exact=True) for name, df in named_tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_column_profile(named_tables: dict[str, DataFrame], lg_k: int = 14) -> DataFrame:
    """Per table and column: exact rows and NULLs, HyperLogLog estimate of distinct values.

    One pass per table with no shuffle of values: each task keeps one small
    sketch per column and only the sketches are merged.
    """
    parts = [_profile(df, name, exact=False, lg_k=lg_k)
             .withColumnRenamed("distinct_count", "approx_distinct")
             for name, df in named_tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- arrival delays -------------------------------------------------------

def with_delay_days(purchases: DataFrame) -> DataFrame:
    """Add ``delay_days``: whole days (rounded down) from purchase time to receipt."""
    micros = epoch_micros("received_at") - epoch_micros("date")
    return purchases.withColumn("delay_days", F.floor(micros / MICROS_PER_DAY).cast("int"))


def late_arrival_report(purchases: DataFrame) -> DataFrame:
    """Per landing day: rows received, rows two or more days late, the longest delay, undated rows."""
    d = with_delay_days(purchases)
    return (d.groupBy(calendar_date("received_at").alias("received_day"))
            .agg(F.count(F.lit(1)).alias("received"),
                 F.count(F.when(F.col("delay_days") >= LATE_AFTER_DAYS, 1)).alias("late"),
                 F.max("delay_days").alias("max_delay_days"),
                 F.count(F.when(F.col("date").isNull(), 1)).alias("undated")))


# --- oracle SQL (DuckDB, over the raw tables as views) ----------------------

_PURCHASE_COLUMNS = ", ".join(schemas.names(schemas.CARD_PURCHASES))
_DESC_ROW = ", ".join(f"{c} DESC NULLS LAST" for c in schemas.names(schemas.CARD_PURCHASES))

DEDUP_TRANSACTIONS_SQL = f"""
SELECT {_PURCHASE_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, {_DESC_ROW}) AS rn
  FROM card_purchases) WHERE rn = 1
"""

DUPLICATE_TRANSACTION_IDS_SQL = f"""
SELECT id, sum(n) AS copies, count(*) AS versions, min(first_r) AS first_received,
       max(last_r) AS last_received
FROM (SELECT {_PURCHASE_COLUMNS}, count(*) AS n, min(received_at) AS first_r,
             max(received_at) AS last_r
      FROM card_purchases GROUP BY ALL)
GROUP BY id HAVING sum(n) > 1
"""

DUPLICATE_DIMENSION_KEYS_SQL = """
SELECT 'cardholders' AS table_name, id, sum(n) AS copies, count(*) AS versions
FROM (SELECT *, count(*) AS n FROM cardholders GROUP BY ALL) GROUP BY id HAVING sum(n) > 1
UNION ALL
SELECT 'payment_cards' AS table_name, id, sum(n) AS copies, count(*) AS versions
FROM (SELECT *, count(*) AS n FROM payment_cards GROUP BY ALL) GROUP BY id HAVING sum(n) > 1
"""

ORPHAN_TRANSACTIONS_SQL = f"""
WITH f AS (
  SELECT p.id, p.received_at,
         p.client_id IS NULL OR p.client_id NOT IN (SELECT id FROM cardholders WHERE id IS NOT NULL)
           AS missing_client,
         p.card_id IS NULL OR p.card_id NOT IN (SELECT id FROM payment_cards WHERE id IS NOT NULL)
           AS missing_card,
         p.mcc IS NULL OR p.mcc NOT IN (SELECT mcc_id FROM ({CLEAN_MCC_CODES_SQL}) WHERE mcc_id IS NOT NULL)
           AS missing_category
  FROM card_purchases p)
SELECT * FROM f WHERE missing_client OR missing_card OR missing_category
"""

CARD_OWNER_MISMATCH_SQL = """
SELECT p.id, p.received_at, p.card_id, p.client_id, o.owner_client_id
FROM card_purchases p
JOIN (SELECT id, min(client_id) AS owner_client_id FROM payment_cards GROUP BY id) o
  ON p.card_id = o.id
WHERE p.client_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM payment_cards c WHERE c.id = p.card_id AND c.client_id = p.client_id)
"""

AMOUNT_PARSE_FAILURES_SQL = f"""
SELECT amount, count(*) AS rows FROM card_purchases
WHERE amount IS NOT NULL AND {parse_amount_sql('amount')} IS NULL GROUP BY amount
"""

MCC_LOOKUP_CONFLICTS_SQL = """
SELECT mcc_id, count(*) AS entries, list_sort(list(DISTINCT key)) AS key_texts,
       list_sort(list(DISTINCT name)) AS names
FROM (SELECT e.key, e.value ->> '$' AS name,
             CASE WHEN regexp_full_match(e.key, '[0-9]+') THEN TRY_CAST(e.key AS INTEGER) END AS mcc_id
      FROM mcc_code_documents d, json_each(d.body) e)
WHERE mcc_id IS NOT NULL GROUP BY mcc_id HAVING count(*) > 1
"""

EXPIRED_CARD_PURCHASES_SQL = f"""
SELECT p.id, p.received_at, p.card_id, CAST(p.date AS DATE) AS purchase_date, e.expires_date,
       CAST(date_diff('day', e.expires_date, CAST(p.date AS DATE)) AS INTEGER) AS days_after
FROM card_purchases p
JOIN (SELECT id, max(expires_date) AS expires_date FROM ({CLEAN_PAYMENT_CARDS_SQL}) GROUP BY id) e
  ON p.card_id = e.id
WHERE p.date IS NOT NULL AND e.expires_date IS NOT NULL AND CAST(p.date AS DATE) > e.expires_date
"""

PRE_OPEN_CARD_PURCHASES_SQL = f"""
SELECT p.id, p.received_at, p.card_id, CAST(p.date AS DATE) AS purchase_date, o.open_month_start
FROM card_purchases p
JOIN (SELECT id, CAST(min(date_trunc('month', acct_open)) AS DATE) AS open_month_start
      FROM (SELECT id, {month_year_end_sql('acct_open_date')} AS acct_open FROM payment_cards)
      GROUP BY id) o ON p.card_id = o.id
WHERE p.date IS NOT NULL AND o.open_month_start IS NOT NULL
  AND CAST(p.date AS DATE) < o.open_month_start
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH d AS (SELECT received_at, date,
                  CAST(floor((epoch_us(received_at) - epoch_us(date)) / 86400000000.0) AS INTEGER) AS delay
           FROM card_purchases)
SELECT CAST(received_at AS DATE) AS received_day, count(*) AS received,
       count(*) FILTER (WHERE delay >= 2) AS late, max(delay) AS max_delay_days,
       count(*) FILTER (WHERE date IS NULL) AS undated
FROM d GROUP BY ALL
"""
