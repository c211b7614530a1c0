"""Batch jobs that own their I/O: the clean layer, the marts and the full refresh.

Paths are arguments (any Hadoop URI). Each job writes complete tables with
static overwrite, so a rerun over the same input stores the same rows, and
returns a small summary DataFrame read back from what it wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendwise import schemas
from spendwise.operators import cleaning, marts
from spendwise.settings import ensure_checkpoint_dir, join_path
from spendwise.sources import storage, tables, versions

CLEAN_TABLE_TOTALS = {
    "transactions": "amount",
    "users_data": "total_debt",
    "card_data": "credit_limit",
}


def clean_paths(clean_dir: str) -> dict[str, str]:
    """Folder of each clean table below ``clean_dir``, by table name."""
    return {name: join_path(clean_dir, name) for name in schemas.CLEAN_TABLES}


def mart_paths(marts_dir: str) -> dict[str, str]:
    """Folder of each mart below ``marts_dir``, by mart name."""
    return {name: join_path(marts_dir, name) for name in marts.MART_NAMES}


def read_clean_layer(spark: SparkSession, clean_dir: str,
                     start_year: int | None = None,
                     no_of_years: int | None = None) -> dict[str, DataFrame]:
    """The three clean tables, read with their declared schemas.

    With a period, the transaction read is filtered on the ``year``
    partition column, so only folders of those years are listed and read.
    """
    paths = clean_paths(clean_dir)
    tx = versions.read_current_transactions(spark, clean_dir)
    if start_year is not None:
        tx = cleaning.filter_period(tx, start_year, no_of_years or 0)
    return {
        "transactions": tx,
        "users_data": storage.read_table(spark, paths["users_data"], schemas.USERS_DATA),
        "card_data": storage.read_table(spark, paths["card_data"], schemas.CARD_DATA),
    }


def _summary(spark: SparkSession, named: dict[str, tuple[DataFrame, str | None]],
             total_name: str) -> DataFrame:
    parts = []
    for name, (df, total_col) in named.items():
        agg = storage.count_and_total(df, total_col)
        parts.append(agg.select(F.lit(name).alias("table_name"), "rows",
                                F.col("amount_total").alias(total_name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_clean_layer(spark: SparkSession, raw_dir: str, clean_dir: str,
                      source: str = "parquet") -> DataFrame:
    """Read the raw inputs, build the three clean tables and replace them at ``clean_dir``.

    ``source`` is how the inputs are stored (see ``sources.tables.raw_inputs``).

    The category lookup is parsed and checkpointed first, so a malformed
    document fails the job before any table is written. Returns one row per
    table: rows written and the exact total of its money column.
    """
    ensure_checkpoint_dir(spark)
    raw = tables.raw_inputs(spark, raw_dir, source)
    lookup = cleaning.clean_mcc_codes(raw["mcc_code_documents"]).checkpoint(eager=True)
    tx = cleaning.clean_transactions(raw["card_purchases"], lookup)
    users = cleaning.clean_cardholders(raw["cardholders"])
    cards = cleaning.clean_payment_cards(raw["payment_cards"])
    paths = clean_paths(clean_dir)
    storage.write_partitioned(tx, paths["transactions"])
    versions.publish_base(spark, clean_dir)
    storage.write_table(users, paths["users_data"])
    storage.write_table(cards, paths["card_data"])
    back = read_clean_layer(spark, clean_dir)
    return _summary(spark, {name: (back[name], CLEAN_TABLE_TOTALS[name])
                            for name in schemas.CLEAN_TABLES}, "amount_total")


def _write_marts(spark: SparkSession, clean: dict[str, DataFrame], marts_dir: str,
                 as_of: dt.date | None) -> DataFrame:
    built = marts.build_all(clean["transactions"], clean["users_data"], clean["card_data"], as_of)
    paths = mart_paths(marts_dir)
    for name, df in built.items():
        storage.write_table(df, paths[name])
    named = {}
    for name in marts.MART_NAMES:
        df = storage.read_table(spark, paths[name])
        named[name] = (df, "Total Spent" if "Total Spent" in df.columns else None)
    return _summary(spark, named, "total_spent")


def build_marts(spark: SparkSession, clean_dir: str, marts_dir: str,
                as_of: dt.date | None = None) -> DataFrame:
    """Read the clean layer and replace the five marts at ``marts_dir``, over all history.

    ``as_of`` (default today) is the one run date used for recency.
    Returns one row per mart: its rows and the sum of its ``Total Spent``.
    """
    as_of = as_of or dt.date.today()
    return _write_marts(spark, read_clean_layer(spark, clean_dir), marts_dir, as_of)


def build_marts_for_period(spark: SparkSession, clean_dir: str, marts_dir: str,
                           start_year: int, no_of_years: int,
                           as_of: dt.date | None = None) -> DataFrame:
    """Rebuild the five marts for ``start_year`` .. ``start_year + no_of_years`` only.

    Only the year partitions inside the period are read; the period marts
    replace earlier output at ``marts_dir``.
    """
    as_of = as_of or dt.date.today()
    clean = read_clean_layer(spark, clean_dir, start_year, no_of_years)
    return _write_marts(spark, clean, marts_dir, as_of)


def refresh_totals(spark: SparkSession, raw_dir: str, clean_dir: str, marts_dir: str,
                   as_of: dt.date | None = None, source: str = "parquet") -> DataFrame:
    """Clean layer first, then the marts, with one run date for recency.

    Returns one row per written table: its layer, rows and money total.

    If cleaning fails, the exception propagates before any mart is written,
    so the earlier marts stay as they were.
    """
    as_of = as_of or dt.date.today()
    clean = build_clean_layer(spark, raw_dir, clean_dir, source).checkpoint(eager=True)
    built = build_marts(spark, clean_dir, marts_dir, as_of)
    return (clean.select("table_name", F.lit("clean").alias("layer"), "rows",
                         F.col("amount_total").alias("total"))
            .unionByName(built.select("table_name", F.lit("mart").alias("layer"), "rows",
                                      F.col("total_spent").alias("total"))))


def full_refresh(spark: SparkSession, raw_dir: str, clean_dir: str, marts_dir: str,
                 as_of: dt.date | None = None, source: str = "parquet") -> DataFrame:
    """``refresh_totals`` without the totals."""
    return refresh_totals(spark, raw_dir, clean_dir, marts_dir, as_of, source).drop("total")


# --- oracle SQL (DuckDB, over the raw tables as views) ----------------------

CLEAN_LAYER_TOTALS_SELECT = """
SELECT 'transactions' AS table_name, count(*) AS rows,
       CAST(sum(amount) AS DECIMAL(28,2)) AS amount_total FROM tx
UNION ALL SELECT 'users_data', count(*), CAST(sum(total_debt) AS DECIMAL(28,2)) FROM users
UNION ALL SELECT 'card_data', count(*), CAST(sum(credit_limit) AS DECIMAL(28,2)) FROM cards
"""

BUILD_CLEAN_LAYER_SQL = cleaning.with_clean(CLEAN_LAYER_TOTALS_SELECT)
BUILD_MARTS_SQL = cleaning.with_clean(marts.mart_totals_select("tx"))
BUILD_MARTS_FOR_PERIOD_SQL = cleaning.with_clean(
    marts.mart_totals_select("ptx"), ptx="SELECT * FROM tx WHERE year BETWEEN 2016 AND 2018")
FULL_REFRESH_SQL = cleaning.with_clean(f"""
SELECT table_name, 'clean' AS layer, rows FROM ({CLEAN_LAYER_TOTALS_SELECT})
UNION ALL
SELECT table_name, 'mart' AS layer, rows FROM ({marts.mart_totals_select("tx")})
""")
