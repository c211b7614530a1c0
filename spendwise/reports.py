"""Named queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is the folder (any Hadoop URI) holding the raw tables as
``<name>.parquet``. These functions only wire readers to operators and jobs;
the work itself lives in ``operators``, ``plans`` and ``streaming``. Jobs
that write tables do so below the session's shared work folder
(``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendwise.operators import (
    affinity, cleaning, graph, marts, merchants, quality, ranking, reconcile, refunds, scoring,
    segments, sequences, sketches, spend, travel, trend,
)
from spendwise import schemas
from spendwise.plans import jobs, maintenance, mart_refresh
from spendwise.plans import landing as landing_job
from spendwise.settings import join_path, new_run_dir
from spendwise.sources import landing as landing_source
from spendwise.sources import category_document, storage, tables, versions
from spendwise import functions as fn

# Default as-of date of recency-style reports: the day after the bundled history ends.
DEFAULT_AS_OF = dt.date(2020, 1, 1)
# Up to when the purchases of the first of two mart refreshes were received: the last month comes later.
DEFAULT_LOADED_UNTIL = dt.datetime(2019, 12, 1)
# Clients without purchases since then are deleted.
DEFAULT_CUTOFF = dt.date(2019, 1, 1)
# Analysis period used by the period reports: 2016 and the two years after it.
DEFAULT_START_YEAR = 2016
DEFAULT_NO_OF_YEARS = 2


# --- clean inputs ---------------------------------------------------------

def mcc_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean category lookup (code, industry) from the category documents."""
    return cleaning.clean_mcc_codes(tables.mcc_code_documents(spark, data_dir))


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean transaction table as a lazy plan (not written)."""
    return cleaning.clean_transactions(tables.card_purchases(spark, data_dir),
                                       mcc_codes(spark, data_dir))


def users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean client table as a lazy plan (not written)."""
    return cleaning.clean_cardholders(tables.cardholders(spark, data_dir))


def cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean card table as a lazy plan (not written)."""
    return cleaning.clean_payment_cards(tables.payment_cards(spark, data_dir))


# --- cleaning -------------------------------------------------------------

def clean_mcc_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category document to (mcc_id, merchant_industry)."""
    return mcc_codes(spark, data_dir)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw purchases to the typed, labelled transaction table, written by year and month.

    The table is written below a fresh run folder and read back with its
    declared schema, so year and month come back from the folder layout.
    """
    path = join_path(new_run_dir(spark, "clean_transactions"), "transactions")
    storage.write_partitioned(transactions(spark, data_dir), path)
    return storage.read_partitioned(spark, path, schemas.TRANSACTIONS)


def clean_cardholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw client records to the typed client table, written and read back."""
    path = join_path(new_run_dir(spark, "clean_cardholders"), "users_data")
    storage.write_table(users(spark, data_dir), path)
    return storage.read_table(spark, path, schemas.USERS_DATA)


def clean_payment_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw card records to the typed card table, written and read back."""
    path = join_path(new_run_dir(spark, "clean_payment_cards"), "card_data")
    storage.write_table(cards(spark, data_dir), path)
    return storage.read_table(spark, path, schemas.CARD_DATA)


def spend_in_period(spark: SparkSession, data_dir: str,
                    start_year: int = DEFAULT_START_YEAR,
                    no_of_years: int = DEFAULT_NO_OF_YEARS) -> DataFrame:
    """Clean transactions of ``start_year`` through ``start_year + no_of_years``."""
    return cleaning.filter_period(transactions(spark, data_dir), start_year, no_of_years)


# --- marts ----------------------------------------------------------------

def client_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly spend per gender and current-age band: count, total, average, first and last date."""
    return marts.client_summary(transactions(spark, data_dir), users(spark, data_dir))


def merchant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly spend per merchant city and industry, with exact distinct clients."""
    return marts.merchant_summary(transactions(spark, data_dir))


def card_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly spend per card type and brand, with largest and smallest amount."""
    return marts.card_summary(transactions(spark, data_dir), cards(spark, data_dir))


def yearly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net spend per year."""
    return marts.yearly_spend(transactions(spark, data_dir))


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly spend, the previous year present in the data, and growth."""
    return marts.yoy_growth(transactions(spark, data_dir))


def yoy_growth_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """The growth mart with growth as percentage text, as the dashboard shows it."""
    return marts.growth_report(marts.yoy_growth(transactions(spark, data_dir)))


def client_recency(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per client: purchases, last purchase date and days since it at ``as_of``."""
    return marts.client_recency(transactions(spark, data_dir), as_of)


def spend_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """The client mart's total rolled up by age band."""
    return marts.spend_by_age(client_summary(spark, data_dir))


def spend_by_year_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """The client mart's total rolled up by year and gender."""
    return marts.spend_by_year_gender(client_summary(spark, data_dir))


# --- data quality ---------------------------------------------------------

def latest_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest received version of each purchase id (not written)."""
    return quality.dedup_transactions(tables.card_purchases(spark, data_dir))


def dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest received version of each purchase id as a table and read it back."""
    path = join_path(new_run_dir(spark, "dedup_transactions"), "purchases_latest")
    storage.write_table(latest_purchases(spark, data_dir), path)
    return storage.read_table(spark, path, schemas.CARD_PURCHASES)


def duplicate_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase ids received more than once, with copies and distinct versions."""
    return quality.duplicate_transaction_ids(tables.card_purchases(spark, data_dir))


def duplicate_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client and card ids repeated in their dimension tables."""
    return quality.duplicate_dimension_keys(tables.cardholders(spark, data_dir),
                                            tables.payment_cards(spark, data_dir))


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases whose client, card or category code has no matching row."""
    return quality.orphan_transactions(tables.card_purchases(spark, data_dir),
                                       tables.cardholders(spark, data_dir),
                                       tables.payment_cards(spark, data_dir),
                                       mcc_codes(spark, data_dir))


def card_owner_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases with a known card whose rows name another client as owner."""
    return quality.card_owner_mismatch(tables.card_purchases(spark, data_dir),
                                       tables.payment_cards(spark, data_dir))


def amount_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present amount texts that the money rule cannot read, with row counts."""
    return quality.amount_parse_failures(tables.card_purchases(spark, data_dir))


def merchant_city_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """City spellings that differ only in case or outer white space."""
    return quality.merchant_city_variants(tables.card_purchases(spark, data_dir))


def mcc_lookup_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category codes given more than once in the documents."""
    return quality.mcc_lookup_conflicts(tables.mcc_code_documents(spark, data_dir))


def expired_card_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases dated after the card's latest expiry."""
    return quality.expired_card_purchases(tables.card_purchases(spark, data_dir),
                                          cards(spark, data_dir))


def pre_open_card_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases dated before the card's account opening month."""
    return quality.pre_open_card_purchases(tables.card_purchases(spark, data_dir),
                                           tables.payment_cards(spark, data_dir))


def _profiled_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The three raw tables the column profiles cover, by name."""
    return {
        "card_purchases": tables.card_purchases(spark, data_dir),
        "cardholders": tables.cardholders(spark, data_dir),
        "payment_cards": tables.payment_cards(spark, data_dir),
    }


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column: rows, NULLs, exact distinct values, least and greatest value."""
    return quality.raw_column_profile(_profiled_tables(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column: rows, NULLs and an estimated distinct count, in one pass."""
    return quality.approx_column_profile(_profiled_tables(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day: rows received, late rows, longest delay and undated rows."""
    return quality.late_arrival_report(tables.card_purchases(spark, data_dir))


# --- archived and live purchases together ---------------------------------

def all_latest_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest received version of each purchase id over the archived and the live purchases."""
    return quality.dedup_transactions(
        tables.card_purchases(spark, data_dir).unionByName(tables.live_purchases(spark, data_dir)))


def refund_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every refund with the purchase it reverses."""
    return refunds.refund_origins(all_latest_purchases(spark, data_dir))


def card_travel_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards used in person at two places too far apart for the time between."""
    return travel.card_travel_alerts(all_latest_purchases(spark, data_dir),
                                     tables.merchant_locations(spark, data_dir))


# --- spend analytics ------------------------------------------------------

def client_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client and month: purchases, net total, average amount and refunds."""
    return spend.client_monthly_spend(transactions(spark, data_dir))


def top_merchants_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten merchants with the highest net spend in each month."""
    return spend.top_merchants_by_month(transactions(spark, data_dir))


def top_industries_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five industries with the highest net spend in each merchant state."""
    return spend.top_industries_by_state(transactions(spark, data_dir))


def industry_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each industry's share of its month's net spend."""
    return spend.industry_share_by_month(transactions(spark, data_dir))


def mom_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month growth against the immediately preceding calendar month."""
    return spend.mom_growth(transactions(spark, data_dir))


def merchant_rolling_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant and month: spend over a trailing three calendar months."""
    return spend.merchant_rolling_spend(transactions(spark, data_dir))


def channel_pivot_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly net spend per payment channel, one column each."""
    return spend.channel_pivot_by_year(transactions(spark, data_dir))


def refund_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly refunds and sales per industry, and the refund rate."""
    return spend.refund_summary(transactions(spark, data_dir))


def state_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly spend per merchant state with distinct merchants and clients."""
    return spend.state_spend_summary(transactions(spark, data_dir))


def city_state_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly spend per merchant city within its state."""
    return spend.city_state_spend(transactions(spark, data_dir))


def card_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card and month: net spend as a fraction of the credit limit."""
    return spend.card_utilization(transactions(spark, data_dir), cards(spark, data_dir))


def client_debt_to_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client record: total debt as a multiple of yearly income, banded."""
    return spend.client_debt_to_income(users(spark, data_dir))


def client_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients by first-purchase month and how many buy in each later month."""
    return spend.client_cohort_retention(transactions(spark, data_dir))


def new_merchants_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants making their first sale each month, and their first-month spend."""
    return spend.new_merchants_by_month(transactions(spark, data_dir))


def dormant_cards(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cards with no purchase in the twelve months before ``as_of``."""
    return spend.dormant_cards(tables.card_purchases(spark, data_dir),
                               tables.payment_cards(spark, data_dir), as_of)


def weekday_hour_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and net spend by weekday and hour of the purchase time."""
    return spend.weekday_hour_spend(latest_purchases(spark, data_dir))


def daily_spend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """A complete daily series of purchases and net spend, gaps filled with zero."""
    return spend.daily_spend_series(transactions(spark, data_dir))


def age_at_purchase_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly spend by the client's age band at the time of purchase."""
    return spend.age_at_purchase_spend(transactions(spark, data_dir), users(spark, data_dir))


def credit_band_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly spend by the purchaser's credit-score band."""
    return spend.credit_band_spend(transactions(spark, data_dir), users(spark, data_dir))


def home_grid_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly spend by the purchaser's home location on a one-degree grid."""
    return spend.home_grid_spend(transactions(spark, data_dir), users(spark, data_dir))


def client_card_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client: cards by type, brands, total limit and chip coverage."""
    return spend.client_card_portfolio(cards(spark, data_dir))


# --- sequences, sketches, rankings ----------------------------------------

def client_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each client's running net spend, attached to every purchase."""
    return sequences.client_running_spend(latest_purchases(spark, data_dir))


def card_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases opening a run of five or more on one card within an hour."""
    return sequences.card_velocity_alerts(latest_purchases(spark, data_dir))


def card_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card sessions of three or more purchases with no gap over thirty minutes."""
    return sequences.card_bursts(latest_purchases(spark, data_dir))


def client_spend_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases more than three standard deviations above the client's mean."""
    return sequences.client_spend_anomalies(latest_purchases(spark, data_dir))


def approx_top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants with at least one percent of all purchase records, estimated."""
    return sketches.approx_top_merchants(tables.card_purchases(spark, data_dir))


def approx_daily_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct clients per day and per month from daily sketches."""
    return sketches.approx_daily_distinct_clients(tables.card_purchases(spark, data_dir))


def amount_quantiles_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile amount per industry and year."""
    return sketches.amount_quantiles_by_industry(transactions(spark, data_dir))


def client_rfm_scores(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 per client."""
    return ranking.client_rfm_scores(transactions(spark, data_dir), as_of)


# Audit sample parameters: one percent per (year, industry) stratum, fixed seed.
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20240101


def stratified_transaction_sample(spark: SparkSession, data_dir: str,
                                  fraction: float = SAMPLE_FRACTION,
                                  seed: int = SAMPLE_SEED) -> DataFrame:
    """A reproducible one-percent sample per year and industry, for audits."""
    return ranking.stratified_sample(transactions(spark, data_dir),
                                     ["year", "merchant_industry"], fraction, seed)


def shared_card_client_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients linked through shared cards, grouped into connected components."""
    return graph.shared_card_client_groups(tables.card_purchases(spark, data_dir),
                                           tables.payment_cards(spark, data_dir))


def industry_affinity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Industry pairs bought by the same clients: support, confidence and lift."""
    return affinity.industry_affinity_pairs(transactions(spark, data_dir))


def industry_spend_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """A least-squares trend of each industry's monthly net spend."""
    return trend.industry_spend_trend(transactions(spark, data_dir))


def monthly_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve months of forecast net spend per industry."""
    return trend.monthly_spend_forecast(transactions(spark, data_dir))


def client_segments_kmeans(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Client segments by spend, frequency, recency, age and income."""
    return segments.client_segments_kmeans(transactions(spark, data_dir),
                                           users(spark, data_dir), as_of)


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unusual each purchase is for its card, scored from its history."""
    latest = quality.dedup_transactions(
        tables.card_purchases(spark, data_dir),
        ["id", "date", "client_id", "card_id", "amount", "merchant_id", "merchant_state"])
    return scoring.transaction_anomaly_scores(latest, cards(spark, data_dir), users(spark, data_dir))


# --- jobs that write tables -----------------------------------------------
# Each run writes below a fresh folder in the shared work folder and returns
# what it read back, so the result stays valid after the call.

def build_clean_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the three clean tables; one summary row per table."""
    out = new_run_dir(spark, "build_clean_layer")
    return jobs.build_clean_layer(spark, data_dir, join_path(out, "clean"))


def build_marts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Build the clean layer, then write the five marts; one summary row per mart."""
    out = new_run_dir(spark, "build_marts")
    clean = join_path(out, "clean")
    jobs.build_clean_layer(spark, data_dir, clean)
    return jobs.build_marts(spark, clean, join_path(out, "marts"), as_of)


def build_marts_for_period(spark: SparkSession, data_dir: str,
                           start_year: int = DEFAULT_START_YEAR,
                           no_of_years: int = DEFAULT_NO_OF_YEARS,
                           as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write the five marts for an analysis period, reading only its years."""
    out = new_run_dir(spark, "build_marts_for_period")
    clean = join_path(out, "clean")
    jobs.build_clean_layer(spark, data_dir, clean)
    return jobs.build_marts_for_period(spark, clean, join_path(out, "period_marts"),
                                       start_year, no_of_years, as_of)


def refresh_marts_incrementally(spark: SparkSession, data_dir: str, loaded_until=DEFAULT_LOADED_UNTIL,
                                as_of=DEFAULT_AS_OF) -> DataFrame:
    """Marts of the purchases received before ``loaded_until``, brought up to date with all later ones."""
    inputs = (tables.card_purchases(spark, data_dir), mcc_codes(spark, data_dir), users(spark, data_dir),
              cards(spark, data_dir), join_path(new_run_dir(spark, "refresh_marts"), "marts"))
    mart_refresh.refresh_marts(spark, *inputs, until=loaded_until, as_of=as_of)
    return mart_refresh.refresh_marts(spark, *inputs, as_of=as_of)


def full_refresh(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Clean layer then marts, with one run date; one row per written table."""
    out = new_run_dir(spark, "full_refresh")
    return jobs.full_refresh(spark, data_dir, join_path(out, "clean"),
                             join_path(out, "marts"), as_of)


def compact_transaction_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean layer, then compact its transaction partitions."""
    out = new_run_dir(spark, "compact_transaction_partitions")
    clean = join_path(out, "clean")
    jobs.build_clean_layer(spark, data_dir, clean)
    return maintenance.compact_transactions(spark, clean)


def incremental_clean_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load purchases by day of receipt into a restartable clean table."""
    out = new_run_dir(spark, "incremental_clean_load")
    return maintenance.incremental_clean_load(
        spark, tables.card_purchases(spark, data_dir), mcc_codes(spark, data_dir),
        join_path(out, "transactions"))


def ingest_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean transactions, then add the records of all landed files to them."""
    clean = join_path(new_run_dir(spark, "ingest_landing_files"), "clean")
    codes = mcc_codes(spark, data_dir)
    storage.write_partitioned(transactions(spark, data_dir), versions.base_path(clean))
    return landing_job.ingest_landing_files(spark, tables.landing_lines(spark, data_dir), codes, clean)


def purge_inactive_clients(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Build the clean layer, then delete clients without purchases since ``cutoff``."""
    clean = join_path(new_run_dir(spark, "purge_inactive_clients"), "clean")
    jobs.build_clean_layer(spark, data_dir, clean)
    return maintenance.purge_inactive_clients(spark, clean, cutoff)


def merchant_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the merchant dimension, replacing what was there, and read it back."""
    path = join_path(new_run_dir(spark, "merchant_directory"), "merchants")
    storage.write_table(merchants.merchant_directory(transactions(spark, data_dir)), path)
    return storage.read_table(spark, path)


def mask_card_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the analyst card export with masked numbers and read it back."""
    out = new_run_dir(spark, "mask_card_export")
    path = join_path(out, "card_export")
    storage.write_table(spend.mask_card_export(cards(spark, data_dir)), path)
    return storage.read_table(spark, path, schemas.CARD_DATA)


# --- landed CSV files -----------------------------------------------------

def parse_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records from the landed CSV lines (headers, blanks and cut files skipped)."""
    return landing_source.parse_landing_lines(tables.landing_lines(spark, data_dir))


def quarantine_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load passing landed CSV records and quarantine failing lines with a reason."""
    out = new_run_dir(spark, "quarantine_landing_lines")
    return landing_job.quarantine_landing(spark, tables.landing_lines(spark, data_dir), out)


# --- single steps of the cleaners, over whole tables ----------------------

def money_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase's amount text with its currency and exact parsed value."""
    p = tables.card_purchases(spark, data_dir)
    return p.select("id", "amount", fn.currency_code("amount").alias("currency"),
                    fn.parse_amount("amount").alias("parsed_amount"))


def card_month_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each card's expiry and opening texts as first and last day of their month."""
    c = tables.payment_cards(spark, data_dir)
    return c.select("id", "expires", fn.parse_month_year("expires").alias("expires_month"),
                    fn.month_end(fn.parse_month_year("expires")).alias("expires_date"),
                    "acct_open_date",
                    fn.month_end(fn.parse_month_year("acct_open_date")).alias("acct_open_end"))


def purchase_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase's calendar date, year and month."""
    p = tables.card_purchases(spark, data_dir)
    day = fn.calendar_date("date")
    return p.select("id", day.alias("date"), F.year(day).alias("year"),
                    F.month(day).alias("month"))


def category_key_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every key-value pair of the category documents with its integer code and trimmed name."""
    pairs = category_document.document_pairs(tables.mcc_code_documents(spark, data_dir))
    return pairs.select("file_name", "pos", "key", fn.integer_key("key").alias("mcc_id"),
                        "name", fn.trim_spaces("name").alias("merchant_industry"))


def client_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each client record's current age and age band."""
    u = tables.cardholders(spark, data_dir)
    return u.select("id", "current_age", fn.age_band("current_age").alias("age_band"))


def purchases_with_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw purchases joined to the category lookup (left join on the code)."""
    return cleaning.label_industry(tables.card_purchases(spark, data_dir),
                                   mcc_codes(spark, data_dir))


def purchases_with_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean purchases with the client's gender and age (left join on client id)."""
    return marts.with_client(transactions(spark, data_dir), users(spark, data_dir),
                             "gender", "current_age")


def purchases_with_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean purchases with the card's type and brand (left join on card id)."""
    return marts.with_card(transactions(spark, data_dir), cards(spark, data_dir),
                           "card_type", "card_brand")


def clean_transactions_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean transactions laid out by year and month and read them back."""
    path = join_path(new_run_dir(spark, "transactions_round_trip"), "transactions")
    storage.write_partitioned(transactions(spark, data_dir), path)
    return storage.read_partitioned(spark, path, schemas.TRANSACTIONS)


def clean_cards_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean card table twice over the same path and read back the last write."""
    path = join_path(new_run_dir(spark, "cards_round_trip"), "card_data")
    storage.write_table(cards(spark, data_dir), path)
    storage.write_table(cards(spark, data_dir), path)
    return storage.read_table(spark, path, schemas.CARD_DATA)


def mart_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts, then read the client mart back as the union of its Parquet parts."""
    out = new_run_dir(spark, "mart_parts")
    clean = join_path(out, "clean")
    jobs.build_clean_layer(spark, data_dir, clean)
    jobs.build_marts(spark, clean, join_path(out, "marts"), DEFAULT_AS_OF)
    parts = storage.read_parquet_parts(spark, join_path(out, "marts", "client_summary"))
    return parts.select(*marts.CLIENT_SUMMARY_LABELS.values())


# --- reconciliation -------------------------------------------------------

def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month's total moved after it was first reported at month close."""
    tx = cleaning.clean_transactions(tables.card_purchases(spark, data_dir),
                                     mcc_codes(spark, data_dir), keep=["received_at"])
    return reconcile.restatement_impact(tx)


def mart_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart totals and counts against each other and the clean transactions."""
    return reconcile.mart_consistency_check(transactions(spark, data_dir), users(spark, data_dir))
