"""Each query against its DuckDB SQL, over the bundled small tables and the odd tables."""

from __future__ import annotations

import pytest
from compare import compare, duck_rows, spark_rows

from spendwise import reports
from spendwise.plans import jobs, maintenance, mart_refresh
from spendwise.operators import (
    affinity, cleaning, marts, quality, ranking, reconcile, refunds, sequences, spend, travel, trend,
)

CASES = {
    "clean_mcc_codes": (reports.clean_mcc_codes, cleaning.CLEAN_MCC_CODES_SQL),
    "clean_transactions": (reports.clean_transactions, cleaning.CLEAN_TRANSACTIONS_SQL),
    "clean_cardholders": (reports.clean_cardholders, cleaning.CLEAN_CARDHOLDERS_SQL),
    "clean_payment_cards": (reports.clean_payment_cards, cleaning.CLEAN_PAYMENT_CARDS_SQL),
    "spend_in_period": (reports.spend_in_period, cleaning.SPEND_IN_PERIOD_SQL),
    "client_summary": (reports.client_summary, marts.CLIENT_SUMMARY_SQL),
    "merchant_summary": (reports.merchant_summary, marts.MERCHANT_SUMMARY_SQL),
    "card_summary": (reports.card_summary, marts.CARD_SUMMARY_SQL),
    "yearly_spend": (reports.yearly_spend, marts.YEARLY_SPEND_SQL),
    "yoy_growth": (reports.yoy_growth, marts.YOY_GROWTH_SQL),
    "client_recency": (reports.client_recency, marts.CLIENT_RECENCY_SQL),
    "spend_by_age": (reports.spend_by_age, marts.SPEND_BY_AGE_SQL),
    "spend_by_year_gender": (reports.spend_by_year_gender, marts.SPEND_BY_YEAR_GENDER_SQL),
    "dedup_transactions": (reports.dedup_transactions, quality.DEDUP_TRANSACTIONS_SQL),
    "duplicate_transaction_ids": (reports.duplicate_transaction_ids,
                                  quality.DUPLICATE_TRANSACTION_IDS_SQL),
    "duplicate_dimension_keys": (reports.duplicate_dimension_keys,
                                 quality.DUPLICATE_DIMENSION_KEYS_SQL),
    "orphan_transactions": (reports.orphan_transactions, quality.ORPHAN_TRANSACTIONS_SQL),
    "card_owner_mismatch": (reports.card_owner_mismatch, quality.CARD_OWNER_MISMATCH_SQL),
    "amount_parse_failures": (reports.amount_parse_failures, quality.AMOUNT_PARSE_FAILURES_SQL),
    "mcc_lookup_conflicts": (reports.mcc_lookup_conflicts, quality.MCC_LOOKUP_CONFLICTS_SQL),
    "expired_card_purchases": (reports.expired_card_purchases,
                               quality.EXPIRED_CARD_PURCHASES_SQL),
    "pre_open_card_purchases": (reports.pre_open_card_purchases,
                                quality.PRE_OPEN_CARD_PURCHASES_SQL),
    "late_arrival_report": (reports.late_arrival_report, quality.LATE_ARRIVAL_REPORT_SQL),
    "refund_origins": (reports.refund_origins, refunds.REFUND_ORIGINS_SQL),
    "card_travel_alerts": (reports.card_travel_alerts, travel.CARD_TRAVEL_ALERTS_SQL),
    "client_monthly_spend": (reports.client_monthly_spend, spend.CLIENT_MONTHLY_SPEND_SQL),
    "top_merchants_by_month": (reports.top_merchants_by_month, spend.TOP_MERCHANTS_BY_MONTH_SQL),
    "top_industries_by_state": (reports.top_industries_by_state,
                                spend.TOP_INDUSTRIES_BY_STATE_SQL),
    "industry_share_by_month": (reports.industry_share_by_month,
                                spend.INDUSTRY_SHARE_BY_MONTH_SQL),
    "mom_growth": (reports.mom_growth, spend.MOM_GROWTH_SQL),
    "merchant_rolling_spend": (reports.merchant_rolling_spend, spend.MERCHANT_ROLLING_SPEND_SQL),
    "channel_pivot_by_year": (reports.channel_pivot_by_year, spend.CHANNEL_PIVOT_BY_YEAR_SQL),
    "refund_summary": (reports.refund_summary, spend.REFUND_SUMMARY_SQL),
    "state_spend_summary": (reports.state_spend_summary, spend.STATE_SPEND_SUMMARY_SQL),
    "city_state_spend": (reports.city_state_spend, spend.CITY_STATE_SPEND_SQL),
    "card_utilization": (reports.card_utilization, spend.CARD_UTILIZATION_SQL),
    "client_debt_to_income": (reports.client_debt_to_income, spend.CLIENT_DEBT_TO_INCOME_SQL),
    "client_cohort_retention": (reports.client_cohort_retention,
                                spend.CLIENT_COHORT_RETENTION_SQL),
    "new_merchants_by_month": (reports.new_merchants_by_month, spend.NEW_MERCHANTS_BY_MONTH_SQL),
    "dormant_cards": (reports.dormant_cards, spend.DORMANT_CARDS_SQL),
    "weekday_hour_spend": (reports.weekday_hour_spend, spend.WEEKDAY_HOUR_SPEND_SQL),
    "daily_spend_series": (reports.daily_spend_series, spend.DAILY_SPEND_SERIES_SQL),
    "age_at_purchase_spend": (reports.age_at_purchase_spend, spend.AGE_AT_PURCHASE_SPEND_SQL),
    "credit_band_spend": (reports.credit_band_spend, spend.CREDIT_BAND_SPEND_SQL),
    "home_grid_spend": (reports.home_grid_spend, spend.HOME_GRID_SPEND_SQL),
    "client_card_portfolio": (reports.client_card_portfolio, spend.CLIENT_CARD_PORTFOLIO_SQL),
    "mask_card_export": (reports.mask_card_export, spend.MASK_CARD_EXPORT_SQL),
    "client_running_spend": (reports.client_running_spend, sequences.CLIENT_RUNNING_SPEND_SQL),
    "card_velocity_alerts": (reports.card_velocity_alerts, sequences.CARD_VELOCITY_ALERTS_SQL),
    "card_bursts": (reports.card_bursts, sequences.CARD_BURSTS_SQL),
    "client_spend_anomalies": (reports.client_spend_anomalies,
                               sequences.CLIENT_SPEND_ANOMALIES_SQL),
    "client_rfm_scores": (reports.client_rfm_scores, ranking.CLIENT_RFM_SCORES_SQL),
    "industry_spend_trend": (reports.industry_spend_trend, trend.INDUSTRY_SPEND_TREND_SQL),
    "industry_affinity_pairs": (reports.industry_affinity_pairs,
                                affinity.INDUSTRY_AFFINITY_PAIRS_SQL),
    "restatement_impact": (reports.restatement_impact, reconcile.RESTATEMENT_IMPACT_SQL),
    "build_clean_layer": (reports.build_clean_layer, jobs.BUILD_CLEAN_LAYER_SQL),
    "build_marts": (reports.build_marts, jobs.BUILD_MARTS_SQL),
    "build_marts_for_period": (reports.build_marts_for_period, jobs.BUILD_MARTS_FOR_PERIOD_SQL),
    "refresh_marts_incrementally": (reports.refresh_marts_incrementally, mart_refresh.REFRESH_MARTS_SQL),
    "purge_inactive_clients": (reports.purge_inactive_clients, maintenance.PURGE_INACTIVE_CLIENTS_SQL),
    "full_refresh": (reports.full_refresh, jobs.FULL_REFRESH_SQL),
    "mart_consistency_check": (reports.mart_consistency_check,
                               reconcile.MART_CONSISTENCY_CHECK_SQL),
}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    query, sql = CASES[name]
    df = query(spark, data_dir)
    cols, want = duck_rows(data_dir, sql)
    assert df.columns == cols
    assert compare(spark_rows(df), want) is None
