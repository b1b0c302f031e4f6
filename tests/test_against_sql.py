"""Each job against a DuckDB statement that computes its result another way."""

from __future__ import annotations

import pytest

from compare import diff
from ledgerflow.plans import analytics, checks, loads, marts, sql

# (job, statement) per job with a fixed result.
CASES = {
    "account_turnover": (marts.account_turnover, sql.DAILY_TURNOVER_2018),
    "account_turnover_day": (marts.account_turnover_day, sql.TURNOVER_2018_03_15),
    "opening_balance": (marts.opening_balance, sql.OPENING_BALANCE_2017_12_31),
    "account_balance": (marts.account_balance, sql.DAILY_BALANCES_2018),
    "account_balance_resume": (marts.account_balance_resume, sql.DAILY_BALANCES_2018),
    "account_balance_as_of": (marts.account_balance_as_of, sql.DAILY_BALANCES_AS_OF_2018),
    "balance_day_loop": (marts.balance_day_loop, sql.DAILY_BALANCES_JANUARY_2018),
    "f101_as_of": (marts.f101_as_of, sql.FORM_101_OF_VALID_DAYS_2018),
    "turnover_by_currency": (analytics.turnover_by_currency, sql.TURNOVER_BY_CURRENCY_2018),
    "posting_balance_check": (analytics.posting_balance_check, sql.POSTINGS_IN_ROUBLES),
    "f101": (marts.f101, sql.FORM_101_JANUARY_2018),
    "close_period": (marts.close_period, sql.FORM_101_JANUARY_2018),
    "close_period_rerun": (marts.close_period_rerun, sql.FORM_101_JANUARY_2018),
    "close_year": (marts.close_year, sql.FORM_101_MONTHS_2018),
    "period_turnover": (marts.period_turnover, sql.PERIOD_TURNOVER_Q2_2018),
    "rate_lookup": (marts.rate_lookup, sql.RATES_BY_DAY_2018),
    "account_on_date": (marts.account_on_date, sql.ACCOUNT_VERSION_BY_POSTING_DAY_2018),
    "ledger_lookup": (marts.ledger_lookup, sql.LEDGER_NAMES_BY_MONTH_2018),
    "account_balance_runs": (marts.account_balance_runs, sql.BALANCE_RUNS_2018),
    "conform_postings": (loads.conform_postings, sql.TYPED_POSTINGS),
    "conform_balances": (loads.conform_balances, sql.TYPED_BALANCES),
    "conform_accounts": (loads.conform_accounts, sql.TYPED_ACCOUNTS),
    "conform_currencies": (loads.conform_currencies, sql.TYPED_CURRENCIES),
    "conform_rates": (loads.conform_rates, sql.TYPED_RATES),
    "conform_ledger": (loads.conform_ledger, sql.TYPED_LEDGER),
    "conform_all": (loads.conform_all, sql.TYPED_ROW_COUNTS),
    "upsert_accounts": (loads.upsert_accounts, sql.ACCOUNTS_AFTER_DELIVERY),
    "f101_csv_export": (loads.f101_csv_export, sql.REPORT_FILE_LINES_2018),
    "f101_csv_import": (loads.f101_csv_import, sql.FORM_101_MONTHS_2018),
    "null_violations": (checks.null_violations, sql.NULL_COUNTS_OF_REQUIRED_COLUMNS),
    "duplicate_keys": (checks.duplicate_keys, sql.REPEATED_DELIVERY_KEYS),
    "dimension_overlaps": (checks.dimension_overlaps, sql.OVERLAPPING_VERSIONS),
    "invalid_account_types": (checks.invalid_account_types, sql.INVALID_ACCOUNT_TYPES),
    "rate_gaps": (checks.rate_gaps, sql.RATE_GAPS_2018),
    "missing_opening_balances": (checks.missing_opening_balances, sql.MISSING_OPENING_BALANCES),
    "unknown_posting_accounts": (checks.unknown_posting_accounts, sql.UNKNOWN_POSTING_ACCOUNTS),
    "repeated_postings": (checks.repeated_postings, sql.REPEATED_POSTINGS),
    "f101_rollforward_check": (checks.f101_rollforward_check, sql.ROLLFORWARD_OF_FORM_101_2018),
    "double_entry_check": (analytics.double_entry_check, sql.DAILY_BOOK_BALANCE_2018),
    "monthly_turnover_by_ledger": (analytics.monthly_turnover_by_ledger, sql.MONTHLY_TURNOVER_BY_LEDGER_2018),
    "ledger_correspondence": (analytics.ledger_correspondence, sql.LEDGER_FLOWS_BY_MONTH_2018),
    "fx_revaluation_month_end": (analytics.fx_revaluation_month_end, sql.MONTH_END_REVALUATION_2018),
    "average_daily_balance": (analytics.average_daily_balance, sql.AVERAGE_DAILY_BALANCE_2018),
    "negative_balance_days": (analytics.negative_balance_days, sql.NEGATIVE_BALANCE_DAYS_2018),
    "dormant_accounts": (analytics.dormant_accounts, sql.DORMANT_ACCOUNTS_2018),
    "top_accounts_by_turnover": (analytics.top_accounts_by_turnover, sql.TOP_TEN_ACCOUNTS_BY_MONTH_2018),
    "currency_position": (analytics.currency_position, sql.CURRENCY_POSITION_2018),
    "account_statement": (analytics.account_statement, sql.ACCOUNT_STATEMENT_2018),
    "daily_ledger_balances": (analytics.daily_ledger_balances, sql.DAILY_LEDGER_BALANCES_2018),
    "snapshot_reconciliation": (analytics.snapshot_reconciliation, sql.SNAPSHOTS_AGAINST_BALANCES_2018),
    "default_rate_turnover": (analytics.default_rate_turnover, sql.DEFAULT_RATE_TURNOVER_2018),
    "f101_first_order": (analytics.f101_first_order, sql.FIRST_ORDER_FORM_101_2018),
    "run_log": (analytics.run_log, sql.RUN_LOG_ROWS),
    "step_stats": (analytics.step_stats, sql.STEP_STATS),
}

# Jobs also run over the small tables with NULLs, repeated rows and repeated rate keys.
ODD = ["account_turnover", "account_balance", "account_balance_as_of", "close_year", "conform_rates",
       "duplicate_keys", "null_violations", "dimension_overlaps", "repeated_postings", "ledger_correspondence",
       "default_rate_turnover", "run_log", "rate_lookup", "average_daily_balance", "account_statement"]


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, small, name):
    job, statement = CASES[name]
    problem = diff(job(spark, small), small, statement)
    assert problem is None, problem


@pytest.mark.parametrize("name", ODD)
def test_job_matches_sql_on_odd_rows(spark, odd, name):
    job, statement = CASES[name]
    problem = diff(job(spark, odd), odd, statement)
    assert problem is None, problem
