"""Report jobs over an extract folder, built on lazily computed marts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.functions.dates import month_starts
from ledgerflow.operators import analytics, approx, audit, report
from ledgerflow.plans.marts import balances_of, close_year_into, priced_turnover_of, runs_of, turnover_of
from ledgerflow.plans.pipeline import PROCESS, YEAR_END, YEAR_START
from ledgerflow.sources.extracts import Extracts


def month_ends(start: date, end: date) -> list[date]:
    starts = month_starts(start, end)
    return [s - timedelta(days=1) for s in starts[1:]] + [
        date(end.year + (end.month == 12), end.month % 12 + 1, 1) - timedelta(days=1)]


def double_entry_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per day of the year: postings, total rouble debits and credits, and their gap."""
    x = Extracts(spark, folder)
    return analytics.double_entry_check(turnover_of(x), x.postings, YEAR_START, YEAR_END)


def monthly_turnover_by_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly rouble turnover per ledger account, rouble and foreign accounts apart."""
    x = Extracts(spark, folder)
    return analytics.monthly_turnover_by_ledger(priced_turnover_of(x, ["account_number", "currency_code"]))


def turnover_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly native and rouble turnover per currency with the range of rates applied."""
    return analytics.turnover_by_currency(priced_turnover_of(Extracts(spark, folder)))


def posting_balance_check(spark: SparkSession, folder: str) -> DataFrame:
    """For each posting, whether its two sides agree in roubles."""
    x = Extracts(spark, folder)
    return analytics.posting_balance_check(x.postings, x.accounts, x.rates)


def ledger_correspondence(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly postings and roubles moved from each debit ledger to each credit ledger."""
    x = Extracts(spark, folder)
    return analytics.ledger_correspondence(x.postings, x.accounts, x.rates, YEAR_START, YEAR_END)


def fx_revaluation_month_end(spark: SparkSession, folder: str) -> DataFrame:
    """Foreign-currency balances revalued at each month end against the carried roubles."""
    x = Extracts(spark, folder)
    ends = month_ends(YEAR_START, YEAR_END)
    bal = balances_of(x, days=ends)
    return analytics.fx_revaluation(bal, x.accounts, x.rates, YEAR_START, YEAR_END)


def revaluation_entries(spark: SparkSession, folder: str) -> DataFrame:
    """The entries to book at each month end so that foreign accounts carry their balance at that day's rate."""
    x = Extracts(spark, folder)
    bal = balances_of(x, days=month_ends(YEAR_START, YEAR_END))
    return analytics.revaluation_entries(bal, x.accounts, x.rates, YEAR_START, YEAR_END)


def average_daily_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Average end-of-day balance per account and month."""
    return analytics.average_daily_balance(runs_of(Extracts(spark, folder)), YEAR_START, YEAR_END)


def negative_balance_days(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that went below zero: days, first day and lowest balance."""
    return analytics.negative_balance_days(runs_of(Extracts(spark, folder)))


def dormant_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts valid all year that no posting of the year touched."""
    x = Extracts(spark, folder)
    return analytics.dormant_accounts(x.accounts, x.postings, YEAR_START, YEAR_END)


def top_accounts_by_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """The ten accounts with the largest rouble turnover each month."""
    return analytics.top_accounts_by_turnover(turnover_of(Extracts(spark, folder)), 10)


def currency_position(spark: SparkSession, folder: str) -> DataFrame:
    """Balances per currency and account type at each month end."""
    x = Extracts(spark, folder)
    return analytics.currency_position(balances_of(x, days=month_ends(YEAR_START, YEAR_END)), x.accounts)


def account_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Statement lines: balance before, debit, credit and balance after, per account-day with movement."""
    x = Extracts(spark, folder)
    t = turnover_of(x)
    return analytics.account_statement(runs_of(x, turnover=t), t)


def daily_ledger_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Daily closing rouble balances per ledger account and type, by currency group."""
    x = Extracts(spark, folder)
    return analytics.daily_ledger_balances(runs_of(x), x.accounts, YEAR_START, YEAR_END)


def snapshot_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """The bank's own snapshots of the year against the rolled-forward balances."""
    x = Extracts(spark, folder)
    return analytics.snapshot_reconciliation(x.snapshots, runs_of(x), YEAR_START, YEAR_END)


def default_rate_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Foreign turnover converted at the default rate of one."""
    x = Extracts(spark, folder)
    return analytics.default_rate_turnover(priced_turnover_of(x, ["currency_code"]), x.rates, YEAR_START, YEAR_END)


def f101_first_order(spark: SparkSession, folder: str) -> DataFrame:
    """The year's Form 101 reports rolled up to chapters and first-order accounts."""
    c = close_year_into(spark, folder, "first-order")
    periods = [(s, e) for s, e in zip(month_starts(YEAR_START, YEAR_END), month_ends(YEAR_START, YEAR_END))]
    return report.first_order_rollup(c.stored_report(), c.inputs.ledger, periods)


def approx_active_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: exact postings and approximately how many accounts were posted to."""
    return approx.active_accounts(Extracts(spark, folder).postings, YEAR_START, YEAR_END)


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate monthly percentiles of debit amounts."""
    return approx.amount_quantiles(Extracts(spark, folder).postings, YEAR_START, YEAR_END)


def approx_heavy_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts in at least one percent of all posting legs."""
    return approx.heavy_accounts(Extracts(spark, folder).postings)


def run_log(spark: SparkSession, folder: str) -> DataFrame:
    """One row per audited step run, from the audit events."""
    return audit.run_log(Extracts(spark, folder).audit_events)


def mart_load_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Days of the year whose turnover or balance slice has to be loaded, or loaded again."""
    runs = audit.run_log(Extracts(spark, folder).audit_events)
    steps = ["load_dm_account_turnover_f", "load_dm_account_balance_f"]
    return audit.load_gaps(runs, PROCESS, steps, YEAR_START, YEAR_END)


def step_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Runs, outcomes, rows and durations per process and step."""
    return audit.step_stats(audit.run_log(Extracts(spark, folder).audit_events))


def step_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate duration percentiles per step."""
    return audit.step_duration_quantiles(audit.run_log(Extracts(spark, folder).audit_events))
