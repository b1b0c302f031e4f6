"""Data-check jobs over an extract folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerflow import schemas
from ledgerflow.operators import checks, conform, report
from ledgerflow.plans.marts import close_year_into
from ledgerflow.plans.pipeline import OPENING_DAY, YEAR_END, YEAR_START
from ledgerflow.sources.extracts import Extracts

# Keyed deliveries and their keys, in the order the key text lists them.
DELIVERY_KEYS = {
    "ft_balance_f": ("on_date", "account_rk"),
    "md_account_d": ("data_actual_date", "account_rk"),
    "md_account_d_delta": ("data_actual_date", "account_rk"),
    "md_currency_d": ("currency_rk", "data_actual_date"),
    "md_exchange_rate_d": ("data_actual_date", "currency_rk"),
    "md_ledger_account_s": ("ledger_account", "start_date"),
}


def null_violations(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of every required column of the six typed tables, with
    unparseable values counted as NULL."""
    x = Extracts(spark, folder)
    tables = {
        name: (typer(x.raw(name), strict=False), schemas.TYPED[name].required)
        for name, typer in conform.TYPERS.items()
    }
    return checks.null_counts(tables)


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Key values carried by more than one row in each keyed delivery."""
    x = Extracts(spark, folder)
    out = None
    for name, keys in DELIVERY_KEYS.items():
        typer = conform.TYPERS["md_account_d" if name == "md_account_d_delta" else name]
        rows = checks.repeated_keys(name, typer(x.raw(name), strict=False), keys)
        out = rows if out is None else out.unionByName(rows)
    return out


def dimension_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Overlapping versions of one account, currency, rate or ledger account."""
    x = Extracts(spark, folder)
    parts = [
        checks.overlapping_versions("md_account_d", x.accounts, "account_rk", "data_actual_date", "data_actual_end_date"),
        checks.overlapping_versions("md_currency_d", x.currencies, "currency_rk", "data_actual_date",
                                    "data_actual_end_date"),
        checks.overlapping_versions("md_exchange_rate_d", x.rates, "currency_rk", "data_actual_date",
                                    "data_actual_end_date"),
        checks.overlapping_versions("md_ledger_account_s", x.ledger, "ledger_account", "start_date", "end_date"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def invalid_account_types(spark: SparkSession, folder: str) -> DataFrame:
    """Account versions typed neither Cyrillic asset nor Cyrillic liability."""
    return checks.invalid_account_types(Extracts(spark, folder).accounts)


def rate_gaps(spark: SparkSession, folder: str, start: date = YEAR_START, end: date = YEAR_END) -> DataFrame:
    """Runs of days on which a currency with rates has no valid rate."""
    return checks.rate_gaps(Extracts(spark, folder).rates, start, end)


def missing_opening_balances(spark: SparkSession, folder: str, on_date: date = OPENING_DAY) -> DataFrame:
    """Accounts open on the opening day without a usable opening snapshot."""
    x = Extracts(spark, folder)
    return checks.missing_opening_balances(x.accounts, x.snapshots, on_date)


def unknown_posting_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts posted to on days without a valid account version."""
    x = Extracts(spark, folder)
    return checks.unknown_posting_accounts(x.postings, x.accounts)


def repeated_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Postings delivered more than once, with their number of copies."""
    return checks.repeated_postings(Extracts(spark, folder).postings)


def f101_rollforward_check(spark: SparkSession, folder: str) -> DataFrame:
    """Opening plus signed turnover against closing, per stored report row of the year."""
    c = close_year_into(spark, folder, "rollforward-check")
    return report.rollforward_check(c.stored_report())
