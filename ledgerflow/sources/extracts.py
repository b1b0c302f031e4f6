"""Source extracts: one Parquet file per raw table in a folder.

An extract folder holds the six ledger tables as delivered (text columns,
64-bit ids), plus the next account delivery and the audit events.
"""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import conform


def read_extract(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Extracts:
    """Typed views of an extract folder, typed exactly as the loads type them.

    Typing is strict: a value that does not parse raises when a job reads the
    column, as the load would fail on it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def raw(self, name: str) -> DataFrame:
        return read_extract(self.spark, self.folder, name)

    @cached_property
    def postings(self) -> DataFrame:
        return conform.type_postings(self.raw("ft_posting_f"))

    def postings_of(self, start: date, end: date) -> DataFrame:
        return self.postings.where(F.col("oper_date").between(F.lit(start), F.lit(end)))

    @cached_property
    def snapshots(self) -> DataFrame:
        return conform.type_balances(self.raw("ft_balance_f"))

    @cached_property
    def accounts(self) -> DataFrame:
        return conform.type_accounts(self.raw("md_account_d"))

    @cached_property
    def account_delta(self) -> DataFrame:
        return conform.type_accounts(self.raw("md_account_d_delta"))

    @cached_property
    def currencies(self) -> DataFrame:
        return conform.type_currencies(self.raw("md_currency_d"))

    @cached_property
    def rates(self) -> DataFrame:
        """Rates after de-duplication, one row per start day and currency."""
        return conform.conform_rates(self.raw("md_exchange_rate_d"))

    @cached_property
    def ledger(self) -> DataFrame:
        return conform.type_ledger(self.raw("md_ledger_account_s"))

    @cached_property
    def audit_events(self) -> DataFrame:
        return self.raw("etl_log_event")
