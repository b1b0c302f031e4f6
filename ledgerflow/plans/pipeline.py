"""The mart steps of a period close, each one audited slice replacement.

``Close`` runs the steps against a warehouse: the opening slice of the
balance mart, the daily turnover slices, the daily balance slices (seeded from
the stored slice of the day before) and the Form 101 report.  Every step
replaces exactly its own slices, so rerunning a step, or a whole close after a
stop, leaves the marts as one uninterrupted run would.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.functions.dates import add_months, days_between, report_period
from ledgerflow.operators import marts, report
from ledgerflow.session import new_work_folder
from ledgerflow.sources.audit_log import AuditLog
from ledgerflow.sources.extracts import Extracts
from ledgerflow.sources.warehouse import Warehouse

TURNOVER = "dm.dm_account_turnover_f"
BALANCES = "dm.dm_account_balance_f"
REPORT = "dm.dm_f101_round_f"
PROCESS = "ds_to_dm"

YEAR_START, YEAR_END = date(2018, 1, 1), date(2018, 12, 31)
OPENING_DAY = date(2017, 12, 31)


class StoredInputs:
    """Typed inputs read from the warehouse's ``ds`` layer."""

    def __init__(self, warehouse: Warehouse):
        self.w = warehouse

    @property
    def postings(self) -> DataFrame:
        return self.w.read("ds.ft_posting_f")

    def postings_of(self, start: date, end: date) -> DataFrame:
        """The postings of ``[start, end]``, read without those of other months."""
        return self.w.read_period("ds.ft_posting_f", start, end)

    @property
    def snapshots(self) -> DataFrame:
        return self.w.read("ds.ft_balance_f")

    @property
    def accounts(self) -> DataFrame:
        return self.w.read("ds.md_account_d")

    @property
    def rates(self) -> DataFrame:
        return self.w.read("ds.md_exchange_rate_d")

    @property
    def ledger(self) -> DataFrame:
        return self.w.read("ds.md_ledger_account_s")


class Close:
    """Mart steps over ``inputs`` (typed tables) writing into ``warehouse``."""

    def __init__(self, inputs, warehouse: Warehouse):
        self.inputs, self.w = inputs, warehouse
        self.audit = AuditLog(warehouse)

    @classmethod
    def fresh(cls, spark: SparkSession, folder: str, purpose: str) -> Close:
        """A close over an extract folder into a new, empty warehouse."""
        return cls(Extracts(spark, folder), Warehouse(spark, new_work_folder(spark, purpose)))

    def opening(self, on_date: date = OPENING_DAY) -> int:
        rows = marts.opening_balance(self.inputs.snapshots, self.inputs.rates, on_date)
        return self.audit.audited(
            PROCESS, "init_dm_account_balance_f",
            lambda: self.w.replace_slices(rows, BALANCES, [on_date]), {"init_date": on_date},
        )

    def turnover(self, start: date, end: date) -> int:
        rows = marts.account_turnover(self.inputs.postings_of(start, end), self.inputs.accounts, self.inputs.rates, start, end)
        return self.audit.audited(
            PROCESS, "load_dm_account_turnover_f",
            lambda: self.w.replace_slices(rows, TURNOVER, days_between(start, end)),
            {"start_date": start, "end_date": end},
        )

    def balance_runs(self, start: date, end: date) -> DataFrame:
        """Runs of unchanged balances of ``[start, end]`` rolled forward from the stored slice of
        the day before, with the stored turnover slices.

        The seed is read straight from its own slice folder: writing the rows
        replaces only the slices of ``[start, end]``, never the seed's day.
        """
        seed = self.w.read_slices(BALANCES, [start - timedelta(days=1)])
        turnover = self.w.read_slices(TURNOVER, days_between(start, end))
        return marts.account_balance_runs(self.inputs.accounts, seed, turnover, start, end)

    def balances(self, start: date, end: date) -> int:
        """Replace the balance slices of ``[start, end]``."""
        runs = self.balance_runs(start, end)
        return self.audit.audited(
            PROCESS, "load_dm_account_balance_f",
            lambda: self.w.replace_days(runs, BALANCES, start, end),
            {"start_date": start, "end_date": end},
        )

    def report(self, on_date: date) -> int:
        """The Form 101 report for ``on_date``, replacing its period's slice."""
        return self.reports([on_date])[0][1]

    def close_period(self, start: date, end: date) -> None:
        """Opening slice, daily turnover, daily balances, then the report for ``end + 1``."""
        self.opening(start - timedelta(days=1))
        self.turnover(start, end)
        self.balances(start, end)
        self.report(end + timedelta(days=1))

    def reports(self, on_dates: list[date]) -> list[tuple[tuple[date, date], int]]:
        """Reports for several dates written by one Spark job, each replacing its
        own period slice and recorded as its own audit run.

        The job reads only the mart slices the periods need, each once.
        """
        periods = [report_period(d) for d in on_dates]
        days = sorted({d for lo, hi in periods for d in days_between(lo, hi)})
        ends = sorted({d for lo, hi in periods for d in (lo - timedelta(days=1), hi)})
        balances = self.w.read_slices(BALANCES, ends)
        turnover = self.w.read_slices(TURNOVER, days)
        rows = report.f101_reports(self.inputs.accounts, self.inputs.ledger, balances, turnover, on_dates)
        runs = [
            self.audit.start(PROCESS, "dm.fill_f101_round_f",
                             {"on_date": d, "from_date": lo, "to_date": hi, "balance_date": lo - timedelta(days=1)})
            for d, (lo, hi) in zip(on_dates, periods)
        ]
        try:
            counts = self.w.replace_slices(rows, REPORT, periods, per_slice=True)
        except Exception as exc:
            for run in runs:
                self.audit.failed(run, exc)
            raise
        for run, period in zip(runs, periods):
            self.audit.succeeded(run, counts[period])
        return [(p, counts[p]) for p in periods]

    def reports_by_month(self, start: date, end: date) -> list[tuple[date, date]]:
        """One report per month whose report date falls in ``(start, end + 1]``."""
        on_dates = []
        on = add_months(date(start.year, start.month, 1), 1)
        while on <= end + timedelta(days=1):
            on_dates.append(on)
            on = add_months(on, 1)
        return [p for p, _ in self.reports(on_dates)]

    def stored_report(self, periods: list[tuple[date, date]] | None = None) -> DataFrame:
        return self.w.read_slices(REPORT, periods) if periods else self.w.read(REPORT)

    def stored_balances(self, start: date, end: date) -> DataFrame:
        return self.w.read_slices(BALANCES, days_between(start, end))

    def stored_turnover(self, start: date, end: date) -> DataFrame:
        return self.w.read_slices(TURNOVER, days_between(start, end))
