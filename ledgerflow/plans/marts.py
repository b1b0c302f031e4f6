"""Mart jobs over an extract folder: turnover, balances, lookups and Form 101.

Jobs whose purpose is to maintain a mart write it (slice by slice, audited)
into a new warehouse under the shared folder and return the stored rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.dates import days_between, month_starts, report_period
from ledgerflow.functions.intervals import overlaps
from ledgerflow.functions.text import prefix_as_int
from ledgerflow.operators import lookup, marts, report
from ledgerflow.plans.pipeline import BALANCES, OPENING_DAY, PROCESS, YEAR_END, YEAR_START, Close
from ledgerflow.sources.extracts import Extracts
from ledgerflow.operators.sizing import broadcast_if_small


# -- lazily computed marts (no writes), shared by the analytic jobs ---------

def turnover_of(x: Extracts, start: date = YEAR_START, end: date = YEAR_END) -> DataFrame:
    return marts.account_turnover(x.postings, x.accounts, x.rates, start, end)


def priced_turnover_of(x: Extracts, columns: Sequence[str] = ()) -> DataFrame:
    """The year's turnover with the rate applied and ``columns`` of the account version of the day."""
    native = marts.native_turnover(x.postings, YEAR_START, YEAR_END)
    return marts.priced_turnover(native, x.accounts, x.rates, YEAR_START, YEAR_END, columns)


def opening_of(x: Extracts, on_date: date = OPENING_DAY) -> DataFrame:
    return marts.opening_balance(x.snapshots, x.rates, on_date)


def balances_of(x: Extracts, start: date = YEAR_START, end: date = YEAR_END, days=None,
                turnover: DataFrame | None = None) -> DataFrame:
    """Balance mart rows of ``[start, end]`` seeded by the opening snapshot of ``start - 1``."""
    t = turnover if turnover is not None else turnover_of(x, start, end)
    return marts.account_balance(x.accounts, opening_of(x, start - timedelta(days=1)), t, start, end, days)


def runs_of(x: Extracts, start: date = YEAR_START, end: date = YEAR_END,
            turnover: DataFrame | None = None) -> DataFrame:
    """Balance runs of ``[start, end]`` seeded by the opening snapshot of ``start - 1``."""
    t = turnover if turnover is not None else turnover_of(x, start, end)
    return marts.balance_runs(marts.account_types(x.accounts), opening_of(x, start - timedelta(days=1)), t,
                              start, end)


# -- jobs ----------------------------------------------------------------------

def account_turnover(spark: SparkSession, folder: str, start: date = YEAR_START, end: date = YEAR_END) -> DataFrame:
    """Daily turnover per account, written to the turnover mart one slice per day."""
    c = Close.fresh(spark, folder, "turnover")
    c.turnover(start, end)
    return c.stored_turnover(start, end)


def account_turnover_day(spark: SparkSession, folder: str, day: date = date(2018, 3, 15)) -> DataFrame:
    """Rebuild one day of the turnover mart, replacing that day's slice only."""
    c = Close.fresh(spark, folder, "turnover-day")
    c.turnover(day, day)
    return c.stored_turnover(day, day)


def opening_balance(spark: SparkSession, folder: str, on_date: date = OPENING_DAY) -> DataFrame:
    """The opening slice of the balance mart from the snapshots of ``on_date``."""
    c = Close.fresh(spark, folder, "opening")
    c.opening(on_date)
    return c.stored_balances(on_date, on_date)


def account_balance(spark: SparkSession, folder: str, start: date = YEAR_START, end: date = YEAR_END) -> DataFrame:
    """Daily balances of every account, written to the balance mart with its opening slice."""
    c = Close.fresh(spark, folder, "balance")
    c.opening(start - timedelta(days=1))
    c.turnover(start, end)
    c.balances(start, end)
    return c.stored_balances(start, end)


def account_balance_resume(spark: SparkSession, folder: str, start: date = YEAR_START, end: date = YEAR_END,
                           stop_after: date = date(2018, 6, 30)) -> DataFrame:
    """Balances computed in two runs; the second is seeded from the stored slice
    that the first one wrote last."""
    first = Close.fresh(spark, folder, "balance-resume")
    first.opening(start - timedelta(days=1))
    first.turnover(start, end)
    first.balances(start, stop_after)
    # A new run over the same warehouse: its only state is what is stored.
    second = Close(Extracts(spark, folder), first.w)
    second.balances(stop_after + timedelta(days=1), end)
    return second.stored_balances(start, end)


def account_balance_as_of(spark: SparkSession, folder: str, start: date = YEAR_START,
                          end: date = YEAR_END) -> DataFrame:
    """Daily balances on days with a valid account version, signed by that day's version."""
    x = Extracts(spark, folder)
    return marts.account_balance_as_of(x.accounts, opening_of(x, start - timedelta(days=1)),
                                       turnover_of(x, start, end), start, end)


def balance_day_loop(spark: SparkSession, folder: str, start: date = YEAR_START,
                     end: date = date(2018, 1, 31), stop_after: date | None = None,
                     close: Close | None = None) -> DataFrame:
    """Balances written one day at a time, each day from the stored slice of the
    day before, as an operator would run a daily batch.

    Resumes after the last day already stored in the period, so a restart
    after day k continues with day k + 1.
    """
    c = close or Close.fresh(spark, folder, "balance-day-loop")
    if close is None:
        c.opening(start - timedelta(days=1))
        c.turnover(start, end)
    done = c.stored_balances(start, end).agg(F.max("on_date")).first()[0]
    day = start if done is None else done + timedelta(days=1)
    while day <= end and (stop_after is None or day <= stop_after):
        c.balances(day, day)
        day += timedelta(days=1)
    return c.stored_balances(start, end)


def f101(spark: SparkSession, folder: str, on_date: date = date(2018, 2, 1)) -> DataFrame:
    """Form 101 for the month before ``on_date``, written as the period's report slice.

    The balances it needs (the day before the period and its last day) are
    computed as running sums up to those two days only.
    """
    c = Close.fresh(spark, folder, "f101")
    x = c.inputs
    lo, hi = report_period(on_date)
    opening_day = lo - timedelta(days=1)
    year_start = YEAR_START if lo >= YEAR_START else lo
    t = turnover_of(x, year_start, hi)
    days = [d for d in (opening_day, hi) if d >= year_start]
    bal = marts.account_balance(x.accounts, opening_of(x, year_start - timedelta(days=1)), t, year_start, hi, days)
    if opening_day < year_start:
        bal = bal.unionByName(opening_of(x, opening_day))
    rows = report.f101(x.accounts, x.ledger, bal, t, on_date)
    c.audit.audited("ds_to_dm", "dm.fill_f101_round_f",
                    lambda: c.w.replace_slices(rows, "dm.dm_f101_round_f", [(lo, hi)]),
                    {"on_date": on_date, "from_date": lo, "to_date": hi, "balance_date": opening_day})
    return c.stored_report([(lo, hi)])


def f101_as_of(spark: SparkSession, folder: str, start: date = YEAR_START, end: date = YEAR_END) -> DataFrame:
    """Form 101 for every month from balances that exist only on days with a valid
    account version, so that renumbered or closed accounts report what they held."""
    x = Extracts(spark, folder)
    opening, turnover = opening_of(x, start - timedelta(days=1)), turnover_of(x, start, end)
    on_dates = [*month_starts(start, end)[1:], end + timedelta(days=1)]
    month_ends = [day - timedelta(days=1) for day in on_dates]
    balances = marts.account_balance_as_of(x.accounts, opening, turnover, start, end, month_ends)
    return report.f101_reports(x.accounts, x.ledger, opening.unionByName(balances), turnover, on_dates)


def close_period(spark: SparkSession, folder: str, start: date = YEAR_START,
                 end: date = date(2018, 1, 31)) -> DataFrame:
    """Close one period: opening, turnover, balances and report, each written to its mart."""
    c = Close.fresh(spark, folder, "close-period")
    c.close_period(start, end)
    return c.stored_report([report_period(end + timedelta(days=1))])


def stop_balances(c: Close, start: date, end: date, stop_after: date) -> None:
    """Run the balance step until ``stop_after`` and break off, as a lost job would.

    The audit log keeps the step as failed; its first slices are stored."""

    def write_in_part() -> None:
        c.w.replace_days(c.balance_runs(start, stop_after), BALANCES, start, stop_after)
        raise InterruptedError(f"stopped after {stop_after}")

    try:
        c.audit.audited(PROCESS, "load_dm_account_balance_f", write_in_part, {"start_date": start, "end_date": end})
    except InterruptedError:
        pass


def close_period_rerun(spark: SparkSession, folder: str, start: date = YEAR_START,
                       end: date = date(2018, 1, 31), stop_after: date = date(2018, 1, 15)) -> DataFrame:
    """A close that breaks off while it writes balances, then runs again from the start."""
    return rerun_close(spark, folder, start, end, stop_after).stored_report([report_period(end + timedelta(days=1))])


def rerun_close(spark: SparkSession, folder: str, start: date, end: date, stop_after: date) -> Close:
    """The stopped and repeated close of a period, with its marts and audit log."""
    c = Close.fresh(spark, folder, "close-rerun")
    c.opening(start - timedelta(days=1))
    c.turnover(start, end)
    stop_balances(c, start, end, stop_after)
    rerun = Close(Extracts(spark, folder), c.w)
    rerun.close_period(start, end)
    return rerun


def close_year_into(spark: SparkSession, folder: str, purpose: str = "close-year",
                    start: date = YEAR_START, end: date = YEAR_END) -> Close:
    """Marts for the whole year, then one Form 101 report per month, in a new warehouse."""
    c = Close.fresh(spark, folder, purpose)
    c.opening(start - timedelta(days=1))
    c.turnover(start, end)
    c.balances(start, end)
    c.reports_by_month(start, end)
    return c


def close_year(spark: SparkSession, folder: str, start: date = YEAR_START, end: date = YEAR_END) -> DataFrame:
    """Marts for the whole year, then one Form 101 report per month."""
    c = close_year_into(spark, folder, "close-year", start, end)
    return c.stored_report()


def account_balance_runs(spark: SparkSession, folder: str, start: date = YEAR_START,
                         end: date = YEAR_END) -> DataFrame:
    """The year's balances as runs of unchanged balance per account: the balance
    mart in a form whose size follows the movements, not accounts times days."""
    return runs_of(Extracts(spark, folder), start, end)


def period_turnover(spark: SparkSession, folder: str, start: date = date(2018, 4, 1),
                    end: date = date(2018, 6, 30)) -> DataFrame:
    """Rouble debit and credit totals per account over a period (default: Q2 2018)."""
    x = Extracts(spark, folder)
    return marts.period_turnover(turnover_of(x, start, end), start, end)


def rate_lookup(spark: SparkSession, folder: str, start: date = YEAR_START, end: date = YEAR_END) -> DataFrame:
    """The rate in force for every known currency on every day, or NULL."""
    x = Extracts(spark, folder)
    ccy = x.currencies.select("currency_rk").distinct()
    grid = ccy.select("currency_rk", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("on_date"))
    cal = lookup.rate_calendar(x.rates, start, end)
    return grid.join(cal, ["currency_rk", "on_date"], "left").select("currency_rk", "on_date", "reduced_cource")


def account_on_date(spark: SparkSession, folder: str, start: date = YEAR_START, end: date = YEAR_END) -> DataFrame:
    """For each account and day it is posted to, the account version in force."""
    x = Extracts(spark, folder)
    keys = marts.posting_legs(x.postings, start, end).select("account_rk", "on_date").distinct()
    v = lookup.account_version_on(keys, x.accounts)
    return v.select("account_rk", "on_date", "account_number", "char_type", "currency_rk", "currency_code")


def account_history(spark: SparkSession, folder: str) -> DataFrame:
    """Account versions as one history per account without overlaps."""
    return lookup.account_history(Extracts(spark, folder).accounts)


def ledger_lookup(spark: SparkSession, folder: str, start: date = YEAR_START, end: date = YEAR_END) -> DataFrame:
    """Per month, each five-character account-number prefix in use with its chart chapter and name."""
    x = Extracts(spark, folder)
    months = month_starts(start, end)
    acc = x.accounts.where(overlaps(F.col("data_actual_date"), F.col("data_actual_end_date"),
                                    F.lit(months[0]), F.lit(end)))
    per_month = acc.select(
        F.substring("account_number", 1, 5).alias("ledger_account"),
        F.explode(F.filter(
            F.array(*[F.lit(m) for m in months]),
            lambda m: (F.col("data_actual_date") <= F.last_day(m)) & (F.col("data_actual_end_date") >= m),
        )).alias("month_start"),
    ).distinct()
    per_month = per_month.withColumn("_ledger", prefix_as_int(F.col("ledger_account")))
    charts = None
    for m in months:
        rows = report.chart_in_period(x.ledger, m, _month_end(m)).select(
            F.lit(m).alias("month_start"), F.col("ledger_account").alias("_ledger"), "chapter", "ledger_account_name"
        )
        charts = rows if charts is None else charts.unionByName(rows)
    out = per_month.join(broadcast_if_small(charts), ["month_start", "_ledger"], "left")
    return out.select("month_start", "ledger_account", "chapter", "ledger_account_name")


def _month_end(m: date) -> date:
    nxt = date(m.year + (m.month == 12), m.month % 12 + 1, 1)
    return nxt - timedelta(days=1)
