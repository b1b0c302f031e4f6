"""Form 101: the monthly trial balance per chapter, ledger account and account type."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.codes import ASSET, LIABILITY, LOCAL_CURRENCY_CODES
from ledgerflow.functions.dates import report_period
from ledgerflow.functions.intervals import overlaps
from ledgerflow.functions.money import money, zero
from ledgerflow.functions.text import prefix_as_int
from ledgerflow.operators.lookup import latest_per_key
from ledgerflow.operators.sizing import broadcast_if_small
from ledgerflow.schemas import MEASURES

REPORT_KEY = ("from_date", "to_date", "chapter", "ledger_account", "characteristic")


def chart_in_period(ledger: DataFrame, lo: date, hi: date) -> DataFrame:
    """Chart rows in force during ``[lo, hi]``, the latest start per ledger account.

    A chart row with a NULL end date never matches here.
    """
    c = ledger.where(overlaps(F.col("start_date"), F.col("end_date"), F.lit(lo), F.lit(hi), open_when_null=False))
    return latest_per_key(c, ["ledger_account"], ["start_date", "end_date", "chapter"])


def _periods_of(on_dates: Sequence[date]) -> list[tuple[date, date, date]]:
    """``(from_date, to_date, opening_day)`` of each report date."""
    out = []
    for d in on_dates:
        lo, hi = report_period(d)
        out.append((lo, hi, lo - timedelta(days=1)))
    return out


def _period_array(periods: list[tuple[date, date, date]]) -> Column:
    return F.array(*[
        F.struct(F.lit(lo).alias("from_date"), F.lit(hi).alias("to_date"), F.lit(od).alias("opening_day"))
        for lo, hi, od in periods
    ])


def f101_reports(
    accounts: DataFrame,
    ledger: DataFrame,
    balances: DataFrame,
    turnover: DataFrame,
    on_dates: Sequence[date],
    local_codes: Sequence[str] = LOCAL_CURRENCY_CODES,
) -> DataFrame:
    """Form 101 trial balances for several report dates in one plan.

    Each report covers the month ending the day before its date.  Every
    account version, chart row and turnover row is expanded only into the
    periods it overlaps (a short list of parameters), so the marts are
    scanned once however many reports are built, and nothing is paired by a
    cross join.

    ``balances`` must hold the day before each period and each period's last
    day; ``turnover`` the periods' days.  Per period, accounts are those with
    a version overlapping it (the latest such version applies); each measure
    is a rouble sum, split into rouble accounts (``_rub``), foreign-currency
    accounts (``_val``) and both (``_total``); missing values count as zero.
    The chapter comes from the chart row of the account's five-digit prefix in
    force during the period (a NULL end never matches).
    """
    periods = _periods_of(on_dates)
    arr = _period_array(periods)

    def expand(df: DataFrame, start: str, end: str, open_when_null: bool) -> DataFrame:
        s, e = F.col(start), F.col(end)
        keep = F.filter(arr, lambda p: overlaps(s, e, p["from_date"], p["to_date"], open_when_null))
        return df.select("*", F.explode(keep).alias("_p")).select("*", "_p.from_date", "_p.to_date", "_p.opening_day").drop("_p")

    acc = expand(accounts, "data_actual_date", "data_actual_end_date", True)
    order = F.struct("data_actual_date", "data_actual_end_date", "account_number", "char_type",
                     "currency_code", "currency_rk")
    acc = acc.groupBy("from_date", "to_date", "opening_day", "account_rk").agg(
        *[F.max_by(F.col(c), order).alias(c) for c in ("account_number", "char_type", "currency_code")]
    )
    days = [d for p in periods for d in (p[2], p[1])]
    b = balances.where(F.col("on_date").isin(*days)).select("account_rk", "on_date", "balance_out_rub")
    b_in = b.select("account_rk", F.col("on_date").alias("opening_day"), F.col("balance_out_rub").alias("balance_in"))
    b_out = b.select("account_rk", F.col("on_date").alias("to_date"), F.col("balance_out_rub").alias("balance_out"))
    day = F.col("on_date")
    in_period = F.filter(arr, lambda p: day.between(p["from_date"], p["to_date"]))
    t = turnover.select("account_rk", "debet_amount_rub", "credit_amount_rub", F.explode(in_period).alias("_p"))
    turns = t.groupBy("account_rk", F.col("_p.from_date").alias("from_date")).agg(
        F.sum("debet_amount_rub").alias("turn_deb"), F.sum("credit_amount_rub").alias("turn_cre")
    )
    chart = expand(ledger, "start_date", "end_date", False)
    chart = latest_per_key(chart, ["from_date", "ledger_account"], ["start_date", "end_date", "chapter"]).select(
        "from_date", F.col("ledger_account").alias("_ledger"), "chapter"
    )
    chart = broadcast_if_small(chart)
    per_account = (
        acc.join(b_in, ["account_rk", "opening_day"], "left")
        .join(b_out, ["account_rk", "to_date"], "left")
        .join(turns, ["account_rk", "from_date"], "left")
        .withColumn("ledger_account", F.substring("account_number", 1, 5))
        .withColumn("_ledger", prefix_as_int(F.col("account_number")))
        .join(chart, ["from_date", "_ledger"], "left")
    )
    local = F.col("currency_code").isin(*local_codes)

    def measure(name: str) -> list[Column]:
        v = F.col(name)
        return [
            money(F.coalesce(F.sum(F.when(local, v).otherwise(zero())), zero())).alias(f"{name}_rub"),
            money(F.coalesce(F.sum(F.when(~local, v).otherwise(zero())), zero())).alias(f"{name}_val"),
            money(F.coalesce(F.sum(v), zero())).alias(f"{name}_total"),
        ]

    aggs = [c for m in ("balance_in", "turn_deb", "turn_cre", "balance_out") for c in measure(m)]
    out = per_account.groupBy(
        "from_date", "to_date", "chapter", "ledger_account", F.col("char_type").alias("characteristic")
    ).agg(*aggs)
    return out.select("from_date", "to_date", "chapter", "ledger_account", "characteristic", *MEASURES)


def f101(
    accounts: DataFrame,
    ledger: DataFrame,
    balances: DataFrame,
    turnover: DataFrame,
    on_date: date,
    local_codes: Sequence[str] = LOCAL_CURRENCY_CODES,
) -> DataFrame:
    """Trial balance for the month ending the day before ``on_date`` (see ``f101_reports``)."""
    return f101_reports(accounts, ledger, balances, turnover, [on_date], local_codes)


def rollforward_check(report: DataFrame) -> DataFrame:
    """Per report row, the closing total implied by opening plus signed turnover,
    and its difference from the stated closing total (NULL for other types)."""
    ch = F.col("characteristic")
    bi, td, tc = F.col("balance_in_total"), F.col("turn_deb_total"), F.col("turn_cre_total")
    expected = F.when(ch == F.lit(ASSET), money(bi + td - tc)).when(ch == F.lit(LIABILITY), money(bi - td + tc))
    return report.select(
        "from_date",
        "to_date",
        "chapter",
        "ledger_account",
        "characteristic",
        expected.alias("expected_out_total"),
        money(F.col("balance_out_total") - expected).alias("difference"),
    )


def report_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Report rows that differ between two versions of the reports.

    ``change`` is ``added``, ``removed`` or ``changed``; ``X_change`` is measure
    X after minus before, a missing row counting as zero.  Both versions are
    summed with opposite signs, so NULL chapters match each other.
    """
    def side(report: DataFrame, is_after: bool) -> DataFrame:
        return report.select(*REPORT_KEY, F.lit(is_after).alias("_after"),
                             *[(F.col(m) if is_after else -F.col(m)).alias(m) for m in MEASURES])

    changes = [f"{m}_change" for m in MEASURES]
    sums = side(before, False).unionByName(side(after, True)).groupBy(*REPORT_KEY).agg(
        F.when(F.min("_after"), "added").when(~F.max("_after"), "removed").otherwise("changed").alias("change"),
        *[money(F.sum(m)).alias(c) for m, c in zip(MEASURES, changes)],
    )
    return sums.where("change != 'changed' OR " + " OR ".join(f"{c} != 0" for c in changes))


def copy_differences(report: DataFrame, copy: DataFrame) -> DataFrame:
    """Every figure in which a copy of the report differs from it.

    One row per report line and ``measure``; a line that one side lacks is
    listed with all its measures.  NULLs in the key are equal to each other.
    """
    def figures(rows: DataFrame, in_copy: bool) -> DataFrame:
        values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES])
        return rows.select(*REPORT_KEY, F.lit(in_copy).alias("in_copy"), F.inline(values))

    sides = figures(report, False).unionByName(figures(copy, True)).groupBy(*REPORT_KEY, "measure").agg(
        F.max(F.when(~F.col("in_copy"), F.col("value"))).alias("report_value"),
        F.max(F.when(F.col("in_copy"), F.col("value"))).alias("copy_value"),
        (F.min("in_copy") != F.max("in_copy")).alias("on_both"),
    )
    return sides.where("NOT on_both OR NOT report_value <=> copy_value").drop("on_both")


def first_order_rollup(report: DataFrame, ledger: DataFrame, periods: Sequence[tuple[date, date]]) -> DataFrame:
    """Form 101 rolled up to chapter and three-digit first-order account.

    ``periods`` lists the report's ``(from_date, to_date)`` pairs.  A group's
    name is the ``ledger1_account_name`` of the chart row that the report's
    chart rule picks in that period for the smallest ledger account of the
    group whose picked row names this first-order account; NULL when none does.
    """
    picked = None
    for lo, hi in periods:
        rows = chart_in_period(ledger, lo, hi).select(
            F.lit(lo).alias("from_date"),
            F.col("ledger_account").alias("_ledger"),
            "ledger1_account",
            "ledger1_account_name",
        )
        picked = rows if picked is None else picked.unionByName(rows)
    fo = report.withColumn("first_order", F.substring("ledger_account", 1, 3))
    sums = fo.groupBy("from_date", "to_date", "chapter", "first_order").agg(
        *[money(F.sum(m)).alias(m) for m in MEASURES]
    )
    keys = fo.select("from_date", "to_date", "chapter", "first_order", "ledger_account").distinct()
    keys = keys.withColumn("_ledger", prefix_as_int(F.col("ledger_account")))
    named = (
        keys.join(broadcast_if_small(picked), ["from_date", "_ledger"], "inner")
        .where(F.col("ledger1_account") == prefix_as_int(F.col("first_order"), 3))
        .groupBy("from_date", "to_date", "chapter", "first_order")
        .agg(F.min_by("ledger1_account_name", F.col("ledger_account")).alias("first_order_name"))
    )
    cond = [
        sums["from_date"] == named["from_date"],
        sums["chapter"].eqNullSafe(named["chapter"]),
        sums["first_order"].eqNullSafe(named["first_order"]),
    ]
    out = sums.join(named, cond, "left")
    return out.select(
        sums["from_date"], sums["to_date"], sums["chapter"], sums["first_order"], named["first_order_name"],
        *[sums[m] for m in MEASURES],
    )
