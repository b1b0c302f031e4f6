"""The ledger marts: daily turnover, opening balances and rolled-forward balances.

The original daily procedures become single declarative plans:

* turnover reads the postings once, unpivots each posting into its debit leg
  and its credit leg, and aggregates by day and account (partial aggregation
  absorbs hot accounts before the shuffle); only then does it convert to
  roubles, so conversion rounds daily sums, not postings;
* the day-by-day balance loop becomes one running sum per account over a
  window ordered by day, so the number of Spark jobs does not grow with the
  number of days.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.codes import ASSET, LIABILITY
from ledgerflow.functions.money import MONEY, convert, money, zero
from ledgerflow.operators.lookup import account_version_on, latest_account_version, with_rate



def posting_legs(postings: DataFrame, start: date | None = None, end: date | None = None) -> DataFrame:
    """``(on_date, account_rk, debit, credit)``: one row per side of each posting
    dated in ``[start, end]`` (all dates when no bounds are given).  Repeats
    stay; an account on both sides of a posting gets both legs."""
    p = postings if start is None else postings.where(F.col("oper_date").between(F.lit(start), F.lit(end)))
    legs = F.array(
        F.struct(
            F.col("debet_account_rk").alias("account_rk"),
            F.col("debet_amount").alias("debit"),
            F.lit(None).cast(MONEY).alias("credit"),
        ),
        F.struct(
            F.col("credit_account_rk").alias("account_rk"),
            F.lit(None).cast(MONEY).alias("debit"),
            F.col("credit_amount").alias("credit"),
        ),
    )
    return p.select(F.col("oper_date").alias("on_date"), F.inline(legs))


def native_turnover(postings: DataFrame, start: date, end: date) -> DataFrame:
    """Daily debit and credit sums per account in the account's own currency."""
    return (
        posting_legs(postings, start, end)
        .groupBy("on_date", "account_rk")
        .agg(F.sum("credit").alias("credit_sum"), F.sum("debit").alias("debit_sum"))
        .select(
            "on_date",
            "account_rk",
            money(F.coalesce(F.col("credit_sum"), zero())).alias("credit_amount"),
            money(F.coalesce(F.col("debit_sum"), zero())).alias("debet_amount"),
        )
    )


def convert_turnover(native: DataFrame, accounts: DataFrame, rates: DataFrame, start: date, end: date) -> DataFrame:
    """Add rouble columns to daily native sums (see ``priced_turnover``)."""
    return priced_turnover(native, accounts, rates, start, end).drop("currency_rk", "rate")


def priced_turnover(native: DataFrame, accounts: DataFrame, rates: DataFrame, start: date, end: date,
                    columns: Sequence[str] = ()) -> DataFrame:
    """Daily native sums with their rouble values, the ``rate`` applied, and
    ``currency_rk`` and ``columns`` of the account version valid on the day.

    The rate is that of the version's currency, 1 without a version, without a
    valid rate, or with a NULL rate.  Reports that group turnover by account
    attributes read them here instead of looking the version up again.
    """
    with_ccy = account_version_on(native, accounts, ["currency_rk", *columns])
    r = with_rate(with_ccy, rates, start, end)
    return r.select(
        "on_date",
        "account_rk",
        "credit_amount",
        convert(F.col("credit_amount"), F.col("rate")).alias("credit_amount_rub"),
        "debet_amount",
        convert(F.col("debet_amount"), F.col("rate")).alias("debet_amount_rub"),
        "currency_rk",
        "rate",
        *columns,
    )


def account_turnover(postings: DataFrame, accounts: DataFrame, rates: DataFrame, start: date, end: date) -> DataFrame:
    """Daily turnover mart for ``[start, end]``: one row per day and account posted to."""
    return convert_turnover(native_turnover(postings, start, end), accounts, rates, start, end)


def opening_balance(snapshots: DataFrame, rates: DataFrame, on_date: date) -> DataFrame:
    """Opening slice of the balance mart from the snapshots dated ``on_date``.

    The rouble value uses the snapshot's own currency, at the rate valid that
    day (1 when none); unknown accounts and NULL balances are kept.
    """
    snap = snapshots.where(F.col("on_date") == F.lit(on_date)).select(
        "on_date", "account_rk", "currency_rk", "balance_out"
    )
    r = with_rate(snap, rates, on_date, on_date)
    return r.select(
        "on_date",
        "account_rk",
        "balance_out",
        convert(F.col("balance_out"), F.col("rate")).alias("balance_out_rub"),
    )


def account_types(accounts: DataFrame) -> DataFrame:
    """``(account_rk, char_type)`` from each account's latest version."""
    return latest_account_version(accounts, ["char_type"])


def _signed(char_type: Column, base: Column, movement: Column) -> Column:
    """Balance from a seed and a cumulative debit-minus-credit movement."""
    m = F.coalesce(movement, zero())
    return F.when(char_type == F.lit(ASSET), money(base + m, "balance")).when(
        char_type == F.lit(LIABILITY), money(base - m, "balance")
    )


def roll_forward(
    types: DataFrame,
    seed: DataFrame | None,
    turnover: DataFrame,
    start: date,
    end: date,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """End-of-day balances of every account in ``types`` from ``start`` to ``end``.

    ``balance(d) = S + sum(debit - credit, start..d)`` for assets, ``S -`` that
    sum for liabilities, NULL for any other type; ``S`` is the seed's balance
    (0 when absent or NULL).  The rouble column rolls forward the rouble
    turnover separately and is never revalued.

    The running sum goes over the movements only (see ``balance_runs``); the
    days are laid out last, from runs of unchanged balance, so the rows of
    accounts times days are neither sorted nor shuffled here.  ``days`` restricts
    the output to some days (month ends, report dates).
    """
    return on_days(_runs(types, seed, turnover, start, end), days)


def on_days(runs: DataFrame, days: Sequence[date] | None = None) -> DataFrame:
    """The balance mart's rows for runs of balances: one per day of each run, or per listed day in it."""
    of_run = F.sequence("from_date", "to_date") if days is None else F.filter(
        F.array(*[F.lit(d) for d in sorted(set(days))]), lambda d: d.between(F.col("from_date"), F.col("to_date")))
    return runs.select(F.explode(of_run).alias("on_date"), "account_rk", "balance_out", "balance_out_rub")


def balance_runs(
    types: DataFrame,
    seed: DataFrame | None,
    turnover: DataFrame,
    start: date,
    end: date,
) -> DataFrame:
    """Balances as runs: ``(account_rk, from_date, to_date, balance_in,
    balance_out, balance_out_rub, moved)``, one row per account and maximal
    run of days of ``[start, end]`` between its movement days; ``balance_in``
    is the balance at the end of the day before the run.

    A run starts on ``start`` and on every day with a turnover row; the
    balance holds until the day before the next run.  ``moved`` tells whether
    the run starts with a movement.  Expanding every run to its days gives the
    daily balance mart exactly, but the runs number accounts plus turnover
    rows, not accounts times days, so reports built on them cost what the
    movements cost.
    """
    return _runs(types, seed, turnover, start, end).where("account_rk IS NOT NULL")


def _runs(types: DataFrame, seed: DataFrame | None, turnover: DataFrame, start: date, end: date) -> DataFrame:
    marker = _seeded(types, seed).select(
        "account_rk", F.lit(start).alias("on_date"), F.lit(0).alias("kind"), zero().alias("delta"),
        zero().alias("delta_rub"), F.struct("char_type", "s", "s_rub").alias("base"))
    moves = turnover.where(F.col("on_date").between(F.lit(start), F.lit(end))).select(
        "account_rk",
        "on_date",
        F.lit(1).alias("kind"),
        (F.col("debet_amount") - F.col("credit_amount")).alias("delta"),
        (F.col("debet_amount_rub") - F.col("credit_amount_rub")).alias("delta_rub"),
    )
    by_day = Window.partitionBy("account_rk").orderBy("on_date", "kind")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # An account's marker comes first and carries its type and seed; accounts that only move have none.
    rolled = marker.unionByName(moves, allowMissingColumns=True).select(
        "account_rk", "on_date", "kind", "delta",
        F.first("base").over(so_far).alias("base"),
        F.sum("delta").over(so_far).alias("cum"),
        F.sum("delta_rub").over(so_far).alias("cum_rub"),
        F.lead("on_date").over(by_day).alias("next_day"),
    )
    # A run starts at each distinct day: a movement on the first day absorbs the
    # start marker; the run ends the day before the next run starts.
    runs = rolled.where("base IS NOT NULL AND (next_day IS NULL OR next_day != on_date)")
    char_type, s, s_rub = (F.col(f"base.{c}") for c in ("char_type", "s", "s_rub"))
    return runs.select(
        "account_rk",
        F.col("on_date").alias("from_date"),
        F.coalesce(F.date_sub("next_day", 1), F.lit(end)).alias("to_date"),
        _signed(char_type, s, F.col("cum") - F.col("delta")).alias("balance_in"),
        _signed(char_type, s, F.col("cum")).alias("balance_out"),
        _signed(char_type, s_rub, F.col("cum_rub")).alias("balance_out_rub"),
        (F.col("kind") == 1).alias("moved"),
    )


def _seeded(types: DataFrame, seed: DataFrame | None) -> DataFrame:
    """``(account_rk, char_type, s, s_rub)``: each account with its seed balance (0 when absent or NULL)."""
    if seed is None:
        return types.select("account_rk", "char_type", zero().alias("s"), zero().alias("s_rub"))
    sd = seed.select("account_rk", F.col("balance_out").alias("_b"), F.col("balance_out_rub").alias("_br"))
    return types.join(sd, "account_rk", "left").select(
        "account_rk",
        "char_type",
        F.coalesce(F.col("_b"), zero()).alias("s"),
        F.coalesce(F.col("_br"), zero()).alias("s_rub"),
    )


def account_balance(
    accounts: DataFrame,
    seed: DataFrame | None,
    turnover: DataFrame,
    start: date,
    end: date,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Balance mart: every account of the feed on every day of ``[start, end]``,
    whatever its validity, typed by its latest version."""
    return roll_forward(account_types(accounts), seed, turnover, start, end, days)


def account_balance_runs(accounts: DataFrame, seed: DataFrame | None, turnover: DataFrame, start: date,
                         end: date) -> DataFrame:
    """The rows of ``account_balance`` as runs of days on which the balance stays the same."""
    return _runs(account_types(accounts), seed, turnover, start, end)


def account_balance_as_of(accounts: DataFrame, seed: DataFrame | None, turnover: DataFrame, start: date, end: date,
                          days: Sequence[date] | None = None) -> DataFrame:
    """Balances that respect account validity, on every day or on ``days`` only.

    Rows exist only on days with a valid version; each day's sign comes from
    the version in force that day (latest start).  Turnover on days without a
    valid version is ignored and the balance carries over such gaps.  Once a
    day's type is neither asset nor liability the balance stays NULL.

    Spans of days with one version in force and turnover rows are put in the
    order of their days per account; the days are laid out at the end.
    """
    spans = _version_spans(accounts, start, end).select(
        "account_rk", "on_date", F.lit(0).alias("kind"), F.struct("until", "char_type").alias("span"))
    moves = turnover.where(F.col("on_date").between(F.lit(start), F.lit(end))).select(
        "account_rk", "on_date", F.lit(1).alias("kind"),
        (F.col("debet_amount") - F.col("credit_amount")).alias("delta"),
        (F.col("debet_amount_rub") - F.col("credit_amount_rub")).alias("delta_rub"),
    )
    by_day = Window.partitionBy("account_rk").orderBy("on_date", "kind")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    typed = spans.unionByName(moves, allowMissingColumns=True).select(
        "account_rk", "on_date", "kind", "delta", "delta_rub",
        F.last("span", ignorenulls=True).over(so_far).alias("span"),
        F.lead("on_date").over(by_day).alias("next_day"),
    )
    char_type, valid = F.col("span.char_type"), F.col("on_date") <= F.col("span.until")

    def signed(delta: str) -> Column:
        return F.when(valid & (char_type == ASSET), F.col(delta)).when(valid & (char_type == LIABILITY), -F.col(delta))

    known_type = F.coalesce(char_type.isin(ASSET, LIABILITY), F.lit(False))
    moved = typed.select(
        "account_rk", F.col("on_date").alias("from_date"),
        F.when(valid, F.least(F.date_sub("next_day", 1), F.col("span.until"))).alias("to_date"),
        F.sum(signed("delta")).over(so_far).alias("cum"),
        F.sum(signed("delta_rub")).over(so_far).alias("cum_rub"),
        F.max(F.col("span").isNotNull() & ~known_type).over(so_far).alias("broken"),
    ).where("from_date <= to_date")
    opening = _seeded(accounts.select("account_rk").distinct().withColumn("char_type", F.lit(None)), seed)
    ok, held = ~F.col("broken"), moved.join(opening, "account_rk", "left")

    def balance(s: str, cum: str) -> Column:
        return F.when(ok, money(F.coalesce(F.col(s), zero()) + F.coalesce(F.col(cum), zero()), "balance"))

    return on_days(held.select("account_rk", "from_date", "to_date", balance("s", "cum").alias("balance_out"),
                               balance("s_rub", "cum_rub").alias("balance_out_rub")), days)


def _version_spans(accounts: DataFrame, start: date, end: date) -> DataFrame:
    """``(account_rk, on_date, until, char_type)``: spans of days of ``[start, end]`` on which one version is in force.

    Versions start or end at few days; between two such days the same one is in force."""
    lo, hi = F.lit(start), F.lit(end)
    version = F.struct("data_actual_date", "data_actual_end_date", "char_type")
    turns = F.flatten(F.transform("versions", lambda v: F.array(
        F.greatest(v["data_actual_date"], lo), F.date_add(F.least(v["data_actual_end_date"], hi), 1))))
    known = accounts.where((F.col("data_actual_date") <= hi) & (F.col("data_actual_end_date") >= lo)
                           & (F.col("data_actual_date") <= F.col("data_actual_end_date")))
    at_turns = known.groupBy("account_rk").agg(F.collect_list(version).alias("versions")).withColumn(
        "turns", F.array_sort(F.array_distinct(turns)))
    spans = at_turns.select("account_rk", "versions", "turns", F.posexplode("turns").alias("_i", "on_date")).select(
        "account_rk", "on_date", F.date_sub(F.get("turns", F.col("_i") + 1), 1).alias("until"),
        F.array_max(F.filter("versions", lambda v: F.col("on_date").between(
            v["data_actual_date"], v["data_actual_end_date"]))).alias("version"))
    return spans.where("until IS NOT NULL AND version IS NOT NULL").select(
        "account_rk", "on_date", "until", "version.char_type")


def period_turnover(turnover: DataFrame, start: date, end: date) -> DataFrame:
    """Rouble debit and credit totals per account over ``[start, end]``."""
    return (
        turnover.where(F.col("on_date").between(F.lit(start), F.lit(end)))
        .groupBy("account_rk")
        .agg(
            money(F.sum("debet_amount_rub")).alias("debet_sum_rub"),
            money(F.sum("credit_amount_rub")).alias("credit_sum_rub"),
        )
    )
