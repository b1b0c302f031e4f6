"""Reports built on the marts: turnover by ledger, flows between ledgers,
balance statistics, currency positions and reconciliations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.codes import ASSET, LIABILITY
from ledgerflow.functions.money import convert, is_local, money, zero
from ledgerflow.operators.lookup import (
    account_version_on,
    latest_account_version,
    rate_calendar,
    rate_version_on,
    with_rate,
)
from ledgerflow.functions.dates import month_starts
from ledgerflow.operators.marts import posting_legs
from ledgerflow.operators.sizing import broadcast_if_small



def double_entry_check(turnover: DataFrame, postings: DataFrame, start: date, end: date) -> DataFrame:
    """Per day with turnover: postings dated that day, total rouble debits and
    credits across accounts, and their difference."""
    sums = turnover.where(F.col("on_date").between(F.lit(start), F.lit(end))).groupBy("on_date").agg(
        F.sum("debet_amount_rub").alias("d"), F.sum("credit_amount_rub").alias("c"))
    counts = postings.where(F.col("oper_date").between(F.lit(start), F.lit(end))).groupBy(
        F.col("oper_date").alias("on_date")).agg(F.count(F.lit(1)).alias("postings"))
    j = sums.join(counts, "on_date", "left")
    return j.select(
        "on_date",
        F.coalesce("postings", F.lit(0)).cast("bigint").alias("postings"),
        money(F.col("d")).alias("debit_rub"),
        money(F.col("c")).alias("credit_rub"),
        money(F.col("d") - F.col("c")).alias("difference"),
    )


def monthly_turnover_by_ledger(turnover: DataFrame) -> DataFrame:
    """Monthly rouble turnover per ledger account (first five characters of the
    number of the version valid that day) and rouble/foreign split.

    ``turnover`` carries the version's ``account_number`` and ``currency_code``."""
    t = turnover.select(
        F.trunc("on_date", "month").alias("month_start"),
        F.substring("account_number", 1, 5).alias("ledger_account"),
        F.coalesce(is_local(F.col("currency_code")), F.lit(False)).alias("local"),
        "account_rk", "debet_amount_rub", "credit_amount_rub",
    )
    return t.groupBy("month_start", "ledger_account", "local").agg(
        F.count_distinct("account_rk").alias("accounts"),
        money(F.sum("debet_amount_rub")).alias("debet_rub"),
        money(F.sum("credit_amount_rub")).alias("credit_rub"),
    )


def turnover_by_currency(turnover: DataFrame) -> DataFrame:
    """Monthly native and rouble turnover per currency, with the lowest and highest rate applied.

    ``turnover`` carries the ``currency_rk`` and ``rate`` it was priced with;
    days without an account version form the group NULL."""
    amounts = ("credit_amount", "credit_amount_rub", "debet_amount", "debet_amount_rub")
    return turnover.groupBy(F.trunc("on_date", "month").alias("month_start"), "currency_rk").agg(
        *[money(F.sum(a)).alias(a) for a in amounts],
        money(F.min("rate")).alias("min_rate"),
        money(F.max("rate")).alias("max_rate"),
    )


def posting_balance_check(postings: DataFrame, accounts: DataFrame, rates: DataFrame) -> DataFrame:
    """Each posting with both sides in roubles at its day's rates, their
    ``difference`` (a NULL side counts as zero), and whether it is ``balanced``.

    Rates are looked up once per account and day and only those other than the
    default of 1 are joined back, on account and day, which spreads a very hot
    account over its days.
    """
    keys = posting_legs(postings).select("account_rk", "on_date").distinct()
    priced = rate_version_on(account_version_on(keys, accounts, ["currency_rk"]), rates, ["account_rk", "on_date"])

    def with_side(df: DataFrame, side: str) -> DataFrame:
        of_side = priced.select(F.col("account_rk").alias(f"{side}_account_rk"), F.col("on_date").alias("oper_date"),
                                F.col("rate").alias("_rate"))
        rate = F.coalesce("_rate", F.lit(1).cast("decimal(14,8)"))
        return df.join(of_side, [f"{side}_account_rk", "oper_date"], "left").withColumn(
            f"{side}_amount_rub", convert(F.col(f"{side}_amount"), rate)).drop("_rate")

    both = with_side(with_side(postings, "debet"), "credit")
    gap = money(F.coalesce("debet_amount_rub", zero()) - F.coalesce("credit_amount_rub", zero()))
    return both.select("oper_date", "credit_account_rk", "debet_account_rk", "credit_amount", "debet_amount",
                       "credit_amount_rub", "debet_amount_rub", gap.alias("difference"), (gap == 0).alias("balanced"))


def ledger_correspondence(postings: DataFrame, accounts: DataFrame, rates: DataFrame, start: date,
                          end: date) -> DataFrame:
    """Monthly flows between debit and credit ledger accounts: postings and roubles.

    Ledger and rate are resolved once per account and day (from the distinct
    legs), and postings meet them by an equi-join on account and day, which
    spreads even a very hot account over its days.  Each posting's debit is
    converted (and rounded) on its own; the postings are then summed per day,
    credit account and debit ledger before the credit side is looked up, so
    the second join sees aggregated rows rather than postings.
    """
    keys = posting_legs(postings, start, end).select("account_rk", "on_date").distinct()
    ver = account_version_on(keys, accounts, ["account_number", "currency_rk"])
    look = with_rate(ver, rates, start, end).select(
        "account_rk", "on_date", F.substring("account_number", 1, 5).alias("ledger"), "rate")
    p = postings.where(F.col("oper_date").between(F.lit(start), F.lit(end)))
    deb = look.select(F.col("account_rk").alias("debet_account_rk"), F.col("on_date").alias("oper_date"),
                      F.col("ledger").alias("debet_ledger"), F.col("rate").alias("debet_rate"))
    cre = look.select(F.col("account_rk").alias("credit_account_rk"), F.col("on_date").alias("oper_date"),
                      F.col("ledger").alias("credit_ledger"))
    debit_side = p.join(deb, ["debet_account_rk", "oper_date"], "left").select(
        "oper_date", "credit_account_rk", "debet_ledger",
        convert(F.col("debet_amount"), F.col("debet_rate")).alias("debit_rub"),
    )
    partial = debit_side.groupBy("oper_date", "credit_account_rk", "debet_ledger").agg(
        F.count(F.lit(1)).alias("n"), F.sum("debit_rub").alias("s"))
    j = partial.join(cre, ["credit_account_rk", "oper_date"], "left")
    return j.groupBy(F.trunc("oper_date", "month").alias("month_start"), "debet_ledger", "credit_ledger").agg(
        F.sum("n").alias("postings"),
        money(F.coalesce(F.sum("s"), zero())).alias("debit_rub"),
    )


def fx_revaluation(month_end_balances: DataFrame, accounts: DataFrame, rates: DataFrame, start: date,
                   end: date) -> DataFrame:
    """Foreign-currency balances at month ends revalued at that day's rate,
    against the carried rouble balance."""
    latest = latest_account_version(accounts, ["currency_code", "currency_rk"]).where(
        ~is_local(F.col("currency_code")))
    b = month_end_balances.join(latest, "account_rk", "inner")
    r = with_rate(b, rates, start, end)
    reval = convert(F.col("balance_out"), F.col("rate"))
    return r.select(
        "on_date", "account_rk", "currency_rk", "balance_out", "balance_out_rub",
        reval.alias("revalued_rub"), money(reval - F.col("balance_out_rub")).alias("difference"),
    )


def revaluation_entries(month_end_balances: DataFrame, accounts: DataFrame, rates: DataFrame, start: date,
                        end: date) -> DataFrame:
    """The entries that carry foreign-currency accounts at each month end's rate.

    All entries up to a revalued month end add up to the revalued balance minus
    the rouble balance.  An entry is therefore what that gap grew by since the
    last revalued month end; months without a rate are made up for by the next.
    """
    latest = latest_account_version(accounts, ["currency_code", "currency_rk", "char_type"]).where(
        ~is_local(F.col("currency_code")))
    priced = rate_calendar(rates, start, end).where("reduced_cource IS NOT NULL")
    rows = (
        month_end_balances.where("balance_out IS NOT NULL")
        .join(latest, "account_rk")
        .join(broadcast_if_small(priced), ["currency_rk", "on_date"])
        .withColumn("revalued_rub", convert(F.col("balance_out"), F.col("reduced_cource")))
        .withColumn("gap", money(F.col("revalued_rub") - F.col("balance_out_rub")))
    )
    before = F.coalesce(F.lag("gap").over(Window.partitionBy("account_rk").orderBy("on_date")), zero())
    entries = rows.withColumn("booked", before).withColumn("entry_rub", money(F.col("gap") - F.col("booked")))
    raises = (F.col("entry_rub") > 0) == (F.col("char_type") == ASSET)
    return entries.where("entry_rub != 0").select(
        "on_date", "account_rk", "currency_rk", money(F.col("balance_out_rub") + F.col("booked")).alias("carried_rub"),
        "revalued_rub", "entry_rub", F.when(raises, "debit").otherwise("credit").alias("side"),
    )


def average_daily_balance(runs: DataFrame, start: date, end: date) -> DataFrame:
    """Average end-of-day balance per account and calendar month, rounded to 8 places.

    Built from balance runs: each run adds its balance times the days it
    covers in the month.  A month with any NULL day is NULL.  The exact sum
    (at most 31 times a balance) is divided by the month's length keeping 11
    places before the final rounding, which is exact for divisors up to 31.
    """
    months = F.array(*[F.lit(m) for m in month_starts(start, end)])
    lo, hi = F.col("from_date"), F.col("to_date")
    per_month = runs.select(
        "account_rk", "balance_out", "balance_out_rub", "from_date", "to_date",
        F.explode(F.filter(months, lambda m: (m <= hi) & (F.last_day(m) >= lo))).alias("month_start"),
    )
    days = (F.datediff(F.least(hi, F.last_day("month_start")), F.greatest(lo, F.col("month_start"))) + 1).cast(
        "decimal(3,0)")
    g = per_month.groupBy("account_rk", "month_start").agg(
        F.sum(F.col("balance_out") * days).alias("s"),
        F.sum(F.col("balance_out_rub") * days).alias("sr"),
        F.count_if(F.col("balance_out").isNull()).alias("nb"),
        F.count_if(F.col("balance_out_rub").isNull()).alias("nbr"),
    )
    month_days = F.dayofmonth(F.last_day("month_start")).cast("decimal(2,0)")

    def avg(total: str, nulls: str) -> Column:
        return F.when(F.col(nulls) == 0, money(F.col(total).cast("decimal(25,8)") / month_days))

    return g.select("account_rk", "month_start", avg("s", "nb").alias("avg_balance_out"),
                    avg("sr", "nbr").alias("avg_balance_out_rub"))


def negative_balance_days(runs: DataFrame) -> DataFrame:
    """Accounts with days below zero: how many, since when, and the lowest balance.

    From balance runs: a negative run contributes all of its days.
    """
    neg = F.col("balance_out") < 0
    length = F.datediff("to_date", "from_date") + 1
    g = runs.groupBy("account_rk").agg(
        F.sum(F.when(neg, length).otherwise(0)).cast("bigint").alias("negative_days"),
        F.min(F.when(neg, F.col("from_date"))).alias("first_date"),
        F.min("balance_out").alias("min_balance_out"),
    )
    return g.where(F.col("negative_days") > 0)


def dormant_accounts(accounts: DataFrame, postings: DataFrame, start: date, end: date) -> DataFrame:
    """Accounts whose versions cover every day of ``[start, end]`` and that no
    posting of the period touched, with their last posting date in any year."""
    lo, hi = F.lit(start), F.lit(end)
    v = accounts.where((F.col("data_actual_date") <= hi) & (F.col("data_actual_end_date") >= lo)).select(
        "account_rk", F.greatest("data_actual_date", lo).alias("s"), F.least("data_actual_end_date", hi).alias("e"))
    # Covered when the clipped intervals, merged in start order, leave no gap.
    w = Window.partitionBy("account_rk").orderBy("s", "e").rowsBetween(Window.unboundedPreceding, -1)
    reach = v.withColumn("prev_end", F.max("e").over(w))
    gaps = reach.select(
        "account_rk",
        F.when(F.col("prev_end").isNull(), F.col("s") > lo)
        .otherwise(F.col("s") > F.date_add("prev_end", 1)).alias("gap"),
        "e",
    )
    covered = gaps.groupBy("account_rk").agg(F.max(F.col("gap").cast("int")).alias("g"), F.max("e").alias("last")).where(
        (F.col("g") == 0) & (F.col("last") >= hi)).select("account_rk")
    legs = posting_legs(postings)
    last = legs.groupBy("account_rk").agg(
        F.max("on_date").alias("last_posting_date"),
        F.max(F.col("on_date").between(lo, hi).cast("int")).alias("in_period"))
    j = covered.join(last, "account_rk", "left")
    return j.where(F.coalesce("in_period", F.lit(0)) == 0).select("account_rk", "last_posting_date")


# Buckets of the first ranking stage of the monthly top-k.
TOP_K_BUCKETS = 64


def top_accounts_by_turnover(turnover: DataFrame, k: int = 10, buckets: int = TOP_K_BUCKETS) -> DataFrame:
    """The ``k`` accounts with the largest rouble turnover per month (ties: smaller id).

    Two stages, so that no task ranks a whole month of accounts: the top
    ``k`` of each month within each of ``buckets`` hash buckets of accounts,
    then the top ``k`` of those at most ``k * buckets`` candidates.
    """
    monthly = turnover.groupBy(F.trunc("on_date", "month").alias("month_start"), "account_rk").agg(
        money(F.sum(F.col("debet_amount_rub") + F.col("credit_amount_rub"))).alias("turnover_rub"))
    order = [F.col("turnover_rub").desc(), F.col("account_rk").asc()]
    bucket = F.pmod(F.xxhash64("account_rk"), F.lit(buckets))
    local = Window.partitionBy("month_start", "_bucket").orderBy(*order)
    candidates = monthly.withColumn("_bucket", bucket).withColumn("_r", F.row_number().over(local)).where(
        F.col("_r") <= k)
    w = Window.partitionBy("month_start").orderBy(*order)
    return candidates.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "month_start", F.col("rank").cast("int").alias("rank"), "account_rk", "turnover_rub")


def currency_position(month_end_balances: DataFrame, accounts: DataFrame) -> DataFrame:
    """Balances per currency and account type at each listed day."""
    latest = latest_account_version(accounts, ["currency_rk", "char_type"])
    b = month_end_balances.join(latest, "account_rk", "inner")
    return b.groupBy("on_date", "currency_rk", "char_type").agg(
        F.count(F.lit(1)).alias("accounts"),
        money(F.coalesce(F.sum("balance_out"), zero())).alias("balance_out"),
        money(F.coalesce(F.sum("balance_out_rub"), zero())).alias("balance_out_rub"),
    )


def account_statement(runs: DataFrame, turnover: DataFrame) -> DataFrame:
    """Statement lines: for each account-day with movement, the balance before,
    the day's debit and credit and the balance after.

    A balance run that starts with a movement is exactly one statement line.
    """
    moved = runs.where("moved").select("account_rk", F.col("from_date").alias("on_date"), "balance_in", "balance_out")
    t = turnover.select("on_date", "account_rk", "debet_amount", "credit_amount")
    return t.join(moved, ["account_rk", "on_date"], "inner").select(
        "on_date", "account_rk", "balance_in", "debet_amount", "credit_amount", "balance_out")


def daily_ledger_balances(runs: DataFrame, accounts: DataFrame, start: date, end: date) -> DataFrame:
    """Closing rouble balances per day, ledger account and type, split by currency.

    Each balance run adds its balance to its group from its first day and
    takes it away after its last day; per group the day's total is the running
    sum of those changes.  Changes are summed per group and day first, so a
    group holding most accounts still ranks at most two rows a day.
    """
    latest = latest_account_version(accounts, ["account_number", "char_type", "currency_code"]).select(
        "account_rk",
        F.substring("account_number", 1, 5).alias("ledger_account"),
        F.col("char_type").alias("characteristic"),
        is_local(F.col("currency_code")).alias("local"),
    )
    r = runs.join(latest, "account_rk", "inner")
    v = F.coalesce(F.col("balance_out_rub"), zero())
    on = r.select("ledger_account", "characteristic", "local", F.col("from_date").alias("on_date"), v.alias("d"))
    off = r.where(F.col("to_date") < F.lit(end)).select(
        "ledger_account", "characteristic", "local", F.date_add("to_date", 1).alias("on_date"), (-v).alias("d"))
    loc = F.coalesce(F.col("local"), F.lit(False))
    changes = on.unionByName(off).groupBy("ledger_account", "characteristic", "on_date").agg(
        F.sum(F.when(loc, F.col("d")).otherwise(zero())).alias("d_rub"),
        F.sum(F.when(~loc, F.col("d")).otherwise(zero())).alias("d_val"),
    )
    groups = latest.select("ledger_account", "characteristic").distinct()
    grid = groups.select("ledger_account", "characteristic",
                         F.explode(F.sequence(F.lit(start), F.lit(end))).alias("on_date"))
    daily = grid.join(changes, ["ledger_account", "characteristic", "on_date"], "left")
    w = Window.partitionBy("ledger_account", "characteristic").orderBy("on_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    # Narrow each running sum before adding the two: a sum of two decimal(38,8)
    # values would lose the eighth decimal.
    rub = money(F.coalesce(F.sum("d_rub").over(w), zero()))
    val = money(F.coalesce(F.sum("d_val").over(w), zero()))
    return daily.select(
        "on_date", "ledger_account", "characteristic",
        rub.alias("balance_rub"), val.alias("balance_val"), money(rub + val).alias("balance_total"),
    )


def snapshot_reconciliation(snapshots: DataFrame, runs: DataFrame, start: date, end: date) -> DataFrame:
    """The bank's snapshots of the period against the rolled-forward balances
    (the balance run of the account that covers the snapshot's day)."""
    snap = snapshots.where(F.col("on_date").between(F.lit(start), F.lit(end))).select(
        "on_date", "account_rk", F.col("balance_out").alias("snapshot_balance"))
    r = runs.select(F.col("account_rk").alias("_acc"), "from_date", "to_date",
                    F.col("balance_out").alias("computed_balance"))
    cond = (F.col("account_rk") == F.col("_acc")) & F.col("on_date").between(F.col("from_date"), F.col("to_date"))
    j = snap.join(r, cond, "left")
    return j.select("on_date", "account_rk", "snapshot_balance", "computed_balance",
                    money(F.col("snapshot_balance") - F.col("computed_balance")).alias("difference"))


def default_rate_turnover(turnover: DataFrame, rates: DataFrame, start: date, end: date) -> DataFrame:
    """Foreign-currency turnover converted at the default rate of one because
    no rate (or only a NULL rate) was in force that day.

    ``turnover`` carries ``currency_rk`` and ``currency_code`` of the version valid that day."""
    t = turnover.where(F.col("currency_code").isNotNull() & ~is_local(F.col("currency_code")))
    cal = broadcast_if_small(rate_calendar(rates, start, end)).select(
        F.col("currency_rk").alias("_c"), F.col("on_date").alias("_d"), F.col("reduced_cource").alias("_r"))
    j = t.join(cal, (t["currency_rk"] == cal["_c"]) & (t["on_date"] == cal["_d"]), "left").where(F.col("_r").isNull())
    return j.groupBy("on_date", "currency_rk").agg(
        F.count(F.lit(1)).alias("accounts"),
        money(F.sum("debet_amount")).alias("debet_amount"),
        money(F.sum("credit_amount")).alias("credit_amount"),
    )
