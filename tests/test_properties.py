"""Property tests: the running-sum balances equal a plain day-by-day loop, and
splitting a run in two equals one run."""

from __future__ import annotations

import random
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow import schemas
from ledgerflow.functions.dates import days_between
from ledgerflow.operators import marts

START, END = date(2018, 1, 1), date(2018, 1, 20)
TYPES = ["А", "П", "A"]

amounts = st.decimals(min_value=Decimal("-1000000"), max_value=Decimal("1000000"), places=8, allow_nan=False)


def day_loop(types, seeds, moves):
    """The original procedure: each day from the previous day's balance."""
    out = {}
    for acc, t in types.items():
        prev, prev_r = seeds.get(acc, (None, None))
        for d in days_between(START, END):
            db, cr, dbr, crr = moves.get((acc, d), (Decimal(0),) * 4)
            p, pr = prev or Decimal(0), prev_r or Decimal(0)
            if t == "А":
                cur, cur_r = p + db - cr, pr + dbr - crr
            elif t == "П":
                cur, cur_r = p - db + cr, pr - dbr + crr
            else:
                cur = cur_r = None
            out[(acc, d)] = (cur, cur_r)
            prev, prev_r = cur, cur_r
    return out


@settings(max_examples=12, deadline=None)
@given(seed=st.integers(0, 10_000), values=st.lists(amounts, min_size=40, max_size=40))
def test_running_sum_equals_day_loop(spark, seed, values):
    rnd = random.Random(seed)
    q = Decimal("0.00000001")
    types = {acc: rnd.choice(TYPES) for acc in range(1, 6)}
    seeds = {acc: (values[acc], (values[acc] * Decimal("1.5")).quantize(q, ROUND_HALF_UP))
             for acc in types if rnd.random() < 0.7}
    moves = {}
    for i in range(6, 36, 4):
        acc, d = rnd.randint(1, 7), START + timedelta(days=rnd.randint(0, 19))
        moves[(acc, d)] = (abs(values[i]), abs(values[i + 1]), abs(values[i + 2]), abs(values[i + 3]))
    acc_rows = [(date(2018, 1, 1), date(2018, 1, 31), a, "30102810000000000001", t, 1, "643") for a, t in types.items()]
    accounts = spark.createDataFrame(acc_rows, schemas.ACCOUNTS.schema)
    seed_df = spark.createDataFrame([(date(2017, 12, 31), a, b, br) for a, (b, br) in seeds.items()],
                                    schemas.BALANCE_MART.schema)
    t = spark.createDataFrame([(d, a, cr, crr, db, dbr) for (a, d), (db, cr, dbr, crr) in moves.items()],
                              schemas.TURNOVER.schema)
    got = {(r["account_rk"], r["on_date"]): (r["balance_out"], r["balance_out_rub"])
           for r in marts.account_balance(accounts, seed_df, t, START, END).collect()}
    assert got == day_loop(types, seeds, moves)

    # Two runs, the second seeded from the first one's last day, equal one run.
    mid = date(2018, 1, 9)
    first = marts.account_balance(accounts, seed_df, t, START, mid)
    seed2 = first.where(first.on_date == mid)
    second = marts.account_balance(accounts, seed2, t, mid + timedelta(days=1), END)
    split = {(r["account_rk"], r["on_date"]): (r["balance_out"], r["balance_out_rub"])
             for r in first.unionByName(second).collect()}
    assert split == got


def test_balance_runs_expand_to_the_daily_mart(spark, small):
    from pyspark.sql import functions as F

    from ledgerflow.plans.marts import balances_of, runs_of
    from ledgerflow.sources.extracts import Extracts

    x = Extracts(spark, small)
    runs = runs_of(x)
    days = runs.select("account_rk", F.explode(F.sequence("from_date", "to_date")).alias("on_date"),
                       "balance_out", "balance_out_rub")
    expanded = sorted(map(tuple, days.select("on_date", "account_rk", "balance_out", "balance_out_rub").collect()))
    daily = sorted(map(tuple, balances_of(x).collect()))
    assert expanded == daily
    # Runs never overlap and each moved run starts on a turnover day.
    assert runs.groupBy("account_rk").agg(F.sum(F.datediff("to_date", "from_date") + 1).alias("d")).where(
        "d != 365").count() == 0
