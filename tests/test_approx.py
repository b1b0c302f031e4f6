"""Approximate statistics against exact brute-force answers on the sample extracts."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import functions as F

from ledgerflow.operators import approx, audit
from ledgerflow.sources.extracts import Extracts

Y0, Y1 = date(2018, 1, 1), date(2018, 12, 31)


def _within_rank(values, q, got, tolerance):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    allowed = max(1, tolerance * n)
    positions = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(p - target) <= allowed for p in positions)


def test_amount_quantiles_have_bounded_rank_error(spark, small):
    x = Extracts(spark, small)
    got = {r["month_start"]: r for r in approx.amount_quantiles(x.postings, Y0, Y1).collect()}
    p = x.postings.where(F.col("oper_date").between(Y0, Y1) & F.col("debet_amount").isNotNull())
    by_month = {}
    for r in p.select(F.trunc("oper_date", "month").alias("m"), F.col("debet_amount").cast("double").alias("v")).collect():
        by_month.setdefault(r["m"], []).append(r["v"])
    assert set(got) == set(by_month)
    for m, vals in by_month.items():
        assert got[m]["n"] == len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _within_rank(vals, q, got[m][col], 0.005)


def test_active_accounts_within_two_percent(spark, small):
    x = Extracts(spark, small)
    got = {r["month_start"]: r for r in approx.active_accounts(x.postings, Y0, Y1).collect()}
    p = x.postings.where(F.col("oper_date").between(Y0, Y1)).withColumn("m", F.trunc("oper_date", "month"))
    exact = p.select("m", F.explode(F.array("debet_account_rk", "credit_account_rk")).alias("a")).groupBy("m").agg(
        F.count_distinct("a").alias("d"))
    counts = {r["m"]: r["n"] for r in p.groupBy("m").agg(F.count(F.lit(1)).alias("n")).collect()}
    for r in exact.collect():
        assert abs(got[r["m"]]["active_accounts"] - r["d"]) <= 0.02 * r["d"]
        assert got[r["m"]]["postings"] == counts[r["m"]]


def test_heavy_accounts_are_exact(spark, small):
    x = Extracts(spark, small)
    got = {r["account_rk"]: r["share"] for r in approx.heavy_accounts(x.postings).collect()}
    legs = x.postings.select(F.explode(F.array("debet_account_rk", "credit_account_rk")).alias("a"))
    total = legs.count()
    exact = {r["a"]: r["n"] / total for r in legs.groupBy("a").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert set(got) == {a for a, s in exact.items() if s >= 0.01}
    assert all(abs(got[a] - exact[a]) <= 0.001 for a in got)


def test_step_duration_quantiles_have_bounded_rank_error(spark, small):
    runs = audit.run_log(Extracts(spark, small).audit_events)
    got = {(r["process_name"], r["step_name"]): r for r in audit.step_duration_quantiles(runs).collect()}
    done = runs.where(F.col("end_time").isNotNull()).select(
        "process_name", "step_name",
        ((F.unix_micros("end_time") - F.unix_micros("start_time")) / 1e6).alias("s")).collect()
    per = {}
    for r in done:
        per.setdefault((r["process_name"], r["step_name"]), []).append(r["s"])
    assert set(per) == set(got)
    for k, vals in per.items():
        assert got[k]["runs"] == len(vals)
        for q, col in ((0.5, "p50_seconds"), (0.9, "p90_seconds"), (0.99, "p99_seconds")):
            assert _within_rank(vals, q, got[k][col], 0.01)
