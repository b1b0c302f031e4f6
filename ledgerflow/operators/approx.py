"""Approximate monitoring statistics over the postings, with stated error bounds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation; 0.005 keeps a 2% bound at four
# standard deviations.
DISTINCT_RSD = 0.005
# Greenwald-Khanna accuracy: rank error at most 1/10000 of the values.
QUANTILE_ACCURACY = 10_000


def _legs_with_side(postings: DataFrame, start: date | None = None, end: date | None = None) -> DataFrame:
    p = postings if start is None else postings.where(F.col("oper_date").between(F.lit(start), F.lit(end)))
    legs = F.array(
        F.struct(F.col("debet_account_rk").alias("account_rk"), F.lit(True).alias("first")),
        F.struct(F.col("credit_account_rk").alias("account_rk"), F.lit(False).alias("first")),
    )
    return p.select(F.col("oper_date"), F.inline(legs))


def active_accounts(postings: DataFrame, start: date, end: date, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per month: exact posting count and approximate distinct accounts posted to.

    One scan: each posting yields two legs; the postings are counted on their
    first leg, the accounts with a HyperLogLog++ sketch merged across tasks.
    """
    legs = _legs_with_side(postings, start, end)
    return legs.groupBy(F.trunc("oper_date", "month").alias("month_start")).agg(
        F.count_if(F.col("first")).alias("postings"),
        F.approx_count_distinct("account_rk", rsd).alias("active_accounts"),
    )


def amount_quantiles(postings: DataFrame, start: date, end: date, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per month: the count of non-NULL debit amounts and their approximate
    0.5, 0.9 and 0.99 quantiles (each an actual value of the month)."""
    p = postings.where(F.col("oper_date").between(F.lit(start), F.lit(end)) & F.col("debet_amount").isNotNull())
    q = F.percentile_approx(F.col("debet_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return p.groupBy(F.trunc("oper_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    ).select("month_start", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def heavy_accounts(postings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Accounts taking part in at least ``min_share`` of all posting legs, with their share.

    Leg counts per account are exact (partial aggregation before the shuffle,
    so a hot account costs one row per task); the total is twice the number
    of postings.
    """
    total = 2 * postings.count()
    legs = _legs_with_side(postings)
    counts = legs.groupBy("account_rk").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= F.lit(min_share * total)).select(
        "account_rk", (F.col("n") / F.lit(float(total))).alias("share"))
