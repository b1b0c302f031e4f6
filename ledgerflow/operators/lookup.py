"""Date-effective lookups into versioned dimensions.

Versions are closed intervals ``[data_actual_date, data_actual_end_date]``.
When several versions of one entity are valid on a day, the one with the
latest start applies; the remaining columns break ties so that the result
never depends on row order.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.intervals import overlaps, valid_on
from ledgerflow.operators.sizing import broadcast_if_small

ACCOUNT_COLUMNS = ("account_number", "char_type", "currency_rk", "currency_code")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the greatest by ``order`` (descending, NULLs last)."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def account_version_on(
    keys: DataFrame,
    accounts: DataFrame,
    columns: Sequence[str] = ACCOUNT_COLUMNS,
    day: str = "on_date",
) -> DataFrame:
    """``keys`` (with ``account_rk`` and a ``day`` column) plus the account
    version in force that day; the version columns are NULL when none is.

    ``keys`` holds each account and day once.  An account's versions are few and
    meet its days as one array, so no row is multiplied and the days, which grow
    with the postings, are never sorted; only the versions are held in memory.
    """
    version = F.struct(F.col("data_actual_date").alias("_start"), F.col("data_actual_end_date").alias("_end"), *columns)
    versions = accounts.groupBy(F.col("account_rk").alias("_acc")).agg(F.collect_list(version).alias("_versions"))
    in_force = F.array_max(F.filter("_versions", lambda v: valid_on(F.col(day), v["_start"], v["_end"])))
    joined = keys.join(versions.hint("shuffle_hash"), F.col("account_rk") == F.col("_acc"), "left")
    picked = joined.withColumn("_version", in_force)
    return picked.select(*keys.columns, *[F.col("_version")[c].alias(c) for c in columns])


def account_history(accounts: DataFrame) -> DataFrame:
    """One history per account without overlaps.

    One row per account and longest run of days (``valid_from`` to
    ``valid_to``) on which a version is in force and its values stay the same.
    Versions are compared only at the days on which one starts or has ended,
    so open-ended versions cost no more than others.
    """
    real = accounts.where("data_actual_date <= data_actual_end_date")
    turns = F.array("data_actual_date", F.date_add("data_actual_end_date", 1))
    by_day = Window.partitionBy("account_rk").orderBy("valid_from")
    spans = (
        real.select("account_rk", F.explode(turns).alias("valid_from"))
        .distinct()
        .withColumn("valid_to", F.date_sub(F.lead("valid_from").over(by_day), 1))
        .where("valid_to IS NOT NULL")
    )
    held = account_version_on(spans, real, [*ACCOUNT_COLUMNS, "data_actual_date"], "valid_from").where(
        "data_actual_date IS NOT NULL")
    values = F.struct(*ACCOUNT_COLUMNS)
    goes_on = (F.date_add(F.lag("valid_to").over(by_day), 1) == F.col("valid_from")) & F.lag(values).over(
        by_day).eqNullSafe(values)
    runs = held.withColumn("_new", F.when(goes_on, 0).otherwise(1)).withColumn("_run", F.sum("_new").over(by_day))
    return runs.groupBy("account_rk", "_run", *ACCOUNT_COLUMNS).agg(
        F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to")
    ).select("account_rk", "valid_from", "valid_to", *ACCOUNT_COLUMNS)


def latest_account_version(accounts: DataFrame, columns: Sequence[str] = ACCOUNT_COLUMNS) -> DataFrame:
    """Per account, the columns of its version with the latest start date."""
    order = F.struct("data_actual_date", "data_actual_end_date", *columns)
    return accounts.groupBy("account_rk").agg(
        *[F.max_by(F.col(c), order).alias(c) for c in columns]
    )


def rate_version_on(keys: DataFrame, rates: DataFrame, by: Sequence[str], day: str = "on_date") -> DataFrame:
    """The rows of ``keys`` (unique by ``by``, with ``currency_rk``) on whose
    ``day`` an exchange rate is in force, plus that ``rate``; for any range of days.

    The rate table does not grow with the postings; Spark broadcasts it by its size.
    """
    r = rates.select(F.col("currency_rk").alias("_cur"), F.col("data_actual_date").alias("_start"),
                     F.col("data_actual_end_date").alias("_end"), F.col("reduced_cource").alias("rate"))
    valid = (F.col("currency_rk") == F.col("_cur")) & valid_on(F.col(day), F.col("_start"), F.col("_end"))
    picked = latest_per_key(keys.join(r, valid), by, ["_start", "rate"])
    return picked.where("rate IS NOT NULL").drop("_cur", "_start", "_end")


def rate_calendar(rates: DataFrame, start: date, end: date) -> DataFrame:
    """``(currency_rk, on_date, reduced_cource)`` for each day of ``[start, end]``
    on which a rate version of the currency is valid (NULL end is open).

    The latest-starting valid version wins, even when its rate is NULL: an
    expired rate is never carried forward.  The result has at most
    currencies x days rows, so it is small enough to broadcast.
    """
    lo, hi = F.lit(start), F.lit(end)
    v = rates.where(overlaps(F.col("data_actual_date"), F.col("data_actual_end_date"), lo, hi))
    days = v.select(
        "currency_rk",
        "data_actual_date",
        "reduced_cource",
        F.explode(
            F.sequence(
                F.greatest(F.col("data_actual_date"), lo),
                F.least(F.coalesce(F.col("data_actual_end_date"), hi), hi),
            )
        ).alias("on_date"),
    )
    return days.groupBy("currency_rk", "on_date").agg(
        F.max_by("reduced_cource", F.struct("data_actual_date", "reduced_cource")).alias("reduced_cource")
    )


def with_rate(df: DataFrame, rates: DataFrame, start: date, end: date,
              currency: str = "currency_rk", day: str = "on_date") -> DataFrame:
    """``df`` plus ``rate``: the rate of ``currency`` valid on ``day``, 1 when there
    is none or it is NULL.  Days outside ``[start, end]`` get no rate."""
    cal = broadcast_if_small(rate_calendar(rates, start, end)).select(
        F.col("currency_rk").alias("_cur"), F.col("on_date").alias("_day"), F.col("reduced_cource").alias("_rate")
    )
    j = df.join(cal, (df[currency] == cal["_cur"]) & (df[day] == cal["_day"]), "left")
    return j.withColumn("rate", F.coalesce(F.col("_rate"), F.lit(1).cast("decimal(14,8)"))).drop(
        "_cur", "_day", "_rate"
    )
