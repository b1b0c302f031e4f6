"""Data checks on the typed tables, run before or beside the loads."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from ledgerflow.functions.codes import ASSET, LIABILITY
from ledgerflow.functions.intervals import valid_on
from ledgerflow.operators.marts import posting_legs


def null_counts(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """``(table_name, column_name, null_count)`` for the listed required columns.

    One aggregation per table, unpivoted; every listed column gets a row.
    """
    out = None
    for name, (df, columns) in tables.items():
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        rows = counts.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(c).cast("bigint").alias("null_count"))
            for c in columns
        ])))
        out = rows if out is None else out.unionByName(rows)
    return out


def _key_text(df: DataFrame, keys: Sequence[str]) -> Column:
    parts = []
    for k in keys:
        c = F.col(k)
        parts.append(F.date_format(c, "yyyy-MM-dd") if isinstance(df.schema[k].dataType, DateType) else c.cast("string"))
    return F.concat_ws("|", *parts)


def repeated_keys(name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values carried by more than one row, with the number of rows and of
    distinct whole rows among them.

    Two aggregations with map-side combine (by whole row, then by key), so no
    group of rows is ever collected in one place.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    per_key = per_row.groupBy(*keys).agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_key.where(F.col("copies") > 1).select(
        F.lit(name).alias("table_name"), _key_text(df, keys).alias("key_text"), "copies", "distinct_rows"
    )


def overlapping_versions(name: str, df: DataFrame, entity: str, start: str, end: str) -> DataFrame:
    """Pairs of versions of one entity whose closed intervals share a day
    (a NULL end is open), reported as ``(entity, first_start, second_start)``.

    Versions are numbered by start within the entity.  For each version, the
    later versions it overlaps are exactly those numbered up to the count of
    starts on or before its end, so each version is expanded only into the
    pairs that really overlap, which are then met by an equi-join.
    """
    v = df.select(F.col(entity).cast("bigint").alias("entity"), F.col(start).alias("s"), F.col(end).alias("e")).where(
        F.col("entity").isNotNull() & F.col("s").isNotNull()
    ).distinct()
    by_start = Window.partitionBy("entity").orderBy("s")
    numbered = v.withColumn("pos", F.row_number().over(by_start))
    events = numbered.select("entity", F.col("s").alias("day"), F.lit(0).alias("kind"), "pos").unionByName(
        numbered.where(F.col("e").isNotNull()).select("entity", F.col("e").alias("day"), F.lit(1).alias("kind"), "pos")
    )
    run = Window.partitionBy("entity").orderBy("day", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reach = events.withColumn("starts", F.count(F.when(F.col("kind") == 0, 1)).over(run)).where("kind = 1").select(
        "entity", "pos", F.col("starts").alias("last_pos")
    )
    total = numbered.groupBy("entity").agg(F.max("pos").alias("n"))
    nxt = F.col("pos") + 1
    last = F.coalesce(F.col("last_pos"), F.col("n")).cast("int")
    later = F.when(last >= nxt, F.sequence(nxt, last)).otherwise(F.array().cast("array<int>"))
    first = numbered.join(reach, ["entity", "pos"], "left").join(total, "entity").select(
        "entity", F.col("s").alias("first_start"), F.explode(later).alias("pos2"),
    )
    second = numbered.select("entity", F.col("pos").alias("pos2"), F.col("s").alias("second_start"))
    pairs = first.join(second, ["entity", "pos2"]).where(F.col("second_start") > F.col("first_start"))
    return pairs.select(F.lit(name).alias("table_name"), "entity", "first_start", "second_start")


def invalid_account_types(accounts: DataFrame) -> DataFrame:
    """Account versions whose type is not the Cyrillic asset or liability letter
    (exact code point comparison), with the code point of the type."""
    bad = accounts.where(~F.col("char_type").isin(ASSET, LIABILITY) | F.col("char_type").isNull())
    code = F.ascii(F.col("char_type"))  # the code point of the first character
    return bad.select("data_actual_date", "account_rk", "char_type", code.alias("code_point"))


def rate_gaps(rates: DataFrame, start: date, end: date) -> DataFrame:
    """Maximal runs of days in ``[start, end]`` on which a currency that has rates
    has no valid rate version (a version with a NULL rate still counts)."""
    lo, hi = F.lit(start), F.lit(end)
    covered = rates.where((F.col("data_actual_date") <= hi) & (F.col("data_actual_end_date").isNull() |
                                                             (F.col("data_actual_end_date") >= lo))).select(
        "currency_rk",
        F.explode(F.sequence(F.greatest("data_actual_date", lo),
                             F.least(F.coalesce("data_actual_end_date", hi), hi))).alias("day"),
    ).distinct()
    days = rates.select("currency_rk").distinct().select("currency_rk", F.explode(F.sequence(lo, hi)).alias("day"))
    gaps = days.join(covered, ["currency_rk", "day"], "left_anti")
    w = Window.partitionBy("currency_rk").orderBy("day")
    island = F.date_sub(F.col("day"), F.row_number().over(w).cast("int"))
    return gaps.withColumn("island", island).groupBy("currency_rk", "island").agg(
        F.min("day").alias("gap_start"), F.max("day").alias("gap_end"), F.count(F.lit(1)).cast("int").alias("days")
    ).drop("island")


def missing_opening_balances(accounts: DataFrame, snapshots: DataFrame, on_date: date) -> DataFrame:
    """Accounts valid on the opening day without a snapshot that day ('absent')
    or with a NULL snapshot balance ('null')."""
    d = F.lit(on_date)
    open_acc = accounts.where(valid_on(d, F.col("data_actual_date"), F.col("data_actual_end_date"))).select(
        "account_rk").distinct()
    snap = snapshots.where(F.col("on_date") == d).groupBy("account_rk").agg(
        F.max(F.col("balance_out").isNotNull().cast("int")).alias("has_value"))
    j = open_acc.join(snap, "account_rk", "left")
    reason = F.when(F.col("has_value").isNull(), "absent").when(F.col("has_value") == 0, "null")
    return j.select("account_rk", reason.alias("reason")).where(F.col("reason").isNotNull())


def unknown_posting_accounts(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts posted to on days without a valid version of them.

    Legs are first counted per account and day (partial aggregation absorbs
    hot accounts), so the interval lookup touches one row per account-day.
    """
    legs = posting_legs(postings).groupBy("account_rk", "on_date").agg(
        F.count(F.lit(1)).alias("legs"))
    v = accounts.select("account_rk", F.col("data_actual_date").alias("_s"), F.col("data_actual_end_date").alias("_e"))
    cond = (legs["account_rk"] == v["account_rk"]) & valid_on(legs["on_date"], v["_s"], v["_e"])
    uncovered = legs.join(v, cond, "left_anti")
    known = accounts.select("account_rk").distinct().withColumn("known", F.lit(True))
    per_acc = uncovered.groupBy("account_rk").agg(
        F.sum("legs").alias("legs"), F.min("on_date").alias("first_date"), F.max("on_date").alias("last_date"))
    return per_acc.join(known, "account_rk", "left").select(
        "account_rk", "legs", "first_date", "last_date", F.coalesce("known", F.lit(False)).alias("known"))


def repeated_postings(postings: DataFrame) -> DataFrame:
    """Typed postings occurring more than once (NULLs equal), with their count."""
    cols = ["oper_date", "credit_account_rk", "debet_account_rk", "credit_amount", "debet_amount"]
    return postings.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
