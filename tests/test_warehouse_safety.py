"""Stored rows survive failed writes, large slices are split, and an interrupted close can be repeated."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.operators.audit import run_log
from ledgerflow.plans.marts import close_period, rerun_close
from ledgerflow.plans.pipeline import Close, StoredInputs
from ledgerflow.session import new_work_folder
from ledgerflow.sources import fs
from ledgerflow.sources.extracts import Extracts
from ledgerflow.sources.warehouse import Warehouse


def _accounts(spark, *keys: int):
    rows = [(date(2018, 1, 1), date(2999, 12, 31), k, "4" * 20, "А", 1, "643") for k in keys]
    return spark.createDataFrame(rows, schemas.ACCOUNTS.schema)


class Stopped(BaseException):
    """Stands for a driver that ends at once: no ``except Exception`` sees it."""


def stop_at(monkeypatch, step: int) -> None:
    """End the driver before its ``step``-th change to the file system."""
    left = [step]

    def stopping(change):
        def run(*args, **kwargs):
            left[0] -= 1
            if left[0] < 0:
                raise Stopped
            return change(*args, **kwargs)
        return run

    for name in ("write_text", "rename", "delete_own"):
        monkeypatch.setattr(fs, name, stopping(getattr(fs, name)))
    monkeypatch.setattr(DataFrameWriter, "parquet", stopping(DataFrameWriter.parquet))


@pytest.mark.parametrize("write", ["replace", "upsert"])
def test_a_stopped_driver_leaves_all_old_rows_or_all_new_ones(spark, monkeypatch, write):
    table, root = "ds.md_account_d", new_work_folder(spark, "test-stop")
    Warehouse(spark, root).replace(_accounts(spark, 1, 2), table)
    old, new = [1, 2], [2, 3] if write == "replace" else [1, 2, 3]
    for step in range(20):
        with monkeypatch.context() as patched:
            stop_at(patched, step)
            try:
                getattr(Warehouse(spark, root), write)(_accounts(spark, 2, 3), table)
                finished = True
            except Stopped:
                finished = False
        rows = sorted(row["account_rk"] for row in Warehouse(spark, root).read(table).collect())
        assert rows == (new if finished else old)
        if finished:
            break
    assert finished and step >= 3
    assert getattr(Warehouse(spark, root), write)(_accounts(spark, 2, 3), table) == 2
    assert sorted(row["account_rk"] for row in Warehouse(spark, root).read(table).collect()) == new


def test_a_small_delivery_leaves_other_buckets_unchanged(spark):
    w = Warehouse(spark, new_work_folder(spark, "test-buckets"))
    table = "ds.md_account_d"
    w.replace(_accounts(spark, *range(200)), table)
    before = set(w.read(table).inputFiles())
    parts = w.parts(table)
    assert w.upsert(_accounts(spark, 7), table) == 1
    after = w.parts(table)
    assert len(parts) > 10 and sum(parts[bucket] != after[bucket] for bucket in parts) == 1
    assert len(before - set(w.read(table).inputFiles())) == 1 and w.read(table).count() == 200
    assert all(folder not in path for folder in w.unused_folders(table) for path in w.read(table).inputFiles())


def test_lost_data_is_an_error_and_so_is_a_second_writer(spark):
    w = Warehouse(spark, new_work_folder(spark, "test-lost"))
    w.replace(_accounts(spark, 1), "raw.md_account_d")
    fs.rename(spark, f"{w.path('raw.md_account_d')}/{w.parts('raw.md_account_d')['']}", f"{w.root}/elsewhere")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        w.read("raw.md_account_d").count()
    with pytest.raises(RuntimeError, match="another load"):
        w._publish("raw.md_account_d", 0, {})


def test_one_day_reads_one_month_of_postings_sorted_by_day(spark, small):
    w, day = Warehouse(spark, new_work_folder(spark, "test-days")), date(2018, 3, 15)
    typed = Extracts(spark, small).postings
    w.replace(typed, "ds.ft_posting_f")
    stored = w.read("ds.ft_posting_f")
    assert stored.exceptAll(typed).isEmpty() and typed.exceptAll(stored).isEmpty()
    one_day = StoredInputs(w).postings_of(day, day)
    assert {path.split("/")[-2] for path in one_day.inputFiles()} == {"month=2018-03"}
    assert one_day.exceptAll(typed.where(F.col("oper_date") == day)).isEmpty() and not one_day.isEmpty()
    # The filter reaches Parquet, which skips blocks of rows by their range of days.
    assert "GreaterThanOrEqual(oper_date,2018-03-15)" in one_day._jdf.queryExecution().executedPlan().toString()
    march = w.read_period("ds.ft_posting_f", date(2018, 3, 1), date(2018, 3, 31)).coalesce(1)
    days = [row["oper_date"] for row in march.collect()]
    assert days == sorted(days)


def test_a_large_day_is_written_by_several_tasks(spark):
    w = Warehouse(spark, new_work_folder(spark, "test-large-day"))
    day = date(2018, 1, 1)
    amount = F.lit(Decimal(1)).cast("decimal(23,8)")
    rows = spark.range(200_000).select(
        F.lit(day).alias("on_date"), F.col("id").alias("account_rk"),
        *[amount.alias(c) for c in schemas.TURNOVER.columns if c not in ("on_date", "account_rk")],
    )
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k")
    try:
        assert w.replace_slices(rows, "dm.dm_account_turnover_f", [day]) == 200_000
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    stored = w.read_slices("dm.dm_account_turnover_f", [day])
    assert stored.count() == 200_000 and len(stored.inputFiles()) > 1


def test_an_interrupted_close_is_logged_and_repeated_in_full(spark, small):
    start, end = date(2018, 1, 1), date(2018, 1, 31)
    rerun = rerun_close(spark, small, start, end, date(2018, 1, 15))
    whole = Close.fresh(spark, small, "test-close")
    whole.close_period(start, end)
    for stored in ("stored_turnover", "stored_balances"):
        a, b = getattr(rerun, stored)(start, end), getattr(whole, stored)(start, end)
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty() and not a.isEmpty()
    assert sorted(map(tuple, rerun.stored_report().collect()), key=str) == sorted(
        map(tuple, close_period(spark, small).collect()), key=str)
    steps = run_log(rerun.audit.events()).where("step_name = 'load_dm_account_balance_f'").collect()
    assert sorted(r["status"] for r in steps) == ["FAILED", "SUCCESS"]
