"""Typed loads, the keyed merge and the warehouse's write patterns."""

from __future__ import annotations

from datetime import date
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.operators import conform, merge
from ledgerflow.session import new_work_folder
from ledgerflow.sources.audit_log import AuditLog
from ledgerflow.sources.warehouse import Warehouse
from ledgerflow.operators.audit import run_log


@pytest.fixture()
def wh(spark):
    return Warehouse(spark, new_work_folder(spark, "test-loads"))


def balances(spark, rows):
    return spark.createDataFrame(rows, schemas.BALANCES.schema)


def test_upsert_replaces_adds_and_keeps(spark, wh):
    d = date(2018, 1, 1)
    wh.upsert(balances(spark, [(d, 1, 1, D("1")), (d, 2, 1, D("2"))]), "ds.ft_balance_f")
    wh.upsert(balances(spark, [(d, 2, None, None), (d, 3, 1, D("3"))]), "ds.ft_balance_f")
    got = sorted(tuple(r) for r in wh.read("ds.ft_balance_f").collect())
    assert got == [(d, 1, 1, D("1")), (d, 2, None, None), (d, 3, 1, D("3"))]
    # The same delivery again changes nothing.
    wh.upsert(balances(spark, [(d, 2, None, None), (d, 3, 1, D("3"))]), "ds.ft_balance_f")
    assert sorted(tuple(r) for r in wh.read("ds.ft_balance_f").collect()) == got


def test_repeated_key_fails_and_leaves_target_unchanged(spark, wh):
    d = date(2018, 1, 1)
    wh.upsert(balances(spark, [(d, 1, 1, D("1"))]), "ds.ft_balance_f")
    with pytest.raises(Exception, match="repeated"):
        wh.upsert(balances(spark, [(d, 5, 1, D("1")), (d, 5, 1, D("2"))]), "ds.ft_balance_f")
    assert [tuple(r) for r in wh.read("ds.ft_balance_f").collect()] == [(d, 1, 1, D("1"))]


def test_bad_value_fails_the_replace_and_leaves_target_unchanged(spark, wh):
    good = spark.createDataFrame([("01-01-2018", "1", "2", "1", "1")], schemas.RAW["ft_posting_f"].schema)
    wh.replace(conform.type_postings(good), "ds.ft_posting_f")
    bad = spark.createDataFrame([("01-01-2018", "1", "2", "1", "1"), ("32-01-2018", "1", "2", "1", "1")],
                                schemas.RAW["ft_posting_f"].schema)
    with pytest.raises(Exception):
        wh.replace(conform.type_postings(bad), "ds.ft_posting_f")
    assert wh.read("ds.ft_posting_f").count() == 1


def test_repeated_postings_are_kept(spark, wh):
    raw = spark.createDataFrame([("01-01-2018", "1", "2", "1", "1")] * 2, schemas.RAW["ft_posting_f"].schema)
    assert wh.replace(conform.type_postings(raw), "ds.ft_posting_f") == 2


def test_slices_replace_only_their_days_and_empty_slices_clear(spark, wh):
    t = "dm.dm_account_turnover_f"
    z = D("0")
    day1, day2 = date(2018, 3, 14), date(2018, 3, 15)
    rows = spark.createDataFrame([(day1, 1, z, z, z, z), (day2, 1, z, z, z, z), (day2, 2, z, z, z, z)],
                                 schemas.TURNOVER.schema)
    assert wh.replace_slices(rows, t, [day1, day2]) == 3
    # Rebuild day 2 with no rows at all: the day ends up empty, day 1 stays.
    empty = spark.createDataFrame([], schemas.TURNOVER.schema)
    assert wh.replace_slices(empty, t, [day2]) == 0
    got = sorted((r["on_date"], r["account_rk"]) for r in wh.read(t).collect())
    assert got == [(day1, 1)]
    # Rerunning a slice twice gives the same slice.
    wh.replace_slices(rows, t, [day2])
    wh.replace_slices(rows, t, [day2])
    assert wh.read_slices(t, [day2]).count() == 2


def test_create_tables_keeps_existing_rows(spark, wh):
    created = wh.create_tables()
    assert "ds.ft_posting_f" in created and "logs.etl_log_event" in created
    wh.upsert(balances(spark, [(date(2018, 1, 1), 1, 1, D("1"))]), "ds.ft_balance_f")
    assert wh.create_tables() == []
    assert wh.read("ds.ft_balance_f").count() == 1
    assert wh.read("dm.dm_f101_round_f").columns == schemas.F101.columns


def test_rates_collapse_deterministically(spark):
    d = date(2018, 1, 1)
    raw = spark.createDataFrame([
        ("2018-01-01", "2018-01-05", "1", "60.0", "840"),
        ("2018-01-01", None, "1", "59.0", "840"),
        ("2018-01-01", None, "1", "61.0", "839"),
        ("2018-01-02", "2018-01-02", "2", "1.00000000049", "978 "),
    ], schemas.RAW["md_exchange_rate_d"].schema)
    got = {(r["data_actual_date"], r["currency_rk"]): r for r in conform.conform_rates(raw).collect()}
    assert got[(d, 1)]["reduced_cource"] == D("61") and got[(d, 1)]["data_actual_end_date"] is None
    assert got[(date(2018, 1, 2), 2)]["reduced_cource"] == D("1.00000000")
    assert got[(date(2018, 1, 2), 2)]["code_iso_num"] == "978"


def test_currency_codes_are_cleaned(spark):
    # Made-up codes with padding and Latin-1 junk.
    raw = spark.createDataFrame([
        ("1", "2018-01-01", None, " 036 ", "Â\u0098JPY"),
        ("2", "2018-01-01", None, "   ", "usd"),
        ("3", "2018-01-01", None, "156   ", "EURO"),
    ], schemas.RAW["md_currency_d"].schema)
    got = {r["currency_rk"]: (r["currency_code"], r["code_iso_char"]) for r in conform.type_currencies(raw).collect()}
    assert got == {1: ("036", "JPY"), 2: (None, None), 3: ("156", "EUR")}


def test_accounts_are_cut_not_trimmed(spark):
    raw = spark.createDataFrame([("2018-01-01", "2999-12-31", "1", "40817810000000000001  ", "A", "1", "810  ")],
                                schemas.RAW["md_account_d"].schema)
    r = conform.type_accounts(raw).first()
    assert r["account_number"] == "40817810000000000001" and r["char_type"] == "A" and r["currency_code"] == "810"


def test_ledger_blanks_become_null(spark):
    raw = spark.createDataFrame([("А", "Ж" * 17, "  ", "s", "ss", " ", "n", "30102", "x", "А", "2018-01-01", "")],
                                schemas.RAW["md_ledger_account_s"].schema)
    r = conform.type_ledger(raw).first()
    assert r["chapter_name"] == "Ж" * 16 and r["section_number"] is None and r["ledger1_account"] is None
    assert r["end_date"] is None and r["ledger_account"] == 30102


def test_audited_failure_is_recorded_and_reraised(spark, wh):
    log = AuditLog(wh)

    def boom() -> int:
        raise ValueError("disk full")

    with pytest.raises(ValueError):
        log.audited("raw_to_ds", "load_ds_ft_posting_f", boom, {"table": "ft_posting_f"})
    log.audited("raw_to_ds", "load_ds_ft_balance_f", lambda: 7)
    runs = {r["step_name"]: r for r in run_log(log.events()).collect()}
    assert runs["load_ds_ft_posting_f"]["status"] == "FAILED"
    assert "disk full" in runs["load_ds_ft_posting_f"]["error_affected"]
    assert runs["load_ds_ft_posting_f"]["details"] == '{"table": "ft_posting_f"}'
    assert runs["load_ds_ft_balance_f"]["status"] == "SUCCESS" and runs["load_ds_ft_balance_f"]["rows_affected"] == 7
    assert runs["load_ds_ft_balance_f"]["end_time"] >= runs["load_ds_ft_balance_f"]["start_time"]


def test_run_log_rules(spark):
    from datetime import datetime as dt

    ev = spark.createDataFrame([
        (1, "p", "s", "STARTED", None, None, "{}", dt(2018, 1, 1, 10)),
        (1, "p", "s", "STARTED", None, None, "{}", dt(2018, 1, 1, 10)),
        (1, "p", "s", "SUCCESS", 5, None, "{}", dt(2018, 1, 1, 11)),
        (1, "p", "s", "FAILED", None, "boom\nline 2", "{}", dt(2018, 1, 1, 11)),
        (2, "p", "t", "STARTED", None, None, None, dt(2018, 1, 1, 12)),
        (3, "p", "u", "SUCCESS", 1, None, None, dt(2018, 1, 1, 9)),
    ], schemas.AUDIT_EVENTS.schema)
    got = {r["log_id"]: r for r in run_log(ev).collect()}
    assert got[1]["status"] == "FAILED" and got[1]["error_affected"] == "boom\nline 2"
    assert got[2]["status"] == "STARTED" and got[2]["end_time"] is None
    assert got[3]["step_name"] == "u" and got[3]["start_time"] == dt(2018, 1, 1, 9)


def test_merge_operator_raises_inside_the_job(spark):
    d = spark.createDataFrame([(1, "a"), (1, "b")], "k int, v string")
    with pytest.raises(Exception, match="repeated"):
        merge.upsert(d.limit(0), d, ["k"]).collect()
    assert merge.upsert(d.where(F.col("v") == "a"), d.where(F.col("v") == "b"), ["k"]).collect()[0]["v"] == "b"
