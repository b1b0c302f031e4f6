"""A hand-computed January: turnover, balances and Form 101 on a few made-up accounts.

Every expected value below was worked out by hand from the ledger rules; the
accounts, postings and rates are invented for the test.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.functions.dates import days_between
from ledgerflow.operators import marts, report
from ledgerflow.plans.pipeline import Close
from ledgerflow.session import new_work_folder
from ledgerflow.sources.warehouse import Warehouse

A, P, LATIN_A = "А", "П", "A"
JAN1, JAN31 = date(2018, 1, 1), date(2018, 1, 31)


class Inputs:
    def __init__(self, spark):
        acc = [
            (JAN1, JAN31, 1, "30102810000000000001", A, 34, "643"),
            (JAN1, JAN31, 2, "30111810000000000002", P, 34, "810"),
            (JAN1, JAN31, 3, "30114840000000000003", A, 35, "840"),
            (JAN1, JAN31, 4, "30220978000000000004", P, 44, "978"),
            (JAN1, JAN31, 5, "30102810000000000005", LATIN_A, 34, "643"),
        ]
        self.accounts = spark.createDataFrame(acc, schemas.ACCOUNTS.schema)
        snap = [(date(2017, 12, 31), 1, 34, D("1000")), (date(2017, 12, 31), 2, 34, D("500")),
                (date(2017, 12, 31), 3, 35, D("10")), (date(2017, 12, 31), 5, 34, D("7")),
                (date(2017, 12, 31), 9, 35, D("99"))]
        self.snapshots = spark.createDataFrame(snap, schemas.BALANCES.schema)
        rates = [(date(2017, 12, 31), date(2018, 1, 1), 35, D("50"), "840"),
                 (date(2018, 1, 2), None, 35, D("60.11111111"), "840")]
        self.rates = spark.createDataFrame(rates, schemas.RATES.schema)
        post = [
            (date(2018, 1, 1), 2, 1, D("100"), D("100")),
            (date(2018, 1, 2), 1, 3, D("74.21"), D("1.23456789")),
            (date(2018, 1, 2), 4, 2, D("5"), D("300")),
            (date(2018, 1, 3), 1, 1, D("20"), D("20")),
            (date(2018, 1, 3), 9, 2, D("3"), None),
            (date(2018, 2, 1), 2, 1, D("999"), D("999")),
        ]
        self.postings = spark.createDataFrame(post, schemas.POSTINGS.schema)
        chart = [("А", "Balance", 1, "s", "ss", 301, "n1", la, "name", "А", date(2008, 1, 1), end)
                 for la, end in ((30102, date(2050, 12, 31)), (30111, date(2050, 12, 31)),
                                 (30114, date(2050, 12, 31)), (30220, None))]
        self.ledger = spark.createDataFrame(chart, schemas.LEDGER.schema)

    def postings_of(self, start, end):
        return self.postings.where(F.col("oper_date").between(start, end))


@pytest.fixture(scope="module")
def inputs(spark):
    return Inputs(spark)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_turnover(inputs):
    t = marts.account_turnover(inputs.postings, inputs.accounts, inputs.rates, JAN1, JAN31)
    got = rows(t, "on_date", "account_rk", "credit_amount", "credit_amount_rub", "debet_amount", "debet_amount_rub")
    d1, d2, d3 = date(2018, 1, 1), date(2018, 1, 2), date(2018, 1, 3)
    assert got == sorted([
        (d1, 1, D("0"), D("0"), D("100"), D("100")),
        (d1, 2, D("100"), D("100"), D("0"), D("0")),
        (d2, 1, D("74.21"), D("74.21"), D("0"), D("0")),
        (d2, 2, D("0"), D("0"), D("300"), D("300")),
        (d2, 3, D("0"), D("0"), D("1.23456789"), D("74.21124761")),
        (d2, 4, D("5"), D("5"), D("0"), D("0")),
        (d3, 1, D("20"), D("20"), D("20"), D("20")),
        (d3, 2, D("0"), D("0"), D("0"), D("0")),
        (d3, 9, D("3"), D("3"), D("0"), D("0")),
    ])


def test_balances(inputs):
    opening = marts.opening_balance(inputs.snapshots, inputs.rates, date(2017, 12, 31))
    assert rows(opening, "account_rk", "balance_out", "balance_out_rub") == [
        (1, D("1000"), D("1000")), (2, D("500"), D("500")), (3, D("10"), D("500")),
        (5, D("7"), D("7")), (9, D("99"), D("4950"))]
    t = marts.account_turnover(inputs.postings, inputs.accounts, inputs.rates, JAN1, JAN31)
    b = marts.account_balance(inputs.accounts, opening, t, JAN1, JAN31)
    got = {(r["account_rk"], r["on_date"]): (r["balance_out"], r["balance_out_rub"]) for r in b.collect()}
    assert len(got) == 5 * 31
    assert got[(1, date(2018, 1, 1))] == (D("1100"), D("1100"))
    assert got[(3, date(2018, 1, 1))] == (D("10"), D("500"))
    assert got[(4, date(2018, 1, 1))] == (D("0"), D("0"))
    assert got[(5, date(2018, 1, 1))] == (None, None)
    for day in days_between(date(2018, 1, 2), JAN31):
        assert got[(1, day)] == (D("1025.79"), D("1025.79"))
        assert got[(2, day)] == (D("300"), D("300"))
        assert got[(3, day)] == (D("11.23456789"), D("574.21124761"))
        assert got[(4, day)] == (D("5"), D("5"))
    assert not any(acc == 9 for acc, _ in got)


def _expected_report():
    zero = D("0")

    def row(chapter, ledger, ch, where, bi, td, tc, bo):
        vals = []
        for v in (bi, td, tc, bo):
            vals += [v if where == "rub" else zero, v if where == "val" else zero, v]
        return (chapter, ledger, ch, *vals)

    return sorted([
        row("А", "30102", A, "rub", D("1000"), D("120"), D("94.21"), D("1025.79")),
        row("А", "30102", LATIN_A, "rub", D("7"), zero, zero, zero),
        row("А", "30111", P, "rub", D("500"), D("300"), D("100"), D("300")),
        row("А", "30114", A, "val", D("500"), D("74.21124761"), zero, D("574.21124761")),
        row(None, "30220", P, "val", zero, zero, D("5"), D("5")),
    ], key=lambda r: (r[1], r[2]))


def test_form_101_through_the_marts(spark, inputs):
    close = Close(inputs, Warehouse(spark, new_work_folder(spark, "worked-example")))
    close.close_period(JAN1, JAN31)
    got = sorted((tuple(r[c] for c in ("chapter", "ledger_account", "characteristic", *schemas.MEASURES))
                  for r in close.stored_report().collect()), key=lambda r: (r[1], r[2]))
    assert got == _expected_report()
    stored = close.stored_report().first()
    assert (stored["from_date"], stored["to_date"]) == (JAN1, JAN31)
    check = report.rollforward_check(close.stored_report()).collect()
    assert all(r["difference"] == 0 for r in check if r["characteristic"] in (A, P))
    assert all(r["expected_out_total"] is None for r in check if r["characteristic"] == LATIN_A)


def test_rerun_of_the_close_changes_nothing(spark, inputs):
    close = Close(inputs, Warehouse(spark, new_work_folder(spark, "worked-example-rerun")))
    close.close_period(JAN1, JAN31)
    first = sorted(map(tuple, close.stored_balances(date(2017, 12, 31), JAN31).collect()))
    close.close_period(JAN1, JAN31)
    assert sorted(map(tuple, close.stored_balances(date(2017, 12, 31), JAN31).collect())) == first
    assert close.stored_report().count() == 5


def test_as_of_balances_follow_validity(spark):
    # Made-up account 7: asset in January, liability from February, no version in March.
    acc = spark.createDataFrame([
        (date(2018, 1, 1), date(2018, 1, 31), 7, "30102810000000000007", A, 34, "643"),
        (date(2018, 2, 1), date(2018, 2, 28), 7, "30102810000000000007", P, 34, "643"),
    ], schemas.ACCOUNTS.schema)
    t = spark.createDataFrame([
        (date(2018, 1, 10), 7, D("0"), D("0"), D("10"), D("10")),
        (date(2018, 2, 10), 7, D("0"), D("0"), D("4"), D("4")),
        (date(2018, 3, 10), 7, D("0"), D("0"), D("100"), D("100")),
    ], schemas.TURNOVER.schema)
    b = marts.account_balance_as_of(acc, None, t, JAN1, date(2018, 3, 31))
    got = {r["on_date"]: r["balance_out"] for r in b.collect()}
    assert len(got) == 31 + 28
    assert got[date(2018, 1, 9)] == 0 and got[date(2018, 1, 10)] == 10
    assert got[date(2018, 2, 10)] == 6 and got[date(2018, 2, 28)] == 6


def test_movement_before_the_first_version_gives_no_balance(spark):
    acc = spark.createDataFrame([(date(2018, 1, 3), date(2018, 1, 4), 1, "1", "А", 1, "643")], schemas.ACCOUNTS.schema)
    t = spark.createDataFrame([(date(2018, 1, d), 1, D(0), D(0), D(d), D(d)) for d in (1, 4, 5)], schemas.TURNOVER.schema)
    b = marts.account_balance_as_of(acc, None, t, date(2018, 1, 1), date(2018, 1, 6))
    assert sorted((r.on_date.day, r.balance_out) for r in b.collect()) == [(3, D(0)), (4, D(4))]
