"""Account histories, load gaps and report changes on small made-up rows with results worked out by hand."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal as D

from ledgerflow import schemas
from ledgerflow.operators import analytics, audit, lookup, report
from ledgerflow.plans import loads, marts
from ledgerflow.plans.pipeline import YEAR_END, YEAR_START

A = "А"
NEVER = date(2999, 12, 31)


def test_account_history_has_no_overlaps(spark):
    rows = [
        # A later version ends first, so the earlier one applies again.
        (date(2018, 1, 1), date(2018, 12, 31), 1, "30102", A, 34, "643"),
        (date(2018, 3, 1), date(2018, 3, 31), 1, "30103", A, 34, "643"),
        # Equal values in adjoining versions are one run; a gap splits runs.
        (date(2018, 1, 1), date(2018, 1, 31), 2, "30102", A, 35, "840"),
        (date(2018, 2, 1), date(2018, 2, 28), 2, "30102", A, 35, "840"),
        (date(2018, 3, 2), NEVER, 2, "30102", A, 35, "840"),
        # Ends before it starts.
        (date(2018, 5, 1), date(2018, 4, 1), 3, "30102", A, 34, "643"),
    ]
    history = lookup.account_history(spark.createDataFrame(rows, schemas.ACCOUNTS.schema))
    assert sorted(tuple(r)[:4] for r in history.collect()) == [
        (1, date(2018, 1, 1), date(2018, 2, 28), "30102"),
        (1, date(2018, 3, 1), date(2018, 3, 31), "30103"),
        (1, date(2018, 4, 1), date(2018, 12, 31), "30102"),
        (2, date(2018, 1, 1), date(2018, 2, 28), "30102"),
        (2, date(2018, 3, 2), NEVER, "30102"),
    ]


def test_history_gives_the_version_of_every_posting_day(spark, small):
    history = marts.account_history(spark, small).withColumnRenamed("account_rk", "_acc")
    by_day = marts.account_on_date(spark, small).where("account_number IS NOT NULL")
    columns = ["account_number", "char_type", "currency_rk", "currency_code"]
    days = by_day.select("account_rk", "on_date")
    found = days.join(history, (days["account_rk"] == history["_acc"]) & days["on_date"].between(
        history["valid_from"], history["valid_to"])).select("account_rk", "on_date", *columns)
    expected = by_day.select("account_rk", "on_date", *columns)
    assert found.count() == expected.count() > 0
    assert found.exceptAll(expected).isEmpty()


def test_load_gaps(spark):
    def run(log_id, status, day, hour, step="turnover"):
        return (log_id, "marts", step, status, f'{{"on_date": "{day}"}}', datetime(2018, 2, 1, hour),
                None if status == "STARTED" else datetime(2018, 2, 1, hour, 30))

    rows = [
        run(1, "SUCCESS", "2018-01-01", 1),
        run(2, "SUCCESS", "2018-01-02", 1), run(3, "FAILED", "2018-01-02", 2),
        run(4, "STARTED", "2018-01-03", 5), run(5, "SUCCESS", "2018-01-03", 5),
        (8, "marts", "period", "SUCCESS", '{"start_date": "2017-12-30", "end_date": "2018-01-03"}', datetime(2018, 2, 1, 3),
         datetime(2018, 2, 1, 4)),
        run(6, "SUCCESS", "2018-01-4", 1), run(7, "SUCCESS", "2018-01-04", 1, "other"),
    ]
    runs = spark.createDataFrame(rows, "log_id long, process_name string, step_name string, status string, "
                                       "details string, start_time timestamp, end_time timestamp")
    gaps = audit.load_gaps(runs, "marts", ["turnover"], date(2018, 1, 1), date(2018, 1, 4))
    assert sorted(map(tuple, gaps.collect())) == [
        ("turnover", date(2018, 1, 2), "FAILED", datetime(2018, 2, 1, 1, 30)),
        ("turnover", date(2018, 1, 4), None, None),
    ]
    gaps = audit.load_gaps(runs, "marts", ["period"], date(2018, 1, 1), date(2018, 1, 4))
    assert [row["on_date"] for row in gaps.collect()] == [date(2018, 1, 4)]


def test_report_changes(spark):
    def rows(*values):
        period = (date(2018, 1, 1), date(2018, 1, 31))
        data = [(*period, chapter, ledger, A, *[D(v)] * 12) for chapter, ledger, v in values]
        return spark.createDataFrame(data, ", ".join(
            ["from_date date, to_date date, chapter string, ledger_account string, characteristic string",
             *[f"{m} decimal(23,8)" for m in schemas.MEASURES]]))

    changes = report.report_changes(rows((A, "1", 5), (None, "2", 7), (A, "3", 0)), rows((A, "1", 5), (None, "2", 9), (A, "4", 1)))
    got = sorted((r["ledger_account"], r["change"], r["turn_deb_val_change"]) for r in changes.collect())
    assert got == [("2", "changed", D(2)), ("3", "removed", D(0)), ("4", "added", D(1))]


def test_copy_differences(spark):
    period = (date(2018, 1, 1), date(2018, 1, 31))

    def rows(*lines):
        columns = ["from_date date, to_date date, chapter string, ledger_account string, characteristic string",
                   *[f"{m} decimal(23,8)" for m in schemas.MEASURES]]
        return spark.createDataFrame([(*period, chapter, ledger, A, D(v), *[D(0)] * 11) for chapter, ledger, v in lines],
                                     ", ".join(columns))

    own = rows((None, "1", "1.005"), (A, "2", 5), (A, "3", 0))
    assert report.copy_differences(own, own).isEmpty()
    found = report.copy_differences(own, rows((A, "2", 5), (None, "1", "1.01"), (A, "4", 2))).collect()
    by_line = {}
    for row in found:
        by_line.setdefault(row["ledger_account"], {})[row["measure"]] = (row["report_value"], row["copy_value"])
    assert by_line.pop("1") == {"balance_in_rub": (D("1.005"), D("1.01"))}
    assert by_line == {"3": {m: (D(0), None) for m in schemas.MEASURES},
                       "4": {m: (None, D(2) if m == "balance_in_rub" else D(0)) for m in schemas.MEASURES}}


def test_revaluation_entries(spark):
    """Two months with a rate and one without; an asset and a liability of 10 and 100 units."""
    ends = [date(2018, 1, 31), date(2018, 2, 28), date(2018, 3, 31)]
    balances = spark.createDataFrame(
        [(day, account, D(units), D(rub)) for account, units in ((1, 10), (2, 100)) for day, rub in zip(ends, (500, 500, 520))],
        schemas.BALANCE_MART.schema)
    accounts = spark.createDataFrame(
        [(date(2017, 1, 1), date(2999, 12, 31), account, "4" * 20, kind, 7, "840") for account, kind in ((1, A), (2, "П"))],
        schemas.ACCOUNTS.schema)
    rates = spark.createDataFrame([(ends[0], ends[0], 7, D(60), "840"), (ends[2], None, 7, D(55), "840")], schemas.RATES.schema)
    entries = analytics.revaluation_entries(balances, accounts, rates, date(2018, 1, 1), date(2018, 12, 31))
    assert sorted(tuple(row)[:2] + tuple(row)[3:] for row in entries.collect()) == [
        (ends[0], 1, D(500), D(600), D(100), "debit"), (ends[0], 2, D(500), D(6000), D(5500), "credit"),
        (ends[2], 1, D(620), D(550), D(-70), "credit"), (ends[2], 2, D(6020), D(5500), D(-520), "debit"),
    ]


def test_restated_year_differs_by_the_listed_changes(spark, small):
    changes = loads.restate_year(spark, small).cache()
    before = marts.close_year(spark, small, YEAR_START, YEAR_END)
    removed = changes.where("change = 'removed'").select(*report.REPORT_KEY)
    assert changes.count() > 0
    assert removed.exceptAll(before.select(*report.REPORT_KEY)).isEmpty()
    added = changes.where("change = 'added'").select(*report.REPORT_KEY)
    assert added.intersect(before.select(*report.REPORT_KEY)).isEmpty()
