"""Loads that set bad rows aside, worked out by hand."""

from __future__ import annotations

from datetime import date

from ledgerflow.operators.audit import run_log
from ledgerflow.plans.loads import SOURCE_TABLES, conform_tables, quarantine_load
from ledgerflow.session import new_work_folder
from ledgerflow.sources.audit_log import AuditLog
from ledgerflow.sources.extracts import Extracts
from ledgerflow.sources.warehouse import Warehouse

ACCOUNT = "data_actual_date string, data_actual_end_date string, account_rk string, account_number string, char_type string, currency_rk string, currency_code string"


def test_bad_rows_are_listed_and_good_ones_loaded(spark):
    w = Warehouse(spark, new_work_folder(spark, "test-quarantine"))
    log = AuditLog(w)
    postings = [("1-2-2018", "7", "8", "1.5", None), ("31-02-2018", "7", "x", "1.5", "2"), ("1-2-2018", "7", "8", "n/a", "2"),
                ("1-2-2018", "7", "8", "n/a", "2"), (None, "7", "8", "1", "2")]
    accounts = [("2018-01-01", "2999-12-31", "1", "4" * 25, "А", "1", "643"),
                ("2018-01-02", "2999-12-31", "2", "n/a", "А", "1", "643"), ("2018-01-02", "soon", "02", "4", "А", "1", "643"),
                ("soon", "2999-12-31", "3", "4", "А", "1", "643"), ("soon", "2999-12-31", "3", "4", "А", "1", "643")]
    rates = [("2018-01-01", "2018-01-02", "1", "2.5", "840"), ("2018-01-01", "2018-01-03", "1", "2.75", "840")]
    found = quarantine_load(w, log, {
        "ft_posting_f": spark.createDataFrame(
            postings, "oper_date string, credit_account_rk string, debet_account_rk string, credit_amount string, debet_amount string"),
        "md_account_d": spark.createDataFrame(accounts, ACCOUNT),
        "md_exchange_rate_d": spark.createDataFrame(
            rates, "data_actual_date string, data_actual_end_date string, currency_rk string, reduced_cource string, code_iso_num string"),
    })
    bad, repeated = "bad value", "repeated key"
    undated = "soon;2999-12-31;3;4;А;1;643"
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("ft_posting_f", "31-02-2018;7;x;1.5;2", "oper_date", "31-02-2018", bad),
        ("ft_posting_f", "31-02-2018;7;x;1.5;2", "debet_account_rk", "x", bad),
        ("ft_posting_f", "1-2-2018;7;8;n/a;2", "credit_amount", "n/a", bad),
        ("ft_posting_f", "1-2-2018;7;8;n/a;2", "credit_amount", "n/a", bad),
        ("ft_posting_f", ";7;8;1;2", "oper_date", None, bad),
        ("md_account_d", "2018-01-02;2999-12-31;2;n/a;А;1;643", None, None, repeated),
        ("md_account_d", "2018-01-02;soon;02;4;А;1;643", None, None, repeated),
        ("md_account_d", "2018-01-02;soon;02;4;А;1;643", "data_actual_end_date", "soon", bad),
        ("md_account_d", undated, "data_actual_date", "soon", bad),
        ("md_account_d", undated, "data_actual_date", "soon", bad),
    ], key=str)
    assert [row["oper_date"] for row in w.read("ds.ft_posting_f").collect()] == [date(2018, 2, 1)]
    assert [row["account_number"] for row in w.read("ds.md_account_d").collect()] == ["4" * 20]
    assert [str(row["reduced_cource"]) for row in w.read("ds.md_exchange_rate_d").collect()] == ["2.75000000"]
    assert {(row["step_name"], row["status"], row["rows_affected"]) for row in run_log(log.events()).collect()} == {
        (f"load_ds_{table}", "SUCCESS", 1) for table in ("ft_posting_f", "md_account_d", "md_exchange_rate_d")}


def test_deliveries_without_faults_load_as_usual(spark, small):
    x = Extracts(spark, small)
    raws = {table: x.raw(table) for table in SOURCE_TABLES}
    careful, usual = (Warehouse(spark, new_work_folder(spark, "test-quarantine")) for _ in range(2))
    assert quarantine_load(careful, AuditLog(careful), raws).isEmpty()
    conform_tables(usual, AuditLog(usual), raws)
    for table in SOURCE_TABLES:
        a, b = careful.read(f"ds.{table}"), usual.read(f"ds.{table}")
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty() and not a.isEmpty()
