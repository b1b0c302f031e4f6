"""Load jobs: source files to raw tables, raw tables to typed tables, the
account feed merge, and the Form 101 exchange file."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.functions.dates import report_period
from ledgerflow.operators import audit, conform, report
from ledgerflow.plans.marts import close_year_into
from ledgerflow.plans.pipeline import REPORT, YEAR_END, YEAR_START, Close, StoredInputs
from ledgerflow.session import new_work_folder
from ledgerflow.sources import delimited
from ledgerflow.sources.audit_log import AuditLog
from ledgerflow.sources.extracts import Extracts
from ledgerflow.sources.warehouse import LAYER_OF, Warehouse

SOURCE_TABLES = ("ft_balance_f", "ft_posting_f", "md_account_d", "md_currency_d", "md_exchange_rate_d",
                 "md_ledger_account_s")
FILE_ENCODING = {"md_currency_d": delimited.LATIN1}


def _fresh(spark: SparkSession, purpose: str) -> tuple[Warehouse, AuditLog]:
    w = Warehouse(spark, new_work_folder(spark, purpose))
    return w, AuditLog(w)


# -- source files -> raw tables ----------------------------------------------

def load_raw_file(w: Warehouse, log: AuditLog, path: str, table: str) -> int:
    """Replace a raw table with a file's rows, audited as ``csv_to_raw``."""
    enc = FILE_ENCODING.get(table, delimited.UTF8)

    def write() -> int:
        return w.replace(delimited.read_raw_file(w.spark, path, table, enc), f"raw.{table}")

    return log.audited("csv_to_raw", f"load_raw_{table}", write, {"file": path, "encoding": enc})


def load_raw_files(w: Warehouse, log: AuditLog, files: Mapping[str, str]) -> DataFrame:
    """Load each file into its raw table independently; one failure does not stop
    the others.  Returns ``(table_name, rows_loaded)`` of the loads that succeeded."""
    counts = []
    for table, path in files.items():
        try:
            counts.append((table, load_raw_file(w, log, path, table)))
        except Exception:  # recorded as FAILED by the audit log
            continue
    return w.spark.createDataFrame(counts, "table_name string, rows_loaded bigint")


# -- raw tables -> typed tables ----------------------------------------------

def conform_table(w: Warehouse, log: AuditLog, raw: DataFrame, table: str) -> int:
    """Type one raw table and write it to the typed layer, audited as ``raw_to_ds``.

    Postings replace the typed table; the other tables are upserted on their key.
    """
    typed = conform.conform_rates(raw) if table == "md_exchange_rate_d" else conform.TYPERS[table](raw)
    target = f"ds.{table}"

    def write() -> int:
        return w.replace(typed, target) if table == "ft_posting_f" else w.upsert(typed, target)

    return log.audited("raw_to_ds", f"load_ds_{table}", write, {"table": table})


def conform_tables(w: Warehouse, log: AuditLog, raws: Mapping[str, DataFrame]) -> DataFrame:
    """Run the typed loads independently; returns each typed table's row count."""
    counts = []
    for table, raw in raws.items():
        try:
            conform_table(w, log, raw, table)
        except Exception:  # recorded as FAILED by the audit log
            pass
        counts.append((table, w.read(f"ds.{table}").count()))
    return w.spark.createDataFrame(counts, "table_name string, rows bigint")


def quarantine_load(w: Warehouse, log: AuditLog, deliveries: Mapping[str, DataFrame]) -> DataFrame:
    """Load the good rows of each delivery and set the bad ones aside.

    Bad rows are stored in ``logs.etl_bad_row``, replacing those of the load
    before, ahead of any typed table: no row is lost if the job stops between.
    Each table's load is one audited run with the number of rows loaded.
    Returns the bad rows, one per fault.
    """
    examined = {table: conform.examine(raw, table) for table, raw in deliveries.items()}
    faults = [conform.bad_rows(rows, table) for table, rows in examined.items()]
    w.replace(reduce(DataFrame.unionByName, faults), "logs.etl_bad_row")
    for table, rows in examined.items():
        good, write = conform.good_rows(rows, table), w.replace if table == "ft_posting_f" else w.upsert
        log.audited("raw_to_ds", f"load_ds_{table}", partial(write, good, f"ds.{table}"), {"table": table})
    return w.read("logs.etl_bad_row")


def _conform_job(spark: SparkSession, folder: str, table: str) -> DataFrame:
    w, log = _fresh(spark, f"conform-{table}")
    conform_table(w, log, Extracts(spark, folder).raw(table), table)
    return w.read(f"ds.{table}")


def conform_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed postings, replacing the typed table; repeats kept."""
    return _conform_job(spark, folder, "ft_posting_f")


def conform_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Typed balance snapshots, upserted on (on_date, account_rk)."""
    return _conform_job(spark, folder, "ft_balance_f")


def conform_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Typed account versions, upserted on (data_actual_date, account_rk)."""
    return _conform_job(spark, folder, "md_account_d")


def conform_currencies(spark: SparkSession, folder: str) -> DataFrame:
    """Typed currency versions with cleaned codes, upserted on (currency_rk, data_actual_date)."""
    return _conform_job(spark, folder, "md_currency_d")


def conform_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rates, one per (data_actual_date, currency_rk), upserted on that key."""
    return _conform_job(spark, folder, "md_exchange_rate_d")


def conform_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Typed chart of accounts, upserted on (ledger_account, start_date)."""
    return _conform_job(spark, folder, "md_ledger_account_s")


def conform_all(spark: SparkSession, folder: str) -> DataFrame:
    """All six typed loads into an empty warehouse, with each typed table's row count."""
    w, log = _fresh(spark, "conform-all")
    x = Extracts(spark, folder)
    return conform_tables(w, log, {t: x.raw(t) for t in SOURCE_TABLES})


def upsert_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the next delivery of the account feed into the stored typed accounts."""
    w, log = _fresh(spark, "upsert-accounts")
    return merge_accounts(w, log, Extracts(spark, folder))


def merge_accounts(w: Warehouse, log: AuditLog, x: Extracts) -> DataFrame:
    """Store the typed accounts, then the next delivery over them; returns the stored accounts."""
    conform_table(w, log, x.raw("md_account_d"), "md_account_d")
    log.audited("raw_to_ds", "load_ds_md_account_d",
                lambda: w.upsert(x.account_delta, "ds.md_account_d"), {"delivery": "md_account_d_delta"})
    return w.read("ds.md_account_d")


def restate_year(spark: SparkSession, folder: str, start: date = YEAR_START, end: date = YEAR_END) -> DataFrame:
    """Close the year, apply the next account delivery, and build marts and reports again.

    The reports as first submitted are kept as the report copy.  Returns the
    report rows that changed.
    """
    c = close_year_into(spark, folder, "restate-year", start, end)
    c.w.create_like("dm.dm_f101_round_f_v2", REPORT)
    c.w.replace(c.stored_report(), "dm.dm_f101_round_f_v2")
    corrected = Extracts(spark, folder)
    corrected.accounts = merge_accounts(c.w, c.audit, corrected)
    again = Close(corrected, c.w)
    again.turnover(start, end)
    again.balances(start, end)
    again.reports_by_month(start, end)
    return report.report_changes(c.w.read("dm.dm_f101_round_f_v2"), again.stored_report())


def create_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Declare every table of the warehouse, then show that declaring them again
    leaves loaded tables and their rows untouched.

    Returns ``(table_name, columns, rows)`` per table after the second declaration.
    """
    w, log = _fresh(spark, "create-tables")
    w.create_tables()
    x = Extracts(spark, folder)
    conform_tables(w, log, {t: x.raw(t) for t in SOURCE_TABLES})
    w.create_tables()
    w.create_like("dm.dm_f101_round_f_v2", "dm.dm_f101_round_f")
    rows = [(t, len(LAYER_OF[t][2].columns), w.read(t).count()) for t in sorted(LAYER_OF)]
    return spark.createDataFrame(rows, "table_name string, columns int, rows bigint")


def audited_load(spark: SparkSession, folder: str) -> DataFrame:
    """The audit wrapper around loads of the postings delivery.

    First the typed postings load, which succeeds.  Then the same delivery
    merged as if each posting were keyed by day and both accounts: postings
    repeat, so the merge rejects the delivery, the failure is recorded with
    its error text, and the typed table keeps its rows.  Returns the run log.
    """
    w, log = _fresh(spark, "audited-load")
    x = Extracts(spark, folder)
    conform_table(w, log, x.raw("ft_posting_f"), "ft_posting_f")
    try:
        log.audited("raw_to_ds", "merge_ds_ft_posting_f",
                    lambda: w.upsert(x.postings, "ds.ft_posting_f",
                                     ["oper_date", "credit_account_rk", "debet_account_rk"]))
    except Exception:
        pass
    return audit.run_log(log.events())


# -- Form 101 exchange file ----------------------------------------------------

def export_f101(c: Close, path: str, periods: list[tuple[date, date]] | None = None) -> int:
    """Export the reports of ``periods``, or all stored ones, to ``path``, audited as ``csv_export_f101``."""
    return c.audit.audited("csv_export_f101", "export_dm_f101_round_f",
                           lambda: delimited.export_report(c.stored_report(periods), path), {"file": path})


def import_f101(c: Close, path: str) -> int:
    """Replace the report copy with a file's rows, audited as ``csv_import_f101``."""
    c.w.create_like("dm.dm_f101_round_f_v2", "dm.dm_f101_round_f")
    return c.audit.audited("csv_import_f101", "load_dm_f101_round_f_v2",
                           lambda: c.w.replace(delimited.import_report(c.w.spark, path), "dm.dm_f101_round_f_v2"),
                           {"file": path})


def check_f101_copy(c: Close) -> DataFrame:
    """Every figure in which the imported copy differs from the stored reports."""
    return report.copy_differences(c.stored_report(), c.w.read("dm.dm_f101_round_f_v2"))


def f101_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Close the year, export the stored reports and return the file's lines."""
    c = close_year_into(spark, folder, "f101-export")
    path = f"{c.w.root}/export/dm_f101_round_f.csv"
    export_f101(c, path)
    return delimited.file_lines(spark, path)


def f101_csv_import(spark: SparkSession, folder: str) -> DataFrame:
    """Close the year, export the reports, and import the file into the report copy."""
    c = close_year_into(spark, folder, "f101-import")
    path = f"{c.w.root}/export/dm_f101_round_f.csv"
    export_f101(c, path)
    import_f101(c, path)
    return c.w.read("dm.dm_f101_round_f_v2")


def month_close(spark: SparkSession, files: Mapping[str, str], root: str, start: date, end: date) -> DataFrame:
    """From source files to the exported report of one period.

    Raw loads, typed loads, the period's marts and report, then the export;
    a failing step stops the later ones.  Returns the report rows read back
    from the exported file.
    """
    w = Warehouse(spark, root)
    log = AuditLog(w)
    for table in SOURCE_TABLES:
        load_raw_file(w, log, files[table], table)
    for table in SOURCE_TABLES:
        conform_table(w, log, w.read(f"raw.{table}"), table)
    c = Close(StoredInputs(w), w)
    c.close_period(start, end)
    path = f"{root}/export/dm_f101_round_f.csv"
    export_f101(c, path, [report_period(end + timedelta(days=1))])
    return delimited.import_report(spark, path)
