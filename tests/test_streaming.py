"""Streaming turnover and run log on small made-up feeds, against batch results."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal as D

from pyspark.errors import StreamingQueryException

from ledgerflow import schemas
from ledgerflow.operators.conform import type_postings
from ledgerflow.operators.audit import run_log
from ledgerflow.session import new_work_folder
from ledgerflow.streaming import run_log as run_log_stream

Y0, Y1 = date(2018, 1, 1), date(2018, 12, 31)
RAW = "oper_date string, credit_account_rk long, debet_account_rk long, credit_amount string, debet_amount string"

# Made-up postings, in arrival order: a repeat, a posting arriving after later
# days, one account on both sides and a NULL amount.
BATCHES = [
    [("01-01-2018", 1, 2, "10.00", "10.00"), ("01-01-2018", 1, 2, "10.00", "10.00")],
    [("05-03-2018", 3, 3, "7.5", "7.5"), ("2-1-2018", 2, 1, None, "4.123456789")],
    [("01-01-2018", 2, 3, "1", "1")],
]


def _accounts_and_rates(spark):
    acc = spark.createDataFrame([
        (date(2017, 1, 1), date(2999, 12, 31), 1, "30102810000000000001", "А", 1, "643"),
        (date(2017, 1, 1), date(2999, 12, 31), 2, "30114840000000000002", "А", 2, "840"),
    ], schemas.ACCOUNTS.schema)
    rates = spark.createDataFrame([(date(2017, 12, 1), None, 2, D("60.5"), "840")], schemas.RATES.schema)
    return acc, rates


def _write_batches(spark, folder, batches, schema):
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_stream_run_log_equals_batch(spark):
    root = new_work_folder(spark, "test-run-log-stream")
    src = f"{root}/source"
    t = datetime
    # Made-up audit events: a repeat, a late STARTED and a run that never ends.
    batches = [
        [(1, "p", "s", "SUCCESS", 5, None, None, t(2018, 1, 1, 10, 5)),
         (1, "p", "s", "SUCCESS", 5, None, None, t(2018, 1, 1, 10, 5))],
        [(2, "p", "u", "STARTED", None, None, '{"a": 1}', t(2018, 1, 1, 11))],
        [(1, "p", "s", "STARTED", None, None, None, t(2018, 1, 1, 10))],
    ]
    _write_batches(spark, src, batches, schemas.AUDIT_EVENTS.schema)
    log = run_log_stream.log_of_runs(spark, root, every=2)

    class StopsAfterMerging:
        """Ends the job in the last batch, after its rows were written and the log was merged."""

        def write(self, rows, batch_id):
            log.write(rows, batch_id)
            if batch_id == 2:
                raise RuntimeError("stopped before the batch was committed")

    for sink in (StopsAfterMerging(), log):
        stream = spark.readStream.schema(schemas.AUDIT_EVENTS.schema).option("maxFilesPerTrigger", 1).parquet(src)
        try:
            run_log_stream.start_run_log_stream(stream, sink, f"{root}/checkpoint").awaitTermination()
        except StreamingQueryException:
            assert sink is not log
    assert [folder.rsplit("/", 1)[-1] for folder in log.folders()] == ["until=1", "batch_id=2"]
    runs = run_log_stream.current_runs(log)
    everything = spark.createDataFrame([r for b in batches for r in b], schemas.AUDIT_EVENTS.schema)
    assert _rows(runs) == _rows(run_log(everything))
    got = {r["log_id"]: r for r in runs.collect()}
    assert got[1]["status"] == "SUCCESS" and got[1]["start_time"] == t(2018, 1, 1, 10)
    assert got[2]["status"] == "STARTED" and got[2]["end_time"] is None
