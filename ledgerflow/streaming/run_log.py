"""The run log maintained from a stream of audit events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerflow import schemas
from ledgerflow.operators.audit import decisive_events, run_log
from ledgerflow.streaming.changelog import MERGE_EVERY, ChangeLog


def log_of_runs(spark, root: str, every: int = MERGE_EVERY) -> ChangeLog:
    return ChangeLog(spark, f"{root}/run_events", schemas.AUDIT_EVENTS.schema, ["log_id"], decisive_events, every)


def current_runs(log: ChangeLog) -> DataFrame:
    """One row per run from all events so far."""
    return run_log(log.rows())


def start_run_log_stream(events: DataFrame, log: ChangeLog, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Log the events of each batch that matter for the run log.

    The stream keeps no state: repeated and late events, however late, are
    settled when the log is read or merged, and a replayed batch replaces its
    own rows.
    """
    w = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: log.write(decisive_events(batch), batch_id))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 second")
    return w.start()
