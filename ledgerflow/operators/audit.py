"""Run log and step statistics from audit events."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FINAL = ("SUCCESS", "FAILED")


def run_log(events: DataFrame) -> DataFrame:
    """One row per run (``log_id``) with its final state.

    Exact repeats of an event count once.  Name, step and parameters come from
    the STARTED event (else the earliest event); the start time is the earliest
    event.  The final event is the latest SUCCESS or FAILED by time, FAILED
    winning a tie; a run without one stays ``STARTED`` with no end.
    All of it is a single aggregation by ``log_id``.
    """
    status = F.col("status")
    head_order = F.struct((status == "STARTED").alias("started"), (-F.unix_micros("event_time")).alias("early"))
    head = F.struct("process_name", "step_name", "details")
    final_order = F.when(status.isin(*FINAL), F.struct("event_time", (status == "FAILED").alias("failed")))
    final = F.struct("status", "rows_affected", "error_affected", "event_time")
    g = events.groupBy("log_id").agg(
        F.max_by(head, head_order).alias("h"),
        F.min("event_time").alias("start_time"),
        F.max_by(final, final_order).alias("f"),
    )
    return g.select(
        "log_id",
        F.col("h.process_name").alias("process_name"),
        F.col("h.step_name").alias("step_name"),
        F.coalesce(F.col("f.status"), F.lit("STARTED")).alias("status"),
        F.col("f.rows_affected").alias("rows_affected"),
        F.col("f.error_affected").alias("error_affected"),
        F.col("h.details").alias("details"),
        "start_time",
        F.col("f.event_time").alias("end_time"),
    )


def decisive_events(events: DataFrame) -> DataFrame:
    """The events that decide a run's row in ``run_log``, at most three per run.

    ``run_log`` gives the same rows for them as for all events, and so it does
    when they are mixed with other events or with themselves again.
    """
    event = F.struct(*events.columns)
    status = F.col("status")
    chosen = events.groupBy("log_id").agg(
        F.array(
            F.max_by(event, F.struct((status == "STARTED").alias("started"), (-F.unix_micros("event_time")).alias("early"))),
            F.min_by(event, F.col("event_time")),
            F.max_by(event, F.when(status.isin(*FINAL), F.struct("event_time", (status == "FAILED").alias("failed")))),
        ).alias("_events")
    )
    return chosen.select(F.inline(F.array_distinct(F.array_compact("_events"))))


def load_gaps(runs: DataFrame, process: str, steps: Sequence[str], start: date, end: date) -> DataFrame:
    """Per step, the days of ``[start, end]`` that no run loaded or whose last run did not succeed.

    A run loads the day that its parameter ``on_date`` names, or all days from
    ``start_date`` to ``end_date``.  The last run is the one that started last.  ``last_success`` is the end of the latest
    successful run, if there was one.
    """
    def parameter(name: str) -> Column:
        text = F.get_json_object("details", f"$.{name}")
        return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))

    first = F.greatest(F.coalesce(parameter("on_date"), parameter("start_date")), F.lit(start))
    final = F.least(F.coalesce(parameter("on_date"), parameter("end_date")), F.lit(end))
    known = parameter("on_date").isNotNull() | (parameter("start_date").isNotNull() & parameter("end_date").isNotNull())
    loads = runs.where((F.col("process_name") == process) & F.col("step_name").isin(*steps)).where(known & (first <= final))
    last = loads.withColumn("on_date", F.explode(F.sequence(first, final))).groupBy("step_name", "on_date").agg(
        F.max_by("status", F.struct("start_time", "log_id")).alias("last_status"),
        F.max(F.when(F.col("status") == "SUCCESS", F.col("end_time"))).alias("last_success"),
    )
    days = runs.sparkSession.createDataFrame([(s,) for s in steps], "step_name string").select(
        "step_name", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("on_date"))
    return days.join(last, ["step_name", "on_date"], "left").where("last_status IS NULL OR last_status != 'SUCCESS'")


def _seconds(runs: DataFrame):
    return (F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(1_000_000.0)


def step_stats(runs: DataFrame) -> DataFrame:
    """Per process and step: runs by outcome, rows written, mean and longest duration."""
    secs = F.when(F.col("end_time").isNotNull(), _seconds(runs))
    st = F.col("status")
    return runs.groupBy("process_name", "step_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(st == "SUCCESS", 1)).alias("succeeded"),
        F.count(F.when(st == "FAILED", 1)).alias("failed"),
        F.count(F.when(st == "STARTED", 1)).alias("unfinished"),
        F.sum(F.when(st == "SUCCESS", F.col("rows_affected"))).alias("rows_written"),
        F.avg(secs).alias("avg_seconds"),
        F.max(secs).alias("max_seconds"),
    )


def step_duration_quantiles(runs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 duration per step (Greenwald-Khanna sketch,
    rank error at most ``1/accuracy`` of the runs), with the exact run count."""
    done = runs.where(F.col("end_time").isNotNull()).withColumn("secs", _seconds(runs))
    q = F.percentile_approx("secs", [0.5, 0.9, 0.99], accuracy)
    return done.groupBy("process_name", "step_name").agg(F.count(F.lit(1)).alias("runs"), q.alias("q")).select(
        "process_name", "step_name", "runs",
        F.col("q")[0].alias("p50_seconds"), F.col("q")[1].alias("p90_seconds"), F.col("q")[2].alias("p99_seconds"),
    )
