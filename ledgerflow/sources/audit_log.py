"""The audit trail: step runs recorded as events in ``logs.etl_log_event``.

A run appends a ``STARTED`` event, then ``SUCCESS`` with the rows written or
``FAILED`` with the error text.  Events are only ever appended, so a failure
is recorded even when the step's own write was abandoned; ``run_log`` turns
the events into one row per run.

Each event is one JSON line in its own small file in the events folder,
written straight to the file system: recording an event costs no Spark job,
and the folder reads as a table with the events' schema.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from datetime import datetime, timezone
from typing import Any

from ledgerflow.sources import fs
from ledgerflow.sources.warehouse import Warehouse

EVENTS = "logs.etl_log_event"


def new_log_id() -> int:
    """A random positive 63-bit run id; no sequence has to be shared."""
    return uuid.uuid4().int >> 65


def details_json(details: dict[str, Any] | None) -> str | None:
    if details is None:
        return None
    return json.dumps({k: (v.isoformat() if hasattr(v, "isoformat") else v) for k, v in details.items()})


class AuditLog:
    """Appends audit events to a warehouse."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def event(self, log_id: int, process: str, step: str, status: str, rows: int | None = None,
              error: str | None = None, details: str | None = None) -> None:
        now = datetime.now(timezone.utc)
        record = {
            "log_id": log_id, "process_name": process, "step_name": step, "status": status,
            "rows_affected": rows, "error_affected": error, "details": details,
            "event_time": now.strftime("%Y-%m-%dT%H:%M:%S.%fZ"),
        }
        name = f"{now.strftime('%Y%m%dT%H%M%S%f')}-{log_id}-{status}.json"
        fs.write_text(self.warehouse.spark, f"{self.folder}/{name}", json.dumps(record, ensure_ascii=False) + "\n")

    @property
    def folder(self) -> str:
        return self.warehouse.path(EVENTS)

    def start(self, process: str, step: str, details: dict[str, Any] | None = None) -> tuple[int, str, str, str | None]:
        """Record STARTED for a new run; returns the run's handle."""
        run = (new_log_id(), process, step, details_json(details))
        self.event(run[0], process, step, "STARTED", details=run[3])
        return run

    def succeeded(self, run: tuple[int, str, str, str | None], rows: int) -> None:
        self.event(run[0], run[1], run[2], "SUCCESS", rows=int(rows), details=run[3])

    def failed(self, run: tuple[int, str, str, str | None], exc: BaseException) -> None:
        self.event(run[0], run[1], run[2], "FAILED", error=f"{type(exc).__name__}: {exc}", details=run[3])

    def audited(self, process: str, step: str, write: Callable[[], int],
                details: dict[str, Any] | None = None) -> int:
        """Run ``write`` (which returns its row count) as one audited step.

        Records STARTED, then SUCCESS with the count, or FAILED with the error
        text, and re-raises the error.
        """
        run = self.start(process, step, details)
        try:
            rows = write()
        except Exception as exc:
            self.failed(run, exc)
            raise
        self.succeeded(run, rows)
        return rows

    def events(self):
        """All recorded events as a DataFrame."""
        return self.warehouse.read(EVENTS)
