"""The run log: one report row per job and run, and an alert for every failed job."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epilake.storage.lakehouse import Lakehouse
from epilake.storage.partitioning import BY_BATCH
from epilake.storage.table import Table

logger = logging.getLogger(__name__)

TIMING_COLUMNS = {
    "job": "string",
    "started_at": "timestamp",
    "ended_at": "timestamp",
    "duration_seconds": "double",
}

_REPORT_COLUMNS = {
    "run_id": "string",
    **TIMING_COLUMNS,
    "status": "string",
    "load_mode": "string",
    "rows_in": "bigint",
    "quarantined": "bigint",
    "rejected_values": "bigint",
    "inserted": "bigint",
    "updated": "bigint",
    "deleted": "bigint",
    "batch": "string",
}

_ALERT_COLUMNS = {
    "run_id": "string",
    "job": "string",
    "raised_at": "timestamp",
    "message": "string",
    "batch": "string",
}


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


def get_job_timing(job: str, started_at: datetime) -> dict[str, object]:
    """Return a job's timing columns, using the current time as its end time."""
    ended_at = utc_now()
    return {
        "job": job,
        "started_at": started_at,
        "ended_at": ended_at,
        "duration_seconds": (ended_at - started_at).total_seconds(),
    }


class RunLog:
    """Records the jobs of one run in the ``job_reports`` and ``job_alerts`` tables.

    ``notify`` is called with the job name and the exception after an alert is written, for example
    to page the on-call engineer.
    """

    def __init__(
        self,
        lake: Lakehouse,
        run_id: str | None = None,
        notify: Callable[[str, Exception], None] | None = None,
    ) -> None:
        self.run_id = run_id or uuid.uuid4().hex
        self._notify = notify
        self._reports = lake.table("job_reports", _REPORT_COLUMNS, BY_BATCH).create()
        self._alerts = lake.table("job_alerts", _ALERT_COLUMNS, BY_BATCH)

    def reports(self) -> DataFrame:
        """Return the job reports for all runs."""
        return self._reports.read().drop("batch")

    def alerts(self) -> DataFrame:
        """Return the alerts for all runs."""
        return self._alerts.create().read().drop("batch")

    def succeeded_jobs(self, jobs: Iterable[str]) -> set[str]:
        """Return the ``jobs`` that succeeded under this run ID, in this or an earlier process."""
        df = self._reports.read_partitions([f"{self.run_id}.{job}" for job in jobs])
        succeeded_df = df.filter(
            (F.col("run_id") == self.run_id) & (F.col("status") == "succeeded")
        )
        return {row.job for row in succeeded_df.select("job").collect()}

    @contextmanager
    def job(self, name: str) -> Iterator[dict[str, object]]:
        """Time a job and record the metrics it adds to the yielded dict. Errors are re-raised."""
        metrics: dict[str, object] = {}
        started_at = utc_now()
        try:
            yield metrics
        except Exception as error:
            self._alert(name, error)
            self._report(
                get_job_timing(name, started_at) | metrics | {"status": "failed"}
            )
            if self._notify:
                self._notify(name, error)
            raise
        self._report(
            get_job_timing(name, started_at) | metrics | {"status": "succeeded"}
        )

    def _report(self, row: dict[str, object]) -> None:
        logger.info("run %s: %s", self.run_id, row)
        self._store(self._reports, row | {"batch": f"{self.run_id}.{row['job']}"})

    def _alert(self, job: str, error: Exception) -> None:
        message = f"{type(error).__name__}: {error}"
        logger.error("run %s: %s failed with %s", self.run_id, job, message)
        row = {
            "job": job,
            "raised_at": utc_now(),
            "message": message,
            "batch": uuid.uuid4().hex,
        }
        self._store(self._alerts.create(), row)

    def _store(self, table: Table, row: Mapping[str, object]) -> None:
        """Write a row to its own partition, so concurrent jobs do not conflict."""
        values = {"run_id": self.run_id, **row}
        columns = [F.lit(values.get(name)).alias(name) for name in table.columns]
        table.replace_partitions(table.spark.range(0, 1, 1, 1).select(*columns))
