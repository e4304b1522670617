"""Run tracking: record each run's stages, row counts, errors and data quality findings."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass
from types import TracebackType
from typing import Any

from pyspark.sql import DataFrame

from clientmart.functions.sql import literal
from clientmart.operators.ranking import last_per_key
from clientmart.settings import Settings, utc_now
from clientmart.sources.files import Folder, Journal
from clientmart.sources.tables import Written
from clientmart.sources.warehouse import Draft, Warehouse

DQ_FAILURES = "dq_failures"

_logger = logging.getLogger(__name__)

_PROGRESS_SCHEMA = (
    "started_at TIMESTAMP, ended_at TIMESTAMP, status STRING, error_message STRING"
)
_METRICS_SCHEMA = "rows_read BIGINT, rows_loaded BIGINT, rows_quarantined BIGINT, max_lsn_applied BIGINT"
_RECORD_SCHEMA = (
    f"entry BIGINT, run_id STRING, job_name STRING, run_time TIMESTAMP, {_PROGRESS_SCHEMA}, "
    f"stages ARRAY<STRUCT<stage_name STRING, {_PROGRESS_SCHEMA}, {_METRICS_SCHEMA}>>"
)


@dataclass(frozen=True)
class RowCounts:
    """Metrics reported by a stage."""

    rows_read: int = 0
    rows_loaded: int = 0
    rows_quarantined: int = 0
    max_lsn_applied: int | None = None


def _start_record(**fields: Any) -> dict[str, Any]:
    return {**fields, "started_at": utc_now().isoformat(), "status": "running"}


def _end_record(record: dict[str, Any], error: str | None = None) -> None:
    """Mark a run or stage as finished, along with any of its stages that are still running."""
    for item in (*record.get("stages", ()), record):
        if item["status"] == "running":
            item.update(
                ended_at=utc_now().isoformat(),
                status="failed" if error else "success",
                error_message=error,
            )


class Run:
    """Context manager that tracks one execution of a job.

    The run record is a small file outside the catalog, so it is preserved even if Spark or publishing fails.
    """

    def __init__(
        self, warehouse: Warehouse, job_name: str, settings: Settings | None = None
    ):
        self.warehouse = warehouse
        self.settings = settings or Settings()
        self.run_id = f"{utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        run_time = self.settings.run_time.isoformat()
        self.record = _start_record(
            run_id=self.run_id, job_name=job_name, run_time=run_time, stages=[]
        )
        job_slug = "".join(char if char.isalnum() else "-" for char in job_name)
        self._journal = Journal(
            warehouse.spark, f"{warehouse.root}/runs/job-{job_slug}"
        )

    def __enter__(self) -> Run:
        """Mark unfinished runs of any job as failed. Only one job writes at a time, so they must have been killed."""
        for folder in Folder(self.warehouse.spark, self.warehouse.root).find(
            "runs/job-*"
        ):
            journal = Journal(self.warehouse.spark, folder)
            if (last_entry := journal.last_number()) and (
                previous := journal.read(last_entry)
            )["status"] == "running":
                _end_record(
                    previous, "The run was stopped before it could record an outcome."
                )
                journal.write(last_entry + 1, {**previous, "entry": last_entry + 1})
        return self

    def __exit__(
        self,
        kind: type[BaseException] | None,
        error: BaseException | None,
        _: TracebackType | None,
    ) -> None:
        _end_record(self.record, f"{kind.__name__}: {error}" if kind else None)
        self._save(self.record)

    def stage(
        self, name: str, stage_fn: Callable[..., RowCounts], *args: Any
    ) -> RowCounts:
        """Run ``stage_fn(draft, run, *args)`` in a transaction, committing all of its changes or none if it fails."""
        stage_record = _start_record(stage_name=name)
        self.record["stages"].append(stage_record)
        self._save(self.record)
        with self.warehouse.transaction() as draft:
            counts = stage_fn(draft, self, *args)
        stage_record.update(asdict(counts))
        _end_record(stage_record)
        self._save(self.record)
        _logger.info("Run %s, stage %s: %s", self.run_id, name, counts)
        return counts

    def stamped(
        self, df: DataFrame, time_column: str, id_column: str = "run_id"
    ) -> DataFrame:
        """Add this run's ID and run time as audit columns."""
        return df.selectExpr(
            f"'{self.run_id}' AS {id_column}",
            "*",
            f"{literal(self.settings.run_time)} AS {time_column}",
        )

    def log_findings(self, draft: Draft, findings: DataFrame) -> Written:
        """Append findings to the data quality log shared by all runs."""
        return draft.append(DQ_FAILURES, self.stamped(findings, "detected_at"))

    def _save(self, record: dict[str, Any]) -> None:
        entry_number = self._journal.last_number() + 1
        self._journal.write(entry_number, {**record, "entry": entry_number})


def _get_latest_records(warehouse: Warehouse) -> DataFrame:
    entries = warehouse.spark.read.json(
        f"{warehouse.root}/runs", _RECORD_SCHEMA, recursiveFileLookup=True
    )
    return last_per_key(entries, ["run_id"], ["entry"]).drop("entry")


def read_run_log(warehouse: Warehouse) -> DataFrame:
    """Return one row per run, with its job name, timestamps, status and error."""
    return _get_latest_records(warehouse).drop("stages")


def read_stage_log(warehouse: Warehouse) -> DataFrame:
    """Return one row per stage of each run, with its timestamps, status, error and row counts."""
    return _get_latest_records(warehouse).selectExpr(
        "run_id", "job_name", "run_time", "inline(stages)"
    )


def read_run_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the run and stage logs keyed by table name, or an empty dict before the first run."""
    if not Folder(warehouse.spark, warehouse.root).contains("runs"):
        return {}
    return {
        "pipeline_runs": read_run_log(warehouse),
        "pipeline_stage_runs": read_stage_log(warehouse),
    }
