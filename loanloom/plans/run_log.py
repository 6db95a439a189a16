"""Run and step logging for the warehouse load."""

import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime
from typing import NamedTuple, Self

from loanloom.session import create_local_df
from loanloom.sources.store import TableStore, Write, replace_run

RUN_LOG = "etl_run_log"
STEP_LOG = "etl_step_log"

# Ordered from best to worst. A run takes the worst status among its steps.
STATUSES = ("success", "partial", "failed")

_RUN_SCHEMA = """
    mode string, run_date date, is_dry_run boolean, status string, started_at timestamp_ntz,
    completed_at timestamp_ntz, rows_extracted bigint, rows_transformed bigint,
    rows_loaded bigint, rows_rejected bigint, error_message string"""
_STEP_SCHEMA = """
    step_name string, source_table string, target_table string, rows_read bigint,
    rows_processed bigint, rows_rejected bigint, error_message string, step_type string,
    started_at timestamp_ntz, duration_seconds double, status string"""


class Step(NamedTuple):
    """Log entry for one table. Steps in a phase run concurrently and share the phase's timings."""

    name: str
    source_table: str | None = None
    target_table: str | None = None
    rows_read: int | None = None
    rows_processed: int = 0
    rows_rejected: int = 0
    error_message: str | None = None
    step_type: str | None = None
    started_at: datetime | None = None
    duration_seconds: float | None = None

    @property
    def status(self) -> str:
        """`failed` if an error occurred, `partial` if rows were rejected, otherwise `success`."""
        if self.error_message is not None:
            return "failed"
        return "partial" if self.rows_rejected else "success"


class Run:
    """Context manager that logs a run as running on entry, and its status and steps on any exit.

    `abandoned` holds the ids of earlier runs that failed or crashed, whose staged rows need cleanup.
    """

    def __init__(self, store: TableStore, mode: str, run_date: date, dry_run: bool):
        self.store = store
        self.mode = mode
        self.date = run_date
        self.dry_run = dry_run
        self.steps: list[Step] = []
        self.id, self.abandoned = 1, []
        previous_runs = store.find(RUN_LOG)
        if previous_runs is not None:
            self.id, self.abandoned = previous_runs.selectExpr(
                "max(run_id) + 1",
                "collect_list(run_id) FILTER (WHERE status IN ('running', 'failed'))",
            ).first()
        self._started_at = _utc_now()

    @property
    def status(self) -> str:
        """The worst status among the steps recorded so far."""
        return max(
            (step.status for step in self.steps), key=STATUSES.index, default="success"
        )

    def __enter__(self) -> Self:
        self.store.commit(self._summary("running", completed_at=None))
        return self

    def __exit__(self, kind, error, traceback) -> None:
        if error is not None and self.status != "failed":
            self.steps.append(Step("run", error_message=repr(error)))
        step_rows = [(*step, step.status) for step in self.steps]
        step_log_write = replace_run(
            STEP_LOG,
            create_local_df(self.store.spark, step_rows, _STEP_SCHEMA),
            self.id,
        )
        self.store.commit(
            self._summary(self.status, completed_at=_utc_now()), step_log_write
        )

    @contextmanager
    def phase(self, name: str, step_type: str) -> Iterator[list[Step]]:
        """Time a phase and yield a list to collect its steps. Errors are logged under `name`."""
        steps = []
        started_at = _utc_now()
        timer_start = time.monotonic()
        try:
            yield steps
        except Exception as error:
            steps.append(Step(name, error_message=f"{type(error).__name__}: {error}"))
            raise
        finally:
            elapsed = round(time.monotonic() - timer_start, 2)
            self.steps += [
                step._replace(
                    step_type=step_type, started_at=started_at, duration_seconds=elapsed
                )
                for step in steps
            ]

    def _summary(self, status: str, completed_at: datetime | None) -> Write:
        processed_counts = [
            sum(
                step.rows_processed
                for step in self.steps
                if step.step_type == step_type
            )
            for step_type in ("extract", "transform", "load")
        ]
        rejected_count = sum(step.rows_rejected for step in self.steps)
        first_error = next(
            (step.error_message for step in self.steps if step.error_message), None
        )
        run_fields = (
            self.mode,
            self.date,
            self.dry_run,
            status,
            self._started_at,
            completed_at,
        )
        summary_df = create_local_df(
            self.store.spark,
            [(*run_fields, *processed_counts, rejected_count, first_error)],
            _RUN_SCHEMA,
        )
        return replace_run(RUN_LOG, summary_df, self.id)


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
