"""Step execution with audit logging. The audit log also determines where a failed run resumes."""

from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.session import run_concurrently, create_local_df
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.table import Table

SUCCESS = "SUCCESS"
SKIPPED = "SKIPPED"
FAILED = "FAILED"
# The batch id of a run that covers all batches rather than one.
BACKFILL = "backfill"


@dataclass(frozen=True)
class StepResult:
    """The counts, message and status that a step reports to the audit log."""

    input_count: int = 0
    output_count: int = 0
    message: str = ""
    status: str = SUCCESS
    rejected_count: int = 0


Step = Callable[[], StepResult]


class StepFailedError(RuntimeError):
    """Raised when a step fails. The failure is recorded in the audit log, and the run can be resumed."""


@dataclass(frozen=True)
class Run:
    """A single attempt of a pipeline run.

    ``finished`` holds the audit row of each step completed in earlier attempts. ``previous_steps`` holds the
    same for the previous run.
    """

    lake: Lake
    batch_id: str
    number: int
    attempt: int = 1
    finished: Mapping[str, Row] = field(default_factory=dict)
    previous_steps: Mapping[str, Row] = field(default_factory=dict)

    @classmethod
    def start(cls, lake: Lake, batch_id: str = BACKFILL) -> Self:
        _, entries = _read_last_two_runs(lake)
        return cls(
            lake,
            batch_id,
            entries[0].run_no + 1 if entries else 1,
            previous_steps=_completed_steps(entries),
        )

    @classmethod
    def resume(cls, lake: Lake) -> Self:
        """Create the next attempt of the lake's latest run."""
        previous_entries, entries = _read_last_two_runs(lake)
        if not entries:
            raise ValueError(f"No run has been logged in {lake.root}.")
        last = entries[-1]
        return cls(
            lake,
            last.batch_id,
            last.run_no,
            last.attempt + 1,
            _completed_steps(entries),
            _completed_steps(previous_entries),
        )

    def stage(self, steps: Mapping[str, Step]) -> None:
        """Run independent steps concurrently, skipping completed ones, and log them in a single append.

        If one fails, the others still finish and are logged before :class:`StepFailedError` is raised.
        """
        spark = self.lake.spark
        pending = [
            partial(self._perform, name, step)
            for name, step in steps.items()
            if name not in self.finished
        ]
        if not pending:
            return
        results = run_concurrently(spark, pending)
        log = self.lake.audit_log
        log.append(
            create_local_df(
                spark, [entry for entry, _ in results], log.schema
            ).coalesce(1)
        )
        for entry, error in results:
            if error is not None:
                raise StepFailedError(
                    f"Step {entry['step_name']} failed in run {self.number}."
                ) from error

    def entries(self, log: Table) -> DataFrame:
        """Return this run's rows from a log table, across all attempts."""
        return log.read().filter(F.col("run_no") == self.number)

    def _perform(self, name: str, step: Step) -> tuple[dict, Exception | None]:
        started_at, failure = self.lake.clock(), None
        try:
            result = step()
        except Exception as error:
            result, failure = (
                StepResult(status=FAILED, message=f"{type(error).__name__}: {error}"),
                error,
            )
        ended_at = self.lake.clock()
        entry = asdict(result) | {
            "run_no": self.number,
            "attempt": self.attempt,
            "step_name": name,
            "batch_id": self.batch_id,
            "started_at": started_at,
            "ended_at": ended_at,
            "duration_seconds": max(int((ended_at - started_at).total_seconds()), 0),
        }
        return entry, failure


def _read_last_two_runs(lake: Lake) -> tuple[list[Row], list[Row]]:
    """Return the audit rows of the previous and latest runs: one per step and attempt, ordered by attempt."""
    lake.require_no_streams()
    if not lake.audit_log.exists():
        return [], []
    log = lake.audit_log.read().select(
        "run_no", "attempt", "batch_id", "step_name", "status", "message"
    )
    entries = log.filter(
        F.col("run_no") >= log.agg(F.max("run_no") - 1).scalar()
    ).collect()
    entries.sort(key=lambda entry: (entry.run_no, entry.attempt))
    latest_entries = [entry for entry in entries if entry.run_no == entries[-1].run_no]
    return entries[: len(entries) - len(latest_entries)], latest_entries


def _completed_steps(entries: list[Row]) -> dict[str, Row]:
    latest_attempts = {entry.step_name: entry for entry in entries}
    return {
        name: entry for name, entry in latest_attempts.items() if entry.status != FAILED
    }
