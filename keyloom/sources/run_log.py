"""The step log that every job writes: one row per step, with timestamps, row counts and errors."""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, astuple, dataclass, field
from datetime import datetime
from operator import itemgetter
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.dates import utc_now
from keyloom.sources import schemas
from keyloom.sources.journal import Journal

# Severity levels for log_tp, and the step names that mark the start and completion of a run.
INFO, WARNING, ERROR = 1, 2, 3
START, FINISH = "start", "finish"

_logger = logging.getLogger("keyloom")


@dataclass
class Step:
    """The log record for one step of a run, populated by the job."""

    step_nm: str
    step_prm: str | None = None
    descr: str | None = None
    start_dttm: datetime = field(default_factory=utc_now)
    end_dttm: datetime | None = None
    ins_qty: int | None = None
    upd_qty: int | None = None
    del_qty: int | None = None
    rej_qty: int | None = None
    err: str | None = None
    log_tp: int = INFO
    debug_lvl: int | None = None
    ret_json: str | None = None

    def itemize(self, details: Iterable[str]) -> None:
        """Record the details as substeps in ``ret_json`` for debugging."""
        substeps = [
            {"step": step_no, "descr": descr, "log_tp": INFO}
            for step_no, descr in enumerate(details, 1)
        ]
        self.debug_lvl, self.ret_json = 1, json.dumps(substeps, ensure_ascii=False)

    def set_counts(self, counts: Mapping[str, int]) -> None:
        """Set the inserted, updated and closed row counts from a merge's metrics."""
        self.ins_qty, self.upd_qty, self.del_qty = itemgetter(
            "ins_qty", "upd_qty", "del_qty"
        )(counts)

    def warn(self, message: str) -> None:
        """Mark the step as a warning, with a message for an operator to review."""
        self.descr, self.log_tp = message, WARNING


@dataclass
class Run:
    """A single job run and the steps recorded so far."""

    job_nm: str
    job_prm: str | None = None
    job_id: str = field(default_factory=lambda: str(uuid4()))
    steps: list[Step] = field(default_factory=list)
    stored_qty: int = 0

    @contextmanager
    def step(self, name: str, **parameters: object) -> Iterator[Step]:
        """Time a step. If it raises an exception, mark it as failed and re-raise."""
        step = self.note(name, **parameters)
        try:
            yield step
        except BaseException as error:
            step.err, step.log_tp = _format_error_message(error), ERROR
            raise
        finally:
            step.end_dttm = utc_now()

    def note(self, name: str, **parameters: object) -> Step:
        """Record a zero-duration step."""
        step = Step(
            name, json.dumps(parameters, ensure_ascii=False) if parameters else None
        )
        step.end_dttm = step.start_dttm
        self.steps.append(step)
        return step

    @property
    def failed(self) -> bool:
        """Whether any step has failed."""
        return any(step.log_tp == ERROR for step in self.steps)

    def to_json(self) -> str:
        """Serialize the steps to a JSON array in the ``ret_json`` format, omitting null fields."""
        steps = [
            {"step": step_no, **asdict(step)}
            for step_no, step in enumerate(self.steps, 1)
        ]
        steps_without_nulls = [
            {key: value for key, value in step.items() if value is not None}
            for step in steps
        ]
        return json.dumps(steps_without_nulls, default=str, ensure_ascii=False)


class RunLog(Journal):
    """An append-only log table of job runs and their steps."""

    def __init__(
        self, spark: SparkSession, path: str, environment: str | None = None
    ) -> None:
        super().__init__(spark, path, schemas.STEP_LOG_SCHEMA)
        self.environment = environment

    @contextmanager
    def run(self, job_nm: str, job_prm: str | None = None) -> Iterator[Run]:
        """Start a run and flush its steps on exit, even on failure. Only a completed run logs ``finish``.

        Step 0, ``start``, is written immediately, so the run is recorded even if the application is killed.
        """
        run = Run(job_nm, job_prm)
        now = utc_now()
        self._store(run, [(0, Step(START, start_dttm=now, end_dttm=now))])
        try:
            yield run
            run.note(FINISH)
        except Exception as error:
            if not any(step.err == _format_error_message(error) for step in run.steps):
                step = run.note("abort")
                step.err, step.log_tp = _format_error_message(error), ERROR
            raise
        finally:
            self.flush(run)

    def steps_of(self, run: Run) -> DataFrame:
        """Return the stored log rows for the given run."""
        return self.read().where(F.col("job_id") == run.job_id)

    def flush(self, run: Run) -> None:
        """Write the run's pending steps so that they survive an application crash."""
        pending_steps = list(enumerate(run.steps, 1))[run.stored_qty :]
        self._store(run, pending_steps)
        run.stored_qty = len(run.steps)
        for _, step in pending_steps:
            level = logging.INFO if step.log_tp == INFO else logging.WARNING
            _logger.log(
                level,
                "%s, step %s: %s",
                run.job_nm,
                step.step_nm,
                step.err or step.descr,
            )

    def _store(self, run: Run, steps: Sequence[tuple[int, Step]]) -> None:
        # No sequence generator is available, so derive log IDs from the clock to preserve insertion order.
        base_id = time.time_ns()
        job_info = (run.job_id, run.job_nm, run.job_prm)
        env_info = (self.environment, "spark")
        self.add(
            *[
                (base_id + step_no, *job_info, str(step_no), *astuple(step), *env_info)
                for step_no, step in steps
            ]
        )


def _format_error_message(error: BaseException) -> str:
    return str(error) or type(error).__name__
