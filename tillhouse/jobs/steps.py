"""Run the steps of an execution in order, with retries and a persistent log of attempts."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Row
from pyspark.sql import functions as F

from tillhouse.functions.dates import utc_now
from tillhouse.model import EXECUTIONS, JOB_RUNS
from tillhouse.session import create_small_dataframe
from tillhouse.sources.tables import Lake, TableSpec

SUCCEEDED, FAILED = "SUCCEEDED", "FAILED"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RetryPolicy:
    """The maximum attempts, initial retry delay and exponential backoff factor for a step."""

    attempts: int = 3
    wait_seconds: float = 30
    backoff: float = 2

    def __post_init__(self) -> None:
        if self.attempts < 1:
            raise ValueError("A step needs at least one attempt")


def run_steps(
    lake: Lake,
    execution_id: str,
    steps: Mapping[str, Callable[[], object]],
    retry_policy: RetryPolicy = RetryPolicy(),
) -> None:
    """Run the execution's unfinished steps and record its outcome.

    If a step exhausts its retries, its error is re-raised. Calling again resumes from that step.
    """
    previous_attempts = _get_previous_attempts(lake, execution_id)
    started_at = utc_now()
    for step_name, step in steps.items():
        outcomes = [
            outcome for job_name, outcome in previous_attempts if job_name == step_name
        ]
        if SUCCEEDED in outcomes:
            continue
        try:
            _run_with_retries(
                lake, execution_id, step_name, step, len(outcomes), retry_policy
            )
        except Exception as error:
            _append_log_entry(
                lake,
                EXECUTIONS,
                execution_id,
                FAILED,
                started_at,
                utc_now(),
                step_name,
                str(error),
            )
            raise
    _append_log_entry(
        lake, EXECUTIONS, execution_id, SUCCEEDED, started_at, utc_now(), None, None
    )


def _run_with_retries(
    lake: Lake,
    execution_id: str,
    step_name: str,
    step: Callable[[], object],
    num_previous_attempts: int,
    retry_policy: RetryPolicy,
) -> None:
    for attempt in range(1, retry_policy.attempts + 1):
        log_fields = (
            uuid.uuid4().hex,
            execution_id,
            step_name,
            num_previous_attempts + attempt,
            utc_now(),
        )
        try:
            step()
        except Exception as error:
            _append_log_entry(
                lake, JOB_RUNS, *log_fields, utc_now(), FAILED, str(error)
            )
            if attempt == retry_policy.attempts:
                raise
            wait_seconds = retry_policy.wait_seconds * retry_policy.backoff ** (
                attempt - 1
            )
            _log.warning(
                "Step %s of %s failed; next try in %s s",
                step_name,
                execution_id,
                wait_seconds,
            )
            time.sleep(wait_seconds)
        else:
            _append_log_entry(lake, JOB_RUNS, *log_fields, utc_now(), SUCCEEDED, None)
            return


def _get_previous_attempts(lake: Lake, execution_id: str) -> list[Row]:
    attempts_df = (
        lake.table(JOB_RUNS)
        .recover()
        .read()
        .where(F.col("execution_id") == execution_id)
    )
    return attempts_df.select("job_name", "outcome").collect()


def _append_log_entry(lake: Lake, log_spec: TableSpec, *entry: object) -> None:
    lake.table(log_spec).append(
        create_small_dataframe(lake.spark, [entry], log_spec.schema)
    )
