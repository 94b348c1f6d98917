"""Tests for step retries, resuming after a failure, and execution logging."""

from unittest.mock import Mock, call, patch

import pytest

from tests.support import rows, table
from tillhouse.jobs.inspection import get_alarm_history, query_lake
from tillhouse.jobs.steps import RetryPolicy, run_steps
from tillhouse.model import EXECUTIONS, JOB_RUNS
from tillhouse.plans.monitoring import get_execution_outcomes


def test_step_fails_after_three_attempts_and_rerun_resumes_from_it(lake):
    flaky_step = Mock(side_effect=[OSError("down")] * 3 + [None])
    steps = {"first": Mock(), "shaky": flaky_step, "last": Mock()}
    with patch("tillhouse.jobs.steps.time") as mock_time, pytest.raises(OSError):
        run_steps(lake, "exec-1", steps)
    assert mock_time.sleep.call_args_list == [call(30), call(60)]
    outcomes_df = get_execution_outcomes(lake.table(JOB_RUNS).read())
    assert rows(outcomes_df, "status", "retries", "failed_job") == [
        ("failed", 2, "shaky")
    ]

    run_steps(lake, "exec-1", steps)
    assert [step.call_count for step in steps.values()] == [1, 4, 1]
    attempts_df = lake.table(JOB_RUNS).read().where("job_name = 'shaky'")
    assert rows(attempts_df, "attempt_no", "outcome")[2:] == [
        (3, "FAILED"),
        (4, "SUCCEEDED"),
    ]
    assert rows(
        lake.table(EXECUTIONS).read(), "status", "failed_job", "error_text"
    ) == [
        ("FAILED", "shaky", "down"),
        ("SUCCEEDED", None, None),
    ]


def test_failed_step_triggers_alarm_and_is_queryable_with_sql(spark, lake):
    steps = {"bronze": Mock(), "silver": Mock(side_effect=OSError("down"))}
    with pytest.raises(OSError):
        run_steps(lake, "exec-1", steps, RetryPolicy(attempts=1))
    alarms_df = get_alarm_history(lake, table(spark, "query_log"))
    assert rows(alarms_df, "signal", "subject", "cleared_at") == [
        ("job_failures", "silver", None)
    ]
    sql = f"SELECT failed_job, error_text FROM {lake.table(EXECUTIONS).name}"
    assert rows(query_lake(lake, sql)) == [("silver", "down")]
