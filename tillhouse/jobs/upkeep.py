"""Periodic maintenance of an active data lake."""

from __future__ import annotations

from tillhouse.jobs.progress import changed_days_log
from tillhouse.model import (
    BRONZE,
    STREAM_DELIVERIES,
    EXECUTIONS,
    FACT,
    FACT_KEY_RANGES,
    INGESTED_FILES,
    JOB_RUNS,
    LOAD_HISTORY,
    UPLOAD_FIELDS,
)
from tillhouse.plans.silver_sources import SILVER_TABLES
from tillhouse.sources.tables import Lake

_MERGED_TABLES = (FACT, *(table.spec for table in SILVER_TABLES))

# Tables that accumulate files with every run.
_APPENDED_TABLES = (
    *(BRONZE, INGESTED_FILES, UPLOAD_FIELDS),
    *(*_MERGED_TABLES, *map(changed_days_log, _MERGED_TABLES)),
    *(LOAD_HISTORY, FACT_KEY_RANGES, JOB_RUNS, EXECUTIONS, STREAM_DELIVERIES),
)


def compact_lake(lake: Lake) -> None:
    """Compact small files in the tables that jobs append to. Must not run alongside those jobs."""
    for spec in _APPENDED_TABLES:
        lake.table(spec).compact()
