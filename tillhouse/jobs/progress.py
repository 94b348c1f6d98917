"""Track incremental job progress with high-water marks and a log of changed days."""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_ntz_literal, utc_now
from tillhouse.model import INITIAL_WATERMARK, LOAD_HISTORY, TIMESTAMP_TYPE, WATERMARKS
from tillhouse.operators.layout import coalesce_if_tiny
from tillhouse.operators.merge import union_all
from tillhouse.session import create_small_dataframe
from tillhouse.sources.staging import Staging
from tillhouse.sources.tables import Field, Lake, TableSpec


@dataclass(frozen=True)
class JobRun:
    """The batch id and timestamp that a job run records on its output."""

    batch_id: str
    time: datetime = field(default_factory=utc_now)


class IncrementalExtract(NamedTuple):
    """A source's rows past its watermark, with their count and maximum version."""

    rows: DataFrame
    count: int
    newest: datetime


class Watermarks:
    """High-water marks for a set of sources, read once at the start of a run.

    A source missing from the control table starts at ``INITIAL_WATERMARK``. ``load_key`` is stable
    until the watermarks advance, so all attempts at the same load share it.
    """

    def __init__(self, lake: Lake, source_names: Collection[str]):
        self._lake = lake
        self._control = lake.table(WATERMARKS).recover()
        control_rows = sorted(map(tuple, self._control.read().collect()))
        tracked_rows = [row for row in control_rows if row[0] in source_names]
        self._other_rows = [row for row in control_rows if row[0] not in source_names]
        self._marks = dict.fromkeys(source_names, INITIAL_WATERMARK) | {
            name: ts for name, ts, _ in tracked_rows
        }
        self.load_key = hashlib.sha256(
            repr((sorted(source_names), tracked_rows)).encode()
        ).hexdigest()[:16]

    def __getitem__(self, name: str) -> datetime:
        return self._marks[name]

    def extract(
        self,
        sources: Mapping[str, DataFrame],
        version_column: str,
        lookback: timedelta = timedelta(0),
        staging: Staging | None = None,
    ) -> dict[str, IncrementalExtract]:
        """Extract each source's rows where ``version_column`` exceeds its watermark minus ``lookback``.

        With ``staging``, each source is read once and materialized, and its count and maximum version
        come from that snapshot. Omit ``staging`` only for the lake's own tables, which have no
        concurrent writers during a run.
        """
        if lookback < timedelta(0):
            raise ValueError("A negative lookback would skip rows")

        def read_changes(name: str) -> DataFrame:
            lower_bound = self[name] - min(lookback, self[name] - INITIAL_WATERMARK)
            return sources[name].where(
                F.col(version_column) > timestamp_ntz_literal(lower_bound)
            )

        extracted_dfs = map(read_changes, sources)
        changes_by_source = dict(
            zip(
                sources, staging.freeze_all(extracted_dfs) if staging else extracted_dfs
            )
        )
        versions_df = union_all(
            df.select(F.lit(name).alias("source"), version_column)
            for name, df in changes_by_source.items()
        )
        versions_by_source = coalesce_if_tiny(versions_df).groupBy("source")
        stats_rows = versions_by_source.agg(
            F.count("*"), F.max(version_column)
        ).collect()
        stats = dict.fromkeys(sources, (0, INITIAL_WATERMARK)) | {
            row[0]: row[1:] for row in stats_rows
        }
        return {
            name: IncrementalExtract(changes_by_source[name], *stats[name])
            for name in sources
        }

    def advance(self, extracts: Mapping[str, IncrementalExtract], run: JobRun) -> None:
        """Advance each watermark to the latest extracted version and log the run. Watermarks never decrease.

        Call this last in a run, so that a retry after any earlier failure extracts the same rows.
        """
        control_rows = list(self._other_rows)
        history_rows = []
        for name, old_watermark in self._marks.items():
            new_watermark = max(old_watermark, extracts[name].newest)
            control_rows.append((name, new_watermark, run.time))
            history_rows.append(
                (
                    run.batch_id,
                    name,
                    old_watermark,
                    extracts[name].count,
                    new_watermark,
                    run.time,
                )
            )
        spark = self._lake.spark
        self._control.overwrite(
            create_small_dataframe(spark, control_rows, WATERMARKS.schema)
        )
        self._lake.table(LOAD_HISTORY).append(
            create_small_dataframe(spark, history_rows, LOAD_HISTORY.schema)
        )


def changed_days_log(table: TableSpec) -> TableSpec:
    """Return the spec of the log of days each run rewrote in ``table``, used for incremental refreshes."""
    fields = (
        Field("changed_day", "int"),
        Field("batch_id"),
        Field("logged_at", TIMESTAMP_TYPE),
    )
    return TableSpec("etl", f"{table.name}_changed_days", fields, single_file=True)


def log_changed_days(
    lake: Lake, table: TableSpec, days: Collection[int], batch_id: str
) -> None:
    """Log days before rewriting them. Afterwards, a retry cannot tell which day a row moved from."""
    if days:
        log_spec, now = changed_days_log(table), utc_now()
        entries = [(day, batch_id, now) for day in days]
        lake.table(log_spec).append(
            create_small_dataframe(lake.spark, entries, log_spec.schema)
        )


class ChangedDaysTracker:
    """Tracks which days of the given tables were rewritten since ``consumer`` last processed them.

    ``last_writers`` maps each changed day to the batch that most recently rewrote it.
    """

    def __init__(self, lake: Lake, consumer: str, tables: Collection[TableSpec]):
        change_logs = {}
        for table in tables:
            lake.table(table).recover()
            change_logs[f"{consumer}.{table.name}"] = (
                lake.table(changed_days_log(table)).recover().read()
            )
        self._marks = Watermarks(lake, change_logs)
        self._extracts = self._marks.extract(change_logs, "logged_at")
        self.last_writers: dict[int, str] = {}
        if not any(extract.count for extract in self._extracts.values()):
            return
        entries_df = coalesce_if_tiny(
            union_all(df for df, _, _ in self._extracts.values())
        )
        latest_batches_df = entries_df.groupBy("changed_day").agg(
            F.max_by("batch_id", "logged_at")
        )
        self.last_writers = dict(latest_batches_df.collect())

    def mark_as_handled(self, batch_id: str) -> None:
        if self.last_writers:
            self._marks.advance(self._extracts, JobRun(batch_id))
