"""Bronze ingestion: load uploads as strings, preserving every line, field and duplicate."""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_keys_between, timestamp_ntz_literal
from tillhouse.jobs.progress import JobRun
from tillhouse.model import BRONZE, INGESTED_FILES
from tillhouse.plans.bronze import bronze_rows
from tillhouse.sources.landing import UPLOAD_KEY, DayFilter, FileFilter, UploadSource
from tillhouse.sources.staging import Staging
from tillhouse.sources.tables import Lake


def find_unprocessed_files(lake: Lake, uploads: UploadSource) -> DataFrame:
    """Return the uploaded files that are not yet in the ingested files table."""
    return uploads.files().join(
        lake.table(INGESTED_FILES).recover().read(), UPLOAD_KEY, "left_anti"
    )


class NewUploads:
    """Uploads not yet ingested into Bronze, shared by the steps of a run that each read all of them.

    Files are listed and parsed once, on first access.
    """

    def __init__(self, lake: Lake, uploads: UploadSource, staging: Staging):
        self._lake = lake
        self._uploads = uploads
        self._staging = staging

    def files(self, days: DayFilter = None) -> DataFrame:
        return _filter_by_days(self._files, days)

    def records(
        self, staging: Staging, days: DayFilter = None, only: FileFilter = None
    ) -> DataFrame:
        records_df = _filter_by_days(self._records, days)
        return (
            records_df
            if only is None
            else records_df.join(only, UPLOAD_KEY, "left_semi")
        )

    @cached_property
    def _files(self) -> DataFrame:
        return self._staging.freeze(find_unprocessed_files(self._lake, self._uploads))

    @cached_property
    def _records(self) -> DataFrame:
        days = self._lake.table(BRONZE).days_of(self._files)
        records_df = self._uploads.records(self._staging, days, only=self._files)
        corrupt_line = F.when(F.isnull("fields"), F.col("line"))
        return self._staging.freeze(records_df.withColumn("line", corrupt_line))


def ingest_new_files(lake: Lake, uploads: UploadSource, batch_id: str) -> None:
    """Append all unprocessed uploads to Bronze, regardless of arrival date.

    Files are marked as ingested only after their rows are written. If a run fails in between, the
    next run replaces the rows of the unmarked files, so no file is loaded twice.
    """
    run = JobRun(batch_id)
    bronze_table = lake.table(BRONZE).recover()
    with Staging(lake.spark) as staging:
        files_df = staging.freeze(find_unprocessed_files(lake, uploads))
        days = bronze_table.days_of(files_df)
        if not days:
            return
        records_df = uploads.records(staging, days, only=files_df)
        new_df = _with_lineage(bronze_rows(records_df), run)
        existing_df = bronze_table.read(days)
        file_keys_df = files_df.withColumnRenamed("file_name", "source_file_name")
        if existing_df.join(file_keys_df, file_keys_df.columns, "left_semi").isEmpty():
            bronze_table.append(new_df)
        else:
            committed_df = existing_df.join(
                file_keys_df, file_keys_df.columns, "left_anti"
            )
            bronze_table.replace_units(committed_df.unionByName(new_df), days)
        bronze_table.register(days)
        lake.table(INGESTED_FILES).append(_with_lineage(files_df, run))


def reprocess_days(
    lake: Lake, uploads: UploadSource, start_date: date, end_date: date, batch_id: str
) -> None:
    """Overwrite the Bronze partitions for an inclusive range of arrival dates from all their files.

    Other partitions are neither read nor modified.
    """
    run = JobRun(batch_id)
    days = date_keys_between(start_date, end_date)
    with Staging(lake.spark) as staging:
        files_df = staging.freeze(uploads.files(days))
        bronze_df = bronze_rows(uploads.records(staging, days, only=files_df))
        lake.table(BRONZE).recover().replace_units(_with_lineage(bronze_df, run), days)
        lake.table(INGESTED_FILES).append(_with_lineage(files_df, run))


def _filter_by_days(df: DataFrame, days: DayFilter) -> DataFrame:
    return df if days is None else df.where(BRONZE.day_key.isin(*days))


def _with_lineage(df: DataFrame, run: JobRun) -> DataFrame:
    return df.withColumns(
        {
            "ingestion_timestamp": timestamp_ntz_literal(run.time),
            "batch_id": F.lit(run.batch_id),
        }
    )
