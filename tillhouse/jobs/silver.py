"""The shared Silver job: validate rows, quarantine the invalid ones and upsert the rest.

The latest valid version of each key is kept regardless of arrival order or duplicates. The job is
therefore safe to retry, and uploads and streamed events can load the same tables in any order.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import business_date, timestamp_ntz_literal, utc_now
from tillhouse.functions.records import to_lossless_json
from tillhouse.jobs.evolution import (
    ADDED_FIELDS_COLUMN,
    apply_evolved_schema,
    with_added_fields,
)
from tillhouse.jobs.progress import JobRun, Watermarks, log_changed_days
from tillhouse.model import BRONZE, INGESTED_FILES
from tillhouse.operators.merge import plan_latest_version_merge, union_all
from tillhouse.operators.quality import split_quarantine
from tillhouse.plans.bronze import field_text_sql
from tillhouse.plans.silver import (
    SilverConfig,
    SilverTable,
    conform,
    compute_daily_quality_scores,
    clean_and_validate,
    rebuild_from_versions,
    with_original_record,
)
from tillhouse.plans.silver_sources import PAYMENT_TABLES, UPLOADS_CONFIG
from tillhouse.session import run_in_parallel
from tillhouse.sources.staging import Staging
from tillhouse.sources.tables import Field, Lake, TableSpec
from tillhouse.streaming.ingest import read_retained_events

# The two ingestion paths into Silver. If both deliver the same row, batch takes precedence.
BATCH, STREAM = "batch", "stream"

_INGESTION_TIMESTAMP_COLUMN = "ingestion_timestamp"


def load_uploads_to_silver(
    lake: Lake,
    lookup_codes_df: DataFrame,
    batch_id: str,
    config: SilverConfig = UPLOADS_CONFIG,
) -> None:
    """Load Bronze rows ingested since the last run into Silver."""
    backlog = _BronzeBacklog(lake, config)
    if not backlog.is_empty:
        validated_df = _validate_bronze(
            lake, backlog.new_rows(), config, lookup_codes_df
        )
        _write_silver_outputs(lake, validated_df, config, backlog.load_key, batch_id)
    backlog.mark_as_handled(batch_id)


def refine_table(
    lake: Lake,
    source_df: DataFrame,
    config: SilverConfig,
    batch_id: str,
    lookup_codes_df: DataFrame | None = None,
    secret: str | None = None,
) -> None:
    """Incrementally load a source table into Silver, using ``arrived_at`` as the watermark column.

    New rows can have the same timestamp as the watermark, so that timestamp is read again and
    deduplicated against the fingerprints recorded by earlier runs.
    """
    (table,) = config.tables
    source = table.source_system
    watermarks = Watermarks(lake, [source])
    fingerprint_table = lake.table(_rows_at_mark(config))
    fingerprint = F.sha2(to_lossless_json(F.struct(*source_df.columns)), 256)
    with Staging(lake.spark) as staging:
        extracts = watermarks.extract(
            {source: source_df}, "arrived_at", timedelta(microseconds=1), staging
        )
        extracted_df, _, max_arrived_at = extracts[source]
        is_at_watermark = F.col("arrived_at") == timestamp_ntz_literal(
            watermarks[source]
        )
        seen_df = (
            fingerprint_table.read()
            .where(F.col("load_key") != watermarks.load_key)
            .select("_fingerprint")
        )
        unseen_df = extracted_df.where(is_at_watermark).join(
            seen_df, fingerprint == seen_df[0], "left_anti"
        )
        new_df = extracted_df.where(~is_at_watermark).unionByName(unseen_df)
        if not new_df.isEmpty():
            validated_df = _with_default_lineage(
                clean_and_validate(new_df, config.checks, lookup_codes_df)
            )
            validated_df = validated_df.withColumn("source_system", F.lit(source))
            _write_silver_outputs(
                lake, validated_df, config, watermarks.load_key, batch_id, secret
            )
            latest_df = new_df.where(
                F.col("arrived_at") == timestamp_ntz_literal(max_arrived_at)
            )
            fingerprint_table.replace_batch(
                latest_df.select(fingerprint.alias("_fingerprint")), watermarks.load_key
            )
    watermarks.advance(extracts, JobRun(batch_id))


def rebuild_from_bronze(
    lake: Lake,
    lookup_codes_df: DataFrame,
    batch_id: str,
    config: SilverConfig = UPLOADS_CONFIG,
) -> None:
    """Revalidate all Bronze data, both files and events, and overwrite the previous outputs.

    Rows that now pass leave quarantine, and rows that now fail are removed from Silver. A version
    superseded by a removed row is restored, regardless of its ingestion path.
    """
    backlog = _BronzeBacklog(lake, config)
    lineage_columns = {"batch_id": F.lit(batch_id), "load_key": F.lit("rebuilt")}

    def rebuild_table(silver: SilverTable) -> None:
        table = lake.table(silver.spec).recover()
        versions_df = union_all(
            _versions(lake, df, silver, origin)
            for origin, df in valid_by_origin.items()
        )
        if silver.by_day:
            days = table.days_of(table.read().unionByName(versions_df))
            log_changed_days(lake, silver.spec, days, batch_id)
        table.overwrite(rebuild_from_versions(table.read(), versions_df, silver))

    def write_side_output(spec: TableSpec, df: DataFrame) -> None:
        lake.table(spec).recover().overwrite(df.withColumns(lineage_columns))

    with Staging(lake.spark) as staging:
        validated_df = _validate_bronze(
            lake, backlog.all_rows(), config, lookup_codes_df
        )
        validated_df = _stage_validated_rows(validated_df, config, staging)
        valid_by_origin = {}
        side_outputs = {
            config.scores: compute_daily_quality_scores(validated_df, config.checks)
        }
        valid_by_origin[BATCH], side_outputs[config.quarantine] = split_quarantine(
            validated_df
        )
        side_outputs[config.unrouted] = valid_by_origin[BATCH].where(
            ~_has_target_table(config)
        )
        if config.events:
            events_df = clean_and_validate(
                read_retained_events(lake), config.events, lookup_codes_df
            )
            events_df = _with_default_lineage(
                events_df.where("was_valid OR failed_rules = ''")
            )
            events_df = _stage_validated_rows(events_df, config, staging)
            valid_by_origin[STREAM], side_outputs[config.withdrawn_events] = (
                split_quarantine(events_df)
            )
        run_in_parallel(
            lake.spark,
            *(partial(rebuild_table, silver) for silver in config.tables),
            *(
                partial(write_side_output, spec, df)
                for spec, df in side_outputs.items()
            ),
        )
    if not backlog.is_empty:
        backlog.mark_as_handled(batch_id)


def merge_valid_rows(
    lake: Lake,
    valid_df: DataFrame,
    tables: Sequence[SilverTable],
    origin: str,
    batch_id: str,
    secret: str | None = None,
) -> None:
    """Upsert staged, cleaned and valid rows into the Silver table for each source system."""

    def merge_table(silver: SilverTable) -> None:
        table = lake.table(silver.spec).recover()
        versions_df = _versions(lake, valid_df, silver, origin, secret)
        merge_plan = plan_latest_version_merge(
            table, versions_df, silver.version, staging
        )
        log_changed_days(lake, silver.spec, merge_plan.days, batch_id)
        merge_plan.apply()
        if table.added_columns:
            table.register(merge_plan.units)

    with Staging(lake.spark) as staging:
        run_in_parallel(
            lake.spark, *(partial(merge_table, silver) for silver in tables)
        )


def write_quarantine(
    lake: Lake,
    validated_df: DataFrame,
    config: SilverConfig,
    load_key: str,
    batch_id: str,
) -> None:
    """Quarantine a load's invalid rows. ``validated_df`` must include ``original_record``."""
    _, invalid_df = split_quarantine(validated_df)
    quarantine_table = lake.table(config.quarantine).recover()
    quarantine_table.replace_batch(
        invalid_df.withColumn("batch_id", F.lit(batch_id)), load_key
    )


def write_quality_scores(
    lake: Lake,
    validated_df: DataFrame,
    config: SilverConfig,
    load_key: str,
    batch_id: str,
) -> None:
    """Write a load's checked and failed row counts per source and day."""
    scores_df = compute_daily_quality_scores(validated_df, config.checks).withColumn(
        "batch_id", F.lit(batch_id)
    )
    lake.table(config.scores).recover().replace_batch(scores_df, load_key)


def read_silver_payments(lake: Lake, days: Sequence[int] | None = None) -> DataFrame:
    """Return the union of Silver card and account payments, optionally limited to ``days``."""
    card_df, account_df = (
        lake.table(table.spec).read(days) for table in PAYMENT_TABLES
    )
    return card_df.unionByName(account_df, allowMissingColumns=True)


class _BronzeBacklog:
    """The Bronze rows that a Silver job has not processed yet.

    The watermark tracks the ingested files log, so rows from an ingestion that stopped before
    logging its files are not picked up.
    """

    def __init__(self, lake: Lake, config: SilverConfig):
        source = f"bronze.{config.name}"
        self._bronze = lake.table(BRONZE).recover()
        self._marks = Watermarks(lake, [source])
        ingested_files_df = lake.table(INGESTED_FILES).recover().read()
        self._extracts = self._marks.extract(
            {source: ingested_files_df}, _INGESTION_TIMESTAMP_COLUMN
        )
        self._since, self._files = self._marks[source], self._extracts[source]
        self.is_empty, self.load_key = not self._files.count, self._marks.load_key

    def all_rows(self, days: Sequence[int] | None = None) -> DataFrame:
        """Return both pending and previously processed rows."""
        upper_bound = max(self._since, self._files.newest)
        return self._bronze.read(days).where(
            F.col(_INGESTION_TIMESTAMP_COLUMN) <= timestamp_ntz_literal(upper_bound)
        )

    def new_rows(self) -> DataFrame:
        df = self.all_rows(self._bronze.days_of(self._files.rows))
        return df.where(
            F.col(_INGESTION_TIMESTAMP_COLUMN) > timestamp_ntz_literal(self._since)
        )

    def mark_as_handled(self, batch_id: str) -> None:
        self._marks.advance(self._extracts, JobRun(batch_id))


def _write_silver_outputs(
    lake: Lake,
    validated_df: DataFrame,
    config: SilverConfig,
    load_key: str,
    batch_id: str,
    secret: str | None = None,
) -> None:
    with Staging(lake.spark) as staging:
        validated_df = _stage_validated_rows(validated_df, config, staging)
        valid_df, _ = split_quarantine(validated_df)
        unrouted_df = valid_df.where(~_has_target_table(config)).withColumn(
            "batch_id", F.lit(batch_id)
        )
        run_in_parallel(
            lake.spark,
            lambda: merge_valid_rows(
                lake, valid_df, config.tables, BATCH, batch_id, secret
            ),
            lambda: write_quarantine(lake, validated_df, config, load_key, batch_id),
            lambda: write_quality_scores(
                lake, validated_df, config, load_key, batch_id
            ),
            lambda: lake.table(config.unrouted)
            .recover()
            .replace_batch(unrouted_df, load_key),
        )


def _validate_bronze(
    lake: Lake, bronze_df: DataFrame, config: SilverConfig, lookup_codes_df: DataFrame
) -> DataFrame:
    field_names = {column.name for table in config.tables for column in table.fields}
    text_columns = {
        name: F.expr(field_text_sql(name))
        for name in sorted(field_names - {"source_system"})
    }
    df = bronze_df.where(config.takes).withColumns(text_columns)
    return clean_and_validate(
        with_added_fields(lake, df, config), config.checks, lookup_codes_df
    )


def _with_default_lineage(df: DataFrame) -> DataFrame:
    """Add Bronze lineage columns to rows that have no source file."""
    null_file_name = F.lit(None).cast("string")
    arrival_date = business_date("arrived_at")
    return df.withColumns(
        {"source_file_name": null_file_name, "arrival_date": arrival_date}
    )


def _has_target_table(config: SilverConfig) -> Column:
    return F.col("source_system").isin([table.source_system for table in config.tables])


def _rows_at_mark(config: SilverConfig) -> TableSpec:
    fields = (Field("_fingerprint"), Field("load_key"))
    return TableSpec("etl", f"{config.name}_rows_at_mark", fields, by_batch="load_key")


def _stage_validated_rows(
    validated_df: DataFrame, config: SilverConfig, staging: Staging
) -> DataFrame:
    """Prune unused columns and materialize the rows, so validation runs once for all outputs."""
    field_names = (column.name for table in config.tables for column in table.fields)
    required_columns = {*field_names, *config.quarantine.columns, ADDED_FIELDS_COLUMN}
    validated_df = with_original_record(
        validated_df, also_if=~_has_target_table(config)
    )
    return staging.freeze(
        validated_df.select(
            [name for name in validated_df.columns if name in required_columns]
        )
    )


def _versions(
    lake: Lake,
    valid_df: DataFrame,
    silver: SilverTable,
    origin: str,
    secret: str | None = None,
) -> DataFrame:
    silver, df = apply_evolved_schema(
        lake, silver, valid_df.where(F.col("source_system") == silver.source_system)
    )
    conformed_df = conform(df, silver, secret)
    return conformed_df.withColumns(
        {"origin": F.lit(origin), "written_at": timestamp_ntz_literal(utc_now())}
    )
