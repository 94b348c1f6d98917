"""Jobs that write the payments fact table.

A load is safe to rerun after a failure at any point: it completes a partial write from the staged
copy next to the table, and advances its watermarks only after all other writes succeed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.jobs.progress import (
    IncrementalExtract,
    JobRun,
    Watermarks,
    log_changed_days,
)
from tillhouse.jobs.warehouse import set_up_warehouse
from tillhouse.model import (
    INITIAL_WATERMARK,
    CONTROL_TABLE_NAMES,
    DETAIL_COLUMNS,
    FACT,
    FACT_CHANGES,
    FACT_KEY_RANGES,
    FACT_REJECTS,
    FACT_VALUE_COLUMNS,
    PAYMENT_COLUMNS,
    REPRICINGS,
)
from tillhouse.operators.bitmaps import BitmapFilter
from tillhouse.operators.layout import (
    MEGABYTE,
    repartition_for_write,
    estimate_input_bytes,
    sortable_tasks,
)
from tillhouse.operators.merge import OLD_UNIT, MergePlan, diff_rows, look_up, union_all
from tillhouse.operators.numbering import assign_surrogate_keys, get_max_surrogate_key
from tillhouse.plans.fact import (
    IS_WRITTEN,
    build_change_log,
    find_detail_only_ids,
    loadable,
    plan_changes,
    build_change_rejects,
    reprice_fact_rows,
    build_missing_id_rejects,
    clear_unused_timestamps,
)
from tillhouse.plans.silver_sources import ACCOUNT_PAYMENTS, CARD_PAYMENTS, DETAILS
from tillhouse.session import run_in_parallel, create_small_dataframe
from tillhouse.sources.inputs import PaymentFeeds
from tillhouse.sources.staging import Staging
from tillhouse.sources.tables import Lake, Table, TableSpec

_ID = "transaction_id"
_SURROGATE_KEY = "fact_money_in_sk"

# Above this ratio of changes to existing payments, a load touches nearly every partition. It joins
# the fact table and the details directly, since looking up its ids first would shuffle them twice.
BULK_SHARE = 0.125
# From this fact table size on, a bulk load first finds which existing payments it needs in full.
MIN_BYTES_JOINED_BY_KEY = 8 * MEGABYTE
MAX_BROADCAST_IDS = 2_000_000


@dataclass(frozen=True)
class LoadOptions:
    """Options for the incremental load.

    ``lookback`` rereads this interval before each watermark to capture late-arriving rows.
    ``changed_details_only`` skips the source lookup for the details of changed payments. The
    trade-off is that a payment that changes without its details loses its method and fee.
    ``log_changes`` writes a change log row with before and after values for each affected payment.
    """

    lookback: timedelta = timedelta(0)
    changed_details_only: bool = False
    log_changes: bool = False


def get_watermarked_feeds(feeds: PaymentFeeds) -> dict[str, DataFrame]:
    """Return the three watermarked feeds, keyed by their names in the control table."""
    payment_dfs = (
        feed.select(*PAYMENT_COLUMNS) for feed in (feeds.card, feeds.account)
    )
    return dict(
        zip(CONTROL_TABLE_NAMES, (*payment_dfs, feeds.details.select(*DETAIL_COLUMNS)))
    )


def load_fact(
    lake: Lake, feeds: PaymentFeeds, batch_id: str, options: LoadOptions = LoadOptions()
) -> None:
    """Incrementally load feed changes into the fact table. The first run is a full load.

    Every id with a changed payment or detail is rebuilt, repriced and upserted. Invalid records go
    to the rejects table and leave the existing row unchanged. No rows are deleted.

    The extracts are materialized first, so the fact table and the watermarks stay consistent even
    if a feed changes mid-run. A run with no changes opens no fact table files.
    """
    run = _create_validated_run(batch_id)
    if not lake.table(FACT).recover().has_data():
        set_up_warehouse(lake)
    watermarks = Watermarks(lake, CONTROL_TABLE_NAMES)
    with Staging(lake.spark, FACT.codec) as staging:
        extracts = watermarks.extract(
            get_watermarked_feeds(feeds), "update_date", options.lookback, staging
        )
        if any(extract.count for extract in extracts.values()):
            extract_dfs = [extract.rows for extract in extracts.values()]
            changed = PaymentFeeds(*extract_dfs, feeds.quotes)
            last_key = _get_last_surrogate_key(lake, watermarks.load_key)
            ids = (
                None
                if _is_bulk_load(extracts, last_key)
                else staging.freeze(_distinct_ids(extract_dfs))
            )
            id_prefilter = (
                _build_id_prefilter(lake, extracts, staging) if ids is None else None
            )
            details = changed.details
            # At the initial watermark, the extract already contains all details.
            if (
                watermarks[CONTROL_TABLE_NAMES[-1]] > INITIAL_WATERMARK
                and not options.changed_details_only
            ):
                details = loadable(feeds.details)
                details = (
                    id_prefilter.sift(details)
                    if id_prefilter
                    else _filter_by_ids(details, ids)
                )
            changes_df = _stage_changes(
                lake,
                changed,
                details,
                ids,
                watermarks.load_key,
                last_key,
                staging,
                options.log_changes,
                id_prefilter,
            )
            if options.log_changes:
                _write_load_log(
                    lake,
                    FACT_CHANGES,
                    build_change_log(changes_df),
                    watermarks.load_key,
                    run,
                    staging,
                )
            rejects_df = build_change_rejects(changes_df).unionByName(
                build_missing_id_rejects(*extract_dfs)
            )
            _apply_changes(lake, changes_df, rejects_df, watermarks.load_key, run)
    watermarks.advance(extracts, run)


def refresh_fact_from_silver(lake: Lake, quotes: DataFrame, batch_id: str) -> None:
    """Rebuild the payments whose Silver rows were written since the last refresh.

    The watermarks track write time rather than ``update_date``, so late-arriving rows are picked up
    regardless of age. Each id is rebuilt from both feeds, so an older version never overwrites a
    newer one.
    """
    run = _create_validated_run(batch_id)
    tables = _get_silver_tables(lake)
    lake.table(FACT).recover()
    watermarks = Watermarks(lake, tables)
    extracts = watermarks.extract(
        {name: table.read() for name, table in tables.items()}, "written_at"
    )
    if any(extract.count for extract in extracts.values()):
        with Staging(lake.spark, FACT.codec) as staging:
            card, account, details = extract_dfs = [
                extract.rows for extract in extracts.values()
            ]
            ids, last_key = None, _get_last_surrogate_key(lake, watermarks.load_key)
            if not _is_bulk_load(extracts, last_key):
                ids = staging.freeze(_distinct_ids(extract_dfs))
                lookups = (partial(look_up, table, ids) for table in tables.values())
                card, account, details = run_in_parallel(lake.spark, *lookups)
            elif any(watermarks[name] > INITIAL_WATERMARK for name in tables):
                changed_ids = staging.freeze(_distinct_ids(extract_dfs))
                card, account, details = (table.read() for table in tables.values())
                card, account = _filter_by_ids(card, changed_ids), _filter_by_ids(
                    account, changed_ids
                )
            changed = PaymentFeeds(card, account, extract_dfs[-1], quotes)
            changes_df = _stage_changes(
                lake, changed, details, ids, watermarks.load_key, last_key, staging
            )
            _apply_changes(
                lake,
                changes_df,
                build_change_rejects(changes_df),
                watermarks.load_key,
                run,
            )
    watermarks.advance(extracts, run)


def rebuild_fact_from_silver(lake: Lake, quotes: DataFrame, batch_id: str) -> None:
    """Reconcile the fact table with all of Silver after a Silver rebuild.

    Unlike an incremental load, this deletes payments that can no longer be derived from Silver. The
    remaining payments keep their surrogate keys, and only changed rows are written.
    """
    run = _create_validated_run(batch_id)
    tables = _get_silver_tables(lake)
    existing_df = lake.table(FACT).recover().read()
    watermarks = Watermarks(lake, tables)
    silver_dfs = {name: table.read() for name, table in tables.items()}
    extracts, (card, account, details) = (
        watermarks.extract(silver_dfs, "written_at"),
        silver_dfs.values(),
    )
    # Treat no details as changed: a changed detail would retain a payment found only in the fact table.
    feeds = PaymentFeeds(card, account, details.limit(0), quotes)
    with Staging(lake.spark, FACT.codec) as staging:
        last_key = _get_last_surrogate_key(lake, watermarks.load_key)
        changes_df = _stage_changes(
            lake, feeds, details, None, watermarks.load_key, last_key, staging
        )
        diff_df = diff_rows(
            existing_df.select(FACT_VALUE_COLUMNS), changes_df.where(IS_WRITTEN), [_ID]
        )
        changed_ids = staging.freeze(
            diff_df.select(_ID, F.isnull("after").alias("is_gone"))
        )
        obsolete_df = existing_df.join(changed_ids.where("is_gone"), _ID, "left_semi")
        deletes_df = staging.freeze(
            obsolete_df.select(_ID, _SURROGATE_KEY, FACT.unit_key.alias(OLD_UNIT))
        )
        rejects_df = build_change_rejects(changes_df)
        _apply_changes(
            lake,
            changes_df.join(changed_ids, _ID, "semi"),
            rejects_df,
            watermarks.load_key,
            run,
            deletes_df,
        )
    watermarks.advance(extracts, run)


def preview_rejects(lake: Lake, feeds: PaymentFeeds, batch_id: str) -> None:
    """Write the rows a full load would reject, without modifying the fact table or its watermarks."""
    feed_dfs = [loadable(feed) for feed in get_watermarked_feeds(feeds).values()]
    full_feeds = PaymentFeeds(*feed_dfs, feeds.quotes)
    changes_df = plan_changes(
        full_feeds,
        full_feeds.details,
        create_small_dataframe(lake.spark, [], FACT.schema),
    )
    rejects_df = build_change_rejects(changes_df).unionByName(
        build_missing_id_rejects(*feed_dfs)
    )
    lake.table(FACT_REJECTS).replace_batch(
        _with_audit_columns(rejects_df, JobRun(batch_id)), "preview"
    )


def reprice_fact(lake: Lake, quotes: DataFrame, batch_id: str) -> None:
    """Reprice existing payments after late or corrected quotes, and log the changes.

    Exchange rates have no watermark, so a regular load never does this. Surrogate keys and
    watermarks are unchanged. Retrying with the same batch id does not duplicate log entries.
    """
    run = _create_validated_run(batch_id)
    load_key = hashlib.sha256(batch_id.encode()).hexdigest()[:16]
    with Staging(lake.spark, FACT.codec) as staging:
        repriced_df = staging.freeze(
            reprice_fact_rows(lake.table(FACT).recover().read(), quotes)
        )
        _write_load_log(lake, REPRICINGS, repriced_df, load_key, run, staging)
        _upsert(
            lake,
            repriced_df.withColumn("old_date_sk", F.col("transaction_date_sk")),
            run,
        )


def _get_silver_tables(lake: Lake) -> dict[str, Table]:
    return {
        f"silver.{silver_table.source_system}": lake.table(silver_table.spec).recover()
        for silver_table in (CARD_PAYMENTS, ACCOUNT_PAYMENTS, DETAILS)
    }


def _distinct_ids(dfs: Iterable[DataFrame]) -> DataFrame:
    return union_all(df.select(_ID) for df in dfs).distinct()


def _filter_by_ids(rows: DataFrame, ids: DataFrame | None) -> DataFrame:
    return rows if ids is None else rows.join(ids, _ID, "left_semi")


def _build_id_prefilter(
    lake: Lake, extracts: Mapping[str, IncrementalExtract], staging: Staging
) -> BitmapFilter | None:
    """Build a bitmap filter that prunes unchanged payments before joins, or None for a small fact table."""
    if estimate_input_bytes(lake.table(FACT).read()) < MIN_BYTES_JOINED_BY_KEY:
        return None
    ids = union_all(extract.rows.select(_ID) for extract in extracts.values())
    return BitmapFilter(
        ids, sum(extract.count for extract in extracts.values()), staging
    )


def _is_bulk_load(extracts: Mapping[str, IncrementalExtract], last_key: int) -> bool:
    """Return whether the extracted row count exceeds ``BULK_SHARE`` of the fact table's size.

    Surrogate keys are assigned without gaps, so ``last_key`` is an upper bound on that size.
    """
    return sum(extract.count for extract in extracts.values()) > BULK_SHARE * last_key


def _stage_changes(
    lake: Lake,
    changed: PaymentFeeds,
    details: DataFrame,
    ids: DataFrame | None,
    load_key: str,
    last_key: int,
    staging: Staging,
    include_old_amounts: bool = False,
    id_prefilter: BitmapFilter | None = None,
) -> DataFrame:
    """Stage the change for each id, assigning surrogate keys to inserts. ``ids=None`` means all ids.

    Keys are assigned day by day, so each day's new payments span few blocks.
    """
    fact_table = lake.table(FACT)
    existing_df = fact_table.read() if ids is None else look_up(fact_table, ids)
    if id_prefilter:
        existing_df = id_prefilter.sift(existing_df)
    if not include_old_amounts:
        existing_df = existing_df.withColumn(
            "amount_usd", F.lit(None).cast(FACT.field("amount_usd").type)
        )
    broadcast_ids = None
    if ids is None and estimate_input_bytes(existing_df) >= MIN_BYTES_JOINED_BY_KEY:
        detail_only_ids = find_detail_only_ids(changed)
        with sortable_tasks(detail_only_ids):
            detail_only_ids = staging.freeze(detail_only_ids)
        broadcast_ids = (
            detail_only_ids if detail_only_ids.count() <= MAX_BROADCAST_IDS else None
        )
    is_initial_load = details is changed.details and not fact_table.has_data()
    changes_df = plan_changes(
        changed, details, existing_df, broadcast_ids, is_initial_load
    )
    changes_df = repartition_for_write(clear_unused_timestamps(changes_df), FACT.by_day)
    with sortable_tasks(changes_df):
        changes_df, last_key = assign_surrogate_keys(
            changes_df,
            _SURROGATE_KEY,
            F.col("action") == "insert",
            last_key,
            staging,
            [FACT.by_day],
        )
    key_range_df = create_small_dataframe(
        lake.spark, [(load_key, last_key)], FACT_KEY_RANGES.schema
    )
    lake.table(FACT_KEY_RANGES).recover().append(key_range_df)
    return changes_df


def _get_last_surrogate_key(lake: Lake, load_key: str) -> int:
    """Return the highest surrogate key in use.

    The fact table is scanned only if no key range is recorded, or on a retry, where earlier
    attempts may not have written all the keys they reserved.
    """
    if not lake.table(FACT).has_data():
        return 0
    key_ranges_df = lake.table(FACT_KEY_RANGES).recover().read().coalesce(1)
    last_key, is_retry = key_ranges_df.agg(
        F.max("last_key"), F.max(F.col("load_key") == load_key)
    ).first()
    if last_key is None or is_retry:
        return get_max_surrogate_key(lake.table(FACT).read(), _SURROGATE_KEY)
    return last_key


def _apply_changes(
    lake: Lake,
    changes_df: DataFrame,
    rejects_df: DataFrame,
    load_key: str,
    run: JobRun,
    deletes_df: DataFrame | None = None,
) -> None:
    run_in_parallel(
        lake.spark,
        lambda: _upsert(lake, changes_df.where(IS_WRITTEN), run, deletes_df),
        lambda: lake.table(FACT_REJECTS).replace_batch(
            _with_audit_columns(rejects_df, run), load_key
        ),
    )


def _upsert(
    lake: Lake, rows: DataFrame, run: JobRun, deletes_df: DataFrame | None = None
) -> None:
    """Upsert into the fact table. Each row must carry its existing row's ``old_date_sk``, if any."""
    old_unit = replace(FACT, by_day="old_date_sk", fields=FACT_CHANGES.fields).unit_key
    fact_table = lake.table(FACT)
    rows = _with_audit_columns(rows, run).withColumn(OLD_UNIT, old_unit)
    merge_plan = MergePlan(fact_table, rows, deletes_df, looked_up=True)
    log_changed_days(lake, FACT, merge_plan.days, run.batch_id)
    merge_plan.apply(gathered=deletes_df is None)
    fact_table.register(merge_plan.units)


def _write_load_log(
    lake: Lake,
    spec: TableSpec,
    entries_df: DataFrame,
    load_key: str,
    run: JobRun,
    staging: Staging,
) -> None:
    """Write a load's log before its changes are applied, keeping one entry per id across retries.

    A retry may find the fact table already updated, so the old values and the action are preserved
    from the first attempt.
    """
    log_table = lake.table(spec)
    entries_df = (
        _with_audit_columns(entries_df, run)
        .withColumn("load_key", F.lit(load_key))
        .select(spec.columns)
    )
    if log_table.has_batch(load_key):
        first_attempt_df = log_table.read().where(F.col("load_key") == load_key)
        joined_df = first_attempt_df.selectExpr(_ID, "struct(*) AS first").join(
            entries_df.selectExpr(_ID, "struct(*) AS latest"), _ID, "full"
        )
        before = F.coalesce("first", "latest")
        after = F.coalesce("latest", "first")
        columns = (
            (before if name.startswith(("old_", "action")) else after)[name].alias(name)
            for name in spec.columns
        )
        entries_df = staging.freeze(joined_df.select(*columns))
    log_table.replace_batch(entries_df, load_key, gathered=True)


def _with_audit_columns(rows: DataFrame, run: JobRun) -> DataFrame:
    return rows.withColumns(
        {
            "etl_load_timestamp": timestamp_ntz_literal(run.time),
            "etl_batch_id": F.lit(run.batch_id),
        }
    )


def _create_validated_run(batch_id: str) -> JobRun:
    max_length = FACT.field("etl_batch_id").width
    if len(batch_id) > max_length:
        raise ValueError(f"The fact holds batch ids of up to {max_length} characters")
    return JobRun(batch_id)
