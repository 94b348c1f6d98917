"""Jobs that write the dimension tables and publish them with the fact table as a star schema."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.jobs.progress import ChangedDaysTracker, JobRun, Watermarks
from tillhouse.model import (
    DIM_COMPANY,
    DIM_CURRENCY,
    DIM_CUSTOMER,
    DIM_CUSTOMER_KEYED,
    DIM_DATE,
    FACT,
    STAR_SCHEMA_TABLES,
)
from tillhouse.operators.merge import OLD_UNIT, MergePlan
from tillhouse.operators.numbering import assign_surrogate_keys, get_max_surrogate_key
from tillhouse.operators.quality import require_primary_key
from tillhouse.plans.dimensions import (
    CALENDAR_END,
    CALENDAR_START,
    build_company_dimension,
    build_currency_dimension,
    build_customer_dimension,
    build_date_dimension,
    expand_years_to_dates,
    add_calendar_columns,
    star_join,
)
from tillhouse.session import run_in_parallel
from tillhouse.sources.inputs import MasterData
from tillhouse.sources.staging import Staging
from tillhouse.sources.tables import Lake, TableSpec


def overwrite_dimension(lake: Lake, spec: TableSpec, df: DataFrame) -> DataFrame:
    """Overwrite a dimension table and return its stored contents."""
    table = lake.table(spec).recover()
    table.overwrite(df)
    return table.read()


def extend_calendar(
    lake: Lake, dates_df: DataFrame, lookup_codes: DataFrame, batch_id: str
) -> None:
    """Add missing ``full_date`` values to the date dimension and refresh holidays. No date is removed."""
    existing_df = lake.table(DIM_DATE).recover().read().select("full_date", "added_by")
    new_df = dates_df.select("full_date", F.lit(batch_id)).join(
        existing_df, "full_date", "left_anti"
    )
    overwrite_dimension(
        lake, DIM_DATE, add_calendar_columns(existing_df.union(new_df), lookup_codes)
    )


def rebuild_profile_dimensions(lake: Lake, master_data: MasterData) -> None:
    """Rebuild the customer and company dimensions, skipping either if its profiles are not provided."""

    def rebuild_customers() -> None:
        if master_data.customers is not None:
            overwrite_dimension(
                lake, DIM_CUSTOMER, build_customer_dimension(master_data.customers)
            )

    def rebuild_companies() -> None:
        if master_data.companies is not None:
            with Staging(lake.spark) as staging:
                companies_df = build_company_dimension(
                    master_data.companies, master_data.lookup_codes, staging
                )
                overwrite_dimension(lake, DIM_COMPANY, companies_df)

    run_in_parallel(lake.spark, rebuild_customers, rebuild_companies)


def build_dimensions(
    lake: Lake,
    master_data: MasterData,
    payments_df: DataFrame,
    batch_id: str,
    date_range: tuple[date, date] = (CALENDAR_START, CALENDAR_END),
) -> None:
    """Build all dimensions in parallel. ``payments_df`` determines which currencies are in use."""
    lookup_codes = master_data.lookup_codes
    currencies_df = build_currency_dimension(
        payments_df, master_data.quotes, lookup_codes
    )
    run_in_parallel(
        lake.spark,
        lambda: extend_calendar(
            lake,
            build_date_dimension(lookup_codes, *date_range),
            lookup_codes,
            batch_id,
        ),
        lambda: overwrite_dimension(lake, DIM_CURRENCY, currencies_df),
        lambda: rebuild_profile_dimensions(lake, master_data),
    )


def sync_dimensions_with_fact(
    lake: Lake, master_data: MasterData, batch_id: str
) -> None:
    """Add the fact table's new years and currency codes to the date and currency dimensions.

    Only the days that changed since the last sync are read.
    """
    tracker = ChangedDaysTracker(lake, "dimensions", [FACT])
    lookup_codes = master_data.lookup_codes
    currency_years_df = lake.table(FACT).read(tracker.last_writers)
    currency_years_df = currency_years_df.selectExpr(
        "currency", "int(floor(transaction_date_sk / 10000)) AS year"
    )
    with Staging(lake.spark) as staging:
        currency_years_df = staging.freeze(currency_years_df.distinct())
        used_currencies_df = (
            lake.table(DIM_CURRENCY)
            .recover()
            .read()
            .where("is_used")
            .select("currency")
        )
        currencies_df = build_currency_dimension(
            used_currencies_df.union(currency_years_df.select("currency")),
            master_data.quotes,
            lookup_codes,
        )
        run_in_parallel(
            lake.spark,
            lambda: extend_calendar(
                lake, expand_years_to_dates(currency_years_df), lookup_codes, batch_id
            ),
            lambda: overwrite_dimension(lake, DIM_CURRENCY, currencies_df),
        )
    tracker.mark_as_handled(batch_id)


def publish_tables(lake: Lake, tables: Collection[TableSpec]) -> None:
    """Register each table in the catalog after checking that its primary key is unique and not null."""

    def publish(spec: TableSpec) -> None:
        table = lake.table(spec)
        require_primary_key(table.read(), spec.key, table.name)
        table.register()

    run_in_parallel(lake.spark, *(partial(publish, spec) for spec in tables))


def read_star_schema(lake: Lake) -> DataFrame:
    """Return the payments fact table joined to its four dimensions."""
    return star_join(*(lake.table(spec).read() for spec in STAR_SCHEMA_TABLES))


def upsert_customers(lake: Lake, profiles_df: DataFrame, batch_id: str) -> None:
    """Upsert a batch of profiles into the surrogate-keyed customer dimension.

    New customers get the next surrogate keys. An existing row is updated only by a strictly newer
    version, so stale or replayed batches have no effect.
    """
    table = lake.table(DIM_CUSTOMER_KEYED).recover()
    existing_df = table.read().selectExpr(
        "customer_id", "customer_sk", "inserted_by", "update_date AS stored_version"
    )
    is_new = F.isnull("customer_sk")
    is_newer = F.expr("coalesce(update_date > stored_version, update_date IS NOT NULL)")
    changes_df = (
        build_customer_dimension(profiles_df)
        .join(existing_df, "customer_id", "left")
        .where(is_new | is_newer)
        .withColumn("written_by", F.lit(batch_id))
        .withColumn("inserted_by", F.coalesce("inserted_by", "written_by"))
        .withColumn(OLD_UNIT, table.spec.unit_key)
    )
    with Staging(lake.spark) as staging:
        last_key = get_max_surrogate_key(existing_df, "customer_sk")
        changes_df, _ = assign_surrogate_keys(
            changes_df, "customer_sk", is_new, last_key, staging
        )
        MergePlan(table, changes_df).apply()


def refresh_customers(lake: Lake, profiles_df: DataFrame, batch_id: str) -> None:
    """Upsert profiles at or after the watermark. Reprocessing those exactly at it is idempotent."""
    table_name = DIM_CUSTOMER_KEYED.name
    watermarks = Watermarks(lake, [table_name])
    lookback = timedelta(microseconds=1)
    with Staging(lake.spark) as staging:
        extracts = watermarks.extract(
            {table_name: profiles_df}, "arrived_at", lookback, staging
        )
        upsert_customers(lake, extracts[table_name].rows, batch_id)
    watermarks.advance(extracts, JobRun(batch_id))
