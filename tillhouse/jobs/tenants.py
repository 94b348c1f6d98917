"""Deliver the fact table to multiple tenants, each with its own table and storage location."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.jobs.progress import ChangedDaysTracker
from tillhouse.model import FACT, FACT_VALUE_FIELDS
from tillhouse.operators.layout import MEGABYTE, estimate_input_bytes, sortable_splits
from tillhouse.operators.merge import diff_rows, union_all
from tillhouse.plans.dimensions import get_latest_companies
from tillhouse.session import run_in_parallel, create_small_dataframe
from tillhouse.sources.staging import Staging
from tillhouse.sources.tables import Field, Lake, Table, TableSpec

TENANT_FACT = replace(FACT, fields=FACT_VALUE_FIELDS, by_block=None)

MAX_BROADCAST_OWNER_BYTES = 8 * MEGABYTE

# The company-to-tenant mapping and the tenancy config checksum as of the last refresh.
TENANT_COMPANIES = TableSpec(
    "etl", "tenant_companies", (Field("company_id"), Field("tenant"), Field("tenancy"))
)


@dataclass(frozen=True)
class Tenant:
    """A tenant receives payments to companies in its ``regions``, in its own schema and location."""

    name: str
    schema: str
    location: str
    regions: Sequence[str] = ()

    def fact(self, spark: SparkSession) -> Table:
        return Table(
            spark, TENANT_FACT, f"{self.location}/{TENANT_FACT.name}", self.schema
        )


@dataclass(frozen=True)
class TenancyConfig:
    """Configuration of all tenants. ``fallback`` receives payments that match no other tenant."""

    tenants: tuple[Tenant, ...]
    fallback: Tenant

    def __post_init__(self) -> None:
        values_by_field = {
            "name": [tenant.name for tenant in self.everyone],
            "schema": [tenant.schema for tenant in self.everyone],
            "location": [tenant.location for tenant in self.everyone],
            "region": [region for tenant in self.everyone for region in tenant.regions],
        }
        for field_name, values in values_by_field.items():
            if len(set(values)) < len(values):
                raise ValueError(f"Two tenants have the same {field_name}")

    @property
    def everyone(self) -> tuple[Tenant, ...]:
        return (*self.tenants, self.fallback)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the union of all tenant fact tables, with an added ``tenant`` column."""
        return union_all(
            tenant.fact(spark).read().select(F.lit(tenant.name).alias("tenant"), "*")
            for tenant in self.everyone
        )


def overwrite_tenant_tables(
    fact_df: DataFrame, company_profiles_df: DataFrame, tenancy: TenancyConfig
) -> None:
    """Overwrite each tenant's table with its payments, scanning the fact table only once."""
    _write_tenant_tables(
        fact_df,
        _map_companies_to_tenants(company_profiles_df, tenancy),
        tenancy,
        days=None,
    )


def refresh_tenants(
    lake: Lake, company_profiles_df: DataFrame, tenancy: TenancyConfig, batch_id: str
) -> None:
    """Incrementally refresh the tenant tables from the stored fact table.

    Rewrites only the days that changed since the last refresh and the days with payments to a
    company since reassigned to another tenant. A change to ``tenancy`` triggers a full refresh.
    """
    config_hash = hashlib.sha256(repr(tenancy).encode()).hexdigest()
    fact_table = lake.table(FACT)
    mapping_table = lake.table(TENANT_COMPANIES).recover()
    tracker = ChangedDaysTracker(lake, "tenants", [FACT])
    with Staging(lake.spark) as staging:
        mapping_df = staging.freeze(
            _map_companies_to_tenants(company_profiles_df, tenancy)
        )
        previous_df, days = mapping_table.read(), None
        reassigned_df = staging.freeze(
            diff_rows(mapping_df, previous_df, ["company_id"]).select("company_id")
        )
        if previous_df.select("tenancy").distinct().take(2) == [(config_hash,)]:
            reassigned_days = fact_table.days_of(
                fact_table.read().join(reassigned_df, "company_id", "left_semi")
            )
            days = sorted({*tracker.last_writers, *reassigned_days})
        # If the write fails, these companies still count as reassigned, even if they move back.
        mapping_table.append(
            reassigned_df.withColumns(
                {"tenant": F.lit(None), "tenancy": F.lit(config_hash)}
            )
        )
        # The fact table is stored by day, and a broadcast join keeps each day's rows colocated.
        can_broadcast = estimate_input_bytes(mapping_df) <= MAX_BROADCAST_OWNER_BYTES
        lookup_df = F.broadcast(mapping_df) if can_broadcast else mapping_df
        _write_tenant_tables(
            fact_table.read(days), lookup_df, tenancy, days, gathered=can_broadcast
        )
        mapping_table.overwrite(mapping_df.withColumn("tenancy", F.lit(config_hash)))
    tracker.mark_as_handled(batch_id)


def _map_companies_to_tenants(
    company_profiles_df: DataFrame, tenancy: TenancyConfig
) -> DataFrame:
    """Map each company to a ``tenant`` by region, omitting companies in unassigned regions."""
    region_tenants = [
        (region, tenant.name)
        for tenant in tenancy.everyone
        for region in tenant.regions
    ]
    regions_df = create_small_dataframe(
        company_profiles_df.sparkSession, region_tenants, "region string, tenant string"
    )
    return (
        get_latest_companies(company_profiles_df)
        .join(regions_df, "region")
        .select("company_id", "tenant")
    )


def _write_tenant_tables(
    fact_df: DataFrame,
    mapping_df: DataFrame,
    tenancy: TenancyConfig,
    days: list[int] | None,
    gathered: bool = False,
) -> None:
    spark = fact_df.sparkSession
    routed_df = fact_df.join(mapping_df, "company_id", "left").fillna(
        {"tenant": tenancy.fallback.name}
    )

    def write_tenant(tenant: Tenant) -> None:
        table = tenant.fact(spark).recover()
        tenant_df = staged_df.where(F.col("tenant") == tenant.name)
        if days is None:
            table.overwrite(tenant_df, gathered)
        else:
            table.replace_units(tenant_df, days, gathered)
        table.register(days)

    with Staging(spark, TENANT_FACT.codec) as staging, sortable_splits(spark):
        staged_df = staging.freeze(
            routed_df.select(*TENANT_FACT.columns, "tenant"), split_by="tenant"
        )
        run_in_parallel(
            spark, *(partial(write_tenant, tenant) for tenant in tenancy.everyone)
        )
