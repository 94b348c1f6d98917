"""Deployment configuration (sources, rules, access policy and tenants) loaded from a TOML file.

See ``examples/deployment.toml`` for all settings. Unknown settings raise an error, since ignoring
a typo could leave a PII column unprotected.
"""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import SparkSession

from tillhouse.functions.privacy import MASKS
from tillhouse.jobs.tenants import TenancyConfig, Tenant
from tillhouse.operators.quality import (
    Rule,
    fits_field_types,
    fits_field_widths,
    one_of,
    required_fields,
)
from tillhouse.plans.access import LAKE_POLICY, AccessPolicy
from tillhouse.plans.silver import TOKEN, Checks, PiiColumn, SilverConfig, SilverTable
from tillhouse.plans.silver_sources import NOT_CORRUPT_RULE, extend_uploads_config
from tillhouse.sources.files import Location
from tillhouse.sources.tables import Field

type Section = Mapping[str, Any]


@dataclass(frozen=True)
class Deployment:
    """Parsed configuration file sections, with methods that build job configs from them."""

    sources: Section = field(default_factory=dict)
    uploads: Section = field(default_factory=dict)
    payments: Section = field(default_factory=dict)
    rules: Section = field(default_factory=dict)
    access: Section = field(default_factory=dict)
    tenants: Section = field(default_factory=dict)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Deployment:
        """Load a TOML config from any file system accessible to the Spark session."""
        config_file = Location(spark, path)
        if not config_file.exists():
            raise FileNotFoundError(path)
        return cls(**tomllib.loads(config_file.read_text()))

    def silver_config(self, source: str) -> SilverConfig:
        """Build the Silver job config for a source table."""
        return _SourceConfig(source, **self.sources[source]).silver_config()

    def payment_job(self) -> SilverConfig:
        """Build the payments Silver config with overrides, excluding custom upload sources."""
        config = _PaymentsConfig(**self.payments).silver_config()
        if conflicts := set(self.uploads) & {
            config.name,
            *(t.source_system for t in config.tables),
        }:
            raise ValueError(
                f"These names belong to the built-in sources: {sorted(conflicts)}"
            )
        return (
            replace(config, takes=f"NOT {_source_filter_sql(*self.uploads)}")
            if self.uploads
            else config
        )

    def upload_jobs(self) -> tuple[SilverConfig, ...]:
        """Build the daily run's Silver configs: payments, plus one per custom upload source."""

        def build_upload_config(name: str) -> SilverConfig:
            config = _SourceConfig(name, **self.uploads[name]).silver_config()
            text_columns = tuple(self.uploads[name]["fields"])
            checks = replace(
                config.checks, text=text_columns, precondition=NOT_CORRUPT_RULE
            )
            return replace(config, checks=checks, takes=_source_filter_sql(name))

        return (self.payment_job(), *map(build_upload_config, self.uploads))

    def access_policy(self) -> AccessPolicy:
        """Return the default policy with configured personas overriding and tags merged in."""
        tags, extra_tags = dict(LAKE_POLICY.tags), self.access.get("tags", {})
        tags |= {
            table: {**tags.get(table, {}), **columns}
            for table, columns in extra_tags.items()
        }
        return replace(LAKE_POLICY, **{**self.access, "tags": tags})

    def rule_set(self, name: str) -> tuple[Rule, ...]:
        """Return the data quality rules in the named rule set."""
        return _build_rules(self.rules[name])

    def tenancy(self) -> TenancyConfig:
        """Build the tenancy config, using the single tenant without regions as the fallback."""
        tenants = [Tenant(name, **settings) for name, settings in self.tenants.items()]
        fallbacks = [tenant for tenant in tenants if not tenant.regions]
        if len(fallbacks) != 1:
            raise ValueError(
                "Exactly one tenant must have no regions, to get all other payments"
            )
        return TenancyConfig(
            tuple(tenant for tenant in tenants if tenant.regions), fallbacks[0]
        )


@dataclass(frozen=True)
class _PaymentsConfig:
    clean: Section = field(default_factory=dict)
    rules: Section = field(default_factory=dict)
    add_new_fields: bool = False

    def silver_config(self) -> SilverConfig:
        config = extend_uploads_config(self.clean, _build_rules(self.rules))
        return replace(config, adds_new_fields=self.add_new_fields)


@dataclass(frozen=True)
class _SourceFieldConfig(Field):
    clean: str | None = None
    code_list: str | None = None
    protect: str | None = None
    stored_as: str | None = None

    def __post_init__(self) -> None:
        if self.protect not in (None, TOKEN, *MASKS):
            raise ValueError(
                f"{self.name} can be protected as one of {[TOKEN, *MASKS]}"
            )
        if self.stored_as and not self.protect:
            raise ValueError(
                f"{self.name} is renamed like a personal field, but not protected"
            )


@dataclass(frozen=True)
class _SourceConfig:
    name: str
    key: str
    fields: Section
    version: str = "update_date"
    by_day: str | None = None
    rules: Section = field(default_factory=dict)

    def silver_config(self) -> SilverConfig:
        # The key, version and date partition columns are always required to store a row.
        required_overrides = dict.fromkeys(
            (self.key, self.version, self.by_day), {"required": True}
        )
        fields = tuple(
            _SourceFieldConfig(name, **settings | required_overrides.get(name, {}))
            for name, settings in self.fields.items()
        )
        code_lists = {f.name: f.code_list for f in fields if f.code_list}
        lookup_rules = {
            f"unknown_{name}": f"{name} IS NULL OR {name}_is_listed"
            for name in code_lists
        }
        checks = Checks(
            text=tuple(f.name for f in fields if f.type == "string"),
            cleaning={f.name: f.clean for f in fields if f.clean},
            code_lists=code_lists,
            rules=(
                required_fields("missing", fields),
                fits_field_types("bad_type", fields),
                fits_field_widths("too_long", fields),
                *_build_rules(lookup_rules | self.rules),
            ),
        )
        pii_columns = {
            f.name: PiiColumn(f.stored_as or f.name, f.protect)
            for f in fields
            if f.protect
        }
        table = SilverTable(
            self.name, fields, self.key, self.version, self.by_day, pii_columns
        )
        return SilverConfig(self.name, checks, (table,))


def _build_rules(conditions: Section) -> tuple[Rule, ...]:
    return tuple(Rule(name, condition) for name, condition in conditions.items())


def _source_filter_sql(*sources: str) -> str:
    return one_of("source", "source_system", sources).condition
