"""Configuration-driven cleaning, validation and conforming of raw rows.

Uploads, streamed events and tables share three steps: ``clean_and_validate`` cleans rows and lists
the rules they fail, ``with_original_record`` preserves the raw content of failed rows, and
``conform`` casts the valid rows and protects their PII. The configurations are in
``silver_sources``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.privacy import MASKS, make_tokenizer
from tillhouse.functions.records import to_lossless_json, blank_to_null
from tillhouse.model import QUALITY_SCORES, TIMESTAMP_TYPE
from tillhouse.operators.quality import (
    Rule,
    failed_rules,
    add_membership_flag,
    most_failed_rule,
    passes_all_rules,
    quality_scores,
)
from tillhouse.operators.versions import get_latest_per_key
from tillhouse.plans.dimensions import code_list
from tillhouse.sources.tables import Field, TableSpec

TOKEN = "token"


@dataclass(frozen=True)
class Checks:
    """Cleaning steps and validation rules for raw rows.

    Every column in ``text`` is trimmed and set to null if empty. ``cleaning`` then replaces columns
    with SQL expressions. For each column in ``code_lists``, rules can use ``<column>_is_listed``,
    which is true if the value is in that code list. A row that fails ``precondition`` reports only
    that failure.
    """

    text: tuple[str, ...]
    rules: tuple[Rule, ...]
    cleaning: Mapping[str, str] = field(default_factory=dict)
    code_lists: Mapping[str, str] = field(default_factory=dict)
    precondition: Rule | None = None

    @property
    def all_rules(self) -> tuple[Rule, ...]:
        return (self.precondition, *self.rules) if self.precondition else self.rules

    def corrected(
        self, cleaning: Mapping[str, str], rules: Iterable[Rule] = ()
    ) -> Checks:
        """Return a copy with the given cleaning steps and rules added or overridden by name."""
        rules_by_name = {rule.name: rule for rule in (*self.rules, *rules)}
        return replace(
            self,
            cleaning={**self.cleaning, **cleaning},
            rules=(*rules_by_name.values(),),
        )


@dataclass(frozen=True)
class PiiColumn:
    """The stored name of a PII column and its protection: ``TOKEN`` or one of ``MASKS``."""

    stored_as: str
    protection: str


@dataclass(frozen=True)
class SilverTable:
    """The Silver table definition for one source system.

    Ties between versions of a key are broken on their stored values. With ``ties_on_clear_values``,
    they are broken on the values before defaults and PII protection are applied, so the selected
    version does not depend on the token secret.
    """

    source_system: str
    fields: tuple[Field, ...]
    key: str
    version: str = "update_date"
    by_day: str | None = None
    personal: Mapping[str, PiiColumn] = field(default_factory=dict)
    ties_on_clear_values: bool = False

    @property
    def value_fields(self) -> tuple[Field, ...]:
        return tuple(
            (
                Field(self.personal[column.name].stored_as)
                if column.name in self.personal
                else column
            )
            for column in self.fields
        )

    @property
    def values(self) -> list[str]:
        """The names of the stored columns that come from the source."""
        return [column.name for column in self.value_fields]

    @property
    def spec(self) -> TableSpec:
        """The table spec, with audit columns for each row's ingestion path and write time."""
        fields = (
            *self.value_fields,
            Field("origin"),
            Field("written_at", TIMESTAMP_TYPE),
        )
        key = (self.key,)
        return TableSpec(
            "silver", self.source_system, fields, key, self.by_day, widens=True
        )


@dataclass(frozen=True)
class SilverConfig:
    """Configuration for one Silver job: its checks and one table per ``source_system``.

    ``takes`` is a SQL predicate that selects the job's Bronze rows. ``events`` holds the checks for
    streamed rows, if a stream also feeds the tables. With ``adds_new_fields``, any additional field
    that schema discovery finds in a source's uploads becomes a string column of its table.
    """

    name: str
    checks: Checks
    tables: tuple[SilverTable, ...]
    takes: str = "true"
    events: Checks | None = None
    adds_new_fields: bool = False

    @property
    def quarantine(self) -> TableSpec:
        """The table of failed rows and their original content, partitioned by load."""
        keys = dict.fromkeys(table.key for table in self.tables)
        names = (
            "source_system",
            "source_file_name",
            *keys,
            "failed_rules",
            "original_record",
        )
        lineage = (Field("arrival_date", "date"), Field("batch_id"), Field("load_key"))
        fields = (*map(Field, names), *lineage)
        return TableSpec("quarantine", self.name, fields, by_batch="load_key")

    @property
    def unrouted(self) -> TableSpec:
        """The table of rows that pass every rule but whose source has no Silver table."""
        return replace(self.quarantine, name=f"{self.name}_unrouted")

    @property
    def withdrawn_events(self) -> TableSpec:
        """The table of events that were delivered as valid but failed in the last Silver rebuild."""
        return replace(self.quarantine, name=f"{self.name}_withdrawn_events")

    @property
    def scores(self) -> TableSpec:
        """The table of checked and failed row counts per load, source and arrival date."""
        return replace(QUALITY_SCORES, name=f"{self.name}_{QUALITY_SCORES.name}")

    def only(self, *sources: str) -> SilverConfig:
        """Return a copy with only the tables of the given source systems."""
        return replace(
            self, tables=tuple(t for t in self.tables if t.source_system in sources)
        )


def clean(df: DataFrame, checks: Checks) -> DataFrame:
    """Trim the text columns, then apply the configured cleaning expressions."""
    trimmed = df.withColumns({name: blank_to_null(F.col(name)) for name in checks.text})
    return trimmed.withColumns(
        {name: F.expr(sql) for name, sql in checks.cleaning.items()}
    )


def clean_and_validate(
    df: DataFrame, checks: Checks, lookup_codes: DataFrame | None = None
) -> DataFrame:
    """Clean the rows and add ``failed_rules``, preserving each raw row in the ``original`` struct.

    ``df`` may be a streaming DataFrame. No rows are dropped or duplicated.
    """
    cleaned = clean(df.withColumn("original", F.struct("*")), checks)
    for column, code_set in checks.code_lists.items():
        codes = code_list(lookup_codes, code_set).select("code")
        cleaned = add_membership_flag(cleaned, column, codes, f"{column}_is_listed")
    failures = failed_rules(checks.rules)
    if checks.precondition:
        failures = F.when(passes_all_rules([checks.precondition]), failures).otherwise(
            checks.precondition.name
        )
    return cleaned.withColumn("failed_rules", failures)


def with_original_record(
    validated: DataFrame, also_if: Column | bool = False
) -> DataFrame:
    """Replace the ``original`` struct with the JSON string ``original_record``.

    It is populated only for rows that fail validation or match ``also_if``.
    """
    record = F.when(
        (F.col("failed_rules") != "") | also_if, to_lossless_json(F.col("original"))
    )
    return validated.withColumn("original_record", record).drop("original")


def compute_daily_quality_scores(validated: DataFrame, checks: Checks) -> DataFrame:
    """Compute the quality score and most frequently failed rule per source and arrival date."""
    worst_rule = most_failed_rule(checks.all_rules).alias("worst_rule")
    return quality_scores(validated, ["source_system", "arrival_date"], worst_rule)


def cast_to_schema(valid_df: DataFrame, table: SilverTable) -> DataFrame:
    """Cast the table's fields to their types. Validation must have excluded uncastable values."""
    return valid_df.withColumns(
        {
            f.name: F.expr(f"CAST({f.name} AS {f.type})")
            for f in table.fields
            if f.type != "string"
        }
    )


def conform(
    valid_df: DataFrame, table: SilverTable, secret: str | None = None
) -> DataFrame:
    """Conform valid rows to the table: cast types, fill defaults, and mask or tokenize PII.

    A key can still have several versions. Merging them into the table keeps only the latest.
    """
    df = cast_to_schema(valid_df, table)
    if table.ties_on_clear_values:
        names = [column.name for column in table.fields]
        df = get_latest_per_key(df.select(names), [table.key], table.version)
    pii_transforms = dict(MASKS)
    if any(pii_column.protection == TOKEN for pii_column in table.personal.values()):
        pii_transforms[TOKEN] = make_tokenizer(df.sparkSession, secret)

    def conform_column(column: Field) -> Column:
        value = F.col(column.name)
        if column.default:
            value = F.coalesce(value, F.expr(column.default))
        pii_column = table.personal.get(column.name)
        if pii_column:
            return pii_transforms[pii_column.protection](value).alias(
                pii_column.stored_as
            )
        return value.alias(column.name)

    return df.select(*map(conform_column, table.fields))


def rebuild_from_versions(
    stored: DataFrame, versions: DataFrame, table: SilverTable
) -> DataFrame:
    """Rebuild the table from ``versions`` alone. Unchanged rows keep their ``written_at``."""
    content = F.struct(*stored.drop("written_at").columns)
    previous = stored.select(
        table.key, content.alias("before"), F.col("written_at").alias("since")
    )
    written_at = F.when(content.eqNullSafe(F.col("before")), F.col("since"))
    return (
        get_latest_per_key(versions, [table.key], table.version)
        .join(previous, table.key, "left")
        .withColumn("written_at", F.coalesce(written_at, "written_at"))
    )
