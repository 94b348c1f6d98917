"""Schema evolution: propagate new source fields to Silver as string columns, without code changes."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.records import blank_to_null
from tillhouse.model import RECORD_COLUMNS, UPLOAD_FIELDS
from tillhouse.plans.bronze import column_name, field_text_sql
from tillhouse.plans.silver import SilverConfig, SilverTable
from tillhouse.plans.silver_sources import PII_FIELDS
from tillhouse.sources.tables import DAY_FOLDERS, Field, Lake

# Maps each added column to its string value. Using a map keeps source field names from colliding
# with intermediate columns.
ADDED_FIELDS_COLUMN = "added_fields"


def with_added_fields(
    lake: Lake, bronze_df: DataFrame, config: SilverConfig
) -> DataFrame:
    """Add new columns to the job's tables if enabled, and add ``ADDED_FIELDS_COLUMN`` to Bronze rows."""
    tables = [lake.table(silver_table.spec) for silver_table in config.tables]
    if not config.adds_new_fields and not any(table.added_columns for table in tables):
        return bronze_df
    discovered_df = lake.table(UPLOAD_FIELDS).recover().read().where(config.takes)
    fields = discovered_df.select("source_system", "field_name").distinct().collect()
    column_exprs = {}
    for silver_table, table in zip(config.tables, tables):
        reserved_names = {
            *silver_table.spec.columns,
            *DAY_FOLDERS,
            "source_system",
            ADDED_FIELDS_COLUMN,
        }
        new_columns = {
            column_name(name, reserved_names): blank_to_null(
                F.expr(field_text_sql(name))
            )
            for source_system, name in fields
            if source_system == silver_table.source_system
            and not _is_known_field(name, silver_table)
        }
        if config.adds_new_fields:
            table.recover().add_columns(new_columns)
        column_exprs |= new_columns
    map_args = (
        arg for name, expr in column_exprs.items() for arg in (F.lit(name), expr)
    )
    return (
        bronze_df.withColumn(ADDED_FIELDS_COLUMN, F.create_map(*map_args))
        if column_exprs
        else bronze_df
    )


def apply_evolved_schema(
    lake: Lake, silver_table: SilverTable, valid_df: DataFrame
) -> tuple[SilverTable, DataFrame]:
    """Return the table definition and the rows, both extended with the table's added columns.

    Columns that also exist in Bronze are ordered first, so they take precedence as tie-breakers.
    """
    added_columns = lake.table(silver_table.spec).added_columns
    added_columns = sorted(added_columns, key=lambda name: name not in RECORD_COLUMNS)
    added_values = (
        F.col(ADDED_FIELDS_COLUMN)
        if ADDED_FIELDS_COLUMN in valid_df.columns
        else F.lit(None).cast("map<string,string>")
    )
    evolved_df = valid_df.withColumns(
        {name: added_values[name] for name in added_columns}
    )
    return (
        replace(
            silver_table, fields=(*silver_table.fields, *map(Field, added_columns))
        ),
        evolved_df,
    )


def _is_known_field(name: str, silver_table: SilverTable) -> bool:
    is_pii = name.strip().lower() in (*PII_FIELDS, *silver_table.personal)
    return is_pii or any(name == field.name for field in silver_table.fields)
