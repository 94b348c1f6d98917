"""Schema discovery: infer each source's schema from its uploads and register it in the catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.jobs.bronze import find_unprocessed_files
from tillhouse.model import BRONZE, UPLOAD_FIELDS
from tillhouse.plans.bronze import (
    column_name,
    infer_source_schemas,
    compute_field_statistics,
    field_text_sql,
)
from tillhouse.sources.landing import UploadSource
from tillhouse.sources.staging import Staging
from tillhouse.sources.tables import Lake, create_schema, sql_string


def discover_schemas(lake: Lake, uploads: UploadSource) -> DataFrame:
    """Profile the uploads not yet ingested into Bronze and return all fields discovered so far.

    Each source gets a ``raw.<source>`` view over its Bronze rows with one typed column per field.
    New fields are added to the view on the next run.
    """
    stats_table = lake.table(UPLOAD_FIELDS).recover()
    with Staging(lake.spark) as staging:
        if not stats_table.has_data():
            stats_table.append(compute_field_statistics(uploads.records(staging)))
        else:
            files_df = staging.freeze(find_unprocessed_files(lake, uploads))
            if days := lake.table(BRONZE).days_of(files_df):
                stats_table.append(
                    compute_field_statistics(
                        uploads.records(staging, days, only=files_df)
                    )
                )
    fields_df = infer_source_schemas(stats_table.read())
    _register_views(lake, fields_df)
    return fields_df


def source_view_name(lake: Lake, source_system: str) -> str:
    """Return the qualified catalog name of a source's view."""
    return f"{lake.catalog_schema('raw')}.`{column_name(source_system)}`"


def _register_views(lake: Lake, fields_df: DataFrame) -> None:
    bronze_table = lake.table(BRONZE)
    bronze_table.register(units=())
    create_schema(lake.spark, lake.catalog_schema("raw"), lake.folder("raw"))
    field_structs = F.collect_list(
        F.struct("first_seen", "field_name", "inferred_type")
    )
    schemas_df = fields_df.groupBy("source_system").agg(F.sort_array(field_structs))
    for source_system, fields in schemas_df.toLocalIterator():
        lake.spark.sql(
            f"CREATE OR REPLACE VIEW {source_view_name(lake, source_system)} AS "
            f"SELECT {_build_typed_select_list(fields)}, other_fields FROM {bronze_table.name} "
            f"WHERE source_system = {sql_string(source_system)} AND corrupt_record IS NULL"
        )


def _build_typed_select_list(fields: Sequence[Row]) -> str:
    def build_cast_expr(name: str, type_name: str) -> str:
        alias = column_name(name, taken=["other_fields"])
        return f"try_cast({field_text_sql(name)} AS {type_name}) AS `{alias}`"

    return ", ".join(
        build_cast_expr(field.field_name, field.inferred_type) for field in fields
    )
