"""Convert landed file records to Bronze rows, infer source schemas and detect schema drift."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Container, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.model import (
    DETAIL_COLUMNS,
    DETAIL_FEED,
    PAYMENT_COLUMNS,
    RECORD_COLUMNS,
    TIMESTAMP_TYPE,
)
from tillhouse.operators.quality import full_match_sql
from tillhouse.sources.landing import UPLOAD_KEY
from tillhouse.sources.tables import sql_string

DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
TIMESTAMP_PATTERN = rf"{DATE_PATTERN}(?:[ T]\d\d:\d\d:\d\d(?:\.\d{{1,6}})?Z?)?"

# Candidate types for schema inference, narrowest first, each with a pattern for the strings it can
# represent losslessly. Numbers with leading zeros are treated as identifiers and remain strings.
_CANDIDATE_TYPES = {
    "boolean": "true|false",
    "bigint": r"-?(?:0|[1-9]\d{0,17})",
    "decimal(38,18)": r"-?(?:0|[1-9]\d{0,19})(?:\.\d{1,18})?",
    "date": DATE_PATTERN,
    TIMESTAMP_TYPE: TIMESTAMP_PATTERN,
}
_MAX_NAME_LENGTH = 100
# The only types where a string can match the pattern but still be invalid, such as February 30.
_TEMPORAL_TYPES = ("date", TIMESTAMP_TYPE)


def flatten_fields(names: Sequence[str]) -> list[Column]:
    """Extract the given keys of ``fields`` as columns, keeping the rest in ``other_fields``."""
    quoted_names = ", ".join(f"'{name}'" for name in names)
    return [
        *(F.expr(f"fields['{name}'] AS {name}") for name in names),
        F.expr(
            f"map_filter(fields, (name, text) -> name NOT IN ({quoted_names})) AS other_fields"
        ),
    ]


def field_text_sql(name: str) -> str:
    """Return a SQL expression for the raw string value of any field in a Bronze row."""
    return name if name in RECORD_COLUMNS else f"other_fields[{sql_string(name)}]"


def column_name(name: str, taken: Container[str] = ()) -> str:
    """Sanitize a column name, appending a hash if it was changed, is empty or is already taken.

    The catalog is case-insensitive and rejects many characters.
    """
    sanitized = re.sub(r"[^a-z0-9_]", "_", name.lower())[:_MAX_NAME_LENGTH]
    if sanitized == name and name and name not in taken:
        return name
    return f"{sanitized}_{hashlib.sha256(name.encode()).hexdigest()[:8]}"


def bronze_rows(records: DataFrame) -> DataFrame:
    """Return one row of raw strings per data line, keeping corrupt lines in ``corrupt_record``."""
    return records.where("kind = 'data'").select(
        "source_system",
        F.col("file_name").alias("source_file_name"),
        "arrival_date",
        *flatten_fields(RECORD_COLUMNS),
        F.when(F.isnull("fields"), F.col("line")).alias("corrupt_record"),
    )


def compute_field_statistics(records: DataFrame) -> DataFrame:
    """Compute the non-null count and the types compatible with all values, per upload and field.

    ``fitting_types`` is a bitmask of candidate types, so statistics can be merged later without
    rereading the uploads.
    """

    def type_bit_sql(type_name: str) -> str:
        condition = full_match_sql("text", _CANDIDATE_TYPES[type_name])
        if type_name in _TEMPORAL_TYPES:
            condition += f" AND try_cast(text AS {type_name}) IS NOT NULL"
        return f"if({condition}, {1 << list(_CANDIDATE_TYPES).index(type_name)}, 0)"

    # Checking the first and fifth characters avoids evaluating most of the patterns.
    type_mask = F.expr(
        f"""CASE WHEN text IN ('true', 'false') THEN {type_bit_sql("boolean")}
                 WHEN text >= 'A' THEN 0
                 WHEN substr(text, 5, 1) = '-' THEN {type_bit_sql("date")} + {type_bit_sql(TIMESTAMP_TYPE)}
                 WHEN text IS NOT NULL THEN {type_bit_sql("bigint")} + {type_bit_sql("decimal(38,18)")} END"""
    )
    return (
        records.select(*UPLOAD_KEY, F.explode("fields").alias("field_name", "text"))
        .groupBy(*UPLOAD_KEY, "field_name")
        .agg(
            F.count("text").alias("value_count"),
            F.bit_and(type_mask).alias("fitting_types"),
        )
    )


def infer_source_schemas(statistics: DataFrame) -> DataFrame:
    """Infer each source field's type, and report when it was seen and whether it was added later.

    Statistics are deduplicated, so an upload that was profiled twice counts once.
    """
    fields = (
        statistics.distinct()
        .groupBy("source_system", "field_name")
        .agg(
            F.count("*").alias("file_count"),
            F.min("arrival_date").alias("first_seen"),
            F.max("arrival_date").alias("last_seen"),
            F.sum("value_count").alias("value_count"),
            F.bit_and("fitting_types").alias("fitting_types"),
        )
    )
    start_dates = statistics.groupBy("source_system").agg(
        F.min("arrival_date").alias("source_start")
    )
    compatible_types = [
        F.when(F.bit_get("fitting_types", F.lit(bit)) == 1, type_name)
        for bit, type_name in enumerate(_CANDIDATE_TYPES)
    ]
    return (
        fields.join(start_dates, "source_system")
        .withColumn(
            "status", F.expr("if(first_seen = source_start, 'original', 'added')")
        )
        .withColumn("inferred_type", F.coalesce(*compatible_types, F.lit("string")))
        .drop("fitting_types", "source_start")
    )


def build_schema_drift_report(records: DataFrame) -> DataFrame:
    """Report the missing fields, unexpected fields and corrupt line count of each file."""
    is_data = F.col("kind") == "data"
    # Pre-aggregate line counts by field list. A file rarely has more than a few distinct lists.
    field_names = F.map_keys("fields").alias("names")
    per_layout = records.groupBy("file_name", "source_system", field_names).agg(
        F.count_if(is_data).alias("row_count"),
        F.count_if(is_data & F.isnull("fields")).alias("corrupt_count"),
    )
    is_first_field = (F.coalesce("place", F.lit(0)) == 0).cast("int")
    per_file = (
        per_layout.select("*", F.posexplode_outer("names").alias("place", "name"))
        .groupBy("file_name", "source_system")
        .agg(
            F.collect_set("name").alias("names"),
            F.sum(F.col("row_count") * is_first_field).alias("row_count"),
            F.sum(F.col("corrupt_count") * is_first_field).alias("corrupt_count"),
        )
    )
    expected = F.when(
        F.col("source_system") == DETAIL_FEED, F.lit(list(DETAIL_COLUMNS))
    ).otherwise(F.lit(list(PAYMENT_COLUMNS)))
    missing = F.array_except(expected, "names")
    extra = F.array_except("names", expected)
    return per_file.select(
        "file_name",
        "source_system",
        F.array_join(F.sort_array(missing), ",").alias("missing_fields"),
        F.array_join(F.sort_array(extra), ",").alias("extra_fields"),
        "row_count",
        "corrupt_count",
        ((F.size(missing) == 0) & (F.col("corrupt_count") == 0)).alias("conforms"),
    )
