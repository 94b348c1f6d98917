"""Tests for inferring a field's candidate types during schema discovery."""

from pyspark.sql import functions as F

from tests.support import physical_plan, rows
from tillhouse.plans.bronze import compute_field_statistics
from tillhouse.session import create_small_dataframe

BOOLEAN = 1
WHOLE = 2
DECIMAL = 4
DAY = 8
TIME = 16
VALUES_BY_TYPE_MASK = {
    BOOLEAN: ["true", "false"],
    WHOLE | DECIMAL: ["0", "-0", "2025", "-" + "9" * 18],
    DECIMAL: ["9" * 19, "-14.60", "9" * 20 + "." + "9" * 18],
    DAY | TIME: ["2024-02-29"],
    TIME: ["2025-01-02T03:04:05.678901Z"],
    0: [
        "",
        "True",
        "007",
        "9" * 21,
        "1e3",
        "1234-5",
        "2025-02-30",
        "2025-01-02 25:00:00",
    ],
}


def test_infers_types_without_casting_to_decimal(spark, staging):
    expected = {
        text: mask for mask, values in VALUES_BY_TYPE_MASK.items() for text in values
    } | {None: None}
    values_df = staging.freeze(
        create_small_dataframe(
            spark, [(text,) for text in expected], "file_name string"
        )
    )
    metadata_columns = {
        "source_system": F.lit("notes"),
        "arrival_date": F.current_date(),
    }
    fields = F.create_map(F.lit("value"), "file_name")
    statistics_df = compute_field_statistics(
        values_df.withColumns(metadata_columns | {"fields": fields})
    )
    assert dict(rows(statistics_df, "file_name", "fitting_types")) == expected
    assert "decimal" not in physical_plan(statistics_df)
