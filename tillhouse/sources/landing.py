"""Read daily JSON and CSV uploads from a landing folder or from a table of their lines.

Both sources produce the same record schema, with one record per line of text:

``source_system``, ``file_name``, ``arrival_date``
    the upload that the line came from
``kind``
    ``header`` for line 1 of a CSV file, ``blank`` for an empty or space-only line, else ``data``
``line``
    the raw text
``fields``
    a map from field name to string value; null for a blank or corrupt line. For a header, the
    column names map to null values.

Files named ``*.csv`` are parsed as CSV, each with its own header. All others are parsed as JSON
Lines. A byte-order mark at the start of a file is stripped.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import business_date, date_key, with_day_partitions
from tillhouse.functions.records import (
    prevent_inlining,
    parse_csv_fields,
    split_csv_line,
    parse_json_fields,
    map_from_arrays_last_wins,
)
from tillhouse.operators.layout import (
    MEGABYTE,
    estimate_input_bytes,
    task_slots,
    repartition_if_small,
)
from tillhouse.session import create_small_dataframe
from tillhouse.sources.files import Location, literal_path
from tillhouse.sources.staging import Staging
from tillhouse.sources.tables import DAY_FOLDERS

UPLOAD_KEY = ["source_system", "file_name", "arrival_date"]

DayFilter = Collection[int] | None
FileFilter = DataFrame | None

_IS_CSV = "endswith(file_name, '.csv')"
_BYTE_ORDER_MARK = "\ufeff"
_FILE_SORT_ORDER = (
    "length(_metadata.file_name), _metadata.file_name, _metadata.file_block_start"
)
_FORMAT_SCHEMAS = {
    "text": "line string",
    "binaryFile": "path string, modificationTime timestamp, length bigint, content binary",
}


class UploadSource(Protocol):
    """Interface for reading uploads. ``days`` filters them by arrival date (yyyyMMdd)."""

    def files(self, days: DayFilter = None) -> DataFrame:
        """Return one row per upload: ``source_system``, ``file_name`` and ``arrival_date``."""

    def records(
        self, staging: Staging, days: DayFilter = None, only: FileFilter = None
    ) -> DataFrame:
        """Return the parsed records. ``only`` restricts them to a subset of ``files``."""


@dataclass(frozen=True)
class LandingTable:
    """Uploads stored in a table with one numbered row per line, like ``landing_lines``."""

    lines: DataFrame

    def files(self, days: DayFilter = None) -> DataFrame:
        return self._lines(days).where("line_no = 1").select(UPLOAD_KEY)

    def records(
        self, staging: Staging, days: DayFilter = None, only: FileFilter = None
    ) -> DataFrame:
        lines = _filter_by_files(self._lines(days), only)
        csv_lines = lines.where(_IS_CSV)
        headers = _stage_csv_headers(csv_lines.where("line_no = 1"), staging)
        csv_body = repartition_if_small(csv_lines.where("line_no <> 1")).join(
            headers, UPLOAD_KEY
        )
        return _parse_lines(
            repartition_if_small(lines.where(f"NOT {_IS_CSV}")), csv_body, headers
        )

    def kinds(self) -> DataFrame:
        """Return the upload key and ``kind`` of every line, without parsing its fields."""
        is_header = F.expr(f"{_IS_CSV} AND line_no = 1")
        kind = F.when(is_header, "header").otherwise(_classify_body_line())
        return self._lines(None).select(*UPLOAD_KEY, kind.alias("kind"))

    def _lines(self, days: DayFilter) -> DataFrame:
        first_line = F.regexp_replace("line_text", f"^{_BYTE_ORDER_MARK}", "")
        line = F.when(F.col("line_no") == 1, first_line).otherwise(F.col("line_text"))
        lines = self.lines.withColumns(
            {"arrival_date": business_date("arrived_at"), "line": line}
        )
        return (
            lines if days is None else lines.where(date_key("arrival_date").isin(*days))
        )


@dataclass(frozen=True)
class LandingFolder:
    """Uploads stored as files under ``source=.../year=.../month=.../day=...``.

    With ``in_parts``, each upload is a folder ``upload=<file name>`` of part files, concatenated
    in name order. This lets multiple tasks write a large upload in parallel.
    """

    spark: SparkSession
    path: str
    in_parts: bool = False

    def files(self, days: DayFilter = None) -> DataFrame:
        return self._scan("binaryFile", days).select(UPLOAD_KEY).distinct()

    def records(
        self, staging: Staging, days: DayFilter = None, only: FileFilter = None
    ) -> DataFrame:
        """Parse the uploads, scanning each file once and reading its splits in parallel."""
        lines = self._scan("text", days)
        # Splits have no line numbers, so assign CSV lines a position on read, before a join can
        # reorder them, and stage the result. The header is then the line with the lowest position.
        position = F.struct("split", F.monotonically_increasing_id()).alias("position")
        numbered_lines = lines.where(_IS_CSV).select(*UPLOAD_KEY, "line", position)
        csv_lines = staging.freeze(_filter_by_files(numbered_lines, only))
        first_lines = csv_lines.groupBy(UPLOAD_KEY).agg(
            F.min(F.struct("position", "line")).alias("first")
        )
        headers = _stage_csv_headers(
            first_lines.select("*", "first.line"), staging, "first"
        )
        csv_body = csv_lines.join(headers, UPLOAD_KEY).where(
            "position <> first.position"
        )
        return _parse_lines(
            _filter_by_files(lines.where(f"NOT {_IS_CSV}"), only), csv_body, headers
        )

    def _folders(self, days: DayFilter) -> list[str]:
        """Return the paths to read for ``days``, so Spark lists only the partitions it needs."""
        root = Location(self.spark, self.path)
        if days is None:
            return [self.path] if root.has_data() else []
        day_paths = (
            f"year={d // 10000:04}/month={d // 100 % 100:02}/day={d % 100:02}"
            for d in days
        )
        # A source system may omit the leading zero of a month or a day.
        patterns = (
            f"source=*/{day_path.replace('=0', '={,0}')}" for day_path in day_paths
        )
        return [folder for pattern in patterns for folder in root.find(pattern)]

    def _scan(self, file_format: str, days: DayFilter) -> DataFrame:
        """Read the files, adding the upload key and a ``split`` column that sorts in file order."""
        schema = _FORMAT_SCHEMAS[file_format]
        paths = self._folders(days)
        if not paths:
            key_schema = "source_system string, file_name string, arrival_date date"
            return create_small_dataframe(
                self.spark, [], f"{schema}, {key_schema}, split bigint"
            )
        partition_cols = [
            "source",
            *DAY_FOLDERS,
            *(["upload"] if self.in_parts else []),
        ]
        schema += "".join(f", {name} string" for name in partition_cols)
        reader = (
            self.spark.read.format(file_format)
            .schema(schema)
            .option("basePath", self.path)
        )
        df = reader.load([literal_path(path) for path in paths])
        # Spark reports file names URL-encoded, and an empty partition value as null.
        name_sql = (
            "upload"
            if self.in_parts
            else "url_decode(replace(_metadata.file_name, '+', '%2B'))"
        )
        return df.selectExpr(
            "*",
            "coalesce(source, '') AS source_system",
            f"coalesce({name_sql}, '') AS file_name",
            "make_date(int(year), int(month), int(day)) AS arrival_date",
            f"({_FILE_SORT_ORDER}) AS split",
        )


def restore_uploads(lines: DataFrame, path: str) -> LandingFolder:
    """Reconstruct the upload files from a table of numbered lines.

    The uploads are appended to any existing data at ``path``.
    """
    partition_cols = ["source", *DAY_FOLDERS, "upload"]
    output_df = with_day_partitions(lines, date_key("arrived_at")).withColumnsRenamed(
        {"source_system": "source", "file_name": "upload"}
    )
    sort_cols = [*partition_cols, "line_no"]
    num_partitions = max(
        task_slots(lines), estimate_input_bytes(lines) // (64 * MEGABYTE)
    )
    sorted_df = output_df.repartitionByRange(
        num_partitions, *sort_cols
    ).sortWithinPartitions(*sort_cols)
    sorted_df.select(*partition_cols, "line_text").write.mode("append").partitionBy(
        partition_cols
    ).text(path)
    return LandingFolder(lines.sparkSession, path, in_parts=True)


def _filter_by_files(lines: DataFrame, files: FileFilter) -> DataFrame:
    return lines if files is None else lines.join(files, UPLOAD_KEY, "left_semi")


def _stage_csv_headers(
    first_lines: DataFrame, staging: Staging, *extra_cols: str
) -> DataFrame:
    """Stage one header row per CSV file, so Spark can broadcast the result if it is small."""
    line = F.col("line")
    return staging.freeze(
        first_lines.select(
            *UPLOAD_KEY,
            *extra_cols,
            line.alias("header"),
            split_csv_line(line).alias("names"),
        )
    )


def _classify_body_line() -> Column:
    return F.expr("if(trim(line) = '', 'blank', 'data')")


def _parse_lines(
    json_lines: DataFrame, csv_body: DataFrame, headers: DataFrame
) -> DataFrame:
    line, field_names = F.col("line"), F.col("names")

    def build_records(lines: DataFrame, fields: Column) -> DataFrame:
        parsed = prevent_inlining(F.when(_classify_body_line() == "data", fields))
        return lines.select(
            *UPLOAD_KEY,
            _classify_body_line().alias("kind"),
            line,
            parsed.alias("fields"),
        )

    null_values = F.array_repeat(F.lit(None).cast("string"), F.size(field_names))
    header_records = headers.select(
        *UPLOAD_KEY,
        F.lit("header").alias("kind"),
        F.col("header").alias("line"),
        map_from_arrays_last_wins(field_names, null_values).alias("fields"),
    )
    return (
        build_records(json_lines, parse_json_fields(line))
        .unionByName(build_records(csv_body, parse_csv_fields(line, field_names)))
        .unionByName(header_records)
    )
