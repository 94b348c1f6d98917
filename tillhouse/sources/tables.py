"""Plain Parquet tables with a declared schema, and the data lake that contains them."""

from __future__ import annotations

import secrets
import uuid
from collections import Counter
from collections.abc import Collection, Container
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_key, with_day_partitions
from tillhouse.operators.layout import repartition_for_write, sortable_splits
from tillhouse.session import run_in_parallel, create_small_dataframe
from tillhouse.sources.compaction import compact, finish_compaction
from tillhouse.sources.files import WriteAheadRecord, Location, literal_path
from tillhouse.sources.staging import create_temp_folder

DAY_FOLDERS = ("year", "month", "day")

# A row's partition date as a yyyyMMdd integer. Filters on it prune partitions.
FOLDER_DAY = "int(year) * 10000 + int(month) * 100 + int(day)"

# Number of consecutive surrogate keys per block. The layout of existing tables depends on it.
BLOCK_KEYS = 1_000_000
_BLOCK, _BLOCK_STRIDE = "block", 2**32


@dataclass(frozen=True)
class Field:
    """A column and its constraints. ``default`` is a SQL expression."""

    name: str
    type: str = "string"
    required: bool = False
    width: int | None = None
    default: str | None = None

    @property
    def declaration(self) -> str:
        """The column definition for ``CREATE TABLE``."""
        parts = [
            f"`{self.name}`",
            f"varchar({self.width})" if self.width else self.type,
        ]
        if self.required:
            parts.append("NOT NULL")
        if self.default:
            parts.append(f"DEFAULT {self.default}")
        return " ".join(parts)


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and storage layout.

    ``by_day`` names the date, timestamp or yyyyMMdd column used to partition by year, month and
    day; ``by_batch`` instead names a column with one partition per value. ``single_file`` is for
    metadata tables that get a few rows per write. ``widens`` enables schema evolution: string
    columns can be added after the declared ``fields``.

    ``by_block`` names a surrogate key to range-partition by, below any day partitions. A leaf
    partition is called a *unit*, and is the minimum that must be rewritten to change one row.
    """

    layer: str
    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    by_day: str | None = None
    by_block: str | None = None
    by_batch: str | None = None
    sort_by: tuple[str, ...] = ()
    codec: str = "zstd"
    single_file: bool = False
    widens: bool = False

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    @property
    def folders(self) -> tuple[str, ...]:
        """The partition columns."""
        return (self.by_batch,) if self.by_batch else self.unit_folders

    @property
    def unit_folders(self) -> tuple[str, ...]:
        return (DAY_FOLDERS if self.by_day else ()) + (
            (_BLOCK,) if self.by_block else ()
        )

    @property
    def day_key(self) -> Column:
        """A row's partition date as a yyyyMMdd integer."""
        is_date_key = self.field(self.by_day).type == "int"
        return F.col(self.by_day) if is_date_key else date_key(self.by_day)

    @property
    def unit_key(self) -> Column:
        """The numeric key of a row's leaf partition. Without blocks, this is its day key."""
        day = self.day_key if self.by_day else F.lit(0)
        if not self.by_block:
            return day
        return F.expr(f"{self.by_block} div {BLOCK_KEYS}") * _BLOCK_STRIDE + day

    def unit_names(self, unit: int) -> dict[str, str]:
        """Return the value of each partition column for a leaf partition."""
        day = day_of(unit)
        date_parts = f"{day // 10000:04}", f"{day // 100 % 100:02}", f"{day % 100:02}"
        values = dict(zip(DAY_FOLDERS, date_parts)) | {
            _BLOCK: str((unit - day) // _BLOCK_STRIDE)
        }
        return {name: values[name] for name in self.unit_folders}

    def unit_folder(self, unit: int) -> str:
        """Return the path of a leaf partition, relative to the table root."""
        return "/".join(map("=".join, self.unit_names(unit).items()))

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


def day_of(unit: int) -> int:
    """Extract the yyyyMMdd day from a leaf partition key."""
    return unit - round(unit / _BLOCK_STRIDE) * _BLOCK_STRIDE


def day_filter_sql(day_key: str, days: Collection[int]) -> str:
    """Build a SQL predicate that checks if the yyyyMMdd expression ``day_key`` is in ``days``."""
    return f"{day_key} IN ({', '.join(map(str, days))})" if days else "false"


def sql_string(text: str) -> str:
    """Escape ``text`` as a SQL string literal, for statements that can't be parameterized."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


class Table:
    """A Parquet table that supports one writer at a time.

    Parquet has no transactions, so an interrupted overwrite can lose data. Replacement data is
    therefore written in full to a pending folder before it is copied into the table. If the copy
    is interrupted, ``recover`` retries it. Readers may see some partitions replaced before others.
    """

    def __init__(
        self, spark: SparkSession, spec: TableSpec, path: str, catalog_schema: str
    ):
        self.spark = spark
        self.path = path
        self.catalog_schema = catalog_schema
        self._pending = f"{path}.pending"
        self.added_columns = self._stored_additions() if spec.widens else []
        self.spec = replace(
            spec, fields=(*spec.fields, *map(Field, self.added_columns))
        )

    @cached_property
    def _intent(self) -> WriteAheadRecord:
        return WriteAheadRecord(self.spark, self._pending)

    @property
    def name(self) -> str:
        """The qualified name that ``register`` uses in the catalog."""
        return f"{self.catalog_schema}.{self.spec.name}"

    def has_data(self) -> bool:
        return Location(self.spark, self.path).has_data()

    def has_batch(self, batch_id: str) -> bool:
        return Location(
            self.spark, f"{self.path}/{self.spec.by_batch}={batch_id}"
        ).has_data()

    def read(self, days: Collection[int] | None = None) -> DataFrame:
        """Read the whole table, or only the partitions for the given yyyyMMdd days."""
        if days is None:
            return self._read_folders([self.path] if self.has_data() else [])
        month_paths = self._month_folders({day // 100 for day in days})
        return self._read_folders(month_paths, day_filter_sql(FOLDER_DAY, days))

    def read_between(self, first_day: int, last_day: int) -> DataFrame:
        """Read the partitions in an inclusive range of yyyyMMdd days."""
        month_paths = self._month_folders(range(first_day // 100, last_day // 100 + 1))
        in_range = f"{FOLDER_DAY} >= {first_day} AND {FOLDER_DAY} <= {last_day}"
        return self._read_folders(month_paths, in_range)

    def read_units(self, units: Collection[int]) -> DataFrame:
        """Read the given leaf partitions."""
        if not self.spec.by_block:
            return self.read(units if self.spec.by_day else None)
        paths = [self.path] if self.has_data() else []
        day_sql = "0"
        if self.spec.by_day:
            paths = self._month_folders({day_of(unit) // 100 for unit in units})
            day_sql = FOLDER_DAY
        unit_sql = f"bigint({_BLOCK}) * {_BLOCK_STRIDE} + {day_sql}"
        return self._read_folders(paths, day_filter_sql(unit_sql, units))

    def days_of(self, rows: DataFrame) -> list[int]:
        """Collect the distinct partition days of ``rows``. The date range bounds the result size."""
        return sorted(
            day for (day,) in rows.select(self.spec.day_key).distinct().collect()
        )

    def units_of(self, rows: DataFrame) -> list[int]:
        """Collect the distinct leaf partition keys of ``rows``, at most one per table partition."""
        return sorted(
            unit for (unit,) in rows.select(self.spec.unit_key).distinct().collect()
        )

    def file_counts(self, units: Collection[int]) -> dict[int, int]:
        """Count the files in each of the given leaf partitions."""
        depth = len(self.spec.unit_folders)
        files = self.read_units(units).inputFiles()
        counts = Counter("/".join(file.split("/")[-1 - depth : -1]) for file in files)
        return {unit: counts[self.spec.unit_folder(unit)] for unit in units}

    def append(self, rows: DataFrame, gathered: bool = False) -> None:
        """Append rows. ``gathered`` skips the shuffle for rows already clustered by partition."""
        self._refuse_if_unfinished()
        # With the default attempt ID, Hadoop would also commit leftover output from a killed write.
        attempt_options = {
            "mapreduce.job.application.attempt.id": str(secrets.randbits(31))
        }
        with sortable_splits(self.spark):
            self._writer(rows, gathered).options(**attempt_options).mode("append").save(
                self.path
            )

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition rows by leaf partition key to reduce the number of output files."""
        return repartition_for_write(
            rows.withColumn("_unit", self.spec.unit_key), "_unit"
        ).drop("_unit")

    def add_columns(self, names: Collection[str]) -> None:
        """Add string columns, visible when the table is next opened and null in existing rows."""
        for name in set(names) - set(self.spec.columns):
            Location(self.spark, f"{self.path}.columns/{name}").write_text("")

    def overwrite(self, rows: DataFrame, gathered: bool = False) -> None:
        """Overwrite the whole table. ``rows`` may be derived from the table itself."""
        self._replace(rows, None, gathered)

    def replace_units(
        self, rows: DataFrame, units: Collection[int], gathered: bool = False
    ) -> None:
        """Overwrite the leaf partitions in ``units`` with ``rows``, which must belong to them.

        A listed partition that receives no rows is emptied. Other partitions are not touched.
        ``gathered`` skips the shuffle for rows already clustered by partition.
        """
        if units:
            self._replace(
                rows, sorted(units) if self.spec.unit_folders else None, gathered
            )

    def replace_batch(
        self, rows: DataFrame, batch_id: str, gathered: bool = False
    ) -> None:
        """Overwrite one batch partition with ``rows``, so that retries are idempotent.

        ``gathered`` skips the shuffle for rows already in well-sized Spark partitions.
        """
        if not batch_id.isalnum():
            raise ValueError(
                f"A batch is named by letters and digits, not {batch_id!r}"
            )
        batch_col = self.spec.by_batch
        rows = self._typed(rows.withColumn(batch_col, F.lit(batch_id))).drop(batch_col)
        partition_path = f"{self.path}/{batch_col}={batch_id}"
        rows = rows if gathered else rows.hint("rebalance")
        rows.write.parquet(partition_path, "overwrite", compression=self.spec.codec)

    def compact(self) -> None:
        """Compact the small files left by appends, preserving the table's codec and sort order."""
        if self.recover().has_data():
            compact(
                self.spark, self.path, codec=self.spec.codec, sort_by=self.spec.sort_by
            )

    def recover(self) -> Table:
        """Complete an interrupted overwrite or compaction. Jobs call this before using a table."""
        finish_compaction(self.spark, self.path)
        if pending_write := self._intent.unfinished():
            self._copy_in(pending_write["units"])
            self._intent.finish()
        return self

    def register(self, units: Collection[int] | None = None) -> None:
        """Register the table in the catalog and sync its columns and partitions.

        If the table is already registered, ``units`` limits the sync to those partitions.
        """
        if not self.spark.catalog.tableExists(self.name):
            self._create()
            units = None
        elif self.added_columns:
            self._declare_additions()
        if units is None and self.spec.folders:
            self.spark.sql(f"REPAIR TABLE {self.name} SYNC PARTITIONS")
        elif units and self.spec.folders:
            partitions = " ".join(map(self._partition_clause, units))
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partitions}")
        else:
            self.spark.catalog.refreshTable(self.name)

    def _create(self) -> None:
        folder = Location(self.spark, self.path)
        folder.make_folder()
        columns = [field.declaration for field in self.spec.fields]
        columns += [f"{name} string" for name in self.spec.unit_folders]
        partition_clause = (
            f"PARTITIONED BY ({', '.join(self.spec.folders)})"
            if self.spec.folders
            else ""
        )
        create_schema(
            self.spark, self.catalog_schema, folder.absolute().rpartition("/")[0]
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({', '.join(columns)}) USING parquet "
            f"OPTIONS (compression '{self.spec.codec}') {partition_clause} "
            f"LOCATION {sql_string(folder.absolute())}"
        )

    def _declare_additions(self) -> None:
        catalog_cols = self.spark.table(self.name).columns
        if new_cols := [
            Field(name).declaration
            for name in self.added_columns
            if name not in catalog_cols
        ]:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({', '.join(new_cols)})"
            )

    def _stored_additions(self) -> list[str]:
        marker_paths = Location(self.spark, f"{self.path}.columns").children()
        return sorted(path.rpartition("/")[2] for path in marker_paths)

    def _partition_clause(self, unit: int) -> str:
        assignments = (
            f"{name} = '{value}'" for name, value in self.spec.unit_names(unit).items()
        )
        return f"PARTITION ({', '.join(assignments)})"

    def _month_folders(self, months: Container[int]) -> list[str]:
        """Return the existing partition paths for the given yyyyMM months.

        Spark lists all files under a path before pruning partitions. Passing explicit month paths
        keeps that listing from growing with the table's history.
        """

        def list_partitions(parent: str, name: str) -> dict[int, str]:
            entries = Location(self.spark, parent).children()
            prefix = f"{parent}/{name}="
            return {
                int(path[len(prefix) :]): path
                for path in entries
                if path.startswith(prefix)
            }

        return [
            month_path
            for year, year_path in list_partitions(self.path, "year").items()
            for month, month_path in list_partitions(year_path, "month").items()
            if year * 100 + month in months
        ]

    def _read_folders(self, paths: list[str], condition: str = "true") -> DataFrame:
        if not paths:
            return create_small_dataframe(self.spark, [], self.spec.schema)
        partition_cols = self.spec.unit_folders
        schema = ", ".join(
            [self.spec.schema, *(f"{name} string" for name in partition_cols)]
        )
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        rows = reader.parquet(*map(literal_path, paths))
        return rows.where(condition).drop(*partition_cols) if partition_cols else rows

    def _writer(self, rows: DataFrame, gathered: bool = False) -> DataFrameWriter:
        spec, rows = self.spec, self._typed(rows)
        if not spec.unit_folders:
            rows = rows.coalesce(1) if spec.single_file else rows.hint("rebalance")
        elif not gathered:
            rows = self.gather(rows)
        if spec.by_day:
            rows = with_day_partitions(rows, spec.day_key)
        if spec.by_block:
            rows = rows.withColumn(_BLOCK, F.expr(f"{spec.by_block} div {BLOCK_KEYS}"))
        if spec.sort_by:
            rows = rows.sortWithinPartitions(*spec.folders, *spec.sort_by)
        writer = rows.write.format("parquet").option("compression", spec.codec)
        return writer.partitionBy(spec.folders)

    def _typed(self, rows: DataFrame) -> DataFrame:
        fields = self.spec.fields
        return rows.selectExpr(
            *(f"CAST(`{f.name}` AS {f.type}) AS `{f.name}`" for f in fields)
        )

    def _replace(
        self, rows: DataFrame, units: list[int] | None, gathered: bool = False
    ) -> None:
        if not self.has_data():
            self.append(rows, gathered)
            return
        self._refuse_if_unfinished()
        rows = self._typed(rows.coalesce(1) if self.spec.single_file else rows)
        # Repartition up front, so that neither the copy nor its retries need a shuffle.
        if self.spec.unit_folders and not gathered:
            rows = self.gather(rows)
        with sortable_splits(self.spark):
            rows.write.parquet(
                self._pending, mode="overwrite", compression=self.spec.codec
            )
        self._intent.record({"units": units})
        self._copy_in(units)
        # Mark the write complete before cleanup, so recovery never copies a partly deleted folder.
        self._intent.finish()
        Location(self.spark, self._pending).discard()

    def _copy_in(self, units: list[int] | None) -> None:
        rows = self.spark.read.schema(self.spec.schema).parquet(
            literal_path(self._pending)
        )
        with sortable_splits(self.spark):
            if units is None:
                writer = self._writer(rows, gathered=True)
                writer.save(
                    self.path, mode="overwrite", partitionOverwriteMode="static"
                )
            else:
                self._overwrite_units(rows, units)

    def _overwrite_units(self, rows: DataFrame, units: list[int]) -> None:
        writer = self._writer(rows, gathered=True).option(
            "partitionOverwriteMode", "dynamic"
        )
        written_units, _ = run_in_parallel(
            self.spark,
            lambda: self.units_of(rows),
            lambda: writer.save(self.path, mode="overwrite"),
        )
        # Dynamic overwrite skips partitions that receive no rows, so clear their stale data here.
        for unit in set(units) - set(written_units):
            partition_path = f"{self.path}/{self.spec.unit_folder(unit)}"
            if Location(self.spark, partition_path).has_data():
                rows.limit(0).write.parquet(
                    partition_path, mode="overwrite", compression=self.spec.codec
                )

    def _refuse_if_unfinished(self) -> None:
        if self._intent.unfinished():
            raise RuntimeError(
                f"{self.path} is half replaced: recover it before changing it"
            )


def create_schema(spark: SparkSession, name: str, folder: str) -> None:
    """Create a catalog schema at ``folder`` if it does not exist."""
    location = sql_string(Location(spark, folder).absolute())
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {location}")


@dataclass(frozen=True)
class Lake:
    """A data lake whose tables are stored at ``root/layer/name`` and registered as ``layer.name``.

    ``prefix`` is prepended to catalog schema names, so that several lakes can share a catalog.
    Tables are not locked: the scheduler must ensure only one job writes to a table at a time.
    """

    spark: SparkSession
    root: str
    prefix: str = ""

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the cluster's shared folder, deleted on application exit."""
        return cls(
            spark,
            create_temp_folder(spark, "lake").path,
            f"lake_{uuid.uuid4().hex[:12]}_",
        )

    def folder(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def catalog_schema(self, layer: str) -> str:
        return self.prefix + layer

    def table(self, spec: TableSpec) -> Table:
        path = self.folder(spec.layer, spec.name)
        return Table(self.spark, spec, path, self.catalog_schema(spec.layer))
