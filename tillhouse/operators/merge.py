"""Upserts into plain Parquet tables, and row-level diffs between table snapshots."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.bitmaps import bitmap_anti_join
from tillhouse.operators.layout import MEGABYTE, estimate_input_bytes
from tillhouse.operators.versions import get_latest_per_key
from tillhouse.sources.staging import Staging
from tillhouse.sources.tables import BLOCK_KEYS, Table, day_of, day_filter_sql

# Column holding the unit (storage partition) of the existing row, or null for a new key.
OLD_UNIT = "_old_unit"

# Above this many updated or deleted keys, the units with the most use a sort-merge join.
MAX_BROADCAST_KEYS = 1_000_000
# Broadcast size of a full block's bitmap, expressed as an equivalent number of keys.
KEYS_PER_BITMAP = BLOCK_KEYS // 512
MAX_FILES_PER_UNIT = 8
# Below this size, shuffling the data is cheaper than writing additional small files.
MIN_BYTES_LEFT_IN_PLACE = 8 * MEGABYTE


class MergePlan:
    """A merge of ``rows`` to upsert and ``deleted_keys`` to remove, both with an ``OLD_UNIT`` column.

    Only the source and destination units of updated or deleted rows are rewritten. They are
    replaced together, so a row that moves between units is never lost. Insert-only units are
    appended to, and a retry sees those inserts as existing rows. The changes are read several
    times, so they should be staged.

    Set ``looked_up`` when each change with a non-null ``OLD_UNIT`` is known to match a distinct
    row in that unit and, if the table is partitioned by block, carries that row's surrogate key.
    Large change sets can then use a bitmap anti-join, and units with no unchanged rows can skip
    the join.
    """

    def __init__(
        self,
        table: Table,
        rows: DataFrame,
        deleted_keys: DataFrame | None = None,
        looked_up: bool = False,
    ):
        self._table = table
        self._rows = rows
        self._looked_up = looked_up
        self._surrogate_key = table.spec.by_block if looked_up else None
        change_cols = [
            *dict.fromkeys(
                filter(None, [*table.spec.key, self._surrogate_key, OLD_UNIT])
            )
        ]
        changes_df = rows.select(*change_cols, table.spec.unit_key.alias("_unit"))
        if deleted_keys is not None:
            changes_df = changes_df.unionByName(
                deleted_keys.select(change_cols), allowMissingColumns=True
            )
        is_existing = F.isnotnull(OLD_UNIT)
        self._leaving = changes_df.where(is_existing)
        exploded_units = F.posexplode(F.array("_unit", OLD_UNIT)).alias(
            "leaves", "_unit"
        )
        affected_units_df = changes_df.select(OLD_UNIT, exploded_units).where(
            "_unit IS NOT NULL"
        )
        unit_stats = (
            affected_units_df.groupBy("_unit")
            .agg(F.bool_or(is_existing), F.sum("leaves"))
            .collect()
        )
        self._is_rewritten = {
            unit: is_rewritten for unit, is_rewritten, _ in unit_stats
        }
        self._leavers = {unit: removed_count for unit, _, removed_count in unit_stats}

    @property
    def units(self) -> list[int]:
        return sorted(self._is_rewritten)

    @property
    def days(self) -> list[int]:
        return sorted(set(map(day_of, self.units))) if self._table.spec.by_day else []

    def apply(self, gathered: bool = False) -> None:
        """Write the changes. Set ``gathered`` if the incoming rows are already clustered by unit."""
        table = self._table
        units_to_rewrite = [unit for unit in self.units if self._is_rewritten[unit]]
        in_rewritten_unit = table.spec.unit_key.isin(units_to_rewrite)
        if units_to_rewrite:
            incoming_df = self._rows.where(in_rewritten_unit).select(table.spec.columns)
            self._rewrite(units_to_rewrite, incoming_df, gathered)
        if len(units_to_rewrite) < len(self.units):
            table.append(self._rows.where(~in_rewritten_unit), gathered)

    def _rewrite(
        self, units: list[int], incoming_df: DataFrame, gathered: bool
    ) -> None:
        """Rewrite ``units`` with their unchanged rows plus the incoming rows.

        Unchanged rows in broadcast-joined units are copied without a shuffle where worthwhile.
        Incoming rows go to a separate file until the unit reaches ``MAX_FILES_PER_UNIT`` and is
        compacted.
        """
        table, (broadcast_units, shuffle_units) = self._table, self._quiet_and_busy(
            units
        )
        unclustered_dfs = (
            [self._kept(table.read_units(shuffle_units), shuffle_units, "merge")]
            if shuffle_units
            else []
        )
        existing_df = table.read_units(broadcast_units)
        if (
            not (broadcast_units and table.spec.unit_folders)
            or estimate_input_bytes(existing_df) < MIN_BYTES_LEFT_IN_PLACE
        ):
            unclustered_dfs += (
                [self._kept(existing_df, broadcast_units, "broadcast")]
                if broadcast_units
                else []
            )
            table.replace_units(union_all([*unclustered_dfs, incoming_df]), units)
            return
        file_counts = table.file_counts(broadcast_units)
        if fragmented_units := [
            unit for unit in broadcast_units if file_counts[unit] >= MAX_FILES_PER_UNIT
        ]:
            unclustered_dfs.append(
                self._kept(
                    table.read_units(fragmented_units), fragmented_units, "broadcast"
                )
            )
            broadcast_units = [
                unit
                for unit in broadcast_units
                if file_counts[unit] < MAX_FILES_PER_UNIT
            ]
            existing_df = table.read_units(broadcast_units)
        clustered_dfs = [self._kept(existing_df, broadcast_units, "broadcast")]
        (clustered_dfs if gathered else unclustered_dfs).append(incoming_df)
        if unclustered_dfs:
            clustered_dfs.append(table.gather(union_all(unclustered_dfs)))
        table.replace_units(union_all(clustered_dfs), units, gathered=True)

    def _quiet_and_busy(self, units: list[int]) -> tuple[list[int], list[int]]:
        """Split ``units`` into those whose changed keys fit one broadcast and those to shuffle.

        Units known to have no unchanged rows are omitted from the shuffle list.
        """
        if self._marks_in_bitmap():
            return units, []
        sorted_units = sorted(units, key=self._leavers.get)
        cumulative_key_counts = list(
            accumulate(self._leavers[unit] for unit in sorted_units)
        )
        split_index = bisect_right(cumulative_key_counts, MAX_BROADCAST_KEYS)
        broadcast_units = sorted_units[:split_index]
        shuffle_units = sorted_units[split_index:]
        if shuffle_units and self._looked_up:
            rows_by_unit = self._table.read_units(shuffle_units).groupBy(
                self._table.spec.unit_key.alias("_unit")
            )
            shuffle_units = [
                unit
                for unit, row_count in rows_by_unit.count().collect()
                if row_count != self._leavers[unit]
            ]
        return broadcast_units, shuffle_units

    def _marks_in_bitmap(self) -> bool:
        """Return whether a bitmap of the rows to remove is broadcastable and smaller than their keys."""
        blocks = {
            unit - day_of(unit)
            for unit, removed_count in self._leavers.items()
            if removed_count
        }
        broadcast_budget = min(sum(self._leavers.values()), MAX_BROADCAST_KEYS)
        return (
            bool(self._surrogate_key)
            and len(blocks) * KEYS_PER_BITMAP <= broadcast_budget
        )

    def _kept(
        self, existing_df: DataFrame, units: list[int], strategy: str
    ) -> DataFrame:
        """Return the existing rows in ``units`` that are neither updated nor deleted."""
        key = list(self._table.spec.key)
        removed_keys_df = self._leaving.where(day_filter_sql(OLD_UNIT, units))
        if self._marks_in_bitmap():
            return bitmap_anti_join(existing_df, removed_keys_df, self._surrogate_key)
        return existing_df.join(
            removed_keys_df.select(key).hint(strategy), key, "left_anti"
        )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def look_up(table: Table, keys: DataFrame) -> DataFrame:
    """Return the rows of ``table`` that match the staged ``keys``.

    Spark broadcasts the keys if their size on disk is small. Only the key and unit columns are
    scanned in full. Complete rows are read only from units that contain a matching key.
    """

    def filter_by_keys(rows: DataFrame) -> DataFrame:
        return rows.join(keys, keys.columns, "left_semi").select(table.spec.columns)

    if table.spec.unit_folders and table.has_data():
        return filter_by_keys(
            table.read_units(table.units_of(filter_by_keys(table.read())))
        )
    return filter_by_keys(table.read())


def upsert(table: Table, incoming_df: DataFrame) -> None:
    """Upsert staged rows on the table's key. Keys must never move between units."""
    if not table.recover().has_data():
        table.append(incoming_df)
    else:
        MergePlan(table, incoming_df.withColumn(OLD_UNIT, table.spec.unit_key)).apply()


def plan_latest_version_merge(
    table: Table, updates_df: DataFrame, version: str, staging: Staging
) -> MergePlan:
    """Plan a merge that keeps the latest row per key across ``table`` and ``updates_df``.

    Ties are broken by the columns of ``updates_df``, in order, which makes these merges
    order-independent and idempotent. ``updates_df`` should be staged.
    """
    key = list(table.spec.key)
    if not table.has_data():
        upserts_df = staging.freeze(get_latest_per_key(updates_df, key, version))
        return MergePlan(
            table, upserts_df.withColumn(OLD_UNIT, F.lit(None).cast("bigint"))
        )
    existing_df = look_up(table, updates_df.select(key)).withColumn(
        "_own_unit", table.spec.unit_key
    )
    candidates_df = get_latest_per_key(updates_df, key, version).unionByName(
        existing_df, allowMissingColumns=True
    )
    candidates_df = candidates_df.withColumn(
        OLD_UNIT, F.max("_own_unit").over(Window.partitionBy(key))
    )
    upserts_df = (
        get_latest_per_key(candidates_df, key, version)
        .where("_own_unit IS NULL")
        .drop("_own_unit")
    )
    return MergePlan(table, staging.freeze(upserts_df))


def diff_rows(
    before_df: DataFrame, after_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return one row per key that differs between two DataFrames with unique keys.

    Only the columns of ``before_df`` are compared. In the output, ``before`` and ``after`` are
    structs of each side's non-key columns, or null if that side has no row. For keys on both
    sides, ``differing`` lists the changed columns in sorted order. The comparison is null-safe.
    """
    value_cols = [name for name in before_df.columns if name not in key]
    joined_df = before_df.select(*key, F.struct(*value_cols).alias("before")).join(
        after_df.select(*key, F.struct(*value_cols).alias("after")), list(key), "full"
    )
    diff_exprs = (
        f"if(before.{name} <=> after.{name}, NULL, '{name}')"
        for name in sorted(value_cols)
    )
    differing_cols = F.expr(f"array_compact(array({', '.join(diff_exprs)}))")
    on_both_sides = F.col("before").isNotNull() & F.col("after").isNotNull()
    return joined_df.where("NOT before <=> after").withColumn(
        "differing", F.when(on_both_sides, differing_cols)
    )


def find_added_or_changed(
    before_df: DataFrame, after_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return new or updated rows from ``after_df``, with ``effect`` set to "added" or "changed"."""
    effect = F.when(F.col("before").isNull(), "added").otherwise("changed")
    diff_df = diff_rows(before_df, after_df, key).where("after IS NOT NULL")
    return diff_df.select(*key, "after.*", effect.alias("effect"))
