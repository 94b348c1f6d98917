"""Broadcast and salted join helpers for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 1_000_000
MAX_HOT_KEYS = 10_000
ROWS_PER_SALT, MAX_SALTS = 128, 10_000


def broadcast_if_small(staged_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, staged table if it has few rows; otherwise it is shuffled."""
    return (
        F.broadcast(staged_df) if staged_df.count() <= MAX_BROADCAST_ROWS else staged_df
    )


class HotKeySalter:
    """Salt the most frequent keys of a table to reduce skew.

    ``counts_df`` has one row per ``key``, with its row ``count``. Only the top ``MAX_HOT_KEYS`` keys
    are broadcast and salted. Any other key holds at most ``1 / MAX_HOT_KEYS`` of all rows.
    """

    def __init__(self, counts_df: DataFrame, key: str):
        self._key = key
        num_salts = F.least(F.ceil(F.col("count") / ROWS_PER_SALT), F.lit(MAX_SALTS))
        self._hot = F.broadcast(
            counts_df.where(F.col("count") > ROWS_PER_SALT)
            .orderBy(F.desc("count"), key)
            .limit(MAX_HOT_KEYS)
            .select(key, num_salts.alias("salts"))
        )

    def salted(self, rows: DataFrame, salt_by: Column) -> DataFrame:
        """Add a ``salt`` column, hashed from ``salt_by`` for hot keys and 0 for all others."""
        salt = F.coalesce(F.pmod(F.xxhash64(salt_by), "salts"), F.lit(0))
        return (
            rows.join(self._hot, self._key, "left")
            .withColumn("salt", salt)
            .drop("salts")
        )

    def join(
        self,
        rows: DataFrame,
        groups: DataFrame,
        how: str = "inner",
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Join ``rows``, salted by first column and partition, to ``groups`` replicated per salt."""
        salts = F.explode(F.sequence(F.lit(0), F.coalesce("salts", F.lit(1)) - 1))
        replicated_df = (
            groups.join(self._hot, self._key, "left")
            .withColumn("salt", salts)
            .drop("salts")
        )
        rows = self.salted(rows, F.struct(rows.columns[0], F.spark_partition_id()))
        return rows.join(replicated_df, [self._key, "salt", *also_on], how).drop("salt")
