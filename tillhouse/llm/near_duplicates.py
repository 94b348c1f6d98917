"""Near-duplicate detection using locality-sensitive hashing (LSH) on banded SetSketch registers.

Each text is lowercased (A-Z only), split on ASCII whitespace and converted to a set of word
shingles. A text shorter than the shingle size becomes a single shingle. The steps are:

1. Sketch every set and deduplicate identical sets, keeping one representative document.
2. Bucket sets that match on a band of registers. Similar sets share many buckets, so each set can
   skip its few largest buckets and still collide with its matches. This empties the oversized
   buckets caused by boilerplate without capping bucket size.
3. Compare each set with the most central set in its buckets. This connects most of a large
   near-duplicate cluster in linear time.
4. Compare the remaining pairs that share a bucket but are not yet connected.

Both comparison passes run on tiles of bounded size. They estimate similarity from the registers by
maximum likelihood, then verify candidates against the full sets. There are therefore no false
positives, and the false negative rate exactly at the threshold is about one in a million.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import RaggedArray, mix64
from tillhouse.llm.components import connected_components
from tillhouse.llm.joins import HotKeySalter, broadcast_if_small
from tillhouse.llm.setsketch import sketch
from tillhouse.llm.tasks import Columns, map_groups, apply_text_udf, sanitize_utf8
from tillhouse.llm.texts import Texts
from tillhouse.llm.tiles import NUM_BANDS, SimilarityConfig, screen, verify
from tillhouse.sources.staging import Staging

# Approximate limits on the number of sets and shingles on each side of a tile.
BLOCK_SETS, BLOCK_SHINGLES = 512, 1 << 20

STANDARD = SimilarityConfig()


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = STANDARD
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Null
    texts and texts without words never match. Rows with a null id never match either, and are kept
    with a null component. Rows that share an id are treated as one document, with the matches of
    all its texts. Empty input returns no rows.
    """
    staging = Staging(docs.sparkSession)
    with Staging(docs.sparkSession) as scratch:
        sketches = scratch.freeze(_compute_sketches(docs, similarity))
        components = _find_components(docs, sketches, similarity, scratch)
        component_id = F.coalesce("component_id", "doc_id")
        return staging.freeze(
            sketches.join(components, "doc_id", "left").select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = STANDARD
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with all their columns."""
    duplicates = broadcast_if_small(
        find_near_duplicates(docs, similarity).where("NOT kept").select("doc_id")
    )
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(texts: Texts) -> Columns:
        sets = similarity.shingles(texts)
        digests = np.stack(
            [sets.total(sets.values), sets.total(mix64(sets.values))], axis=1
        )
        return {
            "n_shingles": sets.lengths,
            "digest": RaggedArray.from_matrix(digests).to_binary(),
            "bands": RaggedArray.from_matrix(sketch(sets).view("<i8")).to_lists(),
        }

    sketch_col = apply_text_udf(
        "text", sketch_batch, "n_shingles bigint, digest binary, bands array<bigint>"
    )
    rows = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), sketch_col.alias("found")
    )
    return rows.select("doc_id", "text_hash", "found.*")


def _find_components(
    docs: DataFrame, sketches: DataFrame, similarity: SimilarityConfig, staging: Staging
) -> DataFrame:
    eligible = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    representative = F.min(F.struct("doc_id", "text_hash", "n_shingles", "bands"))
    sets = staging.freeze(
        eligible.groupBy("digest")
        .agg(representative.alias("first"), F.count("*").alias("count"))
        .select(
            "digest",
            "count",
            "first.*",
            F.monotonically_increasing_id().alias("set_id"),
        )
    )
    duplicates = sets.where("count > 1").select(
        "digest", "count", F.col("doc_id").alias("first_id")
    )
    exact_edges = (
        HotKeySalter(duplicates, "digest")
        .join(eligible, duplicates)
        .select("doc_id", "first_id")
    )

    candidates = _CandidateSets.find(docs, sets, similarity, staging)
    edges = candidates.links(_build_star_tiles(candidates.members(), staging))
    components = connected_components(exact_edges.union(edges), staging)
    tiles = _build_remaining_tiles(candidates.members(components), staging)
    edges = staging.freeze(candidates.links(tiles))
    return (
        connected_components(components.union(edges), staging)
        if edges.count()
        else components
    )


@dataclass(frozen=True)
class _CandidateSets:
    """Sketches, buckets and texts of the sets that share enough buckets to potentially match."""

    sets: DataFrame
    texts: DataFrame
    similarity: SimilarityConfig

    @classmethod
    def find(
        cls,
        docs: DataFrame,
        sets: DataFrame,
        similarity: SimilarityConfig,
        staging: Staging,
    ) -> _CandidateSets:
        # The bucket id is a hash of the band's registers, with the band index in the low bits.
        bucket = F.xxhash64("col").bitwiseAND(-NUM_BANDS) + F.col("pos")
        entries = sets.select("set_id", F.posexplode("bands"))
        entries = entries.select("set_id", bucket.alias("bucket"))
        shared_buckets = staging.freeze(
            entries.groupBy("bucket").count().where("count > 1")
        )

        # Similar sets still share their smallest common bucket after skipping the largest ones.
        num_skipped = similarity.min_shared_bands - 1
        by_size = F.sort_array(F.collect_list(F.struct("count", "bucket")))["bucket"]
        buckets = (
            HotKeySalter(shared_buckets, "bucket")
            .join(entries, shared_buckets)
            .groupBy("set_id")
            .agg(by_size.alias("buckets"), F.sum("count").alias("centrality"))
            .where(F.size("buckets") > num_skipped)
            .withColumn(
                "buckets", F.slice("buckets", 1, F.size("buckets") - num_skipped)
            )
        )
        band_mask = f"aggregate(buckets, 0L, (bits, b) -> bits | shiftleft(1L, int(pmod(b, {NUM_BANDS}))))"
        candidates = (
            sets.drop("digest", "count")
            .join(buckets, "set_id")
            .withColumn("use", F.expr(band_mask))
        )
        candidates = staging.freeze(candidates)

        candidate_keys = broadcast_if_small(
            candidates.select("doc_id", "text_hash", "set_id")
        )
        texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
        texts = texts.join(candidate_keys, ["doc_id", "text_hash"]).select(
            "set_id", sanitize_utf8()
        )
        return cls(
            candidates, staging.freeze(texts.dropDuplicates(["set_id"])), similarity
        )

    def members(self, components: DataFrame | None = None) -> DataFrame:
        """Return one row per (set, bucket) pair, labelled with the set's current component."""
        sets, label = self.sets, F.col("doc_id")
        if components is not None:
            sets = sets.join(components, "doc_id", "left")
            label = F.coalesce("component_id", label)
        blocks = F.greatest(F.col("n_shingles") / BLOCK_SHINGLES, F.lit(1 / BLOCK_SETS))
        return sets.select(
            "set_id",
            "centrality",
            label.cast("bigint").alias("label"),
            blocks.alias("blocks"),
            F.explode("buckets").alias("bucket"),
        )

    def links(self, tiles: DataFrame) -> DataFrame:
        """Screen ``tiles`` by sketch, then join texts to verify only the remaining candidates."""
        sketches = self.sets.select("set_id", "n_shingles", "bands", "use")
        candidates = map_groups(
            tiles.join(sketches, "set_id"),
            ["tile"],
            partial(screen, similarity=self.similarity),
            "tile string, set_id bigint, label bigint, partners array<bigint>",
        )
        return map_groups(
            candidates.join(self.texts, "set_id"),
            ["tile"],
            partial(verify, similarity=self.similarity),
            "label bigint, linked bigint",
        )


def _assign_block(num_blocks: Column | str) -> Column:
    return F.pmod(F.xxhash64("set_id"), F.ceil(num_blocks))


def _build_star_tiles(members: DataFrame, staging: Staging) -> DataFrame:
    """Build tiles pairing each hub with blocks of the sets for which it is the most central hub."""
    hub = F.max(F.struct("centrality", "set_id", "label"))
    hubs = staging.freeze(
        members.groupBy("bucket")
        .agg(
            hub.alias("hub"),
            F.sum("blocks").alias("all_blocks"),
            F.count("*").alias("count"),
        )
        .where("count > 1")
    )
    spokes = (
        HotKeySalter(hubs, "bucket")
        .join(members, hubs)
        .where("set_id != hub.set_id")
        .groupBy("set_id", "label")
        .agg(F.max(F.struct("hub", "all_blocks", "bucket")).alias("best"))
    )
    endpoints = F.array(
        F.struct("best.hub.set_id", "best.hub.label", F.lit(0).alias("side")),
        F.struct("set_id", "label", F.lit(1).alias("side")),
    )
    tile = F.concat_ws("/", "best.bucket", _assign_block("best.all_blocks"))
    return spokes.select(
        tile.alias("tile"), F.inline(endpoints), F.lit(0).alias("band")
    ).distinct()


def _build_remaining_tiles(members: DataFrame, staging: Staging) -> DataFrame:
    """Build tiles covering all pairs of sets that share a bucket but not a component.

    A bucket's largest component is its core. Non-core blocks are compared with each other and with
    core blocks, but core blocks are never compared with each other. A few unmatched sets alongside
    a very large component therefore take linear time. Buckets with identical members are
    deduplicated, keeping the one with the lowest band index.
    """
    members_hash = F.bit_xor(F.xxhash64("set_id")).alias("lineup")
    buckets = staging.freeze(
        members.groupBy("bucket", "label")
        .agg(F.sum("blocks").alias("blocks"), F.count("*").alias("count"), members_hash)
        .groupBy("bucket")
        .agg(
            F.max(F.struct("blocks", "label"))["label"].alias("core"),
            F.ceil(F.max("blocks")).alias("core_blocks"),
            F.ceil(F.sum("blocks") - F.max("blocks")).alias("rest_blocks"),
            F.sum("count").alias("count"),
            F.bit_xor("lineup").alias("lineup"),
        )
        .where("rest_blocks > 0")
        .groupBy("lineup", "count", "core", "core_blocks", "rest_blocks")
        .agg(F.min_by("bucket", F.pmod("bucket", F.lit(NUM_BANDS))).alias("bucket"))
    )
    in_core = F.col("label") == F.col("core")
    rest_blocks = F.col("rest_blocks")
    block_id = F.when(in_core, rest_blocks + _assign_block("core_blocks")).otherwise(
        _assign_block(rest_blocks)
    )
    blocks_to_compare = F.when(in_core, rest_blocks).otherwise(
        rest_blocks + F.col("core_blocks")
    )
    block_pairs = (
        HotKeySalter(buckets, "bucket")
        .join(members, buckets)
        .withColumn("own", block_id)
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks_to_compare - 1)))
    )
    tile = F.concat_ws(
        "/", "bucket", F.least("own", "other"), F.greatest("own", "other")
    )
    return block_pairs.select(
        tile.alias("tile"),
        "set_id",
        "label",
        (F.col("own") > F.col("other")).cast("int").alias("side"),
        F.pmod("bucket", F.lit(NUM_BANDS)).alias("band"),
    )
