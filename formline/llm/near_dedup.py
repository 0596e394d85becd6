"""Near-duplicate detection: group documents by the Jaccard similarity of their word shingles.

1. Compute a SuperMinHash signature per document and deduplicate identical shingle sets.
2. Group documents that share an LSH band into candidate clusters. Each bucket emits one edge per
   member instead of all pairs.
3. Partition the clusters into tiles of bounded size and verify edges on the full shingle sets.
4. Run union-find over the verified edges to get the duplicate groups.

A cluster too large for one tile is first split by prefix filtering on its members' rarest shingles,
which loses no edges and separates documents that only share boilerplate. The remainder is mostly
one component, which a few random tilings connect. Members outside that component (the fringe) are
then compared with all other members.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formline.llm.batches import map_text_batches, to_utf8_bytes
from formline.llm.joins import select_id_and_text, filter_kept_documents, salted_join
from formline.llm.overlap import find_spanning_links
from formline.llm.sieve import may_be_among
from formline.llm.superminhash import compute_band_keys, superminhash
from formline.llm.union_find import connected_components
from formline.llm.words import find_run_starts, shingle_sets
from formline.schemas import fields
from formline.session import get_shuffle_partitions
from formline.sources.workspace import materialize, materialize_with_cleanup

# Per-document overhead added to the text size, which caps the number of documents in a tile.
_ROW_BYTES = 256
_RANDOM_TILINGS = 2
# SuperMinHash stores a slot permutation for each shingle of a short text, so use smaller batches.
_SIGNATURE_SLICE_BYTES = 1 << 19
# Document id, text version (an id can have several texts), and the minimum overlap for a match.
_POSTING_FIELDS = ["node", "version", "needed"]


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Similarity criteria and search parameters for near-duplicate detection.

    Attributes:
        threshold: Minimum Jaccard similarity for a match, inclusive.
        shingle_words: Words per shingle. Words are split on ASCII whitespace and A-Z is lowercased.
        band_rows: Signature slots per LSH band.
        miss_rate: Acceptable probability that a pair exactly at the threshold shares no band.
        tile_bytes: Approximate bytes of text a task verifies at once. Affects only the plan.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_rows: int = 5
    miss_rate: float = 1e-6
    tile_bytes: int = 2 << 20

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    @property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @property
    def bands(self) -> int:
        """The minimum number of bands that satisfies the miss rate."""
        band_miss_rate = max(1 - self.threshold**self.band_rows, self.miss_rate)
        return math.ceil(math.log(self.miss_rate, band_miss_rate))


def find_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each row.

    Each component is identified by its smallest id, which is the document that is kept. A text
    shorter than one shingle counts as a single shingle. A null or blank text has no shingles and
    matches nothing. Rows with the same id form one node and get the same result. A row with a null
    id matches nothing, has a null `component_id` and is kept.
    """

    def build_result() -> DataFrame:
        texts = select_id_and_text(docs)
        sketches = materialize(_compute_sketches(texts, settings))
        by_digest = sketches.filter(F.isnotnull("set_digest")).groupBy("set_digest")
        nodes = materialize(
            by_digest.agg(
                F.min("doc_id").alias("node"), F.first("buckets").alias("buckets")
            )
        )
        clusters = _build_candidate_clusters(
            nodes.select("node", F.explode("buckets").alias("bucket"))
        )
        edges = _verify_candidates(clusters, texts, settings)

        doc_digests = sketches.drop("buckets")
        exact_matches = salted_join(
            doc_digests, nodes.drop("buckets"), "set_digest", "doc_id"
        )
        exact_matches = exact_matches.filter("doc_id != node").select("doc_id", "node")
        components = connected_components(edges.union(exact_matches)).toDF(
            "doc_id", "component"
        )
        component_id = F.coalesce("component", "doc_id")
        return doc_digests.join(components, "doc_id", "left").select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            F.equal_null(component_id, "doc_id").alias("kept"),
        )

    return materialize_with_cleanup(docs.sparkSession, build_result)


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return the rows kept by `find_near_duplicates`, deduplicated and with all columns."""
    return filter_kept_documents(docs, find_near_duplicates(docs, settings))


def _compute_sketches(texts: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Compute each row's `n_shingles`, LSH `buckets` and `set_digest` (null if it cannot match)."""

    def sketch_batch(texts: list[bytes], batch: pa.RecordBatch) -> dict:
        shingles = shingle_sets(texts, settings.shingle_words)
        signatures = superminhash(shingles, settings.bands * settings.band_rows)
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": shingles.sizes,
            "set_digest": list(map(xxhash.xxh3_128_digest, shingles.lists())),
            "buckets": list(compute_band_keys(signatures, settings.band_rows)),
        }

    schema = "doc_id long, n_shingles long, set_digest binary, buckets array<long>"
    is_matchable = F.isnotnull("doc_id") & (F.col("n_shingles") > 0)
    sketches = map_text_batches(texts, sketch_batch, schema, _SIGNATURE_SLICE_BYTES)
    return sketches.withColumn("set_digest", F.when(is_matchable, F.col("set_digest")))


def _build_candidate_clusters(entries: DataFrame) -> DataFrame:
    """Return `doc_id` and `cluster` for each `node` that shares a `bucket` with another node."""
    bounds = entries.groupBy("bucket").agg(
        F.min("node").alias("first"), F.max("node").alias("last")
    )
    shared_buckets = bounds.filter("first != last").drop("last")
    edges = salted_join(entries, shared_buckets, "bucket", "node").filter(
        "node != first"
    )
    return connected_components(edges.select("node", "first").distinct()).toDF(
        "doc_id", "cluster"
    )


def _verify_candidates(
    clusters: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return enough verified edges to connect all near duplicates within each cluster."""
    candidates = texts.filter(may_be_among(clusters)).join(clusters, "doc_id")
    members = _with_weights(candidates.distinct(), settings)
    single_block = members.filter("blocks = 1")
    oversized = members.filter("blocks > 1")
    edges = _find_tile_links(_assign_random_tiles(single_block, 1, settings), settings)
    if oversized.isEmpty():
        return edges

    oversized = oversized.select("doc_id", "text")
    subclusters = _build_candidate_clusters(
        _select_prefix_shingles(oversized, settings)
    )
    members = _with_weights(oversized.join(subclusters, "doc_id"), settings)
    new_edges = _find_tile_links(
        _assign_random_tiles(members, _RANDOM_TILINGS, settings), settings
    )
    edges = edges.union(new_edges)
    oversized = members.filter("blocks > 1")
    if oversized.isEmpty():
        return edges
    fringe_tiles = _assign_fringe_tiles(
        oversized, connected_components(new_edges), settings
    )
    return edges.union(_find_tile_links(fringe_tiles, settings))


def _block_count(weight: Column, settings: NearDuplicateSettings) -> Column:
    return F.ceil(weight / settings.tile_bytes)


def _with_weights(members: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Add each member's `weight` in bytes and the number of `blocks` its cluster requires."""
    members = materialize(
        members.withColumn("weight", F.octet_length("text") + _ROW_BYTES)
    )
    sizes = members.groupBy("cluster").agg(
        _block_count(F.sum("weight"), settings).alias("blocks")
    )
    return materialize(salted_join(members, sizes, "cluster", "doc_id"))


def _select_prefix_shingles(
    members: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return each `node`'s rarest shared shingles as `bucket`s for prefix filtering.

    Matching documents always share a bucket: a match requires an overlap of `needed` shingles, and
    the rarest of those cannot be among the `needed - 1` most frequent shingles of either document.
    """

    def build_postings(texts: list[bytes], batch: pa.RecordBatch) -> dict:
        shingles = shingle_sets(texts, settings.shingle_words)
        min_overlap = -(
            -shingles.sizes * settings.ratio.numerator // settings.ratio.denominator
        )
        docs = pa.record_batch(
            [batch["doc_id"], batch["version"], min_overlap], _POSTING_FIELDS
        )
        order = np.argsort(shingles.values)
        starts = find_run_starts(shingles.values[order])
        entries = docs.to_struct_array().take(shingles.owners[order])
        return {
            "shingle": shingles.values[order[starts]].view(np.int64),
            "holders": pa.ListArray.from_arrays(np.append(starts, len(order)), entries),
        }

    # Each batch emits one row per shingle, no matter how many near duplicates in it contain it.
    schema = f"shingle long, holders array<struct<{fields(_POSTING_FIELDS, 'long')}>>"
    versioned = members.withColumn("version", F.xxhash64("text"))
    postings = materialize(map_text_batches(versioned, build_postings, schema))
    doc_freqs = postings.groupBy("shingle").agg(F.sum(F.size("holders")).alias("count"))
    shared_postings = salted_join(
        postings, doc_freqs.filter("count > 1"), "shingle", "holders"
    )
    exploded = shared_postings.select("shingle", "count", F.inline("holders"))
    freq_window = Window.partitionBy("node", "version").orderBy(
        F.desc("count"), "shingle"
    )
    prefixes = exploded.withColumn("rank", F.row_number().over(freq_window)).filter(
        "rank >= needed"
    )
    return materialize(prefixes.select("node", F.col("shingle").alias("bucket")))


def _assign_random_tiles(
    members: DataFrame, num_tilings: int, settings: NearDuplicateSettings
) -> DataFrame:
    """Hash-partition each cluster into blocks `num_tilings` times. Small clusters share a tile."""
    min_tiles = (
        members.agg(_block_count(F.sum("weight") * num_tilings, settings)).first()[0]
        or 0
    )
    num_tiles = F.lit(
        max(4 * min_tiles, 2 * get_shuffle_partitions(members.sparkSession))
    )
    blocks = [
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), "blocks")
        for seed in range(num_tilings)
    ]
    tile_ids = [
        F.pmod(
            F.xxhash64("cluster", block, F.when(F.col("blocks") > 1, seed)), num_tiles
        )
        for seed, block in enumerate(blocks)
    ]
    return members.withColumn("tile", F.explode(F.array_distinct(F.array(*tile_ids))))


def _assign_fringe_tiles(
    members: DataFrame, components: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Assign tiles so that each fringe member is compared with every other member of its cluster.

    A cluster's core is its largest component by weight, and its fringe is everything else.
    """
    members = members.join(components.toDF("doc_id", "component"), "doc_id", "left")
    members = materialize(
        members.withColumn("component", F.coalesce("component", "doc_id"))
    )
    weights = members.groupBy("cluster", "component").agg(
        F.sum("weight").alias("weight")
    )
    layouts = weights.groupBy("cluster").agg(
        F.max_by("component", F.struct("weight", "component")).alias("core"),
        _block_count(F.max("weight"), settings).alias("core_blocks"),
        _block_count(F.sum("weight") - F.max("weight"), settings).alias(
            "fringe_blocks"
        ),
    )
    with_layout = salted_join(
        members, layouts.filter("fringe_blocks > 0"), "cluster", "doc_id"
    )

    in_core = F.col("component") == F.col("core")
    id_hash = F.xxhash64("doc_id")
    n_core = F.col("core_blocks")
    n_fringe = F.col("fringe_blocks")
    block = F.when(in_core, n_fringe + F.pmod(id_hash, n_core)).otherwise(
        F.pmod(id_hash, n_fringe)
    )
    partners = F.sequence(
        F.lit(0), F.when(in_core, n_fringe).otherwise(n_fringe + n_core) - 1
    )
    paired = with_layout.withColumn("block", block).withColumn(
        "partner", F.explode(partners)
    )
    tile = F.xxhash64(
        "cluster", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return paired.withColumn("tile", tile)


def _find_tile_links(
    tiled_docs: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    def find_edges(tile: pa.Table) -> pa.Table:
        shingles = shingle_sets(to_utf8_bytes(tile["text"]), settings.shingle_words)
        pairs = find_spanning_links(shingles, settings.ratio)
        doc_ids = tile["doc_id"].to_numpy()
        return pa.table({"one": doc_ids[pairs[:, 0]], "other": doc_ids[pairs[:, 1]]})

    by_tile = tiled_docs.select("tile", "doc_id", "text").groupBy("tile")
    return materialize(by_tile.applyInArrow(find_edges, "one long, other long"))
