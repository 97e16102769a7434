"""Cluster near-duplicate documents using locality-sensitive hashing (LSH) over HyperMinHash sketches.

Candidate pairs come from LSH bands, are filtered by estimated similarity, and are verified on full shingle sets.

1. Collapse documents with identical shingle sets into one *node*.
2. Nodes that share a band with another node are *candidates*. Only their texts are processed further.
3. A candidate's *anchor* is the smallest node id in any of its bands. Candidates with the same anchor are compared
   in blocks of bounded size, each candidate in at most two. This connects a near-duplicate cluster in linear time.
4. Nodes that share a band but are still unconnected are compared in tiles, so no candidate pair is missed.

Each task emits a spanning forest of the links it verifies, never the pairs themselves.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)

from adtally.llm import hyperminhash
from adtally.llm.hot_keys import HotKeys, find_hot_document_keys
from adtally.llm.hyperminhash import BUCKETS, REGISTER_DTYPE
from adtally.llm.ragged import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    run_sums,
    to_binary,
)
from adtally.llm.runtime import (
    Columns,
    document_key,
    iter_groups,
    map_batches,
    map_groups,
    raw_text,
    iter_text_slices,
    store,
    stored,
    unique_column_name,
)
from adtally.llm.tiles import (
    BLOCK_COLUMNS,
    with_component_id,
    build_bipartite_tiles,
    with_root,
)
from adtally.operators.components import connected_components
from adtally.operators.joins import null_safe_join


@dataclass(frozen=True)
class DocumentSimilarity:
    """Documents are linked if the Jaccard similarity of their shingle sets is at least ``threshold``.

    ``block_bytes`` limits the size of the texts and sketches in a block. It affects only the execution plan, not
    the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    block_bytes: int = 1 << 20

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and a shingle needs a word"
            )


@stored
def group_near_duplicates(
    documents: DataFrame, similarity: DocumentSimilarity = DocumentSimilarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the cluster) and ``kept`` for each row.

    Texts are never truncated. A text that is null or has no words has no shingles and is never linked. Rows that
    share an id are each evaluated on their own text, and identical rows get the same result. Null ids sort last,
    so a row with a null id is kept only if every id in its cluster is null. Other columns are ignored.
    """
    sketches, digest_counts, nodes = _cluster_documents(documents, similarity)
    components = with_component_id(nodes.select("digest", "root", "first_id"))
    rows = HotKeys(digest_counts).join(
        sketches.select("doc_id", "n_shingles", "digest"), components, "digest", "left"
    )
    component_id = coalesce("component_id", "doc_id")
    return rows.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: DocumentSimilarity = DocumentSimilarity()
) -> DataFrame:
    """Keep exactly one row per cluster, the one with the smallest id, with its columns unchanged.

    Rows with identical id and text are deduplicated to a single row.
    """
    duplicate_keys = _find_duplicate_keys(documents, similarity)
    key_col = unique_column_name(documents, "_key")
    keyed = documents.withColumn(key_col, document_key())
    hot_keys = HotKeys(duplicate_keys.select("key", "count"))
    deduplicated = hot_keys.join(
        keyed, duplicate_keys.select(col("key").alias(key_col)), key_col, "anti"
    )
    if not (
        repeated_keys := duplicate_keys.filter("is_chosen").select(
            col("key").alias(key_col)
        )
    ).isEmpty():
        deduplicated = deduplicated.union(
            hot_keys.join(keyed, repeated_keys, key_col, "semi").dropDuplicates(
                [key_col]
            )
        )
    return deduplicated.drop(key_col)


@stored
def _find_duplicate_keys(
    documents: DataFrame, similarity: DocumentSimilarity
) -> DataFrame:
    """Return each ``key`` with rows to drop: all of its rows, or all but one if ``is_chosen`` is true."""
    sketches, _, nodes = _cluster_documents(documents, similarity)
    retained_keys = nodes.groupBy("root").agg(F.min("key").alias("key")).select("key")
    empty_text_keys = sketches.filter("n_shingles = 0").select("key").distinct()
    retained_keys = retained_keys.union(empty_text_keys).withColumn(
        "is_chosen", lit(True)
    )
    key_counts = sketches.groupBy("key").count().join(retained_keys, "key", "left")
    return key_counts.filter("is_chosen IS NULL OR count > 1")


def _cluster_documents(
    documents: DataFrame, similarity: DocumentSimilarity
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-row sketches, row counts per ``digest``, and the nodes with their first ``key`` and their ``root``."""
    texts = documents.select(
        col("doc_id").cast("long"),
        document_key().alias("key"),
        raw_text().alias("text"),
    )
    sketches = store(_compute_sketches(texts, similarity))
    first_row = F.min(struct("key", "n_shingles", "weight", "sketch"))
    distinct_sets = store(
        sketches.groupBy("digest")
        .agg(
            count("*").alias("copies"),
            F.min("doc_id").alias("first_id"),
            first_row.alias("first"),
        )
        .select(
            monotonically_increasing_id().alias("node"),
            "digest",
            "copies",
            "first_id",
            "first.*",
        )
    )
    nodes = distinct_sets.filter("n_shingles > 0").drop("n_shingles", "copies")
    band_members = store(_find_band_collisions(nodes, similarity))
    anchors = band_members.groupBy("node").agg(F.min("least").alias("anchor"))
    candidate_texts = find_hot_document_keys(documents).join(
        texts, nodes.join(anchors, "node"), "key"
    )
    candidates = store(
        candidate_texts.select(
            "node", "anchor", "weight", "sketch", "text"
        ).dropDuplicates(["node"])
    )

    block_counts = candidates.groupBy("anchor").agg(
        ceil(F.sum("weight") / similarity.block_bytes).alias("blocks")
    )
    initial_roots = connected_components(
        _find_anchor_links(
            null_safe_join(candidates, block_counts, ["anchor"]), similarity
        )
    )
    families = store(
        _assign_families(
            with_root(
                null_safe_join(candidates, block_counts, ["anchor"]), initial_roots
            ),
            similarity,
        )
    )
    final_roots = connected_components(
        _find_remaining_links(band_members, families, candidates, similarity)
    )
    clustered_nodes = with_root(
        with_root(nodes.drop("weight", "sketch"), initial_roots), final_roots, "root"
    )
    return sketches, distinct_sets.select("digest", "copies"), clustered_nodes


def _compute_sketches(texts: DataFrame, similarity: DocumentSimilarity) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for rows in iter_text_slices(batch["text"]):
            shingle_sets = hyperminhash.build_shingle_sets(
                batch["text"][rows], similarity.shingle_words
            )
            stored_bytes = (
                pc.binary_length(batch["text"][rows]).to_numpy()
                + BUCKETS * REGISTER_DTYPE.itemsize
            )
            yield {
                "doc_id": batch["doc_id"][rows],
                "key": batch["key"][rows],
                "n_shingles": shingle_sets.sizes,
                "digest": [
                    xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets.each()
                ],
                # Cap the weight: a text cannot be split, so extra blocks would only replicate a very long one more.
                "weight": np.minimum(stored_bytes, similarity.block_bytes // 4),
                "sketch": to_binary(hyperminhash.sketch(shingle_sets)),
            }

    schema = "doc_id long, key binary, n_shingles long, digest binary, weight long, sketch binary"
    return map_batches(texts, sketch_batch, schema)


def _find_band_collisions(
    nodes: DataFrame, similarity: DocumentSimilarity
) -> DataFrame:
    """Return ``band``, ``node`` and the band's smallest node id (``least``) for bands shared by multiple nodes."""
    band_bytes = hyperminhash.band_width(similarity.threshold) * REGISTER_DTYPE.itemsize
    offsets = range(0, BUCKETS * REGISTER_DTYPE.itemsize - band_bytes + 1, band_bytes)
    bands = array(
        *[
            xxhash64(lit(offset), substring("sketch", offset + 1, band_bytes))
            for offset in offsets
        ]
    )
    band_members = nodes.select(explode(bands).alias("band"), "node")
    shared_bands = (
        band_members.groupBy("band")
        .agg(F.min("node").alias("least"), count("*").alias("nodes"))
        .filter("nodes > 1")
    )
    return null_safe_join(band_members, shared_bands.drop("nodes"), ["band"])


def _find_anchor_links(
    candidates: DataFrame, similarity: DocumentSimilarity
) -> DataFrame:
    """Link candidates that share an anchor. Two independent hash partitionings connect the blocks of a large group."""
    block_ids = [
        pmod(xxhash64("node", lit(salt)), 2 * col("blocks") - 1) for salt in range(2)
    ]
    block = explode(array_distinct(array(*block_ids)))
    partitioned = candidates.select(
        "anchor", block.alias("block"), col("node").alias("root"), "sketch", "text"
    )
    return _verify_links(partitioned, ["anchor", "block"], similarity)


def _assign_families(
    candidates: DataFrame, similarity: DocumentSimilarity
) -> DataFrame:
    """Assign each node a ``family``, the grouping key for the second comparison pass.

    A component large enough to fill a block becomes its own family, with a negative id. Other nodes are grouped by
    anchor. ``is_split`` marks nodes that have not yet been compared with every member of their own family.
    """
    size_flags = candidates.groupBy("root").agg(
        (F.sum("weight") >= similarity.block_bytes).alias("is_large")
    )
    family = when(col("is_large"), -1 - col("root")).otherwise(col("anchor"))
    is_split = ~col("is_large") & (col("blocks") > 1)
    return null_safe_join(candidates, size_flags, ["root"]).select(
        "node", "root", "weight", family.alias("family"), is_split.alias("is_split")
    )


def _find_remaining_links(
    band_members: DataFrame,
    families: DataFrame,
    candidates: DataFrame,
    similarity: DocumentSimilarity,
) -> DataFrame:
    """Find the links that the anchor pass missed.

    Each node probes every family with a lower id (and its own, if ``is_split``) in which a node from a different
    component shares one of its bands.
    """
    band_members = band_members.join(families, "node")
    band_families = band_members.groupBy("band", col("family").alias("visited")).agg(
        F.min("root").alias("least_root"), F.max("root").alias("greatest_root")
    )
    probe_side = store(
        band_members.join(band_families, "band")
        .filter("visited < family OR (visited = family AND is_split)")
        .filter("least_root != root OR greatest_root != root")
        .select(
            "node",
            "root",
            "weight",
            col("visited").alias("family"),
            lit(True).alias("is_guest"),
        )
        .distinct()
    )
    build_side = families.drop("is_split").withColumn("is_guest", lit(False))
    tiles = build_bipartite_tiles(
        build_side.unionByName(probe_side),
        "family",
        col("weight"),
        similarity.block_bytes,
    )
    tiles = tiles.join(candidates.select("node", "sketch", "text"), "node").drop(
        "node", "weight"
    )
    return _verify_links(tiles, ["family", *BLOCK_COLUMNS], similarity)


def _verify_links(
    tiles: DataFrame, keys: list[str], similarity: DocumentSimilarity
) -> DataFrame:
    def find_links(batch: pa.RecordBatch) -> Iterator[Columns]:
        old_roots = batch["root"].to_numpy()
        new_roots = np.concatenate(
            [
                _merge_tile_components(tile, similarity)
                for tile in iter_groups(batch, keys)
            ]
        )
        yield {
            "one": old_roots[old_roots != new_roots],
            "other": new_roots[old_roots != new_roots],
        }

    return map_groups(tiles, keys, find_links, "one long, other long")


def _merge_tile_components(
    tile: pa.RecordBatch, similarity: DocumentSimilarity
) -> np.ndarray:
    """Link probe rows (``is_guest``) to matching build rows and return each row's updated root.

    Without an ``is_guest`` column, the tile is self-joined.
    """
    roots = tile["root"].to_numpy().copy()
    registers = from_binary(tile["sketch"], REGISTER_DTYPE)[0].reshape(-1, BUCKETS)
    width = hyperminhash.band_width(similarity.threshold)
    bands = np.ascontiguousarray(registers[:, : BUCKETS - BUCKETS % width]).view(
        f"V{width * REGISTER_DTYPE.itemsize}"
    )
    bands = (
        np.unique(bands, return_inverse=True)[1].reshape(bands.shape).astype(np.int32)
    )
    shingle_sets = hyperminhash.build_shingle_sets(
        tile["text"], similarity.shingle_words
    )
    probs = hyperminhash.leading_zero_probabilities(shingle_sets.sizes)
    min_estimate = hyperminhash.min_candidate_estimate(similarity.threshold)
    intersections = _ShingleIntersections(shingle_sets)
    threshold = Fraction(similarity.threshold).limit_denominator()

    rows = np.arange(tile.num_rows)
    is_probe = (
        tile["is_guest"].to_numpy(zero_copy_only=False)
        if "is_guest" in tile.column_names
        else None
    )
    for row in rows[1:] if is_probe is None else rows[is_probe]:
        candidates = rows[:row] if is_probe is None else rows[~is_probe]
        candidates = candidates[roots[candidates] != roots[row]]
        candidates = candidates[(bands[candidates] == bands[row]).any(axis=1)]
        estimates = hyperminhash.estimate_jaccard(
            registers[row], registers[candidates], probs[row], probs[candidates]
        )
        candidates = candidates[
            np.argsort(-estimates)[: np.count_nonzero(estimates >= min_estimate)]
        ]
        # Verify the most likely matches first, since one link to a component avoids all further comparisons with it.
        chunk_size = 1
        while len(candidates):
            chunk = candidates[:chunk_size]
            candidates = candidates[chunk_size:]
            overlap = intersections.between(row, chunk)
            union = shingle_sets.sizes[row] + shingle_sets.sizes[chunk] - overlap
            linked_roots = np.append(
                roots[
                    chunk[
                        overlap * threshold.denominator >= union * threshold.numerator
                    ]
                ],
                roots[row],
            )
            roots[(roots == linked_roots[:, None]).any(axis=0)] = linked_roots.min()
            candidates = candidates[roots[candidates] != roots[row]]
            chunk_size = 32 * chunk_size
    return roots


class _ShingleIntersections:
    """Compute exact intersection sizes between shingle sets."""

    def __init__(self, shingle_sets: hyperminhash.ShingleSets):
        unique_hashes, self._shingles = np.unique(
            shingle_sets.hashes, return_inverse=True
        )
        self._sizes = shingle_sets.sizes
        self._offsets = lengths_to_offsets(shingle_sets.sizes)
        self._marks = np.zeros(len(unique_hashes), bool)

    def between(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        row_shingles = self._shingles[self._offsets[row] : self._offsets[row + 1]]
        self._marks[row_shingles] = True
        is_shared = self._marks[
            self._shingles[
                concat_ranges(self._offsets[other_rows], self._sizes[other_rows])
            ]
        ]
        self._marks[row_shingles] = False
        return run_sums(is_shared, self._sizes[other_rows])
