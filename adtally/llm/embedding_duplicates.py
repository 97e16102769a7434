"""Cluster near-duplicate embeddings using a pivot-permutation index.

Each vector is represented by its nearest pivots, ordered by distance, and is added to the posting list of each one.
Two vectors in a posting list are a candidate pair if they share enough pivots, and are linked if their exact cosine
similarity meets the threshold (Tellez, Chávez and Navarro, "Succinct nearest neighbor search", 2013).

The pivots are seeded random unit vectors, so the probability of finding a pair depends only on its angle and recall
is independent of the data distribution. Pivots sampled from the data would concentrate in a large cluster of
near-duplicates and split it.

A large clique of nearly identical vectors is indexed as usual, but its members are only compared with non-members.
Links within the clique are derived from each member's distance to a common centre (see ``vector_cliques``).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
)

from adtally.llm.hot_keys import HotKeys
from adtally.llm.runtime import Columns, iter_groups, map_batches, map_groups, stored
from adtally.llm.tiles import (
    BLOCK_COLUMNS,
    with_component_id,
    build_self_join_tiles,
    with_root,
)
from adtally.llm.vector_cliques import find_cliques, count_intra_clique_links
from adtally.llm.vectors import pack_vectors, unit, unit_vectors
from adtally.operators.components import connected_components
from adtally.session import materialize

_MAX_BATCH_VALUES = 1 << 21
_TRIAL_PAIRS = 1000
_TILE_KEYS = ["dimension", "pivot", *BLOCK_COLUMNS]


@dataclass(frozen=True)
class PivotIndex:
    """Links vectors with cosine similarity >= ``threshold`` that share ``min_shared`` of their ``nearest`` pivots.

    The pivot count scales with the square root of the vector count, capped so that the pivot matrix holds at most
    ``max_pivot_values`` values. It is halved until simulated pairs exactly at the threshold reach the target
    ``recall``; more similar pairs have higher recall. Posting lists are split into blocks of about ``block_rows``
    rows, which is also the minimum clique size.
    """

    threshold: float = 0.95
    nearest: int = 10
    min_shared: int = 2
    recall: float = 0.99
    max_pivot_values: int = 1 << 24
    block_rows: int = 512
    seed: int = 0

    def pivots(self, dimension: int, count: int) -> np.ndarray:
        return _random_unit_vectors(self.seed, dimension, count)

    def describe(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """Return the indices of each unit vector's nearest pivots out of ``count``, ordered by distance."""
        pivots = self.pivots(vectors.shape[1], count)
        pivot_ids = []
        for chunk in np.array_split(
            vectors.astype(np.float32), 1 + len(vectors) * count // _MAX_BATCH_VALUES
        ):
            distances = -chunk @ pivots.T
            nearest = np.argpartition(distances, self.nearest - 1, axis=1)[
                :, : self.nearest
            ]
            pivot_ids.append(
                np.take_along_axis(
                    nearest, np.argsort(np.take_along_axis(distances, nearest, 1)), 1
                )
            )
        return np.concatenate(pivot_ids)

    def pivot_count(self, dimension: int, num_vectors: int) -> int:
        """Choose a pivot count that balances indexing cost against search cost while meeting the target recall."""
        if dimension == 1:
            return self.nearest
        rng = np.random.default_rng([self.seed, dimension])
        left, orthogonal = unit(rng.standard_normal((2, _TRIAL_PAIRS, dimension)))
        orthogonal = unit(
            orthogonal - left * (orthogonal * left).sum(axis=1, keepdims=True)
        )
        right = self.threshold * left + math.sqrt(1 - self.threshold**2) * orthogonal
        count = min(
            self.nearest * math.isqrt(num_vectors), self.max_pivot_values // dimension
        )
        while count > self.nearest:
            shared = (
                self.describe(left, count)[:, :, None]
                == self.describe(right, count)[:, None]
            ).sum(axis=(1, 2))
            if np.mean(shared >= self.min_shared) >= self.recall:
                return count
            count //= 2
        return self.nearest


@stored
def group_near_vectors(
    embeddings: DataFrame, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the minimum id in the row's connected component. Cosine similarity is computed in double
    precision. Vectors that are null, empty or zero, or that contain a null or non-finite value, are never linked,
    and neither are vectors of different dimensions. Each row is counted separately, so duplicate rows are linked
    to each other. Null ids sort last, so such a row is kept only if its component has no non-null id. Other
    columns are ignored.
    """
    packed = materialize(pack_vectors(embeddings))
    distinct = materialize(
        packed.groupBy("digest", "dimension", "vector")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    nodes = distinct.filter("dimension > 0")
    indexed = materialize(_assign_pivots_and_cliques(nodes, index))
    postings = indexed.select(
        "node", "dimension", "clique", explode("pivots").alias("pivot")
    )
    tiles = build_self_join_tiles(
        postings, ["dimension", "pivot"], index.block_rows
    ).drop("clique")
    tiles = tiles.join(indexed.drop("dimension", "clique"), "node")

    def search_tiles(batch: pa.RecordBatch) -> Iterator[Columns]:
        results = [_search_tile(tile, index) for tile in iter_groups(batch, _TILE_KEYS)]
        yield {
            name: np.concatenate([result[name] for result in results])
            for name in results[0]
        }

    tile_edges = map_groups(
        tiles, _TILE_KEYS, search_tiles, "node long, least long, links long"
    )
    edges = materialize(tile_edges.union(count_intra_clique_links(indexed)))
    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    groups = with_component_id(
        with_root(
            nodes.drop("vector"), connected_components(edges.select("node", "least"))
        )
    )
    n_links = coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1
    component_id = coalesce("component_id", "vec_id")
    hot_keys = HotKeys(distinct.select("digest", "copies"))
    return hot_keys.join(
        packed.select("vec_id", "digest"),
        groups.join(degrees, "node", "left"),
        "digest",
        "left",
    ).select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _assign_pivots_and_cliques(nodes: DataFrame, index: PivotIndex) -> DataFrame:
    """Add the ``pivots`` and ``clique`` columns. Collects one row count per distinct dimension to the driver."""
    row_counts = dict(nodes.groupBy("dimension").count().collect())
    pivot_counts = {
        dimension: index.pivot_count(dimension, num_rows)
        for dimension, num_rows in row_counts.items()
    }
    cliques = find_cliques(nodes, row_counts, index.threshold, index.block_rows)

    def index_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for group in iter_groups(batch.sort_by("dimension"), ["dimension"]):
            vectors = unit_vectors(group)
            nearest = index.describe(vectors, pivot_counts[vectors.shape[1]])
            pivots = pa.FixedSizeListArray.from_arrays(nearest.ravel(), index.nearest)
            new_columns = {
                "pivots": pivots.cast(pa.list_(pa.int32())),
                "clique": cliques.assign(vectors),
            }
            yield {name: group[name] for name in group.column_names} | new_columns

    schema = "node long, dimension int, copies long, vector binary, pivots array<int>, clique int"
    return map_batches(
        nodes.select("node", "dimension", "copies", "vector"), index_batch, schema
    )


def _search_tile(tile: pa.RecordBatch, index: PivotIndex) -> dict[str, np.ndarray]:
    """Return each linked node's count of linked rows and the minimum node (``least``) of its tile-local component."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    vectors = unit_vectors(tile)
    pairs = np.stack(_find_candidate_pairs(tile, index))
    chunks = np.array_split(
        pairs, 1 + pairs.shape[1] * vectors.shape[1] // _MAX_BATCH_VALUES, axis=1
    )
    cosines = np.concatenate(
        [np.einsum("ij,ij->i", vectors[left], vectors[right]) for left, right in chunks]
    )
    left, right = pairs[:, cosines >= index.threshold]

    links = np.zeros(len(nodes), np.int64)
    np.add.at(links, left, copies[right])
    np.add.at(links, right, copies[left])
    min_nodes = nodes.copy()
    while (min_nodes[left] != min_nodes[right]).any():
        np.minimum.at(min_nodes, left, min_nodes[right])
        np.minimum.at(min_nodes, right, min_nodes[left])
    return {
        "node": nodes[links > 0],
        "least": min_nodes[links > 0],
        "links": links[links > 0],
    }


def _find_candidate_pairs(
    tile: pa.RecordBatch, index: PivotIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index pairs that share enough pivots and are owned by this tile.

    A pair appears in the posting list of every pivot it shares. To avoid double counting, it is emitted only for
    the shared pivot that ranks first for the node with the lower id.
    """
    nodes = tile["node"].to_numpy()
    row_indices = np.arange(tile.num_rows)
    pivots = tile["pivots"].flatten().to_numpy().reshape(len(row_indices), -1)
    tile_pivot_rank = (pivots == tile["pivot"][0].as_py()).argmax(axis=1)
    unique_pivots, pivots = np.unique(pivots, return_inverse=True)
    has_pivot = np.zeros((len(unique_pivots), len(row_indices)), bool)
    has_pivot[pivots, row_indices[:, None]] = True

    is_owned = nodes[:, None] < nodes
    if tile["host_block"][0] != tile["guest_block"][0]:
        is_guest = tile["is_guest"].to_numpy(zero_copy_only=False)
        is_owned &= is_guest[:, None] != is_guest
    shared_counts = np.zeros(is_owned.shape, np.uint8)
    for rank in range(index.nearest):
        shares_pivot = has_pivot[pivots[:, rank]]
        shared_counts += shares_pivot
        is_owned[rank < tile_pivot_rank] &= ~shares_pivot[rank < tile_pivot_rank]
    return np.nonzero(is_owned & (shared_counts >= index.min_shared))


@lru_cache(maxsize=1)
def _random_unit_vectors(seed: int, dimension: int, count: int) -> np.ndarray:
    return unit(
        np.random.default_rng([seed, dimension, count]).standard_normal(
            (count, dimension), np.float32
        )
    )
