"""Detect large cliques of near-duplicate vectors, whose edges can be counted without pairwise comparison.

If two unit vectors are each within half the threshold angle of a centroid, they are within the threshold angle of
each other. The vectors around a centroid therefore form a clique, and one exact cosine similarity per vector
verifies all of its edges.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from adtally.llm.runtime import iter_groups
from adtally.llm.vectors import unit_vectors

MAX_SAMPLE_ROWS = 4096
MAX_SAMPLE_VALUES = 1 << 22

_MIN_SAMPLED_MEMBERS = 4
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class Cliques:
    """Clique centroids by dimension. ``radius`` is the minimum cosine similarity of a member to its centroid."""

    centres: Mapping[int, np.ndarray]
    radius: float

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """Return the 1-based index of the first matching clique for each unit vector, or 0 if none matches."""
        centroids = self.centres.get(vectors.shape[1], ())
        if not len(centroids):
            return np.zeros(len(vectors), np.int64)
        is_member = vectors @ centroids.T >= self.radius
        return (1 + is_member.argmax(axis=1)) * is_member.any(axis=1)


def find_cliques(
    nodes: DataFrame,
    counts_by_dimension: Mapping[int, int],
    threshold: float,
    min_rows: int,
) -> Cliques:
    """Find cliques of roughly ``min_rows`` or more, given the number of ``nodes`` per ``dimension``.

    Centroids are estimated from a content-hash sample of at most ``MAX_SAMPLE_ROWS`` vectors and
    ``MAX_SAMPLE_VALUES`` values. Cliques that the sample misses fall back to the regular comparison, so sampling
    can affect run time but never drops an edge.
    """
    sample_size = min(
        MAX_SAMPLE_ROWS, MAX_SAMPLE_VALUES // max(counts_by_dimension, default=1)
    )
    fraction = min(sample_size / max(sum(counts_by_dimension.values()), 1), 1.0)
    sample_key = xxhash64("digest") / 2.0**64 + 0.5
    sample = (
        nodes.filter(sample_key <= fraction)
        .orderBy(sample_key)
        .limit(sample_size)
        .select("dimension", "vector")
        .toArrow()
    )
    radius = math.sqrt((1 + threshold) / 2) + _ROUNDING_MARGIN
    min_members = max(min_rows * fraction, _MIN_SAMPLED_MEMBERS)
    centroids = {}
    for batch in sample.sort_by("dimension").combine_chunks().to_batches():
        for vectors in map(unit_vectors, iter_groups(batch, ["dimension"])):
            centroids[vectors.shape[1]] = _find_centres(
                vectors, threshold, radius, min_members
            )
    return Cliques(centroids, radius)


def _find_centres(
    sample: np.ndarray, threshold: float, radius: float, min_members: float
) -> np.ndarray:
    """Greedily pick centroids of the densest neighbourhoods, keeping those with ``min_members`` within the radius."""
    adjacency = np.concatenate(
        [chunk @ sample.T >= threshold for chunk in np.array_split(sample, 16)]
    )
    degrees = adjacency.sum(axis=0)
    is_unassigned = np.ones(len(sample), bool)
    centroids = []
    while degrees.max() >= min_members:
        in_group = adjacency[:, degrees.argmax()] & is_unassigned
        vector_sum = sample[in_group].sum(axis=0)
        centroid = vector_sum / (np.linalg.norm(vector_sum) or 1)
        if np.count_nonzero(sample[in_group] @ centroid >= radius) >= min_members:
            centroids.append(centroid)
        degrees -= adjacency[in_group].sum(axis=0)
        is_unassigned &= ~in_group
    return np.array(centroids)


def count_intra_clique_links(nodes: DataFrame) -> DataFrame:
    """Return each clique member with the clique's minimum node (``least``) and its other nodes' row count (``links``)."""
    members = nodes.filter("clique > 0")
    join_keys = ["dimension", "clique"]
    # Safe to broadcast: there are fewer cliques than sampled rows.
    clique_stats = broadcast(
        members.groupBy(*join_keys).agg(
            F.min("node").alias("least"), F.sum("copies").alias("rows")
        )
    )
    return members.join(clique_stats, join_keys).select(
        "node", "least", (col("rows") - col("copies")).alias("links")
    )
