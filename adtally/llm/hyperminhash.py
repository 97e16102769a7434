"""HyperMinHash sketches of word shingles (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017).

The leading bits of a shingle's hash select a bucket. Each bucket stores its minimum remainder in a 16-bit register,
encoded like a floating-point number as the leading-zero count and the next ten bits.

Empty buckets would match across all short documents and make them collide in the same LSH band. They are therefore
densified with a value from another bucket (Shrivastava, "Optimal densification for fast and accurate minwise
hashing", 2017), and flagged so that the estimator can ignore them.
"""

import math
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from adtally.llm.ragged import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    run_ids,
    concat_ranges,
    run_start_indices,
    run_sums,
    mix64,
    run_start_mask,
)
from adtally.llm.words import hash_words

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
MAX_LEADING_ZEROS = 30
REGISTER_DTYPE = np.dtype("<u2")

# For a pair exactly at the threshold: the maximum probability that it shares no band, and the number of standard
# errors by which its estimate may fall below the threshold.
MAX_MISS_RATE = 1e-5
ESTIMATE_MARGIN = 5

_DENSIFIED_FLAG = 1 << 15
_DENSIFICATION_ORDER = np.argsort(
    mix64(np.arange(BUCKETS * BUCKETS, dtype=np.uint64)).reshape(BUCKETS, BUCKETS),
    axis=0,
)


@dataclass(frozen=True)
class ShingleSets:
    """The distinct 64-bit shingle hashes for a batch of texts, sorted within each text."""

    hashes: np.ndarray
    sizes: np.ndarray

    def each(self) -> list[np.ndarray]:
        return np.split(self.hashes, lengths_to_offsets(self.sizes)[1:-1])


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> ShingleSets:
    """Hash and deduplicate each text's shingles of ``shingle_words`` words, lowercasing ASCII letters.

    A text with fewer words yields one shingle, and a text with no words yields none.
    """
    word_hashes, lengths = hash_words(texts)
    offsets = lengths_to_offsets(np.maximum(lengths, shingle_words))
    padded = np.zeros(offsets[-1] + shingle_words, np.uint64)
    padded[concat_ranges(offsets[:-1], lengths)] = word_hashes
    window_hashes = np.zeros(offsets[-1], np.uint64)
    for step in range(shingle_words):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes ^= window_hashes >> 32
        window_hashes += padded[step : step + len(window_hashes)]

    counts = np.maximum(lengths - shingle_words + 1, lengths > 0)
    all_shingles = ShingleSets(
        mix64(window_hashes[concat_ranges(offsets[:-1], counts)]), counts
    )
    for hashes in all_shingles.each():
        hashes.sort()
    is_first = run_start_mask(run_ids(counts), all_shingles.hashes)
    return ShingleSets(all_shingles.hashes[is_first], run_sums(is_first, counts))


def sketch(sets: ShingleSets) -> np.ndarray:
    """Compute the HyperMinHash sketches, returning one row of registers per shingle set."""
    cells = run_ids(sets.sizes) << BUCKET_BITS | (
        sets.hashes >> (64 - BUCKET_BITS)
    ).view(np.int64)
    starts = run_start_indices(cells)
    min_hashes = np.zeros((len(sets.sizes), BUCKETS), np.uint64)
    is_filled = np.zeros((len(sets.sizes), BUCKETS), bool)
    min_hashes.ravel()[cells[starts]], is_filled.ravel()[cells[starts]] = (
        sets.hashes[starts],
        True,
    )

    remainders = np.maximum(
        (min_hashes << BUCKET_BITS >> 11) * 2.0**-53, 2.0 ** -(MAX_LEADING_ZEROS + 1)
    )
    fractions, exponents = np.frexp(remainders)
    mantissas = ((2 * fractions - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = ((1 - exponents) << MANTISSA_BITS | mantissas).astype(REGISTER_DTYPE)

    registers[~is_filled] = _DENSIFIED_FLAG
    rows, buckets = np.nonzero(~is_filled & (sets.sizes > 0)[:, None])
    for donors in _DENSIFICATION_ORDER:
        if not len(rows):
            break
        has_donor = is_filled[rows, donors[buckets]]
        row, bucket = rows[has_donor], buckets[has_donor]
        registers[row, bucket] |= mix64(
            min_hashes[row, donors[bucket]] + bucket.view(np.uint64)
        ).astype(REGISTER_DTYPE)
        rows = rows[~has_donor]
        buckets = buckets[~has_donor]
    return registers


@cache
def band_width(threshold: float) -> int:
    """Return the maximum registers per band that keep the miss rate at the threshold within ``MAX_MISS_RATE``."""
    widths = range(1, BUCKETS + 1)
    return max(
        (r for r in widths if (1 - threshold**r) ** (BUCKETS // r) <= MAX_MISS_RATE),
        default=1,
    )


def min_candidate_estimate(threshold: float) -> float:
    """Return the minimum estimated similarity at which a candidate pair is worth verifying."""
    return (
        threshold
        - ESTIMATE_MARGIN * math.sqrt(threshold * (1 - threshold) / BUCKETS)
        - 1 / BUCKETS
    )


def leading_zero_probabilities(sizes: np.ndarray) -> np.ndarray:
    """Return the probability of each leading-zero count in a single bucket, for sets of the given sizes."""
    survival_probs = (
        1 - 2.0 ** -np.arange(MAX_LEADING_ZEROS + 2) / BUCKETS
    ) ** np.asarray(sizes)[..., None]
    return np.diff(survival_probs)


def estimate_jaccard(
    query: np.ndarray,
    others: np.ndarray,
    query_probs: np.ndarray,
    other_probs: np.ndarray,
) -> np.ndarray:
    """Estimate the Jaccard similarity between the ``query`` sketch and each of ``others``.

    The estimate is the fraction of matching registers, corrected for the expected number of random collisions.
    """
    is_filled = query < _DENSIFIED_FLAG
    num_matches = np.count_nonzero((others == query) & is_filled, axis=1)
    num_filled = np.count_nonzero((others < _DENSIFIED_FLAG) | is_filled, axis=1)
    expected_collisions = BUCKETS * (other_probs @ query_probs) / (1 << MANTISSA_BITS)
    return (num_matches - expected_collisions) / np.maximum(num_filled, 1)
