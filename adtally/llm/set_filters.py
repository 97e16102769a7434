"""Candidate filters for an exact Jaccard similarity join on the word sets of lines. None produces false negatives.

The prefix, length and positional filters follow Xiao et al., "Efficient similarity joins for near duplicate
detection" (2008). The parity bitmap follows Sandes et al., "Bitmap filter" (2020).
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adtally.llm.ragged import (
    lengths_to_offsets,
    run_ids,
    concat_ranges,
    reduce_runs,
    run_sums,
    mix64,
    run_start_mask,
)
from adtally.llm.word_rarity import WordRarity, hashes_to_token_ids
from adtally.llm.words import hash_words, split_words

# An inverted index entry for one set and one of its prefix tokens. ``longest`` is the size of the largest set it
# can match if that token is the first they share.
POSTING_DTYPE = np.dtype(
    [
        ("token", "<u4"),
        ("size", "<i4"),
        ("longest", "<i4"),
        ("node", "<i8"),
        ("low_bits", "<u8"),
        ("high_bits", "<u8"),
    ]
)

_PAIR_BATCH_SIZE = 1 << 19


@dataclass(frozen=True)
class LineSets:
    """Signature of each line's word set: size, 128-bit digest, 128-bit parity bitmap and prefix of rarest tokens."""

    sizes: np.ndarray
    digests: np.ndarray
    parities: np.ndarray
    prefixes: np.ndarray
    prefix_sizes: np.ndarray


def compute_line_signatures(
    lines: pa.Array, rarity: WordRarity, threshold: Fraction
) -> LineSets:
    """Compute the signature of each line's word set.

    Under a global word order, two matching sets share a word among the first ``n - ceil(t n) + 1`` of each.
    """
    hashes, counts = hash_words(lines)
    line_ids = run_ids(counts)
    hashes = _sort_by_rarity(
        line_ids, rarity.level(hashes_to_token_ids(hashes)), hashes
    )
    is_first = run_start_mask(line_ids, hashes)
    hashes, sizes = hashes[is_first], run_sums(is_first, counts)
    bit = np.uint64(1) << (hashes & 63)
    high_bit = bit * (hashes >> 6 & 1)
    prefix_sizes = np.minimum(sizes - _min_match_size(sizes, threshold) + 1, sizes)
    return LineSets(
        sizes,
        np.column_stack(
            [reduce_runs(np.add, half, sizes) for half in (hashes, mix64(hashes))]
        ),
        np.column_stack(
            [
                reduce_runs(np.bitwise_xor, half, sizes)
                for half in (bit ^ high_bit, high_bit)
            ]
        ),
        hashes_to_token_ids(
            hashes[concat_ranges(lengths_to_offsets(sizes)[:-1], prefix_sizes)]
        ),
        prefix_sizes,
    )


def _sort_by_rarity(
    line_ids: np.ndarray, levels: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Sort hashes by line, rarity level and hash using a packed key, falling back to lexsort on a key collision."""
    key_prefixes = line_ids.view(np.uint64) << 8 | levels
    prefix_bits = int(key_prefixes.max(initial=1)).bit_length()
    keys = key_prefixes << (64 - prefix_bits) | hashes >> prefix_bits
    order = np.argsort(keys)
    if (
        run_start_mask(sorted_hashes := hashes[order]) & ~run_start_mask(keys[order])
    ).any():
        return hashes[np.lexsort((hashes, key_prefixes))]
    return sorted_hashes


def make_postings(
    nodes: np.ndarray,
    sizes: np.ndarray,
    parities: np.ndarray,
    prefixes: np.ndarray,
    prefix_sizes: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Build one posting per prefix token, with the size bound used by the positional filter.

    A match requires an overlap of ``t / (1 + t)`` times the sum of both sizes, and only words at or after the first
    shared token can contribute to it.
    """
    postings = np.empty(len(prefixes), POSTING_DTYPE)
    postings["token"], postings["node"] = prefixes, np.repeat(nodes, prefix_sizes)
    postings["low_bits"], postings["high_bits"] = np.repeat(
        parities, prefix_sizes, axis=0
    ).T
    postings["size"] = sizes = np.repeat(sizes.astype(np.int64), prefix_sizes)
    remaining = sizes - concat_ranges(0, prefix_sizes)
    postings["longest"] = (
        remaining * (threshold.numerator + threshold.denominator) // threshold.numerator
        - sizes
    )
    return postings


@dataclass(frozen=True)
class Candidates:
    """Candidate pairs of a probe index and a lower node id, with the Hamming distance between their bitmaps.

    For each probe, ``has_partner`` indicates whether any other node passed the filters, and ``unfinished`` whether
    the quota was exceeded, truncating its results.
    """

    probes: np.ndarray
    partners: np.ndarray
    distances: np.ndarray
    has_partner: np.ndarray
    unfinished: np.ndarray


def find_candidates(
    index: np.ndarray,
    index_list_ids: np.ndarray,
    probes: np.ndarray,
    probe_list_ids: np.ndarray,
    threshold: Fraction,
    quota: int,
) -> Candidates:
    """Scan each probe's posting list for lower node ids that pass all filters, stopping once ``quota`` is exceeded.

    List ids must be below 2**31. Of the candidates found, the ``quota`` closest per probe are returned.
    """
    keys = index_list_ids << 32 | index["size"]
    order = np.argsort(keys)
    keys = keys[order]
    index_cols = {name: index[name][order] for name in POSTING_DTYPE.names[1:]}
    probe_cols = {
        name: np.ascontiguousarray(probes[name]) for name in POSTING_DTYPE.names[1:]
    }
    sizes = probe_cols["size"].astype(np.int64)
    cursors = np.searchsorted(
        keys, probe_list_ids << 32 | _min_match_size(sizes, threshold)
    )
    ends = np.searchsorted(
        keys, probe_list_ids << 32 | probe_cols["longest"], side="right"
    )
    slack = (1 - threshold) / (1 + threshold)

    pair_batches = [np.empty((3, 0), np.int64)]
    counts = np.zeros_like(sizes)
    has_partner = np.zeros(len(sizes), bool)
    active, width = np.flatnonzero(cursors < ends), 2
    while len(active):
        width = min(2 * width, 1 + _PAIR_BATCH_SIZE // len(active))
        steps = np.minimum(ends[active] - cursors[active], width)
        probe_idx, posting_idx = np.repeat(active, steps), concat_ranges(
            cursors[active], steps
        )
        # Each word in the symmetric difference flips at most one parity bit.
        distances = sum(
            np.bitwise_count(
                probe_cols[bits][probe_idx] ^ index_cols[bits][posting_idx]
            )
            for bits in ("low_bits", "high_bits")
        )
        is_close = (
            distances
            <= (sizes[probe_idx] + index_cols["size"][posting_idx])
            * slack.numerator
            // slack.denominator
        )
        probe_idx, posting_idx, distances = (
            probe_idx[is_close],
            posting_idx[is_close],
            distances[is_close],
        )
        partners = index_cols["node"][posting_idx]
        is_candidate = (index_cols["longest"][posting_idx] >= sizes[probe_idx]) & (
            partners != probe_cols["node"][probe_idx]
        )
        has_partner[probe_idx[is_candidate]] = True
        pair_batches.append(
            np.stack([probe_idx, partners, distances])[
                :, is_candidate & (partners < probe_cols["node"][probe_idx])
            ]
        )
        np.add.at(counts, pair_batches[-1][0], 1)
        cursors[active] += steps
        active = active[(cursors[active] < ends[active]) & (counts[active] <= quota)]

    pairs = np.concatenate(pair_batches, axis=1)
    closest = np.lexsort((pairs[1], pairs[2], pairs[0]))[
        concat_ranges(0, counts) < quota
    ]
    return Candidates(*pairs[:, closest], has_partner, counts > quota)


def are_similar(left: pa.Array, right: pa.Array, threshold: Fraction) -> np.ndarray:
    """Return whether each pair of lines meets the Jaccard threshold, comparing actual words rather than hashes."""
    words = split_words(pc.ascii_lower(pa.concat_arrays([left, right])))
    line_keys = np.concatenate(
        [np.arange(len(left)) << 33, np.arange(len(left)) << 33 | 1]
    )
    keys = np.sort(
        np.repeat(line_keys, words.counts) | words.codes.astype(np.int64) << 1
    )
    keys = keys[run_start_mask(keys)] >> 1
    union_sizes = np.bincount(keys[run_start_mask(keys)] >> 32, minlength=len(left))
    intersection_sizes = np.bincount(keys >> 32, minlength=len(left)) - union_sizes
    return (
        intersection_sizes * threshold.denominator >= union_sizes * threshold.numerator
    )


def _min_match_size(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    return -(-sizes * threshold.numerator // threshold.denominator)
