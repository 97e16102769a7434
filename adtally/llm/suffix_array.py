"""Find maximal repeats within each word sequence in a batch, using a single generalized suffix array.

Suffixes are sorted by prefix doubling (Larsson and Sadakane, "Faster suffix sorting", 2007). Only irreducible
longest common prefix (LCP) values are computed, which takes O(n log n) comparisons in total (Karkkainen, Manzini
and Puglisi, "Permuted longest-common-prefix array", 2009).
"""

from dataclasses import dataclass

import numpy as np

from adtally.llm.ragged import lengths_to_offsets, run_ids, run_start_mask

_COMPARISON_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class Repeats:
    """``lengths`` holds, for each word position, the length of a maximal repeat that starts there, or 0.

    Every occurrence of any repeated word sequence lies within one of these spans.
    """

    lengths: np.ndarray

    def cover(self, min_length: int) -> np.ndarray:
        """Return a mask of the words covered by a repeat of at least ``min_length`` words."""
        positions = np.arange(len(self.lengths))
        return (
            np.maximum.accumulate(
                np.where(self.lengths >= min_length, positions + self.lengths, 0)
            )
            > positions
        )


def find_maximal_repeats(codes: np.ndarray, counts: np.ndarray) -> Repeats:
    """Find the repeats within each text, where text ``i`` is the next ``counts[i]`` entries of ``codes``.

    Occurrences may overlap. Two adjacent suffixes with an LCP of n words lie in an LCP interval of depth n, whose
    repeat is right-maximal. If they are preceded by different words, it is also left-maximal. Any other adjacent
    pair is a suffix of such a pair, so its spans are already covered.
    """
    symbols, is_word = _concat_with_sentinels(codes, counts)
    suffix_array = build_suffix_array(symbols)
    is_left_maximal = (
        run_start_mask(symbols[suffix_array - 1])[1:]
        & ~run_start_mask(symbols[suffix_array])[1:]
    )
    prev_starts = suffix_array[:-1][is_left_maximal]
    next_starts = suffix_array[1:][is_left_maximal]
    lcp = common_prefix_lengths(symbols, prev_starts, next_starts)
    lengths = np.zeros(len(symbols), np.int64)
    lengths[prev_starts] = lcp
    lengths[next_starts] = np.maximum(lengths[next_starts], lcp)
    return Repeats(lengths[is_word])


def _concat_with_sentinels(
    codes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the texts, giving each a disjoint alphabet and a unique sentinel so no two share a repeat."""
    symbols = run_ids(counts + 1) << 32
    is_word = np.ones(len(symbols), bool)
    is_word[lengths_to_offsets(counts + 1)[1:] - 1] = False
    symbols[is_word] += codes + 1
    return symbols, is_word


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order. The last symbol must be unique."""
    order = np.arange(len(symbols))
    ranks = np.empty_like(order)
    tied, keys, depth = order.copy(), symbols, 1
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = suffixes = order[tied][key_order]
        is_first = run_start_mask(keys[key_order])
        ranks[suffixes] = np.maximum.accumulate(tied * is_first)
        tied = tied[~(is_first & np.append(is_first[1:], True))]
        suffixes = order[tied]
        keys = ranks[suffixes] << 32 | ranks[suffixes + depth]
        depth *= 2
    return order


def common_prefix_lengths(
    symbols: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of suffixes. Both suffixes must start with the same symbol."""
    lengths = np.ones(len(left_starts), np.int64)
    active, width = np.arange(len(left_starts)), 1
    while len(active):
        offsets = lengths[active, None] + np.arange(width)
        left, right = (
            symbols.take(starts[active, None] + offsets, mode="clip")
            for starts in (left_starts, right_starts)
        )
        num_matched = np.logical_and.accumulate(left == right, axis=1).sum(axis=1)
        lengths[active] += num_matched
        active = active[num_matched == width]
        width = min(2 * width, 1 + _COMPARISON_BATCH_SIZE // (1 + len(active)))
    return lengths
