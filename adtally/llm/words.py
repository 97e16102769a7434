"""Vectorized word tokenization. A word is a run of characters other than space and U+0009 to U+000D."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adtally.llm.ragged import (
    GOLDEN_RATIO_64,
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    reduce_runs,
    run_sums,
    mix64,
)

_BYTE_MASKS = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words: ``codes`` indexes ``vocabulary`` in word order, and ``counts`` is words per text."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    counts = np.diff(tokens.offsets.to_numpy()).astype(np.int64)
    # Drop the empty tokens produced by leading or trailing whitespace.
    is_empty = codes == pc.index(encoded.dictionary, "").as_py()
    if is_empty.any():
        codes = codes[~is_empty]
        counts = counts - run_sums(is_empty, counts)
    return TokenizedTexts(encoded.dictionary, codes, counts)


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on line feeds and return the flattened lines and the line count per text. An empty text has one line."""
    lines = pc.split_pattern(texts, "\n")
    return lines.flatten(), np.diff(lines.offsets.to_numpy()).astype(np.int64)


def has_words(texts: pa.Array) -> np.ndarray:
    return (pc.binary_length(texts).to_numpy() > 0) & ~pc.ascii_is_space(
        texts
    ).to_numpy(zero_copy_only=False)


def count_words(texts: pa.Array) -> np.ndarray:
    return _find_word_spans(*from_binary(texts, np.uint8))[2]


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each ASCII-lowercased word, and the word count per text.

    Hashing is vectorized over 8-byte blocks to avoid creating a Python object per word.
    """
    text_bytes, text_lengths = from_binary(pc.ascii_lower(texts), np.uint8)
    starts, lengths, counts = _find_word_spans(text_bytes, text_lengths)
    uint64_windows = np.ndarray(
        len(text_bytes),
        "<u8",
        np.append(text_bytes, np.zeros(8, np.uint8)),
        strides=(1,),
    )

    def hash_blocks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        values = uint64_windows[positions] & _BYTE_MASKS.take(
            remaining_bytes, mode="clip"
        )
        return mix64(values + remaining_bytes.view(np.uint64) * GOLDEN_RATIO_64)

    hashes = hash_blocks(starts, lengths)
    long_indices = np.flatnonzero(lengths > 8)
    tail_block_counts = (lengths[long_indices] - 1) >> 3
    word_indices = np.repeat(long_indices, tail_block_counts)
    block_offsets = 8 * concat_ranges(1, tail_block_counts)
    tail_hashes = reduce_runs(
        np.add,
        hash_blocks(
            starts[word_indices] + block_offsets, lengths[word_indices] - block_offsets
        ),
        tail_block_counts,
    )
    hashes[long_indices] = mix64(hashes[long_indices] + tail_hashes)
    return hashes, counts


def _find_word_spans(
    text_bytes: np.ndarray, text_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's start offset and length in bytes, and the word count per text."""
    offsets = lengths_to_offsets(text_lengths)
    in_word = (text_bytes != 0x20) & ((text_bytes < 0x09) | (text_bytes > 0x0D))
    is_continuation = np.append(False, in_word) & np.append(in_word, False)
    is_continuation[offsets] = False
    starts = np.flatnonzero(in_word & ~is_continuation[:-1])
    inclusive_ends = np.flatnonzero(in_word & ~is_continuation[1:])
    return (
        starts,
        inclusive_ends - starts + 1,
        np.diff(np.searchsorted(starts, offsets)),
    )
