"""Approximate corpus-wide word frequencies in a fixed-size table that fits in every task's memory."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from adtally.llm.ragged import from_binary, to_binary
from adtally.llm.runtime import Columns, map_partitions, iter_text_slices
from adtally.llm.words import hash_words

_SECTION_BITS = 14


def hashes_to_token_ids(hashes: np.ndarray) -> np.ndarray:
    """Truncate word hashes to the 32-bit token ids used to count and index words. Colliding words share a count."""
    return (hashes >> 32).astype(np.uint32)


@dataclass(frozen=True)
class WordRarity:
    """Log-quantized word counts, stored as one byte per counter: ``ceil(4 * log2(count))``."""

    levels: np.ndarray

    def level(self, token_ids: np.ndarray) -> np.ndarray:
        return self.levels.take(token_ids & (len(self.levels) - 1))

    def total_at_most(self) -> float:
        """Return an upper bound on the total occurrences of words that appear more than once."""
        return np.bincount(self.levels, minlength=256)[1:] @ 2 ** (
            np.arange(1, 256) / 4
        )


def compute_word_rarity(texts: DataFrame, counter_bits: int) -> WordRarity:
    """Count the ASCII-lowercased words in the ``text`` column. The result takes ``2**counter_bits`` bytes."""
    num_sections = 1 << (counter_bits - _SECTION_BITS)
    section_size = 1 << _SECTION_BITS

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(1 << counter_bits, np.int64)
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                hashes, _ = hash_words(batch["text"][row_slice])
                np.add.at(counts, hashes_to_token_ids(hashes) & (len(counts) - 1), 1)
        nonzero_indices = np.flatnonzero(counts)
        sizes = np.bincount(nonzero_indices // section_size, minlength=num_sections)
        local_indices = (nonzero_indices % section_size).astype("<u2")
        packed = {
            "counters": to_binary(local_indices, sizes),
            "counts": to_binary(counts[nonzero_indices], sizes),
        }
        yield {"section": np.arange(num_sections), **packed}

    def merge_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(section_size, np.int64)
        for batch in batches:
            np.add.at(
                totals,
                from_binary(batch["counters"], "<u2")[0],
                from_binary(batch["counts"], np.int64)[0],
            )
        levels = np.ceil(4 * np.log2(np.maximum(totals, 1))).astype(np.uint8)
        yield pa.record_batch(
            {"section": [key[0].as_py()], "levels": [levels.tobytes()]}
        )

    partial_counts = map_partitions(
        texts.select("text"),
        count_partition,
        "section long, counters binary, counts binary",
    )
    levels = np.zeros((num_sections, section_size), np.uint8)
    for section, level_bytes in (
        partial_counts.groupBy("section")
        .applyInArrow(merge_counts, "section long, levels binary")
        .collect()
    ):
        levels[section] = np.frombuffer(level_bytes, np.uint8)
    return WordRarity(levels.ravel())
