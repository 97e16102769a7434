"""Quality filters that reject short or repetitive documents."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from adtally.llm.ragged import (
    from_binary,
    run_ids,
    reduce_runs,
    run_sums,
    run_start_mask,
)
from adtally.llm.runtime import (
    Columns,
    make_text_udf,
    sanitized_text,
    with_struct_fields,
)
from adtally.llm.suffix_array import find_maximal_repeats
from adtally.llm.words import has_words, split_lines, split_words

# Characters that indicate residual markup or decorative formatting.
SYMBOLS = b"#*$%&|<>"

_SYMBOL_MASK = np.isin(np.arange(256), list(SYMBOLS))
_SIGNALS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, covered_fraction double, longest_repeat long
"""


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the base rules (first three fields) and for repeated passages. Lengths are in words."""

    min_words: int = 50
    window_words: int = 3
    max_window_percent: int = 50
    passage_words: int = 5
    max_covered_fraction: float = 0.4
    max_longest_repeat: int = 100


def assess_quality(
    documents: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Add quality signals and pass/fail flags without a shuffle, overwriting columns with the same names.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``;
    - ``n_dup_lines``: number of lines that contain a word and duplicate an earlier line of the document;
    - ``n_repeat_words``: number of words covered by a repeated n-gram of ``window_words`` words;
    - ``base_failed``: the document has too few words, or too many of them are in repeated n-grams;
    - ``covered_fraction``: fraction of ``word_chars`` in repeated passages of at least ``passage_words`` words;
    - ``longest_repeat``: length in words of the longest repeated passage;
    - ``kept``: the base rules pass, and ``covered_fraction`` and ``longest_repeat`` are within their limits.

    The first occurrence of a repeated passage also counts as a repeat. Text is never truncated. Null text is
    treated as empty, so its signals are all zero and it fails. Rows are evaluated independently, so IDs may be
    null or duplicated.
    """
    return with_struct_fields(documents, _build_signals_column(documents, limits))


def drop_low_quality(
    documents: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with their columns unchanged."""
    return documents.filter(_build_signals_column(documents, limits)["kept"])


def _build_signals_column(documents: DataFrame, limits: QualityThresholds) -> Column:
    return make_text_udf(
        documents.sparkSession, partial(_compute_signals, limits), _SIGNALS_SCHEMA
    )(sanitized_text())


def _compute_signals(limits: QualityThresholds, texts: pa.Array) -> Columns:
    words = split_words(texts)
    repeats = find_maximal_repeats(words.codes, words.counts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    text_bytes, byte_counts = from_binary(texts, np.uint8)

    word_chars = run_sums(word_lengths, words.counts)
    repeat_words = run_sums(repeats.cover(limits.window_words), words.counts)
    coverage = run_sums(
        word_lengths * repeats.cover(limits.passage_words), words.counts
    ) / np.maximum(word_chars, 1)
    max_repeat = reduce_runs(np.maximum, repeats.lengths, words.counts)
    base_failed = (words.counts < limits.min_words) | (
        100 * repeat_words > limits.max_window_percent * words.counts
    )
    return {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": run_sums(_SYMBOL_MASK.take(text_bytes), byte_counts),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed
        & (coverage <= limits.max_covered_fraction)
        & (max_repeat <= limits.max_longest_repeat),
        "covered_fraction": coverage,
        "longest_repeat": max_repeat,
    }


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines, line_counts = split_lines(texts)
    keys = np.sort(
        (run_ids(line_counts) << 32 | lines.dictionary_encode().indices.to_numpy())[
            has_words(lines)
        ]
    )
    return np.bincount(keys[~run_start_mask(keys)] >> 32, minlength=len(texts))
