"""Count and encode tokens using a BPE tokenizer compiled into a finite-state transducer."""

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from adtally.llm.ragged import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    run_sums,
    run_start_mask,
)
from adtally.llm.runtime import (
    Columns,
    make_text_udf,
    sanitized_text,
    with_struct_fields,
)
from adtally.llm.transducer import WORD_END_OFFSET, Transducer, Vocabulary
from adtally.llm.words import TokenizedTexts, split_words

DEFAULT_TOKENIZER = "word_bpe_49k.json"
SLICE_BYTES = 6 << 20

# Pre-tokenization rules that the supported tokenizers use to split text into pieces before applying BPE merges.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
PIECE_PATTERN = "|".join([*CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"])

_UNKNOWN, _SPACE, _LETTER, _NUMBER, _OTHER = range(5)
_NEEDS_NORMALIZATION_PATTERN = r"[^\x00-\x7f\xdf-\xff]"


def count_tokens(
    documents: DataFrame, tokenizer_path: str | None = None, limit: int = 2048
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit``, replacing any existing columns with those names.

    Counts match the ``tokenizers`` library with ``add_special_tokens=False``; a special token appearing in the text
    counts as one token. Texts are not truncated, and null text is treated as empty. Rows are processed independently,
    so ids may be null or duplicated and no shuffle is needed. The broadcast size is proportional to the vocabulary.
    """
    spark = documents.sparkSession
    tokenizer = spark.sparkContext.broadcast(CompiledTokenizer(tokenizer_path))

    def count_batch(texts: pa.Array) -> Columns:
        counts = tokenizer.value.count(texts)
        return {
            "n_bytes": pc.binary_length(texts).to_numpy(),
            "n_tokens": counts,
            "over_limit": counts > limit,
        }

    count_udf = make_text_udf(
        spark,
        count_batch,
        "n_bytes long, n_tokens long, over_limit boolean",
        SLICE_BYTES,
    )
    return with_struct_fields(documents, count_udf(sanitized_text()))


class CompiledTokenizer:
    """A lowercasing BPE tokenizer with an end-of-word suffix, loaded from JSON (by default from ``TOKENIZER_DIR``).

    Whitespace resets the transducer, so each distinct word in a batch is processed only once. The ``tokenizers``
    library is used only for Unicode normalization and character classification.
    """

    def __init__(self, path: str | None = None):
        config_json = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        ).read_text(encoding="utf-8")
        config = json.loads(config_json)
        _validate_tokenizer_config(config)
        self._vocabulary = _read_vocabulary(config["model"])
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        hf_tokenizer = Tokenizer.from_str(config_json)
        self._normalizer = hf_tokenizer.normalizer
        self._splitter = hf_tokenizer.pre_tokenizer

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        words, special_ids = self._split(texts)
        symbols, lengths = self._symbols(words.vocabulary, special_ids)
        emitted, _ = self._transducer.transduce(symbols)
        return run_sums(
            _count_tokens_per_word(emitted, lengths)[words.codes], words.counts
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        words, special_ids = self._split(texts)
        symbols, lengths = self._symbols(words.vocabulary, special_ids)
        emitted, last_tokens = self._transducer.transduce(symbols)
        is_token_end = np.zeros(len(symbols), bool)
        ends = np.flatnonzero(symbols >= WORD_END_OFFSET)
        while len(ends):
            is_token_end[ends] = True
            ends = ends - self._vocabulary.lengths[last_tokens[ends]]
            ends = ends[symbols[ends] < WORD_END_OFFSET]
        ids = last_tokens[is_token_end]
        counts = _count_tokens_per_word(emitted, lengths)
        starts = lengths_to_offsets(counts)[:-1]
        ids[starts[special_ids >= 0]] = special_ids[special_ids >= 0]
        counts = counts[words.codes]
        return ids[concat_ranges(starts[words.codes], counts)], run_sums(
            counts, words.counts
        )

    def _split(self, texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
        """Split texts into words, isolating special tokens. Also return each distinct word's special token id, or -1."""
        content = from_binary(texts, np.uint8)[0].tobytes()
        for special_token in self._specials:
            if special_token.encode() in content:
                texts = pc.replace_substring(texts, special_token, f" {special_token} ")
        words = split_words(texts)
        special_idx = pc.index_in(
            words.vocabulary, pa.array(list(self._specials), words.vocabulary.type)
        )
        return (
            words,
            np.array([*self._specials.values(), -1])[
                special_idx.fill_null(-1).to_numpy()
            ],
        )

    def _symbols(
        self, words: pa.Array, special_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated transducer input symbols for all words and the symbol count of each word."""
        # Replace each special token with a one-letter placeholder, which also encodes to exactly one token.
        words = pc.ascii_lower(pc.if_else(special_ids >= 0, "a", words))
        needs_normalization = pc.match_substring_regex(
            words, _NEEDS_NORMALIZATION_PATTERN
        )
        normalized = [
            self._normalizer.normalize_str(word)
            for word in words.filter(needs_normalization).to_pylist()
        ]
        content, lengths = from_binary(
            pc.replace_with_mask(
                words, needs_normalization, pa.array(normalized, words.type)
            ),
            np.uint8,
        )

        is_char_start = content & 0xC0 != 0x80
        code_points = np.frombuffer(
            content.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        classes = self._classify(code_points)[
            np.cumsum(is_char_start, dtype=np.int32) - 1
        ]
        is_piece_start = _find_piece_starts(
            content, classes, is_char_start, lengths_to_offsets(lengths)
        )
        symbols = content + is_piece_start[1:] * np.int16(WORD_END_OFFSET)
        is_non_space = classes != _SPACE
        return symbols[is_non_space], run_sums(is_non_space, lengths)

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        for code_point in np.unique(
            code_points[self._classes[code_points] == _UNKNOWN]
        ).tolist():
            num_pieces = len(
                self._splitter.pre_tokenize_str(f"a{chr(code_point) * 2}a")
            )
            self._classes[code_point] = {1: _LETTER, 2: _SPACE, 3: _OTHER, 4: _NUMBER}[
                num_pieces
            ]
        return self._classes[code_points]

    @cached_property
    def _classes(self) -> np.ndarray:
        return np.full(0x110000, _UNKNOWN, np.int8)

    @cached_property
    def _transducer(self) -> Transducer:
        return Transducer(self._vocabulary)


def _find_piece_starts(
    content: np.ndarray,
    classes: np.ndarray,
    is_char_start: np.ndarray,
    word_offsets: np.ndarray,
) -> np.ndarray:
    """Return a mask of the bytes that start a ``PIECE_PATTERN`` match, with a trailing True for the end of input."""
    is_word_start = np.zeros(len(content) + 1, bool)
    is_word_start[word_offsets] = True
    is_piece_start = is_word_start | np.append(
        run_start_mask(classes) | (is_char_start & (classes == _NUMBER)), True
    )
    apostrophes = np.flatnonzero(is_piece_start[:-1] & (content == ord("'")))
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            matches = matches[~is_word_start[matches + offset]]
            matches = matches[content[matches + offset] == ord(letter)]
        is_piece_start[matches + 1] = False
        is_piece_start[matches + len(contraction)] = True
    return is_piece_start


def _count_tokens_per_word(emitted: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, emitted)[lengths_to_offsets(lengths)])


def _read_vocabulary(model: dict) -> Vocabulary:
    # Byte-level BPE maps visible bytes to their Latin-1 character and the rest to consecutive code points from U+0100.
    fallback_chars = map(chr, range(256, 512))
    byte_chars = [
        chr(byte) if chr(byte).isprintable() and byte != 0x20 else next(fallback_chars)
        for byte in range(256)
    ]
    token_to_id = model["vocab"]
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    return Vocabulary(
        [
            token_to_id[char + suffix]
            for suffix in ("", model["end_of_word_suffix"])
            for char in byte_chars
        ],
        [
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
            for left, right in merges
        ],
    )


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    normalizers = [
        step["type"] for step in (config["normalizer"] or {}).get("normalizers", [])
    ]
    patterns = [
        step.get("pattern")
        for step in (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    ]
    if (
        not model.get("end_of_word_suffix")
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        or normalizers != ["NFC", "Replace", "Lowercase"]
        or patterns != [{"Regex": PIECE_PATTERN}, None]
        or any(
            token["normalized"] or token["single_word"]
            for token in config["added_tokens"]
        )
    ):
        raise ValueError(
            "Only lower-casing byte-pair tokenizers with word ends can be compiled"
        )
