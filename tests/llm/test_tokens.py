import os
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from adtally.llm import queries, transducer
from adtally.llm.tokens import CompiledTokenizer, count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    load_sample_rows,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_data_dir, get_query_plan

FRAGMENTS = [
    *[
        "'",
        "'s",
        "'LL",
        "re",
        "ve",
        "t",
        "the",
        "ing",
        "a",
        "aa",
        "!",
        "...",
        "7",
        "½",
        " ",
        "\n",
        "\xa0",
        "</w>",
    ],
    *[
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|",
        "É",
        "e\u0301",
        "\u0338",
        "İ",
        "Σ",
        "\U0001f602",
    ],
]


@pytest.fixture(scope="module")
def compiled():
    return CompiledTokenizer()


def assert_same_ids(tokenizer, library_ids, texts):
    expected = library_ids(texts)
    ids, counts = tokenizer.encode(pa.array(texts))
    assert (
        counts.tolist()
        == tokenizer.count(pa.array(texts)).tolist()
        == [len(token_ids) for token_ids in expected]
    )
    assert ids.tolist() == [
        token_id for token_ids in expected for token_id in token_ids
    ]


def test_random_edge_case_fragments_match_library(compiled, library_ids):
    rng = Random(2)
    assert_same_ids(
        compiled,
        library_ids,
        ["".join(rng.choices(FRAGMENTS, k=k % 30)) for k in range(3000)],
    )


def test_code_points_across_unicode_range_match_library(compiled, library_ids):
    code_points = [
        *range(0x3400),
        *range(0x3400, 0xD800, 37),
        *range(0xE000, 0x20000, 7),
    ]
    code_points += range(0x20000, 0x110000, 997)
    assert_same_ids(
        compiled,
        library_ids,
        [f"a{chr(code_point)}1 {chr(code_point)}!" for code_point in code_points],
    )


def test_long_pieces_with_cross_chunk_dependencies_match_library(compiled, library_ids):
    letters = "".join(Random(3).choices("abcdefghijklmnopqrstuvwxyzé", k=20_000))
    periodic_texts = [
        prefix + unit * 1500
        for unit in ("a", "!", "ha", "-", ".", "\U0001f602")
        for prefix in ("", "x", "?")
    ]
    assert_same_ids(compiled, library_ids, [letters, *periodic_texts])


def test_transducer_is_correct_under_frequent_table_eviction(monkeypatch, library_ids):
    for name, value in {
        "MAX_STATES": 50,
        "TABLE_BITS": 6,
        "PORTION_SYMBOLS": 4 * transducer.CHUNK_SYMBOLS,
    }.items():
        monkeypatch.setattr(transducer, name, value)
    assert_same_ids(
        CompiledTokenizer(),
        library_ids,
        ["".join(Random(4).choices("etaoinshr", k=1500)), "a" * 999],
    )


def test_prefix_scan_matches_sequential_composition():
    targets, counts = np.random.default_rng(5).integers(4, size=(2, 37, 4))
    composed_targets, composed_counts = transducer.compose_prefixes(targets, counts)
    states, totals = np.arange(4), np.zeros(4, int)
    for chunk in range(37):
        states, totals = targets[chunk, states], totals + counts[chunk, states]
        assert (composed_targets[chunk] == states).all() and (
            composed_counts[chunk] == totals
        ).all()


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        CompiledTokenizer(str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


def expected_counts(library_ids, rows):
    counts = map(len, library_ids([text for _, text in rows]))
    return [
        (doc_id, len((text or "").encode()), n, n > 2048)
        for (doc_id, text), n in zip(rows, counts, strict=True)
    ]


def test_count_tokens_handles_edge_cases_and_token_limit(spark, library_ids):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, "a " * 2048, "a " * 2049, "very long text, " * 60_000]
        ),
        *[(None, "twice")] * 2,
    ]
    counts_df = count_tokens(with_conflicting_columns(table(spark, rows), "n_tokens"))
    assert_rows_equal(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit"),
        expected_counts(library_ids, rows),
    )
    assert count_tokens(table(spark, [])).collect() == []


def test_query_matches_library_without_shuffle(spark, library_ids):
    result = queries.token_counts(spark, get_data_dir("sf0.001"))
    rows = [(row["doc_id"], row["text"]) for row in load_sample_rows("documents")]
    assert_rows_equal(result, expected_counts(library_ids, rows))
    assert "Exchange" not in get_query_plan(result)
