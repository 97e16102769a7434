from collections import Counter
from itertools import count
from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from adtally.llm import queries
from adtally.llm.quality import assess_quality, drop_low_quality
from adtally.llm.suffix_array import find_maximal_repeats, build_suffix_array
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_random_text,
    load_sample_rows,
    table,
    with_conflicting_columns,
    tokenize,
)
from tests.support import assert_rows_equal, get_data_dir, get_query_plan

SIGNAL_COLUMNS = "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept covered_fraction longest_repeat"


def repeated_positions(words, n):
    ngrams = [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(n)
    }


def reference_signals(text):
    words = tokenize(text)
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    word_chars = sum(map(len, words))
    n_repeat_words = len(repeated_positions(words, 3))
    covered_fraction = sum(len(words[i]) for i in repeated_positions(words, 5)) / max(
        word_chars, 1
    )
    longest_repeat = next(
        length for length in count() if not repeated_positions(words, length + 1)
    )
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    kept = not base_failed and covered_fraction <= 0.4 and longest_repeat <= 100
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
        kept,
        covered_fraction,
        longest_repeat,
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=40), min_size=1, max_size=4),
    st.integers(1, 6),
)
def test_maximal_repeats_cover_exactly_the_repeated_ngrams(texts, length):
    codes = np.array([code for text in texts for code in text], np.int64)
    covered = find_maximal_repeats(
        codes, np.array([len(text) for text in texts])
    ).cover(length)
    assert covered.tolist() == [
        i in repeated_positions(text, length)
        for text in texts
        for i in range(len(text))
    ]
    with_sentinel = [*texts[0], -1]
    assert build_suffix_array(np.array(with_sentinel)).tolist() == sorted(
        range(len(with_sentinel)), key=lambda start: with_sentinel[start:]
    )


def test_quality_rule_threshold_boundaries(spark):
    def make_text_with_repeat(passage_length, total_words):
        passage = [f"p{i}" for i in range(passage_length)]
        return " ".join(
            [
                *passage,
                *(f"f{i}" for i in range(total_words - 2 * passage_length)),
                *passage,
            ]
        )

    cases = {
        (0, 49): (True, False),
        (0, 50): (False, True),
        (26, 100): (True, False),
        (25, 100): (False, False),
    }
    cases |= {
        (18, 100): (False, True),
        (100, 2000): (False, True),
        (101, 2000): (False, False),
    }
    documents = table(
        spark, enumerate(make_text_with_repeat(*lengths) for lengths in cases)
    )
    actual = assess_quality(documents).select("doc_id", "base_failed", "kept")
    assert_rows_equal(
        actual, [(doc_id, *flags) for doc_id, flags in enumerate(cases.values())]
    )


def test_edge_case_rows_match_reference_signals(spark):
    clean_text = make_random_text(Random(1), 80)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "a b\n \n \na b\na b \na b"]),
        (None, clean_text),
        (7, clean_text),
        (7, clean_text),
    ]
    documents = with_conflicting_columns(table(spark, rows), "n_words")
    assert_rows_equal(
        assess_quality(documents).select("doc_id", *SIGNAL_COLUMNS.split()),
        [(i, *reference_signals(t)) for i, t in rows],
    )
    assert_rows_equal(
        drop_low_quality(documents), documents.filter(documents.text == clean_text)
    )


def test_long_text_of_one_repeated_word_is_not_truncated(spark):
    row = assess_quality(table(spark, [(1, "again " * 400_000)])).first()
    assert (row.n_words, row.n_repeat_words, row.longest_repeat) == (
        400_000,
        400_000,
        399_999,
    )


def test_handles_invalid_utf8_and_empty_input(spark):
    assert (
        assess_quality(spark.sql("SELECT CAST(X'61FF2062' AS STRING) AS text"))
        .drop("text")
        .first()
        .word_chars
        == 3
    )
    assert assess_quality(table(spark, [])).collect() == []


def test_query_matches_reference_signals_in_single_pass(spark):
    result = queries.quality_verdicts(spark, get_data_dir("sf0.001"))
    expected = [
        (row["doc_id"], *reference_signals(row["text"]))
        for row in load_sample_rows("documents")
    ]
    assert_rows_equal(result, expected)
    assert (
        "Exchange" not in get_query_plan(result)
        and get_query_plan(result.filter("kept")).count(") ArrowEvalPython") == 1
    )
