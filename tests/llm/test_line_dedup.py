from fractions import Fraction
from random import Random

import pytest

from adtally.llm import queries
from adtally.llm.line_dedup import (
    LineSimilarity,
    deduplicate_lines,
    drop_duplicate_lines,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    tokenize_lowercase,
    make_random_text,
    load_sample_rows,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_data_dir

COLUMNS = ["doc_id", "text", "n_lines", "n_removed", "removed_lines"]


def reference_dedup(rows, threshold=Fraction(4, 5)):
    """Deduplicate lines by brute force, comparing each line's Jaccard similarity to every earlier line."""
    seen_sets, results, (numerator, denominator) = [], {}, threshold.as_integer_ratio()
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        lines, removed_lines = (text or "").split("\n"), []
        word_sets = {
            line_number: words
            for line_number, line in enumerate(lines)
            if (words := set(tokenize_lowercase(line)))
        }
        for line_number, words in word_sets.items():
            if any(
                (numerator + denominator) * len(words & other)
                >= numerator * (len(words) + len(other))
                for other in seen_sets
            ):
                removed_lines.append(line_number)
            seen_sets.append(words)
        deduped_text = "\n".join(
            line
            for line_number, line in enumerate(lines)
            if line_number not in removed_lines
        )
        results[doc_id, text] = (
            doc_id,
            deduped_text,
            len(word_sets),
            len(removed_lines),
            removed_lines,
        )
    return [results[row] for row in rows]


@pytest.mark.parametrize(
    ("threshold", "block_postings"), [("0.8", 4096), ("0.8", 16), ("0.55", 64)]
)
def test_similarity_join_matches_brute_force_for_any_block_size(
    spark, threshold, block_postings
):
    rng = Random(block_postings)
    common_line = make_random_text(rng, 40)
    borderline_line = make_random_text(rng, 16)
    long_line = make_random_text(rng, 30_000)
    lines = [
        *[make_random_text(rng, rng.randint(1, 14), vocabulary=25) for _ in range(500)],
        *[apply_random_edits(rng, common_line, rng.randint(0, 4)) for _ in range(250)],
        *[
            apply_random_edits(rng, borderline_line, rng.randint(1, 2))
            for _ in range(150)
        ],
        # These lines have too many words for the parity-bit filter to distinguish, so every candidate must be verified.
        *[make_random_text(rng, 900, vocabulary=700) for _ in range(60)],
        *[
            long_line,
            apply_random_edits(rng, long_line, 900),
            "",
            " ",
            "",
            "ÉTÉ",
            "été",
        ],
    ]
    rng.shuffle(lines)
    texts = [
        "\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)
    ] + EDGE_CASE_TEXTS * 2
    rows = [
        *zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True),
        (None, f"{common_line}\nits own"),
    ]
    rows += rows[:3]
    similarity = LineSimilarity(
        float(threshold), 14, block_postings, shard_postings=3000
    )
    actual_df = deduplicate_lines(
        with_conflicting_columns(table(spark, rows), "n_removed"), similarity
    )
    assert_rows_equal(
        actual_df.select(*COLUMNS), reference_dedup(rows, Fraction(threshold))
    )


def test_removed_lines_still_match_later_lines_and_emptied_documents_are_dropped(spark):
    rows = [
        (1, "a b c d"),
        (2, "A b c d e\n\nown"),
        (3, "a b c d e f\n"),
        (4, "a b c x"),
        (5, None),
        (5, "same id"),
    ]
    deduped_df = drop_duplicate_lines(
        with_conflicting_columns(table(spark, rows), "n_removed")
    )
    expected = [(1, "a b c d"), (2, "\nown"), (4, "a b c x"), (5, ""), (5, "same id")]
    assert_rows_equal(
        deduped_df, with_conflicting_columns(table(spark, expected), "n_removed")
    )


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(table(spark, [])).collect() == []


def test_query_matches_brute_force(spark):
    rows = [(row["doc_id"], row["text"]) for row in load_sample_rows("documents")]
    assert_rows_equal(
        queries.deduplicated_lines(spark, get_data_dir("sf0.001")),
        reference_dedup(rows),
    )
