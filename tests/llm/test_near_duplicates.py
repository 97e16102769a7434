from fractions import Fraction
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from adtally.llm import hyperminhash
from adtally.llm.near_duplicates import (
    DocumentSimilarity,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    min_id,
    brute_force_components,
    tokenize_lowercase,
    make_random_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


def shingles(text):
    words = tokenize_lowercase(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def reference_groups(rows, threshold):
    shingle_sets = [shingles(text) for _, text in rows]
    components = brute_force_components(
        len(rows),
        lambda a, b: 0
        < threshold * len(shingle_sets[a] | shingle_sets[b])
        <= len(shingle_sets[a] & shingle_sets[b]),
    )
    root_ids = [
        min_id(rows[member][0] for member in component) for component in components
    ]
    return [
        (doc_id, len(shingle_set), root_id, doc_id == root_id)
        for (doc_id, _), shingle_set, root_id in zip(
            rows, shingle_sets, root_ids, strict=True
        )
    ]


def compute_jaccard_estimates(texts):
    shingle_sets = hyperminhash.build_shingle_sets(pa.array(texts), 5)
    registers = hyperminhash.sketch(shingle_sets)
    probabilities = hyperminhash.leading_zero_probabilities(shingle_sets.sizes)
    return registers, hyperminhash.estimate_jaccard(
        registers[0], registers[1:], probabilities[0], probabilities[1:]
    )


@pytest.mark.parametrize("words", [12, 100, 3000])
def test_estimates_and_register_match_rate_approximate_exact_jaccard(words):
    rng = Random(words)
    original = make_random_text(rng, words)
    variants = [
        apply_random_edits(rng, original, 1 + i * words // 300) for i in range(30)
    ]
    exact_jaccard = [
        len(shingles(original) & shingles(variant))
        / len(shingles(original) | shingles(variant))
        for variant in variants
    ]
    registers, estimates = compute_jaccard_estimates([original, *variants])
    assert estimates == pytest.approx(exact_jaccard, abs=0.12)
    assert (registers[1:] == registers[0]).mean(axis=1) == pytest.approx(
        exact_jaccard, abs=0.15
    )


def test_collision_correction_reduces_bias_for_unrelated_texts():
    rng = Random(1)
    registers, estimates = compute_jaccard_estimates(
        [make_random_text(rng, 600) for _ in range(3000)]
    )
    uncorrected = ((registers[1:] == registers[0]) & (registers[0] < 1 << 15)).mean()
    assert uncorrected > 1e-4 and abs(estimates.mean()) < uncorrected / 3


def test_short_texts_do_not_collide_on_empty_buckets():
    registers, _ = compute_jaccard_estimates([f"word{i}" for i in range(5000)])
    assert len(np.unique(registers[:, :6], axis=0)) == 5000


@pytest.mark.parametrize(
    ("threshold", "block_bytes"), [("0.85", 1 << 20), ("0.8", 12_000)]
)
def test_groups_match_brute_force_for_any_block_size(spark, threshold, block_bytes):
    rng = Random(threshold)
    dense_cluster_text, sparse_cluster_text, shared_prefix, long_text = (
        make_random_text(rng, num_words) for num_words in (200, 90, 60, 60_000)
    )
    chain = [make_random_text(rng, 100)]
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    numbered_words = [f"n{i}" for i in range(104)]
    texts = [
        *[
            apply_random_edits(rng, dense_cluster_text, rng.choice([1, 1, 1, 3, 4]))
            for _ in range(120)
        ],
        *[
            apply_random_edits(rng, sparse_cluster_text, rng.randint(1, 2))
            for _ in range(80)
        ],
        *[
            f"{shared_prefix} {make_random_text(rng, rng.randrange(5, 40))}"
            for _ in range(40)
        ],
        *[
            " ".join(f"{word}-{prefix_len}" for word in numbered_words[:end])
            for prefix_len in (83, 84, 88, 89)
            for end in (prefix_len, 104)
        ],
        *[*chain, long_text, apply_random_edits(rng, long_text, 500)],
        *[
            *EDGE_CASE_TEXTS * 2,
            "Three SMALL words",
            "three small\nwords",
            "ÉTÉ",
            "été",
        ],
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        (None, dense_cluster_text),
        (None, "no id"),
        (None, None),
        (3, "another text"),
        (4, texts[4]),
    ]
    documents_df = with_conflicting_columns(
        table(spark, rows), "component_id", "sketch"
    )
    actual_df = group_near_duplicates(
        documents_df, DocumentSimilarity(float(threshold), block_bytes=block_bytes)
    )
    assert_rows_equal(actual_df, reference_groups(rows, Fraction(threshold)))


def test_keeps_exactly_one_unmodified_row_per_group(spark):
    text = make_random_text(Random(2), 200)
    expected_rows = [(2, text), (5, None), (6, ""), (None, "without an id")]
    duplicate_rows = [
        (2, text),
        (5, None),
        (9, text),
        (3, text + " more"),
        (None, text.upper()),
        (None, "Without an id"),
    ]
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(table(spark, duplicate_rows + expected_rows))
    )
    assert_rows_equal(deduped_df, with_conflicting_columns(table(spark, expected_rows)))


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(table(spark, [])).collect() == []
