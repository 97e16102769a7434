import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from adtally.llm import queries
from adtally.llm.mixing import (
    MixSettings,
    assign_cyclic_weights,
    draw_hypergeometric,
    mix_sources,
    permute,
    word_count,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_random_text,
    load_sample_rows,
    table,
    with_conflicting_columns,
    tokenize,
)
from tests.support import assert_rows_equal, get_data_dir, get_query_plan

DOCS_SCHEMA = "doc_id long, text string, source string"


def reference_targets(source_sizes):
    """Allocate per-source targets by weight, capping them and redistributing the excess until none exceeds its cap."""
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        words_per_weight = (
            sum(source_sizes.values()) - sum(capped_targets.values())
        ) / sum(weights.values())
        if not (
            over_cap := [
                source
                for source, weight in weights.items()
                if weight * words_per_weight > 3 * source_sizes[source]
            ]
        ):
            return capped_targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped_targets[source] = 3.0 * source_sizes[source]
            del weights[source]


def assert_meets_targets(ledger, rows):
    source_by_id = {doc_id: source for doc_id, _, source in rows}
    source_sizes = Counter()
    max_doc_sizes = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(tokenize(text))
        max_doc_sizes[source] = max(max_doc_sizes[source], len(tokenize(text)))
    targets = reference_targets(source_sizes)
    assert_rows_equal(
        [row[:4] for row in ledger],
        [(i, len(tokenize(text)), source_sizes[s], targets[s]) for i, text, s in rows],
    )
    for source, target in targets.items():
        source_rows = [row for row in ledger if source_by_id[row.doc_id] == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max_doc_sizes[source] / 2
        )
        copy_counts = [row.taken / row.size for row in source_rows if row.size] or [0]
        assert max(copy_counts) <= min(min(copy_counts) + 1, 3)


def test_hypergeometric_draws_have_expected_sum_mean_and_variance():
    rng = np.random.default_rng(1)
    counts = np.array([50, 30, 20, 0])
    draws = np.array([draw_hypergeometric(counts, 40, rng) for _ in range(4000)])
    proportions = counts / 100
    assert (draws.sum(axis=1) == 40).all() and (draws <= counts).all()
    assert draws.mean(axis=0) == pytest.approx(40 * proportions, rel=0.02)
    assert draws.var(axis=0) == pytest.approx(
        40 * proportions * (1 - proportions) * 60 / 99, rel=0.1
    )
    assert draw_hypergeometric(np.array([10**13, 10**12]), 10**12, rng).sum() == 10**12


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permute_returns_different_permutations_per_key(size):
    indices = np.arange(size)
    sizes = np.full(size, size)
    first, second = (
        permute(indices, sizes, np.full(size, key, np.uint64)).tolist()
        for key in (1, 2)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 16 or first != second != sorted(second)


def test_mix_of_edge_case_rows_meets_targets_and_is_deterministic(spark):
    rng = Random(2)
    source_names = ["hot"] * 12 + ["Z", "a", "", None, "\uff5e", "\U0001f600"]
    rows = [
        (i, make_random_text(rng, rng.randrange(60)), rng.choice(source_names))
        for i in range(600)
    ]
    rows += [(1000 + i, text, "tiny") for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (-1, None, "wordless"),
        (-2, "long " * 30_000, "hot"),
        *[(None, "no id", "a"), (-3, "a copy", "Z")] * 5,
    ]

    def build_mix(df):
        return mix_sources(
            df,
            assign_cyclic_weights(df),
            word_count(spark),
            MixSettings(block_words=50),
        )

    documents_df = with_conflicting_columns(
        table(spark, rows, DOCS_SCHEMA), "shard", "taken", "content", "odd. name"
    )
    mix = build_mix(documents_df)
    ledger = mix.ledger().collect()
    assert_meets_targets(ledger, rows)
    assert_rows_equal(
        build_mix(table(spark, reversed(rows), DOCS_SCHEMA).repartition(3)).ledger(),
        ledger,
    )
    sampled_df = mix.documents()
    assert sampled_df.columns == documents_df.columns
    assert Counter(row.doc_id for row in sampled_df.collect()) == Counter(
        row.doc_id for row in ledger for _ in row.shards
    )


def test_shards_have_equal_block_counts_and_are_shuffled(spark):
    documents_df = spark.range(9000).selectExpr(
        "id AS doc_id", "string(id % 3) AS source"
    )
    weights_df = table(
        spark, [("0", 3.0), ("1", 1.0), ("absent", 5.0)], "source string, weight double"
    )
    settings = MixSettings(volume=2 / 3, block_words=1, shard_blocks=60, min_shards=1)
    shards = defaultdict(list)
    for row in (
        mix_sources(documents_df, weights_df, lit(1), settings).shards().collect()
    ):
        assert row.position == len(shards[row.shard])
        shards[row.shard].append(row.document.source)

    assert {
        shard_id: len(sources) for shard_id, sources in shards.items()
    } == dict.fromkeys(range(100), 60)
    assert Counter(source for sources in shards.values() for source in sources) == {
        "0": 4500,
        "1": 1500,
    }
    assert np.var([sources.count("1") for sources in shards.values()]) == pytest.approx(
        60 * 3 / 16, rel=0.4
    )
    assert all(sources != sorted(sources) for sources in shards.values())


def test_blocks_are_not_broadcast_and_final_sample_fills_remaining_target(spark):
    documents_df = spark.range(2000).selectExpr("id AS doc_id", "'only' AS source")
    mix = mix_sources(
        documents_df,
        assign_cyclic_weights(documents_df),
        col("doc_id"),
        MixSettings(volume=0.1),
    )
    assert re.search(r"SortMergeJoin.*\nLeft keys.*block", get_query_plan(mix.draws))
    assert mix.ledger().agg(F.sum("taken")).first()[0] == pytest.approx(199_900, abs=1)


def test_empty_input_returns_empty_mix(spark):
    documents_df = table(spark, [], DOCS_SCHEMA)
    assert (
        mix_sources(
            documents_df, assign_cyclic_weights(documents_df), word_count(spark)
        )
        .ledger()
        .collect()
        == []
    )


def test_query_meets_targets(spark):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in load_sample_rows("documents")
    ]
    assert_meets_targets(
        queries.source_mix(spark, get_data_dir("sf0.001")).collect(), rows
    )
