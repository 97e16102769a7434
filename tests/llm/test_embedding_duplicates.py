import math
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from adtally.llm import queries
from adtally.llm.embedding_duplicates import PivotIndex, group_near_vectors
from adtally.llm.tiles import build_self_join_tiles
from adtally.llm.vector_cliques import MAX_SAMPLE_ROWS, find_cliques
from tests.llm.support import (
    min_id,
    brute_force_components,
    load_sample_rows,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_data_dir

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_groups(rows):
    """Compute the expected link counts and groups from all-pairs cosine similarity."""
    adjacency = np.zeros((len(rows), len(rows)), bool)
    valid_vectors = {
        i: v
        for i, (_, v) in enumerate(rows)
        if v and None not in v and any(v) and np.isfinite(v).all()
    }
    for dimension in {len(vector) for vector in valid_vectors.values()}:
        indices = [i for i, vector in valid_vectors.items() if len(vector) == dimension]
        unit_vectors = np.array(
            [
                np.divide(valid_vectors[i], math.hypot(*valid_vectors[i]))
                for i in indices
            ]
        )
        adjacency[np.ix_(indices, indices)] = unit_vectors @ unit_vectors.T >= 0.95
    np.fill_diagonal(adjacency, False)
    components = brute_force_components(
        len(rows), lambda left, right: adjacency[left, right]
    )
    root_ids = [
        min_id(rows[member][0] for member in component) for component in components
    ]
    degrees = adjacency.sum(axis=1).tolist()
    return [
        (row[0], degree, root_id, row[0] == root_id)
        for row, degree, root_id in zip(rows, degrees, root_ids, strict=True)
    ]


def rotate_to_cosine(rng, vectors, cosine):
    """Return random unit vectors with exactly the given cosine similarity to the input vectors."""
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal -= vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )


@pytest.mark.parametrize("block_rows", [512, 20])
def test_links_and_groups_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(block_rows)
    base_vectors = rng.standard_normal((150, 32))
    chain = [base_vectors[:1]]
    for _ in range(12):
        chain.append(rotate_to_cosine(rng, chain[-1], 0.97))
    cluster = rotate_to_cosine(rng, np.repeat(base_vectors[1:2], 100, axis=0), 0.995)
    vectors = np.vstack(
        [
            base_vectors,
            *chain,
            cluster,
            cluster[:5],
            cluster[:5] * 3,
            rotate_to_cosine(rng, base_vectors[2:9], 0.9499),
        ]
    ).tolist()
    edge_cases = [
        None,
        [],
        [0.0] * 32,
        [None] * 32,
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [3.0],
        [-1.0],
    ] * 2
    edge_cases += [
        [1.0, 0.0],
        [1.0, 0.1],
        [1e300, 1e299],
        [1e-310, 0.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        *enumerate(vectors + edge_cases),
        (None, vectors[1]),
        (None, [0.0, 1.0]),
        (None, None),
        (20, vectors[20]),
    ]
    embeddings_df = with_conflicting_columns(
        table(spark, rows, SCHEMA), "n_links", "vector"
    )
    assert_rows_equal(
        group_near_vectors(embeddings_df, PivotIndex(block_rows=block_rows)),
        brute_force_groups(rows),
    )


def test_links_are_exact_for_boundary_vectors_and_between_cliques(spark):
    rng = np.random.default_rng(4)
    centre = rng.standard_normal((1, 16))
    clusters = [
        rotate_to_cosine(rng, np.repeat(seed, 150, axis=0), 0.9999)
        for seed in (centre, rotate_to_cosine(rng, centre, 0.94))
    ]
    boundary = rotate_to_cosine(rng, np.repeat(centre, 4, axis=0), 0.987)
    # A boundary vector and its reflection about the centre have a cosine similarity of 0.948, just below the threshold.
    reflected = 2 * 0.987 * centre / np.linalg.norm(centre) - boundary
    rows = list(
        enumerate(
            np.vstack(
                [
                    *clusters,
                    clusters[0][:9],
                    boundary,
                    reflected,
                    clusters[0][:3] + clusters[1][:3],
                ]
            ).tolist()
        )
    )
    exhaustive_index = PivotIndex(block_rows=40, max_pivot_values=160)
    assert_rows_equal(
        group_near_vectors(table(spark, rows, SCHEMA), exhaustive_index),
        brute_force_groups(rows),
    )


def test_sampling_finds_all_members_of_large_clique(spark):
    rng = np.random.default_rng(5)
    originals = rng.standard_normal((3 * MAX_SAMPLE_ROWS, 16))
    originals[::3] = originals[0]
    vectors = rotate_to_cosine(rng, originals, 0.99)
    nodes_df = table(
        spark,
        [(16, *[row.tobytes()] * 2) for row in vectors],
        "dimension int, digest binary, vector binary",
    )
    cliques = find_cliques(nodes_df, {16: len(vectors)}, threshold=0.95, min_rows=512)
    assert cliques.assign(vectors).tolist() == [1, 0, 0] * MAX_SAMPLE_ROWS


def test_tiles_pair_nodes_of_same_pivot_once_unless_in_same_clique(spark):
    rows = [
        (node, int(node >= 60), 1 if node >= 60 else node % 3) for node in range(90)
    ]
    tiles = defaultdict(list)
    for row in build_self_join_tiles(
        table(spark, rows, "node long, pivot int, clique int"), ["pivot"], 7
    ).collect():
        tiles[row.pivot, row.host_block, row.guest_block].append(row)
    pairs = [
        (left.node, right.node)
        for tile in tiles.values()
        for left, right in combinations(sorted(tile), 2)
        if left.host_block == left.guest_block or left.is_guest != right.is_guest
    ]
    assert sorted(pairs) == [
        (a, b) for a, b in combinations(range(60), 2) if not 0 < a % 3 == b % 3
    ]
    assert {pivot for pivot, _, _ in tiles} == {0}


def test_recall_is_high_for_pairs_at_threshold(spark):
    rng = np.random.default_rng(3)
    originals = rng.standard_normal((2000, 64)) + 0.5
    rows = enumerate(
        np.vstack([originals, rotate_to_cosine(rng, originals, 0.950001)]).tolist()
    )
    actual = group_near_vectors(table(spark, rows, SCHEMA)).collect()
    assert all(
        row.component_id == (row.vec_id % 2000 if row.n_links else row.vec_id)
        for row in actual
    )
    assert 0.98 <= sum(row.n_links for row in actual) / 4000 <= 1


def test_single_precision_vectors_are_compared_in_double_precision(spark):
    rng = np.random.default_rng(6)
    originals = rng.standard_normal((150, 32))
    vectors = (
        np.vstack([originals, rotate_to_cosine(rng, originals, 0.95)])
        .astype(np.float32)
        .tolist()
    )
    rows = list(
        enumerate(
            [
                *vectors,
                [3e38, 3e38],
                [3e38, 2.9e38],
                [1e-45, 1e-45],
                [1.0, None],
                [0.0, -0.0],
                None,
            ]
        )
    )
    expected = brute_force_groups(rows)
    assert 60 < sum(n_links for _, n_links, _, _ in expected) < 240
    embeddings_df = table(spark, rows, "vec_id long, embedding array<float>")
    assert_rows_equal(
        group_near_vectors(embeddings_df, PivotIndex(max_pivot_values=20)), expected
    )


def test_low_dimensional_vectors_use_fewer_pivots():
    assert PivotIndex().pivot_count(3, 10**5) < PivotIndex().pivot_count(64, 10**5) / 4


def test_empty_input_returns_no_groups(spark):
    assert group_near_vectors(table(spark, [], SCHEMA)).collect() == []


def test_query_matches_brute_force(spark):
    rows = [(row["vec_id"], row["embedding"]) for row in load_sample_rows("embeddings")]
    assert_rows_equal(
        queries.near_vector_groups(spark, get_data_dir("sf0.001")),
        brute_force_groups(rows),
    )
