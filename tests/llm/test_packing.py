import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adtally.llm import queries
from adtally.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    place_by_sum_of_squares,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    load_sample_rows,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_data_dir


def reference_pieces(library_ids, rows, capacity=2048):
    for (doc_id, _), ids in zip(
        rows, library_ids([text for _, text in rows]), strict=True
    ):
        ids = np.array([*ids, 0], "<u4")
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece_index, start, len(ids[start : start + capacity]), ids[
                start : start + capacity
            ].tobytes()


def sequence_lengths(packed_rows, capacity=2048):
    """Return the length of each sequence, asserting that its pieces are contiguous and fit within ``capacity``."""
    lengths = defaultdict(int)
    for piece in sorted(packed_rows, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= capacity
    return lengths


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_placement_minimizes_sum_of_squares(lengths):
    gaps = []
    for length, sequence_id, offset in zip(
        lengths, *place_by_sum_of_squares(lengths, 12), strict=True
    ):
        costs = {}
        for i, gap in enumerate([*gaps, 12]):
            if gap >= length:
                gap_counts = Counter([*gaps[:i], gap - length, *gaps[i + 1 :]])
                costs[i] = (
                    gap == 12,
                    sum(count**2 for size, count in gap_counts.items() if size),
                    gap,
                )
        assert (
            costs[sequence_id] == min(costs.values())
            and offset == 12 - costs[sequence_id][2]
        )
        gaps[sequence_id : sequence_id + 1] = [12 - offset - length]


@pytest.mark.parametrize("length", [None, 0, 13])
def test_invalid_piece_length_raises(length):
    with pytest.raises(ValueError, match="does not fit"):
        place_by_sum_of_squares([length], 12)


def test_edge_case_rows_round_trip_through_assembled_sequences(spark, library_ids):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "a " * 15, "a " * 16, "very long text, " * 5000]),
        *[(None, "twice"), (1, "b")] * 2,
    ]
    pieces_df = tokenize_and_split(
        with_conflicting_columns(table(spark, rows), "ids", "length"), capacity=16
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df, "sequence_id", "offset"),
        capacity=16,
        pool_size=300,
    )
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    packed_rows = packed_df.collect()

    assert sequence_lengths(packed_rows, 16) == {
        sequence_id: len(ids) // 4 for sequence_id, ids in sequences.items()
    }
    restored = [
        (
            *row[:4],
            bytes(sequences[row.sequence_id][4 * row.offset :][: 4 * row.length]),
        )
        for row in packed_rows
    ]
    assert_rows_equal(restored, reference_pieces(library_ids, rows, 16))
    assert pack_pieces(tokenize_and_split(table(spark, []))).collect() == []


def test_duplicate_rows_are_distributed_across_pools(spark):
    packed_rows = pack_pieces(
        spark.range(4000).selectExpr("7L AS doc_id", "1024L AS length"), pool_size=500
    ).collect()
    assert max(Counter(piece.sequence_id % 8 for piece in packed_rows).values()) < 600
    assert len(sequence_lengths(packed_rows)) <= 2004


def test_query_packs_into_near_optimal_number_of_sequences(spark, library_ids):
    packed_rows = queries.packed_pieces(spark, get_data_dir("sf0.01")).collect()
    expected_pieces = reference_pieces(
        library_ids,
        [
            (row["doc_id"], row["text"])
            for row in load_sample_rows("documents", "sf0.01")
        ],
    )
    assert_rows_equal(
        [row[:5] for row in packed_rows],
        [(*piece, zlib.crc32(ids)) for *piece, ids in expected_pieces],
    )
    lengths = sequence_lengths(packed_rows)
    assert len(lengths) <= math.ceil(sum(lengths.values()) / 2048) + 1
