"""Pack tokenized documents into training sequences, splitting only documents that exceed the sequence length.

Placement uses the heuristic of Csirik et al., "On the sum-of-squares algorithm for bin packing" (2006):
keep the number of open sequences per gap size (remaining capacity) small and balanced, so that most pieces
have an exact fit available.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from adtally.llm.ragged import run_ids, concat_ranges, to_binary
from adtally.llm.runtime import (
    Columns,
    map_batches,
    iter_text_slices,
    unique_column_name,
    sanitized_text,
)
from adtally.llm.tokens import SLICE_BYTES, CompiledTokenizer
from adtally.session import materialize, distribute_package

SEQUENCE_TOKENS = 2048
PIECES_PER_POOL = 5000

_NO_GAP = 1 << 40


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces of ``capacity`` tokens plus a remainder.

    Returns ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian uint32 token IDs). Null or empty text yields one piece containing only ``end_id``.
    Rows are processed independently, even if ``doc_id`` is null or duplicated. Other columns are ignored.
    """
    tokenizer = documents.sparkSession.sparkContext.broadcast(
        CompiledTokenizer(tokenizer_path)
    )

    def tokenize_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for row_slice in iter_text_slices(batch["text"], SLICE_BYTES):
            token_ids, token_counts = tokenizer.value.encode(batch["text"][row_slice])
            token_ids = np.insert(token_ids, np.cumsum(token_counts), end_id).astype(
                "<u4"
            )
            piece_counts = token_counts // capacity + 1
            doc_idx = run_ids(piece_counts)
            piece_idx = concat_ranges(0, piece_counts)
            lengths = np.minimum(
                token_counts[doc_idx] + 1 - piece_idx * capacity, capacity
            )
            yield {
                "doc_id": batch["doc_id"][row_slice].take(doc_idx),
                "piece": piece_idx,
                "start": piece_idx * capacity,
                "length": lengths,
                "ids": to_binary(token_ids, lengths),
            }

    text_df = documents.select(
        col("doc_id").cast("long").alias("doc_id"), sanitized_text().alias("text")
    )
    return map_batches(
        text_df,
        tokenize_batch,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pool_size: int = PIECES_PER_POOL
) -> DataFrame:
    """Bin-pack rows by ``length``, adding or overwriting the ``sequence_id`` and ``offset`` columns.

    Rows are hashed on a generated row ID into pools of about ``pool_size``, so skewed values cannot unbalance
    the pools. Each pool is packed in a single task. Pieces in a sequence are contiguous from offset 0.
    Lengths must be between 1 and ``capacity``, inclusive.
    """
    distribute_package(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    row_col = unique_column_name(pieces, "_row")
    pool_col = unique_column_name(pieces, "_pool")
    indexed_df = materialize(pieces.withColumn(row_col, monotonically_increasing_id()))
    num_pools = max(1, math.ceil(indexed_df.count() / pool_size))

    def pack_pool(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [("length", "descending"), (row_col, "ascending")]
        ).drop_columns([row_col, pool_col])
        sequence_ids, offsets = place_by_sum_of_squares(
            table["length"].to_pylist(), capacity
        )
        sequence_ids = sequence_ids * num_pools + key[0].as_py()
        return table.append_column("sequence_id", [sequence_ids]).append_column(
            "offset", [offsets]
        )

    template_df = pieces.withColumns(
        dict.fromkeys(["sequence_id", "offset"], lit(None).cast("long"))
    )
    pooled_df = indexed_df.withColumn(pool_col, pmod(xxhash64(row_col), lit(num_pools)))
    return pooled_df.groupBy(pool_col).applyInArrow(pack_pool, template_df.schema)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def place_by_sum_of_squares(
    lengths: list[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's sequence ID and offset, greedily minimizing the sum of squared gap counts.

    Ties go to the smallest gap, and full sequences are not counted. A new sequence is opened only when no gap
    fits: with pieces sorted longest first, a sequence opened just to balance the counts would never be filled.
    """
    gap_counts = np.zeros(capacity + 1, np.int64)
    # Change in the sum of squares when a sequence is removed from, or added to, the count for each gap size.
    remove_cost = np.full(capacity + 1, _NO_GAP)
    add_cost = np.ones(capacity + 1, np.int64)
    remove_cost[capacity], add_cost[0] = _NO_GAP // 2, 0
    sequences_by_gap = defaultdict(list)
    num_sequences = 0
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    for piece_idx, length in enumerate(lengths):
        if length is None or not 0 < length <= capacity:
            raise ValueError(
                f"A piece of length {length} does not fit sequences of {capacity}"
            )
        remaining_gap = int(
            np.argmin(remove_cost[length:] + add_cost[: capacity + 1 - length])
        )
        gap = remaining_gap + length
        if gap == capacity:
            sequence_id = num_sequences
            num_sequences = num_sequences + 1
        else:
            sequence_id = sequences_by_gap[gap].pop()
        sequences_by_gap[remaining_gap].append(sequence_id)
        sequence_ids[piece_idx], offsets[piece_idx] = sequence_id, capacity - gap
        for gap_size, delta in ((gap, -1), (remaining_gap, 1)):
            if 0 < gap_size < capacity:
                gap_counts[gap_size] = count = int(gap_counts[gap_size]) + delta
                remove_cost[gap_size], add_cost[gap_size] = (
                    1 - 2 * count if count else _NO_GAP
                ), 2 * count + 1
    return sequence_ids, offsets
