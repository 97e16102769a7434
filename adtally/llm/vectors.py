"""Serialize embeddings to bytes at their source precision, and decode them to float64 unit vectors within tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from adtally.llm.ragged import from_binary, run_sums, to_binary
from adtally.llm.runtime import Columns, map_batches


def pack_vectors(embeddings: DataFrame) -> DataFrame:
    """Serialize rows to ``vec_id``, ``dimension``, ``vector`` and ``digest``. Invalid vectors get ``dimension`` 0."""

    def pack_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        lengths = pc.list_value_length(batch["embedding"]).fill_null(0).to_numpy()
        values = batch["embedding"].flatten().to_numpy(zero_copy_only=False)
        is_valid = (run_sums(values != 0, lengths) > 0) & (
            run_sums(~np.isfinite(values), lengths) == 0
        )
        values = values[np.repeat(is_valid, lengths)]
        lengths = lengths * is_valid
        vectors = to_binary(values, lengths)
        digests = [
            xxhash.xxh3_128_digest(vector)
            for vector in vectors.to_numpy(zero_copy_only=False)
        ]
        yield {
            "vec_id": batch["vec_id"],
            "dimension": lengths,
            "vector": vectors,
            "digest": digests,
        }

    ((_, source_type),) = embeddings.select("embedding").dtypes
    embedding = col("embedding").cast(
        source_type if source_type == "array<float>" else "array<double>"
    )
    typed_df = embeddings.select(col("vec_id").cast("long"), embedding)
    return map_batches(
        typed_df, pack_batch, "vec_id long, dimension int, vector binary, digest binary"
    )


def unit_vectors(alike: pa.RecordBatch) -> np.ndarray:
    """Decode a batch of rows with the same ``dimension`` into L2-normalized float64 vectors."""
    itemsize = len(alike["vector"][0].as_py()) // alike["dimension"][0].as_py()
    vectors = (
        from_binary(alike["vector"], f"<f{itemsize}")[0]
        .reshape(alike.num_rows, -1)
        .astype(np.float64)
    )
    # Scale by the largest component first to avoid overflow or underflow when squaring.
    return unit(vectors / np.abs(vectors).max(axis=1, keepdims=True))


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)
