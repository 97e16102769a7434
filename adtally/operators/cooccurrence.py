"""Compute pairwise co-occurrence totals by matrix multiplication instead of enumerating pairs."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct

from adtally.functions.totals import sum_columns
from adtally.schemas import BIGINT, DOUBLE, build_schema


def compute_cooccurrence_totals(
    df: DataFrame,
    group_column: str,
    member_column: str,
    measures: Sequence[str],
    max_block_cells: int = 1 << 21,
) -> DataFrame:
    """For co-occurring members ``a <= b``, count their ``shared`` groups and sum each member's measures over them.

    ``df`` must have one row per group and member, with a ``bigint`` member and finite measures. The totals
    are doubles named ``<measure>_a`` and ``<measure>_b``. When ``a`` equals ``b``, ``shared`` counts
    all groups of that member.

    With M the group-by-member incidence matrix and V a measure's values, the results are the entries of
    M'M and V'M. Both are sums over blocks of groups, so each task multiplies its own blocks, of about
    ``max_block_cells`` cells, and Spark sums the partial products. A group holds at most one entry per
    member, regardless of the number of underlying events.
    """
    total_columns = [f"{name}_{side}" for name in measures for side in "ab"]
    schema = build_schema(
        a=BIGINT, b=BIGINT, shared=BIGINT, **dict.fromkeys(total_columns, DOUBLE)
    )

    # Nested functions are pickled by value, so executors do not need this package installed.
    def multiply_block(groups: pa.ListArray) -> Iterator[pa.RecordBatch]:
        entries = groups.flatten()
        members, column_indices = np.unique(
            entries.field(member_column).to_numpy(), return_inverse=True
        )
        if (
            len(groups) > 1
            and max(len(groups), len(members)) * len(members) > max_block_cells
        ):
            yield from multiply_block(groups[: len(groups) // 2])
            yield from multiply_block(groups[len(groups) // 2 :])
            return
        row_indices = np.repeat(
            np.arange(len(groups)), groups.value_lengths().to_numpy()
        )

        def build_dense_matrix(values: np.ndarray | float) -> np.ndarray:
            dense = np.zeros((len(groups), len(members)))
            dense[row_indices, column_indices] = values
            return dense

        incidence = build_dense_matrix(1.0)
        shared_counts = incidence.T @ incidence
        a, b = np.nonzero(np.triu(shared_counts))
        output_arrays = [members[a], members[b], shared_counts[a, b].astype(np.int64)]
        for name in measures:
            values = entries.field(name).to_numpy()
            product = (
                build_dense_matrix(values).T @ incidence
                if values.any()
                else np.zeros_like(shared_counts)
            )
            output_arrays += [product[a, b], product[b, a]]
        yield pa.record_batch(output_arrays, names=schema.names)

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from multiply_block(batch.column("entries"))

    grouped = df.groupBy(group_column).agg(
        collect_list(struct(member_column, *measures)).alias("entries")
    )
    partial_products = grouped.select("entries").mapInArrow(multiply_partition, schema)
    return partial_products.groupBy("a", "b").agg(
        *sum_columns("shared", *total_columns)
    )
