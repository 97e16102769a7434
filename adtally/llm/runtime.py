"""Shared helpers for corpus operators: process Arrow batches with NumPy and materialize intermediate tables."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    isnull,
    lit,
    lpad,
    make_valid_utf8,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adtally.llm.ragged import run_start_indices
from adtally.session import materialize, run_with_cleanup, distribute_package

SLICE_BYTES = 1 << 19
ID_BYTES = 9
KEY_BYTES = ID_BYTES + 8

Columns = dict[str, pa.Array | np.ndarray | list]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitized_text(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit(""))


def raw_text() -> Column:
    """Return ``text`` for bytewise comparison, with nulls replaced by empty strings and no other changes."""
    return coalesce(col("text").cast("string"), lit(""))


def id_key() -> Column:
    """Return a binary sort key of ``ID_BYTES`` bytes that preserves ``doc_id`` order, with nulls last."""
    unsigned_id = coalesce(col("doc_id").cast("long").bitwiseXOR(-(2**63)), lit(-1))
    return concat(
        _to_big_endian(unsigned_id, 8), _to_big_endian(isnull("doc_id").cast("long"), 1)
    )


def document_key() -> Column:
    """Return a key of ``KEY_BYTES`` bytes: ``id_key`` plus a text hash to distinguish texts that share an ID."""
    return concat(id_key(), _to_big_endian(xxhash64("text"), 8))


def _to_big_endian(value: Column, num_bytes: int) -> Column:
    return unhex(lpad(F.hex(value), 2 * num_bytes, "0"))


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and delete the shuffle files immediately, so they do not accumulate across steps."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def stored(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to materialize its result and clean up its intermediate tables."""

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        return run_with_cleanup(partial(job, *args, **kwargs), store)

    return wrapper


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive row slices of about ``target_bytes`` to bound memory use. A text is never split."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = run_start_indices((np.cumsum(sizes) - sizes) // target_bytes)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def make_text_udf(
    spark: SparkSession,
    func: Callable[..., Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Build a struct-valued Arrow UDF that applies ``func`` to slices of its arguments. The first must be text."""
    distribute_package(spark)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(*arrays: pa.Array) -> pa.Array:
        results = [
            func(*(array[rows] for array in arrays))
            for rows in iter_text_slices(arrays[0], slice_bytes)
        ]
        return pa.concat_arrays(
            [
                pa.record_batch(columns, arrow_schema).to_struct_array()
                for columns in results
            ]
        )

    # Mark as nondeterministic, or the optimizer inlines the UDF into filters on its result and evaluates it twice.
    return arrow_udf(apply, spark_schema).asNondeterministic()


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` to ``rows`` as top-level columns, overwriting columns with the same names."""
    tmp_col = unique_column_name(rows)
    df = rows.withColumn(tmp_col, struct)
    return df.withColumns(
        {name: col(tmp_col)[name] for name in df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def unique_column_name(rows: DataFrame, name: str = "_held") -> str:
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def map_batches(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch of ``rows`` and build a DataFrame from the column dicts it yields."""
    return map_partitions(
        rows,
        lambda batches: (columns for batch in batches for columns in func(batch)),
        schema,
    )


def map_partitions(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like ``map_batches``, but ``func`` receives an iterator over all non-empty batches of a partition."""
    distribute_package(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(columns, arrow_schema)

    return rows.mapInArrow(apply, spark_schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like ``applyInArrow`` on integer ``keys``, but pass many complete groups per call to keep small groups cheap.

    The caller is responsible for bounding the group size.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = None
        for batch in batches:
            buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
            if last_group_start := int(_find_group_starts(buffer, keys)[-1]):
                yield from func(buffer[:last_group_start])
                buffer = buffer[last_group_start:]
        if buffer is not None:
            yield from func(buffer)

    return map_partitions(
        rows.repartition(*keys).sortWithinPartitions(*keys), apply, schema
    )


def iter_groups(batch: pa.RecordBatch, keys: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Iterate over the individual groups in a batch from ``map_groups``."""
    return (
        batch[start:end]
        for start, end in pairwise(
            [*_find_group_starts(batch, keys).tolist(), batch.num_rows]
        )
    )


def _find_group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    return run_start_indices(*(batch[key].to_numpy() for key in keys))
