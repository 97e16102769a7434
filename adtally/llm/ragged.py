"""NumPy helpers for ragged arrays, stored flat with one contiguous run of values per text."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the run that each value belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for all runs."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def reduce_runs(
    ufunc: np.ufunc, values: np.ndarray, lengths: np.ndarray, dtype=None
) -> np.ndarray:
    """Reduce each run with ``ufunc``, returning 0 for empty runs."""
    result = np.zeros((len(lengths), *values.shape[1:]), dtype or values.dtype)
    non_empty = lengths > 0
    result[non_empty] = ufunc.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty], dtype=result.dtype
    )
    return result


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return reduce_runs(np.add, values, lengths, np.int64)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def run_start_indices(*columns: np.ndarray) -> np.ndarray:
    return np.flatnonzero(run_start_mask(*columns))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * _HASH_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _HASH_MULTIPLIERS[1]
    return values ^ (values >> 31)


def to_binary(values: np.ndarray, lengths: np.ndarray | None = None) -> pa.Array:
    """Serialize each run of rows (each row if ``lengths`` is None) to a binary value that is opaque to Spark."""
    row_bytes = values.dtype.itemsize * int(np.prod(values.shape[1:]))
    offsets = (
        np.arange(len(values) + 1) if lengths is None else lengths_to_offsets(lengths)
    )
    buffers = [None, pa.py_buffer(offsets * row_bytes), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(column: pa.Array, dtype) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a binary or string column without nulls into a flat array of values and per-row lengths."""
    _, offsets, data = (column := column.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(memoryview(data or b"")[offsets[0] : offsets[-1]], dtype)
    return values, np.diff(offsets) // np.dtype(dtype).itemsize
