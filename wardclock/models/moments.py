"""Aggregates sufficient statistics (sums of products) so linear models can be fitted without rescanning the data.

Tasks multiply blocks of rows as matrices, and Spark sums the results element-wise. The amount of data collected to the
driver depends only on the model size, not on the number of rows or tasks.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Number of rows a task converts to matrices at a time.
BLOCK_ROWS = 2048


def as_matrix(lists: pa.Array) -> np.ndarray:
    """Convert a column of equal-length double arrays, or their binary encoding, to a matrix with NaN for null."""
    if lists.type in (pa.binary(), pa.large_binary()):
        _, offset_buffer, data_buffer = lists.buffers()
        offset_dtype = np.int32 if lists.type == pa.binary() else np.int64
        offsets = np.frombuffer(
            offset_buffer, offset_dtype, lists.offset + len(lists) + 1
        )
        return np.frombuffer(
            data_buffer[int(offsets[lists.offset]) : int(offsets[-1])]
        ).reshape(len(lists), -1)
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def as_bytes(matrix: np.ndarray) -> pa.Array:
    """Encode each row of a matrix of doubles as binary. Both this and decoding with ``as_matrix`` are zero-copy."""
    values = np.ascontiguousarray(matrix, float)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * np.int32(
        values.shape[1] * values.itemsize
    )
    return pa.Array.from_buffers(
        pa.binary(), len(values), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def sum_over_rows(
    df: DataFrame, func: Callable[..., np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Sum ``func`` over all row blocks of ``df``. It receives each column via ``as_matrix`` and returns one array."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                total += func(*map(as_matrix, batch.slice(start, BLOCK_ROWS).columns))
        indices = np.flatnonzero(total)
        yield pa.record_batch({"cell": indices, "total": total.ravel()[indices]})

    indices, sums = (
        df.mapInArrow(sum_partition, "cell long, total double")
        .groupBy("cell")
        .sum("total")
        .toArrow()
        .columns
    )
    total = np.zeros(shape)
    total.flat[indices.to_numpy()] = sums.to_numpy()
    return total


def compute_gram_matrix(predictors: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the Gram matrix of a column of ones, the ``predictors`` and the ``target``, in that order."""
    terms = np.column_stack([np.ones(len(target)), predictors, target])
    return terms.T @ terms
