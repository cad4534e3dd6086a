"""Helpers for running NumPy code on size-limited Arrow batches."""

from collections.abc import Callable
from functools import cached_property
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 2**20


class BroadcastModel:
    """A broadcast model. Its classes are pickled by value, so executors do not need the package."""

    def __init__(self, spark: SparkSession, model: Any) -> None:
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(model))

    @cached_property
    def value(self) -> Any:
        return cloudpickle.loads(self._pickled.value)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `BATCH_BYTES`, unless the session already configures a limit.

    Text processing uses many times the input size in memory. A text over the limit gets its own batch.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def make_arrow_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a UDF that calls `func` with one size-limited Arrow array per argument."""
    limit_arrow_batch_size(SparkSession.active())

    def process_batch(*columns: pa.Array) -> pa.Array:
        result = func(*columns)
        # Workers are reused across tasks and would otherwise retain their peak batch memory.
        pa.default_memory_pool().release_unused()
        return result

    # Mark as nondeterministic so the optimizer does not re-evaluate it for a filter on the result.
    return F.arrow_udf(process_batch, return_type).asNondeterministic()


def flatten_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes and text offsets. Nulls are treated as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened numeric values and list offsets. Nulls are treated as empty."""
    lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
    return lists.flatten().to_numpy(), lengths_to_offsets(lengths)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each segment."""
    return np.diff(lengths_to_offsets(values)[offsets])


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array by splitting `data` at `offsets`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(
        [pa.array(field) for field in fields.values()], list(fields)
    )
