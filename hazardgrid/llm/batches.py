"""Helpers for running vectorized Arrow UDFs over text columns in size-bounded slices."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardgrid.llm.columns import null_to_empty
from hazardgrid.runtime import bind_to_session, clone_session

# Intermediate arrays take tens of bytes per byte of text, so a slice needs under 100 MB.
SLICE_SIZE = 1 << 20
_BATCH_BYTES = 3_000_000

SliceFunction = Callable[[pa.Array], pa.Array]


def with_small_batches(df: DataFrame) -> DataFrame:
    """Bind ``df`` to a cloned session that limits Arrow batches to a few megabytes.

    By default Spark sends 10,000 rows per batch and keeps several off-heap copies. For documents,
    that is hundreds of megabytes per task. The caller's session is not modified.
    """
    session = clone_session(df.sparkSession)
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", _BATCH_BYTES)
    return bind_to_session(session, df)


def map_slices(
    func_factory: Callable[[], SliceFunction], values: Column, return_type: str
) -> Column:
    """Map a text or array column with a function that ``func_factory`` creates once per task.

    The function must be pure. The UDF is marked non-deterministic only because Spark would
    otherwise re-evaluate it for every filter on its result.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = None
        for batch in batches:
            func = func or func_factory()
            for batch_slice in iter_slices(batch):
                yield func(batch_slice)
                # Arrow's pool would otherwise retain freed memory for the lifetime of the worker.
                pa.default_memory_pool().release_unused()

    return F.arrow_udf(apply, return_type).asNondeterministic()(values)


def map_texts(
    func_factory: Callable[[], SliceFunction], text: Column | str, return_type: str
) -> Column:
    """Apply ``map_slices`` to a text column after cleaning it with ``sanitize_text``."""
    return map_slices(func_factory, sanitize_text(text), return_type)


def sanitize_text(text: Column | str) -> Column:
    """Make text safe for Python: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(null_to_empty(text))


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of whole texts or lists, each at most ``SLICE_SIZE`` plus its last value's size."""
    if pa.types.is_large_string(values.type):
        values = values.cast(pa.string())
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    # Add a fixed overhead per value, since even empty values use working memory.
    sizes = length_func(values).fill_null(0).to_numpy().astype(np.int64) + 64
    slice_starts = np.flatnonzero(
        np.diff((sizes.cumsum() - sizes) // SLICE_SIZE, prepend=-1)
    )
    for start, end in pairwise([*slice_starts, len(values)]):
        yield values[start:end]


def to_object_array(values: pa.Array) -> np.ndarray:
    """Convert string or binary values to Python objects, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False)


def to_raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and its value offsets."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_raw_bytes(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """Build an Arrow array from bytes and offsets. Inverse of ``to_raw_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of ``texts`` and the offsets that delimit each text."""
    utf32_bytes = to_raw_bytes(texts)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, np.uint32), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def cut(
    texts: pa.Array, is_split_point: Callable[[np.ndarray], np.ndarray]
) -> pa.ListArray:
    """Split each text into fragments. ``is_split_point`` maps n bytes to a mask of the n - 1 gaps."""
    data, offsets = to_raw_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_split_point(data)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    fragments = from_raw_bytes(data, boundaries, pa.string())
    return pa.ListArray.from_arrays(boundaries.searchsorted(offsets), fragments)
