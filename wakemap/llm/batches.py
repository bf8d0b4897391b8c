"""Helpers for running vectorized code on Arrow batches of bounded size."""

import gc
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from wakemap.llm.arrays import lengths_to_offsets, chunk_ranges


def tune_allocator() -> None:
    """Make the C allocator reuse memory for NumPy temporaries instead of faulting in new pages for each.

    glibc's dynamic mmap threshold keeps allocations smaller than the largest freed block on the heap, up to 32 MB.
    """
    np.empty(31 << 20, np.uint8)


def freeze_gc_once() -> None:
    """Prevent the garbage collector from scanning all loaded libraries after each of a worker's many short tasks.

    The freeze happens once per process, so garbage from later tasks is still collected.
    """
    if not gc.get_freeze_count():
        gc.collect()
        gc.freeze()


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str | int, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``target_bytes`` in ``column`` to bound a task's working memory."""
    tune_allocator()
    for batch in batches:
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy()
        for start, stop in chunk_ranges(lengths_to_offsets(lengths), target_bytes):
            yield batch.slice(start, stop - start)


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, target_bytes: int = 1 << 19
) -> Callable[..., Column]:
    """Wrap ``func`` as an Arrow UDF whose first argument is text, processed in chunks of about ``target_bytes``."""

    def apply(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), names=[str(i) for i in range(len(columns))]
        )
        return pa.concat_arrays(
            [func(*chunk.columns) for chunk in split_batches([batch], 0, target_bytes)]
        )

    # The UDF is deterministic, but marking it nondeterministic stops filter pushdown from evaluating it twice.
    return arrow_udf(apply, return_type).asNondeterministic()


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array from offsets and values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from named fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_byte_strings(column: pa.Array) -> list[bytes]:
    """Convert a string column to a list of UTF-8 byte strings, replacing nulls with empty bytes."""
    return column.cast(pa.large_binary()).fill_null(b"").to_pylist()
