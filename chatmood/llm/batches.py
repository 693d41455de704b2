"""Helpers for running NumPy code over a DataFrame in bounded-size Arrow slices."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chatmood.session import bind_to_session, clone_session
from chatmood.shipping import distribute_package

# A slice ends after SLICE_ROWS rows, or at the row where it reaches SLICE_SIZE bytes or list elements.
SLICE_ROWS = 4096
SLICE_SIZE = 2**20

_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_SIZE),
    # An isolated session would start its own Python workers instead of reusing the previous session's idle ones.
    "spark.sql.artifact.isolation.enabled": "false",
}

BatchTransform = Callable[[pa.RecordBatch], Mapping[str, Sequence]]


def with_small_arrow_batches(df: DataFrame) -> DataFrame:
    """Bind ``df`` to a clone of its session that limits Arrow batches to about one slice.

    By default a batch of texts grows to 64 MiB. The executor buffers it off-heap, the Python worker holds
    another copy, and both retain much of that memory afterwards. A limit already set on the session is preserved.
    """
    return bind_to_session(clone_session(df.sparkSession, _SMALL_BATCH_CONF), df)


def map_slices(
    df: DataFrame,
    transform: BatchTransform,
    schema: str | StructType,
    by: str = "text",
    size: int = SLICE_SIZE,
) -> DataFrame:
    """Apply ``transform`` to each slice of ``df`` and return the resulting columns as a DataFrame.

    Slices are sized by the column ``by`` and never split a row, so a task's working memory
    scales with ``size`` and its longest row rather than with the partition size.
    """
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with _shared_memory_pool() as pool:
            for batch in batches:
                for batch_slice in _iter_slices(batch, by, size):
                    yield pa.RecordBatch.from_pydict(
                        transform(batch_slice), arrow_schema
                    )
                batch = batch_slice = None
                pool.release_unused()

    distribute_package(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def with_computed_columns(
    df: DataFrame,
    transform: BatchTransform,
    schema: str,
    drop: Sequence[str] = (),
    by: str = "text",
    size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the ``schema`` columns computed by ``transform``, replacing any of the same name, and remove ``drop``."""
    added_schema = StructType.fromDDL(schema)
    excluded_names = {name.lower() for name in (*added_schema.names, *drop)}
    names = df.columns
    passthrough_indices = [
        i for i, name in enumerate(names) if name.lower() not in excluded_names
    ]
    # Rename columns by position so that any name is supported, including duplicate and dotted names.
    positional_df = df.toDF(*(f"_{i}" for i in range(len(names))))

    def append_columns(batch: pa.RecordBatch) -> dict[str, Sequence]:
        return {f"_{i}": batch[i] for i in passthrough_indices} | transform(
            batch.rename_columns(names)
        )

    output_schema = StructType(
        [*(positional_df.schema[i] for i in passthrough_indices), *added_schema]
    )
    result_df = map_slices(
        positional_df, append_columns, output_schema, f"_{names.index(by)}", size
    )
    return result_df.toDF(*(names[i] for i in passthrough_indices), *added_schema.names)


def get_texts(batch: pa.RecordBatch) -> pa.StringArray:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return batch["text"].cast(pa.string()).fill_null("")


def to_object_array(values: pa.Array) -> np.ndarray:
    """Convert a string or binary array to a NumPy object array. Several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False)


def bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and zero-based offsets of a string or binary array without nulls."""
    values = values.cast(pa.binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert segment lengths to cumulative offsets starting at 0."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concatenate_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate each group of ``lists`` between consecutive ``offsets`` into a single list."""
    return list_array(
        lists.flatten(), lengths_to_offsets(lists.value_lengths().to_numpy())[offsets]
    )


@contextmanager
def _shared_memory_pool() -> Iterator[pa.MemoryPool]:
    """Switch Arrow to the system allocator that NumPy uses, and release unused memory on exit.

    Each allocator retains freed memory, so a reused worker would otherwise hold the peak usage of both.
    """
    default_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    default_pool.release_unused()
    pa.set_memory_pool(system_pool)
    try:
        yield system_pool
    finally:
        pa.set_memory_pool(default_pool)
        default_pool.release_unused()
        system_pool.release_unused()


def _iter_slices(batch: pa.RecordBatch, by: str, size: int) -> Iterator[pa.RecordBatch]:
    column = batch[by]
    is_list = pa.types.is_list(column.type)
    lengths = (
        pc.list_value_length(column)
        if is_list
        else pc.binary_length(column.cast(pa.large_binary()))
    )
    offsets = lengths_to_offsets(lengths.fill_null(0).to_numpy())
    start = 0
    while start < len(batch):
        end = min(
            int(np.searchsorted(offsets, offsets[start] + size)), start + SLICE_ROWS
        )
        yield batch.slice(start, end - start)
        start = end
