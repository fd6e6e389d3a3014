"""Arrow and NumPy helpers for tasks. A ragged array is a flat one plus offsets or lengths."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from metercast.operators.arrow_output import arrow_schema, to_table

# Tasks work on this much text at a time, or on one text if it is longer.
SLICE_BYTES = 2 << 20
SLICE_ROWS = 1 << 12


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs starts, followed by where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(lengths: np.ndarray) -> np.ndarray:
    """The number of the run that each item belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """All of ``range(start, start + length)``, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_sums(values: np.ndarray, offsets: np.ndarray, dtype=None) -> np.ndarray:
    """The sum of each run along the first axis; zero for an empty run."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype or values.dtype)
    filled = np.diff(offsets) > 0
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=sums.dtype)
    return sums


def run_starts(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one (the SplitMix64 finalizer)."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def to_binary(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """One binary value for each run of numbers."""
    offsets = (lengths_to_offsets(lengths) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def from_binary(column: pa.Array, dtype) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in a binary or string column, and how many each row holds."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    values = np.frombuffer(data[offsets[0] : offsets[-1]], dtype)
    return values, np.diff(offsets) // values.itemsize


def slice_by_size(
    sizes: np.ndarray, budget: int, max_rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Consecutive groups of rows whose sizes fit the budget. A larger row is a group by itself."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        fitting = int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1
        end = min(max(fitting, start + 1), start + max_rows)
        yield slice(start, end)
        start = end


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches with a ``text`` column down to the size that tasks work on."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from (batch[rows] for rows in slice_by_size(sizes, SLICE_BYTES))


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive batches until each has at least ``n_bytes``; the last may have less."""
    held, size = [], 0

    def merged() -> pa.RecordBatch:
        batch = pa.concat_batches(held) if len(held) > 1 else held[0]
        held.clear()
        return batch

    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= n_bytes:
            size = 0
            yield merged()
    if held:
        yield merged()


def with_text_columns(
    docs: DataFrame, ddl: str, compute: Callable[[pa.Array], dict[str, np.ndarray]]
) -> DataFrame:
    """Add the columns that ``compute`` derives from a slice of texts; only texts go to Python."""
    schema = arrow_schema(ddl)

    @arrow_udf(ddl)
    def derive(texts: pa.Array) -> pa.Array:
        parts = slice_text_batches([pa.record_batch({"text": texts})])
        tables = [to_table(schema, len(part), compute(part["text"])) for part in parts]
        return pa.concat_tables(tables).to_struct_array().combine_chunks()

    derived = derive("text")
    return docs.withColumns({name: derived[name] for name in schema.names})
