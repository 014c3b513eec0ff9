"""Running NumPy and Arrow code in Spark tasks, on pieces of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ringback.sources.workspace import distribute_package

# A task works on about so much text at a time, or on one text if that is longer.
SLICE_BYTES = 4 * 1024**2

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | Sequence]


def sanitize_text(name: str) -> Column:
    """A text column as the operators read it: null is empty, and invalid UTF-8 is replaced."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit(""))).alias("text")


def map_batches(
    rows: DataFrame, fields: str, work: Callable[[Batches], Iterable[Columns]]
) -> DataFrame:
    """``mapInArrow`` for a function that yields plain columns in the order of ``fields``."""
    distribute_package(rows.sparkSession)
    schema = StructType.fromDDL(fields)
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Batches) -> Batches:
        for columns in work(batches):
            yield _to_record_batch(columns, arrow_schema)

    # Plans then show what each Python stage does.
    run.__name__ = getattr(work, "func", work).__name__
    return rows.mapInArrow(run, schema)


def with_computed_columns(
    rows: DataFrame, source: Column, fields: str, compute: Callable[[pa.Array], Columns]
) -> DataFrame:
    """Add ``fields`` that ``compute`` derives from slices of a text or binary column.

    Only that column travels to Python. Existing columns named like a field are replaced.
    """
    distribute_package(rows.sparkSession)
    schema = StructType.fromDDL(fields)
    arrow_schema = to_arrow_schema(schema)

    def run(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in arrays:
            for part in slice_by_bytes(values):
                yield _to_record_batch(
                    compute(values[part]), arrow_schema
                ).to_struct_array()

    run.__name__ = getattr(compute, "func", compute).__name__
    result = f"_{uuid4().hex}"
    return (
        rows.withColumn(result, arrow_udf(run, schema)(source))
        .withColumns({name: col(result)[name] for name in schema.names})
        .drop(result)
    )


def slice_by_bytes(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Cut a column into even runs of rows that start within ``slice_bytes`` of each other."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    total = max(int(sizes.sum()), 1)
    part = (np.cumsum(sizes) - sizes) * -(-total // slice_bytes) // total
    return [slice(*ends) for ends in pairwise(find_run_boundaries(part))]


def split_text_batches(batches: Batches, slice_bytes: int = SLICE_BYTES) -> Batches:
    """The same rows in ``slices`` of their column ``text``."""
    for batch in batches:
        for part in slice_by_bytes(batch["text"], slice_bytes):
            yield batch[part]


def rebatch_by_key(
    batches: Batches, key: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Recut batches sorted by a numeric key so that no group is split; also give their groups.

    This serves many small groups, for which ``applyInArrow`` would send a batch each.
    """
    rest = None
    for batch in batches:
        rows = batch if rest is None else pa.concat_batches([rest, batch])
        bounds = find_run_boundaries(*(rows[name].to_numpy() for name in key))[:-1]
        if len(bounds) > 1:
            yield rows[: bounds[-1]], [slice(*ends) for ends in pairwise(bounds)]
        rest = rows[bounds[-1] :] if bounds else None
    if rest is not None:
        yield rest, [slice(0, len(rest))]


def find_run_boundaries(*columns: np.ndarray) -> list[int]:
    """Where each run of equal rows starts, followed by the number of rows."""
    starts = np.ones(len(columns[0]) + 1, bool)
    starts[1:-1] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(starts).tolist()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by their total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """For every element of some consecutive runs, its place in its own run."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column, end to end, and the offsets of its values."""
    values = values.cast(pa.binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of ``data`` as one binary value between each two ``offsets`` of its elements."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    # A worker outlives its tasks, and Arrow would hold on to the most memory that any step took.
    pa.default_memory_pool().release_unused()
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
