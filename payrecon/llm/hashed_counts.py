"""Count tables of fixed size, added up over the whole corpus.

Each task counts into a table of its own and hands it on in compressed slices;
Spark adds up the slices.  However large the corpus is, the sum has the size of
one table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

SLICE = 1 << 17
SCHEMA = "slice int, counts binary"


def table_slices(counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The slices of a task's table that hold anything."""
    for i, row in enumerate(counts.astype(np.float32, copy=False).reshape(-1, SLICE)):
        if row.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array([i], pa.int32()), pa.array([zstandard.compress(row.tobytes(), 1)])], ["slice", "counts"])


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up slices that arrive in order."""
    at, total = -1, np.zeros(SLICE)
    pack = lambda: pa.RecordBatch.from_arrays(
        [pa.array([at], pa.int32()), pa.array([zstandard.compress(total.astype(np.float32).tobytes(), 1)])],
        ["slice", "counts"])
    for batch in batches:
        for i, data in zip(batch["slice"].to_pylist(), batch["counts"]):
            if i != at:
                if at >= 0:
                    yield pack()
                at, total = i, np.zeros(SLICE)
            total += np.frombuffer(zstandard.decompress(data.as_py()), np.float32)
    if at >= 0:
        yield pack()


def add_tables(slices: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """The sum of all tasks' tables, whose size is fixed, on the driver."""
    total = np.zeros(shape, np.float32)
    summed = slices.repartition("slice").sortWithinPartitions("slice").mapInArrow(_add, SCHEMA)
    for row in summed.toLocalIterator():
        total.reshape(-1, SLICE)[row["slice"]] = np.frombuffer(zstandard.decompress(row["counts"]), np.float32)
    return total
