"""Vectors as blocks: many rows in one cell, so that a task works on whole arrays of them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import ship_package

#: Components in a block of vectors.
BLOCK_CELLS = 1 << 19
#: Whole components may be this large at most, so that sums of their squares stay exact.
LARGEST = 1 << 27


def usable(vector: str) -> Column:
    """Whether a vector is there and all of its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def in_blocks(rows: DataFrame) -> DataFrame:
    """The rows of each partition in blocks of about BLOCK_CELLS components, one `block` for each."""
    ship_package(rows.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            size = max(BLOCK_CELLS // max(len(batch.column("vector")[0]), 1), 1)
            waiting.append(batch)
            while sum(b.num_rows for b in waiting) >= size:
                table = pa.Table.from_batches(waiting)
                yield pa.RecordBatch.from_pydict({"block": pa.array([block_of(table.slice(0, size))], pa.binary())})
                waiting = table.slice(size).to_batches()
        if waiting:
            yield pa.RecordBatch.from_pydict({"block": pa.array([block_of(pa.Table.from_batches(waiting))], pa.binary())})

    return rows.mapInArrow(pack, "block binary")


def block_of(table: pa.Table) -> bytes:
    """A table as one cell."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def table_of(block: bytes) -> pa.Table:
    """The table that a cell holds."""
    return pa.ipc.open_stream(block).read_all().combine_chunks()


def whole_components(table: pa.Table, scale: float, largest: int = LARGEST) -> np.ndarray:
    """floor(scale * x) of all components of `vector`, a row for each; different lengths are an error."""
    column = table.column("vector").combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    width = len(flat) // max(len(column), 1)
    if (np.diff(column.offsets.to_numpy()) != width).any():
        raise ValueError("vectors must all have the same number of components")
    whole = np.floor(flat * scale)
    if len(whole) and np.abs(whole).max() > largest:
        raise ValueError(f"vector components must lie within {largest / scale:g}")
    return whole.astype(np.int64).reshape(len(column), width)
