"""Helpers shared by the corpus operators: task batches, shared folders, input tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from quarry.session import checkpoint_root, table_location

#: UTF-8 bytes of text that an operator takes into NumPy arrays at once; a longer text comes alone.
SLICE_BYTES = 4 << 20


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder for one run beneath the shared store, as a URI that every executor can write to."""
    checkpoint_root(spark)
    path = table_location(spark, "corpus", f"{name}-{uuid.uuid4().hex}")
    return path if ":" in path.split("/")[0] else f"file://{path}"


def written(df: DataFrame, name: str) -> DataFrame:
    """`df` written once to the shared store and read back, which cuts its lineage."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that `new_folder` named in this run, when nothing reads it any more."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each slice holds about `max_bytes` of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        groups = np.cumsum(sizes, dtype=np.int64) // max_bytes
        edges = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges, edges[1:]):
            yield batch.slice(a, b - a)


def open_output(uri: str):
    """A binary output stream for a file of a shared folder, and the function that publishes it.

    The file is written under a name of this attempt and then renamed, so a task that is
    retried or runs twice leaves one whole file.
    """
    from pyarrow import fs

    system, path = fs.FileSystem.from_uri(uri)
    system.create_dir(path.rsplit("/", 1)[0], recursive=True)
    attempt = f"{path}.{uuid.uuid4().hex}"
    stream = system.open_output_stream(attempt)

    def publish() -> None:
        stream.close()
        system.move(attempt, path)

    return stream, publish


def open_input(uri: str):
    """A seekable binary input for a file of a shared folder."""
    from pyarrow import fs

    system, path = fs.FileSystem.from_uri(uri)
    return system.open_input_file(path)
