"""Token ids as compressed planes: a compact file format and the jobs that write and read it.

A shard holds consecutive documents. Its ids are cut into blocks of a fixed number of ids, and
each block is transposed: all first bytes (or bits) of its ids, then all second ones, and so on.
A plane of high bytes is nearly constant, so zstandard shrinks it to almost nothing. The end of
the file holds the chunk index (the place and size of every plane) and the document index.

Layout: planes | zstd(JSON chunk index) | zstd(document ids, int64) | zstd(id counts, int64) |
three little-endian uint32 sizes of these | b"IDPLANE1".
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.encoding import WordCachedEncoder, default_vocabulary
from quarry.llm.tables import new_folder, open_input, open_output, text_slices
from quarry.session import ship_package
from quarry.sources.tables import read_table

MAGIC = b"IDPLANE1"
BLOCK_IDS = 1 << 18
#: Stands for a null document id in a shard's document index.
NO_ID = -(1 << 63)


def to_planes(ids: np.ndarray, plane_bits: int = 8) -> list[bytes]:
    """Transpose 32-bit ids into 4 byte planes or 32 bit planes, lowest first."""
    raw = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if plane_bits == 8:
        return [raw[:, k].tobytes() for k in range(4)]
    bits = np.unpackbits(raw, axis=1, bitorder="little")
    return [np.packbits(bits[:, k]).tobytes() for k in range(32)]


def from_planes(planes: list[bytes], count: int) -> np.ndarray:
    """Inverse of to_planes; the number of planes tells their kind."""
    rows = np.stack([np.frombuffer(p, dtype=np.uint8) for p in planes])
    if len(planes) == 32:
        bits = np.unpackbits(rows, axis=1, count=count)
        rows = np.packbits(bits, axis=0, bitorder="little")
    return np.ascontiguousarray(rows.T).view("<u4").reshape(-1)


class ShardWriter:
    """Writes one shard block by block; memory holds one block and the document index."""

    def __init__(self, stream, plane_bits: int = 8, block_ids: int = BLOCK_IDS, level: int = 3):
        self._stream, self._bits, self._block = stream, plane_bits, block_ids
        self._zstd = zstandard.ZstdCompressor(level=level)
        self._pending: list[np.ndarray] = []
        self._waiting = self._at = 0
        self._chunks: list[dict] = []
        self._documents: list[np.ndarray] = []
        self._counts: list[np.ndarray] = []

    def add(self, documents: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> None:
        self._documents.append(documents.astype("<i8"))
        self._counts.append(counts.astype("<i8"))
        self._pending.append(ids)
        self._waiting += len(ids)
        if self._waiting >= self._block:
            ids = np.concatenate(self._pending)
            whole = len(ids) // self._block * self._block
            for k in range(0, whole, self._block):
                self._write_block(ids[k:k + self._block])
            self._pending, self._waiting = [ids[whole:]], len(ids) - whole

    def _write_block(self, ids: np.ndarray) -> None:
        planes = [self._zstd.compress(p) for p in to_planes(ids, self._bits)]
        self._chunks.append({"offset": self._at, "ids": len(ids), "planes": [len(p) for p in planes]})
        for plane in planes:
            self._stream.write(plane)
            self._at += len(plane)

    def finish(self) -> None:
        if self._waiting:
            self._write_block(np.concatenate(self._pending))
        none = [np.zeros(0, dtype="<i8")]
        parts = [self._zstd.compress(p) for p in (
            json.dumps(self._chunks).encode(), np.concatenate(self._documents or none).tobytes(),
            np.concatenate(self._counts or none).tobytes())]
        self._stream.write(b"".join(parts) + struct.pack("<3I", *map(len, parts)) + MAGIC)


class ShardReader:
    """Reads a shard's index, then any of its blocks."""

    def __init__(self, source):
        self._source, self._zstd = source, zstandard.ZstdDecompressor()
        size = source.size()
        tail = source.read_at(20, size - 20)
        if tail[12:] != MAGIC:
            raise ValueError("not a token id shard")
        sizes = struct.unpack("<3I", tail[:12])
        index = source.read_at(sum(sizes), size - 20 - sum(sizes))
        edges = np.concatenate([[0], np.cumsum(sizes)])
        chunks, documents, counts = (self._zstd.decompress(index[a:b]) for a, b in zip(edges, edges[1:]))
        self.chunks = json.loads(chunks)
        self.documents = np.frombuffer(documents, dtype="<i8")
        self.counts = np.frombuffer(counts, dtype="<i8")

    def block(self, number: int) -> np.ndarray:
        chunk = self.chunks[number]
        raw = self._source.read_at(sum(chunk["planes"]), chunk["offset"])
        edges = np.concatenate([[0], np.cumsum(chunk["planes"])])
        return from_planes([self._zstd.decompress(raw[a:b]) for a, b in zip(edges, edges[1:])], chunk["ids"])

    def checksums(self) -> np.ndarray:
        """crc32 of each document's ids as little-endian 32-bit integers, one block in memory."""
        sums = np.zeros(len(self.counts), dtype=np.int64)
        document, left = 0, int(self.counts[0]) if len(self.counts) else 0
        for number in range(len(self.chunks)):
            raw = memoryview(self.block(number).tobytes())
            while len(raw):
                while not left:
                    document += 1
                    left = int(self.counts[document])
                take = min(left, len(raw) // 4)
                sums[document] = zlib.crc32(raw[:4 * take], int(sums[document]))
                raw, left = raw[4 * take:], left - take
        return sums


def write_token_shards(docs: DataFrame, folder: str, vocabulary: str | None = None, end_id: int = 2,
                       plane_bits: int = 8, block_ids: int = BLOCK_IDS) -> DataFrame:
    """Encode every text of (doc_id, text), in ascending doc_id order, into shards in `folder`.

    Each document ends with `end_id`; null and empty texts have that id alone. Null doc_ids come
    first and repeated ones in order of their text. Other columns are ignored. Returns the list
    of shards (shard, path, ids), which is also stored in `folder`; an empty table gives none.
    """
    spark = docs.sparkSession
    ship_package(spark)
    vocabulary = vocabulary or default_vocabulary()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        path = f"{folder}/shard-{shard:06d}.ids"
        writer, total = None, 0
        for batch in text_slices(batches):
            if writer is None:
                encoder = WordCachedEncoder(vocabulary)
                stream, publish = open_output(path)
                writer = ShardWriter(stream, plane_bits, block_ids)
            ids, counts = encoder.encode(batch.column("text").to_pylist())
            ids, counts = np.insert(ids, np.cumsum(counts), end_id), counts + 1
            writer.add(batch.column("doc_id").fill_null(NO_ID).to_numpy(), counts, ids)
            total += len(ids)
        if writer is not None:
            writer.finish()
            publish()
            yield pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int64()), "path": [path],
                                              "ids": pa.array([total], pa.int64())})

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(write, "shard long, path string, ids long").write.parquet(f"{folder}/shards.parquet")
    return read_shard_list(spark, folder)


def read_shard_list(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("shard long, path string, ids long").parquet(f"{folder}/shards.parquet")


def read_token_shards(shards: DataFrame) -> DataFrame:
    """Per document of the shards: doc_id, start (ids before it), n_tokens, and crc32 of its ids."""
    ship_package(shards.sparkSession)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # a row for each shard
    placed = shards.select("shard", "path", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_input(row["path"]) as source:
                    reader = ShardReader(source)
                    starts = row["start"] + np.cumsum(reader.counts) - reader.counts
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(reader.documents, mask=reader.documents == NO_ID),
                        "start": starts, "n_tokens": reader.counts, "ids_crc32": reader.checksums()})

    return (placed.repartitionByRange(max(shards.count(), 1), "shard")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def encode_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token id shards and list what reading them back gives."""
    return read_token_shards(write_token_shards(read_table(spark, folder, "documents"),
                                                new_folder(spark, "token-ids")))
