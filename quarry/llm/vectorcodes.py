"""Compress vectors to short codes: one small codebook for each part of a vector.

The codebooks are fitted by Lloyd's rounds over all vectors: assign every part to its nearest
entry, then move every entry to the mean of its parts. Everything is whole numbers, so results
don't depend on how the rows are dealt out. Each part's entry and exact distance are kept between
rounds. A part whose entry didn't move can only be drawn away by an entry that did, so it is
compared with those alone; the other parts look at all entries again. Late rounds, in which few
entries move, therefore compare little.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import new_folder, remove_folder
from quarry.llm.vectors import block_of, in_blocks, table_of, usable, whole_components
from quarry.session import ship_package
from quarry.sources.tables import read_table

NONE_YET = np.iinfo(np.int64).max


def assign_parts(vectors: np.ndarray, books: np.ndarray, moved: np.ndarray, codes: np.ndarray,
                 errors: np.ndarray) -> None:
    """Bring each part's entry and squared distance up to date after the `moved` entries moved.

    vectors: (rows, parts, width); books: (parts, entries, width); moved: (parts, entries);
    codes, errors: (rows, parts), changed in place. Of equally near entries the lower index wins.
    """
    for part, book in enumerate(books):
        stayed = ~moved[part][codes[:, part]]
        everything = np.arange(len(book))
        for rows, entries in ((np.flatnonzero(stayed), np.flatnonzero(moved[part])), (np.flatnonzero(~stayed), everything)):
            if not len(rows) or not len(entries):
                continue
            own = vectors[rows, part]
            code, error = codes[rows, part], errors[rows, part]
            if entries is everything:
                error = np.full(len(rows), NONE_YET)
            for entry in entries:
                apart = np.square(own - book[entry]).sum(axis=1)
                nearer = (apart < error) | ((apart == error) & (entry < code))
                code[nearer], error[nearer] = entry, apart[nearer]
            codes[rows, part], errors[rows, part] = code, error


def sums_by_entry(vectors: np.ndarray, codes: np.ndarray, entries: int) -> np.ndarray:
    """Per part and entry the number of its parts and the sums of their components, as one flat array."""
    rows, parts, width = vectors.shape
    totals = np.zeros((parts, entries, 1 + width), dtype=np.int64)
    for part in range(parts):
        np.add.at(totals[part, :, 0], codes[:, part], 1)
        np.add.at(totals[part, :, 1:], codes[:, part], vectors[:, part])
    return totals.ravel()


def _next_round(blocks: DataFrame, books: np.ndarray, moved: np.ndarray, scale: float) -> DataFrame:
    """The blocks with parts assigned anew, and `totals`, each block's sums by entry."""
    parts, entries, width = books.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell in batch.column("block"):
                table = table_of(cell.as_py())
                vectors = whole_components(table, scale).reshape(table.num_rows, parts, width)
                if "codes" in table.column_names:
                    codes, errors = (np.frombuffer(b"".join(table.column(c).to_pylist()), dtype=kind)
                                     .reshape(-1, parts).astype(np.int64) for c, kind in (("codes", "u1"), ("errors", "<i8")))
                    table = table.drop_columns(["codes", "errors"])
                else:
                    codes, errors = np.zeros((2, table.num_rows, parts), dtype=np.int64)
                assign_parts(vectors, books, moved, codes, errors)
                table = table.append_column("codes", pa.array([r.tobytes() for r in codes.astype("u1")], pa.binary()))
                table = table.append_column("errors", pa.array([r.tobytes() for r in errors], pa.binary()))
                yield pa.RecordBatch.from_pydict({"block": pa.array([block_of(table)], pa.binary()),
                                                  "totals": [sums_by_entry(vectors, codes, entries)]})

    return blocks.select("block").mapInArrow(assign, "block binary, totals array<long>")


def _moved_books(assigned: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with each used entry at the mean of its parts, rounded down."""
    exact = F.col("total").cast("decimal(28,0)")  # sums over all rows may not fit in a long
    sums = (assigned.select(F.posexplode("totals").alias("place", "total")).groupBy("place")
            .agg(F.sum(exact).alias("total")).collect())  # a row for each number of the codebooks
    parts, entries, width = books.shape
    totals = np.zeros(parts * entries * (1 + width), dtype=object)
    for row in sums:
        totals[row["place"]] = int(row["total"])
    totals = totals.reshape(parts, entries, 1 + width)
    used = totals[..., 0] > 0
    out = books.copy()
    out[used] = (totals[used][:, 1:] // totals[used][:, :1]).astype(np.int64)
    return out


def fit_codes(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6,
              scale: float = 4096.0) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors (vec_id, vector, any label), and the codebooks (parts, entries, width).

    Components count as floor(scale * x). The first `entries` vectors by vec_id are the first
    entries; rows with equal or null ids are ordered by their vectors, null ids last. Fewer rows
    make fewer entries. Rows without a vector, or with a null or non-finite component, are left
    out; vectors must have one length that `parts` divides. Returns vec_id, label, code (bytes, one
    for each part) and error, the squared distance between the vector and its entries. Rows with
    repeated ids each have a row of their own. An empty table gives none.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code byte tells 1 to 256 entries apart")
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select("vec_id", "label", "vector").filter(usable("vector"))
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()
    start = whole_components(first, scale)
    if start.shape[1] % parts:
        raise ValueError(f"{parts} equal parts can't be cut from {start.shape[1]} components")
    books = np.ascontiguousarray(start.reshape(len(start), parts, start.shape[1] // parts).transpose(1, 0, 2))
    moved = np.ones(books.shape[:2], dtype=bool)
    blocks, old = in_blocks(rows), None
    for turn in range(rounds + 1):
        path = new_folder(spark, "vector-codes")
        _next_round(blocks, books, moved, scale).write.parquet(path)
        blocks = spark.read.schema("block binary, totals array<long>").parquet(path)
        if old:
            remove_folder(spark, old)
        old = path
        if turn < rounds:
            better = _moved_books(blocks, books)
            moved = (better != books).any(axis=2)
            books = better
            if not moved.any():  # further rounds would change nothing
                break

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell in batch.column("block"):
                table = table_of(cell.as_py())
                errors = np.frombuffer(b"".join(table.column("errors").to_pylist()), dtype="<i8").reshape(-1, parts)
                out = table.select(["vec_id", "label", "codes"]).append_column("error", pa.array(errors.sum(axis=1)))
                yield from out.rename_columns(["vec_id", "label", "code", "error"]).to_batches()

    kinds = dict(rows.dtypes)
    return blocks.select("block").mapInArrow(
        spell, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code binary, error long"), books


def decode(code: bytes, books: np.ndarray, scale: float = 4096.0) -> np.ndarray:
    """The vector that a code stands for, each component in the middle of its step."""
    return (np.concatenate([books[part, entry] for part, entry in enumerate(code)]) + 0.5) / scale


def compress_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every usable embedding, the error of all with its label, and the codebooks' digest."""
    vectors = read_table(spark, folder, "embeddings").withColumnRenamed("embedding", "vector")
    codes, books = fit_codes(vectors)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "_label")
    return (codes.join(by_label, codes["label"].eqNullSafe(by_label["_label"]))
            .select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
                    F.lit(digest).alias("codebooks_sha256")))
