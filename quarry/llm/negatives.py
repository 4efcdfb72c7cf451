"""Mine hard negatives: rows of another label that score almost as high as an anchor's positives.

Anchors meet all rows in blocks, as matrix products. First each anchor's best rows of its own label
are found. With their scores known, a block only passes on the few rows of other labels that could
follow one of them. What is left travels under keys packed from anchor, descending score and id,
and is sorted within partitions by the shuffle. A task then reads each anchor's rows as a stream:
a positive opens a window of scores, and the rows after it are emitted while the window is open and
not full. So no anchor's rows are ever held together.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.tables import written
from quarry.llm.vectors import in_blocks, table_of, usable, whole_components
from quarry.session import ship_package
from quarry.sources.tables import read_table

#: Anchor's id and row, the score turned round, 0 for positives and 1 for others, id and row:
#: big-endian without signs, so that keys sort as bytes.
KEY = struct.Struct(">QQQBQQ")
KEY_TYPE = np.dtype([("anchor", ">u8"), ("anchor_row", ">u8"), ("score", ">u8"), ("kind", "u1"), ("id", ">u8"), ("row", ">u8")])
SIGN = 1 << 63

PAIRS = "anchor long, anchor_row long, score long, id long, row long"
NEGATIVES = T.StructType([T.StructField(n, T.IntegerType() if n == "rank" else T.LongType()) for n in (
    "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")])

#: Anchors that meet a block of rows at once.
ANCHORS = 256
#: Whole components may be this large at most, so that doubles hold every score exactly.
LARGEST = 1 << 20


def best(scores: np.ndarray, fits: np.ndarray, most: int) -> np.ndarray:
    """Which entries are among the first `most` fitting ones of their row: highest score, then first column."""
    columns = scores.shape[1]
    keys = np.where(fits, scores * columns + np.arange(columns - 1, -1, -1), np.iinfo(np.int64).min)
    if columns > most:
        least = np.partition(keys, columns - most, axis=1)[:, columns - most]
        fits = fits & (keys >= least[:, None])
    return fits


def _compare(anchors: DataFrame, blocks: DataFrame, scale: float, choose: Callable[[pa.Table, np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Score every anchor with every row, block by block, and return the pairs that `choose` marks.

    `choose` gets the anchors, their scores with a block's rows, and whether the labels are equal.
    The blocks meet in a product of two small tables of blocks: every anchor must see every row.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ones, others in zip(batch.column("anchors"), batch.column("block")):
                asked, table = table_of(ones.as_py()), table_of(others.as_py())
                table = table.sort_by([("vec_id", "ascending"), ("row", "ascending")])
                right = whole_components(table, scale, LARGEST).astype(np.float64)
                ids, rows, labels = (table.column(c).to_numpy() for c in ("vec_id", "row", "label"))
                for at in range(0, asked.num_rows, ANCHORS):
                    part = asked.slice(at, ANCHORS)
                    left = whole_components(part, scale, LARGEST).astype(np.float64)
                    scores = (left @ right.T).astype(np.int64)
                    own, own_row, own_label = (part.column(c).to_numpy() for c in ("vec_id", "row", "label"))
                    chosen = choose(part, scores, own_label[:, None] == labels) & (own_row[:, None] != rows)
                    i, j = np.nonzero(chosen)
                    yield pa.RecordBatch.from_pydict({"anchor": own[i], "anchor_row": own_row[i], "score": scores[i, j],
                                                      "id": ids[j], "row": rows[j]})

    return anchors.withColumnRenamed("block", "anchors").crossJoin(blocks).mapInArrow(score, PAIRS)


def pack_keys(pairs: pa.RecordBatch, kind: int) -> pa.RecordBatch:
    """One sortable key for each pair."""
    keys = np.zeros(pairs.num_rows, dtype=KEY_TYPE)
    sign = np.int64(-SIGN)
    for name in ("anchor", "anchor_row", "id", "row"):
        keys[name] = (pairs.column(name).to_numpy() ^ sign).view(np.uint64)
    keys["score"] = ~(pairs.column("score").to_numpy() ^ sign).view(np.uint64)
    keys["kind"] = kind
    raw = keys.tobytes()
    return pa.RecordBatch.from_pydict({"key": pa.array([raw[i:i + KEY.size] for i in range(0, len(raw), KEY.size)], pa.binary())})


def emit_negatives(keys: Iterator[tuple[bytes, None]], positives: int, negatives: int,
                   percent: int) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Read sorted keys once: positives open windows of scores, other rows fall into the open ones."""
    anchor, windows = None, []
    for key, _ in keys:
        *owner, turned, kind, name, _ = KEY.unpack(key)
        if owner != anchor:
            anchor, windows = owner, []
        score, name = SIGN - 1 - turned, name - SIGN
        if kind == 0:
            if len(windows) < positives:
                windows.append([name, score, 0])
            continue
        for window in windows:
            if window[2] < negatives and percent * window[1] <= 100 * score:
                window[2] += 1
                yield owner[0] - SIGN, window[0], window[2], name, window[1], score


def mine_negatives(vectors: DataFrame, anchor: str, positives: int = 5, negatives: int = 5, percent: int = 80,
                   scale: float = 256.0) -> DataFrame:
    """Hard negatives for each anchor (rows for which the SQL condition `anchor` holds) and positive.

    `vectors` has vec_id, vector and a whole-number label. Components count as floor(scale * x); a
    score is the inner product with the anchor. Higher scores come first, then smaller vec_ids.
    An anchor's positives are its first `positives` other rows of the same label. Negatives are the
    first rows of other labels that score at most as high as the positive and at least `percent`
    of it. Rows with a null id or label, without a vector, or with null or non-finite components
    take no part; rows with repeated ids are rows of their own. An empty table gives no rows.
    Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = (vectors.filter(usable("vector") & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                    "vector", F.coalesce(F.expr(anchor), F.lit(False)).alias("is_anchor"))
            .withColumn("row", F.monotonically_increasing_id()))
    rows = written(rows, "vectors")
    blocks = written(in_blocks(rows.drop("is_anchor")), "vector-blocks")
    anchors = rows.filter("is_anchor").drop("is_anchor")

    def own_label(part: pa.Table, scores: np.ndarray, same: np.ndarray) -> np.ndarray:
        return best(scores, same, positives + 1)  # one more, as the anchor itself may be among them

    first = Window.partitionBy("anchor_row").orderBy(F.desc("score"), "id", "row")
    near = (_compare(written(in_blocks(anchors), "anchor-blocks"), blocks, scale, own_label).withColumn("place", F.row_number().over(first))
            .filter(F.col("place") <= positives).drop("place"))
    near = written(near, "positives")
    scores = near.groupBy("anchor_row").agg(F.collect_set("score").alias("positives"))  # a few for each anchor
    asked = anchors.join(scores, anchors["row"] == scores["anchor_row"]).select(*anchors.columns, "positives")

    def below_positives(part: pa.Table, scores: np.ndarray, same: np.ndarray) -> np.ndarray:
        sets = part.column("positives").to_pylist()
        chosen = np.zeros(scores.shape, dtype=bool)
        for turn in range(max(map(len, sets))):
            rows = np.flatnonzero([len(s) > turn for s in sets])
            top = np.array([sets[i][turn] for i in rows])[:, None]
            inside = ~same[rows] & (scores[rows] <= top) & (100 * scores[rows] >= percent * top)
            chosen[rows] |= best(scores[rows], inside, negatives)
        return chosen

    def keyed(kind: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        return lambda batches: (pack_keys(batch, kind) for batch in batches)

    far = _compare(written(in_blocks(asked), "anchor-blocks"), blocks, scale, below_positives)
    keys = written(near.mapInArrow(keyed(0), "key binary").union(far.mapInArrow(keyed(1), "key binary")), "score-keys")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    streams = (keys.rdd.map(lambda row: (bytes(row[0]), None))
               .repartitionAndSortWithinPartitions(partitions, lambda key: zlib.crc32(key[:16]))
               .mapPartitions(lambda rows: emit_negatives(rows, positives, negatives, percent)))
    return spark.createDataFrame(streams, NEGATIVES, verifySchema=False)


def mine_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; one label in seven is taken one class further."""
    label = F.expr("if(vec_id % 7 = 0, (cast(label as long) + 1) % 10, label)")
    vectors = read_table(spark, folder, "embeddings").withColumnRenamed("embedding", "vector").withColumn("label", label)
    return mine_negatives(vectors, anchor="vec_id % 100 = 0")
