"""Pack documents into fixed-length training sequences with little padding, keeping their order.

The documents of a task form one stream of ids. Cuts may fall at the end of a document or of a
sentence, or, at a price, inside a long sentence. Dynamic programming picks the cuts with the
least padding plus penalties. A sequence is at most `length` ids long, so the best previous cut
is the minimum of a sliding window, which a monotone queue yields in constant time.
"""

from __future__ import annotations

import uuid
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.encoding import default_vocabulary, shared_encoder
from quarry.llm.tables import text_slices
from quarry.session import ship_package
from quarry.sources.tables import read_table

#: What a cut costs, in ids of padding: at a document's end, at a sentence's end, elsewhere. Every
#: cut costs something, so full sequences are preferred to many short ones.
DOCUMENT_CUT, SENTENCE_CUT, OTHER_CUT = 12.0, 14.0, 28.0
#: Inside sentences longer than this, cuts are allowed every so many ids.
STRIDE = 64

PIECES = ("doc_id long, start long, length long, ids array<int>, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def sentence_ends(tokens: list[str]) -> np.ndarray:
    """Which ids end a sentence: those with a full stop, question or exclamation mark, or line feed last."""
    return np.array([t[-1:] in (".", "!", "?", "Ċ") for t in tokens])


def padding(size: int, length: int) -> int:
    """Ids that fill a sequence up; one whose size is a power of two stays as it is."""
    return 0 if size & (size - 1) == 0 else length - size


def choose_cuts(points: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """Indexes of the cuts with the least total padding and penalties.

    `points` are the allowed cut positions in ascending order, from 0 to the end of the stream,
    at most `length` apart; `penalties` holds the price of each. Both ends are always cuts.
    """
    at, price = points.tolist(), penalties.tolist()
    sizes = 1 << np.arange((length - 1).bit_length())  # sequences of a power of two need no padding
    index = np.full(at[-1] + length, -1)  # of each position's cut; positions before the stream count from the end
    index[points] = np.arange(len(at))
    begins = index[points[:, None] - sizes]
    exact, stops = begins[begins >= 0].tolist(), np.cumsum((begins >= 0).sum(axis=1)).tolist()
    cost, levels, back = [0.0] * len(at), [0.0] * len(at), [0] * len(at)
    queue = deque([0])  # by level, which is cost + position, ascending
    for j in range(1, len(at)):
        here = at[j]
        i = queue[0]
        while at[i] < here - length:
            queue.popleft()
            i = queue[0]
        best = levels[i] + length - here
        for k in exact[stops[j - 1]:stops[j]]:
            if cost[k] < best:
                best, i = cost[k], k
        cost[j], back[j] = best + price[j], i
        levels[j] = level = cost[j] + here
        while queue and levels[queue[-1]] >= level:
            queue.pop()
        queue.append(j)
    cuts = [len(at) - 1]
    while cuts[-1]:
        cuts.append(back[cuts[-1]])
    return cuts[::-1]


def cut_points(ids: np.ndarray, ends: np.ndarray, document_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Allowed cut positions of a stream with their penalties."""
    price = np.full(len(ids) + 1, np.inf)
    price[1:][ends[ids]] = SENTENCE_CUT
    price[document_ends] = DOCUMENT_CUT
    price[[0, len(ids)]] = 0
    points = np.flatnonzero(np.isfinite(price))
    gaps = np.diff(points)
    long = np.flatnonzero(gaps > STRIDE)
    extra = (gaps[long] - 1) // STRIDE
    inside = (np.repeat(points[long], extra)
              + STRIDE * (np.arange(extra.sum()) - np.repeat(np.cumsum(extra) - extra, extra) + 1))
    price[inside] = OTHER_CUT
    points = np.flatnonzero(np.isfinite(price))
    return points, price[points]


def pack_documents(docs: DataFrame, vocabulary: str | None = None, length: int = 1024, end_id: int = 0,
                   stream_ids: int = 1 << 20) -> DataFrame:
    """Pieces of all documents (doc_id, text): their ids and place in a sequence of at most `length` ids.

    Every document ends with `end_id`; null and empty texts have that id alone. Documents stay in
    the order in which their partition holds them, and every id lies in exactly one piece. Rows
    with repeated or null doc_ids are documents of their own. Other columns are ignored. A task
    decides on the cuts of about `stream_ids` ids at a time and carries the last, unfilled
    sequence over, so its memory doesn't grow with the table.
    """
    ship_package(docs.sparkSession)
    vocabulary, run = vocabulary or default_vocabulary(), uuid.uuid4().hex

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ends = None
        sequence = TaskContext.get().partitionId() << 33
        kept: list[tuple] = []  # (doc_ids, counts, starts, totals, ids) not yet cut
        waiting = 0

        def flush(last: bool) -> pa.RecordBatch | None:
            nonlocal sequence, kept, waiting
            names, counts, starts, totals, ids = (np.concatenate(x) for x in zip(*kept))
            document_ends = np.cumsum(counts)
            points, price = cut_points(ids, ends, document_ends)
            cuts = points[choose_cuts(points, price, length)]
            if not last:  # what follows may still fill the last sequences
                cuts = cuts[:-2] if len(cuts) > 2 else cuts[:1]
            done = int(cuts[-1])
            edges = np.union1d(cuts, document_ends[document_ends < done])
            begin, size = edges[:-1], np.diff(edges)
            doc = np.searchsorted(document_ends, begin, side="right")
            window = np.searchsorted(cuts, begin, side="right") - 1
            raw = memoryview(ids.astype("<u4").tobytes())
            out = pa.RecordBatch.from_pydict({
                "doc_id": pa.array(names[doc], mask=names[doc] == NO_ID),
                "start": starts[doc] + begin - (document_ends - counts)[doc], "length": size,
                "ids": pa.ListArray.from_arrays(edges.astype(np.int32), ids[:done].astype(np.int32)),
                "ids_crc32": pa.array([zlib.crc32(raw[4 * a:4 * (a + n)]) for a, n in zip(begin.tolist(), size.tolist())],
                                      pa.int64()),
                "doc_tokens": totals[doc], "sequence_id": sequence + window, "offset": begin - cuts[window]})
            sequence += len(cuts) - 1
            first = int(np.searchsorted(document_ends, done, side="right"))
            gone = np.maximum(done - (document_ends - counts)[first:], 0)
            kept = [(names[first:], counts[first:] - gone, starts[first:] + gone, totals[first:], ids[done:])]
            waiting = len(ids) - done
            return out

        for batch in text_slices(batches):
            if encoder is None:
                encoder = shared_encoder(vocabulary, run)
                ends = sentence_ends(encoder.token_strings())
            ids, counts = encoder.encode(batch.column("text").to_pylist())
            ids, counts = np.insert(ids, np.cumsum(counts), end_id), counts + 1
            names = batch.column("doc_id").fill_null(NO_ID).to_numpy()
            kept.append((names, counts, np.zeros_like(counts), counts, ids))
            waiting += len(ids)
            if waiting >= stream_ids:
                yield flush(False)
        if waiting:
            yield flush(True)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(pack, PIECES)


#: Stands for a null document id inside a task.
NO_ID = -(1 << 63)


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 ids."""
    return pack_documents(read_table(spark, folder, "documents"))
