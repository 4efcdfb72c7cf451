"""WARC archives of web pages: write them with an index, and read selected records by byte range.

Every record is a gzip member of its own, so the index (archive, offset, length, url, digest)
lets a reader fetch any record alone. Reads sort the wanted ranges of an archive and join those
that lie close together, which turns many small requests into a few large ones. Of records with
equal payloads one is stored as a response, and the others refer to it as revisits.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import new_folder, open_input, open_output, text_slices
from quarry.session import ship_package
from quarry.sources.tables import read_table

INDEX = "archive string, offset long, length long, page_id long, url string, payload_digest string"
RECORDS = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
           "url string, payload binary")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Ranges closer than this are read together, up to so many bytes at once.
READ_GAP, READ_BYTES = 64 << 10, 8 << 20


def _record_uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_of(uri: str) -> int | None:
    number = uri.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _header_text(value: str) -> str:
    """A header value on one line: control characters and per cent signs are written as %XX."""
    return "".join(f"%{ord(c):02X}" if c < " " or c in "%\x7f" else c for c in value)


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                 date: str = "1970-01-01T00:00:00Z") -> bytes:
    """One gzipped WARC record; with `refers_to` a revisit, which leaves the payload out."""
    revisit = refers_to is not None
    headers = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", _record_uri(page_id)),
               ("WARC-Date", date), ("WARC-Payload-Digest", f"sha1:{digest}"),
               ("X-Payload-Length", str(len(payload)))]
    if url is not None:
        headers.append(("WARC-Target-URI", _header_text(url)))
    if revisit:
        headers += [("WARC-Refers-To", _record_uri(refers_to)), ("WARC-Profile", REVISIT_PROFILE)]
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + (b"" if revisit else payload)
    headers += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", compresslevel=4, mtime=0)


def parse_record(raw: bytes) -> dict:
    """Fields of a gzipped record; the payload of a response must have the digest that its header states."""
    head, _, rest = gzip.decompress(raw).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")[2]
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = headers["WARC-Type"] == "revisit"
    size = int(headers["X-Payload-Length"])
    if not revisit and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"damaged payload of {headers['WARC-Record-ID']}")
    url = headers.get("WARC-Target-URI")
    return {"page_id": _page_of(headers["WARC-Record-ID"]), "payload_bytes": size, "payload_digest": digest,
            "record_type": headers["WARC-Type"], "refers_to": _page_of(headers["WARC-Refers-To"]) if revisit else None,
            "url": None if url is None else _plain_text(url), "payload": None if revisit else payload}


def _plain_text(value: str) -> str:
    first, *rest = value.split("%")
    return first + "".join(chr(int(part[:2], 16)) + part[2:] for part in rest)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write (page_id, url, html) as WARC archives in `folder` and return their index.

    Of pages with equal payloads of at least `min_revisit_bytes`, the one with the largest
    page_id is the response and the others revisit it; rows that repeat its page_id are responses
    as well. A null html is an empty payload; a null page_id never stands for a group with other
    ids. Other columns are ignored. An empty table gives an empty index. The index is stored in
    `folder` too.
    """
    spark = pages.sparkSession
    ship_package(spark)
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")
                        ).withColumn("digest", F.sha1("html"))
    originals = (rows.filter(F.octet_length("html") >= min_revisit_bytes).groupBy("digest")
                 .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("copies"))
                 .filter("copies > 1").select("digest", "original"))
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))
    records = rows.join(originals, "digest", "left").select("page_id", "url", "html", refers_to.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.gz"
        stream, at = None, 0
        for batch in text_slices(batches, "html"):
            if stream is None:
                stream, publish = open_output(path)
            index = []
            for row in batch.to_pylist():
                payload = row["html"].encode("utf-8", "surrogatepass")
                digest = payload_digest(payload)
                raw = record_bytes(row["page_id"], row["url"], payload, digest, row["refers_to"])
                stream.write(raw)
                index.append({"archive": path, "offset": at, "length": len(raw), "page_id": row["page_id"],
                              "url": row["url"], "payload_digest": digest})
                at += len(raw)
            yield pa.RecordBatch.from_pylist(index, _INDEX_ARROW)
        if stream is not None:
            publish()

    records.mapInArrow(write, INDEX).write.parquet(f"{folder}/index.parquet")
    return read_index(spark, folder)


_INDEX_ARROW = pa.schema([("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64()),
                          ("page_id", pa.int64()), ("url", pa.string()), ("payload_digest", pa.string())])
_RECORD_ARROW = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                           ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()),
                           ("payload", pa.binary())])


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(INDEX).parquet(f"{folder}/index.parquet")


def joined_ranges(ranges: Iterator[tuple[str, int, int]], gap: int = READ_GAP,
                  most: int = READ_BYTES) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Join sorted (archive, offset, length) ranges into reads: archive, start, size, and the ranges in it."""
    now: tuple[str, int, int, list[tuple[int, int]]] | None = None
    for archive, offset, length in ranges:
        if now and archive == now[0] and offset <= now[1] + now[2] + gap and offset + length - now[1] <= most:
            now = (archive, now[1], max(now[2], offset + length - now[1]), [*now[3], (offset, length)])
        else:
            if now:
                yield now
            now = (archive, offset, length, [(offset, length)])
    if now:
        yield now


def read_records(selected: DataFrame, tasks: int | None = None, payloads: bool = True) -> DataFrame:
    """Read the records that the index rows in `selected` name, in about as many tasks as archives."""
    ship_package(selected.sparkSession)
    tasks = tasks or max(selected.select("archive").distinct().count(), 1)
    wanted = [f for f in _RECORD_ARROW if payloads or f.name != "payload"]

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, int]]:
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in ("archive", "offset", "length")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, opened = None, None
        for archive, start, size, inside in joined_ranges(ranges(batches)):
            if archive != opened:
                source, opened = open_input(archive), archive
            raw = source.read_at(size, start)
            rows = [parse_record(raw[a - start:a - start + n]) for a, n in inside]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(wanted))

    schema = RECORDS if payloads else RECORDS.removesuffix(", payload binary")
    return (selected.select("archive", "offset", "length").repartitionByRange(tasks, "archive", "offset")
            .sortWithinPartitions("archive", "offset").mapInArrow(read, schema))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives and list what reading every record back gives."""
    index = write_archives(read_table(spark, folder, "pages"), new_folder(spark, "warc"))
    return read_records(index, payloads=False).drop("url")
