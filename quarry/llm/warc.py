"""Web archives (WARC 1.1) written in a fixed order, and read back.

Records are range-sorted by id, cut into ranges of similar size, and written
as one gzip member each; a file is rolled once its compressed size reaches the
limit.  Record headers, block lengths and digests are always made anew from the
payload.  Files are written under temporary names, renamed, and become visible
only through the manifest, which is written last.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.llm.shared import joined, staged, sums_before

VERSION = b"WARC/1.1\r\n"
MANIFEST = "manifest.jsonl"
#: Bytes that a record takes besides its payload, about.
HEAD_BYTES = 700
#: Files renamed at the same time.
RENAMES = 32

HEX = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload) -> F.Column:
    """The bare upper-case base32 SHA-1 of a string or binary column, in Spark's own functions."""
    digest = F.sha1(payload)
    return F.concat(
        *(F.translate(F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0"), HEX, BASE32) for i in range(1, 41, 5))
    )


def _record(page: int | None, url: str | None, payload: bytes, digest: str, first: int | None) -> bytes:
    """One record: a response with its payload, or a revisit that refers to page ``first``."""

    def record_id(x: int | None, of: str) -> str:
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{x}:{of}')}>"

    revisit = first is not None
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = head if revisit else head + payload
    lines = [
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {record_id(page, digest)}",
        f"WARC-Target-URI: {' '.join((url or 'about:blank').split())}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"WARC-Block-Digest: sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
        f"X-Payload-Length: {len(payload)}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if page is not None:
        lines.append(f"X-Page-ID: {page}")
    if revisit:
        lines += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: {record_id(first, digest)}",
            f"X-Refers-To-Page-ID: {first}",
        ]
    return VERSION + "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _member(record: bytes) -> bytes:
    """A gzip member that ends with a zero byte, which is then left off: the text writer adds it as its separator.

    The last byte is the top byte of the record's length.  A record of 16 MiB or
    more is followed by an empty member, whose last byte is zero.
    """
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    data = packer.compress(record) + packer.flush()
    if data[-1]:
        empty = zlib.compressobj(6, zlib.DEFLATED, 31)
        data += empty.compress(b"") + empty.flush()
    return data[:-1]


def _rolled(file_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, roll, size, place = None, 0, 0, 0
        out: list[tuple[str, int, bytes]] = []
        held = 0

        def batch() -> pa.RecordBatch:
            names, places, members = zip(*out)
            return pa.record_batch(
                [pa.array(names), pa.array(places, pa.int64()), pa.array(members, pa.binary())], ["file", "place", "member"]
            )

        for incoming in batches:
            columns = [incoming.column(k) for k in range(incoming.num_columns)]
            for k in range(incoming.num_rows):
                span, page, url, payload, digest, first = (c[k].as_py() for c in columns)
                if span != at:
                    at, roll, size, place = span, 0, 0, 0
                member = _member(_record(page, url, payload or b"", digest, first))
                if size and size + len(member) + 1 > file_bytes:
                    roll, size = roll + 1, 0
                size, place, held = size + len(member) + 1, place + 1, held + len(member)
                out.append((f"{at:08d}-{roll:05d}", place, member))
                if held >= 4_000_000:
                    yield batch()
                    out, held = [], 0
        if out:
            yield batch()

    return run


def _place(page: int | None, digest: str, url: str | None) -> tuple:
    """Where a record stands among all, nulls first, as Spark sorts them."""
    return page is not None, page or 0, digest, url is not None, url or ""


def _range_starts(light: DataFrame, range_bytes: int) -> list[tuple]:
    """The place of the first record of each range: one for every ``range_bytes`` of records."""
    order = ["page", "digest", "url"]
    sizes = light.groupBy(*order).agg(F.sum(F.col("bytes") + HEAD_BYTES).alias("bytes"))
    ranges = sums_before(sizes, order, "bytes").groupBy(F.expr(f"before div {range_bytes}")).agg(F.min(F.struct(*order)).alias("first"))
    return sorted(_place(*r.first) for r in ranges.select("first").collect())


def write_archives(
    pages: DataFrame,
    folder: str,
    id: str = "page_id",
    url: str = "url",
    payload: str = "html",
    range_bytes: int = 128 << 20,
    file_bytes: int = 48 << 20,
    least_revisit: int = 0,
) -> None:
    """Write one record per row of ``pages`` as archives in the new folder ``folder``.

    Of the rows with one payload of ``least_revisit`` bytes or more, those with
    the smallest id become responses and the others revisits of it.  The same
    rows give the same files, however they are partitioned: records are sorted
    by id, digest and URL, a range takes about ``range_bytes`` of them, wherever
    their ids lie, and a file ends before it passes ``file_bytes`` compressed.
    Each range is one task's work; only rows equal in all three share one at any size.

    A null payload is an empty one; a null id sorts first and is never
    referred to; a null URL becomes ``about:blank``; repeated rows are all
    written; an empty table gives an empty manifest.
    """
    spark = pages.sparkSession
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id).cast("long").alias("page"), F.col(url).cast("string").alias("url"), body.alias("payload"))
    rows = rows.withColumn("digest", base32_sha1("payload"))
    light = staged(rows.select("page", "digest", "url", F.octet_length("payload").cast("long").alias("bytes")), "archive-sizes")

    first = light.where(F.col("bytes") >= least_revisit).groupBy("digest").agg(
        F.min("page").alias("first"), F.count(F.lit(1)).alias("copies")
    )
    first = staged(first.where("copies > 1 and first is not null").select("digest", "first"), "archive-firsts")

    starts = _range_starts(light, range_bytes)

    @F.arrow_udf("int")
    def span(page: pa.Array, digest: pa.Array, url: pa.Array) -> pa.Array:
        places = map(_place, page.to_pylist(), digest.to_pylist(), url.to_pylist())
        return pa.array([bisect_right(starts, x) - 1 for x in places], pa.int32())

    refers = F.when(F.col("page").isNull() | (F.col("page") != F.col("first")), F.col("first"))
    ready = (
        joined(rows, first, "digest", "left")
        .select(span("page", "digest", "url").alias("span"), "page", "url", "payload", "digest", refers.alias("refers"))
        .repartitionById(max(1, len(starts)), "span")
        .sortWithinPartitions("span", "page", "digest", "url")
    )
    members = ready.mapInArrow(_rolled(file_bytes), "file string, place long, member binary")
    draft = f"{folder}/_writing-{uuid.uuid4().hex}"
    (
        members.sortWithinPartitions("file", "place")
        .select("file", F.col("member").cast("string").alias("value"))
        .write.partitionBy("file")
        .option("lineSep", "\0")
        .text(draft)
    )
    _publish(spark, draft, folder)


def _publish(spark: SparkSession, draft: str, folder: str) -> None:
    """Rename the drafted files, then write the manifest that makes them count."""
    Path = spark._jvm.org.apache.hadoop.fs.Path
    fs = Path(folder).getFileSystem(spark._jsc.hadoopConfiguration())

    def publish(part) -> list[dict]:
        files = sorted((x for x in fs.listStatus(part) if x.getPath().getName().startswith("part-")), key=lambda x: x.getPath().getName())
        entries = []
        for k, status in enumerate(files):
            name = f"{part.getName().removeprefix('file=')}{f'-{k}' if k else ''}.warc.gz"
            if not fs.rename(status.getPath(), Path(f"{folder}/{name}")):
                raise OSError(f"can't rename {status.getPath()} to {folder}/{name}")
            entries.append({"name": name, "bytes": status.getLen()})
        return entries

    parts = sorted((x.getPath() for x in fs.listStatus(Path(draft)) if x.isDirectory()), key=lambda p: p.getName())
    with ThreadPoolExecutor(RENAMES) as pool:
        entries = [entry for found in pool.map(publish, parts) for entry in found]
    fs.delete(Path(draft), True)
    out = fs.create(Path(f"{folder}/_{MANIFEST}"), False)
    out.write(bytearray("".join(json.dumps(x) + "\n" for x in entries).encode()))
    out.close()
    if not fs.rename(Path(f"{folder}/_{MANIFEST}"), Path(f"{folder}/{MANIFEST}")):
        raise OSError(f"can't publish {folder}/{MANIFEST}")


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records from the pieces between version lines; a payload that holds such a line is put together again."""
    schema = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
         ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
    )
    rest = b""
    for batch in batches:
        rows = []
        for piece in batch.column(0):
            piece = piece.as_py()
            if not rest and not piece:
                continue  # before the first record of a file
            data = rest + VERSION + piece if rest else piece
            head, _, block = data.partition(b"\r\n\r\n")
            fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n"))
            length = int(fields["Content-Length"])
            if len(block) < length + 4:
                rest = data
                continue
            rest = b""
            payload = block[:length].partition(b"\r\n\r\n")[2]
            kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
            if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                raise ValueError(f"{fields['WARC-Record-ID']}: the payload doesn't match its digest")
            whole = {k: int(fields[k]) if k in fields else None for k in ("X-Page-ID", "X-Refers-To-Page-ID", "X-Payload-Length")}
            rows.append(
                (whole["X-Page-ID"], fields["WARC-Target-URI"], kind, whole["X-Refers-To-Page-ID"],
                 len(payload) if kind == "response" else whole["X-Payload-Length"], digest, payload if kind == "response" else None)
            )
        if rows:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
    if rest:
        raise ValueError("an archive ends within a record")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of the archives that the manifest of ``folder`` names, digests checked.

    Files are streamed record by record, whatever their size.  Columns:
    ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` and ``payload`` (null for revisits).
    """
    names = [r.name for r in spark.read.schema("name string, bytes long").json(f"{folder}/{MANIFEST}").collect()]
    schema = (
        "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
        "payload_digest string, payload binary"
    )
    if not names:
        return spark.createDataFrame([], schema)
    text = spark.read.option("lineSep", VERSION.decode()).text([f"{folder}/{x}" for x in names])
    return text.select(F.col("value").cast("binary")).mapInArrow(_parsed, schema)
