"""Web archives: writing pages as WARC records and reading them back.

Payloads travel in chunked transfer framing, and long ones are cut into a first
record and continuation records.  A payload that was stored before is not
written again: its page gets a revisit record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetrail.session import written

#: Bytes of one record's block; longer blocks continue in further records.
SEGMENT = 16 << 10
CHUNK = 4 << 10
RECORDS_PER_FILE = 2000
#: Bytes of records that a reader hands on at a time.
HELD = 8 << 20
_DATE = "2025-01-01T00:00:00Z"


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a binary column in upper-case base32, as WARC headers have it."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: str, record_id: str, block: bytes, *headers: str) -> bytes:
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{record_id}>",
             f"WARC-Date: {_DATE}", *headers, f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def _page_records(record_id: str, url: str, payload: bytes, digest: str,
                  first: str | None, segment: int) -> Iterator[bytes]:
    """One page's records: a revisit of ``first``, or a response and what continues it."""
    about = [f"WARC-Target-URI: {url}"] * bool(url) + [f"WARC-Payload-Digest: sha1:{digest}"]
    if first is not None:
        head = f"HTTP/1.1 200 OK\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
        yield _record("revisit", record_id, head, *about, f"WARC-Refers-To: <{first}>",
                      "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                      "Content-Type: application/http;msgtype=response")
        return
    chunks = [payload[i:i + CHUNK] for i in range(0, len(payload), CHUNK)]
    block = b"".join([b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n",
                      *[b"%x\r\n%b\r\n" % (len(c), c) for c in chunks], b"0\r\n\r\n"])
    about.append("Content-Type: application/http;msgtype=response")
    if len(block) <= segment:
        yield _record("response", record_id, block, *about)
        return
    parts = [block[i:i + segment] for i in range(0, len(block), segment)]
    yield _record("response", record_id, parts[0], *about, "WARC-Segment-Number: 1")
    for i, part in enumerate(parts[1:], 2):
        total = [f"WARC-Segment-Total-Length: {len(block)}"] * (i == len(parts))
        yield _record("continuation", f"{record_id}:{i}", part, f"WARC-Segment-Number: {i}",
                      f"WARC-Segment-Origin-ID: <{record_id}>", *total)


def write_archive(pages: DataFrame, path: str, segment: int = SEGMENT) -> None:
    """Write ``page_id, url, html`` rows as compressed WARC files in a new folder.

    Of equal payloads, the page with the smallest id is a response and the
    others revisit it.  A null ``html`` is an empty payload; rows that are equal
    in id and payload are all responses.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    record_id = F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
                         F.lit(":"), F.col("digest"))
    rows = pages.select("page_id", "url", payload.alias("payload"),
                        payload_digest(payload).alias("digest"))
    # Only digests that repeat can make a page a revisit.
    firsts = (rows.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1))
                                         .alias("n")).where("n > 1").select("digest", "first"))
    own = written(rows.select("page_id", "digest").join(firsts, "digest")
                  .where("page_id > first or page_id is null and first is not null")
                  .select("page_id", "digest", "first").distinct(), "revisits")
    rows = rows.join(own.select(F.col("page_id").alias("p"), F.col("digest").alias("d"), "first"),
                     F.col("page_id").eqNullSafe(F.col("p")) & (F.col("digest") == F.col("d")),
                     "left")
    rows = rows.select(
        record_id.alias("id"), F.coalesce("url", F.lit("")).alias("url"), "payload", "digest",
        F.concat(F.lit("urn:page:"), F.col("first").cast("string"), F.lit(":"), F.col("digest"))
        .alias("first"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*[c.to_pylist() for c in batch.columns]):
                url = "".join(row[1].split())
                # The writer ends each value with a line feed, so the last one is left out.
                records = [r[:-1] for r in _page_records(row[0], url, *row[2:], segment)]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["value"])

    (rows.mapInArrow(encode, "value binary").select(F.col("value").cast("string"))
     .write.option("compression", "gzip").option("lineSep", "\n")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of a WARC file, one at a time."""
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record begins with {line[:40]!r}")
        headers = _headers(iter(lambda: file.readline().rstrip(b"\r\n"), b""))
        size = int(headers["content-length"])
        block = file.read(size)
        if len(block) < size:
            raise ValueError(f"record {headers.get('warc-record-id')} is cut short")
        yield headers, block


def _headers(lines: Iterable[bytes]) -> dict[str, str]:
    """Values by name in lower case; those of a repeated name are joined by commas."""
    found, name = {}, ""
    for line in lines:
        text = line.decode("utf-8", "replace")
        if text[:1] in (" ", "\t") and name:  # goes on from the line before
            found[name] += " " + text.strip()
            continue
        name, _, value = text.partition(":")
        name = name.strip().lower()
        found[name] = f"{found[name]}, {value.strip()}" if name in found else value.strip()
    return found


def http_payload(block: bytes) -> bytes:
    """The body of an HTTP message as it was before transfer: unchunked and unpacked.

    Its ``Content-Encoding`` belongs to the payload and stays.
    """
    head, _, body = block.partition(b"\r\n\r\n")
    codings = _headers(head.split(b"\r\n")[1:]).get("transfer-encoding", "").lower()
    for coding in reversed([c.strip() for c in codings.split(",")]):
        if coding == "chunked":
            body = _unchunked(body)
        elif coding in ("gzip", "x-gzip"):
            body = gzip.decompress(body)
        elif coding == "deflate":
            body = zlib.decompress(body)
    return body


def _unchunked(body: bytes) -> bytes:
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        at = end + 2 + size
        if body[at:at + 2] != b"\r\n":
            raise ValueError("a chunk is cut short")
        out.append(body[end + 2:at])
        at += 2


def _facts(payload: bytes) -> tuple[int, str]:
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


_READ = ("origin string, segment int, total bigint, kind string, refers_to string, "
         "payload_bytes bigint, payload_digest string, block binary")


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of files, unpacked one by one; blocks stay only where a payload spans records."""
    for batch in batches:
        for content in batch.column("content"):
            file = pa.BufferReader(content.as_buffer())
            packed = content.as_buffer()[:2].to_pybytes() == b"\x1f\x8b"
            rows, held = [], 0
            for headers, block in _records(gzip.open(file) if packed else io.BufferedReader(file)):
                own = headers["warc-record-id"]
                segment = int(headers.get("warc-segment-number", 0))
                kind, size, digest = headers["warc-type"], None, None
                if kind == "revisit":
                    length = _headers(block.split(b"\r\n")[1:]).get("content-length")
                    size = int(length) if length else None
                    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
                elif kind == "response" and not segment:
                    size, digest = _facts(http_payload(block))
                elif kind not in ("response", "continuation"):
                    continue
                total = headers.get("warc-segment-total-length")
                rows.append((headers.get("warc-segment-origin-id", own), segment,
                             total and int(total), kind, headers.get("warc-refers-to"), size, digest,
                             block if segment else None))
                held += len(block) if segment else 200
                if held > HELD:
                    yield _as_batch(rows)
                    rows, held = [], 0
            yield _as_batch(rows)


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.int32(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(),
             pa.binary()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * len(kinds), kinds)],
        [x.split()[0] for x in _READ.split(", ")])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row for each response and revisit of the WARC files in a folder.

    ``record_id, record_type, refers_to`` (of a revisit, the record it repeats),
    ``payload_bytes, payload_digest``.  Continuation records are grouped by the
    record they continue, put in order and checked against the total length;
    then the chunked framing is taken off.  Missing parts raise an error.
    """
    parts = (spark.read.format("binaryFile").load(path).select("content")
             .mapInArrow(_read_files, _READ))
    whole = parts.groupBy("origin").agg(
        F.count_if(F.col("kind") != "continuation").alias("times"),
        F.max(F.when(F.col("kind") != "continuation", F.col("kind"))).alias("kind"),
        F.max("refers_to").alias("refers_to"), F.max("total").alias("total"),
        F.max("payload_bytes").alias("payload_bytes"),
        F.max("payload_digest").alias("payload_digest"),
        F.collect_set(F.when(F.col("segment") > 0, F.struct("segment", "block"))).alias("parts"))

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pydict()
            for i, parts in enumerate(rows.pop("parts")):
                if parts:
                    parts.sort(key=lambda p: p["segment"])
                    block = b"".join(p["block"] for p in parts)
                    if ([p["segment"] for p in parts] != list(range(1, len(parts) + 1))
                            or len(block) != rows["total"][i] or not rows["times"][i]):
                        raise ValueError(f"{rows['origin'][i]} lacks a part")
                    rows["payload_bytes"][i], rows["payload_digest"][i] = _facts(
                        http_payload(block))
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows[n], k) for n, k in (
                    ("origin", pa.string()), ("kind", pa.string()), ("refers_to", pa.string()),
                    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                    ("times", pa.int64()))],
                ["record_id", "record_type", "refers_to", "payload_bytes", "payload_digest",
                 "times"])

    return (whole.mapInArrow(assemble, "record_id string, record_type string, refers_to string, "
                             "payload_bytes bigint, payload_digest string, times bigint")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))))
            .drop("times", "copy"))


def page_of(record_id: Column | str) -> Column:
    """The page id in a record id that :func:`write_archive` made."""
    return F.nullif(F.split_part(record_id, F.lit(":"), F.lit(3)), F.lit("")).cast("bigint")
