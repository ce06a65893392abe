"""Web archives: writing page captures as WARC files, and reading them back as transactions.

A capture is three records: the response (or a revisit, which points to an earlier response with
the same payload), the request, and metadata.  Request and metadata name the response in
``WARC-Concurrent-To``; reading joins them by it to one nested row for each capture.

Archives are plain or gzip files in the shared folder, written by Spark's text writer: its line
separator is the blank lines that end a record.  A reading task holds one file at a time, so
``captures_per_file`` bounds its memory.  A null payload is written as an empty one, a null address
is left out, and control characters in addresses are percent-encoded.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.llm.tables import checkpointed

END = "\r\n\r\n"
BATCH_BYTES = 4_000_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("record_id string, type string, concurrent_to string, refers_to string, target_uri string, payload_digest string, "
           "http string, fields map<string,string>, payload binary")


def digest_of(payload: bytes) -> str:
    """SHA-1 in base 32, as archives name payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def payload_digest(payload: Column) -> Column:
    @F.arrow_udf("string")
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([digest_of(p.as_py() or b"") for p in batch], pa.string())

    return digests(payload)


def record_id(kind: str, key: object) -> str:
    return f"<{uuid.UUID(bytes=hashlib.md5(f'{kind}:{key}'.encode()).digest()).urn}>"


def record(headers: dict[str, str | None], block: bytes) -> bytes:
    """One record without the blank lines that end it."""
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items() if v is not None), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + END.encode() + block


def capture_records(key: int, uri: str | None, payload: bytes, first: int | None, captured_at: str) -> bytes:
    """The records of one capture; ``first`` is the key of the capture whose payload it repeats."""
    own, digest = record_id("response", key), f"sha1:{digest_of(payload)}"
    uri = uri and "".join(c if c > "\x20" and c != "\x7f" else "".join(f"%{b:02X}" for b in c.encode()) for c in uri)
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}{END}".encode()
    about = {"WARC-Target-URI": uri, "WARC-Date": captured_at}
    answer = {"WARC-Record-ID": own, "WARC-Payload-Digest": digest, "Content-Type": "application/http;msgtype=response", **about}
    if first is None:
        response = record({"WARC-Type": "response", **answer}, head + payload)
    else:
        refers = {"WARC-Refers-To": record_id("response", first), "WARC-Profile": REVISIT_PROFILE}
        response = record({"WARC-Type": "revisit", **refers, **answer}, head)
    request = record({"WARC-Type": "request", "WARC-Record-ID": record_id("request", key), "WARC-Concurrent-To": own,
                      "Content-Type": "application/http;msgtype=request", **about}, f"GET {uri or '/'} HTTP/1.1{END}".encode())
    metadata = record({"WARC-Type": "metadata", "WARC-Record-ID": record_id("metadata", key), "WARC-Concurrent-To": own,
                       "Content-Type": "application/warc-fields", **about}, f"pageId: {key}\r\n".encode())
    return END.encode().join([response, request, metadata])


def write_archives(pages: DataFrame, path: str, key: str = "page_id", uri: str = "url", payload: str = "html", least_revisit: int = 0,
                   captured_at: str = "2025-01-01T00:00:00Z", captures_per_file: int = 2000) -> None:
    """Write a capture for every row to new archives under ``path``.

    Of rows with equal payloads of at least ``least_revisit`` bytes, the smallest key is the response
    and the others revisit it.  Keys must be unique.
    """
    rows = pages.select(F.col(key).alias("key"), F.col(uri).alias("uri"), F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"))
    digests = checkpointed(rows.select("key", F.octet_length("payload").alias("bytes"), payload_digest(F.col("payload")).alias("digest")))
    digests = digests.where(F.col("bytes") >= least_revisit)
    firsts = digests.groupBy("digest").agg(F.min("key").alias("first"), F.max("key").alias("last")).where("first < last").drop("last")
    revisits = digests.join(firsts, "digest").where("key > first").select("key", "first")

    @F.arrow_udf("binary")
    def records(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = zip(*(column.to_pylist() for column in batch), strict=True)
            yield pa.array([capture_records(*row, captured_at) for row in rows], pa.binary())

    text = rows.join(revisits, "key", "left").select(records("key", "uri", "payload", "first").cast("string"))
    text.write.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", captures_per_file).text(path)


def parsed(content: bytes) -> Iterator[dict]:
    """The records of one archive file, plain or gzip, by their declared lengths."""
    file = io.BytesIO(content)
    file = io.BufferedReader(gzip.GzipFile(fileobj=file)) if content[:2] == b"\x1f\x8b" else file
    while line := file.readline():
        if not line.strip():
            continue
        headers = {}
        while line := file.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            headers[name.lower()] = value.strip()
        block = file.read(int(headers["content-length"]))
        http, fields = None, {}
        if headers.get("content-type", "").startswith("application/http"):
            head, _, block = block.partition(END.encode())
            http = head.decode(errors="replace")
        elif headers.get("content-type") == "application/warc-fields":
            fields = dict(part.split(": ", 1) for part in block.decode(errors="replace").split("\r\n") if ": " in part)
        yield {"record_id": headers.get("warc-record-id"), "type": headers.get("warc-type"), "concurrent_to": headers.get("warc-concurrent-to"),
               "refers_to": headers.get("warc-refers-to"), "target_uri": headers.get("warc-target-uri"),
               "payload_digest": headers.get("warc-payload-digest"), "http": http, "fields": list(fields.items()), "payload": block}


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives under ``path``."""
    schema = pa.schema([(name, pa.string()) for name in ("record_id", "type", "concurrent_to", "refers_to", "target_uri", "payload_digest", "http")]
                       + [("fields", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for row in parsed(content.as_py()):
                    rows.append(row)
                    held += len(row["payload"])
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(records, RECORDS)


def transactions(records: DataFrame) -> DataFrame:
    """One nested row per capture: response or revisit, with its request and metadata.

    A capture without request or metadata has null there.
    """
    side = lambda kind: records.where(F.col("type") == kind)
    answers = records.where(F.col("type").isin("response", "revisit")).select("record_id", "target_uri", F.struct(
        "type", "refers_to", "http", F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"),
        F.coalesce(F.expr("try_cast(regexp_extract(http, '(?i)content-length: *([0-9]+)', 1) AS bigint)"), F.octet_length("payload").cast("long")).alias("payload_bytes"),
        "payload").alias("response"))
    requests = side("request").select(F.col("concurrent_to").alias("record_id"), F.struct("http").alias("request"))
    metadata = side("metadata").select(F.col("concurrent_to").alias("record_id"), F.col("fields").alias("metadata"))
    return answers.join(requests, "record_id", "left").join(metadata, "record_id", "left")
