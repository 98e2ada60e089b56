"""Archive web pages as WARC files, and read archives back as captures."""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_LINE = "\r\n"
_RECORD = (
    "type string, record_id string, concurrent_to string, refers_to string, target_uri string, "
    "payload_digest string, head string, payload binary"
)

# Records parsed from an archive are handed on in batches of about this size.
BATCH_BYTES = 16 << 20

# Most bytes of a record in one gzip member; the highest byte of its size is zero.
MEMBER_BYTES = (1 << 24) - 1


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base32, as archives write it: 40 bits become 8 digits."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(payload), at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(fields: dict[str, Column | str], block: Column) -> Column:
    """One record without the two line breaks that end it. Null fields are left out."""
    lines = [F.concat(F.lit(f"{name}: "), F.lit(value)) for name, value in fields.items()]
    head = F.concat_ws(_LINE, F.lit("WARC/1.1"), *lines, F.concat(F.lit("Content-Length: "), F.octet_length(block)))
    return F.concat(head, F.lit(_LINE * 2), block)


def write_archives(pages: DataFrame, path: str) -> None:
    """Write each page as a request, a response and a metadata record to gzip files in ``path``.

    Each record is a gzip member of its own, so readers can start at any of
    them. One of 16 MB or more takes several members. The files are named
    ``.txt``, as Spark's text writer stores them.

    Of the pages with equal payloads (``html`` as UTF-8; null counts as empty),
    the one with the greatest ``page_id`` is stored as a response. The others
    are ``revisit`` records that refer to it and hold no payload. A page with a
    null id is always a response. Repeated rows are written each time. A null
    ``url`` leaves out the target; line breaks in one are percent-encoded.
    Other columns are not read. ``path`` must not exist yet.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    digests = pages.where("page_id is not null").select("page_id", payload_digest(F.col("html")).alias("digest"))
    # Stored first, so that the next join can split pages that share a payload.
    copies = digests.groupBy("digest").agg(F.max("page_id").alias("original"), F.min("page_id").alias("least"))
    copies = copies.where("least < original").drop("least").checkpoint()
    revisits = digests.join(copies, "digest").where("page_id < original").select("page_id", "digest", "original").distinct()

    def record_id(page_id: str, kind: str) -> Column:
        return F.concat(F.lit("<urn:capture:"), F.coalesce(F.col(page_id).cast("string"), F.lit("")), F.lit(":"), "digest", F.lit(f":{kind}>"))

    pages = pages.withColumn("digest", payload_digest(F.col("html"))).join(revisits, ["page_id", "digest"], "left")
    uri = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    common = {"WARC-Date": F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'"), "WARC-Target-URI": uri}
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_LINE}Content-Type: text/html; charset=utf-8{_LINE}Content-Length: "),
        F.octet_length("html"),
        F.lit(_LINE * 2),
    )
    first = F.col("original").isNull()
    response = _record(
        {
            "WARC-Type": F.when(first, "response").otherwise("revisit"),
            "WARC-Record-ID": record_id("page_id", "response"),
            **common,
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
            "WARC-Refers-To": F.when(~first, record_id("original", "response")),
            "WARC-Profile": F.when(~first, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            "Content-Type": "application/http;msgtype=response",
        },
        F.concat(http, F.when(first, F.col("html")).otherwise("")),
    )
    request = _record(
        {
            "WARC-Type": "request",
            "WARC-Record-ID": record_id("page_id", "request"),
            "WARC-Concurrent-To": record_id("page_id", "response"),
            **common,
            "Content-Type": "application/http;msgtype=request",
        },
        F.concat(F.lit("GET "), F.coalesce(uri, F.lit("/")), F.lit(f" HTTP/1.1{_LINE * 2}")),
    )
    metadata = _record(
        {
            "WARC-Type": "metadata",
            "WARC-Record-ID": record_id("page_id", "metadata"),
            "WARC-Concurrent-To": record_id("page_id", "response"),
            **common,
            "Content-Type": "application/warc-fields",
        },
        F.concat_ws(_LINE, F.concat(F.lit("page-id: "), "page_id"), F.concat(F.lit("original-page-id: "), "original")),
    )
    records = pages.select(F.explode(F.array(*[r.cast("binary") for r in (request, response, metadata)])).alias("value"))
    # The writer ends each record with the zero that ``_compress`` leaves out.
    members = records.mapInArrow(_compress, "value binary").select(F.col("value").cast("string"))
    members.write.option("lineSep", "\0").option("compression", "none").text(path)


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each record as gzip, without the last byte.

    A gzip member ends with its unpacked size in four bytes, the highest last;
    that is always zero, as a member holds less than ``MEMBER_BYTES``.
    """
    for batch in batches:
        members = []
        for record in batch.column(0):
            record = record.as_py() + (_LINE * 2).encode()
            parts = (record[at : at + MEMBER_BYTES] for at in range(0, len(record), MEMBER_BYTES))
            members.append(b"".join(gzip.compress(part, 6, mtime=0) for part in parts)[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], names=["value"])


class GzipMembers(io.RawIOBase):
    """Unpacks gzip content of many small members, such as one per record.

    ``gzip.open`` copies up to 128 KB that follow a member each time one ends;
    here it is at most ``STEP`` bytes.
    """

    STEP = 4096

    def __init__(self, packed: bytes):
        self._packed, self._at, self._member = memoryview(packed), 0, None

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while True:
            if self._member is None or self._member.eof:
                # Zeros may fill up the space between members.
                while self._packed[self._at : self._at + 1] == b"\0":
                    self._at += 1
                if self._at == len(self._packed):
                    return 0
                self._member = zlib.decompressobj(wbits=31)
            step = self._packed[self._at : self._at + self.STEP]
            data = self._member.decompress(step, len(buffer))
            self._at += len(step) - len(self._member.unused_data if self._member.eof else self._member.unconsumed_tail)
            if data:
                buffer[: len(data)] = data
                return len(data)
            if not step and not self._member.eof:
                raise EOFError("The archive ends within a gzip member")


def _parse(archive: io.BufferedIOBase) -> Iterator[dict[str, object]]:
    while line := archive.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while line := archive.readline().rstrip(b"\r\n"):
            name, _, value = line.partition(b":")
            fields[name.decode().lower()] = value.strip().decode()
        block = archive.read(int(fields["content-length"]))
        head, payload = "", block
        if fields.get("content-type", "").startswith("application/http"):
            start, _, payload = block.partition(b"\r\n\r\n")
            head = start.decode(errors="replace")
        yield {
            "type": fields["warc-type"],
            "record_id": fields["warc-record-id"],
            "concurrent_to": fields.get("warc-concurrent-to"),
            "refers_to": fields.get("warc-refers-to"),
            "target_uri": fields.get("warc-target-uri"),
            "payload_digest": fields.get("warc-payload-digest"),
            "head": head,
            "payload": payload,
        }


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the gzip archives in ``path``.

    ``head`` holds the HTTP head of a request or response, ``payload`` what
    follows it, or the whole block of any other record. Each archive is
    unpacked as a stream, so only its compressed bytes are held at once.
    """
    result = pa.schema([(c, pa.binary() if c == "payload" else pa.string()) for c in (x.split()[0] for x in _RECORD.split(", "))])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for row in _parse(io.BufferedReader(GzipMembers(content.as_py()), 1 << 16)):
                    rows.append(row)
                    size += len(row["payload"]) + 500
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, result)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, result)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, _RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Join the records of each capture into one row.

    Returns ``capture_id``, ``target_uri``, and the structs ``response``
    (``type``, ``refers_to``, ``payload_digest``, ``head``, ``payload``),
    ``request`` (``head``) and ``metadata`` (``payload``). Requests and
    metadata find their response, or revisit, by its record id; what is
    missing is null. Repeated responses give a row each.
    """
    responses = records.where("type in ('response', 'revisit')").select(
        F.col("record_id").alias("capture_id"), "target_uri", F.struct("type", "refers_to", "payload_digest", "head", "payload").alias("response")
    )
    others = records.where("type in ('request', 'metadata') and concurrent_to is not null")
    joined = others.groupBy(F.col("concurrent_to").alias("capture_id")).agg(
        F.max(F.when(F.col("type") == "request", F.struct("head"))).alias("request"),
        F.max(F.when(F.col("type") == "metadata", F.struct(F.col("payload").cast("string").alias("payload")))).alias("metadata"),
    )
    return responses.join(joined, "capture_id", "left").select("capture_id", "target_uri", "request", "response", "metadata")
