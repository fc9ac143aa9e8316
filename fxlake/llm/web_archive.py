"""Web captures as WARC files: writing them, reading them back and assembling each capture.

A capture is three records: the request, the response and its metadata. The
latter two name the request they belong to, and reading joins the records by
those identifiers. A payload that was captured before is not stored again: its
record is a revisit that refers to the response which holds it.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.llm.texts import stored
from fxlake.session import ship_package

BREAK = "\r\n"
SMALLEST_SHARED = 100  # bytes from which a repeated payload becomes a revisit
ID = "urn:capture:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _with_copies(pages: DataFrame) -> DataFrame:
    """Add ``copy``: 0 for a page id that occurs once, else a number that tells the rows of that id apart.

    Only if ids are repeated are the pages stored, so that the numbers stay the same.
    """
    repeated = stored(pages.groupBy("page_id").agg(F.count("*").alias("rows")).filter("rows > 1"))
    if repeated.isEmpty():
        return pages.withColumn("copy", F.lit(0).cast("long"))
    number = F.when(F.col("rows").isNotNull(), F.monotonically_increasing_id() + 1).otherwise(0)
    return stored(pages.join(repeated, "page_id", "left").withColumn("copy", number).drop("rows"))


def with_originals(pages: DataFrame) -> DataFrame:
    """Add ``copy``, ``payload_digest``, ``payload_bytes`` and ``original``, the smallest page id and copy with the same payload.

    ``original`` is the page itself for payloads under ``SMALLEST_SHARED``
    bytes. Only ids and digests are grouped, partly before the shuffle, so a
    payload that a third of all pages share is no large group. The repeated
    digests are stored first: while their table is small, Spark sends it to the
    pages instead of shuffling all payloads.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = (
        _with_copies(pages.filter(F.col("page_id").isNotNull()).select("page_id", F.coalesce("url", F.lit("")).alias("url"), payload.alias("payload")))
        .withColumn("payload_digest", F.sha2(F.col("payload").cast("binary"), 256))
        .withColumn("payload_bytes", F.octet_length("payload").cast("long"))
    )
    first = (
        pages.filter(F.col("payload_bytes") >= SMALLEST_SHARED)
        .groupBy("payload_digest").agg(F.min(F.struct("page_id", "copy")).alias("original"), F.count("*").alias("n"))
        .filter("n > 1").drop("n")
    )
    return pages.join(stored(first), "payload_digest", "left").withColumn("original", F.coalesce("original", F.struct("page_id", "copy")))


def _record(kind: str, headers: dict[str, Column | str], block: Column) -> Column:
    """One record as text. The writer ends each with the two line breaks that close a record."""
    lines = [F.lit(f"WARC/1.1{BREAK}WARC-Type: "), F.lit(kind) if isinstance(kind, str) else kind, F.lit(BREAK)]
    for name, value in headers.items():
        value = F.lit(value) if isinstance(value, str) else value
        lines.append(F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(BREAK)), F.lit("")))
    length = F.octet_length(block).cast("string")
    return F.concat(*lines, F.lit("Content-Length: "), length, F.lit(BREAK * 2), block)


def _id(part: str, of: str = "") -> Column:
    """The id of a page's record; ``of`` is the prefix of the columns that name the page."""
    copy = F.col(f"{of}copy")
    return F.concat(F.lit(f"<{ID}"), F.col(f"{of}page_id").cast("string"), F.lit(f":{part}"), F.when(copy > 0, F.concat(F.lit("+"), copy.cast("string"))).otherwise(""), F.lit(">"))


def write(pages: DataFrame, folder: str, captured_at: str = "2024-01-01T00:00:00Z", captures_per_file: int = 4000) -> None:
    """Write three records for each row of ``pages`` (page_id, url, html) as compressed WARC files.

    Null html is an empty payload. Rows without a page_id can't be referred to
    and are left out; rows that repeat one are captures of their own. Line
    breaks in a url become spaces.
    """
    pages = with_originals(pages).withColumn("url", F.regexp_replace("url", r"[\r\n]+", " "))
    revisit = F.col("original") != F.struct("page_id", "copy")
    head = F.concat(F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "), F.col("payload_bytes").cast("string"), F.lit(BREAK * 2))
    common = {"WARC-Date": captured_at, "WARC-Target-URI": F.col("url")}
    records = F.array(
        _record("request", {"WARC-Record-ID": _id("request"), **common, "Content-Type": "application/http; msgtype=request"},
                F.concat(F.lit("GET "), F.col("url"), F.lit(f" HTTP/1.1{BREAK * 2}"))),
        _record(F.when(revisit, "revisit").otherwise("response"), {
            "WARC-Record-ID": _id("response"), "WARC-Concurrent-To": _id("request"), **common,
            "WARC-Payload-Digest": F.concat(F.lit("sha256:"), F.col("payload_digest")),
            "WARC-Refers-To": F.when(revisit, _id("response", "original.")),
            "WARC-Profile": F.when(revisit, PROFILE), "Content-Type": "application/http; msgtype=response",
        }, F.concat(head, F.when(revisit, "").otherwise(F.col("payload")))),
        _record("metadata", {"WARC-Record-ID": _id("metadata"), "WARC-Concurrent-To": _id("request"), **common, "Content-Type": "application/warc-fields"},
                F.concat(F.lit("page_id: "), F.col("page_id").cast("string"), F.lit(BREAK))),
    )
    (
        pages.select(F.explode(records).alias("value")).write
        .option("lineSep", BREAK * 2).option("compression", "gzip").option("maxRecordsPerFile", 3 * captures_per_file).text(folder)
    )


FIELDS = {
    "record_id": "WARC-Record-ID", "record_type": "WARC-Type", "concurrent_to": "WARC-Concurrent-To",
    "refers_to": "WARC-Refers-To", "url": "WARC-Target-URI", "digest": "WARC-Payload-Digest",
}


def parse(archive: bytes) -> Iterator[tuple[dict[str, str], memoryview]]:
    """Headers and block of each record, found by the lengths that the records state."""
    at, view, gap = 0, memoryview(archive), (BREAK * 2).encode()
    while (end := archive.find(gap, at)) >= 0:
        lines = archive[at:end].decode().split(BREAK)
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no record starts at byte {at}")
        headers = dict(line.split(": ", 1) for line in lines[1:])
        start = end + len(gap)
        at = start + int(headers["Content-Length"])
        yield headers, view[start:at]
        at += len(gap)


def _http_parts(message: bytes) -> tuple[int, bytes]:
    """The payload length that an HTTP message states, and the payload stored in it."""
    head, _, payload = message.partition((BREAK * 2).encode())
    http = dict(line.split(": ", 1) for line in head.decode().split(BREAK)[1:])
    return int(http["Content-Length"]), payload


def read(spark: SparkSession, folder: str, keep_blocks: bool = True) -> DataFrame:
    """One row per record of all archives in ``folder``.

    ``payload_bytes`` and ``stored_digest`` come from the records' own content.
    With ``keep_blocks``, ``block`` is the payload of responses and the whole
    block of other records.
    """
    ship_package(spark)
    types = pa.schema([*((name, pa.string()) for name in FIELDS), ("payload_bytes", pa.int64()), ("stored_digest", pa.string()), *[("block", pa.binary())] * keep_blocks])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), types)], schema=types)

        for batch in batches:
            for content in batch.column(0):
                rows: list[tuple] = []
                for headers, block in parse(gzip.decompress(content.as_py())):
                    size = digest = None
                    if headers["WARC-Type"] in ("response", "revisit"):
                        size, block = _http_parts(bytes(block))
                        if headers["WARC-Type"] == "response":
                            digest = hashlib.sha256(block).hexdigest()
                    rows.append((*map(headers.get, FIELDS.values()), size, digest, *[bytes(block)] * keep_blocks))
                    if len(rows) == 512:
                        yield batch_of(rows)
                        rows = []
                if rows:
                    yield batch_of(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
    schema = ", ".join(f"{name} string" for name in FIELDS)
    return files.mapInArrow(records, f"{schema}, payload_bytes long, stored_digest string" + ", block binary" * keep_blocks)


def captures(records: DataFrame) -> DataFrame:
    """Bring the records of each capture together: one row with ``request``, ``response`` and ``metadata``.

    Responses, revisits and metadata name the request they are concurrent to;
    all meet under its identifier in a single shuffle of the columns that
    ``records`` has. A part that is missing is null.
    """
    row = F.struct(*[F.col(c) for c in records.columns])

    def part(*types: str) -> Column:
        return F.first(F.when(F.col("record_type").isin(*types), row), ignorenulls=True)

    return records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture")).agg(
        part("request").alias("request"), part("response", "revisit").alias("response"), part("metadata").alias("metadata")
    )


def page_of(record_id: Column) -> Column:
    """The page id inside a record id."""
    return F.regexp_extract(record_id, f"{ID}(.*):", 1)
