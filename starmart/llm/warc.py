"""Web archives (WARC): writing pages, and reading archives that may be damaged.

Writing is a DataFrame job: every page becomes one record, and pages whose
payload another page holds already become revisit records that refer to it.
Spark's own writer commits the files, so a lost task leaves no partial ones.

Reading checks each record: its version line, header, length, end and payload
digest. Where a check fails, the reader searches for the next gzip member or
version line from which a record reads well, goes on there, and reports the
bytes between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import stage
from starmart.session import broadcast_if_small

VERSION = "WARC/1.1"
LINE = "\r\n"
RECORD_END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
# Smaller payloads are stored each time: a reference would save nothing.
REVISIT_BYTES = 1000
# Files are about this large. A reader takes up to 2 GB, so none may come near that.
FILE_BYTES = 256 * 1024 * 1024
LARGEST_FILE_BYTES = 1800 * 1024 * 1024
# Pages beyond this size go to files of their own, so that a few do not make all files small.
LARGE_PAGE_BYTES = 1024 * 1024
HEADER_BYTES = 1000
# The reader's step through a file.
CHUNK_BYTES = 4 * 1024 * 1024

GZIP_START = b"\x1f\x8b\x08"
_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[0-9]\r\n")
START_BYTES = len(b"WARC/1.1\r\n")
RECORD_SCHEMA = ("path string, offset long, length long, record_type string, record_id string, "
                 "target_uri string, refers_to string, payload_digest string, payload_length long, "
                 "payload binary, problem string")


def archive_records(pages: DataFrame, date: str) -> DataFrame:
    """``record``, a string, and whether it is ``large``, for every row of ``pages`` (page_id, url, html).

    Of pages with equal payloads of at least ``REVISIT_BYTES``, the one with the
    largest page_id is stored and the others refer to it. A null html is an
    empty payload. Pages without a url are filed under their record id.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("payload"),
                         F.sha1(payload.cast("binary")).alias("digest"),
                         F.octet_length(payload).cast("long").alias("bytes"),
                         (record_bytes() > LARGE_PAGE_BYTES).alias("large"))
    repeated = stage(pages.where(F.col("bytes") >= REVISIT_BYTES).groupBy("digest")
                     .agg(F.max("page_id").alias("stored"), F.count("*").alias("copies"))
                     .where("copies > 1").drop("copies"), "repeated-payloads")
    joined = pages.join(broadcast_if_small(repeated), "digest", "left")
    revisit = F.col("stored").isNotNull() & (F.col("page_id") < F.col("stored"))
    block = F.when(revisit, F.lit(HTTP_HEAD)).otherwise(F.concat(F.lit(HTTP_HEAD), F.col("payload")))
    url = F.regexp_replace(F.coalesce("url", page_urn(F.col("page_id"))), r"\s", "%20")

    def field(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(LINE))

    return joined.select(F.concat(
        F.lit(VERSION + LINE),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", F.concat(F.lit("<"), page_urn(F.col("page_id")), F.lit(">"))),
        field("WARC-Date", F.lit(date)),
        field("WARC-Target-URI", url),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, F.concat(
            field("WARC-Profile", F.lit(REVISIT_PROFILE)),
            field("WARC-Refers-To", F.concat(F.lit("<"), page_urn(F.col("stored")), F.lit(">"))),
            field("X-Payload-Length", F.col("bytes")))).otherwise(""),
        field("Content-Type", F.lit("application/http; msgtype=response")),
        field("Content-Length", F.octet_length(block)),
        F.lit(LINE), block).alias("record"), "large")


def page_urn(page_id: Column) -> Column:
    return F.concat(F.lit("urn:page:"), page_id.cast("string"))


def page_of(urn: Column) -> Column:
    """The page_id in a record id that ``archive_records`` wrote, else null."""
    return F.nullif(F.regexp_extract(urn, r"^<?urn:page:(-?\d+)>?$", 1), F.lit("")).cast("long")


def record_bytes() -> Column:
    """About how many bytes a page's record takes, at most."""
    return F.coalesce(F.octet_length("html"), F.lit(0)) + 3 * F.coalesce(F.octet_length("url"), F.lit(0)) + HEADER_BYTES


def records_per_file(mean_bytes: float, most_bytes: int) -> int:
    """Records that fill a file on average, and cannot overfill it even if all are the largest."""
    return int(max(1, min(FILE_BYTES // mean_bytes, LARGEST_FILE_BYTES // most_bytes)))


def write_archives(pages: DataFrame, folder: str, date: str) -> None:
    """Write ``pages`` as uncompressed WARC files into a new folder.

    Files stay under ``LARGEST_FILE_BYTES`` unless a single page is larger.
    """
    large = F.col("bytes") > LARGE_PAGE_BYTES
    sizes = (pages.select(record_bytes().alias("bytes")).groupBy(large.alias("large"))
             .agg(F.avg("bytes").alias("mean"), F.max("bytes").alias("most")).orderBy("large").collect())
    records = archive_records(pages, date)
    for size in sizes or [None]:
        own = records if len(sizes) < 2 else records.where(F.col("large") == size.large)
        (own.select("record").write.mode("append").option("lineSep", RECORD_END)
         .option("maxRecordsPerFile", records_per_file(size.mean, size.most) if size else 0).text(folder))


class _Window:
    """A stretch of a file that grows at its end and is dropped at its start."""

    def __init__(self, chunks: Iterable[bytes]):
        self.chunks = iter(chunks)
        self.data = bytearray()
        self.offset = 0

    def fill(self, size: int) -> bool:
        """Read on until ``size`` bytes are here; False if the file ends before."""
        while len(self.data) < size:
            chunk = next(self.chunks, None)
            if chunk is None:
                return False
            self.data += chunk
        return True

    def drop(self, size: int) -> None:
        del self.data[:size]
        self.offset += size


class Damaged(ValueError):
    """A record that fails a check."""


def _read_record(window: _Window) -> tuple[int, dict]:
    """The plain record at the window's start, and its size."""
    window.fill(START_BYTES)
    if not window.data.startswith(b"WARC/1."):
        raise Damaged("no version line")
    searched = 0
    while (head_end := window.data.find(b"\r\n\r\n", max(0, searched - 3))) < 0:
        searched = len(window.data)
        if not window.fill(searched + 1):
            raise Damaged("the header does not end")
    fields = {}
    for line in bytes(window.data[:head_end]).split(b"\r\n")[1:]:
        name, colon, value = line.partition(b":")
        if not colon:
            raise Damaged("header line without a colon")
        fields[name.strip().lower().decode("latin-1")] = value.strip().decode("utf-8", "replace")
    length = fields.get("content-length", "")
    if not (length.isascii() and length.isdigit()):
        raise Damaged("no content length")
    start, end = head_end + 4, head_end + 4 + int(length)
    if not window.fill(end + 4) or window.data[end:end + 4] != b"\r\n\r\n":
        raise Damaged("the record does not end where its length says")
    payload = bytes(window.data[start:end])
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(b"\r\n\r\n")[2]
    kind = fields.get("warc-type", "")
    digest = _hex_digest(fields.get("warc-payload-digest"))
    if digest and kind != "revisit" and digest != hashlib.sha1(payload).hexdigest():
        raise Damaged("the payload does not match its digest")
    size = fields.get("x-payload-length", "") if kind == "revisit" else str(len(payload))
    return end + 4, {
        "record_type": kind, "record_id": fields.get("warc-record-id"),
        "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to"),
        "payload_digest": digest, "payload_length": int(size) if size.isdigit() else None,
        "payload": payload}


def _hex_digest(value: str | None) -> str | None:
    """A sha1 digest field as hex, from hex or base 32; None for other kinds."""
    algorithm, _, digest = (value or "").partition(":")
    if algorithm.lower() != "sha1" or len(digest) not in (32, 40):
        return None
    try:
        return digest.lower() if len(digest) == 40 else base64.b32decode(digest.upper()).hex()
    except ValueError as error:
        raise Damaged("the payload digest is not readable") from error


def _read_member(window: _Window) -> tuple[int, list[dict]]:
    """The records of the gzip member at the window's start, and its size."""
    unzip, parts, at = zlib.decompressobj(31), [], 0
    while not unzip.eof:
        if not window.fill(at + 1):
            raise Damaged("the gzip member is cut off")
        piece = bytes(window.data[at:])
        try:
            parts.append(unzip.decompress(piece))
        except zlib.error as error:
            raise Damaged("the gzip member is damaged") from error
        at += len(piece)
    inner, records = _Window(parts), []
    while inner.fill(1):
        size, record = _read_record(inner)
        inner.drop(size)
        records.append(record)
    return at - len(unzip.unused_data), records


def salvage(chunks: Iterable[bytes]) -> Iterator[dict]:
    """The records of one archive file in order, and its gaps.

    Each has ``offset`` and ``length`` in the file. A gap has a ``problem``,
    that of the first failed check, and no other fields.
    """
    window = _Window(chunks)
    gap_start, problem = 0, None
    while window.fill(1):
        window.fill(len(GZIP_START))
        try:
            if window.data.startswith(GZIP_START):
                size, records = _read_member(window)
            else:
                size, record = _read_record(window)
                records = [record]
        except Damaged as error:
            if problem is None:
                gap_start, problem = window.offset, str(error)
            _skip_to_start(window)
            continue
        if problem is not None:
            yield {"offset": gap_start, "length": window.offset - gap_start, "problem": problem}
            problem = None
        for record in records:
            yield {"offset": window.offset, "length": size, **record}
        window.drop(size)
    if problem is not None:
        yield {"offset": gap_start, "length": window.offset - gap_start, "problem": problem}


def _skip_to_start(window: _Window) -> None:
    """Drop bytes up to the next place where a record may start, at least one."""
    while True:
        window.fill(2 * START_BYTES)
        found = _START.search(window.data, 1)
        if found:
            return window.drop(found.start())
        # The last bytes may be the beginning of a start that the next chunk ends.
        rest = min(len(window.data) - 1, START_BYTES)
        window.drop(len(window.data) - rest)
        if not window.fill(rest + 1):
            return window.drop(len(window.data))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record and gap of the archives at ``path``: columns of ``RECORD_SCHEMA``.

    Files may be plain or gzipped, by record or as a whole, and hold up to 2 GB
    each. One task reads a file, in steps of a few megabytes.
    """
    names = [part.split()[0] for part in RECORD_SCHEMA.split(", ")]
    at = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(CHUNK_BYTES).cast("long")))
    chunks = (spark.read.format("binaryFile").load(path).where("length > 0")
              .select("path", "content", at.alias("at"))
              .select("path", F.substring("content", F.col("at").cast("int") + 1, F.lit(CHUNK_BYTES)).alias("chunk")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, kinds[n]) for n in names])
        pieces = ((batch.column(0)[i].as_py(), batch.column(1)[i].as_py())
                  for batch in batches for i in range(batch.num_rows))
        for file, own in groupby(pieces, key=lambda piece: piece[0]):
            rows, size = [], 0
            for found in salvage(chunk for _, chunk in own):
                rows.append({"path": file, **found})
                size += found["length"]
                if size >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    kinds = {name: {"long": pa.int64(), "binary": pa.binary()}.get(kind, pa.string())
             for name, kind in (part.split() for part in RECORD_SCHEMA.split(", "))}
    return chunks.mapInArrow(run, RECORD_SCHEMA)
