"""Web archives (WARC) whose payloads are stored once, under a digest of their bytes.

An archive is a folder of two tables. ``payloads`` holds every distinct payload,
compressed, under its SHA-256; ``heads`` holds each record's exact headers and the
digest of its payload. Joining them gives back the original records byte for byte, and the
digest of every payload is checked on the way. ``write_files`` and
``read_files`` exchange records with other tools as WARC 1.1 files.

A record here is two byte strings: ``head``, the WARC header with the blank line
after it and the HTTP header if it has one, and ``payload``, the rest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import groupby

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.sources.readers import join_path

#: Ends a header, and follows every record.
GAP = "\r\n\r\n"
_GAP = GAP.encode()
_LENGTH = re.compile(rb"^content-length:[ \t]*(\d+)", re.I | re.M)
_HTTP = re.compile(rb"^content-type:[ \t]*application/http", re.I | re.M)
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: Parsed records are handed on once they hold this many bytes.
_BATCH_BYTES = 16 << 20


def base32_sha1(data: Column) -> Column:
    """SHA-1 of binary ``data`` in upper-case base 32, as WARC headers label payloads."""
    digits = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    twenty_bits = [F.lpad(F.conv(F.substring(F.sha1(data), start, 5), 16, 32), 4, "0") for start in range(1, 41, 5)]
    return F.translate(F.concat(*twenty_bits), *digits)


def _in_header(url: Column) -> Column:
    """An address without the characters that would end its header line."""
    for char in " \t\r\n":
        url = F.replace(url, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return url


def _page_heads(captures: DataFrame, least_bytes: int, captured: str) -> DataFrame:
    """``head`` and ``digest`` (NULL for a revisit, which has no payload of its own) of every capture."""
    found = captures.groupBy("page_id", "url", "digest", "label", "n_bytes").agg(F.count(F.lit(1)).alias("copies"))
    newest = found.groupBy("digest").agg(F.max(F.struct("page_id", "url")).alias("newest"))
    # Rows that repeat in full are records of their own; the first of them counts as the newest.
    each = found.join(newest, "digest").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    is_newest = (F.col("copy") == 1) & F.struct("page_id", "url").eqNullSafe(F.col("newest"))
    each = each.withColumn("revisits", (F.col("n_bytes") >= least_bytes) & ~is_newest)

    def name(page_id: str, url: str, copy: Column) -> Column:
        number = F.coalesce(F.col(page_id).cast("string"), F.lit(""))
        return F.concat(F.lit("<urn:x-page:"), number, F.lit(":"), F.hex(F.xxhash64(url, "digest", copy)), F.lit(">"))

    def line(field: str, value: Column | str) -> Column:
        """A header line, left out where its value is NULL."""
        return F.coalesce(F.concat(F.lit(f"{field}: "), value if isinstance(value, Column) else F.lit(value), F.lit("\r\n")), F.lit(""))

    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\n"), line("Content-Type", "text/html; charset=UTF-8"), line("Content-Length", F.col("n_bytes").cast("string")),
        F.lit("\r\n"),
    )
    size = F.octet_length("http") + F.when(F.col("revisits"), 0).otherwise(F.col("n_bytes"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(F.col("revisits"), "revisit").otherwise("response")),
        line("WARC-Record-ID", name("page_id", "url", F.col("copy"))), line("WARC-Date", captured),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "label")), line("Content-Type", "application/http; msgtype=response"),
        line("Content-Length", size.cast("string")),
        F.when(F.col("revisits"), F.concat(
            line("WARC-Profile", _REVISIT), line("WARC-Refers-To", name("newest.page_id", "newest.url", F.lit(1).cast("long"))),
            line("WARC-Refers-To-Target-URI", _in_header(F.col("newest.url"))),
        )).otherwise(""),
        line("WARC-Target-URI", _in_header(F.col("url"))), F.lit("\r\n"),
    )
    return each.withColumn("http", http).select(
        F.concat(header, "http").cast("binary").alias("head"), F.when(~F.col("revisits"), F.col("digest")).alias("digest")
    )


def _packed(payloads: pa.Array) -> pa.Array:
    compressor = zstandard.ZstdCompressor()
    return pa.array([compressor.compress(p.as_py()) for p in payloads], pa.binary())


def _unpacked(payloads: pa.Array) -> pa.Array:
    decompressor = zstandard.ZstdDecompressor()
    return pa.array([decompressor.decompress(p.as_py()) for p in payloads], pa.binary())


def _write(heads: DataFrame, payloads: DataFrame, folder: str) -> None:
    """Write both tables; of equal payloads, one from each task is shuffled and one is kept."""
    packed = payloads.select("digest", F.arrow_udf(_packed, "binary")("payload").alias("packed"))
    packed.groupBy("digest").agg(F.first("packed").alias("packed")).write.parquet(join_path(folder, "payloads"))
    heads.write.parquet(join_path(folder, "heads"))


def archive_pages(pages: DataFrame, folder: str, least_bytes: int = 0, captured: datetime | None = None) -> None:
    """Archive every row of ``pages`` (``page_id``, ``url``, ``html``) in the new folder ``folder``.

    Of pages with equal html, the one with the largest ``page_id`` (then ``url``)
    is a response, and the others are revisits that refer to it. Payloads under
    ``least_bytes`` are all responses. NULL html is an empty payload, a NULL
    ``url`` has no header line, a NULL ``page_id`` is smaller than any other and
    stays NULL. Repeated rows are records of their own. ``captured`` is the
    records' date, now by default. Other columns are ignored.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    captures = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", F.sha2(payload, 256).alias("digest"), base32_sha1(payload).alias("label"),
        F.octet_length(payload).cast("long").alias("n_bytes"),
    )
    date = (captured or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    _write(_page_heads(captures, least_bytes, date), pages.select(F.sha2(payload, 256).alias("digest"), payload.alias("payload")), folder)


def archive_records(records: DataFrame, folder: str) -> None:
    """Archive ``records`` (``head``, ``payload``), such as those of WARC files, in the new folder ``folder``."""
    digest = F.when(F.octet_length("payload") > 0, F.sha2("payload", 256)).alias("digest")
    _write(records.select("head", digest), records.select(digest, "payload").filter("digest IS NOT NULL"), folder)


def restore(spark: SparkSession, folder: str) -> DataFrame:
    """The original records of an archive, as ``head`` and ``payload``; fails if stored bytes don't match their digest."""
    heads, payloads = (spark.read.parquet(join_path(folder, name)) for name in ("heads", "payloads"))
    intact = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), "digest")).cast("binary")
    )
    stored = heads.filter("digest IS NOT NULL").join(payloads, "digest").select("head", "digest", F.arrow_udf(_unpacked, "binary")("packed").alias("payload"))
    without = heads.filter("digest IS NULL").select("head", F.lit(b"").alias("payload"))
    return stored.select("head", intact.alias("payload")).union(without)


def write_files(records: DataFrame, folder: str) -> None:
    """Write ``records`` to ``folder`` as compressed WARC files, one for each partition."""
    whole = F.concat("head", "payload").cast("string")  # the cast keeps all bytes
    records.select(whole).write.option("lineSep", GAP).option("compression", "gzip").text(folder)


def parse(pieces: Iterator[bytes]) -> Iterator[tuple[bytes, bytes]]:
    """``head`` and ``payload`` of each record of a file that was cut at every ``GAP``.

    Only the lengths in the headers tell where a record ends, so a payload may
    hold gaps, or whole records. Raises ValueError where the file breaks off.
    """
    held, needed, start = bytearray(), 0, 0
    for piece in pieces:
        held += piece
        held += _GAP
        while len(held) >= needed:
            if not needed:
                while held.startswith(b"\r\n"):
                    del held[:2]
                start = held.find(_GAP) + len(_GAP)
                if start < len(_GAP):
                    break
                length = _LENGTH.search(held, 0, start)
                if not held.startswith(b"WARC/") or not length:
                    raise ValueError(f"no WARC header: {bytes(held[:80])!r}")
                needed = start + int(length[1]) + len(_GAP)
                continue
            end = needed - len(_GAP)
            if _HTTP.search(held, 0, start):
                inner = held.find(_GAP, start, end)
                start = inner + len(_GAP) if inner >= 0 else end
            yield bytes(held[:start]), bytes(held[start:end])
            del held[:needed]
            needed = 0
    if held.strip(b"\r\n"):
        raise ValueError("the last WARC record is cut off")


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def pieces() -> Iterator[tuple[str, bytes]]:
        for batch in batches:
            yield from zip(batch["file"].to_pylist(), batch["piece"].to_pylist())

    def packed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(side, pa.binary()) for side in (heads, payloads)], names=["head", "payload"])

    heads, payloads, held = [], [], 0
    for _, file in groupby(pieces(), key=lambda p: p[0]):
        for head, payload in parse(piece for _, piece in file):
            heads.append(head)
            payloads.append(payload)
            held += len(head) + len(payload)
            if held >= _BATCH_BYTES:
                yield packed()
                heads, payloads, held = [], [], 0
    yield packed()


def read_files(spark: SparkSession, path: str, compressed: bool = True) -> DataFrame:
    """The records of the WARC files at ``path``, as ``head`` and ``payload``; a file is read by one task.

    Files ending in ``.gz`` are read as they come. With ``compressed=False`` plain
    files are read, whose parts are first put in order, since Spark splits them.
    """
    pieces = spark.read.option("lineSep", GAP).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("piece"), F.col("_metadata.file_block_start").alias("part")
    )
    if not compressed:
        pieces = pieces.withColumn("place", F.monotonically_increasing_id()).repartition("file").sortWithinPartitions("file", "part", "place")
    return pieces.select("file", "piece").mapInArrow(_parse_files, "head binary, payload binary")


def described_pages(records: DataFrame) -> DataFrame:
    """What the records of archived pages say, one row each; fails if a response's payload doesn't match its header.

    Returned: ``page_id``, ``payload_bytes`` and ``payload_digest`` (both of the
    full payload, also for revisits), ``record_type`` and ``refers_to`` (the
    ``page_id`` of the response that a revisit stands for, else NULL).
    """
    header, http = (F.split(F.col("head").cast("string"), GAP, 3)[part] for part in (0, 1))

    def field(text: Column, name: str, value: str) -> Column:
        return F.nullif(F.regexp_extract(text, rf"\r\n{name}: {value}", 1), F.lit(""))

    found = records.select(
        "payload", field(header, "WARC-Record-ID", r"<urn:x-page:(-?\d*):").cast("long").alias("page_id"),
        field(http, "Content-Length", r"(\d+)").cast("long").alias("payload_bytes"),
        field(header, "WARC-Payload-Digest", r"sha1:(\w+)").alias("payload_digest"), field(header, "WARC-Type", r"(\w+)").alias("record_type"),
        field(header, "WARC-Refers-To", r"<urn:x-page:(-?\d*):").cast("long").alias("refers_to"),
    )
    intact = (F.col("record_type") == "revisit") | (base32_sha1(F.col("payload")) == F.col("payload_digest"))
    digest = F.when(intact, F.col("payload_digest")).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "payload_digest")))
    return found.select("page_id", "payload_bytes", digest.alias("payload_digest"), "record_type", "refers_to")
