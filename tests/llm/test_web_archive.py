"""Web archives: exact round trips, and record types against a plain grouping. All pages and records are made up for the test."""

from __future__ import annotations

import base64
import glob
import gzip
import hashlib
from collections import Counter, defaultdict

import pytest
import zstandard
from pyspark.sql import functions as F

from logsieve.llm import web_archive

PAGES = "page_id long, url string, html string"
FAKE_RECORD = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
ROWS = [
    (1, "http://a.example/", "<p>same</p>"), (7, "http://b.example/", "<p>same</p>"), (3, None, "<p>same</p>"),
    (4, "http://c.example/x\r\nWARC-Type: broken y", "é\r\n\r\n\r\n"), (5, "http://d.example/", None), (6, "http://d.example/", ""),
    (8, "u", FAKE_RECORD), (8, "u", FAKE_RECORD), (8, "v", FAKE_RECORD), (None, "w", FAKE_RECORD), (None, None, None),
    (-9, " WARC-Type: odd", "\r\n"), (10, "z", "long \r\n\r\n" * 300_000), (11, "z", "WARC/1.1\r\n\r\n"), (12, "z", "\x00\x85 "),
]


def archive_and_read(spark, tmp_dir, rows, **options):
    pages = spark.createDataFrame([(*r, "clash") for r in rows], f"{PAGES}, head string").repartition(3)
    web_archive.archive_pages(pages, f"{tmp_dir}/archive", **options)
    web_archive.write_files(web_archive.restore(spark, f"{tmp_dir}/archive"), f"{tmp_dir}/files")
    return web_archive.read_files(spark, f"{tmp_dir}/files")


@pytest.mark.parametrize("least_bytes", [0, 5])
def test_records_match_a_plain_grouping(spark, tmp_dir, least_bytes):
    read = archive_and_read(spark, tmp_dir, ROWS, least_bytes=least_bytes)
    found = Counter(tuple(r) for r in web_archive.described_pages(read).collect())
    groups, expected = defaultdict(list), Counter()
    for page_id, _, html in ROWS:
        groups[(html or "").encode()].append(page_id)
    for payload, ids in groups.items():
        ids.sort(key=lambda i: (i is not None, i or 0))
        about = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        for place, page_id in enumerate(ids, 1):
            own = place == len(ids) or len(payload) < least_bytes
            expected[page_id, *about, "response" if own else "revisit", None if own else ids[-1]] += 1
    assert found == expected
    assert spark.read.parquet(f"{tmp_dir}/archive/payloads").count() == len(groups)


def test_files_hold_whole_records(spark, tmp_dir):
    """Read by their lengths alone, the files hold the archive's records, and archiving them again gives the same ones."""
    read = archive_and_read(spark, tmp_dir, ROWS)
    records = Counter((bytes(r.head), bytes(r.payload)) for r in read.collect())
    at_hand = Counter()
    for name in glob.glob(f"{tmp_dir}/files/*.gz"):
        data = gzip.open(name).read()
        while data:
            header, rest = data.split(b"\r\n\r\n", 1)
            length = int(dict(line.split(b": ", 1) for line in header.split(b"\r\n")[1:])[b"Content-Length"])
            http, payload = rest[:length].split(b"\r\n\r\n", 1)
            at_hand[header + b"\r\n\r\n" + http + b"\r\n\r\n", payload] += 1
            assert rest[length:length + 4] == b"\r\n\r\n"
            data = rest[length + 4:]
    assert records == at_hand and sum(records.values()) == len(ROWS)
    web_archive.archive_records(read, f"{tmp_dir}/again")
    assert Counter((bytes(r.head), bytes(r.payload)) for r in web_archive.restore(spark, f"{tmp_dir}/again").collect()) == records


def test_plain_files_are_put_in_order(spark, tmp_dir):
    other = [(f"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: {k}\r\n\r\n".encode(), b"\xff\r\n\r\n"[:1] * k) for k in range(400)]
    with open(f"{tmp_dir}/made-up.warc", "wb") as file:
        file.write(b"".join(head + payload + b"\r\n\r\n" for head, payload in other))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        read = web_archive.read_files(spark, f"{tmp_dir}/made-up.warc", compressed=False)
        assert Counter((bytes(r.head), bytes(r.payload)) for r in read.collect()) == Counter(other)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_damage_is_noticed(spark, tmp_dir):
    archive_and_read(spark, tmp_dir, [(1, "u", "good")])
    spark.read.parquet(f"{tmp_dir}/archive/heads").write.parquet(f"{tmp_dir}/bad/heads")
    spark.read.parquet(f"{tmp_dir}/archive/payloads").withColumn("packed", F.lit(zstandard.compress(b"bad"))).write.parquet(f"{tmp_dir}/bad/payloads")
    with pytest.raises(Exception, match="damaged payload"):
        web_archive.restore(spark, f"{tmp_dir}/bad").collect()
    with pytest.raises(ValueError, match="cut off"):
        list(web_archive.parse(iter([b"WARC/1.1\r\nContent-Length: 900", b"short"])))


def test_empty_table(spark, tmp_dir):
    assert web_archive.described_pages(archive_and_read(spark, tmp_dir, [])).collect() == []
