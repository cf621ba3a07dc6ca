"""Round trips through WARC files; the pages are made up for the test."""

import base64
import hashlib
import re

import pytest

from gemlytics.llm.web_archive import reachable, read_archives, write_archives

FAKE = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:777>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"


def expected(rows):
    first = {}
    for page_id, _, html in rows:
        first[html or ""] = max(first.get(html or "", -1), -1 if page_id is None else page_id)
    alike = [r[2] or "" for r in rows]
    out = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        revisit = alike.count(html or "") > 1 and first[html or ""] != -1 and page_id != first[html or ""]
        out.append((page_id, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                    "revisit" if revisit else "response", first[html or ""] if revisit else None))
    return sorted(map(str, out))


@pytest.mark.parametrize("split_bytes", ["128m", "700"])
def test_round_trip_with_quoted_archives(spark, scratch, split_bytes):
    rows = [(i, f"http://x/{i}", f"<html>{i % 9} é😀" + "x" * (i * 7 % 90) + "\r\n\r\n" * (i % 3)) for i in range(60)]
    rows += [(100, "u\r\nWARC-Type: x", None), (101, None, ""), (102, "u", FAKE), (103, "u", FAKE * 40 + "é"), (104, "u", "WARC/1.1\r\n"),
             (105, "u", "a" + FAKE[:40]), (106, "u", FAKE), (107, "u", "long " * 3000), (108, "u", "r"), (108, "u", "r"), (None, "u", "r"),
             (None, "u", "only null")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    write_archives(pages.coalesce(3), scratch)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        got = read_archives(spark, scratch).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(str(tuple(r)) for r in got) == expected(rows)
    text = "".join(r[0] for r in spark.read.text(scratch, wholetext=True).collect())
    assert len(re.findall(r"WARC-Record-ID: <urn:page:\d*>\r\nWARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\r\n", text)) == len(rows)


def test_chain_from_file_start_rejects_false_candidates(spark):
    rows = [("f", 0, 0, 10), ("f", 0, 4, 8), ("f", 0, 8, 30), ("f", 0, 10, 25), ("f", 20, 21, 25), ("f", 20, 25, 47), ("f", 40, 44, 47),
            ("f", 40, 47, 60), ("g", 0, 0, 5), ("g", 0, 6, 9)]
    got = reachable(spark.createDataFrame(rows, "file string, split long, offset long, next long")).collect()
    assert sorted(tuple(r) for r in got) == [("f", 0), ("f", 10), ("f", 25), ("f", 47), ("g", 0)]


def test_no_pages(spark, scratch):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), scratch)
    assert read_archives(spark, scratch).count() == 0
