"""Column functions on small rows built here, including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gemlytics.functions.agents import browser_family, os_family
from gemlytics.functions.dates import invoice_year, slashed_year
from gemlytics.functions.text import split_words
from gemlytics.functions.timeparts import time_columns
from gemlytics.functions.urls import country_suffix


def _one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {kind}")


URL_CASES = [
    ("https://a.example.de/x.html", "de"),
    ("https://a.example.co.uk", "uk"),
    ("//a.example.COM", "COM"),
    ("https://a.example.fr:8443/", "fr:8443"),
    ("http://192.0.2.7/", "7"),
    ("https://a.example.de/a b", "de"),
    ("a.example.vn/x", ""),
    ("http://[broken", None),
    ("http://broken]/x", None),
    ("http://[2001:db8::1]:8080/p", "[2001:db8::1]:8080"),
    ("http://[::ffff:192.0.2.1]/", "1]"),
    ("http://[not-an-ip]/", None),
    ("  https://www.shop.example.se/x", "se"),
    ("\t\x01https://shop.example.nl/", "nl"),
    ("https://shop.example.de?q=a.b", "de"),
    ("https://shop.example.de#frag.x", "de"),
    ("https://user@shop.example.it/", "it"),
    ("HTTPS://Shop.Example.ES/", "ES"),
    ("ftp+x.y-z://host.example.pt/", "pt"),
    ("1http://host.example.pt/", ""),
    ("localhost:8080//x", ""),
    ("   ", ""),
    ("", None),
    (None, None),
]


def test_country_suffix(spark):
    df = _one_column(spark, [u for u, _ in URL_CASES])
    got = [r[0] for r in df.select(country_suffix(F.col("x"))).collect()]
    assert got == [want for _, want in URL_CASES]


# Agents made up for the test, one per rule plus odd ones.
AGENTS = [
    ("Mozilla/5.0 (Windows NT 10.0; Win64; x64) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/120.0.0.0 Safari/537.36", "Chrome", "Windows"),
    ("Mozilla/5.0 (Windows NT 10.0; Win64; x64) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/120.0.0.0 Safari/537.36 Edg/120.0.0.0", "Edge", "Windows"),
    ("Mozilla/5.0 (Macintosh; Intel Mac OS X 10_15_7) AppleWebKit/605.1.15 (KHTML, like Gecko) Version/17.1 Safari/605.1.15", "Safari", "Mac OS X"),
    ("Mozilla/5.0 (iPhone; CPU iPhone OS 17_1 like Mac OS X) AppleWebKit/605.1.15 (KHTML, like Gecko) Version/17.1 Mobile/15E148 Safari/604.1", "Mobile Safari", "iOS"),
    ("Mozilla/5.0 (Linux; Android 14; Pixel 8) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/120.0.6099.43 Mobile Safari/537.36", "Chrome Mobile", "Android"),
    ("Mozilla/5.0 (X11; Linux x86_64; rv:121.0) Gecko/20100101 Firefox/121.0", "Firefox", "Linux"),
    ("Mozilla/5.0 (iPad; CPU OS 16_1 like Mac OS X) AppleWebKit/605.1.15 (KHTML, like Gecko) CriOS/125.0 Mobile/15E148 Safari/604.1", "Chrome Mobile iOS", "iOS"),
    ("Mozilla/5.0 (Linux; Android 13; SM-S911B) AppleWebKit/537.36 (KHTML, like Gecko) SamsungBrowser/23.0 Chrome/115.0 Mobile Safari/537.36", "Samsung Internet", "Android"),
    ("Mozilla/5.0 (Windows NT 6.1; WOW64; Trident/7.0; rv:11.0) like Gecko", "IE", "Windows"),
    ("Mozilla/4.0 (compatible; MSIE 8.0; Windows NT 5.1)", "IE", "Windows"),
    ("Mozilla/5.0 (compatible; FetchBot/2.4; +https://crawler.invalid/bot.html)", "Other", "Other"),
    ("zzz", "Other", "Other"),
    ("   ", "Other", "Other"),
    ("", None, None),
    (None, None, None),
]


def test_browser_and_os_families(spark):
    df = _one_column(spark, [a for a, _, _ in AGENTS])
    got = df.select(browser_family(F.col("x")), os_family(F.col("x"))).collect()
    assert [tuple(r) for r in got] == [(b, o) for _, b, o in AGENTS]


GENDERS = [
    ("M", "Male"), ("MALE", "Male"), ("man", "Male"), ("m\n", "Male"), ("Male\n", "Male"),
    ("f", "Female"), ("Female", "Female"), ("WOMAN", "Female"), ("woman\n", "Female"),
    ("w", "Unknown"), ("Male ", "Unknown"), (" male", "Unknown"), ("m\r", "Unknown"), ("m\n\n", "Unknown"),
    ("", "Unknown"), ("Mâle", "Unknown"), ("Ｍａｌｅ", "Unknown"), ("cis man", "Unknown"), (None, "Unknown"),
]


def test_invoice_year(spark):
    cases = [("01-12-2010 8.26", 2010), ("31-12-2011 23.59", 2011), ("29-02-2012 9.30", 2012),
             ("31-02-2010 9.30", None), ("29-02-2011 9.30", None), ("3-9-2011 23.42", None),
             ("2011-05-22 20:34", None), ("", None), (None, None), ("01-12-2010", 2010),
             (" 01-12-2010 8.26", None), ("01-12-20100 8.26", None), ("01-13-2010 1.00", None)]
    df = _one_column(spark, [c for c, _ in cases])
    assert [r[0] for r in df.select(invoice_year(F.col("x"))).collect()] == [w for _, w in cases]


def test_slashed_day_first_year(spark):
    cases = [("7/3/2000", 2000), ("7/3/2000 00:00", 2000), ("31/12/1999", 1999), ("1/13/2000", None),
             ("31/2/2000", None), ("29/2/2000", 2000), ("29/2/2001", None), ("2000-03-07", None), ("", None),
             ("007/03/2001", 2001), ("1/1/0", None), ("12/1/2000", 2000), ("99999999999/1/2000", None), (None, None)]
    df = _one_column(spark, [c for c, _ in cases])
    assert [r[0] for r in df.select(slashed_year(F.col("x"))).collect()] == [w for _, w in cases]


@pytest.mark.parametrize(
    "seconds",
    [0, 1, -1, 1777909084, 86399, 86400, -86401, -62135596800, 253402300799, 1234567890123],
)
def test_time_parts_are_utc_parts(spark, seconds):
    cols = time_columns(F.col("x"))
    parts = {n: c for n, c in cols.items() if n != "time_stamp_convert"}
    row = _one_column(spark, [seconds], "bigint").select(
        F.unix_seconds(cols["time_stamp_convert"]).alias("epoch"), *[c.alias(n) for n, c in parts.items()]
    ).first()
    if seconds > 253402300799:
        assert all(v is None for v in row)
        return
    want = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds)
    assert row["epoch"] == seconds
    assert row["local_time_convert"] == f"{want.year:04d}-{want.month:02d}-{want.day:02d}"
    assert (row["hour"], row["day"], row["month"]) == (want.hour, want.day, want.month)


def test_out_of_range_epochs_give_null(spark):
    cols = time_columns(F.col("x"))
    rows = _one_column(spark, [-62135596801, 253402300800, 9223372036854775807, None], "bigint").select(
        *[c.alias(n) for n, c in cols.items()]
    ).collect()
    assert all(v is None for r in rows for v in r)


def test_time_parts_ignore_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        cols = time_columns(F.col("x"))
        row = _one_column(spark, [1777909084], "bigint").select(cols["local_time_convert"], cols["hour"]).first()
        assert tuple(row) == ("2026-05-04", 15)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_split_words_keeps_empty_pieces(spark):
    df = _one_column(spark, ["a  b ", "", " x", "Spark spark", "tab\there", "é e\u0301"])
    got = [r[0] for r in df.select(split_words(F.col("x"))).collect()]
    assert got == [["a", "", "b", ""], [""], ["", "x"], ["Spark", "spark"], ["tab\there"], ["é", "e\u0301"]]
