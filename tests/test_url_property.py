"""The country-suffix expression against Python's URL splitting on generated URLs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gemlytics.functions.urls import country_suffix, url_host
from tests.bruteforce import country, host

PIECES = ["http", "https", "HTTP", "ftp+x", "1a", ":", "//", "/", "?", "#", ".", "@", "[", "]", ":8443",
          "shop", "example", "de", "co", "uk", "::1", "2001:db8::7", "192.0.2.7", " ", "\x01", "é", "-", "a b", "\t", "\n", "\r"]


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.sampled_from(PIECES), min_size=0, max_size=9).map("".join), min_size=200, max_size=200))
def test_country_suffix_agrees_with_url_splitting(spark, urls):
    rows = spark.createDataFrame([(u,) for u in urls], "u string").select(
        "u", country_suffix(F.col("u")).alias("c"), url_host(F.col("u")).alias("h")
    )
    for row in rows.collect():
        assert row["c"] == country(row["u"]), repr(row["u"])
        assert row["h"] == host(row["u"]), repr(row["u"])
