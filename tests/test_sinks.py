"""Write-and-read-back checks for the file exports and report stores."""

import glob
import json
from collections import Counter

from pyspark.sql import functions as F

from gemlytics.plans import flights
from gemlytics.plans.flights import cancellations_by_carrier_origin, cancellations_to_city_year
from gemlytics.sinks.files import read_avro, write_avro, write_partitioned_json
from gemlytics.sinks.reports import JdbcReportStore, ParquetReportStore
from gemlytics.sources.tables import read_table


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_avro_round_trip_replaces_folder(spark, sf001, scratch):
    flights_df = read_table(spark, sf001, "flight_times")
    counts = cancellations_by_carrier_origin(flights_df)
    write_avro(counts, scratch)
    write_avro(counts, scratch)
    back = read_avro(spark, scratch)
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, counts.collect()))


def test_partitioned_json_layout_and_file_cap(spark, sf001, scratch):
    rows = read_table(spark, sf001, "flight_times").where(F.col("CANCELLED") == 0)
    write_partitioned_json(rows, scratch, ["OP_CARRIER", "ORIGIN"], max_records_per_file=50,
                           order_within=[F.desc("FL_DATE")])
    root = _local(scratch)
    files = glob.glob(f"{root}/OP_CARRIER=*/ORIGIN=*/*.json")
    assert files
    for path in files:
        lines = [json.loads(x) for x in open(path)]
        assert 0 < len(lines) <= 50
        dates = [x["FL_DATE"] for x in lines]
        assert dates == sorted(dates, reverse=True)
        carrier = path.split("OP_CARRIER=")[1].split("/")[0]
        assert all("OP_CARRIER" not in x for x in lines) and carrier
    back = spark.read.json(scratch)
    assert back.count() == rows.count()
    # The partition columns come back, and a filter on them prunes folders.
    carrier = rows.select("OP_CARRIER").first()[0]
    one = back.where(F.col("OP_CARRIER") == carrier)
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(one._jdf.queryExecution(), "formatted")
    pruned = [line for line in plan.splitlines() if line.startswith("PartitionFilters:")]
    assert pruned and "OP_CARRIER" in pruned[0]
    assert one.count() == rows.where(F.col("OP_CARRIER") == carrier).count()


def test_city_year_export_job(spark, sf001, scratch):
    got = flights.cancellations_to_city_year_job(spark, sf001, scratch)
    want = cancellations_to_city_year(read_table(spark, sf001, "flight_times"))
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))
    assert got.columns == want.columns


def test_export_job_writes_both_folders(spark, sf001, scratch):
    back = flights.flight_sink_export_job(spark, sf001, scratch)
    want = cancellations_by_carrier_origin(read_table(spark, sf001, "flight_times"))
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, want.collect()))
    json_rows = spark.read.json(f"{scratch}/json")
    assert json_rows.count() == cancellations_to_city_year(read_table(spark, sf001, "flight_times")).count()
    profile = spark.read.parquet(f"{scratch}/profile_rebalanced")
    assert profile.count() == 5
    assert profile.agg(F.sum("rows")).first()[0] == read_table(spark, sf001, "flight_times").count()


def test_rebalance_gives_five_even_partitions(spark, sf001):
    df = flights.rebalance(read_table(spark, sf001, "flight_times"), 5)
    assert flights.partition_count(df) == 5
    sizes = [r["rows"] for r in flights.partition_row_profile(df).collect()]
    assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_parquet_store_replaces_a_replayed_batch(spark, scratch):
    store = ParquetReportStore(spark, scratch)
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n bigint")
    store.replace_batch("t", first, 0)
    store.replace_batch("t", first, 1)
    store.replace_batch("t", spark.createDataFrame([("a", 5)], "k string, n bigint"), 1)
    got = sorted((r["k"], r["n"], r["batch_id"]) for r in store.read("t").collect())
    assert got == [("a", 1, 0), ("a", 5, 1), ("b", 2, 0)]


def test_jdbc_store_on_embedded_database(spark):
    # An in-process Derby database, visible only to this JVM.
    url = "jdbc:derby:memory:reports_test;create=true"
    store = JdbcReportStore(spark, {"url": url, "driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n bigint")
    store.replace_batch("t1", rows, 0)
    store.replace_batch("t1", rows, 1)
    store.replace_batch("t1", rows.where("k = 'a'"), 1)
    got = sorted((r["k"], r["n"], r["batch_id"]) for r in store.read("t1").collect())
    assert got == [("a", 1, 0), ("a", 1, 1), ("b", 2, 0)]
    store.replace_table("t1", rows)
    assert store.read("t1").count() == 2


def test_a_repeated_task_adds_no_rows_to_the_database(spark, monkeypatch):
    # An in-process Derby database; the second attempt's rows are made up.
    store = JdbcReportStore(spark, {"url": "jdbc:derby:memory:retry_test;create=true", "driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    store._execute("CREATE SCHEMA other", "CREATE TABLE other.t2 (x INT)")
    take = JdbcReportStore._take_once

    def after_a_retry(self, incoming, table, columns, batch_id):
        names = ", ".join(f'"{c}"' for c in [*columns, "row_place"])
        again = self._execute(f'INSERT INTO {incoming} ({names}, "task_attempt") SELECT {names}, "task_attempt" + 1 FROM {incoming} WHERE "n" > 1')
        assert again == [3]
        return take(self, incoming, table, columns, batch_id)

    monkeypatch.setattr(JdbcReportStore, "_take_once", after_a_retry)
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("b", 2), (None, 3)], "k string, n bigint").repartition(3)
    for _ in range(2):
        store.replace_batch("t2", rows, 7)
        assert sorted(str(tuple(r)) for r in store.read("t2").collect()) == ["('a', 1, 7)", "('b', 2, 7)", "('b', 2, 7)", "(None, 3, 7)"]
    assert not any("incoming" in r.TABLENAME.lower() for r in store.read("sys.systables").select("TABLENAME").collect())
