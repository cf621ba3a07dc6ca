"""Readers, SQL over named DataFrames, user functions and stream emitters."""

from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from gemlytics.functions.registry import column_udf, sql_udf
from gemlytics.sinks.streams import emit_stream
from gemlytics.sources.streams import read_line_stream
from gemlytics.sources.tables import from_rows, read_csv, read_json, read_table, sql_over


def test_csv_round_trip_with_and_without_schema(spark, sf001, scratch):
    survey = read_table(spark, sf001, "survey_responses").select("response_id", "Age", "Gender", "Country")
    survey.write.option("header", "true").csv(f"{scratch}/csv")
    inferred = read_csv(spark, f"{scratch}/csv")
    typed = read_csv(spark, f"{scratch}/csv", schema="response_id bigint, Age bigint, Gender string, Country string")
    assert dict(typed.dtypes) == {"response_id": "bigint", "Age": "bigint", "Gender": "string", "Country": "string"}
    assert inferred.count() == typed.count() == survey.count()


def test_json_lines_from_a_glob(spark, sf001, scratch):
    routes = read_table(spark, sf001, "flight_routes")
    routes.where(F.col("id") % 2 == 0).write.json(f"{scratch}/d1/part_a")
    routes.where(F.col("id") % 2 == 1).write.json(f"{scratch}/d1/part_b")
    back = read_json(spark, f"{scratch}/d1/*")
    assert back.count() == routes.count()
    typed = read_json(spark, f"{scratch}/d1/*", schema="id bigint, FL_DATE string")
    assert typed.columns == ["id", "FL_DATE"]


def test_literal_rows_and_sql_over_named_frames(spark):
    # Made-up people for the test.
    people = from_rows(spark, [("Ana", 31), ("Bao", 31), ("Chi", 25)], ["Name", "Age"])
    assert people.columns == ["Name", "Age"]
    got = sql_over(spark, "SELECT Age, count(*) AS n FROM {p} GROUP BY Age ORDER BY Age", p=people).collect()
    assert [tuple(r) for r in got] == [(25, 1), (31, 2)]


def test_user_python_functions(spark):
    shout = column_udf(lambda s: None if s is None else s.upper() + "!", StringType())
    df = spark.createDataFrame([("a",), (None,)], "s string")
    assert [r[0] for r in df.select(shout("s")).collect()] == ["A!", None]
    sql_udf(spark, "shout_text", lambda s: None if s is None else s.upper() + "!", StringType())
    assert [r[0] for r in df.selectExpr("shout_text(s)").collect()] == ["A!", None]


def test_line_stream_to_memory_sink(spark, sf0001, scratch):
    read_table(spark, sf0001, "text_lines").write.parquet(f"{scratch}/lines")
    lines = read_line_stream(spark, "parquet", {}, f"{scratch}/lines")
    counts = lines.groupBy("batch_no").count()
    q = emit_stream(counts, "lineCountsCheck", "complete", "memory", trigger={"availableNow": True},
                    checkpoint=f"{scratch}/ck")
    q.awaitTermination()
    got = Counter({r["batch_no"]: r["count"] for r in spark.table("lineCountsCheck").collect()})
    want = Counter({r["batch_no"]: r["count"] for r in read_table(spark, sf0001, "text_lines").groupBy("batch_no").count().collect()})
    assert got == want
