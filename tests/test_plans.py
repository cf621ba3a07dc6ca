"""Physical-plan properties the jobs rely on at scale."""

import re

from gemlytics.operators.enrich import view_events
from gemlytics.plans import flights, sales, views
from gemlytics.plans.views import REPORTS_BY_TABLE, all_reports_long, report_counts
from gemlytics.sources.tables import read_table


def _plan(df) -> str:
    """The text ``df.explain("formatted")`` prints."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_city_year_filters_reach_the_scan(spark, sf001):
    df = flights.cancellations_to_city_year(read_table(spark, sf001, "flight_times"))
    plan = _plan(df)
    assert "EqualTo(CANCELLED,1)" in plan
    assert "StringContains(DEST_CITY_NAME,Atlanta, GA)" in plan
    assert "GreaterThanOrEqual(FL_DATE,2000-01-01)" in plan and "LessThan(FL_DATE,2001-01-01)" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    df = flights.cancellations_by_carrier_origin(read_table(spark, sf001, "flight_times"))
    plan = _plan(df)
    assert "ReadSchema: struct<OP_CARRIER:string,ORIGIN:string,CANCELLED:int>" in plan
    reports = report_counts(view_events(read_table(spark, sf001, "view_records")), REPORTS_BY_TABLE["view_country_today"])
    assert "ReadSchema: struct<value:binary>" in _plan(reports)


def test_six_reports_shuffle_once(spark, sf001):
    df = all_reports_long(view_events(read_table(spark, sf001, "view_records")))
    plan = _plan(df)
    assert plan.count("Exchange (") == 1
    assert "Expand" in plan


def test_payload_parsed_once_and_no_python(spark, sf001):
    df = report_counts(view_events(read_table(spark, sf001, "view_records")), REPORTS_BY_TABLE["view_product_today"])
    optimized = _optimized(df)
    assert optimized.count("from_json(") == 1
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_k_per_group_limits_before_shuffle(spark, sf001):
    plan = _plan(sales.top_customers_by_year(read_table(spark, sf001, "invoice_lines")))
    assert plan.count("WindowGroupLimit (") == 2
    plan = _plan(views.top_products_by_hour(view_events(read_table(spark, sf001, "view_records"))))
    assert plan.count("WindowGroupLimit (") == 2


def test_top_products_does_not_sort_everything(spark, sf001):
    plan = _plan(views.top_products(view_events(read_table(spark, sf001, "view_records"))))
    assert "TakeOrderedAndProject" in plan


def test_cancelled_join_becomes_inner_with_pushed_status_filter(spark, sf001):
    plan = _plan(flights.cancelled_flights_joined_job(spark, sf001))
    assert "Inner" in plan and "EqualTo(CANCELLED,1)" in plan


def test_totals_merge_reads_only_touched_dates(spark, sf001, scratch):
    from gemlytics.streaming import views as sv

    events = view_events(read_table(spark, sf001, "view_records"))
    report = REPORTS_BY_TABLE["view_product_today"]
    path = f"{scratch}/totals"
    sv.merge_into_totals(spark, report_counts(events, report), path, 0)
    dates = [r[0] for r in sv.read_totals(spark, path).select("local_time_convert").distinct().limit(1).collect()]
    merged = sv.merged_totals(report_counts(events, report), sv.totals_of_dates(spark, path, dates), 1)
    scans = re.findall(r"PartitionFilters: \[([^\n]*)", _plan(merged))
    scans = [scan for scan in scans if "local_time_convert" in scan]
    assert scans and all(dates[0] in scan for scan in scans)


def test_approx_top_words_stays_in_the_jvm(spark, sf001):
    from gemlytics.plans.words import approx_top_words

    plan = _plan(approx_top_words(read_table(spark, sf001, "text_lines")))
    assert "MapInPandas" not in plan and "Python" not in plan
    assert "approx_top_k" in plan
