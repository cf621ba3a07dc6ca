"""Jobs that write the view reports to report tables.

* ``write_report`` counts one report and replaces its table.
* ``rebuild_view_reports`` recounts all six from the full record history in
  one aggregation pass and replaces every table.
* ``quarantine_bad_view_records`` sets aside records the reports cannot use.

Each job returns what it wrote, read back from the store.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemlytics.operators.enrich import view_events
from gemlytics.plans.views import (
    REPORTS,
    REPORTS_BY_TABLE,
    all_reports_long,
    long_to_report,
    persist_for_reuse,
    quarantine_reasons,
    report_counts,
    report_to_long,
)
from gemlytics.session import new_run_dir
from gemlytics.sinks.files import write_parquet
from gemlytics.sinks.parallel import run_concurrently
from gemlytics.sinks.reports import ParquetReportStore
from gemlytics.sources.tables import read_table


def write_report(events: DataFrame, table: str, store) -> DataFrame:
    """Count one report, replace its table, and return the table's rows."""
    report = REPORTS_BY_TABLE[table]
    store.replace_table(table, report_counts(events, report))
    rows = store.read(table)
    if table == "product_id_view_to_hour":
        rows = rows.orderBy(F.desc(report.count_column))
    return rows


def rebuild_reports(events: DataFrame, store) -> None:
    """Recount all six reports and replace their tables."""
    long_rows = persist_for_reuse(all_reports_long(events))
    try:
        run_concurrently(
            [lambda r=report: store.replace_table(r.table, long_to_report(r, long_rows)) for report in REPORTS]
        )
    finally:
        long_rows.unpersist()


def read_reports_long(store, summed: bool = False) -> DataFrame:
    """The six report tables in the long form; ``summed`` adds up stream batches per key."""
    parts = [report_to_long(r, store.read(r.table, r.schema)) for r in REPORTS]
    rows = reduce(DataFrame.unionByName, parts)
    if summed:
        keys = [c for c in rows.columns if c != "views"]
        rows = rows.groupBy(*keys).agg(F.sum("views").alias("views"))
    return rows


# ---------------------------------------------------------------- jobs


def _report_job(table: str):
    def job(spark: SparkSession, data_dir: str, store=None) -> DataFrame:
        store = store or ParquetReportStore(spark, new_run_dir(spark, "view-reports"))
        events = view_events(read_table(spark, data_dir, "view_records"))
        return write_report(events, table, store)

    job.__name__ = f"{table}_job"
    job.__doc__ = f"Count report {table} over all records and replace its table."
    return job


view_product_today_job = _report_job("view_product_today")
view_country_today_job = _report_job("view_country_today")
view_referrer_today_job = _report_job("view_referrer_today")
store_view_in_country_job = _report_job("store_view_in_country")
product_id_view_to_hour_job = _report_job("product_id_view_to_hour")
browser_os_view_to_hour_job = _report_job("browser_os_view_to_hour")


def rebuild_view_reports_job(spark: SparkSession, data_dir: str, store=None) -> DataFrame:
    """Recount all six reports from every record, replace the tables, return them (long form)."""
    store = store or ParquetReportStore(spark, new_run_dir(spark, "view-reports"))
    events = view_events(read_table(spark, data_dir, "view_records"))
    rebuild_reports(events, store)
    return read_reports_long(store)


def quarantine_bad_view_records_job(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write failing records with their reason to a quarantine folder; return them."""
    out_path = out_path or new_run_dir(spark, "quarantine")
    bad = quarantine_reasons(read_table(spark, data_dir, "view_records"))
    write_parquet(bad, out_path)
    return spark.read.parquet(out_path)
