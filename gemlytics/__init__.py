"""gemlytics: clickstream and retail analytics on Spark DataFrames.

The package turns raw product-view tracking records into labelled events,
hourly facts and view reports, and carries the batch analyses that sit
around them (survey, invoices, weekly sales, flights, text streams).

Layout:
  sources/    readers for tables, files and streams
  sinks/      writers for files, report tables and JDBC
  functions/  column expressions (URL, user agent, dates, survey rules)
  operators/  DataFrame -> DataFrame building blocks (decode, enrich, windows)
  plans/      the analyses, each a pure transform plus a job over a data folder
  streaming/  Structured Streaming jobs built from the same transforms
"""

__all__ = ["sources", "sinks", "functions", "operators", "plans", "streaming"]
