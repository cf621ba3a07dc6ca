"""Bounded inputs: the Parquet tables of a data folder, CSV, JSON lines and
literal rows.

Readers hand back lazy DataFrames; column pruning and filters applied later
reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

TABLES = (
    "view_records",
    "survey_responses",
    "invoice_lines",
    "weekly_sales",
    "flight_times",
    "flight_routes",
    "flight_status",
    "text_lines",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(data_dir, name))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None, multi_line: bool = False) -> DataFrame:
    """CSV with a header.  Pass ``schema`` to skip the extra inference pass.

    ``multi_line`` keeps line breaks inside quoted values; each file is then read by one task.
    """
    reader = spark.read.option("header", "true").option("multiLine", str(multi_line).lower()).option("escape", '"')
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", "true").csv(path)


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """JSON lines from every file matching ``path`` (a folder or glob)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def from_rows(spark: SparkSession, rows: Iterable[Sequence], names: Sequence[str], schema: str | None = None) -> DataFrame:
    """A small table from literal tuples, with named columns.

    Meant for lookup tables held in code; large data belongs in files.
    """
    rows = list(rows)
    if schema is not None:
        return spark.createDataFrame(rows, schema)
    return spark.createDataFrame(rows).toDF(*names)


def sql_over(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Run SQL text whose ``{name}`` placeholders refer to the given DataFrames.

    No session-wide view is created, so concurrent jobs cannot collide on names.
    """
    return spark.sql(query, **tables)


BAD_RECORD = "bad_record"
# Stands for a missing value while a file is parsed, so that empty text stays apart from it.
_MISSING = "\u0001missing\u0001"


def read_checked_csv(spark: SparkSession, path: str, schema: StructType, valid: Column) -> tuple[DataFrame, DataFrame]:
    """Rows of CSV files that fit ``schema`` and the condition ``valid``, and the original text of all others.

    The files have a header line.  Quoted values may hold commas, line breaks and doubled quotes; text is
    kept as written.  Nothing between two commas is NULL, ``""`` is empty text.  Timestamps are read as UTC.
    The second table has the column ``bad_record``.

    Since a line break may lie inside a value, each file is read by one task: export many files, not one.
    """
    rows = (
        spark.read.schema(StructType([*schema.fields, StructField(BAD_RECORD, StringType())]))
        .options(header=True, multiLine=True, quote='"', escape='"', nullValue=_MISSING, emptyValue="", mode="PERMISSIVE", columnNameOfCorruptRecord=BAD_RECORD,
                 columnPruning=False, enforceSchema=True, timestampFormat="yyyy-MM-dd HH:mm:ss", timeZone="UTC", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(path)
    )
    # The reader checks only the columns asked for.  Through a generator, all are.
    rows = rows.select(F.inline(F.array(F.struct(*schema.names, BAD_RECORD))))
    fits = F.col(BAD_RECORD).isNull() & F.coalesce(valid, F.lit(False))
    # A record that can be read but is not valid is written out again.
    text = F.coalesce(BAD_RECORD, F.to_csv(F.struct(*schema.names), {"escape": '"', "timestampFormat": "yyyy-MM-dd HH:mm:ss", "timeZone": "UTC"}))
    return rows.where(fits).select(*schema.names), rows.where(~fits).select(text.alias(BAD_RECORD))
