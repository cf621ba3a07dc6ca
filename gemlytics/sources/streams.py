"""Unbounded inputs: text lines and tracking records.

Production reads a Kafka topic (records) or a socket (lines); replays and
tests read files with the same columns.  Options pass straight through to
``readStream``, so broker addresses and SASL settings come from configuration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gemlytics.functions.events import RECORD_SCHEMA

LINE_SCHEMA = "line_id bigint, batch_no int, value string"


def read_line_stream(spark: SparkSession, fmt: str = "socket", options: dict | None = None, path: str | None = None,
                     schema: str | None = None) -> DataFrame:
    """Lines of text as a stream with a ``value`` column.

    ``fmt`` is ``socket`` (options host, port), ``text`` or ``parquet`` (files
    below ``path``; Parquet files carry ``LINE_SCHEMA`` unless told otherwise).
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if fmt == "parquet":
        reader = reader.schema(schema or LINE_SCHEMA)
    return reader.load(path) if path else reader.load()


def read_event_stream(spark: SparkSession, fmt: str = "kafka", options: dict | None = None,
                      path: str | None = None) -> DataFrame:
    """Tracking records as a stream with the Kafka record columns.

    ``fmt`` is ``kafka`` (options such as ``kafka.bootstrap.servers`` and
    ``subscribe``) or a file format whose files hold the record columns.
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if fmt != "kafka":
        reader = reader.schema(RECORD_SCHEMA)
    return reader.load(path) if path else reader.load()


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath)


def file_count(spark: SparkSession, path: str) -> int:
    """The number of files at or below ``path``."""
    fs, hpath = _file_system(spark, path)
    return fs.getContentSummary(hpath).getFileCount()


def _is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return fs.getFileStatus(hpath).isDirectory()


def table_stream_source(spark: SparkSession, data_dir: str, name: str, options: dict | None = None) -> dict:
    """A file-source description that streams the stored table ``<data_dir>/<name>.parquet``.

    A table stored as a folder is streamed as that folder.  A table stored as
    a single file is streamed from its parent folder, filtered to that file
    name (the file source only takes folders).
    """
    from gemlytics.sources.tables import table_path

    path = table_path(data_dir, name)
    opts = dict(options or {})
    if _is_directory(spark, path):
        return {"format": "parquet", "path": path, "options": opts}
    opts["pathGlobFilter"] = f"{name}.parquet"
    return {"format": "parquet", "path": data_dir.rstrip("/"), "options": opts}


def files_per_trigger(spark: SparkSession) -> int:
    """Files a table replay feeds per micro-batch: one per task slot of the cluster.

    One file per micro-batch would decode each batch in a single task while
    the other slots idle; one wave of files keeps every slot busy and still
    replays a large table as several batches.
    """
    return max(1, int(spark.sparkContext.defaultParallelism))
