"""Report tables: named tables that batch jobs replace and streams append to.

Two stores share one interface:

* ``ParquetReportStore`` keeps each table as a Parquet folder below a base
  path.  Stream batches land in ``batch_id=N`` partitions written with dynamic
  partition overwrite, so replaying batch N replaces exactly its rows.
* ``JdbcReportStore`` keeps them in a database.  A stream batch replaces its own
  ``batch_id`` rows in one transaction, so neither a replay nor a task that is
  run again doubles counts.

Write errors propagate: a failed append never turns into an overwrite.
"""

from __future__ import annotations

import logging
import uuid

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gemlytics.sinks.files import stored
from gemlytics.sources.streams import path_exists

log = logging.getLogger(__name__)

BATCH_COLUMN = "batch_id"
PLACE_COLUMN = "row_place"
ATTEMPT_COLUMN = "task_attempt"


def _attempt() -> Column:
    """The number of the task attempt that writes a row; no two attempts share one."""
    return F.udf(lambda: TaskContext.get().taskAttemptId(), "long").asNondeterministic()()


def _sized_for_files(df: DataFrame) -> DataFrame:
    """Rebalance before writing so adaptive execution picks the file count.

    Report rows are aggregates, often far fewer than the tasks that produced
    them; without this, every micro-batch would leave one small file per task.
    A large rebuild still spreads over as many files as its size needs.
    """
    return df.hint("rebalance")


class ParquetReportStore:
    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        self.base_path = base_path.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.base_path}/{table}"

    def replace_table(self, table: str, df: DataFrame) -> None:
        """Replace the whole table (creating it when missing)."""
        _sized_for_files(df).write.mode("overwrite").parquet(self.path(table))

    def replace_batch(self, table: str, df: DataFrame, batch_id: int) -> None:
        """Write one stream batch's rows, replacing any earlier write of that batch."""
        (
            _sized_for_files(df.withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("long")))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(self.path(table))
        )

    def read(self, table: str, schema: str | None = None) -> DataFrame:
        """The table's rows.  With its ``schema``, a table that never got a row, or was never written, is empty."""
        if schema is None:
            return self.spark.read.parquet(self.path(table))
        if not path_exists(self.spark, self.path(table)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(table))


class JdbcReportStore:
    """Report tables in a database reached over JDBC.

    ``options`` are Spark JDBC options (``url``, ``user``, ``password``,
    ``driver``...).  ``schema`` prefixes table names when given.
    """

    def __init__(self, spark: SparkSession, options: dict[str, str], schema: str | None = None):
        self.spark = spark
        self.options = dict(options)
        self.schema = schema

    def qualified(self, table: str) -> str:
        return f"{self.schema}.{table}" if self.schema else table

    def _writer(self, df: DataFrame, table: str):
        return df.write.format("jdbc").options(**self.options).option("dbtable", self.qualified(table))

    def replace_table(self, table: str, df: DataFrame) -> None:
        self._writer(df, table).mode("overwrite").save()

    def _connect(self):
        jvm = self.spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for key in ("user", "password"):
            if key in self.options:
                props.setProperty(key, self.options[key])
        if "driver" in self.options:
            jvm.java.lang.Class.forName(self.options["driver"])
        return jvm.java.sql.DriverManager.getConnection(self.options["url"], props)

    def _execute(self, *statements: str) -> list[int]:
        """Run statements in one transaction and return how many rows each changed."""
        conn = self._connect()
        try:
            conn.setAutoCommit(False)
            stmt = conn.createStatement()
            changed = [stmt.executeUpdate(s) for s in statements]
            conn.commit()
            return changed
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.close()

    def _quote(self, column: str) -> str:
        """Quote a column name the way Spark's JDBC writer did when it created the table."""
        dialects = self.spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects
        return dialects.get(self.options["url"]).quoteIdentifier(column)

    def _exists(self, table: str) -> bool:
        """Whether the database lists the table; an error while asking is raised, not taken for a no."""
        conn = self._connect()
        try:
            # Without a schema of its own, the store's tables are in the connection's.
            wanted = f"{self.schema or conn.getSchema()}.{table}".lower()
            listed = conn.getMetaData().getTables(None, None, "%", None)
            while listed.next():
                if f"{listed.getString('TABLE_SCHEM')}.{listed.getString('TABLE_NAME')}".lower() == wanted:
                    return True
            return False
        finally:
            conn.close()

    def replace_batch(self, table: str, df: DataFrame, batch_id: int) -> None:
        """Write one stream batch's rows, replacing any earlier write of that batch.

        Spark commits each task by itself, so a task that is run again after its commit inserts its rows twice.
        The batch therefore goes to a table of its own, with the place of each row and the attempt that
        wrote it.  One transaction then takes each row once and removes what an earlier write left.
        """
        rows = df.withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("long"))
        if not self._exists(table):
            self._writer(rows.limit(0), table).mode("append").save()
        # Read from files, a task has the same rows in the same places at each attempt.
        placed = stored(rows, "report-batch").withColumns({PLACE_COLUMN: F.monotonically_increasing_id(), ATTEMPT_COLUMN: _attempt()})
        incoming = f"{table}_incoming_{uuid.uuid4().hex[:8]}"
        try:
            self._writer(placed, incoming).mode("append").save()
            removed = self._take_once(incoming, table, rows.columns, batch_id)
            if removed:
                log.info("replaced %d earlier rows of batch %d in %s", removed, batch_id, table)
        finally:
            if self._exists(incoming):
                self._execute(f"DROP TABLE {self.qualified(incoming)}")

    def _take_once(self, incoming: str, table: str, columns: list[str], batch_id: int) -> int:
        """Move the batch from ``incoming`` to ``table``, each place once; the number of earlier rows removed."""
        names = ", ".join(self._quote(c) for c in columns)
        batch, place, attempt = (self._quote(c) for c in (BATCH_COLUMN, PLACE_COLUMN, ATTEMPT_COLUMN))
        source = self.qualified(incoming)
        return self._execute(
            f"DELETE FROM {self.qualified(table)} WHERE {batch} = {int(batch_id)}",
            f"INSERT INTO {self.qualified(table)} ({names}) SELECT {names} FROM {source} a WHERE NOT EXISTS "
            f"(SELECT 1 FROM {source} b WHERE b.{place} = a.{place} AND b.{attempt} < a.{attempt})",
        )[0]

    def read(self, table: str, schema: str | None = None) -> DataFrame:
        """The table's rows; the database knows their ``schema``."""
        reader = self.spark.read.format("jdbc").options(**self.options).option("dbtable", self.qualified(table))
        # Some databases store text as large objects that cannot be compared
        # in a pushed-down filter; filtering happens in Spark instead.
        return reader.option("pushDownPredicate", "false").load()


def report_store(spark: SparkSession, config: dict[str, str]):
    """Build a store from configuration: ``{"kind": "parquet", "path": ...}`` or
    ``{"kind": "jdbc", "url": ..., ...}``."""
    conf = dict(config)
    kind = conf.pop("kind", "parquet")
    if kind == "parquet":
        return ParquetReportStore(spark, conf["path"])
    if kind == "jdbc":
        schema = conf.pop("schema", None)
        return JdbcReportStore(spark, conf, schema)
    raise ValueError(f"unknown report store kind: {kind}")
