"""Parquet sinks that are safe to rerun.

* ``append`` adds rows; a rerun adds them again.
* ``replace_partitions`` replaces partitions (dynamic partition overwrite).
  Files are staged and moved into place when the job commits, so a failed job
  leaves the old partitions as they were.  A partition that the job names but
  has no rows for is emptied.
* ``replace_table`` replaces the whole table.
* ``RunProgress`` lets a stopped run go on where it ended, without keeping a
  later run from doing the same work again.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StructType


def append(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    writer = rebalanced(df, partition_by).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def rebalanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Cluster rows by the partition columns before a partitioned write.

    The ``rebalance`` hint lets adaptive execution merge small outputs into
    few files per partition and split a very large partition value into
    several tasks, instead of one file per task and partition.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str], expected: Sequence | None = None) -> None:
    """Make partitions of the table at ``path`` equal to the rows of ``df``; all others stay.

    These are the partitions that ``df`` holds rows for and, with a single
    partition column, those of the ``expected`` values: one that gets no rows
    is emptied.
    """
    spark, column = df.sparkSession, partition_by[0]
    before = _partition_files(spark, path, column, df.schema) if expected else {}
    (rebalanced(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))
    if any(v in before for v in expected or ()):
        after = _partition_files(spark, path, column, df.schema)
        for value in expected:
            # A partition that got rows has new files only.
            if before.get(value, set()) & after.get(value, set()):
                _empty_partition(df, path, column, value)


def _empty_partition(df: DataFrame, path: str, column: str, value) -> None:
    """Overwrite one partition with no rows, through a table that is only declared for this statement."""
    spark, name = df.sparkSession, f"ledgerline_slices_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    others = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in df.schema.fields if f.name != column)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY (`{column}`) LOCATION '{path}'")
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (`{column}` = '{value}') SELECT {others} WHERE FALSE")
    finally:
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.refreshByPath(path)


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite the whole table at ``path``."""
    writer = rebalanced(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: StructType, **equals) -> DataFrame:
    """Read a partitioned Parquet table with its explicit schema, pruned to ``col == value``."""
    df = spark.read.schema(schema).parquet(path)
    for column, value in equals.items():
        df = df.where(F.col(column) == F.lit(value))
    return df


def read_if_exists(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path``, or no rows where nothing has been written yet; other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _partition_files(spark: SparkSession, path: str, column: str, schema: StructType) -> dict:
    """Committed files under ``path`` by value of a date, whole-number or text partition column.

    Only the file listing is read.
    """
    parse = {DateType(): dt.date.fromisoformat, IntegerType(): int, LongType(): int}.get(schema[column].dataType, str)
    found: dict = {}
    for file in read_if_exists(spark, path, schema).inputFiles():
        if m := re.search(rf"/{re.escape(column)}=([^/]+)/", unquote(file)):
            found.setdefault(None if m[1] == "__HIVE_DEFAULT_PARTITION__" else parse(m[1]), set()).add(file)
    return found


def existing_partition_values(spark: SparkSession, path: str, column: str, schema: StructType) -> set:
    """Values of a partition column that have committed files under ``path``."""
    return set(_partition_files(spark, path, column, schema))


class RunProgress:
    """Days that the run named ``run_id`` has finished, kept beside the table it writes.

    A restart with the same name does only the days that are left.  Runs without
    a name, and runs with another name, do every day.
    """

    def __init__(self, spark: SparkSession, table: str, run_id: str | None) -> None:
        self.spark, self.path = spark, f"{table}/_progress/{run_id}" if run_id else None

    def left(self, days: Sequence[dt.date]) -> list[dt.date]:
        if self.path is None:
            return list(days)
        done = {r.day for r in read_if_exists(self.spark, self.path, StructType().add("day", DateType())).collect()}
        return [d for d in days if d not in done]

    def finish(self, days: Sequence[dt.date]) -> None:
        if self.path is not None:
            self.spark.createDataFrame([(d,) for d in days], "day date").coalesce(1).write.mode("append").parquet(self.path)
