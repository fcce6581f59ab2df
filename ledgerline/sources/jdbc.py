"""Database tables over JDBC.

Reads name the columns and the row predicate so that Spark sends them to the
database as the ``SELECT`` list and ``WHERE`` clause; large tables are read in
parallel slices of a numeric column.  Appends use Spark's JDBC writer, which
commits per task: a rerun appends the rows again, and errors propagate.
Results that must appear all at once go through a staging table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession


def slice_starts(low: int, high: int, most: int, count_cells: Callable[[int, int, int], Mapping[int, int]],
                 cells: int = 256) -> list[int]:
    """First numbers of slices that cover ``low`` to ``high`` with at most ``most`` rows each.

    ``count_cells(low, high, width)`` counts the rows in each stretch of
    ``width`` numbers from ``low``.  Crowded stretches are counted again in finer
    ones; only a single number can stay above ``most``.
    """
    width = -(-(high - low + 1) // cells)
    starts, held = [low], 0
    for cell, rows in sorted(count_cells(low, high, width).items()):
        first = low + cell * width
        if held and held + rows > most:
            starts.append(first)
            held = 0
        held += rows
        if rows > most and width > 1:
            starts += slice_starts(first, min(high, first + width - 1), most, count_cells, cells)[1:]
    return starts


def slice_conditions(column: str, starts: Sequence[int]) -> list[str]:
    """SQL conditions of which every row meets exactly one; nulls go with the first slice."""
    if len(starts) < 2:
        return ["1 = 1"]
    inner = [f"{column} >= {a} AND {column} < {b}" for a, b in zip(starts[1:], starts[2:])]
    return [f"{column} < {starts[1]} OR {column} IS NULL", *inner, f"{column} >= {starts[-1]}"]


def even_slices(spark: SparkSession, url: str, table: str, column: str, parts: int,
                properties: Mapping[str, str] | None = None) -> list[str]:
    """Conditions that cut ``table`` by a whole-number column into slices of like size; the database counts."""
    def ask(query: str) -> list:
        return spark.read.format("jdbc").options(**(properties or {})).option("url", url).option("query", query).load().collect()

    def count_cells(low: int, high: int, width: int) -> dict[int, int]:
        cell = f"SELECT FLOOR(({column} - {low}) / {width}) AS cell FROM {table} WHERE {column} BETWEEN {low} AND {high}"
        return {int(c): int(n) for c, n in ask(f"SELECT cell, COUNT(*) AS n FROM ({cell}) cells GROUP BY cell")}

    low, high, rows = ask(f"SELECT MIN({column}) AS low, MAX({column}) AS high, COUNT({column}) AS n FROM {table}")[0]
    return slice_conditions(column, slice_starts(int(low), int(high), -(-int(rows) // parts), count_cells) if rows else [])


def jdbc_scan(spark: SparkSession, url: str, table: str, columns: Sequence[str],
              predicate: Column | None = None, properties: Mapping[str, str] | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Listed columns of ``table`` with ``predicate`` pushed down to the database.

    With ``partition_column``, about ``num_partitions`` slices are read in
    parallel: of equal width between the two bounds, or without bounds of like
    size, so that crowded ranges are split.
    """
    slices = num_partitions or 8
    if partition_column is not None and (lower_bound is None or upper_bound is None):
        df = spark.read.jdbc(url, table, predicates=even_slices(spark, url, table, partition_column, slices, properties),
                             properties=dict(properties or {}))
    else:
        reader = spark.read.format("jdbc").options(**(properties or {})).option("url", url).option("dbtable", table)
        if partition_column is not None:
            reader = (reader.option("partitionColumn", partition_column).option("numPartitions", str(slices))
                      .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound)))
        df = reader.load()
    if predicate is not None:
        df = df.where(predicate)
    return df.select(*columns)


def jdbc_append(df: DataFrame, url: str, table: str, columns: Sequence[str],
                properties: Mapping[str, str] | None = None) -> None:
    """Append the named columns of ``df`` to ``table``; the table is created when absent."""
    writer = df.select(*columns).write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def jdbc_replace(df: DataFrame, url: str, table: str, columns: Sequence[str], replaced: str, connect: Callable[[], object],
                 properties: Mapping[str, str] | None = None) -> None:
    """Replace the rows of ``table`` that meet the SQL condition ``replaced`` by ``df``, all at once.

    Spark writes a staging table in parallel; one transaction then deletes the
    old rows and moves the new ones in, so readers see either the old or the new
    result, and a failure leaves the old one.  ``connect`` opens a DB-API
    connection to the same database.  ``table`` must exist.  A task that Spark
    repeats after losing an executor may have staged its rows twice; then nothing
    is replaced and an error tells to run the job again.
    """
    staging = f"{table}_STAGING_{uuid.uuid4().hex[:12].upper()}"
    jdbc_append(df, url, staging, columns, properties)
    names = ", ".join(f'"{c}"' for c in columns)
    connection = connect()
    try:
        cursor = connection.cursor()
        try:
            staged, wanted = jdbc_scan(df.sparkSession, url, staging, columns, properties=properties).count(), df.count()
            if staged != wanted:
                raise RuntimeError(f"{staged} rows were staged for {table} instead of {wanted}; run the job again")
            cursor.execute(f"DELETE FROM {table} WHERE {replaced}")
            cursor.execute(f"INSERT INTO {table} ({names}) SELECT {names} FROM {staging}")
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            cursor.execute(f"DROP TABLE {staging}")
            connection.commit()
    finally:
        connection.close()


class SparkConnection:
    """The DB-API calls that ``jdbc_replace`` makes, through the JDBC driver that Spark already has."""

    def __init__(self, spark: SparkSession, url: str, properties: Mapping[str, str] | None = None) -> None:
        settings = spark._jvm.java.util.Properties()
        for key, value in (properties or {}).items():
            settings.setProperty(key, value)
        self._connection = spark._jvm.java.sql.DriverManager.getConnection(url, settings)
        self._connection.setAutoCommit(False)

    def cursor(self) -> SparkConnection:
        return self

    def execute(self, sql: str) -> None:
        statement = self._connection.createStatement()
        try:
            statement.execute(sql)
        finally:
            statement.close()

    def commit(self) -> None:
        self._connection.commit()

    def rollback(self) -> None:
        self._connection.rollback()

    def close(self) -> None:
        self._connection.close()
