"""Ledger entry jobs: copy one day's rows between tables, backfill ranges, and entry reports.

The copy reads only the four named columns and the day's rows (both pushed
into the scan), then appends them to the target, or replaces the target's
slice of that day so that reruns do not duplicate rows.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from ledgerline.functions.dates import as_date, parse_day
from ledgerline.functions.text import canonical_text
from ledgerline.session import new_run_dir
from ledgerline.sources import sinks
from ledgerline.sources.jdbc import jdbc_append, jdbc_scan
from ledgerline.sources.tables import read_table

COPY_COLUMNS: tuple[str, ...] = ("id", "date_ini", "date_end", "concept")

ENTRY_SCHEMA = StructType([
    StructField("id", LongType()),
    StructField("date_ini", DateType()),
    StructField("date_end", DateType()),
    StructField("concept", StringType()),
])

DEFAULT_DAY = "20230822"


def filter_on_date(df: DataFrame, date_col: str, day: str) -> DataFrame:
    """Rows whose date equals the ``yyyyMMdd`` day; a malformed day is an error."""
    return df.where(F.col(date_col) == F.lit(parse_day(day)))


def day_slice(spark: SparkSession, tables_dir: str, day: str) -> DataFrame:
    """The four copied columns of the source rows of ``day``."""
    source = read_table(spark, tables_dir, "source_entries")
    return filter_on_date(source, "date_ini", day).select(*COPY_COLUMNS)


def run_table_copy(spark: SparkSession, tables_dir: str, target: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Append the day's rows to the Parquet table ``target``; a rerun appends them again."""
    rows = day_slice(spark, tables_dir, day)
    sinks.append(rows, target)
    return rows


def table_copy(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Copy one day's entries, four named columns, appending them to a target table."""
    target = os.path.join(new_run_dir(spark, "table_copy"), "entries")
    run_table_copy(spark, tables_dir, target, day)
    return spark.read.schema(ENTRY_SCHEMA).parquet(target)


def run_table_copy_idempotent(spark: SparkSession, tables_dir: str, target: str,
                              day: str = DEFAULT_DAY) -> DataFrame:
    """Replace the target's slice of ``day`` with the source rows of that day."""
    rows = day_slice(spark, tables_dir, day)
    sinks.replace_partitions(rows, target, ["date_ini"], [parse_day(day)])
    return read_slices(spark, target, [parse_day(day)])


def read_slices(spark: SparkSession, target: str, days: list[dt.date]) -> DataFrame:
    return sinks.read_if_exists(spark, target, ENTRY_SCHEMA).where(F.col("date_ini").isin(days)).select(*COPY_COLUMNS)


def table_copy_idempotent(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Copy one day's entries so that reruns replace that day instead of adding duplicates."""
    target = os.path.join(new_run_dir(spark, "table_copy_idempotent"), "entries")
    return run_table_copy_idempotent(spark, tables_dir, target, day)


def run_table_copy_date_range(spark: SparkSession, tables_dir: str, target: str,
                              first: str = "20230801", last: str = "20230831",
                              days_per_job: int = 31, run_id: str | None = None) -> DataFrame:
    """Backfill every day from ``first`` to ``last``, one replaceable slice per day.

    Days are processed ``days_per_job`` at a time.  A restart with the same
    ``run_id`` redoes only unfinished days; any other run copies every day anew.
    """
    lo, hi = parse_day(first), parse_day(last)
    days = [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]
    progress = sinks.RunProgress(spark, target, run_id)
    todo = progress.left(days)
    source = read_table(spark, tables_dir, "source_entries")
    for i in range(0, len(todo), days_per_job):
        chunk = todo[i:i + days_per_job]
        rows = source.where(F.col("date_ini").isin(chunk)).select(*COPY_COLUMNS)
        sinks.replace_partitions(rows, target, ["date_ini"], chunk)
        progress.finish(chunk)
    return read_slices(spark, target, days)


def table_copy_date_range(spark: SparkSession, tables_dir: str, first: str = "20230801",
                          last: str = "20230831") -> DataFrame:
    """Backfill the target with the entries of every day in a date range."""
    target = os.path.join(new_run_dir(spark, "table_copy_range"), "entries")
    return run_table_copy_date_range(spark, tables_dir, target, first, last)


def entries_active_on_day(spark: SparkSession, tables_dir: str,
                          day: dt.date | str = dt.date(2024, 3, 15)) -> DataFrame:
    """Entries whose validity interval covers ``day``; a missing end date is open-ended."""
    day = F.lit(as_date(day))
    source = read_table(spark, tables_dir, "source_entries")
    valid = F.col("date_end").isNull() | (F.col("date_end") >= F.col("date_ini"))
    covers = (F.col("date_ini") <= day) & (F.col("date_end").isNull() | (F.col("date_end") >= day))
    return source.where(covers & valid).select(*COPY_COLUMNS)


def entry_concept_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries per start day and concept, spelling variants of a concept merged."""
    source = read_table(spark, tables_dir, "source_entries")
    return source.groupBy("date_ini", canonical_text(F.col("concept")).alias("concept")).agg(
        F.count(F.lit(1)).alias("entries"))


def run_table_copy_jdbc(spark: SparkSession, url: str, source_table: str, target_table: str,
                        day: str = DEFAULT_DAY, properties: dict | None = None) -> DataFrame:
    """The copy between two database tables: only four columns and the day's rows are read."""
    rows = jdbc_scan(spark, url, source_table, COPY_COLUMNS,
                     F.col("date_ini") == F.lit(parse_day(day)), properties)
    jdbc_append(rows, url, target_table, COPY_COLUMNS, properties)
    return rows


# ---------------------------------------------------------------- results stated in SQL (DuckDB)

TABLE_COPY_SQL = "SELECT id, date_ini, date_end, concept FROM source_entries WHERE date_ini = DATE '2023-08-22'"

TABLE_COPY_IDEMPOTENT_SQL = TABLE_COPY_SQL

TABLE_COPY_DATE_RANGE_SQL = """
SELECT id, date_ini, date_end, concept FROM source_entries
WHERE date_ini BETWEEN DATE '2023-08-01' AND DATE '2023-08-31'
"""

ENTRIES_ACTIVE_ON_DAY_SQL = """
SELECT id, date_ini, date_end, concept FROM source_entries
WHERE date_ini <= DATE '2024-03-15'
  AND (date_end IS NULL OR (date_end >= DATE '2024-03-15' AND date_end >= date_ini))
"""

ENTRY_CONCEPT_DAILY_COUNTS_SQL = """
SELECT date_ini, upper(regexp_replace(concept, '^\\s+|\\s+$', '', 'g')) AS concept, COUNT(*) AS entries
FROM source_entries GROUP BY 1, 2
"""
