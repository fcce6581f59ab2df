"""Reports on stored ATM streams: missing records and cash flows.

The stream appends what a report needs to a table; the report reads that table,
so late records count in full and the order of arrival does not matter.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.session import new_run_dir
from ledgerline.sources import sinks
from ledgerline.streaming import atm

#: Offsets that are put together in one task.
RANGE_BITS = 20


def received_ranges(positions: DataFrame) -> DataFrame:
    """Unbroken runs of offsets per topic and partition, with the number of offsets missing before each.

    ``positions`` has one row per received record.  Runs are found within
    stretches of a million offsets first, so that a busy partition is spread
    over tasks; then runs that touch across stretches are joined.
    """
    topic = ["topic", "partition"]
    stretch = F.shiftright("offset", RANGE_BITS)
    run = F.col("offset") - F.row_number().over(Window.partitionBy(*topic, stretch).orderBy("offset"))
    parts = positions.withColumns({"stretch": stretch, "run": run}).groupBy(*topic, "stretch", "run").agg(
        F.min(F.struct("offset", "timestamp")).alias("first"), F.max(F.struct("offset", "timestamp")).alias("last"),
        F.count("*").alias("records"))
    in_order = Window.partitionBy(*topic).orderBy("first.offset")
    gap = F.col("first.offset") - F.lag("last.offset").over(in_order) - 1
    upto = in_order.rowsBetween(Window.unboundedPreceding, 0)
    runs = parts.withColumn("gap", gap).withColumn("n", F.count_if(F.col("gap") > 0).over(upto)).groupBy(*topic, "n").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("records").alias("records"),
        F.max("gap").alias("gap"))
    return runs.select(*topic, F.col("first.offset").alias("first_offset"), F.col("last.offset").alias("last_offset"),
                       F.col("first.timestamp").alias("first_timestamp"), F.col("last.timestamp").alias("last_timestamp"),
                       "records", F.when(F.col("n") > 0, F.col("gap")).alias("missing_before"))


def atm_received_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which offsets of each topic and partition arrived, and how many are missing between them."""
    root = new_run_dir(spark, "atm_ranges")
    positions = atm.file_stream(spark, tables_dir).select("topic", "partition", "offset", "timestamp")
    output = os.path.join(root, "positions")
    atm.await_queries(atm.run_append(positions, output, os.path.join(root, "_checkpoint")))
    return received_ranges(sinks.read_if_exists(spark, output, positions.schema))


def cash_flow(msgs: DataFrame) -> DataFrame:
    """Cash paid out and refilled per ATM and UTC day, from successive cash levels.

    Levels follow each other within the ATM's day; only the last level of a day
    is carried to the next, so a chatty ATM is spread over its days.
    """
    levels = msgs.where(F.col("cash_level").isNotNull()).groupBy("atm_id", "event_time").agg(
        F.max_by("cash_level", F.struct("timestamp", "topic", "partition", "offset")).alias("level"))
    levels = levels.withColumn("day", F.date_from_unix_date(F.floor(F.unix_seconds("event_time") / 86400).cast("int")))
    change = F.col("level") - F.lag("level").over(Window.partitionBy("atm_id", "day").orderBy("event_time"))
    days = levels.withColumn("change", change).groupBy("atm_id", "day").agg(
        F.coalesce(F.sum(F.when(F.col("change") < 0, -F.col("change"))), F.lit(0.0)).alias("out"),
        F.coalesce(F.sum(F.when(F.col("change") > 0, F.col("change"))), F.lit(0.0)).alias("in"),
        F.min("level").alias("lowest_level"), F.min_by("level", "event_time").alias("opening"),
        F.max_by("level", "event_time").alias("closing_level"))
    overnight = F.coalesce(F.col("opening") - F.lag("closing_level").over(Window.partitionBy("atm_id").orderBy("day")), F.lit(0.0))
    return days.withColumn("overnight", overnight).select(
        "atm_id", "day", (F.col("out") + F.greatest(-F.col("overnight"), F.lit(0.0))).alias("cash_out"),
        (F.col("in") + F.greatest("overnight", F.lit(0.0))).alias("cash_in"), "lowest_level", "closing_level")


def atm_daily_cash_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cash paid out and refilled per ATM and day, to plan refills."""
    root = new_run_dir(spark, "atm_cash")
    msgs = atm.messages(atm.file_stream(spark, tables_dir))
    output = os.path.join(root, "messages")
    atm.await_queries(atm.run_append(msgs, output, os.path.join(root, "_checkpoint")))
    return cash_flow(sinks.read_if_exists(spark, output, msgs.schema))


# ---------------------------------------------------------------- results stated in SQL (DuckDB)

ATM_RECEIVED_RANGES_SQL = """
WITH numbered AS (
  SELECT *, "offset" - ROW_NUMBER() OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS run FROM atm_messages),
runs AS (
  SELECT topic, "partition", MIN("offset") AS first_offset, MAX("offset") AS last_offset,
    arg_min("timestamp", "offset") AS first_timestamp, arg_max("timestamp", "offset") AS last_timestamp, COUNT(*) AS records
  FROM numbered GROUP BY topic, "partition", run)
SELECT *, first_offset - 1 - LAG(last_offset) OVER (PARTITION BY topic, "partition" ORDER BY first_offset) AS missing_before
FROM runs"""

ATM_DAILY_CASH_FLOW_SQL = atm._MESSAGES_SQL + """,
levels AS (
  SELECT atm_id, event_time, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, cash_level FROM msg WHERE cash_level IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY atm_id, event_time ORDER BY "timestamp" DESC, topic DESC, "partition" DESC, "offset" DESC) = 1),
changes AS (SELECT *, cash_level - LAG(cash_level) OVER (PARTITION BY atm_id ORDER BY event_time) AS change FROM levels)
SELECT atm_id, day, SUM(greatest(-coalesce(change, 0), 0)) AS cash_out, SUM(greatest(coalesce(change, 0), 0)) AS cash_in,
  MIN(cash_level) AS lowest_level, arg_max(cash_level, event_time) AS closing_level
FROM changes GROUP BY 1, 2"""
