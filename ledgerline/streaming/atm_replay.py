"""Replay of rejected ATM records after their character set has been repaired.

Ingestion sets aside records that are not well-formed UTF-8, one folder per
micro-batch.  A replay reads them in an older character set, writes the repaired
records under the same batch number and hands them on.  Every step replaces
what it wrote before, so a replay that stopped half-way or runs again changes
nothing: each record position is repaired exactly once.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerline.session import checkpoint_root, new_run_dir
from ledgerline.sources import sinks
from ledgerline.streaming import atm

REJECT_SCHEMA = StructType([*atm.RECORD_SCHEMA.fields, StructField("batch_id", LongType())])


def replay_rejects(spark: SparkSession, root: str, handler: Callable[[DataFrame, int], None] | None = None,
                   charset: str = "ISO-8859-1") -> int:
    """Repair the rejects that ingestion stored under ``root``; return the number of micro-batches that had any.

    Repaired records go to ``<root>/repaired`` and to ``handler``, which gets
    the columns that ingestion gives it and a batch number below zero, as
    numbers from 0 belong to ingestion.  Records without a value can't be
    repaired and stay among the rejects; the others leave them last of all.
    """
    rejects, repaired = os.path.join(root, "rejects"), os.path.join(root, "repaired")
    stored = sinks.read_if_exists(spark, rejects, REJECT_SCHEMA)
    batches = [r.batch_id for r in stored.where(F.col("value").isNotNull()).select("batch_id").distinct().collect()]
    if not batches:
        return 0
    checkpoint_root(spark)
    left = stored.where(F.col("batch_id").isin(batches)).checkpoint()
    key = F.col("key").cast("string")
    sinks.replace_partitions(left.where(F.col("value").isNotNull()).select(
        "topic", "partition", "offset", "timestamp", F.when(F.is_valid_utf8(key), key).alias("key"),
        F.decode("value", charset).alias("text"), "batch_id"), repaired, ["batch_id"])
    if handler is not None:
        for batch in sorted(batches):
            handler(sinks.read_partitioned(spark, repaired, atm.VALID_SCHEMA, batch_id=batch).drop("batch_id"), -1 - batch)
    sinks.replace_partitions(left.where(F.col("value").isNull()), rejects, ["batch_id"], batches)
    return len(batches)


def received_texts(spark: SparkSession, root: str) -> DataFrame:
    """All texts that reached the handler, those of repaired records marked."""
    parts = [sinks.read_if_exists(spark, os.path.join(root, name), atm.VALID_SCHEMA).withColumn("repaired", F.lit(marked))
             for name, marked in (("valid", False), ("repaired", True))]
    return parts[0].unionByName(parts[1]).select("topic", "partition", "offset", "timestamp", "text", "repaired")


def atm_reject_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest both topics, repair what was rejected for its character set, and hand it to the same handler."""
    root = new_run_dir(spark, "atm_replay")
    handler = atm.status_event_handler(os.path.join(root, "status_events"))
    atm.await_queries(atm.ingest(atm.file_stream(spark, tables_dir), root, handler=handler))
    replay_rejects(spark, root, handler)
    return received_texts(spark, root)


# ---------------------------------------------------------------- results stated in SQL (DuckDB)

ATM_REJECT_REPLAY_SQL = """
SELECT topic, "partition", "offset", "timestamp",
  coalesce(TRY(decode(value)), array_to_string(list_transform(
    range(1, octet_length(value) + 1), lambda i: chr(('0x' || substr(hex(value), 2 * i - 1, 2))::INTEGER)), '')) AS text,
  TRY(decode(value)) IS NULL AS repaired
FROM atm_messages WHERE value IS NOT NULL"""
