"""ATM status streams: decode, audit, route, hand to a handler, and keep running views.

Records arrive with the broker's columns (key, value, topic, partition,
offset, timestamp), from Kafka in production or from Parquet files with the
same columns.  Every job is a checkpointed Structured Streaming query:

* stateless jobs (decode, audit, ingestion, routing) append to Parquet with
  the file sink, whose commit log makes a restart neither lose nor repeat rows;
* ``foreachBatch`` handlers write each micro-batch to a folder named by its
  batch id, replacing it on a replay, so handlers are idempotent on
  (topic, partition, offset);
* the latest state and the outage sessions of ATMs are keyed tables: a
  micro-batch merges its messages into the buckets of the ATMs it names;
* other running views (counts, alerts, de-duplication, reports) are streaming
  aggregations.  Their state lives in the state store (RocksDB at scale) and is
  pre-aggregated per task before the shuffle, so a chatty ATM does not overload
  one task.  Views with a bounded number of keys (per window, per hour, per day
  and topic) publish the complete view per trigger as a new version folder;
  views keyed by message id grow with the stream and append only the keys a
  trigger changed to a change log, which readers reduce to the newest row per
  key.

No watermark is set, because late messages must never be dropped.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Mapping

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import (
    BooleanType, DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

from ledgerline.functions.json_orders import NUMERIC_TYPES, enable_last_duplicate_key, stands_as_field
from ledgerline.session import new_run_dir
from ledgerline.sources import sinks
from ledgerline.sources.keyed_table import KeyedTable
from ledgerline.sources.schemas import SCHEMAS
from ledgerline.sources.tables import table_path

TOPICS: tuple[str, ...] = ("atm-status-01", "atm-status-02")
RECORD_SCHEMA = SCHEMAS["atm_messages"]
OFFLINE_STATUSES: tuple[str, ...] = ("OFFLINE", "OUT_OF_SERVICE")
#: Messages at most this many seconds apart belong to one outage session.
SESSION_GAP_SECONDS = 1800
LATE_AFTER_SECONDS = 600


# ---------------------------------------------------------------- sources

def kafka_stream(spark: SparkSession, servers: str, topics: Iterable[str] = TOPICS,
                 group_prefix: str = "ledgerline-atm", starting_offsets: str = "earliest",
                 options: Mapping[str, str] | None = None) -> DataFrame:
    """Subscribe to the topics on the configured brokers; columns as the Kafka source gives them."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", ",".join(topics))
              .option("groupIdPrefix", group_prefix)
              .option("startingOffsets", starting_offsets))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(*[f.name for f in RECORD_SCHEMA.fields])


def file_stream(spark: SparkSession, tables_dir: str, name: str = "atm_messages",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the table ``<name>.parquet`` of ``tables_dir``, one file or a folder of files, with the record schema."""
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = spark.read.schema(RECORD_SCHEMA).parquet(path).inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{name}.parquet"):
        # A stream reads folders only, so a table of one file is picked out of its folder.
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return reader.parquet(path)


# ---------------------------------------------------------------- per-record columns

def decoded_columns(strict: bool = False) -> dict[str, Column]:
    """Validity, decoded text and key of a record.

    A record is valid when its value is not null and is well-formed UTF-8.
    With ``strict`` an invalid record fails the query instead.
    """
    text = F.col("value").cast("string")
    valid = F.col("value").isNotNull() & F.is_valid_utf8(text)
    if strict:
        valid = F.when(valid, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("invalid ATM record at "), F.col("topic"), F.lit("/"),
                                   F.col("partition").cast("string"), F.lit("/"),
                                   F.col("offset").cast("string"))).cast("boolean"))
    key_text = F.col("key").cast("string")
    return {
        "valid": valid,
        "text": F.when(valid, text),
        "key": F.when(F.col("key").isNotNull() & F.is_valid_utf8(key_text), key_text),
        "value_bytes": F.length(F.col("value")).cast("int"),
    }


def decode(records: DataFrame, strict: bool = False) -> DataFrame:
    """Every record with ``valid`` and its decoded ``text`` (null when not valid)."""
    cols = decoded_columns(strict)
    return records.select("topic", "partition", "offset", cols["valid"].alias("valid"), cols["text"].alias("text"))


def audit_rows(records: DataFrame) -> DataFrame:
    """One audit row per record: position, broker time, size in bytes and validity."""
    cols = decoded_columns()
    return records.select("topic", "partition", "offset", "timestamp",
                          cols["value_bytes"].alias("value_bytes"), cols["valid"].alias("valid"))


def valid_records(records: DataFrame, strict: bool = False) -> DataFrame:
    """Valid records with position, broker time, decoded key and text."""
    cols = decoded_columns(strict)
    return records.where(cols["valid"]).select("topic", "partition", "offset", "timestamp", cols["key"].alias("key"),
                                               F.col("value").cast("string").alias("text"))


#: Fields of a status message, each read as a ``VARIANT`` so its JSON type can be checked.
MESSAGE_FIELDS: tuple[str, ...] = ("msg_id", "atm_id", "status", "event_time", "cash_level", "site")

#: Strict JSON: no single quotes, no NaN or Infinity.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

#: ISO-8601 with date and time; without a zone the time is UTC.
ISO_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?$"


def _text(field: Column) -> Column:
    """The field's text when it is a JSON string, else null."""
    return F.when(F.schema_of_variant(field) == "STRING", F.variant_get(field, "$", "string"))


def messages(records: DataFrame, statuses: Iterable[str] | None = None) -> DataFrame:
    """Status messages among raw records (see ``parse_messages``)."""
    return parse_messages(valid_records(records), statuses)


def parse_messages(decoded_rows: DataFrame, statuses: Iterable[str] | None = None) -> DataFrame:
    """Status messages: valid records whose text is a JSON object with text atm_id, status, event_time.

    A field counts only when its JSON type is right.  ``event_time`` is ISO-8601
    text with date and time, UTC unless it names a zone, and ``cash_level`` a
    number or null.  Other records are not messages and drop out.  With
    ``statuses`` so do messages of any other status, before more of them is read.
    """
    enable_last_duplicate_key(decoded_rows.sparkSession)
    # Read inside brackets, as a text with more than one value is no message (see ``parse_payload``).
    schema = f"array<struct<{', '.join(f'{n}: variant' for n in MESSAGE_FIELDS)}>>"
    read = F.from_json(F.concat(F.lit("["), F.col("text"), F.lit("]")), schema, STRICT_JSON)
    single = F.get(F.filter(F.array(read), lambda a: F.size(a) == 1), F.lit(0))
    parsed = decoded_rows.where(stands_as_field(F.col("text"))).select(*FIRST_RECORD, F.inline(single))
    is_text = {name: F.schema_of_variant(name) == "STRING" for name in ("status", "atm_id", "event_time")}
    if statuses is not None:
        is_text["status"] &= F.variant_get("status", "$", "string").isin(*statuses)
    parsed = parsed.where(is_text["status"] & is_text["atm_id"] & is_text["event_time"])
    fields = parsed.select(
        "topic", "partition", "offset", "timestamp",
        _text(F.col("msg_id")).alias("msg_id"),
        F.variant_get("atm_id", "$", "string").alias("atm_id"),
        F.variant_get("status", "$", "string").alias("status"),
        F.variant_get("event_time", "$", "string").alias("event_time_text"),
        F.when(F.schema_of_variant("cash_level").rlike(NUMERIC_TYPES),
               F.try_variant_get(F.col("cash_level"), "$", "double")).alias("cash_level"),
        _text(F.col("site")).alias("site"),
    ).withColumn("event_time", F.when(F.col("event_time_text").rlike(ISO_TIME),
                                      F.col("event_time_text").try_cast("timestamp")))
    return fields.where(F.col("event_time").isNotNull()).drop("event_time_text")


FIRST_RECORD = ("timestamp", "topic", "partition", "offset")


def _first_record_order() -> Column:
    return F.struct(*[F.col(c) for c in FIRST_RECORD])


# ---------------------------------------------------------------- running views

def status_counts_view(msgs: DataFrame, minutes: int = 15) -> DataFrame:
    """Distinct message ids per event-time window and status; late messages count too.

    Re-sent copies of a message carry identical bytes, so keeping the first
    copy to arrive keeps the same window and status as the first by broker
    time.
    """
    unique = msgs.where(F.col("msg_id").isNotNull()).dropDuplicates(["msg_id"])
    counted = unique.groupBy(F.window("event_time", f"{minutes} minutes").alias("w"), "status").agg(
        F.count(F.lit(1)).alias("messages"))
    return counted.select(F.col("w.start").alias("window_start"), "status", "messages")


def low_cash_view(msgs: DataFrame, threshold: float = 20000.0) -> DataFrame:
    """One alert per message id reporting low cash, with the fields of its first record."""
    alerts = msgs.where(F.col("msg_id").isNotNull() & (
        (F.col("status") == "LOW_CASH") | (F.col("cash_level") < F.lit(float(threshold)))))
    first = alerts.groupBy("msg_id").agg(
        F.min_by(F.struct("atm_id", "event_time", "status", "cash_level"), _first_record_order()).alias("f"))
    return first.select("msg_id", "f.atm_id", "f.event_time", "f.status", "f.cash_level")


def dedup_view(msgs: DataFrame) -> DataFrame:
    """One row per message id: position of its first record and the number of copies."""
    first = msgs.where(F.col("msg_id").isNotNull()).groupBy("msg_id").agg(
        F.min_by(F.struct("atm_id", "topic", "partition", "offset"), _first_record_order()).alias("f"),
        F.count(F.lit(1)).alias("copies"))
    return first.select("msg_id", "f.atm_id", "f.topic", "f.partition", "f.offset", "copies")


def _utc_day(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def late_report_view(msgs: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per UTC day of broker time and topic: records arriving over ten minutes after their event."""
    lag = (F.unix_micros("timestamp") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    late = msgs.withColumn("lag", lag).where(F.col("lag") > F.lit(float(late_after_seconds)))
    return late.groupBy(_utc_day(F.col("timestamp")).alias("day"), "topic").agg(
        F.count(F.lit(1)).alias("late_messages"), F.max("lag").alias("max_lag_seconds"))


def active_atms_view(msgs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct ATMs per UTC hour of event time (HyperLogLog++, about 1% error)."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("event_time") / 3600) * 3600)
    return msgs.groupBy(hour.alias("hour_start")).agg(
        F.approx_count_distinct("atm_id", rsd).cast("double").alias("active_atms_estimate"))


# ---------------------------------------------------------------- states by ATM

LATEST_SCHEMA = StructType([
    StructField("atm_id", StringType()), StructField("status", StringType()), StructField("cash_level", DoubleType()),
    StructField("event_time", TimestampType()), StructField("msg_id", StringType()), StructField("timestamp", TimestampType()),
    StructField("topic", StringType()), StructField("partition", IntegerType()), StructField("offset", LongType()),
])

SESSIONS_SCHEMA = StructType([
    StructField("atm_id", StringType()), StructField("session_start", TimestampType()),
    StructField("session_end", TimestampType()), StructField("messages", LongType()),
])


def latest_states(rows: DataFrame) -> DataFrame:
    """Per ATM, the message with the latest event time (then broker time, topic, partition, offset)."""
    order = F.struct("event_time", *FIRST_RECORD)
    latest = rows.groupBy("atm_id").agg(F.max_by(F.struct(*LATEST_SCHEMA.names[1:]), order).alias("s"))
    return latest.select("atm_id", "s.*")


def outage_messages(msgs: DataFrame) -> DataFrame:
    """Offline and out-of-service messages, each message id once."""
    return msgs.where(F.col("status").isin(*OFFLINE_STATUSES) & F.col("msg_id").isNotNull()).dropDuplicates(["msg_id"])


def short_sessions(outages: DataFrame) -> DataFrame:
    """Messages of an ATM within one stretch of the clock as long as the gap: they always belong together.

    This leaves few rows to put in order, however many messages an ATM sends.
    """
    return outages.groupBy("atm_id", F.floor(F.unix_seconds("event_time") / SESSION_GAP_SECONDS).alias("stretch")).agg(
        F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("messages")).drop("stretch")


def joined_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions of an ATM with no gap between them put together, also where a late one closes the gap."""
    in_order = Window.partitionBy("atm_id").orderBy("session_start", "session_end")
    end_before = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("session_start") - F.unix_micros(end_before) > SESSION_GAP_SECONDS * 1_000_000
    numbered = sessions.withColumn("starts", F.coalesce(apart, F.lit(True)).cast("int")).withColumn(
        "session", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("atm_id", "session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("messages").alias("messages")).drop("session")


def latest_state_table(root: str) -> KeyedTable:
    return KeyedTable(os.path.join(root, "view"), LATEST_SCHEMA, "atm_id", latest_states)


def outage_session_table(root: str) -> KeyedTable:
    return KeyedTable(os.path.join(root, "view"), SESSIONS_SCHEMA, "atm_id", joined_sessions)


# ---------------------------------------------------------------- running queries

#: Complete views keep this many versions, so that a reader of one is not cut off by the next.
KEPT_VERSIONS = 4


def _latest_writer(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink: the complete view of a trigger replaces the oldest of the kept versions."""

    def write(batch: DataFrame, batch_id: int) -> None:
        slot = batch_id % KEPT_VERSIONS
        sinks.replace_partitions(batch.select("*", F.lit(batch_id).cast("long").alias("version"), F.lit(slot).alias("slot")),
                                 path, ["slot"])

    return write


def _changes_writer(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink: the changed rows of a trigger become version ``batch_id``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.replace_partitions(batch.withColumn("version", F.lit(batch_id).cast("long")), path, ["version"])

    return write


def read_latest_version(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The newest version of a complete view; no rows before the first one is written."""
    full = StructType([*schema.fields, StructField("version", LongType()), StructField("slot", IntegerType())])
    rows = sinks.read_if_exists(spark, path, full)
    newest = rows.agg(F.max("version")).first()[0]
    return rows.where(F.col("version") == F.lit(newest)).select(*schema.names)


def _triggered(writer: DataStreamWriter, continuous: bool) -> StreamingQuery:
    """Start a query that keeps running, or one that stops when it has caught up."""
    writer = writer.trigger(processingTime="30 seconds") if continuous else writer.trigger(availableNow=True)
    return writer.start()


def run_view(view: DataFrame, output: str, checkpoint: str, continuous: bool = False) -> StreamingQuery:
    """Run a streaming view, publishing the complete result per trigger."""
    return _triggered(view.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
                      .foreachBatch(_latest_writer(output)), continuous)


def run_changelog(view: DataFrame, output: str, checkpoint: str, continuous: bool = False) -> StreamingQuery:
    """Run a streaming view whose keys grow without bound, writing only changed keys per trigger.

    Each micro-batch appends the rows it updated as version ``batch_id`` (a
    replay replaces its own version); ``read_changelog`` keeps, per key, the
    row of the newest version.
    """
    return _triggered(view.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                      .foreachBatch(_changes_writer(output)), continuous)


def read_changelog(spark: SparkSession, path: str, schema: StructType, keys: list[str]) -> DataFrame:
    """Current view from a change log: per key, the row of its newest version."""
    full = StructType(schema.fields + [StructField("version", LongType())])
    log = sinks.read_if_exists(spark, path, full)
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("version")).alias("__r"))
    return latest.select(*keys, *[F.col(f"__r.{v}").alias(v) for v in values])


def run_keyed(rows: DataFrame, condense: Callable[[DataFrame], DataFrame], table: KeyedTable, checkpoint: str,
              continuous: bool = False) -> StreamingQuery:
    """Merge the rows of every micro-batch, condensed by key, into a keyed table."""
    return _triggered(rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
                      .foreachBatch(lambda batch, batch_id: table.update(condense(batch), batch_id)), continuous)


def run_append(rows: DataFrame, output: str, checkpoint: str, continuous: bool = False) -> StreamingQuery:
    """Append every row to a Parquet table; the file sink's log makes restarts exactly-once."""
    return _triggered(rows.writeStream.format("parquet").outputMode("append").option("path", output)
                      .option("checkpointLocation", checkpoint), continuous)


def await_queries(*queries: StreamingQuery) -> None:
    """Wait until every query has ended; a failure is raised only then, so it does not stop the others."""
    failed = []
    for q in queries:
        try:
            q.awaitTermination()
        except StreamingQueryException as error:
            failed.append(f"stream {q.name or q.id} failed: {error}")
    if failed:
        raise RuntimeError("\n".join(failed))


def ingest(records: DataFrame, root: str, handler: Callable[[DataFrame, int], None] | None = None,
           strict: bool = False, name: str = "ingestion", continuous: bool = False) -> StreamingQuery:
    """Decode every record, audit it, set invalid ones aside and hand valid text to ``handler``.

    Each micro-batch writes its audit rows, rejects and valid rows under
    folders named by the batch id (a replayed batch replaces its own folders),
    then calls ``handler(valid_rows, batch_id)``, which must be idempotent on
    (topic, partition, offset).  With ``strict`` an invalid record fails the
    query.
    """
    audit_path = os.path.join(root, "audit")
    reject_path = os.path.join(root, "rejects")
    valid_path = os.path.join(root, "valid")
    cols = decoded_columns()

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        # Texts and keys are read from their bytes again where needed, so that the kept batch holds them once.
        tagged = batch.withColumn("__valid", cols["valid"]).persist()
        try:
            if strict and tagged.where(~F.col("__valid")).limit(1).count() > 0:
                raise ValueError(f"invalid ATM record in micro-batch {batch_id}")
            stamp = F.lit(batch_id).cast("long").alias("batch_id")
            sinks.replace_partitions(tagged.select(
                "topic", "partition", "offset", "timestamp", cols["value_bytes"].alias("value_bytes"),
                F.col("__valid").alias("valid"), stamp), audit_path, ["batch_id"])
            sinks.replace_partitions(tagged.where(~F.col("__valid")).select(
                "key", "value", "topic", "partition", "offset", "timestamp", stamp), reject_path, ["batch_id"])
            valid = tagged.where("__valid").select(
                "topic", "partition", "offset", "timestamp", cols["key"].alias("key"),
                F.col("value").cast("string").alias("text"))
            sinks.replace_partitions(valid.withColumn("batch_id", stamp), valid_path, ["batch_id"])
            if handler is not None:
                handler(valid, batch_id)
        finally:
            tagged.unpersist()

    writer = (records.writeStream.queryName(f"{name}-{os.path.basename(root)}")
              .option("checkpointLocation", os.path.join(root, "_checkpoint")).foreachBatch(per_batch))
    return _triggered(writer, continuous)


VALID_SCHEMA = StructType([
    StructField("topic", StringType()), StructField("partition", IntegerType()),
    StructField("offset", LongType()), StructField("timestamp", TimestampType()),
    StructField("key", StringType()), StructField("text", StringType()),
    StructField("batch_id", LongType()),
])

AUDIT_SCHEMA = StructType([
    StructField("topic", StringType()), StructField("partition", IntegerType()),
    StructField("offset", LongType()), StructField("timestamp", TimestampType()),
    StructField("value_bytes", IntegerType()), StructField("valid", BooleanType()),
])

DECODE_SCHEMA = StructType([
    StructField("topic", StringType()), StructField("partition", IntegerType()),
    StructField("offset", LongType()), StructField("valid", BooleanType()), StructField("text", StringType()),
])

EVENT_SCHEMA = StructType([
    StructField("topic", StringType()), StructField("partition", IntegerType()),
    StructField("offset", LongType()), StructField("timestamp", TimestampType()),
    StructField("msg_id", StringType()), StructField("atm_id", StringType()),
    StructField("status", StringType()), StructField("cash_level", DoubleType()),
    StructField("site", StringType()), StructField("event_time", TimestampType()),
    StructField("batch_id", LongType()),
])


def status_event_handler(path: str) -> Callable[[DataFrame, int], None]:
    """Handler that turns valid records into status events, one folder per micro-batch."""

    def handle(valid: DataFrame, batch_id: int) -> None:
        events = parse_messages(valid).withColumn("batch_id", F.lit(batch_id).cast("long"))
        sinks.replace_partitions(events.select(*[f.name for f in EVENT_SCHEMA.fields]), path, ["batch_id"])

    return handle


# ---------------------------------------------------------------- jobs over a folder of record files

def atm_message_ingestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream both topics: decode, audit, set bad records aside, pass valid text on."""
    root = new_run_dir(spark, "atm_ingestion")
    await_queries(ingest(file_stream(spark, tables_dir), root))
    return spark.read.schema(VALID_SCHEMA).parquet(os.path.join(root, "valid")).drop("batch_id")


def atm_status_handler(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decoded message of both topics handed to the status handler, which records status events."""
    root = new_run_dir(spark, "atm_handler")
    events = os.path.join(root, "status_events")
    await_queries(ingest(file_stream(spark, tables_dir), root, handler=status_event_handler(events)))
    return spark.read.schema(EVENT_SCHEMA).parquet(events).drop("batch_id")


def run_topic_routing(source: Callable[[str], DataFrame], root: str, topics: Iterable[str] = TOPICS,
                      continuous: bool = False) -> dict[str, StreamingQuery]:
    """One independent query, checkpoint and output per topic; ``source`` gives the records of one topic."""
    queries = {}
    for topic in topics:
        safe = topic.replace("/", "_")
        rows = valid_records(source(topic))
        queries[topic] = run_append(rows, os.path.join(root, "by_topic", safe),
                                    os.path.join(root, "_checkpoints", safe), continuous)
    return queries


def topic_of_files(spark: SparkSession, tables_dir: str) -> Callable[[str], DataFrame]:
    """Source of one topic's records out of stored files that hold several topics."""
    return lambda topic: file_stream(spark, tables_dir).where(F.col("topic") == F.lit(topic))


def atm_topic_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each topic routed to its own output by its own query; the union of both outputs."""
    root = new_run_dir(spark, "atm_routing")
    queries = run_topic_routing(topic_of_files(spark, tables_dir), root)
    await_queries(*queries.values())
    schema = StructType(VALID_SCHEMA.fields[:-1])
    parts = [spark.read.schema(schema).parquet(os.path.join(root, "by_topic", t.replace("/", "_")))
             for t in queries]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def atm_message_decode(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Every record's value decoded as UTF-8 with a validity flag."""
    root = new_run_dir(spark, "atm_decode")
    await_queries(run_append(decode(file_stream(spark, tables_dir), strict), os.path.join(root, "decoded"),
                      os.path.join(root, "_checkpoint")))
    return spark.read.schema(DECODE_SCHEMA).parquet(os.path.join(root, "decoded"))


def atm_message_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit table of every record received: position, broker time, size and validity."""
    root = new_run_dir(spark, "atm_audit")
    await_queries(run_append(audit_rows(file_stream(spark, tables_dir)), os.path.join(root, "audit"),
                      os.path.join(root, "_checkpoint")))
    return spark.read.schema(AUDIT_SCHEMA).parquet(os.path.join(root, "audit"))


#: Running views by name, and whether they log changes by key instead of being complete.
VIEWS: dict[str, tuple[Callable[[DataFrame], DataFrame], bool]] = {
    "status-counts": (status_counts_view, False), "late-report": (late_report_view, False),
    "active-atms": (active_atms_view, False), "low-cash": (low_cash_view, True), "dedup": (dedup_view, True),
}


def run_latest_state(records: DataFrame, root: str, continuous: bool = False) -> StreamingQuery:
    """Keep the current state of every ATM in ``latest_state_table(root)``."""
    return run_keyed(messages(records), latest_states, latest_state_table(root), os.path.join(root, "_checkpoint"), continuous)


def run_outage_sessions(records: DataFrame, root: str, continuous: bool = False) -> StreamingQuery:
    """Keep every ATM's outage sessions in ``outage_session_table(root)``."""
    return run_keyed(outage_messages(messages(records, OFFLINE_STATUSES)), short_sessions, outage_session_table(root),
                     os.path.join(root, "_checkpoint"), continuous)


#: Running tables that are updated by ATM.
KEYED_VIEWS = {"latest-state": run_latest_state, "offline-sessions": run_outage_sessions}


def start_view(name: str, records: DataFrame, root: str, continuous: bool = False) -> StreamingQuery:
    """Start the running view ``name`` over raw records; its table is ``<root>/view``."""
    if name in KEYED_VIEWS:
        return KEYED_VIEWS[name](records, root, continuous)
    build, logs_changes = VIEWS[name]
    run = run_changelog if logs_changes else run_view
    return run(build(messages(records)), os.path.join(root, "view"), os.path.join(root, "_checkpoint"), continuous)


def _view_job(spark: SparkSession, tables_dir: str, name: str,
              build: Callable[[DataFrame], DataFrame]) -> DataFrame:
    root = new_run_dir(spark, name)
    view = build(messages(file_stream(spark, tables_dir)))
    output = os.path.join(root, "view")
    query = run_view(view, output, os.path.join(root, "_checkpoint"))
    await_queries(query)
    return read_latest_version(spark, output, view.schema)


def atm_latest_state_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every ATM; late messages never overwrite newer state."""
    root = new_run_dir(spark, "atm_latest_state")
    await_queries(run_latest_state(file_stream(spark, tables_dir), root))
    return latest_state_table(root).rows(spark).select("atm_id", "status", "cash_level", "event_time", "msg_id")


def atm_status_counts_15min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct status messages per 15-minute event-time window and status."""
    return _view_job(spark, tables_dir, "atm_status_counts", status_counts_view)


def atm_offline_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outage sessions per ATM from offline and out-of-service messages."""
    root = new_run_dir(spark, "atm_offline_sessions")
    await_queries(run_outage_sessions(file_stream(spark, tables_dir), root))
    return outage_session_table(root).rows(spark)


def _changelog_job(spark: SparkSession, tables_dir: str, name: str,
                   build: Callable[[DataFrame], DataFrame], keys: list[str]) -> DataFrame:
    root = new_run_dir(spark, name)
    view = build(messages(file_stream(spark, tables_dir)))
    output = os.path.join(root, "changes")
    await_queries(run_changelog(view, output, os.path.join(root, "_checkpoint")))
    return read_changelog(spark, output, view.schema, keys).select(*view.columns)


def atm_low_cash_alerts(spark: SparkSession, tables_dir: str, threshold: float = 20000.0) -> DataFrame:
    """Alerts for messages reporting low cash, by status or by a cash level under ``threshold``."""
    return _changelog_job(spark, tables_dir, "atm_low_cash", lambda m: low_cash_view(m, threshold), ["msg_id"])


def atm_message_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per message id from its first record, with the number of copies."""
    return _changelog_job(spark, tables_dir, "atm_dedup", dedup_view, ["msg_id"])


def atm_late_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and topic, records arriving more than ten minutes after their event time."""
    return _view_job(spark, tables_dir, "atm_late_report", late_report_view)


def atm_active_count_hourly_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct ATMs reporting in each hour of event time."""
    return _view_job(spark, tables_dir, "atm_active_hourly", active_atms_view)


def availability(msgs: DataFrame) -> DataFrame:
    """Observed and down seconds of every ATM per UTC day; a status holds until the ATM's next message.

    The next message is looked up within the ATM's day, and only for the last
    message of a day among the first messages of its days, so a chatty ATM is
    spread over its days.
    """
    day = 86_400_000_000
    at = msgs.groupBy("atm_id", F.unix_micros("event_time").alias("start")).agg(
        F.max_by("status", F.struct("timestamp", "topic", "partition", "offset")).alias("status")).withColumn(
        "day", F.floor(F.col("start") / day))
    within = at.withColumn("next", F.lead("start").over(Window.partitionBy("atm_id", "day").orderBy("start")))
    firsts = at.groupBy("atm_id", "day").agg(F.min("start").alias("first"))
    next_day = F.lead("first").over(Window.partitionBy("atm_id").orderBy("day")).alias("next_first")
    spans = within.join(firsts.select("atm_id", "day", next_day), ["atm_id", "day"]).withColumn(
        "end", F.coalesce("next", "next_first")).where(F.col("end").isNotNull())
    split = spans.withColumn("on", F.explode(F.sequence(F.col("day"), F.floor((F.col("end") - 1) / day))))
    seconds = (F.least("end", (F.col("on") + 1) * day) - F.greatest("start", F.col("on") * day)) / 1_000_000
    down = F.when(F.col("status").isin(*OFFLINE_STATUSES), seconds).otherwise(0.0)
    return split.groupBy("atm_id", F.date_from_unix_date(F.col("on").cast("int")).alias("day")).agg(
        F.sum(seconds).alias("observed_seconds"), F.sum(down).alias("down_seconds")).withColumn(
        "availability", 1 - F.col("down_seconds") / F.col("observed_seconds"))


def atm_daily_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long every ATM was observed and how long it was offline or out of service, per UTC day.

    The stream appends its messages to a table; the report reads that table, so
    late messages count in full.
    """
    root = new_run_dir(spark, "atm_availability")
    msgs = messages(file_stream(spark, tables_dir))
    output = os.path.join(root, "messages")
    await_queries(run_append(msgs, output, os.path.join(root, "_checkpoint")))
    return availability(sinks.read_if_exists(spark, output, msgs.schema))


# ---------------------------------------------------------------- results stated in SQL (DuckDB)

_RECORDS_SQL = """
rec AS (
  SELECT topic, "partition", "offset", "timestamp", value, key, TRY(decode(value)) AS text
  FROM atm_messages)"""

_MESSAGES_SQL = "WITH" + _RECORDS_SQL + """,
msg AS (
  SELECT topic, "partition", "offset", "timestamp",
    CASE WHEN json_type(text, '$.msg_id') = 'VARCHAR' THEN json_extract_string(text, '$.msg_id') END AS msg_id,
    json_extract_string(text, '$.atm_id') AS atm_id,
    json_extract_string(text, '$.status') AS status,
    TRY_CAST(json_extract_string(text, '$.event_time') AS TIMESTAMPTZ) AS event_time,
    TRY_CAST(json_extract(text, '$.cash_level') AS DOUBLE) AS cash_level
  FROM rec
  WHERE text IS NOT NULL AND json_valid(text) AND json_type(text) = 'OBJECT'
    AND json_type(text, '$.atm_id') = 'VARCHAR' AND json_type(text, '$.status') = 'VARCHAR'
    AND json_type(text, '$.event_time') = 'VARCHAR'
    AND TRY_CAST(json_extract_string(text, '$.event_time') AS TIMESTAMPTZ) IS NOT NULL),
firsts AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY msg_id ORDER BY "timestamp", topic, "partition", "offset") AS rn,
         COUNT(*) OVER (PARTITION BY msg_id) AS copies
  FROM msg WHERE msg_id IS NOT NULL)
"""

ATM_MESSAGE_DECODE_SQL = "WITH" + _RECORDS_SQL + """
SELECT topic, "partition", "offset", text IS NOT NULL AS valid, text FROM rec"""

ATM_MESSAGE_AUDIT_SQL = "WITH" + _RECORDS_SQL + """
SELECT topic, "partition", "offset", "timestamp", CAST(octet_length(value) AS INTEGER) AS value_bytes,
       text IS NOT NULL AS valid FROM rec"""

ATM_MESSAGE_INGESTION_SQL = "WITH" + _RECORDS_SQL + """
SELECT topic, "partition", "offset", "timestamp", TRY(decode(key)) AS key, text FROM rec WHERE text IS NOT NULL"""

ATM_TOPIC_ROUTING_SQL = ATM_MESSAGE_INGESTION_SQL

ATM_LATEST_STATE_UPSERT_SQL = _MESSAGES_SQL + """
SELECT atm_id, status, cash_level, event_time, msg_id FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY atm_id ORDER BY event_time DESC, "timestamp" DESC, topic DESC,
                                                         "partition" DESC, "offset" DESC) AS latest
  FROM msg) WHERE latest = 1"""

ATM_STATUS_COUNTS_15MIN_SQL = _MESSAGES_SQL + """
SELECT to_timestamp(floor(epoch(event_time) / 900) * 900) AS window_start, status, COUNT(*) AS messages
FROM firsts WHERE rn = 1 GROUP BY 1, 2"""

ATM_LOW_CASH_ALERTS_SQL = _MESSAGES_SQL + """
SELECT msg_id, atm_id, event_time, status, cash_level FROM firsts
WHERE rn = 1 AND (status = 'LOW_CASH' OR cash_level < 20000)"""

ATM_MESSAGE_DEDUP_SQL = _MESSAGES_SQL + """
SELECT msg_id, atm_id, topic, "partition", "offset", copies FROM firsts WHERE rn = 1"""

ATM_LATE_MESSAGE_REPORT_SQL = _MESSAGES_SQL + """,
lags AS (SELECT *, (epoch_us("timestamp") - epoch_us(event_time)) / 1e6 AS lag FROM msg)
SELECT CAST("timestamp" AS DATE) AS day, topic, COUNT(*) AS late_messages, MAX(lag) AS max_lag_seconds
FROM lags WHERE lag > 600 GROUP BY 1, 2"""

ATM_OFFLINE_SESSIONS_SQL = _MESSAGES_SQL + """,
outage AS (SELECT * FROM firsts WHERE rn = 1 AND status IN ('OFFLINE', 'OUT_OF_SERVICE')),
marked AS (
  SELECT *, CASE WHEN event_time - LAG(event_time) OVER (PARTITION BY atm_id ORDER BY event_time)
                      <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
  FROM outage),
numbered AS (SELECT *, SUM(starts) OVER (PARTITION BY atm_id ORDER BY event_time, msg_id) AS session FROM marked)
SELECT atm_id, MIN(event_time) AS session_start, MAX(event_time) AS session_end, COUNT(*) AS messages
FROM numbered GROUP BY atm_id, session"""

ATM_DAILY_AVAILABILITY_SQL = _MESSAGES_SQL + """,
held AS (
  SELECT atm_id, event_time, arg_max(status, ("timestamp", topic, "partition", "offset")) AS status FROM msg GROUP BY 1, 2),
span AS (
  SELECT *, LEAD(event_time) OVER (PARTITION BY atm_id ORDER BY event_time) AS until FROM held),
cut AS (
  SELECT atm_id, status, d, greatest(event_time, d) AS s, least(until, d + INTERVAL 1 DAY) AS e
  FROM (SELECT *, unnest(range(date_trunc('day', event_time), until, INTERVAL 1 DAY)) AS d FROM span WHERE until IS NOT NULL))
SELECT atm_id, CAST(d AS DATE) AS day, SUM(epoch_us(e) - epoch_us(s)) / 1e6 AS observed_seconds,
  COALESCE(SUM(epoch_us(e) - epoch_us(s)) FILTER (WHERE status IN ('OFFLINE', 'OUT_OF_SERVICE')), 0) / 1e6 AS down_seconds,
  1 - COALESCE(SUM(epoch_us(e) - epoch_us(s)) FILTER (WHERE status IN ('OFFLINE', 'OUT_OF_SERVICE')), 0)
    / CAST(SUM(epoch_us(e) - epoch_us(s)) AS DOUBLE) AS availability
FROM cut GROUP BY 1, 2
"""
