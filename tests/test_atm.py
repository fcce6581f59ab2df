"""ATM streams against a plain-Python reading of the same records, plus restart and strict-mode checks."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerline.streaming import atm

from .test_plans import plan_of

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def records(sf_dir):
    return pq.read_table(os.path.join(sf_dir, "atm_messages.parquet")).to_pylist()


def test_status_handler_and_views_on_odd_tables(spark, data_root):
    odd = os.path.join(data_root, "odd")
    rows = pq.read_table(os.path.join(odd, "atm_messages.parquet")).to_pylist()
    msgs = _messages(rows)
    events = atm.atm_status_handler(spark, odd).collect()
    assert sorted((e.topic, e.partition, e.offset) for e in events) == sorted(
        (m["topic"], m["partition"], m["offset"]) for m in msgs)
    first = _first([m for m in msgs if m["msg_id"] is not None])
    got = {r.msg_id: r.copies for r in atm.atm_message_dedup(spark, odd).collect()}
    assert set(got) == set(first)
    latest = {r.atm_id for r in atm.atm_latest_state_upsert(spark, odd).collect()}
    assert latest == {m["atm_id"] for m in msgs}


def _text(value):
    if value is None:
        return None
    try:
        return value.decode("utf-8")
    except UnicodeDecodeError:
        return None


def _message(rec):
    text = _text(rec["value"])
    if text is None:
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    fields = {k: obj.get(k) for k in ("msg_id", "atm_id", "status", "event_time")}
    if not all(isinstance(fields[k], str) for k in ("atm_id", "status", "event_time")):
        return None
    try:
        event = dt.datetime.fromisoformat(fields["event_time"]).astimezone(UTC)
    except ValueError:
        return None
    cash = obj.get("cash_level")
    return {**fields, "event_time": event, "cash_level": float(cash) if isinstance(cash, (int, float)) else None,
            "topic": rec["topic"], "partition": rec["partition"], "offset": rec["offset"],
            "timestamp": rec["timestamp"].astimezone(UTC)}


def _messages(records):
    return [m for m in (_message(r) for r in records) if m is not None]


def _first(msgs):
    first = {}
    for m in sorted(msgs, key=lambda m: (m["timestamp"], m["topic"], m["partition"], m["offset"])):
        first.setdefault(m["msg_id"], m)
    return first


def _aware(ts):
    return ts.replace(tzinfo=UTC) if ts.tzinfo is None else ts.astimezone(UTC)


def test_decode_audit_and_ingestion(spark, sf_dir, records):
    decoded = {(r.topic, r.partition, r.offset): r for r in atm.atm_message_decode(spark, sf_dir).collect()}
    assert len(decoded) == len(records)
    for rec in records:
        r = decoded[(rec["topic"], rec["partition"], rec["offset"])]
        assert r.valid == (_text(rec["value"]) is not None)
        assert r.text == _text(rec["value"])
    audit = atm.atm_message_audit(spark, sf_dir).collect()
    assert len({(r.topic, r.partition, r.offset) for r in audit}) == len(audit) == len(records)
    sizes = {(r.topic, r.partition, r.offset): r.value_bytes for r in audit}
    for rec in records:
        want = None if rec["value"] is None else len(rec["value"])
        assert sizes[(rec["topic"], rec["partition"], rec["offset"])] == want
    for job in (atm.atm_message_ingestion, atm.atm_topic_routing):
        rows = {(r.topic, r.partition, r.offset): r for r in job(spark, sf_dir).collect()}
        want = {(x["topic"], x["partition"], x["offset"]): x for x in records if _text(x["value"]) is not None}
        assert set(rows) == set(want)
        for k, x in want.items():
            assert rows[k].text == _text(x["value"]) and rows[k].key == _text(x["key"])


def test_ingestion_restart_adds_nothing_and_strict_fails(spark, sf_dir, work_dir):
    root = os.path.join(work_dir, "ingest")
    atm.await_queries(atm.ingest(atm.file_stream(spark, sf_dir), root))
    first = spark.read.schema(atm.VALID_SCHEMA).parquet(os.path.join(root, "valid")).count()
    atm.await_queries(atm.ingest(atm.file_stream(spark, sf_dir), root))
    assert spark.read.schema(atm.VALID_SCHEMA).parquet(os.path.join(root, "valid")).count() == first
    audit_root = os.path.join(work_dir, "audit")
    for _ in range(2):
        atm.await_queries(atm.run_append(atm.audit_rows(atm.file_stream(spark, sf_dir)), audit_root,
                                  os.path.join(work_dir, "audit_ck")))
    assert spark.read.schema(atm.AUDIT_SCHEMA).parquet(audit_root).count() == \
        spark.read.parquet(os.path.join(sf_dir, "atm_messages.parquet")).count()
    with pytest.raises(Exception):
        atm.await_queries(atm.ingest(atm.file_stream(spark, sf_dir), os.path.join(work_dir, "strict"), strict=True))
    with pytest.raises(Exception):
        atm.atm_message_decode(spark, sf_dir, strict=True)


def test_latest_state(spark, sf_dir, records):
    best = {}
    for m in _messages(records):
        key = (m["event_time"], m["timestamp"], m["topic"], m["partition"], m["offset"])
        if m["atm_id"] not in best or key > best[m["atm_id"]][0]:
            best[m["atm_id"]] = (key, m)
    got = {r.atm_id: r for r in atm.atm_latest_state_upsert(spark, sf_dir).collect()}
    assert set(got) == set(best)
    for atm_id, (_, m) in best.items():
        r = got[atm_id]
        assert (r.status, r.msg_id, r.cash_level) == (m["status"], m["msg_id"], m["cash_level"])
        assert _aware(r.event_time) == m["event_time"]


def test_counts_sessions_alerts_dedup(spark, sf_dir, records):
    msgs = [m for m in _messages(records) if m["msg_id"] is not None]
    first = _first(msgs)
    counts = Counter()
    for m in first.values():
        start = m["event_time"].replace(minute=m["event_time"].minute // 15 * 15, second=0, microsecond=0)
        counts[(start, m["status"])] += 1
    got = {(_aware(r.window_start), r.status): r.messages for r in atm.atm_status_counts_15min(spark, sf_dir).collect()}
    assert got == dict(counts)

    per_atm = defaultdict(list)
    for m in first.values():
        if m["status"] in ("OFFLINE", "OUT_OF_SERVICE"):
            per_atm[m["atm_id"]].append(m["event_time"])
    sessions = Counter()
    for atm_id, times in per_atm.items():
        times.sort()
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if t - prev <= dt.timedelta(minutes=30):
                n += 1
            else:
                sessions[(atm_id, start, prev)] = n
                start, n = t, 1
            prev = t
        sessions[(atm_id, start, prev)] = n
    got = {(r.atm_id, _aware(r.session_start), _aware(r.session_end)): r.messages
           for r in atm.atm_offline_sessions(spark, sf_dir).collect()}
    assert got == dict(sessions)

    alerts = {k: m for k, m in first.items()
              if m["status"] == "LOW_CASH" or (m["cash_level"] is not None and m["cash_level"] < 20000)}
    got = {r.msg_id: r for r in atm.atm_low_cash_alerts(spark, sf_dir).collect()}
    assert set(got) == set(alerts)

    copies = Counter(m["msg_id"] for m in msgs)
    got = {r.msg_id: r for r in atm.atm_message_dedup(spark, sf_dir).collect()}
    assert set(got) == set(first)
    for k, m in first.items():
        assert (got[k].topic, got[k].partition, got[k].offset, got[k].copies) == \
            (m["topic"], m["partition"], m["offset"], copies[k])


def test_late_report_and_approx_active(spark, sf_dir, records):
    msgs = _messages(records)
    late = defaultdict(list)
    for m in msgs:
        lag = (m["timestamp"] - m["event_time"]).total_seconds()
        if lag > 600:
            late[(m["timestamp"].date(), m["topic"])].append(lag)
    got = {(r.day, r.topic): (r.late_messages, r.max_lag_seconds)
           for r in atm.atm_late_message_report(spark, sf_dir).collect()}
    assert set(got) == set(late)
    for k, lags in late.items():
        assert got[k][0] == len(lags) and abs(got[k][1] - max(lags)) < 1e-6
    exact = defaultdict(set)
    for m in msgs:
        exact[m["event_time"].replace(minute=0, second=0, microsecond=0)].add(m["atm_id"])
    got = {_aware(r.hour_start): r.active_atms_estimate for r in atm.atm_active_count_hourly_approx(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    for hour, ids in exact.items():
        assert abs(got[hour] - len(ids)) <= 0.05 * len(ids)


def test_changelog_follows_a_copy_that_arrives_later_but_happened_earlier(spark, work_dir):
    # Made-up ATM records: message m1 is re-sent; the copy in the second file has the earlier broker time.
    def record(offset, partition, ts, status="LOW_CASH"):
        body = json.dumps({"msg_id": "m1", "atm_id": "ATM-1", "event_time": "2024-03-05T10:00:00.000Z",
                           "status": status, "cash_level": 100.0})
        return (b"ATM-1", body.encode(), "atm-status-01", partition, offset, ts)

    folder = os.path.join(work_dir, "records")
    late = dt.datetime(2024, 3, 5, 10, 30, tzinfo=UTC)
    early = dt.datetime(2024, 3, 5, 10, 5, tzinfo=UTC)
    spark.createDataFrame([record(5, 0, late)], atm.RECORD_SCHEMA).coalesce(1).write.parquet(
        os.path.join(folder, "a"))
    spark.createDataFrame([record(3, 1, early)], atm.RECORD_SCHEMA).coalesce(1).write.parquet(
        os.path.join(folder, "b"))
    table = os.path.join(folder, "atm_messages.parquet")
    os.makedirs(table)
    for i, sub in enumerate(["a", "b"]):
        part = [f for f in os.listdir(os.path.join(folder, sub)) if f.endswith(".parquet")][0]
        os.link(os.path.join(folder, sub, part), os.path.join(table, f"part-{i}.parquet"))
    os.utime(os.path.join(table, "part-1.parquet"), (2e9, 2e9))
    stream = atm.file_stream(spark, folder, max_files_per_trigger=1)
    out = os.path.join(work_dir, "changes")
    query = atm.run_changelog(atm.dedup_view(atm.messages(stream)), out, os.path.join(work_dir, "ck"))
    atm.await_queries(query)
    rows = atm.read_changelog(spark, out, atm.dedup_view(atm.messages(stream)).schema, ["msg_id"]).collect()
    assert [(r.msg_id, r.partition, r.offset, r.copies) for r in rows] == [("m1", 1, 3, 2)]
    log = spark.read.parquet(out)
    assert log.select("version").distinct().count() == 2


@pytest.mark.parametrize("name", [
    "atm_message_decode", "atm_message_audit", "atm_message_ingestion", "atm_topic_routing",
    "atm_latest_state_upsert", "atm_status_counts_15min", "atm_low_cash_alerts", "atm_message_dedup",
    "atm_late_message_report", "atm_offline_sessions",
])
def test_stream_results_match_sql(spark, any_dir, name):
    from .helpers import assert_same_rows, duck

    assert_same_rows(getattr(atm, name)(spark, any_dir), duck(any_dir), getattr(atm, name.upper() + "_SQL"))


def test_decode_rejects_bad_bytes_and_nulls(spark):
    # Made-up records: one value that is not UTF-8 (FF 41), one null value and one good value.
    ts = dt.datetime(2024, 3, 1, tzinfo=UTC)
    rows = [(None, b"\xffA", "atm-status-01", 0, 1, ts), (None, None, "atm-status-01", 0, 2, ts),
            (b"ATM-1", b'{"ok": 1}', "atm-status-02", 1, 3, ts)]
    df = spark.createDataFrame(rows, atm.RECORD_SCHEMA)
    got = {r.offset: (r.valid, r.text) for r in atm.decode(df).collect()}
    assert got == {1: (False, None), 2: (False, None), 3: (True, '{"ok": 1}')}
    with pytest.raises(Exception):
        atm.decode(df, strict=True).collect()
    assert atm.decode(df.where("offset = 3"), strict=True).count() == 1


def test_only_whole_objects_with_full_times_and_numbers_are_messages(spark):
    # Made-up messages, most of them deliberately broken.
    def body(time='"2024-03-05T10:00:00Z"', cash="500"):
        return f'{{"msg_id": "m", "atm_id": "A", "status": "ONLINE", "event_time": {time}, "cash_level": {cash}}}'

    cases = {body(): 500.0, body(cash='"500"'): None, body(cash="true"): None, body(cash="5e2"): 500.0, body(cash="null"): None,
             body('"2024-03-05T10:00:00.250+02:00"'): 500.0}
    dropped = [body() + " x", body() + body(), f"[{body()}]", body('"T10:15:22"'), body('"2024-03-05"'), body("5"), body('"soon"')]
    rows = [(t, 0, i, None, t) for i, t in enumerate([*cases, *dropped])]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, text string")
    assert {r.topic: r.cash_level for r in atm.parse_messages(df).collect()} == cases


def test_ingestion_keeps_a_batch_once_whatever_its_rows(spark, work_dir):
    # Made-up records: odd keys and values, two of them not UTF-8, and one record that comes twice.
    ts = dt.datetime(2024, 3, 5)
    values = [(b"k", b"ab"), (b"k", b"ab"), (None, "\u00e9".encode()), (b"\xff", b""), (b"k", b"\xff"), (None, None)]
    rows = [(k, v, "t", 0, max(i, 1), ts) for i, (k, v) in enumerate(values)]
    spark.createDataFrame(rows, atm.RECORD_SCHEMA).write.parquet(f"{work_dir}/in/atm_messages.parquet")
    got = []

    def handler(valid, _):
        kept = re.search(r"InMemoryRelation \[([^]]*)]", plan_of(valid, "simple"))[1]
        got.append((len(kept.split(",")), sorted((r.offset, r.key, r.text) for r in valid.collect())))

    atm.await_queries(atm.ingest(atm.file_stream(spark, f"{work_dir}/in"), f"{work_dir}/out", handler))
    assert got == [(len(atm.RECORD_SCHEMA) + 1, [(1, "k", "ab"), (1, "k", "ab"), (2, None, "\u00e9"), (3, None, "")])]
    audit = spark.read.schema(atm.AUDIT_SCHEMA).parquet(f"{work_dir}/out/audit").collect()
    assert sorted((r.offset, r.valid, r.value_bytes or 0) for r in audit) == [
        (1, True, 2), (1, True, 2), (2, True, 2), (3, True, 0), (4, False, 1), (5, False, 0)]
    assert sorted(r.offset for r in spark.read.parquet(f"{work_dir}/out/rejects").collect()) == [4, 5]


def test_a_message_is_read_once_and_only_wanted_statuses_are_kept(spark):
    # Made-up messages: odd texts, repeated rows, a repeated key and missing, null or mistyped fields.
    def body(**fields):
        return json.dumps({"msg_id": "m", "atm_id": "A", "status": "OFFLINE", "event_time": "2024-03-05T10:00:00Z"} | fields)

    good = [body(), body(), body(msg_id=None), body(msg_id=7), body(status="ONLINE"), body()[:-1] + ', "status": "ONLINE"}']
    odd = [None, "", " ", "null", "[]", "{}", "[null]", body(atm_id=None), body(atm_id=5), body(status=["OFFLINE"]), body(event_time=None)]
    values = [(None, t if t is None else t.encode(), "t", 0, i, dt.datetime(2024, 3, 5)) for i, t in enumerate([*good, *odd])]
    records = spark.createDataFrame(values, atm.RECORD_SCHEMA)
    got = {r.offset: (r.msg_id, r.status) for r in atm.messages(records).collect()}
    assert got == {0: ("m", "OFFLINE"), 1: ("m", "OFFLINE"), 2: (None, "OFFLINE"), 3: (None, "OFFLINE"), 4: ("m", "ONLINE"),
                   5: ("m", "ONLINE")}
    offline = atm.messages(records, atm.OFFLINE_STATUSES)
    assert sorted(r.offset for r in offline.collect()) == [0, 1, 2, 3]
    for df in (atm.messages(records), offline):
        assert plan_of(df, "simple").count("from_json") == 1


def test_a_view_without_new_data_keeps_its_last_version(spark, sf_dir, work_dir):
    for _ in range(2):
        atm.await_queries(atm.start_view("latest-state", atm.file_stream(spark, sf_dir), work_dir))
        rows = atm.latest_state_table(work_dir).rows(spark)
        assert rows.count() == atm.atm_latest_state_upsert(spark, sf_dir).count() > 0


def test_one_failing_topic_leaves_the_other_running(spark, sf_dir, work_dir):
    source = atm.topic_of_files(spark, sf_dir)
    good, bad = atm.TOPICS

    def broken(topic):
        rows = source(topic)
        return rows if topic == good else rows.withColumn("value", F.raise_error(F.lit("made to fail")).cast("binary"))

    with pytest.raises(RuntimeError, match="made to fail"):
        atm.await_queries(*atm.run_topic_routing(broken, work_dir, [bad, good]).values())
    written = spark.read.parquet(os.path.join(work_dir, "by_topic", good)).count()
    assert written == atm.valid_records(spark.read.parquet(os.path.join(sf_dir, "atm_messages.parquet"))
                                        .where(F.col("topic") == good)).count()


@pytest.mark.parametrize("name", ["atm_message_decode", "atm_message_audit", "atm_message_ingestion", "atm_status_handler",
                                  "atm_topic_routing", "atm_latest_state_upsert", "atm_message_dedup"])
def test_a_table_of_several_files_gives_the_same_rows_as_one_file(spark, sf_dir, work_dir, name):
    spark.read.parquet(os.path.join(sf_dir, "atm_messages.parquet")).repartition(3).write.parquet(
        os.path.join(work_dir, "atm_messages.parquet"))
    job = getattr(atm, name)
    assert sorted(map(str, job(spark, work_dir).collect())) == sorted(map(str, job(spark, sf_dir).collect()))
