"""Reports on stored streams and the replay of rejects, against SQL and their own laws."""

from __future__ import annotations

import os
import random

import pytest

from ledgerline.sources import sinks
from ledgerline.streaming import atm, atm_replay, atm_reports

from .helpers import assert_same_rows, duck


def test_reports_match_sql(spark, any_dir):
    con = duck(any_dir)
    assert_same_rows(atm_reports.atm_received_ranges(spark, any_dir), con, atm_reports.ATM_RECEIVED_RANGES_SQL)
    assert_same_rows(atm_reports.atm_daily_cash_flow(spark, any_dir), con, atm_reports.ATM_DAILY_CASH_FLOW_SQL)
    assert_same_rows(atm_replay.atm_reject_replay(spark, any_dir), con, atm_replay.ATM_REJECT_REPLAY_SQL)


@pytest.mark.parametrize("bits", [2, 20])
def test_ranges_are_joined_across_stretches(spark, monkeypatch, bits):
    monkeypatch.setattr(atm_reports, "RANGE_BITS", bits)
    r = random.Random(1)
    got = {p: sorted(r.sample(range(100), 80)) for p in range(3)} | {3: [7], 4: list(range(50))}
    rows = [("t", p, o) for p, offsets in got.items() for o in offsets]
    r.shuffle(rows)
    table = spark.createDataFrame(rows, "topic string, partition int, offset long").selectExpr("*", "timestamp_seconds(offset) timestamp")
    runs = atm_reports.received_ranges(table).orderBy("partition", "first_offset").collect()
    for p, offsets in got.items():
        mine = [x for x in runs if x.partition == p]
        assert [o for x in mine for o in range(x.first_offset, x.last_offset + 1)] == offsets
        assert [x.records for x in mine] == [x.last_offset - x.first_offset + 1 for x in mine]
        assert [x.missing_before for x in mine] == [None] + [b.first_offset - a.last_offset - 1 for a, b in zip(mine, mine[1:])]
        assert all(x.missing_before != 0 for x in mine)


def test_a_replay_that_stops_or_runs_again_repairs_each_record_once(spark, sf_dir, work_dir):
    atm.await_queries(atm.ingest(atm.file_stream(spark, sf_dir), work_dir))
    rejects = os.path.join(work_dir, "rejects")
    before = sinks.read_if_exists(spark, rejects, atm_replay.REJECT_SCHEMA)
    nulls, broken = before.where("value IS NULL").count(), before.where("value IS NOT NULL").count()
    assert nulls and broken
    calls = []

    def failing(rows, batch_id):
        calls.append((batch_id, rows.count()))
        if len(calls) == 1:
            raise RuntimeError("handler stopped")

    with pytest.raises(RuntimeError, match="handler stopped"):
        atm_replay.replay_rejects(spark, work_dir, failing)
    assert atm_replay.replay_rejects(spark, work_dir, failing) > 0
    first = sorted(map(tuple, atm_replay.received_texts(spark, work_dir).where("repaired").collect()))
    assert atm_replay.replay_rejects(spark, work_dir, failing) == 0
    again = sorted(map(tuple, atm_replay.received_texts(spark, work_dir).where("repaired").collect()))
    assert first == again and len(first) == len({row[:3] for row in first}) == broken
    assert all(batch < 0 for batch, _ in calls) and sum(n for _, n in calls[1:]) == broken
    assert sinks.read_if_exists(spark, rejects, atm_replay.REJECT_SCHEMA).count() == nulls
