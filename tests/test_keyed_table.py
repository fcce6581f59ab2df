"""Tables updated by key: which files a batch touches, repeated batches, and outages joined by late messages."""

from __future__ import annotations

import datetime as dt
import glob
import random

from ledgerline.sources.keyed_table import KeyedTable
from ledgerline.streaming import atm

START = dt.datetime(2024, 3, 5, 10)


def sessions_of(times):
    """Sessions by walking an ATM's messages in order."""
    found = []
    for t in sorted(times):
        if found and t - found[-1][1] <= dt.timedelta(minutes=30):
            found[-1] = (found[-1][0], t, found[-1][2] + 1)
        else:
            found.append((t, t, 1))
    return found


def outages(spark, rows):
    return spark.createDataFrame(rows, "atm_id string, event_time timestamp")


def stored(table, spark):
    return sorted(tuple(r) for r in table.rows(spark).collect())


def test_a_late_message_joins_two_outages_and_other_buckets_keep_their_files(spark, work_dir):
    table = atm.outage_session_table(work_dir)
    assert stored(table, spark) == []
    at = [START + dt.timedelta(minutes=m) for m in (0, 29, 60, 90)]
    table.update(atm.short_sessions(outages(spark, [("a", at[0]), ("a", at[2]), ("b", at[0]), ("c", at[3])])), 0)
    assert [r for r in stored(table, spark) if r[0] == "a"] == [("a", at[0], at[0], 1), ("a", at[2], at[2], 1)]

    before = set(glob.glob(f"{work_dir}/view/bucket=*/slot=*/*.parquet"))
    for _ in range(2):  # the second time is a repeat of the same batch
        table.update(atm.short_sessions(outages(spark, [("a", at[1]), ("a", at[1] + dt.timedelta(minutes=1))])), 1)
        assert stored(table, spark) == [("a", at[0], at[2], 4), ("b", at[0], at[0], 1), ("c", at[3], at[3], 1)]
    after = set(glob.glob(f"{work_dir}/view/bucket=*/slot=*/*.parquet"))
    assert before <= after and len({f.split("/bucket=")[1].split("/")[0] for f in after - before}) == 1


def test_batches_in_any_order_give_the_sessions_of_all_messages(spark, work_dir):
    rng = random.Random(5)
    rows = [(rng.choice("abcde"), START + dt.timedelta(minutes=rng.choice((15, 30, 31)) * rng.randrange(60))) for _ in range(150)]
    table = KeyedTable(f"{work_dir}/few", atm.SESSIONS_SCHEMA, "atm_id", atm.joined_sessions, buckets=3)
    for batch in range(5):
        table.update(atm.short_sessions(outages(spark, rows[batch::5])), batch)
        table.update(atm.short_sessions(outages(spark, [])), batch)
    want = sorted((a, *s) for a in "abcde" for s in sessions_of(t for b, t in rows if b == a))
    assert stored(table, spark) == want


def test_a_bucket_is_one_file_without_adaptive_execution_too(spark, work_dir):
    rows = [(f"atm-{n}", START + dt.timedelta(hours=h)) for n in range(40) for h in range(3)] + [(None, START)] * 2
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.shuffle.partitions", "5")
        table = KeyedTable(f"{work_dir}/few", atm.SESSIONS_SCHEMA, "atm_id", atm.joined_sessions, buckets=3)
        table.update(atm.short_sessions(outages(spark, rows)), 0)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(glob.glob(f"{work_dir}/few/bucket=*/slot=*/*.parquet")) == 3
    got = table.rows(spark).collect()
    assert sorted(map(tuple, (r for r in got if r.atm_id))) == sorted((a, t, t, 1) for a, t in rows if a)
    assert [tuple(r) for r in got if not r.atm_id] == [(None, START, START, 2)]
