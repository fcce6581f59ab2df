"""Table copies: append, per-day replacement, restartable ranges and a database round trip."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os
import uuid

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import entries as en
from ledgerline.sources import sinks

from .helpers import assert_same_rows, duck


@pytest.mark.parametrize("name", ["table_copy", "table_copy_idempotent", "table_copy_date_range",
                                  "entries_active_on_day", "entry_concept_daily_counts"])
def test_entry_queries_match_sql(spark, sf_dir, name):
    assert_same_rows(getattr(en, name)(spark, sf_dir), duck(sf_dir), getattr(en, name.upper() + "_SQL"))


def test_invalid_day_is_an_error(spark, sf_dir):
    for bad in ["2023-08-22", "2023082", "abcdefgh", "20231345"]:
        with pytest.raises(ValueError):
            en.day_slice(spark, sf_dir, bad)


def _count(spark, path, day):
    return spark.read.schema(en.ENTRY_SCHEMA).parquet(path).where(F.col("date_ini") == day).count()


def test_append_doubles_and_replace_does_not(spark, sf_dir, work_dir):
    day = dt.date(2023, 8, 22)
    n = en.day_slice(spark, sf_dir, "20230822").count()
    assert n > 0
    appended = os.path.join(work_dir, "appended")
    en.run_table_copy(spark, sf_dir, appended)
    en.run_table_copy(spark, sf_dir, appended)
    assert spark.read.schema(en.ENTRY_SCHEMA).parquet(appended).count() == 2 * n
    replaced = os.path.join(work_dir, "replaced")
    en.run_table_copy_idempotent(spark, sf_dir, replaced)
    en.run_table_copy_idempotent(spark, sf_dir, replaced, "20230823")
    en.run_table_copy_idempotent(spark, sf_dir, replaced)
    assert _count(spark, replaced, day) == n
    assert _count(spark, replaced, dt.date(2023, 8, 23)) == en.day_slice(spark, sf_dir, "20230823").count()


def test_replace_clears_a_day_the_source_no_longer_has(spark, sf_dir, work_dir):
    target = os.path.join(work_dir, "target")
    old = spark.createDataFrame([(1, dt.date(1999, 1, 1), None, "old")], en.ENTRY_SCHEMA)
    sinks.replace_partitions(old, target, ["date_ini"], [dt.date(1999, 1, 1)])
    assert _count(spark, target, dt.date(1999, 1, 1)) == 1
    en.run_table_copy_idempotent(spark, sf_dir, target, "19990101")
    assert _count(spark, target, dt.date(1999, 1, 1)) == 0


def test_range_restart_redoes_only_unfinished_days(spark, sf_dir, work_dir):
    target = os.path.join(work_dir, "range")
    en.run_table_copy_date_range(spark, sf_dir, target, "20230801", "20230805", days_per_job=2, run_id="a")
    stamps = {p: os.path.getmtime(os.path.join(target, p)) for p in os.listdir(target) if p.startswith("date_ini=")}
    out = en.run_table_copy_date_range(spark, sf_dir, target, "20230801", "20230805", days_per_job=2,
                                       run_id="a")
    assert {p: os.path.getmtime(os.path.join(target, p)) for p in stamps} == stamps
    con = duck(sf_dir)
    want = con.execute("SELECT COUNT(*) FROM source_entries WHERE date_ini BETWEEN '2023-08-01' AND '2023-08-05'").fetchone()[0]
    assert out.count() == want


def test_database_round_trip(spark, sf_dir):
    url = f"jdbc:derby:memory:ledger{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    source = spark.read.parquet(os.path.join(sf_dir, "source_entries.parquet")).select(*en.COPY_COLUMNS)
    source.write.format("jdbc").option("url", url).option("dbtable", "SOURCE_ENTRIES").options(**props).save()
    copied = en.run_table_copy_jdbc(spark, url, "SOURCE_ENTRIES", "TARGET_ENTRIES", "20230822", props)
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        copied.explain()
    plan = buffer.getvalue()
    assert "PushedFilters" in plan and "date_ini" in plan.lower()
    en.run_table_copy_jdbc(spark, url, "SOURCE_ENTRIES", "TARGET_ENTRIES", "20230822", props)
    target = spark.read.format("jdbc").option("url", url).option("dbtable", "TARGET_ENTRIES").options(**props).load()
    n = en.day_slice(spark, sf_dir, "20230822").count()
    assert target.count() == 2 * n


def test_a_second_backfill_copies_what_the_source_has_by_then(spark, work_dir):
    target, tables = os.path.join(work_dir, "range"), os.path.join(work_dir, "tables")

    def copied(*rows):
        spark.createDataFrame([(i, dt.date(2023, 8, d), None, "made up") for i, d in rows], en.ENTRY_SCHEMA).write.mode(
            "overwrite").parquet(os.path.join(tables, "source_entries.parquet"))
        spark.catalog.refreshByPath(tables)
        return {(r.id, r.date_ini.day) for r in en.run_table_copy_date_range(spark, tables, target, "20230801", "20230803").collect()}

    assert copied((1, 1), (2, 2)) == {(1, 1), (2, 2)}
    assert copied((1, 1), (3, 1), (4, 3)) == {(1, 1), (3, 1), (4, 3)}
