"""Scoring jobs: reruns replace a cut-off, backfills resume, stored statistics make scores independent."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from ledgerline.plans import credit_scoring as cs
from ledgerline.sources.schemas import CREDIT_INPUTS

from .helpers import assert_same_rows, duck


def test_rerun_replaces_the_cutoff(spark, sf_dir, work_dir):
    first = cs.run_credit_scoring(spark, sf_dir, work_dir, "2024-03-31").count()
    again = cs.run_credit_scoring(spark, sf_dir, work_dir, "2024-03-31").count()
    other = cs.run_credit_scoring(spark, sf_dir, work_dir, "2024-02-29").count()
    table = spark.read.schema(cs.SCORES_SCHEMA).parquet(os.path.join(work_dir, "credit_scores"))
    assert first == again > 0
    assert table.where(F.col("score_date") == dt.date(2024, 3, 31)).count() == first
    assert table.count() == first + other


def test_rerun_of_a_cutoff_without_rows_leaves_no_old_scores(spark, sf_dir, work_dir):
    out, tables = os.path.join(work_dir, "out"), os.path.join(work_dir, "tables")
    assert cs.run_credit_scoring(spark, sf_dir, out, "2024-03-31").count() > 0
    os.makedirs(tables)
    for name in CREDIT_INPUTS:
        if name != "loan_balances":
            os.symlink(os.path.join(sf_dir, f"{name}.parquet"), os.path.join(tables, f"{name}.parquet"))
    spark.read.parquet(os.path.join(sf_dir, "loan_balances.parquet")).where("balance_date < DATE '2024-03-31'").write.parquet(
        os.path.join(tables, "loan_balances.parquet"))
    assert cs.run_credit_scoring(spark, tables, out, "2024-03-31").count() == 0


def test_backfill_resumes_without_touching_finished_months(spark, sf_dir, work_dir):
    cs.run_score_backfill(spark, sf_dir, work_dir, "2024-01-31", "2024-02-29", run_id="a")
    scores = os.path.join(work_dir, "credit_scores")
    stamps = {p: os.path.getmtime(os.path.join(scores, p)) for p in os.listdir(scores) if p.startswith("score_date=")}
    assert len(stamps) == 2
    out = cs.run_score_backfill(spark, sf_dir, work_dir, "2024-01-31", "2024-03-31", run_id="a")
    assert {p: os.path.getmtime(os.path.join(scores, p)) for p in stamps} == stamps
    con = duck(sf_dir)
    sql = " UNION ALL ".join("SELECT * FROM (" + cs.CREDIT_SCORES_SQL_TEMPLATE.format(cutoff=m) + ")"
                             for m in ("2024-01-31", "2024-02-29", "2024-03-31"))
    assert_same_rows(out, con, sql)


def test_stored_statistics_make_scores_independent_of_the_batch(spark, sf_dir, work_dir):
    cs.store_feature_stats(spark, sf_dir, work_dir, "2023-12-31")
    stats = cs.load_feature_stats(spark, work_dir, "2023-12-31")
    snapshot = cs.snapshot_from_inputs(cs.credit_inputs(spark, sf_dir), "2024-03-31")
    full = {r.account_id: r.probabilities_one
            for r in cs.score_snapshot(snapshot, dt.date(2024, 3, 31), stats=stats).collect()}
    subset = snapshot.where(F.col("account_id") % 3 == 0)
    part = {r.account_id: r.probabilities_one
            for r in cs.score_snapshot(subset, dt.date(2024, 3, 31), stats=stats).collect()}
    assert part and all(full[k] == v for k, v in part.items())
    batch = {r.account_id: r.probabilities_one
             for r in cs.score_snapshot(subset, dt.date(2024, 3, 31)).collect()}
    assert any(abs(full[k] - v) > 1e-9 for k, v in batch.items())


def test_stored_stats_scoring_matches_sql(spark, sf_dir):
    sql = cs.CREDIT_SCORES_SQL_TEMPLATE.format(cutoff="2024-03-31")
    stats_sql = cs.SNAPSHOT_FEATURE_STATS_SQL.replace("2024-03-31", "2023-12-31")
    rows = duck(sf_dir).execute(stats_sql).fetchall()
    stats = {r[0]: r for r in rows}
    names = ["days_past_due", "asset_total", "deposit_sum_ly", "debt_sum_l90", "score_avg_lq", "days_late_sum_lq",
             "paid_sum_lq", "category_count_ly"]
    st = ", ".join(
        f"{stats[n][1]!r} AS m{i + 1}, {stats[n][2]!r} AS s{i + 1}, {stats[n][3]!r} AS lo{i + 1}, {stats[n][4]!r} AS hi{i + 1}"
        for i, n in enumerate(names))
    start = sql.index("\nst AS (")
    end = sql.index("\nz AS (")
    stored_sql = sql[:start] + f"\nst AS (SELECT {st})," + sql[end:]
    assert_same_rows(cs.credit_scoring_stored_stats(spark, sf_dir), duck(sf_dir), stored_sql)


def test_scoring_can_reuse_a_stored_snapshot(spark, sf_dir, work_dir):
    fresh = {r.account_id: r.probabilities_one for r in cs.run_credit_scoring(spark, sf_dir, work_dir).collect()}
    stored = cs.stored_snapshot(spark, work_dir, dt.date(2024, 3, 31))
    assert stored is not None and [f.name for f in stored.schema.fields] == list(cs.SNAPSHOT_COLUMNS)
    built = cs.snapshot_from_inputs(cs.credit_inputs(spark, sf_dir), "2024-03-31")
    assert [f.dataType for f in stored.schema.fields] == [f.dataType for f in built.schema.fields]
    reused = {r.account_id: r.probabilities_one
              for r in cs.run_credit_scoring(spark, sf_dir, work_dir, reuse_snapshot=True).collect()}
    assert reused == fresh
    assert cs.stored_snapshot(spark, work_dir, dt.date(2019, 1, 31)) is None
