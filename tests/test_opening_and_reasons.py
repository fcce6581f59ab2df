"""What was known when loans were opened, and why accounts score as they do."""

from __future__ import annotations

import datetime as dt
import random
from math import log

import pytest

from ledgerline.operators.joins import as_of
from ledgerline.plans import credit_scoring as cs
from ledgerline.plans import loan_book

from .helpers import assert_same_rows, duck


def test_opening_profile_matches_sql(spark, any_dir):
    assert_same_rows(loan_book.loan_opening_profile(spark, any_dir), duck(any_dir), loan_book.LOAN_OPENING_PROFILE_SQL)


def test_as_of_takes_the_newest_fact_up_to_the_day(spark):
    r = random.Random(2)
    day = [dt.date(2024, 1, 1) + dt.timedelta(n) for n in range(30)]
    facts = {(k, d): r.randint(0, 99) for k in range(4) for d in r.sample(day, 6)}
    rows = [(i, r.choice([*range(5), None]), r.choice(day)) for i in range(80)]
    known = spark.createDataFrame([(*k, (v,)) for k, v in facts.items()], "k int, day date, fact struct<v:int>")
    got = as_of(spark.createDataFrame(rows, "i int, k int, day date"), known, "k", "day", "fact").collect()
    assert len(got) == len(rows)
    for row in got:
        before = [d for k, d in facts if k == row.k and d <= row.day]
        assert (row.fact and row.fact.v) == (facts[row.k, max(before)] if before else None)


def test_reasons_add_up_to_the_score(spark, any_dir):
    scores = {r.account_id: r for r in cs.credit_risk_scoring(spark, any_dir).collect()}
    rows = cs.credit_score_reasons(spark, any_dir).collect()
    accounts = {}
    for row in rows:
        accounts.setdefault(row.account_id, []).append(row)
    assert accounts.keys() == scores.keys() and len(rows) == 8 * len(scores)
    for account, reasons in accounts.items():
        reasons.sort(key=lambda row: row.reason_rank)
        assert [row.reason_rank for row in reasons] == list(range(1, 9))
        assert all(a.contribution >= b.contribution for a, b in zip(reasons, reasons[1:]))
        odds = log(scores[account].probabilities_one / scores[account].probabilities_zero)
        assert sum(row.contribution for row in reasons) - 1.5 == pytest.approx(odds, abs=1e-6)
