"""Credit features at a cut-off: the balance fact, person dimensions and look-back measures.

Each builder reads only the columns it needs and aggregates one fact table per
key over its calendar windows in one scan (see ``operators.measures``).  The
builders are the building blocks of the per-account snapshot that the credit
scoring consumes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import (
    LOOKBACK_NAMES, WINDOW_MONTHS_BACK, as_date, lookback_starts, wall_clock, window_bounds,
)
from ledgerline.operators.measures import Measure, multi_cutoff_measures, multi_window_measures
from ledgerline.sources.tables import read_table

DEFAULT_CUTOFF = dt.date(2024, 3, 31)


# ---------------------------------------------------------------- balance fact

def balance_fact(balances: DataFrame, cutoff: dt.date | str) -> DataFrame:
    """One row per loan account on the cut-off month end.

    Double-loaded snapshot rows are copies of each other, so any one of them
    stands for the account.  Rows of other dates play no part; the date filter
    is a literal comparison and reaches the Parquet scan.
    """
    cutoff = as_date(cutoff)
    return (
        balances.where(F.col("balance_date") == F.lit(cutoff))
        .select("account_id", "person_id", "document_id", "product", "principal_balance",
                "days_past_due")
        .dropDuplicates(["account_id"])
    )


def balance_fact_at_cutoff(spark: SparkSession, tables_dir: str,
                           cutoff: dt.date | str = DEFAULT_CUTOFF) -> DataFrame:
    """The accounts to score at ``cutoff``: one balance row per loan account."""
    return balance_fact(read_table(spark, tables_dir, "loan_balances"), cutoff)


# ---------------------------------------------------------------- persons

def person_dimension_rows(persons: DataFrame, assets: DataFrame) -> DataFrame:
    """Current attributes per person plus the total and count of declared assets.

    The current row is the one with the latest ``updated_at``; among rows of
    that time that differ, the smallest document (null last), then the smallest
    city (null last); remaining ties go to the smallest document type, segment
    and income, nulls last.  The choice is one ``min`` over an ordering struct, a
    decomposable aggregate, so a person with very many versions is reduced on
    the map side.  Assets of person numbers absent from ``persons`` drop out in
    the left join.
    """
    epoch = wall_clock("1970-01-01 00:00:00")
    newest_first = -F.timestamp_diff("MICROSECOND", epoch, F.col("updated_at"))
    current = (
        persons.where(F.col("person_id").isNotNull())
        .groupBy("person_id")
        .agg(
            F.min(
                F.struct(
                    newest_first.alias("order_time"),
                    F.col("document_id").isNull().alias("doc_missing"),
                    F.col("document_id"),
                    F.col("city").isNull().alias("city_missing"),
                    F.col("city"),
                    F.col("document_type").isNull().alias("type_missing"),
                    F.col("document_type"),
                    F.col("segment").isNull().alias("segment_missing"),
                    F.col("segment"),
                    F.col("monthly_income").isNull().alias("income_missing"),
                    F.col("monthly_income"),
                )
            ).alias("p")
        )
        .select("person_id", "p.document_id", "p.document_type", "p.segment", "p.city",
                "p.monthly_income")
    )
    asset_totals = (
        assets.where(F.col("person_id").isNotNull())
        .groupBy("person_id")
        .agg(
            F.coalesce(F.sum("asset_value"), F.lit(0)).alias("asset_total"),
            F.count("asset_value").alias("asset_count"),
        )
    )
    return current.join(asset_totals, "person_id", "left")


def person_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per person: current demographic attributes and declared-asset total."""
    return person_dimension_rows(
        read_table(spark, tables_dir, "persons"),
        read_table(spark, tables_dir, "declared_assets"),
    )


# ---------------------------------------------------------------- look-back measures

def deposit_features(deposits: DataFrame, cutoff: dt.date | str) -> DataFrame:
    """Per person: deposit sum and count over the ly, lq, l60 and lm windows."""
    return multi_window_measures(
        deposits.select("person_id", "event_date", "amount"),
        "person_id", "event_date", window_bounds(cutoff, ("ly", "lq", "l60", "lm")),
        [Measure("deposit_sum", "amount", "sum"), Measure("deposit_count", "amount", "count")],
    )


def external_debt_features(bureau: DataFrame, cutoff: dt.date | str) -> DataFrame:
    """Per identity document as stored: bureau debt total and maximum over l90 and ly."""
    return multi_window_measures(
        bureau.select("document_id", "report_date", "debt_balance"),
        "document_id", "report_date", window_bounds(cutoff, ("l90", "ly")),
        [Measure("debt_sum", "debt_balance", "sum"), Measure("debt_max", "debt_balance", "max")],
    )


def score_features(bureau: DataFrame, cutoff: dt.date | str) -> DataFrame:
    """Per person: average and best bureau risk score over the last quarter."""
    return multi_window_measures(
        bureau.select("person_id", "report_date", "risk_score"),
        "person_id", "report_date", window_bounds(cutoff, ("lq",)),
        [Measure("score_avg", "risk_score", "mean"), Measure("score_max", "risk_score", "max")],
    )


def installment_features(installments: DataFrame, cutoff: dt.date | str) -> DataFrame:
    """Per account: days late (sum, worst) and amount due over lm, lq, ls and ly; all plan versions."""
    return multi_window_measures(
        installments.select("account_id", "due_date", "days_late", "amount_due"),
        "account_id", "due_date", window_bounds(cutoff, ("lm", "lq", "ls", "ly")),
        [
            Measure("days_late_sum", "days_late", "sum"),
            Measure("days_late_max", "days_late", "max"),
            Measure("amount_due_sum", "amount_due", "sum"),
        ],
    )


def repayment_features(repayments: DataFrame, cutoff: dt.date | str) -> DataFrame:
    """Per account: amount and number of payments over lm, lq and ly; reversals are negative."""
    return multi_window_measures(
        repayments.select("account_id", "paid_on", "amount_paid"),
        "account_id", "paid_on", window_bounds(cutoff, ("lm", "lq", "ly")),
        [Measure("paid_sum", "amount_paid", "sum"), Measure("paid_count", "amount_paid", "count")],
    )


def category_features(moves: DataFrame, cutoff: dt.date | str) -> DataFrame:
    """Per account: number of ledger category changes over lq, ly and h."""
    return multi_window_measures(
        moves.select("account_id", "change_date", "new_category"),
        "account_id", "change_date", window_bounds(cutoff, ("lq", "ly", "h")),
        [Measure("category_count", "new_category", "count")],
    )


def deposit_window_features(spark: SparkSession, tables_dir: str,
                            cutoff: dt.date | str = DEFAULT_CUTOFF) -> DataFrame:
    """Per person deposit totals and counts over the last month, two months, quarter and year."""
    return deposit_features(read_table(spark, tables_dir, "deposit_movements"), cutoff)


def deposit_window_features_as_of(spark: SparkSession, tables_dir: str,
                                  cutoff: dt.date | str = DEFAULT_CUTOFF,
                                  as_of: dt.datetime | str = "2024-03-31 23:59:59.999999"
                                  ) -> DataFrame:
    """Point-in-time deposit features: only movements already booked at ``as_of`` count.

    A rerun months later gives the same rows, because late bookings after
    ``as_of`` are filtered out before the windows are formed.
    """
    deposits = read_table(spark, tables_dir, "deposit_movements")
    booked = deposits.where(F.col("booked_at") <= wall_clock(as_of))
    return deposit_features(booked, cutoff)


def bureau_debt_window_features(spark: SparkSession, tables_dir: str,
                                cutoff: dt.date | str = DEFAULT_CUTOFF) -> DataFrame:
    """Per identity document, total and largest bureau debt over the last quarter and year."""
    return external_debt_features(read_table(spark, tables_dir, "bureau_reports"), cutoff)


def bureau_score_features(spark: SparkSession, tables_dir: str,
                          cutoff: dt.date | str = DEFAULT_CUTOFF) -> DataFrame:
    """Per person, average and best bureau risk score over the last quarter."""
    return score_features(read_table(spark, tables_dir, "bureau_reports"), cutoff)


def installment_window_features(spark: SparkSession, tables_dir: str,
                                cutoff: dt.date | str = DEFAULT_CUTOFF) -> DataFrame:
    """Per loan account, days late and amount due of instalments in four windows."""
    return installment_features(read_table(spark, tables_dir, "installments"), cutoff)


def repayment_window_features(spark: SparkSession, tables_dir: str,
                              cutoff: dt.date | str = DEFAULT_CUTOFF) -> DataFrame:
    """Per loan account, amount and number of payments over the last month, quarter and year."""
    return repayment_features(read_table(spark, tables_dir, "repayments"), cutoff)


def category_change_features(spark: SparkSession, tables_dir: str,
                             cutoff: dt.date | str = DEFAULT_CUTOFF) -> DataFrame:
    """Per loan account, number of category changes over the last quarter, year and three years."""
    return category_features(read_table(spark, tables_dir, "category_moves"), cutoff)


# ---------------------------------------------------------------- many cut-offs at once

#: Feature tables of the snapshot: source table, key, date column, windows and measures.
FEATURE_SPECS: dict[str, tuple[str, str, str, tuple[str, ...], tuple[Measure, ...]]] = {
    "deposits": ("deposit_movements", "person_id", "event_date", ("ly", "lq", "l60", "lm"),
                 (Measure("deposit_sum", "amount", "sum"), Measure("deposit_count", "amount", "count"))),
    "scores": ("bureau_reports", "person_id", "report_date", ("lq",),
               (Measure("score_avg", "risk_score", "mean"), Measure("score_max", "risk_score", "max"))),
    "debt": ("bureau_reports", "document_id", "report_date", ("l90", "ly"),
             (Measure("debt_sum", "debt_balance", "sum"), Measure("debt_max", "debt_balance", "max"))),
    "installments": ("installments", "account_id", "due_date", ("lm", "lq", "ls", "ly"),
                     (Measure("days_late_sum", "days_late", "sum"), Measure("days_late_max", "days_late", "max"),
                      Measure("amount_due_sum", "amount_due", "sum"))),
    "repayments": ("repayments", "account_id", "paid_on", ("lm", "lq", "ly"),
                   (Measure("paid_sum", "amount_paid", "sum"), Measure("paid_count", "amount_paid", "count"))),
    "categories": ("category_moves", "account_id", "change_date", ("lq", "ly", "h"),
                   (Measure("category_count", "new_category", "count"),)),
}


def features_for_cutoffs(tables, name: str, cutoffs) -> DataFrame:
    """One feature table of ``FEATURE_SPECS`` for every cut-off, keyed by (key, ``cutoff``)."""
    table, key, date_col, windows, measures = FEATURE_SPECS[name]
    columns = sorted({key, date_col} | {m.column for m in measures})
    return multi_cutoff_measures(
        tables[table].select(*columns), key, date_col, [as_date(c) for c in cutoffs],
        {w: WINDOW_MONTHS_BACK[w] for w in windows}, list(measures))


def balance_facts(balances: DataFrame, cutoffs) -> DataFrame:
    """``balance_fact`` for every cut-off, with the cut-off as column ``cutoff``."""
    days = [as_date(c) for c in cutoffs]
    return (
        balances.where(F.col("balance_date").isin(days))
        .select("account_id", F.col("balance_date").alias("cutoff"), "person_id", "document_id", "product",
                "principal_balance", "days_past_due")
        .dropDuplicates(["account_id", "cutoff"])
    )


def lookback_window_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every distinct snapshot date, the first days of its six calendar windows."""
    balances = read_table(spark, tables_dir, "loan_balances")
    cutoffs = balances.select(F.col("balance_date").alias("cutoff")).where(
        F.col("cutoff").isNotNull()).distinct()
    return cutoffs.select("cutoff", *lookback_starts(F.col("cutoff")))


def days_late_last_quarter(spark: SparkSession, tables_dir: str,
                           cutoff: dt.date | str = DEFAULT_CUTOFF) -> DataFrame:
    """For each account open at the cut-off, total days late on instalments of the last quarter.

    The balance fact is left-joined to a quarter sum of ``installments`` and
    the gaps are zero-filled.
    """
    fact = balance_fact(read_table(spark, tables_dir, "loan_balances"), cutoff)
    late = multi_window_measures(
        read_table(spark, tables_dir, "installments").select("account_id", "due_date", "days_late"),
        "account_id", "due_date", window_bounds(cutoff, ("lq",)),
        [Measure("days_late", "days_late", "sum")],
    )
    return (
        fact.select("account_id")
        .join(late, "account_id", "left")
        .select("account_id", F.coalesce("days_late_lq", F.lit(0)).cast("long").alias("days_late_lq"))
    )




# ---------------------------------------------------------------- results stated in SQL (DuckDB)
# Each constant states, for the default cut-off 2024-03-31, what the query of the
# same name returns.  Window starts for that cut-off: lm 2024-03-01,
# l60 2024-02-01, lq/l90 2024-01-01, ls 2023-10-01, ly 2023-04-01, h 2021-04-01.

BALANCE_FACT_AT_CUTOFF_SQL = """
SELECT DISTINCT account_id, person_id, document_id, product, principal_balance, days_past_due
FROM loan_balances WHERE balance_date = DATE '2024-03-31'
"""

PERSON_DIMENSIONS_SQL = """
WITH ranked AS (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY person_id
    ORDER BY updated_at DESC, document_id ASC NULLS LAST, city ASC NULLS LAST,
             document_type NULLS LAST, segment NULLS LAST, monthly_income NULLS LAST) AS rn
  FROM persons WHERE person_id IS NOT NULL),
assets AS (
  SELECT person_id, COALESCE(SUM(asset_value), 0) AS asset_total, COUNT(asset_value) AS asset_count
  FROM declared_assets GROUP BY person_id)
SELECT r.person_id, r.document_id, r.document_type, r.segment, r.city, r.monthly_income,
       a.asset_total, a.asset_count
FROM ranked r LEFT JOIN assets a USING (person_id) WHERE r.rn = 1
"""

DEPOSIT_WINDOW_FEATURES_SQL = """
SELECT person_id,
  CASE WHEN COUNT(*) FILTER (WHERE event_date >= DATE '2023-04-01') > 0
       THEN COALESCE(SUM(amount) FILTER (WHERE event_date >= DATE '2023-04-01'), 0) END AS deposit_sum_ly,
  CASE WHEN COUNT(*) FILTER (WHERE event_date >= DATE '2023-04-01') > 0
       THEN COUNT(amount) FILTER (WHERE event_date >= DATE '2023-04-01') END AS deposit_count_ly,
  CASE WHEN COUNT(*) FILTER (WHERE event_date >= DATE '2024-01-01') > 0
       THEN COALESCE(SUM(amount) FILTER (WHERE event_date >= DATE '2024-01-01'), 0) END AS deposit_sum_lq,
  CASE WHEN COUNT(*) FILTER (WHERE event_date >= DATE '2024-01-01') > 0
       THEN COUNT(amount) FILTER (WHERE event_date >= DATE '2024-01-01') END AS deposit_count_lq,
  CASE WHEN COUNT(*) FILTER (WHERE event_date >= DATE '2024-02-01') > 0
       THEN COALESCE(SUM(amount) FILTER (WHERE event_date >= DATE '2024-02-01'), 0) END AS deposit_sum_l60,
  CASE WHEN COUNT(*) FILTER (WHERE event_date >= DATE '2024-02-01') > 0
       THEN COUNT(amount) FILTER (WHERE event_date >= DATE '2024-02-01') END AS deposit_count_l60,
  CASE WHEN COUNT(*) FILTER (WHERE event_date >= DATE '2024-03-01') > 0
       THEN COALESCE(SUM(amount) FILTER (WHERE event_date >= DATE '2024-03-01'), 0) END AS deposit_sum_lm,
  CASE WHEN COUNT(*) FILTER (WHERE event_date >= DATE '2024-03-01') > 0
       THEN COUNT(amount) FILTER (WHERE event_date >= DATE '2024-03-01') END AS deposit_count_lm
FROM deposit_movements
WHERE person_id IS NOT NULL AND event_date BETWEEN DATE '2023-04-01' AND DATE '2024-03-31'
GROUP BY person_id
"""

DEPOSIT_WINDOW_FEATURES_AS_OF_SQL = DEPOSIT_WINDOW_FEATURES_SQL.replace(
    "FROM deposit_movements\n",
    "FROM deposit_movements\nWHERE booked_at <= TIMESTAMP '2024-03-31 23:59:59.999999'\n",
).replace("\nWHERE person_id IS NOT NULL", "\n  AND person_id IS NOT NULL")

BUREAU_DEBT_WINDOW_FEATURES_SQL = """
SELECT document_id,
  CASE WHEN COUNT(*) FILTER (WHERE report_date >= DATE '2024-01-01') > 0
       THEN COALESCE(SUM(debt_balance) FILTER (WHERE report_date >= DATE '2024-01-01'), 0) END AS debt_sum_l90,
  MAX(debt_balance) FILTER (WHERE report_date >= DATE '2024-01-01') AS debt_max_l90,
  COALESCE(SUM(debt_balance), 0) AS debt_sum_ly,
  MAX(debt_balance) AS debt_max_ly
FROM bureau_reports
WHERE document_id IS NOT NULL AND report_date BETWEEN DATE '2023-04-01' AND DATE '2024-03-31'
GROUP BY document_id
"""

BUREAU_SCORE_FEATURES_SQL = """
SELECT person_id, AVG(risk_score) AS score_avg_lq, MAX(risk_score) AS score_max_lq
FROM bureau_reports
WHERE person_id IS NOT NULL AND report_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
GROUP BY person_id
"""

INSTALLMENT_WINDOW_FEATURES_SQL = """
SELECT account_id,
  CASE WHEN COUNT(*) FILTER (WHERE due_date >= DATE '2024-03-01') > 0
       THEN COALESCE(SUM(days_late) FILTER (WHERE due_date >= DATE '2024-03-01'), 0) END AS days_late_sum_lm,
  MAX(days_late) FILTER (WHERE due_date >= DATE '2024-03-01') AS days_late_max_lm,
  CASE WHEN COUNT(*) FILTER (WHERE due_date >= DATE '2024-03-01') > 0
       THEN COALESCE(SUM(amount_due) FILTER (WHERE due_date >= DATE '2024-03-01'), 0) END AS amount_due_sum_lm,
  CASE WHEN COUNT(*) FILTER (WHERE due_date >= DATE '2024-01-01') > 0
       THEN COALESCE(SUM(days_late) FILTER (WHERE due_date >= DATE '2024-01-01'), 0) END AS days_late_sum_lq,
  MAX(days_late) FILTER (WHERE due_date >= DATE '2024-01-01') AS days_late_max_lq,
  CASE WHEN COUNT(*) FILTER (WHERE due_date >= DATE '2024-01-01') > 0
       THEN COALESCE(SUM(amount_due) FILTER (WHERE due_date >= DATE '2024-01-01'), 0) END AS amount_due_sum_lq,
  CASE WHEN COUNT(*) FILTER (WHERE due_date >= DATE '2023-10-01') > 0
       THEN COALESCE(SUM(days_late) FILTER (WHERE due_date >= DATE '2023-10-01'), 0) END AS days_late_sum_ls,
  MAX(days_late) FILTER (WHERE due_date >= DATE '2023-10-01') AS days_late_max_ls,
  CASE WHEN COUNT(*) FILTER (WHERE due_date >= DATE '2023-10-01') > 0
       THEN COALESCE(SUM(amount_due) FILTER (WHERE due_date >= DATE '2023-10-01'), 0) END AS amount_due_sum_ls,
  COALESCE(SUM(days_late), 0) AS days_late_sum_ly,
  MAX(days_late) AS days_late_max_ly,
  COALESCE(SUM(amount_due), 0) AS amount_due_sum_ly
FROM installments
WHERE account_id IS NOT NULL AND due_date BETWEEN DATE '2023-04-01' AND DATE '2024-03-31'
GROUP BY account_id
"""

REPAYMENT_WINDOW_FEATURES_SQL = """
SELECT account_id,
  CASE WHEN COUNT(*) FILTER (WHERE paid_on >= DATE '2024-03-01') > 0
       THEN COALESCE(SUM(amount_paid) FILTER (WHERE paid_on >= DATE '2024-03-01'), 0) END AS paid_sum_lm,
  CASE WHEN COUNT(*) FILTER (WHERE paid_on >= DATE '2024-03-01') > 0
       THEN COUNT(amount_paid) FILTER (WHERE paid_on >= DATE '2024-03-01') END AS paid_count_lm,
  CASE WHEN COUNT(*) FILTER (WHERE paid_on >= DATE '2024-01-01') > 0
       THEN COALESCE(SUM(amount_paid) FILTER (WHERE paid_on >= DATE '2024-01-01'), 0) END AS paid_sum_lq,
  CASE WHEN COUNT(*) FILTER (WHERE paid_on >= DATE '2024-01-01') > 0
       THEN COUNT(amount_paid) FILTER (WHERE paid_on >= DATE '2024-01-01') END AS paid_count_lq,
  COALESCE(SUM(amount_paid), 0) AS paid_sum_ly,
  COUNT(amount_paid) AS paid_count_ly
FROM repayments
WHERE account_id IS NOT NULL AND paid_on BETWEEN DATE '2023-04-01' AND DATE '2024-03-31'
GROUP BY account_id
"""

CATEGORY_CHANGE_FEATURES_SQL = """
SELECT account_id,
  CASE WHEN COUNT(*) FILTER (WHERE change_date >= DATE '2024-01-01') > 0
       THEN COUNT(new_category) FILTER (WHERE change_date >= DATE '2024-01-01') END AS category_count_lq,
  CASE WHEN COUNT(*) FILTER (WHERE change_date >= DATE '2023-04-01') > 0
       THEN COUNT(new_category) FILTER (WHERE change_date >= DATE '2023-04-01') END AS category_count_ly,
  COUNT(new_category) AS category_count_h
FROM category_moves
WHERE account_id IS NOT NULL AND change_date BETWEEN DATE '2021-04-01' AND DATE '2024-03-31'
GROUP BY account_id
"""

LOOKBACK_WINDOW_STARTS_SQL = """
SELECT DISTINCT balance_date AS cutoff,
  CAST(date_trunc('month', balance_date) AS DATE) AS lm,
  CAST(date_trunc('month', balance_date) - INTERVAL 1 MONTH AS DATE) AS l60,
  CAST(date_trunc('month', balance_date) - INTERVAL 2 MONTH AS DATE) AS lq,
  CAST(date_trunc('month', balance_date) - INTERVAL 5 MONTH AS DATE) AS ls,
  CAST(date_trunc('month', balance_date) - INTERVAL 11 MONTH AS DATE) AS ly,
  CAST(date_trunc('month', balance_date) - INTERVAL 35 MONTH AS DATE) AS h
FROM loan_balances WHERE balance_date IS NOT NULL
"""

DAYS_LATE_LAST_QUARTER_SQL = """
WITH fact AS (SELECT DISTINCT account_id FROM loan_balances WHERE balance_date = DATE '2024-03-31'),
late AS (
  SELECT account_id, SUM(days_late) AS total FROM installments
  WHERE due_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31' GROUP BY account_id)
SELECT f.account_id, CAST(COALESCE(l.total, 0) AS BIGINT) AS days_late_lq
FROM fact f LEFT JOIN late l USING (account_id)
"""
