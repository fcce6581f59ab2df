"""Portfolio and data-quality reports over the credit facts.

All are single-pass aggregations or equi-joins on keys; where a key can be
very hot (a corporate payroll client in deposits, a chatty account), the
aggregates used are decomposable, so map-side partial aggregation keeps the
shuffle small.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import as_date
from ledgerline.functions.text import canonical_text
from ledgerline.operators.components import connected_components
from ledgerline.operators.measures import Measure, window_measure
from ledgerline.operators.ranking import top_n_per_group
from ledgerline.plans.credit_features import DEFAULT_CUTOFF, balance_fact
from ledgerline.session import new_run_dir
from ledgerline.sources import sinks
from ledgerline.sources.tables import read_table

#: Ledger categories from best to worst; other text ranks below the first.
CATEGORY_ORDER: tuple[str, ...] = ("NORMAL", "WATCH", "SUBSTANDARD", "DOUBTFUL", "LOSS")

#: Arrears buckets of days past due, as (label, lowest day, highest day).
ARREARS_BUCKETS: tuple[tuple[str, int, int | None], ...] = (
    ("0", 0, 0),
    ("1-30", 1, 30),
    ("31-60", 31, 60),
    ("61-90", 61, 90),
    ("91+", 91, None),
)


def month_of(col: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(col, "MM")


def arrears_bucket(days: Column) -> Column:
    expr = F.when(days.isNull(), F.lit("unknown"))
    for label, lo, hi in ARREARS_BUCKETS:
        cond = days >= lo if hi is None else days <= hi
        if lo == 0:
            cond = days <= 0
        expr = expr.when(cond, F.lit(label))
    return expr


def monthly_balances(balances: DataFrame) -> DataFrame:
    """One row per account and month end: double-loaded copies count once."""
    return balances.select("account_id", "balance_date", "principal_balance", "days_past_due").dropDuplicates(
        ["account_id", "balance_date"])


def person_exposure_at_cutoff(spark: SparkSession, tables_dir: str,
                              cutoff: dt.date | str = DEFAULT_CUTOFF) -> DataFrame:
    """Per customer at the cut-off: loan accounts, total principal and worst days past due."""
    fact = balance_fact(read_table(spark, tables_dir, "loan_balances"), cutoff)
    return fact.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("principal_balance").alias("balance_total"),
        F.max("days_past_due").alias("max_days_past_due"),
    )


def bureau_unmatched_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each bureau document matches customer documents: exact, cleaned or none."""
    bureau = read_table(spark, tables_dir, "bureau_reports")
    persons = read_table(spark, tables_dir, "persons")
    reports = bureau.groupBy("document_id").agg(F.count(F.lit(1)).alias("reports"))
    exact = persons.select("document_id").where(F.col("document_id").isNotNull()).distinct().withColumn(
        "exact", F.lit(True))
    cleaned = persons.select(canonical_text(F.col("document_id")).alias("clean")).where(
        F.col("clean").isNotNull()).distinct().withColumn("cleaned", F.lit(True))
    joined = (reports.join(exact, "document_id", "left")
              .withColumn("clean", canonical_text(F.col("document_id")))
              .join(cleaned, "clean", "left"))
    match = (F.when(F.col("exact"), F.lit("exact"))
             .when(F.col("cleaned"), F.lit("cleaned")).otherwise(F.lit("none")))
    return joined.select("document_id", match.alias("match_type"), "reports")


def late_deposit_bookings(spark: SparkSession, tables_dir: str, days: int = 3) -> DataFrame:
    """Per month of the movement date, movements booked more than ``days`` days late."""
    deposits = read_table(spark, tables_dir, "deposit_movements")
    delay = F.datediff(F.to_date("booked_at"), F.col("event_date"))
    late = deposits.where(F.col("event_date").isNotNull()).withColumn("delay", delay).where(
        F.col("delay") > F.lit(days))
    return late.groupBy(month_of(F.col("event_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.coalesce(F.sum("amount"), F.lit(0)).alias("late_amount"),
        F.max("delay").cast("int").alias("max_delay_days"),
    )


def arrears_bucket_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every month end, accounts and balance per arrears bucket."""
    monthly = monthly_balances(read_table(spark, tables_dir, "loan_balances"))
    return monthly.groupBy("balance_date", arrears_bucket(F.col("days_past_due")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("principal_balance").alias("balance_total"))


def arrears_roll_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-to-month moves of accounts between arrears buckets, accounts leaving the book as 'closed'.

    The next month end is the calendar one; the table's last month end has no
    following month and gives no rows.
    """
    balances = read_table(spark, tables_dir, "loan_balances")
    last = balances.agg(F.max("balance_date")).first()[0]
    if last is None:
        return spark.createDataFrame([], "balance_date date, from_bucket string, to_bucket string, accounts bigint")
    # Dealt by account once: the copies of a row, and an account's months, then lie together.
    monthly = monthly_balances(balances.select("account_id", "balance_date", "principal_balance", "days_past_due")
                               .repartition("account_id"))
    months = Window.partitionBy("account_id").orderBy("balance_date")
    following = F.lead(F.struct("balance_date", arrears_bucket(F.col("days_past_due")).alias("bucket"))).over(months)
    moves = monthly.select("balance_date", arrears_bucket(F.col("days_past_due")).alias("from_bucket"), following.alias("next"))
    stayed = F.col("next.balance_date") == F.last_day(F.add_months("balance_date", 1))
    return moves.where(F.col("balance_date") < F.lit(last)).groupBy(
        "balance_date", "from_bucket", F.when(stayed, F.col("next.bucket")).otherwise("closed").alias("to_bucket")).agg(
        F.count(F.lit(1)).alias("accounts"))


def category_rank(col: Column) -> Column:
    expr = F.lit(-1)
    for i, name in enumerate(CATEGORY_ORDER):
        expr = F.when(col == F.lit(name), F.lit(i)).otherwise(expr)
    return expr


def account_category_at_cutoff(spark: SparkSession, tables_dir: str,
                               cutoff: dt.date | str = DEFAULT_CUTOFF) -> DataFrame:
    """Current ledger category of each account as of the cut-off; same-day moves resolve to the worst."""
    moves = read_table(spark, tables_dir, "category_moves").where(
        F.col("change_date").isNotNull() & (F.col("change_date") <= F.lit(as_date(cutoff)))
        & F.col("new_category").isNotNull() & F.col("account_id").isNotNull())
    latest = moves.groupBy("account_id").agg(
        F.max(F.struct("change_date", category_rank(F.col("new_category")).alias("rank"),
                       "new_category")).alias("s"),
        F.count(F.lit(1)).alias("moves"))
    return latest.select("account_id", F.col("s.new_category").alias("category"),
                         F.col("s.change_date").alias("changed_on"), "moves")


def latest_bureau_position(spark: SparkSession, tables_dir: str,
                           cutoff: dt.date | str = DEFAULT_CUTOFF) -> DataFrame:
    """Latest position of each document at each institution as of the cut-off."""
    reports = read_table(spark, tables_dir, "bureau_reports").where(
        F.col("report_date") <= F.lit(as_date(cutoff)))
    latest = reports.groupBy("document_id", "institution_code").agg(
        F.max(F.struct("report_date", "debt_balance", "report_id", "overdue_balance", "rating")).alias("s"))
    return latest.select("document_id", "institution_code", "s.report_date", "s.debt_balance",
                         "s.overdue_balance", "s.rating")


def monthly_due_vs_paid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account and calendar month, the amount that fell due against the amount paid.

    Both sides are aggregated on (account, month) first, so the full outer
    join meets two inputs already partitioned on its keys.
    """
    due = read_table(spark, tables_dir, "installments").where(
        F.col("account_id").isNotNull() & F.col("due_date").isNotNull()).groupBy(
        "account_id", month_of(F.col("due_date")).alias("month")).agg(F.sum("amount_due").alias("amount_due"))
    paid = read_table(spark, tables_dir, "repayments").where(
        F.col("account_id").isNotNull() & F.col("paid_on").isNotNull()).groupBy(
        "account_id", month_of(F.col("paid_on")).alias("month")).agg(F.sum("amount_paid").alias("amount_paid"))
    joined = due.join(paid, ["account_id", "month"], "full")
    return joined.select("account_id", "month",
                         F.coalesce("amount_due", F.lit(0)).alias("amount_due"),
                         F.coalesce("amount_paid", F.lit(0)).alias("amount_paid"))


def installment_payment_timeliness(spark: SparkSession, tables_dir: str,
                                   as_of: dt.date | str = dt.date(2024, 6, 30)) -> DataFrame:
    """Per month of due date up to ``as_of``: instalments paid on time, late by bucket, or unpaid.

    A collections report.  Each instalment counts once, as its latest plan
    version has it: a rescheduled instalment is due on its new date only.
    ``days_late`` is null while an instalment is unpaid, so a due instalment
    without it is unpaid.
    """
    latest = read_table(spark, tables_dir, "installments").groupBy("account_id", "installment_no").agg(
        F.max_by(F.struct("due_date", "amount_due", "days_late"), "plan_version").alias("i"))
    unique = latest.select("i.*").where(F.col("due_date") <= F.lit(as_date(as_of)))
    late = F.col("days_late")
    return unique.groupBy(month_of(F.col("due_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("installments"),
        F.count_if(late <= 0).alias("on_time"),
        F.count_if(late.between(1, 30)).alias("late_1_30"),
        F.count_if(late.between(31, 60)).alias("late_31_60"),
        F.count_if(late.between(61, 90)).alias("late_61_90"),
        F.count_if(late > 90).alias("late_91_plus"),
        F.count_if(late.isNull()).alias("unpaid"),
        F.sum("amount_due").alias("amount_due"),
    )


def monthly_deposit_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person and month: net amount, inflow, outflow and number of movements."""
    deposits = read_table(spark, tables_dir, "deposit_movements").where(F.col("event_date").isNotNull())
    amount = F.col("amount")
    return deposits.groupBy("person_id", month_of(F.col("event_date")).alias("month")).agg(
        F.coalesce(F.sum(amount), F.lit(0)).alias("net_amount"),
        F.coalesce(F.sum(F.when(amount > 0, amount)), F.lit(0)).alias("inflow"),
        F.coalesce(F.sum(F.when(amount < 0, amount)), F.lit(0)).alias("outflow"),
        F.count(F.lit(1)).alias("movements"),
    )


def person_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer numbers grouped into identities through shared cleaned documents, transitively."""
    persons = read_table(spark, tables_dir, "persons").where(F.col("person_id").isNotNull())
    nodes = persons.select("person_id").distinct()
    links = persons.select("person_id", canonical_text(F.col("document_id")).alias("doc")).where(
        F.col("doc").isNotNull() & (F.col("doc") != ""))
    components = connected_components(nodes, links, "person_id", "doc")
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return components.join(sizes, "component").select(
        "person_id", F.col("component").alias("cluster_id"), "cluster_size")


def deposit_concentration_top_persons(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Per month, the share of deposit inflow held by the ``n`` largest depositors.

    Inflow is the sum of positive amounts per person and month (a partial
    aggregation, so a payroll client with a large share of rows is reduced per
    task).  The top ``n`` per month are exact; ties go to the smaller person.
    """
    deposits = read_table(spark, tables_dir, "deposit_movements").where(
        F.col("event_date").isNotNull() & (F.col("amount") > 0))
    inflow = deposits.groupBy(month_of(F.col("event_date")).alias("month"), "person_id").agg(
        F.sum("amount").alias("inflow"))
    totals = inflow.groupBy("month").agg(F.sum("inflow").alias("total_inflow"),
                                         F.count(F.lit(1)).alias("depositors"))
    top = top_n_per_group(inflow, ["month"], n, [F.col("inflow").desc(), F.col("person_id").asc()])
    top_sums = top.groupBy("month").agg(F.sum("inflow").alias("top_inflow"))
    joined = totals.join(top_sums, "month")
    return joined.select("month", "depositors", "top_inflow", "total_inflow",
                         (F.col("top_inflow").cast("double") / F.col("total_inflow").cast("double")).alias("top_share"))


def approx_distinct_depositors_monthly(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct persons with deposit movements per calendar month (HyperLogLog++)."""
    deposits = read_table(spark, tables_dir, "deposit_movements").where(F.col("event_date").isNotNull())
    return deposits.groupBy(month_of(F.col("event_date")).alias("month")).agg(
        F.approx_count_distinct("person_id", rsd).cast("double").alias("distinct_persons_estimate"))


def deposit_amount_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of movement amounts per product.

    ``percentile_approx`` keeps a mergeable sketch per task, so no product's
    rows are gathered in one place; its rank error is about 1/``accuracy``.
    """
    deposits = read_table(spark, tables_dir, "deposit_movements").where(F.col("amount").isNotNull())
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    out = deposits.groupBy("product").agg(q.alias("q"), F.count(F.lit(1)).alias("movements"))
    return out.select("product", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"), "movements")


ALL_FUNCTIONS: tuple[str, ...] = ("sum", "mean", "min", "max", "median", "count", "size", "nunique", "std",
                                  "var", "first", "last")


def deposit_measure_all_functions(spark: SparkSession, tables_dir: str,
                                  start: dt.date | str = dt.date(2024, 1, 1),
                                  end: dt.date | str = dt.date(2024, 3, 31)) -> DataFrame:
    """Per person, every supported measure of deposit amounts in one date range."""
    deposits = read_table(spark, tables_dir, "deposit_movements")
    measures = [Measure(f"amount_{f}", "amount", f, order=("booked_at", "movement_id")) for f in ALL_FUNCTIONS]
    out = window_measure(deposits, "event_date", as_date(start), as_date(end), "person_id", measures)
    return out.select("person_id", "amount_sum", "amount_mean", "amount_min", "amount_max", "amount_median",
                      "amount_count", "amount_size", "amount_nunique", "amount_std", "amount_var",
                      "amount_first", "amount_last")


def run_balance_snapshot_dedup(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    """Write the distinct balance snapshot rows partitioned by month end, replacing earlier output."""
    balances = read_table(spark, tables_dir, "loan_balances")
    sinks.replace_table(balances.distinct(), target, ["balance_date"])
    out = spark.read.schema(balances.schema).parquet(target)
    return out.select(*balances.columns)


def balance_snapshot_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean copy of the monthly balance snapshots with double-loaded rows removed."""
    return run_balance_snapshot_dedup(spark, tables_dir,
                                      os.path.join(new_run_dir(spark, "balance_dedup"), "loan_balances"))


# ---------------------------------------------------------------- results stated in SQL (DuckDB)

_BUCKET_SQL = """CASE WHEN days_past_due IS NULL THEN 'unknown' WHEN days_past_due <= 0 THEN '0'
  WHEN days_past_due <= 30 THEN '1-30' WHEN days_past_due <= 60 THEN '31-60'
  WHEN days_past_due <= 90 THEN '61-90' ELSE '91+' END"""

PERSON_EXPOSURE_AT_CUTOFF_SQL = """
WITH fact AS (SELECT DISTINCT account_id, person_id, principal_balance, days_past_due
              FROM loan_balances WHERE balance_date = DATE '2024-03-31')
SELECT person_id, COUNT(*) AS accounts, SUM(principal_balance) AS balance_total,
       MAX(days_past_due) AS max_days_past_due
FROM fact GROUP BY person_id
"""

BUREAU_UNMATCHED_DOCUMENTS_SQL = """
SELECT b.document_id,
  CASE WHEN EXISTS (SELECT 1 FROM persons p WHERE p.document_id = b.document_id) THEN 'exact'
       WHEN EXISTS (SELECT 1 FROM persons p WHERE upper(regexp_replace(p.document_id, '^\\s+|\\s+$', '', 'g'))
                                                = upper(regexp_replace(b.document_id, '^\\s+|\\s+$', '', 'g')))
            THEN 'cleaned' ELSE 'none' END AS match_type,
  COUNT(*) AS reports
FROM bureau_reports b GROUP BY b.document_id
"""

LATE_DEPOSIT_BOOKINGS_SQL = """
SELECT CAST(date_trunc('month', event_date) AS DATE) AS month, COUNT(*) AS late_rows,
       COALESCE(SUM(amount), 0) AS late_amount,
       MAX(CAST(booked_at AS DATE) - event_date) AS max_delay_days
FROM deposit_movements
WHERE event_date IS NOT NULL AND CAST(booked_at AS DATE) - event_date > 3
GROUP BY 1
"""

ARREARS_BUCKET_SUMMARY_SQL = f"""
WITH m AS (SELECT DISTINCT account_id, balance_date, principal_balance, days_past_due FROM loan_balances)
SELECT balance_date, {_BUCKET_SQL} AS bucket, COUNT(DISTINCT account_id) AS accounts,
       SUM(principal_balance) AS balance_total
FROM m GROUP BY 1, 2
"""

ARREARS_ROLL_RATES_SQL = f"""
WITH m AS (SELECT DISTINCT account_id, balance_date, {_BUCKET_SQL} AS bucket FROM loan_balances),
cur AS (SELECT * FROM m WHERE balance_date < (SELECT MAX(balance_date) FROM loan_balances))
SELECT c.balance_date, c.bucket AS from_bucket, COALESCE(n.bucket, 'closed') AS to_bucket,
       COUNT(DISTINCT c.account_id) AS accounts
FROM cur c LEFT JOIN m n
  ON n.account_id = c.account_id AND n.balance_date = last_day(c.balance_date + INTERVAL 1 MONTH)
GROUP BY 1, 2, 3
"""

ACCOUNT_CATEGORY_AT_CUTOFF_SQL = """
WITH c AS (
  SELECT account_id, change_date, new_category,
         CASE new_category WHEN 'NORMAL' THEN 0 WHEN 'WATCH' THEN 1 WHEN 'SUBSTANDARD' THEN 2
              WHEN 'DOUBTFUL' THEN 3 WHEN 'LOSS' THEN 4 ELSE -1 END AS severity
  FROM category_moves
  WHERE change_date <= DATE '2024-03-31' AND new_category IS NOT NULL AND account_id IS NOT NULL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY account_id ORDER BY change_date DESC, severity DESC,
                                   new_category DESC) AS rn,
             COUNT(*) OVER (PARTITION BY account_id) AS moves FROM c)
SELECT account_id, new_category AS category, change_date AS changed_on, moves FROM r WHERE rn = 1
"""

LATEST_BUREAU_POSITION_SQL = """
SELECT document_id, institution_code, report_date, debt_balance, overdue_balance, rating FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY document_id, institution_code
                               ORDER BY report_date DESC, debt_balance DESC, report_id DESC) AS rn
  FROM bureau_reports WHERE report_date <= DATE '2024-03-31') WHERE rn = 1
"""

MONTHLY_DUE_VS_PAID_SQL = """
WITH d AS (SELECT account_id, CAST(date_trunc('month', due_date) AS DATE) AS month, SUM(amount_due) AS amount_due
           FROM installments WHERE account_id IS NOT NULL AND due_date IS NOT NULL GROUP BY 1, 2),
p AS (SELECT account_id, CAST(date_trunc('month', paid_on) AS DATE) AS month, SUM(amount_paid) AS amount_paid
      FROM repayments WHERE account_id IS NOT NULL AND paid_on IS NOT NULL GROUP BY 1, 2)
SELECT COALESCE(d.account_id, p.account_id) AS account_id, COALESCE(d.month, p.month) AS month,
       COALESCE(d.amount_due, 0) AS amount_due, COALESCE(p.amount_paid, 0) AS amount_paid
FROM d FULL OUTER JOIN p ON d.account_id = p.account_id AND d.month = p.month
"""

MONTHLY_DEPOSIT_TOTALS_SQL = """
SELECT person_id, CAST(date_trunc('month', event_date) AS DATE) AS month,
       COALESCE(SUM(amount), 0) AS net_amount,
       COALESCE(SUM(amount) FILTER (WHERE amount > 0), 0) AS inflow,
       COALESCE(SUM(amount) FILTER (WHERE amount < 0), 0) AS outflow,
       COUNT(*) AS movements
FROM deposit_movements WHERE event_date IS NOT NULL GROUP BY 1, 2
"""

DEPOSIT_MEASURE_ALL_FUNCTIONS_SQL = """
SELECT person_id,
  COALESCE(SUM(amount), 0) AS amount_sum, AVG(CAST(amount AS DOUBLE)) AS amount_mean,
  MIN(amount) AS amount_min, MAX(amount) AS amount_max, MEDIAN(CAST(amount AS DOUBLE)) AS amount_median,
  COUNT(amount) AS amount_count, COUNT(*) AS amount_size, COUNT(DISTINCT amount) AS amount_nunique,
  STDDEV_SAMP(CAST(amount AS DOUBLE)) AS amount_std, VAR_SAMP(CAST(amount AS DOUBLE)) AS amount_var,
  ARG_MIN(amount, (booked_at, movement_id)) FILTER (WHERE amount IS NOT NULL) AS amount_first,
  ARG_MAX(amount, (booked_at, movement_id)) FILTER (WHERE amount IS NOT NULL) AS amount_last
FROM deposit_movements
WHERE person_id IS NOT NULL AND event_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
GROUP BY person_id
"""

BALANCE_SNAPSHOT_DEDUP_SQL = "SELECT DISTINCT * FROM loan_balances"

INSTALLMENT_PAYMENT_TIMELINESS_SQL = """
WITH u AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY account_id, installment_no ORDER BY plan_version DESC) AS rn
    FROM installments) WHERE rn = 1 AND due_date <= DATE '2024-06-30')
SELECT CAST(date_trunc('month', due_date) AS DATE) AS month, COUNT(*) AS installments,
  COUNT(*) FILTER (WHERE days_late <= 0) AS on_time,
  COUNT(*) FILTER (WHERE days_late BETWEEN 1 AND 30) AS late_1_30,
  COUNT(*) FILTER (WHERE days_late BETWEEN 31 AND 60) AS late_31_60,
  COUNT(*) FILTER (WHERE days_late BETWEEN 61 AND 90) AS late_61_90,
  COUNT(*) FILTER (WHERE days_late > 90) AS late_91_plus,
  COUNT(*) FILTER (WHERE days_late IS NULL) AS unpaid,
  SUM(amount_due) AS amount_due
FROM u GROUP BY 1
"""

# Components by recursive reachability over document-sharing pairs: fine for
# checking small tables, where the job itself never builds pairs.
PERSON_IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE nodes AS (SELECT DISTINCT person_id FROM persons WHERE person_id IS NOT NULL),
links AS (
  SELECT DISTINCT person_id, upper(regexp_replace(document_id, '^\\s+|\\s+$', '', 'g')) AS doc
  FROM persons WHERE person_id IS NOT NULL AND document_id IS NOT NULL),
pairs AS (
  SELECT DISTINCT a.person_id AS src, b.person_id AS dst
  FROM links a JOIN links b ON a.doc = b.doc WHERE a.doc <> ''),
reach(src, dst) AS (
  SELECT person_id, person_id FROM nodes
  UNION
  SELECT reach.src, pairs.dst FROM reach JOIN pairs ON pairs.src = reach.dst)
SELECT src AS person_id, MIN(dst) AS cluster_id, COUNT(*) AS cluster_size FROM reach GROUP BY src
"""

DEPOSIT_CONCENTRATION_TOP_PERSONS_SQL = """
WITH inflow AS (
  SELECT CAST(date_trunc('month', event_date) AS DATE) AS month, person_id, SUM(amount) AS inflow
  FROM deposit_movements WHERE event_date IS NOT NULL AND amount > 0 GROUP BY 1, 2),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY month ORDER BY inflow DESC, person_id) AS rn FROM inflow)
SELECT month, COUNT(*) AS depositors, SUM(inflow) FILTER (WHERE rn <= 10) AS top_inflow,
       SUM(inflow) AS total_inflow,
       CAST(SUM(inflow) FILTER (WHERE rn <= 10) AS DOUBLE) / CAST(SUM(inflow) AS DOUBLE) AS top_share
FROM ranked GROUP BY month
"""
