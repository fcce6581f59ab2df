"""Reports on the loan book over time: who opened loans, what payments cover, and how opening months turn out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import as_date
from ledgerline.operators.joins import as_of
from ledgerline.plans.credit_features import DEFAULT_CUTOFF
from ledgerline.sources.tables import read_table, read_tables


def installment_payment_allocation(spark: SparkSession, tables_dir: str,
                                   cutoff: dt.date | str = DEFAULT_CUTOFF) -> DataFrame:
    """What each instalment due by the cut-off still owes after all payments so far, oldest instalments first.

    An instalment counts as its latest plan version has it.  An account's
    payments, less reversals, cover its instalments by due date and number;
    money beyond the last one stays unused.
    """
    day = F.lit(as_date(cutoff))
    due = (read_table(spark, tables_dir, "installments").groupBy("account_id", "installment_no")
           .agg(F.max_by(F.struct("due_date", "amount_due"), "plan_version").alias("i"))
           .select("account_id", "installment_no", "i.*").where(F.col("due_date") <= day))
    paid = (read_table(spark, tables_dir, "repayments").where(F.col("paid_on") <= day)
            .dropDuplicates(["payment_id"]).groupBy("account_id").agg(F.sum("amount_paid").alias("money")))
    owed = F.greatest("amount_due", F.lit(0))
    earlier = (Window.partitionBy("account_id").orderBy("due_date", "installment_no")
               .rowsBetween(Window.unboundedPreceding, -1))
    left = F.coalesce("money", F.lit(0)) - F.coalesce(F.sum(owed).over(earlier), F.lit(0))
    covered = F.greatest(F.least(left, owed), F.lit(0)).cast("decimal(18,2)")
    rows = due.join(paid, "account_id", "left").withColumn("amount_covered", covered)
    rows = rows.withColumn("amount_open", (F.col("amount_due") - F.col("amount_covered")).cast("decimal(18,2)"))
    return rows.select("account_id", "installment_no", "due_date", "amount_due", "amount_covered", "amount_open",
                       F.when(F.col("amount_open") > 0, F.datediff(day, "due_date")).otherwise(0).alias("days_overdue"))


def loan_vintage_default_curves(spark: SparkSession, tables_dir: str, default_days: int = 90) -> DataFrame:
    """Per opening month and month end, the share of accounts that were ever over ``default_days`` days past due.

    Each account is reduced to its opening month and first default, and these
    to counts, before the counts are spread over the month ends.  Opening months
    before the table begins are left out, as their first snapshots are missing.
    """
    balances = read_table(spark, tables_dir, "loan_balances")
    month_ends = sorted(r.balance_date for r in balances.select("balance_date").distinct().collect() if r.balance_date)
    if not month_ends:
        return spark.createDataFrame([], "vintage date, balance_date date, months_on_book int, accounts bigint, "
                                         "defaulted bigint, default_rate double")
    in_default = F.when(F.col("days_past_due") > default_days, F.col("balance_date"))
    accounts = balances.groupBy("account_id").agg(F.trunc(F.min("opened_on"), "MM").alias("vintage"),
                                                  F.min(in_default).alias("first_default"))
    counts = (accounts.where(F.col("vintage") >= F.lit(month_ends[0].replace(day=1)))
              .groupBy("vintage", "first_default").agg(F.count("*").alias("n")))
    later = F.filter(F.array(*map(F.lit, month_ends)), lambda d: d >= F.col("vintage"))
    curves = counts.withColumn("balance_date", F.explode(later)).groupBy("vintage", "balance_date").agg(
        F.sum("n").alias("accounts"),
        F.coalesce(F.sum(F.when(F.col("first_default") <= F.col("balance_date"), F.col("n"))), F.lit(0)).alias("defaulted"))
    months = 12 * (F.year("balance_date") - F.year("vintage")) + F.month("balance_date") - F.month("vintage")
    return curves.select("vintage", "balance_date", months.cast("int").alias("months_on_book"), "accounts", "defaulted",
                         (F.col("defaulted") / F.col("accounts")).alias("default_rate"))


def loan_opening_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What was known of each borrower at the end of the day on which the loan was opened.

    Segment and income, declared assets and the latest bureau debt; later facts
    play no part.  Every kind of fact is first reduced to one row per person and
    day.
    """
    tables = read_tables(spark, tables_dir, ["loan_balances", "persons", "declared_assets", "bureau_reports"])
    accounts = tables["loan_balances"].groupBy("account_id").agg(
        F.max_by(F.struct("person_id", "opened_on"), "balance_date").alias("a")).select("account_id", "a.*")

    income = F.struct(-F.unix_micros(F.col("updated_at").cast("timestamp")), "segment", F.col("monthly_income").isNull(), "monthly_income")
    versions = tables["persons"].groupBy("person_id", F.to_date("updated_at").alias("opened_on")).agg(
        F.min_by(F.struct("segment", "monthly_income"), income).alias("person"))

    declared = (tables["declared_assets"].dropDuplicates(["asset_id"])
                .groupBy("person_id", F.col("declared_on").alias("opened_on"))
                .agg(F.coalesce(F.sum("asset_value"), F.lit(0)).alias("declared")))
    so_far = Window.partitionBy("person_id").orderBy("opened_on").rowsBetween(Window.unboundedPreceding, 0)
    assets = declared.select("person_id", "opened_on", F.struct(
        F.sum("declared").over(so_far).cast("decimal(28,2)").alias("asset_total")).alias("assets"))

    debts = (tables["bureau_reports"].where(F.col("person_id").isNotNull()).dropDuplicates(["report_id"])
             .groupBy("person_id", F.col("report_date").alias("opened_on")).agg(F.sum("debt_balance").cast("decimal(28,2)").alias("debt"))
             .select("person_id", "opened_on", F.struct(F.col("opened_on").alias("bureau_date"), F.col("debt").alias("bureau_debt")).alias("bureau")))

    profile = accounts
    for facts, value in ((versions, "person"), (assets, "assets"), (debts, "bureau")):
        profile = as_of(profile, facts, "person_id", "opened_on", value)
    return profile.select("account_id", "person_id", "opened_on", "person.segment", "person.monthly_income",
                          "assets.asset_total", "bureau.bureau_date", "bureau.bureau_debt")


# ---------------------------------------------------------------- results stated in SQL (DuckDB)

INSTALLMENT_PAYMENT_ALLOCATION_SQL = """
WITH due AS (
  SELECT account_id, installment_no, due_date, amount_due FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY account_id, installment_no ORDER BY plan_version DESC) AS rn FROM installments)
  WHERE rn = 1 AND due_date <= DATE '2024-03-31'),
paid AS (
  SELECT account_id, greatest(SUM(amount_paid), 0) AS money
  FROM (SELECT DISTINCT payment_id, account_id, amount_paid FROM repayments WHERE paid_on <= DATE '2024-03-31') GROUP BY 1),
run AS (
  SELECT due.*, COALESCE(money, 0) AS money, greatest(amount_due, 0) AS owed,
    SUM(greatest(amount_due, 0)) OVER (PARTITION BY account_id ORDER BY due_date, installment_no) AS upto
  FROM due LEFT JOIN paid USING (account_id)),
cov AS (SELECT *, least(owed, greatest(money - (upto - owed), 0)) AS covered FROM run)
SELECT account_id, installment_no, due_date, amount_due, CAST(covered AS DECIMAL(18,2)) AS amount_covered,
  CAST(amount_due - covered AS DECIMAL(18,2)) AS amount_open,
  CASE WHEN amount_due - covered > 0 THEN DATE '2024-03-31' - due_date ELSE 0 END AS days_overdue
FROM cov
"""

LOAN_VINTAGE_DEFAULT_CURVES_SQL = """
WITH acc AS (
  SELECT account_id, CAST(date_trunc('month', MIN(opened_on)) AS DATE) AS vintage,
    MIN(balance_date) FILTER (WHERE days_past_due > 90) AS first_default
  FROM loan_balances GROUP BY 1),
days AS (SELECT DISTINCT balance_date FROM loan_balances)
SELECT vintage, balance_date, CAST(date_diff('month', vintage, balance_date) AS INT) AS months_on_book,
  COUNT(*) AS accounts, COUNT(*) FILTER (WHERE first_default <= balance_date) AS defaulted,
  COUNT(*) FILTER (WHERE first_default <= balance_date) / CAST(COUNT(*) AS DOUBLE) AS default_rate
FROM acc JOIN days ON balance_date >= vintage
WHERE vintage >= (SELECT date_trunc('month', MIN(balance_date)) FROM loan_balances)
GROUP BY 1, 2, 3
"""

LOAN_OPENING_PROFILE_SQL = """
WITH accounts AS (
  SELECT account_id, max_by(person_id, balance_date) AS person_id, max_by(opened_on, balance_date) AS opened_on
  FROM loan_balances GROUP BY 1),
versions AS (
  SELECT a.account_id, p.segment, p.monthly_income, ROW_NUMBER() OVER (PARTITION BY a.account_id
    ORDER BY p.updated_at DESC, p.segment, p.monthly_income NULLS LAST) AS rn
  FROM accounts a JOIN persons p ON p.person_id = a.person_id AND p.updated_at < a.opened_on + INTERVAL 1 DAY),
assets AS (
  SELECT a.account_id, SUM(coalesce(d.asset_value, 0)) AS asset_total
  FROM accounts a JOIN (SELECT DISTINCT ON (asset_id) * FROM declared_assets) d
    ON d.person_id = a.person_id AND d.declared_on <= a.opened_on GROUP BY 1),
debts AS (
  SELECT a.account_id, b.report_date, SUM(b.debt_balance) AS debt,
    ROW_NUMBER() OVER (PARTITION BY a.account_id ORDER BY b.report_date DESC) AS rn
  FROM accounts a JOIN (SELECT DISTINCT ON (report_id) * FROM bureau_reports) b
    ON b.person_id = a.person_id AND b.report_date <= a.opened_on GROUP BY 1, 2)
SELECT a.account_id, a.person_id, a.opened_on, v.segment, v.monthly_income, s.asset_total, d.report_date, d.debt
FROM accounts a LEFT JOIN versions v ON v.account_id = a.account_id AND v.rn = 1
LEFT JOIN assets s ON s.account_id = a.account_id LEFT JOIN debts d ON d.account_id = a.account_id AND d.rn = 1
"""
