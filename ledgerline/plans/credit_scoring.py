"""Monthly credit-risk scoring and the reports built on it.

The job for one cut-off:

1. check the eight inputs (explicit schemas, required columns) before any work;
2. build the per-account snapshot: the balance fact with person, deposit,
   bureau, instalment, payment and category features attached by left joins
   grouped by key (person, then document, then account), so the fact is
   shuffled once per key;
3. write the snapshot as a table partition of the cut-off, which cuts the
   lineage and lets the two passes below read it instead of recomputing it;
4. fit the scaling statistics (one one-row aggregate) unless stored statistics
   are given, standardise the eight inputs and apply the model;
5. write the scores as the cut-off's partition of the scores table, replacing
   an earlier run of that cut-off.

The only date input is the cut-off; nothing reads the clock.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType, DecimalType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
)

from ledgerline.functions.dates import as_date, month_end, month_ends, month_start
from ledgerline.operators.joins import build_snapshot
from ledgerline.operators.models import (
    CREDIT_MODEL_INPUTS, STANDIN_CREDIT_MODEL, LogisticModel, ModelFile, model_feature_names,
    score_with_model,
)
from ledgerline.operators.ranking import top_k
from ledgerline.operators.scaling import FeatureStats, column_stats, l2_normalize, mean_impute, standardize
from ledgerline.plans import credit_features as cf
from ledgerline.session import new_run_dir
from ledgerline.sources import sinks
from ledgerline.sources.schemas import CREDIT_INPUTS, CREDIT_REQUIRED_KEYS
from ledgerline.sources.tables import read_table, read_tables

DEFAULT_CUTOFF = cf.DEFAULT_CUTOFF

SNAPSHOT_COLUMNS: tuple[str, ...] = (
    "account_id", "person_id", "document_id", "days_past_due", "monthly_income", "asset_total",
    "deposit_sum_ly", "deposit_count_ly", "deposit_sum_lq", "deposit_count_lq",
    "deposit_sum_l60", "deposit_count_l60", "deposit_sum_lm", "deposit_count_lm",
    "debt_sum_l90", "debt_max_l90", "debt_sum_ly", "debt_max_ly",
    "score_avg_lq", "score_max_lq",
    "days_late_sum_lm", "days_late_max_lm", "amount_due_sum_lm",
    "days_late_sum_lq", "days_late_max_lq", "amount_due_sum_lq",
    "days_late_sum_ls", "days_late_max_ls", "amount_due_sum_ls",
    "days_late_sum_ly", "days_late_max_ly", "amount_due_sum_ly",
    "paid_sum_lm", "paid_count_lm", "paid_sum_lq", "paid_count_lq", "paid_sum_ly", "paid_count_ly",
    "category_count_lq", "category_count_ly", "category_count_h",
)

SCORE_COLUMNS: tuple[str, ...] = (
    "account_id", "pure_predictions", "probabilities_zero", "probabilities_one", "days_past_due",
    "score_date",
)

SCORES_SCHEMA = StructType([
    StructField("account_id", LongType()),
    StructField("pure_predictions", IntegerType()),
    StructField("probabilities_zero", DoubleType()),
    StructField("probabilities_one", DoubleType()),
    StructField("days_past_due", IntegerType()),
    StructField("score_date", DateType()),
])

SNAPSHOT_SCHEMA = StructType(
    [StructField("account_id", LongType()), StructField("person_id", LongType()),
     StructField("document_id", StringType()), StructField("days_past_due", IntegerType()),
     StructField("monthly_income", DecimalType(18, 2)), StructField("asset_total", DecimalType(28, 2))]
    + [StructField(f"deposit_{m}_{w}", DecimalType(28, 2) if m == "sum" else LongType())
       for w in ("ly", "lq", "l60", "lm") for m in ("sum", "count")]
    + [StructField(f"debt_{m}_{w}", DecimalType(28, 2) if m == "sum" else DecimalType(18, 2))
       for w in ("l90", "ly") for m in ("sum", "max")]
    + [StructField("score_avg_lq", DoubleType()), StructField("score_max_lq", IntegerType())]
    + [f for w in ("lm", "lq", "ls", "ly") for f in (
        StructField(f"days_late_sum_{w}", LongType()), StructField(f"days_late_max_{w}", IntegerType()),
        StructField(f"amount_due_sum_{w}", DecimalType(28, 2)))]
    + [StructField(f"paid_{m}_{w}", DecimalType(28, 2) if m == "sum" else LongType())
       for w in ("lm", "lq", "ly") for m in ("sum", "count")]
    + [StructField(f"category_count_{w}", LongType()) for w in ("lq", "ly", "h")]
    + [StructField("cutoff", DateType())]
)

STATS_SCHEMA = StructType([
    StructField("feature", StringType()),
    StructField("mean", DoubleType()),
    StructField("std_pop", DoubleType()),
    StructField("min", DoubleType()),
    StructField("max", DoubleType()),
    StructField("rows", LongType()),
    StructField("nulls", LongType()),
    StructField("cutoff", DateType()),
])


# ---------------------------------------------------------------- snapshot

def credit_inputs(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The eight credit inputs, each checked for its columns before any work starts."""
    return read_tables(spark, tables_dir, CREDIT_INPUTS)


def snapshot_from_inputs(tables: Mapping[str, DataFrame], cutoff: dt.date | str) -> DataFrame:
    """Per-account snapshot at ``cutoff``: one row per account of the balance fact.

    Nothing is filled here: a key without a match leaves nulls.  Bureau debt is
    matched on the document exactly as stored.
    """
    cutoff = as_date(cutoff)
    fact = cf.balance_fact(tables["loan_balances"], cutoff).select(
        "account_id", "person_id", "document_id", "days_past_due")
    persons = cf.person_dimension_rows(tables["persons"], tables["declared_assets"]).select(
        "person_id", "monthly_income", "asset_total")
    joined = build_snapshot(fact, [
        (persons, "person_id"),
        (cf.deposit_features(tables["deposit_movements"], cutoff), "person_id"),
        (cf.score_features(tables["bureau_reports"], cutoff), "person_id"),
        (cf.external_debt_features(tables["bureau_reports"], cutoff), "document_id"),
        (cf.installment_features(tables["installments"], cutoff), "account_id"),
        (cf.repayment_features(tables["repayments"], cutoff), "account_id"),
        (cf.category_features(tables["category_moves"], cutoff), "account_id"),
    ])
    return joined.select(*SNAPSHOT_COLUMNS)


def write_snapshot(spark: SparkSession, snapshot: DataFrame, root: str, cutoff: dt.date) -> DataFrame:
    """Write the snapshot as the ``cutoff`` partition of ``root`` and read it back."""
    path = os.path.join(root, "credit_snapshot")
    schema = snapshot.schema
    sinks.replace_partitions(snapshot.withColumn("cutoff", F.lit(cutoff)), path, ["cutoff"], [cutoff])
    full = StructType(schema.fields + [StructField("cutoff", DateType())])
    return sinks.read_partitioned(spark, path, full, cutoff=cutoff).drop("cutoff")


def credit_feature_snapshot(spark: SparkSession, tables_dir: str,
                            cutoff: dt.date | str = DEFAULT_CUTOFF) -> DataFrame:
    """Wide per-account snapshot at ``cutoff``, written as a table for reuse by scoring."""
    cutoff = as_date(cutoff)
    snapshot = snapshot_from_inputs(credit_inputs(spark, tables_dir), cutoff)
    return write_snapshot(spark, snapshot, new_run_dir(spark, "credit_snapshot"), cutoff)


# ---------------------------------------------------------------- scaling and scoring

def model_inputs(snapshot: DataFrame, features=CREDIT_MODEL_INPUTS) -> DataFrame:
    """Account key, unscaled days past due and the model inputs with nulls as 0."""
    return snapshot.select(
        "account_id",
        *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in features],
    )


def fit_stats(snapshot: DataFrame, features=CREDIT_MODEL_INPUTS) -> dict[str, FeatureStats]:
    """Scaling statistics of the model inputs after nulls became 0 (one pass)."""
    return column_stats(snapshot, features, fill_zero=True)


def score_snapshot(snapshot: DataFrame, cutoff: dt.date, model: LogisticModel = STANDIN_CREDIT_MODEL,
                   stats: Mapping[str, FeatureStats] | None = None) -> DataFrame:
    """Scores of every snapshot row; without ``stats`` the batch's own statistics are used."""
    features = model.features
    if stats is None:
        stats = fit_stats(snapshot, features)
    z = standardize(model_inputs(snapshot, features), features, stats)
    return model.score(z).select(
        "account_id", "pure_predictions", "probabilities_zero", "probabilities_one",
        F.col("days_past_due").cast("int").alias("days_past_due"),
        F.lit(cutoff).alias("score_date"),
    )


def stored_snapshot(spark: SparkSession, output_root: str, cutoff: dt.date) -> DataFrame | None:
    """The snapshot of ``cutoff`` written by an earlier run under ``output_root``, if any."""
    path = os.path.join(output_root, "credit_snapshot")
    if cutoff not in sinks.existing_partition_values(spark, path, "cutoff", SNAPSHOT_SCHEMA):
        return None
    return sinks.read_partitioned(spark, path, SNAPSHOT_SCHEMA, cutoff=cutoff).drop("cutoff")


def run_credit_scoring(spark: SparkSession, tables_dir: str, output_root: str,
                       cutoff: dt.date | str = DEFAULT_CUTOFF,
                       model: LogisticModel = STANDIN_CREDIT_MODEL,
                       stats: Mapping[str, FeatureStats] | None = None,
                       reuse_snapshot: bool = False) -> DataFrame:
    """Score every account at ``cutoff`` and write the scores table partition of the cut-off.

    Rerunning a cut-off replaces its partition, so it never doubles rows.
    With ``reuse_snapshot`` a snapshot of the cut-off stored by an earlier run
    is scored instead of being rebuilt.  Returns the written scores of the
    cut-off.
    """
    cutoff = as_date(cutoff)
    tables = credit_inputs(spark, tables_dir)
    snapshot = stored_snapshot(spark, output_root, cutoff) if reuse_snapshot else None
    if snapshot is None:
        snapshot = write_snapshot(spark, snapshot_from_inputs(tables, cutoff), output_root, cutoff)
    scores = score_snapshot(snapshot, cutoff, model, stats)
    path = os.path.join(output_root, "credit_scores")
    sinks.replace_partitions(scores, path, ["score_date"], [cutoff])
    return sinks.read_partitioned(spark, path, SCORES_SCHEMA, score_date=cutoff).select(*SCORE_COLUMNS)


def credit_risk_scoring(spark: SparkSession, tables_dir: str,
                        cutoff: dt.date | str = DEFAULT_CUTOFF) -> DataFrame:
    """Monthly default-risk score per loan account at ``cutoff`` with the stand-in model."""
    return run_credit_scoring(spark, tables_dir, new_run_dir(spark, "credit_scoring"), cutoff)


def standardized_snapshot_features(spark: SparkSession, tables_dir: str,
                                   cutoff: dt.date | str = DEFAULT_CUTOFF) -> DataFrame:
    """Z-scores of the eight model inputs per account, fitted on the cut-off's own batch."""
    snapshot = credit_feature_snapshot(spark, tables_dir, cutoff)
    z = standardize(model_inputs(snapshot), CREDIT_MODEL_INPUTS)
    return z.select("account_id", *[f"z_{f}" for f in CREDIT_MODEL_INPUTS])


def l2_normalized_features(spark: SparkSession, tables_dir: str,
                           cutoff: dt.date | str = DEFAULT_CUTOFF) -> DataFrame:
    """Per account, the standardized model inputs scaled to unit length."""
    z = standardized_snapshot_features(spark, tables_dir, cutoff)
    zcols = [f"z_{f}" for f in CREDIT_MODEL_INPUTS]
    scaled = l2_normalize(z, zcols, prefix="l2_")
    return scaled.select("account_id", *[F.col(f"l2_z_{f}").alias(f"l2_{f}") for f in CREDIT_MODEL_INPUTS])


def stats_frame(snapshot: DataFrame, cutoff: dt.date, features=CREDIT_MODEL_INPUTS) -> DataFrame:
    """One row per model input with mean, population deviation, min, max, rows and nulls.

    Computed by Spark as a one-row aggregate turned into rows with ``stack``.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(features):
        x = F.coalesce(F.col(f).cast("double"), F.lit(0.0))
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}"), F.min(x).alias(f"lo{i}"),
                 F.max(x).alias(f"hi{i}"), F.count_if(F.col(f).isNull()).alias(f"n{i}")]
    one = snapshot.agg(*aggs)
    parts = ", ".join(f"'{f}', m{i}, s{i}, lo{i}, hi{i}, rows, n{i}" for i, f in enumerate(features))
    return one.select(F.expr(f"stack({len(features)}, {parts})").alias(
        "feature", "mean", "std_pop", "min", "max", "rows", "nulls")).withColumn("cutoff", F.lit(cutoff))


def store_feature_stats(spark: SparkSession, tables_dir: str, output_root: str,
                        cutoff: dt.date | str) -> DataFrame:
    """Compute the scaling statistics of ``cutoff`` and store them under its partition."""
    cutoff = as_date(cutoff)
    snapshot = write_snapshot(spark, snapshot_from_inputs(credit_inputs(spark, tables_dir), cutoff),
                              output_root, cutoff)
    path = os.path.join(output_root, "feature_stats")
    sinks.replace_partitions(stats_frame(snapshot, cutoff), path, ["cutoff"])
    return sinks.read_partitioned(spark, path, STATS_SCHEMA, cutoff=cutoff)


def load_feature_stats(spark: SparkSession, output_root: str, cutoff: dt.date | str) -> dict[str, FeatureStats]:
    """Stored statistics of ``cutoff`` (a handful of rows) as a mapping by feature."""
    path = os.path.join(output_root, "feature_stats")
    rows = sinks.read_partitioned(spark, path, STATS_SCHEMA, cutoff=as_date(cutoff)).collect()
    if not rows:
        raise ValueError(f"no stored feature statistics for cut-off {cutoff}")
    return {r.feature: FeatureStats(r.mean, r.std_pop, r.min, r.max, r.rows, r.nulls) for r in rows}


def snapshot_feature_stats(spark: SparkSession, tables_dir: str,
                           cutoff: dt.date | str = DEFAULT_CUTOFF) -> DataFrame:
    """Stored scaling statistics of the model inputs at ``cutoff``."""
    stored = store_feature_stats(spark, tables_dir, new_run_dir(spark, "feature_stats"), cutoff)
    return stored.drop("cutoff")


def credit_scoring_stored_stats(spark: SparkSession, tables_dir: str,
                                cutoff: dt.date | str = DEFAULT_CUTOFF,
                                reference_cutoff: dt.date | str = dt.date(2023, 12, 31)) -> DataFrame:
    """Score ``cutoff`` with statistics stored from ``reference_cutoff``.

    Each score then depends on its own account only, so scoring any subset of
    accounts gives the same rows for them.  Both snapshots come from one pass
    over the facts; the reference statistics are stored, read back and applied.
    """
    cutoff, reference_cutoff = as_date(cutoff), as_date(reference_cutoff)
    root = new_run_dir(spark, "credit_scoring_stored_stats")
    snaps = snapshots_from_inputs(credit_inputs(spark, tables_dir), sorted({cutoff, reference_cutoff}))
    snap_path = os.path.join(root, "credit_snapshot")
    sinks.replace_partitions(snaps, snap_path, ["cutoff"])
    schema = StructType(snaps.schema.fields[1:] + [StructField("cutoff", DateType())])
    stored = spark.read.schema(schema).parquet(snap_path)
    reference = stored.where(F.col("cutoff") == F.lit(reference_cutoff)).drop("cutoff")
    current = stored.where(F.col("cutoff") == F.lit(cutoff)).drop("cutoff")
    stats_path = os.path.join(root, "feature_stats")
    sinks.replace_partitions(stats_frame(reference, reference_cutoff), stats_path, ["cutoff"])
    stats = load_feature_stats(spark, root, reference_cutoff)
    scores_path = os.path.join(root, "credit_scores")
    sinks.replace_partitions(score_snapshot(current, cutoff, stats=stats), scores_path, ["score_date"], [cutoff])
    return sinks.read_partitioned(spark, scores_path, SCORES_SCHEMA, score_date=cutoff).select(*SCORE_COLUMNS)


# ---------------------------------------------------------------- reports on scores

def credit_score_reasons(spark: SparkSession, tables_dir: str, cutoff: dt.date | str = DEFAULT_CUTOFF) -> DataFrame:
    """How much each model input raised (above 0) or lowered an account's default risk at ``cutoff``, in order.

    Contributions are in log odds: with the model's intercept they add up to the
    score.  An input that is the same for all accounts contributes 0.
    """
    model = STANDIN_CREDIT_MODEL
    inputs = model_inputs(credit_feature_snapshot(spark, tables_dir, cutoff), model.features)
    scaled = standardize(inputs, model.features, column_stats(inputs, model.features))
    parts = F.array(*(F.struct((-F.lit(w) * F.col(f"z_{f}")).alias("lowered"), F.lit(i).alias("i"), F.lit(f).alias("feature"),
                               F.col(f).alias("value")) for i, (f, w) in enumerate(zip(model.features, model.weights))))
    # An account's eight inputs are ordered inside its own row.
    return scaled.select("account_id", F.posexplode(F.array_sort(parts)).alias("place", "part")).select(
        "account_id", "part.feature", "part.value", (0.0 - F.col("part.lowered")).alias("contribution"),
        (F.col("place") + 1).cast("int").alias("reason_rank"))


def riskiest_accounts_top_k(spark: SparkSession, tables_dir: str,
                            cutoff: dt.date | str = DEFAULT_CUTOFF, k: int = 100) -> DataFrame:
    """The ``k`` accounts with the highest default probability, ranked; ties to the smaller account."""
    scores = credit_risk_scoring(spark, tables_dir, cutoff)
    ranked = top_k(scores, k, [F.col("probabilities_one").desc(), F.col("account_id").asc()])
    return ranked.select("rank", "account_id", "probabilities_one")


def score_preview(spark: SparkSession, tables_dir: str,
                  cutoff: dt.date | str = DEFAULT_CUTOFF, n: int = 10) -> DataFrame:
    """The first ``n`` score rows of ``cutoff`` by account."""
    scores = credit_risk_scoring(spark, tables_dir, cutoff)
    return scores.orderBy("account_id").limit(n)


def credit_score_summary(spark: SparkSession, tables_dir: str,
                         cutoff: dt.date | str = DEFAULT_CUTOFF) -> DataFrame:
    """Accounts, mean default probability and balance per customer segment and predicted class."""
    cutoff = as_date(cutoff)
    scores = credit_risk_scoring(spark, tables_dir, cutoff)
    fact = cf.balance_fact(read_table(spark, tables_dir, "loan_balances"), cutoff).select(
        "account_id", "person_id", "principal_balance")
    persons = cf.person_dimension_rows(read_table(spark, tables_dir, "persons"),
                                       read_table(spark, tables_dir, "declared_assets")).select(
        "person_id", "segment")
    joined = scores.join(fact, "account_id", "left").join(persons, "person_id", "left")
    return joined.groupBy("segment", "pure_predictions").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.avg("probabilities_one").alias("mean_probability_one"),
        F.sum("principal_balance").alias("balance_total"),
    )


def snapshots_from_inputs(tables: Mapping[str, DataFrame], cutoffs) -> DataFrame:
    """The snapshots of many cut-offs in one plan, with the cut-off as column ``cutoff``.

    Equal to ``snapshot_from_inputs`` per cut-off, but every fact is read once:
    its rows are expanded to the cut-offs whose windows contain them and
    aggregated by (key, cut-off).
    """
    cutoffs = [as_date(c) for c in cutoffs]
    fact = cf.balance_facts(tables["loan_balances"], cutoffs).select(
        "account_id", "cutoff", "person_id", "document_id", "days_past_due")
    persons = cf.person_dimension_rows(tables["persons"], tables["declared_assets"]).select(
        "person_id", "monthly_income", "asset_total")
    joined = build_snapshot(fact, [
        (persons, "person_id"),
        (cf.features_for_cutoffs(tables, "deposits", cutoffs), ["person_id", "cutoff"]),
        (cf.features_for_cutoffs(tables, "scores", cutoffs), ["person_id", "cutoff"]),
        (cf.features_for_cutoffs(tables, "debt", cutoffs), ["document_id", "cutoff"]),
        (cf.features_for_cutoffs(tables, "installments", cutoffs), ["account_id", "cutoff"]),
        (cf.features_for_cutoffs(tables, "repayments", cutoffs), ["account_id", "cutoff"]),
        (cf.features_for_cutoffs(tables, "categories", cutoffs), ["account_id", "cutoff"]),
    ])
    return joined.select("cutoff", *SNAPSHOT_COLUMNS)


def score_snapshots(snapshots: DataFrame, model: LogisticModel = STANDIN_CREDIT_MODEL) -> DataFrame:
    """Scores of snapshots of several cut-offs, each cut-off scaled within its own batch.

    The statistics joined back are one row per cut-off.
    """
    features = model.features
    x = snapshots.select(
        "account_id", "cutoff", F.col("days_past_due").alias("__dpd"),
        *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in features])
    aggs = []
    for i, f in enumerate(features):
        aggs += [F.avg(f).alias(f"__m{i}"), F.stddev_pop(f).alias(f"__s{i}"),
                 F.min(f).alias(f"__lo{i}"), F.max(f).alias(f"__hi{i}")]
    stats = x.groupBy("cutoff").agg(*aggs)
    z = x.join(stats, "cutoff")
    z = z.withColumns({
        f"z_{f}": F.when(F.col(f"__lo{i}") == F.col(f"__hi{i}"), F.lit(0.0)).otherwise(
            (F.col(f) - F.col(f"__m{i}")) / F.col(f"__s{i}"))
        for i, f in enumerate(features)
    })
    return model.score(z).select(
        "account_id", "pure_predictions", "probabilities_zero", "probabilities_one",
        F.coalesce(F.col("__dpd"), F.lit(0)).cast("int").alias("days_past_due"),
        F.col("cutoff").alias("score_date"))


def run_multi_scoring(spark: SparkSession, tables_dir: str, output_root: str, cutoffs) -> DataFrame:
    """Score several cut-offs in one pass, each within its own batch, and write their partitions.

    The snapshots are written as the cut-offs' partitions first, which cuts the
    lineage before the statistics and scoring passes.  Returns the written
    scores of these cut-offs.
    """
    cutoffs = sorted({as_date(c) for c in cutoffs})
    tables = credit_inputs(spark, tables_dir)
    snaps = snapshots_from_inputs(tables, cutoffs)
    snap_path = os.path.join(output_root, "credit_snapshot")
    sinks.replace_partitions(snaps, snap_path, ["cutoff"], cutoffs)
    schema = StructType(snaps.schema.fields[1:] + [StructField("cutoff", DateType())])
    stored = spark.read.schema(schema).parquet(snap_path).where(F.col("cutoff").isin(cutoffs))
    path = os.path.join(output_root, "credit_scores")
    sinks.replace_partitions(score_snapshots(stored), path, ["score_date"], cutoffs)
    return (spark.read.schema(SCORES_SCHEMA).parquet(path).where(F.col("score_date").isin(cutoffs))
            .select(*SCORE_COLUMNS))


def run_score_backfill(spark: SparkSession, tables_dir: str, output_root: str,
                       first: dt.date | str, last: dt.date | str, months_per_job: int = 12,
                       run_id: str | None = None) -> DataFrame:
    """Score every month end from ``first`` to ``last``, each month scaled within its own batch.

    A restart with the same ``run_id`` does only the months that are left.  Up to
    ``months_per_job`` months are scored by one job that reads each fact once;
    each month still gets its own statistics and its own partition.
    """
    path = os.path.join(output_root, "credit_scores")
    progress = sinks.RunProgress(spark, path, run_id)
    todo = progress.left(month_ends(first, last))
    for i in range(0, len(todo), months_per_job):
        run_multi_scoring(spark, tables_dir, output_root, todo[i:i + months_per_job])
        progress.finish(todo[i:i + months_per_job])
    months = month_ends(first, last)
    scores = spark.read.schema(SCORES_SCHEMA).parquet(path)
    return scores.where(F.col("score_date").isin(months)).select(*SCORE_COLUMNS)


def credit_score_backfill(spark: SparkSession, tables_dir: str,
                          first: dt.date | str = dt.date(2023, 7, 31),
                          last: dt.date | str = dt.date(2024, 6, 30)) -> DataFrame:
    """Scores of every month end of a range, each month scaled within its own batch."""
    return run_score_backfill(spark, tables_dir, new_run_dir(spark, "credit_backfill"), first, last)


def score_change_between_cutoffs(spark: SparkSession, tables_dir: str,
                                 before: dt.date | str = dt.date(2024, 2, 29),
                                 after: dt.date | str = dt.date(2024, 3, 31)) -> DataFrame:
    """Per account scored at both cut-offs, how its default probability and class moved."""
    before, after = as_date(before), as_date(after)
    scores = run_multi_scoring(spark, tables_dir, new_run_dir(spark, "score_change"), [before, after])
    b = scores.where(F.col("score_date") == F.lit(before)).select(
        "account_id", F.col("probabilities_one").alias("probability_before"),
        F.col("pure_predictions").alias("class_before"))
    a = scores.where(F.col("score_date") == F.lit(after)).select(
        "account_id", F.col("probabilities_one").alias("probability_after"),
        F.col("pure_predictions").alias("class_after"))
    return b.join(a, "account_id", "inner").select(
        "account_id", "probability_before", "probability_after",
        (F.col("probability_after") - F.col("probability_before")).alias("probability_change"),
        "class_before", "class_after",
    )


# ---------------------------------------------------------------- input checks and imputation

def validation_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, repeated rows and rows lacking a required key or date, per credit input.

    Each table is grouped by all of its columns once (identical rows are
    pre-aggregated on the map side), then reduced to one row.
    """
    parts = []
    for name in CREDIT_INPUTS:
        df = tables[name]
        missing = None
        for c in CREDIT_REQUIRED_KEYS[name]:
            cond = F.col(c).isNull()
            missing = cond if missing is None else (missing | cond)
        grouped = df.groupBy(*df.columns).count()
        parts.append(grouped.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("rows"),
            (F.coalesce(F.sum("count"), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
            F.coalesce(F.sum(F.when(missing, F.col("count")).otherwise(0)), F.lit(0)).cast("long")
            .alias("null_keys"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_input_validation(spark: SparkSession, tables_dir: str, output_root: str,
                         cutoff: dt.date | str = DEFAULT_CUTOFF) -> DataFrame:
    """Check the eight inputs and store the report under the run's cut-off."""
    cutoff = as_date(cutoff)
    tables = credit_inputs(spark, tables_dir)
    path = os.path.join(output_root, "input_validation")
    sinks.replace_partitions(validation_report(tables).withColumn("cutoff", F.lit(cutoff)), path, ["cutoff"], [cutoff])
    schema = StructType([StructField("table_name", StringType()), StructField("rows", LongType()),
                         StructField("repeated_rows", LongType()), StructField("null_keys", LongType()),
                         StructField("cutoff", DateType())])
    return sinks.read_partitioned(spark, path, schema, cutoff=cutoff).drop("cutoff")


def credit_input_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts, repeated rows and rows lacking keys of the eight credit inputs."""
    return run_input_validation(spark, tables_dir, new_run_dir(spark, "input_validation"))


def income_mean_impute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons rows with missing monthly incomes filled by the mean income of the whole table."""
    persons = read_table(spark, tables_dir, "persons").select("person_id", "updated_at", "monthly_income")
    return mean_impute(persons, ["monthly_income"])


# ---------------------------------------------------------------- user-supplied model

def score_with_user_model(spark: SparkSession, tables_dir: str, model_path: str, output_root: str,
                          cutoff: dt.date | str = DEFAULT_CUTOFF) -> DataFrame:
    """Score ``cutoff`` with a stored classifier and the feature list stored with it.

    The model's features are snapshot columns; they are zero-filled and scaled
    on the batch like the stand-in's inputs.  The model is loaded once per
    Python worker and applied to Arrow batches.
    """
    cutoff = as_date(cutoff)
    loader = ModelFile(model_path)
    features = model_feature_names(loader())
    snapshot = write_snapshot(spark, snapshot_from_inputs(credit_inputs(spark, tables_dir), cutoff),
                              output_root, cutoff)
    z = standardize(model_inputs(snapshot, features), features, prefix="")
    scored = score_with_model(z, "account_id", features, loader)
    days = snapshot.select("account_id", F.col("days_past_due").cast("int").alias("dpd"))
    out = scored.join(days, "account_id").select(
        "account_id", "pure_predictions", "probabilities_zero", "probabilities_one",
        F.coalesce("dpd", F.lit(0)).cast("int").alias("days_past_due"),
        F.lit(cutoff).alias("score_date"))
    path = os.path.join(output_root, "credit_scores_user_model")
    sinks.replace_partitions(out, path, ["score_date"], [cutoff])
    return sinks.read_partitioned(spark, path, SCORES_SCHEMA, score_date=cutoff).select(*SCORE_COLUMNS)


# ---------------------------------------------------------------- results stated in SQL (DuckDB)
# The snapshot and the stand-in scores of one cut-off, stated in SQL with
# DuckDB's own calendar arithmetic; tests compare the jobs with these.  ``{cutoff}`` is an ISO date.

_WINDOWS_SQL = """
w AS (
  SELECT DATE '{cutoff}' AS c,
         CAST(date_trunc('month', DATE '{cutoff}') AS DATE) AS lm,
         CAST(date_trunc('month', DATE '{cutoff}') - INTERVAL 1 MONTH AS DATE) AS l60,
         CAST(date_trunc('month', DATE '{cutoff}') - INTERVAL 2 MONTH AS DATE) AS lq,
         CAST(date_trunc('month', DATE '{cutoff}') - INTERVAL 5 MONTH AS DATE) AS ls,
         CAST(date_trunc('month', DATE '{cutoff}') - INTERVAL 11 MONTH AS DATE) AS ly,
         CAST(date_trunc('month', DATE '{cutoff}') - INTERVAL 35 MONTH AS DATE) AS h)
"""

_SNAPSHOT_CTES = "WITH" + _WINDOWS_SQL + """,
fact AS (
  SELECT DISTINCT account_id, person_id, document_id, days_past_due
  FROM loan_balances, w WHERE balance_date = w.c),
pd AS (
  SELECT person_id, monthly_income FROM (
    SELECT person_id, monthly_income, ROW_NUMBER() OVER (
      PARTITION BY person_id ORDER BY updated_at DESC, document_id NULLS LAST, city NULLS LAST,
               document_type NULLS LAST, segment NULLS LAST, monthly_income NULLS LAST) AS rn
    FROM persons WHERE person_id IS NOT NULL) WHERE rn = 1),
assets AS (
  SELECT person_id, COALESCE(SUM(asset_value), 0) AS asset_total FROM declared_assets
  WHERE person_id IN (SELECT person_id FROM persons) GROUP BY person_id),
dep AS (
  SELECT person_id,
    CASE WHEN COUNT(*) > 0 THEN COALESCE(SUM(amount), 0) END AS deposit_sum_ly,
    COUNT(amount) AS deposit_count_ly,
    CASE WHEN COUNT(*) FILTER (WHERE event_date >= w.lq) > 0
         THEN COALESCE(SUM(amount) FILTER (WHERE event_date >= w.lq), 0) END AS deposit_sum_lq,
    CASE WHEN COUNT(*) FILTER (WHERE event_date >= w.lq) > 0
         THEN COUNT(amount) FILTER (WHERE event_date >= w.lq) END AS deposit_count_lq,
    CASE WHEN COUNT(*) FILTER (WHERE event_date >= w.l60) > 0
         THEN COALESCE(SUM(amount) FILTER (WHERE event_date >= w.l60), 0) END AS deposit_sum_l60,
    CASE WHEN COUNT(*) FILTER (WHERE event_date >= w.l60) > 0
         THEN COUNT(amount) FILTER (WHERE event_date >= w.l60) END AS deposit_count_l60,
    CASE WHEN COUNT(*) FILTER (WHERE event_date >= w.lm) > 0
         THEN COALESCE(SUM(amount) FILTER (WHERE event_date >= w.lm), 0) END AS deposit_sum_lm,
    CASE WHEN COUNT(*) FILTER (WHERE event_date >= w.lm) > 0
         THEN COUNT(amount) FILTER (WHERE event_date >= w.lm) END AS deposit_count_lm
  FROM deposit_movements, w
  WHERE person_id IS NOT NULL AND event_date BETWEEN w.ly AND w.c GROUP BY person_id),
debt AS (
  SELECT document_id,
    CASE WHEN COUNT(*) FILTER (WHERE report_date >= w.lq) > 0
         THEN COALESCE(SUM(debt_balance) FILTER (WHERE report_date >= w.lq), 0) END AS debt_sum_l90,
    MAX(debt_balance) FILTER (WHERE report_date >= w.lq) AS debt_max_l90,
    COALESCE(SUM(debt_balance), 0) AS debt_sum_ly, MAX(debt_balance) AS debt_max_ly
  FROM bureau_reports, w
  WHERE document_id IS NOT NULL AND report_date BETWEEN w.ly AND w.c GROUP BY document_id),
score AS (
  SELECT person_id, AVG(risk_score) AS score_avg_lq, MAX(risk_score) AS score_max_lq
  FROM bureau_reports, w
  WHERE person_id IS NOT NULL AND report_date BETWEEN w.lq AND w.c GROUP BY person_id),
inst AS (
  SELECT account_id,
    CASE WHEN COUNT(*) FILTER (WHERE due_date >= w.lm) > 0
         THEN COALESCE(SUM(days_late) FILTER (WHERE due_date >= w.lm), 0) END AS days_late_sum_lm,
    MAX(days_late) FILTER (WHERE due_date >= w.lm) AS days_late_max_lm,
    CASE WHEN COUNT(*) FILTER (WHERE due_date >= w.lm) > 0
         THEN COALESCE(SUM(amount_due) FILTER (WHERE due_date >= w.lm), 0) END AS amount_due_sum_lm,
    CASE WHEN COUNT(*) FILTER (WHERE due_date >= w.lq) > 0
         THEN COALESCE(SUM(days_late) FILTER (WHERE due_date >= w.lq), 0) END AS days_late_sum_lq,
    MAX(days_late) FILTER (WHERE due_date >= w.lq) AS days_late_max_lq,
    CASE WHEN COUNT(*) FILTER (WHERE due_date >= w.lq) > 0
         THEN COALESCE(SUM(amount_due) FILTER (WHERE due_date >= w.lq), 0) END AS amount_due_sum_lq,
    CASE WHEN COUNT(*) FILTER (WHERE due_date >= w.ls) > 0
         THEN COALESCE(SUM(days_late) FILTER (WHERE due_date >= w.ls), 0) END AS days_late_sum_ls,
    MAX(days_late) FILTER (WHERE due_date >= w.ls) AS days_late_max_ls,
    CASE WHEN COUNT(*) FILTER (WHERE due_date >= w.ls) > 0
         THEN COALESCE(SUM(amount_due) FILTER (WHERE due_date >= w.ls), 0) END AS amount_due_sum_ls,
    COALESCE(SUM(days_late), 0) AS days_late_sum_ly, MAX(days_late) AS days_late_max_ly,
    COALESCE(SUM(amount_due), 0) AS amount_due_sum_ly
  FROM installments, w
  WHERE account_id IS NOT NULL AND due_date BETWEEN w.ly AND w.c GROUP BY account_id),
paid AS (
  SELECT account_id,
    CASE WHEN COUNT(*) FILTER (WHERE paid_on >= w.lm) > 0
         THEN COALESCE(SUM(amount_paid) FILTER (WHERE paid_on >= w.lm), 0) END AS paid_sum_lm,
    CASE WHEN COUNT(*) FILTER (WHERE paid_on >= w.lm) > 0
         THEN COUNT(amount_paid) FILTER (WHERE paid_on >= w.lm) END AS paid_count_lm,
    CASE WHEN COUNT(*) FILTER (WHERE paid_on >= w.lq) > 0
         THEN COALESCE(SUM(amount_paid) FILTER (WHERE paid_on >= w.lq), 0) END AS paid_sum_lq,
    CASE WHEN COUNT(*) FILTER (WHERE paid_on >= w.lq) > 0
         THEN COUNT(amount_paid) FILTER (WHERE paid_on >= w.lq) END AS paid_count_lq,
    COALESCE(SUM(amount_paid), 0) AS paid_sum_ly, COUNT(amount_paid) AS paid_count_ly
  FROM repayments, w
  WHERE account_id IS NOT NULL AND paid_on BETWEEN w.ly AND w.c GROUP BY account_id),
cat AS (
  SELECT account_id,
    CASE WHEN COUNT(*) FILTER (WHERE change_date >= w.lq) > 0
         THEN COUNT(new_category) FILTER (WHERE change_date >= w.lq) END AS category_count_lq,
    CASE WHEN COUNT(*) FILTER (WHERE change_date >= w.ly) > 0
         THEN COUNT(new_category) FILTER (WHERE change_date >= w.ly) END AS category_count_ly,
    COUNT(new_category) AS category_count_h
  FROM category_moves, w
  WHERE account_id IS NOT NULL AND change_date BETWEEN w.h AND w.c GROUP BY account_id),
snap AS (
  SELECT f.account_id, f.person_id, f.document_id, f.days_past_due, pd.monthly_income,
    a.asset_total,
    dep.deposit_sum_ly, dep.deposit_count_ly, dep.deposit_sum_lq, dep.deposit_count_lq,
    dep.deposit_sum_l60, dep.deposit_count_l60, dep.deposit_sum_lm, dep.deposit_count_lm,
    debt.debt_sum_l90, debt.debt_max_l90, debt.debt_sum_ly, debt.debt_max_ly,
    score.score_avg_lq, score.score_max_lq,
    inst.days_late_sum_lm, inst.days_late_max_lm, inst.amount_due_sum_lm,
    inst.days_late_sum_lq, inst.days_late_max_lq, inst.amount_due_sum_lq,
    inst.days_late_sum_ls, inst.days_late_max_ls, inst.amount_due_sum_ls,
    inst.days_late_sum_ly, inst.days_late_max_ly, inst.amount_due_sum_ly,
    paid.paid_sum_lm, paid.paid_count_lm, paid.paid_sum_lq, paid.paid_count_lq,
    paid.paid_sum_ly, paid.paid_count_ly,
    cat.category_count_lq, cat.category_count_ly, cat.category_count_h
  FROM fact f
  LEFT JOIN pd ON pd.person_id = f.person_id
  LEFT JOIN assets a ON a.person_id = f.person_id
  LEFT JOIN dep ON dep.person_id = f.person_id
  LEFT JOIN score ON score.person_id = f.person_id
  LEFT JOIN debt ON debt.document_id = f.document_id
  LEFT JOIN inst ON inst.account_id = f.account_id
  LEFT JOIN paid ON paid.account_id = f.account_id
  LEFT JOIN cat ON cat.account_id = f.account_id)
"""

CREDIT_SNAPSHOT_SQL_TEMPLATE = _SNAPSHOT_CTES + "SELECT * FROM snap"

_X_SQL = """
x AS (
  SELECT account_id, days_past_due AS dpd_raw,
    CAST(COALESCE(days_past_due, 0) AS DOUBLE) AS x1, CAST(COALESCE(asset_total, 0) AS DOUBLE) AS x2,
    CAST(COALESCE(deposit_sum_ly, 0) AS DOUBLE) AS x3, CAST(COALESCE(debt_sum_l90, 0) AS DOUBLE) AS x4,
    CAST(COALESCE(score_avg_lq, 0) AS DOUBLE) AS x5, CAST(COALESCE(days_late_sum_lq, 0) AS DOUBLE) AS x6,
    CAST(COALESCE(paid_sum_lq, 0) AS DOUBLE) AS x7, CAST(COALESCE(category_count_ly, 0) AS DOUBLE) AS x8
  FROM snap)
"""

_STATS_SQL = """
st AS (
  SELECT AVG(x1) AS m1, STDDEV_POP(x1) AS s1, MIN(x1) AS lo1, MAX(x1) AS hi1,
         AVG(x2) AS m2, STDDEV_POP(x2) AS s2, MIN(x2) AS lo2, MAX(x2) AS hi2,
         AVG(x3) AS m3, STDDEV_POP(x3) AS s3, MIN(x3) AS lo3, MAX(x3) AS hi3,
         AVG(x4) AS m4, STDDEV_POP(x4) AS s4, MIN(x4) AS lo4, MAX(x4) AS hi4,
         AVG(x5) AS m5, STDDEV_POP(x5) AS s5, MIN(x5) AS lo5, MAX(x5) AS hi5,
         AVG(x6) AS m6, STDDEV_POP(x6) AS s6, MIN(x6) AS lo6, MAX(x6) AS hi6,
         AVG(x7) AS m7, STDDEV_POP(x7) AS s7, MIN(x7) AS lo7, MAX(x7) AS hi7,
         AVG(x8) AS m8, STDDEV_POP(x8) AS s8, MIN(x8) AS lo8, MAX(x8) AS hi8
  FROM x)
"""

_Z_SQL = """
z AS (
  SELECT x.account_id, x.dpd_raw,
    CASE WHEN lo1 = hi1 THEN 0 ELSE (x1 - m1) / s1 END AS z1,
    CASE WHEN lo2 = hi2 THEN 0 ELSE (x2 - m2) / s2 END AS z2,
    CASE WHEN lo3 = hi3 THEN 0 ELSE (x3 - m3) / s3 END AS z3,
    CASE WHEN lo4 = hi4 THEN 0 ELSE (x4 - m4) / s4 END AS z4,
    CASE WHEN lo5 = hi5 THEN 0 ELSE (x5 - m5) / s5 END AS z5,
    CASE WHEN lo6 = hi6 THEN 0 ELSE (x6 - m6) / s6 END AS z6,
    CASE WHEN lo7 = hi7 THEN 0 ELSE (x7 - m7) / s7 END AS z7,
    CASE WHEN lo8 = hi8 THEN 0 ELSE (x8 - m8) / s8 END AS z8
  FROM x, st)
"""

_P_SQL = """
p AS (
  SELECT account_id, dpd_raw,
    1 / (1 + exp(-(-1.5 + 0.9 * z1 - 0.2 * z2 - 0.3 * z3 + 0.4 * z4 - 0.6 * z5
                   + 1.1 * z6 - 0.4 * z7 + 0.5 * z8))) AS p1
  FROM z),
scores AS (
  SELECT account_id, CAST(p1 > 0.5 AS INTEGER) AS pure_predictions, 1 - p1 AS probabilities_zero,
         p1 AS probabilities_one, CAST(COALESCE(dpd_raw, 0) AS INTEGER) AS days_past_due,
         DATE '{cutoff}' AS score_date
  FROM p)
"""

CREDIT_SCORES_SQL_TEMPLATE = (_SNAPSHOT_CTES + "," + _X_SQL + "," + _STATS_SQL + "," + _Z_SQL + ","
                              + _P_SQL + "SELECT * FROM scores")

CREDIT_FEATURE_SNAPSHOT_SQL = CREDIT_SNAPSHOT_SQL_TEMPLATE.format(cutoff="2024-03-31")

CREDIT_RISK_SCORING_SQL = CREDIT_SCORES_SQL_TEMPLATE.format(cutoff="2024-03-31")

STANDARDIZED_SNAPSHOT_FEATURES_SQL = (
    _SNAPSHOT_CTES + "," + _X_SQL + "," + _STATS_SQL + "," + _Z_SQL
    + "SELECT account_id, z1 AS z_days_past_due, z2 AS z_asset_total, z3 AS z_deposit_sum_ly, "
      "z4 AS z_debt_sum_l90, z5 AS z_score_avg_lq, z6 AS z_days_late_sum_lq, z7 AS z_paid_sum_lq, "
      "z8 AS z_category_count_ly FROM z"
).format(cutoff="2024-03-31")

L2_NORMALIZED_FEATURES_SQL = (
    _SNAPSHOT_CTES + "," + _X_SQL + "," + _STATS_SQL + "," + _Z_SQL
    + """, n AS (SELECT *, sqrt(z1*z1 + z2*z2 + z3*z3 + z4*z4 + z5*z5 + z6*z6 + z7*z7 + z8*z8) AS norm FROM z)
SELECT account_id,
  CASE WHEN norm = 0 THEN 0 ELSE z1 / norm END AS l2_days_past_due,
  CASE WHEN norm = 0 THEN 0 ELSE z2 / norm END AS l2_asset_total,
  CASE WHEN norm = 0 THEN 0 ELSE z3 / norm END AS l2_deposit_sum_ly,
  CASE WHEN norm = 0 THEN 0 ELSE z4 / norm END AS l2_debt_sum_l90,
  CASE WHEN norm = 0 THEN 0 ELSE z5 / norm END AS l2_score_avg_lq,
  CASE WHEN norm = 0 THEN 0 ELSE z6 / norm END AS l2_days_late_sum_lq,
  CASE WHEN norm = 0 THEN 0 ELSE z7 / norm END AS l2_paid_sum_lq,
  CASE WHEN norm = 0 THEN 0 ELSE z8 / norm END AS l2_category_count_ly
FROM n"""
).format(cutoff="2024-03-31")

SNAPSHOT_FEATURE_STATS_SQL = (
    _SNAPSHOT_CTES + "," + _X_SQL + """
SELECT 'days_past_due' AS feature, AVG(x1) AS mean, STDDEV_POP(x1) AS std_pop, MIN(x1) AS min, MAX(x1) AS max,
       COUNT(*) AS rows, COUNT(*) FILTER (WHERE dpd_raw IS NULL) AS nulls FROM x
UNION ALL SELECT 'asset_total', AVG(x2), STDDEV_POP(x2), MIN(x2), MAX(x2), COUNT(*),
       (SELECT COUNT(*) FILTER (WHERE asset_total IS NULL) FROM snap) FROM x
UNION ALL SELECT 'deposit_sum_ly', AVG(x3), STDDEV_POP(x3), MIN(x3), MAX(x3), COUNT(*),
       (SELECT COUNT(*) FILTER (WHERE deposit_sum_ly IS NULL) FROM snap) FROM x
UNION ALL SELECT 'debt_sum_l90', AVG(x4), STDDEV_POP(x4), MIN(x4), MAX(x4), COUNT(*),
       (SELECT COUNT(*) FILTER (WHERE debt_sum_l90 IS NULL) FROM snap) FROM x
UNION ALL SELECT 'score_avg_lq', AVG(x5), STDDEV_POP(x5), MIN(x5), MAX(x5), COUNT(*),
       (SELECT COUNT(*) FILTER (WHERE score_avg_lq IS NULL) FROM snap) FROM x
UNION ALL SELECT 'days_late_sum_lq', AVG(x6), STDDEV_POP(x6), MIN(x6), MAX(x6), COUNT(*),
       (SELECT COUNT(*) FILTER (WHERE days_late_sum_lq IS NULL) FROM snap) FROM x
UNION ALL SELECT 'paid_sum_lq', AVG(x7), STDDEV_POP(x7), MIN(x7), MAX(x7), COUNT(*),
       (SELECT COUNT(*) FILTER (WHERE paid_sum_lq IS NULL) FROM snap) FROM x
UNION ALL SELECT 'category_count_ly', AVG(x8), STDDEV_POP(x8), MIN(x8), MAX(x8), COUNT(*),
       (SELECT COUNT(*) FILTER (WHERE category_count_ly IS NULL) FROM snap) FROM x
"""
).format(cutoff="2024-03-31")

RISKIEST_ACCOUNTS_TOP_K_SQL = (
    "SELECT CAST(ROW_NUMBER() OVER (ORDER BY probabilities_one DESC, account_id) AS INTEGER) AS rank, "
    "account_id, probabilities_one FROM (" + CREDIT_RISK_SCORING_SQL + ") "
    "QUALIFY rank <= 100"
)

SCORE_PREVIEW_SQL = "SELECT * FROM (" + CREDIT_RISK_SCORING_SQL + ") ORDER BY account_id LIMIT 10"

CREDIT_SCORE_SUMMARY_SQL = (
    "WITH s AS (" + CREDIT_RISK_SCORING_SQL + "), "
    "b AS (SELECT DISTINCT account_id, person_id, principal_balance FROM loan_balances "
    "      WHERE balance_date = DATE '2024-03-31'), "
    "seg AS (SELECT person_id, segment FROM (SELECT person_id, segment, ROW_NUMBER() OVER ("
    "  PARTITION BY person_id ORDER BY updated_at DESC, document_id NULLS LAST, city NULLS LAST,"
    "  document_type NULLS LAST, segment NULLS LAST, monthly_income NULLS LAST) AS rn FROM persons WHERE person_id IS NOT NULL) WHERE rn = 1) "
    "SELECT seg.segment, s.pure_predictions, COUNT(*) AS accounts, AVG(s.probabilities_one) AS mean_probability_one, "
    "SUM(b.principal_balance) AS balance_total "
    "FROM s LEFT JOIN b USING (account_id) LEFT JOIN seg ON seg.person_id = b.person_id "
    "GROUP BY seg.segment, s.pure_predictions"
)

SCORE_CHANGE_BETWEEN_CUTOFFS_SQL = (
    "WITH a AS (" + CREDIT_SCORES_SQL_TEMPLATE.format(cutoff="2024-02-29") + "), "
    "b AS (" + CREDIT_SCORES_SQL_TEMPLATE.format(cutoff="2024-03-31") + ") "
    "SELECT a.account_id, a.probabilities_one AS probability_before, b.probabilities_one AS probability_after, "
    "b.probabilities_one - a.probabilities_one AS probability_change, a.pure_predictions AS class_before, "
    "b.pure_predictions AS class_after FROM a JOIN b USING (account_id)"
)

CREDIT_SCORE_BACKFILL_SQL = " UNION ALL ".join(
    "SELECT * FROM (" + CREDIT_SCORES_SQL_TEMPLATE.format(cutoff=str(m)) + ")"
    for m in month_ends(dt.date(2023, 7, 31), dt.date(2024, 6, 30))
)

CREDIT_INPUT_VALIDATION_SQL = """
SELECT 'persons' AS table_name, COUNT(*) AS rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM persons)) AS repeated_rows,
       COUNT(*) FILTER (WHERE person_id IS NULL) AS null_keys FROM persons
UNION ALL SELECT 'declared_assets', COUNT(*),
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM declared_assets)),
       COUNT(*) FILTER (WHERE person_id IS NULL) FROM declared_assets
UNION ALL SELECT 'loan_balances', COUNT(*),
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM loan_balances)),
       COUNT(*) FILTER (WHERE account_id IS NULL OR person_id IS NULL OR balance_date IS NULL) FROM loan_balances
UNION ALL SELECT 'deposit_movements', COUNT(*),
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM deposit_movements)),
       COUNT(*) FILTER (WHERE person_id IS NULL OR event_date IS NULL) FROM deposit_movements
UNION ALL SELECT 'bureau_reports', COUNT(*),
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM bureau_reports)),
       COUNT(*) FILTER (WHERE document_id IS NULL OR report_date IS NULL) FROM bureau_reports
UNION ALL SELECT 'installments', COUNT(*),
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM installments)),
       COUNT(*) FILTER (WHERE account_id IS NULL OR due_date IS NULL) FROM installments
UNION ALL SELECT 'repayments', COUNT(*),
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM repayments)),
       COUNT(*) FILTER (WHERE account_id IS NULL OR paid_on IS NULL) FROM repayments
UNION ALL SELECT 'category_moves', COUNT(*),
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM category_moves)),
       COUNT(*) FILTER (WHERE account_id IS NULL OR change_date IS NULL) FROM category_moves
"""

INCOME_MEAN_IMPUTE_SQL = """
SELECT person_id, updated_at,
       COALESCE(CAST(monthly_income AS DOUBLE), (SELECT AVG(CAST(monthly_income AS DOUBLE)) FROM persons))
         AS monthly_income
FROM persons
"""


# ---------------------------------------------------------------- back-testing

def credit_score_backtest(spark: SparkSession, tables_dir: str,
                          cutoff: dt.date | str = dt.date(2023, 12, 31), horizon_months: int = 6,
                          default_days: int = 90) -> DataFrame:
    """How the scores of a cut-off held up: observed defaults per predicted class.

    An account defaults when any of its month-end snapshots in the
    ``horizon_months`` after the cut-off shows more than ``default_days`` days
    past due.  Per predicted class: accounts scored, accounts observed in the
    horizon, defaults, the default rate among observed accounts and the mean
    predicted probability.  The outcome is one aggregate per account of the
    later snapshots, joined to the scores on the account key.
    """
    cutoff = as_date(cutoff)
    horizon_end = month_end(month_start(cutoff, -horizon_months))
    scores = credit_risk_scoring(spark, tables_dir, cutoff)
    later = read_table(spark, tables_dir, "loan_balances").where(
        (F.col("balance_date") > F.lit(cutoff)) & (F.col("balance_date") <= F.lit(horizon_end)))
    outcome = later.groupBy("account_id").agg(
        F.max(F.coalesce(F.col("days_past_due"), F.lit(0))).alias("worst_days_past_due"))
    joined = scores.join(outcome, "account_id", "left")
    observed = F.col("worst_days_past_due").isNotNull()
    defaulted = F.col("worst_days_past_due") > F.lit(default_days)
    out = joined.groupBy("pure_predictions").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(observed).alias("observed"),
        F.count_if(defaulted).alias("defaults"),
        F.avg("probabilities_one").alias("mean_probability_one"),
    )
    return out.withColumn(
        "default_rate",
        F.when(F.col("observed") > 0, F.col("defaults") / F.col("observed")).cast("double"),
    ).select("pure_predictions", "accounts", "observed", "defaults", "default_rate", "mean_probability_one")


CREDIT_SCORE_BACKTEST_SQL = (
    "WITH s AS (" + CREDIT_SCORES_SQL_TEMPLATE.format(cutoff="2023-12-31") + "), "
    "o AS (SELECT account_id, MAX(COALESCE(days_past_due, 0)) AS worst FROM loan_balances "
    "      WHERE balance_date > DATE '2023-12-31' AND balance_date <= DATE '2024-06-30' GROUP BY account_id) "
    "SELECT s.pure_predictions, COUNT(*) AS accounts, COUNT(o.worst) AS observed, "
    "COUNT(*) FILTER (WHERE o.worst > 90) AS defaults, "
    "CASE WHEN COUNT(o.worst) > 0 THEN (COUNT(*) FILTER (WHERE o.worst > 90)) / COUNT(o.worst) END AS default_rate, "
    "AVG(s.probabilities_one) AS mean_probability_one "
    "FROM s LEFT JOIN o USING (account_id) GROUP BY s.pure_predictions"
)


def _suffixed(sql: str, suffix: str) -> str:
    """The snapshot statement with every CTE name suffixed, so two cut-offs fit in one statement."""
    import re

    for name in ("w", "fact", "pd", "assets", "dep", "debt", "score", "inst", "paid", "cat", "snap", "x", "st"):
        sql = re.sub(rf"\b{name}\b", name + suffix, sql)
    return sql


CREDIT_SCORING_STORED_STATS_SQL = (
    _suffixed((_SNAPSHOT_CTES + "," + _X_SQL + "," + _STATS_SQL).format(cutoff="2023-12-31"), "_ref")
    + "," + (_SNAPSHOT_CTES + "," + _X_SQL).format(cutoff="2024-03-31")[len("WITH"):]
    + "," + _Z_SQL.replace("FROM x, st)", "FROM x, st_ref)")
    + "," + _P_SQL.format(cutoff="2024-03-31") + "SELECT * FROM scores"
)
