"""Weekly watch on what customers write about, by the named classes of the comment model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.text_models import N_CLASSES
from ledgerline.plans.comments import classify_standin, responses
from ledgerline.sources.tables import read_table

CLASS_NAMES_FILE = "labels_classes.json"
CLASS_NAMES_SCHEMA = f"array<struct<`{N_CLASSES}cl`: struct<id2label: map<string, string>>>>"


def class_names(model_files: DataFrame) -> DataFrame:
    """(``pred``, ``topic``): names of the classes in the latest model release; no rows if it has none."""
    newest = model_files.agg(F.max(F.struct("released_on", "model_version"))["model_version"].alias("model_version"))
    named = (model_files.where(F.col("path") == CLASS_NAMES_FILE).join(newest, "model_version")
             .select(F.explode(F.from_json(F.col("content").cast("string"), CLASS_NAMES_SCHEMA)).alias("models"))
             .select(F.explode(F.col(f"models.`{N_CLASSES}cl`.id2label")).alias("id", "topic")))
    return named.groupBy(F.col("id").try_cast("int").alias("pred")).agg(F.min("topic").alias("topic"))


def weekly_topics(classified: DataFrame, names: DataFrame) -> DataFrame:
    """One row per week with comments and class, from (``week_start``, ``pred``, ``note``) of each comment.

    Comments are counted per week and class before anything else, so the rest
    works on a few rows per week.
    """
    note = F.when(F.col("note").between(0, 10), F.col("note"))
    counts = classified.groupBy("week_start", "pred").agg(
        F.count(F.lit(1)).alias("comments"), F.avg(note).alias("mean_note"))
    weeks = counts.groupBy("week_start").agg(
        F.sum("comments").alias("all_comments"),
        F.map_from_entries(F.collect_list(F.struct("pred", F.struct("comments", "mean_note")))).alias("by_class"))
    found = F.try_element_at("by_class", F.col("pred"))
    per_class = weeks.withColumn("pred", F.explode(F.sequence(F.lit(0), F.lit(N_CLASSES - 1)))).select(
        "week_start", "pred", "all_comments", F.coalesce(found["comments"], F.lit(0)).alias("comments"),
        found["mean_note"].alias("mean_note"))
    four_weeks_before = (Window.partitionBy("pred").orderBy(F.unix_date("week_start")).rangeBetween(-28, -1))
    return per_class.withColumn(
        "share_before", F.sum("comments").over(four_weeks_before) / F.sum("all_comments").over(four_weeks_before)
    ).join(F.broadcast(names), "pred", "left").select(
        "week_start", "pred", "topic", "comments", (F.col("comments") / F.col("all_comments")).alias("share"),
        "mean_note", "share_before")


def comment_topic_weekly_watch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week and named class: comments, their share and mean rating, and the share in the four weeks before."""
    rows = responses(spark, tables_dir).where(F.col("comment").isNotNull())
    week = F.trunc(F.to_date("response_ts"), "week").alias("week_start")
    classified = (classify_standin(rows.select("response_id", "comment", "response_ts", "note"), "comment")
                  .select("response_id", week, "pred", "note").dropDuplicates(["response_id"]))
    return weekly_topics(classified, class_names(read_table(spark, tables_dir, "comment_model_files")))
