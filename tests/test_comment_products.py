"""Publication of scored comments, the weekly topic watch and the trained comment classifier."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.plans import comment_models, comment_topics
from ledgerline.plans import comments as cm
from ledgerline.sources.jdbc import SparkConnection
from ledgerline.sources.tables import read_table

DRIVER = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def contents(df, *without):
    return sorted(map(repr, df.drop(*without).collect()))


def test_publishing_twice_equals_once_and_failures_change_nothing(spark, any_dir):
    url = f"jdbc:derby:memory:comments{uuid.uuid4().hex[:8]};create=true"
    day = {"url": url, "table": "SCORED", "properties": DRIVER}
    other = contents(cm.comment_scores_publish(spark, any_dir, "2024-01-04", **day))
    first = contents(cm.comment_scores_publish(spark, any_dir, **day))
    again = cm.comment_scores_publish(spark, any_dir, **day)
    assert contents(again) == first == contents(cm.comment_scores_publish(spark, any_dir))
    scored = cm.comment_scoring(spark, any_dir)
    assert contents(again, "output", "run_date") == contents(scored, "output")
    logits = {r.RESPONSEID: r.output for r in scored.collect()}
    assert all((r.output and json.loads(r.output)) == logits[r.RESPONSEID] for r in again.collect())

    # The table refuses these rows only after the day's old rows were deleted.
    connection = SparkConnection(spark, url)
    connection.execute('ALTER TABLE SCORED ADD CHECK ("pred" < 50)')
    connection.commit()
    connection.close()
    with pytest.raises(Exception, match="check constraint"):
        cm.publish_to_database(scored.withColumn("pred", F.lit(99)), "2024-01-03", **day)
    table = spark.read.format("jdbc").options(url=url, dbtable="SCORED", preferTimestampNTZ="true", **DRIVER).load()
    assert contents(table) == sorted(first + other)


def test_comments_come_back_unchanged(spark):
    # Made-up comments: line breaks, accents, emoji, quotes and great length.
    texts = ["a\r\nb\n", "áéíóú ñ 😀", "it's \"quoted\"", "", None, "long " * 8000]
    rows = spark.createDataFrame(
        [(i, t, dt.datetime(2024, 1, 2), 5, "web", None, None, "v", "0", "m") for i, t in enumerate(texts)],
        StructType(cm.SCORED_SCHEMA.fields[:-1]))
    url = f"jdbc:derby:memory:comments{uuid.uuid4().hex[:8]};create=true"
    found = cm.publish_to_database(rows, "2024-01-03", url, "SCORED", DRIVER)
    assert [r.COMENT for r in found.orderBy("RESPONSEID").collect()] == texts


def test_weekly_watch_against_plain_python(spark, any_dir):
    classes = {r.response_id: r.pred for r in cm.comment_classification(spark, any_dir).collect()}
    per_week, totals = defaultdict(list), defaultdict(int)
    for r in cm.responses(spark, any_dir).where("comment IS NOT NULL").dropDuplicates(["response_id"]).collect():
        week = r.response_ts.date() - dt.timedelta(days=r.response_ts.weekday())
        per_week[week, classes[r.response_id]].append(r.note)
        totals[week] += 1
    files = read_table(spark, any_dir, "comment_model_files").where("path = 'labels_classes.json'")
    names = json.loads(files.first().content)[0]["11cl"]["id2label"]
    got = comment_topics.comment_topic_weekly_watch(spark, any_dir).collect()
    assert len(got) == 11 * len(totals)
    for r in got:
        notes = per_week.get((r.week_start, r.pred), [])
        valid = [n for n in notes if n is not None and 0 <= n <= 10]
        before = [r.week_start - dt.timedelta(weeks=i) for i in range(1, 5)]
        comments_before = sum(totals.get(w, 0) for w in before)
        assert r.topic == names[str(r.pred)]
        assert r.comments == len(notes) and r.share == pytest.approx(len(notes) / totals[r.week_start])
        assert r.mean_note == (pytest.approx(sum(valid) / len(valid)) if valid else None)
        assert r.share_before == (pytest.approx(
            sum(len(per_week.get((w, r.pred), [])) for w in before) / comments_before) if comments_before else None)


def test_class_names_come_from_the_latest_release(spark):
    def release(version, day, path, content):
        return version, dt.date(2024, 1, day), path, bytearray(content.encode())

    schema = "model_version string, released_on date, path string, content binary"
    old = release("a", 1, "labels_classes.json", '[{"11cl": {"id2label": {"0": "FEES"}}}]')
    new = release("b", 2, "labels_classes.json", '[{"11cl": {"id2label": {"0": "STAFF", "1": "APP"}}}]')
    bare = release("c", 3, "version.txt", "c")

    def names(*files):
        return dict(map(tuple, comment_topics.class_names(spark.createDataFrame(list(files), schema)).collect()))

    assert names(old, new) == {0: "STAFF", 1: "APP"}
    assert names(old, new, bare) == {}


def test_trained_classifier_agrees_with_its_teacher(spark, data_root, work_dir):
    tables = os.path.join(data_root, "sf0.1")
    got = comment_models.run_classifier_training(spark, tables, work_dir)
    rows = got.join(cm.comment_normalization(spark, tables).distinct(), "response_id").collect()
    later = cm.responses(spark, tables).where("comment IS NOT NULL AND response_ts >= '2024-05-01'")
    assert len(rows) == later.select("response_id").distinct().count()
    assert sum(r.pred == r.teacher_pred for r in rows) >= 0.8 * len(rows)
    by_text = defaultdict(set)
    for r in rows:
        by_text[r.comment_clean].add(r.pred)
    assert all(len(p) == 1 and p <= set(range(11)) for p in by_text.values())
    agreement = spark.read.parquet(f"{work_dir}/agreement")
    assert agreement.agg(F.sum("responses")).first()[0] == len(rows)


def test_classifier_without_examples_or_known_words(spark):
    rows = spark.createDataFrame([([],), (["never", "seen"],)], "words array<string>")
    empty = spark.createDataFrame([], "words array<string>, class int")
    model = comment_models.train_word_classifier(empty, "class")
    assert [r.prediction for r in model.transform(rows).collect()] == [0.0, 0.0]
