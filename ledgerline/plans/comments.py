"""Survey comment jobs: extraction, clean-up, classification, publication and reports.

The daily job takes the responses of the day before its run date, cleans each
comment with native column expressions, classifies it (a model loaded once
per Python worker, applied to Arrow batches), stamps the model version and a
row status, and publishes the rows as the run date's partition in one step.
There is no shuffle on the scoring path: scan, filter, per-row expressions,
batched model call, write.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, DateType, FloatType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampNTZType,
)

from ledgerline.functions.dates import as_date, wall_clock
from ledgerline.functions.text import (
    canonical_text, normalize_text, normalize_words, split_words, transliterate_text,
)
from ledgerline.operators.ranking import top_k
from ledgerline.operators.distilbert import latest_release
from ledgerline.operators.text_models import (
    DEFAULT_VOCABULARY, STANDIN_VERSION, STATUS_MISSING, STATUS_OK, StandInLoader, argmax,
    classify_with_model, standin_logits, word_token_ids,
)
from ledgerline.session import new_run_dir
from ledgerline.sources import sinks
from ledgerline.sources.jdbc import SparkConnection, jdbc_append, jdbc_replace, jdbc_scan
from ledgerline.sources.tables import read_table

DEFAULT_RUN_DATE = dt.date(2024, 1, 3)

#: Output names of the five extracted columns, as the scoring step expects them.
EXTRACT_NAMES: dict[str, str] = {
    "response_id": "RESPONSEID",
    "comment": "COMENT",
    "response_ts": "DATE",
    "note": "NOTE",
    "channel": "CHANEL",
}

SCORED_SCHEMA = StructType([
    StructField("RESPONSEID", LongType()),
    StructField("COMENT", StringType()),
    StructField("DATE", TimestampNTZType()),
    StructField("NOTE", IntegerType()),
    StructField("CHANEL", StringType()),
    StructField("pred", IntegerType()),
    StructField("output", ArrayType(FloatType())),
    StructField("version", StringType()),
    StructField("error", StringType()),
    StructField("message", StringType()),
    StructField("run_date", DateType()),
])

SCORED_COLUMNS = [f.name for f in SCORED_SCHEMA.fields if f.name != "run_date"]


def _midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day)


def _ntz(moment: dt.datetime):
    return wall_clock(moment)


def responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "survey_responses")


# ---------------------------------------------------------------- extraction

def extract_day(rows: DataFrame, run_date: dt.date | str) -> DataFrame:
    """Responses of the day before ``run_date`` (00:00 inclusive to run date 00:00 exclusive).

    The bounds are literals on ``response_ts`` and reach the Parquet scan;
    ``loaded_at`` is ignored.  Columns are renamed as the scoring step expects.
    """
    run_date = as_date(run_date)
    start, end = _midnight(run_date - dt.timedelta(days=1)), _midnight(run_date)
    day = rows.where((F.col("response_ts") >= _ntz(start)) & (F.col("response_ts") < _ntz(end)))
    return day.select(*[F.col(src).alias(dst) for src, dst in EXTRACT_NAMES.items()])


def daily_response_extract(spark: SparkSession, tables_dir: str,
                           run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    """One day's survey responses with the five columns named for scoring."""
    return extract_day(responses(spark, tables_dir), run_date)


# ---------------------------------------------------------------- clean-up and status

def comment_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every survey comment cleaned: lower case, ASCII fold, white space and chat words."""
    return responses(spark, tables_dir).select(
        "response_id", normalize_text(F.col("comment")).alias("comment_clean"))


def row_status(raw: DataFrame, text_col: str) -> DataFrame:
    """Error '1' with 'Invalid Parameters' for a missing raw text, else '0' with 'Successfull'."""
    missing = F.col(text_col).isNull()
    return raw.withColumns({
        "error": F.when(missing, F.lit(STATUS_MISSING[0])).otherwise(F.lit(STATUS_OK[0])),
        "message": F.when(missing, F.lit(STATUS_MISSING[1])).otherwise(F.lit(STATUS_OK[1])),
    })


def comment_row_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each survey response marked scorable or rejected for missing text, from the raw column."""
    return row_status(responses(spark, tables_dir), "comment").select("response_id", "error", "message")


# ---------------------------------------------------------------- classification

def classify_standin(rows: DataFrame, text_col: str) -> DataFrame:
    """Stand-in classification as native expressions: pred, logits and version."""
    # The words are a column of their own: a Python UDF (the fold) may not sit
    # inside the lambda of a higher-order function.
    worded = rows.withColumn("__words", normalize_words(F.col(text_col)))
    scored = worded.withColumn("__logits", standin_logits(F.col("__words"))).drop("__words")
    return scored.withColumns({
        "pred": argmax(F.col("__logits")),
        "output": F.col("__logits"),
        "version": F.lit(STANDIN_VERSION),
    }).drop("__logits")


def comment_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-null comment classified into eleven classes with logits and version."""
    rows = responses(spark, tables_dir).where(F.col("comment").isNotNull())
    return classify_standin(rows.select("response_id", "comment"), "comment").select(
        "response_id", "pred", "output", "version")


def comment_tokenization(spark: SparkSession, tables_dir: str,
                         vocabulary: Sequence[str] = DEFAULT_VOCABULARY,
                         max_length: int = 512) -> DataFrame:
    """Word token ids of each cleaned non-null comment, cut to ``max_length``."""
    rows = responses(spark, tables_dir).where(F.col("comment").isNotNull())
    words = F.split(normalize_text(F.col("comment")), " ")
    words = F.filter(words, lambda w: w != F.lit(""))
    return rows.select("response_id", word_token_ids(words, vocabulary, max_length).alias("token_ids"))


def score_extract(extract: DataFrame, loader: Callable[[], object], keep: Sequence[str] = ()) -> DataFrame:
    """Clean, classify and stamp extracted rows; raw comments decide the row status.

    ``keep`` names extra columns of ``extract`` carried to the output.
    """
    result = classify_with_model(normalize_text(F.col("COMENT")), F.col("COMENT"), loader)
    return extract.withColumn("__r", result).select(
        *EXTRACT_NAMES.values(), "__r.pred", "__r.output", "__r.version", "__r.error", "__r.message", *keep)


def publish_scored(spark: SparkSession, scored: DataFrame, target: str, run_dates: Sequence[dt.date]
                   ) -> DataFrame:
    """Replace the run dates' partitions of ``target`` in one job and read them back.

    Files are staged and moved into place when the job commits, so a failure
    leaves every earlier partition as it was.
    """
    sinks.replace_partitions(scored, target, ["run_date"], run_dates)
    return (spark.read.schema(SCORED_SCHEMA).parquet(target)
            .where(F.col("run_date").isin(list(run_dates))))


def run_comment_scoring(spark: SparkSession, tables_dir: str, target: str,
                        run_date: dt.date | str = DEFAULT_RUN_DATE,
                        loader: Callable[[], object] = StandInLoader()) -> DataFrame:
    """The daily job for ``run_date``: extract, clean, classify, stamp and publish."""
    run_date = as_date(run_date)
    scored = score_extract(extract_day(responses(spark, tables_dir), run_date), loader)
    published = publish_scored(spark, scored.withColumn("run_date", F.lit(run_date)), target, [run_date])
    return published.select(*SCORED_COLUMNS)


def comment_scoring(spark: SparkSession, tables_dir: str,
                    run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    """Yesterday's comments cleaned, classified, stamped with version and status, published."""
    target = os.path.join(new_run_dir(spark, "comment_scoring"), "scored_comments")
    return run_comment_scoring(spark, tables_dir, target, run_date)


def comment_scoring_fine_tuned_model(spark: SparkSession, tables_dir: str,
                                     run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    """The daily comment scoring with the latest release of the bank's own fine-tuned classifier."""
    target = os.path.join(new_run_dir(spark, "comment_scoring_fine_tuned"), "scored_comments")
    release = latest_release(read_table(spark, tables_dir, "comment_model_files"))
    return run_comment_scoring(spark, tables_dir, target, run_date, release)


def database_rows(scored: DataFrame, run_date: dt.date | str) -> DataFrame:
    """Scored comments as a database table holds them: logits as a JSON array, and the run date."""
    return scored.select(*SCORED_COLUMNS).withColumns(
        {"output": F.to_json("output"), "run_date": F.lit(as_date(run_date))})


def publish_to_database(scored: DataFrame, run_date: dt.date | str, url: str, table: str,
                        properties: Mapping[str, str] | None = None) -> DataFrame:
    """Replace the run date's rows of a database table by ``scored`` in one transaction, and read them back.

    The table is created when absent.  ``properties`` go to the JDBC driver,
    ``user`` and ``password`` among them.
    """
    spark, run_date = scored.sparkSession, as_date(run_date)
    rows = database_rows(scored, run_date)
    jdbc_append(rows.limit(0), url, table, rows.columns, properties)
    jdbc_replace(rows, url, table, rows.columns, f"\"run_date\" = {{d '{run_date}'}}",
                 lambda: SparkConnection(spark, url, properties), properties)
    return jdbc_scan(spark, url, table, rows.columns, F.col("run_date") == F.lit(run_date),
                     {**(properties or {}), "preferTimestampNTZ": "true"})


def comment_scores_publish(spark: SparkSession, tables_dir: str, run_date: dt.date | str = DEFAULT_RUN_DATE,
                           url: str | None = None, table: str = "SCORED_COMMENTS",
                           properties: Mapping[str, str] | None = None) -> DataFrame:
    """The daily comment scoring with its last step, publication to a database table.

    Returns what the table then holds for the run date; without ``url``, the rows that it would write.
    """
    scored = comment_scoring(spark, tables_dir, run_date)
    if url is None:
        return database_rows(scored, run_date)
    return publish_to_database(scored, run_date, url, table, properties)


def run_scoring_backfill(spark: SparkSession, tables_dir: str, target: str,
                         first: dt.date | str, last: dt.date | str,
                         loader: Callable[[], object] = StandInLoader(),
                         days_per_job: int = 92, run_id: str | None = None) -> DataFrame:
    """Run the daily scoring for every run date from ``first`` to ``last``.

    ``days_per_job`` dates are processed per Spark job, each response going to
    the run date after its day, and each date replaces only its own partition.
    A restart with the same ``run_id`` does only the dates that are left.
    """
    first, last = as_date(first), as_date(last)
    all_dates = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    progress = sinks.RunProgress(spark, target, run_id)
    todo = progress.left(all_dates)
    rows = responses(spark, tables_dir)
    for i in range(0, len(todo), days_per_job):
        chunk = todo[i:i + days_per_job]
        lo, hi = _midnight(chunk[0] - dt.timedelta(days=1)), _midnight(chunk[-1])
        window = rows.where((F.col("response_ts") >= _ntz(lo)) & (F.col("response_ts") < _ntz(hi)))
        dated = window.withColumn("run_date", F.date_add(F.to_date("response_ts"), 1)).where(
            F.col("run_date").isin(chunk))
        extract = dated.select(*[F.col(s).alias(d) for s, d in EXTRACT_NAMES.items()], "run_date")
        sinks.replace_partitions(score_extract(extract, loader, keep=["run_date"]), target, ["run_date"], chunk)
        progress.finish(chunk)
    return (spark.read.schema(SCORED_SCHEMA).parquet(target)
            .where(F.col("run_date").isin(all_dates)))


def comment_scoring_backfill(spark: SparkSession, tables_dir: str,
                             first: dt.date | str = dt.date(2024, 1, 2),
                             last: dt.date | str = dt.date(2024, 7, 1)) -> DataFrame:
    """The daily comment scoring for every run date of a range, with its run date."""
    target = os.path.join(new_run_dir(spark, "comment_backfill"), "scored_comments")
    return run_scoring_backfill(spark, tables_dir, target, first, last)


def late_responses(rows: DataFrame, run_date: dt.date | str) -> DataFrame:
    """Responses loaded during the day before ``run_date`` whose own day was earlier."""
    run_date = as_date(run_date)
    start, end = _midnight(run_date - dt.timedelta(days=1)), _midnight(run_date)
    return rows.where((F.col("loaded_at") >= _ntz(start)) & (F.col("loaded_at") < _ntz(end))
                      & (F.col("response_ts") < _ntz(start)))


def late_response_catchup(spark: SparkSession, tables_dir: str,
                          run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    """Score responses that arrived after their own day's run, so none stays unscored."""
    run_date = as_date(run_date)
    late = late_responses(responses(spark, tables_dir), run_date)
    extract = late.select(*[F.col(s).alias(d) for s, d in EXTRACT_NAMES.items()])
    return score_extract(extract, StandInLoader()).withColumn("run_date", F.lit(run_date))


# ---------------------------------------------------------------- reports

def nps_by_channel_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net promoter score per response day and channel from the 0-10 ratings."""
    rows = responses(spark, tables_dir).where(F.col("note").between(0, 10))
    channel = F.coalesce(canonical_text(F.col("channel")), F.lit("UNKNOWN"))
    grouped = rows.groupBy(F.to_date("response_ts").alias("response_day"), channel.alias("channel")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("note") >= 9).alias("promoters"),
        F.count_if(F.col("note").between(7, 8)).alias("passives"),
        F.count_if(F.col("note") <= 6).alias("detractors"),
    )
    return grouped.withColumn(
        "nps", F.lit(100.0) * (F.col("promoters") - F.col("detractors")) / F.col("responses"))


def comment_class_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per response day and predicted class: comments and their mean rating."""
    rows = responses(spark, tables_dir).where(F.col("comment").isNotNull())
    classified = classify_standin(rows.select("comment", "response_ts", "note"), "comment")
    return classified.groupBy(F.to_date("response_ts").alias("response_day"), "pred").agg(
        F.count(F.lit(1)).alias("responses"), F.avg("note").alias("mean_note"))


def comment_top_words(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` most frequent words of all cleaned comments; ties to the smaller word.

    Words are counted with a partial aggregation before the shuffle, so a very
    common word costs one row per task, not one per occurrence.
    """
    words = responses(spark, tables_dir).select(
        F.explode(F.split(normalize_text(F.col("comment")), " ")).alias("word")).where(F.col("word") != "")
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
    ranked = top_k(counts, k, [F.col("occurrences").desc(), F.col("word").asc()])
    return ranked.select("rank", "word", "occurrences")


def dedup_responses(rows: DataFrame) -> DataFrame:
    """Rows equal in every column kept once; values untouched."""
    return rows.distinct()


def run_response_dedup(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    """Write the de-duplicated responses as a table, replacing earlier output."""
    sinks.replace_table(dedup_responses(responses(spark, tables_dir)), target)
    return spark.read.schema(responses(spark, tables_dir).schema).parquet(target)


def response_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey responses with repeated rows removed, text kept byte for byte."""
    return run_response_dedup(spark, tables_dir, os.path.join(new_run_dir(spark, "response_dedup"),
                                                              "responses"))


def comment_full_transliteration(spark: SparkSession, tables_dir: str,
                                 to_ascii: Callable[[str], str] | None = None) -> DataFrame:
    """Comments cleaned with complete transliteration of every script to ASCII (``functions.text.transliterate_text``)."""
    return responses(spark, tables_dir).select(
        "response_id", transliterate_text(F.col("comment"), to_ascii).alias("comment_clean"))


# ---------------------------------------------------------------- results stated in SQL (DuckDB)

DAILY_RESPONSE_EXTRACT_SQL = """
SELECT response_id AS RESPONSEID, comment AS COMENT, response_ts AS DATE, note AS NOTE, channel AS CHANEL
FROM survey_responses
WHERE response_ts >= TIMESTAMP '2024-01-02 00:00:00' AND response_ts < TIMESTAMP '2024-01-03 00:00:00'
"""

COMMENT_ROW_STATUS_SQL = """
SELECT response_id,
       CASE WHEN comment IS NULL THEN '1' ELSE '0' END AS error,
       CASE WHEN comment IS NULL THEN 'Invalid Parameters' ELSE 'Successfull' END AS message
FROM survey_responses
"""

NPS_BY_CHANNEL_DAY_SQL = """
SELECT CAST(response_ts AS DATE) AS response_day,
       COALESCE(upper(regexp_replace(channel, '^\\s+|\\s+$', '', 'g')), 'UNKNOWN') AS channel,
       COUNT(*) AS responses,
       COUNT(*) FILTER (WHERE note >= 9) AS promoters,
       COUNT(*) FILTER (WHERE note BETWEEN 7 AND 8) AS passives,
       COUNT(*) FILTER (WHERE note <= 6) AS detractors,
       100.0 * (COUNT(*) FILTER (WHERE note >= 9) - COUNT(*) FILTER (WHERE note <= 6)) / COUNT(*) AS nps
FROM survey_responses WHERE note BETWEEN 0 AND 10
GROUP BY 1, 2
"""

RESPONSE_DEDUP_SQL = "SELECT DISTINCT * FROM survey_responses"
