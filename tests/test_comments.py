"""Comment clean-up, classification and the daily job against a plain-Python statement of the rules."""

from __future__ import annotations

import datetime as dt
import importlib.util
import os
import unicodedata

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.text import normalize_text, transliterate_text
from ledgerline.operators.text_models import StandInLoader
from ledgerline.plans import comments as cm

from .helpers import assert_same_rows, duck

CHAT = {"x": "por", "q": "que", "xq": "porque", "atencioa": "atencion", "rralidad": "realidad"}
EXTRA = {"ß": "ss", "æ": "ae", "ø": "o", "œ": "oe", "¿": "?", "¡": "!"}


def expected_clean(text):
    """The clean-up rules written out in plain Python, word splitting by ``str.split``."""
    if text is None:
        return ""
    text = unicodedata.normalize("NFKD", text.lower())
    text = "".join(c for c in text if not unicodedata.combining(c))
    for a, b in EXTRA.items():
        text = text.replace(a, b)
    return " ".join(CHAT.get(w, w) for w in text.split())


def expected_logits(clean):
    logits = [0.0] * 11
    for w in clean.split(" ") if clean else []:
        logits[len(w) % 11] += 1
    return logits


def test_edge_cases(spark):
    # Made-up comments with chat words, accents, odd white space and blanks.
    cases = {
        "XQ la  Atencioa": "porque la atencion",
        "Atención\tx\nteléfono": "atencion por telefono",
        "q, q": "q, que",
        "¿Qué año?": "?que ano?",
        "Straße RRALIDAD": "strasse realidad",
        "taxi queso": "taxi queso",
        "   ": "",
        "a\x1cb　c d": "a b c d",
        None: "",
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = [r.c for r in df.select(normalize_text(F.col("t")).alias("c")).collect()]
    assert got == list(cases.values())


def test_normalization_matches_plain_python_and_laws(spark, any_dir):
    sf_dir = any_dir
    rows = cm.comment_normalization(spark, sf_dir).collect()
    raw = {r.response_id: r.comment for r in spark.read.parquet(os.path.join(sf_dir, "survey_responses.parquet")).collect()}
    assert len(rows) == spark.read.parquet(os.path.join(sf_dir, "survey_responses.parquet")).count()
    for r in rows:
        assert r.comment_clean == expected_clean(raw[r.response_id])
    cleaned = spark.createDataFrame([(r.comment_clean,) for r in rows], "t string")
    twice = cleaned.select(F.col("t"), normalize_text(F.col("t")).alias("again"),
                           normalize_text(F.upper(F.col("t"))).alias("upper_again")).collect()
    for r in twice:
        assert r.again == r.t
        assert r.upper_again == r.t


def test_classification_matches_plain_python(spark, any_dir):
    sf_dir = any_dir
    raw = {r.response_id: r.comment for r in spark.read.parquet(os.path.join(sf_dir, "survey_responses.parquet")).collect()}
    out = cm.comment_classification(spark, sf_dir).collect()
    assert len(out) == sum(1 for r in spark.read.parquet(os.path.join(sf_dir, "survey_responses.parquet")).collect()
                           if r.comment is not None)
    for r in out:
        logits = expected_logits(expected_clean(raw[r.response_id]))
        assert list(r.output) == logits
        assert r.pred == logits.index(max(logits))
        assert r.version == "standin-1"


def test_tokenization(spark, any_dir):
    sf_dir = any_dir
    vocab = ["por", "que", "porque", "atencion", "realidad", "servicio", "cajero", "tarjeta", "cuenta", "banco"]
    raw = {r.response_id: r.comment for r in spark.read.parquet(os.path.join(sf_dir, "survey_responses.parquet")).collect()}
    for r in cm.comment_tokenization(spark, sf_dir, max_length=5).collect():
        words = [w for w in expected_clean(raw[r.response_id]).split(" ") if w]
        assert list(r.token_ids) == [vocab.index(w) + 1 if w in vocab else 0 for w in words][:5]


def test_class_daily_summary(spark, any_dir):
    from collections import defaultdict

    groups = defaultdict(list)
    for r in spark.read.parquet(os.path.join(any_dir, "survey_responses.parquet")).collect():
        if r.comment is None:
            continue
        logits = expected_logits(expected_clean(r.comment))
        groups[(r.response_ts.date(), logits.index(max(logits)))].append(r.note)
    want = {k: (len(v), (sum(n for n in v if n is not None) / len([n for n in v if n is not None]))
                if any(n is not None for n in v) else None) for k, v in groups.items()}
    got = {(r.response_day, r.pred): (r.responses, r.mean_note)
           for r in cm.comment_class_daily_summary(spark, any_dir).collect()}
    assert set(got) == set(want)
    for k, (n, mean) in want.items():
        assert got[k][0] == n
        assert (got[k][1] is None and mean is None) or abs(got[k][1] - mean) < 1e-9


def test_top_words(spark, any_dir):
    sf_dir = any_dir
    from collections import Counter
    counts = Counter()
    for r in spark.read.parquet(os.path.join(sf_dir, "survey_responses.parquet")).collect():
        counts.update(w for w in expected_clean(r.comment).split(" ") if w)
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:50]
    got = [(r.word, r.occurrences) for r in cm.comment_top_words(spark, sf_dir).orderBy("rank").collect()]
    assert got == want


def test_daily_extract_bounds(spark):
    rows = spark.createDataFrame(
        [(1, "a", dt.datetime(2024, 1, 2, 0, 0), 5, "APP", dt.datetime(2024, 1, 2)),
         (2, "b", dt.datetime(2024, 1, 2, 23, 59, 59), 5, "APP", dt.datetime(2024, 1, 2)),
         (3, "c", dt.datetime(2024, 1, 3, 0, 0), 5, "APP", dt.datetime(2024, 1, 3))],
        "response_id bigint, comment string, response_ts timestamp_ntz, note int, channel string, "
        "loaded_at timestamp_ntz")
    assert sorted(r.RESPONSEID for r in cm.extract_day(rows, "2024-01-03").collect()) == [1, 2]


@pytest.mark.parametrize("name", ["daily_response_extract", "comment_row_status", "nps_by_channel_day",
                                  "response_dedup"])
def test_comment_queries_match_sql(spark, sf_dir, name):
    assert_same_rows(getattr(cm, name)(spark, sf_dir), duck(sf_dir), getattr(cm, name.upper() + "_SQL"))


class FlakyModel:
    """Fails on any batch holding the word 'boom', so only that row should end up with status '2'."""

    version = "flaky-1"

    def predict(self, texts):
        if any("boom" in t.split(" ") for t in texts):
            raise RuntimeError("model failed")
        return [[float(len(t))] + [0.0] * 10 for t in texts]


class FlakyLoader:
    def __call__(self):
        return FlakyModel()

    def __hash__(self):
        return 7

    def __eq__(self, other):
        return isinstance(other, FlakyLoader)


def _responses(spark, rows):
    return spark.createDataFrame(rows, "response_id bigint, comment string, response_ts timestamp_ntz, note int, "
                                       "channel string, loaded_at timestamp_ntz")


def test_statuses_and_row_retry(spark):
    # Made-up responses: a missing comment, an empty one, a good one and one the flaky model rejects.
    day = dt.datetime(2024, 1, 2, 10)
    rows = _responses(spark, [(1, None, day, 5, "a", day), (2, "", day, 5, "a", day),
                              (3, "all good", day, 5, "a", day), (4, "boom now", day, 5, "a", day)])
    ext = cm.extract_day(rows, "2024-01-03").repartition(1)
    got = {r.RESPONSEID: r for r in cm.score_extract(ext, FlakyLoader()).collect()}
    assert (got[1].error, got[1].message, got[1].pred) == ("1", "Invalid Parameters", None)
    assert (got[2].error, got[2].message, got[2].pred) == ("0", "Successfull", 0)
    assert (got[3].error, got[3].version) == ("0", "flaky-1")
    assert got[4].error == "2" and "model failed" in got[4].message and got[4].pred is None


def test_daily_job_replaces_its_date_and_failed_publish_changes_nothing(spark, sf_dir, work_dir):
    target = os.path.join(work_dir, "scored")
    first = cm.run_comment_scoring(spark, sf_dir, target, "2024-01-03").collect()
    again = cm.run_comment_scoring(spark, sf_dir, target, "2024-01-03").collect()
    assert len(first) == len(again) > 0
    raw = {r.response_id: r.comment for r in spark.read.parquet(os.path.join(sf_dir, "survey_responses.parquet")).collect()}
    for r in again:
        if r.COMENT is None:
            assert r.error == "1" and r.pred is None
        else:
            assert list(r.output) == expected_logits(expected_clean(raw[r.RESPONSEID]))
    broken = cm.score_extract(cm.extract_day(cm.responses(spark, sf_dir), "2024-01-03"), StandInLoader())
    broken = broken.withColumn("run_date", F.lit(dt.date(2024, 1, 3))).withColumn(
        "COMENT", F.raise_error(F.lit("simulated failure")))
    with pytest.raises(Exception):
        cm.publish_scored(spark, broken, target, [dt.date(2024, 1, 3)])
    after = spark.read.schema(cm.SCORED_SCHEMA).parquet(target).count()
    assert after == len(first)


def test_backfill_restart_finishes_missing_dates_only(spark, sf_dir, work_dir):
    target = os.path.join(work_dir, "backfill")
    cm.run_scoring_backfill(spark, sf_dir, target, "2024-01-02", "2024-01-05", days_per_job=2, run_id="a")
    stamp = {p: os.path.getmtime(os.path.join(target, p)) for p in os.listdir(target) if p.startswith("run_date=")}
    full = cm.run_scoring_backfill(spark, sf_dir, target, "2024-01-02", "2024-01-08", days_per_job=2, run_id="a")
    for p, t in stamp.items():
        assert os.path.getmtime(os.path.join(target, p)) == t
    con = duck(sf_dir)
    want = con.execute("SELECT COUNT(*) FROM survey_responses WHERE response_ts >= TIMESTAMP '2024-01-01' "
                       "AND response_ts < TIMESTAMP '2024-01-08'").fetchone()[0]
    assert full.count() == want


def test_late_catchup_never_overlaps_daily_rows(spark, sf_dir):
    for day in ["2024-01-03", "2024-02-10", "2024-03-15"]:
        late = cm.late_response_catchup(spark, sf_dir, day).collect()
        daily = {r.RESPONSEID for r in cm.daily_response_extract(spark, sf_dir, day).collect()}
        assert not {r.RESPONSEID for r in late} & daily
        start = dt.datetime.fromisoformat(day) - dt.timedelta(days=1)
        assert all(r.DATE < start and r.run_date == dt.date.fromisoformat(day) for r in late)


def test_transliteration_uses_the_given_function_and_says_what_is_missing(spark):
    made_up = {"п": "p", "р": "r", "и": "i", "в": "v", "е": "e", "т": "t", "中": "zhong ", "国": "guo "}
    df = spark.createDataFrame([("Straße привет 中国 x",), ("Ángel",), (None,)], "t string")
    got = df.select(transliterate_text(F.col("t"), lambda t: "".join(made_up.get(c, c) for c in t).replace("ß", "ss"))).collect()
    assert [r[0] for r in got] == [f"strasse privet zhong guo {CHAT.get('x', 'x')}", "angel", ""]
    if importlib.util.find_spec("unidecode") is None:
        with pytest.raises(ImportError, match="unidecode"):
            transliterate_text(F.col("t"))


def test_day_bounds_do_not_depend_on_the_session_zone(spark):
    day = dt.datetime(2024, 1, 2, 0, 0)
    rows = _responses(spark, [(1, "a", day, 5, "a", day), (2, "b", dt.datetime(2024, 1, 3), 5, "a", day)])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["America/Lima", "Asia/Kolkata", "UTC"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert [r.RESPONSEID for r in cm.extract_day(rows, "2024-01-03").collect()] == [1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_user_tokenizer_and_version_file(spark, work_dir):
    from tokenizers import Tokenizer
    from tokenizers.models import WordLevel
    from tokenizers.pre_tokenizers import Whitespace

    from ledgerline.operators.text_models import read_model_version, stamp_model_version, tokenize_text

    vocab = {"[UNK]": 0, "la": 1, "atencion": 2, "por": 3}
    tok = Tokenizer(WordLevel(vocab, unk_token="[UNK]"))
    tok.pre_tokenizer = Whitespace()
    path = os.path.join(work_dir, "tokenizer.json")
    tok.save(path)
    df = spark.createDataFrame([("la atencion por favor",), ("",), (None,)], "t string")
    got = [r[0] for r in df.select(tokenize_text(F.col("t"), path)).collect()]
    assert got == [[1, 2, 3, 0], [], None]
    assert [r[0] for r in df.select(tokenize_text(F.col("t"), path, max_length=2)).collect()][0] == [1, 2]
    version_file = os.path.join(work_dir, "version.txt")
    with open(version_file, "w") as handle:
        handle.write("trained 2024-01\n  v3.2  \n\n")
    assert read_model_version(version_file) == "v3.2"
    assert stamp_model_version(df, "v3.2").select("version").distinct().first()[0] == "v3.2"


def test_native_fold_equals_the_rule_on_every_latin_character(spark):
    from ledgerline.functions.text import fold_string, fold_to_ascii

    chars = [chr(c) for c in range(0x80, 0x250)] + ["é", "ﬁ", "😀", "Ωμέγα", "ǆ"]
    words = ["x" + ch + "y" for ch in chars]
    df = spark.createDataFrame([(w,) for w in words], "t string")
    got = [r[0] for r in df.select(fold_to_ascii(F.col("t"))).collect()]
    assert got == [fold_string(w) for w in words]


def test_rerun_of_an_emptied_day_leaves_no_old_rows(spark, sf_dir, work_dir):
    target, tables = os.path.join(work_dir, "scored"), os.path.join(work_dir, "tables")
    assert cm.run_comment_scoring(spark, sf_dir, target, "2024-01-03").count() > 0
    other = cm.run_comment_scoring(spark, sf_dir, target, "2024-01-04").count()
    spark.read.parquet(os.path.join(sf_dir, "survey_responses.parquet")).limit(0).write.parquet(
        os.path.join(tables, "survey_responses.parquet"))
    assert cm.run_comment_scoring(spark, tables, target, "2024-01-03").count() == 0
    assert spark.read.schema(cm.SCORED_SCHEMA).parquet(target).count() == other
    assert cm.run_scoring_backfill(spark, tables, target, "2024-01-03", "2024-01-05").count() == 0
