"""Held-out accuracy of the two scores that learn from labels, and their results for odd rows."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import quality_neighbors as qn
from ledgerline.llm import toxicity as tx
from ledgerline.llm.corpus import training_fold
from tests.llm.conftest import prose

INSULTS = ("blorgface", "snarkwit", "grumbletoad")  # invented insults
DISGUISES = ("bl0rgf4ce", "s n a r k w i t", "grummmbletoad", "$narkwit")


@pytest.fixture(scope="module")
def labelled(spark, tmp_path_factory):
    """Documents of which every third is junk and every fourth has an insult, disguised in every eighth."""
    rows = []
    for i in range(2400):
        text = prose(i, 30 + i % 90).capitalize()
        if i % 4 == 0:
            text = text.replace(" ", f" {DISGUISES[i % 3] if i % 8 == 0 else INSULTS[i % 3]} ", 1)
        rows.append((i, "$$$ ".join(text.split()) + "###" if i % 3 == 0 else text, int(i % 3 > 0), int(i % 4 == 0)))
    path = str(tmp_path_factory.mktemp("labelled") / "docs")
    spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int").write.parquet(path)
    return spark.read.parquet(path)


def held_out_accuracy(scored, labelled, label, least):
    rows = scored.join(labelled.select("doc_id", label), "doc_id").where(~training_fold(F.col("doc_id"))).collect()
    assert len(rows) > 300 and all(0 <= r.score <= 1 for r in rows)
    return np.mean([(r.score >= least) == (r[label] == 1) for r in rows])


def test_quality_on_held_out_documents(labelled):
    docs = labelled.select("doc_id", "text")
    model = qn.train(docs, labelled)
    assert held_out_accuracy(qn.score_documents(docs, model), labelled, "quality", 0.3) > 0.97
    kept = qn.good_documents(docs, model)
    assert kept.columns == docs.columns and 1500 < kept.count() < 1700


def test_neighbours_are_the_exact_nearest():
    counts = np.array([qn.term_counts(prose(i, 20).encode() + b" #" * (i % 4)) for i in range(60)])
    model = qn.fit(counts, np.arange(60) % 2, neighbors=5)
    cosine = model.embed(counts) @ model.vectors.T
    for i, score in enumerate(model.scores(counts)):
        near = np.argsort(-cosine[i], kind="stable")[:5]
        weight = cosine[i][near].astype(float) ** 8
        assert score == pytest.approx((weight * model.labels[near]).sum() / weight.sum(), abs=1e-4)


def test_toxicity_on_held_out_documents(labelled):
    docs = labelled.where("quality = 1").select("doc_id", "text")
    model = tx.train(docs, labelled)
    assert held_out_accuracy(tx.score_documents(docs, model), labelled, "toxic", 0.5) > 0.97
    for disguised, word in zip(DISGUISES, ("blorgface", "snarkwit", "grumbletoad", "snarkwit")):
        assert tx.restore(f"such {disguised} here", model.letters) == f"such {word} here"


def test_words_of_one_family_count_together():
    found = {w[0]: set(w[1:]) for w in tx.features(["blorgface", "blorgfish", "blo"])}
    both = {"blor", "blorg", "blorgf"}
    assert found == {"blorgface ": both | {f + "*" for f in both}, "blorgfish ": both | {f + "*" for f in both}, "blo ": set()}


def test_insults_with_ever_new_endings_are_found(spark):
    """No form of the invented insult is frequent enough to learn, and clean texts hold single words that begin alike."""
    ends = ["".join(e) for e in product("aeiou", "bdlmn", "aeiou")]
    rows = [(i, prose(i, 60) + (f" blorgen{ends[i % 125]} and blorgen{ends[(i * 7 + 1) % 125]}" if i % 5 == 0 else
                                f" blorgen{ends[i % 125]}" if i % 15 == 1 else ""),
             int(i % 5 == 0)) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = tx.train(docs, docs)
    assert held_out_accuracy(tx.score_documents(docs, model), docs, "toxic", 0.5) > 0.99


def test_viterbi_finds_the_best_of_all_readings(labelled):
    letters = tx.letter_model(labelled)

    def score(pieces):
        """Log-probability of a reading; signs that stay and gaps that go have their price."""
        codes, total = [0, 0, 0], 0.0
        for piece in [*pieces, "\0"]:
            total -= tx.GAP_COST * (piece == "")
            for c in piece:
                code = ord(c) - 96 if c.isalpha() else 0
                if code == 0 and (codes[-1] or c in "$+"):
                    total -= tx.SIGN_COSTS.get(c, 0)
                if code or codes[-1]:
                    codes.append(code)
                    total += letters.logp[tuple(codes[-4:])]
        return total

    for word, gaps in (("t1m0n", False), ("aaarb", False), ("5ot7e1", False), ("le7!", False), ("b a n 7 e", True)):
        readings = list(product(*tx.lattice(word, gaps)))
        best = max(map(score, readings))
        assert letters.word(word, gaps) in {"".join(r) for r in readings if score(r) > best - 1e-4}


def test_disguises_are_undone_and_prose_stays(spark):
    """The sentences, insults among them, are made up for the test."""
    text = ("such a moron and an idiot, he said; what an ass. the mass of grass is a class of its own. it was estúpido, "
            "they owe us money for the hotel at noon, and more on that by and by. some idiot told us about the moron. ")
    letters = tx.letter_model(spark.createDataFrame([(text * 20,)], "text string"))
    for disguised, plain in (("what an a$$ he is", "what an ass he is"), ("an idio7", "an idiot"), ("an id10+", "an idiot"), ("an 1d!o+!", "an idiot!"),
                             ("estúúúúpido", "estúpido"), ("such a m o r o n", "such a moron"), ("the m.o.r.o.n", "the moron")):
        assert tx.restore(disguised, letters) == plain
    for clean in ("they owe us $50, or us$50 at noon!", "it was 12/03/2024 or 2024-03-12.", "j. r. r. said more", "1 2 3 4", "$$$"):
        assert tx.restore(clean, letters) == clean


def test_very_long_words_take_time_in_proportion(labelled):
    word = "t1m0n" * 40_000
    assert len(tx.letter_model(labelled).word(word)) == len(word)


def test_odd_rows(spark, odd_docs, no_docs, labelled):
    nothing = spark.createDataFrame([(None, None, 1), (1, None, None)], "doc_id long, quality int, toxic int")
    for labels in (labelled, nothing):
        quality, toxic = qn.train(labelled, labels), tx.train(labelled, labels)
        for module, model in ((qn, quality), (tx, toxic)):
            rows = module.score_documents(odd_docs, model).collect()
            assert len(rows) == odd_docs.count() and all(0 <= r.score <= 1 for r in rows)
            assert module.score_documents(no_docs, model).count() == 0
    assert tx.train(no_docs, nothing).score("any") == pytest.approx(0.02)
