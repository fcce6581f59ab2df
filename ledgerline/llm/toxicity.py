"""Toxicity of documents, scored on text with its disguises undone.

Insults are often disguised: digits and signs for letters, letters set apart,
letters repeated.  A disguised word is a noisy copy of a plain one, so it is
read as a lattice of possible letters, and the Viterbi path that a character
language model finds most likely is taken as the word.  A sign may also stand
for itself and a gap may part two words, so that prices, dates and initials stay
as they are.  The language model counts runs of four letters over the whole
corpus.  The restored text is then
scored by word forms, word beginnings and word families that labelled toxic
documents use and others do not.  A family is a beginning that several words of
one text share, as an insult and its inflected forms do.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.corpus import column_batches, one_label_each, read, training_fold

#: Letters that digits and signs stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
_SIGNS = re.escape("".join(LOOKALIKES))
#: What it costs to take a sign right after a letter (and "$" or "+" anywhere) for itself, in log-probability.
SIGN_COSTS = {**dict.fromkeys("01345789", 7.0), **dict.fromkeys("@$|+", 9.0), "!": 0.0}
#: What it costs to take a gap between single characters for none.
GAP_COST = 2.0
#: A sign after a letter or before a word, or a letter three times in a row.
DISGUISED = re.compile(rf"[^\W\d_][{_SIGNS}]|(?<![\w{_SIGNS}])[{_SIGNS}][^\W\d_]{{2}}|([^\W\d_])\1\1")
IN_WORD = re.compile(rf"[\w{_SIGNS}]*")
#: Three or more single characters with one and the same kind of gap between them.
SPACED = re.compile(rf"(?<![\w{_SIGNS}])[^\W_](?:([ .*_-])[\w{_SIGNS}])(?:\1[\w{_SIGNS}])+(?![\w{_SIGNS}])")

#: Cheap signs that a text may hold such words at all.
ANY_SIGN = re.compile(rf"[{_SIGNS}]")
ANY_GAPS = re.compile(r"[ .*_-]\S[ .*_-]\S(?!\w)")
#: Restored words that a worker remembers.
REMEMBERED = 100_000

#: Codes of the language model: 0 between words, 1 to 26 for a to z, 27 for any other letter.
ALPHABET = 28
#: Lengths of the beginnings that count by themselves, and of those that count if several words share them.
PREFIXES = (4, 5, 6)
FAMILY_PREFIXES = (4, 5, 6, 7, 8)


def letter_codes(text: str) -> np.ndarray:
    """Letter codes of ``text`` with one 0 between words; single letters in a row are no words and left out."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    codes = np.zeros(len(points), np.int64)
    plain = (points >= 97) & (points <= 122)
    codes[plain] = points[plain] - 96
    codes[(points >= 0xC0) & (points != 0xD7) & (points != 0xF7)] = ALPHABET - 1
    codes = np.r_[0, codes, 0]
    codes = codes[np.r_[True, (codes[1:] != 0) | (codes[:-1] != 0)]]
    if len(codes) < 5:
        return codes
    single = np.r_[False, False, False, (codes[1:-1] != 0) & (codes[:-2] == 0) & (codes[2:] == 0), False, False, False]
    spaced = single[2:-2] & (single[:-4] | single[4:])
    return codes[~(spaced | np.r_[False, spaced[:-1]])]


@dataclass(frozen=True)
class LetterModel:
    """Log-probability of a letter after the three before it."""

    logp: np.ndarray

    @classmethod
    def from_counts(cls, runs: np.ndarray) -> LetterModel:
        """From counts of four-letter runs; shorter runs smooth the longer ones."""
        counts = runs.astype(np.float64).reshape((ALPHABET,) * 4)
        p = np.full(ALPHABET, 1 / ALPHABET)
        for order in range(4):
            seen = counts.sum(axis=tuple(range(3 - order)))
            p = (seen + 5 * p) / (seen.sum(-1, keepdims=True) + 5)
        return cls(np.log(p).astype(np.float32))

    @cached_property
    def known(self) -> dict[str, str]:
        """Words read before, as disguises and exclamations recur."""
        return {}

    def word(self, written: str, gaps: bool = False) -> str:
        """Most likely reading of a disguised word, or of single characters with ``gaps`` between them."""
        if len(written) > 40:
            return self.read(lattice(written, gaps))
        if written not in self.known:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[written] = self.read(lattice(written, gaps))
        return self.known[written]

    def read(self, parts: list[tuple[str, ...]]) -> str:
        """Most likely text of a lattice: one of the strings of each part, in turn; of equals the first."""
        best: dict = {(0, 0, 0): (0.0, None)}
        for options in [*parts, ("\0",)]:
            reached: dict = {}
            for context, (score, path) in best.items():
                for option in options:
                    (a, b, c), s = context, score if option else score - GAP_COST
                    for letter in option:
                        code = letter_code(letter)
                        if code == 0 and (c or letter in "$+"):
                            s -= SIGN_COSTS.get(letter, 0.0)
                        if code or c:
                            s += float(self.logp[a, b, c, code])
                            a, b, c = b, c, code
                    if (a, b, c) not in reached or s > reached[a, b, c][0]:
                        reached[a, b, c] = (s, (path, option))
            best = reached
        path, _ = max(best.values(), key=lambda end: end[0])[1]
        chosen = []
        while path:
            path, option = path
            chosen.append(option)
        return "".join(reversed(chosen))


def letter_code(letter: str) -> int:
    """The language model's code of one lower-case character."""
    return ord(letter) - 96 if "a" <= letter <= "z" else ALPHABET - 1 if letter >= "\xc0" else 0


def lattice(word: str, gaps: bool = False) -> list[tuple[str, ...]]:
    """What each character or run of a disguised word may stand for, itself first.

    With ``gaps``, every second character is a gap, which may part words or mean nothing.
    """
    if gaps:
        return [(c, "") if i % 2 else (c, *LOOKALIKES.get(c, "")) for i, c in enumerate(word)]
    parts = []
    for run in re.finditer(r"(.)\1*", word, re.DOTALL):
        if run[1] == "$" and word[run.end():run.end() + 1].isdigit():  # a price
            parts.append((run[0],))
            continue
        length, letters = len(run[0]), LOOKALIKES.get(run[1], run[1])
        plain = [c * n for c in letters for n in ((1, 2) if length > 2 else (length,))]
        parts.append((run[0], *plain) if run[1] in LOOKALIKES or length == 3 else tuple(plain))
    return parts


def letters_repeat(text: str) -> bool:
    """Whether any letter stands three times in a row; some other signs beyond ASCII count as letters here."""
    points = (np.frombuffer(text.encode(), np.uint8) if text.isascii() else
              np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32))
    same = points[1:] == points[:-1]
    return bool((same[1:] & same[:-1] & (points[2:] >= 97)).any())


def restore(text: str, model: LetterModel) -> str:
    """``text`` in lower case with disguised words read by the language model."""
    text = text.lower()

    if ANY_GAPS.search(text):
        text = SPACED.sub(lambda m: model.word(m[0], gaps=True), text)
    if not ANY_SIGN.search(text) and not letters_repeat(text):
        return text
    out, done = [], 0
    found = DISGUISED.search(text)
    while found:
        start = max(done, found.start())
        while start > done and IN_WORD.fullmatch(text, start - 1, start):
            start -= 1
        end = IN_WORD.match(text, found.end()).end()
        out += [text[done:start], model.word(text[start:end])]
        done = end
        found = DISGUISED.search(text, done)
    return "".join(out) + text[done:] if out else text


def word_set(text: str) -> set[str]:
    return set(re.findall(r"[^\W\d_]+", text))


def features(words: Iterable[str]) -> Iterator[list[str]]:
    """Of each distinct word its form (marked by a blank), its beginnings, and its families (marked by a star)."""
    families = [(word, [word[:n] for n in FAMILY_PREFIXES if len(word) >= n]) for word in words]
    members = Counter(f for _, own in families for f in own)
    for word, own in families:
        yield [word + " ", *(word[:n] for n in PREFIXES if len(word) >= n), *(f + "*" for f in own if members[f] > 1)]


@dataclass(frozen=True)
class ToxicityModel:
    letters: LetterModel
    #: Share of toxic documents among those with the feature.
    marks: dict[str, float]
    base: float = 0.02

    @cached_property
    def heads(self) -> set[str]:
        """First letters of all marks, to pass over other words quickly."""
        return {m.strip()[:PREFIXES[0]] for m in self.marks}

    def score(self, text: str | None) -> float:
        """Chance that at least one marked word makes the text toxic."""
        clean = 1 - self.base
        for found in features(w for w in word_set(restore(text or "", self.letters)) if w[:PREFIXES[0]] in self.heads):
            clean *= 1 - max(self.marks.get(f, 0.0) for f in found)
        return 1 - clean


def letter_model(docs: DataFrame, text: str = "text") -> LetterModel:
    """Language model from the four-letter runs of every text; each task sums its own before the shuffle."""
    size = ALPHABET ** 4

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for (texts,) in column_batches(batches, "body"):
            held, characters = [], 0
            for t in [*texts, None]:
                if t is None or characters > 1 << 20:
                    c = letter_codes(" ".join(held).lower())
                    total += np.bincount(((c[:-3] * ALPHABET + c[1:-2]) * ALPHABET + c[2:-1]) * ALPHABET + c[3:],
                                         minlength=size) if len(c) > 3 else 0
                    held, characters = [], 0
                if t:
                    held.append(t)
                    characters += len(t)
        runs = np.flatnonzero(total)
        yield pa.record_batch([pa.array(runs.astype(np.int32)), pa.array(total[runs])], ["run", "n"])

    counted = (docs.where(F.col(text).isNotNull()).select(F.col(text).alias("body")).mapInArrow(run, "run int, n long")
               .groupBy("run").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(size, np.int64)
    counts[counted["run"].to_numpy(np.int64)] = counted["n"].to_numpy(np.int64)
    return LetterModel.from_counts(counts)


def toxic_marks(sample: DataFrame, letters: LetterModel) -> dict[str, float]:
    """Features that toxic documents have and others do not, beyond chance.

    ``sample`` has (``body``, ``label``).  Copies would count a chance word many
    times, so of documents that share their smallest shingle hash one counts.
    """
    shared = sample.sparkSession.sparkContext.broadcast(letters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, labels in column_batches(batches, "body", "label"):
            keys, found = [], []
            for t in texts:
                words = restore(t or "", shared.value).split()
                keys.append(min((zlib.crc32(" ".join(x).encode()) for x in zip(words, words[1:], words[2:])), default=0))
                found.append(sorted({f for one in features(word_set(" ".join(words))) for f in one}))
            yield pa.record_batch([pa.array(keys, pa.int64()), pa.array(labels, pa.int32()),
                                   pa.array(found, pa.list_(pa.string()))], ["sketch", "label", "features"])

    rows = sample.mapInArrow(run, "sketch long, label int, features array<string>")
    one_each = rows.groupBy("sketch").agg(F.min_by(F.struct("label", "features"), F.struct("label", "features")).alias("d")).select("d.*")
    totals = {0: 0, 1: 0}
    one_each = one_each.persist()
    try:
        totals |= {r.label: r["count"] for r in one_each.groupBy("label").count().collect()}
        per_feature = (one_each.select("label", F.explode("features").alias("feature")).groupBy("feature")
                       .agg(F.sum("label").alias("toxic"), F.count("*").alias("n")))
        chance = totals[1] / max(1, totals[0] + totals[1])
        # A mark needs so many toxic documents that pure chance would hardly give one such feature among millions.
        least = max(3, int(np.ceil(16 / max(0.05, -log(max(chance, 1e-9))))))
        # A family says more than a single word, so a few clean documents with it are no objection.
        sure = F.when(F.endswith("feature", F.lit("*")), 0.9).otherwise(0.97)
        picked = per_feature.where((F.col("toxic") >= least) & (F.col("toxic") >= sure * F.col("n"))).collect()
    finally:
        one_each.unpersist()
    return {r.feature: r.toxic / (r.n + 0.5) for r in picked}


def train(docs: DataFrame, labels: DataFrame, per_label: int = 3000) -> ToxicityModel:
    """Language model from all documents; marks from at most ``per_label`` documents per label, outside the held-out fifth."""
    letters = letter_model(docs)
    usable = one_label_each(labels, "toxic").where(training_fold(F.col("doc_id")))
    chosen = [usable.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for k in (0, 1)]
    sample = docs.join(chosen[0].unionByName(chosen[1]), "doc_id").select(F.col("text").alias("body"), "label")
    return ToxicityModel(letters, toxic_marks(sample, letters))


def score_documents(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """(``doc_id``, ``score``) of every row; null and empty texts get the base score."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = shared.value.score
        for ids, texts in column_batches(batches, "doc_id", "body"):
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array([score(t) for t in texts], pa.float64())],
                                  ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("body")).mapInArrow(
        run, "doc_id long, score double")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labels."""
    docs = read(spark, tables_dir, "documents")
    scored = score_documents(docs, train(docs, read(spark, tables_dir, "labels")))
    return scored.select("doc_id", (~training_fold(F.col("doc_id"))).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
