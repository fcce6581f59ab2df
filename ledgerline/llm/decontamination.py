"""Find benchmark items that training documents give away.

The test items form a BM25 inverted index, and every passage of every document
is a query against it.  Scores are shares of the score that an item gives
itself, so one threshold serves short and long items.  Most passages are ruled
out early: first by the largest score each of their words could add to any
item, then by the largest it could add within a block of items.  Only blocks
that can pass are scored.  A retrieved item is reported if the passage repeats
both its question and its answer, be it with a few words changed.

The index goes to all tasks.  Item tables beyond ``ITEMS_AT_ONCE`` rows are
indexed and searched in parts, so its size stays bounded.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher
from itertools import repeat
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.corpus import column_batches, read, row_address, select_rows

WORD = re.compile(r"\w+")
ITEMS_AT_ONCE = 20_000
ITEMS_PER_BLOCK = 32
SHINGLE_WORDS = 5
#: Items are kept apart by length, as short ones would loosen the bounds of long ones.
LENGTH_CLASSES = 4
#: Least share of either part that a near copy of an item stored as one text repeats: where such a text is cut is a guess.
GUESSED_PART_OVERLAP = 0.5


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    """Runs of five words; a shorter text is one run."""
    n = min(SHINGLE_WORDS, len(words))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set()


def question_and_answer(words: list[str]) -> tuple[list[str], list[str]]:
    """Items stored as one text end with their answer: the last third, at least a shingle long."""
    cut = min(max(len(words) * 2 // 3, 1), max(len(words) - SHINGLE_WORDS, 1))
    return words[:cut], words[cut:]


def words_in_order(part: list[str], passage: list[str], places: dict[str, list[int]]) -> list[int]:
    """Which words of ``part`` stand in order where ``passage``, with words at ``places``, repeats it best."""
    offsets = Counter(j - i for i, w in enumerate(part) for j in places.get(w, ()))
    if not offsets:
        return []
    at, slack = offsets.most_common(1)[0][0], len(part) // SHINGLE_WORDS + 1
    here = passage[max(0, at - slack):max(0, at + len(part) + slack)]
    blocks = SequenceMatcher(None, part, here, autojunk=False).get_matching_blocks()
    return [i for b in blocks for i in range(b.a, b.a + b.size)]


def nearly_repeated(question: list[str], answer: list[str], one_text: bool, passage: list[str],
                    places: dict[str, list[int]], overlap: float) -> tuple[float, ...] | None:
    """Shares of the words of question and answer that ``passage`` repeats in order, if it repeats enough.

    That is the share ``overlap`` of all words and of each part, where one
    changed word is never too much for a part of several words.  An item stored
    as ``one_text`` is looked for as a whole, and less of each part is enough.
    """
    parts = question, answer
    each = min(overlap, GUESSED_PART_OVERLAP) if one_text else overlap

    def enough(found: list[int]) -> bool:
        return (sum(found) >= overlap * sum(map(len, parts)) - 1e-9
                and all(not p or n and len(p) - n <= max(1, (1 - each) * len(p) + 1e-9) for p, n in zip(parts, found)))

    if not enough([sum(w in places for w in p) for p in parts]):
        return None
    if one_text:
        in_order = words_in_order(question + answer, passage, places)
        in_question = sum(i < len(question) for i in in_order)
        found = [in_question, len(in_order) - in_question]
    else:
        found = [len(words_in_order(p, passage, places)) for p in parts]
    return tuple(n / len(p) if p else 1.0 for p, n in zip(parts, found)) if enough(found) else None


def entries(starts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Places of all postings of the given words."""
    sizes = starts[words + 1] - starts[words]
    return np.repeat(starts[words] - np.r_[0, np.cumsum(sizes)[:-1]], sizes) + np.arange(sizes.sum())


@dataclass(frozen=True)
class Postings:
    """Postings of items of similar length, in the order of their numbers, by word.

    ``shares`` are the shares of an item's own score that a word gives it;
    ``most`` is a word's largest share in any item, ``block_most`` its largest in
    a block of items.
    """

    starts: np.ndarray
    items: np.ndarray
    shares: np.ndarray
    most: np.ndarray
    block_starts: np.ndarray
    blocks: np.ndarray
    block_most: np.ndarray
    longest: int

    def retrieve(self, query: np.ndarray, least: float) -> np.ndarray:
        """Items to which the distinct words of the query give at least the share ``least``."""
        if self.most[query].sum() < least:
            return np.empty(0, np.int64)
        at = entries(self.block_starts, query)
        bound = np.bincount(self.blocks[at], self.block_most[at])
        if bound.max() < least:
            return np.empty(0, np.int64)
        at = entries(self.starts, query)
        at = at[bound[self.items[at] // ITEMS_PER_BLOCK] >= least]
        return np.flatnonzero(np.bincount(self.items[at], self.shares[at]) >= least)


@dataclass(frozen=True)
class ItemIndex:
    """BM25 index of test items: numbers of their words, postings by length class, ids, shingles and words of question and answer.

    The words come with whether both parts were cut from one text.
    """

    words: dict[str, int]
    classes: list[Postings]
    ids: list
    parts: list[tuple[frozenset, frozenset]]
    texts: list[tuple[list[str], list[str], bool]]


def build_index(items: list[tuple[int, str | None, str | None]], k1: float = 1.2, b: float = 0.75) -> ItemIndex:
    """Index of (id, question, answer) texts; with a null answer the question text holds both."""
    read_items = []
    for item, question, answer in items:
        q, a = WORD.findall((question or "").lower()), WORD.findall((answer or "").lower())
        one_text = not a
        if one_text:
            q, a = question_and_answer(q)
        if q or a:
            read_items.append((len(q + a), Counter(q + a), item, frozenset(shingles(q)), frozenset(shingles(a)), (q, a, one_text)))
    read_items.sort(key=lambda x: x[0])
    holds = Counter(w for _, t, *_ in read_items for w in t)
    words = {w: i for i, w in enumerate(sorted(holds))}
    idf = {w: log(1 + (len(read_items) - n + 0.5) / (n + 0.5)) for w, n in holds.items()}
    mean = sum(n for n, *_ in read_items) / max(1, len(read_items))
    found = []
    for i, (length, t, *_) in enumerate(read_items):
        norm = k1 * (1 - b + b * length / mean)
        scores = {w: idf[w] * n * (k1 + 1) / (n + norm) for w, n in t.items()}
        own = sum(scores.values())
        found += [(words[w], i, s / own) for w, s in scores.items()]
    table = np.array(sorted(found) or np.empty((0, 3)), np.float64)
    every, width = np.arange(len(words) + 1), len(read_items) // ITEMS_PER_BLOCK + 1
    classes = []
    for numbers in np.array_split(np.arange(len(read_items)), LENGTH_CLASSES):
        if not len(numbers):
            continue
        word, item, share = table[(table[:, 1] >= numbers[0]) & (table[:, 1] <= numbers[-1])].T
        word, item = word.astype(np.int64), item.astype(np.int64)
        most = np.zeros(len(words))
        np.maximum.at(most, word, share)
        cells, of = np.unique(word * width + item // ITEMS_PER_BLOCK, return_inverse=True)
        block_most = np.zeros(len(cells))
        np.maximum.at(block_most, of, share)
        classes.append(Postings(np.searchsorted(word, every), item, share, most, np.searchsorted(cells // width, every),
                                cells % width, block_most, read_items[numbers[-1]][0]))
    return ItemIndex(words, classes, [x[2] for x in read_items], [x[3:5] for x in read_items], [x[5] for x in read_items])


def leaks(text: str | None, index: ItemIndex, least: float, overlap: float) -> list[tuple[int, float, float]]:
    """(item, share of the question, share of the answer) of every item that ``text`` repeats.

    Passages are twice as long as the longest item of a length class and start
    at every such length, so a copied item lies whole within one passage.
    """
    words = WORD.findall((text or "").lower())
    if not words or not index.ids:
        return []
    numbers = np.fromiter(map(index.words.get, words, repeat(-1)), np.int64, len(words))
    known = numbers >= 0
    best: dict[int, tuple[float, float]] = {}
    for postings in index.classes:
        step = postings.longest
        worth = np.r_[0.0, np.cumsum(postings.most[numbers] * known)]
        ends = np.minimum(np.arange(len(words)) + step, len(words))
        # The most that any stretch as long as the longest item could give.
        hopeful = np.flatnonzero(worth[ends] - worth[:-1] >= least)
        for s in np.unique(hopeful // step) * step:
            e = min(s + 2 * step, len(words))
            query = np.unique(numbers[s:e])
            candidates = postings.retrieve(query[query >= 0], least)
            if not len(candidates):
                continue
            lengths = {len(next(iter(p))) for c in candidates for p in index.parts[c] if p}
            here = {tuple(words[i:i + n]) for n in lengths for i in range(s, e - n + 1)}
            places: dict[str, list[int]] = {}
            for i, w in enumerate(words[s:e]):
                places.setdefault(w, []).append(i)
            for c in candidates:
                shares = tuple(len(p & here) / len(p) if p else 1.0 for p in index.parts[c])
                if min(shares) < overlap:
                    shares = nearly_repeated(*index.texts[c], words[s:e], places, overlap)
                if shares:
                    best[c] = max(best.get(c, (0.0, 0.0)), shares)
    return [(index.ids[c], *shares) for c, shares in sorted(best.items())]


def find_leaks(docs: DataFrame, items: DataFrame, question: str = "text", answer: str | None = None,
               least: float = 0.7, overlap: float = 0.8, text: str = "text") -> DataFrame:
    """One row per document row and benchmark item that it repeats.

    Returns ``row_address`` (the row's place in the stored table), ``doc_id``,
    ``item_id``, ``question_share`` and ``answer_share``.  ``least`` is the share
    of an item's own BM25 score a passage must reach, ``overlap`` the share of
    question and of answer it must repeat, in five-word runs or in words that
    stand in order at one place.  Of an item without an answer of its own it must
    repeat that share as a whole.  Null and blank texts and items match nothing,
    nor do empty tables; repeated documents and items are each reported.
    """
    spark = docs.sparkSession
    rows = items.select("item_id", F.col(question).alias("question"),
                        (F.col(answer) if answer else F.lit(None).cast("string")).alias("answer"))
    parts = max(1, -(-rows.count() // ITEMS_AT_ONCE))
    part = F.pmod(F.xxhash64("item_id", "question", row_address(items)), F.lit(parts))
    bodies = docs.select(row_address(docs).alias("row_address"), F.col("doc_id").cast("long").alias("doc_id"),
                         F.col(text).alias("body"))

    def search(number: int) -> DataFrame:
        shared = spark.sparkContext.broadcast(build_index(
            [tuple(r) for r in rows.where(part == number).collect()]))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for addresses, ids, texts in column_batches(batches, "row_address", "doc_id", "body"):
                found = [(a, i, *x) for a, i, t in zip(addresses, ids, texts)
                         for x in leaks(t, shared.value, least, overlap)]
                columns = list(zip(*found)) or [()] * 5
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, (pa.int64(),) * 3 + (pa.float64(),) * 2)],
                                      ["row_address", "doc_id", "item_id", "question_share", "answer_share"])

        return bodies.mapInArrow(
            run, "row_address long, doc_id long, item_id long, question_share double, answer_share double")

    found = search(0)
    for number in range(1, parts):
        found = found.unionByName(search(number))
    return found


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the rows that repeat a benchmark item."""
    return select_rows(docs, find_leaks(docs, items), "left_anti")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it repeats."""
    return find_leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark")).drop("row_address")
