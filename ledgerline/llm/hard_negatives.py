"""Hard negatives for embedding training, with scores bounded along a spanning tree of the anchors.

For every anchor the positives are its closest rows of the same label; hard
negatives of a positive are the closest rows of other labels that score at most
as high as the positive, and at least a share of it.

Anchors that lie close together have similar scores.  If a candidate's score at
one anchor is known, its score at another differs by at most the distance of
the two anchors times the candidate's norm.  The anchors of a block are
therefore joined by a minimum spanning tree, and scores are bounded from parent
to child.  A candidate is scored exactly at a child only where its bounds reach
into the child's window: the scores that could still make a place among the
best.

Anchors come in blocks and candidates in pieces, and every block meets every
piece in a task of its own, so that neither side has to fit into memory.  Each
task reports only its best few rows per anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.corpus import stored
from ledgerline.operators.ranking import top_n_per_group

ANCHORS_AT_ONCE = 1024
CANDIDATES_AT_ONCE = 8192
#: Candidates whose bounds at all anchors of a block are held at once.
BATCH_ROWS = 4096
NOTHING = np.iinfo(np.int64).min


def spanning_tree(vectors: np.ndarray) -> list[tuple[int, int, float]]:
    """(anchor, parent, distance) in an order that has parents first; the root is its own parent."""
    near = np.full(len(vectors), np.inf)
    parent = np.zeros(len(vectors), np.int64)
    outside, at, tree = np.ones(len(vectors), bool), 0, [(0, 0, 0.0)]
    for _ in range(len(vectors) - 1):
        outside[at] = False
        distance = np.sqrt(((vectors - vectors[at]) ** 2).sum(axis=1))
        closer = outside & (distance < near)
        near[closer], parent[closer] = distance[closer], at
        at = int(np.argmin(np.where(outside, near, np.inf)))
        tree.append((at, int(parent[at]), float(near[at])))
    return tree


def bounded_scores(anchors: np.ndarray, tree: list[tuple[int, int, float]], vectors: np.ndarray,
                   allowed: Callable[[int], np.ndarray], least: Callable[[int], float],
                   most: Callable[[int], float]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per anchor, the (rows, scores) of ``vectors`` that are ``allowed`` and may score from ``least`` to ``most``.

    Bounds pass from parent to child; where a row is scored, its bounds close to the score itself.
    """
    norms = np.sqrt((vectors ** 2).sum(axis=1)) * (1 + 1e-12)
    low, high = np.empty((2, len(anchors), len(vectors)))
    for at, parent, distance in tree:
        if at == parent:
            low[at] = high[at] = vectors @ anchors[at]
        else:
            reach = distance * (1 + 1e-12) * norms + 1e-6
            low[at], high[at] = low[parent] - reach, high[parent] + reach
        rows = np.flatnonzero(allowed(at) & (high[at] >= least(at)) & (low[at] <= most(at)))
        scores = vectors[rows] @ anchors[at]
        low[at, rows] = high[at, rows] = scores
        yield at, rows, scores


def best(scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores, ties by smaller id."""
    if len(scores) > 4 * n:
        floor = np.partition(scores, len(scores) - n)[len(scores) - n]
        kept = np.flatnonzero(scores >= floor)
        return kept[np.lexsort((ids[kept], -scores[kept]))[:n]]
    return np.lexsort((ids, -scores))[:n]


def usable(rows: DataFrame, scale: int) -> DataFrame:
    """(``vec_id``, ``label``, ``vector``) of rows that have a label and only finite components, in whole numbers.

    Of rows with one id the one with the greatest label and vector counts.
    """
    sound = F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("vector", lambda x: F.floor(x * F.lit(float(scale))).cast("double"))
    return (rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                        F.col("embedding").cast("array<double>").alias("vector"))
            .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound)
            .groupBy("vec_id").agg(F.max(F.struct("label", whole.alias("vector"))).alias("row"))
            .select("vec_id", "row.label", "row.vector"))


def met(anchors: DataFrame, rows: DataFrame, anchor_count: int, row_count: int) -> DataFrame:
    """Every block of ``anchors`` beside every piece of ``rows``, one pair after the other, anchors first.

    ``anchors`` has ``windows``, the scores of known positives; rows have none.
    """
    blocks, pieces = (max(1, -(-n // most)) for n, most in ((anchor_count, ANCHORS_AT_ONCE), (row_count, CANDIDATES_AT_ONCE)))

    def dealt(table: DataFrame, own: str, own_parts: int, other: str, other_parts: int, candidate: bool) -> DataFrame:
        return (table.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_parts)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_parts - 1).cast("long"))))
                .select((F.col("block") * pieces + F.col("piece")).alias("pair"), F.lit(candidate).alias("candidate"),
                        "vec_id", "label", "vector", "windows"))

    both = dealt(anchors, "block", blocks, "piece", pieces, False).unionByName(
        dealt(rows.withColumn("windows", F.lit(None).cast("array<long>")), "piece", pieces, "block", blocks, True))
    return both.repartition(blocks * pieces, "pair").sortWithinPartitions("pair", "candidate")


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of a list column; shorter vectors are filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    filled = np.zeros((len(lengths), max(lengths, default=0)))
    filled[np.arange(filled.shape[1]) < lengths[:, None]] = values
    return filled


def same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, b))


class Block:
    """Anchors of one block, their tree, and the best rows found for them so far."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, windows: list, keep: int, share: float):
        self.ids, self.labels, self.vectors, self.windows = ids, labels, vectors, windows
        self.tree, self.keep, self.share = spanning_tree(vectors) if len(ids) else [], keep, share
        self.found: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

    def add(self, at: int, score: int, ids: np.ndarray, scores: np.ndarray) -> None:
        """Keep the best of what was known for this anchor and positive score and of these rows."""
        if len(ids):
            known = self.found.get((at, score), (np.empty(0, np.int64), np.empty(0)))
            ids, scores = np.r_[known[0], ids], np.r_[known[1], scores]
            first = best(scores, ids, self.keep)
            self.found[at, score] = ids[first], scores[first]

    def floor(self, at: int) -> float:
        """Score below which no row can become a positive any more."""
        _, scores = self.found.get((at, NOTHING), (None, ()))
        return scores[-1] if len(scores) == self.keep else -np.inf

    def meet(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        anchors, vectors = same_width(self.vectors, vectors)
        if self.windows[0] is None:
            for at, rows, scores in bounded_scores(
                    anchors, self.tree, vectors, lambda a: (labels == self.labels[a]) & (ids != self.ids[a]),
                    self.floor, lambda a: np.inf):
                self.add(at, NOTHING, ids[rows], scores)
            return
        for at, rows, scores in bounded_scores(
                anchors, self.tree, vectors, lambda a: labels != self.labels[a],
                lambda a: self.share * min(self.windows[a]) - 1, lambda a: max(self.windows[a])):
            for score in self.windows[at]:
                inside = (100 * scores <= 100 * score) & (100 * scores >= round(100 * self.share) * score)
                self.add(at, score, ids[rows[inside]], scores[inside])

    def rows(self) -> pa.RecordBatch:
        out = [(self.ids[at], score, i, int(s)) for (at, score), (ids, scores) in self.found.items() for i, s in zip(ids, scores)]
        columns = zip(*out) if out else ((), (), (), ())
        return pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "positive_score", "vec_id", "score"])


def best_rows(pairs: DataFrame, keep: int, share: float) -> DataFrame:
    """Best rows of each pair of an anchor block and a piece: (``anchor_id``, ``positive_score``, ``vec_id``, ``score``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, waiting, block = None, [], None
        for batch in batches:
            pairs_of = batch.column("pair").to_numpy()
            for start in np.flatnonzero(np.r_[True, pairs_of[1:] != pairs_of[:-1]]) if len(pairs_of) else ():
                part = batch.slice(start, int(np.searchsorted(pairs_of, pairs_of[start], side="right")) - start)
                if pairs_of[start] != pair:
                    if block:
                        yield block.rows()
                    pair, waiting, block = pairs_of[start], [], None
                n = part.num_rows - part.column("candidate").true_count
                if n:
                    waiting.append(part.slice(0, n))
                if n < part.num_rows:
                    if block is None and waiting:
                        anchors = pa.concat_batches(waiting)
                        block = Block(anchors.column("vec_id").to_numpy(), anchors.column("label").to_numpy(),
                                      matrix(anchors.column("vector")), anchors.column("windows").to_pylist(), keep, share)
                    for at in range(n, part.num_rows if block else 0, BATCH_ROWS):
                        rows = part.slice(at, BATCH_ROWS)
                        block.meet(rows.column("vec_id").to_numpy(), rows.column("label").to_numpy(), matrix(rows.column("vector")))
        if block:
            yield block.rows()

    return pairs.mapInArrow(run, "anchor_id long, positive_score long, vec_id long, score long")


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, share: float = 0.8,
                   scale: int = 256) -> DataFrame:
    """Up to ``negatives`` hard negatives for each of the up to ``positives`` closest rows of every anchor.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``; other columns are not
    used.  Components are multiplied by ``scale`` and rounded down, so scores
    (inner products) are whole numbers, exact up to 2^53.  Higher scores come
    first, ties by smaller ``vec_id``.  A negative scores at most as high as the
    positive and at least ``share`` of it (in whole percent), so positives with
    scores below zero have none.

    Rows without label or vector, or with a missing or infinite component, take
    no part.  Of repeated ids one row counts; missing components at the end of a
    shorter vector count as zero.  An empty table gives no rows.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    sound = stored(usable(rows, scale), "vectors")
    anchors = sound.where(is_anchor)
    counts = anchors.count(), sound.count()
    order = [F.desc("score"), F.asc("vec_id")]
    unknown = anchors.withColumn("windows", F.lit(None).cast("array<long>"))
    closest = stored(top_n_per_group(best_rows(met(unknown, sound, *counts), positives, share),
                                     ["anchor_id"], positives, order), "positives")
    windows = closest.where("score >= 0").groupBy("anchor_id").agg(F.collect_set("score").alias("windows"))
    known = anchors.join(windows, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    found = top_n_per_group(best_rows(met(known, sound, *counts), negatives, share),
                            ["anchor_id", "positive_score"], negatives, order)
    return (closest.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
            .join(found.select("anchor_id", "positive_score", F.col("vec_id").alias("negative_id"),
                               F.col("score").alias("negative_score"), "rank"), ["anchor_id", "positive_score"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
