"""Fits of L2-penalised linear models whose terms far outnumber their documents.

At the optimum a class's weights are a sum of document vectors, so a fit needs
one coefficient per document and class, not one per term.  The documents' term
weights lie in blocks of terms on the executors; the optimiser on the driver
sees documents' coefficients and scores only, however large the vocabulary.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame

from fabula import session

# Documents for each block of terms: the more documents, the fewer terms in a block, so that blocks keep their size.
BLOCK_DOCUMENTS = 20_000


def _by_block(docs, n_blocks: int):
    """(block, (documents, terms, weights)) of some numbered documents."""
    docs = [(i, row["features"]) for row, i in docs]
    if not docs:
        return
    rows = np.repeat(np.array([i for i, _ in docs], np.int32), [len(v.indices) for _, v in docs])
    terms = np.concatenate([v.indices for _, v in docs]).astype(np.int32)
    weights = np.concatenate([v.values for _, v in docs])
    order = np.argsort(terms % n_blocks, kind="stable")
    cuts = np.searchsorted((terms % n_blocks)[order], np.arange(n_blocks + 1))
    for b in range(n_blocks):
        part = order[cuts[b]:cuts[b + 1]]
        yield b, (rows[part], terms[part], weights[part])


def _sorted_block(pieces):
    """(documents, weights, terms, where each term starts, its length), by term."""
    rows, terms, weights = (np.concatenate(x) for x in zip(*pieces))
    order = np.argsort(terms, kind="stable")
    terms, starts, lengths = np.unique(terms[order], return_index=True, return_counts=True)
    return rows[order], weights[order], terms, starts, lengths


def _term_weights(block, coefficients: np.ndarray) -> list[np.ndarray]:
    """Per class the weights of the block's terms: documents' coefficients times their term weights."""
    rows, weights, terms, starts, _ = block
    return [np.add.reduceat(weights * c[rows], starts) if len(terms) else np.zeros(0) for c in coefficients]


def _scores(block, coefficients: np.ndarray) -> np.ndarray:
    """Per class what the block's terms add to each document's score."""
    rows, weights, _, _, lengths = block
    return np.stack([np.bincount(rows, np.repeat(w, lengths) * weights, coefficients.shape[1])
                     for w in _term_weights(block, coefficients)])


class Documents:
    """Labelled documents of a fit, with their term weights in cached blocks of terms."""

    def __init__(self, data: DataFrame):
        """``data`` has features, label_id and w."""
        data = session.cut_lineage(data)
        known = data.select("label_id", "w").toPandas()
        self.labels, self.w = known["label_id"].to_numpy(int), known["w"].to_numpy(float)
        self.context = data.sparkSession.sparkContext
        numbered = data.select("features").rdd.zipWithIndex()
        n_blocks = max(self.context.defaultParallelism, -(-len(self.w) // BLOCK_DOCUMENTS))
        self.blocks = numbered.mapPartitions(lambda docs: _by_block(docs, n_blocks)) \
            .groupByKey(n_blocks, lambda b: b).mapValues(_sorted_block).values().persist(StorageLevel.MEMORY_AND_DISK)

    def scores(self, coefficients: np.ndarray) -> np.ndarray:
        """Scores of all documents (classes by documents) under the weights that the coefficients stand for."""
        sent = self.context.broadcast(coefficients)
        total = self.blocks.map(lambda block: _scores(block, sent.value)).treeReduce(np.add)
        sent.destroy()
        return total

    def weights(self, spark, coefficients: np.ndarray) -> DataFrame:
        """(term_id, weights): each term's weight in every class; frees the blocks."""
        sent = self.context.broadcast(coefficients)

        def rows(block):
            return zip(block[2].tolist(), np.stack(_term_weights(block, sent.value), 1).tolist())
        table = session.cut_lineage(spark.createDataFrame(self.blocks.flatMap(rows), "term_id int, weights array<double>"))
        self.blocks.unpersist()
        return table


def minimise(documents: Documents, loss, start, tol: float, max_iter: int, memory: int = 10):
    """Coefficients, their scores and intercepts that minimise 0.5 |W|^2 + loss(scores + intercepts).

    ``loss`` gives the value and its slopes by score.  ``start`` is such a
    triple.  The method is L-BFGS on the weights W, each held as documents'
    coefficients with the scores these give; the step length is searched on
    the driver, so an iteration passes the blocks once.  The objective ends
    within the share ``tol`` of its minimum: it exceeds that by half the
    squared gradient at most.
    """
    scale = float(documents.w.sum())  # intercepts move all scores at once, so they take smaller steps
    dot = lambda p, q: float((p[0] * q[1]).sum() + scale * (p[2] * q[2]).sum())
    add = lambda p, t, q: tuple(a + t * b for a, b in zip(p, q))
    point, pairs, last = start, [], None
    for _ in range(max_iter):
        value, slopes = loss(point[1] + point[2])
        gradient = (point[0] + slopes, point[1] + documents.scores(slopes), slopes.sum(1, keepdims=True) / scale)
        if last:
            s, y = add(point, -1, last[0]), add(gradient, -1, last[1])
            if dot(s, y) > 0:
                pairs = [*pairs, (s, y, dot(s, y))][-memory:]
        if dot(gradient, gradient) <= tol * (value + 0.5 * float((point[0] * point[1]).sum())):
            break
        step, used = gradient, []
        for s, y, sy in reversed(pairs):
            used.append(dot(s, step) / sy)
            step = add(step, -used[-1], y)
        if pairs:
            s, y, sy = pairs[-1]
            step = tuple(a * (sy / dot(y, y)) for a in step)
        for s, y, sy in pairs:
            step = add(step, used.pop() - dot(y, step) / sy, s)
        step = tuple(-a for a in step)
        last = point, gradient
        point = add(point, _length(point, step, loss), step)
    return point


def _length(point, step, loss) -> float:
    """How far to go along ``step``: where the objective's slope has almost vanished."""
    linear, square = float((point[0] * step[1]).sum()), float((step[0] * step[1]).sum())
    moved = step[1] + step[2]

    def slope(t):
        return linear + t * square + float((loss(point[1] + point[2] + t * moved)[1] * moved).sum())
    low, at_low, high, at_high = 0.0, slope(0.0), 1.0, slope(1.0)
    enough = 0.1 * abs(at_low)
    while at_high < -enough and high < 1e6:
        low, at_low, high = high, at_high, 2 * high
        at_high = slope(high)
    for _ in range(30):
        if abs(at_high) <= enough:
            return high
        t = low + (high - low) * min(0.9, max(0.1, at_low / (at_low - at_high)))
        at = slope(t)
        if abs(at) <= enough:
            return t
        low, at_low, high, at_high = (t, at, high, at_high) if at < 0 else (low, at_low, t, at)
    return low or high
