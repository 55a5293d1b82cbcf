"""Toxic passages by maximum-scoring segments of word log-odds.

Each word scores the log-odds of standing in a toxic text. Its counts are smoothed
by a Dirichlet prior centred on the words that begin alike, and theirs on all words,
so an unseen inflection of a toxic word still scores high and a rare harmless word
stays near zero. A drift makes harmless text score negative on average. One linear
scan finds all maximal segments of positive score. How high the best segments of a
harmless text of some length rise follows an extreme-value law. Scores are measured
against it, and a logistic curve turns the result into a probability.

Words are counted in a table of fixed size by hash, so the model's size doesn't
depend on the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.llm import scan
from newslens.llm.decontaminate import WORD
from newslens.session import ship_package

CELLS = 1 << 18
#: Beginnings of words, in bytes, from general to specific; the whole word comes last.
STEMS = (4, 6)
PRIOR = 10.0
DRIFT = 1.0
#: Labelled texts that the model is fitted to, at most.
MAX_LABELLED = 200_000


@dataclass
class Model:
    """Word counts in toxic and other texts, the extreme-value law's scale and size, and the logistic curve."""

    toxic: np.ndarray
    other: np.ndarray
    scale: float = 1.0
    size: float = 1.0
    slope: float = 1.0
    shift: float = 0.0


def _cells(s: scan.Scan) -> list[np.ndarray]:
    """The table cells of each word's beginnings and of the word."""
    ends = [np.minimum(s.ends, s.starts + n) for n in STEMS] + [s.ends]
    return [((s.hash(s.starts, end) ^ np.uint64(i)) >> np.uint64(46)).astype(np.int64) for i, end in enumerate(ends)]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over a task's texts: cell, words in toxic texts, words in others."""
    counts = np.zeros((2, CELLS), dtype=np.int64)
    for batch in batches:
        for a, b in scan.text_slices(batch.column(0)):
            s = scan.Scan(batch.column(0).slice(a, b - a), WORD, lower=True)
            toxic = np.array(batch.column(1).slice(a, b - a).to_pylist(), dtype=bool)[s.doc]
            for cells in _cells(s):
                counts[0] += np.bincount(cells[toxic], minlength=CELLS)
                counts[1] += np.bincount(cells[~toxic], minlength=CELLS)
    used = np.flatnonzero(counts.sum(axis=0))
    for at in range(0, len(used), 50_000):
        cells = used[at : at + 50_000]
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts[0, cells]), pa.array(counts[1, cells])], names=["cell", "toxic", "other"])


def word_scores(s: scan.Scan, model: Model) -> np.ndarray:
    """Log-odds of each word against those of all words, less the drift."""
    every = model.toxic.sum() / max(1, model.toxic.sum() + model.other.sum())
    every = min(max(every, 1e-6), 1 - 1e-6)
    share = np.full(len(s.starts), every)
    for cells in _cells(s):
        toxic, other = model.toxic[cells], model.other[cells]
        share = (toxic + PRIOR * share) / (toxic + other + PRIOR)
    return np.log(share / (1 - share)) - np.log(every / (1 - every)) - DRIFT


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal segments of positive score (start, end, score), in linear time.

    Each candidate keeps the running total before and after it. A new positive word
    joins the nearest earlier candidate that began lower and ended lower, with all
    between them; otherwise it stands alone.
    """
    total = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float, int]] = []  # start, end, before, after, nearest candidate that began lower
    for i in np.flatnonzero(scores > 0).tolist():
        start, end, before, after = i, i + 1, float(total[i]), float(total[i + 1])
        while True:
            lower = len(found) - 1
            while lower >= 0 and found[lower][2] >= before:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= after:
                found.append((start, end, before, after, lower))
                break
            start, _, before, _, _ = found[lower]
            del found[lower:]
    return [(start, end, after - before) for start, end, before, after, _ in found]


def _evidence(texts: pa.Array, model: Model) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
    """Number of words and segments of each text."""
    s = scan.Scan(texts, WORD, lower=True)
    scores = word_scores(s, model)
    for a, b in zip(s.first[:-1].tolist(), s.first[1:].tolist(), strict=True):
        yield b - a, segments(scores[a:b])


def _surprise(words: np.ndarray, scores: np.ndarray, model: Model) -> np.ndarray:
    """Log of how much a segment score exceeds what harmless texts of that many words reach by chance."""
    return model.scale * scores - np.log(model.size * np.maximum(words, 1))


def _joined(found: list[tuple[int, int, float]], scale: float) -> float:
    """One score for all segments of a text: the best one, raised by the others."""
    scores = np.array([0.0, *[score for _, _, score in found]])
    return float(np.logaddexp.reduce(scale * scores) / scale)


def fit(documents: DataFrame, labels: DataFrame, text: str = "text", max_labelled: int = MAX_LABELLED) -> Model:
    """Fit the model to labelled texts.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null rows are left out, and of
    several labels for an id the highest counts). If there are more than
    ``max_labelled``, those with the lowest hashes of their ids are taken. Half of
    them give the word counts, the others the curves, so that words seen in only one
    text don't flatter it. Without labels of both kinds all texts score alike.
    """
    ship_package(documents.sparkSession)
    chosen = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id")
    chosen = chosen.orderBy(order, "doc_id").limit(max_labelled).withColumn("half", F.pmod(F.shiftright(order, 7), F.lit(2)))
    rows = documents.select("doc_id", F.col(text).cast("string").alias("text"))
    # The labels' number is limited above, so the texts stay where they are.
    rows = rows.join(F.broadcast(chosen), "doc_id").select("text", (F.col("toxic") > 0).alias("toxic"), "half")
    counted = rows.where("half = 0").select("text", "toxic").mapInArrow(_count, "cell long, toxic long, other long")
    cells = counted.groupBy("cell").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).toArrow()
    model = Model(np.zeros(CELLS), np.zeros(CELLS))
    at = cells.column("cell").to_numpy()
    model.toxic[at], model.other[at] = cells.column("toxic").to_numpy(), cells.column("other").to_numpy()

    def best(texts: pa.Array) -> list:
        found = list(_evidence(texts, model))
        scores = [[score for _, _, score in segments] for _, segments in found]
        return [pa.array([n for n, _ in found]), pa.array(scores, pa.list_(pa.float64()))]

    scored = scan.map_texts(rows.where("half = 1"), "text", ["toxic"], "words long, scores array<double>", best).toPandas()
    if scored.toxic.nunique() < 2:
        return model
    words, toxic = scored.words.to_numpy(), scored.toxic.to_numpy(dtype=float)
    top = np.array([max(s, default=0.0) for s in scored.scores])
    model.scale, model.size = _extreme_value(words[toxic == 0], top[toxic == 0])
    joined = np.array([_joined([(0, 0, x) for x in s], model.scale) for s in scored.scores])
    model.slope, model.shift = _logistic(_surprise(words, joined, model), toxic)
    return model


def _extreme_value(words: np.ndarray, top: np.ndarray) -> tuple[float, float]:
    """Scale and size of the law that the best segment of a harmless text follows, by moments."""
    length, scale = np.log(np.maximum(words, 1)), 1.0
    for _ in range(50):
        scale = min(max(np.pi / np.sqrt(6) / max(float(np.std(top - length / scale)), 1e-3), 0.2), 5.0)
    return scale, float(np.exp(scale * np.mean(top - length / scale) - np.euler_gamma))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve of ``y`` over ``x``, by Newton's steps on a slightly penalised likelihood."""
    design, beta = np.stack([x, np.ones_like(x)], axis=1), np.array([0.0, np.log(max(y.mean(), 1e-6))])
    penalty = np.array([1e-2, 1e-4])
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (y - p) - penalty * beta
        curve = (design * (p * (1 - p))[:, None]).T @ design + np.diag(penalty)
        beta = beta + np.clip(np.linalg.solve(curve, slope), -1, 1)
    return float(beta[0]), float(beta[1])


def score(documents: DataFrame, model: Model, carry: list[str], text: str = "text", chance: float = 0.01) -> DataFrame:
    """``carry``, ``score`` (0 to 1), and the ``passages`` of every whole text.

    A passage is a segment that harmless texts of this length reach with a
    probability of at most ``chance``, given as [first word, word after the last].
    An empty or null text has none and scores as a text without evidence.
    """

    def scores(texts: pa.Array) -> list:
        found = list(_evidence(texts, model))
        words = np.array([n for n, _ in found])
        joined = np.array([_joined(x, model.scale) for _, x in found])
        z = model.slope * _surprise(words, joined, model) + model.shift
        limit = -np.log(-np.log1p(-chance))
        passages = [
            [[a, b] for a, b, x in x_all if _surprise(np.array(n), np.array(x), model) >= limit] for n, x_all in found
        ]
        return [1 / (1 + np.exp(-np.clip(z, -30, 30))), pa.array(passages, pa.list_(pa.list_(pa.int32())))]

    return scan.map_texts(documents, text, carry, "score double, passages array<array<int>>", scores)
