"""Document quality scores learnt from preference pairs.

A Bradley-Terry model gives every document a strength that is linear in a few
text features; the chance that one document is preferred to another is the
logistic function of the difference of their strengths.  The weights minimise
the logistic loss over all pairs of a good and a poor labelled document, which
only see feature differences.  The cut between good and poor is the strength
quantile at the share of poor documents.

The pairs are never listed.  In every round of the fit Spark adds up the
labelled documents by narrow cells of strength, and the loss of all pairs
follows from the pairs of cells, whatever the number of documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.storage import stored

FEATURES = [
    "log_words", "log_word_bytes", "lower", "upper", "digit", "bang", "bar", "symbol", "stop_comma", "other_ascii",
    "short_words", "distinct_words", "distinct_triples", "top_word", "repeated_lines", "words_per_line",
]
# The score at the quality cut.
CUT_SCORE = 0.7
# Cells per unit of strength, narrow enough for the chances of pairs to be linear inside a cell.
CELLS_PER_UNIT = 16

_CLASSES = {
    "lower": b"abcdefghijklmnopqrstuvwxyz", "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789",
    "bang": b"!?", "bar": b"|", "symbol": b"#*$%&<>@^~=+_{}[]\\/", "stop_comma": b".,", "other_ascii": b"\"'()-:;`",
}
_CLASS_OF_BYTE = np.zeros((256, len(_CLASSES)))
for _column, _members in enumerate(_CLASSES.values()):
    _CLASS_OF_BYTE[list(_members), _column] = 1.0


def text_features(text: bytes) -> list[float]:
    """The values of ``FEATURES`` for a whole UTF-8 text; all zero without words."""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    n = len(words)
    size = sum(map(len, words))
    classes = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _CLASS_OF_BYTE / size
    counts = Counter(words)
    triples = len(set(zip(words, words[1:], words[2:]))) / (n - 2) if n > 2 else 1.0
    lines = [line for line in text.split(b"\n") if line.strip()]
    return [
        math.log(n),
        math.log(size / n),
        *classes.tolist(),
        sum(c for w, c in counts.items() if len(w) <= 3) / n,
        # Distinct words fall with length; the exponent takes most of that out.
        len(counts) / n**0.85,
        triples,
        max(counts.values()) / n,
        1 - len(set(lines)) / len(lines),
        math.log(n / len(lines)),
    ]


def document_features(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``features`` of every row of ``docs`` (``doc_id``, ``text``); a null text counts as empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(t or b"") for t in batch["text"].to_pylist()]
            yield pa.record_batch(
                [batch["doc_id"], pa.array(rows, pa.list_(pa.float64()))], names=["doc_id", "features"]
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(compute, "doc_id long, features array<double>")


@dataclass
class QualityModel:
    """Strength weights and the strength at which a document counts as good."""

    weights: list[float]
    cut: float

    def strength(self, features: Column) -> Column:
        terms = F.zip_with(features, F.array(*map(F.lit, self.weights)), lambda x, w: x * w)
        return F.aggregate(terms, F.lit(0.0), lambda a, b: a + b)

    def score(self, features: Column) -> Column:
        """Score from 0 to 1 that grows with the strength and is ``CUT_SCORE`` at the cut."""
        offset = math.log(CUT_SCORE / (1 - CUT_SCORE)) - self.cut
        return 1 / (1 + F.exp(-(self.strength(features) + offset)))


def cell_moments(labelled: DataFrame, weights: np.ndarray) -> dict[bool, np.ndarray]:
    """Sums over the good and over the poor rows of ``labelled`` (``features``, ``good``), by cells of strength.

    A cell's matrix adds up the products of ``(1, *features)`` with itself, so
    it holds the number of rows, the sums of features and those of their products.
    """
    width = len(weights) + 1

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[bool, int], np.ndarray] = {}
        for batch in batches:
            rows = np.ones((batch.num_rows, width))
            rows[:, 1:] = batch["features"].flatten().to_numpy().reshape(-1, width - 1)
            cells = np.floor(rows[:, 1:] @ weights * CELLS_PER_UNIT).astype(np.int64)
            good = batch["good"].to_numpy(zero_copy_only=False)
            order = np.lexsort((cells, good))
            starts = np.flatnonzero(np.diff(cells[order], prepend=0) | np.diff(good[order].astype(int), prepend=0))
            for part in np.split(order, starts[starts > 0]):
                if len(part):
                    key = bool(good[part[0]]), int(cells[part[0]])
                    sums[key] = sums.get(key, 0.0) + rows[part].T @ rows[part]
        yield pa.record_batch(
            [
                pa.array([good for good, _ in sums], pa.bool_()),
                pa.array([cell for _, cell in sums], pa.int64()),
                pa.array([m.ravel() for m in sums.values()], pa.list_(pa.float64())),
            ],
            names=["good", "cell", "moments"],
        )

    parts = labelled.select("features", "good").mapInArrow(add_up, "good boolean, cell long, moments array<double>")
    zeros = F.array_repeat(F.lit(0.0), width * width)
    total = F.aggregate(F.collect_list("moments"), zeros, lambda a, b: F.zip_with(a, b, lambda x, y: x + y))
    cells = parts.groupBy("good", "cell").agg(total.alias("moments")).toPandas().sort_values("cell")
    return {
        kind: np.array(cells["moments"][cells["good"] == kind].tolist()).reshape(-1, width, width)
        for kind in (True, False)
    }


def _loss_slopes(good: np.ndarray, poor: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient and Hessian of the mean logistic loss over all pairs, from the moments of both kinds' cells."""
    slope, curve = np.zeros(len(weights)), np.zeros((len(weights), len(weights)))
    n_poor, poor_sums = poor[:, 0, 0], poor[:, 0, 1:]
    poor_strength = poor_sums @ weights / n_poor
    # How features and strength vary together inside a cell, where chances are taken as linear in strength.
    poor_inside = poor[:, 1:, 1:] @ weights - poor_sums * poor_strength[:, None]
    for some in np.array_split(good, len(good) // 256 + 1):
        n_good, good_sums = some[:, 0, 0], some[:, 0, 1:]
        strength = good_sums @ weights / n_good
        inside = some[:, 1:, 1:] @ weights - good_sums * strength[:, None]
        gaps = strength[:, None] - poor_strength
        lost = 1 / (1 + np.exp(np.clip(gaps, -500, 500)))
        bend = lost * (1 - lost)
        slope -= (lost @ n_poor) @ good_sums - (n_good @ lost) @ poor_sums
        slope += (bend @ n_poor) @ inside + (n_good @ bend) @ poor_inside
        mixed = good_sums.T @ bend @ poor_sums
        curve += np.tensordot(bend @ n_poor, some[:, 1:, 1:], 1) + np.tensordot(n_good @ bend, poor[:, 1:, 1:], 1)
        curve -= mixed + mixed.T
    pairs = good[:, 0, 0].sum() * n_poor.sum()
    return slope / pairs, curve / pairs


def strength_quantile(strengths: DataFrame, share: float) -> float:
    """The exact quantile of the column ``strength``, interpolated between neighbours.

    Rows are counted by narrow cells first, so only the distinct values of the
    cells around the quantile are collected.
    """
    cell = F.floor(F.col("strength") * 1000)
    cells = strengths.groupBy(cell.alias("cell")).count().toPandas().sort_values("cell")
    ends = cells["count"].cumsum()
    place = share * (int(ends.iloc[-1]) - 1)
    low, high = math.floor(place), math.ceil(place)
    near = cells[(ends > low) & (ends - cells["count"] <= high)]
    before = int(ends[near.index[0]] - near["count"].iloc[0])
    values = strengths.filter(cell.isin(near["cell"].tolist())).groupBy("strength").count().toPandas()
    values = values.sort_values("strength")
    at = np.searchsorted(before + values["count"].cumsum().to_numpy(), [low, high], side="right")
    below, above = values["strength"].to_numpy()[at]
    return float(below + (above - below) * (place - low))


def fit_preferences(labelled: DataFrame, penalty: float = 1e-3) -> QualityModel:
    """Fit a model to all rows of ``labelled`` (``features``, ``good``); without both kinds all strengths are equal."""
    width = len(FEATURES)
    cells = cell_moments(labelled, np.zeros(width))
    if not len(cells[True]) or not len(cells[False]):
        return QualityModel([0.0] * width, 1.0 if len(cells[False]) else 0.0)
    whole = cells[True][0] + cells[False][0]
    mean = whole[0, 1:] / whole[0, 0]
    spread = np.sqrt(np.maximum(np.diag(whole)[1:] / whole[0, 0] - mean**2, 0.0))
    # A feature that is the same everywhere gets no weight.
    scale = np.where(spread > 1e-6 * (1 + np.abs(mean)), spread, np.inf)
    standard = np.eye(width + 1)
    standard[1:, 0] = -mean / scale
    standard[1:, 1:] = np.diag(1 / scale)
    weights = np.zeros(width)
    for _ in range(50):
        good, poor = (standard @ cells[kind] @ standard.T for kind in (True, False))
        slope, curve = _loss_slopes(good, poor, weights)
        step = np.linalg.solve(curve + penalty * np.eye(width), slope + penalty * weights)
        weights -= step * min(1.0, 2.0 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-3:
            break
        cells = cell_moments(labelled, weights / scale)
    # Rounding hides in which order Spark added up the rows.
    model = QualityModel(np.round(weights / scale, 8).tolist(), 0.0)
    strengths = labelled.select(model.strength(F.col("features")).alias("strength"))
    model.cut = strength_quantile(strengths, float(cells[False][:, 0, 0].sum() / whole[0, 0]))
    return model


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``score``, ``predicted``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 poor; others are
    ignored).  The model is fitted on all labelled documents.  ``predicted`` is
    1 from a score of ``CUT_SCORE`` on.  An empty or null text has features of zero and is
    scored like any other.  Repeated rows are scored one by one, and other
    columns are ignored.
    """
    described = stored(document_features(docs), "text-features")
    marked = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    labelled = described.join(marked, "doc_id").select("features", (F.col("quality") == 1).alias("good"))
    model = fit_preferences(stored(labelled, "labelled-features"))
    scored = described.select("doc_id", model.score(F.col("features")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= CUT_SCORE).cast("int"))
