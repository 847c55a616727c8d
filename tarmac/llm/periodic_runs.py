"""Runs of words that repeat with a period, found by seeds extended along diagonals.

In a run of period q, every word equals the one q places on.  Drawn as a dot
plot of the text against itself, a run is an unbroken stretch of the diagonal
at lag q.  A run of at least three periods leaves a stretch of at least 2q
words there, so a seed of as many words as the next power of two above q fits
into every stretch.

Seeds are word sequences of 16, 32, 64, ... words that occur twice or more in
a document, each length serving the lags from half of it up.  A seed longer
than the period holds a whole period.  Its next occurrence in the run is
therefore exactly one period on, and only neighbouring occurrences have to be
paired, however often a sequence occurs.  For the same reason such a pair never
shows a multiple of a smaller period.

A pair is extended both ways along its diagonal.  A table of how far each lag
has been covered keeps the other pairs of the same stretch from being extended
again, so the work grows with the text and not with the number of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.memory import in_runs

LEAST_WORDS = 24
LEAST_PERIODS = 3
# Lags below the shortest seed's length share that seed.
SHORTEST_SEED = 16
_ALONE = 0


def _repeated_ranks(*keys: np.ndarray) -> np.ndarray:
    """Equal numbers for equal tuples of ``keys``; ``_ALONE`` for tuples that occur once or hold ``_ALONE``."""
    usable = np.flatnonzero(np.all([k != _ALONE for k in keys], axis=0))
    ranks = np.zeros(len(keys[0]), np.int64)
    joined = keys[0][usable]
    for key in keys[1:]:
        joined = joined * (int(key.max(initial=0)) + 1) + key[usable]
    order = np.argsort(joined, kind="stable")
    ordered = joined[order]
    first = np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)]
    group = np.cumsum(first)
    repeated = np.bincount(group)[group] > 1 if len(group) else first
    ranks[usable[order[repeated]]] = np.cumsum(first & repeated)[repeated]
    return ranks


def _reach(words: np.ndarray, at: int, lag: int, step: int) -> int:
    """How many places from ``at`` on, in the direction of ``step``, hold the same word as ``lag`` places later."""
    reached, size = 0, 64
    while True:
        if step > 0:
            low, high = at + reached, min(at + reached + size, len(words) - lag)
        else:
            low, high = max(0, at - reached - size + 1), at - reached + 1
        same = (words[low:high] == words[low + lag : high + lag])[::step]
        if not same.all():
            return reached + int(np.argmin(same))
        reached += len(same)
        if len(same) < size:
            return reached
        size *= 2


def word_runs(documents: np.ndarray, words: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in ``words``, sorted by start, then period.

    ``documents`` and ``words`` are positive numbers for the document and the
    word at every place.  Documents follow each other with one word of a
    number of its own between them, so no run crosses into the next.
    """
    runs = []
    ranks, size = _repeated_ranks(documents, words), 1
    covered: dict[int, int] = {}
    while ranks.any():
        if size >= SHORTEST_SEED:
            places = np.flatnonzero(ranks)
            places = places[np.argsort(ranks[places], kind="stable")]
            lags = np.diff(places)
            least = size // 2 if size > SHORTEST_SEED else 1
            paired = (np.diff(ranks[places]) == 0) & (lags >= least) & (lags < size)
            starts, lags = places[:-1][paired], lags[paired]
            order = np.lexsort((starts, lags))
            starts, lags = starts[order], lags[order]
            # Neighbouring pairs of one lag lie in one stretch; only the first of them is looked at.
            fresh = np.append(True, (np.diff(starts) > 1) | (np.diff(lags) > 0))[: len(starts)]
            for start, lag in zip(starts[fresh].tolist(), lags[fresh].tolist()):
                if start < covered.get(lag, 0):
                    continue
                first = start + 1 - _reach(words, start, lag, -1)
                covered[lag] = end = start + _reach(words, start, lag, 1)
                length = end - first + lag
                if length >= max(LEAST_WORDS, LEAST_PERIODS * lag):
                    runs.append((first, length, lag))
        following = np.append(ranks[size:], np.zeros(min(size, len(ranks)), np.int64))
        ranks, size = _repeated_ranks(ranks, following), 2 * size
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _text_runs(texts: list[bytes]) -> list[list[tuple[int, int, int]]]:
    """The runs of every text; places count its words from 0."""
    # A mark before every text keeps it apart from the text before it.
    stripped = [t.strip() for t in texts]
    marked = pa.array([b"| " + t if t else b"|" for t in stripped], pa.binary()).cast(pa.string())
    split = pc.ascii_split_whitespace(marked)
    words = split.values.dictionary_encode().indices.to_numpy().astype(np.int64) + 1
    offsets = split.offsets.to_numpy().astype(np.int64)
    marks, numbers = offsets[:-1], np.arange(1, len(texts) + 1)
    documents = np.repeat(numbers, np.diff(offsets))
    documents[marks] = len(texts) + numbers
    words[marks] = len(words) + numbers
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, length, period in word_runs(documents, words):
        text = int(documents[start]) - 1
        found[text].append((start - int(marks[text]) - 1, length, period))
    return found


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """``words`` joined by spaces, with only the first period of every run."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[k] for k in np.flatnonzero(kept).tolist()]
    return b" ".join(words)


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of repeated word sequences in every row of ``docs`` (``doc_id``, ``text``).

    Words are separated by ASCII white space and compared as they are written.
    A run is a stretch of at least 24 words and three periods in which every
    word equals the one a period later, and which no word beside it continues;
    its period is the smallest one.  Returns ``doc_id``, ``runs`` (array of
    ``start``, ``length`` and ``period`` in words, sorted by start, then
    period) and ``collapsed``, the words joined by single spaces without those
    that lie in any run behind its first period.

    A null or empty text has no runs and an empty ``collapsed``.  Repeated rows
    are searched one by one, rows without ``doc_id`` are kept, and other
    columns are ignored.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch["text"].to_pylist()]
            runs = [found for part in in_runs(texts) for found in _text_runs(part)]
            short = [collapsed(text.split(), found).decode() for text, found in zip(texts, runs)]
            rows = [[dict(zip(("start", "length", "period"), run)) for run in found] for found in runs]
            kinds = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
            yield pa.record_batch([batch["doc_id"], pa.array(rows, kinds), pa.array(short)], names=["doc_id", "runs", "collapsed"])

    schema = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(search, schema)
