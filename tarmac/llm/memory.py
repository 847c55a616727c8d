"""Bounds on what a worker holds: texts split at a time, and results of single words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TEXT_AT_ONCE = 1 << 21


def in_runs(texts: Sequence, size: int = TEXT_AT_ONCE) -> Iterator[Sequence]:
    """Consecutive runs of ``texts`` that each end once their lengths add up to ``size``.

    A split text takes many times its own size in memory, so callers split one run after another.
    """
    first = held = 0
    for last, text in enumerate(texts, start=1):
        held += len(text)
        if held >= size or last == len(texts):
            yield texts[first:last]
            first, held = last, 0


def in_slices(batches: Iterable[pa.RecordBatch], column: str, size: int = TEXT_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of ``batches`` that each end once the texts or lists in ``column`` add up to ``size``.

    Texts count in bytes, lists in elements.  Callers turn one slice after another into Python objects, not whole
    batches, and what Arrow no longer needs goes back to the system after each batch.
    """
    for batch in batches:
        values = batch[column]
        lengths = pc.list_value_length(values) if pa.types.is_list(values.type) else pc.binary_length(values)
        ends = np.cumsum(lengths.fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        first = held = 0
        while first < len(ends):
            last = min(int(np.searchsorted(ends, held + size)) + 1, len(ends))
            yield batch.slice(first, last - first)
            first, held = last, ends[last - 1]
        del batch, values, lengths
        pa.default_memory_pool().release_unused()


class RecentResults(dict):
    """Results by key that forgets what has not been used for long.

    When more than ``size`` results are held, they become the older half;
    those asked for again move back, and the rest goes at the next change.
    """

    def __init__(self, size: int) -> None:
        super().__init__()
        self.size = size
        self.older: dict = {}

    def renew(self) -> None:
        """Make room if there are too many results; call it between texts."""
        if len(self) > self.size:
            self.older = dict(self)
            self.clear()

    def missing_of(self, keys: set) -> set:
        """The ``keys`` without a result; all others can be read until ``renew``."""
        absent = keys - self.keys()
        back = absent & self.older.keys()
        self.update((key, self.older[key]) for key in back)
        return absent - back
