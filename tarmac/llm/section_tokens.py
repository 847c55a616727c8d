"""Token counts of a document's sections, from one encoding of the whole document.

Encoding sections on their own gives other tokens at their edges, so the whole
text is encoded once and every token is attributed to a section by where it
lies.  Tokens that cross a boundary go to one section by an explicit rule.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How the byte-level vocabulary splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RULES = ("first", "middle", "last")


class ByteEncoder:
    """A byte-level tokenizer that also knows how many bytes each of its tokens covers."""

    def __init__(self, ranks_path: str) -> None:
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.lengths[list(ranks.values())] = [len(token) for token in ranks]

    def token_ends(self, text: str) -> np.ndarray:
        """Byte position after each token of ``text``; tokens cover the text without gaps."""
        return np.cumsum(self.lengths[np.frombuffer(self.encoding.encode_to_numpy(text), np.uint32)])


_encoders: dict[str, ByteEncoder] = {}


def byte_encoder(ranks_path: str) -> ByteEncoder:
    """The encoder of this Python process, kept from task to task."""
    if ranks_path not in _encoders:
        _encoders[ranks_path] = ByteEncoder(ranks_path)
    return _encoders[ranks_path]


def tokens_per_section(token_ends: np.ndarray, section_starts: np.ndarray, rule: str = "first") -> np.ndarray:
    """Tokens in each section; section i runs from its start to the next one, the first from 0.

    A token that crosses a boundary counts where its first byte lies, its last
    byte, or its middle byte (of an even number, the one before the middle).
    """
    starts = np.concatenate([[0], token_ends[:-1]]).astype(np.int64)[: len(token_ends)]
    at = {"first": starts, "middle": (starts + token_ends - 1) // 2, "last": token_ends - 1}[rule]
    section = np.searchsorted(section_starts, at, side="right") - 1
    return np.bincount(section, minlength=len(section_starts))


def line_token_counts(docs: DataFrame, ranks_path: str, rule: str = "first") -> DataFrame:
    """One row per line of every document of ``docs`` (``doc_id``, ``text``).

    Columns: ``doc_id``, ``section`` (from 0), ``start_char``, ``end_char``
    (exclusive, with the line feed that ends the line) and ``n_tokens``.  The
    counts of a document add up to the tokens of its whole text.  An empty or
    null text has one section without tokens.  Repeated rows are counted one
    by one; other columns are ignored.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    names = ["doc_id", "section", "start_char", "end_char", "n_tokens"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(ranks_path)
        for batch in batches:
            parts = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                data = np.frombuffer((text or "").encode(), np.uint8)
                starts = np.concatenate([[0], np.flatnonzero(data == 10) + 1])
                if len(starts) > 1 and starts[-1] == len(data):
                    starts = starts[:-1]
                tokens = tokens_per_section(encoder.token_ends(text or ""), starts, rule)
                chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                bounds = chars[np.append(starts, len(data))]
                parts.append((doc_id, np.arange(len(starts)), bounds[:-1], bounds[1:], tokens))
            sizes = [len(p[1]) for p in parts]
            if sizes:
                ids = pa.array([p[0] for p in parts], pa.int64()).take(np.repeat(np.arange(len(parts)), sizes))
                columns = [pa.array(np.concatenate([p[k] for p in parts]).astype(np.int64)) for k in range(1, 5)]
                yield pa.record_batch([ids, *columns], names=names)

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(count, ", ".join(f"{n} long" for n in names))
