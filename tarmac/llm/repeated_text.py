"""Removal of long byte strings that occur more than once in a corpus.

Every string of ``length`` bytes is a suffix of its document, cut to that
length.  The suffixes are split into buckets by content: a bucket holds all
strings with the same least-hashed gram, so equal strings meet in one bucket
wherever they stand.  Neighbouring strings of a document mostly share that
gram and travel as one piece of text.

Pieces that occur twice or more are repeated as a whole.  Of the buckets that
still hold different pieces, a task sorts the suffixes of one block of buckets
at a time.  Their long ties are resolved by ranks computed beforehand for a
difference cover: positions with remainder 0, 1 or 3 modulo 7.  For any two
suffixes there is a step of at most six bytes after which both stand on the
cover, so comparing eight bytes and one rank compares the whole strings, and
only three in seven positions need a rank.

A bucket with very many different pieces, such as a passage quoted in a third
of all documents, is not sorted in one task: its strings are spread over the
cluster by a digest of their bytes and counted there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.storage import stored

COVER = np.array([0, 1, 3])
PERIOD = 7
# Text sorted at a time, and the pieces from which on a bucket is spread out.
BLOCK_BYTES = 1 << 21
SPREAD_PIECES = 2000


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on as a little-endian number."""
    return np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), strides=(1,))


def text_pieces(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of ``length``-byte strings with the same least-hashed gram.

    Returns the first start and the last start (inclusive) of each run, and the
    gram's hash.  All of it depends on the bytes of the strings alone.
    """
    if len(text) < length:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    hashes, gram = _words(np.frombuffer(text, np.uint8)) * np.uint64(0x9E3779B97F4A7C15), 8
    while gram * 12 <= length:
        hashes = (hashes[:-gram] ^ (hashes[:-gram] >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) + hashes[gram:]
        gram *= 2
    hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    # Hash above, position below: the least value names the leftmost of equal grams.
    bits = np.uint64(len(hashes).bit_length())
    least = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    window, width = length - gram + 1, 1
    while width * 2 <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < window:
        least = np.minimum(least[: width - window], least[window - width :])
    gram_at = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(np.diff(gram_at)) + 1])
    return first, np.append(first[1:] - 1, len(gram_at) - 1), hashes[gram_at[first]]


def _ranks(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1].astype(np.uint64)


def repeated_starts(pieces: list[bytes], length: int) -> np.ndarray:
    """Which positions of the joined pieces start a ``length``-byte string that another position starts too.

    Strings do not cross pieces.  ``length`` is one more than a multiple of seven.
    """
    data = np.frombuffer(b"".join(pieces) + bytes(length + 2 * PERIOD), np.uint8)
    ends = np.cumsum([len(p) for p in pieces])
    valid = np.ones(ends[-1], bool)
    for end in ends:
        valid[max(0, end - length + 1) : end] = False
    words = _words(data)
    cover = (np.arange(0, ends[-1] + PERIOD, PERIOD)[:, None] + COVER).reshape(-1)

    # Rank the strings of length - 8 bytes at cover positions, from seven bytes up by doubling.
    ranks = _ranks(words[cover] & np.uint64((1 << 56) - 1))
    periods, size = (length - 8) // PERIOD, 1
    while size < periods:
        step = min(size, periods - size)
        following = np.concatenate([ranks[len(COVER) * step :], np.zeros(min(len(ranks), len(COVER) * step), np.uint64)])
        ranks = _ranks(ranks * np.uint64(len(ranks) + 1) + following)
        size += step

    repeated = np.zeros(ends[-1], bool)
    for step in range(PERIOD):
        start = cover - step
        chosen = np.flatnonzero((start >= 0) & (start < ends[-1]))
        chosen = chosen[valid[start[chosen]]]
        start = start[chosen]
        # The bytes before the ranked string and those after it, eight together.
        before = np.uint64((1 << 8 * step) - 1)
        frame = (words[start] & before) | (words[start + length - 8] & ~before)
        keys = _ranks(frame) * np.uint64(len(ranks) + 1) + ranks[chosen]
        _, which, count = np.unique(keys, return_inverse=True, return_counts=True)
        repeated[start[count[which] > 1]] = True
    return repeated


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last position of every run of true flags."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2] - 1


def _keyed(docs: DataFrame, *others: str) -> DataFrame:
    """``doc_id``, ``data``, a ``key`` that tells rows with equal ids but other texts apart, and ``others``."""
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select(F.col("doc_id").cast("long"), data.alias("data"), *others)
    return rows.withColumn("key", F.struct(F.coalesce("doc_id", F.lit(-1)).alias("id"), F.xxhash64("data").alias("text")))


def _pieces(docs: DataFrame, length: int) -> DataFrame:
    """Pieces of all documents: ``key``, ``bucket``, ``digest``, ``first`` and ``last`` start."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts = [], []
            for row, data in enumerate(batch["data"]):
                text = data.as_py()
                first, last, bucket = text_pieces(text, length)
                digests = [xxhash.xxh3_64_intdigest(text[a : b + length]) for a, b in zip(first.tolist(), last.tolist())]
                parts.append((bucket.view(np.int64), np.array(digests, np.uint64).view(np.int64), first, last))
                ids.append(np.full(len(first), row))
            if parts:
                columns = [pa.array(np.concatenate(c)) for c in zip(*parts)]
                key = batch["key"].take(pa.array(np.concatenate(ids)))
                yield pa.record_batch([key, *columns], names=["key", "bucket", "digest", "first", "last"])

    schema = "key struct<id:long,text:long>, bucket long, digest long, first long, last long"
    return docs.select("key", "data").mapInArrow(cut, schema)


def _with_text(docs: DataFrame, pieces: DataFrame, length: int) -> DataFrame:
    """``pieces`` (one row each) with their text, cut from the documents they stand in."""
    wanted = pieces.groupBy("key").agg(F.collect_list(F.struct("bucket", "first", "last", "copies", "spread")).alias("p"))
    rows = docs.select("key", "data").join(wanted, "key").select("key", "data", F.explode("p").alias("p"))
    return rows.select("key", "p.*", F.substring(F.col("data"), F.col("p.first") + 1, F.col("p.last") - F.col("p.first") + length).alias("text"))


def _sorted_spans(pieces: DataFrame, length: int) -> DataFrame:
    """Repeated strings among the pieces of each bucket, as runs of starts in the documents."""

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []

        def flush(rows: list[dict]) -> pa.RecordBatch:
            texts = [r["text"] for r in rows]
            repeated = repeated_starts(texts, length)
            keys, firsts, lasts, at = [], [], [], 0
            for row, text in zip(rows, texts):
                if row["copies"] == 1:  # the others are repeated as a whole
                    first, last = _runs(repeated[at : at + len(text)])
                    keys += [row["key"]] * len(first)
                    firsts += (first + row["first"]).tolist()
                    lasts += (last + row["first"]).tolist()
                at += len(text)
            types = [pa.struct([("id", pa.int64()), ("text", pa.int64())]), pa.int64(), pa.int64()]
            return pa.record_batch(
                [pa.array(c, t) for c, t in zip((keys, firsts, lasts), types)], names=["key", "first", "last"]
            )

        size = 0
        for batch in batches:
            for row in batch.to_pylist():
                if size >= BLOCK_BYTES and row["bucket"] != held[-1]["bucket"]:
                    yield flush(held)
                    held, size = [], 0
                held.append(row)
                size += len(row["text"])
        if held:
            yield flush(held)

    rows = pieces.select("key", "bucket", "first", "copies", "text")
    ordered = rows.repartition("bucket").sortWithinPartitions("bucket")
    return ordered.mapInArrow(sort, "key struct<id:long,text:long>, first long, last long")


def _counted_spans(pieces: DataFrame, length: int) -> DataFrame:
    """The same for buckets with very many pieces: every string becomes a row with a digest."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                text, n = row["text"], len(row["text"]) - length + 1
                digests = np.fromiter((xxhash.xxh3_64_intdigest(text[i : i + length]) for i in range(n)), np.uint64, n)
                key = pa.array([row["key"]], batch.schema.field("key").type).take(pa.array(np.zeros(n, np.int64)))
                columns = [np.full(n, row["bucket"]), digests.view(np.int64), row["first"] + np.arange(n), np.full(n, row["copies"])]
                yield pa.record_batch([key, *map(pa.array, columns)], names=["key", "bucket", "digest", "first", "copies"])

    schema = "key struct<id:long,text:long>, bucket long, digest long, first long, copies long"
    strings = pieces.select("key", "bucket", "first", "copies", "text").mapInArrow(digest, schema)
    counts = strings.groupBy("bucket", "digest").agg(F.count("*").alias("n")).filter("n > 1")
    found = strings.filter("copies = 1").join(counts, ["bucket", "digest"])
    return found.select("key", "first", F.col("first").alias("last"))


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """Runs of starts of repeated strings: ``key``, ``first``, ``last``; runs may overlap."""
    pieces = stored(_pieces(docs, length), "text-pieces")
    # Written out, so that the joins below read it as a plain side and can split crowded keys.
    kinds = stored(
        pieces.groupBy("bucket", "digest").agg(
            F.count("*").alias("copies"), F.min(F.struct("key", "first", "last")).alias("at")
        ),
        "piece-kinds",
    )
    whole = pieces.join(kinds.filter("copies > 1").select("bucket", "digest"), ["bucket", "digest"])
    shared = kinds.groupBy("bucket").agg(F.count("*").alias("kinds")).filter("kinds > 1")
    open_pieces = kinds.join(shared, "bucket").select(
        "bucket", "copies", "at.*", (F.col("kinds") > SPREAD_PIECES).alias("spread")
    )
    texts = stored(_with_text(docs, open_pieces, length), "shared-pieces")
    return (
        whole.select("key", "first", "last")
        .unionByName(_sorted_spans(texts.filter(~F.col("spread")), length))
        .unionByName(_counted_spans(texts.filter("spread"), length))
    )


def remove_repeated_text(docs: DataFrame, length: int = 400, carried: str | None = None) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts anywhere else.

    Texts are UTF-8 bytes and strings never cross documents; all are judged on
    the input.  Returns one row per row of ``docs`` (``doc_id``, ``text``):
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs),
    ``kept_text`` (what remains, without characters that were cut in half) and
    ``kept_sha256`` (of all remaining bytes).  A null text counts as empty, and
    repeated rows are copies of each other.  The column ``carried`` is returned
    as it is, which saves callers a join; others are ignored.  ``length`` is one
    more than a multiple of seven, at least 15.
    """
    if length < 15 or length % PERIOD != 1:
        raise ValueError("length must be one more than a multiple of seven, and at least 15")
    kept_columns = ["doc_id", carried] if carried else ["doc_id"]
    docs = _keyed(docs, *kept_columns[1:])
    spans = repeated_spans(docs, length).groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[] for _ in range(5)]
            for data, found in zip(batch["data"], batch["spans"]):
                text = data.as_py()
                steps = np.zeros(len(text) + 1, np.int32)
                if found.is_valid:
                    np.add.at(steps, found.values.field("first").to_numpy(), 1)
                    np.add.at(steps, found.values.field("last").to_numpy() + length, -1)
                removed = np.cumsum(steps)[:-1] > 0
                kept = np.frombuffer(text, np.uint8)[~removed].tobytes() if found.is_valid else text
                sizes = (len(text), len(text) - len(kept), len(_runs(removed)[0]))
                row = (*sizes, kept.decode(errors="ignore"), hashlib.sha256(kept).hexdigest())
                for column, value in zip(columns, row):
                    column.append(value)
            types = [pa.int64()] * 3 + [pa.string()] * 2
            arrays = [pa.array(c, t) for c, t in zip(columns, types)]
            yield pa.record_batch([*(batch[c] for c in kept_columns), *arrays], names=[*kept_columns, *names])

    names = ["n_bytes", "n_removed", "n_spans", "kept_text", "kept_sha256"]
    schema = docs.select(*kept_columns).schema
    for name in names:
        schema = schema.add(name, "long" if name.startswith("n_") else "string")
    return docs.join(spans, "key", "left").select(*kept_columns, "data", "spans").mapInArrow(remove, schema)
