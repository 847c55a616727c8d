"""Near-duplicate documents by SimHash fingerprints, joined on binary tries.

A document's 64-bit fingerprint takes, for every bit, the majority over the
hashes of its word shingles.  Documents whose fingerprints differ in few bits
are linked, and linked documents form components.

The join looks at distinct fingerprints only, so exact copies cost nothing.
For a limit of k bits the fingerprint is cut into k + 1 blocks: two
fingerprints within the limit agree on at least one whole block.  Each block
in turn is rotated to the front and the fingerprints that share it form one
binary trie.  A trie is joined with itself by walking pairs of nodes down
together, adding up the bits in which their paths differ and dropping a pair
as soon as it is over the limit.

Near copies of one text crowd a few tries.  The bits below the shared block of
a crowded trie are cut into k + 3 parts, of which two fingerprints within the
limit agree on at least three, so it is split by every choice of three parts.
With k = 2 that leaves 19 bits free: no group exceeds 2^19 fingerprints,
however many documents there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.storage import stored

BITS = 64
HASH_SEED = 42
# Fingerprints a task walks at a time; a group is never cut.
CHUNK = 200_000
# Tries with more fingerprints are split.
CROWDED = 100_000


def text_fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of a UTF-8 text; 0 without words.

    A-Z count as lower case, words are runs of bytes other than ASCII white
    space, and a text with fewer words than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter(
        map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), map(b" ".join, shingles)), dtype=">u8"
    )
    ones = np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of ``docs`` (``doc_id``, ``text``)."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [text_fingerprint(t.as_py() or b"", shingle_words) for t in batch["text"]]
            signed = pa.array(np.array(values, dtype=np.uint64).view(np.int64))
            yield pa.record_batch([batch["doc_id"], signed], names=["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(compute, "doc_id long, fingerprint long")


def trie_pairs(values: np.ndarray, shared_bits: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j), i < j, of sorted distinct uint64 ``values`` that agree on the leading
    ``shared_bits`` and differ in at most ``max_bits`` of the others.

    A trie node is a range of the sorted values.  All node pairs of a level are
    stepped down at once.
    """
    n = len(values)
    a_low, a_high = np.zeros(1, np.int64), np.full(1, n, np.int64)
    b_low, b_high, used = a_low, a_high, np.zeros(1, np.int64)
    for level in range(BITS):
        bit = (values >> np.uint64(BITS - 1 - level)) & np.uint64(1)
        zeros = np.concatenate([[0], np.cumsum(bit == 0)])
        a_mid = a_low + zeros[a_high] - zeros[a_low]
        b_mid = b_low + zeros[b_high] - zeros[b_low]
        steps = [(a_low, a_mid, b_low, b_mid, used), (a_mid, a_high, b_mid, b_high, used)]
        if level >= shared_bits:
            other = a_low != b_low  # a node paired with itself has its mixed pair once
            steps.append((a_low, a_mid, b_mid, b_high, used + 1))
            steps.append((a_mid[other], a_high[other], b_low[other], b_mid[other], used[other] + 1))
        a_low, a_high, b_low, b_high, used = (np.concatenate(column) for column in zip(*steps))
        # A lone value paired with itself can give no pair any more.
        alive = (a_low < a_high) & (b_low < b_high) & (used <= max_bits) & ((a_low != b_low) | (a_high - a_low > 1))
        a_low, a_high, b_low, b_high, used = (c[alive] for c in (a_low, a_high, b_low, b_high, used))
    return np.minimum(a_low, b_low), np.maximum(a_low, b_low)


def _spanning_links(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """At most n - 1 links that connect what the links (a, b) among n nodes connect."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        label = label[label]
        if np.array_equal(label, before):
            break
    members = np.flatnonzero(label != np.arange(n))
    return members, label[members]


def _split_masks(width: int, max_bits: int) -> list[int]:
    """Every choice of three of the ``max_bits + 3`` parts below the leading ``width`` bits, as bit masks."""
    size = (BITS - width) // (max_bits + 3)
    parts = [((1 << size) - 1) << (BITS - width - (k + 1) * size) for k in range(max_bits + 3)]
    return [sum(chosen) for chosen in combinations(parts, 3)]


def fingerprint_links(prints: DataFrame, max_bits: int = 2, crowded: int = CROWDED) -> DataFrame:
    """Links ``a``, ``b`` between the distinct values of ``prints.fingerprint`` that connect
    all pairs within ``max_bits`` of each other; pairs connected through others may be left out.

    Tries with more than ``crowded`` fingerprints are split, which changes no component.
    """
    width = BITS // (max_bits + 1)
    masks = _split_masks(width, max_bits)
    value = F.col("fingerprint")
    shift = F.col("turn") * width
    rotated = F.when(shift == 0, value).otherwise(
        F.call_function("shiftleft", value, shift).bitwiseOR(
            F.call_function("shiftrightunsigned", value, F.lit(BITS) - shift)
        )
    )
    distinct = stored(prints.select("fingerprint").distinct(), "distinct-fingerprints")
    tries = (
        distinct.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(max_bits))).alias("turn"))
        .select(F.col("turn").cast("long"), rotated.alias("value"))
        .withColumn("trie", F.shiftrightunsigned("value", BITS - width))
    )
    # Written out, so that the join below knows its size.
    large = stored(tries.groupBy("turn", "trie").count().filter(F.col("count") > crowded), "crowded-tries")
    # A lane is a turn with a choice of parts (0: not split); within it every value occurs once.
    lanes = len(masks) + 1
    whole = F.array(F.struct(F.lit(0).alias("choice"), F.lit(0).cast("long").alias("part")))
    split = F.array(
        *[F.struct(F.lit(k).alias("choice"), F.col("value").bitwiseAND(F.lit(m)).alias("part")) for k, m in enumerate(masks, 1)]
    )
    rows = (
        tries.join(large, ["turn", "trie"], "left")
        .select("turn", "trie", "value", F.explode(F.when(F.col("count").isNull(), whole).otherwise(split)).alias("group"))
        .select((F.col("turn") * lanes + F.col("group.choice")).alias("lane"), "trie", "group.part", "value")
        .repartition("lane", "trie", "part")
        .sortWithinPartitions("lane", "trie", "part")
    )

    def join(turn: int, values: np.ndarray) -> pa.RecordBatch:
        values = np.sort(values.view(np.uint64))
        a, b = trie_pairs(values, width, max_bits)
        a, b = _spanning_links(a, b, len(values))
        left, right = np.uint64(turn * width), np.uint64((BITS - turn * width) % BITS)
        back = (values >> left) | (values << right) if turn else values
        return pa.record_batch([pa.array(back[x].view(np.int64)) for x in (a, b)], names=["a", "b"])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []  # rows of (lane, trie, part, value) whose group may go on
        size = 0

        def flush(table: np.ndarray) -> Iterator[pa.RecordBatch]:
            for lane in np.unique(table[0]):
                yield join(int(lane) // lanes, table[3][table[0] == lane])

        for batch in batches:
            held.append(np.stack([batch[c].to_numpy() for c in ("lane", "trie", "part", "value")]))
            size += batch.num_rows
            if size >= CHUNK:
                table = np.concatenate(held, axis=1)
                cut = int(np.argmax((table[:3] == table[:3, -1:]).all(axis=0)))
                held, size = [table[:, cut:]], table.shape[1] - cut
                if cut:
                    yield from flush(table[:, :cut])
        if held:
            yield from flush(np.concatenate(held, axis=1))

    return rows.mapInArrow(walk, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``fingerprint``, ``component_id``.

    ``fingerprint`` is 16 lower-case hex digits.  ``component_id`` is the
    smallest ``doc_id`` reachable through fingerprints at most ``max_bits``
    apart.  Null texts count as empty; texts without words share the
    fingerprint zero and are linked like others.  Rows with a null ``doc_id``
    are kept but never name a component.  Other columns are ignored.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    roots = connected_components(fingerprint_links(prints, max_bits)).withColumnRenamed("node", "fingerprint")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    classes = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = classes.join(classes.groupBy("root").agg(F.min("first_id").alias("component_id")), "root")
    return prints.join(named.select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
