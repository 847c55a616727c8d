"""Benchmark items that occur in documents, exactly or with edits.

The CGK embedding walks through a string and, at every step, writes down the
current character and then stays or moves on, as a shared random table says
for that step and character.  After an edit the walks of two strings soon meet
again, so a small edit distance becomes a small Hamming distance.  Sampling a
few positions of the embedding gives a hash that survives edits elsewhere.

Items are hashed from each of their words on, documents from every word, with
the same walks.  A shared hash puts an item-sized window of the document next
to the item, and the exact edit distance of the two decides.  An edit changes
at most four of an item's four-byte strings, so windows that lack too many of
them near their places are left out before; that drops no match.

One walk misses many items with edits in every word.  So independent walks are
added until they find the target share of edited copies of the shortest items,
whose edits are as many as allowed and spread evenly: the hardest case.  Short
items have shorter walks and a count of their own.
"""

from __future__ import annotations

import random
import warnings
from collections.abc import Iterator
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.memory import in_slices

# Steps of a walk, and how many of them a hash samples, by the least length in bytes of the items.
# With shorter walks, chance hits outnumber true ones; with longer ones, fewer fit into short items.
WALKS = {60: (40, 14), 20: (24, 14), 0: (24, 14)}
MOST_STEPS = max(steps for steps, _ in WALKS.values())
# A further sample costs far less than a further walk.
SAMPLES_PER_WALK = 12
TARGET_RECALL = 0.99
TRIAL_COPIES = 300
MOST_WALKS = 64
MAX_EDIT_SHARE = 0.2
ITEMS_PER_PASS = 20_000
_FILTER_BITS = 20
# Cells of the edit tables of all pairs compared at a time.
_CELLS_AT_ONCE = 1 << 15
_STARTS_AT_ONCE = 4096
# Bytes of the strings that an item and a window must share, and windows compared at a time.
_GRAM = 4
_WINDOWS_AT_ONCE = 256


class EditHashes:
    """Bit-sampled hashes of one CGK walk."""

    def __init__(self, seed: int, steps: int, sampled: int) -> None:
        self.steps = steps
        random = np.random.default_rng(seed)
        # For every step, whether each character moves the walk on, as a byte translation table.
        self.moves = [row.tobytes() for row in random.integers(0, 2, (steps, 256), dtype=np.uint8)]
        # A hash adds up its sampled characters times 40-bit weights, which is exact in doubles.
        self.weights = np.zeros((SAMPLES_PER_WALK, steps))
        for row in self.weights:
            row[random.choice(steps, sampled, replace=False)] = random.integers(1, 1 << 40, sampled)

    def walk(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A row of hashes per sample, and where each walk ended; ``data`` ends in ``MOST_STEPS`` filler bytes."""
        at = starts.astype(np.int64)
        hashes = np.empty((SAMPLES_PER_WALK, len(at)), np.uint64)
        for first in range(0, len(at), _STARTS_AT_ONCE):
            part = at[first : first + _STARTS_AT_ONCE]
            letters = np.empty((self.steps, len(part)), np.uint8)
            for step, moves in enumerate(self.moves):
                np.take(data, part, out=letters[step], mode="clip")
                part += np.frombuffer(letters[step].tobytes().translate(moves), np.uint8)
            hashes[:, first : first + len(part)] = self.weights @ letters
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        return hashes, at


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _FILTER_BITS)).view(np.int64)


def _grams(data: np.ndarray) -> np.ndarray:
    """Hashes, never 0, of the strings of ``_GRAM`` bytes from every position on."""
    numbers = np.ndarray(len(data) - _GRAM + 1, "<u4", data, strides=(1,))
    return ((numbers * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.uint16) | np.uint16(1)


def plain_text(text: bytes) -> bytes:
    """Lower-case words with single spaces between them."""
    return b" ".join(text.lower().split())


def _with_filler(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in one array with filler after each, the offset of each text, and every word's start."""
    joined = (b"\n" * MOST_STEPS).join([*texts, b""])
    data = np.frombuffer(joined, np.uint8)
    offsets = np.cumsum([0] + [len(t) + MOST_STEPS for t in texts])[:-1]
    starts = np.flatnonzero(data[:-1] == 32) + 1
    firsts = offsets[[i for i, t in enumerate(texts) if t]] if texts else offsets
    return data, offsets, np.sort(np.concatenate([firsts, starts])).astype(np.int64)


def fewest_edits(items: list[bytes], texts: list[bytes], limits: list[int], band: int) -> np.ndarray:
    """For each item, the fewest edits between it and a part of the text beside it.

    Considers parts that start in the first ``band`` bytes of the text and whose
    distance from there never leaves that range.  Values over the limit come
    back as limit + 1.  The edit tables of all pairs grow together, one
    character of the items at a time; the least value of a row only ever rises,
    so a pair is given up once that is over its limit.
    """
    limit, lengths = np.array(limits), np.array([len(i) for i in items])
    result, longest, ends = limit + 1, max(lengths), set(lengths.tolist())
    # One column per pair.  Edits are counted less their place in the band, so that skipped text needs no sum.
    item = np.array(items, dtype=f"S{longest}").view(np.uint8).reshape(len(items), -1).T.copy()
    text = np.array(texts, dtype=f"S{longest + band}").view(np.uint8).reshape(len(texts), -1).T.copy()
    places = np.arange(band, dtype=np.int16 if longest + band < 1 << 15 else np.int32)[:, None]
    row = np.repeat(-places, len(items), axis=1)
    pair, furthest = np.arange(len(items)), min(max(limits), band - 1)
    for position in range(longest):
        following = row + (text[position : position + band] != item[position])
        np.minimum(following[:-1], row[1:] + 2, out=following[:-1])
        skipped = 1
        while skipped <= furthest:
            np.minimum(following[skipped:], following[:-skipped], out=following[skipped:])
            skipped *= 2
        row = following
        if position + 1 in ends or position % 8 == 7:
            least = (row + places).min(axis=0)
            complete = lengths[pair] == position + 1
            result[pair[complete]] = np.minimum(least, limit[pair] + 1)[complete]
            going_on = (lengths[pair] > position + 1) & (least <= limit[pair])
            if not going_on.any():
                break
            if 4 * going_on.sum() <= 3 * len(pair):
                pair, row, text, item = pair[going_on], row[:, going_on], text[:, going_on], item[:, going_on]
    return result


class ItemIndex:
    """Hashes of a set of items, to be looked up from documents."""

    def __init__(self, ids: list[int], texts: list[bytes], hashes: list[EditHashes]) -> None:
        self.ids, self.texts, self.hashes = ids, texts, hashes
        data, offsets, starts = _with_filler(texts)
        item = np.searchsorted(offsets, starts, side="right") - 1
        item_ends = offsets[item] + np.array([len(t) for t in texts])[item]
        hashed: set[int] = set()
        self.keys, self.items, self.places, self.filters = [], [], [], []
        for one in hashes:
            keys, ends = one.walk(data, starts)
            inside = ends <= item_ends
            hashed.update(item[inside].tolist())
            for key in keys:
                order = np.argsort(key[inside], kind="stable")
                self.keys.append(key[inside][order])
                self.items.append(item[inside][order])
                self.places.append((starts - offsets[item])[inside][order])
                present = np.zeros(1 << _FILTER_BITS, bool)
                present[_slots(key[inside])] = True
                self.filters.append(present)
        self.short = [k for k in range(len(texts)) if k not in hashed]
        self.lengths = np.array([len(t) for t in texts], np.int64)
        # A column of hashed strings per item, with 0 behind its end.
        self.grams = np.zeros((max(map(len, texts), default=0), len(texts)), np.uint16)
        for k, text in enumerate(texts):
            if len(text) >= _GRAM:
                self.grams[: len(text) - _GRAM + 1, k] = _grams(np.frombuffer(text, np.uint8))

    def _alike(self, data: np.ndarray, begins: np.ndarray, items: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Which places in ``data`` can be within ``limits`` edits of their items.

        An item may begin up to ``limits`` bytes before its place or 32 more behind it, and shift as far on the way.
        """
        grams, alike = _grams(data), np.zeros(len(items), bool)
        order = np.argsort(self.lengths[items], kind="stable")
        for first in range(0, len(order), _WINDOWS_AT_ONCE):
            part = order[first : first + _WINDOWS_AT_ONCE]
            longest, furthest = int(self.lengths[items[part[-1]]]), int(limits[part].max())
            wanted = self.grams[:longest].take(items[part], axis=1)
            shifts = 2 * furthest + 33
            window = grams.take(begins[part] - furthest + np.arange(longest + shifts)[:, None], mode="clip")
            shared, equal = np.zeros(wanted.shape, bool), np.empty(wanted.shape, bool)
            for shift in range(shifts):
                np.equal(window[shift : shift + longest], wanted, out=equal)
                np.logical_or(shared, equal, out=shared)
            alike[part] = shared.sum(axis=0) >= self.lengths[items[part]] - _GRAM + 1 - _GRAM * limits[part]
        return alike

    def find(self, texts: list[bytes], max_share: float) -> Iterator[tuple[int, int, int]]:
        """Position of the text, position of the item and edit distance, for every item found."""
        for k in self.short:
            for t, text in enumerate(texts):
                if b" " + self.texts[k] + b" " in b" " + text + b" ":
                    yield t, k, 0
        if len(self.short) == len(self.texts) or not any(texts):
            return
        data, offsets, starts = _with_filler(texts)
        # Candidates are numbered by text, item and block of 32 bytes; items may begin before the text.
        before = int(self.lengths.max()) // 32 + 1
        blocks = before + len(data) // 32 + 1
        candidates = []
        for r, key in enumerate(key for one in self.hashes for key in one.walk(data, starts)[0]):
            if not len(self.keys[r]):
                continue
            likely = np.flatnonzero(self.filters[r].take(_slots(key)))
            first = np.searchsorted(self.keys[r], key[likely], side="left")
            last = np.searchsorted(self.keys[r], key[likely], side="right")
            count = last - first
            hit = np.repeat(first, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            at = np.repeat(starts[likely], count)
            text = np.searchsorted(offsets, at, side="right") - 1
            begin = at - offsets[text] - self.places[r][hit]
            # Windows that start within 32 bytes of each other are one candidate.
            candidates.append((text * len(self.texts) + self.items[r][hit]) * blocks + begin // 32 + before)
        pairs, places = np.divmod(np.unique(np.concatenate(candidates)), blocks)
        found = np.stack([*np.divmod(pairs, len(self.texts)), places - before])
        allowed = (max_share * self.lengths[found[1]]).astype(np.int64)
        alike = self._alike(data, offsets[found[0]] + 32 * found[2], found[1], allowed)
        best: dict[tuple[int, int], int] = {}
        unsure = []
        for t, k, place in found[:, alike].T.tolist():
            item = self.texts[k]
            limit = int(max_share * len(item))
            low, high = 32 * place - limit, 32 * (place + 1) + len(item) + limit
            window = b"\n" * -low + texts[t][max(0, low) : max(0, high)]
            if item in window:
                best[t, k] = 0
            else:
                unsure.append((t, k, window, limit))
        # Similar lengths together, so that short items don't pay for long ones.
        unsure = sorted((pair for pair in unsure if pair[:2] not in best), key=lambda pair: pair[3])
        while unsure:
            size = max(1, _CELLS_AT_ONCE // (2 * unsure[-1][3] + 33))
            unsure, part = unsure[:-size], unsure[-size:]
            numbers, windows, limits = zip(*[pair[1:] for pair in part])
            edits = fewest_edits([self.texts[k] for k in numbers], windows, limits, 2 * max(limits) + 33)
            for (t, k, _, limit), e in zip(part, edits.tolist()):
                if e <= min(limit, best.get((t, k), limit)):
                    best[t, k] = e
        yield from ((t, k, edits) for (t, k), edits in best.items())


def edited_copy(text: bytes, share: float, pick: random.Random) -> bytes:
    """``text`` with ``share`` of its length in edits of one kind, at equal distances."""
    edits = int(share * len(text))
    if not edits:
        return text
    shift, kind = pick.randrange(max(1, len(text) // edits)), pick.choice(("replace", "replace", "insert", "delete"))
    places = {k * len(text) // edits + shift for k in range(edits)}
    copy = bytearray()
    for at, letter in enumerate(text):
        if at in places and kind != "delete":
            copy += b"x" if letter != ord("x") else b"y"
        if at not in places or kind == "insert":
            copy.append(letter)
    return bytes(copy)


def length_class(text: bytes) -> int:
    """The key of ``WALKS`` for an item."""
    return max(least for least in WALKS if len(text) >= least)


def walks_needed(texts: list[bytes], max_share: float, shape: tuple[int, int], target: float = TARGET_RECALL) -> int:
    """How many walks of a shape find ``target`` of the edited copies of ``texts``.

    Warns if ``MOST_WALKS`` are not enough.
    """
    pick = random.Random(0)
    copies = [(t, edited_copy(t, max_share, pick)) for t in islice(cycle(texts), TRIAL_COPIES)]
    missed = copies
    for walks in range(1, MOST_WALKS + 1):
        index = ItemIndex([], [t for t, _ in missed], [EditHashes(walks - 1, *shape)])
        found = {t for t, k, _ in index.find([c for _, c in missed], max_share) if t == k}
        missed = [pair for k, pair in enumerate(missed) if k not in found]
        if len(missed) <= (1 - target) * len(copies):
            return walks
    recall = 1 - len(missed) / len(copies)
    warnings.warn(f"only {recall:.0%} of edited copies of items of {len(texts[0])} bytes are found", stacklevel=2)
    return MOST_WALKS


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, max_edit_share: float = MAX_EDIT_SHARE, items_per_pass: int = ITEMS_PER_PASS
) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) and item of ``benchmark`` (``item_id``, ``text``) it holds.

    Columns: ``doc_id``, ``item_id`` and ``edits``, the fewest edits between
    the item and a part of the document, at most ``max_edit_share`` of the
    item's length.  Both texts are compared as UTF-8 in lower case with single
    spaces.  Items of less than 20 bytes that are too short for a walk only match
    exactly, between word ends.  Null and empty texts match nothing; repeated rows are
    reported one by one, and other columns are ignored.

    The number of walks follows from ``TARGET_RECALL`` for the shortest items of
    each class of lengths in ``WALKS``; exact copies are always found.

    Items are held in memory by every task, ``items_per_pass`` of them at a
    time; a larger benchmark takes more passes over the documents.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("binary")).dropna()
    passes = max(1, -(-items.count() // items_per_pass))
    walks = {0: 1}
    for least in filter(None, WALKS):
        shortest = items.filter(F.length("text") >= least).orderBy(F.length("text"), "item_id").limit(TRIAL_COPIES).collect()
        trial = [plain for r in shortest if length_class(plain := plain_text(bytes(r["text"]))) == least]
        # Without a trial there may still be items whose spaces made them look longer.
        walks[least] = walks_needed(trial, max_edit_share, WALKS[least]) if trial else MOST_WALKS
    found = None
    for part in range(passes):
        chosen = [
            (r["item_id"], plain)
            for r in items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part).toLocalIterator()
            if (plain := plain_text(bytes(r["text"])))
        ]
        matches = rows.mapInArrow(_matcher(chosen, max_edit_share, walks), "doc_id long, item_id long, edits long")
        found = matches if found is None else found.union(matches)
    return found


def _matcher(chosen: list[tuple[int, bytes]], max_edit_share: float, walks: dict[int, int]):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = []
        for least, count in walks.items():
            alike = [(i, t) for i, t in chosen if length_class(t) == least]
            if alike:
                ids, texts = zip(*alike)
                indexes.append(ItemIndex(list(ids), list(texts), [EditHashes(seed, *WALKS[least]) for seed in range(count)]))
        for batch in in_slices(batches, "text", 1 << 20):
            doc_ids, texts = batch["doc_id"].to_pylist(), [plain_text(t or b"") for t in batch["text"].to_pylist()]
            found = [(doc_ids[t], index.ids[k], e) for index in indexes for t, k, e in index.find(texts, max_edit_share)]
            columns = zip(*found) if found else [[]] * 3
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "item_id", "edits"])

    return match
