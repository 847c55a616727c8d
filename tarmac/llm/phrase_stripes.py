"""Collocations: phrases whose words occur together more often than apart.

Phrases are counted in stripes.  A stripe belongs to a prefix and counts the
words that follow it.  Tasks build stripes from their own texts, and stripes of
the same prefix are merged by adding up their counters word by word.  A merged
stripe holds all that is needed: its counters are the frequencies of the
phrases one word longer, their sum is the frequency of the prefix itself, and
the greatest of them tells whether a longer phrase takes the place of the prefix.

Phrases grow by one word per pass over the texts.  A phrase can only be
frequent if the phrases without its first and without its last word are, so a
pass counts nothing else by name.  Tasks know the frequent phrases from a table
of one byte per hash value.  Its size is fixed, whatever the corpus holds:
should it fill up, more rare phrases are counted, and the result stays the same.

The byte also says in how many parts a stripe is merged, so that no task holds
all followers of a very common prefix.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.memory import in_slices
from tarmac.llm.storage import stored

LONGEST = 4
MIN_COUNT = 30
SUBSUMED_PERCENT = 80
TOP = 2000
# Bytes of text counted at a time; every such chunk gives one stripe per prefix and part.
TEXT_AT_ONCE = 1 << 23
# Counters a merging task unpacks at a time.
COUNTERS_AT_ONCE = 1 << 17
# Parts of the stripe that counts all words, and the occurrences of a prefix from which on its stripe is divided.
WORD_PARTS = 256
OCCURRENCES_PER_PART = 1 << 21
SLOT_BITS = 24
_SEGMENT_BITS = 16
_BREAKS = b".,;:!?\n\x0b\x0c\r"
# A-Z become lower case, tabs blanks, and signs that end a piece line feeds.
_PLAIN = bytes.maketrans(bytes(range(65, 91)) + b"\t" + _BREAKS, bytes(range(97, 123)) + b" " + b"\n" * len(_BREAKS))
# Followers are joined by blanks, which no word holds: in a shuffled row an array takes over twice the bytes.
_STRIPES = "lang string, prefix string, part int, followers string, counts array<int>"
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _strings(array: pa.Array) -> list[str]:
    """The same as ``to_pylist`` for strings, several times as fast."""
    return array.to_numpy(zero_copy_only=False).tolist()


def _hashes(texts: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, texts), np.uint64, len(texts))


def _extended(phrases: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word each."""
    return (phrases ^ (phrases >> np.uint64(32))) * _MIX + words


def _slots(hashes: np.ndarray) -> np.ndarray:
    return ((hashes * _MIX) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


class Chunk:
    """The words of some texts in a row, with a break (word 0) before every piece."""

    def __init__(self, texts: list[bytes], langs: list[str]) -> None:
        rows = [b"\n " + t.translate(_PLAIN).replace(b"\n", b" \n ") for t in texts]
        split = pc.split_pattern(pa.array(rows, pa.binary()).cast(pa.string()), " ")
        encoded = split.values.dictionary_encode()
        names = _strings(encoded.dictionary)
        distinct, lang_of_text = np.unique(langs, return_inverse=True)
        codes = encoded.indices.to_numpy()
        word = codes != (names.index("") if "" in names else -1)
        lang = np.repeat(lang_of_text, np.diff(split.offsets.to_numpy()))[word]
        self.names, self.langs = encoded.dictionary, distinct.tolist()
        self.lang, self.code = lang.astype(np.int64), codes[word].astype(np.int64)
        self.is_word = self.code != names.index("\n")
        self.word_hash = _hashes([n.encode() for n in names])
        self.lang_hash = _hashes([n.encode() for n in self.langs])

    def phrase_hashes(self, at: np.ndarray, size: int) -> np.ndarray:
        """Hashes of the phrases of ``size`` words that begin at the places ``at``."""
        steps = (self.word_hash[self.code[at + k]] for k in range(size))
        return reduce(_extended, steps, self.lang_hash[self.lang[at]])

    def phrases_at(self, at: np.ndarray, size: int) -> pa.Array:
        if not size:
            return pa.array([""] * len(at), pa.string())
        words = [self.names.take(pa.array(self.code[at + k])) for k in range(size)]
        return pc.binary_join_element_wise(*words, " ")

    def stripes(self, size: int, table: np.ndarray | None) -> pa.RecordBatch:
        """A stripe for every prefix of ``size`` words that ``table`` holds; rare followers are counted as ``""``."""
        whole = self.is_word.copy()
        for k in range(1, size):
            whole[:-k] &= self.is_word[k:]
            whole[-k:] = False
        at = np.flatnonzero(whole)
        if size:
            level = table[_slots(self.phrase_hashes(at, size))]
            at, level = at[level > 0], level[level > 0]
            code, is_word = np.append(self.code, 0), np.append(self.is_word, False)
            named = is_word[at + size]
            named[named] = table[_slots(self.phrase_hashes(at[named] + 1, size))] > 0
            follower = np.where(named, code[at + size] + 1, 0)
            parts = np.int64(1) << (level.astype(np.int64) - 1)
        else:
            follower, parts = self.code[at] + 1, np.full(len(at), WORD_PARTS)
        follower_hash = np.append(np.uint64(0), self.word_hash)[follower]
        part = ((follower_hash >> np.uint64(20)).astype(np.int64) & (parts - 1)).astype(np.int64)
        keys, room = self.lang[at], len(self.langs)
        width = len(self.names) + 1
        for column, values in [(self.code[at + k], width) for k in range(size)] + [(part, int(parts.max(initial=1)))]:
            if room > (1 << 62) // values:
                keys = np.unique(keys, return_inverse=True)[1]
                room = len(keys) + 1
            keys, room = keys * values + column, room * values
        if room > (1 << 62) // width:
            keys = np.unique(keys, return_inverse=True)[1]
        _, example, counts = np.unique(keys * width + follower, return_index=True, return_counts=True)
        stripe = keys[example]
        first = np.flatnonzero(np.append(True, stripe[1:] != stripe[:-1])[: len(stripe)])
        offsets = pa.array(np.append(first, len(stripe)), pa.int32())
        followers = pa.concat_arrays([pa.array([""]), self.names]).take(pa.array(follower[example]))
        head = example[first]
        return pa.record_batch(
            [
                pa.array(self.langs, pa.string()).take(pa.array(self.lang[at[head]])),
                self.phrases_at(at[head], size),
                pa.array(part[head], pa.int32()),
                pc.binary_join(pa.ListArray.from_arrays(offsets, followers), " "),
                pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int32())),
            ],
            names=["lang", "prefix", "part", "followers", "counts"],
        )


def _merged(batches: Iterator[pa.RecordBatch], min_count: int) -> Iterator[pa.RecordBatch]:
    """Add up the stripes of each prefix and part, which arrive one after another."""
    rows: list[tuple] = []
    key, stripe = None, {}

    def finished() -> tuple:
        frequent = {w: n for w, n in stripe.items() if w and n >= min_count}
        return *key, sum(stripe.values()), list(frequent), list(frequent.values())

    def table() -> pa.RecordBatch:
        kinds = [pa.string(), pa.string(), pa.int32(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.int64())]
        names = ["lang", "prefix", "part", "total", "followers", "counts"]
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    for part in in_slices(batches, "counts", COUNTERS_AT_ONCE):
        words, counts = _strings(pc.split_pattern(part["followers"], " ").flatten()), part["counts"].flatten().to_numpy().tolist()
        ends = np.cumsum(pc.list_value_length(part["counts"]).to_numpy()).tolist()
        keys = zip(_strings(part["lang"]), _strings(part["prefix"]), part["part"].to_numpy().tolist())
        for following, start, end in zip(keys, [0, *ends], ends):
            if following != key:
                if key:
                    rows.append(finished())
                key, stripe = following, dict(zip(words[start:end], counts[start:end]))
                continue
            for word, count in zip(words[start:end], counts[start:end]):
                stripe[word] = stripe.get(word, 0) + count
        if len(rows) >= 10_000:
            yield table()
            rows = []
    if key:
        rows.append(finished())
        yield table()


def _stripes(docs: DataFrame, size: int, table, min_count: int) -> DataFrame:
    """Merged stripes of all frequent prefixes of ``size`` words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.frombuffer(table.value, np.uint8) if table else None
        for part in in_slices(batches, "text", TEXT_AT_ONCE):
            yield Chunk(part["text"].to_pylist(), part["lang"].to_pylist()).stripes(size, known)

    key = ["lang", "prefix", "part"]
    built = docs.mapInArrow(count, _STRIPES).repartition(*key).sortWithinPartitions(*key)
    schema = "lang string, prefix string, part int, total long, followers array<string>, counts array<long>"
    return stored(built.mapInArrow(lambda batches: _merged(batches, min_count), schema), "phrase-stripes")


def _phrases(stripes: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` and ``a`` (its frequency) of every named follower."""
    one = F.explode(F.arrays_zip("followers", "counts")).alias("next")
    phrase = F.when(F.col("prefix") == "", F.col("next.followers")).otherwise(F.concat_ws(" ", "prefix", "next.followers"))
    return stripes.select("lang", "prefix", one).select("lang", phrase.alias("phrase"), F.col("next.counts").alias("a"))


def _known_phrases(phrases: DataFrame):
    """A broadcast table of ``phrases``: per hash value 0, or one more than the power of two of parts to merge in."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [
                reduce(_extended, _hashes(phrase.encode().split(b" "))[:, None], _hashes([lang.encode()]))[0]
                for lang, phrase in zip(batch["lang"].to_pylist(), batch["phrase"].to_pylist())
            ]
            parts = np.ceil(np.log2(np.maximum(1, batch["a"].to_numpy() / OCCURRENCES_PER_PART)))
            yield pa.record_batch(
                [pa.array(_slots(np.array(hashes, np.uint64))), pa.array(parts.astype(np.int32) + 1)], names=["slot", "level"]
            )

    def pack(segment: pa.Table) -> pa.Table:
        octets = np.zeros(1 << _SEGMENT_BITS, np.uint8)
        octets[segment["slot"].to_numpy() % len(octets)] = segment["level"].to_numpy()
        return pa.table({"segment": segment["segment"][:1], "octets": pa.array([octets.tobytes()], pa.binary())})

    slots = phrases.mapInArrow(place, "slot long, level int").groupBy("slot").agg(F.max("level").alias("level"))
    segments = slots.withColumn("segment", F.shiftright("slot", _SEGMENT_BITS)).groupBy("segment")
    octets = bytearray(1 << SLOT_BITS)
    for row in segments.applyInArrow(pack, "segment long, octets binary").collect():
        octets[row["segment"] << _SEGMENT_BITS : (row["segment"] + 1) << _SEGMENT_BITS] = row["octets"]
    return phrases.sparkSession.sparkContext.broadcast(bytes(octets))


def phrase_stripes(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Stripes of all prefixes of up to three words that can begin a frequent phrase.

    Columns: ``lang``, ``prefix`` (words joined by spaces, ``""`` for the stripe
    of all words), ``part`` (stripes of very common prefixes lie in several
    rows), ``total`` (occurrences of the prefix, those at the end of a piece
    included), and ``followers`` with their ``counts``, without those below
    ``min_count``.
    """
    lang, text = F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text")
    rows = docs.select(lang, text)
    stripes = _stripes(rows, 0, None, min_count)
    levels = [stripes]
    for size in range(1, LONGEST):
        stripes = _stripes(rows, size, _known_phrases(_phrases(stripes)), min_count)
        levels.append(stripes)
    return reduce(DataFrame.unionByName, levels)


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two to four words of every language of ``docs`` (``lang``, ``text``).

    A-Z count as lower case.  Texts are cut into pieces at ``. , ; : ! ?`` and
    line ends, pieces into words at blanks and tabs, and phrases lie within a
    piece.  A phrase with at least ``min_count`` occurrences ``a`` is cut in
    two where that gives the lowest ``score``, 2,000,000 a / (l + r) rounded
    down, with the occurrences ``l`` and ``r`` of both parts; among equal
    scores the first cut counts.  A phrase is left out if one longer phrase
    around it has at least 80 % of its occurrences.

    Columns: ``lang``, ``rank`` (by score, then ``a``, both descending, then
    phrase in byte order), ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of
    the language) and ``score``.  A null ``lang`` counts as ``und`` and a null
    text as empty; repeated rows count as often as they occur, other columns
    are ignored, and without words there is no row.  ``docs`` is read four times.
    """
    stripes = phrase_stripes(docs, min_count)
    phrases = _phrases(stripes)
    words = F.split("phrase", " ", -1)
    prefixes = stripes.groupBy("lang", "prefix").agg(
        F.sum("total").alias("total"), F.max(F.array_max("counts")).alias("longer")
    )
    prefixes = stored(prefixes, "phrase-prefixes")
    # A longer phrase adds a word behind (the greatest follower) or before (the phrase without its first word).
    behind = prefixes.filter("prefix <> ''").select("lang", F.col("prefix").alias("phrase"), "longer")
    before = phrases.filter(F.size(words) > 1).select(
        "lang", F.array_join(F.slice(words, 2, LONGEST), " ").alias("phrase"), F.col("a").alias("longer")
    )
    longer = behind.unionByName(before).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    candidates = (
        phrases.filter(F.size(words) > 1)
        .join(longer, ["lang", "phrase"], "left")
        .filter(F.coalesce(100 * F.col("longer") < SUBSUMED_PERCENT * F.col("a"), F.lit(True)))
        .select("lang", "phrase", "a", words.alias("words"))
    )

    def side(name: str, part) -> F.Column:
        return F.struct(F.lit(name).alias("side"), F.array_join(part, " ").alias("prefix"))

    cut = F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")
    sides = F.array(side("l", F.expr("slice(words, 1, k)")), side("r", F.expr(f"slice(words, k + 1, {LONGEST})")))
    cuts = candidates.select("*", cut).select("lang", "phrase", "a", "k", F.explode(sides).alias("s")).select("*", "s.*")
    counted = cuts.join(prefixes.select("lang", "prefix", "total"), ["lang", "prefix"])
    scored = (
        counted.groupBy("lang", "phrase", "a", "k")
        .agg(*(F.max(F.when(F.col("side") == s, F.col("total"))).alias(s) for s in ("l", "r")))
        .withColumn("score", F.expr("(cast(a as decimal(19,0)) * 2000000bd) div (cast(l as decimal(19,0)) + r)"))
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )
    # The best of every lane first, so that no task ranks all phrases of a language.
    order = "ORDER BY score DESC, a DESC, phrase"
    best = scored.withColumn("lane", F.pmod(F.xxhash64("phrase"), F.lit(64))).withColumn(
        "rank", F.expr(f"row_number() OVER (PARTITION BY lang, lane {order})")
    )
    ranked = best.filter(F.col("rank") <= top).withColumn("rank", F.expr(f"row_number() OVER (PARTITION BY lang {order})"))
    totals = prefixes.filter("prefix = ''").select("lang", F.col("total").alias("n"))
    return (
        ranked.filter(F.col("rank") <= top)
        .join(totals, "lang")
        .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
    )
