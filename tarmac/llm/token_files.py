"""Token ids of a corpus in fixed-width packed blocks.

Every id takes the fewest whole bits that hold the vocabulary, most
significant bit first.  A block holds whole consecutive documents, with the
position after each document's last id, so any document's ids can be cut out
and unpacked with numpy without touching the rest.  Blocks are rows of a
Parquet table, which Spark commits as a whole and reads from any store:

========== ============ ====================================================
column     type         meaning
========== ============ ====================================================
part       int          number of the file part; parts follow document order
block      int          number of the block in its part
part_start long         ids in earlier blocks of the part
bits       int          bits per id
doc_ids    array<long>  documents of the block, in order
ends       array<long>  ids of the block up to the end of each document
payload    binary       the packed ids
========== ============ ====================================================
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.llm.memory import RecentResults, in_runs, in_slices

BLOCK_IDS = 1 << 17
# Distinct words a worker remembers; up to twice as many are held.
REMEMBERED_WORDS = 250_000
BLOCK_SCHEMA = (
    "part int, block int, part_start long, bits int, doc_ids array<long>, ends array<long>, payload binary"
)

# Bytes of text split at a time: with fewer, more of the time goes into looking up words that were known.
TEXT_AT_ONCE = 1 << 23
_WORDS_AT_ONCE = 1000
# Signs that form tokens of their own after letters.
_SIGNS = b".,;:!?|#$%&*"


def id_bits(vocabulary_size: int) -> int:
    """Bits for ids below ``vocabulary_size``."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids back to back with ``bits`` bits each; the last byte is filled with zeros."""
    octets = ids.astype(">u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return octets[:, 4 - bits // 8 :].tobytes()
    return np.packbits(np.unpackbits(octets, axis=1)[:, 32 - bits :]).tobytes()


def unpack_ids(payload: bytes, bits: int, first: int, last: int) -> np.ndarray:
    """Ids ``first`` to ``last`` (exclusive) of a packed payload as little-endian 32-bit integers."""
    start, stop = first * bits, last * bits
    octets = np.frombuffer(payload, np.uint8, count=-(-stop // 8) - start // 8, offset=start // 8)
    count = last - first
    if bits % 8 == 0:
        wide = np.zeros((count, 4), np.uint8)
        wide[:, 4 - bits // 8 :] = octets.reshape(count, bits // 8)
    else:
        wide = np.zeros((count, 32), np.uint8)
        wide[:, 32 - bits :] = np.unpackbits(octets)[start % 8 : start % 8 + count * bits].reshape(count, bits)
        wide = np.packbits(wide, axis=1)
    return wide.reshape(-1).view(">u4").astype("<u4")


class WordEncoder:
    """Encodes texts word by word, each distinct word once.

    For tokenizers that drop white space, never join characters across it, and
    mark the last token of a run of letters.
    """

    def __init__(self, tokenizer_path: str) -> None:
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        suffix = self.tokenizer.model.end_of_word_suffix
        if not suffix:
            raise ValueError("the tokenizer must mark the ends of words")
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        # Texts are lowered first if the tokenizer does so anyway, which leaves fewer distinct words.
        rules = self.tokenizer.normalizer
        self.lowers = rules is not None and rules.normalize_str(ascii_uppercase) == ascii_lowercase
        self.added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known = RecentResults(REMEMBERED_WORDS)

    def _lowered(self, text: bytes) -> bytes:
        """``text`` with A-Z in lower case, unless that could change or make an added token."""
        lowered = text.lower()
        return text if not self.lowers or any(a.lower() in lowered for a in self.added) else lowered

    def _encode_all(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in encoded]

    def _learn_letters(self, words: list[str]) -> None:
        """Words of letters only: encoded as one text, which is cut at the ends of words."""
        for first in range(0, len(words), _WORDS_AT_ONCE):
            part = words[first : first + _WORDS_AT_ONCE]
            ids = self._encode_all([" ".join(part)])[0]
            ends = (4 * np.flatnonzero(self.ends_word[np.frombuffer(ids, "<u4")]) + 4).tolist()
            pieces = [ids[a:b] for a, b in zip([0, *ends], ends)]
            if len(pieces) != len(part):  # a letter that the tokenizer turns into several signs
                pieces = self._encode_all(part)
            self.known.update(zip((w.encode() for w in part), pieces))

    def _learn(self, words: set[bytes]) -> None:
        split = {}
        for word in words:
            letters = word.rstrip(_SIGNS)
            if len(letters) < len(word) and (letters.isalpha() or letters.decode().isalpha()):
                split[word] = letters, word[len(letters) :]
        parts = {part for parts in split.values() for part in parts}
        simple = [w.decode() for w in self.known.missing_of(parts) | (words - split.keys())]
        self._learn_letters([w for w in simple if w.isalpha()])
        others = [w for w in simple if not w.isalpha()]
        self.known.update(zip((w.encode() for w in others), self._encode_all(others)))
        self.known.update((word, self.known[letters] + self.known[signs]) for word, (letters, signs) in split.items())

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """Little-endian 32-bit ids of each UTF-8 text."""
        for run in in_runs(texts, TEXT_AT_ONCE):
            split = [self._lowered(text).split() for text in run]
            self.known.renew()
            missing = self.known.missing_of(set().union(*split))
            if missing:
                self._learn(missing)
            for words in split:
                yield b"".join(map(self.known.__getitem__, words))


_encoders: dict[str, WordEncoder] = {}


def word_encoder(tokenizer_path: str) -> WordEncoder:
    """The encoder of this Python process, kept from task to task."""
    if tokenizer_path not in _encoders:
        _encoders[tokenizer_path] = WordEncoder(tokenizer_path)
    return _encoders[tokenizer_path]


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode the whole texts of ``docs`` (``doc_id``, ``text``) and write them to the new folder ``path``.

    Documents lie in ascending ``doc_id`` order (nulls first), each followed by
    ``end_id``.  A null text counts as empty and has only the end id.  Repeated
    rows are all written; other columns are ignored.  ``tokenizer_path`` must
    be readable on the executors.
    """
    bits = id_bits(max(Tokenizer.from_file(tokenizer_path).get_vocab_size(), end_id + 1))
    end = np.array([end_id], dtype="<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        part, block, written = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int | None] = []
        held: list[bytes] = []

        def flush() -> pa.RecordBatch:
            ends = np.cumsum([len(x) // 4 for x in held])
            row = [part, block, written, bits, doc_ids, ends, pack_ids(np.frombuffer(b"".join(held), "<u4"), bits)]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.record_batch([pa.array([v], t) for v, t in zip(row, types)], names=names)

        names = ["part", "block", "part_start", "bits", "doc_ids", "ends", "payload"]
        size = 0
        for batch in in_slices(batches, "text", TEXT_AT_ONCE):
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"].to_pylist())):
                doc_ids.append(doc_id)
                held.append(ids + end)
                size += len(ids) // 4 + 1
                if size >= BLOCK_IDS:
                    yield flush()
                    block, written, size, doc_ids, held = block + 1, written + size, 0, [], []
        if held:
            yield flush()

    text = F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")
    ordered = docs.select(F.col("doc_id").cast("long"), text).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(pack, BLOCK_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of ``path``: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all documents before it, ``n_tokens`` includes
    the end id, and ``ids_crc32`` is the checksum of the ids as little-endian
    32-bit integers.  Only one total per file part passes through the caller.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    totals = blocks.groupBy("part").agg(F.sum(F.element_at("ends", -1)).alias("ids")).orderBy("part").collect()
    before = dict(zip([r["part"] for r in totals], np.cumsum([0] + [r["ids"] for r in totals]).tolist()))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.array(row["ends"])
                starts = np.concatenate([[0], ends[:-1]])
                sums = [
                    zlib.crc32(unpack_ids(row["payload"], row["bits"], a, b).tobytes())
                    for a, b in zip(starts.tolist(), ends.tolist())
                ]
                columns = [row["doc_ids"], before[row["part"]] + row["part_start"] + starts, ends - starts, sums]
                yield pa.record_batch(
                    [pa.array(c, pa.int64()) for c in columns], names=["doc_id", "start", "n_tokens", "ids_crc32"]
                )

    return blocks.drop("block").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
