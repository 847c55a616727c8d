"""SentencePiece encoding and decoding with forward states shared between words.

A text is cut into marked words, which pieces never cross, and only distinct
words are encoded.  Sorted, the words walk a trie depth-first: a word keeps
the forward states of the prefix it shares with the word before it and only
computes those of the rest that its pieces depend on.

The model merges pieces by score (BPE).  For it, the best path to a position
is unique: of all pieces that end there, exactly one both continues the best
path to its own start and would not have been merged differently across that
joint.  So the forward state of a prefix is the last piece of its best path.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.memory import RecentResults, in_runs, in_slices
from tarmac.llm.storage import stored

MARK = "▁"
# Distinct words a worker remembers (up to twice as many are held), and joints before it starts afresh.
REMEMBERED_WORDS = 250_000
REMEMBERED_JOINTS = 300_000
LONG_WORD = 200


class PieceEncoder:
    """Encodes and decodes whole texts like the given SentencePiece BPE model."""

    def __init__(self, model_path: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        every = range(model.vocab_size())
        plain = [i for i in every if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.order = {model.id_to_piece(i): -model.get_score(i) for i in plain}
        self.byte_ids = {int(model.id_to_piece(i)[3:5], 16): i for i in every if model.is_byte(i)}
        octets = {i: bytes([b]) for b, i in self.byte_ids.items()}
        octets |= {i: piece.replace(MARK, " ").encode() for piece, i in self.ids.items()}
        self.octets = pa.array([octets.get(i) for i in every], pa.binary())
        if len(self.byte_ids) != 256 or any(re.search(f"[^{MARK}]{MARK}", piece) for piece in self.ids):
            raise ValueError("the model must fall back to bytes and keep the word mark at the start of pieces")
        # The longest piece with each ending of up to three characters.
        self.reach: dict[str, int] = {}
        for piece in sorted(self.ids, key=len):
            self.reach[piece[-3:]] = len(piece)
        # Characters outside the vocabulary never merge, so they separate words too.
        known = [p for p in self.ids if len(p) == 1 and p != MARK]
        kinds = ["".join(p for p in known if p.isalpha() == alphabetic) for alphabetic in (True, False)]
        # Nor do letters merge with signs, unless a piece holds both; then a word keeps its punctuation.
        if any(len({c.isalpha() for c in piece.lstrip(MARK)}) > 1 for piece in self.ids):
            kinds = ["".join(kinds)]
        runs = "|".join(f"{MARK}*[{re.escape(kind)}]+" for kind in kinds if kind)
        self.units = re.compile(f"{runs}|{MARK}+|[^{MARK}{re.escape(''.join(known))}]+")
        self.ends: dict[str, tuple[list, list] | None] = {}
        self.forget()

    def forget(self) -> None:
        """Drop what earlier texts left behind."""
        self.words = RecentResults(REMEMBERED_WORDS)
        self.joints: dict[tuple[str, str], bool] = {}

    def _merges(self, text: str) -> Iterator[tuple[list[str], float]]:
        """Merge a short text pair by pair, best score first, leftmost among equals.

        Yields the parts before each merge with its score, and the final parts with an infinite one.
        """
        parts, best = list(text), 0.0
        while best < np.inf:
            scores = [self.order.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
            best = min(scores, default=np.inf)
            yield parts, best
            if best < np.inf:
                at = scores.index(best)
                parts = [*parts[:at], parts[at] + parts[at + 1], *parts[at + 2 :]]

    def _merged(self, text: str) -> list[str]:
        return list(self._merges(text))[-1][0]

    def _ends(self, piece: str) -> tuple[list, list] | None:
        """What stands at the start and at the end of ``piece`` while it is merged, with the score that replaces it.

        None if its characters end up otherwise or its merges don't follow the order of their scores.
        """
        if piece not in self.ends:
            steps = list(self._merges(piece))
            scores = [score for _, score in steps]
            whole = steps[-1][0] == [piece] and scores == sorted(scores)
            first, last = ({parts[at]: score for parts, score in steps} for at in (0, -1))
            self.ends[piece] = (list(first.items()), list(last.items())) if whole else None
        return self.ends[piece]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether ``left`` and ``right`` stay apart when their characters are merged together.

        Until a merge reaches across the joint, both sides merge as they do alone.
        """
        before, after = self._ends(left), self._ends(right)
        if before is None or after is None:
            return self._merged(left + right) == [left, right]
        lefts, rights = iter(before[1]), iter(after[0])
        (a, a_until), (b, b_until) = next(lefts), next(rights)
        while True:
            across = self.order.get(a + b, np.inf)
            if across < a_until and across <= b_until:
                return False
            if a_until == b_until == np.inf:
                return True
            if a_until <= b_until:
                a, a_until = next(lefts)
            else:
                b, b_until = next(rights)

    def _last_piece(self, word: str, end: int, last: list[str | None]) -> str:
        """The forward state of the first ``end`` characters; sets it in ``last``, with those it needs before."""
        reach = self.reach.get(word[end - 3 : end] if end > 3 else word[:end], 2)
        apart = False
        for start in range(end - reach if end > reach else 0, end):
            piece = word[start:end]
            if piece in self.ids:
                left = last[start]
                if left is None:
                    left = self._last_piece(word, start, last)
                key = (left, piece)
                apart = self.joints.get(key)
                if apart is None:
                    apart = self._stay_apart(left, piece) if start else self._merged(piece) == [piece]
                    self.joints[key] = apart
                if apart:
                    break
        last[end] = piece = piece if apart else word[end - 1]
        return piece

    def learn(self, words: list[str]) -> None:
        """Encode sorted distinct ``words``, reusing the states of shared prefixes."""
        last: list[str | None] = [""]
        before = ""
        for word in words:
            if word[-1] != MARK and word[-1] not in self.ids:  # a run outside the vocabulary
                self.words[word] = np.array([self.byte_ids[b] for b in word.encode()], "<i4").tobytes()
                continue
            shared = 0
            for a, b in zip(word, before):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :]
            last += [None] * (len(word) - shared)
            # States are found when they are needed, from the end back; in long words all in order, so calls don't nest deep.
            if len(word) - shared > LONG_WORD:
                for end in range(shared + 1, len(word)):
                    self._last_piece(word, end, last)
            pieces, end = [], len(word)
            while end:
                piece = last[end] or self._last_piece(word, end, last)
                pieces.append(self.ids[piece])
                end -= len(piece)
            self.words[word] = array("i", pieces[::-1]).tobytes()
            before = word

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Little-endian 32-bit piece ids of each text; an empty text has none."""
        for run in in_runs(texts):
            split = [self.units.findall(MARK + t.replace(" ", MARK)) if t else [] for t in run]
            self.words.renew()
            if len(self.joints) > REMEMBERED_JOINTS:
                self.joints.clear()
            self.learn(sorted(self.words.missing_of(set().union(*split))))
            for units in split:
                yield b"".join(map(self.words.__getitem__, units))

    def decode(self, pieces: pa.ListArray) -> pa.Array:
        """The texts of lists of piece ids: the exact texts that were encoded; a null list gives an empty text."""
        octets = self.octets.take(pieces.values)
        if octets.null_count:
            raise ValueError("ids of control pieces stand for no text")
        joined = pc.binary_join(pa.ListArray.from_arrays(pieces.offsets, octets), b"")
        return pc.utf8_slice_codeunits(joined.cast(pa.string()), 1)


_encoders: dict[str, PieceEncoder] = {}


def piece_encoder(model_path: str) -> PieceEncoder:
    """The encoder of this Python process, read once; tasks make it forget their texts."""
    if model_path not in _encoders:
        _encoders[model_path] = PieceEncoder(model_path)
    return _encoders[model_path]


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``pieces`` (array of ids) and ``n_pieces`` of every row of ``docs`` (``doc_id``, ``text``).

    A null text counts as empty and has no pieces.  Repeated rows are encoded
    one by one; other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model_path)
        try:
            for batch in in_slices(batches, "text"):
                found = list(encoder.encode([t or "" for t in batch["text"].to_pylist()]))
                sizes = np.array([len(x) // 4 for x in found], np.int64)
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                pieces = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(found), "<i4")))
                yield pa.record_batch([batch["doc_id"], pieces, pa.array(sizes)], names=["doc_id", "pieces", "n_pieces"])
        finally:
            encoder.forget()

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(encode, "doc_id long, pieces array<int>, n_pieces long")


def decode_documents(encoded: DataFrame, model_path: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, the columns in ``keep`` and ``text`` from the output of ``encode_documents``.

    Null pieces give an empty text.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model_path)
        for batch in in_slices(batches, "pieces"):
            texts = encoder.decode(batch["pieces"])
            yield pa.record_batch([*(batch[c] for c in ("doc_id", *keep)), texts], names=["doc_id", *keep, "text"])

    rows = encoded.select("doc_id", *{"pieces": None, **dict.fromkeys(keep)})
    return rows.mapInArrow(decode, rows.select("doc_id", *keep).schema.add("text", "string"))


def encode_and_decode(docs: DataFrame, model_path: str) -> DataFrame:
    """The columns of ``encode_documents`` and ``text_sha256``, the digest of the text decoded from the stored pieces."""
    encoded = stored(encode_documents(docs, model_path), "encoded-documents")
    decoded = decode_documents(encoded, model_path, keep=("pieces", "n_pieces"))
    return decoded.select("doc_id", "pieces", "n_pieces", F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"))
