"""BPE encoding and decoding with texts cut where no token can reach across.

Two neighbouring bytes that stand side by side in no token of the vocabulary
are never merged, whatever stands around them.  A cut between them is certain,
and the fragments on both sides can be encoded on their own and put together
again.  White space is the most frequent such cut.  Fragments repeat far more
often than texts do, so each is encoded once and remembered.

Ids are those of the tokenizer for the whole text: its own normalization and
splitting rules are applied to every word before the word is cut further.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from tarmac.llm.memory import RecentResults, in_runs

# Distinct words and fragments a task remembers; up to twice as many are held.
REMEMBERED = 250_000
_LETTERS = "abcdefghijklmnopqrstuvwxyz"
_SIGNS = b".,;:!?|#$%&*"


class CutVocabulary:
    """A tokenizer's vocabulary and the byte pairs that stand side by side in one of its tokens."""

    def __init__(self, tokenizer_path: str) -> None:
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        settings = json.loads(self.tokenizer.to_str())
        model, suffix = settings["model"], settings["model"].get("end_of_word_suffix")
        rules = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if model["type"] != "BPE" or not suffix or None in rules or settings["decoder"] is not None:
            raise ValueError("the tokenizer must merge byte pairs, mark the ends of words and join tokens with spaces")
        if [piece for piece, _ in rules[1].pre_tokenize_str(f"{_LETTERS} {_LETTERS}")] != [_LETTERS] * 2:
            raise ValueError("the tokenizer must keep letters together and drop white space")
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.ending = self.tokenizer.model
        self.inner = BPE(model["vocab"], merges)  # for fragments that end inside a word
        self.inside: set[str] = set()
        self.at_end: set[str] = set()
        for token in model["vocab"]:
            letters = token.removesuffix(suffix)
            pairs = [letters[k : k + 2] for k in range(len(letters) - 1)]
            if pairs and len(letters) < len(token):
                self.at_end.add(pairs.pop())
            self.inside.update(pairs)
        self.added = {t["content"]: t["id"] for t in settings["added_tokens"]}
        if any(t["normalized"] or t["single_word"] or t["lstrip"] or t["rstrip"] for t in settings["added_tokens"]):
            raise ValueError("added tokens must match texts as they are written")
        self.added_texts = re.compile("|".join(map(re.escape, self.added)) or r"(?!)")
        size = self.tokenizer.get_vocab_size()
        self.tokens = pa.array([self.tokenizer.id_to_token(i) for i in range(size)], pa.string())

    def fragments(self, piece: str) -> list[str]:
        """``piece`` cut between all bytes that no token joins; the last fragment ends the word."""
        if len(piece) < 2:
            return [piece]
        cuts = []
        if not self.inside.issuperset(map(add, piece, piece[1:-1])):
            cuts = [k for k in range(1, len(piece) - 1) if piece[k - 1 : k + 1] not in self.inside]
        if piece[-2:] not in self.at_end:
            cuts.append(len(piece) - 1)
        return [piece[a:b] for a, b in zip([0, *cuts], [*cuts, len(piece)])]


_vocabularies: dict[str, CutVocabulary] = {}


def cut_vocabulary(tokenizer_path: str) -> CutVocabulary:
    """The vocabulary in this Python process, read once; what texts leave behind is kept elsewhere."""
    if tokenizer_path not in _vocabularies:
        _vocabularies[tokenizer_path] = CutVocabulary(tokenizer_path)
    return _vocabularies[tokenizer_path]


class FragmentEncoder:
    """Encodes texts fragment by fragment and remembers words and fragments as long as it lives."""

    def __init__(self, vocabulary: CutVocabulary) -> None:
        self.vocabulary = vocabulary
        self.words = RecentResults(REMEMBERED)
        self.pieces: dict[str, bytes] = {}
        self.inner: dict[str, bytes] = {}
        self.ending: dict[str, bytes] = {}

    def _fragment(self, fragment: str, ends: bool) -> bytes:
        known, model = (self.ending, self.vocabulary.ending) if ends else (self.inner, self.vocabulary.inner)
        ids = known.get(fragment)
        if ids is None:
            ids = known[fragment] = array("i", [t.id for t in model.tokenize(fragment)]).tobytes()
        return ids

    def _piece(self, piece: str) -> bytes:
        """Ids of a run of bytes that the tokenizer does not split by its rules."""
        ids = self.pieces.get(piece)
        if ids is None:
            *inner, last = self.vocabulary.fragments(piece)
            ids = b"".join([*(self._fragment(f, False) for f in inner), self._fragment(last, True)])
            self.pieces[piece] = ids
        return ids

    def _around_added(self, text: str) -> bytes:
        """A word that holds added tokens: they stand for themselves, the texts between them are encoded."""
        found, rest = [], text
        while rest:
            match = self.vocabulary.added_texts.search(rest)
            before = rest[: match.start()] if match else rest
            normalized = self.vocabulary.tokenizer.normalizer.normalize_str(before)
            found += [self._piece(p) for p, _ in self.vocabulary.tokenizer.pre_tokenizer.pre_tokenize_str(normalized)]
            if match:
                found.append(np.array([self.vocabulary.added[match[0]]], "<i4").tobytes())
            rest = rest[match.end() :] if match else ""
        return b"".join(found)

    def _normalized(self, texts: list[str]) -> list[str]:
        """Texts without ASCII white space, as the tokenizer normalizes them."""
        normalize = self.vocabulary.tokenizer.normalizer.normalize_str
        whole = [t for t in texts if t.split() == [t]]  # without other white space either
        found = dict(zip(whole, normalize(" ".join(whole)).split(" ")))
        return [found[t] if t in found else normalize(t) for t in texts]

    def _learn(self, words: set[bytes]) -> None:
        mixed = []
        for word in words:
            letters = word.rstrip(_SIGNS)
            if letters.isalpha():  # ASCII letters and signs after them are two pieces
                ids = self._piece(letters.lower().decode())
                self.words[word] = ids + self._piece(word[len(letters) :].decode()) if len(letters) < len(word) else ids
            elif self.vocabulary.added_texts.search(text := word.decode()):
                self.words[word] = self._around_added(text)
            else:
                mixed.append(text)
        # One call splits all other words; a piece belongs to the word in which it starts.
        normalized = self._normalized(mixed)
        ends = np.cumsum([len(t) + 1 for t in normalized])
        pieces = self.vocabulary.tokenizer.pre_tokenizer.pre_tokenize_str(" ".join(normalized))
        owner = np.searchsorted(ends, [start for _, (start, _) in pieces], side="right").tolist()
        parts: list[list[bytes]] = [[] for _ in mixed]
        for at, (piece, _) in zip(owner, pieces):
            parts[at].append(self._piece(piece))
        self.words.update(zip(map(str.encode, mixed), map(b"".join, parts)))

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """Little-endian 32-bit ids of each UTF-8 text."""
        for run in in_runs(texts):
            self.words.renew()
            for known in (self.pieces, self.inner, self.ending):
                if len(known) > REMEMBERED:
                    known.clear()
            split = [text.split() for text in run]
            missing = self.words.missing_of(set().union(*split))
            if missing:
                self._learn(missing)
            for words in split:
                yield b"".join(map(self.words.__getitem__, words))


def _encoded(batches: Iterator[pa.RecordBatch], tokenizer_path: str) -> Iterator[pa.RecordBatch]:
    encoder = FragmentEncoder(cut_vocabulary(tokenizer_path))
    for batch in batches:
        found = list(encoder.encode([t or b"" for t in batch["text"].to_pylist()]))
        offsets = np.cumsum([0] + [len(x) // 4 for x in found])
        ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))
        yield pa.record_batch([batch["doc_id"], ids], names=["doc_id", "token_ids"])


def _decoded(batches: Iterator[pa.RecordBatch], tokenizer_path: str) -> Iterator[pa.RecordBatch]:
    tokens = cut_vocabulary(tokenizer_path).tokens
    for batch in batches:
        ids = batch["token_ids"]
        texts = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, tokens.take(ids.values)), " ").fill_null("")
        yield pa.record_batch([*batch.columns, texts], names=[*batch.schema.names, "decoded"])


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id`` and ``token_ids`` (array of ids) of every row of ``docs`` (``doc_id``, ``text``).

    Added tokens such as end marks are recognized in texts; none is added.  A
    null text counts as empty and has no ids.  Repeated rows are encoded one by
    one, rows without ``doc_id`` are kept, and other columns are ignored.
    """
    return _texts(docs).mapInArrow(lambda batches: _encoded(batches, tokenizer_path), "doc_id long, token_ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """The output of ``encode_documents`` and ``decoded``, its tokens joined by spaces; null ids give an empty text."""
    return encoded.select("doc_id", "token_ids").mapInArrow(
        lambda batches: _decoded(batches, tokenizer_path), "doc_id long, token_ids array<int>, decoded string"
    )


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``decode_documents`` of ``encode_documents``, with both steps in one pass of the same worker."""
    return _texts(docs).mapInArrow(
        lambda batches: _decoded(_encoded(batches, tokenizer_path), tokenizer_path),
        "doc_id long, token_ids array<int>, decoded string",
    )
