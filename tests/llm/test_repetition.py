"""Forced cuts, periodic runs and collocations against brute force, on made-up texts with odd ones among them."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from tarmac.llm import forced_cuts, periodic_runs, phrase_stripes

SCHEMA = "doc_id long, text string, lang string, part int, runs string, decoded string, prefix string"


def _frame(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, lang, 1, "x", "y", "z") for i, t, lang in rows], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_forced_cuts_give_the_ids_of_the_tokenizer(spark, tokenizer_path):
    pick = random.Random(1)
    parts = ["'s", "'", "''s", "a", "Bx", "qz", "é", "é", "́", "\xa0", " ", "\x1c", "\x85", "12", "½", "\n", " "]
    parts += ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|", "İ", "Σ", "ß", "漢字", "😀", "...", "#", "don't", "ﬁ", "\t"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 14))) for _ in range(3000)]
    texts += ["", None, "same row", "same row", "a" * 50_000, "jqx" * 20_000, "word " * 50_000]
    rows = [(i, t, "en") for i, t in enumerate(texts)] + [(None, "no id", None)]
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = {}
    for i, text, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected[i] = (ids, tokenizer.decode(ids, skip_special_tokens=False))
    found = forced_cuts.encode_and_decode(_frame(spark, rows), tokenizer_path).collect()
    assert len(found) == len(rows)
    assert {r["doc_id"]: (r["token_ids"], r["decoded"]) for r in found} == expected

    few = _frame(spark, rows[:50])
    apart = forced_cuts.decode_documents(forced_cuts.encode_documents(few, tokenizer_path), tokenizer_path)
    assert {r["doc_id"]: (r["token_ids"], r["decoded"]) for r in apart.collect()} == {i: expected[i] for i in range(50)}
    assert forced_cuts.encode_and_decode(_frame(spark, []), tokenizer_path).count() == 0


def test_fragments_end_where_no_token_reaches_across(tokenizer_path):
    vocabulary = forced_cuts.cut_vocabulary(tokenizer_path)
    tokens = [t.removesuffix("</w>") for t in vocabulary.tokens.to_pylist()]
    pick = random.Random(2)
    cuts = 0
    for _ in range(300):
        piece = "".join(pick.choices("abcjqvwxz", k=pick.randint(1, 12)))
        fragments = vocabulary.fragments(piece)
        assert "".join(fragments) == piece
        for left, right in zip(fragments, fragments[1:]):
            cuts += 1
            pair = left[-1] + right[0]
            if right is not fragments[-1] or len(right) > 1:
                assert not any(pair in t[:-1] for t in tokens)
    assert cuts


def _runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every run by its definition: all periods, all stretches."""
    found = []
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at < len(words) - period:
            end = at
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            stretch = words[at : at + length]
            smaller = any(stretch[p:] == stretch[:-p] for p in range(1, period))
            if end > at and length >= max(24, 3 * period) and not smaller:
                found.append((at, length, period))
            at = max(end, at + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_periodic_runs(spark):
    pick = random.Random(3)
    texts: list[str | None] = []
    for _ in range(400):
        letters, words = "abcdefghijklmnopqrstuvwxyzABCD"[: pick.choice((1, 2, 3, 5, 30))], []
        while len(words) < pick.randint(0, 250):
            part = pick.choices(letters, k=pick.randint(1, 45))
            times = pick.choice((1, 1, 2, 3, 4, 5))
            words += (part * times)[: len(part) * times - pick.randint(0, len(part) - 1)]
        texts.append(pick.choice((" ", "\n", "\t \x0b")).join(words))
    texts += [None, "", " \n", texts[0], "x " * 23, "x " * 24, "Y y " * 30, "é\x1cé " * 30]
    # Texts of many words: one word, and three copies of a long text.
    long = " ".join(map(str, range(30_000)))
    expected = [_runs((t or "").split(" ") if t and "\x1c" in t else re.findall(r"[^ \t-\r]+", t or "")) for t in texts]
    expected = [[r for r in runs] for runs in expected] + [[(0, 200_000, 1)], [(0, 90_000, 30_000)]]
    texts += ["z " * 200_000, f"{long} {long} {long}"]
    rows = [(i, t, None) for i, t in enumerate(texts)] + [(None, "no id", None)]
    found = {r["doc_id"]: r for r in periodic_runs.find_periodic_runs(_frame(spark, rows)).collect()}
    assert len(found) == len(rows)
    assert sum(map(len, expected)) > 200
    for i, text in enumerate(texts):
        assert [tuple(run) for run in found[i]["runs"]] == expected[i]
        dropped = {k for start, length, period in expected[i] for k in range(start + period, start + length)}
        words = re.findall(r"[^ \t-\r]+", text or "")
        assert found[i]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in dropped)
    assert periodic_runs.find_periodic_runs(_frame(spark, [])).count() == 0


def _collocations(rows, min_count: int, top: int) -> list[tuple]:
    counts, words = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            w = re.findall(r"[^ \t]+", piece)
            words[lang or "und"] += len(w)
            counts[lang or "und"].update(tuple(w[i : i + m]) for m in (1, 2, 3, 4) for i in range(len(w) - m + 1))
    found = []
    for lang, count in counts.items():
        candidates = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        scored = []
        for phrase, a in candidates.items():
            around = [b for q, b in candidates.items() if len(q) > len(phrase) and any(q[i : i + len(phrase)] == phrase for i in range(3))]
            if any(100 * b >= 80 * a for b in around):
                continue
            cuts = range(1, len(phrase))
            score, k = min((2_000_000 * a // (count[phrase[:k]] + count[phrase[k:]]), k) for k in cuts)
            scored.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], start=1):
            found.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("divided", [False, True])
def test_collocations(spark, monkeypatch, divided):
    if divided:  # every stripe is merged in parts, as those of very common prefixes are
        monkeypatch.setattr(phrase_stripes, "OCCURRENCES_PER_PART", 4)
    pick = random.Random(4)
    common = ["the", "of", "River", "stone", "été", "x\x1cy", "a", "b"]
    phrases = ["New York city hall", "red lamp", "a b a b a", "über\tden  Wolken"]
    rows = []
    for i in range(150):
        parts = [pick.choice(phrases) if pick.random() < 0.3 else pick.choice(common) for _ in range(pick.randint(0, 25))]
        text = "".join(p + pick.choice((" ", " ", " ", " ", ", ", ".\n", "\t", "\x0b")) for p in parts)
        rows.append((i, text, pick.choice(("en", "en", "de", None))))
    rows += [(200, None, "en"), (201, "", "fr"), (None, "red lamp", "en"), rows[0], (202, "long red lamp " * 20_000, "xx")]
    found = phrase_stripes.collocations(_frame(spark, rows), min_count=6, top=40)
    expected = _collocations(rows, 6, 40)
    assert len(expected) > 40
    assert sorted(tuple(r) for r in found.collect()) == expected


def test_collocations_of_nothing(spark):
    assert phrase_stripes.collocations(_frame(spark, [])).count() == 0
    assert phrase_stripes.collocations(_frame(spark, [(1, None, "en"), (2, " , ", "en")])).count() == 0


def test_stripes_take_few_bytes_besides_their_words():
    text = b"a river and a lamp. " * 3 + b"a stone and a boat"
    stripes = phrase_stripes.Chunk([text], ["en"]).stripes(0, None)
    counts = dict(zip(" ".join(stripes["followers"].to_pylist()).split(" "), stripes["counts"].flatten().to_pylist()))
    assert counts == {"a": 8, "river": 3, "and": 4, "lamp": 3, "stone": 1, "boat": 1}
    assert stripes["followers"].type == "string" and stripes["counts"].type.value_type.bit_width == 32
