"""Operators on documents against brute force, on small rows that include odd ones."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tarmac.llm import (
    decontamination,
    jobs,
    license_scan,
    near_duplicates,
    pairwise_quality,
    piece_encoding,
    quality_rules,
    repeated_text,
    section_tokens,
    token_files,
)
from tarmac.llm.memory import in_slices
from tarmac.session import fresh_dir

WORDS = ["the", "of", "and", "river", "stone", "Market", "éclair", "über", "to", "in", "paper", "lamp,", "cloud."]
SCHEMA = "doc_id long, text string, lang string, words string, key string, fingerprint string, n string"


def _tokenizer(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def _texts() -> list[tuple[int, str | None]]:
    """Made-up texts: random ones, copies, shared passages, and odd cases."""
    pick = random.Random(5)

    def text(n: int) -> str:
        return " ".join(pick.choice(WORDS) + str(pick.randint(0, 30)) for _ in range(n))

    passage = text(25)
    rows: list[tuple[int, str | None]] = [(i, text(pick.randint(0, 60))) for i in range(25)]
    rows += [(i + 30, text(pick.randint(1, 9)) + "\n" + passage[pick.randint(0, 40) :] + text(3)) for i in range(12)]
    rows += [(50, None), (51, ""), (52, " \t\n"), (53, "one"), (54, "ab" * 200), (55, "same line\n" * 30)]
    rows += [(56, passage), (56, passage), (57, "A B C"), (58, "a b\x0bc"), (59, "don't ### it's 12.5 <|x|> ... x́")]
    return rows


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", "x", "y", "z", "n") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def _sorted(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=repr)


def test_quality_rule_counts(docs, texts, no_docs):
    def expected(text: str | None) -> tuple:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        counts = Counter(windows)
        covered = {j for i, w in enumerate(windows) if counts[w] > 1 for j in range(i, i + 8)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
        symbols = sum(text.count(c) for c in "#*$%&|<>")
        return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed

    judged = quality_rules.judge_documents(docs)
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert _sorted(judged.select(columns).collect()) == _sorted((i, *expected(t)) for i, t in texts)
    assert judged.filter("base_failed AND kept").count() == 0
    assert quality_rules.judge_documents(no_docs).count() == 0


def test_quality_rules_reject_foreign_distributions(spark):
    """Made-up prose is kept; the same length of shouted words or of words with signs is not."""
    pick = random.Random(1)
    prose = [" ".join(pick.choice(["the", "of", "and", "in", "to", "lamp", "stone", "paper", "water"]) for _ in range(90)) for _ in range(40)]
    rows = [(i, t, "en") for i, t in enumerate(prose)]
    rows += [(100, " ".join(f"ZX{pick.randint(0, 999)}!!" for _ in range(90)), "en")]
    rows += [(101, " ".join(f"| {pick.randint(0, 999)}$" for _ in range(90)), "en")]
    judged = quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert {r["doc_id"] for r in judged.filter("NOT kept").collect()} == {100, 101}


def test_near_duplicates(docs, texts, no_docs):
    def fingerprint(text: str | None) -> int:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for _, t in texts]
    root = [i for i, _ in texts]
    for _ in prints:
        root = [min(root[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    expected = _sorted((i, f"{p:016x}", r) for (i, _), p, r in zip(texts, prints, root))
    assert _sorted(near_duplicates.near_duplicates(docs).collect()) == expected
    assert near_duplicates.near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("chunk, crowded", [(near_duplicates.CHUNK, near_duplicates.CROWDED), (50, 3), (50, 0)])
def test_fingerprint_links_connect_all_close_pairs(spark, monkeypatch, chunk, crowded):
    monkeypatch.setattr(near_duplicates, "CHUNK", chunk)
    pick = np.random.default_rng(2)
    base = pick.integers(0, 2**63, 30, dtype=np.uint64)
    flips = [np.uint64((1 << int(i)) | (1 << int(j))) for i, j in pick.integers(0, 64, (6, 2))]
    values = np.unique(np.concatenate([base, *[base ^ f for f in flips]]))
    pairs = {(i, j) for i in range(len(values)) for j in range(i) if int(values[i] ^ values[j]).bit_count() <= 2}
    a, b = near_duplicates.trie_pairs(values, 0, 2)
    assert set(zip(b.tolist(), a.tolist())) == pairs

    def roots(links) -> list[int]:
        root = list(range(len(values)))
        for _ in root:
            for i, j in links:
                root[i] = root[j] = min(root[i], root[j])
        return root

    rows = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    place = {int(v): i for i, v in enumerate(values.view(np.int64))}
    links = [(place[r["a"]], place[r["b"]]) for r in near_duplicates.fingerprint_links(rows, crowded=crowded).collect()]
    assert roots(links) == roots(pairs)


@pytest.mark.parametrize("spread", [repeated_text.SPREAD_PIECES, 3])
def test_repeated_text(docs, texts, no_docs, monkeypatch, spread):
    monkeypatch.setattr(repeated_text, "SPREAD_PIECES", spread)
    length = 50
    data = [(i, (t or "").encode()) for i, t in texts]
    counts = Counter(d[i : i + length] for _, d in data for i in range(len(d) - length + 1))
    expected = []
    for doc_id, d in data:
        removed = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if counts[d[i : i + length]] > 1:
                removed[i : i + length] = True
        runs = int((np.diff(np.concatenate([[0], removed.astype(int)])) == 1).sum())
        kept = bytes(np.frombuffer(d, np.uint8)[~removed])
        expected.append((doc_id, len(d), int(removed.sum()), runs, hashlib.sha256(kept).hexdigest()))
    found = repeated_text.remove_repeated_text(docs, length)
    assert _sorted(found.drop("kept_text").collect()) == _sorted(expected)
    assert repeated_text.remove_repeated_text(no_docs, length).count() == 0


def test_repeated_text_rejects_lengths_the_cover_cannot_compare(docs):
    with pytest.raises(ValueError):
        repeated_text.remove_repeated_text(docs, 51)


def test_token_files_round_trip(spark, docs, texts, no_docs):
    from tokenizers import Tokenizer

    path = _tokenizer("word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    expected, start = [], 0
    for doc_id, text in sorted(texts, key=lambda r: r[0]):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    for rows, wanted in ((docs, expected), (no_docs, [])):
        folder = fresh_dir(spark, "test-token-files")
        token_files.write_token_files(rows, folder, path, end_id=2)
        assert _sorted(token_files.read_token_files(spark, folder).collect()) == _sorted(wanted)


@pytest.mark.parametrize("bits", [1, 7, 13, 16, 24, 31])
def test_packed_ids_can_be_cut_out(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 501)
    packed = token_files.pack_ids(ids, bits)
    assert len(packed) == -(-501 * bits // 8)
    assert token_files.unpack_ids(packed, bits, 123, 456).tolist() == ids[123:456].tolist()


def test_batches_are_unpacked_in_slices():
    texts = ["a" * 5, None, "é" * 3, "", "b" * 40, "c", "d"]
    lists = [None if t is None else list(range(len(t))) for t in texts]
    batches = [pa.record_batch({"text": texts, "ids": pa.array(lists, pa.list_(pa.int32()))}), pa.record_batch({"text": ["e"], "ids": [[1]]})]
    empty = batches[0].slice(0, 0)
    slices = [part["text"].to_pylist() for part in in_slices([empty, *batches], "text", 10)]
    assert slices == [texts[:3], texts[3:5], texts[5:], ["e"]]
    # From the middle of a batch on, lists are still measured by their own elements.
    slices = [part["ids"].to_pylist() for part in in_slices([batches[0].slice(2)], "ids", 3)]
    assert slices == [lists[2:3], lists[3:5], lists[5:]]


def test_section_tokens_add_up(docs, texts, no_docs):
    path = _tokenizer("byte_bpe_50k.tiktoken")
    counted = section_tokens.line_token_counts(docs, path).toPandas()
    encoding = section_tokens.byte_encoder(path).encoding
    assert counted["n_tokens"].sum() == sum(len(encoding.encode_ordinary(t or "")) for _, t in texts)
    lines = counted[counted["doc_id"] == 55]
    assert lines["end_char"].tolist() == [10 * (i + 1) for i in range(30)]
    assert section_tokens.line_token_counts(no_docs, path).count() == 0


def test_tokens_across_boundaries_follow_the_rule():
    ends, starts = np.array([2, 6, 7]), np.array([0, 3])  # the second token covers bytes 2 to 5
    counts = {rule: section_tokens.tokens_per_section(ends, starts, rule).tolist() for rule in section_tokens.RULES}
    assert counts == {"first": [2, 1], "middle": [1, 2], "last": [1, 2]}


def test_pieces_equal_the_model_and_decode(spark, docs, texts, no_docs):
    import sentencepiece

    path = _tokenizer("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = piece_encoding.encode_documents(docs, path)
    expected = [(i, model.encode(t or "")) for i, t in texts]
    assert _sorted((r["doc_id"], r["pieces"]) for r in encoded.collect()) == _sorted(expected)
    decoded = piece_encoding.decode_documents(encoded, path)
    assert _sorted(decoded.collect()) == _sorted((i, t or "") for i, t in texts)
    assert piece_encoding.encode_documents(no_docs, path).count() == 0


def test_words_are_encoded_once_whatever_punctuation_follows():
    """Made-up texts, one of them with very long words."""
    import sentencepiece

    path = _tokenizer("piece_bpe_32k.model")
    encoder = piece_encoding.PieceEncoder(path)
    texts = ["talk, (talk) talk. talk!", "a" * 5003 + " " + "ab." * 2001 + "....", "x1y2,  z" + "the" * 70]
    found = [np.frombuffer(ids, "<i4").tolist() for ids in encoder.encode(texts)]
    assert found == sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
    assert [word for word in encoder.words if "talk" in word] == ["talk", "▁talk"]


def test_piece_job_returns_the_digest_of_the_decoded_text(spark, docs, texts, scratch_dir):
    _tokenizer("piece_bpe_32k.model")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    found = jobs.document_pieces(spark, scratch_dir).select("doc_id", "text_sha256")
    assert _sorted(found.collect()) == _sorted((i, hashlib.sha256((t or "").encode()).hexdigest()) for i, t in texts)


def test_benchmark_items_with_edits(spark, docs, no_docs):
    item = "A lamp in the river market throws a long yellow light over wet stone and paper boats."
    edited = item.replace("yellow", "yelow").replace("wet", "damp")
    rows = [(1, f"Before it.\n{item.upper()} After."), (2, f"x {edited} y"), (3, item[:30]), (4, None), (5, "a tiny one b")]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, ""), (10, "Tiny  one")], "item_id long, text string")
    found = decontamination.find_benchmark_items(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    assert _sorted(found.collect()) == [(1, 7, 0), (2, 7, 5), (5, 10, 0)]
    several = decontamination.find_benchmark_items(
        spark.createDataFrame(rows, "doc_id long, text string"), benchmark, items_per_pass=1
    )
    assert _sorted(several.collect()) == _sorted(found.collect())
    assert decontamination.find_benchmark_items(docs, benchmark.limit(0)).count() == 0
    assert decontamination.find_benchmark_items(no_docs, benchmark).count() == 0


@pytest.mark.parametrize("n_bytes", [30, 45, 80, 390])
def test_benchmark_items_with_evenly_spread_edits(spark, n_bytes):
    """Made-up items with a typo every few letters, as many as allowed; brute force confirms each."""
    pick = random.Random(n_bytes)
    words = ["".join(pick.choice("etaoinshrdlu") for _ in range(pick.randint(2, 9))) for _ in range(400)]
    items = [" ".join(pick.choice(words) for _ in range(80))[:n_bytes].strip() for _ in range(100)]

    def typos(text: str) -> str:
        return "".join("x" if k % 5 == shift else c for k, c in enumerate(text[: len(text) // 5 * 5])) + text[len(text) // 5 * 5 :]

    rows = []
    for i, item in enumerate(items):
        shift = pick.randrange(5)
        rows.append((i, f"{pick.choice(words)} {typos(item)} {pick.choice(words)}"))
        padded = rows[-1][1].encode()
        limit = len(item) // 5
        assert decontamination.fewest_edits([item.encode()], [padded], [limit], 2 * limit + 33)[0] <= limit
    found = decontamination.find_benchmark_items(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame(list(enumerate(items)), "item_id long, text string"),
    )
    assert found.filter("doc_id = item_id").count() >= 95


def test_windows_unlike_an_item_are_left_out_and_no_match_is(monkeypatch):
    """Made-up words around phrases that texts and items share; some items stand in a text with edits."""
    pick = random.Random(6)
    phrases = ["and when all of this had been said ", "in the light of what we know about it "]

    def made_up(n: int) -> str:
        return " ".join("".join(pick.choice("etaoinshrdlu") for _ in range(pick.randint(2, 9))) for _ in range(n))

    items = [(made_up(18) + " " + pick.choice(phrases) + made_up(18)).encode() for _ in range(20)]
    texts = [(made_up(20) + " " + pick.choice(phrases) + made_up(20)).encode() for _ in range(40)]
    texts += [texts[k] + b" " + decontamination.edited_copy(item, 0.19, pick) + b" end" for k, item in enumerate(items)]
    index = decontamination.ItemIndex([], items, [decontamination.EditHashes(seed, 40, 14) for seed in range(7)])
    compared = []
    count_edits = decontamination.fewest_edits
    monkeypatch.setattr(decontamination, "fewest_edits", lambda *a: compared.extend(a[0]) or count_edits(*a))
    found, few = sorted(index.find(texts, 0.2)), len(compared)
    compared.clear()
    monkeypatch.setattr(index, "_alike", lambda data, begins, *_: np.ones(len(begins), bool))
    assert found == sorted(index.find(texts, 0.2))
    assert len(found) >= 19 and 4 * few < len(compared)


def test_license_notices(spark, no_docs):
    rows = [
        (1, "Some prose first.\nReleased under the MIT License."),
        (2, "This work is licensed under the GNU Public License, version 3"),
        (3, "A license to mit the released under."),
        (4, None),
    ]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"))
    assert _sorted(r[:3] for r in found.collect()) == [(1, "MIT", 1.0), (2, "GPL-3.0", 11 / 12)]
    assert license_scan.scan_licenses(no_docs).count() == 0


def test_notices_of_common_licenses(spark):
    expected = {
        "Copyright 2020 A. Writer. All rights reserved.": ["All-rights-reserved"],
        "All members have rights, and seats are reserved.": [],
        "Distributed under the BSD License.": ["BSD"],
        "Licensed under the GNU Lesser General Public License, version 3": ["LGPL-3.0"],
        "Subject to the terms of the Mozilla Public License, v. 2.0. This Source Code Form is free": [],
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": ["MPL-2.0"],
        "Licensed under CC BY-SA 4.0. Code: SPDX-License-Identifier: ISC": ["CC-BY-SA-4.0", "ISC"],
        "Licensed under the Apache License, Version 1.1": ["Apache-1.1"],
    }
    docs = spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")
    found = license_scan.scan_licenses(docs).select("doc_id", "license").collect()
    assert _sorted(found) == _sorted((i, name) for i, names in enumerate(expected.values()) for name in names)


@pytest.mark.parametrize("times", [2, 3])
def test_repeated_license_notice_is_found(spark, times):
    notice = "This work is licensed under the GNU General Public License, version 3. "
    text = "Some prose stands before it. " * 9 + notice * times + "And other words follow here. " * 9
    found = license_scan.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [tuple(r) for r in found] == [(1, "GPL-3.0", 1.0, 45, 56)]


def test_patience_alignment_keeps_order():
    left, right = b"a x b c y d c".split(), b"a b y c d".split()
    pairs = license_scan.patience_alignment(left, right)
    assert all(left[i] == right[j] for i, j in pairs)
    assert pairs == sorted(pairs) and len({j for _, j in pairs}) == len(pairs) >= 4


def test_quality_scores_on_held_out_documents(spark, no_docs):
    """Made-up prose against made-up junk; the model only sees half of the labels."""
    pick = random.Random(3)
    good = [(2 * i, " ".join(pick.choice(WORDS) for _ in range(pick.randint(30, 90)))) for i in range(60)]
    poor = [(2 * i + 1, " | ".join("ZZ" + pick.choice(WORDS).upper() for _ in range(40))) for i in range(60)]
    rows = spark.createDataFrame(good + poor + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(60)] + [(900, None)], "doc_id long, quality int")
    scored = pairwise_quality.score_documents(rows, labels).toPandas().set_index("doc_id")
    assert scored["score"].between(0, 1).all()
    held_out = scored.loc[60:119]
    assert (held_out["predicted"] == 1 - held_out.index % 2).mean() >= 0.95
    assert pairwise_quality.score_documents(no_docs, labels).count() == 0
    assert pairwise_quality.score_documents(rows, labels.limit(0)).count() == 122


def test_quality_scores_weigh_all_pairs_of_labelled_documents(spark):
    """The scores are those of a fit to every pair of a good and a poor text, listed one by one."""
    pick = random.Random(4)
    texts = [" ".join(pick.choice(WORDS) + "!" * (pick.random() < 0.1 + 0.1 * (i % 2)) for _ in range(pick.randint(5, 40))) for i in range(240)]
    good = np.arange(240) % 2 == 0
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(240)], "doc_id long, quality int")
    features = np.array([pairwise_quality.text_features(t.encode()) for t in texts])
    scale = np.where(features.std(axis=0) > 1e-6, features.std(axis=0), np.inf)
    gaps = ((features[good][:, None] - features[~good]) / scale).reshape(-1, len(scale))
    weights = np.zeros(len(scale))
    for _ in range(20):
        lost = 1 / (1 + np.exp(gaps @ weights))
        curve = (gaps * (lost * (1 - lost))[:, None]).T @ gaps / len(gaps) + 1e-3 * np.eye(len(scale))
        weights -= np.linalg.solve(curve, 1e-3 * weights - gaps.T @ lost / len(gaps))
    strengths = features @ (weights / scale)
    expected = 1 / (1 + np.exp(np.quantile(strengths, 0.5) - strengths) * 3 / 7)
    scored = pairwise_quality.score_documents(rows, labels).toPandas().set_index("doc_id").sort_index()
    assert np.abs(scored["score"] - expected).max() < 1e-3
