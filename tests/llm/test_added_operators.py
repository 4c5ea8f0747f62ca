"""Whitening, phrase mining and rank-file encoding against plain versions on small rows; all texts are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken

from tickerlake.llm import byte_pairs, collocations, whitening
from tickerlake.llm.tokens import tokenizer_path

RANKS = "byte_bpe_multi_50k.tiktoken"


def _texts(spark, rows):
    return spark.createDataFrame([(i, text, lang, "own") for i, (text, lang) in enumerate(rows)], "doc_id long, text string, lang string, ids string")


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    rng = random.Random(1)
    alphabet = ["a", "'s", "'", " ", "  ", "\n", "\x1c", "\x85", "　", "12", "é", "日本", "!", "😀", "<|endoftext|>", "long "]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 80))) for _ in range(200)]
    texts += [texts[0], None, "", "word " * 60_000, "x" * 200_000]
    encoder = byte_pairs.RankEncoder(tokenizer_path(RANKS))
    library: tiktoken.Encoding = encoder._encoding
    encoded = byte_pairs.encode_texts(_texts(spark, [(t, "aa") for t in texts]), tokenizer_path(RANKS))
    decoded = {r.doc_id: r for r in byte_pairs.decode_ids(encoded.withColumn("again", encoded.ids), tokenizer_path(RANKS)).collect()}
    assert len(decoded) == len(texts)
    for i, text in enumerate(texts):
        wanted = library.encode_ordinary(text or "")
        assert np.frombuffer(decoded[i].again, "<u4").tolist() == wanted and decoded[i].n_tokens == len(wanted)
        assert bytes(decoded[i].decoded).decode() == (text or "")
    assert byte_pairs.encode_texts(_texts(spark, []), tokenizer_path(RANKS)).count() == 0


@pytest.mark.parametrize("part_chars", [3, 17])
def test_long_texts_are_cut_only_where_matches_end(part_chars):
    cut = byte_pairs.RankEncoder(tokenizer_path(RANKS), part_chars=part_chars)
    rng = random.Random(2)
    for _ in range(2000):
        text = "".join(rng.choices(["a", "b'll", "'", " ", " " * 20, "\n\n", " ", "7", "é", "?"], k=rng.randint(0, 30)))
        assert cut.ids(text).tolist() == cut._encoding.encode_ordinary(text)
    spaces = cut.ids("x" + " " * 1_500_000 + "y")  # the library alone refuses this
    assert cut.decode(spaces) == b"x" + b" " * 1_500_000 + b"y"


def _plain_phrases(rows, least, top):
    counts = Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            counts[lang or "und", ()] += len(words)
            counts.update((lang or "und", tuple(words[a : a + k])) for k in range(1, 6) for a in range(len(words) - k + 1))
    found = {}
    for (lang, phrase), a in counts.items():
        longer = [p for (other, p), n in counts.items() if other == lang and len(p) in range(len(phrase) + 1, 6) and n >= max(a, least)]
        inside = any(phrase == p[k : k + len(phrase)] for p in longer for k in range(len(p)))
        if len(phrase) > 1 and a >= least and not inside:
            n = counts[lang, ()]
            cuts = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase))]
            left, right = min(cuts, key=lambda c: 1000 * a * n // (c[0] * c[1]))
            found.setdefault(lang, []).append((" ".join(phrase), a, left, right, n, 1000 * a * n // (left * right)))
    for lang, phrases in found.items():
        phrases.sort(key=lambda p: (-p[5], -p[1], p[0].encode()))
        yield from ((lang, rank + 1, *p) for rank, p in enumerate(phrases[:top]))


def test_phrases_match_a_plain_count(spark, monkeypatch):
    rng = random.Random(3)
    words = "New york, the\tof a-b É é. x\n y! z; in".split(" ")
    rows = [(" ".join(rng.choices(words, k=rng.randint(1, 40))), rng.choice(["aa", "bb", None])) for _ in range(150)]
    rows += [("many copies of one phrase here and there", "aa")] * 60 + [(None, "aa"), ("", "bb"), (" .\n", None), ("a\0b c " * 30, "cc")]
    monkeypatch.setattr(collocations, "TALLY_WINDOWS", 500)
    docs = _texts(spark, rows).repartition(5)
    for least, top in ((12, 2000), (5, 7)):
        found = collocations.collocations(collocations.count_phrases(docs, least=least), top)
        assert {tuple(r) for r in found.collect()} == set(_plain_phrases(rows, least, top))
    assert collocations.collocations(collocations.count_phrases(docs.limit(0))).count() == 0


def test_scores_stay_exact_beyond_64_bits(spark):
    big = 3_000_000_000_000
    counts = spark.createDataFrame([("aa", "", 9 * big), ("aa", "x", big), ("aa", "y", big + 1), ("aa", "x y", big - 1)], "lang string, phrase string, n long")
    row = collocations.collocations(counts).first()
    assert row.score == 1000 * (big - 1) * 9 * big // (big * (big + 1))


def _vectors(spark, matrix):
    return spark.createDataFrame([(i, [int(x) for x in row], 7) for i, row in enumerate(matrix)], "vec_id long, vector array<long>, whitened int")


def test_whitening_matches_an_eigen_decomposition(spark, monkeypatch):
    rng = np.random.default_rng(4)
    rows = np.floor(rng.normal(size=(400, 9)) @ rng.normal(size=(9, 9)) * 50) + 1_000_000
    rows = np.vstack([rows, rows[:50]])
    rows[:, 4] = 1_000_003  # no variance
    monkeypatch.setattr(whitening, "FAN_IN", 2)
    vectors = _vectors(spark, rows).repartition(7)
    learned = whitening.fit(vectors, 6)
    centred = rows - rows.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(rows))
    assert np.allclose(learned.variances, values[::-1][:6], rtol=1e-10) and np.isclose(learned.total, values.sum())
    assert whitening.identity_error(vectors, learned) < 1e-10
    wanted = centred @ directions[:, ::-1][:, :6] / np.sqrt(values[::-1][:6])
    sums = [int(s) for s in rows.sum(axis=0)]
    for row in whitening.whiten(vectors, learned).collect():
        assert np.allclose(np.abs(row.whitened), np.abs(wanted[row.vec_id]), atol=1e-9)
        assert row.deviation == sum((len(rows) * int(x) - s) ** 2 for x, s in zip(rows[row.vec_id], sums))


def test_whitening_of_odd_vectors(spark):
    odd = [(1, [0.5, 1.0]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (6, [0.5, 1.0])]
    vectors = whitening.shifted_vectors(spark.createDataFrame(odd, "vec_id long, embedding array<double>"))
    assert {(r.vec_id, *r.vector) for r in vectors.collect()} == {(i, 1_000_032, 1_000_064) for i in (1, 6)}
    equal = whitening.fit(vectors)
    assert [(r.deviation, r.whitened) for r in whitening.whiten(vectors, equal).collect()] == [(0, [])] * 2
    assert whitening.whiten(vectors.limit(0), whitening.fit(vectors.limit(0))).count() == 0
    huge = _vectors(spark, [[1 << 55, 0], [-(1 << 55), 4], [0]])
    assert all(r.deviation is None or r.deviation > 0 for r in whitening.whiten(huge, whitening.fit(huge)).collect())


@pytest.mark.parametrize("repeats", [(3, 2, 1, 1), (5, 5, 5, 5), (1, 0, 0, 0), (1, 1e-4, 1e-7, 1e-9)])
def test_singular_vectors_of_repeated_and_tiny_values(repeats):
    rng = np.random.default_rng(5)
    left, right = (np.linalg.qr(rng.normal(size=(24, 24)))[0] for _ in range(2))
    wanted = np.repeat(repeats, 6).astype(float)
    matrix = left * wanted @ right
    squares, vectors = whitening.right_singular_vectors(np.linalg.qr(matrix, mode="r"), 24)
    assert len(squares) == np.count_nonzero(wanted) and np.allclose(np.sqrt(squares), wanted[: len(squares)], atol=1e-14)
    assert np.allclose(vectors @ vectors.T, np.eye(len(squares)), atol=1e-6)
    assert np.allclose(np.linalg.norm(matrix @ vectors.T, axis=0), np.sqrt(squares), atol=1e-7)


def test_registered_queries_return_the_stated_columns(spark, sf0001):
    encoded = byte_pairs.encoded_documents(spark, sf0001)
    assert encoded.dtypes == [("doc_id", "bigint"), ("n_tokens", "bigint"), ("ids_sha256", "string"), ("decoded_sha256", "string")]
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    assert {r.doc_id: r.decoded_sha256 for r in encoded.collect()} == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in texts.items()}
    white = whitening.whitened_embeddings(spark, sf0001)
    kinds = "bigint int bigint bigint double double double".split()
    assert white.dtypes == list(zip("vec_id component n deviation whitened explained identity_error".split(), kinds))
    assert white.first().identity_error < 1e-8
    phrases = collocations.document_collocations(spark, sf0001)
    assert phrases.dtypes == [(c, "string" if c in ("lang", "phrase") else "bigint") for c in "lang rank phrase a l r n score".split()]
