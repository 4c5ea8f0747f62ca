"""Each text-corpus operator against a brute-force version on small rows that the tests build.

All texts are made up; odd rows (null, empty, repeated, very long) are among them.
"""

from __future__ import annotations

import math
import random
import re
import time
from collections import Counter
from fractions import Fraction
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from tickerlake.llm import components, decontamination, language_id, language_model, near_duplicates
from tickerlake.llm import packing, quality, resharding, token_counts, vector_search, warc
from tickerlake.llm.tokens import ByteBpe, tokenizer_path

WORDS = [a + b for a in ("ka", "lo", "mi", "ster", "vun") for b in ("ra", "té", "do", "lin", "PO", "x!")]


def _texts(count: int, seed: int = 1) -> list[str | None]:
    rng = random.Random(seed)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(1, 120))) for _ in range(count)]
    for base in texts[:8]:  # near copies
        words = base.split()
        words[rng.randrange(len(words))] = "changed"
        texts.append(" \n".join(words))
    return [*texts, texts[0], texts[0], None, "", " \t\n", "one", "a\0b", "long " * 30_000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "mine", 1.5) for i, text in enumerate(_texts(60))]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, n_words double").repartition(3).cache()


def _fold(text: str | None, separator: str) -> list[str]:
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(f"[^{separator}]+", lowered)


def test_near_duplicates_match_all_pairs(spark, docs, monkeypatch):
    sets = {}
    for row in docs.collect():
        words = _fold(row.text, r"\x20\x09-\x0D")
        grams = {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
        sets[row.doc_id] = grams
    smallest = {i: i for i in sets}
    for _ in sets:  # spread the smallest id until nothing changes
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    smallest[i] = min(smallest[i], smallest[j])
    wanted = {(i, len(s), smallest[i], smallest[i] == i) for i, s in sets.items()}
    for lot in (near_duplicates.LOT_SHINGLES, 100):  # whole and split families
        monkeypatch.setattr(near_duplicates, "LOT_SHINGLES", lot)
        assert {tuple(r) for r in near_duplicates.near_duplicate_groups(docs, 3, 85).collect()} == wanted
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 51), (7, 7), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(edges).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {50: 50, 51: 50}


def test_leaks_match_a_window_search(spark, docs):
    passage = (docs.where("doc_id = 3").first().text + " tail") .split()
    items = [(1, " ".join(passage[:14]).upper()), (2, "One"), (3, None), (4, "not there at all")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    ascii_separators = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
    for block_chars in (1 << 20, 5):
        found = decontamination.find_leaks(docs, benchmark, block_chars=block_chars)
        found = found.withColumn("n_hit", decontamination.covered_words(found.leaks)).collect()
        for row in found:
            words, hit = _fold(row.text, ascii_separators), set()
            for _, text in items:
                item = _fold(text, ascii_separators)
                size = min(10, len(item))
                windows = {tuple(item[k : k + size]) for k in range(len(item) - size + 1)} if size else set()
                for k in range(len(words) - size + 1) if size else ():
                    hit |= set(range(k, k + size)) if tuple(words[k : k + size]) in windows else set()
            assert (row.n_words, row.n_hit) == (len(words), len(hit))
            assert {leak.item_id for leak in row.leaks} == {
                str(item_id)
                for item_id, text in items
                if (item := _fold(text, ascii_separators)) and (size := min(10, len(item)))
                and {tuple(item[k : k + size]) for k in range(len(item) - size + 1)} & {tuple(words[k : k + size]) for k in range(len(words) - size + 1)}
            }
            for leak in row.leaks:
                assert int(leak.item_id) in dict(items)
                part = _fold(row.text[leak.start : leak.end], ascii_separators)
                assert part == words[leak.first_word : leak.last_word + 1]
    assert found[0].score == "mine"


def test_benchmark_blocks_are_read_one_at_a_time(docs, monkeypatch):
    steps, scan = [], decontamination._scan

    def blocks(items, block_chars):
        for item in ("a", "b"):
            steps.append("read")
            yield [(item, "one")]

    monkeypatch.setattr(decontamination, "_item_blocks", blocks)
    monkeypatch.setattr(decontamination, "_scan", lambda *args: steps.append("scan") or scan(*args))
    decontamination.find_leaks(docs, docs.selectExpr("doc_id AS item_id", "text"))
    assert steps == ["read", "scan", "read", "scan"]


def test_packing_is_gapless_and_keeps_every_token(spark, docs):
    path = tokenizer_path("byte_bpe_50k.json")
    encoder = ByteBpe(path)
    placed = packing.pack_pieces(packing.token_pieces(docs, path, 64), 64).collect()
    by_doc, by_sequence = {}, {}
    for row in placed:
        by_doc.setdefault(row.doc_id, []).append(row)
        by_sequence.setdefault(row.sequence_id, []).append(row)
    for row in docs.collect():
        ids = b"".join(bytes(p.ids) for p in sorted(by_doc[row.doc_id], key=lambda p: p.piece))
        assert np.frombuffer(ids, "<u4").tolist() == [*encoder.ids(row.text or ""), 0]
    for pieces in by_sequence.values():
        at = 0
        for piece in sorted(pieces, key=lambda p: p.offset):
            assert piece.offset == at
            at += piece.length
        assert at <= 64
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_tokens_equal_the_tokenizers_library():
    import tokenizers

    path = tokenizer_path("byte_bpe_50k.json")
    slow = tokenizers.Tokenizer.from_file(path)
    slow.encode_special_tokens = True
    encoder = ByteBpe(path)
    for text in [*filter(None, _texts(20)), "<|endoftext|> it's 12   日本", " " * 1_500_000]:
        assert encoder.ids(text).tolist() == slow.encode(text, add_special_tokens=False).ids


def test_dominated_pieces_never_cost_a_sequence():
    def fewest(lengths, capacity):
        best = {0: (0, 0)}  # by set of packed pieces: sequences begun, length of the last
        for mask in range(1 << len(lengths)):
            for k, length in enumerate(lengths):
                if mask in best and not mask >> k & 1:
                    used, last = best[mask]
                    new = (used, last + length) if used and last + length <= capacity else (used + 1, length)
                    best[mask | 1 << k] = min(best.get(mask | 1 << k, new), new)
        return best[(1 << len(lengths)) - 1][0]

    rng = random.Random(3)
    for _ in range(150):
        lengths = [rng.randint(1, 12) for _ in range(rng.randint(1, 8))]
        counts = [lengths.count(n) for n in range(13)]
        fixed = packing.reduce_by_dominance(counts)
        rest = [n for n, count in enumerate(counts) for _ in range(count)]
        assert sum(times for times, _ in fixed) + fewest(rest, 12) == fewest(lengths, 12)


def test_token_counts_equal_a_unigram_tokenizer(docs):
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    vocabulary = token_counts.ranked_vocabulary(tokenizer_path("piece_bpe_32k.model"))
    slow = Tokenizer(models.Unigram(vocabulary, 0, True))
    cut = pre_tokenizers.Split(Regex("[ \t-\r]+"), "removed")
    slow.pre_tokenizer = pre_tokenizers.Sequence([cut, pre_tokenizers.Metaspace(prepend_scheme="always")])
    for row in token_counts.count_tokens(docs, vocabulary).collect():
        assert row.n_tokens == len(slow.encode(row.text or "", add_special_tokens=False).ids)
    ties = token_counts.PieceCounter([("a", -1.0), ("b", -1.0), ("ab", -2.0)])
    assert ties.count("ab") == (1, -2.0)


def test_transfers_move_the_fewest_bytes():
    rng = random.Random(7)
    for _ in range(60):
        sizes = {name: rng.randint(0, 20) for name in "abcd"[: rng.randint(1, 4)]}
        capacities = [rng.randint(1, 15) for _ in range(rng.randint(1, 4))]
        capacities[0] += max(0, sum(sizes.values()) - sum(capacities))
        flows = resharding.plan_transfers(sizes, capacities)
        assert all(sum(f for old, _, f in flows if old == name) == size for name, size in sizes.items())
        assert all(sum(f for _, to, f in flows if to == k) <= room for k, room in enumerate(capacities))
        # Every old shard may live on as one new one; what it keeps there is not moved.
        places = [*range(len(capacities)), *[None] * len(sizes)]
        best = max(
            sum(min(size, capacities[k]) for size, k in zip(sizes.values(), chosen) if k is not None)
            for chosen in permutations(places, len(sizes))
        )
        kept = max(
            sum(sum(f for old, to, f in flows if (old, to) == pair) for pair in zip(sizes, chosen))
            for chosen in permutations(places, len(sizes))
        )
        assert kept == best


def test_many_old_files_are_planned_quickly():
    sizes = {f"file-{k}": 1000 + k % 7 for k in range(50_000)}
    began, room = time.monotonic(), {}
    for old, to, flow in resharding.plan_transfers(sizes, [sum(sizes.values()) // 4000 + 1] * 4000):
        room.setdefault(old, {})[to] = flow
    rows = resharding.share_out(room, sizes, 0)
    assert len({row[0] for row in rows}) == len(sizes) and time.monotonic() - began < 10


def test_resharding_evens_out_bytes_and_moves_the_least(spark, docs):
    assert resharding.plan_transfers({"x": 10, "y": 2}, [6, 6]) == [("x", 0, 6), ("y", 1, 2), ("x", 1, 4)]
    short = docs.where("length(text) < 1000 or text is null")
    out = resharding.reshard(short.selectExpr("*", "doc_id % 3 = 0 as old_shard"), 4).collect()
    assert Counter(r.doc_id for r in out) == Counter(r.doc_id for r in short.collect())
    sizes = Counter()
    for shard in range(4):
        rows = [r for r in out if r.shard == shard]
        assert sorted(r.slot for r in rows) == list(range(len(rows)))
        sizes[shard] = sum(r.size for r in rows)
    assert max(sizes.values()) - min(sizes.values()) < 0.05 * sum(sizes.values())


def test_vector_search_matches_all_products(spark, monkeypatch):
    rng = np.random.default_rng(2)
    rows = [(i, (rng.normal(size=6) * rng.choice([1, 5, 30])).tolist()) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(40)] + [(400, None), (401, [1.0, None]), (402, [float("nan")] * 6), (403, [0.0] * 6)]
    vectors = vector_search.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    known = {r.vec_id: np.array(r.vector) for r in vectors.collect()}
    assert not {400, 401, 402} & set(known)
    wanted = set()
    for query in (i for i in known if i % 20 == 0):
        best = sorted((-int(known[query] @ v), i) for i, v in known.items() if i != query)[:5]
        wanted |= {(query, rank + 1, i, -score) for rank, (score, i) in enumerate(best)}
    monkeypatch.setattr(vector_search, "BLOCK", 64)
    assert {tuple(r) for r in vector_search.nearest(vectors, vectors.where("vec_id % 20 = 0"), 5).collect()} == wanted


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a.example/ x", "same é"), (2, None, "same é"), (3, "u", None), (4, "u", ""), (5, "u", "é" * 9_000_000)]
    warc.write_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "archive"))
    found = {warc.page_id_of(r.record_id): r for r in warc.read_archives(spark, str(tmp_path / "archive")).collect()}
    assert {i: r.record_type for i, r in found.items()} == {1: "revisit", 2: "response", 3: "revisit", 4: "response", 5: "response"}
    assert warc.page_id_of(found[1].refers_to) == 2 and found[1].payload_digest == found[2].payload_digest
    assert bytes(found[5].payload).decode() == "é" * 9_000_000 and found[1].payload_bytes == 7


def test_languages_and_quality_on_held_out_texts(spark):
    rng = random.Random(4)
    kinds = {"aa": "the and of with tion ing".split(), "bb": "der und für schaft keit lich".split()}

    def text(lang):
        return " ".join(rng.choice(kinds[lang]) + rng.choice(kinds[lang]) for _ in range(30))

    rows = [(i, text(lang), lang, k % 2) for k, (i, lang) in enumerate((i, "aa" if i % 3 else "bb") for i in range(200))]
    rows = [(i, " | ".join(t.split()) if not good else t, lang, good) for i, t, lang, good in rows]
    train = spark.createDataFrame(rows[:150], "doc_id long, text string, lang string, label int")
    test = spark.createDataFrame([*rows[150:], (900, None, None, None), (901, "12 !?", None, None)], train.schema)
    pieces = tokenizer_path("piece_bpe_32k.model")
    found = language_id.identify(test, language_id.train(train, pieces), pieces).collect()
    assert all(r.lang_pred == (r.lang or "und") and 0 <= r.score <= 1 for r in found)
    rated = quality.rate(test, quality.fit(train, train)).collect()
    assert np.mean([(r.score >= 0.5) == bool(r.label) for r in rated if r.label is not None]) > 0.95
    assert all(0 <= r.score <= 1 for r in rated)


def _words(letters: str, seed: int, texts: int = 30) -> list[str]:
    """Made-up texts of words built from some syllables or letters."""
    rng = random.Random(seed)
    parts = letters.split()
    return [" ".join("".join(rng.choices(parts, k=4)) for _ in range(60)) for _ in range(texts)]


def test_only_texts_in_a_learned_language_pass_the_language_stage(spark):
    learned = {"aa": _words("the and ing er on ther", 1), "bb": _words("que los ción de mente ar", 2)}
    foreign = [*_words("q x z j v k w b p g", 3, 3), *_words("ж ш лю ю", 4, 3)]  # made-up noise and another script
    rows = [(text, lang) for lang, texts in learned.items() for text in texts]
    rows += [("the thering", None), (None, "aa"), ("12 34", "aa"), *((text, None) for text in foreign)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").select("text")
    assert {r.text for r in kept.collect()} == {*learned["aa"], *learned["bb"], "the thering"}
    unnamed = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, unnamed, "").select("text")
    assert {r.text for r in kept.collect()} == {text for text, _ in rows} - {None, "12 34"}


def test_repeated_texts_count_once_in_the_language_sample(spark, monkeypatch):
    samples = []

    def written(df, label):
        samples.append(df.collect())
        return df

    monkeypatch.setattr(language_id, "write_once", written)
    texts = _words("the and ing er on ther", 5, 400)
    docs = spark.createDataFrame([(t, "aa") for t in [*texts, *texts[:4] * 500]], "text string, lang string")
    language_id.train(docs, tokenizer_path("piece_bpe_32k.model"), docs_per_language=100, rounds=0)
    drawn = [r.text for r in samples[0]]
    assert len(set(drawn)) == len(drawn) and 60 < len(drawn) < 140


@pytest.mark.parametrize("word", ["there", "internationalisation", "x" * 31, "überinternational" * 9, "日本語の文章" * 20])
def test_all_segmentations_are_summed(word):
    path = tokenizer_path("piece_bpe_32k.model")
    pieces = language_id.Pieces(path)
    words = language_id.split_words(pa.array(["a", word, "zz"]), language_id.ALPHANUMERIC)
    piece, size = pieces.lattice(words, np.arange(3))
    chance = np.random.default_rng(1).random(pieces.size) / 50

    # A plain recursion over the vocabulary's own list of pieces, in exact numbers.
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    known = {model.id_to_piece(k) for k in range(model.get_piece_size()) if not model.is_byte(k)}
    raw = b"\1" + word.encode()
    totals = [Fraction(1)]
    for end in range(1, len(raw) + 1):
        totals.append(Fraction(0))
        for start in range(max(0, end - 60), end):
            part = raw[start:end]
            text = part.replace(b"\1", "▁".encode()).decode(errors="ignore")
            if len(part) == 1 or (text in known and text.replace("▁", "\1").encode() == part):
                at = int(pieces._find(np.array([pieces._key(part)], np.uint64))[0])
                totals[end] += totals[start] * Fraction(float(chance[at]))
    total, scale = language_id._forward(piece, chance[:, None])
    wanted = math.log(totals[-1].numerator) - math.log(totals[-1].denominator)
    assert size[1] == len(raw) and np.isclose(np.log(total[size[1], 1, 0]) + scale[size[1], 1, 0], wanted)
    counts = language_id.expected_counts(piece, size, chance, np.array([0.0, 1.0, 0.0]))
    lengths = {int(p): k + 1 for end in piece for k, row in enumerate(end) for p in row if p >= 0}
    assert np.isclose(sum(counts[p] * n for p, n in lengths.items()), size[1])


def test_language_model_beats_counts_on_held_out_texts(spark, docs):
    flagged = docs.selectExpr("doc_id", "text", "doc_id % 5 = 2 as held_out")
    tokens = {r.doc_id: [*_fold(r.text, r"\x20\x09-\x0D"), None] for r in docs.collect()}
    counts = Counter(w for i, words in tokens.items() if i % 5 != 2 for w in words)
    total = sum(counts.values())
    found = language_model.score_texts(flagged).collect()
    assert len(found) == len(tokens)
    for row in found:
        words = tokens[row.doc_id]
        base = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert np.isclose(row.base_score, base) and row.score < 0
    held = [r for r in found if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_scores_do_not_depend_on_how_blocks_are_merged(docs, monkeypatch):
    flagged = docs.selectExpr("doc_id", "text", "doc_id % 5 = 2 as held_out")
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(language_model, "BUCKET_TOKENS", 10_000)
    found = []
    for together in (1000, 3):  # the word "long" and the end of a text are in most blocks
        monkeypatch.setattr(language_model, "BLOCKS_TOGETHER", together)
        found.append({r.doc_id: (r.n_known, r.train_tokens, round(r.base_score, 6), round(r.score, 3)) for r in language_model.score_texts(flagged).collect()})
    assert found[0] == found[1]


def test_language_model_tells_every_previous_word_apart(spark, monkeypatch):
    # Made-up texts of two words: each first word is always followed by a word of its own.
    rows = [(10 * k + copy, f"first{k} second{k}", copy == 0) for k in range(200) for copy in range(10)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    for tokens in (4_000_000, 800):  # with small buckets, what follows the end of a text is spread over several
        monkeypatch.setattr(language_model, "BUCKET_TOKENS", tokens)
        found = [r for r in language_model.score_texts(texts).collect() if r.held_out]
        # One first word of 200 must be guessed; the rest follows from it.
        assert len(found) == 200 and all(-np.log10(200) - 0.3 < r.score < -np.log10(200) + 0.1 for r in found)
