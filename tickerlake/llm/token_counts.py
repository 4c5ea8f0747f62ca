"""Count the tokens a unigram tokenizer would make, without making them.

An Aho-Corasick automaton enumerates the vocabulary pieces inside a word; a
Viterbi pass keeps the best score and the number of pieces up to each character.
Words are counted once per task and looked up from then on.
"""

from __future__ import annotations

import math

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickerlake.llm.tables import annotate_texts
from tickerlake.llm.tokens import tokenizer_path
from tickerlake.llm.words import SPACE_SEPARATED_AS_IS, WordCache, Words, split_words, sum_by_text

Vocabulary = list[tuple[str, float]]
WORD_START = "▁"
_UNKNOWN_PENALTY = 10.0


def ranked_vocabulary(path: str) -> Vocabulary:
    """A public piece vocabulary with log-probabilities by Zipf's law from its order of ranks."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    total = math.log(sum(1 / (rank + 1) for rank in range(size)))
    return [(model.id_to_piece(k), -math.log(k + 1) - total) for k in range(size)]


class PieceCounter:
    """Best segmentation of a word, with the tie rules of unigram tokenizers.

    Of equally good segmentations up to a character the one whose last piece is
    longest wins. A character that is no piece costs the lowest score less 10
    and counts one token per UTF-8 byte (byte fallback).
    """

    def __init__(self, vocabulary: Vocabulary):
        self._automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._single = {piece for piece, _ in vocabulary if len(piece) == 1}
        self._unknown = min(score for _, score in vocabulary) - _UNKNOWN_PENALTY

    def count(self, word: str) -> tuple[int, float]:
        """The number of pieces and the score."""
        best, pieces, ends = [0.0], [0], {}
        for last, match in self._automaton.iter(word):
            ends.setdefault(last, []).append(match)
        for last, character in enumerate(word):
            top, count = -math.inf, 0
            if character not in self._single:
                ends.setdefault(last, []).append((1, self._unknown))
            for length, score in sorted(ends[last], reverse=True):
                total = best[last + 1 - length] + score
                if total > top:
                    new = 1 if score != self._unknown else len(character.encode())
                    top, count = total, pieces[last + 1 - length] + new
            best.append(top)
            pieces.append(count)
        return pieces[-1], best[-1]


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append ``n_words``, ``n_tokens`` and ``token_score`` (the summed log-probability) to every text.

    Texts are cut at ASCII white space and each word starts with a word-start
    mark. Null and empty texts count 0. Input columns with these names are
    replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def start():
        counter = PieceCounter(shared.value)

        def count(words: Words, at: np.ndarray) -> np.ndarray:
            return np.array([counter.count(WORD_START + words.text(k)) for k in at], float).reshape(-1, 2)

        cache = WordCache(count, 2)

        def annotate(texts: pa.Array):
            words = split_words(texts, SPACE_SEPARATED_AS_IS)
            sums = sum_by_text(words, cache(words))
            return [pa.array(np.diff(words.first), pa.int64()), pa.array(sums[:, 0].astype(np.int64)), pa.array(sums[:, 1])]

        return annotate

    fields = [T.StructField("n_words", T.LongType()), T.StructField("n_tokens", T.LongType()), T.StructField("token_score", T.DoubleType())]
    return annotate_texts(docs, start, fields, text_col, keep)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of all ``documents`` under a public 32,000-piece vocabulary."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return count_tokens(docs, ranked_vocabulary(tokenizer_path("piece_bpe_32k.model")), keep=["doc_id"])
