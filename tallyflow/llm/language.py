"""Language identification with per-language piece probabilities over a fixed vocabulary.

A text's probability in a language is the product over its words, and a
word's probability is the sum over all ways to cut it into pieces of the
vocabulary, found with the forward algorithm. The piece probabilities are
learned by expectation maximisation from labelled texts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.llm.workers import give_back_memory

PIECES_FILE = "piece_bpe_32k.model"
UNDETERMINED = "und"
#: At most this many different labelled texts per language teach the model.
TEXTS_PER_LANGUAGE = 1_000
#: They are chosen in so many parts of each language.
SAMPLED_PARTS = 20
LEARNING_ROUNDS = 3
#: Added to every piece's expected count, so that no piece is impossible.
SMOOTHING = 0.05
CACHED_WORDS = 200_000
#: Words scored together; bounds the table of partial sums.
WORDS_AT_ONCE = 10_000
TEXTS_AT_ONCE = 500
LETTER = regex.compile(r"\p{L}")
#: A run of letters; a run of more than 40 is read as several words.
WORD = re.compile(r"[^\W\d_]{1,40}")
START = "▁"


def read_pieces(tokenizer_dir: str | None = None, file: str = PIECES_FILE) -> dict[str, int]:
    """The vocabulary's pieces in lower case, numbered from 1.

    Number 0 stands for any character unknown to it, and marks the beginnings
    of longer pieces that are no pieces themselves.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    known = {model.id_to_piece(i).lower() for i in range(model.get_piece_size()) if not model.is_byte(i)}
    pieces = sorted(known - {""})
    beginnings = {piece[:i]: 0 for piece in pieces for i in range(1, len(piece))}
    return beginnings | {piece: i for i, piece in enumerate(pieces, 1)}


def words_in(text: str | None) -> list[str]:
    return WORD.findall(text.lower()) if text else []


class Segmentations:
    """Every place of every piece in a list of words, as arrays sorted for the two passes."""

    def __init__(self, words: list[str], pieces: dict[str, int]):
        places, sizes = [], []
        for word in words:
            word = START + word
            n, before = len(word), len(places)
            for begin in range(n):
                places.append((begin << 6 | begin + 1) << 20 | pieces.get(word[begin], 0))
                for end in range(begin + 2, n + 1):
                    piece = pieces.get(word[begin:end])
                    if piece is None:
                        break
                    if piece:
                        places.append((begin << 6 | end) << 20 | piece)
            sizes.append(len(places) - before)
        packed = np.array(places, np.int64)
        # Small types, for the driver holds these of all words that teach the model.
        self.word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
        self.piece = (packed & 0xFFFFF).astype(np.int32)
        self.begin, self.end = (packed >> 26).astype(np.int8), (packed >> 20 & 63).astype(np.int8)
        self.length = np.array([len(word) + 1 for word in words])

    def _steps(self, position: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per position: the places there, their words, and where each word's places begin."""
        order = np.lexsort((self.word, position))
        steps = []
        for rows in np.split(order, np.flatnonzero(np.diff(position[order])) + 1):
            words, first = np.unique(self.word[rows], return_index=True)
            steps.append((rows, words, first))
        return steps

    def forward(self, probability: np.ndarray) -> np.ndarray:
        """By word, position and language: the summed probability of all segmentations up to there."""
        reached = np.zeros((len(self.length), self.length.max() + 1, probability.shape[1]))
        reached[:, 0] = 1.0
        for rows, words, first in self._steps(self.end):
            ways = reached[self.word[rows], self.begin[rows]] * probability[self.piece[rows]]
            reached[words, self.end[rows[0]]] = np.add.reduceat(ways, first)
        return reached

    def expected(self, probability: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the words, given the words' counts per language."""
        ahead = self.forward(probability)
        behind = np.zeros_like(ahead)
        every = np.arange(len(self.length))
        behind[every, self.length] = counts / ahead[every, self.length]
        for rows, words, first in reversed(self._steps(self.begin)):
            ways = behind[self.word[rows], self.end[rows]] * probability[self.piece[rows]]
            behind[words, self.begin[rows[0]]] = np.add.reduceat(ways, first)
        uses = ahead[self.word, self.begin] * probability[self.piece] * behind[self.word, self.end]
        return np.stack([np.bincount(self.piece, column, len(probability)) for column in uses.T], axis=1)


@dataclass
class LanguageModel:
    languages: list[str]
    pieces: dict[str, int]
    probability: np.ndarray

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Each word's log probability in each language."""
        scores = [np.zeros((0, len(self.languages)))]
        for i in range(0, len(words), WORDS_AT_ONCE):
            cut = Segmentations(words[i : i + WORDS_AT_ONCE], self.pieces)
            scores.append(np.log(cut.forward(self.probability)[np.arange(len(cut.length)), cut.length]))
        return np.concatenate(scores)


def word_counts(labelled: DataFrame, limit: int) -> DataFrame:
    """``lang, word, n`` over at most ``limit`` different texts of each language.

    Text hashes deal a language into parts, and each part gives its share of the
    limit, the texts with the smallest hashes. So a language that most texts share is
    spread over many tasks, and only chosen texts are shuffled.
    """
    hashed = labelled.select("lang", F.xxhash64("text").alias("text_hash"), "text")
    parts = hashed.select("lang", "text_hash").distinct().withColumn("part", F.pmod("text_hash", F.lit(SAMPLED_PARTS)))
    rank = F.row_number().over(Window.partitionBy("lang", "part").orderBy("text_hash"))
    chosen = parts.withColumn("rank", rank).where(F.col("rank") <= limit // SAMPLED_PARTS)
    # At most ``limit`` hashes a language, so they are broadcast.
    chosen = F.broadcast(chosen.select("lang", "text_hash"))
    sample = hashed.join(chosen, ["lang", "text_hash"], "left_semi").dropDuplicates(["lang", "text_hash"])

    @F.pandas_udf("array<string>")
    def words(texts: pd.Series) -> pd.Series:
        return texts.map(words_in)

    return sample.select("lang", F.explode(words("text")).alias("word")).groupBy("lang", "word").count()


def learned(labelled: DataFrame, pieces: dict[str, int], texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fit a model on ``lang, text``; rows without either are left out.

    The driver holds the distinct words of the bounded sample, never of all texts.
    """
    known = labelled.where("lang is not null and text is not null")
    counted = word_counts(known, texts_per_language).toPandas()
    languages = sorted(counted["lang"].unique())
    numbers = max(pieces.values(), default=0) + 1
    probability = np.full((numbers, len(languages)), 1.0 / numbers)
    if languages:
        table = counted.pivot(index="word", columns="lang", values="count").fillna(0.0)
        words, counts = list(table.index), table.to_numpy(float)
        del counted, table
        parts = range(0, len(words), WORDS_AT_ONCE)
        cuts = [(Segmentations(words[i : i + WORDS_AT_ONCE], pieces), counts[i : i + WORDS_AT_ONCE]) for i in parts]
        for _ in range(LEARNING_ROUNDS):
            expected = SMOOTHING + sum(cut.expected(probability, n) for cut, n in cuts)
            probability = expected / expected.sum(axis=0)
        del words, counts, cuts
        give_back_memory()
    return LanguageModel(languages, pieces, probability)


def predictor(model: LanguageModel):
    """A column function from text to ``(lang, score)``.

    ``score`` is the language's share of the average word's probability over all
    languages, so it says how clearly the words speak for it, however long the
    text is. Texts without a letter are ``und`` with score 0.
    """

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        number: dict[str, int] = {}
        scores = np.zeros((0, len(model.languages)))
        for texts in batches:
            rows = []
            for i in range(0, len(texts), TEXTS_AT_ONCE):
                part = texts.iloc[i : i + TEXTS_AT_ONCE]
                words = [words_in(text) for text in part]
                if len(number) > CACHED_WORDS:
                    number.clear()
                    scores = scores[:0]
                new = list({word for found in words for word in found if word not in number})
                scores = np.concatenate([scores, model.word_scores(new)])
                number.update(zip(new, range(len(number), len(scores)), strict=True))
                for text, found in zip(part, words, strict=True):
                    if not found or not model.languages or not LETTER.search(text):
                        rows.append((UNDETERMINED, 0.0))
                        continue
                    mean = scores[np.fromiter(map(number.__getitem__, found), int, len(found))].mean(axis=0)
                    share = np.exp(mean - mean.max())
                    rows.append((model.languages[int(share.argmax())], float(1.0 / share.sum())))
            yield pd.DataFrame(rows, columns=["lang", "score"])
            give_back_memory()
        del number, scores
        give_back_memory()

    return predict


def held_out(document_id: str = "doc_id") -> F.Column:
    """The quarter of documents that never teaches a model."""
    return F.crc32(F.coalesce(F.col(document_id).cast("string"), F.lit(""))) % 4 == 2


def with_language(documents: DataFrame, pieces: dict[str, int]) -> DataFrame:
    """``documents`` with ``held_out``, ``lang_pred`` and ``score``.

    The model is learned from the labelled documents that are not held out.
    Null labels teach nothing; without any labels every prediction is ``und``. A
    run of more than 40 letters is read as several words. Columns of the same names
    are replaced, all others stay.
    """
    model = learned(documents.where(~held_out()), pieces)
    return (
        documents.withColumn("held_out", held_out())
        .withColumn("_predicted", predictor(model)("text"))
        .withColumns({"lang_pred": F.col("_predicted.lang"), "score": F.col("_predicted.score")})
        .drop("_predicted")
    )
