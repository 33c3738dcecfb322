"""Quality rules: repeated substrings of a text, found with a suffix array over its words.

The suffixes of many texts are sorted together by prefix doubling. Neighbours
in that order give the longest-common-prefix intervals: a suffix repeats
elsewhere in its text for as many words as its deepest interval is high.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.words import WordHashes, hashed_slices
from tallyflow.llm.workers import batch_udf

MIN_WORDS = 50
MAX_REPEAT_WORD_PERCENT = 50
WINDOW = 3
#: A repeated run counts toward the covered part from this many words.
LONG_REPEAT = 10
MAX_COVERED_SHARE = 0.3
MAX_REPEAT_SHARE = 0.2
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
WORD = re.compile(r"[^ \t-\r]")
MEASURES = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,"
    " covered_words bigint, longest_repeat bigint"
)


def repeat_lengths(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each word, how long a run starting there also starts elsewhere in its text.

    ``ends`` says where each text's words end. Takes about 4 bytes per word and
    doubling; the doublings follow the longest repeat.
    """
    n = len(hashes)
    if n == 0:
        return np.zeros(0, np.int64)
    lengths = np.diff(ends, prepend=0)
    text = np.repeat(np.arange(len(ends)), lengths)
    end = np.repeat(ends, lengths)
    # Rank of a suffix: the place where its group of equal prefixes begins.
    order = np.lexsort((hashes, text))
    new = np.ones(n, bool)
    new[1:] = (hashes[order[1:]] != hashes[order[:-1]]) | (text[order[1:]] != text[order[:-1]])
    rank = np.empty(n, np.int32)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    ranks, step = [rank], 1
    tied = order[~(new & np.append(new[1:], True))]
    while len(tied):
        after = tied + step
        second = np.where(after < end[tied], rank[np.minimum(after, n - 1)] + 1, 0)
        key = rank[tied].astype(np.int64) * (n + 2) + second
        by_key = np.argsort(key)
        tied, key = tied[by_key], key[by_key]
        old, place = rank[tied], np.arange(len(tied))
        group = np.ones(len(tied), bool)
        group[1:] = old[1:] != old[:-1]
        new = np.ones(len(tied), bool)
        new[1:] = key[1:] != key[:-1]
        rank = rank.copy()
        rank[tied] = old + np.maximum.accumulate(np.where(new, place, 0)) - np.maximum.accumulate(
            np.where(group, place, 0)
        )
        ranks.append(rank)
        tied = tied[~(new & np.append(new[1:], True))]
        step *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    one, two = suffixes[:-1], suffixes[1:]
    near = np.flatnonzero(ranks[0][one] == ranks[0][two])
    one, two = one[near], two[near]
    common = np.zeros(len(near), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        a, b = one + common, two + common
        inside = (a < end[one]) & (b < end[two])
        same = inside & (ranks[level][np.minimum(a, n - 1)] == ranks[level][np.minimum(b, n - 1)])
        common += same.astype(np.int64) << level
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, one, common)
    np.maximum.at(longest, two, common)
    return longest


def covered(starts: np.ndarray, lengths: np.ndarray | int, n: int) -> np.ndarray:
    """True for each of ``n`` words inside the union of the spans."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1)
    return np.cumsum(change[:n]) > 0


def per_text(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values)])
    return np.diff(total[ends], prepend=0)


def repeated_lines(text: str) -> int:
    lines = text.split("\n")
    if len(lines) == len(set(lines)):
        return 0
    lines = [line for line in lines if WORD.search(line)]
    return len(lines) - len(set(lines))


def text_measures(texts: pd.Series) -> pd.DataFrame:
    columns: list[np.ndarray] = []
    for _, hashes, ends in hashed_slices(texts, WordHashes()):
        n = len(hashes)
        longest = repeat_lengths(hashes, ends)
        windows, runs = np.flatnonzero(longest >= WINDOW), np.flatnonzero(longest >= LONG_REPEAT)
        # A text's longest repeat: the maximum over its words, 0 without words.
        most = np.zeros(len(ends), np.int64)
        np.maximum.at(most, np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0)), longest)
        columns.append(
            np.stack(
                [
                    np.diff(ends, prepend=0),
                    per_text(covered(windows, WINDOW, n), ends),
                    per_text(covered(runs, longest[runs], n), ends),
                    most,
                ]
            )
        )
    n_words, n_repeat_words, covered_words, longest_repeat = (
        np.concatenate(columns, axis=1) if columns else np.zeros((4, 0), np.int64)
    )
    known = [text or "" for text in texts]
    return pd.DataFrame(
        {
            "n_words": n_words,
            "word_chars": [len(text) - sum(map(text.count, SPACES)) for text in known],
            "n_symbols": [sum(map(text.count, SYMBOLS)) for text in known],
            "n_dup_lines": [repeated_lines(text) for text in known],
            "n_repeat_words": n_repeat_words,
            "covered_words": covered_words,
            "longest_repeat": longest_repeat,
        }
    )


def judged(documents: DataFrame) -> DataFrame:
    """``documents`` with the measures of each whole text and the verdicts on it.

    ``base_failed``: fewer than 50 words, or more than half of the words lie in
    3-word windows that occur twice or more. ``kept``: not that, runs of 10 and
    more words that repeat cover at most 30 % of the words, and the longest is
    at most 20 % of them long. A null text has no words. Columns of the same
    names are replaced, all others stay.
    """
    measures = [field.split()[0] for field in MEASURES.split(", ")]
    measured = documents.withColumn("_measures", batch_udf(text_measures, MEASURES)("text"))
    words = F.col("n_words")
    return (
        measured.withColumns({name: F.col("_measures")[name] for name in measures})
        .drop("_measures")
        .withColumn(
            "base_failed",
            (words < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_WORD_PERCENT * words),
        )
        .withColumn(
            "kept",
            ~F.col("base_failed")
            & (F.col("covered_words") <= MAX_COVERED_SHARE * words)
            & (F.col("longest_repeat") <= MAX_REPEAT_SHARE * words),
        )
    )
