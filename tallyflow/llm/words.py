"""Words of whole texts as arrays of 64-bit hashes, in slices of bounded size.

A word is a maximal run of characters other than ASCII white space (space and
the codes 9 to 13), which is how ``bytes.split`` cuts UTF-8 text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import xxhash

SLICE_WORDS = 200_000
CACHED_WORDS = 100_000


class WordHashes(dict):
    """A word's 64-bit hash, remembered for the words met lately."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def words_of(text: str | None) -> list[bytes]:
    return text.encode().split() if text else []


def hashed_slices(
    texts: Iterable[str | None], hashes: WordHashes, lower_case: bool = False
) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray]]:
    """Words of consecutive texts, their hashes, and where each text's words end.

    A slice closes once it holds ``SLICE_WORDS`` words, so it is never much
    larger than that or than one text. ``lower_case`` folds A-Z only.
    """
    words: list[bytes] = []
    ends: list[int] = []
    for text in texts:
        data = text.encode() if text else b""
        words += (data.lower() if lower_case else data).split()
        ends.append(len(words))
        if len(words) >= SLICE_WORDS:
            yield words, hashes.of(words), np.array(ends)
            words, ends = [], []
    if ends:
        yield words, hashes.of(words), np.array(ends)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly: a multiply and shift mixer."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` consecutive words, by its first word."""
    count = max(0, len(hashes) - size + 1)
    value, factor = np.zeros(count, np.uint64), 1
    for i in range(size):
        factor = factor * 0x9E3779B97F4A7C15 % 2**64
        value += hashes[i : i + count] * np.uint64(factor)
    return mixed(value)
