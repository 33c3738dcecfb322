"""Document fingerprints: a Merkle tree over sections, paragraphs and phrases.

Paragraphs are lines; phrases end after a punctuation mark and a space, or
after 64 characters.
A section ends after a paragraph whose hash falls in a fixed quarter of all
hashes, so an edit moves section borders only near itself. Equal roots mean
equal texts; where roots differ, comparing branches from the top finds the
phrases that changed without looking at the equal parts.
"""

from __future__ import annotations

import re
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column

from tallyflow.llm.workers import batch_udf

PHRASE_END = re.compile(r"(?<=[^\w\s] )")
PHRASE_CHARS = 64
TREE = (
    "root string, sections array<bigint>, section_paragraphs array<int>, paragraphs array<bigint>,"
    " paragraph_phrases array<int>, phrases array<bigint>, phrase_chars array<int>"
)


def _digest(data: bytes) -> bytes:
    return blake2b(data, digest_size=16).digest()


def _short(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.int64)[::2]


def tree_of(text: str | None) -> tuple:
    """The fields of ``TREE`` for one text; a null text counts as empty."""
    sections, section_sizes, paragraphs, paragraph_sizes, phrases, chars = [], [], [], [], [], []
    opened = 0
    for line in (text or "").split("\n"):
        parts = PHRASE_END.split(line)
        if len(line) > PHRASE_CHARS:
            parts = [part[i : i + PHRASE_CHARS] for part in parts for i in range(0, len(part), PHRASE_CHARS)]
        leaves = [_digest(part.encode()) for part in parts]
        phrases += leaves
        chars += map(len, parts)
        paragraphs.append(_digest(b"".join(leaves)))
        paragraph_sizes.append(len(parts))
        if paragraphs[-1][0] < 64:
            sections.append(_digest(b"".join(paragraphs[opened:])))
            section_sizes.append(len(paragraphs) - opened)
            opened = len(paragraphs)
    if opened < len(paragraphs):
        sections.append(_digest(b"".join(paragraphs[opened:])))
        section_sizes.append(len(paragraphs) - opened)
    root = _digest(b"".join(sections)).hex()
    return root, _short(sections), section_sizes, _short(paragraphs), paragraph_sizes, _short(phrases), chars


def changed_phrases(tree, other) -> np.ndarray:
    """True for each phrase of ``tree`` that no equal branch of ``other`` holds."""
    changed = ~np.isin(tree[1], other[1])
    changed = np.repeat(changed, tree[2])
    if changed.any():
        changed &= ~np.isin(tree[3], other[3])
    changed = np.repeat(changed, tree[4])
    if changed.any():
        changed &= ~np.isin(tree[5], other[5])
    return changed


def likeness_of(tree, other) -> float:
    """The share of both texts' characters that lie in phrases found in both, 0 to 1."""
    if tree[0] == other[0]:
        return 1.0
    total = changed = 0
    for one, two in ((tree, other), (other, tree)):
        chars = np.asarray(one[6])
        total += int(chars.sum())
        changed += int(chars[changed_phrases(one, two)].sum())
    return 1.0 - changed / total if total else 0.0


def _trees(texts: pd.Series) -> pd.DataFrame:
    names = [field.split()[0] for field in TREE.split(", ")]
    return pd.DataFrame([tree_of(text) for text in texts], columns=names)


def _likeness(trees: pd.DataFrame, others: pd.DataFrame) -> pd.Series:
    pairs = zip(trees.itertuples(index=False, name=None), others.itertuples(index=False, name=None), strict=True)
    return pd.Series([likeness_of(a, b) if a[0] and b[0] else 0.0 for a, b in pairs], dtype="float64")


def _changed_spans(trees: pd.DataFrame, others: pd.DataFrame) -> pd.Series:
    found = []
    pairs = zip(trees.itertuples(index=False, name=None), others.itertuples(index=False, name=None), strict=True)
    for tree, other in pairs:
        # A line break follows the last phrase of each paragraph.
        breaks = np.zeros(len(tree[6]), int)
        breaks[np.cumsum(tree[4]) - 1] = 1
        ends = np.cumsum(np.asarray(tree[6]) + breaks)
        changed = np.flatnonzero(changed_phrases(tree, other))
        found.append([{"start": int(ends[i] - breaks[i] - tree[6][i]), "length": int(tree[6][i])} for i in changed])
    return pd.Series(found)


def merkle_tree(text: str | Column) -> Column:
    """A text column's trees; ``tree.root`` is the fingerprint."""
    return batch_udf(_trees, TREE)(text)


def likeness(tree: str | Column, other: str | Column) -> Column:
    """How much two columns of trees share, 0 to 1; 0 where either is null."""
    return batch_udf(_likeness, "double")(tree, other)


def changed_spans(tree: str | Column, other: str | Column) -> Column:
    """Where the first texts differ from the second: spans of changed phrases, in code points."""
    return batch_udf(_changed_spans, "array<struct<start:int,length:int>>")(tree, other)
