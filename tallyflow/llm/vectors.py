"""Vector compression: each part of a vector becomes the number of its nearest codebook entry.

All arithmetic is on integers, so results do not depend on how rows are dealt
to tasks. The nearest entry is found by equal-average search. Two parts whose
component sums differ by ``g`` are at least ``g * g / width`` apart, squared. So
entries are sorted by sum and tried outwards from the part's own sum, until that
bound exceeds the best distance.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.totals import join_counted, summed
from tallyflow.llm.workers import batch_udf
from tallyflow.session import materialize

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
#: Larger components would not leave room for exact squares in 64 bits.
LARGEST = 2.0**14
FAR = 2**31 - 1


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts`` the index of the nearest row of ``entries``, and their squared distance.

    Of equally near entries the first one counts.
    """
    width = parts.shape[1]
    order = np.argsort(entries.sum(1), kind="stable")
    entries = entries[order]
    # An unreachable sum on either side ends the search there.
    sums = np.concatenate([[-FAR], entries.sum(1), [FAR]])
    own = parts.sum(1)
    above = np.searchsorted(sums, own)
    below = above - 1
    index = np.zeros(len(parts), np.int64)
    distance = np.full(len(parts), np.iinfo(np.int64).max)
    left = np.arange(len(parts))
    while len(left):
        down, up = own[left] - sums[below[left]], sums[above[left]] - own[left]
        go_down = down <= up
        gap = np.minimum(down, up)
        # Without a distance yet, the first entry is tried whatever its sum.
        near = (gap < FAR // 2) & (gap * gap <= np.minimum(distance[left], FAR * FAR // width) * width)
        left, go_down = left[near], go_down[near]
        at = np.where(go_down, below[left], above[left]) - 1
        found = ((parts[left] - entries[at]) ** 2).sum(1)
        better = (found < distance[left]) | ((found == distance[left]) & (order[at] < index[left]))
        distance[left[better]], index[left[better]] = found[better], order[at[better]]
        below[left[go_down]] -= 1
        above[left[~go_down]] += 1
    return index, distance


def as_parts(vectors: pd.Series) -> np.ndarray:
    """The integer components of vectors, by vector, part and position."""
    scaled = np.floor(SCALE * np.stack(vectors.to_numpy()).astype(float)).astype(np.int64)
    return scaled.reshape(len(vectors), PARTS, -1)


def by_part(vectors: pd.Series, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parts of the vectors, and for each its nearest entry and distance in the codebook of its position."""
    parts = as_parts(vectors)
    found = [nearest(parts[:, i], codebook) for i, codebook in enumerate(codebooks)]
    return parts, np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1)


def member_sums(codebooks: np.ndarray) -> Callable[[pd.DataFrame], np.ndarray]:
    """For a batch: how many parts each entry is nearest to, and the sum of those parts, as one flat vector."""
    n_parts, n_entries, width = codebooks.shape

    def add(batch: pd.DataFrame) -> np.ndarray:
        total = np.zeros((n_parts, n_entries, width + 1), np.int64)
        if len(batch):
            parts, index, _ = by_part(batch["embedding"], codebooks)
            np.add.at(total, (np.arange(n_parts), index, -1), 1)
            for i in range(width):
                np.add.at(total, (np.arange(n_parts), index, i), parts[:, :, i])
        return total.ravel()

    return add


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` can be cut into parts and holds nothing but ordinary numbers.

    If lengths differ, the commonest one counts, or the largest of these.
    """
    number = "x is not null and not isnan(x) and abs(x) < double({0})"
    whole = vectors.where(f"forall(embedding, x -> {number.format(LARGEST)})")
    length = F.size("embedding")
    lengths = whole.where((length > 0) & (length % PARTS == 0)).groupBy(length.alias("length")).count()
    commonest = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return whole.where(length == (commonest["length"] if commonest else 0)).where("size(embedding) > 0")


def first_codebooks(vectors: DataFrame, entries: int) -> np.ndarray:
    """The parts of the vectors with the smallest ids, by part, entry and position."""
    ids = vectors.where("vec_id is not null").select("vec_id").orderBy("vec_id").limit(entries).collect()
    if not ids:
        return np.zeros((PARTS, 0, 1), np.int64)
    rows = vectors.where(F.col("vec_id") <= ids[-1][0]).orderBy("vec_id", "embedding").limit(entries).toPandas()
    return as_parts(rows["embedding"]).swapaxes(0, 1)


def trained_codebooks(vectors: DataFrame, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks whose entries have moved, in each round, to the middle of the parts nearest to them."""
    codebooks = first_codebooks(vectors, entries)
    for _ in range(rounds if codebooks.size else 0):
        shape = (*codebooks.shape[:2], codebooks.shape[2] + 1)
        total = summed(vectors.select("embedding"), int(np.prod(shape)), member_sums(codebooks)).reshape(shape)
        members = total[:, :, -1:]
        codebooks = np.where(members > 0, total[:, :, :-1] // np.maximum(members, 1), codebooks)
    return codebooks


def encoder(codebooks: np.ndarray):
    """A column function: each vector's code, two hex digits a part, and its squared distance from what it stands for."""

    def encode(vectors: pd.Series) -> pd.DataFrame:
        if not len(vectors):
            return pd.DataFrame({"code": [], "error": []})
        _, index, distance = by_part(vectors, codebooks)
        codes = [row.tobytes().hex() for row in index.astype(np.uint8)]
        return pd.DataFrame({"code": codes, "error": distance.sum(1)})

    return batch_udf(encode, "code string, error bigint")


def compressed(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, code, error, label_error, codebooks_sha256`` of each usable vector.

    Rows are dropped if their ``embedding`` is null or holds a null, NaN,
    infinity or a number beyond 16,384; also if its length is not a multiple of
    16, or not the commonest one. ``label_error`` sums the errors of equal labels,
    nulls together. Repeated rows are encoded alike. Rows with a null ``vec_id``
    are encoded but never start an entry, so without any id nothing can be
    encoded and the result is empty. Other columns are ignored.
    """
    spark = vectors.sparkSession
    vectors = usable(vectors.select("vec_id", "embedding", "label"))
    codebooks = trained_codebooks(vectors)
    digest = sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    if not codebooks.size:
        vectors = vectors.limit(0)
    coded = vectors.select("vec_id", "label", encoder(codebooks)("embedding").alias("c")).select("vec_id", "label", "c.*")
    coded = materialize(spark, coded, "codes")
    labels = coded.groupBy("label").agg(F.count("*").alias("n"), F.sum("error").alias("label_error"))
    return join_counted(coded, labels, ["label"]).drop("n").withColumn("codebooks_sha256", F.lit(digest))
