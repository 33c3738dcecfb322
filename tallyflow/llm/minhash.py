"""Near duplicates: b-bit MinHash over word shingles, confirmed on the full shingle sets.

Documents with equal sets form one node. Nodes that agree on all minima of a
band meet in a bucket. Every bucket first compares its nodes only with its
centre, the one that meets most others. Nodes still apart from their centre's
component are then compared with some other member of it, and at last with the
rest of the bucket, the likeliest partner first. So copies cost about one comparison each and no link is lost. Of each
minimum only two bits travel for the estimate that picks the pairs worth an
exact comparison.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.components import connected_components
from tallyflow.llm.words import WordHashes, hashed_slices, mixed, shingle_hashes
from tallyflow.llm.workers import batch_udf
from tallyflow.session import materialize

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
#: A pair of similarity 0.8 shares no band with probability 6e-4, one of 0.85 with 3e-6.
BANDS, ROWS = 40, 8
MINIMA = BANDS * ROWS
BITS = 2
#: Estimates have a standard deviation of at most 0.027 from 0.8 on; pairs this far below a limit do not reach it.
SLACK = 0.1
#: So many of a set's smallest shingles are compared before a pair leaves a bucket; smaller sets are compared whole.
SAMPLE = 1024
#: For larger sets the share of common shingles in the samples has a standard deviation of 0.011.
SAMPLE_SLACK = 0.04
BELOW_ALL_ESTIMATES = -1.0
SKETCH = "n_shingles bigint, set_digest binary, bands array<bigint>, low_bits array<bigint>"


def shingle_sets(hashes: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of each text and where each text's shingles end.

    A text of fewer words than ``size`` has its whole sequence as its shingle.
    """
    lengths = np.diff(ends, prepend=0)
    text = np.repeat(np.arange(len(ends)), lengths)
    whole = shingle_hashes(hashes, size)
    inside = np.arange(len(whole)) + size <= ends[text[: len(whole)]]
    values, owners = [whole[inside]], [text[: len(whole)][inside]]
    for words in range(1, size):
        short = np.flatnonzero(lengths == words)
        values.append(shingle_hashes(hashes, words)[ends[short] - words] if len(short) else whole[:0])
        owners.append(short)
    value, owner = np.concatenate(values), np.concatenate(owners)
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return value[new], np.searchsorted(owner[new], np.arange(len(ends)), side="right")


def minima_of(values: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Per permutation and non-empty set the smallest permuted value."""
    numbers = np.random.default_rng(1).integers(0, 2**32, (MINIMA, 2), np.uint32)
    low = (values >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat(low * (factor | 1) + term, begins) for factor, term in numbers])


def sketcher(size: int):
    def sketch(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for _, hashes, ends in hashed_slices(texts, WordHashes(), lower_case=True):
            values, stops = shingle_sets(hashes, ends, size)
            begins = np.concatenate([[0], stops[:-1]])
            filled = np.flatnonzero(stops > begins)
            bands = np.zeros((len(ends), 0), np.int64)
            low_bits = bands
            if len(filled):
                minima = minima_of(values, begins[filled]).astype(np.uint64)
                keys = np.zeros((BANDS, len(filled)), np.uint64)
                for row in range(ROWS):
                    keys = mixed(keys + minima[row::ROWS] + np.arange(BANDS, dtype=np.uint64)[:, None])
                packed = np.zeros((MINIMA * BITS // 64, len(filled)), np.uint64)
                for i in range(64 // BITS):
                    packed |= (minima[i :: 64 // BITS] & np.uint64(2**BITS - 1)) << np.uint64(BITS * i)
                bands = np.zeros((len(ends), BANDS), np.int64)
                low_bits = np.zeros((len(ends), len(packed)), np.int64)
                bands[filled], low_bits[filled] = keys.T.view(np.int64), packed.T.view(np.int64)
            for i, (begin, stop) in enumerate(zip(begins, stops, strict=True)):
                digest = xxhash.xxh3_128_digest(values[begin:stop].tobytes())
                some = slice(None if stop > begin else 0)
                rows.append((stop - begin, digest, bands[i][some], low_bits[i][some]))
        return pd.DataFrame(rows, columns=["n_shingles", "set_digest", "bands", "low_bits"])

    return batch_udf(sketch, SKETCH)


def shingles(size: int):
    def sets(texts: pd.Series) -> pd.Series:
        found: list[np.ndarray] = []
        for _, hashes, ends in hashed_slices(texts, WordHashes(), lower_case=True):
            values, stops = shingle_sets(hashes, ends, size)
            found += np.split(values.view(np.int64), stops[:-1])
        return pd.Series(found, dtype=object)

    return batch_udf(sets, "array<bigint>")


def estimated(one: str, two: str) -> Column:
    """Similarity estimated from packed low bits, corrected for bits that agree by chance."""
    unlike = F.expr(
        f"aggregate(zip_with({one}, {two}, (x, y) -> x ^ y), 0, (n, d) ->"
        f" n + bit_count((d | shiftrightunsigned(d, 1)) & {0x5555555555555555}L))"
    )
    chance = 2.0**-BITS
    return (1 - unlike / MINIMA - chance) / (1 - chance)


def sample_of(shingles: str) -> Column:
    """The smallest shingles of a sorted set, each cut to its upper 31 bits."""
    return F.expr(f"transform(slice({shingles}, 1, {SAMPLE}), x -> cast(shiftrightunsigned(x, 33) as int))")


def alike(one: str, two: str, least: float) -> Column:
    """True if the sets behind two samples have about ``least`` of their union in common, or more.

    A full sample says nothing about shingles above its last one, so both are
    read up to there.
    """
    reach = f"least(if(size({one}) < {SAMPLE}, {2**31 - 1}, {one}[{SAMPLE - 1}]), if(size({two}) < {SAMPLE}, {2**31 - 1}, {two}[{SAMPLE - 1}]))"
    both = (
        f"if(size({one}) < {SAMPLE} and size({two}) < {SAMPLE}, size({one}) + size({two}),"
        f" size(filter({one}, x -> x <= {reach})) + size(filter({two}, x -> x <= {reach})))"
    )
    common = f"size(array_intersect({one}, {two}))"
    return F.expr(f"{common} * {1 + least} >= {least} * {both}")


def likely(pairs: DataFrame, nodes: DataFrame, least: float) -> DataFrame:
    """The pairs ``a, b`` whose estimated similarity is at least ``least``."""
    one = nodes.select(F.col("node").alias("a"), F.col("low_bits").alias("one"))
    two = nodes.select(F.col("node").alias("b"), F.col("low_bits").alias("two"))
    return pairs.join(one, "a").join(two, "b").where(estimated("one", "two") >= least).select("a", "b")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets have at least ``percent`` % of their union in common."""
    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("one"))
    two = sets.select(F.col("node").alias("b"), F.col("shingles").alias("two"))
    common = F.size(F.array_intersect("one", "two"))
    return (
        pairs.join(one, "a")
        .join(two, "b")
        .where(100 * common >= percent * (F.size("one") + F.size("two") - common))
        .select("a", "b")
    )


def with_centres(rows: DataFrame) -> DataFrame:
    """Buckets of two nodes and more, ``band, node, centre``, from ``band, node``.

    The centre is the node with the fullest buckets: in a group of edited copies
    that is one close to the original, to which most others are similar.
    """
    shared = rows.groupBy("band").count().where(F.col("count") > 1)
    members = materialize(rows.sparkSession, rows.join(shared, "band"), "buckets")
    met = members.groupBy("node").agg(F.sum("count").alias("met"))
    centres = members.join(met, "node").groupBy("band").agg(F.max(F.struct("met", (-F.col("node")).alias("first"))).alias("centre"))
    return members.join(centres, "band").select("band", "node", (-F.col("centre.first")).alias("centre"))


def second_tries(members: DataFrame, components: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of nodes outside their centre's component and one random node inside it, per bucket."""
    part = F.coalesce("component", "node")
    labelled = members.join(components, "node", "left").withColumn("part", part)
    main = labelled.where("node = centre").select("band", F.col("part").alias("main"))
    labelled = labelled.join(main, "band")
    inside = labelled.where("part = main and node != centre")
    chosen = inside.groupBy("band").agg(F.max_by("node", F.xxhash64("node", "band")).alias("a"))
    return labelled.where("part != main").join(chosen, "band").select("a", F.col("node").alias("b")).distinct()


def still_apart(members: DataFrame, components: DataFrame, nodes: DataFrame, limit: float) -> DataFrame:
    """Pairs ``a, b`` with their estimated similarity that share a bucket but no component yet.

    Only nodes outside their centre's component look for partners, and a pair
    comes up in the first band that it shares. Edited copies of one text are
    often just not similar enough to each other, so samples of their sets are
    compared inside the join, and such pairs never leave it.
    """
    part = F.coalesce("component", "node")
    labelled = members.join(components, "node", "left").withColumn("part", part).drop("component")
    centre_part = labelled.where("node = centre").select("band", F.col("part").alias("main"))
    labelled = labelled.join(centre_part, "band")
    mixed_bands = labelled.where("part != main").select("band").distinct()
    labelled = materialize(members.sparkSession, labelled.join(mixed_bands, "band").join(nodes, "node"), "apart")
    columns = {"node": "a", "part": "part_a", "low_bits": "one", "bands": "bands_a", "sample": "sample_a"}
    outside = labelled.where("part != main").select("band", *(F.col(c).alias(n) for c, n in columns.items()))
    every = labelled.select(
        F.col("band").alias("band_b"),
        F.col("node").alias("b"),
        F.col("part").alias("part_b"),
        (F.col("part") == F.col("main")).alias("inside"),
        F.col("low_bits").alias("two"),
        F.col("bands").alias("bands_b"),
        F.col("sample").alias("sample_b"),
    )
    first_shared = F.expr("bands_a[array_position(zip_with(bands_a, bands_b, (x, y) -> x = y), true) - 1]")
    worth = (
        (F.col("band") == F.col("band_b"))
        & (F.col("part_a") != F.col("part_b"))
        & (F.col("inside") | (F.col("a") < F.col("b")))
        & (estimated("one", "two") >= limit - SLACK)
        & (first_shared == F.col("band"))
        & alike("sample_a", "sample_b", limit - SAMPLE_SLACK)
    )
    return outside.join(every, worth).select("a", "b", estimated("one", "two").alias("similar"))


def between_components(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose nodes are not in one component."""
    one, two = components.toDF("a", "part_a"), components.toDF("b", "part_b")
    apart = F.coalesce("part_a", "a") != F.coalesce("part_b", "b")
    return pairs.join(one, "a", "left").join(two, "b", "left").where(apart).select("a", "b")


def joined_by(spark: SparkSession, components: DataFrame, links: DataFrame) -> DataFrame:
    """The components after adding more links."""
    links = materialize(spark, links, "links")
    return components if links.isEmpty() else connected_components(spark, components.toDF("a", "b").union(links))


def near_duplicates(
    spark: SparkSession,
    documents: DataFrame,
    size: int = SHINGLE_WORDS,
    percent: int = SIMILAR_PERCENT,
    estimate: bool = True,
) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``documents``.

    Two documents are linked if their sets of distinct ``size``-word shingles
    (A-Z folded to lower case) have at least ``percent`` % of their union in
    common. ``component_id`` is the smallest ``doc_id`` reachable over links,
    and only that document is ``kept``. Texts without words are linked with
    nothing. Repeated rows get the same result; a null ``doc_id`` is kept.

    Pairs whose estimated similarity lies far below the limit are not compared.
    Without ``estimate`` every pair that shares a band and is not yet connected is
    compared on its full sets; that takes long where many texts are nearly similar.
    """
    limit = percent / 100 if estimate else BELOW_ALL_ESTIMATES
    sketches = materialize(spark, documents.select("doc_id", sketcher(size)("text").alias("s")).select("doc_id", "s.*"))
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = materialize(spark, filled.groupBy("set_digest").agg(F.min("doc_id").alias("node")), "classes")
    nodes = filled.join(classes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    nodes = nodes.dropDuplicates(["doc_id"]).withColumnRenamed("doc_id", "node")

    members = materialize(spark, with_centres(nodes.select("node", F.explode("bands").alias("band"))), "centres")
    nodes = nodes.join(members.select("node").distinct(), "node", "left_semi").select("node", "low_bits", "bands")
    nodes = materialize(spark, nodes, "nodes")
    texts = documents.select(F.col("doc_id").alias("node"), "text").join(nodes.select("node"), "node", "left_semi")
    sets = texts.dropDuplicates(["node"]).select("node", shingles(size)("text").alias("shingles"))
    sets = materialize(spark, sets, "shingles")

    stars = members.where("node != centre").select(F.col("centre").alias("a"), F.col("node").alias("b")).distinct()
    links = materialize(spark, confirmed(likely(stars, nodes, limit - SLACK), sets, percent), "links")
    components = connected_components(spark, links)
    tries = likely(second_tries(members, components), nodes, limit - SLACK)
    components = joined_by(spark, components, confirmed(tries, sets, percent))
    sampled = nodes.join(sets.select("node", sample_of("shingles").alias("sample")), "node")
    apart = materialize(spark, still_apart(members, components, sampled, limit), "pairs")
    likeliest = apart.groupBy("a").agg(F.max_by("b", "similar").alias("b"))
    components = joined_by(spark, components, confirmed(likeliest, sets, percent))
    components = joined_by(spark, components, confirmed(between_components(apart, components), sets, percent))

    own = sketches.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_digest")).alias("set_digest"))
    component = F.coalesce("component", "node", "doc_id")
    return (
        own.join(classes, "set_digest", "left")
        .join(components, "node", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
