"""Exact copies, resampling and vector compression against brute force on small made-up rows."""

import math
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from tallyflow.llm import copies, resampling, vectors

draw = random.Random(11)
WORDS = ["Apfel", "été", "x1", "don't", "ÀB", "zoo", "Q", "77", "naïve", "end."]
TEXTS = [" ".join(draw.choices(WORDS, k=draw.randint(0, 60))) for _ in range(60)]
TEXTS += [None, "", " \n", TEXTS[0], TEXTS[0].replace(" ", "\n\t"), TEXTS[0] + "  ", "a b", "ab", "A B", "a b" * 500]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, 1, "n", "r") for i, text in enumerate(TEXTS)]
    rows += [(3, TEXTS[3], 1, "n", "r"), (None, TEXTS[4], 1, "n", "r"), (None, None, 1, "n", "r")]
    return spark.createDataFrame(rows, "doc_id long, text string, n int, name string, row string").repartition(3)


def expected_copies(documents):
    groups = defaultdict(list)
    for row in documents.collect():
        text = row["text"] or ""
        groups[re.sub(r"[ \t-\r]", "", text)].append((-len(text), row["doc_id"] is None, row["doc_id"] or 0))
    result = Counter()
    for text, members in groups.items():
        for place, (_, nameless, doc_id) in enumerate(sorted(members)):
            keep = None if min(members)[1] else min(members)[2]
            digest = sha256(text.encode()).hexdigest()
            result[None if nameless else doc_id, keep, len(members), place == 0, digest] += 1
    return result


@pytest.mark.parametrize("size", [7, copies.BLOCK_BYTES])
def test_copies_share_a_name(documents, size):
    assert Counter(map(tuple, copies.exact_copies(documents, size).collect())) == expected_copies(documents)


def test_blocks_that_share_a_key_get_new_keys(documents):
    def weak_at_first(block, seed):
        return copies.block_key(block, seed)[: 16 if seed else 1]

    names, seed = copies.named_blocks(documents, 7, weak_at_first)
    assert seed == 1
    whole = {row["text"] for row in documents.collect()}
    blocks = {block for text in whole for block in copies.blocks_of(text, 7)}
    assert names.select("name").distinct().count() == names.count() == len(blocks)


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_resembles_the_target(spark, documents, longest):
    target = spark.createDataFrame([("été zoo ZOO",), (None,), ("zoo naïve",)], "text string")
    found = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def buckets(text):
        words = found.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [words[i : i + k] for k in range(1, longest + 1) for i in range(len(words) - k + 1)]
        return len(words), [crc32(" ".join(run).encode()) % 10_000 for run in runs]

    rows = [(row["doc_id"], *buckets(row["text"])) for row in documents.collect()]
    corpus = Counter(b for row in rows for b in row[2])
    aim = Counter(b for row in target.collect() for b in buckets(row["text"])[1])
    odds = (corpus.total() + 10_000) / (aim.total() + 10_000)
    scored = []
    for doc_id, n_words, own in rows:
        weight = sum(math.floor(1000 * math.log((aim[b] + 1) * odds / (corpus[b] + 1))) for b in own)
        h = int(sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        scored.append((n_words < 20, -score, doc_id is None, doc_id or 0, n_words, len(own), weight))
    scored.sort()
    drawn = 30 * sum(not row[0] for row in scored) // 100
    expected = Counter(
        (None if nameless else doc_id, n, m, weight, -score, place if place <= drawn else None)
        for place, (_, score, nameless, doc_id, n, m, weight) in enumerate(scored, 1)
    )
    result = resampling.resampled(documents, target, longest, percent=30)
    assert drawn > 5 and Counter(map(tuple, result.collect())) == expected


def test_nearest_entry_is_exact_with_ties_to_the_first():
    numbers = np.random.default_rng(5)
    for width, high in ((1, 4), (4, 3), (4, 300), (9, 2**22)):
        entries, parts = numbers.integers(-high, high, (40, width)), numbers.integers(-high, high, (500, width))
        entries[20:25] = entries[:5]
        distances = ((parts[:, None] - entries) ** 2).sum(2)
        index, distance = vectors.nearest(parts, entries)
        assert (index == distances.argmin(1)).all() and (distance == distances.min(1)).all()


def test_vectors_compress_to_nearest_entries(spark):
    numbers = np.random.default_rng(6)
    good = numbers.normal(0, 0.3, (150, 32)).round(3).tolist()
    good[90] = good[3]
    rows = [(i, vector, i % 3 if i % 7 else None, "x") for i, vector in enumerate(good)]
    bad = [None, [], [1.0] * 16, [1.0] * 5, [math.nan] * 32, [math.inf] * 32, [None] * 32, [1e9] * 32]
    rows += [(-1 - i, vector, 0, "x") for i, vector in enumerate(bad)] + [(None, good[5], 1, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, code string").repartition(3)
    result = vectors.compressed(table).collect()

    parts = np.floor(256 * np.array([*good, good[5]])).astype(int).reshape(151, 16, 2)
    books = parts[:64].swapaxes(0, 1).copy()
    for training in (True, True, False):
        distances = ((parts[:, :, None] - books) ** 2).sum(3)
        index = distances.argmin(2)
        for p, e in np.ndindex(16, 64) if training else ():
            members = parts[index[:, p] == e, p]
            books[p, e] = members.sum(0) // len(members) if len(members) else books[p, e]
    errors = distances.min(2).sum(1)
    labels = [row[2] for row in rows[:150]] + [1]
    totals = Counter()
    for label, error in zip(labels, errors, strict=True):
        totals[label] += int(error)
    digest = sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    expected = Counter(
        (i, label, bytes(code.tolist()).hex(), error, totals[label], digest)
        for i, label, code, error in zip([*range(150), None], labels, index, errors.tolist(), strict=True)
    )
    assert Counter(map(tuple, result)) == expected


def test_empty_tables(spark, documents):
    none = documents.where("doc_id < 0")
    assert copies.exact_copies(none).isEmpty() and resampling.resampled(none, none).isEmpty()
    assert vectors.compressed(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).isEmpty()
    nameless = spark.createDataFrame([(None, [0.5] * 16, 1)], "vec_id long, embedding array<float>, label int")
    assert vectors.compressed(nameless).isEmpty()
