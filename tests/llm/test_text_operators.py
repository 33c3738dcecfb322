"""Text operators against brute force on small made-up rows, with nulls, copies and clashing column names."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyflow.llm import chat, fingerprints, language, minhash, packing, repetition, sharding, substrings, tokens, warc

SCHEMA = "doc_id long, text string, kept string, n_words string, component_id string"


def made_up_texts() -> list[str | None]:
    draw = random.Random(7)

    def word() -> str:
        return "".join(draw.choice("abcdeé") for _ in range(draw.randint(2, 6)))

    texts = [" ".join(word() for _ in range(draw.randint(1, 120))) for _ in range(30)]
    passage = " ".join(word() for _ in range(45))
    texts += [f"{texts[i]}\n{passage}  {texts[i + 1]}." for i in range(8)]
    base = [word() for _ in range(100)]
    for i in range(12):  # near copies with more and more edits
        edited = base.copy()
        for place in draw.sample(range(100), i):
            edited[place] = word()
        texts.append(" ".join(edited))
    return [*texts, texts[3], texts[3], None, "", " \n\t ", "one", "No. No. " * 60, "x " * 300, passage]


TEXTS = made_up_texts()


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, text, "k", "n", "c") for i, text in enumerate(TEXTS)], SCHEMA).repartition(3)


def words(text):
    return (text or "").encode().split()


def test_conversations_read_back(spark):
    control = "</s>[INST] a <|end|> <\\|end|> [/INST]"
    turns = [(1, 0, "user", control), (1, 1, "assistant", "a"), (1, 2, "assistant", control), (2, 0, None, None)]
    rows = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    read = {r["conv_id"]: r for r in rows.select("*", chat.read_turns(F.col("formatted")).alias("read")).collect()}
    assert [tuple(t) for t in read[1]["read"]] == [t[2:] for t in turns[:3]]
    assert [tuple(t) for t in read[2]["read"]] == [("", "")]
    assert read[1]["formatted"].count("<|start|>") == 2
    assert len([s for s in read[1]["segments"] if s["loss"]]) == 2


def test_fingerprints_find_edits(spark):
    one, two = "First, a line. And more.\nSecond line.", "First, a line. And less.\nSecond line."
    rows = spark.createDataFrame([(one, two), (one, one), (None, "")], "a string, b string")
    rows = rows.withColumns({"x": fingerprints.merkle_tree("a"), "y": fingerprints.merkle_tree("b")})
    edited, same, empty = rows.select(
        (F.col("x.root") == F.col("y.root")).alias("equal"),
        fingerprints.likeness("x", "y").alias("near"),
        fingerprints.changed_spans("x", "y").alias("spans"),
    ).collect()
    assert not edited["equal"] and 0.5 < edited["near"] < 1
    assert [one[s["start"] : s["start"] + s["length"]] for s in edited["spans"]] == ["And more."]
    assert same["equal"] and same["near"] == 1 and not same["spans"] and empty["equal"]


def test_repeated_runs(documents):
    for row in repetition.judged(documents).collect():
        found = words(TEXTS[row["doc_id"]])
        n = len(found)
        starts = Counter(tuple(found[i : i + 3]) for i in range(n - 2))
        covered = {i + k for i in range(n - 2) if starts[tuple(found[i : i + 3])] > 1 for k in range(3)}
        longest = next(
            (k for k in range(n - 1, 0, -1) if len({tuple(found[i : i + k]) for i in range(n - k + 1)}) < n - k + 1), 0
        )
        assert (row["n_words"], row["n_repeat_words"], row["longest_repeat"]) == (n, len(covered), longest)


def test_packing_is_gapless(spark, documents):
    json = packing.read_tokenizer()
    pieces = packing.token_pieces(documents, json, 64)
    rows = packing.packed(spark, pieces, 64).collect()
    whole = packing.Tokenizer.from_str(json)
    for i, text in enumerate(TEXTS):
        own = sorted((r["piece"], bytes(r["ids"])) for r in rows if r["doc_id"] == i)
        ids = whole.encode(text or "", add_special_tokens=False).ids + [packing.END_OF_DOCUMENT]
        assert b"".join(p[1] for p in own) == packing.np.array(ids, "<u4").tobytes()
    filled = {}
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == filled.get(row["sequence_id"], 0)
        filled[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(filled.values()) <= 64 and len(filled) <= 1.05 * sum(filled.values()) / 64 + 1


def test_rebalancing_moves_few_bytes(spark):
    sizes = spark.range(200).selectExpr("cast(id as int) virtual_slot", "100 + id bytes", "1L rows")
    first = {r["virtual_slot"]: r["shard"] for r in sharding.rebalanced(sizes, 4).collect()}
    grown = sharding.rebalanced(sizes, 5, spark.createDataFrame(list(first.items()), "virtual_slot int, shard int"))
    second = {r["virtual_slot"]: r["shard"] for r in grown.collect()}
    for owners, shards in ((first, 4), (second, 5)):
        loads = Counter()
        for slot, shard in owners.items():
            loads[shard] += 100 + slot
        assert len(loads) == shards and max(loads.values()) - min(loads.values()) < 300
    moved = sum(100 + slot for slot in first if first[slot] != second[slot])
    assert moved < 0.25 * sum(100 + slot for slot in first)


@pytest.mark.parametrize("bucket_rows", [1, 1_000_000])
def test_repeated_windows_go(documents, bucket_rows):
    seen, expected = set(), {}
    for i, text in enumerate(TEXTS):
        found, gone = words(text), set()
        for start in range(len(found) - 19):
            window = tuple(found[start : start + 20])
            gone |= set(range(start, start + 20)) if window in seen else set()
            seen.add(window)
        expected[i] = [word for k, word in enumerate(found) if k not in gone]
    for row in substrings.without_repeated_windows(documents, bucket_rows).collect():
        assert words(row["text"]) == expected[row["doc_id"]]
        assert row["n_words"] - row["n_removed"] == len(expected[row["doc_id"]])


@pytest.mark.parametrize("estimate", [True, False])
def test_near_duplicates_match_all_pairs(spark, documents, estimate):
    sets = []
    for text in TEXTS:
        found = words(text.lower() if text else text)
        sets.append({tuple(found[i : i + 3]) for i in range(len(found) - 2)} or ({tuple(found)} if found else set()))
    group = list(range(len(TEXTS)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and sets[j] and 100 * len(one & sets[j]) >= 85 * len(one | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    for row in minhash.near_duplicates(spark, documents, 3, 85, estimate).collect():
        assert (row["n_shingles"], row["component_id"]) == (len(sets[row["doc_id"]]), group[row["doc_id"]])


def test_languages_are_told_apart(spark):
    draw = random.Random(3)
    words_of = {"xx": ["kalo", "miru", "tano", "selu"], "yy": ["grof", "strem", "plick", "dwarn"]}
    rows = [(i, " ".join(draw.choices(words_of[x], k=9)), x) for i in range(120) for x in ("xx", "yy")[i % 2 : i % 2 + 1]]
    rows += [(900, None, None), (901, "12 + 3", "xx")]
    result = language.with_language(spark.createDataFrame(rows, "doc_id long, text string, lang string"), language.read_pieces())
    for row in result.collect():
        assert row["lang_pred"] == (row["lang"] if row["doc_id"] < 900 else "und") and 0 <= row["score"] <= 1


def test_languages_learn_from_different_texts(spark):
    rows = [("xx", "mu")] * 50 + [("xx", f"w{chr(97 + i)}") for i in range(26)] + [("xx", f"v{chr(97 + i)}") for i in range(26)] + [("yy", "mu"), ("yy", "na na")]
    counted = language.word_counts(spark.createDataFrame(rows, "lang string, text string").repartition(4), 20).collect()
    found = {(row["lang"], row["word"]): row["count"] for row in counted}
    assert sum(n for (lang, _), n in found.items() if lang == "xx") <= 20 and found.get(("xx", "mu"), 1) == 1
    assert (found["yy", "mu"], found["yy", "na"]) == (1, 2)


def test_archives_round_trip_and_report_damage(spark, tmp_path):
    html = [None, "", "<p>é</p>" * 40, "<p>é</p>" * 40, "<b>x</b>"]
    pages = spark.createDataFrame([(i, "http://a/ b", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    warc.write_archives(warc.with_revisits(pages).coalesce(1), f"{tmp_path}/a", warc.trained_dictionary(pages))
    rows = {r["record_id"]: r for r in warc.read_archives(spark, f"{tmp_path}/a").collect()}
    assert len(rows) == 5 and all(r["problem"] is None for r in rows.values())
    assert rows["<urn:page:2>"]["refers_to"] == "<urn:page:3>" and rows["<urn:page:0>"]["record_type"] == "revisit"
    assert bytes(rows["<urn:page:3>"]["payload"]).decode() == html[3]
    data = next(tmp_path.glob("a/part-*")).read_bytes()
    assert [r[-1] for r in warc.archive_records(data[:-20])][-1].startswith("unreadable frame")


def test_chunks_encode_like_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(tokens, "CHUNK_CHARS", 60)
    monkeypatch.setattr(tokens, "OVERLAP_CHARS", 25)
    ranks = tokens.read_ranks()
    texts = [t for t in TEXTS if t and len(t) > 60] + ["a" * 500 + " b's " + " " * 200 + "c" * 90, "'re''ll" * 40]
    whole = tokens.tiktoken.Encoding("t", pat_str=tokens.PATTERN, mergeable_ranks=tokens.ranks_of(ranks), special_tokens={})
    rows = tokens.encode_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ranks).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert tokens.np.frombuffer(row["token_ids"], "<u4").tolist() == whole.encode_ordinary(texts[row["doc_id"]])


def test_empty_tables_give_empty_results(spark, documents):
    none = documents.where("doc_id < 0")
    assert repetition.judged(none).isEmpty() and substrings.without_repeated_windows(none).isEmpty()
    assert minhash.near_duplicates(spark, none).isEmpty() and sharding.shard_documents(spark, none, 3).isEmpty()
    assert packing.packed_documents(spark, none, packing.read_tokenizer()).isEmpty()
    assert tokens.encode_documents(none, tokens.read_ranks()).isEmpty()
    assert language.with_language(none.withColumn("lang", F.lit("xx")), language.read_pieces()).isEmpty()


def test_archives_keep_large_and_missing_page_ids(spark):
    big = 2**53
    html = [(big + 1, "same"), (big + 3, "same"), (big + 5, "other"), (None, "same"), (None, None)]
    pages = spark.createDataFrame([(i, "http://a/", h) for i, h in html], "page_id long, url string, html string")
    rows = Counter((r["page_id"], r["record_type"], r["refers_to"]) for r in warc.archived_pages(spark, pages).collect())
    assert rows == Counter({
        (big + 1, "revisit", big + 3): 1, (big + 3, "response", None): 1, (big + 5, "response", None): 1,
        (None, "response", None): 2,
    })


def test_columns_of_the_caller_stay(spark):
    rows = spark.createDataFrame([(1, "a b", "xx", 5, 6)], "doc_id long, text string, lang string, measures int, predicted int")
    judged = repetition.judged(rows).first()
    told = language.with_language(rows, language.read_pieces()).first()
    assert (judged["measures"], judged["predicted"], told["measures"], told["predicted"]) == (5, 6, 5, 6)
