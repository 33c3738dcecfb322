"""The corpus pipeline on made-up documents, stage by stage."""

import random

import corpus_pipeline
from tallyflow.llm import packing

draw = random.Random(21)
VOCABULARY = {
    "xx": ["".join(draw.choices("kalmiruton", k=6)) for _ in range(400)],
    "yy": ["".join(draw.choices("grwdsphecy", k=6)) for _ in range(400)],
}


def prose(lang, n_words):
    return " ".join(draw.choices(VOCABULARY[lang], k=n_words))


def test_each_stage_takes_what_it_should(spark, tmp_path):
    texts = {i: (prose("xx" if i % 2 else "yy", 120), "xx" if i % 2 else "yy") for i in range(60)}
    passage = prose("xx", 40)
    texts |= {
        100: ("too short to keep", "xx"),
        101: ("again and again " * 60, "yy"),
        102: (None, None),
        110: (" ".join(str(draw.randrange(10**6)) for _ in range(80)), "xx"),  # no letters, no language
        120: texts[7],
        121: (texts[8][0] + " more", "yy"),  # nearly a copy
        130: (prose("xx", 60) + " " + passage, "xx"),
        131: (passage + " " + prose("xx", 60), "xx"),
    }
    rows = [(i, text, lang, "web", len(text or ""), "extra") for i, (text, lang) in texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long, note string"
    docs = spark.createDataFrame(rows, schema)
    gone = [{100, 101, 102}, {110}, {120, 121}, set()]
    left = set(texts)
    for number, ((_, stage), dropped) in enumerate(zip(corpus_pipeline.STAGES, gone, strict=False)):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        left -= dropped
        kept = {row["doc_id"]: row for row in docs.collect()}
        assert docs.columns == corpus_pipeline.DOCUMENT and set(kept) == left
        expected = {i: texts[i][0] for i in left}
        if number == 3:
            expected[131] = texts[131][0].removeprefix(passage + " ")
        assert {i: row["text"] for i, row in kept.items()} == expected
        assert all(row["n_chars"] == len(row["text"]) and (row["lang"], row["source"]) == (texts[i][1], "web") for i, row in kept.items())

    packed = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path)).collect()
    tokenizer = packing.Tokenizer.from_str(packing.read_tokenizer())
    assert {row["doc_id"]: row["length"] for row in packed} == {
        i: len(tokenizer.encode(row["text"], add_special_tokens=False).ids) + 1 for i, row in kept.items()
    }
    sequences = {row["sequence_id"] for row in packed}
    assert len(sequences) == -(-sum(row["length"] for row in packed) // packing.SEQUENCE_TOKENS)
