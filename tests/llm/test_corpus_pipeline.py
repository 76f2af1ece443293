"""What each stage of the corpus pipeline keeps. All texts are made up for the tests."""

import random

import pytest

import corpus_pipeline

draw = random.Random(9)
SYLLABLES = ["ka", "to", "mi", "re", "su", "lon", "fa", "der", "ing", "al"]


def sentence(n):
    return " ".join(["the", "of", *("".join(draw.choices(SYLLABLES, k=3)) for _ in range(n))]) + "."


def prose(lines=8):
    return "\n".join(sentence(12) for _ in range(lines))


PLAIN = [prose() for _ in range(12)]
ITEM, FOOTER = sentence(20), sentence(15)
TEXTS = {
    **dict(enumerate(PLAIN)),
    20: None, 21: "", 22: "too short",                           # rejected
    30: PLAIN[0] + "\n" + FOOTER, 31: prose() + "\n" + FOOTER,    # share a line; 30 repeats document 0
    40: prose() + "\n" + ITEM,                                    # holds a benchmark item
    50: PLAIN[5],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", "web" if i % 2 else None, len(t or ""), f"own {i}") for i, t in [*TEXTS.items(), (3, TEXTS[3])]]
    schema = "doc_id bigint, text string, lang string, source string, n_chars int, repeated string"
    spark.createDataFrame(rows, schema).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_keeps_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    quality, lines, near, clean, mix = (stage for _, stage in corpus_pipeline.STAGES)
    ids = lambda df: sorted(r.doc_id for r in df.collect())
    good = quality(spark, docs, folder)
    assert ids(good) == sorted([*range(12), 3, 30, 31, 40, 50])
    kept = lines(spark, good, folder)
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert kept.columns == docs.columns and all(r.repeated == f"own {r.doc_id}" for r in kept.collect())
    assert texts[30] == FOOTER and texts[31] == "\n".join(TEXTS[31].split("\n")[:-1])
    assert all(texts[i] == PLAIN[i] for i in range(12))
    assert 50 not in texts
    assert ids(near(spark, good, folder)) == sorted({*ids(good)} - {50})
    assert ids(clean(spark, good, folder)) == [i for i in ids(good) if i != 40]
    assert set(ids(mix(spark, good, folder))) <= set(ids(good))


def test_whole_run_and_empty_table(spark, folder, tmp_path):
    out = corpus_pipeline.run(spark, folder)
    found = [r.doc_id for r in out.collect()]
    assert len(found) == len(set(found)) and not {20, 21, 22, 40} & set(found)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs.where("false").write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
