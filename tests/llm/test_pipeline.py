from __future__ import annotations

import random

import pytest

import corpus_pipeline

WORDS = [a + b + c for a in ("ka", "lo", "mi", "ne", "pu") for b in ("r", "st", "n", "v") for c in ("a", "e", "ion", "ut", "o")]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder of made-up documents with labels, and the ids that must stay or go."""
    rng = random.Random(11)
    prose = lambda: " ".join(rng.choices(WORDS, k=rng.randint(150, 250))) + "."
    clean = {i: prose() for i in range(300)}
    copies = {1000 + i: clean[i].upper() for i in range(20)}
    # One more word at the end changes few of the shingles.
    near = {2000 + i: clean[i + 50] + " x" for i in range(20)}
    junk = {3000 + i: "spam " * 40 for i in range(10)} | {3100: None, 3101: "", 3102: "too short"}
    rude = {4000 + i: f"{prose()} badword {prose()}" for i in range(40)}
    texts = clean | copies | near | junk | rude
    folder = tmp_path_factory.mktemp("corpus")
    rows = [(i, t, f"s{i % 7}.example" if i % 50 else None, "node", 1) for i, t in texts.items()]
    docs = spark.createDataFrame([*rows, rows[9]], "doc_id long, text string, source string, node string, component int")
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i in rude)) for i in (clean | rude) if i % 2]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder), clean, junk, rude


def test_clean_documents_stay_once_and_others_go(spark, corpus):
    folder, clean, junk, rude = corpus
    kept = [r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()]
    assert len(kept) == len(set(kept))
    # Of equal texts the largest id stays, of near ones the smallest.
    expected = {1000 + i if i < 20 else i for i in clean}
    assert len(expected & set(kept)) >= 0.99 * len(expected)
    assert not set(kept) & set(junk)
    assert len(set(kept) & set(rude)) <= 0.2 * len(rude)
    assert not set(kept) & set(range(20))


def test_rows_without_an_id_of_their_own_stay(spark, tmp_path):
    """Made-up documents without labels: a third have no id, a third share one, and each text counts."""
    rng = random.Random(5)
    prose = [" ".join(rng.choices(WORDS, k=200)) for _ in range(60)]
    rows = [(None if i % 3 == 0 else 7 if i % 3 == 1 else 100 + i, text, "s") for i, text in enumerate(prose)]
    # Junk without an id, a copy, and a near copy with a smaller id than the shared one.
    odd = [(None, "too short", "s"), rows[0], (3, prose[1] + " x", "s")]
    spark.createDataFrame([*rows, *odd], "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = [r.decoded for r in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert sorted(kept) == sorted([prose[0], prose[1] + " x", *prose[2:]])


def test_stages_keep_the_columns(spark, corpus):
    docs = spark.read.parquet(f"{corpus[0]}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, corpus[0]).schema == docs.schema
        assert stage(spark, docs.limit(0), corpus[0]).count() == 0
