"""Each stage of the corpus pipeline on small, partly odd, rows."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline as cp

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _row string, id string, class_id string, _changes string"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Invented documents and one benchmark item; some columns are named like internal ones."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(3000)]
    text = lambda n: " ".join(rng.choice(words) + ("." if i % 9 == 8 else "") for i in range(n))
    item = text(40)
    good = [text(200) for _ in range(30)]
    texts = dict(enumerate(good)) | {100: good[0], 101: good[1] + " more", 102: text(60) + " " + item + " " + text(60), 103: None, 104: "",
                                     105: text(30_000), 106: good[5] + " call +1 (212) 555-0123."}
    rows = [(i, t, "en", "s", len(t or ""), "a", "b", "c", "d") for i, t in texts.items()]
    rows += [rows[2], (None, texts[102] + " again", "en", "s", 1, "a", "b", "c", "d"), (None, text(150), "en", "s", 1, "a", "b", "c", "d")]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return spark.createDataFrame(rows, SCHEMA), folder


def run_stage(spark, corpus, stage):
    docs, folder = corpus
    kept = stage(spark, docs, folder)
    assert stage(spark, docs.limit(0), folder).collect() == []
    return docs, kept


def test_near_copies(spark, corpus):
    docs, kept = run_stage(spark, corpus, cp.keep_one_of_similar)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == docs.count() - 5  # copies of 0, 1, 2 and 5, and the second leak
    for group in ((0, 100), (1, 101), (2,), (5, 106)):
        assert sum(i in group for i in ids) == 1
    assert {103, 104, 105} <= set(ids)


def test_benchmark(spark, corpus):
    docs, kept = run_stage(spark, corpus, cp.drop_benchmark)
    left = kept.collect()
    assert kept.columns == docs.columns and len(left) == docs.count() - 2
    assert 102 not in {r.doc_id for r in left} and sum(r.doc_id is None for r in left) == 1


def test_people(spark, corpus):
    docs, kept = run_stage(spark, corpus, cp.protect_people)
    assert len(kept.collect()) == docs.count()
    changed = kept.where("doc_id = 106").first()
    assert "555-0123" not in changed.text and changed.n_chars == len(changed.text)
    assert kept.where("doc_id = 105").first().text == docs.where("doc_id = 105").first().text


def test_quality(spark, corpus):
    docs, kept = run_stage(spark, corpus, cp.keep_good)
    ids = {r.doc_id for r in kept.collect()}
    assert kept.columns == docs.columns and not ids & {103, 104} and set(range(30)) <= ids


def test_encoding(spark, corpus):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    docs, kept = run_stage(spark, corpus, cp.encode)
    rows = kept.collect()
    assert len(rows) == docs.count() and all(r.round_trip == (None if r.text is None else True) for r in rows)
