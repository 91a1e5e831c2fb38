"""Language by compression: accuracy on documents it has not seen, and odd rows."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from tidemark.llm import languages as lg


def test_held_out_documents_are_recognised(spark, sf01):
    truth = spark.read.parquet(os.path.join(sf01, "documents.parquet")).select("doc_id", "lang", F.length("text").alias("size"))
    found = lg.document_languages(spark, sf01)
    assert found.count() == truth.count()
    rows = found.join(truth, "doc_id").filter("held_out and size >= 200").collect()
    assert len(rows) > 200
    assert sum(r.lang_pred == r.lang for r in rows) / len(rows) > 0.97
    sure = [r for r in rows if r.certain]
    assert len(sure) > 0.9 * len(rows) and all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    rng = random.Random(1)
    # invented languages: one has the syllables of ba, the other those of co
    text = lambda syllables, n: " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n))
    one, two = ["ba", "lu", "ti", "re"], ["co", "ga", "shu", "nö"]
    rows = [(i, text(one if i % 2 else two, 60), "one" if i % 2 else "two", "x") for i in range(60)]
    rows += [(99, None, "one", ""), (98, "no language", None, ""), (97, "", "two", "")]
    schema = "doc_id long, text string, lang string, found string"
    model = lg.learn_languages(spark.createDataFrame(rows, schema))
    assert {name for name, _ in model} == {"one", "two"}
    texts = [text(one, 40).upper() + "!!! 123", text(two, 200_000), None, "", "12 ½ ²!", text(one, 40), text(one, 40)]
    asked = spark.createDataFrame([(i, t, "x", "x") for i, t in enumerate(texts)], schema)
    got = [r.f for r in asked.select("doc_id", lg.language(F.col("text"), model).alias("f")).orderBy("doc_id").collect()]
    assert [r.lang for r in got] == ["one", "two", "und", "und", "und", "one", "one"]
    assert [r.certain for r in got[:5]] == [True, True, False, False, False]

    nothing = lg.learn_languages(spark.createDataFrame([], schema))
    assert nothing == ()
    assert [r.f.lang for r in asked.select(lg.language(F.col("text"), nothing).alias("f")).collect()] == ["und"] * 7
    assert lg.closest_language("any", lg.learn_languages(spark.createDataFrame(rows[:1], schema))) == ("two", 1.0)
