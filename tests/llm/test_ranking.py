"""Ranked search against a plain scoring of every document for every query."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import pytest

from tidemark.llm import ranking as rk

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> Counter:
    return Counter(TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")))


def plain_ranking(docs: list, queries: list, best: int) -> list:
    counted = [(i, terms(t)) for i, t in docs]
    n_docs, total = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    holding = Counter(term for _, c in counted for term in c)
    result = []
    for query, text in queries:
        scored = []
        for doc, c in counted:
            m = 25 + 75 * sum(c.values()) * n_docs // total
            score = sum(times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t, times in terms(text).items() if t in c)
            if score > 0:
                scored.append((-score, doc is None, doc or 0))
        result += [(query, rank, None if none else doc, -score) for rank, (score, none, doc) in enumerate(sorted(scored)[:best], 1)]
    return sorted(result, key=str)


@pytest.mark.parametrize("block", [500, 3])
def test_equals_a_plain_scoring(spark, sf001, block):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text").collect()
    items = [tuple(r) for r in spark.read.parquet(os.path.join(sf001, "benchmark.parquet")).select("item_id", "text").limit(8).collect()]
    # made-up odd rows: null ids and texts, repeats, a very long text, capitals beyond ASCII
    docs = [tuple(r) for r in docs] + [(None, docs[0].text), (10 ** 6, None), (10 ** 6 + 1, ""), (10 ** 6 + 2, docs[0].text),
                                       (10 ** 6 + 2, docs[0].text), (10 ** 6 + 3, "The ÉÉ x9 " * 30_000)]
    items += [(900, None), (901, "?!"), (902, "x9 ÉÉ the THE"), (902, "nothing-like-this"), (903, docs[0][1])]
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, id string, query int").repartition(5)
    asked = spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, score string")
    for best in (10, 2):
        got = rk.ranked_documents(table, asked, best, block_queries=block)
        assert sorted(map(tuple, got.collect()), key=str) == plain_ranking(docs, items, best)


def test_empty_tables(spark):
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = some.withColumnRenamed("doc_id", "item_id")
    for docs, asked in ((some.limit(0), items), (some, items.limit(0)), (some, items.replace("a b", "?"))):
        assert rk.ranked_documents(docs, asked).collect() == []
