"""Text operators against plain computations on small, partly odd, rows."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from tidemark.llm import notices, pieces, quality, substrings, token_counts

SCHEMA = "doc_id long, text string, id string, key string, size string"


def made_documents() -> list[tuple]:
    """Invented texts: plain, repeated, shared in part, null, empty, blank and very long ones."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 7)))
    passage = [word() for _ in range(70)]
    texts = [" ".join(word() for _ in range(120)) for _ in range(4)]
    texts += [" ".join([word() for _ in range(20)] + passage + [word() for _ in range(9)]) for _ in range(3)]
    texts += [texts[0], texts[0].replace(" ", "\n\t"), " ".join(passage[:49]), " ".join(passage[:50]),
              None, "", "  \n ", "x " * 130, "x " * 60, " ".join(passage * 200), "a  b ▁ c\x00 d\n\n  é"]
    return [(i, t, "other", "columns", "stay") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = made_documents()
    return spark.createDataFrame(rows + [rows[5]], SCHEMA)


@pytest.fixture(scope="module")
def tokenizers() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def test_repeated_passages_equal_a_plain_search(docs):
    texts = {r.doc_id: (r.text or "").encode().split() for r in docs.collect()}
    first: dict[tuple, int] = {}
    for number in sorted(texts):
        for k in range(len(texts[number]) - 49):
            first.setdefault(tuple(texts[number][k:k + 50]), number)
    got = substrings.repeated_passages(docs).collect()
    assert len(got) == docs.count()
    for row in got:
        words = texts[row.doc_id]
        gone = [False] * len(words)
        for k in range(len(words) - 49):
            if first[tuple(words[k:k + 50])] < row.doc_id:
                gone[k:k + 50] = [True] * 50
        kept = b" ".join(w for w, g in zip(words, gone) if not g)
        assert (row.n_words, row.n_removed, row.kept_sha256) == (len(words), sum(gone), hashlib.sha256(kept).hexdigest())
        assert sum(s.end - s.start for s in row.removed) == row.n_removed


@pytest.mark.parametrize("operator", [
    substrings.repeated_passages, quality.judge_quality,
    lambda d: d.select(notices.notices_found(F.col("text"))), lambda d: d.select(token_counts.section_tokens(F.col("text"), b"YQ== 0"))])
def test_empty_table(docs, operator):
    assert operator(docs.limit(0)).count() == 0


def test_pieces_equal_the_library_and_round_trip(docs, tokenizers):
    from sentencepiece import SentencePieceProcessor

    model = pieces.read_model(tokenizers)
    library = SentencePieceProcessor(model_proto=model)
    for row in pieces.with_pieces(docs, model).collect():
        assert row.pieces == (None if row.text is None else library.encode(row.text))
        assert row.round_trip is (None if row.text is None else True)
        assert row.size == "stay"


def test_pieces_do_not_depend_on_how_texts_are_cut(docs, tokenizers):
    model = pieces.read_model(tokenizers)
    small, large = (pieces.encode(F.col("text"), model, size) for size in (50, 10**9))
    assert docs.select(small.alias("a"), large.alias("b")).filter("not a <=> b").count() == 0


def test_decoding_equals_the_library_for_any_ids(spark, tokenizers):
    from sentencepiece import SentencePieceProcessor

    model = pieces.read_model(tokenizers)
    rows = [([1, 300, 2, 5000],), ([],), (None,), ([259, 300],)]
    got = [r[0] for r in spark.createDataFrame(rows, "ids array<int>").select(pieces.decode(F.col("ids"), model)).collect()]
    library = SentencePieceProcessor(model_proto=model)
    assert got == [None if ids is None else library.decode(ids) for (ids,) in rows]


def test_line_tokens_sum_to_the_whole_text(docs, tokenizers):
    with open(os.path.join(tokenizers, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    encoding, _ = token_counts._encoding(ranks, token_counts.SPLIT_PATTERN)
    for rule in token_counts.RULES:
        for text, counts in docs.select("text", token_counts.section_tokens(F.col("text"), ranks, rule=rule)).collect():
            assert sum(counts) == pytest.approx(len(encoding.encode_ordinary(text or "")))
            assert len(counts) == (0 if text is None else text.count("\n") + 1)


def test_crossing_tokens_follow_the_rule(spark, tokenizers):
    with open(os.path.join(tokenizers, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    # "hello" is one token; the sections cut it after two letters
    docs = spark.createDataFrame([("hello", [(0, 2), (2, 99)]), ("hello", [])], "text string, parts array<struct<a:int,b:int>>")
    got = {rule: [r[0] for r in docs.select(token_counts.section_tokens(F.col("text"), ranks, F.col("parts"), rule)).collect()]
           for rule in token_counts.RULES}
    assert got == {"first": [[1, 0], []], "last": [[0, 1], []], "share": [[pytest.approx(0.4), pytest.approx(0.6)], []]}


def test_notices_with_typing_errors():
    find = lambda t: notices.find_in_text(t.encode(), notices.PHRASES, notices.NOTICES, 10)
    n, places, matches = find("All Rights-Reserved. Lorem all rights reserved CC  BY cc by")
    assert n == 11 and [(p["label"], p["word"]) for p in places] == [("cc-by", 7), ("cc-by", 9), ("reserved", 0), ("reserved", 4)]
    assert [(m["label"], m["first_word"], m["last_word"]) for m in matches] == [("reserved", 0, 2), ("reserved", 4, 6)]
    _, places, matches = find("x Permision is hereby granted free off charge, to any person obtaining a copy y")
    assert not places and [(m["label"], m["first_word"], m["last_word"], m["edits"]) for m in matches] == [("mit", 1, 13, 2)]
    assert find("the license of birds is to fly") == (7, [], [])
    assert find("") == (0, [], [])


@pytest.mark.parametrize("text, labels", [
    ("Licensed under CC BY-NC 4.0", ["cc-by-nc"]), ("Licenced undr CC BY-NC", ["cc-by-nc"]),
    ("Licensed under CC BY 4.0", ["cc-by"]), ("Licensed under CC BY-SA 4.0", ["cc-by-sa"]), ("Licensed under CC BY-ND", ["cc-by-nd"]),
    ("Licensed under the Apache License, Version 2.0", ["apache-2.0"]), ("licensed under the Apache Licence version 2 (the", ["apache-2.0"]),
    ("Licensed under the Apache License, Version 1.1", []),
    ("under the terms of the GNU Lesser General Public Licence", ["lgpl"]),
    ("under the terms of the GNU Library General Public License", ["lgpl"]),
    ("under the terms of the GNU Affero General Public License", ["agpl"])])
def test_notices_of_related_licences(text, labels):
    assert [m["label"] for m in notices.find_in_text(text.encode(), {}, notices.NOTICES, 10)[2]] == labels


def test_text_signals_by_hand():
    got = dict(zip(quality.SIGNALS, quality.text_signals("é b c\né b c\n\n\nx# é b".encode())))
    assert (got["n_words"], got["word_chars"], got["n_symbols"], got["n_dup_lines"], got["n_repeat_words"]) == (9, 10, 1, 1, 6)
    assert not any(quality.text_signals(b""))


def test_quality_votes_match_held_out_labels(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    judged = quality.judge_quality(docs).join(spark.read.parquet(f"{sf01}/labels.parquet").withColumnRenamed("quality", "label"), "doc_id")
    rows = judged.filter("not quality.base_failed").select("label", "quality.kept").collect()
    assert sum(r.label == int(r.kept) for r in rows) >= 0.95 * len(rows)
    assert sum(r.kept for r in rows if r.label) >= 0.99 * sum(r.label for r in rows)


def test_quality_of_odd_rows(docs):
    rows = quality.judge_quality(docs).collect()
    assert all(r.quality.base_failed and not r.quality.kept for r in rows if not (r.text or "").strip())
    assert {r.size for r in rows} == {"stay"} and len(rows) == docs.count()


@pytest.mark.parametrize("text, label", [
    ("Creative Commons Attribution-NonCommercial 4.0", "cc-by-nc"), ("Creative Commons Attribution-ShareAlike", "cc-by-sa"),
    ("Licensed under the Mozilla Public License 2.0", "mpl"), ("SPDX-License-Identifier: MIT", "mit"),
    ("SPDX-License-Identifier: GPL-3.0-or-later", "gpl-3.0-or-later"), ("Licensed under CC BY-NC-SA 4.0", "cc-by-nc-sa")])
def test_closest_notice_wins(text, label):
    assert [m["label"] for m in notices.find_in_text(text.encode(), {}, notices.NOTICES, 10)[2]] == [label]


def test_notices_are_found_wherever_few_edits_lead_to_them():
    """A plain table of edit distances decides for every notice with random typing errors."""
    rng = random.Random(8)
    plain = [n for n in notices.NOTICES if "[" not in n]
    for _ in range(150):
        notice = rng.choice(plain)
        letters = list(notice)
        for _ in range(rng.randint(0, len(notice) // 10 + 2)):
            at = rng.randrange(len(letters))
            letters[at] = rng.choice(["", "x", "q" + letters[at]])
        copy = "".join(letters)
        row = [0] * (len(copy) + 7)  # the notice may start anywhere
        for i, a in enumerate(notice, 1):
            new = [i]
            for j, b in enumerate(f" zz {copy} z"[:len(copy) + 6], 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
            row = new
        found = notices.find_in_text(f"zz {copy} z".encode(), {}, {notice: "x"}, 10)[2]
        assert bool(found) == (min(row) <= len(notice) // 10), (notice, copy)


def test_long_texts_of_repeated_words_take_seconds():
    text = b"cc by licensed under " * 25_000
    assert len(notices.find_in_text(text, notices.PHRASES, notices.NOTICES, 10)[1]) == 25_000
