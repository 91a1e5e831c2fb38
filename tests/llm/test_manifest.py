"""The manifest and its proofs against a plain computation of the whole tree."""

from __future__ import annotations

from hashlib import sha256

import pytest

from tidemark.llm import manifest as mf

COLUMNS = ("doc_id", "source", "text")
SCHEMA = "doc_id long, source string, text string, digest string, tree string"


def h(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(row: tuple) -> str:
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for each leaf its siblings from the bottom up."""
    level, place, beside = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(level) > 1:
        runs = [level[i:i + 16] for i in range(0, len(level), 16)]
        for k, at in enumerate(place):
            beside[k] += [d for i, d in enumerate(runs[at // 16]) if i != at % 16]
        level, place = [h("".join(run)) for run in runs], [at // 16 for at in place]
    return level[0], beside


def invented(sizes: dict) -> list[tuple]:
    """Made-up rows: null, empty and long texts, repeated rows, null ids, columns named like internal ones."""
    texts = [None, "", "ABC é\n", "x" * 50_000, "same"]
    rows = [(i, source, texts[i % 5], "other", "column") for source, n in sizes.items() for i in range(n)]
    return rows + [rows[3], (None, None, "no id", "", ""), (None, None, "no id", "", "")]


@pytest.mark.parametrize("stretch", [4096, 64])
def test_proofs_equal_the_plain_tree(spark, monkeypatch, stretch):
    monkeypatch.setattr(mf, "STRETCH", stretch)
    rows = invented({"large": 600, "b": 17, "": 1, "é": 16, None: 3} | {f"s{i}": 1 for i in range(20)})
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    made = mf.build_manifest(docs, COLUMNS)

    by_source = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf(r))):
        by_source.setdefault(row[1], []).append((row[0], leaf(row)))
    trees = {source: plain_tree([d for _, d in own]) for source, own in by_source.items()}
    root, above = plain_tree([t[0] for t in trees.values()])
    want = sorted((str(i), d, trees[s][0], root, h("".join(trees[s][1][k] + above[t])), root, True)
                  for t, (s, own) in enumerate(by_source.items()) for k, (i, d) in enumerate(own))
    assert made.root == root
    assert sorted((str(r[0]), *r[1:]) for r in mf.verify(made, docs).collect()) == want

    # one changed, one missing and one new document
    other = [(*r[:2], "changed", *r[3:]) if r[:2] == (5, "large") else r for r in rows if r[:2] != (7, "large")]
    found = mf.verify(made, spark.createDataFrame([*other, (9999, "large", "new", "", "")], SCHEMA)).filter("not verified").collect()
    assert {(r.doc_id, r.leaf is None, r.folded_root is None) for r in found} == {(5, False, False), (7, False, True), (9999, True, True)}
    assert all(r.folded_root != root for r in found)


@pytest.mark.parametrize("n", [0, 1])
def test_tiny_tables(spark, n):
    docs = spark.createDataFrame([(1, None, None, "", "")][:n], SCHEMA)
    made = mf.build_manifest(docs, COLUMNS)
    assert made.root == (leaf((1, None, None)) if n else None)
    assert [(r.doc_id, r.root, r.proof_sha256, r.verified) for r in mf.verify(made, docs).collect()] == [(1, made.root, h(""), True)][:n]
