"""Holdout JSON Lines: positional features, rejects and rounded metrics."""

from __future__ import annotations

import os
import tempfile

import pytest


from tidemark.operators.holdout import NonBinaryLabelError, evaluate_holdout
from tidemark.sources.holdout import parse_holdout, read_jsonl_lines


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_parse_types_and_rejects(spark):
    lines = _lines(spark, [
        ("test_a.jsonl", 1, '{"X": ["ios", "TRUE", "US", "11"], "y": "1"}'),
        ("test_a.jsonl", 2, '{"X": ["x", false, null, 2.0], "y": 0.0}'),
        ("test_a.jsonl", 3, '{"X": [null, "maybe", "DE", "abc"]}'),
        ("test_a.jsonl", 4, '{"X": ["a", true, "US"], "y": 1}'),
        ("test_a.jsonl", 5, '{"X": ["a", true, "US", 1'),
        ("test_a.jsonl", 6, ''),
        ("test_a.jsonl", 7, '[1, 2, 3, 4]'),
        ("test_a.jsonl", 8, '{"X": ["a", true, "US", 1], "y": true} '),
        ("test_a.jsonl", 9, '{"X": ["a", true, "US", 1], "y": 1} more'),
        ("test_a.jsonl", 10, '{"X": ["a", true, "US", 1]}, {"y": 1}'),
        ("test_a.jsonl", 11, '{"X": ["a", true, "US", 1]}] x'),
        ("test_a.jsonl", 12, '{"X": ["a", true, "US", 1], "y": 1, "y": 0}'),
        ("train_b.jsonl", 1, '{"X": ["a", true, "US", 1], "y": 1}'),
    ])
    records, rejects = parse_holdout(lines)
    got = {r.line_no: r for r in records.collect()}
    assert set(got) == {1, 2, 3, 8} and got[8].y is None
    assert (got[1].os, got[1].is_mobile, got[1].country, got[1].pageviews, got[1].y) == ("ios", True, "US", 11, 1.0)
    assert (got[2].is_mobile, got[2].country, got[2].pageviews, got[2].y) == (False, None, 2, 0.0)
    assert (got[3].os, got[3].is_mobile, got[3].pageviews, got[3].y) == (None, None, None, None)
    assert sorted(r.line_no for r in rejects.collect()) == [4, 5, 7, 9, 10, 11, 12]


def test_last_line_without_newline_is_read(spark):
    folder = tempfile.mkdtemp(prefix="holdout-")
    with open(os.path.join(folder, "test_x.jsonl"), "w") as fh:
        fh.write('{"X": ["a", true, "US", 1], "y": 1}\n{"X": ["b", false, "US", 0], "y": 0}')
    lines = read_jsonl_lines(spark, folder)
    records, _ = parse_holdout(lines)
    assert sorted((r.line_no, r.os) for r in records.collect()) == [(1, "a"), (2, "b")]


def test_rounded_metrics_and_label_checks(spark):
    scored = spark.createDataFrame([(1.0, 1.0), (0.9, 0.0), (0.0, 1.0), (1.0, 0.0), (None, 1.0)],
                                   "y double, y_pred double")
    row = evaluate_holdout(scored).first()
    assert row.n == 4
    assert (row.accuracy, row.precision, row.recall, row.f1) == (0.5, 0.5, 0.5, 0.5)
    bad = spark.createDataFrame([(2.0, 1.0)], "y double, y_pred double")
    with pytest.raises(NonBinaryLabelError):
        evaluate_holdout(bad)
    assert evaluate_holdout(bad, ["accuracy"]).first().accuracy == 0.0
    with pytest.raises(ValueError):
        evaluate_holdout(scored, ["auc"])
