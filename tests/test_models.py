"""Versions, the promotion gate and the default version."""

from __future__ import annotations

import datetime as dt

import pytest

from tidemark.operators import models as mdl

RUNS = "run_id string, model_name string, created_at timestamp, holdout_metrics string"


def test_gate_examples(spark):
    t = dt.datetime(2025, 1, 1)
    runs = spark.createDataFrame([(f"r{i}", "m", t + dt.timedelta(days=i), f'{{"accuracy": {v}}}')
                                  for i, v in enumerate(["0.8", "0.7999", "-1", "NaN"])], RUNS)
    got = {r.run_id: r.passed for r in mdl.promotion_gate(runs, "accuracy", 0.8).collect()}
    assert got == {"r0": True, "r1": False, "r2": False, "r3": False}


def test_missing_target_metric_fails(spark):
    runs = spark.createDataFrame([("r0", "m", dt.datetime(2025, 1, 1), '{"f1": 0.9}')], RUNS)
    with pytest.raises(mdl.MissingMetricError):
        mdl.promotion_gate(runs, "accuracy", 0.5)


def test_versions_and_default(spark):
    t = dt.datetime(2025, 1, 1)
    runs = spark.createDataFrame([
        ("b", "m", t, '{"accuracy": 0.5}'), ("a", "m", t, '{"accuracy": 0.9}'),
        ("c", "m", t + dt.timedelta(days=1), '{"accuracy": 0.1}'), ("z", "n", t, '{"accuracy": 0.1}')], RUNS)
    v = {r.run_id: (r.version, r.is_new_model) for r in mdl.model_versions(runs).collect()}
    assert v == {"a": (1, True), "b": (2, False), "c": (3, False), "z": (1, True)}
    got = {r.model_name: r.model_version_id for r in mdl.default_versions(runs, "accuracy", 0.7).collect()}
    assert got == {"m": "1", "n": "1"}
    runs2 = spark.createDataFrame([
        ("a", "m", t, '{"accuracy": 0.1}'), ("b", "m", t + dt.timedelta(days=1), '{"accuracy": 0.9}'),
        ("c", "m", t + dt.timedelta(days=2), '{"accuracy": 0.1}')], RUNS)
    assert mdl.default_version_of(runs2, "m", "accuracy", 0.7) == "2"
