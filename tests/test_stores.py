"""The partitioned prediction store: run replacement and keyed updates."""

from __future__ import annotations

import hashlib
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.helpers import store_rows, utc
from tidemark.operators import stores as st


def _digest(folder: str, skip: str) -> dict[str, str]:
    out = {}
    for root, _, files in os.walk(folder):
        if skip in root:
            continue
        for f in files:
            if f.endswith(".parquet"):
                with open(os.path.join(root, f), "rb") as fh:
                    out[os.path.relpath(os.path.join(root, f), folder)] = hashlib.md5(fh.read()).hexdigest()
    return out


@pytest.fixture()
def store(spark):
    rows = store_rows(spark, [("1", "m", utc(2024, 1, 15), 86400, 1), ("2", "m", utc(2024, 1, 15), 86400, 0),
                              ("2", "m", utc(2024, 1, 15), 86400, 0), ("1", "m", utc(2024, 1, 16), 86400, 1),
                              ("1", "x", utc(2024, 1, 15), 86400, 0)])
    return st.PredictionStore.create(spark, tempfile.mkdtemp(prefix="store-") + "/s", rows)


def test_rerun_replaces_only_its_partition(spark, store):
    before = _digest(store.path, "execution_day=2024-01-15")
    labels = spark.createDataFrame([("1", 0.0), ("3", 1.0), ("3", 0.0), (None, 1.0)], "entity_id string, y_pred double")
    for _ in range(2):
        part, dropped = st.write_run(store, labels, "2024-01-15T09:00:00", 86400, "m", "mid", "2")
        assert dropped == 1
        assert sorted((r.entity_id, r.y_pred) for r in part.collect()) == [("1", 0.0), ("3", 1.0)]
    after = _digest(store.path, "execution_day=2024-01-15")
    other = {k: v for k, v in after.items() if "model_name=x" in k or "2024-01-16" in k}
    assert other and all(before[k] == v for k, v in other.items())
    assert store.read().count() == 2 + 1 + 1


def test_backfill_is_keyed_idempotent_and_inserts_nothing(spark, store):
    pairs = spark.createDataFrame([("2", utc(2024, 1, 15), "m", 1.0), ("2", utc(2024, 1, 15), "m", 1.0),
                                   ("9", utc(2024, 1, 15), "m", 1.0)],
                                  "entity_id string, prediction_execution_date timestamp, model_name string, y_actual double")
    n = store.read().count()
    for _ in range(2):
        out = st.backfill_ground_truth(store, st.one_per_key(pairs))
        assert out.count() == n
        got = sorted((r.entity_id, r.model_name, r.execution_day.day, r.y_actual) for r in out.collect())
        assert got == [("1", "m", 15, None), ("1", "m", 16, None), ("1", "x", 15, None),
                       ("2", "m", 15, 1.0), ("2", "m", 15, 1.0)]


@pytest.mark.parametrize("second", [0.0, 1.0])
def test_repeated_update_keys_change_nothing(spark, store, second):
    pairs = spark.createDataFrame([("2", utc(2024, 1, 15), "m", 1.0), ("2", utc(2024, 1, 15), "m", second)],
                                  "entity_id string, prediction_execution_date timestamp, model_name string, y_actual double")
    before = _digest(store.path, "never")
    with pytest.raises(st.DuplicateKeyError):
        st.backfill_ground_truth(store, pairs)
    assert _digest(store.path, "never") == before


def test_attach_per_entity_and_run_wide(spark, store):
    expl = spark.createDataFrame([("1", '[{"feature":"a","value":1.0}]')], "entity_id string, explanation string")
    out = st.attach_to_run(store, "m", "2024-01-15", "explanation", by_entity=expl)
    got = {(r.entity_id, r.model_name, r.execution_day.day): r.explanation for r in out.collect()}
    assert got[("1", "m", 15)] and got[("2", "m", 15)] is None and got[("1", "m", 16)] is None
    out = st.attach_to_run(store, "m", "2024-01-15", "feature_skew", value=F.lit("[]"))
    assert {r.feature_skew for r in out.where(F.col("execution_day") == F.lit("2024-01-15"))
            .where(F.col("model_name") == "m").collect()} == {"[]"}
    assert out.where(F.col("model_name") == "x").first().feature_skew is None


def test_metric_values_are_cleaned():
    assert st.clean_metrics({"a": float("nan"), "b": "x", "c": 0.5, "d": float("inf")}) == {
        "a": -1.0, "b": -1.0, "c": 0.5, "d": -1.0}


def test_empty_run_leaves_an_empty_partition(spark, store):
    labels = spark.createDataFrame([], "entity_id string, y_pred double")
    part, dropped = st.write_run(store, labels, "2024-01-15", 86400, "m", "mid", "2")
    assert part.count() == 0 and dropped == 0
    assert store.read().count() == 2
