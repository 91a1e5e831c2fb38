"""Queries without a SQL statement: sampled estimates within their error bound, history rows, reports."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from tidemark.operators import monitoring as mon
from tidemark.operators import stores as st
from tidemark.plans import monitoring as pm
from tidemark.plans import stores as pst


def test_sampled_skew_within_error_bound(spark, sf01):
    sampled = {r.feature: r for r in pm.sampled_skew_estimate(spark, sf01).collect()}
    base = pm._rows(spark, sf01, pm.TRAINING)
    full = {r.feature: r.distance for r in mon.skew(base, pm._requests(spark, sf01), pm.CATEGORICAL, {}).collect()}
    distinct = pm._requests(spark, sf01).count()
    for f, r in sampled.items():
        assert abs(r.distance - full[f]) <= 3 / math.sqrt(r.sampled_rows)
        assert abs(r.sampled_rows - distinct / 10) <= 0.2 * distinct / 10


def test_history_rows_need_a_baseline_and_take_the_latest(spark):
    results = spark.createDataFrame([("a", "1", 0.5, 0.5, 0.5, 0.5), ("a", "2", 0.1, 0.2, 0.3, 0.4)],
                                    "model_id string, model_version_id string, accuracy double, precision double, "
                                    "recall double, f1 double")
    t = dt.datetime(2025, 1, 1)
    train = spark.createDataFrame([("a", "1", "m", t, '{"accuracy": 0.1}'), ("a", "1", "m", t + dt.timedelta(days=1),
                                    '{"accuracy": 0.9}'), ("a", "2", "m", t, '{"accuracy": 0.7}')],
                                  "model_id string, model_version_id string, model_name string, timestamp timestamp, "
                                  "metrics string")
    rows = {r.model_version_id: r for r in pst.oos_history_rows(results, train, "m", t).collect()}
    assert json.loads(rows["1"].train_metrics) == {"accuracy": 0.9}
    assert json.loads(rows["2"].oos_metrics) == {"accuracy": 0.1, "precision": 0.2, "recall": 0.3, "f1": 0.4}
    with pytest.raises(LookupError):
        pst.oos_history_rows(results, train.where(F.col("model_version_id") == "1"), "m", t)


def test_anomaly_report_sorted_and_empty(spark):
    found = spark.createDataFrame([("skew", "os", 0.3, 0.2), ("drift", "os", 0.5, 0.2), ("drift", "country", 0.2, 0.1)],
                                  "kind string, feature string, distance double, threshold double")
    items = json.loads(pst.anomaly_report_text(found))
    assert [(i["kind"], i["feature"]) for i in items] == [("drift", "country"), ("drift", "os"), ("skew", "os")]
    assert pst.anomaly_report_text(found.limit(0)) == "[]"


def test_metrics_json_non_finite_to_minus_one(spark):
    df = spark.createDataFrame([('{"accuracy": NaN, "f1": 0.5, "recall": Infinity}',)], "m string")
    got = json.loads(df.select(st.finite_metrics_json(F.col("m"))).first()[0])
    assert got == {"accuracy": -1.0, "f1": 0.5, "recall": -1.0}
