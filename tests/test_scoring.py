"""Scores, labels, stamps, chunked scoring and key checks."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.functions.keys import key_problem, trimmed_key
from tidemark.functions.scoring import STANDARD_SCORER, score_frame, threshold_label
from tidemark.operators import scoring as sc

ROWS_DDL = "customer_id string, ts timestamp, os string, is_mobile boolean, country string, pageviews bigint"


def _rows(spark, rows):
    return spark.createDataFrame(rows, ROWS_DDL)


def test_cutoff_examples(spark):
    df = spark.createDataFrame([(0.0,), (0.1,), (0.1001,), (float("nan"),), (None,)], "score double")
    got = [r.y for r in df.select(threshold_label(F.col("score")).alias("y")).collect()]
    assert got == [0.0, 0.0, 1.0, 0.0, 0.0]


def test_raising_cutoff_never_adds_positives(spark):
    df = spark.range(200).select((F.col("id") / 200.0).alias("score"))
    lo = df.select(threshold_label(F.col("score"), 0.2).alias("a"), threshold_label(F.col("score"), 0.6).alias("b"))
    assert lo.where((F.col("a") == 0) & (F.col("b") == 1)).count() == 0


def test_standard_score_formula(spark):
    t = dt.datetime(2025, 2, 1)
    df = _rows(spark, [("1", t, "ios", True, "US", 3), ("2", t, None, None, None, None), ("3", t, "a", False, "x", -1)])
    got = [r.score for r in score_frame(df, STANDARD_SCORER).collect()]
    z = [-2.3 + 0.55 * np.log(4) + 0.8, -2.3, -2.3]
    assert got == pytest.approx([1 / (1 + np.exp(-v)) for v in z])


def test_excluded_fields_never_change_the_score(spark):
    t = dt.datetime(2025, 2, 1)
    a = _rows(spark, [("1", t, "ios", True, "US", 3)])
    b = _rows(spark, [("999", t + dt.timedelta(days=3), "ios", True, "US", 3)])
    ex = ("customer_id", "ts")
    sa = sc.exclude_fields(a, STANDARD_SCORER, ex).first().score
    sb = sc.exclude_fields(b, STANDARD_SCORER, ex).first().score
    assert sa == sb
    with pytest.raises(ValueError, match="excluded"):
        score_frame(a, STANDARD_SCORER, exclude=("pageviews",))


def test_select_features_order_and_missing(spark):
    df = _rows(spark, [("1", dt.datetime(2025, 2, 1), "ios", True, "US", 3)])
    assert sc.select_features(df, ["country", "os", "pageviews", "is_mobile"]).columns == [
        "customer_id", "country", "os", "pageviews", "is_mobile"]
    with pytest.raises(ValueError):
        sc.select_features(df, ["browser"])


def test_stamps_use_midnight_of_the_execution_day(spark):
    labels = spark.createDataFrame([("1", 1.0)], "entity_id string, y_pred double")
    row = sc.stamp_predictions(labels, "2025-03-03T14:25:00", 604800, "m", "mid", "2").first()
    assert row.prediction_execution_date == dt.datetime(2025, 3, 3)
    assert row.execution_day == dt.date(2025, 3, 3)
    assert (row.prediction_window_sec, row.model_version_id, row.prediction_type) == (604800, "2", "batch")


def test_chunked_scoring_chunks_and_equality(spark):
    t = dt.datetime(2025, 2, 1)
    rows = [(str(i), t, "ios", i % 2 == 0, "US", i % 7) for i in range(1234)]
    df = sc.with_entity(_rows(spark, rows)).repartition(3)
    inner = sc.logit_predict(STANDARD_SCORER)

    def predict(frame):
        assert len(frame) <= 500
        return inner(frame)

    got = {r.entity_id: r.score for r in sc.chunked_predict(df, predict, STANDARD_SCORER.all_features).collect()}
    small = {r.entity_id: r.score for r in sc.chunked_predict(df, inner, STANDARD_SCORER.all_features,
                                                                chunk_rows=7).collect()}
    want = {r.entity_id: r.score for r in score_frame(df, STANDARD_SCORER).collect()}
    assert got.keys() == want.keys() == small.keys()
    assert all(abs(got[k] - want[k]) < 1e-12 and abs(small[k] - want[k]) < 1e-12 for k in want)


def test_bad_predict_length_is_an_error(spark):
    df = sc.with_entity(_rows(spark, [("1", dt.datetime(2025, 2, 1), "ios", True, "US", 1)]))
    with pytest.raises(Exception, match="scores for"):
        sc.chunked_predict(df, lambda f: [0.5, 0.5], STANDARD_SCORER.all_features).collect()


def test_key_checks(spark):
    df = spark.createDataFrame([(None,), ("  ",), ("123.0",), (" 42 ",), ("7",)], "k string")
    got = [r.p for r in df.select(key_problem(F.col("k")).alias("p")).collect()]
    assert got == ["null", "empty", "format", None, None]
    assert [r.t for r in df.select(trimmed_key(F.col("k")).alias("t")).collect()] == [None, None, "123.0", "42", "7"]


def test_latest_row_per_entity(spark):
    t = dt.datetime(2025, 2, 28)
    df = spark.createDataFrame([("a", t, 0.2), ("a", t + dt.timedelta(hours=1), 0.1), ("b", t, 0.3), ("b", t, 0.9)],
                               "entity_id string, ts timestamp, score double")
    got = {r.entity_id: r.score for r in sc.latest_per_entity(df).collect()}
    assert got == {"a": 0.1, "b": 0.9}
