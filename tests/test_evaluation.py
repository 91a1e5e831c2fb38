"""Matching predictions with later truth, and the metrics over the pairs."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tests.helpers import store_rows, truth_rows, utc
from tidemark.functions.metrics import evaluate
from tidemark.operators import evaluation as ev
from tidemark.plans.evaluation import evaluate_oos

D15, D14 = utc(2024, 1, 15), utc(2024, 1, 14)
WINDOW = (utc(2024, 1, 15), utc(2024, 1, 16))


@pytest.fixture()
def case(spark):
    """Eleven stored predictions and their truth, listed in dedup order."""
    store = store_rows(spark, [
        ("1", "m", D15, 86400, 1), ("2", "m", D15, 86400, 1), ("3", "m", D15, 86400, 1),
        ("4", "m", D15, 86400, 1), ("5", "m", D15, 86400, 0), ("6", "m", D15, 86400, 0),
        ("7", "m", D15, 86400, 0), ("8", "m", D15, 86400, 0), ("9", "m", D15, 86401, 1),
        ("10", "m", D14, 86400, 1), ("11", "other", D15, 86400, 1)])
    t = [utc(2024, 1, 15, 1), utc(2024, 1, 15, 2)]
    truth = truth_rows(spark, [
        (1, 1.0, t[0]), (2, 1.0, t[0]), (2, 1.0, t[1]), (4, 0.0, t[0]), (5, 1.0, t[0]), (5, 0.0, t[1]),
        (6, None, t[0]), (7, 0.0, t[0]), (9, 1.0, t[0]), (10, 1.0, t[0]), (11, 1.0, t[0]), (99, 1.0, t[0])])
    return store, truth


def test_match_and_metrics(case):
    store, truth = case
    matured = ev.matured_predictions(store, "m", *WINDOW)
    one = ev.dedup_ground_truth(truth, *WINDOW)
    assert one.agg(F.sum("dropped")).first()[0] == 2
    pairs = ev.match_ground_truth(matured, one)
    assert pairs.count() == 8
    row = ev.evaluate_pairs(pairs).first()
    assert (row.tp, row.fp, row.fn, row.tn) == (2, 2, 1, 3)
    assert row.accuracy == pytest.approx(5 / 8)
    assert row.precision == pytest.approx(1 / 2)
    assert row.recall == pytest.approx(2 / 3)
    assert row.f1 == pytest.approx(4 / 7)


def test_truth_without_prediction_is_dropped(case):
    store, truth = case
    pairs = ev.match_ground_truth(ev.matured_predictions(store, "m", *WINDOW), ev.dedup_ground_truth(truth, *WINDOW))
    assert pairs.where(F.col("entity_id") == "99").count() == 0


def test_nothing_matured_is_an_error(case):
    store, _ = case
    with pytest.raises(ev.NothingMaturedError, match="validity interval"):
        ev.matured_predictions(store, "m", utc(2024, 1, 15), utc(2024, 1, 15, 12))


def test_interval_bounds_are_inclusive(spark):
    store = store_rows(spark, [("1", "m", D15, 86400, 1), ("2", "m", D15, 86401, 1)])
    got = {r.entity_id for r in ev.matured_predictions(store, "m", *WINDOW).collect()}
    assert got == {"1"}


def test_dedup_truth_order(spark):
    """Earliest wins; ties go to the largest value with null and NaN after every number."""
    t = utc(2024, 1, 15, 3)
    truth = truth_rows(spark, [(1, None, t), (1, float("nan"), t), (1, 0.0, t), (1, 1.0, t),
                               (2, None, t), (2, 0.0, utc(2024, 1, 15, 4)), (3, float("nan"), t), (3, None, t)])
    got = {r.entity_id: r for r in ev.dedup_ground_truth(truth, *WINDOW).collect()}
    assert got["1"].y_actual == 1.0 and got["1"].dropped == 3
    assert got["2"].y_actual is None
    assert math.isnan(got["3"].y_actual)


def test_missing_null_nan_truth_count_as_zero(spark):
    store = store_rows(spark, [("1", "m", D15, 86400, 0), ("2", "m", D15, 86400, 0), ("3", "m", D15, 86400, 0)])
    truth = truth_rows(spark, [(1, None, utc(2024, 1, 15, 1)), (2, float("nan"), utc(2024, 1, 15, 1))])
    pairs = ev.match_ground_truth(ev.matured_predictions(store, "m", *WINDOW), ev.dedup_ground_truth(truth, *WINDOW))
    assert sorted(r.y_actual for r in pairs.collect()) == [0.0, 0.0, 0.0]


def test_float_keys_refused(spark):
    df = spark.createDataFrame([(1.0, 1.0)], "customer_id double, y_actual double")
    with pytest.raises(TypeError):
        ev.normalize_entity_key(df.withColumn("observed_at", F.current_timestamp()))


def test_text_keys_with_fraction_match_nothing(spark):
    store = store_rows(spark, [("123.0", "m", D15, 86400, 1)])
    truth = truth_rows(spark, [(123, 1.0, utc(2024, 1, 15, 1))])
    pairs = ev.match_ground_truth(ev.matured_predictions(store, "m", *WINDOW), ev.dedup_ground_truth(truth, *WINDOW))
    assert pairs.first().y_actual == 0.0


def test_all_negative_metrics(spark):
    pairs = spark.createDataFrame([(0.0, 0.0)] * 3, "y_actual double, y_pred double")
    row = evaluate(pairs, []).first()
    assert (row.accuracy, row.precision, row.recall, row.f1) == (1.0, 0.0, 0.0, 0.0)


def test_unknown_metric_is_an_error(spark):
    pairs = spark.createDataFrame([(0.0, 0.0, "a", "1")], "y_actual double, y_pred double, model_id string, model_version_id string")
    with pytest.raises(ValueError, match="unknown metric"):
        evaluate_oos(pairs, metrics=("auc",))


def test_first_truth_within_interval(spark):
    """Per row: the earliest truth in [E, E + w); rows share truth only through their own intervals."""
    store = store_rows(spark, [("1", "m", D15, 86400, 1), ("1", "m", utc(2024, 1, 16), 86400, 1),
                               ("1", "m", utc(2024, 1, 20), 604800, 0), ("2", "m", D15, 3600, 1)])
    store = store.select("entity_id", "prediction_execution_date", "prediction_window_sec")
    truth = truth_rows(spark, [(1, 0.0, utc(2024, 1, 15, 5)), (1, 1.0, utc(2024, 1, 16)),
                               (1, 1.0, utc(2024, 1, 26, 23)), (2, 1.0, utc(2024, 1, 15, 1))])
    truth = truth.select(F.col("customer_id").cast("string").alias("entity_id"), "observed_at", "y_actual")
    got = {(r.prediction_execution_date.day, r.entity_id): r.truth_y
           for r in ev.first_truth_within(store, truth, bucket_sec=86400).collect()}
    assert got == {(15, "1"): 0.0, (16, "1"): 1.0, (20, "1"): 1.0, (15, "2"): None}


def test_first_truth_within_matches_brute_force(spark):
    """Random rows: the windowed lookup equals a direct search, whatever the bucket width."""
    import random
    rng = random.Random(3)
    preds, truths = [], []
    for i in range(300):
        e = str(rng.randint(1, 6))
        preds.append((e, utc(2024, 1, 1) + dt.timedelta(hours=rng.randint(0, 400)),
                      rng.choice([3600, 86400, 172800])))
    for i in range(400):
        truths.append((str(rng.randint(1, 6)), utc(2024, 1, 1) + dt.timedelta(
            minutes=rng.randint(0, 400 * 60)), float(rng.randint(0, 1))))
    p = spark.createDataFrame(preds, "entity_id string, prediction_execution_date timestamp, prediction_window_sec bigint")
    t = spark.createDataFrame(truths, "entity_id string, observed_at timestamp, y_actual double")
    want = {}
    for e, s, w in preds:
        hits = sorted((tt, -y) for te, tt, y in truths if te == e and s <= tt < s + dt.timedelta(seconds=w))
        want[(e, s, w)] = (-hits[0][1]) if hits else None
    for bucket in (3600, 86400):
        got = {(r.entity_id, r.prediction_execution_date.replace(tzinfo=None), r.prediction_window_sec): r.truth_y
               for r in ev.first_truth_within(p, t, bucket_sec=bucket).collect()}
        norm = {(e, s.replace(tzinfo=None), w): v for (e, s, w), v in want.items()}
        assert got == norm


def test_day_aligned_lookup_matches_window_lookup_and_brute_force(spark):
    """Midnight starts and whole-day windows: the aggregate plan equals the window plan and a direct search."""
    import random
    rng = random.Random(11)
    preds = [(str(rng.randint(1, 4)), utc(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 20)),
              rng.choice([86400, 172800, 604800])) for _ in range(250)]
    preds += [(None, utc(2024, 1, 3), 86400)] * 3
    truths = [(str(rng.randint(1, 4)), utc(2024, 1, 1) + dt.timedelta(minutes=rng.randint(0, 30 * 1440)),
               rng.choice([0.0, 1.0, None, float("nan")])) for _ in range(300)]
    truths += [("1", utc(2024, 1, 5), 0.0), ("1", utc(2024, 1, 5), 1.0)]
    p = spark.createDataFrame(preds, "entity_id string, prediction_execution_date timestamp, prediction_window_sec bigint")
    t = spark.createDataFrame(truths, "entity_id string, observed_at timestamp, y_actual double")

    def rank(y):
        return (2, 0) if y is None else (1, 0) if math.isnan(y) else (0, -y)

    def norm(v):
        return "nan" if isinstance(v, float) and math.isnan(v) else v

    want = []
    for e, s, w in preds:
        hits = sorted(((tt, rank(y), i) for i, (te, tt, y) in enumerate(truths)
                       if e is not None and te == e and s <= tt < s + dt.timedelta(seconds=w)))
        want.append((e, s.replace(tzinfo=None), w, norm(truths[hits[0][2]][2]) if hits else None))
    for by_day in (True, False):
        got = [(r.entity_id, r.prediction_execution_date.replace(tzinfo=None), r.prediction_window_sec, norm(r.truth_y))
               for r in ev.first_truth_within(p, t, by_day=by_day).collect()]
        key = lambda r: tuple(str(x) for x in r)
        assert sorted(got, key=key) == sorted(want, key=key)


def test_mixed_intervals_each_take_their_own_way(spark):
    """Whole-day and other intervals in one table give what a plain search gives."""
    import random
    rng = random.Random(5)
    start = utc(2025, 2, 1)
    rows = [(str(rng.randint(1, 4)), "m", start + dt.timedelta(days=rng.randint(0, 9), minutes=rng.choice([0, 0, 61])),
             rng.choice([86400, 604800, 5000]), rng.randint(0, 1)) for _ in range(60)]
    truths = [(rng.randint(1, 4), float(rng.randint(0, 1)), start + dt.timedelta(minutes=rng.randint(0, 20_000))) for _ in range(40)]
    truth = truth_rows(spark, truths).withColumn("entity_id", F.col("customer_id").cast("string"))
    found = ev.first_truth_within(store_rows(spark, rows), truth)
    want = []
    for entity, _, at, length, _ in rows:
        inside = [t for c, _, t in truths if str(c) == entity and at <= t < at + dt.timedelta(seconds=length)]
        want.append((entity, at, length, min(inside, default=None)))
    instant = lambda t: t and t.astimezone(dt.timezone.utc)
    got = [(r.entity_id, instant(r.prediction_execution_date), r.prediction_window_sec, instant(r.truth_at)) for r in found.collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_latest_row_before_any_instant(spark):
    start = utc(2025, 2, 1)
    hours = lambda h: start + dt.timedelta(hours=h)
    rows = spark.createDataFrame([(k, hours(h)) for k in "ab" for h in (0, 5, 30, 31, 200)], "k string, ts timestamp")
    points = [(k, hours(h)) for k in "abc" for h in (0, 24, 30, 31, 32, 48, 199, 240)]
    best = F.struct((-F.unix_micros("ts")).alias("order"), F.col("ts").alias("seen"))
    found = ev.latest_before(spark.createDataFrame(points, "k string, at timestamp"), rows, best, key="k", at="at").collect()
    instant = lambda t: t.astimezone(dt.timezone.utc)
    got = {(r.k, instant(r["at"])): r.found and instant(r.found.seen) for r in found}
    assert got == {(k, at): max((hours(h) for h in (0, 5, 30, 31, 200) if hours(h) < at and k != "c"), default=None) for k, at in points}
