"""One entity holding a third of all rows: results stay exact."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tests.helpers import store_rows, truth_rows, utc
from tidemark.operators import evaluation as ev


def _data(spark):
    rng = random.Random(5)
    preds, truths = [], []
    for i in range(900):
        e = "1" if i % 3 == 0 else str(rng.randint(2, 60))
        preds.append((e, "m", utc(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 20)),
                      rng.choice([86400, 604800]), float(rng.randint(0, 1))))
    for i in range(600):
        c = 1 if i % 3 == 0 else rng.randint(2, 60)
        truths.append((c, float(rng.randint(0, 1)), utc(2024, 1, 1) + dt.timedelta(minutes=rng.randint(0, 28 * 1440))))
    return preds, truths, store_rows(spark, preds), truth_rows(spark, truths)


def test_daily_metrics_with_a_hot_entity(spark):
    preds, truths, store, truth = _data(spark)
    got = {(r.execution_day, r.model_version_id): (r.n, r.tp, r.fp, r.fn, r.tn)
           for r in ev.daily_oos_metrics(store, truth, utc(2024, 2, 1)).collect()}
    want: dict = {}
    for e, _, s, w, p in preds:
        if s + dt.timedelta(seconds=w) > utc(2024, 2, 1):
            continue
        hits = sorted((t, -y) for c, y, t in truths if str(c) == e and s <= t < s + dt.timedelta(seconds=w))
        y = -hits[0][1] if hits else 0.0
        k = (s.date(), "1")
        n, tp, fp, fn, tn = want.get(k, (0, 0, 0, 0, 0))
        want[k] = (n + 1, tp + (y == 1 and p == 1), fp + (y != 1 and p == 1), fn + (y == 1 and p != 1),
                   tn + (y != 1 and p != 1))
    assert got == want


def test_match_with_a_hot_entity(spark):
    preds, truths, store, truth = _data(spark)
    lo, hi = utc(2024, 1, 1), utc(2024, 1, 30)
    pairs = ev.match_ground_truth(ev.matured_predictions(store, "m", lo, hi), ev.dedup_ground_truth(truth, lo, hi))
    first = {}
    for c, y, t in sorted(truths, key=lambda r: (r[2], -r[1])):
        if lo <= t < hi:
            first.setdefault(str(c), y)
    matured = [(e, p) for e, _, s, w, p in preds if lo <= s and s + dt.timedelta(seconds=w) <= hi]
    want = sorted((e, p, first.get(e, 0.0)) for e, p in matured)
    got = sorted((r.entity_id, r.y_pred, r.y_actual) for r in pairs.collect())
    assert got == want
    assert pairs.where(F.col("entity_id") == "1").count() == sum(1 for e, _ in matured if e == "1")
