"""Moving-window models against a plain computation on the rows of each window."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pytest

from tidemark.plans import pipelines as pp
from tests.helpers import utc


def test_windows_equal_models_trained_one_by_one(spark, sf001):
    text = lambda v: (v or "").strip().lower() or "null"
    flag = lambda v: "null" if v is None else str(v).lower()
    step = lambda p: "null" if p is None or p < 0 else str(math.floor(2 * math.log2(1 + p)))
    raw = spark.read.parquet(f"{sf001}/feature_rows.parquet").where("y in (0, 1)").distinct().collect()
    rows = [(r.ts.astimezone(dt.timezone.utc), r.loaded_at.astimezone(dt.timezone.utc), int(r.y),
             (text(r.os), text(r.country), flag(r.is_mobile), step(r.pageviews))) for r in raw]
    got = {r.cut: r for r in pp.rolling_backtest(spark, sf001).collect()}
    assert len(got) == 8
    for cut, row in got.items():
        at = utc(cut.year, cut.month, cut.day)
        train = [r for r in rows if at - dt.timedelta(days=28) <= r[0] < at and r[1] < at]
        test = [r for r in rows if at <= r[0] < at + dt.timedelta(days=7)]
        size = Counter(y for _, _, y, _ in train)
        seen = Counter((i, v, y) for _, _, y, values in train for i, v in enumerate(values))
        kinds = Counter(i for i, _ in {(i, v) for i, v, _ in seen})

        def predicted(values):
            odds = math.log((size[1] + 1) / (size[0] + 1))
            for i, v in enumerate(values):
                if seen[i, v, 0] + seen[i, v, 1]:
                    odds += math.log((seen[i, v, 1] + 1) / (size[1] + kinds[i])) - math.log((seen[i, v, 0] + 1) / (size[0] + kinds[i]))
            return int(odds > 0)

        right = sum(predicted(values) == y for _, _, y, values in test)
        common = int(size[1] > size[0])
        assert (row.train_rows, row.test_rows, row.positives) == (len(train), len(test), sum(r[2] for r in test))
        assert row.accuracy == pytest.approx(right / len(test)) and row.baseline == pytest.approx(sum(r[2] == common for r in test) / len(test))


def test_model_is_no_worse_than_one_label(spark, sf01):
    for row in pp.rolling_backtest(spark, sf01).collect():
        assert row.train_rows < 1000 or row.test_rows < 1000 or row.accuracy >= row.baseline - 0.02
