"""Properties on generated inputs: partitioning never changes a result, and results equal a plain computation."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.functions.metrics import evaluate
from tidemark.operators import dedup
from tidemark.operators import evaluation as ev

T0 = dt.datetime(2024, 1, 15, tzinfo=dt.timezone.utc)
WINDOW = (T0, T0 + dt.timedelta(days=1))
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

truth_row = st.tuples(st.one_of(st.none(), st.integers(1, 6)),
                      st.one_of(st.none(), st.just(float("nan")), st.sampled_from([0.0, 1.0])),
                      st.integers(0, 30))


def _key(v):
    return ("nan",) if isinstance(v, float) and math.isnan(v) else (v,)


@SETTINGS
@given(rows=st.lists(truth_row, min_size=0, max_size=40), parts=st.integers(1, 5))
def test_truth_dedup_is_partition_free_and_exact(spark, rows, parts):
    data = [(c, y, T0 + dt.timedelta(hours=h), "x", "web", T0) for c, y, h in rows]
    df = spark.createDataFrame(data, "customer_id bigint, y_actual double, observed_at timestamp, ds string, "
                                     "source string, loaded_at timestamp")
    got = {r.entity_id: (_key(r.y_actual), r.dropped)
           for r in ev.dedup_ground_truth(df.repartition(parts), *WINDOW).collect()}
    want = {}
    inside = [(c, y, h) for c, y, h in rows if c is not None and h < 24]
    for c in {c for c, _, _ in inside}:
        mine = [(h, y) for cc, y, h in inside if cc == c]
        rank = [(h, 2 if y is None else 1 if math.isnan(y) else 0, -(y or 0) if y is not None and not math.isnan(y) else 0, y)
                for h, y in mine]
        best = min(rank, key=lambda r: r[:3])
        want[str(c)] = (_key(best[3]), len(mine) - 1)
    assert got == want


pair = st.tuples(st.sampled_from([0.0, 1.0]), st.sampled_from([0.0, 1.0]), st.sampled_from(["1", "2"]))


@SETTINGS
@given(rows=st.lists(pair, min_size=1, max_size=60), parts=st.integers(1, 6))
def test_metrics_are_partition_free(spark, rows, parts):
    df = spark.createDataFrame(rows, "y_actual double, y_pred double, v string")
    a = sorted(tuple(r) for r in evaluate(df, ["v"]).collect())
    b = sorted(tuple(r) for r in evaluate(df.repartition(parts), ["v"]).collect())
    assert a == b
    for r in evaluate(df, ["v"]).collect():
        for m in ("accuracy", "precision", "recall", "f1"):
            assert 0.0 <= r[m] <= 1.0


pred = st.tuples(st.one_of(st.none(), st.sampled_from(["1", "2", "3"])), st.sampled_from([0.0, 1.0]),
                 st.sampled_from(["1", "2"]), st.sampled_from(["m", "n"]))


@SETTINGS
@given(rows=st.lists(pred, min_size=0, max_size=40), parts=st.integers(1, 5))
def test_store_dedup_keeps_one_per_run_and_entity(spark, rows, parts):
    data = [(y, T0, 86400, e, "batch", v, m, "mid", T0.date()) for e, y, v, m in rows]
    df = spark.createDataFrame(data, "y_pred double, prediction_execution_date timestamp, prediction_window_sec bigint, "
                                     "entity_id string, prediction_type string, model_version_id string, "
                                     "model_name string, model_id string, execution_day date")
    got = {(r.model_name, r.entity_id): (r.y_pred, r.model_version_id, r.dropped)
           for r in dedup.dedup_predictions(df.repartition(parts)).collect()}
    want = {}
    for e, y, v, m in rows:
        if e is None:
            continue
        group = [(yy, vv) for ee, yy, vv, mm in rows if ee == e and mm == m]
        best = sorted(group, key=lambda t: (-t[0], t[1]))[0]
        want[(m, e)] = (best[0], best[1], len(group) - 1)
    assert got == want
