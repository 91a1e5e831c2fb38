"""Late outcomes, profiles that add up, days scored anew, and changes that readers see whole."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.helpers import store_rows, truth_rows, utc
from tests.oracle import assert_same
from tidemark.functions.features import DEFAULT_SPEC
from tidemark.operators import labels as lb
from tidemark.operators import monitoring as mon
from tidemark.operators import stores as st
from tidemark.operators.profiles import ProfileStore
from tidemark.plans import history as ph
from tidemark.plans import monitoring as pm
from tidemark.sources.extract import in_window
from tidemark.sources.tables import read_table

CASES = {"late labels": (ph.late_label_refresh, ph.LATE_LABEL_REFRESH_SQL),
         "weekly skew": (ph.weekly_skew_history, ph.WEEKLY_SKEW_HISTORY_SQL),
         "scores": (ph.scoring_backfill, ph.SCORING_BACKFILL_SQL)}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_job_equals_sql(spark, request, name, tables):
    job, sql = CASES[name]
    folder = request.getfixturevalue(tables)
    assert_same(job(spark, folder), folder, sql)


def new_store(spark, rows) -> st.PredictionStore:
    return st.PredictionStore.create(spark, tempfile.mkdtemp(prefix="store-") + "/s", store_rows(spark, rows))


def test_a_change_is_seen_whole_or_not_at_all(spark):
    store = new_store(spark, [("1", "a=b%/c", utc(2024, 1, d), 86400, 0) for d in (1, 2, 3)])
    before = store.read()  # a reader that started before the change
    changed = store.read().where("execution_day < '2024-01-03'").withColumn("y_pred", F.lit(1.0))
    broken = changed.withColumn("y_pred", F.when(F.col("execution_day") == "2024-01-02", F.raise_error(F.lit("stop"))).cast("double"))
    with pytest.raises(Exception, match="stop"):
        store.replace_partitions(broken)
    assert store.read().agg(F.sum("y_pred")).first()[0] == 0
    store.replace_partitions(changed, clear=[("a=b%/c", "2024-01-03")])
    assert [r.y_pred for r in before.collect()] == [0, 0, 0]
    assert sorted((r.execution_day.day, r.y_pred, r.model_name) for r in store.read().collect()) == [(1, 1, "a=b%/c"), (2, 1, "a=b%/c")]
    with pytest.raises(FileExistsError):
        st.PredictionStore.create(spark, store.path, before)


def test_labels_follow_late_outcomes_run_by_run(spark):
    rows = [(e, "m", utc(2024, 1, d), 86400, 1) for e in ("1", "2") for d in (1, 2, 5)] + [("1", "m", utc(2024, 1, 1), 86400, 1)]
    # entity 1 has an outcome for day 1 that is loaded on day 4 only, and an earlier one loaded on day 8
    truth = truth_rows(spark, [(1, 1.0, utc(2024, 1, 1, 9)), (1, 0.0, utc(2024, 1, 1, 5)), (2, 1.0, utc(2024, 1, 2, 3))]).withColumn(
        "loaded_at", F.when(F.hour("observed_at") == 9, F.lit(utc(2024, 1, 4))).when(F.hour("observed_at") == 5, F.lit(utc(2024, 1, 8)))
        .otherwise(F.lit(utc(2024, 1, 3))))
    labels = lambda s: sorted((r.entity_id, r.execution_day.day, r.y_actual) for r in s.read().collect())
    steps, once = new_store(spark, rows), new_store(spark, rows)
    report = [{r.execution_day.day: (r.rows, r.new_labels, r.revised_labels, r.accuracy_before, r.accuracy_after) for r in
               lb.refresh_labels(steps, truth, utc(2024, 1, day)).collect()} for day in (3, 5, 5, 9)]
    assert report == [{1: (3, 3, 0, None, 0.0), 2: (2, 2, 0, None, 0.5)}, {1: (3, 0, 2, 0.0, 2 / 3)}, {},
                      {1: (3, 0, 2, 2 / 3, 0.0), 5: (2, 2, 0, None, 0.0)}]
    lb.refresh_labels(once, truth, utc(2024, 1, 9))
    assert labels(steps) == labels(once) == [("1", 1, 0.0), ("1", 1, 0.0), ("1", 2, 0.0), ("1", 5, 0.0), ("2", 1, 0.0), ("2", 2, 1.0), ("2", 5, 0.0)]


def test_profiles_do_not_depend_on_loads(spark, sf001):
    rows = read_table(spark, sf001, "feature_rows")
    bins = mon.fit_bins(rows.where(in_window("ts", *pm.TRAINING)), DEFAULT_SPEC)
    whole, parts = (ProfileStore(spark, tempfile.mkdtemp(prefix="profiles-") + "/p", DEFAULT_SPEC, bins) for _ in range(2))
    whole.add(rows, F.lit("all"))
    for load in (2, 0, 1, 0):  # in any order, one of them twice
        parts.add(rows.where(F.pmod(F.hash("customer_id", "ts"), F.lit(3)) == load), F.lit(load))
    a, b = (sorted(map(tuple, s.daily("2025-01-01", "2025-05-01").collect())) for s in (whole, parts))
    assert a == b and a
    same = whole.window_skew(pm.TRAINING, "2025-01-31", "2025-01-31", days=31).collect()
    assert len(same) == 4 and all(abs(r.distance) < 1e-12 for r in same)


def test_backfill_before_the_first_version_writes_nothing(spark, sf001):
    store = new_store(spark, [("1", "purchase_propensity", utc(2020, 1, 1), 86400, 1)])
    with pytest.raises(LookupError, match="no version yet"):
        ph.backfill_scores(store, read_table(spark, sf001, "feature_rows"), read_table(spark, sf001, "training_runs"),
                           "purchase_propensity", "1", "2019-12-31", "2020-01-02")
    assert [r.execution_day for r in store.read().collect()] == [dt.date(2020, 1, 1)]
