"""Physical plans: filters reach the scan, the store prunes partitions, scorers stay in the JVM."""

from __future__ import annotations

import tempfile

from tidemark.operators import evaluation as ev
from tidemark.operators import stores as st
from tidemark.plans import evaluation as pe
from tidemark.plans import scoring as ps
from tidemark.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_filter_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(ps.date_window_extract(spark, sf001))
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts," in plan


def test_projection_prunes_columns(spark, sf001):
    plan = _plan(ps.exclude_fields(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "user_agent" not in scan and "loaded_at" not in scan and "ReadSchema" in scan


def test_matured_predictions_prune_store_partitions(spark, sf001):
    store = st.PredictionStore.create(spark, tempfile.mkdtemp(prefix="plan-store-") + "/s",
                                      read_table(spark, sf001, "predictions"))
    df = ev.matured_predictions(store.read(), pe.MODEL, *pe.WINDOW, check=False)
    plan = _plan(df)
    assert "PartitionFilters: [" in plan and "execution_day" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_column_scorers_run_without_python(spark, sf001):
    for df in (ps.exclude_fields(spark, sf001), ps.sampled_shapley(spark, sf001), pe.daily_oos_metrics(spark, sf001)):
        df.collect()
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan
        assert "*(" in plan


def test_chunked_scoring_uses_arrow_batches(spark, sf001):
    assert "MapInPandas" in _plan(ps.chunked_score(spark, sf001)) or "MapInArrow" in _plan(ps.chunked_score(spark, sf001))


def test_skewed_keys_aggregate_partially(spark, sf001):
    """Keep-one-per-key steps plan a partial aggregate before the shuffle, not a window sort."""
    plan = _plan(pe.dedup_ground_truth(spark, sf001))
    assert "partial_min" in plan and "Window" not in plan
