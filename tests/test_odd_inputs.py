"""Inputs that the sample tables lack: odd numbers, null thresholds, tables of many part files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.oracle import assert_same
from tidemark.functions.keys import key_problem
from tidemark.operators import models, monitoring, scores
from tidemark.operators.stores import finite_metrics_json
from tidemark.plans import pipelines, streams
from tidemark.plans import scores as plans
from tidemark.plans.stores import store_copy
from tidemark.session import run_dir
from tidemark.sources import staging
from tidemark.sources.holdout import parse_holdout


def test_null_threshold_counts_as_absent(spark):
    distances = spark.createDataFrame([("skew", "a", 0.5), ("skew", "b", 0.5)], "kind string, feature string, distance double")
    limits = spark.createDataFrame([("skew", "a", None), ("skew", None, 0.3), ("skew", "b", 0.6)], "kind string, feature string, threshold double")
    assert [(r.feature, r.threshold) for r in monitoring.anomalies(distances, limits).collect()] == [("a", 0.3)]


def test_counts_in_holdout_lines(spark):
    values = {'7': 7, '"12"': 12, '"nan"': None, '1e30': None, 'true': None, '9007199254740993': 9007199254740993, '3.0': 3, 'null': None}
    lines = spark.createDataFrame([("test_a", i, f'{{"X": ["ios", true, "US", {v}], "y": 1}}') for i, v in enumerate(values)],
                                  "file_name string, line_no long, line string")
    got = parse_holdout(lines)[0].orderBy("line_no").collect()
    assert [r.pageviews for r in got] == list(values.values())


def test_text_among_metrics_leaves_the_others(spark):
    runs = spark.createDataFrame([('{"accuracy":0.8,"f1":"n/a"}',), ('{"accuracy":"bad"}',), ('{"f1":1}',)], "m string")
    row = runs.select(models.metric_value(F.col("m"), "accuracy").alias("v"), finite_metrics_json(F.col("m")).alias("j")).collect()
    assert [r.v for r in row] == [0.8, -1.0, None]
    assert row[0].j == '{"accuracy":0.8,"f1":-1.0}'


def test_any_white_space_around_a_key_is_trimmed(spark):
    rows = spark.createDataFrame([("\t42\n",), (" \t",), ("4 2",)], "k string")
    assert [r[0] for r in rows.select(key_problem(F.col("k"))).collect()] == [None, "empty", "format"]


def test_staging_takes_numbers_that_fit(spark):
    rows = spark.createDataFrame([("1",), ("2.50",), (None,)], "v string")
    loaded = staging.typed_staging_load(spark, rows, T.StructType([T.StructField("v", T.DoubleType())]), run_dir(spark, "staging-test"))
    assert {r.v for r in loaded.collect()} == {1.0, 2.5, None}
    with pytest.raises(staging.StagingLoadError):
        staging.typed_staging_load(spark, rows, T.StructType([T.StructField("v", T.IntegerType())]), run_dir(spark, "staging-test"))


def test_csv_export_keeps_line_breaks(spark):
    rows = spark.createDataFrame([(1, 'a "b"\nc'), (2, "d")], "n int, t string")
    table = staging.export_table(spark, rows, run_dir(spark, "export-test"), "exported_line_breaks", "csv")
    assert sorted(map(tuple, table.collect())) == [(1, 'a "b"\nc'), (2, "d")]


def test_streams_read_a_table_of_part_files(spark, sf001):
    folder = run_dir(spark, "parts")
    requests = spark.read.parquet(os.path.join(sf001, "serving_requests.parquet"))
    requests.repartition(5).write.parquet(f"{folder}/serving_requests.parquet")
    out = run_dir(spark, "parts-out")
    for _ in range(2):  # the second run continues after the first and adds nothing
        got = streams.stream_dedup_requests(spark, folder, out)
        assert got.count() == requests.select("request_id").distinct().count()


def test_streams_read_only_new_files_and_lose_no_old_rows(spark, sf001, monkeypatch):
    """Files that span all dates, worked off in several steps, then one more file."""
    monkeypatch.setattr(streams, "FILES_PER_STEP", 3)
    monkeypatch.setattr(streams.rq, "ROWS_PER_FILE", 200)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    folder, out = run_dir(spark, "parts"), run_dir(spark, "parts-out")
    requests = spark.read.parquet(os.path.join(sf001, "serving_requests.parquet"))
    last = F.col("ts") >= "2025-03-30"
    try:
        requests.where(~last).repartition(150).write.parquet(f"{folder}/serving_requests.parquet")
        streams.stream_dedup_requests(spark, folder, out)
        requests.where(last).coalesce(1).write.mode("append").parquet(f"{folder}/serving_requests.parquet")
        assert_same(streams.stream_dedup_requests(spark, folder, out), sf001, streams.STREAM_DEDUP_REQUESTS_SQL)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    sorted_rows = [spark.read.parquet(f"{out}/backlog/0/sorted/batch={n:09d}").count() for n in range(2)]
    assert sorted_rows == [requests.where(~last).count(), requests.where(last).count()]


def test_batch_run_reports_repeated_entities(spark, sf001):
    run = pipelines.run_batch_prediction(spark, sf001, store_copy(spark, sf001))
    keyed = spark.read.parquet(os.path.join(sf001, "feature_rows.parquet")).where(
        "ts >= '2025-02-28' and ts < '2025-03-01' and trim(customer_id) <> ''").select(F.trim("customer_id"))
    assert run.dropped == keyed.count() - keyed.distinct().count()


def test_score_quality_equals_all_pairs(spark, sf001):
    assert_same(plans.score_quality(spark, sf001), sf001, plans.SCORE_QUALITY_SQL)


def test_cutoff_is_the_best_candidate(spark):
    day = "timestamp'2025-02-01'"
    rows = [(0.05, 0), (0.2, 0), (0.2, 1), (0.4, 1), (0.6, 1), (0.9, 0)]
    tuning = spark.createDataFrame(rows, "score double, y int").selectExpr(
        "'m' model_name", "'1' model_version_id", f"{day} prediction_execution_date", "86400L prediction_window_sec", "score", "y")
    judged = tuning.unionByName(tuning.withColumn("prediction_execution_date", F.expr("timestamp'2025-03-05'")))
    f1 = lambda c: 2 * sum(y for s, y in rows if s > c) / (sum(s > c for s, _ in rows) + 3)
    best = max(f1(c) for c in [0.1, *(s for s, _ in rows)])
    row = scores.recalibrated_cutoff(judged, "2025-03-01").first()
    assert (row.cutoff, row.tuning_f1) == (min(c for c in [0.1, *(s for s, _ in rows)] if f1(c) == best), pytest.approx(best))
    assert (row.test_rows, row.f1_fixed, row.f1_tuned) == (6, pytest.approx(f1(0.1)), pytest.approx(best))


def test_swapping_versions_negates_the_difference(spark, sf001):
    there = {r.metric: r for r in plans.version_comparison(spark, sf001).collect()}
    back = {r.metric: r for r in plans.version_comparison(spark, sf001, old="3", new="2").collect()}
    assert len(there) == 4 and all(there[m].delta == -back[m].delta and there[m].old_rows == back[m].new_rows for m in there)


def test_user_sql_keeps_its_text(spark, sf001):
    row = plans.sql_window_extract(spark, sf001, "SELECT 'it''s {min_date} to {max_date}' AS t, ':x' AS u", fmt=None).first()
    assert tuple(row) == ("it's 2025-02-22 to 2025-03-01", ":x")
    assert {r.period for r in plans.sql_window_extract(spark, sf001).collect()} == {"20250222-20250301"}
