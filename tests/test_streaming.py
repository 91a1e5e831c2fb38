"""Streams equal the batch answer, across stops and restarts on one checkpoint."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.helpers import utc
from tests.oracle import assert_same
from tidemark.plans import streams
from tidemark.streaming import requests as rq


def _split(spark, source: str, folder: str, parts: int) -> None:
    """Copy the request table into ``parts`` ordered files, like files landing over time."""
    df = spark.read.parquet(source).withColumn("_pos", F.monotonically_increasing_id())
    n = df.count()
    for i in range(parts):
        lo, hi = n * i // parts, n * (i + 1) // parts
        chunk = df.orderBy("_pos").limit(hi).subtract(df.orderBy("_pos").limit(lo)).drop("_pos")
        chunk.coalesce(1).write.parquet(f"{folder}/stage{i}")
        (f,) = [p for p in os.listdir(f"{folder}/stage{i}") if p.endswith(".parquet")]
        shutil.copyfile(f"{folder}/stage{i}/{f}", f"{folder}/in/part{i:03d}.parquet")


def test_dedup_and_volume_survive_restart(spark, sf001):
    folder = tempfile.mkdtemp(prefix="stream-")
    os.makedirs(f"{folder}/in")
    source = os.path.join(sf001, "serving_requests.parquet")
    schema = spark.read.parquet(source).schema
    staging = tempfile.mkdtemp(prefix="stream-parts-")
    os.makedirs(f"{staging}/in")
    _split(spark, source, staging, 4)
    parts = sorted(os.listdir(f"{staging}/in"))

    def run(k: int) -> None:
        for p in parts[:k]:
            target = f"{folder}/in/{p}"
            if not os.path.exists(target):
                os.link(f"{staging}/in/{p}", target)
        stream = rq.request_stream(spark, f"{folder}/in", schema, max_files_per_trigger=1)
        rq.run_to_end(rq.write_files(rq.dedup_requests(stream), f"{folder}/dedup", f"{folder}/ck1"))
        stream = rq.request_stream(spark, f"{folder}/in", schema, max_files_per_trigger=1)
        rq.run_to_end(rq.write_changelog(rq.hourly_volume(stream), f"{folder}/vol", f"{folder}/ck2"))

    run(2)
    run(4)
    want = spark.read.parquet(source).distinct()
    got = spark.read.parquet(f"{folder}/dedup")
    assert got.count() == want.count() and got.exceptAll(want).count() == 0
    vol = rq.volume_report(rq.latest(spark, f"{folder}/vol", ["hour_start", "model_name", "entity"]))
    batch = (want.groupBy(F.window("ts", "1 hour").start.alias("hour_start"), "model_name")
             .agg(F.count(F.lit(1)).alias("requests")))
    assert vol.select("hour_start", "model_name", "requests").exceptAll(batch).count() == 0
    assert vol.agg(F.sum("requests")).first()[0] == want.count()


def test_histograms_survive_restart(spark, sf001):
    from tidemark.functions.features import DEFAULT_SPEC, CountBins
    from tidemark.operators import monitoring as mon

    source = os.path.join(sf001, "serving_requests.parquet")
    schema = spark.read.parquet(source).schema
    staging = tempfile.mkdtemp(prefix="hist-parts-")
    os.makedirs(f"{staging}/in")
    _split(spark, source, staging, 3)
    parts = sorted(os.listdir(f"{staging}/in"))
    folder = tempfile.mkdtemp(prefix="hist-")
    os.makedirs(f"{folder}/in")
    bins = {"pageviews": CountBins(0.0, 50.0)}
    for k in (1, 3):
        for p in parts[:k]:
            if not os.path.exists(f"{folder}/in/{p}"):
                shutil.copyfile(f"{staging}/in/{p}", f"{folder}/in/{p}")
        stream = rq.request_stream(spark, f"{folder}/in", schema, max_files_per_trigger=1)
        rq.run_to_end(rq.write_changelog(rq.daily_histograms(stream, DEFAULT_SPEC, bins), f"{folder}/log",
                                         f"{folder}/ck"))
    got = rq.latest(spark, f"{folder}/log", ["window_start", "model_name", "feature", "bin"])
    rows = spark.read.parquet(source).distinct()
    want = mon.histogram(rows, DEFAULT_SPEC, bins, by=[F.date_trunc("day", "ts").alias("window_start"), "model_name"])
    cols = ["window_start", "model_name", "feature", "bin", "n"]
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert want.select(*cols).exceptAll(got.select(*cols)).count() == 0


def _grow(spark, source: str, target: str, lo: str, hi: str, column: str) -> None:
    """Append the rows of a stretch of time to a table folder, in two files."""
    rows = spark.read.parquet(source).where((F.col(column) >= lo) & (F.col(column) < hi))
    rows.repartition(2).write.mode("append").parquet(target)


@pytest.mark.parametrize("ahead", ["serving_requests", "serving_responses"])
def test_served_log_does_not_depend_on_arrival(spark, sf001, ahead):
    """One stream runs up to two days ahead of the other; each call restarts on the same checkpoint."""
    folder, out = tempfile.mkdtemp(prefix="served-"), tempfile.mkdtemp(prefix="served-out-")
    times = {"serving_requests": "received_at", "serving_responses": "responded_at"}
    cuts = {name: ["2025-01-01", *(["2025-02-12", "2025-03-02"] if name == ahead else ["2025-02-10", "2025-03-01"]), "2026-01-01"]
            for name in times}
    for turn in range(3):
        for name, column in times.items():
            _grow(spark, f"{sf001}/{name}.parquet", f"{folder}/{name}.parquet", *cuts[name][turn:turn + 2], column)
        log = streams.stream_served_log(spark, folder, out)
    assert_same(log, sf001, streams.STREAM_SERVED_LOG_SQL)


def test_long_backlog_keeps_only_recent_requests_in_state(spark, sf001, monkeypatch):
    """Files that span all dates are worked off by time, so that old requests leave the state."""
    monkeypatch.setattr(streams, "FILES_PER_STEP", 1)
    monkeypatch.setattr(rq, "ROWS_PER_FILE", 400)
    kept, run = [], rq.run_to_end

    def watched(query):
        run(query)
        kept.extend(o["numRowsTotal"] for p in query.recentProgress for o in p["stateOperators"])

    monkeypatch.setattr(rq, "run_to_end", watched)
    assert_same(streams.stream_served_log(spark, sf001), sf001, streams.STREAM_SERVED_LOG_SQL)
    assert 0 < max(kept) < spark.read.parquet(f"{sf001}/serving_requests.parquet").count() / 2


def test_score_check_copies_only_the_columns_it_needs(spark, sf001):
    out = tempfile.mkdtemp(prefix="check-out-")
    assert_same(streams.served_score_check(spark, sf001, out), sf001, streams.SERVED_SCORE_CHECK_SQL)
    for log in ("served", "logged"):
        copied = spark.read.parquet(f"{out}/{log}/backlog/0/sorted")
        assert "user_agent" not in copied.columns


def test_answers_at_the_borders(spark):
    t = lambda minute: utc(2025, 1, 1, 0, minute % 60) + dt.timedelta(hours=minute // 60)
    asked = spark.createDataFrame([(k, t(59), t(59), "e", "m") for k in "abcd"],
                                  "request_id string, ts timestamp, received_at timestamp, entity_id string, model_name string")
    # made-up answers: an hour later, a bit too late, before the request, two at once
    rows = [("a", t(119), "1", 0.5), ("b", t(120), "1", 0.5), ("c", t(58), "1", 0.9), ("c", t(60), "2", float("nan")),
            ("d", t(60), "2", 0.1), ("d", t(60), "1", 0.1), ("d", t(60), "3", float("nan")), ("unknown", t(60), "1", 0.1)]
    answers = spark.createDataFrame(rows, "request_id string, responded_at timestamp, model_version_id string, score double")
    got = {r.request_id: r.model_version_id for r in rq.served_log(rq.served_answers(asked, answers)).collect()}
    assert got == {"a": "1", "b": None, "c": "2", "d": "1"}


@pytest.mark.parametrize("monitor", [streams.stream_skew_monitor, streams.stream_attribution_skew])
def test_anomalies_are_written_once_when_a_day_closes(spark, sf001, monitor):
    folder, out = tempfile.mkdtemp(prefix="monitor-"), tempfile.mkdtemp(prefix="monitor-out-")
    for name in ("feature_rows", "monitor_thresholds"):
        os.symlink(f"{sf001}/{name}.parquet", f"{folder}/{name}.parquet")
    cuts = ["2025-02-01", "2025-02-20", "2025-03-12", "2025-03-25"]
    for lo, hi in zip(cuts, cuts[1:]):
        _grow(spark, f"{sf001}/serving_requests.parquet", f"{folder}/serving_requests.parquet", lo, hi, "ts")
        days = monitor(spark, folder, out)
        closed = days.where(F.col("anomaly") & (F.col("window_start") <= F.lit(hi).cast("timestamp") - F.expr("interval 5 days")))
        written = spark.read.parquet(f"{out}/anomalies").select("window_start", "feature", "distance", "threshold", "anomaly")
        key = ["window_start", "feature"]
        assert sorted(map(tuple, written.select(*key).collect())) == sorted(map(tuple, closed.select(*key).collect()))
    whole = monitor(spark, folder)  # in one go
    rounded = lambda df: sorted((r.window_start, r.feature, round(r.distance, 9), r.threshold, r.anomaly) for r in df.collect())
    assert rounded(days) == rounded(whole) and written.count() > 0


def test_attribution_shares_of_a_day(spark, sf001):
    from tidemark.functions.scoring import STANDARD_SCORER
    from tidemark.operators import explain as ex
    requests = spark.read.parquet(f"{sf001}/serving_requests.parquet").distinct().where("to_date(ts) = '2025-03-05'")
    train = spark.read.parquet(f"{sf001}/feature_rows.parquet").where("ts >= '2025-01-01' and ts < '2025-02-01'")
    want = ex.attribution_skew(train, requests, STANDARD_SCORER, ex.baseline_row(train, STANDARD_SCORER))
    got = streams.stream_attribution_skew(spark, sf001).where("to_date(window_start) = '2025-03-05'")
    rounded = lambda df: {r.feature: round(r.distance, 9) for r in df.collect()}
    assert rounded(got) == rounded(want) and rounded(got)["os"] == 0
