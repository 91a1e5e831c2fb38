"""Streaming jobs over the serving-request table, run to the end of the available files.

Each job reads ``serving_requests`` from the tables folder as a file stream,
keeps its progress in a checkpoint under the session's shared folder and
returns its final result read back from the sink.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.features import DEFAULT_SPEC
from tidemark.functions.scoring import STANDARD_SCORER
from tidemark.operators import explain as ex
from tidemark.operators import models as mdl
from tidemark.operators import monitoring as mon
from tidemark.operators.scores import score_differences
from tidemark.plans.monitoring import REQUEST_ROWS_BINNED, _BINNED
from tidemark.session import ensure_utc, run_dir
from tidemark.sources import extract as xt
from tidemark.sources.tables import read_table, table_path
from tidemark.streaming import requests as rq

TRAINING = ("2025-01-01", "2025-02-01")

#: What a log says about each request.
IDENTITY = ("request_id", "ts", "entity_id", "model_name")

#: Full files that one step of a long backlog takes.
FILES_PER_STEP = 5


def _streams(spark: SparkSession, tables_dir: str, out: str, columns: Sequence[str] = ("*",)) -> Iterator[DataFrame]:
    ensure_utc(spark)
    return (requests for requests, in rq.table_streams(
        spark, [table_path(tables_dir, "serving_requests")], f"{out}/backlog", FILES_PER_STEP, columns=[columns]))


def _baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feature_rows").where(xt.in_window("ts", *TRAINING))


def stream_dedup_requests(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Every distinct request once, written as files by a checkpointed stream."""
    out = folder or run_dir(spark, "streams/dedup")
    for requests in _streams(spark, tables_dir, out):
        rq.run_to_end(rq.write_files(rq.dedup_requests(requests), f"{out}/data", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/data")


STREAM_DEDUP_REQUESTS_SQL = "SELECT DISTINCT * FROM serving_requests"


def stream_score_log(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The scoring log: each distinct request scored by its model's default version."""
    out = folder or run_dir(spark, "streams/score_log")
    versions = mdl.default_versions(read_table(spark, tables_dir, "training_runs"))
    for requests in _streams(spark, tables_dir, out, [*IDENTITY, *STANDARD_SCORER.all_features]):
        logged = rq.score_log(requests, STANDARD_SCORER, versions)
        rq.run_to_end(rq.write_files(logged, f"{out}/data", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/data")


def stream_request_volume(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Requests, distinct entities and anonymous requests per hour and model."""
    out = folder or run_dir(spark, "streams/volume")
    for requests in _streams(spark, tables_dir, out):
        rq.run_to_end(rq.write_changelog(rq.hourly_volume(requests), f"{out}/changelog", f"{out}/checkpoint"))
    current = rq.latest(spark, f"{out}/changelog", ["hour_start", "model_name", "entity"])
    return rq.volume_report(current)


STREAM_REQUEST_VOLUME_SQL = """
WITH r AS (SELECT DISTINCT * FROM serving_requests)
SELECT time_bucket(INTERVAL 1 HOUR, ts) AS hour_start, model_name, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(DISTINCT nullif(entity_id, '')) AS BIGINT) AS entities,
       CAST(count(*) FILTER (WHERE nullif(entity_id, '') IS NULL) AS BIGINT) AS anonymous
FROM r GROUP BY ALL
"""


def stream_request_histograms(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Daily histograms of every feature per model, maintained by the stream."""
    out = folder or run_dir(spark, "streams/histograms")
    bins = mon.fit_bins(_baseline(spark, tables_dir), DEFAULT_SPEC)
    for requests in _streams(spark, tables_dir, out):
        hist = rq.daily_histograms(requests, DEFAULT_SPEC, bins)
        rq.run_to_end(rq.write_changelog(hist, f"{out}/changelog", f"{out}/checkpoint"))
    current = rq.latest(spark, f"{out}/changelog", ["window_start", "model_name", "feature", "bin"])
    return current.select(F.to_date("window_start").alias("day"), "model_name", "feature", "bin", "n")


def stream_skew_monitor(spark: SparkSession, tables_dir: str, folder: str | None = None,
                        sample_rate: float = 1.0, seed: int = 7) -> DataFrame:
    """Per UTC day of requests and feature: distance from training data, threshold and anomaly flag.

    Each micro-batch updates the day histograms, then the distances of the days it touched.
    A day's anomalies are written to ``anomalies`` under ``folder`` once, when the day closes.
    """
    out = folder or run_dir(spark, "streams/skew")
    train = _baseline(spark, tables_dir)
    bins = mon.fit_bins(train, DEFAULT_SPEC)
    base_path = f"{out}/baseline"
    mon.histogram(train, DEFAULT_SPEC, bins).write.mode("overwrite").parquet(base_path)
    thresholds = read_table(spark, tables_dir, "monitor_thresholds")

    def compare(days: DataFrame) -> DataFrame:
        return rq.skew_from_histograms(days, days.sparkSession.read.parquet(base_path), DEFAULT_SPEC, thresholds)

    for requests in _streams(spark, tables_dir, out):
        hist = rq.daily_histograms(requests, DEFAULT_SPEC, bins, by=(), sample=(seed, sample_rate))
        rq.run_to_end(rq.watch_windows(hist, out, ["feature", "bin"], compare))
    return _distances(spark, out)


def _distances(spark: SparkSession, out: str) -> DataFrame:
    return rq.latest(spark, f"{out}/distances", ["window_start", "feature"]).select(
        "window_start", "feature", "distance", "threshold", "anomaly")


def stream_attribution_skew(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Per UTC day of requests and feature: how far its share of the model's attribution moved from training.

    Works like ``stream_skew_monitor``, on sums of absolute attributions instead of histograms.
    """
    out = folder or run_dir(spark, "streams/attribution")
    train, features = _baseline(spark, tables_dir), STANDARD_SCORER.all_features
    baseline = ex.baseline_row(train, STANDARD_SCORER)
    base_path = f"{out}/baseline"
    ex.attribution_shares(train, ex.exact_shapley(train, STANDARD_SCORER, baseline), features).write.mode("overwrite").parquet(base_path)
    thresholds = read_table(spark, tables_dir, "monitor_thresholds")

    def compare(days: DataFrame) -> DataFrame:
        return rq.attribution_skew_of_days(days, days.sparkSession.read.parquet(base_path), features, thresholds)

    for requests in _streams(spark, tables_dir, out):
        rq.run_to_end(rq.watch_windows(rq.daily_attributions(requests, STANDARD_SCORER, baseline), out, [], compare))
    return _distances(spark, out)


def stream_served_log(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Every request with the answer it got within an hour, from the streams of requests and answers."""
    ensure_utc(spark)
    out = folder or run_dir(spark, "streams/served")
    for requests, responses in rq.table_streams(
            spark, [table_path(tables_dir, name) for name in ("serving_requests", "serving_responses")],
            f"{out}/backlog", FILES_PER_STEP, ["received_at", "responded_at"],
            [[*IDENTITY, "received_at"], ["*"]]):
        log = rq.served_log(rq.served_answers(requests, responses))
        rq.run_to_end(rq.write_changelog(log, f"{out}/changelog", f"{out}/checkpoint"))
    return rq.newest_answers(spark, f"{out}/changelog")


STREAM_SERVED_LOG_SQL = """
SELECT r.request_id, r.ts, r.entity_id, r.model_name, a.responded_at, a.model_version_id, a.score
FROM (SELECT DISTINCT * FROM serving_requests) r LEFT JOIN LATERAL (
    SELECT * FROM serving_responses s
    WHERE s.request_id = r.request_id AND s.responded_at BETWEEN r.received_at AND r.received_at + INTERVAL 1 HOUR
    ORDER BY s.responded_at, CASE WHEN isnan(s.score) THEN 0 ELSE s.score END DESC, s.model_version_id LIMIT 1) a ON true
"""


def served_score_check(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Per day, model and serving version: how far the scores served are from those in the scoring log."""
    out = folder or run_dir(spark, "streams/score_check")
    served = stream_served_log(spark, tables_dir, f"{out}/served")
    return score_differences(served, stream_score_log(spark, tables_dir, f"{out}/logged"))


SERVED_SCORE_CHECK_SQL = """
WITH l AS (SELECT DISTINCT request_id,
                  1 / (1 + exp(-(-2.3 + 0.55 * ln(1 + CASE WHEN pageviews IS NULL OR pageviews < 0 THEN 0 ELSE pageviews END)
                                 + 0.8 * CASE WHEN is_mobile THEN 1 ELSE 0 END))) AS logged FROM serving_requests),
d AS (SELECT s.*, l.logged, CASE WHEN isnan(s.score) THEN 0 ELSE s.score END AS served
      FROM (""" + STREAM_SERVED_LOG_SQL + """) s JOIN l USING (request_id))
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, model_name, model_version_id AS served_version, count(*) AS requests,
       avg(abs(served - logged)) AS mean_diff, max(abs(served - logged)) AS max_diff,
       CASE WHEN max(model_version_id) IS NOT NULL THEN count(*) FILTER (WHERE (served > 0.1) <> (logged > 0.1)) END AS label_changes
FROM d GROUP BY ALL
"""


STREAM_SCORE_LOG_SQL = """
WITH r AS (SELECT DISTINCT * FROM serving_requests),
gate AS (
    SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY created_at, run_id) AS version,
           CAST(json_extract(holdout_metrics, '$.accuracy') AS DOUBLE) AS value
    FROM training_runs),
v AS (SELECT model_name, CAST(coalesce(max(version) FILTER (WHERE value >= 0.7 AND value <> -1), 1) AS VARCHAR)
             AS model_version_id FROM gate GROUP BY model_name),
s AS (SELECT request_id, ts, entity_id, model_name,
             1 / (1 + exp(-(-2.3 + 0.55 * ln(1 + CASE WHEN pageviews IS NULL OR pageviews < 0 THEN 0 ELSE pageviews END)
                            + 0.8 * CASE WHEN is_mobile THEN 1 ELSE 0 END))) AS score FROM r)
SELECT s.request_id, s.ts, s.entity_id, s.model_name, s.score,
       CASE WHEN s.score > 0.1 THEN 1.0 ELSE 0.0 END AS y_pred, v.model_version_id
FROM s LEFT JOIN v USING (model_name)
"""


STREAM_REQUEST_HISTOGRAMS_SQL = REQUEST_ROWS_BINNED + """
SELECT day, model_name, feature, bin, CAST(count(*) AS BIGINT) AS n FROM binned GROUP BY ALL
"""


STREAM_SKEW_MONITOR_SQL = _BINNED.replace("{rows_cte}", """rows AS (
        SELECT CAST(NULL AS TIMESTAMPTZ) AS window_start, os, country, is_mobile, pageviews FROM base
        UNION ALL SELECT time_bucket(INTERVAL 1 DAY, ts), os, country, is_mobile, pageviews
        FROM (SELECT DISTINCT * FROM serving_requests))""").replace("{group}", "window_start,") + """,
    counts AS (SELECT window_start, feature, bin, count(*) AS n FROM binned GROUP BY ALL),
    shares AS (SELECT window_start, feature, bin, n / sum(n) OVER (PARTITION BY window_start, feature) AS s
               FROM counts),
    days AS (SELECT DISTINCT window_start FROM shares WHERE window_start IS NOT NULL),
    keys AS (SELECT DISTINCT d.window_start, k.feature, k.bin FROM days d, shares k
             WHERE k.window_start = d.window_start OR k.window_start IS NULL),
    u AS (SELECT k.window_start, k.feature, coalesce(b.s, 0) AS p, coalesce(q.s, 0) AS q FROM keys k
          LEFT JOIN shares b ON b.window_start IS NULL AND b.feature = k.feature AND b.bin = k.bin
          LEFT JOIN shares q ON q.window_start = k.window_start AND q.feature = k.feature AND q.bin = k.bin),
    d AS (SELECT window_start, feature,
                 CASE WHEN feature = 'pageviews' THEN
                      sum(0.5 * CASE WHEN p > 0 THEN p * log2(p / ((p + q) / 2)) ELSE 0 END
                        + 0.5 * CASE WHEN q > 0 THEN q * log2(q / ((p + q) / 2)) ELSE 0 END)
                 ELSE max(abs(p - q)) END AS distance
          FROM u GROUP BY window_start, feature),
    own AS (SELECT feature, max(threshold) AS t FROM monitor_thresholds WHERE kind = 'skew' AND feature IS NOT NULL
            GROUP BY feature),
    dflt AS (SELECT max(threshold) AS t FROM monitor_thresholds WHERE kind = 'skew' AND feature IS NULL)
SELECT d.window_start, d.feature, d.distance, coalesce(own.t, CASE WHEN dflt.t > 0 THEN dflt.t END) AS threshold,
       coalesce(d.distance > coalesce(own.t, CASE WHEN dflt.t > 0 THEN dflt.t END), false) AS anomaly
FROM d LEFT JOIN own USING (feature), dflt
"""
