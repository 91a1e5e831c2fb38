"""Jobs that bring the past up to date: late outcomes, weekly skew, and days scored anew."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.features import DEFAULT_SPEC
from tidemark.functions.scoring import DEFAULT_CUTOFF, STANDARD_SCORER, LogitScorer, threshold_label
from tidemark.operators import labels as lb
from tidemark.operators import models as mdl
from tidemark.operators import monitoring as mon
from tidemark.operators import scoring as sc
from tidemark.operators import stores as st
from tidemark.operators.profiles import ProfileStore
from tidemark.plans import monitoring as pm
from tidemark.plans.pipelines import BATCH_COLUMNS
from tidemark.plans.stores import store_copy
from tidemark.session import ensure_utc, run_dir
from tidemark.sources.extract import DateLike, in_window, utc_midnight
from tidemark.sources.tables import read_table

log = logging.getLogger(__name__)


def late_label_refresh(spark: SparkSession, tables_dir: str, since: DateLike = "2025-03-15",
                       until: DateLike = "2025-04-01") -> DataFrame:
    """How far outcomes loaded since the last run change metrics already reported, per version and day."""
    store = store_copy(spark, tables_dir)
    return lb.refresh_labels(store, read_table(spark, tables_dir, "ground_truth"), until, since)


def _label_sql(at: str) -> str:
    return f"""
    LEFT JOIN LATERAL (
        SELECT g.y_actual FROM ground_truth g
        WHERE CAST(g.customer_id AS VARCHAR) = p.entity_id AND g.loaded_at <= TIMESTAMPTZ '{at} 00:00:00+00'
          AND g.observed_at >= p.prediction_execution_date
          AND g.observed_at < p.prediction_execution_date + to_seconds(p.prediction_window_sec)
        ORDER BY g.observed_at, CASE WHEN g.y_actual IS NULL THEN 2 WHEN isnan(g.y_actual) THEN 1 ELSE 0 END, g.y_actual DESC
        LIMIT 1)"""


LATE_LABEL_REFRESH_SQL = f"""
WITH l AS (
    SELECT p.model_name, p.model_version_id, p.execution_day, coalesce(p.y_pred = 1, false) AS p,
           coalesce(CASE WHEN isnan(b.y_actual) THEN NULL ELSE b.y_actual END, 0.0) AS b,
           coalesce(CASE WHEN isnan(a.y_actual) THEN NULL ELSE a.y_actual END, 0.0) AS a,
           p.prediction_execution_date + to_seconds(p.prediction_window_sec) <= TIMESTAMPTZ '2025-03-15 00:00:00+00' AS old
    FROM (SELECT *, row_number() OVER () AS rid FROM predictions
          WHERE entity_id IS NOT NULL
            AND prediction_execution_date + to_seconds(prediction_window_sec) <= TIMESTAMPTZ '2025-04-01 00:00:00+00') p
    {_label_sql("2025-03-15")} b ON TRUE {_label_sql("2025-04-01")} a ON TRUE),
c AS (
    SELECT model_name, model_version_id, execution_day, count(*) AS rows, count(*) FILTER (NOT old) AS new_labels,
           count(*) FILTER (old AND a <> b) AS revised_labels, count(*) FILTER (old) AS n,
           count(*) FILTER (old AND p = (b = 1)) AS right_b, count(*) FILTER (p = (a = 1)) AS right_a,
           count(*) FILTER (old AND p AND b = 1) AS tp_b, count(*) FILTER (p AND a = 1) AS tp_a,
           count(*) FILTER (old AND p) + count(*) FILTER (old AND b = 1) AS m_b,
           count(*) FILTER (p) + count(*) FILTER (a = 1) AS m_a
    FROM l GROUP BY ALL)
SELECT model_name, model_version_id, execution_day, rows, new_labels, revised_labels,
       CASE WHEN n > 0 THEN right_b / n END AS accuracy_before, right_a / rows AS accuracy_after,
       CASE WHEN n = 0 THEN NULL WHEN m_b = 0 THEN 0.0 ELSE 2 * tp_b / m_b END AS f1_before,
       CASE WHEN m_a = 0 THEN 0.0 ELSE 2 * tp_a / m_a END AS f1_after
FROM c WHERE new_labels + revised_labels > 0
"""


def weekly_skew_history(spark: SparkSession, tables_dir: str, first: DateLike = "2025-02-07", last: DateLike = "2025-03-31") -> DataFrame:
    """How far each week of scoring data moved from the training data, from daily profiles stored per load."""
    ensure_utc(spark)
    rows = read_table(spark, tables_dir, "feature_rows")
    bins = mon.fit_bins(rows.where(in_window("ts", *pm.TRAINING)), DEFAULT_SPEC)
    profiles = ProfileStore(spark, run_dir(spark, "profiles"), DEFAULT_SPEC, bins)
    profiles.add(rows, load=F.to_date("loaded_at"))
    found = profiles.window_skew(pm.TRAINING, first, last).withColumn("kind", F.lit(mon.SKEW))
    resolved = mon.resolve_thresholds(found, read_table(spark, tables_dir, "monitor_thresholds"))
    return resolved.select("window_end", "feature", "rows", "distance", "threshold",
                           F.coalesce(F.col("distance") > F.col("threshold"), F.lit(False)).alias("anomaly"))


_WEEKS = pm._BINNED.replace("{rows_cte}", """rows AS (
        SELECT w.window_end, f.* FROM feature_rows f
        JOIN (SELECT CAST(unnest(generate_series(DATE '2025-02-07', DATE '2025-03-31', INTERVAL 1 DAY)) AS DATE) AS window_end) w
        ON CAST(f.ts AS DATE) BETWEEN w.window_end - 6 AND w.window_end
        UNION ALL SELECT NULL, * FROM base)""").replace("{group}", "window_end,")
WEEKLY_SKEW_HISTORY_SQL = _WEEKS + """,
    counts AS (SELECT window_end, feature, bin, count(*) AS n FROM binned GROUP BY ALL),
    shares AS (SELECT *, n / sum(n) OVER (PARTITION BY window_end, feature) AS s FROM counts),
    totals AS (SELECT window_end, feature, CAST(sum(n) AS BIGINT) AS rows FROM counts WHERE window_end IS NOT NULL GROUP BY ALL),
    keys AS (SELECT DISTINCT t.window_end, t.feature, t.rows, s.bin FROM totals t JOIN shares s
             ON s.feature = t.feature AND (s.window_end IS NULL OR s.window_end = t.window_end)),
    u AS (SELECT k.window_end, k.feature, k.rows, coalesce(a.s, 0) AS p, coalesce(b.s, 0) AS q FROM keys k
          LEFT JOIN shares a ON a.window_end = k.window_end AND a.feature = k.feature AND a.bin = k.bin
          LEFT JOIN shares b ON b.window_end IS NULL AND b.feature = k.feature AND b.bin = k.bin),
    d AS (SELECT window_end, feature, rows, CASE WHEN feature = 'pageviews' THEN
                 sum(0.5 * CASE WHEN p > 0 THEN p * log2(p / ((p + q) / 2)) ELSE 0 END
                   + 0.5 * CASE WHEN q > 0 THEN q * log2(q / ((p + q) / 2)) ELSE 0 END)
                 ELSE max(abs(p - q)) END AS distance FROM u GROUP BY window_end, feature, rows),
    t AS (SELECT feature, max(threshold) AS t FROM monitor_thresholds WHERE kind = 'skew' GROUP BY feature)
SELECT d.window_end, d.feature, d.rows, d.distance,
       coalesce(own.t, CASE WHEN dflt.t > 0 THEN dflt.t END) AS threshold,
       coalesce(d.distance > coalesce(own.t, CASE WHEN dflt.t > 0 THEN dflt.t END), false) AS anomaly
FROM d LEFT JOIN t own ON own.feature = d.feature LEFT JOIN t dflt ON dflt.feature IS NULL
"""


def backfill_scores(store: st.PredictionStore, rows: DataFrame, runs: DataFrame, model: str, model_id: str, first: DateLike,
                    last: DateLike, days: int = 1, window_sec: int = 86400, cutoff: float = DEFAULT_CUTOFF,
                    scorer: LogitScorer = STANDARD_SCORER, loaded_within: dt.timedelta = dt.timedelta(hours=6)) -> int:
    """Score every day from ``first`` to ``last`` anew and replace the model's partitions of the period as one change.

    Each day uses only what was known then: the version that was the default at its midnight, and the input
    rows of the ``days`` before it that were loaded up to ``loaded_within`` after it.  All days are
    scored in one pass.  A day before the model's first run is an error, and nothing is written.
    Returns the number of repeated entity rows dropped.
    """
    first, last = utc_midnight(first), utc_midnight(last)
    dates = [first + dt.timedelta(n) for n in range((last - first).days + 1)]
    versions = mdl.default_versions_by_day(runs.where(F.col("model_name") == model), first, last)
    missing = len(dates) - versions.count()
    if missing:
        raise LookupError(f"{model!r} had no version yet on {missing} of the days from {first:%Y-%m-%d} to {last:%Y-%m-%d}")

    day = F.to_date("ts")
    inputs = sc.with_entity(rows.where(in_window("ts", first - dt.timedelta(days), last))).select(
        "entity_id", "ts", "loaded_at", scorer.score().alias("score"),
        F.explode(F.sequence(F.date_add(day, 1), F.date_add(day, days))).alias("execution_day"))
    midnight = F.col("execution_day").cast("timestamp")
    known = inputs.where(F.col("execution_day").between(F.lit(first.date()), F.lit(last.date()))
                         & (F.col("loaded_at") <= midnight + F.lit(loaded_within)))
    latest = known.groupBy("execution_day", "entity_id").agg(
        F.max(F.struct("ts", "score"))["score"].alias("score"), F.count(F.lit(1)).alias("n"))
    path = run_dir(store.spark, "backfill")
    latest.write.parquet(path)
    latest = store.spark.read.parquet(path)
    scored = latest.join(versions, "execution_day").select(
        "entity_id", "execution_day", "model_name", "model_version_id", threshold_label(F.col("score"), cutoff).alias("y_pred"),
        midnight.alias("prediction_execution_date"), F.lit(window_sec).alias("prediction_window_sec"),
        F.lit("batch").alias("prediction_type"), F.lit(model_id).alias("model_id"))
    store.replace_partitions(scored, clear=[(model, date) for date in dates])
    dropped = latest.agg(F.sum(F.col("n") - 1)).first()[0] or 0
    log.info("dropped %d repeated entity rows from %d runs of %s", dropped, len(dates), model)
    return dropped


def scoring_backfill(spark: SparkSession, tables_dir: str, model: str = "purchase_propensity", model_id: str = "7301554622018",
                     first: str = "2025-02-01", last: str = "2025-03-31") -> DataFrame:
    """A model's store partitions of a past period after scoring it anew, as if each day had just come."""
    store = store_copy(spark, tables_dir)
    backfill_scores(store, read_table(spark, tables_dir, "feature_rows"), read_table(spark, tables_dir, "training_runs"),
                    model, model_id, first, last)
    days = [utc_midnight(first) + dt.timedelta(n) for n in range((utc_midnight(last) - utc_midnight(first)).days + 1)]
    return store.read([(model, day) for day in days]).select(*BATCH_COLUMNS)


SCORING_BACKFILL_SQL = """
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2025-02-01', DATE '2025-03-31', INTERVAL 1 DAY)) AS DATE) AS d),
midnights AS (SELECT d, CAST(d AS TIMESTAMP) AT TIME ZONE 'UTC' AS t FROM days),
runs AS (SELECT created_at, row_number() OVER (ORDER BY created_at, run_id) AS version,
                CAST(json_extract(holdout_metrics, '$.accuracy') AS DOUBLE) AS value
         FROM training_runs WHERE model_name = 'purchase_propensity'),
v AS (SELECT d, CAST(coalesce(max(version) FILTER (WHERE value >= 0.7), 1) AS VARCHAR) AS model_version_id
      FROM midnights JOIN runs ON created_at < t GROUP BY d),
r AS (SELECT d, t, trim(customer_id) AS entity_id, ts,
             1 / (1 + exp(-(-2.3 + 0.55 * ln(1 + CASE WHEN pageviews IS NULL OR pageviews < 0 THEN 0 ELSE pageviews END)
                            + 0.8 * CASE WHEN is_mobile THEN 1 ELSE 0 END))) AS score
      FROM feature_rows JOIN midnights ON ts >= t - INTERVAL 1 DAY AND ts < t AND loaded_at <= t + INTERVAL 6 HOUR
      WHERE trim(customer_id) <> ''),
best AS (SELECT d, t, entity_id, arg_max(score, (ts, score)) AS score FROM r GROUP BY ALL)
SELECT entity_id, CASE WHEN score > 0.1 THEN 1.0 ELSE 0.0 END AS y_pred, t AS prediction_execution_date,
       CAST(86400 AS BIGINT) AS prediction_window_sec, 'batch' AS prediction_type, model_version_id,
       'purchase_propensity' AS model_name, '7301554622018' AS model_id, d AS execution_day
FROM best JOIN v USING (d)
"""
