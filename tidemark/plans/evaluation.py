"""Out-of-sample evaluation jobs: matured predictions, truth matching and metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


from tidemark.functions.metrics import METRICS
from tidemark.operators import evaluation as ev
from tidemark.operators import dedup
from tidemark.session import ensure_utc
from tidemark.sources.extract import DateLike
from tidemark.sources.tables import read_table

MODEL = "purchase_propensity"
WINDOW = ("2025-02-15", "2025-02-22")


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    ensure_utc(spark)
    return [read_table(spark, tables_dir, n) for n in names]


def matched_pairs(spark: SparkSession, tables_dir: str, model: str = MODEL,
                  window: tuple[DateLike, DateLike] = WINDOW) -> DataFrame:
    store, truth = _tables(spark, tables_dir, "predictions", "ground_truth")
    lo, hi = window
    matured = ev.matured_predictions(store, model, lo, hi)
    return ev.match_ground_truth(matured, ev.dedup_ground_truth(truth, lo, hi))


def normalize_entity_key(spark: SparkSession, tables_dir: str, column: str = "customer_id") -> DataFrame:
    """Truth keyed by ``entity_id`` as decimal text, every row kept."""
    (truth,) = _tables(spark, tables_dir, "ground_truth")
    return ev.normalize_entity_key(truth, column)


NORMALIZE_ENTITY_KEY_SQL = """
SELECT CAST(customer_id AS VARCHAR) AS entity_id, y_actual, observed_at FROM ground_truth
"""


def matured_predictions(spark: SparkSession, tables_dir: str, model: str = MODEL,
                        window: tuple[DateLike, DateLike] = WINDOW) -> DataFrame:
    """Store rows of one model whose validity interval lies in the window; none is an error."""
    (store,) = _tables(spark, tables_dir, "predictions")
    return ev.matured_predictions(store, model, *window)


_MATURED = """
    SELECT * FROM predictions
    WHERE model_name = 'purchase_propensity'
      AND prediction_execution_date >= TIMESTAMPTZ '{lo} 00:00:00+00'
      AND prediction_execution_date + to_seconds(prediction_window_sec) <= TIMESTAMPTZ '{hi} 00:00:00+00'
"""
_TRUTH_FIRST = """
    SELECT CAST(customer_id AS VARCHAR) AS entity_id, y_actual, observed_at,
           count(*) OVER (PARTITION BY customer_id) - 1 AS dropped,
           row_number() OVER (PARTITION BY customer_id ORDER BY observed_at,
               CASE WHEN y_actual IS NULL THEN 2 WHEN isnan(y_actual) THEN 1 ELSE 0 END,
               y_actual DESC) AS rn
    FROM ground_truth
    WHERE customer_id IS NOT NULL
      AND observed_at >= TIMESTAMPTZ '{lo} 00:00:00+00' AND observed_at < TIMESTAMPTZ '{hi} 00:00:00+00'
"""
_PAIRS = f"""
    WITH p AS ({_MATURED}), t AS ({_TRUTH_FIRST})
    SELECT p.entity_id, p.prediction_execution_date, p.model_name, p.model_id, p.model_version_id, p.y_pred,
           coalesce(CASE WHEN isnan(t.y_actual) THEN NULL ELSE t.y_actual END, 0.0) AS y_actual
    FROM p LEFT JOIN t ON p.entity_id = t.entity_id AND t.rn = 1
"""
_COUNTS = """
    SELECT {by}, CAST(count(*) AS BIGINT) AS n,
           CAST(count(*) FILTER (WHERE y_actual = 1 AND y_pred = 1) AS BIGINT) AS tp,
           CAST(count(*) FILTER (WHERE y_actual IS DISTINCT FROM 1 AND y_pred = 1) AS BIGINT) AS fp,
           CAST(count(*) FILTER (WHERE y_actual = 1 AND y_pred IS DISTINCT FROM 1) AS BIGINT) AS fn,
           CAST(count(*) FILTER (WHERE y_actual IS DISTINCT FROM 1 AND y_pred IS DISTINCT FROM 1) AS BIGINT) AS tn
    FROM pairs GROUP BY {by}
"""
_METRICS = """
    coalesce((tp + tn) / nullif(CAST(n AS DOUBLE), 0), 0.0) AS accuracy,
    coalesce(tp / nullif(CAST(tp + fp AS DOUBLE), 0), 0.0) AS precision,
    coalesce(tp / nullif(CAST(tp + fn AS DOUBLE), 0), 0.0) AS recall,
    coalesce(2 * tp / nullif(CAST(2 * tp + fp + fn AS DOUBLE), 0), 0.0) AS f1
"""


def _window_sql(template: str, window: tuple[str, str] = WINDOW) -> str:
    return template.replace("{lo}", window[0]).replace("{hi}", window[1])


MATURED_PREDICTIONS_SQL = _window_sql(_MATURED)


def default_missing_label(spark: SparkSession, tables_dir: str, model: str = MODEL,
                          window: tuple[DateLike, DateLike] = WINDOW) -> DataFrame:
    """Every matured prediction with its label: the kept truth value, else 0."""
    return matched_pairs(spark, tables_dir, model, window).select(
        "entity_id", "prediction_execution_date", "y_actual")


DEFAULT_MISSING_LABEL_SQL = _window_sql(
    f"WITH pairs AS ({_PAIRS}) SELECT entity_id, prediction_execution_date, y_actual FROM pairs")


def dedup_ground_truth(spark: SparkSession, tables_dir: str,
                       window: tuple[DateLike, DateLike] = WINDOW) -> DataFrame:
    """One truth row per entity in the window, with the number of repeats dropped."""
    (truth,) = _tables(spark, tables_dir, "ground_truth")
    return ev.dedup_ground_truth(truth, *window)


DEDUP_GROUND_TRUTH_SQL = _window_sql(
    f"SELECT entity_id, y_actual, observed_at, dropped FROM ({_TRUTH_FIRST}) WHERE rn = 1")


def duplicate_report(spark: SparkSession, tables_dir: str,
                     window: tuple[DateLike, DateLike] = WINDOW) -> DataFrame:
    """Repeats per store run and in the truth window."""
    store, truth = _tables(spark, tables_dir, "predictions", "ground_truth")
    return dedup.duplicate_report(store, truth, *window)


DUPLICATE_REPORT_SQL = _window_sql("""
SELECT 'predictions' AS scope, model_name || '/' || strftime(execution_day, '%Y-%m-%d') AS run_key,
       CAST(count(entity_id) AS BIGINT) AS rows, CAST(count(DISTINCT entity_id) AS BIGINT) AS distinct_keys,
       CAST(count(entity_id) - count(DISTINCT entity_id) AS BIGINT) AS dropped
FROM predictions GROUP BY model_name, execution_day
UNION ALL
SELECT 'ground_truth', 'window', CAST(count(*) AS BIGINT), CAST(count(DISTINCT customer_id) AS BIGINT),
       CAST(count(*) - count(DISTINCT customer_id) AS BIGINT)
FROM ground_truth
WHERE customer_id IS NOT NULL
  AND observed_at >= TIMESTAMPTZ '{lo} 00:00:00+00' AND observed_at < TIMESTAMPTZ '{hi} 00:00:00+00'
""")


def match_ground_truth(spark: SparkSession, tables_dir: str, model: str = MODEL,
                       window: tuple[DateLike, DateLike] = WINDOW) -> DataFrame:
    """One pair per matured store row: prediction and its entity's first truth in the window, else 0."""
    return matched_pairs(spark, tables_dir, model, window)


MATCH_GROUND_TRUTH_SQL = _window_sql(_PAIRS)


def _metric_job(metric: str):
    def job(spark: SparkSession, tables_dir: str, model: str = MODEL,
            window: tuple[DateLike, DateLike] = WINDOW) -> DataFrame:
        pairs = matched_pairs(spark, tables_dir, model, window)
        return ev.evaluate_pairs(pairs, metrics=(metric,)).select("model_id", "model_version_id", metric)
    job.__name__ = f"metric_{metric}"
    job.__doc__ = f"{metric} of the matched pairs per (model_id, model_version_id)."
    return job


metric_accuracy = _metric_job("accuracy")
metric_precision = _metric_job("precision")
metric_recall = _metric_job("recall")
metric_f1 = _metric_job("f1")

_VERSION_METRICS = _window_sql(
    f"WITH pairs AS ({_PAIRS}), c AS ({_COUNTS.replace('{by}', 'model_id, model_version_id')}) "
    f"SELECT model_id, model_version_id, n, tp, fp, fn, tn, {_METRICS} FROM c")
METRIC_ACCURACY_SQL = f"SELECT model_id, model_version_id, accuracy FROM ({_VERSION_METRICS})"
METRIC_PRECISION_SQL = f"SELECT model_id, model_version_id, precision FROM ({_VERSION_METRICS})"
METRIC_RECALL_SQL = f"SELECT model_id, model_version_id, recall FROM ({_VERSION_METRICS})"
METRIC_F1_SQL = f"SELECT model_id, model_version_id, f1 FROM ({_VERSION_METRICS})"
OOS_VERSION_METRICS_SQL = _VERSION_METRICS


def evaluated_model_identity(spark: SparkSession, tables_dir: str, model: str = MODEL,
                             window: tuple[DateLike, DateLike] = ("2025-02-15", "2025-03-01")) -> DataFrame:
    """Model and versions behind the pairs, with their pair counts."""
    return ev.evaluated_model_identity(matched_pairs(spark, tables_dir, model, window))


EVALUATED_MODEL_IDENTITY_SQL = _window_sql(
    f"WITH pairs AS ({_PAIRS}) SELECT model_id, model_version_id, CAST(count(*) AS BIGINT) AS n "
    "FROM pairs GROUP BY model_id, model_version_id", ("2025-02-15", "2025-03-01"))


def baseline_metrics_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored version with its training-metrics baseline and status."""
    store, train = _tables(spark, tables_dir, "predictions", "train_metrics")
    return ev.baseline_metrics_lookup(ev.store_versions(store), train)


BASELINE_METRICS_LOOKUP_SQL = """
WITH v AS (SELECT DISTINCT model_id, model_version_id, model_name FROM predictions),
b AS (SELECT model_id, model_version_id, CAST(count(*) AS BIGINT) AS baselines,
             arg_max(metrics, "timestamp") AS metrics
      FROM train_metrics GROUP BY model_id, model_version_id)
SELECT v.model_id, v.model_version_id, v.model_name, coalesce(b.baselines, 0) AS baselines, b.metrics,
       CASE WHEN coalesce(b.baselines, 0) = 0 THEN 'missing' WHEN b.baselines = 1 THEN 'ok' ELSE 'several' END AS status
FROM v LEFT JOIN b USING (model_id, model_version_id)
"""

DAILY_UNTIL = "2025-04-01"


def daily_oos_metrics(spark: SparkSession, tables_dir: str, until: DateLike = DAILY_UNTIL) -> DataFrame:
    """Metrics per model, version and execution day, each prediction judged by truth inside its own interval."""
    store, truth = _tables(spark, tables_dir, "predictions", "ground_truth")
    return ev.daily_oos_metrics(store, truth, until)


_DAILY_PAIRS = """
    SELECT p.model_name, p.model_version_id, p.execution_day, p.y_pred,
           coalesce(CASE WHEN isnan(t.y_actual) THEN NULL ELSE t.y_actual END, 0.0) AS y_actual
    FROM (SELECT *, row_number() OVER () AS rid FROM predictions
          WHERE entity_id IS NOT NULL
            AND prediction_execution_date + to_seconds(prediction_window_sec) <= TIMESTAMPTZ '{until} 00:00:00+00') p
    LEFT JOIN LATERAL (
        SELECT g.y_actual FROM ground_truth g
        WHERE CAST(g.customer_id AS VARCHAR) = p.entity_id
          AND g.observed_at >= p.prediction_execution_date
          AND g.observed_at < p.prediction_execution_date + to_seconds(p.prediction_window_sec)
        ORDER BY g.observed_at,
                 CASE WHEN g.y_actual IS NULL THEN 2 WHEN isnan(g.y_actual) THEN 1 ELSE 0 END,
                 g.y_actual DESC
        LIMIT 1) t ON TRUE
"""
DAILY_OOS_METRICS_SQL = (
    f"WITH pairs AS ({_DAILY_PAIRS.replace('{until}', DAILY_UNTIL)}), "
    f"c AS ({_COUNTS.replace('{by}', 'model_name, model_version_id, execution_day')}) "
    f"SELECT model_name, model_version_id, execution_day, n, tp, fp, fn, tn, {_METRICS} FROM c")


def segment_metrics(spark: SparkSession, tables_dir: str, until: DateLike = DAILY_UNTIL,
                    features: Sequence[str] = ("os", "country", "is_mobile")) -> DataFrame:
    """Metrics per version and customer segment, to find the segments in which a model fails."""
    store, truth, rows = _tables(spark, tables_dir, "predictions", "ground_truth", "feature_rows")
    return ev.segment_metrics(ev.judged_predictions(store, truth, until), rows, features)


_SEGMENT_PAIRS = _DAILY_PAIRS.replace("p.execution_day, p.y_pred", "p.execution_day, p.y_pred, p.entity_id, p.prediction_execution_date")

SEGMENT_METRICS_SQL = f"""
WITH judged AS ({_SEGMENT_PAIRS.replace('{until}', DAILY_UNTIL)}),
f AS (SELECT trim(customer_id) AS entity_id, ts, loaded_at,
             coalesce(nullif(lower(trim(os)), ''), 'null') AS os, coalesce(nullif(lower(trim(country)), ''), 'null') AS country,
             coalesce(CAST(is_mobile AS VARCHAR), 'null') AS is_mobile FROM feature_rows),
points AS (SELECT DISTINCT entity_id, prediction_execution_date FROM judged),
last AS (SELECT entity_id, prediction_execution_date, os, country, is_mobile
         FROM points JOIN f USING (entity_id) WHERE f.ts < prediction_execution_date
         QUALIFY row_number() OVER (PARTITION BY entity_id, prediction_execution_date
                                    ORDER BY ts DESC, loaded_at DESC, os, country, is_mobile) = 1),
wide AS (SELECT j.*, l.os, l.country, l.is_mobile FROM judged j LEFT JOIN last l USING (entity_id, prediction_execution_date)),
pairs AS (SELECT model_name, model_version_id, y_pred, y_actual, 'os' AS feature, coalesce(os, 'unseen') AS value FROM wide
          UNION ALL SELECT model_name, model_version_id, y_pred, y_actual, 'country', coalesce(country, 'unseen') FROM wide
          UNION ALL SELECT model_name, model_version_id, y_pred, y_actual, 'is_mobile', coalesce(is_mobile, 'unseen') FROM wide),
c AS ({_COUNTS.replace('{by}', 'model_name, model_version_id, feature, value')})
SELECT model_name, model_version_id, feature, value, n, tp, fp, fn, tn, {_METRICS} FROM c
"""


def label_coverage(spark: SparkSession, tables_dir: str, as_of: DateLike = DAILY_UNTIL) -> DataFrame:
    """How many stored predictions have matured by T, and how many of those found truth loaded by T."""
    store, truth = _tables(spark, tables_dir, "predictions", "ground_truth")
    return ev.label_coverage(store, truth, as_of)


LABEL_COVERAGE_SQL = """
WITH r AS (
    SELECT p.model_name, p.execution_day,
           p.prediction_execution_date + to_seconds(p.prediction_window_sec) <= TIMESTAMPTZ '2025-04-01 00:00:00+00' AS matured,
           EXISTS (SELECT 1 FROM ground_truth g
                   WHERE CAST(g.customer_id AS VARCHAR) = p.entity_id
                     AND g.observed_at >= p.prediction_execution_date
                     AND g.observed_at < p.prediction_execution_date + to_seconds(p.prediction_window_sec)
                     AND g.loaded_at <= TIMESTAMPTZ '2025-04-01 00:00:00+00') AS has_truth
    FROM predictions p)
SELECT model_name, execution_day, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE matured) AS BIGINT) AS matured,
       CAST(count(*) FILTER (WHERE matured AND has_truth) AS BIGINT) AS with_truth,
       CAST(count(*) FILTER (WHERE matured AND has_truth) AS DOUBLE)
           / nullif(count(*) FILTER (WHERE matured), 0) AS share
FROM r GROUP BY model_name, execution_day
"""


def metric_degradation(spark: SparkSession, tables_dir: str, until: DateLike = DAILY_UNTIL) -> DataFrame:
    """Per version and metric: out-of-sample value, training value and the difference."""
    store, truth, train = _tables(spark, tables_dir, "predictions", "ground_truth", "train_metrics")
    return ev.metric_degradation(ev.daily_oos_metrics(store, truth, until), train)


def oos_all_models(spark: SparkSession, tables_dir: str,
                   window: tuple[DateLike, DateLike] = ("2025-02-01", "2025-04-01")) -> DataFrame:
    """Out-of-sample metrics for every model in the store over one window."""
    store, truth = _tables(spark, tables_dir, "predictions", "ground_truth")
    return ev.oos_all_models(store, truth, *window)


OOS_ALL_MODELS_SQL = _window_sql(
    f"WITH pairs AS ({_PAIRS.replace(chr(39) + 'purchase_propensity' + chr(39), 'model_name')}), "
    f"c AS ({_COUNTS.replace('{by}', 'model_name, model_id, model_version_id')}) "
    f"SELECT model_name, model_id, model_version_id, n, tp, fp, fn, tn, {_METRICS} FROM c",
    ("2025-02-01", "2025-04-01"))


def store_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store keys held more than once, and whether their copies disagree."""
    (store,) = _tables(spark, tables_dir, "predictions")
    return dedup.store_key_audit(store)


STORE_KEY_AUDIT_SQL = """
SELECT entity_id, prediction_execution_date, model_name, CAST(count(*) AS BIGINT) AS copies,
       min(y_pred) <> max(y_pred) AS conflicting
FROM predictions WHERE entity_id IS NOT NULL
GROUP BY entity_id, prediction_execution_date, model_name HAVING count(*) > 1
"""


def dedup_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole store with one row per run and entity, and the number of rows dropped."""
    (store,) = _tables(spark, tables_dir, "predictions")
    return dedup.dedup_predictions(store)


DEDUP_PREDICTIONS_SQL = """
SELECT * EXCLUDE (rn, cnt), cnt - 1 AS dropped FROM (
    SELECT *, row_number() OVER (PARTITION BY model_name, execution_day, entity_id
                                 ORDER BY y_pred DESC, model_version_id, prediction_window_sec, model_id,
                                          prediction_type, prediction_execution_date) AS rn,
           count(*) OVER (PARTITION BY model_name, execution_day, entity_id) AS cnt
    FROM predictions WHERE entity_id IS NOT NULL) WHERE rn = 1
"""


def evaluate_oos(pairs: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Unrounded counts and metrics per version from a pairs DataFrame."""
    return ev.evaluate_pairs(pairs, metrics=metrics)


def evaluated_metrics(spark: SparkSession, tables_dir: str, model: str = MODEL,
                      window: tuple[DateLike, DateLike] = WINDOW) -> DataFrame:
    return ev.evaluate_pairs(matched_pairs(spark, tables_dir, model, window))




METRIC_DEGRADATION_SQL = f"""
WITH pairs AS ({_DAILY_PAIRS.replace('{until}', DAILY_UNTIL)}),
c AS ({_COUNTS.replace('{by}', 'model_name, model_version_id')}),
o AS (SELECT model_name, model_version_id, {_METRICS} FROM c),
b AS (SELECT model_name, model_version_id, arg_max(metrics, "timestamp") AS metrics
      FROM train_metrics GROUP BY model_name, model_version_id),
j AS (SELECT o.*, b.metrics FROM o LEFT JOIN b USING (model_name, model_version_id)),
u AS (
    SELECT model_name, model_version_id, 'accuracy' AS metric, accuracy AS oos,
           TRY_CAST(json_extract(metrics, '$.accuracy') AS DOUBLE) AS t FROM j
    UNION ALL SELECT model_name, model_version_id, 'precision', precision,
           TRY_CAST(json_extract(metrics, '$.precision') AS DOUBLE) FROM j
    UNION ALL SELECT model_name, model_version_id, 'recall', recall,
           TRY_CAST(json_extract(metrics, '$.recall') AS DOUBLE) FROM j
    UNION ALL SELECT model_name, model_version_id, 'f1', f1, TRY_CAST(json_extract(metrics, '$.f1') AS DOUBLE) FROM j)
SELECT model_name, model_version_id, metric, oos, CASE WHEN t = -1 OR isnan(t) THEN NULL ELSE t END AS train,
       oos - CASE WHEN t = -1 OR isnan(t) THEN NULL ELSE t END AS delta
FROM u
"""
