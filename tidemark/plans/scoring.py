"""Scoring, model-version, extraction and holdout jobs over the service's tables."""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.keys import key_problem
from tidemark.functions.metrics import METRICS
from tidemark.functions.scoring import DEFAULT_CUTOFF, STANDARD_SCORER
from tidemark.functions.scoring import threshold_label as label_column
from tidemark.operators import explain as ex
from tidemark.operators import models as mdl
from tidemark.operators import scoring as sc
from tidemark.operators.holdout import evaluate_holdout as evaluate_records
from tidemark.session import ensure_utc, run_dir
from tidemark.sources import extract as xt
from tidemark.sources import staging as sg
from tidemark.sources.holdout import parse_holdout
from tidemark.sources.tables import read_table

log = logging.getLogger(__name__)

FEBRUARY = ("2025-02-01", "2025-03-01")
TRAINING = ("2025-01-01", "2025-02-01")


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, name)


def _february(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, tables_dir, "feature_rows").where(xt.in_window("ts", *FEBRUARY))


_FEB_SQL = ("feature_rows WHERE ts >= TIMESTAMPTZ '2025-02-01 00:00:00+00' "
            "AND ts < TIMESTAMPTZ '2025-03-01 00:00:00+00'")
_SCORE_SQL = ("1 / (1 + exp(-(-2.3 + 0.55 * ln(1 + CASE WHEN pageviews IS NULL OR pageviews < 0 THEN 0 "
              "ELSE pageviews END) + 0.8 * CASE WHEN is_mobile THEN 1 ELSE 0 END)))")


def latest_run(spark: SparkSession, tables_dir: str, model: str) -> dict:
    """The newest training run of a model (created_at, then run_id) as a dict."""
    runs = _read(spark, tables_dir, "training_runs").where(F.col("model_name") == F.lit(model))
    row = runs.orderBy(F.col("created_at").desc(), F.col("run_id").desc()).first()
    if row is None:
        raise LookupError(f"no training runs for {model!r}")
    return row.asDict()


def select_features(spark: SparkSession, tables_dir: str, model: str = "churn_risk") -> DataFrame:
    """February rows as the model's input: customer_id, then its features in the run's order."""
    features = latest_run(spark, tables_dir, model)["feature_names"]
    return sc.select_features(_february(spark, tables_dir), features)


SELECT_FEATURES_SQL = f"SELECT customer_id, country, os, pageviews, is_mobile FROM {_FEB_SQL}"


def exclude_fields(spark: SparkSession, tables_dir: str,
                   excluded: Sequence[str] = ("customer_id", "ts", "loaded_at", "y")) -> DataFrame:
    """customer_id, ts and a score computed without the excluded fields."""
    return sc.exclude_fields(_february(spark, tables_dir), STANDARD_SCORER, excluded)


EXCLUDE_FIELDS_SQL = f"SELECT customer_id, ts, {_SCORE_SQL} AS score FROM {_FEB_SQL}"


def threshold_label(spark: SparkSession, tables_dir: str, cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """customer_id, score and the stored label (score strictly above the cut-off)."""
    scored = sc.exclude_fields(_february(spark, tables_dir), STANDARD_SCORER, (), keep=("customer_id",))
    return sc.label_scores(scored, cutoff)


THRESHOLD_LABEL_SQL = f"""
SELECT customer_id, score, CASE WHEN score > 0.1 AND NOT isnan(score) THEN 1.0 ELSE 0.0 END AS y_pred
FROM (SELECT customer_id, {_SCORE_SQL} AS score FROM {_FEB_SQL})
"""


def stamp_predictions(spark: SparkSession, tables_dir: str, model: str = "churn_risk",
                      day: str = "2025-03-03", executed_at: str = "2025-03-03T14:25:00",
                      window_sec: int = 604800) -> DataFrame:
    """A run's labels (taken from the store's rows of that run) with the run's stamps added."""
    store = _read(spark, tables_dir, "predictions")
    run = store.where((F.col("model_name") == F.lit(model)) & (F.col("execution_day") == F.lit(day)))
    ident = run.select("model_id", "model_version_id").first()
    if ident is None:
        raise LookupError(f"no stored run of {model!r} on {day}")
    return sc.stamp_predictions(run.select("entity_id", "y_pred"), executed_at, window_sec, model,
                                ident["model_id"], ident["model_version_id"])


STAMP_PREDICTIONS_SQL = """
SELECT y_pred, TIMESTAMPTZ '2025-03-03 00:00:00+00' AS prediction_execution_date,
       CAST(604800 AS BIGINT) AS prediction_window_sec, entity_id, 'batch' AS prediction_type,
       model_version_id, model_name, model_id, DATE '2025-03-03' AS execution_day
FROM predictions WHERE model_name = 'churn_risk' AND execution_day = DATE '2025-03-03'
"""


def batch_score(spark: SparkSession, tables_dir: str, model: str = "purchase_propensity") -> DataFrame:
    """February rows scored by the model's default version, written to a new table and read back."""
    version = mdl.default_version_of(_read(spark, tables_dir, "training_runs"), model)
    scored = sc.batch_score(_february(spark, tables_dir), STANDARD_SCORER, version)
    rid = uuid.uuid4().hex[:12]
    name = sg.snapshot_table(spark, scored, f"scores_{model}", rid, run_dir(spark, "scores", rid))
    return spark.table(name)


def chunked_score(spark: SparkSession, tables_dir: str, chunk_rows: int = sc.CHUNK_ROWS) -> DataFrame:
    """entity_id, y_pred from a batch predict function applied to chunks of at most 500 rows."""
    rows = sc.with_entity(_february(spark, tables_dir))
    scored = sc.chunked_predict(rows, sc.logit_predict(STANDARD_SCORER), STANDARD_SCORER.all_features,
                                keep=("entity_id",), chunk_rows=chunk_rows)
    return scored.select("entity_id", label_column(F.col("score")).alias("y_pred"))


CHUNKED_SCORE_SQL = f"""
SELECT trim(customer_id) AS entity_id, CASE WHEN {_SCORE_SQL} > 0.1 THEN 1.0 ELSE 0.0 END AS y_pred
FROM {_FEB_SQL} AND trim(customer_id) <> ''
"""


def model_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each training run's version within its model."""
    return mdl.model_versions(_read(spark, tables_dir, "training_runs"))


MODEL_VERSIONS_SQL = """
SELECT model_name, run_id, created_at,
       CAST(row_number() OVER (PARTITION BY model_name ORDER BY created_at, run_id) AS BIGINT) AS version,
       row_number() OVER (PARTITION BY model_name ORDER BY created_at, run_id) = 1 AS is_new_model
FROM training_runs
"""


def promotion_gate(spark: SparkSession, tables_dir: str, target: str = mdl.DEFAULT_TARGET,
                   threshold: float = mdl.DEFAULT_THRESHOLD) -> DataFrame:
    """Whether each version's holdout target metric reaches the threshold."""
    return mdl.promotion_gate(_read(spark, tables_dir, "training_runs"), target, threshold)


_GATE_SQL = """
    SELECT model_name, run_id,
           CAST(row_number() OVER (PARTITION BY model_name ORDER BY created_at, run_id) AS BIGINT) AS version,
           CAST(json_extract(holdout_metrics, '$.accuracy') AS DOUBLE) AS value
    FROM training_runs
"""
PROMOTION_GATE_SQL = f"""
SELECT model_name, run_id, version, value,
       coalesce(value >= 0.7 AND value <> -1 AND NOT isnan(value) AND NOT isinf(value), false) AS passed
FROM ({_GATE_SQL})
"""


def resolve_default_model(spark: SparkSession, tables_dir: str, target: str = mdl.DEFAULT_TARGET,
                          threshold: float = mdl.DEFAULT_THRESHOLD) -> DataFrame:
    """The version each model scores with: the latest that passed the gate, else 1."""
    return mdl.default_versions(_read(spark, tables_dir, "training_runs"), target, threshold)


RESOLVE_DEFAULT_MODEL_SQL = f"""
SELECT model_name, CAST(coalesce(max(version) FILTER (WHERE passed), 1) AS VARCHAR) AS model_version_id
FROM ({PROMOTION_GATE_SQL}) GROUP BY model_name
"""


def date_window_extract(spark: SparkSession, tables_dir: str, base: str | None = None, days: int = 1) -> DataFrame:
    """feature_rows of [base - days, base), every column as stored; the base defaults to today in UTC."""
    return xt.date_window_extract(_read(spark, tables_dir, "feature_rows"), base, days)


DATE_WINDOW_EXTRACT_SQL = """
SELECT * FROM feature_rows
WHERE ts >= CAST(current_date - INTERVAL 1 DAY AS TIMESTAMPTZ) AND ts < CAST(current_date AS TIMESTAMPTZ)
"""

_LAST_DAY_OF_FEBRUARY_SQL = """
SELECT * FROM feature_rows
WHERE ts >= TIMESTAMPTZ '2025-02-28 00:00:00+00' AND ts < TIMESTAMPTZ '2025-03-01 00:00:00+00'
"""


def as_of_window_extract(spark: SparkSession, tables_dir: str, lo: str = "2025-02-28", hi: str = "2025-03-01",
                         as_of: str | None = None) -> DataFrame:
    """feature_rows of [lo, hi) loaded by the as-of time (default hi + 6 hours)."""
    return xt.as_of_window_extract(_read(spark, tables_dir, "feature_rows"), lo, hi, as_of)


AS_OF_WINDOW_EXTRACT_SQL = _LAST_DAY_OF_FEBRUARY_SQL + "  AND loaded_at <= TIMESTAMPTZ '2025-03-01 06:00:00+00'\n"


def formatted_date_extract(spark: SparkSession, tables_dir: str, base: str = "2025-03-01", days: int = 1,
                           fmt: str = "yyyyMMdd") -> DataFrame:
    """ground_truth rows whose text date lies in the formatted window, both ends included."""
    return xt.formatted_date_extract(_read(spark, tables_dir, "ground_truth"), base, days, fmt)


FORMATTED_DATE_EXTRACT_SQL = "SELECT * FROM ground_truth WHERE ds BETWEEN '20250228' AND '20250301'"


def holdout_records(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return parse_holdout(_read(spark, tables_dir, "holdout_lines"))


def holdout_jsonl_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed holdout records; rejected lines are written to a quarantine folder with file and line number."""
    records, rejects = holdout_records(spark, tables_dir)
    path = run_dir(spark, "holdout_rejects")
    rejects.write.mode("errorifexists").parquet(path)
    n = spark.read.parquet(path).count()
    if n:
        log.warning("%d holdout lines rejected; see %s", n, path)
    return records


def holdout_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout lines that could not be read as records, with the reason."""
    _, rejects = holdout_records(spark, tables_dir)
    return rejects


def scored_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    records, _ = holdout_records(spark, tables_dir)
    scored = records.withColumn("score", STANDARD_SCORER.score())
    return scored.withColumn("y_pred", label_column(F.col("score")))


def evaluate_holdout(spark: SparkSession, tables_dir: str, metrics: Sequence[str] = METRICS) -> DataFrame:
    """The standard scorer's rounded holdout metrics."""
    return evaluate_records(scored_holdout(spark, tables_dir), metrics)


def validate_entity_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose entity key is null, empty or not a plain integer, written to a quarantine table."""
    store = _read(spark, tables_dir, "predictions")
    rows = _read(spark, tables_dir, "feature_rows")
    bad = (store.select(F.lit("predictions").alias("source"), F.col("entity_id").alias("raw_key"))
           .unionByName(rows.select(F.lit("feature_rows").alias("source"), F.col("customer_id").alias("raw_key")))
           .withColumn("reason", key_problem(F.col("raw_key")))
           .where(F.col("reason").isNotNull()))
    rid = uuid.uuid4().hex[:12]
    name = sg.snapshot_table(spark, bad, "entity_key_quarantine", rid, run_dir(spark, "quarantine", rid))
    return spark.table(name)


VALIDATE_ENTITY_KEYS_SQL = """
WITH k AS (SELECT 'predictions' AS source, entity_id AS raw_key FROM predictions
           UNION ALL SELECT 'feature_rows', customer_id FROM feature_rows)
SELECT source, raw_key,
       CASE WHEN raw_key IS NULL THEN 'null' WHEN trim(raw_key) = '' THEN 'empty' ELSE 'format' END AS reason
FROM k WHERE raw_key IS NULL OR NOT regexp_full_match(trim(raw_key), '[0-9]+')
"""


def batch_input(spark: SparkSession, tables_dir: str, base: str = "2025-03-01", days: int = 1) -> DataFrame:
    rows = sc.with_entity(xt.date_window_extract(_read(spark, tables_dir, "feature_rows"), base, days))
    return sc.latest_per_entity(rows.withColumn("score", STANDARD_SCORER.score()))


def sampled_shapley(spark: SparkSession, tables_dir: str, base: str = "2025-03-01", paths: int = 10,
                    seed: int = 17) -> DataFrame:
    """entity_id, explanation from 10 sampled feature orders, one row per scored entity of the run."""
    rows = batch_input(spark, tables_dir, base)
    train = _read(spark, tables_dir, "feature_rows").where(xt.in_window("ts", *TRAINING))
    ref = ex.baseline_row(train, STANDARD_SCORER)
    feats = STANDARD_SCORER.all_features
    phi = ex.sampled_shapley(rows, STANDARD_SCORER, ref, feats, paths, seed)
    return rows.select("entity_id", ex.explanation_column(phi, feats).alias("explanation"))


def max_explanation(spark: SparkSession, tables_dir: str, day: str = "2025-02-28") -> DataFrame:
    """The largest exact-Shapley explanation of each entity's rows of one day."""
    rows = sc.with_entity(xt.date_window_extract(_read(spark, tables_dir, "feature_rows"),
                                                 xt.utc_midnight(day) + dt.timedelta(days=1), 1))
    train = _read(spark, tables_dir, "feature_rows").where(xt.in_window("ts", *TRAINING))
    ref = ex.baseline_row(train, STANDARD_SCORER)
    feats = STANDARD_SCORER.all_features
    phi = ex.exact_shapley(rows, STANDARD_SCORER, ref, feats)
    explained = rows.select("entity_id", ex.explanation_column(phi, feats).alias("explanation"))
    return ex.max_explanation(explained)


# Reference SQL for the holdout records: JSON objects whose X has four items, from test_ files.
_HOLDOUT_RECORDS_SQL = """
    SELECT file_name, line_no, line FROM holdout_lines
    WHERE starts_with(file_name, 'test_') AND line IS NOT NULL AND trim(line) <> ''
      AND json_valid(line) AND json_type(line) = 'OBJECT'
      AND json_type(line, '$.X') = 'ARRAY' AND json_array_length(line, '$.X') = 4
"""
HOLDOUT_JSONL_SCAN_SQL = f"""
SELECT file_name, line_no, line ->> '$.X[0]' AS os,
       CASE lower(line ->> '$.X[1]') WHEN 'true' THEN true WHEN 'false' THEN false END AS is_mobile,
       line ->> '$.X[2]' AS country,
       CAST(trunc(TRY_CAST(line ->> '$.X[3]' AS DOUBLE)) AS BIGINT) AS pageviews,
       TRY_CAST(line ->> '$.y' AS DOUBLE) AS y
FROM ({_HOLDOUT_RECORDS_SQL})
"""
EVALUATE_HOLDOUT_SQL = f"""
WITH r AS (SELECT * FROM ({HOLDOUT_JSONL_SCAN_SQL}) WHERE y IS NOT NULL),
s AS (SELECT CAST(trunc(y) AS INTEGER) AS yi,
             CASE WHEN {_SCORE_SQL} > 0.1 THEN 1 ELSE 0 END AS p FROM r),
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE yi = 1 AND p = 1) AS tp,
             count(*) FILTER (WHERE yi <> 1 AND p = 1) AS fp, count(*) FILTER (WHERE yi = 1 AND p = 0) AS fn,
             count(*) FILTER (WHERE yi <> 1 AND p = 0) AS tn FROM s)
SELECT CAST(n AS BIGINT) AS n, round(coalesce((tp + tn) / nullif(CAST(n AS DOUBLE), 0), 0), 4) AS accuracy,
       round(coalesce(tp / nullif(CAST(tp + fp AS DOUBLE), 0), 0), 4) AS precision,
       round(coalesce(tp / nullif(CAST(tp + fn AS DOUBLE), 0), 0), 4) AS recall,
       round(coalesce(2 * tp / nullif(CAST(2 * tp + fp + fn AS DOUBLE), 0), 0), 4) AS f1
FROM c
"""
BATCH_SCORE_SQL = f"""
WITH v AS ({RESOLVE_DEFAULT_MODEL_SQL})
SELECT customer_id, ts, {_SCORE_SQL} AS score, v.model_version_id
FROM {_FEB_SQL.replace("feature_rows WHERE", "feature_rows, v WHERE v.model_name = 'purchase_propensity' AND")}
"""
