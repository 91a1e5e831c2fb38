"""End-to-end jobs: batch prediction, out-of-sample evaluation and training.

Each is a plain function composing the operators in one session.  The input
of a run is frozen once (a snapshot table or a written file) and every later
step reads that frozen copy, which both cuts lineage and makes reruns see the
same rows.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.features import DEFAULT_SPEC
from tidemark.functions.metrics import METRICS
from tidemark.functions.scoring import DEFAULT_CUTOFF, STANDARD_SCORER, LogitScorer, threshold_label
from tidemark.operators import backtest as bt
from tidemark.operators import evaluation as ev
from tidemark.operators import explain as ex
from tidemark.operators import models as mdl
from tidemark.operators import monitoring as mon
from tidemark.operators import scoring as sc
from tidemark.operators import stores as st
from tidemark.operators import training as tr
from tidemark.operators.holdout import evaluate_holdout
from tidemark.plans import evaluation as pe
from tidemark.plans import scoring as ps_scoring
from tidemark.plans import stores as ps
from tidemark.session import ensure_utc, exists, run_dir
from tidemark.sources import extract as xt
from tidemark.sources import staging as sg
from tidemark.sources.holdout import parse_holdout
from tidemark.sources.tables import read_table

log = logging.getLogger(__name__)

TRAINING = ("2025-01-01", "2025-02-01")
BATCH_COLUMNS = ("entity_id", "y_pred", "prediction_execution_date", "prediction_window_sec", "prediction_type",
                 "model_version_id", "model_name", "model_id", "execution_day")


@dataclass
class BatchRun:
    """What a batch prediction run produced."""

    partition: DataFrame
    snapshot_table: str
    dropped: int
    anomalies_path: str
    anomalies: DataFrame


def run_batch_prediction(spark: SparkSession, tables_dir: str, store: st.PredictionStore,
                         model: str = "purchase_propensity", model_id: str | None = None,
                         executed_at: str = "2025-03-01", days: int = 1, window_sec: int = 86400,
                         cutoff: float = DEFAULT_CUTOFF, scorer: LogitScorer = STANDARD_SCORER,
                         enable_explanation: bool = False, enable_drift_monitoring: bool = False,
                         run_id: str | None = None) -> BatchRun:
    """Score one day's customers with the default version and replace the run's store partition.

    Steps: extract [D - N days, D) and freeze it as a snapshot table; key by
    the trimmed customer id (null or empty keys left out); score once, keeping
    per entity the latest row (ties: the highest score); label at the cut-off;
    replace the partition (model, day); compare the input with the training
    data and write anomaly rows (none when no breach); when enabled, attach
    explanations and the anomaly list to the run's rows.
    """
    ensure_utc(spark)
    rid = run_id or uuid.uuid4().hex[:12]
    rows = read_table(spark, tables_dir, "feature_rows")
    extract = xt.date_window_extract(rows, executed_at, days)
    table = sg.snapshot_table(spark, extract, "scoring_input", rid, run_dir(spark, "snapshots", rid))
    frozen = spark.table(table)

    keyed = sc.with_entity(frozen).withColumn("score", scorer.score())
    latest = sc.latest_per_entity(keyed)
    version = mdl.default_version_of(read_table(spark, tables_dir, "training_runs"), model)
    ident = model_id or ps.model_id_of(read_table(spark, tables_dir, "train_metrics"), model)

    # Monitoring first: its report is a small scalar that goes into the same write.
    train = rows.where(xt.in_window("ts", *TRAINING))
    bins = mon.fit_bins(train, DEFAULT_SPEC)
    distances = mon.skew(train, frozen, DEFAULT_SPEC, bins).select(
        F.lit(mon.SKEW).alias("kind"), "feature", "distance")
    found = mon.anomalies(distances, read_table(spark, tables_dir, "monitor_thresholds")).select(
        "kind", "feature", "distance", "threshold")
    anomalies_path = run_dir(spark, "anomalies", rid)
    found.write.mode("errorifexists").parquet(anomalies_path)
    written = spark.read.parquet(anomalies_path)

    columns = [F.col("entity_id"), threshold_label(F.col("score"), cutoff).alias("y_pred")]
    annotations = []
    if enable_explanation:
        ref = ex.baseline_row(train, scorer)
        feats = scorer.all_features
        phi = ex.sampled_shapley(latest, scorer, ref, feats)
        columns.append(F.to_json(ex.explanation_column(phi, feats)).alias("explanation"))
        annotations.append("explanation")
    if enable_drift_monitoring:
        columns.append(F.lit(ps.anomaly_report_text(written)).alias("feature_skew"))
        annotations.append("feature_skew")
    labels = latest.select(*columns)
    partition, dropped = st.write_run(store, labels, executed_at, window_sec, model, ident, version,
                                      annotations=annotations)
    part = partition.select(*BATCH_COLUMNS)
    dropped += keyed.count() - part.count()  # repeated entities, of which the latest row was kept
    return BatchRun(part, table, int(dropped), anomalies_path, written)


def batch_prediction_run(spark: SparkSession, tables_dir: str, model: str = "purchase_propensity",
                         executed_at: str = "2025-03-01", days: int = 1, window_sec: int = 86400) -> DataFrame:
    """The run's store partition after scoring one day with the default version."""
    store = ps.store_copy(spark, tables_dir)
    return run_batch_prediction(spark, tables_dir, store, model, executed_at=executed_at, days=days,
                                window_sec=window_sec, enable_explanation=True,
                                enable_drift_monitoring=True).partition


BATCH_PREDICTION_RUN_SQL = """
WITH r AS (
    SELECT trim(customer_id) AS entity_id, ts,
           1 / (1 + exp(-(-2.3 + 0.55 * ln(1 + CASE WHEN pageviews IS NULL OR pageviews < 0 THEN 0 ELSE pageviews END)
                          + 0.8 * CASE WHEN is_mobile THEN 1 ELSE 0 END))) AS score
    FROM feature_rows
    WHERE ts >= TIMESTAMPTZ '2025-02-28 00:00:00+00' AND ts < TIMESTAMPTZ '2025-03-01 00:00:00+00'
      AND trim(customer_id) <> ''),
best AS (SELECT entity_id, arg_max(score, (ts, score)) AS score FROM r GROUP BY entity_id),
gate AS (
    SELECT model_name,
           row_number() OVER (PARTITION BY model_name ORDER BY created_at, run_id) AS version,
           CAST(json_extract(holdout_metrics, '$.accuracy') AS DOUBLE) AS value
    FROM training_runs),
v AS (SELECT CAST(coalesce(max(version) FILTER (WHERE value >= 0.7 AND value <> -1), 1) AS VARCHAR) AS model_version_id
      FROM gate WHERE model_name = 'purchase_propensity'),
m AS (SELECT model_id FROM predictions WHERE model_name = 'purchase_propensity'
      GROUP BY model_id ORDER BY count(*) DESC LIMIT 1)
SELECT entity_id, CASE WHEN score > 0.1 THEN 1.0 ELSE 0.0 END AS y_pred,
       TIMESTAMPTZ '2025-03-01 00:00:00+00' AS prediction_execution_date, CAST(86400 AS BIGINT) AS prediction_window_sec,
       'batch' AS prediction_type, v.model_version_id, 'purchase_propensity' AS model_name, m.model_id,
       DATE '2025-03-01' AS execution_day
FROM best, v, m
"""


def rerun_partition_replace(spark: SparkSession, tables_dir: str, model: str = "purchase_propensity",
                            executed_at: str = "2025-03-01") -> DataFrame:
    """The whole store after running the same day twice: as if it had run once."""
    store = ps.store_copy(spark, tables_dir)
    for _ in range(2):
        run_batch_prediction(spark, tables_dir, store, model, executed_at=executed_at)
    return store.read().select(*ev.STORE_COLUMNS)


RERUN_PARTITION_REPLACE_SQL = f"""
SELECT * FROM predictions WHERE NOT (model_name = 'purchase_propensity' AND execution_day = DATE '2025-03-01')
UNION ALL
SELECT y_pred, prediction_execution_date, prediction_window_sec, entity_id, prediction_type, model_version_id,
       model_name, model_id, execution_day FROM ({BATCH_PREDICTION_RUN_SQL})
"""


@dataclass
class OosRun:
    metrics: DataFrame
    pairs_path: str
    truth_dropped: int
    history: DataFrame
    store: DataFrame


def run_oos_evaluation(spark: SparkSession, tables_dir: str, store: st.PredictionStore,
                       model: str = pe.MODEL, window: tuple[str, str] = pe.WINDOW,
                       metrics: Sequence[str] = METRICS, clock: dt.datetime | None = None,
                       history_path: str | None = None) -> OosRun:
    """Evaluate matured predictions against later truth; write pairs, history and the label backfill."""
    ensure_utc(spark)
    lo, hi = window
    truth = read_table(spark, tables_dir, "ground_truth")
    matured = ev.matured_predictions(store.read(), model, lo, hi)
    one_truth = ev.dedup_ground_truth(truth, lo, hi)
    truth_dropped = int(one_truth.agg(F.coalesce(F.sum("dropped"), F.lit(0))).first()[0])
    if truth_dropped:
        log.warning("dropped %d repeated truth rows in the window", truth_dropped)
    pairs_path = run_dir(spark, "pairs")
    pairs = ps.write_pairs(spark, ev.match_ground_truth(matured, one_truth), pairs_path)
    results = ev.evaluate_pairs(pairs, metrics=metrics)
    history_rows = ps.oos_history_rows(ev.evaluate_pairs(pairs), read_table(spark, tables_dir, "train_metrics"),
                                       model, clock or st.utc_now())
    history = st.append_rows(spark, history_path or run_dir(spark, "oos_metrics"), history_rows,
                             st.OOS_METRICS_SCHEMA)
    updated = st.backfill_ground_truth(store, st.one_per_key(pairs))
    return OosRun(results, pairs_path, truth_dropped, history, updated)


def oos_evaluation_run(spark: SparkSession, tables_dir: str, model: str = pe.MODEL,
                       window: tuple[str, str] = pe.WINDOW) -> DataFrame:
    """Metrics per version of one model's matured predictions against later truth."""
    store = ps.store_copy(spark, tables_dir)
    return run_oos_evaluation(spark, tables_dir, store, model, window).metrics


OOS_EVALUATION_RUN_SQL = pe.OOS_VERSION_METRICS_SQL


def holdout_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    records, rejects = parse_holdout(read_table(spark, tables_dir, "holdout_lines"))
    n_bad = rejects.count()
    if n_bad:
        log.warning("%d holdout lines rejected", n_bad)
    return records


def holdout_gate_and_record(spark: SparkSession, tables_dir: str, model_id: str = "7301554622018",
                            model_name: str = "purchase_propensity", model_version_id: str = "4",
                            target: str = "accuracy", threshold: float = 0.7,
                            clock: dt.datetime | None = None, metrics_store: str | None = None) -> DataFrame:
    """Standard scorer on the holdout, promotion decision, and a train-metrics row on a pass.

    The row goes to ``metrics_store``, a folder of train metrics; without one, to a copy of the table.
    """
    ensure_utc(spark)
    scored = holdout_records(spark, tables_dir).withColumn("score", STANDARD_SCORER.score())
    scored = scored.withColumn("y_pred", threshold_label(F.col("score")))
    result = evaluate_holdout(scored, METRICS).first().asDict()
    if target not in result:
        raise mdl.MissingMetricError(f"target metric {target!r} was not computed")
    value = result[target]
    passed = value is not None and value != -1 and value >= threshold
    path = metrics_store or ps.metrics_store_copy(spark, tables_dir)
    if passed:
        row = spark.createDataFrame(
            [(model_id, model_version_id, model_name, clock or st.utc_now(),
              st.metrics_text({m: result[m] for m in METRICS}))], st.TRAIN_METRICS_SCHEMA)
        st.append_rows(spark, path, row, st.TRAIN_METRICS_SCHEMA)
    return spark.createDataFrame(
        [(model_id, model_version_id, model_name, *[float(result[m]) for m in METRICS], bool(passed))],
        "model_id string, model_version_id string, model_name string, accuracy double, precision double, "
        "recall double, f1 double, passed boolean")


HOLDOUT_GATE_AND_RECORD_SQL = f"""
SELECT '7301554622018' AS model_id, '4' AS model_version_id, 'purchase_propensity' AS model_name,
       accuracy, precision, recall, f1, accuracy >= 0.7 AS passed
FROM ({ps_scoring.EVALUATE_HOLDOUT_SQL})
"""


def train_classifier(spark: SparkSession, tables_dir: str, model: str = "purchase_propensity",
                     window: tuple[str, str] = TRAINING, run_id: str | None = None) -> DataFrame:
    """Fit on January's labelled rows, save, reload, and label the 0/1 holdout records with the reloaded model."""
    ensure_utc(spark)
    rows = read_table(spark, tables_dir, "feature_rows").where(xt.in_window("ts", *window))
    fitted = tr.fit_classifier(rows, DEFAULT_SPEC)
    path = tr.save_model(fitted, f"{run_dir(spark, 'models', run_id)}/{model}")
    reloaded = tr.load_model(path)
    holdout = holdout_records(spark, tables_dir).where(F.col("y").isin(0.0, 1.0))
    return tr.apply_model(reloaded, holdout, keep=("file_name", "line_no", "y")).select(
        "file_name", "line_no", "y", "y_pred")


@dataclass(frozen=True)
class TrainingRun:
    """One recorded training run."""

    run_id: str
    version: str
    artifact: str
    metrics: dict[str, float]
    promoted: bool


def run_training(spark: SparkSession, tables_dir: str, stores: ps.ModelStores, model: str = "purchase_propensity",
                 window: tuple[str, str] = TRAINING, target_metric: str = "accuracy", threshold: float = 0.6,
                 run_id: str | None = None, clock: dt.datetime | None = None) -> TrainingRun:
    """Export, fit, version, evaluate on holdout, gate and record one training run in the given stores.

    A ``run_id`` names one run: repeating it adds nothing and gives the recorded result again.
    """
    ensure_utc(spark)
    rid = run_id or f"run-{uuid.uuid4().hex[:8]}"
    runs = stores.runs(spark)
    if runs.where(F.col("run_id") == rid).isEmpty():
        rows = read_table(spark, tables_dir, "feature_rows").where(xt.in_window("ts", *window))
        exported = sg.export_table(spark, rows, run_dir(spark, "exports", rid), "training_data_" + rid.replace("-", "_"))
        # a folder of its own, also when an earlier attempt under this id was cut short
        artifact = tr.save_model(tr.fit_classifier(exported, DEFAULT_SPEC), run_dir(spark, f"models/{rid}"))
        holdout = holdout_records(spark, tables_dir).where(F.col("y").isin(0.0, 1.0))
        result = evaluate_holdout(tr.apply_model(tr.load_model(artifact), holdout, keep=("y",)), METRICS).first()
        record = (rid, model, clock or st.utc_now(), artifact, list(DEFAULT_SPEC.names), "y",
                  st.metrics_text({m: result[m] for m in METRICS}), "shapley")
        spark.createDataFrame([record], runs.schema).write.mode("append").parquet(stores.training_runs)
        runs = stores.runs(spark)
    run = runs.where(F.col("run_id") == rid).first()
    version = str(mdl.model_versions(runs).where(F.col("run_id") == rid).first()["version"])
    metrics = json.loads(run["holdout_metrics"])
    promoted = metrics[target_metric] != -1 and metrics[target_metric] >= threshold
    recorded = stores.metrics(spark).where(
        (F.col("model_name") == model) & (F.col("model_version_id") == version) & (F.col("timestamp") == F.lit(run["created_at"])))
    if promoted and recorded.isEmpty():
        row = (ps.model_id_of(stores.metrics(spark), model), version, model, run["created_at"], run["holdout_metrics"])
        st.append_rows(spark, stores.train_metrics, spark.createDataFrame([row], st.TRAIN_METRICS_SCHEMA), st.TRAIN_METRICS_SCHEMA)
    return TrainingRun(rid, version, run["artifact_path"], metrics, promoted)


def training_run(spark: SparkSession, tables_dir: str, model: str = "purchase_propensity",
                 window: tuple[str, str] = TRAINING, target_metric: str = "accuracy",
                 threshold: float = 0.6, run_id: str | None = None, clock: dt.datetime | None = None,
                 stores: ps.ModelStores | None = None) -> DataFrame:
    """What one training run achieved; see ``run_training``.  Without ``stores`` it acts on copies of the tables."""
    run = run_training(spark, tables_dir, stores or ps.stores_copy(spark, tables_dir, model), model, window, target_metric,
                       threshold, run_id, clock)
    return spark.createDataFrame(
        [(model, run.version, *[float(run.metrics[m]) for m in METRICS], run.promoted)],
        "model_name string, model_version_id string, accuracy double, precision double, recall double, "
        "f1 double, promoted boolean")


def score_with_default(spark: SparkSession, rows: DataFrame, stores: ps.ModelStores, model: str,
                       target_metric: str, threshold: float) -> tuple[DataFrame, str]:
    """``rows`` with the ``score`` of the model's default version, and that version.

    The saved model is loaded once and runs inside the JVM; tasks get it with their plan.  A
    version whose artifact is gone is scored with the standard scorer.
    """
    runs = stores.runs(spark)
    version = mdl.default_version_of(runs, model, target_metric, threshold)
    numbered = mdl.model_versions(runs).where((F.col("model_name") == model) & (F.col("version") == int(version)))
    artifact = runs.join(numbered.select("run_id"), "run_id").first()["artifact_path"]
    if exists(spark, f"{artifact}/metadata"):
        return tr.apply_model(tr.load_model(artifact), rows, keep=rows.columns).drop("y_pred"), version
    return rows.withColumn("score", STANDARD_SCORER.score()), version


def train_promote_score(spark: SparkSession, tables_dir: str, model: str = "purchase_propensity",
                        executed_at: str = "2025-03-01", threshold: float = 0.6, days: int = 1, window_sec: int = 86400,
                        cutoff: float = DEFAULT_CUTOFF, run_id: str | None = None,
                        stores: ps.ModelStores | None = None) -> DataFrame:
    """Train and gate a new version, then score a day's customers with whichever version is the default now.

    The run is recorded in the given stores, where later runs find a promoted version, and replaces
    only its own partition of the prediction store.  Without ``stores`` it acts on copies.
    """
    ensure_utc(spark)
    stores = stores or ps.stores_copy(spark, tables_dir, model, executed_at)
    run = run_training(spark, tables_dir, stores, model, threshold=threshold, run_id=run_id)
    rows = xt.date_window_extract(read_table(spark, tables_dir, "feature_rows"), executed_at, days)
    scored, version = score_with_default(spark, sc.with_entity(rows), stores, model, "accuracy", threshold)
    path = run_dir(spark, "scored")
    sc.latest_per_entity(scored).select("entity_id", "score", threshold_label(F.col("score"), cutoff).alias("y_pred")).write.parquet(path)
    written = spark.read.parquet(path)
    st.write_run(stores.predictions, written.select("entity_id", "y_pred"), executed_at, window_sec, model,
                 ps.model_id_of(stores.metrics(spark), model), version)
    return written.select("entity_id", "score", "y_pred", F.lit(version).alias("model_version_id"),
                          F.lit(float(run.metrics["accuracy"])).alias("holdout_accuracy"))


def rolling_backtest(spark: SparkSession, tables_dir: str, first: str = "2025-01-29", last: str = "2025-03-19",
                     every: int = 7, train_days: int = 28, test_days: int = 7) -> DataFrame:
    """How a model retrained every ``every`` days does on the days that follow, against always predicting one label."""
    ensure_utc(spark)
    begin, end = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    cuts = [begin + dt.timedelta(days=d) for d in range(0, (end - begin).days + 1, every)]
    return bt.rolling_backtest(read_table(spark, tables_dir, "feature_rows"), DEFAULT_SPEC, cuts, train_days, test_days)


def explain_trained_model(spark: SparkSession, tables_dir: str, executed_at: str = "2025-03-01", artifact: str | None = None) -> DataFrame:
    """Explain a saved model's scores of a day's customers; without an artifact a model is trained first."""
    ensure_utc(spark)
    rows = read_table(spark, tables_dir, "feature_rows")
    train = rows.where(xt.in_window("ts", *TRAINING))
    path = artifact or tr.save_model(tr.fit_classifier(train, DEFAULT_SPEC), run_dir(spark, "models"))
    saved = tr.load_model(path)
    latest = ps_scoring.batch_input(spark, tables_dir, executed_at)
    features = STANDARD_SCORER.all_features
    return ex.explain_model(latest, lambda mixed: tr.apply_model(saved, mixed, keep=("entity_id", "coalition")),
                            ex.baseline_row(train, STANDARD_SCORER), features)


def monitored_batch_score(spark: SparkSession, tables_dir: str, executed_at: str = "2025-03-01", days: int = 1,
                          scorer: LogitScorer = STANDARD_SCORER) -> DataFrame:
    """One pass over a frozen scoring input giving scores, explanations, profiles, distances and anomalies.

    Returns the scored rows with their explanations; the input's profile, its
    skew against training, its drift against the previous period of equal
    length, and the anomaly rows are written beside them in the run folder.
    """
    ensure_utc(spark)
    rid = uuid.uuid4().hex[:12]
    folder = run_dir(spark, "monitored", rid)
    rows = read_table(spark, tables_dir, "feature_rows")
    lo, hi = xt.window_bounds(executed_at, days)
    rows.where(xt.in_window("ts", lo, hi)).write.parquet(f"{folder}/input")
    frozen = spark.read.parquet(f"{folder}/input")
    train = rows.where(xt.in_window("ts", *TRAINING))
    previous = rows.where(xt.in_window("ts", lo - dt.timedelta(days=days), lo))
    bins = mon.fit_bins(train, DEFAULT_SPEC)
    ref = ex.baseline_row(train, scorer)

    keyed = sc.with_entity(frozen).withColumn("score", scorer.score())
    phi = ex.sampled_shapley(keyed, scorer, ref, scorer.all_features)
    scored = keyed.select("entity_id", "ts", "score", threshold_label(F.col("score")).alias("y_pred"),
                          ex.explanation_column(phi, scorer.all_features).alias("explanation"))
    scored.write.parquet(f"{folder}/scores")
    mon.histogram(frozen, DEFAULT_SPEC, bins).write.parquet(f"{folder}/profile")
    distances = (mon.skew(train, frozen, DEFAULT_SPEC, bins).select(F.lit(mon.SKEW).alias("kind"), "feature", "distance")
                 .unionByName(mon.skew(previous, frozen, DEFAULT_SPEC, bins)
                              .select(F.lit(mon.DRIFT).alias("kind"), "feature", "distance"))
                 .unionByName(ex.attribution_skew(train, frozen, scorer, ref)
                              .select(F.lit(mon.ATTRIBUTION_SKEW).alias("kind"), "feature", "distance")))
    distances.write.parquet(f"{folder}/distances")
    stored = spark.read.parquet(f"{folder}/distances")
    mon.anomalies(stored, read_table(spark, tables_dir, "monitor_thresholds")).write.parquet(f"{folder}/anomalies")
    return spark.read.parquet(f"{folder}/scores")
