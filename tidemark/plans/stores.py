"""Jobs that write: the prediction store, metric histories, snapshots, staging and exports.

Every job works on its own copy of the stores under the session's shared
folder (``spark.checkpoint.dir``) and returns what it reads back.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import evaluation as ev

from tidemark.operators import monitoring as mon
from tidemark.operators import stores as st
from tidemark.plans import evaluation as pe
from tidemark.plans import monitoring as pm
from tidemark.plans import scoring as ps
from tidemark.session import ensure_utc, run_dir
from tidemark.sources import extract as xt
from tidemark.sources import staging as sg
from tidemark.sources.tables import read_table


def store_copy(spark: SparkSession, tables_dir: str) -> st.PredictionStore:
    """A private, partitioned copy of the prediction table to update."""
    ensure_utc(spark)
    return st.PredictionStore.create(spark, run_dir(spark, "store"), read_table(spark, tables_dir, "predictions"))


def metrics_store_copy(spark: SparkSession, tables_dir: str) -> str:
    ensure_utc(spark)
    return st.new_metrics_store(spark, run_dir(spark, "train_metrics"), read_table(spark, tables_dir, "train_metrics"))


@dataclass(frozen=True)
class ModelStores:
    """The records that training and scoring act on: folders of training runs and train metrics, and the predictions."""

    training_runs: str
    train_metrics: str
    predictions: st.PredictionStore

    def runs(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.training_runs)

    def metrics(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(st.TRAIN_METRICS_SCHEMA).parquet(self.train_metrics)


def model_id_of(train_metrics: DataFrame, model: str) -> str:
    """The id in a model's latest train metrics; a model without any goes by its name."""
    latest = train_metrics.where(F.col("model_name") == model).agg(F.max_by("model_id", "timestamp")).first()[0]
    return latest or model


def stores_copy(spark: SparkSession, tables_dir: str, model: str, executed_at: str | None = None) -> ModelStores:
    """Private copies of the stores; of the predictions only the partition that a run at ``executed_at`` replaces."""
    ensure_utc(spark)
    runs = run_dir(spark, "training_runs")
    read_table(spark, tables_dir, "training_runs").write.parquet(runs)
    day = F.lit(executed_at).cast("date")
    rows = read_table(spark, tables_dir, "predictions").where((F.col("model_name") == model) & (F.col("execution_day") == day))
    return ModelStores(runs, metrics_store_copy(spark, tables_dir), st.PredictionStore.create(spark, run_dir(spark, "store"), rows))


def run_identity(store_rows: DataFrame, model: str) -> dict:
    """The model_id and version most of a model's stored rows carry."""
    row = (store_rows.where(F.col("model_name") == F.lit(model))
           .groupBy("model_id", "model_version_id").count().orderBy(F.col("count").desc()).first())
    if row is None:
        raise LookupError(f"no stored rows for {model!r}")
    return {"model_id": row["model_id"], "model_version_id": row["model_version_id"]}


def write_predictions(spark: SparkSession, tables_dir: str, model: str = "purchase_propensity",
                      day: str = "2025-02-07", window_sec: int = 86400) -> DataFrame:
    """Recommit a run appended twice: one row per entity, the run's partition replaced."""
    store = store_copy(spark, tables_dir)
    run = store.partition(model, day)
    ident = run_identity(run, model)
    part, _ = st.write_run(store, run.select("entity_id", "y_pred"), day, window_sec, model,
                           ident["model_id"], ident["model_version_id"])
    return part


WRITE_PREDICTIONS_SQL = """
SELECT max(y_pred) AS y_pred, TIMESTAMPTZ '2025-02-07 00:00:00+00' AS prediction_execution_date,
       CAST(86400 AS BIGINT) AS prediction_window_sec, entity_id, 'batch' AS prediction_type,
       any_value(model_version_id) AS model_version_id, 'purchase_propensity' AS model_name,
       any_value(model_id) AS model_id, DATE '2025-02-07' AS execution_day
FROM predictions
WHERE model_name = 'purchase_propensity' AND execution_day = DATE '2025-02-07' AND entity_id IS NOT NULL
GROUP BY entity_id
"""


def oos_pairs(spark: SparkSession, tables_dir: str, model: str = pe.MODEL,
              window: tuple[str, str] = pe.WINDOW) -> DataFrame:
    return pe.matched_pairs(spark, tables_dir, model, window)


def backfill_ground_truth(spark: SparkSession, tables_dir: str, model: str = pe.MODEL,
                          window: tuple[str, str] = pe.WINDOW) -> DataFrame:
    """The store after setting y_actual from the window's matched pairs."""
    store = store_copy(spark, tables_dir)
    out = st.backfill_ground_truth(store, st.one_per_key(oos_pairs(spark, tables_dir, model, window)))
    return out.select(*ev.STORE_COLUMNS, "y_actual")


BACKFILL_GROUND_TRUTH_SQL = (
    f"WITH pairs AS ({pe.MATCH_GROUND_TRUTH_SQL}), "
    "k AS (SELECT DISTINCT entity_id, prediction_execution_date, model_name, y_actual FROM pairs) "
    "SELECT p.*, k.y_actual FROM predictions p LEFT JOIN k "
    "ON p.entity_id = k.entity_id AND p.prediction_execution_date = k.prediction_execution_date "
    "AND p.model_name = k.model_name")


def attach_explanations(spark: SparkSession, tables_dir: str, model: str = "purchase_propensity",
                        executed_at: str = "2025-03-01", enable_explanation: bool = True) -> DataFrame:
    """Each entity's explanation as JSON on one run's stored rows, when enabled."""
    store = store_copy(spark, tables_dir)
    if enable_explanation:
        explained = ps.max_explanation(spark, tables_dir, day=(xt.utc_midnight(executed_at)
                                                               - dt.timedelta(days=1)).date().isoformat())
        by_entity = explained.select("entity_id", st.explanation_json().alias("explanation"))
        out = st.attach_to_run(store, model, executed_at, "explanation", by_entity=by_entity)
    else:
        out = store.read()
    return out.select(*ev.STORE_COLUMNS, "explanation")


def anomaly_report_text(found: DataFrame) -> str:
    """The run-wide anomaly list as JSON text, sorted by kind then feature; '[]' when none.

    The list has at most one entry per monitored (kind, feature), so it is a
    small scalar summary.
    """
    return found.agg(mon.anomaly_report(found)).first()[0] or "[]"


def attach_feature_skew(spark: SparkSession, tables_dir: str, model: str = "purchase_propensity",
                        executed_at: str = "2025-03-01", enable_drift_monitoring: bool = True) -> DataFrame:
    """One run-wide anomaly list as JSON on one run's stored rows, when enabled."""
    store = store_copy(spark, tables_dir)
    if enable_drift_monitoring:
        report = anomaly_report_text(pm.threshold_anomalies(spark, tables_dir))
        out = st.attach_to_run(store, model, executed_at, "feature_skew", value=F.lit(report))
    else:
        out = store.read()
    return out.select(*ev.STORE_COLUMNS, "feature_skew")


def write_train_metrics(spark: SparkSession, tables_dir: str, run_id: str | None = None,
                        model_id: str | None = None, model_version_id: str | None = None,
                        clock: dt.datetime | None = None) -> DataFrame:
    """Append a run's holdout metrics (non-finite values as -1) to the train-metrics store."""
    ensure_utc(spark)
    runs = read_table(spark, tables_dir, "training_runs")
    run = (ps.latest_run(spark, tables_dir, "purchase_propensity") if run_id is None
           else runs.where(F.col("run_id") == F.lit(run_id)).first().asDict())
    model = run["model_name"]
    if model_version_id is None:
        versions = ps.model_versions(spark, tables_dir)
        model_version_id = str(versions.where(F.col("run_id") == F.lit(run["run_id"])).first()["version"])
    if model_id is None:
        model_id = run_identity(read_table(spark, tables_dir, "predictions"), model)["model_id"]
    t = clock or st.utc_now()
    path = metrics_store_copy(spark, tables_dir)
    row = spark.createDataFrame([(model_id, str(model_version_id), model, t, run["holdout_metrics"])],
                                st.TRAIN_METRICS_SCHEMA)
    row = row.withColumn("metrics", st.finite_metrics_json(F.col("metrics")))
    return st.append_rows(spark, path, row, st.TRAIN_METRICS_SCHEMA)


def oos_history_rows(results: DataFrame, train_metrics: DataFrame, model_name: str,
                     clock: dt.datetime) -> DataFrame:
    """One history row per evaluated version beside its latest training metrics; none is an error."""
    versions = results.select("model_id", "model_version_id", F.lit(model_name).alias("model_name"))
    base = ev.baseline_metrics_lookup(versions, train_metrics)
    checked = base.collect()
    missing = [(r.model_id, r.model_version_id) for r in checked if r.status == "missing"]
    if missing:
        raise LookupError(f"no training metrics for versions {missing}; nothing written")
    several = [(r.model_id, r.model_version_id) for r in checked if r.status == "several"]
    if several:
        st.log.warning("several training-metric rows for %s; the latest is used", several)
    oos = results.select("model_id", "model_version_id", F.to_json(F.struct(
        "accuracy", "precision", "recall", "f1")).alias("oos_metrics"))
    return (base.join(oos, ["model_id", "model_version_id"])
            .select("model_id", "model_version_id", "model_name", F.lit(clock).cast("timestamp").alias("timestamp"),
                    F.col("metrics").alias("train_metrics"), "oos_metrics"))


def write_oos_metrics(spark: SparkSession, tables_dir: str, model: str = pe.MODEL,
                      window: tuple[str, str] = pe.WINDOW, clock: dt.datetime | None = None) -> DataFrame:
    """Appended history rows: each evaluated version's OOS metrics beside its training metrics."""
    results = ev.evaluate_pairs(oos_pairs(spark, tables_dir, model, window))
    rows = oos_history_rows(results, read_table(spark, tables_dir, "train_metrics"), model, clock or st.utc_now())
    path = run_dir(spark, "oos_metrics")
    return st.append_rows(spark, path, rows, st.OOS_METRICS_SCHEMA)


STAGING_SCHEMA = T.StructType([
    T.StructField("y_pred", T.DoubleType()), T.StructField("entity_id", T.StringType()),
    T.StructField("prediction_execution_date", T.TimestampType()), T.StructField("model_name", T.StringType())])


def typed_staging_load(spark: SparkSession, tables_dir: str, model: str = "purchase_propensity",
                       day: str = "2025-02-07") -> DataFrame:
    """A run's rows loaded into a staging table of declared schema, all or nothing."""
    ensure_utc(spark)
    rows = read_table(spark, tables_dir, "predictions").where(
        (F.col("model_name") == F.lit(model)) & (F.col("execution_day") == F.lit(day)))
    return sg.typed_staging_load(spark, rows, STAGING_SCHEMA, run_dir(spark, "staging_table"))


TYPED_STAGING_LOAD_SQL = """
SELECT y_pred, entity_id, prediction_execution_date, model_name FROM predictions
WHERE model_name = 'purchase_propensity' AND execution_day = DATE '2025-02-07'
"""


def snapshot_scoring_input(spark: SparkSession, tables_dir: str, base: str = "2025-03-01", days: int = 1,
                           run_id: str | None = None, prefix: str = "scoring_input") -> DataFrame:
    """The run's extract frozen in a new table named from the prefix and run id."""
    ensure_utc(spark)
    rid = run_id or uuid.uuid4().hex[:12]
    rows = xt.date_window_extract(read_table(spark, tables_dir, "feature_rows"), base, days)
    name = sg.snapshot_table(spark, rows, prefix, rid, run_dir(spark, "snapshots", rid))
    return spark.table(name)


SNAPSHOT_SCORING_INPUT_SQL = """
SELECT * FROM feature_rows
WHERE ts >= TIMESTAMPTZ '2025-02-28 00:00:00+00' AND ts < TIMESTAMPTZ '2025-03-01 00:00:00+00'
"""


def register_dataset(spark: SparkSession, name: str, location: str, fmt: str) -> DataFrame:
    """Record a named dataset (name, format, location, time) in the shared dataset registry."""
    from tidemark.session import shared_dir
    path = f"{shared_dir(spark)}/datasets"
    row = spark.createDataFrame([(name, fmt, location, st.utc_now())],
                                "name string, format string, location string, registered_at timestamp")
    row.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def export_training_data(spark: SparkSession, tables_dir: str, window: tuple[str, str] = ("2025-01-01", "2025-02-01"),
                         fmt: str = "parquet", destination: str | None = None,
                         table: str = "training_data") -> DataFrame:
    """Training rows of the window written as files (overwriting), with a table over them."""
    ensure_utc(spark)
    rows = read_table(spark, tables_dir, "feature_rows").where(xt.in_window("ts", *window))
    location = destination or run_dir(spark, "exports")
    out = sg.export_table(spark, rows, location, table, fmt)
    register_dataset(spark, table, location, fmt)
    return out


EXPORT_TRAINING_DATA_SQL = """
SELECT * FROM feature_rows
WHERE ts >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2025-02-01 00:00:00+00'
"""

PAIRS_SCHEMA = T.StructType([
    T.StructField("y_actual", T.DoubleType()), T.StructField("y_pred", T.DoubleType()),
    T.StructField("entity_id", T.StringType()), T.StructField("prediction_execution_date", T.TimestampType()),
    T.StructField("model_name", T.StringType()), T.StructField("model_id", T.StringType()),
    T.StructField("model_version_id", T.StringType())])


def write_pairs(spark: SparkSession, pairs: DataFrame, path: str) -> DataFrame:
    """Write pairs as Parquet (replacing earlier files there) and read them back typed."""
    pairs.select(*PAIRS_SCHEMA.fieldNames()).write.mode("overwrite").parquet(path)
    return spark.read.schema(PAIRS_SCHEMA).parquet(path)


def pairs_parquet_roundtrip(spark: SparkSession, tables_dir: str, model: str = pe.MODEL,
                            window: tuple[str, str] = pe.WINDOW) -> DataFrame:
    """The matched pairs written to Parquet and read back with declared types."""
    return write_pairs(spark, oos_pairs(spark, tables_dir, model, window), run_dir(spark, "pairs"))


PAIRS_PARQUET_ROUNDTRIP_SQL = (
    f"SELECT y_actual, y_pred, entity_id, prediction_execution_date, model_name, model_id, model_version_id "
    f"FROM ({pe.MATCH_GROUND_TRUTH_SQL})")


def evaluate_oos(spark: SparkSession, tables_dir: str, model: str = pe.MODEL,
                 window: tuple[str, str] = pe.WINDOW) -> DataFrame:
    """Unrounded metrics per version computed from the written pairs file."""
    pairs = pairs_parquet_roundtrip(spark, tables_dir, model, window)
    return ev.evaluate_pairs(pairs)


EVALUATE_OOS_SQL = pe.OOS_VERSION_METRICS_SQL


