"""The prediction store and the metric histories, as Parquet datasets.

The prediction store is partitioned by ``model_name`` and ``execution_day``
(the UTC date of ``prediction_execution_date``).  A run owns one partition:
writing a run replaces exactly that partition, so a rerun leaves no repeated
keys.  Keyed updates (truth backfill, explanations, skew reports) rewrite
only the partitions that hold matched rows.  Whatever a change covers, readers
see it whole or not at all; see ``PredictionStore``.

The train-metrics and out-of-sample-metrics stores are append-only.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import math
import uuid
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.evaluation import STORE_COLUMNS
from tidemark.session import file_system
from tidemark.sources.extract import DateLike, utc_instant, utc_midnight

log = logging.getLogger(__name__)

PARTITION = ("model_name", "execution_day")
KEY = ("entity_id", "prediction_execution_date", "model_name")

STORE_SCHEMA = T.StructType([
    T.StructField("y_pred", T.DoubleType()),
    T.StructField("prediction_execution_date", T.TimestampType()),
    T.StructField("prediction_window_sec", T.LongType()),
    T.StructField("entity_id", T.StringType()),
    T.StructField("prediction_type", T.StringType()),
    T.StructField("model_version_id", T.StringType()),
    T.StructField("model_id", T.StringType()),
    T.StructField("y_actual", T.DoubleType()),
    T.StructField("explanation", T.StringType()),
    T.StructField("feature_skew", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("execution_day", T.DateType()),
])
ANNOTATIONS = ("y_actual", "explanation", "feature_skew")
FULL_COLUMNS = (*STORE_COLUMNS, *ANNOTATIONS)

TRAIN_METRICS_SCHEMA = "model_id string, model_version_id string, model_name string, timestamp timestamp, metrics string"
OOS_METRICS_SCHEMA = ("model_id string, model_version_id string, model_name string, timestamp timestamp, "
                      "train_metrics string, oos_metrics string")


class DuplicateKeyError(ValueError):
    """An update source holds one key twice; applying it would be ambiguous."""


class ConcurrentWriteError(RuntimeError):
    """Two jobs changed one store at the same time; the later one can run again."""


class PredictionStore:
    """A partitioned Parquet prediction store at ``path``.

    Written files never change.  Each write puts its partitions in a folder of its own,
    ``run=.../model_name=.../execution_day=...``, and then commits: one small file, moved into place
    when complete, lists the folder of every partition from then on.  A reader takes the newest
    commit, so it sees a change whole or not at all, and a failed job leaves the store as it was.  A table read
    before a commit keeps its rows.  Writers take turns: of two commits at one moment, the later fails.
    Folders that no commit needs any more stay until their owner deletes them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _latest(self) -> tuple[int, dict]:
        """Number and content of the newest commit; 0 and an empty store before the first."""
        files, folder = file_system(self.spark, f"{self.path}/_commits")
        names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
        numbers = [int(name) for name in names if name.isdigit()]
        if not numbers:
            return 0, {"folders": {}, "notes": {}}
        stream = files.open(file_system(self.spark, f"{self.path}/_commits/{max(numbers):012}")[1])
        try:
            return max(numbers), json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def _commit(self, number: int, content: dict) -> None:
        files, target = file_system(self.spark, f"{self.path}/_commits/{number:012}")
        draft = file_system(self.spark, f"{self.path}/_commits/.{uuid.uuid4().hex}")[1]
        stream = files.create(draft)
        stream.write(bytearray(json.dumps(content).encode()))
        stream.close()
        if files.exists(target) or not files.rename(draft, target):
            raise ConcurrentWriteError(f"another job changed {self.path} at the same time")

    def _partition_key(self, model_name: str | None, day: DateLike) -> str:
        """A partition's folder as Spark names it."""
        names = self.spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
        model = names.escapePathName(model_name) if model_name else names.DEFAULT_PARTITION_NAME()
        return f"model_name={model}/execution_day={utc_instant(day).date().isoformat()}"

    @property
    def notes(self) -> dict[str, str]:
        """What jobs noted with their commits, such as how far labels are filled in."""
        return self._latest()[1]["notes"]

    def read(self, partitions: Iterable[tuple[str, DateLike]] | None = None) -> DataFrame:
        """All rows, or those of the given (model, day) partitions, with the full column set
        (annotations null until filled).  No other partition's files are listed or read."""
        folders = self._latest()[1]["folders"]
        if partitions is not None:
            keys = {self._partition_key(*p) for p in partitions}
            folders = {key: folder for key, folder in folders.items() if key in keys}
        if not folders:
            return self.spark.createDataFrame([], STORE_SCHEMA).select(*FULL_COLUMNS)
        df = self.spark.read.schema(STORE_SCHEMA).option("basePath", self.path).parquet(
            *[f"{self.path}/{folder}/{key}" for key, folder in sorted(folders.items())])
        return df.select(*FULL_COLUMNS)

    def partition(self, model_name: str, day: DateLike) -> DataFrame:
        return self.read([(model_name, day)])

    @staticmethod
    def conform(rows: DataFrame) -> DataFrame:
        """Rows with every store column in store order; missing annotations become null."""
        cols = []
        for field in STORE_SCHEMA.fields:
            if field.name in rows.columns:
                cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
            elif field.name in ANNOTATIONS:
                cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            else:
                raise ValueError(f"store rows lack column {field.name!r}")
        return rows.select(*cols)

    def replace_partitions(self, rows: DataFrame, clear: Iterable[tuple[str, DateLike]] = (),
                           notes: Mapping[str, str] | None = None) -> None:
        """Replace the partitions present in ``rows``, and empty those in ``clear`` that are not, as one change.

        ``rows`` may be computed from the store itself.  Adaptive execution joins small partitions
        into few files and splits a large one over several tasks.
        """
        folder = f"run=r{uuid.uuid4().hex}"
        self.conform(rows).hint("rebalance", *PARTITION).write.partitionBy(*PARTITION).parquet(f"{self.path}/{folder}")
        files, pattern = file_system(self.spark, f"{self.path}/{folder}/model_name=*/execution_day=*")
        written = ["/".join(f.getPath().toString().rsplit("/", 2)[1:]) for f in files.globStatus(pattern) or []]
        number, content = self._latest()
        cleared = {self._partition_key(*p) for p in clear}
        kept = {key: place for key, place in content["folders"].items() if key not in cleared}
        self._commit(number + 1, {"folders": kept | dict.fromkeys(written, folder), "notes": content["notes"] | dict(notes or {})})

    @classmethod
    def create(cls, spark: SparkSession, path: str, rows: DataFrame) -> "PredictionStore":
        """Write a new store from existing prediction rows (for example an exported table)."""
        store = cls(spark, path)
        if store._latest()[0]:
            raise FileExistsError(f"there is a store at {path}")
        store.replace_partitions(rows)
        return store


def write_run(store: PredictionStore, labels: DataFrame, executed_at: DateLike, window_sec: int,
              model_name: str, model_id: str, model_version_id: str,
              prediction_type: str = "batch", annotations: Sequence[str] = ()) -> tuple[DataFrame, int]:
    """Commit one run's labels (entity_id, y_pred, and any ``annotations`` columns) as the run's partition.

    Null entities are rejected; per entity the row with the largest y_pred is
    kept.  The run is written once, annotations included; a run without rows
    empties the partition.  Returns the partition read back and the number of
    repeated entity rows dropped.
    """
    from tidemark.operators.scoring import stamp_predictions
    extra = [a for a in annotations if a in ANNOTATIONS]
    valid = labels.where(F.col("entity_id").isNotNull())
    one = valid.groupBy("entity_id").agg(F.max(F.struct("y_pred", *extra)).alias("_b"))
    stamped = stamp_predictions(one.select("entity_id", "_b.*"), executed_at, window_sec, model_name, model_id,
                                model_version_id, prediction_type, keep=extra)
    store.replace_partitions(stamped, clear=[(model_name, utc_midnight(executed_at))])
    written = store.partition(model_name, utc_midnight(executed_at))
    dropped = valid.count() - written.count()
    if dropped:
        log.warning("dropped %d repeated entity rows from run %s/%s", dropped, model_name, executed_at)
    return written.select(*STORE_COLUMNS, *extra), dropped


def touched_rows(store: PredictionStore, updates: DataFrame) -> DataFrame:
    """Store rows of the partitions that the updates touch: at most one (model, day) pair each comes to the driver."""
    return store.read([tuple(p) for p in updates.select(*PARTITION).distinct().collect() if p["execution_day"]])


def _check_unique(updates: DataFrame, keys: Sequence[str]) -> None:
    dup = updates.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"update source holds key {dup[0].asDict()} more than once")


def one_per_key(pairs: DataFrame) -> DataFrame:
    """The distinct keys of the pairs with their ``y_actual``: repeated predictions share one truth."""
    return pairs.select(*KEY, "y_actual").distinct()


def backfill_ground_truth(store: PredictionStore, pairs: DataFrame) -> DataFrame:
    """Set y_actual on (entity_id, prediction_execution_date, model_name) from the pairs.

    Other rows keep their values, nothing is inserted, repeated store rows all
    receive the value, and running twice gives the same store.  A key that
    occurs twice in the pairs is an error and changes nothing; ``one_per_key``
    reduces pairs of repeated predictions.
    Returns the whole store read back.
    """
    updates = pairs.select(*KEY, F.col("y_actual").cast("double").alias("_new"))
    updates = updates.where(F.col("entity_id").isNotNull())
    _check_unique(updates, KEY)
    updates = updates.withColumn("execution_day", F.to_date("prediction_execution_date"))
    merged = touched_rows(store, updates).join(updates.drop("execution_day"), list(KEY), "left")
    merged = merged.withColumn("y_actual", F.coalesce(F.col("_new"), F.col("y_actual"))).drop("_new")
    store.replace_partitions(merged)
    return store.read()


def attach_to_run(store: PredictionStore, model_name: str, executed_at: DateLike, column: str,
                  value: Column | None = None, by_entity: DataFrame | None = None) -> DataFrame:
    """Set ``column`` on one run's rows: one value for all, or per entity from ``by_entity``.

    ``by_entity`` has entity_id and ``column`` (one row per entity).  Rows of
    other runs are untouched.  Returns the whole store read back.
    """
    day = utc_midnight(executed_at)
    rows = store.partition(model_name, day)
    if by_entity is not None:
        _check_unique(by_entity.select("entity_id"), ["entity_id"])
        src = by_entity.select("entity_id", F.col(column).alias("_new"))
        rows = rows.join(src, "entity_id", "left").withColumn(column, F.col("_new")).drop("_new")
    else:
        rows = rows.withColumn(column, value)
    if not rows.isEmpty():
        store.replace_partitions(rows)
    return store.read()


def explanation_json(column: str = "explanation") -> Column:
    """An explanation list as JSON text: [{"feature": ..., "value": ...}, ...]."""
    return F.to_json(F.col(column))


def clean_metrics(metrics: Mapping[str, object]) -> dict[str, float]:
    """Metric values as floats; anything that is not a finite number becomes -1."""
    out = {}
    for k, v in metrics.items():
        try:
            f = float(v)
        except (TypeError, ValueError):
            f = -1.0
        out[str(k)] = f if math.isfinite(f) else -1.0
    return out


def finite_metrics_json(metrics_json: Column) -> Column:
    """The same JSON object with every non-finite value replaced by -1 (computed in the JVM)."""
    texts, numbers = (F.from_json(metrics_json, f"map<string,{kind}>") for kind in ("string", "double"))
    m = F.coalesce(F.transform_values(texts, lambda k, v: v.try_cast("double")), numbers)  # a bare NaN is read as a number only
    fixed = F.transform_values(m, lambda k, v: F.when(
        v.isNull() | F.isnan(v) | (F.abs(v) == F.lit(float("inf"))), F.lit(-1.0)).otherwise(v))
    return F.to_json(fixed)


def append_rows(spark: SparkSession, path: str, rows: DataFrame, schema: str) -> DataFrame:
    """Append rows to an append-only Parquet store and return the whole store read back."""
    rows.write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def new_metrics_store(spark: SparkSession, path: str, rows: DataFrame) -> str:
    """Create an append-only metrics store holding ``rows``."""
    rows.write.mode("errorifexists").parquet(path)
    return path


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def metrics_text(metrics: Mapping[str, float]) -> str:
    return json.dumps(clean_metrics(metrics), sort_keys=False)
