"""Repeats in the prediction store and in truth: keep one per key, count and audit the rest.

All three operators are hash aggregates with partial aggregation, so a hot
key is combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.keys import key_as_text
from tidemark.sources.extract import DateLike, in_window

RUN = ("model_name", "execution_day")


def dedup_predictions(store: DataFrame, run: tuple[str, ...] = RUN) -> DataFrame:
    """One row per run and entity: the largest y_pred, then the smallest version, window, model_id, type.

    Rows with a null entity are dropped.  ``dropped`` counts the entity's
    other rows in that run.
    """
    rest = [c for c in store.columns if c not in (*run, "entity_id")]
    order = ["y_pred", "model_version_id", "prediction_window_sec", "model_id", "prediction_type"]
    tail = [c for c in rest if c not in order]
    ranked = F.struct((-F.col("y_pred")).alias("neg_y_pred"),
                      *[F.col(c) for c in order[1:]], *[F.col(c) for c in tail], F.col("y_pred"))
    best = (store.where(F.col("entity_id").isNotNull())
            .groupBy(*run, "entity_id")
            .agg(F.min(ranked).alias("_r"), F.count(F.lit(1)).alias("_n")))
    return best.select(*[F.col(f"_r.{c}").alias(c) if c in rest else F.col(c) for c in store.columns],
                       (F.col("_n") - 1).alias("dropped"))


def duplicate_report(store: DataFrame, truth: DataFrame, lo: DateLike, hi: DateLike,
                     truth_key: str = "customer_id") -> DataFrame:
    """Rows a keep-one-per-entity step would drop, per store run and for the truth window.

    scope, run_key ('model_name/yyyy-MM-dd' or 'window'), rows, distinct_keys, dropped.
    Counting is two-level (per key, then per scope), never a global distinct.
    """
    per_key = (store.groupBy("model_name", "execution_day", "entity_id")
               .agg(F.count("entity_id").alias("c")))
    runs = (per_key.groupBy("model_name", "execution_day")
            .agg(F.sum("c").cast("long").alias("rows"), F.count("entity_id").alias("distinct_keys"))
            .select(F.lit("predictions").alias("scope"),
                    F.concat_ws("/", "model_name", F.date_format("execution_day", "yyyy-MM-dd")).alias("run_key"),
                    "rows", "distinct_keys"))
    t = truth.where(F.col(truth_key).isNotNull() & in_window("observed_at", lo, hi))
    t_keys = t.groupBy(key_as_text(t, truth_key).alias("k")).agg(F.count(F.lit(1)).alias("c"))
    win = (t_keys.agg(F.sum("c").alias("rows"), F.count(F.lit(1)).alias("distinct_keys"))
           .select(F.lit("ground_truth").alias("scope"), F.lit("window").alias("run_key"),
                   F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
                   F.col("distinct_keys").cast("long").alias("distinct_keys")))
    both = runs.unionByName(win)
    return both.withColumn("dropped", F.col("rows") - F.col("distinct_keys"))


def store_key_audit(store: DataFrame) -> DataFrame:
    """Keys (entity, execution date, model) stored more than once, and whether the copies disagree on y_pred."""
    keys = ("entity_id", "prediction_execution_date", "model_name")
    g = (store.where(F.col("entity_id").isNotNull()).groupBy(*keys)
         .agg(F.count(F.lit(1)).alias("copies"),
              (F.min("y_pred") != F.max("y_pred")).alias("conflicting")))
    return g.where(F.col("copies") > 1)


def distinct_requests(requests: DataFrame, key: str = "request_id") -> DataFrame:
    """Serving requests with client retries (exact copies sharing a request id) once."""
    return requests.dropDuplicates([key])
