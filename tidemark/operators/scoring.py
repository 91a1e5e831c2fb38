"""Scoring tables with a model and turning scores into stored predictions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.keys import trimmed_key
from tidemark.functions.scoring import DEFAULT_CUTOFF, LogitScorer, score_frame, threshold_label
from tidemark.sources.extract import DateLike, utc_midnight

#: Largest number of rows handed to a predict function at once.
CHUNK_ROWS = 500


def select_features(rows: DataFrame, features: Sequence[str], key: str = "customer_id") -> DataFrame:
    """The key, then the listed features in the listed order; a missing name is an error."""
    missing = [f for f in [key, *features] if f not in rows.columns]
    if missing:
        raise ValueError(f"features missing from the input: {missing}")
    return rows.select(key, *features)


def exclude_fields(rows: DataFrame, scorer: LogitScorer, excluded: Sequence[str],
                   keep: Sequence[str] = ("customer_id", "ts")) -> DataFrame:
    """Score from the non-excluded columns only; excluded fields stay on the output row."""
    return score_frame(rows, scorer, exclude=excluded).select(*keep, "score")


def label_scores(scored: DataFrame, cutoff: float = DEFAULT_CUTOFF, score: str = "score") -> DataFrame:
    return scored.withColumn("y_pred", threshold_label(F.col(score), cutoff))


def with_entity(rows: DataFrame, key: str = "customer_id") -> DataFrame:
    """entity_id = the key with surrounding white space removed; null or empty keys are dropped."""
    return rows.withColumn("entity_id", trimmed_key(F.col(key))).where(F.col("entity_id").isNotNull())


def latest_per_entity(scored: DataFrame, ts: str = "ts", score: str = "score") -> DataFrame:
    """One row per entity: the latest ts, ties the highest score (partial aggregate, skew-safe)."""
    cols = [c for c in scored.columns if c != "entity_id"]
    best = scored.groupBy("entity_id").agg(F.max(F.struct(F.col(ts), F.col(score), *[
        F.col(c).alias(f"_c_{c}") for c in cols])).alias("_b"))
    return best.select("entity_id", *[F.col(f"_b._c_{c}").alias(c) for c in cols])


def stamp_predictions(labels: DataFrame, executed_at: DateLike, window_sec: int, model_name: str,
                      model_id: str, model_version_id: str, prediction_type: str = "batch",
                      keep: Sequence[str] = ()) -> DataFrame:
    """Add the run's stamps: execution date at midnight of the execution day, window, type, identity.

    Columns named in ``keep`` are carried after the store columns.
    """
    day = utc_midnight(executed_at)
    return labels.select(
        F.col("y_pred").cast("double").alias("y_pred"),
        F.lit(day).cast("timestamp").alias("prediction_execution_date"),
        F.lit(int(window_sec)).cast("long").alias("prediction_window_sec"),
        F.col("entity_id").cast("string").alias("entity_id"),
        F.lit(prediction_type).alias("prediction_type"),
        F.lit(str(model_version_id)).alias("model_version_id"),
        F.lit(model_name).alias("model_name"),
        F.lit(str(model_id)).alias("model_id"),
        F.lit(day.date()).alias("execution_day"),
        *keep,
    )


def batch_score(rows: DataFrame, scorer: LogitScorer, model_version_id: str,
                keep: Sequence[str] = ("customer_id", "ts")) -> DataFrame:
    """keep..., score, model_version_id for every input row (null keys included)."""
    return score_frame(rows, scorer).select(*keep, "score", F.lit(str(model_version_id)).alias("model_version_id"))


PredictFn = Callable[[pd.DataFrame], Sequence[float] | np.ndarray]


def chunked_predict(rows: DataFrame, predict: PredictFn, features: Sequence[str],
                    keep: Sequence[str] = ("entity_id",), chunk_rows: int = CHUNK_ROWS,
                    out: str = "score") -> DataFrame:
    """Apply an arbitrary batch ``predict`` to chunks of at most ``chunk_rows`` rows.

    Runs in every partition through Arrow batches (``mapInPandas``): no data
    passes through the driver and the result does not depend on chunk size or
    partitioning.  A predict function returning the wrong number of scores is
    an error.
    """
    if chunk_rows < 1:
        raise ValueError("chunk_rows must be positive")
    feats, kept = list(features), list(keep)
    schema = T.StructType([rows.schema[c] for c in kept] + [T.StructField(out, T.DoubleType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), chunk_rows):
                chunk = batch.iloc[start:start + chunk_rows]
                scores = np.asarray(predict(chunk[feats].reset_index(drop=True)), dtype="float64")
                if scores.shape != (len(chunk),):
                    raise ValueError(f"predict returned {scores.shape} scores for {len(chunk)} rows")
                result = chunk[kept].reset_index(drop=True)
                result[out] = scores
                yield result

    return rows.select(*kept, *[c for c in feats if c not in kept]).mapInPandas(run, schema)


def logit_predict(scorer: LogitScorer) -> PredictFn:
    """A pandas predict function equal to a ``LogitScorer``, for chunked scoring.

    The function captures plain numbers and names only, so Python workers can
    run it without importing this package.
    """
    intercept = float(scorer.intercept)
    terms = tuple((str(n), str(k), float(w)) for n, k, w in scorer.terms)

    def predict(frame: pd.DataFrame) -> np.ndarray:
        z = np.full(len(frame), intercept)
        for name, kind, weight in terms:
            col = frame[name]
            if kind == "log_count":
                v = pd.to_numeric(col, errors="coerce").astype("float64").to_numpy()
                v = np.where(np.isnan(v) | (v < 0), 0.0, v)
                z = z + weight * np.log(1.0 + v)
            else:
                z = z + weight * col.eq(True).to_numpy(dtype="float64")
        return 1.0 / (1.0 + np.exp(-z))
    return predict
