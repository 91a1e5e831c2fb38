"""Model versions, the promotion gate and the default version to score with.

Versions are derived from the training-run table: a model's runs numbered by
creation time.  The run table is small (one row per training run), but the
operators are still ordinary DataFrame operations keyed by model name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.extract import DateLike, ts_lit, utc_instant

DEFAULT_TARGET = "accuracy"
DEFAULT_THRESHOLD = 0.7


class MissingMetricError(ValueError):
    """A training run lacks the target metric, so no promotion decision can be made."""


def model_versions(runs: DataFrame) -> DataFrame:
    """model_name, run_id, created_at, version (1..n per model by created_at, then run_id), is_new_model."""
    w = Window.partitionBy("model_name").orderBy(F.col("created_at").asc(), F.col("run_id").asc())
    out = runs.select("model_name", "run_id", "created_at", F.row_number().over(w).cast("long").alias("version"))
    return out.withColumn("is_new_model", F.col("version") == F.lit(1))


def metric_value(metrics_json: Column, name: str) -> Column:
    """A metric read from a JSON object of name -> number; null when the name is absent, -1 when it has no number."""
    texts, numbers = (F.from_json(metrics_json, f"map<string,{kind}>") for kind in ("string", "double"))
    # a NaN is read as a number only, text beside other metrics as text only
    return F.coalesce(F.element_at(texts, F.lit(name)).try_cast("double"), F.element_at(numbers, F.lit(name)),
                      F.when(F.map_contains_key(texts, name), F.lit(-1.0)))


def passes(value: Column, threshold: float) -> Column:
    """value >= threshold for a finite number other than the -1 'undefined' sentinel."""
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.coalesce(finite & (value != F.lit(-1.0)) & (value >= F.lit(float(threshold))), F.lit(False))


def _gated(runs: DataFrame, target: str, threshold: float, metrics_column: str) -> DataFrame:
    w = Window.partitionBy("model_name").orderBy(F.col("created_at").asc(), F.col("run_id").asc())
    value = metric_value(F.col(metrics_column), target)
    return runs.select("model_name", "run_id", F.row_number().over(w).cast("long").alias("version"),
                       value.alias("value"), passes(value, threshold).alias("passed"))


def promotion_gate(runs: DataFrame, target: str = DEFAULT_TARGET, threshold: float = DEFAULT_THRESHOLD,
                   metrics_column: str = "holdout_metrics", check: bool = True) -> DataFrame:
    """model_name, run_id, version, value, passed: whether each version reaches the threshold.

    With ``check`` a run that lacks the target metric fails the whole job.
    """
    gated = _gated(runs, target, threshold, metrics_column)
    if check:
        missing = gated.where(F.col("value").isNull()).select("run_id").limit(5).collect()
        if missing:
            raise MissingMetricError(f"target metric {target!r} missing for runs {[r.run_id for r in missing]}")
    return gated


def resolve_default_model(gate: DataFrame) -> DataFrame:
    """model_name, model_version_id: the highest version that passed, else '1'."""
    best = gate.groupBy("model_name").agg(F.max(F.when(F.col("passed"), F.col("version"))).alias("v"))
    return best.select("model_name", F.coalesce(F.col("v"), F.lit(1)).cast("string").alias("model_version_id"))


def default_versions(runs: DataFrame, target: str = DEFAULT_TARGET,
                     threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The version each model scores with, straight from the training runs."""
    return resolve_default_model(promotion_gate(runs, target, threshold))


def default_versions_by_day(runs: DataFrame, first: DateLike, last: DateLike, target: str = DEFAULT_TARGET,
                            threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """model_name, execution_day, model_version_id: the default version as it was known at each UTC midnight.

    Only runs created before a midnight count for it; days before a model's first run have no row.
    A version holds from one run to the next, so runs and days are never paired.
    """
    runs = runs.where(F.col("created_at") < ts_lit(last))
    gate = promotion_gate(runs, target, threshold).select("model_name", "version", "passed")
    known = model_versions(runs).join(gate, ["model_name", "version"]).groupBy(
        "model_name", F.date_add(F.to_date("created_at"), 1).alias("since")).agg(F.max(F.when(F.col("passed"), F.col("version"))).alias("v"))
    by_day = Window.partitionBy("model_name").orderBy("since")
    begin = F.greatest("since", F.lit(utc_instant(first).date()))
    end = F.coalesce(F.date_sub(F.lead("since").over(by_day), 1), F.lit(utc_instant(last).date()))
    so_far = F.coalesce(F.max("v").over(by_day.rowsBetween(Window.unboundedPreceding, 0)), F.lit(1))
    held = known.select("model_name", begin.alias("begin"), end.alias("end"), so_far.cast("string").alias("model_version_id"))
    return held.where("begin <= end").select(
        "model_name", F.explode(F.sequence("begin", "end")).alias("execution_day"), "model_version_id")


def default_version_of(runs: DataFrame, model: str, target: str = DEFAULT_TARGET,
                       threshold: float = DEFAULT_THRESHOLD, metrics_column: str = "holdout_metrics") -> str:
    """One model's default version as text, in one pass; a model without runs or a run
    lacking the target metric is an error."""
    gated = _gated(runs.where(F.col("model_name") == F.lit(model)), target, threshold, metrics_column)
    row = gated.agg(F.count(F.lit(1)).alias("runs"), F.count_if(F.col("value").isNull()).alias("missing"),
                    F.max(F.when(F.col("passed"), F.col("version"))).alias("v")).first()
    if not row["runs"]:
        raise LookupError(f"no training runs for model {model!r}")
    if row["missing"]:
        raise MissingMetricError(f"target metric {target!r} missing for {row['missing']} run(s) of {model!r}")
    return str(row["v"] or 1)
