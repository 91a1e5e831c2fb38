"""Judging stored scores, without the labels a fixed cut-off made of them.

Rankings are computed from the number of positive and negative rows per distinct score,
so the rows themselves are never sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.keys import key_as_text
from tidemark.functions.metrics import METRICS, evaluate
from tidemark.functions.scoring import DEFAULT_CUTOFF, threshold_label
from tidemark.operators.evaluation import first_truth_within, interval_end_micros, micros
from tidemark.sources.extract import DateLike, ts_lit

VERSION = ("model_name", "model_version_id")


def judged_scores(scores: DataFrame, truth: DataFrame, until: DateLike) -> DataFrame:
    """One row per version, entity and execution date whose interval ends by ``until``, with its outcome.

    Of several rows the one with the highest score counts, then the shortest window; a NaN
    score is 0.  ``y`` is 1 when the earliest truth inside the row's interval is 1, else 0.
    """
    rows = scores.where(F.col("entity_id").isNotNull() & (interval_end_micros() <= micros(ts_lit(until))))
    score = F.when(F.isnan("score"), 0.0).otherwise(F.col("score"))
    best = F.max(F.struct(score.alias("score"), (-F.col("prediction_window_sec")).alias("shorter")))
    rows = rows.groupBy(*VERSION, "entity_id", "prediction_execution_date").agg(best.alias("best")).select(
        *VERSION, "entity_id", "prediction_execution_date", (-F.col("best.shorter")).alias("prediction_window_sec"), "best.score")
    known = truth.where(F.col("customer_id").isNotNull())
    known = known.select(key_as_text(known, "customer_id").alias("entity_id"), "observed_at", "y_actual")
    found = first_truth_within(rows, known)
    return found.withColumn("y", F.coalesce((F.col("truth_y") == 1).cast("int"), F.lit(0))).drop("truth_at", "truth_y")


def score_quality(judged: DataFrame) -> DataFrame:
    """Per version: n, positives, auc (ties count half), mean score, share of positives and Brier score."""
    y, score = F.col("y"), F.col("score")
    per_score = judged.groupBy(*VERSION, "score").agg(
        F.count("*").alias("n"), F.sum("y").alias("pos"), F.sum((score - y) * (score - y)).alias("error"))
    below = Window.partitionBy(*VERSION).orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    neg = F.col("n") - F.col("pos")
    ranked = per_score.withColumn("below", F.coalesce(F.sum(neg).over(below), F.lit(0)))
    won = F.sum(F.col("pos") * (F.col("below") + neg / 2))
    n, positives = F.sum("n"), F.sum("pos")
    pairs = positives.cast("double") * (n - positives)
    return ranked.groupBy(*VERSION).agg(
        n.alias("n"), positives.alias("positives"), F.when(pairs > 0, won / pairs).alias("auc"),
        (F.sum(F.col("score") * F.col("n")) / n).alias("mean_score"), (positives / n).alias("positive_share"),
        (F.sum("error") / n).alias("brier"))


def _f1(tp: Column, predicted: Column, positives: Column) -> Column:
    return F.when(predicted + positives > 0, 2 * tp / (predicted + positives)).otherwise(0.0)


def recalibrated_cutoff(judged: DataFrame, split: DateLike, fixed: float = 0.1) -> DataFrame:
    """Per version the cut-off with the best F1 on rows whose interval ends by ``split``, and its
    F1 beside the fixed cut-off's on rows executed from ``split`` on."""
    tuning = judged.where(interval_end_micros() <= micros(ts_lit(split)))
    per_score = tuning.groupBy(*VERSION, "score").agg(F.count("*").alias("n"), F.sum("y").alias("pos"))
    always = per_score.select(*VERSION).distinct().select(*VERSION, F.lit(fixed).alias("score"), F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("pos"))
    candidates = per_score.unionByName(always).groupBy(*VERSION, "score").agg(F.sum("n").alias("n"), F.sum("pos").alias("pos"))
    above = Window.partitionBy(*VERSION).orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    total = candidates.groupBy(*VERSION).agg(F.sum("pos").alias("positives"))
    scored = candidates.withColumns({"tp": F.coalesce(F.sum("pos").over(above), F.lit(0)),
                                     "predicted": F.coalesce(F.sum("n").over(above), F.lit(0))}).join(total, list(VERSION))
    best = scored.groupBy(*VERSION).agg(F.max(F.struct(
        _f1(F.col("tp"), F.col("predicted"), F.col("positives")).alias("f1"), (-F.col("score")).alias("low"))).alias("best"))
    chosen = best.select(*VERSION, F.when(F.col("best.f1") > 0, -F.col("best.low")).otherwise(fixed).alias("cutoff"),
                         F.col("best.f1").alias("tuning_f1"))
    test = judged.where(F.col("prediction_execution_date") >= ts_lit(split)).join(chosen, list(VERSION))

    def f1_at(cutoff: Column) -> Column:
        hit = F.col("score") > cutoff
        return _f1(F.count_if(hit & (F.col("y") == 1)), F.count_if(hit), F.sum("y"))

    tested = test.groupBy(*VERSION).agg(F.count("*").alias("test_rows"), f1_at(F.lit(fixed)).alias("f1_fixed"), f1_at(F.col("cutoff")).alias("f1_tuned"))
    return chosen.join(tested, list(VERSION), "left").withColumn("test_rows", F.coalesce("test_rows", F.lit(0).cast("long")))


def version_comparison(judged: DataFrame, old: str, new: str, cutoff: float = 0.1) -> DataFrame:
    """Metrics of two versions of one model over the days both scored, one row per metric."""
    rows = judged.where(F.col("model_version_id").isin(old, new))
    day = "prediction_execution_date"
    both = rows.groupBy(day).agg(F.count_distinct("model_version_id").alias("v")).where(F.col("v") == len({old, new})).select(day)
    pairs = rows.join(both, day).select(day, "model_version_id", (F.col("score") > cutoff).cast("double").alias("y_pred"),
                                        F.col("y").cast("double").alias("y_actual"))
    days = both.agg(F.count("*").alias("days"))
    sides = [evaluate(pairs.where(F.col("model_version_id") == v), ["model_version_id"]).select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col("n").alias(f"{name}_rows"), F.col(m).alias(f"{name}_value")) for m in METRICS])))
        for name, v in (("old", old), ("new", new))]
    return sides[0].join(sides[1], "metric").join(days, F.col("days") > 0).select(
        "metric", "days", "old_rows", "new_rows", "old_value", "new_value", (F.col("new_value") - F.col("old_value")).alias("delta"))


def score_differences(served: DataFrame, logged: DataFrame, cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """Per (day of ts, model_name, served_version): requests, mean and largest difference, and changed labels.

    ``served`` is the log of requests with their answers, ``logged`` has the score that each
    ``request_id`` should have got.  Requests without an answer have a null version and no
    differences; a served NaN counts as 0.
    """
    score = F.nanvl(F.col("score"), F.lit(0.0))
    off = F.abs(score - F.col("_logged"))
    changed = threshold_label(score, cutoff) != threshold_label(F.col("_logged"), cutoff)
    joined = served.join(logged.select("request_id", F.col("score").alias("_logged")), "request_id")
    return (joined.groupBy(F.to_date("ts").alias("day"), "model_name", F.col("model_version_id").alias("served_version"))
            .agg(F.count(F.lit(1)).alias("requests"), F.avg(off).alias("mean_diff"), F.max(off).alias("max_diff"),
                 F.when(F.col("served_version").isNotNull(), F.count_if(F.col("score").isNotNull() & changed)).alias("label_changes")))
