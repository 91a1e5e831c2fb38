"""Evaluating a model on holdout records: labels truncated to integers, rounded metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.metrics import METRICS, check_metrics, confusion_aggs, metric_columns

UNDEFINED = -1.0


class NonBinaryLabelError(ValueError):
    """Precision, recall and F1 need labels 0 and 1 only."""


def truncated_label(y: str = "y") -> F.Column:
    """The label truncated toward zero to an integer (a probability of 0.9 becomes 0)."""
    return F.col(y).try_cast("int")


def evaluate_holdout(scored: DataFrame, metrics: Sequence[str] = METRICS, y: str = "y",
                     predicted: str = "y_pred", digits: int = 4) -> DataFrame:
    """n and the requested metrics rounded to ``digits`` places; a value that is not a number is -1.

    ``scored`` holds records with a non-null label ``y`` and a 0/1 prediction.
    Labels other than 0 and 1 make precision, recall and F1 an error.
    """
    wanted = check_metrics(metrics)
    labelled = scored.where(F.col(y).isNotNull()).withColumn("_y", truncated_label(y))
    if set(wanted) & {"precision", "recall", "f1"}:
        bad = labelled.where(~F.col("_y").isin(0, 1) | F.col("_y").isNull()).limit(1).count()
        if bad:
            raise NonBinaryLabelError("labels other than 0 and 1 found; precision, recall and f1 need binary labels")
    counts = labelled.agg(*confusion_aggs("_y", predicted)).withColumns(metric_columns())

    def finish(c: str) -> F.Column:
        v = F.col(c)
        return F.when(v.isNull() | F.isnan(v), F.lit(UNDEFINED)).otherwise(F.round(v, digits)).alias(c)

    return counts.select(F.col("n").cast("long").alias("n"), *[finish(m) for m in wanted])
