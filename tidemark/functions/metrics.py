"""Confusion counts and the four classification metrics as one aggregate.

Every metric of every group comes out of a single code-generated hash
aggregate with partial (map-side) aggregation, so a hot group costs no more
than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Metric names the evaluators know, in output order.
METRICS = ("accuracy", "precision", "recall", "f1")


def check_metrics(names: Sequence[str]) -> list[str]:
    """Validate requested metric names; an unknown name is an error."""
    unknown = [m for m in names if m not in METRICS]
    if unknown:
        raise ValueError(f"unknown metric name(s): {unknown}; known: {list(METRICS)}")
    return list(names)


def is_positive(value: Column) -> Column:
    """A label or prediction is positive when it equals 1 (null is not)."""
    return F.coalesce(value == F.lit(1), F.lit(False))


def confusion_aggs(actual: str = "y_actual", predicted: str = "y_pred") -> list[Column]:
    """n, tp, fp, fn, tn as BIGINT aggregates."""
    a, p = is_positive(F.col(actual)), is_positive(F.col(predicted))
    return [
        F.count(F.lit(1)).alias("n"),
        F.count_if(a & p).alias("tp"),
        F.count_if(~a & p).alias("fp"),
        F.count_if(a & ~p).alias("fn"),
        F.count_if(~a & ~p).alias("tn"),
    ]


def _ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0.0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def metric_columns() -> dict[str, Column]:
    """accuracy, precision, recall and f1 from the count columns; 0 on a zero denominator."""
    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    return {
        "accuracy": _ratio(tp + tn, tp + fp + fn + tn),
        "precision": _ratio(tp, tp + fp),
        "recall": _ratio(tp, tp + fn),
        "f1": _ratio(F.lit(2) * tp, F.lit(2) * tp + fp + fn),
    }


def evaluate(pairs: DataFrame, by: Sequence[str], actual: str = "y_actual",
             predicted: str = "y_pred") -> DataFrame:
    """Counts and metrics per group of ``by``: by..., n, tp, fp, fn, tn, accuracy, precision, recall, f1."""
    counts = pairs.groupBy(*by).agg(*confusion_aggs(actual, predicted))
    return counts.withColumns(metric_columns())
