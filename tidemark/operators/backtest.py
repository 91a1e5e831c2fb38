"""Retraining on a moving window, from one summary of the rows.

The rows are counted once by day, label and feature values.  A window's classifier is a naive
Bayes model, whose parameters are sums of such counts, so every window is trained and tested by
adding up the days it covers and the table itself is read only once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.features import NULL_BIN, FeatureSpec, category
from tidemark.functions.metrics import METRICS, metric_columns
from tidemark.session import shared_dir


def daily_cells(rows: DataFrame, spec: FeatureSpec, target: str = "y", ts: str = "ts", loaded: str = "loaded_at") -> DataFrame:
    """Rows with a 0/1 label, exact repeats once, counted by ``day``, ``known`` (the day from which on
    they are loaded), label ``y`` and feature values.  Counts are taken in steps of half a power of two."""
    day = lambda column: F.datediff(F.to_date(column), F.lit("1970-01-01"))
    steps = {f: F.when(F.col(f).isNull() | (F.col(f) < 0), NULL_BIN).otherwise(
        F.floor(2 * F.log2(1 + F.col(f).cast("double"))).cast("string")) for f in spec.numeric}
    values = {f: category(F.col(f), rows.schema[f].dataType) for f in spec.categorical} | steps
    return rows.where(F.col(target).isin(0, 1)).distinct().groupBy(
        day(ts).alias("day"), F.greatest(day(ts), day(loaded)).alias("known"), F.col(target).cast("int").alias("y"),
        *[v.alias(f) for f, v in values.items()]).agg(F.count(F.lit(1)).alias("n"))


def rolling_backtest(rows: DataFrame, spec: FeatureSpec, cuts: Sequence[dt.date], train_days: int = 28, test_days: int = 7) -> DataFrame:
    """One row per cut with rows on both sides: sizes, positives, ``baseline`` and the model's test metrics.

    A cut's model learns from the ``train_days`` before it, as far as they were loaded by then, and
    is tested on the ``test_days`` from it on.  ``baseline`` is the accuracy of always predicting the
    more common training label (ties 0).  A value never seen in training says nothing.
    """
    shared_dir(rows.sparkSession)
    cells = daily_cells(rows, spec).checkpoint()
    names = list(spec.names)
    numbers = F.array(*[F.lit((cut - dt.date(1970, 1, 1)).days) for cut in cuts])
    covered = lambda test: cells.withColumn("cut", F.explode(F.filter(numbers, test)))
    train = covered(lambda cut: (F.col("day") >= cut - train_days) & (F.col("known") < cut))
    test = covered(lambda cut: (F.col("day") >= cut) & (F.col("day") < cut + test_days))

    positive = F.sum(F.col("n") * F.col("y"))
    sizes = train.groupBy("cut").agg(F.sum("n").alias("train_rows"), positive.alias("ones"))
    sizes = sizes.withColumn("zeros", F.col("train_rows") - F.col("ones"))
    pairs = F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in names]))
    counts = train.select("cut", "y", "n", pairs).groupBy("cut", "feature", "value").agg(positive.alias("one"), F.sum("n").alias("all"))
    kinds = counts.groupBy("cut", "feature").agg(F.count(F.lit(1)).alias("kinds"))
    odds = lambda one, ones, zero, zeros: F.log(one / ones) - F.log(zero / zeros)
    weights = counts.join(kinds, ["cut", "feature"]).join(sizes, "cut").select("cut", "feature", "value", odds(
        F.col("one") + 1, F.col("ones") + F.col("kinds"), F.col("all") - F.col("one") + 1, F.col("zeros") + F.col("kinds")).alias("weight"))

    # a cell's evidence is the sum of its values' weights; all rows of a cell get one prediction
    asked = test.groupBy("cut", *names).agg(F.sum("n").alias("n"), positive.alias("positives"))
    evidence = asked.select("cut", "n", "positives", F.struct(*names).alias("cell"), pairs).join(
        weights, ["cut", "feature", "value"], "left").groupBy("cut", "cell", "n", "positives").agg(
        F.sum(F.coalesce("weight", F.lit(0.0))).alias("evidence")).join(sizes, "cut")
    chosen = F.col("evidence") + F.log((F.col("ones") + 1) / (F.col("zeros") + 1)) > 0
    more = F.col("ones") > F.col("zeros")
    hits = lambda predicted, actual: F.sum(F.when(predicted, actual).otherwise(0))
    ones, zeros = F.col("positives"), F.col("n") - F.col("positives")
    summed = evidence.groupBy("cut", "train_rows").agg(
        F.sum("n").alias("test_rows"), F.sum("positives").alias("positives"), F.sum(F.when(more, ones).otherwise(zeros)).alias("right"),
        hits(chosen, ones).alias("tp"), hits(chosen, zeros).alias("fp"), hits(~chosen, ones).alias("fn"), hits(~chosen, zeros).alias("tn"))
    return summed.withColumns(metric_columns()).select(
        F.date_add(F.lit("1970-01-01").cast("date"), F.col("cut")).alias("cut"), "train_rows", "test_rows", "positives",
        (F.col("right") / F.col("test_rows")).alias("baseline"), *METRICS)
