"""Bringing stored labels up to date with outcomes that were loaded late."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.keys import key_as_text
from tidemark.functions.metrics import is_positive
from tidemark.operators import evaluation as ev
from tidemark.operators import stores as st
from tidemark.session import run_dir
from tidemark.sources.extract import DateLike, ts_lit, utc_instant

#: The note in which the store keeps the instant up to which its labels are filled in.
LABELLED_UNTIL = "labelled_until"


def affected_days(store: DataFrame, truth: DataFrame, since: DateLike, until: DateLike) -> list[dt.date]:
    """Execution days on which a label may be new or different at ``until``, compared with ``since``.

    These are the days of runs that matured in between, and those whose intervals reach a day
    with newly loaded truth.  Only calendar days come to the driver.
    """
    longest = dt.timedelta(seconds=store.agg(F.max("prediction_window_sec")).first()[0] or 0)
    loaded = truth.where((F.col("loaded_at") > ts_lit(since)) & (F.col("loaded_at") <= ts_lit(until)))
    observed = [r.day for r in loaded.select(F.to_date("observed_at").alias("day")).distinct().collect() if r.day]
    spans = [((utc_instant(day) - longest).date(), day) for day in observed]
    spans.append(((utc_instant(since) - longest).date(), utc_instant(until).date()))
    stored = [r.execution_day for r in store.select("execution_day").distinct().collect() if r.execution_day]
    return sorted(day for day in stored if any(lo <= day <= hi for lo, hi in spans))


def labels_at_both(store: DataFrame, truth: DataFrame, since: DateLike, until: DateLike, truth_key: str = "customer_id") -> DataFrame:
    """Store rows with a label at ``until``: ``before`` (null if they had none at ``since``) and ``after``.

    A row has a label once its interval has ended; it comes from the truth loaded by then.
    """
    after = ev.judged_predictions(store, truth.where(F.col("loaded_at") <= ts_lit(until)), until, truth_key)
    path = run_dir(store.sparkSession, "labels")
    after.drop("truth_at", "truth_y").withColumnRenamed("y_actual", "after").write.parquet(path)
    known = truth.where((F.col("loaded_at") <= ts_lit(since)) & F.col(truth_key).isNotNull())
    known = known.select(key_as_text(known, truth_key).alias("entity_id"), "observed_at", "y_actual")
    found = ev.first_truth_within(store.sparkSession.read.parquet(path), known)
    had_label = ev.interval_end_micros() <= ev.micros(ts_lit(since))
    return found.withColumn("before", F.when(had_label, ev.default_label(F.col("truth_y")))).drop("truth_at", "truth_y")


def _quality(label: str) -> tuple[Column, Column]:
    """Accuracy and F1 over the rows with this label; null when there are none."""
    has, actual, predicted = F.col(label).isNotNull(), is_positive(F.col(label)), is_positive(F.col("y_pred"))
    n, right = F.count_if(has), F.count_if(has & (actual == predicted))
    hits, marked = F.count_if(actual & predicted), F.count_if(actual) + F.count_if(has & predicted)
    return F.try_divide(right, n), F.when(n > 0, F.coalesce(F.try_divide(2 * hits, marked), F.lit(0.0)))


def label_changes(labels: DataFrame) -> DataFrame:
    """Per version and day with a new or revised label: how many, and the metrics before and after."""
    (accuracy_before, f1_before), (accuracy_after, f1_after) = _quality("before"), _quality("after")
    return labels.groupBy("model_name", "model_version_id", "execution_day").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("before").isNull()).alias("new_labels"),
        F.count_if(F.col("before") != F.col("after")).alias("revised_labels"),
        accuracy_before.alias("accuracy_before"), accuracy_after.alias("accuracy_after"),
        f1_before.alias("f1_before"), f1_after.alias("f1_after")).where("new_labels + revised_labels > 0")


def refresh_labels(store: st.PredictionStore, truth: DataFrame, until: DateLike, since: DateLike | None = None) -> DataFrame:
    """Set ``y_actual`` where a label is new or revised since the last run, and return what changed (``label_changes``).

    The last run is the one the store noted; the first run labels everything.  Only partitions of
    affected days are read and only those with changed labels rewritten.  The new labels and the
    note of this run are one commit, so a run that fails can simply be repeated.
    """
    since = since or store.notes.get(LABELLED_UNTIL) or "1970-01-01"
    rows = store.read()
    days = affected_days(rows, truth, since, until)
    path = run_dir(store.spark, "labels")
    labels_at_both(rows.where(F.col("execution_day").isin(days)), truth, since, until).write.parquet(path)
    labels = store.spark.read.parquet(path)

    keys = ["entity_id", "prediction_execution_date", "prediction_window_sec", "model_name", "execution_day"]
    changed = labels.where(~F.col("before").eqNullSafe(F.col("after"))).select(*keys, F.col("after").alias("_new")).distinct()
    merged = st.touched_rows(store, changed).join(changed, keys, "left").withColumn("y_actual", F.coalesce("_new", "y_actual"))
    store.replace_partitions(merged.drop("_new"), notes={LABELLED_UNTIL: utc_instant(until).isoformat()})
    return label_changes(labels)
