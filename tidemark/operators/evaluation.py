"""Matching stored predictions with ground truth that arrives later, and scoring the match.

Semantics kept on purpose:

* truth joins on the entity alone, so all of an entity's predictions in the
  window share one label;
* missing, null or NaN truth counts as 0 (a negative);
* a prediction is evaluated only when its whole validity interval
  ``[E, E + window)`` lies inside the evaluation window.

Keep-one-per-key steps use ``min`` over a struct instead of a window sort:
the aggregate combines partially before the shuffle, so an entity holding a
third of all rows costs one small partial row per task, not one huge task.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.features import category
from tidemark.functions.keys import key_as_text, trimmed_key
from tidemark.functions.metrics import METRICS, evaluate
from tidemark.operators.models import metric_value
from tidemark.sources.extract import DateLike, in_window, ts_lit, utc_instant

log = logging.getLogger(__name__)

STORE_COLUMNS = ("y_pred", "prediction_execution_date", "prediction_window_sec", "entity_id",
                 "prediction_type", "model_version_id", "model_name", "model_id", "execution_day")

DAY = 86400


class NothingMaturedError(ValueError):
    """No prediction's validity interval fits inside the evaluation window."""


def micros(column: Column) -> Column:
    return F.unix_micros(column)


def interval_end_micros(start: str = "prediction_execution_date",
                        length_sec: str = "prediction_window_sec") -> Column:
    """End of the validity interval [start, start + length seconds) in microseconds."""
    return micros(F.col(start)) + F.col(length_sec) * F.lit(1_000_000)


def normalize_entity_key(truth: DataFrame, column: str = "customer_id",
                         keep: Sequence[str] = ("y_actual", "observed_at")) -> DataFrame:
    """Rename the truth's entity column to ``entity_id`` as decimal text; nulls stay null."""
    return truth.select(key_as_text(truth, column).alias("entity_id"), *keep)


def matured_predictions(store: DataFrame, model: str, lo: DateLike, hi: DateLike,
                        check: bool = True) -> DataFrame:
    """Store rows of ``model`` whose validity interval lies in [lo, hi]: lo <= E and E + window <= hi.

    Both bounds are inclusive instants.  The implied ``execution_day`` range is
    added so a store partitioned by day prunes partitions.  With ``check``, no
    matching row raises: a validity interval longer than the window never matures.
    """
    lo_t, hi_t = utc_instant(lo), utc_instant(hi)
    out = store.where(
        (F.col("model_name") == F.lit(model))
        & (F.col("execution_day") >= F.lit(lo_t.date()))
        & (F.col("execution_day") <= F.lit(hi_t.date()))
        & (F.col("prediction_execution_date") >= ts_lit(lo_t))
        & (interval_end_micros() <= micros(ts_lit(hi_t))))
    if check and out.isEmpty():
        raise NothingMaturedError(
            f"no prediction of {model!r} matured in [{lo_t:%Y-%m-%d %H:%M}, {hi_t:%Y-%m-%d %H:%M}]: "
            "a prediction counts only when its whole validity interval (execution date plus "
            "prediction_window_sec) lies inside the window, so a window shorter than the "
            "validity interval selects nothing")
    return out


def _truth_order(y: Column) -> Column:
    """0 for a number, 1 for NaN, 2 for null: numbers win ties, then NaN, then null."""
    return F.when(y.isNull(), F.lit(2)).when(F.isnan(y), F.lit(1)).otherwise(F.lit(0))


def _first_truth_struct(observed: Column, y: Column) -> Column:
    """Ordering struct: earliest time, then the largest value, null and NaN last."""
    rank = _truth_order(y)
    return F.struct(observed.alias("t"), rank.alias("r"),
                    F.when(rank == 0, -y).alias("neg_y"), y.alias("y"))


def dedup_ground_truth(truth: DataFrame, lo: DateLike, hi: DateLike, column: str = "customer_id",
                       time_column: str = "observed_at") -> DataFrame:
    """One truth row per entity observed in [lo, hi): entity_id, y_actual, observed_at, dropped.

    Keeps the earliest observation; ties go to the largest y_actual with null
    and NaN after every number.  ``dropped`` counts the entity's other rows.
    """
    window_rows = truth.where(F.col(column).isNotNull() & in_window(time_column, lo, hi))
    keyed = window_rows.select(key_as_text(window_rows, column).alias("entity_id"),
                               _first_truth_struct(F.col(time_column), F.col("y_actual")).alias("o"))
    best = keyed.groupBy("entity_id").agg(F.min("o").alias("o"), F.count(F.lit(1)).alias("n"))
    return best.select("entity_id", F.col("o.y").alias("y_actual"), F.col("o.t").alias("observed_at"),
                       (F.col("n") - 1).alias("dropped"))


def default_label(y: Column) -> Column:
    """Absent, null or NaN truth becomes 0.0."""
    return F.coalesce(F.nanvl(y, F.lit(0.0)), F.lit(0.0))


PAIR_COLUMNS = ("entity_id", "prediction_execution_date", "model_name", "model_id",
                "model_version_id", "y_pred", "y_actual")


def match_ground_truth(matured: DataFrame, truth_one_per_entity: DataFrame) -> DataFrame:
    """Left join of matured predictions to one truth row per entity, on the entity text alone.

    Every matured row yields one pair; truth without a prediction is dropped.
    Keys such as '123.0' or null match nothing.  The truth side has one row
    per key, so skew on the prediction side is split by adaptive execution.
    """
    truth = truth_one_per_entity.select("entity_id", F.col("y_actual").alias("_y"))
    joined = matured.join(truth, on="entity_id", how="left")
    return joined.select(*[c for c in PAIR_COLUMNS if c != "y_actual"],
                         default_label(F.col("_y")).alias("y_actual"))


def evaluate_pairs(pairs: DataFrame, by: Sequence[str] = ("model_id", "model_version_id"),
                   metrics: Sequence[str] = METRICS) -> DataFrame:
    """by..., n, tp, fp, fn, tn and the requested metrics, unrounded."""
    from tidemark.functions.metrics import check_metrics
    wanted = check_metrics(metrics)
    out = evaluate(pairs, by)
    return out.select(*by, "n", "tp", "fp", "fn", "tn", *wanted)


def evaluated_model_identity(pairs: DataFrame) -> DataFrame:
    """Model and versions the pairs belong to, with their pair counts."""
    return pairs.groupBy("model_id", "model_version_id").agg(F.count(F.lit(1)).alias("n"))


def first_truth_within(rows: DataFrame, truth: DataFrame, *, key: str = "entity_id",
                       start: str = "prediction_execution_date", length_sec: str = "prediction_window_sec",
                       truth_key: str = "entity_id", truth_time: str = "observed_at",
                       truth_value: str = "y_actual", max_length_sec: int | None = None,
                       bucket_sec: int | None = None, by_day: bool | None = None) -> DataFrame:
    """Attach to every row the earliest truth with start <= time < start + length on the same key.

    Adds ``truth_at`` and ``truth_y`` (null when there is none); ties at one
    instant go to the largest value, null and NaN last.

    For arbitrary intervals, truth is first reduced to one row per (key, instant) with a partial
    aggregate.  Rows and truth are then cut into (key, time bucket) groups; a
    truth row is copied into the buckets whose rows can reach it (at most
    ``max_length / bucket + 2`` copies).  Inside each group a descending-time
    running ``last(ignorenulls)`` carries the nearest later truth to each row:
    a linear, spill-safe window with no pairing of rows and truth.  Bucketing
    bounds the group size by one key's rows over a few days, not its lifetime.

    Intervals that start at a UTC midnight and last whole days (the store's runs do) are looked
    up with aggregates and equi-joins only (see ``_first_truth_by_day``).  Each row takes the
    way that its own interval allows, whatever the others do; ``by_day`` sends all rows one way.
    """
    columns = {"key": key, "start": start, "length_sec": length_sec, "truth_key": truth_key,
               "truth_time": truth_time, "truth_value": truth_value}
    whole_days = F.coalesce((micros(F.col(start)) % F.lit(DAY * 1_000_000) == 0) & (F.col(length_sec) > 0)
                            & (F.col(length_sec) % F.lit(DAY) == 0), F.lit(False))
    if by_day is None and bucket_sec is None:
        longest = rows.where(~whole_days).agg(F.max(length_sec)).first()[0]
        by_days = _first_truth_by_day(rows.where(whole_days), truth, **columns)
        if longest is None:
            return by_days
        return by_days.unionByName(_first_truth_by_bucket(rows.where(~whole_days), truth, longest, DAY, **columns))
    if by_day:
        return _first_truth_by_day(rows, truth, **columns)
    longest = max_length_sec or rows.agg(F.max(length_sec)).first()[0] or 0
    return _first_truth_by_bucket(rows, truth, longest, bucket_sec or DAY, **columns)


def _first_truth_by_bucket(rows: DataFrame, truth: DataFrame, max_length_sec: int, bucket_sec: int, *, key: str, start: str,
                           length_sec: str, truth_key: str, truth_time: str, truth_value: str) -> DataFrame:
    """``first_truth_within`` for any intervals of at most ``max_length_sec``.

    With one-day buckets a hot entity's rows are spread over one group per day, at the price of a
    few more truth copies for week-long intervals.
    """
    b = F.lit(bucket_sec * 1_000_000)
    span = F.lit(int(max_length_sec) * 1_000_000)

    per_instant = (truth.where(F.col(truth_key).isNotNull() & F.col(truth_time).isNotNull())
                   .groupBy(F.col(truth_key).alias("_k"), F.col(truth_time).alias("_t"))
                   .agg(F.min(_first_truth_struct(F.col(truth_time), F.col(truth_value))).alias("_o")))
    t_us = micros(F.col("_t"))
    truth_rows = per_instant.select(
        "_k",
        F.explode(F.sequence(F.floor((t_us - span) / b), F.floor(t_us / b))).alias("_b"),
        t_us.alias("_time"), F.lit(1).alias("_kind"),
        F.struct(F.col("_o.t").alias("at"), F.col("_o.y").alias("y")).alias("_found"))

    row_cols = rows.columns
    s_us = micros(F.col(start))
    keyed = rows.select(
        *row_cols, F.col(key).alias("_k"), F.floor(s_us / b).alias("_b"), s_us.alias("_time"),
        F.lit(0).alias("_kind"), F.lit(None).cast("struct<at:timestamp,y:double>").alias("_found"))
    truth_side = truth_rows.select(*[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in row_cols],
                                   "_k", "_b", "_time", "_kind", "_found")
    both = keyed.unionByName(truth_side)

    w = (Window.partitionBy("_k", "_b").orderBy(F.col("_time").desc(), F.col("_kind").desc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    scanned = both.withColumn("_next", F.last("_found", ignorenulls=True).over(w))
    end_us = s_us + F.col(length_sec) * F.lit(1_000_000)
    hit = F.col("_next").isNotNull() & (micros(F.col("_next.at")) < end_us)
    return (scanned.where(F.col("_kind") == 0)
            .select(*row_cols,
                    F.when(hit, F.col("_next.at")).alias("truth_at"),
                    F.when(hit, F.col("_next.y")).alias("truth_y")))


def _first_truth_by_day(rows: DataFrame, truth: DataFrame, *, key: str, start: str, length_sec: str,
                        truth_key: str, truth_time: str, truth_value: str) -> DataFrame:
    """``first_truth_within`` for intervals of whole UTC days, without windows.

    The earliest truth inside [E, E + n days) is the earliest of the daily
    earliest rows of those n days.  Truth is reduced to one row per (key, day)
    by a partial aggregate; predictions are reduced to their distinct
    (key, start, length) intervals, each expanded into its days and joined to
    the daily rows (one per join key); the winner per interval is joined back
    to every row.  A hot key adds at most days x window lengths intervals, and
    every join has a side that is unique on the join key.
    """
    day_us = F.lit(DAY * 1_000_000)
    daily = (truth.where(F.col(truth_key).isNotNull() & F.col(truth_time).isNotNull())
             .groupBy(F.col(truth_key).alias("_k"), F.floor(micros(F.col(truth_time)) / day_us).alias("_d"))
             .agg(F.min(_first_truth_struct(F.col(truth_time), F.col(truth_value))).alias("_o")))
    intervals = (rows.where(F.col(key).isNotNull())
                 .select(F.col(key).alias("_k"), F.col(start).alias("_s"), F.col(length_sec).alias("_w"))
                 .distinct())
    first_day = F.floor(micros(F.col("_s")) / day_us)
    days = intervals.select("_k", "_s", "_w", F.explode(F.sequence(
        first_day, first_day + (F.col("_w") / F.lit(DAY)).cast("long") - 1)).alias("_d"))
    best = (days.join(daily, ["_k", "_d"]).groupBy("_k", "_s", "_w").agg(F.min("_o").alias("_o")))
    joined = rows.join(best, (F.col(key) == F.col("_k")) & (F.col(start) == F.col("_s"))
                       & (F.col(length_sec) == F.col("_w")), "left")
    return joined.select(*rows.columns, F.col("_o.t").alias("truth_at"), F.col("_o.y").alias("truth_y"))


def judged_predictions(store: DataFrame, truth: DataFrame, until: DateLike, truth_key: str = "customer_id",
                       max_length_sec: int | None = None) -> DataFrame:
    """Store rows whose interval ends by ``until``, with ``y_actual`` from truth inside their own interval.

    A row's label is the earliest truth of its entity within [E, E + window);
    none, null or NaN gives 0.  Store repeats stay; rows without an entity don't.
    """
    rows = store.where(F.col("entity_id").isNotNull()
                       & (interval_end_micros() <= micros(ts_lit(until))))
    rows = rows.select("entity_id", "prediction_execution_date", "prediction_window_sec",
                       "model_name", "model_version_id", "execution_day", "y_pred")
    t = truth.where(F.col(truth_key).isNotNull() & (F.col("observed_at") < ts_lit(until)))
    t = t.select(key_as_text(t, truth_key).alias("entity_id"), "observed_at", "y_actual")
    found = first_truth_within(rows, t, max_length_sec=max_length_sec)
    return found.withColumn("y_actual", default_label(F.col("truth_y")))


def daily_oos_metrics(store: DataFrame, truth: DataFrame, until: DateLike,
                      truth_key: str = "customer_id", max_length_sec: int | None = None) -> DataFrame:
    """Metrics per (model_name, model_version_id, execution_day); see ``judged_predictions``."""
    pairs = judged_predictions(store, truth, until, truth_key, max_length_sec)
    return evaluate_pairs(pairs, by=("model_name", "model_version_id", "execution_day"))


def latest_before(points: DataFrame, rows: DataFrame, best: Column, *, key: str, at: str, ts: str = "ts") -> DataFrame:
    """For every distinct (``key``, ``at``): ``found``, the least ``best`` among the key's rows of the last day
    with rows before ``at``; null without any.

    ``best`` is a struct that puts later rows first.  Rows are reduced to one per key and day before
    they meet the points, and only a key's days are put in order, so neither a busy key nor a long
    history gathers rows in one task, and no row is paired with a point.  Only points that do not lie
    at a UTC midnight look into the rows of their own day, key and day by key and day.
    """
    day = lambda column: F.floor(micros(F.col(column)) / F.lit(DAY * 1_000_000))
    points = points.select(F.col(key).alias("_k"), F.col(at).alias("_at"), day(at).alias("_d")).where("_k IS NOT NULL").distinct()
    rows = rows.select(F.col(key).alias("_k"), F.col(ts).alias("_at"), day(ts).alias("_d"), best.alias("_best")).where("_k IS NOT NULL")
    nothing = F.lit(None).cast(rows.schema["_best"].dataType)

    daily = rows.groupBy("_k", "_d").agg(F.min("_best").alias("_best")).withColumn("_row", F.lit(1))
    asked = points.select("_k", "_d").distinct().select("_k", "_d", nothing.alias("_best"), F.lit(0).alias("_row"))
    earlier = Window.partitionBy("_k").orderBy("_d", "_row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = daily.unionByName(asked).withColumn("_before", F.last("_best", ignorenulls=True).over(earlier)).where("_row = 0")

    inside = points.where(micros(F.col("_at")) > F.col("_d") * F.lit(DAY * 1_000_000))
    same_day = rows.join(inside.select("_k", "_d").distinct(), ["_k", "_d"], "left_semi").withColumn("_row", F.lit(1))
    so_far = Window.partitionBy("_k", "_d").orderBy("_at", "_row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = same_day.unionByName(inside.select("_k", "_at", "_d", nothing.alias("_best"), F.lit(0).alias("_row"))).withColumn(
        "_within", F.min("_best").over(so_far)).where("_row = 0")
    found = points.join(before.select("_k", "_d", "_before"), ["_k", "_d"]).join(
        within.select("_k", "_at", "_within"), ["_k", "_at"], "left")
    return found.select(F.col("_k").alias(key), F.col("_at").alias(at), F.coalesce("_within", "_before").alias("found"))


def segment_metrics(pairs: DataFrame, rows: DataFrame, features: Sequence[str], key: str = "customer_id") -> DataFrame:
    """Metrics per (model_name, model_version_id, feature, value) of the features that the customer had at the time.

    They come from the entity's latest row before the execution date; ties: the latest load, then
    the smallest values.  'unseen' stands for no earlier row.
    """
    values = [category(F.col(f), rows.schema[f].dataType).alias(f) for f in features]
    best = F.struct((-micros(F.col("ts"))).alias("_t"), (-micros(F.col("loaded_at"))).alias("_l"), *values)
    known = latest_before(pairs, rows.withColumn("entity_id", trimmed_key(F.col(key))), best, key="entity_id", at="prediction_execution_date")
    joined = pairs.join(known, ["entity_id", "prediction_execution_date"], "left")
    melted = joined.select("model_name", "model_version_id", "y_pred", "y_actual", F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.coalesce(F.col("found")[f], F.lit("unseen")).alias("value")) for f in features])))
    return evaluate_pairs(melted, by=("model_name", "model_version_id", "feature", "value"))


def label_coverage(store: DataFrame, truth: DataFrame, as_of: DateLike,
                   truth_key: str = "customer_id", max_length_sec: int | None = None) -> DataFrame:
    """Per (model_name, execution_day): rows, matured by T, matured with any truth loaded by T, share."""
    t_lit = ts_lit(as_of)
    rows = store.select("entity_id", "prediction_execution_date", "prediction_window_sec",
                        "model_name", "execution_day",
                        (interval_end_micros() <= micros(t_lit)).alias("matured"))
    candidates = rows.where(F.col("matured") & F.col("entity_id").isNotNull())
    t = truth.where(F.col(truth_key).isNotNull() & (F.col("loaded_at") <= t_lit))
    t = t.select(key_as_text(t, truth_key).alias("entity_id"), "observed_at", "y_actual")
    found = first_truth_within(candidates, t, max_length_sec=max_length_sec)
    covered = (found.groupBy("model_name", "execution_day")
               .agg(F.count_if(F.col("truth_at").isNotNull()).alias("with_truth")))
    totals = (rows.groupBy("model_name", "execution_day")
              .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("matured")).alias("matured")))
    out = totals.join(covered, ["model_name", "execution_day"], "left")
    with_truth = F.coalesce(F.col("with_truth"), F.lit(0)).cast("long")
    return out.select("model_name", "execution_day", "rows", "matured", with_truth.alias("with_truth"),
                      F.when(F.col("matured") > 0, with_truth / F.col("matured")).alias("share"))


def store_versions(store: DataFrame) -> DataFrame:
    """Distinct (model_id, model_version_id, model_name) of the store."""
    return store.select("model_id", "model_version_id", "model_name").distinct()


def baseline_metrics_lookup(versions: DataFrame, train_metrics: DataFrame,
                            keys: Sequence[str] = ("model_id", "model_version_id")) -> DataFrame:
    """Each version's training metrics: baselines found, the latest metrics text, status.

    status is 'missing' (none), 'ok' (one) or 'several' (more than one, the
    latest by timestamp is used).
    """
    per_version = (train_metrics.groupBy(*keys)
                   .agg(F.count(F.lit(1)).alias("baselines"),
                        F.max_by("metrics", "timestamp").alias("metrics")))
    out = versions.join(per_version, list(keys), "left")
    n = F.coalesce(F.col("baselines"), F.lit(0)).cast("long")
    status = F.when(n == 0, F.lit("missing")).when(n == 1, F.lit("ok")).otherwise(F.lit("several"))
    return out.select(*keys, *[c for c in versions.columns if c not in keys],
                      n.alias("baselines"), "metrics", status.alias("status"))


def metric_degradation(daily: DataFrame, train_metrics: DataFrame) -> DataFrame:
    """Out-of-sample against training metrics per (model_name, model_version_id, metric).

    Daily counts are summed per version and the metrics recomputed from the
    sums; the baseline is the latest train-metrics row of that name and version,
    and a stored -1 (undefined) gives no baseline.
    """
    from tidemark.functions.metrics import metric_columns
    sums = (daily.groupBy("model_name", "model_version_id")
            .agg(*[F.sum(c).alias(c) for c in ("tp", "fp", "fn", "tn")]))
    oos = sums.withColumns(metric_columns())
    latest = (train_metrics.groupBy("model_name", "model_version_id")
              .agg(F.max_by("metrics", "timestamp").alias("metrics")))
    joined = oos.join(latest, ["model_name", "model_version_id"], "left")
    rows = joined.select("model_name", "model_version_id", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("oos"), metric_value(F.col("metrics"), m).alias("train_raw")) for m in METRICS])))
    train = F.when(F.col("train_raw").isNull() | F.isnan("train_raw") | (F.col("train_raw") == -1),
                   F.lit(None).cast("double")).otherwise(F.col("train_raw"))
    return rows.select("model_name", "model_version_id", "metric", "oos", train.alias("train"),
                       (F.col("oos") - train).alias("delta"))


def oos_all_models(store: DataFrame, truth: DataFrame, lo: DateLike, hi: DateLike,
                   truth_key: str = "customer_id") -> DataFrame:
    """Out-of-sample metrics of every model over one window in one job.

    Each model's matured predictions are matched with the same deduplicated
    truth; a model with nothing matured simply gives no row.
    """
    lo_t, hi_t = utc_instant(lo), utc_instant(hi)
    matured = store.where(
        (F.col("execution_day") >= F.lit(lo_t.date())) & (F.col("execution_day") <= F.lit(hi_t.date()))
        & (F.col("prediction_execution_date") >= ts_lit(lo_t))
        & (interval_end_micros() <= micros(ts_lit(hi_t))))
    pairs = match_ground_truth(matured, dedup_ground_truth(truth, lo_t, hi_t, truth_key))
    return evaluate_pairs(pairs, by=("model_name", "model_id", "model_version_id"))

