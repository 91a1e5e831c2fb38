"""Serving requests as a stream: dedup, scoring log, traffic counts, histograms and skew.

Requests arrive in arrival order and may be up to three days late in event
time (``ts``).  Every query keeps a 3-day watermark on ``ts``, so its state
(request ids seen, open windows) is dropped once a window can no longer
change, and keeps its progress in a checkpoint folder: a stopped query
restarted on the same checkpoint neither loses nor repeats rows.

Sinks:

* append-only results (the deduplicated requests, the scoring log) go to the
  Parquet file sink, whose commit log makes them exactly-once;
* aggregates run in update mode and go to a *changelog*: each micro-batch
  writes the rows it changed to its own folder ``_batch=N`` (a replayed batch
  overwrites its folder, so replays are idempotent), and the current result
  is the latest row per key.  Open windows are therefore visible at any time,
  not only after the watermark closes them.  Monitors also write the anomalies of each
  window once, when it closes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.features import CountBins, FeatureSpec, melt_bins
from tidemark.functions.sampling import keep_sample
from tidemark.functions.scoring import LogitScorer, threshold_label
from tidemark.operators import monitoring as mon
from tidemark.operators.explain import exact_shapley, shares_of_sums
from tidemark.session import file_system

LATENESS = "3 days"

#: Rows in a full file of a step.
ROWS_PER_FILE = 1_000_000

#: Marks a sorted step that its streams have read to the end.
STREAMED = "_STREAMED"


def request_stream(spark: SparkSession, folder: str, schema: T.StructType, glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Files of requests under ``folder`` as a stream, in file order."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                 columns: Sequence[str] = ("*",)) -> DataFrame:
    """A table's columns as a stream, whether ``path`` is one file or a folder of part files."""
    schema = spark.read.parquet(path).select(*columns).schema
    files, location = file_system(spark, path)
    if files.getFileStatus(location).isDirectory():
        return request_stream(spark, path, schema, max_files_per_trigger=max_files_per_trigger)
    folder, _, name = path.rpartition("/")
    return request_stream(spark, folder, schema, name, max_files_per_trigger)


def step_starts(rows: DataFrame, time: str, rows_per_step: int) -> list:
    """The hours at which a new step begins, so that each takes about ``rows_per_step`` rows or a single hour."""
    hours = rows.groupBy(F.date_trunc("hour", time).alias("hour")).count().where("hour IS NOT NULL").orderBy("hour")
    starts, taken = [], 0
    for hour, n in hours.toLocalIterator():
        if taken and taken + n > rows_per_step:
            starts.append(hour)
            taken = 0
        taken += n
    return starts


def sorted_steps(spark: SparkSession, path: str, folder: str, files_per_step: int, time: str,
                 columns: Sequence[str] = ("*",)) -> list[str]:
    """Divide what a table has gained since the last call by time; all steps so far, oldest first.

    A stream of its own notices new files, so older ones are neither read nor divided again.
    Rows go straight to the folder of their step, without a shuffle.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        target = f"{folder}/sorted/batch={batch_id:09d}"
        files, done = file_system(spark, f"{target}/_SUCCESS")
        if files.exists(done):
            return  # repeated after a stop: streams may have read this folder already
        begun = [F.when(F.col(time) >= F.lit(start), 1).otherwise(0) for start in step_starts(batch, time, files_per_step * ROWS_PER_FILE)]
        step = F.format_string("%06d", sum(begun, F.lit(0)))
        (batch.withColumn("step", step).write.mode("overwrite").option("maxRecordsPerFile", ROWS_PER_FILE)
         .partitionBy("step").parquet(target))

    run_to_end(table_stream(spark, path, columns=columns).writeStream.foreachBatch(write).trigger(availableNow=True)
               .option("checkpointLocation", f"{folder}/sorted-checkpoint").start())
    files, steps = file_system(spark, f"{folder}/sorted/batch=*/step=*")
    return sorted(status.getPath().toString() for status in files.globStatus(steps) or [])


def step_stream(spark: SparkSession, step: str, schema: T.StructType) -> DataFrame:
    # a pattern, because a restarted query may first repeat a batch of another folder's files
    return request_stream(spark, f"{step[:-1]}{{{step[-1]}}}", schema)


def streamed(spark: SparkSession, step: str) -> bool:
    files, mark = file_system(spark, f"{step}/{STREAMED}")
    return files.exists(mark)


def mark_streamed(spark: SparkSession, step: str) -> None:
    files, mark = file_system(spark, f"{step}/{STREAMED}")
    files.create(mark, True).close()


def table_streams(spark: SparkSession, paths: Sequence[str], folder: str, files_per_step: int,
                  times: Sequence[str] = ("ts",), columns: Sequence[Sequence[str]] = (("*",),)) -> Iterator[list[DataFrame]]:
    """The new rows of tables as streams to run to their end one after another on one checkpoint.

    A query's watermark moves between micro-batches, and any file may hold rows of any time.
    New rows are therefore divided by time first, and each stream takes the next
    ``files_per_step`` full files of them, so that none is dropped as late and a query's state holds
    a few steps and the days that rows may be late, however long the backlog.  Several tables
    advance side by side; one that has no further step waits at its last.  ``columns`` names
    those that each table's stream needs: the others are neither read nor copied.
    """
    schemas = [spark.read.parquet(path).select(*own).schema for path, own in zip(paths, columns)]
    steps = [sorted_steps(spark, path, f"{folder}/{number}", files_per_step, time, own)
             for number, (path, time, own) in enumerate(zip(paths, times, columns))]
    if not all(steps):  # an empty table: its stream still creates the output
        yield [table_stream(spark, path, columns=own) for path, own in zip(paths, columns)]
        return
    for turn in range(max(map(len, steps))):
        now = [own[min(turn, len(own) - 1)] for own in steps]
        if all(streamed(spark, step) for step in now):
            continue
        yield [step_stream(spark, step, schema) for step, schema in zip(now, schemas)]
        for step in now:
            mark_streamed(spark, step)


def dedup_requests(stream: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Client retries (rows sharing a request id, equal in every column) once.

    The event time is part of the key, so the watermark can evict request ids
    whose time has passed: state stays bounded by three days of requests.
    """
    return stream.withWatermark("ts", lateness).dropDuplicates(["request_id", "ts"])


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def write_files(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream to Parquet files with exactly-once commits."""
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(path)


def changelog_writer(path: str, then: Callable[[DataFrame, int], None] | None = None):
    """A foreachBatch function writing each batch's changed rows to ``path/_batch=N``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("_batch", F.lit(int(batch_id)).cast("long"))
         .write.mode("overwrite").parquet(f"{path}/_batch={int(batch_id)}"))
        if then is not None:
            then(batch, batch_id)
    return write


def write_changelog(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                    then: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    writer = (stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(changelog_writer(path, then)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest(spark: SparkSession, path: str, keys: Sequence[str], only: DataFrame | None = None) -> DataFrame:
    """The current result of a changelog: for every key, its row from the latest batch.

    ``only`` (a few key columns' values) restricts the read to those keys.
    """
    log = spark.read.parquet(path)
    if only is not None:
        log = log.join(only, only.columns, "left_semi")
    cols = [c for c in log.columns if c not in (*keys, "_batch")]
    best = log.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("_batch")).alias("_r"))
    return best.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])


def newest_answers(spark: SparkSession, path: str) -> DataFrame:
    """The served log: each request as the latest batch of the changelog has it.

    Nearly every request is in one batch only, so there is nothing to combine before the
    shuffle.  It goes by request id alone, which joins on the id can use again.
    """
    log = spark.read.parquet(path).repartition("request_id")
    newest = Window.partitionBy("request_id", "period").orderBy(F.desc("_batch"))
    return log.withColumn("_age", F.row_number().over(newest)).where("_age = 1").drop("_age", "_batch", "period")


def score_log(stream: DataFrame, scorer: LogitScorer, versions: DataFrame, cutoff: float = 0.1) -> DataFrame:
    """request_id, ts, entity_id, model_name, score, y_pred, model_version_id for each distinct request.

    ``versions`` (model_name, model_version_id) is a static table with one row
    per model, so a join adds them.
    """
    scored = dedup_requests(stream).withColumn("score", scorer.score())
    scored = scored.withColumn("y_pred", threshold_label(F.col("score"), cutoff))
    joined = scored.join(versions, "model_name", "left")
    return joined.select("request_id", "ts", "entity_id", "model_name", "score", "y_pred", "model_version_id")


def served_answers(requests: DataFrame, responses: DataFrame, lateness: str = "79 hours") -> DataFrame:
    """Per request id and period of six hours: the request received then, and the answers that may belong to it.

    An answer belongs to a request received up to an hour before, so it is filed under its own
    period and, in a period's first hour, also under the one before; request and answers then
    meet in one aggregate, whichever comes first, and requests without an answer are there from
    the start.  Each stream has its own watermark and the slower one counts.  It is seven hours
    longer than the three days that rows may be late, because of the periods under which they are filed.
    """
    def period(time: Column) -> Column:
        seconds = F.unix_seconds(time)
        return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(6 * 3600)))

    asked = requests.select(period(F.col("received_at")).alias("period"), "request_id",
                            F.struct("received_at", "ts", "entity_id", "model_name").alias("request"))
    at = F.col("responded_at")
    rank = F.struct("responded_at", (-F.nanvl("score", F.lit(0.0))).alias("order"), "model_version_id", "score")
    answered = responses.select(F.explode(F.array_distinct(F.array(period(at), period(at - F.expr("interval 1 hour"))))).alias("period"),
                                "request_id", rank.alias("answer"))
    both = asked.withWatermark("period", lateness).unionByName(answered.withWatermark("period", lateness), allowMissingColumns=True)
    return both.groupBy("period", "request_id").agg(F.max("request").alias("request"), F.collect_set("answer").alias("answers"))


def served_log(filed: DataFrame) -> DataFrame:
    """Every request once with the first answer it got within an hour, or with nulls.

    Of answers at one instant the one with the highest score counts, then the smallest version.
    """
    start, at = F.col("request.received_at"), lambda a: a["responded_at"]
    fitting = F.filter("answers", lambda a: (at(a) >= start) & (at(a) <= start + F.expr("interval 1 hour")))
    return filed.where("request IS NOT NULL").select(
        "period", "request_id", "request.ts", "request.entity_id", "request.model_name", F.array_min(fitting).alias("a")).select(
        "period", "request_id", "ts", "entity_id", "model_name", "a.responded_at", "a.model_version_id", "a.score")


def hourly_volume(stream: DataFrame) -> DataFrame:
    """Per (hour, model, entity key): requests.  Anonymous requests share the null key.

    Counting per entity first makes distinct entities a plain count at read
    time; the aggregate combines partially, so a hot entity costs one row per task.
    """
    keyed = dedup_requests(stream).withColumn("_entity", F.when(F.col("entity_id") != "", F.col("entity_id")))
    return (keyed.groupBy(F.window("ts", "1 hour").alias("w"), "model_name", "_entity")
            .agg(F.count(F.lit(1)).alias("requests"))
            .select(F.col("w.start").alias("hour_start"), "model_name", F.col("_entity").alias("entity"), "requests"))


def volume_report(per_entity: DataFrame) -> DataFrame:
    """hour_start, model_name, requests, entities, anonymous from the per-entity counts."""
    return per_entity.groupBy("hour_start", "model_name").agg(
        F.sum("requests").cast("long").alias("requests"),
        F.count("entity").cast("long").alias("entities"),
        F.coalesce(F.sum(F.when(F.col("entity").isNull(), F.col("requests"))), F.lit(0)).cast("long").alias("anonymous"))


def daily_histograms(stream: DataFrame, spec: FeatureSpec, bins: dict[str, CountBins],
                     by: Sequence[str] = ("model_name",), sample: tuple[int, float] | None = None) -> DataFrame:
    """Per (UTC day window, by..., feature, bin): n distinct requests, and the latest event time."""
    rows = dedup_requests(stream)
    if sample is not None:
        seed, rate = sample
        rows = rows.where(keep_sample(seed, F.col("request_id"), rate))
    melted = melt_bins(rows, spec, bins, keep=[F.window("ts", "1 day").alias("w"), F.col("ts").alias("_ts"), *by])
    return (melted.groupBy("w", *by, "feature", "bin").agg(F.count(F.lit(1)).alias("n"), F.max("_ts").alias("last_ts"))
            .select(F.col("w.start").alias("window_start"), *by, "feature", "bin", "n", "last_ts"))


def watch_windows(totals: DataFrame, folder: str, keys: Sequence[str], compare: Callable[[DataFrame], DataFrame],
                  lateness: str = LATENESS, available_now: bool = True) -> StreamingQuery:
    """Keep the distances of daily windows up to date and write each window's anomalies once, when it closes.

    ``totals`` has a row per ``window_start`` and ``keys`` with ``last_ts``, its latest event time.
    ``compare`` turns the totals of some windows into rows with ``window_start``, ``feature`` and
    ``anomaly``.  Under ``folder`` lie the logs ``totals`` and ``distances``, and ``anomalies``.  A window
    is closed once the latest event time lies ``lateness`` beyond its end: the stream drops its later rows.
    What a batch closes follows from the logs alone, so a repeated batch writes the same rows again.
    """
    end = F.col("window_start") + F.expr("interval 1 day") + F.expr(f"interval {lateness}")

    def update(batch: DataFrame, batch_id: int) -> None:
        session, number = batch.sparkSession, F.lit(int(batch_id)).cast("long")
        log, distances = f"{folder}/totals", f"{folder}/distances"
        current = latest(session, log, ["window_start", *keys], only=batch.select("window_start").distinct())
        compare(current).withColumn("_batch", number).write.mode("overwrite").parquet(f"{distances}/_batch={int(batch_id)}")
        seen = session.read.parquet(log).where(F.col("_batch") <= number)
        before, now = seen.agg(F.max(F.when(F.col("_batch") < number, F.col("last_ts"))), F.max("last_ts")).first()
        closed = (end <= F.lit(now)) & (F.lit(before is None) | (end > F.lit(before)))
        (latest(session, distances, ["window_start", "feature"]).where(closed & F.col("anomaly"))
         .write.mode("overwrite").parquet(f"{folder}/anomalies/_batch={int(batch_id)}"))

    return write_changelog(totals, f"{folder}/totals", f"{folder}/checkpoint", available_now, then=update)


def skew_from_histograms(hist: DataFrame, baseline: DataFrame, spec: FeatureSpec,
                         thresholds: DataFrame) -> DataFrame:
    """window_start, feature, distance, threshold, anomaly from daily histograms and the baseline's."""
    d = mon.compare_profiles(hist, baseline, spec, ["window_start"]).withColumn("kind", F.lit(mon.SKEW))
    resolved = mon.resolve_thresholds(d, thresholds)
    return resolved.select("window_start", "feature", "distance", "threshold",
                           F.coalesce(F.col("distance") > F.col("threshold"), F.lit(False)).alias("anomaly"))




def daily_attributions(stream: DataFrame, scorer: LogitScorer, baseline: Mapping[str, object]) -> DataFrame:
    """Per UTC day window: requests, the sum of each feature's absolute attribution, and the latest event time."""
    rows = dedup_requests(stream)
    phi = exact_shapley(rows, scorer, baseline)
    sums = [F.sum(F.abs(phi[f])).alias(f) for f in scorer.all_features]
    return (rows.groupBy(F.window("ts", "1 day").alias("w")).agg(F.count(F.lit(1)).alias("n"), *sums, F.max("ts").alias("last_ts"))
            .select(F.col("w.start").alias("window_start"), "n", *scorer.all_features, "last_ts"))


def attribution_skew_of_days(days: DataFrame, train: DataFrame, features: Sequence[str], thresholds: DataFrame) -> DataFrame:
    """window_start, feature, distance, threshold, anomaly: how far each day's attribution shares are from ``train``'s."""
    d = shares_of_sums(days, features, ["window_start"]).join(train.withColumnRenamed("share", "_train"), "feature")
    d = d.select("window_start", "feature", F.abs(F.col("share") - F.col("_train")).alias("distance"),
                 F.lit(mon.ATTRIBUTION_SKEW).alias("kind"))
    return mon.resolve_thresholds(d, thresholds).select(
        "window_start", "feature", "distance", "threshold",
        F.coalesce(F.col("distance") > F.col("threshold"), F.lit(False)).alias("anomaly"))
