"""Monitoring jobs: profiles, skew, drift, attributions, thresholds and request sampling.

Training data is January 2025 (the baseline); scoring data is March 2025
unless a job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.features import DEFAULT_SPEC, FeatureSpec
from tidemark.functions.sampling import keep_sample
from tidemark.functions.scoring import STANDARD_SCORER
from tidemark.operators import explain as ex
from tidemark.operators import monitoring as mon
from tidemark.operators.dedup import distinct_requests
from tidemark.session import ensure_utc
from tidemark.sources.extract import DateLike, in_window
from tidemark.sources.tables import read_table

TRAINING = ("2025-01-01", "2025-02-01")
PREVIOUS = ("2025-02-01", "2025-03-01")
SCORING = ("2025-03-01", "2025-04-01")
CATEGORICAL = FeatureSpec(categorical=DEFAULT_SPEC.categorical, numeric=())
NUMERIC = FeatureSpec(categorical=(), numeric=DEFAULT_SPEC.numeric)


def _rows(spark: SparkSession, tables_dir: str, window: tuple[DateLike, DateLike]) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "feature_rows").where(in_window("ts", *window))


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return distinct_requests(read_table(spark, tables_dir, "serving_requests"))


def feature_profile(spark: SparkSession, tables_dir: str, window: tuple[DateLike, DateLike] = TRAINING,
                    spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Histogram of every feature of the training data (target excluded): feature, bin, n."""
    rows = _rows(spark, tables_dir, window)
    return mon.histogram(rows, spec, mon.fit_bins(rows, spec))


# Reference SQL shared by the histogram-based checks: categorical and binned
# values of the January rows, and the bin edges from their non-negative counts.
_BINNED = """
    WITH base AS (SELECT * FROM feature_rows
                  WHERE ts >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2025-02-01 00:00:00+00'),
    edges AS (SELECT CAST(min(pageviews) AS DOUBLE) AS lo, CAST(max(pageviews) AS DOUBLE) AS hi
              FROM base WHERE pageviews >= 0),
    {rows_cte},
    binned AS (
        SELECT {group} 'os' AS feature, coalesce(nullif(lower(trim(os)), ''), 'null') AS bin FROM rows
        UNION ALL SELECT {group} 'country', coalesce(nullif(lower(trim(country)), ''), 'null') FROM rows
        UNION ALL SELECT {group} 'is_mobile', CASE WHEN is_mobile THEN 'true' WHEN NOT is_mobile THEN 'false' ELSE 'null' END FROM rows
        UNION ALL SELECT {group} 'pageviews',
            CASE WHEN pageviews IS NULL OR pageviews < 0 THEN 'null'
                 WHEN edges.lo = edges.hi THEN CASE WHEN pageviews < edges.lo THEN 'below' WHEN pageviews = edges.lo THEN 'equal' ELSE 'above' END
                 ELSE 'b' || CAST(least(greatest(floor((pageviews - edges.lo) * 10.0 / (edges.hi - edges.lo)), 0), 9) AS BIGINT) END
            FROM rows, edges)
"""
FEATURE_PROFILE_SQL = (_BINNED.replace("{rows_cte}", "rows AS (SELECT * FROM base)").replace("{group}", "")
                       + "SELECT feature, bin, CAST(count(*) AS BIGINT) AS n FROM binned GROUP BY feature, bin")


def feature_stats(spark: SparkSession, tables_dir: str, window: tuple[DateLike, DateLike] = TRAINING,
                  spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """rows, nulls and distinct values per feature, with min, max and mean for counts."""
    return mon.feature_stats(_rows(spark, tables_dir, window), spec)


FEATURE_STATS_SQL = """
WITH r AS (SELECT * FROM feature_rows
           WHERE ts >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2025-02-01 00:00:00+00')
SELECT 'os' AS feature, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(os) AS BIGINT) AS nulls,
       CAST(count(DISTINCT os) AS BIGINT) AS "distinct", CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max,
       CAST(NULL AS DOUBLE) AS mean FROM r
UNION ALL SELECT 'is_mobile', count(*), count(*) - count(is_mobile), count(DISTINCT is_mobile), NULL, NULL, NULL FROM r
UNION ALL SELECT 'country', count(*), count(*) - count(country), count(DISTINCT country), NULL, NULL, NULL FROM r
UNION ALL SELECT 'pageviews', count(*), count(*) - count(pageviews), count(DISTINCT pageviews),
       min(pageviews), max(pageviews), avg(pageviews) FROM r
"""


def _skew(spark: SparkSession, tables_dir: str, spec: FeatureSpec, baseline: tuple[DateLike, DateLike],
          target: tuple[DateLike, DateLike]) -> DataFrame:
    base = _rows(spark, tables_dir, baseline)
    bins = mon.fit_bins(base, DEFAULT_SPEC)
    return mon.skew(base, _rows(spark, tables_dir, target), spec, bins).select("feature", "distance")


def skew_categorical(spark: SparkSession, tables_dir: str, baseline: tuple[DateLike, DateLike] = TRAINING,
                     target: tuple[DateLike, DateLike] = SCORING) -> DataFrame:
    """L-infinity distance of category shares, scoring against training, per categorical feature."""
    return _skew(spark, tables_dir, CATEGORICAL, baseline, target)


def skew_numeric(spark: SparkSession, tables_dir: str, baseline: tuple[DateLike, DateLike] = TRAINING,
                 target: tuple[DateLike, DateLike] = SCORING) -> DataFrame:
    """Jensen-Shannon divergence of binned counts, scoring against training."""
    return _skew(spark, tables_dir, NUMERIC, baseline, target)


_TWO_SIDES = _BINNED.replace("{rows_cte}", """rows AS (
        SELECT 'p' AS side, * FROM base
        UNION ALL SELECT 'q', * FROM feature_rows
        WHERE ts >= TIMESTAMPTZ '2025-03-01 00:00:00+00' AND ts < TIMESTAMPTZ '2025-04-01 00:00:00+00')""").replace(
    "{group}", "side,")
_SHARES = _TWO_SIDES + """,
    counts AS (SELECT side, feature, bin, count(*) AS n FROM binned GROUP BY ALL),
    shares AS (SELECT side, feature, bin, n / sum(n) OVER (PARTITION BY side, feature) AS s FROM counts),
    u AS (SELECT coalesce(p.feature, q.feature) AS feature, coalesce(p.s, 0) AS p, coalesce(q.s, 0) AS q
          FROM (SELECT * FROM shares WHERE side = 'p') p
          FULL OUTER JOIN (SELECT * FROM shares WHERE side = 'q') q ON p.feature = q.feature AND p.bin = q.bin)
"""
SKEW_CATEGORICAL_SQL = _SHARES + """
SELECT feature, max(abs(p - q)) AS distance FROM u WHERE feature IN ('os', 'country', 'is_mobile') GROUP BY feature
"""
SKEW_NUMERIC_SQL = _SHARES + """
SELECT feature,
       sum(0.5 * CASE WHEN p > 0 THEN p * log2(p / ((p + q) / 2)) ELSE 0 END
         + 0.5 * CASE WHEN q > 0 THEN q * log2(q / ((p + q) / 2)) ELSE 0 END) AS distance
FROM u WHERE feature = 'pageviews' GROUP BY feature
"""


def prediction_drift(spark: SparkSession, tables_dir: str, baseline: tuple[DateLike, DateLike] = TRAINING,
                     spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """day, feature, distance: each UTC day of serving requests against the previous day with requests."""
    bins = mon.fit_bins(_rows(spark, tables_dir, baseline), spec)
    return mon.drift(_requests(spark, tables_dir), spec, bins, F.to_date("ts"), "day")


def drift_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a feature drifted past its own drift threshold (drift has no default)."""
    d = prediction_drift(spark, tables_dir).withColumn("kind", F.lit(mon.DRIFT))
    found = mon.anomalies(d, read_table(spark, tables_dir, "monitor_thresholds"), default_kinds=())
    return found.select("day", "feature", "distance", "threshold")


def request_skew_by_model(spark: SparkSession, tables_dir: str, baseline: tuple[DateLike, DateLike] = TRAINING,
                          spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """model_name, feature, distance: all of a model's requests against the training data."""
    base = _rows(spark, tables_dir, baseline)
    return (mon.skew(base, _requests(spark, tables_dir), spec, mon.fit_bins(base, spec), by=["model_name"])
            .select("model_name", "feature", "distance"))


def sampled_skew_estimate(spark: SparkSession, tables_dir: str, rate: float = 0.1, seed: int = 7,
                          baseline: tuple[DateLike, DateLike] = TRAINING) -> DataFrame:
    """Categorical skew of a per-request sample of serving requests: feature, sampled_rows, distance."""
    base = _rows(spark, tables_dir, baseline)
    # Retries share their request id, so sampling before the dedup shuffle keeps
    # the same requests and shuffles a tenth of the rows.
    ensure_utc(spark)
    raw = read_table(spark, tables_dir, "serving_requests")
    sample = distinct_requests(raw.where(keep_sample(seed, F.col("request_id"), rate)))
    out = mon.skew(base, sample, CATEGORICAL, {})
    return out.select("feature", F.col("rows").cast("long").alias("sampled_rows"), "distance")


def sample_requests(spark: SparkSession, tables_dir: str, seed: int = 7, rate: float = 0.25) -> DataFrame:
    """Serving requests kept by the md5 rule on 'seed:request_id'; all columns, repeats included."""
    ensure_utc(spark)
    requests = read_table(spark, tables_dir, "serving_requests")
    return requests.where(keep_sample(seed, F.col("request_id"), rate))


SAMPLE_REQUESTS_SQL = """
SELECT * FROM serving_requests
WHERE CAST(('0x' || substr(md5('7:' || request_id), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.25
"""


def _distances(spark: SparkSession, tables_dir: str, kind: str, baseline: tuple[DateLike, DateLike],
               target: tuple[DateLike, DateLike], bins: dict, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Distances of ``target`` from ``baseline``; count bins come from the training data."""
    out = mon.skew(_rows(spark, tables_dir, baseline), _rows(spark, tables_dir, target), spec, bins)
    return out.select(F.lit(kind).alias("kind"), "feature", "distance")


def threshold_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skew (January against March) and drift (February against March) distances above their thresholds."""
    bins = mon.fit_bins(_rows(spark, tables_dir, TRAINING), DEFAULT_SPEC)
    d = (_distances(spark, tables_dir, mon.SKEW, TRAINING, SCORING, bins)
         .unionByName(_distances(spark, tables_dir, mon.DRIFT, PREVIOUS, SCORING, bins)))
    found = mon.anomalies(d, read_table(spark, tables_dir, "monitor_thresholds"))
    return found.select("kind", "feature", "distance", "threshold")


def attribution_skew(spark: SparkSession, tables_dir: str, baseline: tuple[DateLike, DateLike] = TRAINING,
                     target: tuple[DateLike, DateLike] = SCORING) -> DataFrame:
    """Change of each feature's share of mean |Shapley value|, scoring against training."""
    train = _rows(spark, tables_dir, baseline)
    ref = ex.baseline_row(train, STANDARD_SCORER)
    return ex.attribution_skew(train, _rows(spark, tables_dir, target), STANDARD_SCORER, ref)


REQUEST_SKEW_BY_MODEL_SQL = _BINNED.replace("{rows_cte}", """rows AS (
        SELECT 'p' AS side, CAST(NULL AS VARCHAR) AS model_name, os, country, is_mobile, pageviews FROM base
        UNION ALL SELECT 'q', model_name, os, country, is_mobile, pageviews
        FROM (SELECT DISTINCT * FROM serving_requests))""").replace(
    "{group}", "side, model_name,") + """,
    counts AS (SELECT side, model_name, feature, bin, count(*) AS n FROM binned GROUP BY ALL),
    shares AS (SELECT side, model_name, feature, bin, n / sum(n) OVER (PARTITION BY side, model_name, feature) AS s
               FROM counts),
    models AS (SELECT DISTINCT model_name FROM shares WHERE side = 'q'),
    keys AS (SELECT DISTINCT m.model_name, k.feature, k.bin FROM models m,
             (SELECT DISTINCT model_name, feature, bin FROM shares) k
             WHERE k.model_name = m.model_name OR k.model_name IS NULL),
    u AS (SELECT k.model_name, k.feature, coalesce(p.s, 0) AS p, coalesce(q.s, 0) AS q FROM keys k
          LEFT JOIN shares p ON p.side = 'p' AND p.feature = k.feature AND p.bin = k.bin
          LEFT JOIN shares q ON q.side = 'q' AND q.model_name = k.model_name AND q.feature = k.feature
                            AND q.bin = k.bin)
SELECT model_name, feature,
       CASE WHEN feature = 'pageviews' THEN
            sum(0.5 * CASE WHEN p > 0 THEN p * log2(p / ((p + q) / 2)) ELSE 0 END
              + 0.5 * CASE WHEN q > 0 THEN q * log2(q / ((p + q) / 2)) ELSE 0 END)
       ELSE max(abs(p - q)) END AS distance
FROM u GROUP BY model_name, feature
"""


# Binned features of the distinct serving requests, by model and UTC day.
REQUEST_ROWS_BINNED = _BINNED.replace("{rows_cte}", """rows AS (
        SELECT * FROM (SELECT DISTINCT * FROM serving_requests))""").replace(
    "{group}", "model_name, CAST(ts AS DATE) AS day,")


def _ts_range(lo: str, hi: str) -> str:
    return f"ts >= TIMESTAMPTZ '{lo} 00:00:00+00' AND ts < TIMESTAMPTZ '{hi} 00:00:00+00'"


def _pair_distance_sql(kind: str, p_window: tuple[str, str], q_window: tuple[str, str]) -> str:
    """SQL for kind, feature, distance of the q window's rows against the p window's rows."""
    rows = f"""rows AS (
        SELECT 'p' AS side, * FROM feature_rows WHERE {_ts_range(*p_window)}
        UNION ALL SELECT 'q', * FROM feature_rows WHERE {_ts_range(*q_window)})"""
    return _BINNED.replace("{rows_cte}", rows).replace("{group}", "side,") + f""",
    counts AS (SELECT side, feature, bin, count(*) AS n FROM binned GROUP BY ALL),
    shares AS (SELECT side, feature, bin, n / sum(n) OVER (PARTITION BY side, feature) AS s FROM counts),
    u AS (SELECT coalesce(p.feature, q.feature) AS feature, coalesce(p.s, 0) AS p, coalesce(q.s, 0) AS q
          FROM (SELECT * FROM shares WHERE side = 'p') p
          FULL OUTER JOIN (SELECT * FROM shares WHERE side = 'q') q ON p.feature = q.feature AND p.bin = q.bin)
    SELECT '{kind}' AS kind, feature,
           CASE WHEN feature = 'pageviews' THEN
                sum(0.5 * CASE WHEN p > 0 THEN p * log2(p / ((p + q) / 2)) ELSE 0 END
                  + 0.5 * CASE WHEN q > 0 THEN q * log2(q / ((p + q) / 2)) ELSE 0 END)
           ELSE max(abs(p - q)) END AS distance
    FROM u GROUP BY feature"""


THRESHOLD_ANOMALIES_SQL = f"""
WITH d AS (
    SELECT * FROM ({_pair_distance_sql("skew", TRAINING, SCORING)})
    UNION ALL SELECT * FROM ({_pair_distance_sql("drift", PREVIOUS, SCORING)})),
own AS (SELECT kind, feature, max(threshold) AS t FROM monitor_thresholds WHERE feature IS NOT NULL GROUP BY ALL),
dflt AS (SELECT kind, max(threshold) AS t FROM monitor_thresholds WHERE feature IS NULL AND kind = 'skew' GROUP BY ALL),
r AS (SELECT d.kind, d.feature, d.distance,
             coalesce(own.t, CASE WHEN dflt.t > 0 THEN dflt.t END) AS threshold
      FROM d LEFT JOIN own USING (kind, feature) LEFT JOIN dflt USING (kind))
SELECT kind, feature, distance, threshold FROM r WHERE threshold IS NOT NULL AND distance > threshold
"""

_DAY_BINS = _BINNED.replace("{rows_cte}", """rows AS (SELECT * FROM (SELECT DISTINCT * FROM serving_requests))""").replace(
    "{group}", "CAST(ts AS DATE) AS day,")
PREDICTION_DRIFT_SQL = _DAY_BINS + """,
    counts AS (SELECT day, feature, bin, count(*) AS n FROM binned GROUP BY ALL),
    shares AS (SELECT day, feature, bin, n / sum(n) OVER (PARTITION BY day, feature) AS s FROM counts),
    days AS (SELECT day, lag(day) OVER (ORDER BY day) AS prev FROM (SELECT DISTINCT day FROM counts)),
    keys AS (SELECT DISTINCT d.day, d.prev, s.feature, s.bin FROM days d
             JOIN shares s ON s.day = d.day OR s.day = d.prev WHERE d.prev IS NOT NULL),
    u AS (SELECT k.day, k.feature, coalesce(a.s, 0) AS p, coalesce(b.s, 0) AS q FROM keys k
          LEFT JOIN shares a ON a.day = k.day AND a.feature = k.feature AND a.bin = k.bin
          LEFT JOIN shares b ON b.day = k.prev AND b.feature = k.feature AND b.bin = k.bin)
SELECT day, feature,
       CASE WHEN feature = 'pageviews' THEN
            sum(0.5 * CASE WHEN p > 0 THEN p * log2(p / ((p + q) / 2)) ELSE 0 END
              + 0.5 * CASE WHEN q > 0 THEN q * log2(q / ((p + q) / 2)) ELSE 0 END)
       ELSE max(abs(p - q)) END AS distance
FROM u GROUP BY day, feature
"""
DRIFT_ALERTS_SQL = f"""
WITH d AS ({PREDICTION_DRIFT_SQL}),
t AS (SELECT feature, max(threshold) AS threshold FROM monitor_thresholds
      WHERE kind = 'drift' AND feature IS NOT NULL GROUP BY feature)
SELECT d.day, d.feature, d.distance, t.threshold FROM d JOIN t USING (feature) WHERE d.distance > t.threshold
"""


def _score_sql(p: str, m: str) -> str:
    return (f"(1 / (1 + exp(-(-2.3 + 0.55 * ln(1 + CASE WHEN {p} IS NULL OR {p} < 0 THEN 0 ELSE {p} END) "
            f"+ 0.8 * CASE WHEN {m} THEN 1 ELSE 0 END))))")


# Exact Shapley values of the standard score (two players: pageviews and is_mobile) against
# the baseline row; os and country get 0.
ATTRIBUTION_SKEW_SQL = f"""
WITH base AS (SELECT * FROM feature_rows WHERE {_ts_range(*TRAINING)}),
b AS (SELECT quantile_disc(pageviews, 0.5) FILTER (WHERE pageviews >= 0) AS pb,
             count(*) FILTER (WHERE is_mobile) > count(*) FILTER (WHERE NOT is_mobile) AS mb FROM base),
rows AS (SELECT 'p' AS side, pageviews, is_mobile FROM base
         UNION ALL SELECT 'q', pageviews, is_mobile FROM feature_rows WHERE {_ts_range(*SCORING)}),
phi AS (SELECT side,
               0.5 * (({_score_sql('pageviews', 'b.mb')} - {_score_sql('b.pb', 'b.mb')})
                    + ({_score_sql('pageviews', 'is_mobile')} - {_score_sql('b.pb', 'is_mobile')})) AS p_pv,
               0.5 * (({_score_sql('b.pb', 'is_mobile')} - {_score_sql('b.pb', 'b.mb')})
                    + ({_score_sql('pageviews', 'is_mobile')} - {_score_sql('pageviews', 'b.mb')})) AS p_m
        FROM rows, b),
m AS (SELECT side, avg(abs(p_pv)) AS a_pv, avg(abs(p_m)) AS a_m FROM phi GROUP BY side),
s AS (SELECT side, coalesce(a_pv / nullif(a_pv + a_m, 0), 0) AS s_pv, coalesce(a_m / nullif(a_pv + a_m, 0), 0) AS s_m
      FROM m),
w AS (SELECT max(s_pv) FILTER (WHERE side = 'p') AS ppv, max(s_pv) FILTER (WHERE side = 'q') AS qpv,
             max(s_m) FILTER (WHERE side = 'p') AS pm, max(s_m) FILTER (WHERE side = 'q') AS qm FROM s)
SELECT 'os' AS feature, 0.0 AS distance FROM w
UNION ALL SELECT 'is_mobile', abs(qm - pm) FROM w
UNION ALL SELECT 'country', 0.0 FROM w
UNION ALL SELECT 'pageviews', abs(qpv - ppv) FROM w
"""


def request_latency_report(spark: SparkSession, tables_dir: str, late_after_sec: int = 3600) -> DataFrame:
    """Per hour and model: how many distinct requests arrived late, beyond the watermark, and by how much."""
    from tidemark.operators.arrivals import request_latency
    return request_latency(_requests(spark, tables_dir), late_after_sec)


REQUEST_LATENCY_REPORT_SQL = """
WITH r AS (SELECT DISTINCT * FROM serving_requests),
d AS (SELECT date_trunc('hour', ts) AS hour_start, model_name, epoch_us(received_at) - epoch_us(ts) AS us FROM r)
SELECT hour_start, model_name, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE us > 3600000000) AS BIGINT) AS late,
       CAST(count(*) FILTER (WHERE us > 259200000000) AS BIGINT) AS beyond_watermark,
       CAST(sum(us) AS DOUBLE) / count(us) / 1e6 AS mean_delay_sec, max(us) / 1e6 AS max_delay_sec
FROM d GROUP BY hour_start, model_name
"""


def truth_arrival_lag(spark: SparkSession, tables_dir: str, late_after_days: int = 2) -> DataFrame:
    """Per truth source and day observed: how many outcomes loaded late, and how late."""
    from tidemark.operators.arrivals import truth_lag
    ensure_utc(spark)
    return truth_lag(read_table(spark, tables_dir, "ground_truth"), late_after_days)


TRUTH_ARRIVAL_LAG_SQL = """
WITH d AS (SELECT source, CAST(observed_at AS DATE) AS day, epoch_us(loaded_at) - epoch_us(observed_at) AS us
           FROM ground_truth)
SELECT source, day, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE us > 172800000000) AS BIGINT) AS late,
       CAST(sum(us) AS DOUBLE) / count(us) / 3600000000.0 AS mean_lag_hours, max(us) / 3600000000.0 AS max_lag_hours
FROM d GROUP BY source, day
"""


SAMPLED_SKEW_ESTIMATE_SQL = _BINNED.replace("{rows_cte}", """rows AS (
        SELECT 'p' AS side, os, country, is_mobile, pageviews FROM base
        UNION ALL SELECT 'q', os, country, is_mobile, pageviews FROM (SELECT DISTINCT * FROM serving_requests)
        WHERE CAST(('0x' || substr(md5('7:' || request_id), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.1)""").replace(
    "{group}", "side,") + """,
    counts AS (SELECT side, feature, bin, count(*) AS n FROM binned GROUP BY ALL),
    shares AS (SELECT side, feature, bin, n, n / sum(n) OVER (PARTITION BY side, feature) AS s FROM counts),
    u AS (SELECT coalesce(p.feature, q.feature) AS feature, coalesce(p.s, 0) AS p, coalesce(q.s, 0) AS q
          FROM (SELECT * FROM shares WHERE side = 'p') p
          FULL OUTER JOIN (SELECT * FROM shares WHERE side = 'q') q ON p.feature = q.feature AND p.bin = q.bin),
    m AS (SELECT feature, CAST(sum(n) AS BIGINT) AS sampled_rows FROM shares WHERE side = 'q' GROUP BY feature)
SELECT u.feature, m.sampled_rows, max(abs(p - q)) AS distance
FROM u JOIN m USING (feature) WHERE u.feature IN ('os', 'country', 'is_mobile') GROUP BY u.feature, m.sampled_rows
"""
