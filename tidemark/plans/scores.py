"""Jobs over the scores of versions that ran side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import scores as sc
from tidemark.session import ensure_utc
from tidemark.sources import extract as xt
from tidemark.sources.tables import read_table

AS_OF = "2025-04-01"
OUTCOMES_PER_SOURCE = """SELECT '{min_date}-{max_date}' AS period, source, COUNT(*) AS outcomes, COUNT(DISTINCT customer_id) AS customers
FROM ground_truth WHERE ds BETWEEN '{min_date}' AND '{max_date}' GROUP BY source"""


def _judged(spark: SparkSession, tables_dir: str, until: str, model: str | None = None) -> DataFrame:
    ensure_utc(spark)
    scores = read_table(spark, tables_dir, "prediction_scores")
    if model:
        scores = scores.where(F.col("model_name") == model)
    return sc.judged_scores(scores, read_table(spark, tables_dir, "ground_truth"), until)


def score_quality(spark: SparkSession, tables_dir: str, until: str = AS_OF) -> DataFrame:
    """How well each version's scores rank customers and match outcome rates."""
    return sc.score_quality(_judged(spark, tables_dir, until))


def cutoff_recalibration(spark: SparkSession, tables_dir: str, split: str = "2025-03-01", until: str = AS_OF) -> DataFrame:
    """Whether a cut-off tuned on known outcomes beats the fixed one on later days."""
    return sc.recalibrated_cutoff(_judged(spark, tables_dir, until), split)


def version_comparison(spark: SparkSession, tables_dir: str, model: str = "purchase_propensity", old: str = "2", new: str = "3",
                       until: str = AS_OF) -> DataFrame:
    """Two versions of a model compared on the days both scored."""
    return sc.version_comparison(_judged(spark, tables_dir, until, model), old, new)


def sql_window_extract(spark: SparkSession, tables_dir: str, template: str = OUTCOMES_PER_SOURCE, base: str = "2025-03-01",
                       days: int = 7, fmt: str | None = "yyyyMMdd", tables: tuple[str, ...] = ("ground_truth",)) -> DataFrame:
    """The rows of a user's own SQL over a date window; ``tables`` are visible to it by name."""
    for name in tables:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)
    return xt.sql_window_extract(spark, template, base, days, fmt)


SCORE_QUALITY_SQL = """
WITH s AS (
    SELECT model_name, model_version_id, entity_id, prediction_execution_date AS e, prediction_window_sec AS w,
           CASE WHEN isnan(score) THEN 0 ELSE score END AS score
    FROM prediction_scores WHERE entity_id IS NOT NULL
      AND prediction_execution_date + to_seconds(prediction_window_sec) <= TIMESTAMPTZ '2025-04-01 00:00:00+00'),
one AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY model_name, model_version_id, entity_id, e ORDER BY score DESC, w) = 1),
j AS (SELECT one.*, coalesce(CAST(t.y_actual = 1 AS INT), 0) AS y FROM one LEFT JOIN LATERAL (
    SELECT g.y_actual FROM ground_truth g WHERE CAST(g.customer_id AS VARCHAR) = one.entity_id
      AND g.observed_at >= one.e AND g.observed_at < one.e + to_seconds(one.w)
    ORDER BY g.observed_at, CASE WHEN g.y_actual IS NULL THEN 2 WHEN isnan(g.y_actual) THEN 1 ELSE 0 END, g.y_actual DESC LIMIT 1) t ON TRUE),
pairs AS (SELECT p.model_name, p.model_version_id, avg(CASE WHEN p.score > n.score THEN 1 WHEN p.score = n.score THEN 0.5 ELSE 0 END) AS auc
    FROM j p JOIN j n ON p.y = 1 AND n.y = 0 AND p.model_name = n.model_name AND p.model_version_id = n.model_version_id GROUP BY ALL)
SELECT j.model_name, j.model_version_id, count(*) AS n, CAST(sum(y) AS BIGINT) AS positives, any_value(pairs.auc) AS auc,
       avg(score) AS mean_score, sum(y) / count(*) AS positive_share, avg((score - y) * (score - y)) AS brier
FROM j LEFT JOIN pairs USING (model_name, model_version_id) GROUP BY ALL
"""
