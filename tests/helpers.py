"""Small builders for hand-made test rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

STORE_DDL = ("y_pred double, prediction_execution_date timestamp, prediction_window_sec bigint, entity_id string, "
             "prediction_type string, model_version_id string, model_name string, model_id string, execution_day date")
TRUTH_DDL = "customer_id bigint, y_actual double, observed_at timestamp, ds string, source string, loaded_at timestamp"


def utc(*args: int) -> dt.datetime:
    return dt.datetime(*args, tzinfo=dt.timezone.utc)


def store_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows of (entity, model, execution datetime, window seconds, y_pred)."""
    data = [(float(p), t, int(w), e, "batch", "1", m, "mid", t.date()) for e, m, t, w, p in rows]
    return spark.createDataFrame(data, STORE_DDL)


def truth_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows of (customer id, y_actual, observed datetime)."""
    data = [(c, y, t, t.strftime("%Y%m%d"), "web", t) for c, y, t in rows]
    return spark.createDataFrame(data, TRUTH_DDL)
