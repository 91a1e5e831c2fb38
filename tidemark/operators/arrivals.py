"""How late data arrives: request delivery delays and ground-truth loading lags.

These reports justify two settings: the streams' 3-day watermark (requests
later than it would be dropped) and when an evaluation window may close
(truth loaded after it is missed).  All figures are exact aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000
WATERMARK_US = 3 * 24 * HOUR_US


def delay_micros(later: str, earlier: str) -> Column:
    """Exact delay in microseconds (a BIGINT, so sums do not depend on the order of addition)."""
    return F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))


def _mean(us: str, unit_us: float) -> Column:
    return F.sum(us) / F.count(us) / F.lit(unit_us)


def request_latency(requests: DataFrame, late_after_sec: int = 3600) -> DataFrame:
    """Per (hour of ts, model): requests, late ones (delay > late_after_sec), ones beyond the
    3-day watermark, and the mean and largest delay in seconds."""
    d = requests.select(F.date_trunc("hour", "ts").alias("hour_start"), "model_name",
                        delay_micros("received_at", "ts").alias("us"))
    return d.groupBy("hour_start", "model_name").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("us") > late_after_sec * 1_000_000).alias("late"),
        F.count_if(F.col("us") > WATERMARK_US).alias("beyond_watermark"),
        _mean("us", 1e6).alias("mean_delay_sec"),
        (F.max("us") / F.lit(1e6)).alias("max_delay_sec"))


def truth_lag(truth: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per (source, UTC day observed): rows, rows loaded more than ``late_after_days`` after
    they were observed, and the mean and largest lag in hours."""
    d = truth.select("source", F.to_date("observed_at").alias("day"),
                     delay_micros("loaded_at", "observed_at").alias("us"))
    return d.groupBy("source", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("us") > late_after_days * 24 * HOUR_US).alias("late"),
        _mean("us", float(HOUR_US)).alias("mean_lag_hours"),
        (F.max("us") / F.lit(float(HOUR_US))).alias("max_lag_hours"))
