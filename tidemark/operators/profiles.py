"""Daily feature profiles that grow with every load and add up to any window."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.features import CountBins, FeatureSpec
from tidemark.operators import monitoring as mon
from tidemark.sources.extract import DateLike, utc_instant

PROFILE_SCHEMA = "day date, feature string, bin string, n bigint, load string"


class ProfileStore:
    """Histograms per UTC day and feature, at ``path``.

    Each load keeps its share of the days' profiles in a partition of its own.  A further load
    therefore adds to the days its rows fall in, and a repeated load replaces its own share and
    adds nothing.  The bins of counts are fixed when the store is made, so that all days compare.
    """

    def __init__(self, spark: SparkSession, path: str, spec: FeatureSpec, bins: dict[str, CountBins]):
        self.spark, self.path, self.spec, self.bins = spark, path, spec, bins

    def add(self, rows: DataFrame, load: Column, ts: str = "ts") -> None:
        """Profile rows of one or more loads; ``load`` names each row's load.  Rows without a time have no day."""
        named = rows.where(F.col(ts).isNotNull()).withColumns({
            "_day": F.to_date(ts), "_load": F.coalesce(load.cast("string"), F.lit("unnamed"))})
        found = mon.histogram(named, self.spec, self.bins, by=["_day", "_load"])
        found.select(F.col("_day").alias("day"), "feature", "bin", "n", F.col("_load").alias("load")).repartition("load").write.mode(
            "overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load").parquet(self.path)

    def daily(self, lo: DateLike, hi: DateLike) -> DataFrame:
        """day, feature, bin, n of the UTC days in [lo, hi)."""
        days = self.spark.read.schema(PROFILE_SCHEMA).parquet(self.path).where(
            (F.col("day") >= F.lit(utc_instant(lo).date())) & (F.col("day") < F.lit(utc_instant(hi).date())))
        return days.groupBy("day", "feature", "bin").agg(F.sum("n").alias("n"))

    def window_skew(self, training: tuple[DateLike, DateLike], first: DateLike, last: DateLike, days: int = 7) -> DataFrame:
        """window_end, feature, rows, distance from the training days, for every window of ``days`` days
        that ends on a date from ``first`` to ``last``.  Reads profiles only; windows without rows are left out."""
        first, last = utc_instant(first), utc_instant(last)
        window = F.explode(F.sequence(F.col("day"), F.date_add("day", days - 1))).alias("window_end")
        moving = self.daily(first - dt.timedelta(days - 1), last + dt.timedelta(1)).select("feature", "bin", "n", window).where(
            F.col("window_end").between(F.lit(first.date()), F.lit(last.date()))).groupBy("window_end", "feature", "bin").agg(F.sum("n").alias("n"))
        base = self.daily(*training).groupBy("feature", "bin").agg(F.sum("n").alias("n"))
        return mon.compare_profiles(moving, base, self.spec, ["window_end"])
