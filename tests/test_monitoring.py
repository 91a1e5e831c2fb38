"""Bins, histogram distances, thresholds and sampling."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemark.functions.features import CountBins, FeatureSpec, category
from tidemark.functions.sampling import keep_sample
from tidemark.operators import monitoring as mon


def _distances(spark, p, q):
    """L-infinity and Jensen-Shannon distance of two histograms given as bin -> count."""
    def profile(counts):
        return spark.createDataFrame([(f, b, n) for f in ("os", "pageviews") for b, n in counts.items()],
                                     "feature string, bin string, n bigint")
    got = {r.feature: r.distance for r in mon.compare_profiles(profile(p), profile(q), FeatureSpec()).collect()}
    return got["os"], got["pageviews"]


def test_distance_examples(spark):
    assert _distances(spark, {"a": 5, "b": 5}, {"a": 9, "b": 1}) == pytest.approx((0.4, 0.146793), abs=1e-6)
    assert _distances(spark, {"a": 3, "b": 7}, {"a": 30, "b": 70}) == pytest.approx((0, 0), abs=1e-15)
    assert _distances(spark, {"a": 1}, {"b": 1}) == pytest.approx((1, 1))
    assert _distances(spark, {"a": 1}, {"a": 1, "b": 3}) == pytest.approx((0.75, 0.548795), abs=1e-6)


def test_many_categories_and_a_null_group(spark):
    base = spark.range(100_000).select(F.lit("os").alias("feature"), F.col("id").cast("string").alias("bin"), F.lit(1).cast("long").alias("n"))
    one = spark.createDataFrame([(None, "os", "7", 4), ("x", "os", "new", 1)], "g string, feature string, bin string, n bigint")
    got = {r.g: r.distance for r in mon.compare_profiles(one, base, FeatureSpec(), ["g"]).collect()}
    assert got == {None: pytest.approx(1 - 1e-5), "x": 1.0}


def test_category_normalisation(spark):
    df = spark.createDataFrame([(" iOS ",), ("",), (None,), ("null",)], "os string")
    assert [r.c for r in df.select(category(F.col("os"), df.schema["os"].dataType).alias("c")).collect()] == [
        "ios", "null", "null", "null"]
    b = spark.createDataFrame([(True,), (False,), (None,)], "m boolean")
    assert [r.c for r in b.select(category(F.col("m"), b.schema["m"].dataType).alias("c")).collect()] == [
        "true", "false", "null"]


def test_count_bins(spark):
    df = spark.createDataFrame([(v,) for v in [None, -1, 0, 5, 9, 10, 12]], "p bigint")
    got = [r.b for r in df.select(CountBins(0.0, 10.0).label(F.col("p")).alias("b")).collect()]
    assert got == ["null", "null", "b0", "b5", "b9", "b9", "b9"]
    const = [r.b for r in df.select(CountBins(5.0, 5.0).label(F.col("p")).alias("b")).collect()]
    assert const == ["null", "null", "below", "equal", "above", "above", "above"]


def test_dataset_against_itself_is_zero(spark):
    rows = spark.createDataFrame([("ios", True, "US", 3), ("android", None, "", 40), (None, False, "de", -1)] * 5,
                                 "os string, is_mobile boolean, country string, pageviews bigint")
    spec = FeatureSpec()
    out = mon.skew(rows, rows, spec)
    assert all(r.distance == pytest.approx(0.0, abs=1e-12) for r in out.collect())
    hist = mon.histogram(rows, spec, mon.fit_bins(rows, spec))
    sums = {r.feature: r.s for r in hist.groupBy("feature").agg(F.sum("n").alias("s")).collect()}
    assert set(sums.values()) == {15}


def test_threshold_resolution(spark):
    d = spark.createDataFrame([("skew", "os", 0.2), ("skew", "country", 0.2), ("drift", "os", 0.5),
                               ("skew", "pageviews", 0.05)], "kind string, feature string, distance double")
    th = spark.createDataFrame([("skew", None, 0.1), ("skew", "os", 0.3), ("drift", "country", 0.1)],
                               "kind string, feature string, threshold double")
    got = {(r.kind, r.feature) for r in mon.anomalies(d, th).collect()}
    assert got == {("skew", "country")}
    zero = spark.createDataFrame([("skew", None, 0.0)], "kind string, feature string, threshold double")
    assert mon.anomalies(d, zero).count() == 0


def test_sampling_rule(spark):
    df = spark.range(2000).select(F.concat(F.lit("r"), F.col("id").cast("string")).alias("request_id"))
    low = {r.request_id for r in df.where(keep_sample(7, F.col("request_id"), 0.1)).collect()}
    high = {r.request_id for r in df.where(keep_sample(7, F.col("request_id"), 0.3)).collect()}
    assert low <= high and 100 < len(low) < 300
    assert df.where(keep_sample(7, F.col("request_id"), 1.0)).count() == 2000
    import hashlib
    for rid in list(low)[:20]:
        assert int(hashlib.md5(f"7:{rid}".encode()).hexdigest()[:8], 16) / 2 ** 32 < 0.1
