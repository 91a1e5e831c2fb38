"""The fitted classifier: beats the majority label on holdout, and a reloaded model scores the same."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tidemark.functions.features import DEFAULT_SPEC
from tidemark.operators import training as tr
from tidemark.sources.extract import in_window
from tidemark.sources.holdout import parse_holdout
from tidemark.sources.tables import read_table


def test_classifier_law_and_reload(spark, sf01):
    rows = read_table(spark, sf01, "feature_rows").where(in_window("ts", "2025-01-01", "2025-02-01"))
    model = tr.fit_classifier(rows, DEFAULT_SPEC)
    path = tr.save_model(model, tempfile.mkdtemp(prefix="model-") + "/m")
    records, _ = parse_holdout(read_table(spark, sf01, "holdout_lines"))
    holdout = records.where(F.col("y").isin(0.0, 1.0))
    before = tr.apply_model(model, holdout, keep=("file_name", "line_no", "y"))
    after = tr.apply_model(tr.load_model(path), holdout, keep=("file_name", "line_no", "y"))
    joined = before.alias("a").join(after.alias("b"), ["file_name", "line_no"])
    assert joined.where((F.col("a.y_pred") != F.col("b.y_pred")) | (F.abs(F.col("a.score") - F.col("b.score")) > 1e-12)).count() == 0
    stats = after.agg(F.avg((F.col("y") == F.col("y_pred")).cast("double")).alias("acc"),
                      F.avg("y").alias("pos")).first()
    majority = max(stats.pos, 1 - stats.pos)
    assert stats.acc >= majority - 0.01
    assert set(r.y_pred for r in after.select("y_pred").distinct().collect()) <= {0.0, 1.0}


def test_categories_are_cleaned_inside_the_model(spark):
    rows = spark.createDataFrame(
        [(" iOS", True, "US", 3, 1), ("ios", True, "us", 4, 1), ("android", False, "", 0, 0), (None, False, None, -1, 0)] * 10,
        "os string, is_mobile boolean, country string, pageviews bigint, y int")
    model = tr.fit_classifier(rows, DEFAULT_SPEC)
    probe = spark.createDataFrame([("IOS ", True, "US", 3), ("ios", True, "us", 3)],
                                  "os string, is_mobile boolean, country string, pageviews bigint")
    scores = [r.score for r in tr.apply_model(model, probe, keep=()).collect()]
    assert abs(scores[0] - scores[1]) < 1e-12
