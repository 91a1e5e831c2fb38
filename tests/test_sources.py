"""Extracts, snapshots, typed staging and exports."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tidemark.sources import extract as xt
from tidemark.sources import staging as sg
from tidemark.sources.tables import read_table


def test_formatted_bounds():
    assert xt.formatted_bounds("2024-03-01", 1, "%Y%m%d") == ("20240229", "20240301")
    assert xt.formatted_bounds("2024-03-01", 1, "yyyyMMdd") == ("20240229", "20240301")


def test_adjacent_windows_add_up(spark, sf001):
    rows = read_table(spark, sf001, "feature_rows")
    a = xt.date_window_extract(rows, "2025-01-20", 1).count()
    b = xt.date_window_extract(rows, "2025-01-21", 1).count()
    assert xt.date_window_extract(rows, "2025-01-21", 2).count() == a + b


def test_as_of_never_removes_rows_when_raised(spark, sf001):
    rows = read_table(spark, sf001, "feature_rows")
    counts = [xt.as_of_window_extract(rows, "2025-01-20", "2025-01-21", t).count()
              for t in ("2025-01-21T01:00:00", "2025-01-22", "2025-02-20")]
    assert counts == sorted(counts)
    assert counts[-1] == xt.date_window_extract(rows, "2025-01-21", 1).count()


def test_snapshot_name_and_existing_name(spark, sf001):
    rows = read_table(spark, sf001, "feature_rows").limit(5)
    loc = tempfile.mkdtemp(prefix="snap-")
    name = sg.snapshot_table(spark, rows, "scoring-input", "run-1", f"{loc}/a")
    assert name == "scoring_input_run_1"
    with pytest.raises(FileExistsError):
        sg.snapshot_table(spark, rows, "scoring-input", "run-1", f"{loc}/b")
    assert spark.table(name).count() == 5


def test_typed_staging_all_or_nothing(spark):
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("a", T.DoubleType()), T.StructField("t", T.TimestampType())])
    ok = spark.createDataFrame([("1.5", "2025-01-01 00:00:00"), (None, None)], "a string, t string")
    loc = tempfile.mkdtemp(prefix="stage-")
    assert sg.typed_staging_load(spark, ok, schema, f"{loc}/ok").count() == 2
    bad = spark.createDataFrame([("x", "2025-01-01 00:00:00")], "a string, t string")
    with pytest.raises(sg.StagingLoadError):
        sg.typed_staging_load(spark, bad, schema, f"{loc}/bad")
    import os
    assert not os.path.exists(f"{loc}/bad")
    with pytest.raises(sg.StagingLoadError):
        sg.typed_staging_load(spark, ok.drop("t"), schema, f"{loc}/missing")


@pytest.mark.parametrize("fmt", ["parquet", "orc", "csv", "json"])
def test_export_round_trip_and_overwrite(spark, sf001, fmt):
    rows = read_table(spark, sf001, "feature_rows")
    jan = rows.where(xt.in_window("ts", "2025-01-01", "2025-01-10"))
    loc = tempfile.mkdtemp(prefix=f"export-{fmt}-") + "/data"
    back = sg.export_table(spark, jan, loc, f"export_{fmt}", fmt)
    assert back.schema == jan.schema
    norm = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
            for c, t in jan.dtypes]
    assert back.select(*norm).exceptAll(jan.select(*norm)).count() == 0
    assert back.count() == jan.count()
    feb = rows.where(xt.in_window("ts", "2025-02-01", "2025-02-03"))
    again = sg.export_table(spark, feb, loc, f"export_{fmt}", fmt)
    assert again.count() == feb.count()
    assert again.where(F.col("ts") < F.lit(dt.datetime(2025, 2, 1))).count() == 0
