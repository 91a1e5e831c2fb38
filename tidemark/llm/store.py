"""Intermediate tables that several later steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import run_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and return the table read back.

    Later steps then read files that every executor can reach instead of computing
    ``df`` again, and the loss of an executor costs nothing.  The files belong to the
    run's shared folder and last as long as it does.
    """
    spark = df.sparkSession
    path = run_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession, size: str = "4m") -> None:
    """From now on, this session hands rows to Python in batches of about ``size``.

    Batches are otherwise bounded by their number of rows first, and 10,000 long texts in
    every task at once need more memory than a modest executor has beside its heap.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)
