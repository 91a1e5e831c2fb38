"""Loading the service's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Tables the jobs read, one Parquet dataset each.
TABLES = ("feature_rows", "ground_truth", "predictions", "serving_requests", "holdout_lines",
          "training_runs", "train_metrics", "monitor_thresholds", "prediction_scores", "serving_responses")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table as a lazy DataFrame; filters and projections reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def register_tables(spark: SparkSession, tables_dir: str, names: tuple[str, ...] = TABLES) -> None:
    """Expose the tables as temporary views for Spark SQL templates."""
    for name in names:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)
