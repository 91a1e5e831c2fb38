"""Frozen inputs: snapshot tables, typed staging tables and exported training files."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FORMATS = ("parquet", "orc", "csv", "json")

#: Timestamps in text formats keep microseconds and the offset, so they read back unchanged.
TEXT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


class StagingLoadError(ValueError):
    """Some rows do not fit the declared schema; nothing was written."""


def safe_table_name(*parts: str) -> str:
    """A table name of letters, digits and underscores only."""
    name = "_".join(re.sub(r"[^0-9A-Za-z_]", "_", p) for p in parts if p)
    if not name or name[0].isdigit():
        name = f"t_{name}"
    return name


def snapshot_table(spark: SparkSession, rows: DataFrame, prefix: str, run_id: str, location: str) -> str:
    """Freeze ``rows`` as a new table named ``prefix_runid`` stored at ``location``.

    An existing name is an error and leaves that table unchanged.  Later
    appends to the source do not change the snapshot.
    """
    name = safe_table_name(prefix, run_id)
    if spark.catalog.tableExists(name):
        raise FileExistsError(f"snapshot table {name} exists already")
    rows.write.mode("errorifexists").option("path", location).format("parquet").saveAsTable(name)
    return name


def typed_staging_load(spark: SparkSession, rows: DataFrame, schema: T.StructType, location: str) -> DataFrame:
    """Load rows into a staging dataset of the declared schema: all rows or none.

    Every column is cast explicitly.  A missing column, or a non-null value
    that does not survive the cast (a cast giving null or a different value
    when cast back), fails the load before anything is written.
    """
    missing = [f.name for f in schema.fields if f.name not in rows.columns]
    if missing:
        raise StagingLoadError(f"missing columns: {missing}")
    checks, cols = [], []
    for f in schema.fields:
        src = F.col(f.name)
        cast = src.try_cast(f.dataType)
        source = rows.schema[f.name].dataType
        if isinstance(source, T.StringType) and isinstance(f.dataType, T.NumericType):
            # "1" and "1.0" are one number: compare what the texts say
            changed = cast.try_cast("decimal(38,18)") != src.try_cast("decimal(38,18)")
        else:
            changed = cast.cast(source) != src
        lossy = src.isNotNull() & (cast.isNull() | F.coalesce(changed, F.lit(False)))
        checks.append(F.count_if(lossy).alias(f.name))
        cols.append(cast.alias(f.name))
    bad = rows.agg(*checks).first().asDict()
    failing = {k: v for k, v in bad.items() if v}
    if failing:
        raise StagingLoadError(f"rows that do not fit the schema, per column: {failing}")
    rows.select(*cols).write.mode("errorifexists").parquet(location)
    return spark.read.schema(schema).parquet(location)


def export_table(spark: SparkSession, rows: DataFrame, location: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Write rows to ``location`` in ``fmt`` (overwriting), then drop and recreate ``table`` over the files.

    Returns the rows read back through the table.  csv and json keep the
    source schema on the table so values read back with their types.
    """
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}")
    text_options = {"timestampFormat": TEXT_TIMESTAMP_FORMAT}
    if fmt == "csv":
        # Values are exported as stored: keep header names and surrounding white space.
        text_options.update(header="true", multiLine="true", escape='"', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
    writer = rows.write.mode("overwrite").format(fmt)
    if fmt in ("csv", "json"):
        writer = writer.options(**text_options)
    writer.save(location)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    options = ""
    if fmt in ("csv", "json"):
        quoted = {k: v.replace("\\", "\\\\").replace("'", "\\'") for k, v in text_options.items()}
        options = " OPTIONS (" + ", ".join(f"{k} '{v}'" for k, v in quoted.items()) + ")"
    spark.sql(f"CREATE TABLE {table} ({ddl}) USING {fmt}{options} LOCATION '{location}'")
    return spark.table(table)
