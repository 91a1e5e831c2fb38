"""Holdout records from JSON Lines: ``{"X": [os, is_mobile, country, pageviews], "y": label}``.

Lines are parsed once into a VARIANT, so numbers, booleans and numeric text in
``X`` are all read by position without a Python worker.  Rejected lines (not a
JSON object, or ``X`` not a list of exactly four items) are kept aside with
their file name and line number instead of being lost silently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Positional names of the items of X, in order.
HOLDOUT_FEATURES = ("os", "is_mobile", "country", "pageviews")

_TYPES = {"os": "text", "is_mobile": "flag", "country": "text", "pageviews": "count"}


def _item(v: Column, i: int, kind: str) -> Column:
    path = f"$.X[{i}]"
    if kind == "text":
        return F.try_variant_get(v, path, "string")
    if kind == "flag":
        t = F.lower(F.try_variant_get(v, path, "string"))
        return (F.when(t == F.lit("true"), F.lit(True))
                .when(t == F.lit("false"), F.lit(False))
                .otherwise(F.lit(None).cast("boolean")))
    if kind == "count":
        kind_of = F.schema_of_variant(F.try_variant_get(v, path, "variant"))
        text = F.try_variant_get(v, path, "string")
        # integers keep all their digits; fractions are cut; booleans are no numbers
        return F.when(kind_of != "BOOLEAN", F.coalesce(text.try_cast("decimal(38,0)").try_cast("long"), text.try_cast("double").try_cast("long")))
    raise ValueError(kind)


def _whole_value(line: Column) -> Column:
    """The line as one JSON value; null when it is none, or when other text follows the value.

    The parser stops after a first value, so the line is put in a list and its hash after it:
    only a line that is one value leaves the hash in second place.
    """
    mark = F.xxhash64(line)
    pair = F.try_parse_json(F.concat(F.lit("["), line, F.lit(","), mark.cast("string"), F.lit("]")))
    return F.when(F.try_variant_get(pair, "$[1]", "long") == mark, F.try_variant_get(pair, "$[0]", "variant"))


def parse_holdout(lines: DataFrame, features: Sequence[str] = HOLDOUT_FEATURES,
                  kinds: dict[str, str] | None = None, prefix: str = "test_") -> tuple[DataFrame, DataFrame]:
    """Split holdout lines into (records, rejects).

    ``lines`` has file_name, line_no, line.  Only files whose name starts with
    ``prefix`` are holdout; empty lines are skipped.  Records get one typed
    column per feature and ``y`` as DOUBLE (null when absent or not numeric).  An object that
    gives one name twice has no clear value and is rejected.
    Rejects carry file_name, line_no, line and the reason.
    """
    kinds = {**_TYPES, **(kinds or {})}
    base = (lines.where(F.col("file_name").startswith(prefix))
            .where(F.col("line").isNotNull() & (F.trim(F.col("line")) != F.lit("")))
            .withColumn("_v", _whole_value(F.col("line"))))
    shape = F.schema_of_variant(F.col("_v"))
    n_items = F.array_size(F.try_variant_get(F.col("_v"), "$.X", "array<variant>"))
    reason = (F.when(F.col("_v").isNull() | ~shape.startswith("OBJECT"), F.lit("not a JSON object"))
              .when(n_items.isNull(), F.lit("X is not a list"))
              .when(n_items != F.lit(len(features)), F.lit(f"X does not have {len(features)} items")))
    tagged = base.withColumn("_reason", reason)
    records = tagged.where(F.col("_reason").isNull()).select(
        "file_name", "line_no",
        *[_item(F.col("_v"), i, kinds[name]).alias(name) for i, name in enumerate(features)],
        F.when(F.schema_of_variant(F.try_variant_get("_v", "$.y", "variant")) != "BOOLEAN",
               F.try_variant_get("_v", "$.y", "double")).alias("y"),
    )
    rejects = tagged.where(F.col("_reason").isNotNull()).select(
        "file_name", "line_no", "line", F.col("_reason").alias("reason"))
    return records, rejects


def read_jsonl_lines(spark: SparkSession, folder: str) -> DataFrame:
    """file_name, line_no, line for every line of every file under ``folder``.

    Line numbers are 1-based within each file.  The last line of a file is read
    even without a trailing newline.  Files are read whole (one task per file),
    which keeps numbering exact; holdout files are small.
    """
    raw = (spark.read.text(folder, wholetext=True)
           .select(F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file_name"), "value"))
    exploded = raw.select("file_name", F.posexplode(F.split(F.col("value"), "\r?\n")).alias("pos", "line"))
    # A trailing newline leaves one empty last element, which is no line.
    return exploded.select("file_name", (F.col("pos") + 1).alias("line_no"), "line")
