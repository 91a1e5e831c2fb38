"""Entity keys: one text form on both sides of every match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.text import trimmed

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def key_as_text(df: DataFrame, column: str) -> Column:
    """The key as decimal text: integers print without sign padding or fraction.

    Floating-point key columns are refused: their text form (``7.0``) would
    never equal the integer text of the other side.  Text keys pass unchanged.
    """
    dtype = df.schema[column].dataType
    if isinstance(dtype, _INTEGRAL):
        return F.col(column).cast("string")
    if isinstance(dtype, T.DecimalType) and dtype.scale == 0:
        return F.col(column).cast("string")
    if isinstance(dtype, T.StringType):
        return F.col(column)
    raise TypeError(f"entity key {column!r} has type {dtype.simpleString()}; use an integer or text column")


def trimmed_key(value: Column) -> Column:
    """Key with surrounding white space removed; empty text becomes null."""
    t = trimmed(value)
    return F.when(t == F.lit(""), F.lit(None).cast("string")).otherwise(t)


def key_problem(value: Column) -> Column:
    """Why a key is unusable: 'null', 'empty', 'format', or null when it is fine.

    A key is fine when, after trimming white space, it is one or more ASCII digits.
    """
    t = trimmed(value)
    return (F.when(value.isNull(), F.lit("null"))
            .when(t == F.lit(""), F.lit("empty"))
            .when(~t.rlike("^[0-9]+$"), F.lit("format")))
