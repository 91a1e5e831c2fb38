"""Feature values as histogram bins.

Categorical values are compared after trimming white space and lower-casing;
null and empty text are one category, ``'null'``.  Booleans become ``'true'``,
``'false'`` or ``'null'``.  Counts fall in equal-width bins ``b0``..``b{n-1}``
over a baseline range of non-negative values, clamped at both ends, with
null or negative values (the -1 sentinel) in ``'null'``; a constant baseline
gives ``'below'``, ``'equal'`` and ``'above'``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.text import trimmed

NULL_BIN = "null"


def category(value: Column, dtype: T.DataType) -> Column:
    """The categorical bin of a value."""
    if isinstance(dtype, T.BooleanType):
        return (F.when(value == F.lit(True), F.lit("true"))
                .when(value == F.lit(False), F.lit("false"))
                .otherwise(F.lit(NULL_BIN)))
    text = F.lower(trimmed(value.cast("string")))
    return F.when(text.isNull() | (text == F.lit("")), F.lit(NULL_BIN)).otherwise(text)


@dataclass(frozen=True)
class CountBins:
    """Equal-width bins over a baseline's [lo, hi] of non-negative values."""

    lo: float | None
    hi: float | None
    n: int = 10

    def label(self, value: Column) -> Column:
        x = value.cast("double")
        missing = value.isNull() | (x < 0) | F.isnan(x)
        if self.lo is None or self.hi is None:
            # An empty baseline has no range: every usable value lies above it.
            return F.when(missing, F.lit(NULL_BIN)).otherwise(F.lit("above"))
        lo, hi = float(self.lo), float(self.hi)
        if lo == hi:
            return (F.when(missing, F.lit(NULL_BIN))
                    .when(x < F.lit(lo), F.lit("below"))
                    .when(x == F.lit(lo), F.lit("equal"))
                    .otherwise(F.lit("above")))
        idx = F.floor((x - F.lit(lo)) * F.lit(float(self.n)) / F.lit(hi - lo))
        idx = F.least(F.greatest(idx, F.lit(0)), F.lit(self.n - 1))
        return F.when(missing, F.lit(NULL_BIN)).otherwise(F.concat(F.lit("b"), idx.cast("string")))


def count_range(df: DataFrame, column: str) -> tuple[float | None, float | None]:
    """[min, max] of a count column's non-negative values: two scalars for the bin edges."""
    row = (df.where((F.col(column) >= 0) & ~F.isnan(F.col(column).cast("double")))
           .agg(F.min(column).alias("lo"), F.max(column).alias("hi"))
           .first())
    lo, hi = row["lo"], row["hi"]
    return (None if lo is None else float(lo), None if hi is None else float(hi))


@dataclass(frozen=True)
class FeatureSpec:
    """Which features are categorical and which are binned counts."""

    categorical: tuple[str, ...] = ("os", "country", "is_mobile")
    numeric: tuple[str, ...] = ("pageviews",)

    @property
    def names(self) -> tuple[str, ...]:
        return self.categorical + self.numeric

    def kind(self, feature: str) -> str:
        return "categorical" if feature in self.categorical else "numeric"


#: The four monitored features of the classifier's input rows.
DEFAULT_SPEC = FeatureSpec()


def bin_columns(df: DataFrame, spec: FeatureSpec, bins: dict[str, CountBins]) -> dict[str, Column]:
    """feature name -> bin label column, for every feature of the spec."""
    out: dict[str, Column] = {}
    for name in spec.categorical:
        out[name] = category(F.col(name), df.schema[name].dataType)
    for name in spec.numeric:
        out[name] = bins[name].label(F.col(name))
    return out


def melt_bins(df: DataFrame, spec: FeatureSpec, bins: dict[str, CountBins],
              keep: Sequence[str | Column] = ()) -> DataFrame:
    """One row per input row and feature: keep..., feature, bin.

    ``stack`` keeps the unpivot inside the same code-generated stage as the scan.
    """
    labels = bin_columns(df, spec, bins)
    pairs = []
    for name in spec.names:
        pairs += [F.lit(name), labels[name]]
    stacked = F.inline(F.array(*[F.struct(pairs[i].alias("feature"), pairs[i + 1].alias("bin"))
                                 for i in range(0, len(pairs), 2)]))
    return df.select(*keep, stacked)
