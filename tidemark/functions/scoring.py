"""Scorers expressed as Spark columns, and the cut-off that turns scores into labels.

A scorer maps named feature values to a probability.  Because it is a plain
``Column`` expression it runs inside whole-stage code generation, needs no
Python worker, and can be evaluated on substituted inputs (a baseline row, a
coalition of features) for Shapley attributions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ValueOf = Callable[[str], Column]

#: Term kinds a linear-logit scorer understands.
LOG_COUNT = "log_count"   # ln(1 + x) of a count; null or negative counts are 0
FLAG = "flag"             # 1 when the value is true, else 0 (null included)


def log_count(value: Column) -> Column:
    """ln(1 + x) of a count; a null or negative count (the -1 sentinel) counts as 0."""
    p = F.when(value.isNull() | (value < 0), F.lit(0.0)).otherwise(value.cast("double"))
    return F.log(F.lit(1.0) + p)


def flag(value: Column) -> Column:
    """1.0 when the boolean value is true, else 0.0 (null counts as false)."""
    return F.when(value == F.lit(True), F.lit(1.0)).otherwise(F.lit(0.0))


_TERM = {LOG_COUNT: log_count, FLAG: flag}


@dataclass(frozen=True)
class LogitScorer:
    """score = 1 / (1 + exp(-z)), z = intercept + sum(weight * term(feature)).

    ``features`` lists the model's declared inputs in order; features that carry
    no term are accepted but ignored by the score (their attribution is 0).
    """

    intercept: float
    terms: tuple[tuple[str, str, float], ...]
    features: tuple[str, ...] = field(default=())

    def __post_init__(self) -> None:
        for name, kind, _ in self.terms:
            if kind not in _TERM:
                raise ValueError(f"unknown term kind {kind!r} for feature {name!r}")

    @property
    def inputs(self) -> tuple[str, ...]:
        """Features the score actually reads."""
        return tuple(dict.fromkeys(name for name, _, _ in self.terms))

    @property
    def all_features(self) -> tuple[str, ...]:
        return self.features or self.inputs

    def logit(self, value_of: ValueOf) -> Column:
        z: Column = F.lit(float(self.intercept))
        for name, kind, weight in self.terms:
            z = z + F.lit(float(weight)) * _TERM[kind](value_of(name))
        return z

    def score(self, value_of: ValueOf | None = None) -> Column:
        """The probability, reading each input through ``value_of`` (default: the column)."""
        getter = value_of or F.col
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.logit(getter)))


#: The purchase-propensity scorer used as the standard model in evaluation and
#: monitoring: z = -2.3 + 0.55 * ln(1 + pageviews) + 0.8 * is_mobile.
STANDARD_SCORER = LogitScorer(
    intercept=-2.3,
    terms=(("pageviews", LOG_COUNT, 0.55), ("is_mobile", FLAG, 0.8)),
    features=("os", "is_mobile", "country", "pageviews"),
)

#: Default cut-off: a score strictly above it is a positive label.
DEFAULT_CUTOFF = 0.1


def threshold_label(score: Column, cutoff: float = DEFAULT_CUTOFF) -> Column:
    """1.0 when the score is strictly above the cut-off, else 0.0; NaN and null give 0.0.

    Spark orders NaN above every number, so ``NaN > t`` is true; the NaN test
    keeps it a negative.
    """
    ok = score.isNotNull() & ~F.isnan(score) & (score > F.lit(float(cutoff)))
    return F.when(ok, F.lit(1.0)).otherwise(F.lit(0.0))


def score_frame(df: DataFrame, scorer: LogitScorer, exclude: Sequence[str] = (),
                out: str = "score") -> DataFrame:
    """Add ``out`` computed only from the columns not in ``exclude``.

    Excluded fields (in practice the entity key and audit columns) stay on the
    row but are invisible to the model: asking for one is an error.
    """
    hidden = set(exclude)
    missing = [c for c in scorer.inputs if c not in df.columns]
    if missing:
        raise ValueError(f"scorer inputs missing from the input: {missing}")
    blocked = [c for c in scorer.inputs if c in hidden]
    if blocked:
        raise ValueError(f"scorer reads excluded fields: {blocked}")
    visible: Mapping[str, Column] = {c: F.col(c) for c in df.columns if c not in hidden}
    return df.withColumn(out, scorer.score(lambda name: visible[name]))
