"""Shapley attributions of a column scorer, computed inside the JVM.

A scorer is a ``Column`` expression, so the value of any coalition (the row's
own values for some features, the baseline's for the others) is the same
expression with baseline literals substituted.  Exact attributions enumerate
coalitions of the features the score reads; sampled attributions average
marginal contributions along seeded feature orders.  Features the score does
not read are null players and get exactly 0.  No row leaves the executor and
no Python worker runs.
"""

from __future__ import annotations

import itertools
import math
import random
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.features import category
from tidemark.functions.scoring import LogitScorer

EXPLANATION_TYPE = "array<struct<feature:string,value:double>>"


def lower_median(rows: DataFrame, column: str, n: int, lo: float, hi: float) -> float:
    """The smallest value that at least half of ``column``'s ``n`` values, all in [lo, hi], do not exceed.

    Each pass counts the values in about a thousand equal steps of the range that holds the median,
    and goes on with that step, so memory does not grow with the number of distinct values.
    """
    rank, value = (n + 1) // 2, F.col(column)
    while lo < hi:
        step = F.floor((value.cast("double") - F.lit(float(lo))) / F.lit((float(hi) - float(lo)) / 1000))
        counts = (rows.where((value >= F.lit(lo)) & (value <= F.lit(hi))).groupBy(step.alias("step"))
                  .agg(F.count(F.lit(1)), F.min(value), F.max(value)).orderBy("step").collect())
        for _, count, lo, hi in counts:
            if rank <= count:
                break
            rank -= count
    return lo


def most_common(rows: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Each column's most common trimmed, lower-cased value; ties give the smallest.

    Values are counted before they meet, so a column may have any number of them.
    """
    pairs = F.inline(F.array(*[F.struct(F.lit(c).alias("column"), category(F.col(c), rows.schema[c].dataType).alias("value"))
                               for c in columns]))
    counts = rows.select(pairs).groupBy("column", "value").agg((-F.count(F.lit(1))).alias("n"))
    return {r["column"]: r["best"]["value"] for r in
            counts.groupBy("column").agg(F.min(F.struct("n", "value")).alias("best")).collect()}


def baseline_row(train: DataFrame, scorer: LogitScorer) -> dict[str, object]:
    """A reference row summarising the training data, as Python scalars.

    Counts take the lower median of their non-negative values, flags the more
    common value (ties false), text the most common trimmed, lower-cased value
    (ties the smallest).
    """
    kinds = {n: k for n, k, _ in getattr(scorer, "terms", ())}
    types = {f.name: f.dataType.simpleString() for f in train.schema.fields}
    counts = [f for f in scorer.all_features if kinds.get(f) == "log_count" or types.get(f) in ("bigint", "int")]
    flags = [f for f in scorer.all_features if f not in counts and types.get(f) == "boolean"]
    texts = [f for f in scorer.all_features if f not in counts and f not in flags]
    usable = {f: F.when((F.col(f) >= 0) & ~F.isnan(F.col(f).cast("double")), F.col(f)) for f in counts}
    summary = train.agg(F.count(F.lit(1)), *[F.struct(F.count(c), F.min(c), F.max(c)) for c in usable.values()],
                        *[F.count_if(F.col(f)) > F.count_if(~F.col(f)) for f in flags]).first()[1:]
    found: dict[str, object] = dict(zip(flags, summary[len(counts):]))
    for name, (n, lo, hi) in zip(counts, summary):
        found[name] = int(lower_median(train, name, n, lo, hi)) if n else None
    if texts:
        common = most_common(train, texts)
        found |= {f: common.get(f) for f in texts}
    return {f: found[f] for f in scorer.all_features}


def _literal(value: object, like: str, frame: DataFrame) -> Column:
    return F.lit(value).cast(frame.schema[like].dataType)


def _coalition_value(frame: DataFrame, scorer: LogitScorer, baseline: Mapping[str, object],
                     members: frozenset[str]) -> Column:
    return scorer.score(lambda n: F.col(n) if n in members else _literal(baseline[n], n, frame))


def exact_shapley(frame: DataFrame, scorer: LogitScorer, baseline: Mapping[str, object],
                  features: Sequence[str] | None = None) -> dict[str, Column]:
    """feature -> exact Shapley value column, against the baseline row."""
    feats = list(features or scorer.all_features)
    players = [f for f in scorer.inputs if f in feats]
    k = len(players)
    value: dict[frozenset[str], Column] = {}

    def v(s: frozenset[str]) -> Column:
        if s not in value:
            value[s] = _coalition_value(frame, scorer, baseline, s)
        return value[s]

    out: dict[str, Column] = {}
    for f in feats:
        if f not in players:
            out[f] = F.lit(0.0)
            continue
        others = [p for p in players if p != f]
        total: Column = F.lit(0.0)
        for size in range(len(others) + 1):
            weight = math.factorial(size) * math.factorial(k - size - 1) / math.factorial(k)
            for combo in itertools.combinations(others, size):
                s = frozenset(combo)
                total = total + F.lit(weight) * (v(s | {f}) - v(s))
        out[f] = total
    return out


def feature_orders(features: Sequence[str], paths: int, seed: int) -> list[list[str]]:
    """``paths`` seeded random orders of the features."""
    rng = random.Random(seed)
    orders = []
    for _ in range(paths):
        order = list(features)
        rng.shuffle(order)
        orders.append(order)
    return orders


def sampled_shapley(frame: DataFrame, scorer: LogitScorer, baseline: Mapping[str, object],
                    features: Sequence[str] | None = None, paths: int = 10, seed: int = 0) -> dict[str, Column]:
    """feature -> mean marginal contribution along ``paths`` seeded feature orders.

    Along each order the contributions telescope to f(x) - f(baseline), so the
    values of a row sum to that difference whatever orders are drawn.
    """
    feats = list(features or scorer.all_features)
    relevant = set(scorer.inputs)
    value: dict[frozenset[str], Column] = {}

    def v(s: frozenset[str]) -> Column:
        key = frozenset(s & relevant)
        if key not in value:
            value[key] = _coalition_value(frame, scorer, baseline, key)
        return value[key]

    sums: dict[str, Column] = {f: F.lit(0.0) for f in feats}
    for order in feature_orders(feats, paths, seed):
        before: frozenset[str] = frozenset()
        for f in order:
            if f in relevant:
                sums[f] = sums[f] + (v(before | {f}) - v(before))
            before = before | {f}
    return {f: (sums[f] / F.lit(float(paths))) if f in relevant else F.lit(0.0) for f in feats}


def explain_model(rows: DataFrame, score: Callable[[DataFrame], DataFrame], baseline: Mapping[str, object],
                  features: Sequence[str], key: str = "entity_id", paths: int = 10, seed: int = 0) -> DataFrame:
    """key, score, base_score and explanation of any model's scores, as ``sampled_shapley`` defines them.

    ``score`` adds a column ``score`` to rows with ``key``, ``coalition`` and the features, and keeps
    the first two.  Every row is scored once for each mix of its own values and the baseline's that
    the feature orders pass through, at most two to the power of the number of features.  ``key`` is
    unique.
    """
    parts: dict[frozenset[str], dict[str, float]] = {}
    for order in feature_orders(features, paths, seed):
        for at, feature in enumerate(order):
            for members, sign in ((order[:at + 1], 1), (order[:at], -1)):
                own = parts.setdefault(frozenset(members), dict.fromkeys(features, 0.0))
                own[feature] += sign / paths
    mixes = sorted(parts, key=lambda members: (len(members), sorted(members)))
    mixed = rows.select(key, F.inline(F.array(*[F.struct(F.lit(number).alias("coalition"), *[
        (F.col(f) if f in members else _literal(baseline[f], f, rows)).alias(f) for f in features])
        for number, members in enumerate(mixes)])))
    part = lambda f: F.element_at(F.array(*[F.lit(parts[m][f]) for m in mixes]), F.col("coalition") + 1)
    of = lambda number: F.max(F.when(F.col("coalition") == number, F.col("score")))
    return score(mixed).groupBy(key).agg(
        of(len(mixes) - 1).alias("score"), of(0).alias("base_score"),
        explanation_column({f: F.sum(part(f) * F.col("score")) for f in features}, features).alias("explanation"))


def explanation_column(phi: Mapping[str, Column], features: Sequence[str]) -> Column:
    """The list of (feature, value) in feature order."""
    return F.array(*[F.struct(F.lit(f).alias("feature"), phi[f].cast("double").alias("value")) for f in features])


def max_explanation(explained: DataFrame, key: str = "entity_id", column: str = "explanation") -> DataFrame:
    """One explanation per entity: the largest, compared element by element (feature, then value)."""
    return explained.groupBy(key).agg(F.max(column).alias(column))


def shares_of_sums(sums: DataFrame, features: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """by..., feature, share: a feature's column divided by the sum of all features' columns (0 when all are 0)."""
    value = lambda f: F.coalesce(F.col(f), F.lit(0.0))
    total = sum(map(value, features), F.lit(0.0))
    return sums.select(*by, F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.coalesce(F.try_divide(value(f), total), F.lit(0.0)).alias("share"))
        for f in features])))


def attribution_shares(frame: DataFrame, phi: Mapping[str, Column], features: Sequence[str]) -> DataFrame:
    """feature, share: a feature's mean |phi| divided by the sum of those means (0 when all are 0)."""
    return shares_of_sums(frame.agg(*[F.avg(F.abs(phi[f])).alias(f) for f in features]), features)


def attribution_skew(train: DataFrame, scoring: DataFrame, scorer: LogitScorer,
                     baseline: Mapping[str, object], features: Sequence[str] | None = None) -> DataFrame:
    """feature, distance = |share in scoring - share in training| of mean absolute attribution."""
    feats = list(features or scorer.all_features)
    a = attribution_shares(train, exact_shapley(train, scorer, baseline, feats), feats)
    b = attribution_shares(scoring, exact_shapley(scoring, scorer, baseline, feats), feats)
    return (a.withColumnRenamed("share", "p").join(b.withColumnRenamed("share", "q"), "feature")
            .select("feature", F.abs(F.col("q") - F.col("p")).alias("distance")))
