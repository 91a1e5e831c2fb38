"""Feature profiles, skew and drift distances, thresholds and anomalies.

A profile is a histogram per feature: ``(groups..., feature, bin, n)``.  Two profiles
are compared bin by bin: their shares are stacked, summed per bin, and the bins' terms
are aggregated per feature.  Every step is an aggregate or an equi-join, so a feature
may have any number of categories.

Distances:

* categorical features: L-infinity, the largest |p - q| over the union of bins;
* counts: Jensen-Shannon divergence, base 2, over the bins; zero shares add 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.features import CountBins, FeatureSpec, count_range, melt_bins

SKEW, DRIFT, ATTRIBUTION_SKEW = "skew", "drift", "attribution_skew"


def fit_bins(baseline: DataFrame, spec: FeatureSpec, n: int = 10) -> dict[str, CountBins]:
    """Bin edges for every count feature from the baseline's non-negative [min, max]."""
    return {name: CountBins(*count_range(baseline, name), n=n) for name in spec.numeric}


def histogram(rows: DataFrame, spec: FeatureSpec, bins: dict[str, CountBins],
              by: Sequence[str | Column] = ()) -> DataFrame:
    """by..., feature, bin, n: one row per feature and bin that occurs."""
    melted = melt_bins(rows, spec, bins, keep=by)
    group = [c if isinstance(c, str) else c for c in melted.columns if c not in ("feature", "bin")]
    return melted.groupBy(*group, "feature", "bin").agg(F.count(F.lit(1)).alias("n"))


def shares(hist: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """by..., feature, bin, rows (of the whole histogram), share (n / rows)."""
    keys = [*by, "feature"]
    totals = hist.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.sum("n").alias("rows"))
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    return hist.join(totals, same).select(*keys, "bin", "rows", (F.col("n") / F.col("rows")).alias("share"))


def _js_term(p: Column, q: Column) -> Column:
    """One bin's part of the Jensen-Shannon divergence, base 2; zero shares add 0."""
    half = lambda a: F.when(a > 0, 0.5 * a * F.log2(2 * a / (p + q))).otherwise(0.0)
    return half(p) + half(q)


def share_distances(target: DataFrame, baseline: DataFrame, spec: FeatureSpec, by: Sequence[str] = ()) -> DataFrame:
    """by..., feature, rows, distance of the target's shares from the baseline's.

    The baseline has a row for every bin that each target group is to be compared with,
    under the same group columns.  The distance is L-infinity for categorical features and
    Jensen-Shannon for counts.  Groups without target rows are left out.
    """
    zero = F.lit(0.0)
    p = target.select(*by, "feature", "bin", "rows", F.col("share").alias("p"), zero.alias("q"))
    q = baseline.select(*by, "feature", "bin", F.lit(None).cast("long").alias("rows"), zero.alias("p"), F.col("share").alias("q"))
    bins = p.unionByName(q).groupBy(*by, "feature", "bin").agg(F.max("rows").alias("rows"), F.sum("p").alias("p"), F.sum("q").alias("q"))
    numeric = F.col("feature").isin(*spec.numeric) if spec.numeric else F.lit(False)
    return bins.groupBy(*by, "feature").agg(
        F.max("rows").alias("rows"), F.max(F.abs(F.col("p") - F.col("q"))).alias("_largest"),
        F.sum(_js_term(F.col("p"), F.col("q"))).alias("_divergence")).where("rows IS NOT NULL").select(
        *by, "feature", "rows", F.when(numeric, F.col("_divergence")).otherwise(F.col("_largest")).alias("distance"))


def compare_profiles(target: DataFrame, baseline: DataFrame, spec: FeatureSpec,
                     by: Sequence[str] = ()) -> DataFrame:
    """by..., feature, rows, distance: each target group's histograms against the baseline's.

    ``target`` and ``baseline`` are histograms; the baseline has no group columns.
    """
    groups = target.select(*by, "feature").distinct()
    return share_distances(shares(target, by), groups.join(shares(baseline), "feature"), spec, by)


def skew(baseline_rows: DataFrame, target_rows: DataFrame, spec: FeatureSpec,
         bins: dict[str, CountBins] | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Distance of the target rows (per group of ``by``) from the baseline rows, per feature."""
    bins = bins if bins is not None else fit_bins(baseline_rows, spec)
    base = histogram(baseline_rows, spec, bins)
    target = histogram(target_rows, spec, bins, by=by)
    return compare_profiles(target, base, spec, by)


def drift(rows: DataFrame, spec: FeatureSpec, bins: dict[str, CountBins], period: Column,
          period_name: str = "day") -> DataFrame:
    """period, feature, distance: each period against the previous period with rows.

    The period list is one row per period; ordering it is a small window.  The
    first period has no predecessor and gives no row.
    """
    hist = histogram(rows.withColumn(period_name, period), spec, bins, by=[period_name])
    current = shares(hist, [period_name])
    periods = hist.select(period_name).distinct()
    following = periods.select(F.col(period_name).alias("_previous"), F.lead(period_name).over(
        Window.orderBy(period_name)).alias("_next")).where("_previous IS NOT NULL AND _next IS NOT NULL")
    before = current.join(following, F.col(period_name) == F.col("_previous")).select(
        F.col("_next").alias(period_name), "feature", "bin", "share")
    later = current.join(following.select(F.col("_next").alias(period_name)), period_name, "left_semi")
    return share_distances(later, before, spec, [period_name]).select(period_name, "feature", "distance")


def resolve_thresholds(distances: DataFrame, thresholds: DataFrame, default_kinds: Sequence[str] = (SKEW,)) -> DataFrame:
    """Attach each (kind, feature)'s threshold: its own row, else the kind's default when above 0.

    Only kinds in ``default_kinds`` have a default; a feature with no threshold gets null
    and is never flagged.  A null threshold counts as absent.
    """
    own_df = thresholds.where(F.col("feature").isNotNull()).groupBy("kind", "feature").agg(
        F.max("threshold").alias("_own"))
    default_df = (thresholds.where(F.col("feature").isNull() & F.col("kind").isin(*default_kinds))
                  .groupBy("kind").agg(F.max("threshold").alias("_default")))
    out = distances.join(own_df, ["kind", "feature"], "left").join(default_df, "kind", "left")
    chosen = F.coalesce(F.col("_own"), F.when(F.col("_default") > 0, F.col("_default")))
    return out.withColumn("threshold", chosen).drop("_own", "_default")


def anomalies(distances: DataFrame, thresholds: DataFrame, default_kinds: Sequence[str] = (SKEW,)) -> DataFrame:
    """The (kind, feature) rows whose distance is above their threshold."""
    resolved = resolve_thresholds(distances, thresholds, default_kinds)
    return resolved.where(F.col("threshold").isNotNull() & (F.col("distance") > F.col("threshold")))


def anomaly_report(found: DataFrame) -> Column:
    """JSON array of {kind, feature, distance, threshold} sorted by kind then feature; '[]' when none."""
    items = F.array_sort(F.collect_list(F.struct("kind", "feature", "distance", "threshold")))
    return F.to_json(items)


def feature_stats(rows: DataFrame, spec: FeatureSpec) -> DataFrame:
    """feature, rows, nulls, distinct (as stored) and, for counts, min, max and mean of non-null values.

    One aggregate over the rows; Spark plans the per-feature distinct counts
    as a two-level aggregation, so no value set is collected in one place.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for f in spec.names:
        aggs += [F.count_if(F.col(f).isNull()).alias(f"{f}__nulls"), F.count_distinct(f).alias(f"{f}__distinct")]
    for f in spec.numeric:
        aggs += [F.min(f).cast("double").alias(f"{f}__min"), F.max(f).cast("double").alias(f"{f}__max"),
                 F.avg(f).alias(f"{f}__mean")]
    wide = rows.agg(*aggs)
    none = F.lit(None).cast("double")
    structs = []
    for f in spec.names:
        num = f in spec.numeric
        structs.append(F.struct(
            F.lit(f).alias("feature"), F.col("rows").cast("long").alias("rows"),
            F.col(f"{f}__nulls").cast("long").alias("nulls"), F.col(f"{f}__distinct").cast("long").alias("distinct"),
            (F.col(f"{f}__min") if num else none).alias("min"), (F.col(f"{f}__max") if num else none).alias("max"),
            (F.col(f"{f}__mean") if num else none).alias("mean")))
    return wide.select(F.inline(F.array(*structs)))
