"""Shapley attributions against closed forms and full enumeration."""

from __future__ import annotations

import itertools
import math


import pytest
from pyspark.sql import functions as F

from tidemark.functions.scoring import STANDARD_SCORER
from tidemark.operators import explain as ex


class LinearScorer:
    """f = 2a + 3b, a scorer with a closed-form attribution."""

    inputs = ("a", "b")
    all_features = ("a", "b", "c")

    def score(self, value_of=None):
        v = value_of or F.col
        return F.lit(2.0) * v("a") + F.lit(3.0) * v("b")


def test_linear_closed_form(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0)], "a double, b double, c double")
    base = {"a": 0.0, "b": 0.0, "c": 0.0}
    exact = ex.exact_shapley(df, LinearScorer(), base)
    sampled = ex.sampled_shapley(df, LinearScorer(), base, paths=10, seed=1)
    row = df.select(*[exact[f].alias(f"e_{f}") for f in "abc"], *[sampled[f].alias(f"s_{f}") for f in "abc"]).first()
    assert (row.e_a, row.e_b, row.e_c) == pytest.approx((2.0, 6.0, 0.0))
    assert (row.s_a, row.s_b, row.s_c) == pytest.approx((2.0, 6.0, 0.0))


def _f(p, m):
    pv = 0 if p is None or p < 0 else p
    return 1 / (1 + math.exp(-(-2.3 + 0.55 * math.log(1 + pv) + 0.8 * (1 if m is True else 0))))


def test_exact_matches_enumeration_for_the_logistic_score(spark):
    rows = [(None, "US", p, m) for p in (None, -1, 0, 3, 40) for m in (True, False, None)]
    df = spark.createDataFrame(rows, "os string, country string, pageviews bigint, is_mobile boolean")
    base = {"os": "ios", "country": "us", "pageviews": 2, "is_mobile": True}
    phi = ex.exact_shapley(df, STANDARD_SCORER, base)
    got = df.select("pageviews", "is_mobile", *[phi[f].alias(f"phi_{f}") for f in STANDARD_SCORER.all_features]).collect()
    players = ["pageviews", "is_mobile"]
    for r in got:
        x = {"pageviews": r["pageviews"], "is_mobile": r["is_mobile"]}

        def v(s):
            return _f(x["pageviews"] if "pageviews" in s else base["pageviews"],
                      x["is_mobile"] if "is_mobile" in s else base["is_mobile"])
        for f in players:
            others = [p for p in players if p != f]
            want = sum(math.factorial(len(s)) * math.factorial(len(players) - len(s) - 1) / math.factorial(len(players))
                       * (v(set(s) | {f}) - v(set(s))) for k in range(len(others) + 1)
                       for s in itertools.combinations(others, k))
            assert r[f"phi_{f}"] == pytest.approx(want, abs=1e-12)
        assert r["phi_os"] == 0.0 and r["phi_country"] == 0.0


def test_sampled_bounds(spark):
    rows = [(None, "US", p, m) for p in (None, 0, 3, 40, 600) for m in (True, False)]
    df = spark.createDataFrame(rows, "os string, country string, pageviews bigint, is_mobile boolean")
    base = {"os": "ios", "country": "us", "pageviews": 2, "is_mobile": False}
    phi = ex.sampled_shapley(df, STANDARD_SCORER, base, paths=10, seed=5)
    for r in df.select("pageviews", "is_mobile", *[phi[f].alias(f"phi_{f}") for f in STANDARD_SCORER.all_features]).collect():
        fx, fb = _f(r["pageviews"], r["is_mobile"]), _f(base["pageviews"], base["is_mobile"])
        assert sum(r[f"phi_{f}"] for f in STANDARD_SCORER.all_features) == pytest.approx(fx - fb, abs=1e-9)
        assert r["phi_os"] == 0.0 and r["phi_country"] == 0.0
        first = _f(r["pageviews"], base["is_mobile"]) - fb
        last = fx - _f(base["pageviews"], r["is_mobile"])
        assert min(first, last) - 1e-12 <= r["phi_pageviews"] <= max(first, last) + 1e-12


def test_max_explanation_is_elementwise(spark):
    df = spark.createDataFrame([("e", [("a", 0.1), ("b", 0.9)]), ("e", [("a", 0.2), ("b", 0.0)])],
                               "entity_id string, explanation " + ex.EXPLANATION_TYPE)
    got = ex.max_explanation(df).first().explanation
    assert [(x.feature, x.value) for x in got] == [("a", 0.2), ("b", 0.0)]


def test_baseline_row(spark):
    df = spark.createDataFrame([(" IOS", True, "us", p) for p in (1, 2, 3, 4)] + [("ios", False, "de", -1)],
                               "os string, is_mobile boolean, country string, pageviews bigint")
    base = ex.baseline_row(df, STANDARD_SCORER)
    assert base == {"os": "ios", "is_mobile": True, "country": "us", "pageviews": 2}
