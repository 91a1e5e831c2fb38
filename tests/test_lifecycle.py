"""Training, promotion and scoring on one set of stores."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemark.operators import explain as ex
from tidemark.operators import training as tr
from tidemark.plans import pipelines as pp
from tidemark.plans import stores as ps

MODEL = "purchase_propensity"


@pytest.fixture(scope="module")
def promoted(spark, sf001):
    stores = ps.stores_copy(spark, sf001, MODEL, "2025-03-01")
    before = stores.runs(spark).count(), stores.metrics(spark).count()
    rows = pp.train_promote_score(spark, sf001, run_id="first", stores=stores).collect()
    return stores, before, rows


def test_promoted_version_scores_and_is_recorded_once(spark, sf001, promoted):
    stores, (runs, metrics), rows = promoted
    assert rows and {r.model_version_id for r in rows} == {"5"} and rows[0].holdout_accuracy >= 0.6
    assert len({r.entity_id for r in rows}) == len(rows)
    assert all(r.y_pred == (r.score > 0.1) for r in rows)
    assert (stores.runs(spark).count(), stores.metrics(spark).count()) == (runs + 1, metrics + 1)
    # the same run again adds nothing
    again = pp.run_training(spark, sf001, stores, run_id="first")
    assert (again.version, again.promoted) == ("5", True)
    assert (stores.runs(spark).count(), stores.metrics(spark).count()) == (runs + 1, metrics + 1)
    stored = stores.predictions.partition(MODEL, "2025-03-01")
    assert {(r.entity_id, r.y_pred, r.model_version_id) for r in stored.collect()} == {(r.entity_id, r.y_pred, "5") for r in rows}


def test_later_run_finds_the_saved_model(spark, sf001, promoted):
    stores, _, rows = promoted
    inputs = pp.ps_scoring.batch_input(spark, sf001, "2025-03-01").drop("score")
    scored, version = pp.score_with_default(spark, inputs, stores, MODEL, "accuracy", 0.6)
    assert version == "5"
    assert {r.entity_id for r in scored.collect()} == {r.entity_id for r in rows}
    artifact = stores.runs(spark).where("run_id = 'first'").first()["artifact_path"]
    reloaded = tr.apply_model(tr.load_model(artifact), inputs, keep=["entity_id"]).collect()
    assert {r.entity_id: r.score for r in reloaded} == {r.entity_id: r.score for r in scored.collect()}


def test_version_that_fails_the_gate_is_not_used(spark, sf001):
    stores = ps.stores_copy(spark, sf001, MODEL, "2025-03-02")
    metrics = stores.metrics(spark).count()
    rows = pp.train_promote_score(spark, sf001, executed_at="2025-03-02", threshold=0.999, stores=stores).collect()
    assert {r.model_version_id for r in rows} == {"1"}  # no version passes, so the first one scores
    assert stores.metrics(spark).count() == metrics and stores.runs(spark).where("model_name = 'purchase_propensity'").count() == 5


def test_explanations_of_a_saved_model(spark, sf001, promoted):
    stores, _, rows = promoted
    artifact = stores.runs(spark).where("run_id = 'first'").first()["artifact_path"]
    found = {r.entity_id: r for r in pp.explain_trained_model(spark, sf001, artifact=artifact).collect()}
    assert set(found) == {r.entity_id for r in rows}
    january = spark.read.parquet(f"{sf001}/feature_rows.parquet").where("ts >= '2025-01-01' and ts < '2025-02-01'")
    base = ex.baseline_row(january, pp.STANDARD_SCORER)
    inputs = pp.ps_scoring.batch_input(spark, sf001, "2025-03-01").withColumn("os", F.lower(F.trim("os")))
    same = 0
    for row in inputs.collect():
        got = found[row.entity_id]
        values = {e.feature: e.value for e in got.explanation}
        assert list(values) == ["os", "is_mobile", "country", "pageviews"]
        assert abs(sum(values.values()) - (got.score - got.base_score)) < 1e-9
        if row.os == base["os"]:
            same += 1
            assert abs(values["os"]) < 1e-9
    assert same and len({r.base_score for r in found.values()}) == 1


def test_baseline_of_many_distinct_values(spark):
    rows = spark.range(30_001).selectExpr("id * id * 1000003 AS pageviews", "id % 3 = 0 AS is_mobile", "cast(id % 9000 as string) AS os",
                                          "if(id % 2 = 0, ' FR ', 'b') AS country")
    base = ex.baseline_row(rows.unionByName(rows.limit(5).withColumn("pageviews", F.lit(-1).cast("long"))), pp.STANDARD_SCORER)
    assert base["pageviews"] == 15_000 ** 2 * 1000003 and base["is_mobile"] is False and base["country"] == "fr"
