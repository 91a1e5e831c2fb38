"""Fitting, saving and applying a binary classifier with Spark MLlib.

The fitted ``PipelineModel`` carries its own input cleaning (a SQL stage that
trims and lower-cases categories and maps null and empty text to 'null'), so
a reloaded model scores raw rows exactly as the model that was saved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.features import FeatureSpec


def _clean_sql(spec: FeatureSpec, types: dict[str, str]) -> str:
    parts = []
    for name in spec.categorical:
        if types.get(name) == "boolean":
            expr = (f"CASE WHEN `{name}` = true THEN 'true' WHEN `{name}` = false THEN 'false' ELSE 'null' END")
        else:
            expr = (f"CASE WHEN `{name}` IS NULL OR trim(CAST(`{name}` AS STRING)) = '' THEN 'null' "
                    f"ELSE lower(trim(CAST(`{name}` AS STRING))) END")
        parts.append(f"{expr} AS `_c_{name}`")
    for name in spec.numeric:
        parts.append(f"ln(1 + CASE WHEN `{name}` IS NULL OR `{name}` < 0 THEN 0 ELSE `{name}` END) AS `_n_{name}`")
        parts.append(f"CASE WHEN `{name}` IS NULL OR `{name}` < 0 THEN 1.0 ELSE 0.0 END AS `_m_{name}`")
    return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"


def classifier_pipeline(spec: FeatureSpec, types: dict[str, str], label: str = "label",
                        max_iter: int = 100, reg_param: float = 0.0) -> Pipeline:
    """Clean -> index -> one-hot -> assemble -> logistic regression."""
    cats = list(spec.categorical)
    indexer = StringIndexer(inputCols=[f"_c_{c}" for c in cats], outputCols=[f"_i_{c}" for c in cats],
                            handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"_i_{c}" for c in cats], outputCols=[f"_v_{c}" for c in cats],
                            handleInvalid="keep")
    inputs = [f"_v_{c}" for c in cats] + [p for n in spec.numeric for p in (f"_n_{n}", f"_m_{n}")]
    assembler = VectorAssembler(inputCols=inputs, outputCol="_features")
    lr = LogisticRegression(featuresCol="_features", labelCol=label, maxIter=max_iter, regParam=reg_param,
                            predictionCol="_prediction", probabilityCol="_probability",
                            rawPredictionCol="_raw")
    return Pipeline(stages=[SQLTransformer(statement=_clean_sql(spec, types)), indexer, encoder, assembler, lr])


def training_rows(rows: DataFrame, spec: FeatureSpec, target: str = "y") -> DataFrame:
    """Labelled rows for fitting: non-null target, exact repeats (identical whole rows) once.

    Rows that merely share feature values are distinct sessions and all count.
    """
    cols = list(spec.names) + [target]
    return (rows.where(F.col(target).isNotNull()).distinct().select(*cols)
            .withColumn("label", F.col(target).cast("double")))


def fit_classifier(rows: DataFrame, spec: FeatureSpec, target: str = "y") -> PipelineModel:
    """Fit the pipeline on the training rows, materialised once in the checkpoint folder.

    Indexing, encoding and every optimiser pass read that copy instead of
    recomputing the de-duplicating shuffle.
    """
    from tidemark.session import shared_dir
    shared_dir(rows.sparkSession)
    data = training_rows(rows, spec, target).checkpoint()
    types = {f.name: f.dataType.simpleString() for f in data.schema.fields}
    return classifier_pipeline(spec, types).fit(data)


def save_model(model: PipelineModel, path: str) -> str:
    model.write().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def apply_model(model: PipelineModel, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    """keep..., score (probability of class 1), y_pred (0.0 or 1.0)."""
    out = model.transform(rows)
    return out.select(*keep, vector_to_array(F.col("_probability"))[1].alias("score"),
                      F.col("_prediction").cast("double").alias("y_pred"))
