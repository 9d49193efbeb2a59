"""Learn whether a record's decision is good from reviewed verdicts.

A Spark ML pipeline: the record's decision code (exact and case-folded), city
and postcode area become hashed features (no vocabulary is ever gathered on
the driver), and a
logistic regression gives the probability that the decision is good. Training
and scoring are distributed; the fitted pipeline is saved so later runs can
score new records without retraining.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.schema import RECORD_COLS
from ledgerline.storage import path_exists

_CATEGORICAL = ("_decision", "_decision_folded", "_city", "_area")
#: Hashed features; texts that share one are rare enough for a fair model.
_FEATURES = 1 << 16


def _features(records: DataFrame) -> DataFrame:
    """Model inputs derived from the five record fields only."""
    return records.select(
        "*",
        F.coalesce(F.col("decision"), F.lit("<null>")).alias("_decision"),
        F.coalesce(F.lower(F.trim("decision")), F.lit("<null>")).alias("_decision_folded"),
        F.coalesce(F.col("city"), F.lit("<null>")).alias("_city"),
        F.coalesce(F.regexp_extract(F.upper("postcode"), "^([A-Z]+)", 1), F.lit("")).alias("_area"),
    )


def labelled(records: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Distinct records with the label of their verdict (matched on id as
    text); records without a non-NULL verdict are left out."""
    labels = verdicts.filter(F.col("isGoodDecision").isNotNull()).select(
        "id", F.col("isGoodDecision").cast("double").alias("label")
    )
    return records.join(labels, on="id")


def fit_decision_model(training: DataFrame) -> PipelineModel:
    """Fit the pipeline on records with a ``label`` column (1.0 = good)."""
    if training.isEmpty():
        raise ValueError("no record has a reviewed verdict to learn from")
    hasher = FeatureHasher(inputCols=list(_CATEGORICAL), outputCol="features", numFeatures=_FEATURES)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50)
    pipeline = Pipeline(stages=[hasher, lr])
    return pipeline.fit(_features(training))


def score(model: PipelineModel, records: DataFrame, *more: str) -> DataFrame:
    """Five fields, the columns ``more``, p_good in [0, 1] and predicted = p_good >= 0.5."""
    scored = model.transform(_features(records))
    p = vector_to_array("probability")[1]
    return scored.select(*RECORD_COLS, *more, p.alias("p_good"), (p >= 0.5).alias("predicted"))


def train_and_score(
    records: DataFrame, verdicts: DataFrame, held_out: Column, model_path: str | None = None
) -> DataFrame:
    """Train on labelled records outside ``held_out``, save the model to
    ``model_path`` when given, and score every record."""
    training = labelled(records, verdicts).filter(~held_out)
    model = fit_decision_model(training)
    if model_path:
        model.write().overwrite().save(model_path)
    return score(model, records)


def stored_model(training: DataFrame, path: str) -> PipelineModel:
    """The model at ``path``; fitted on ``training`` and stored there if there is none yet."""
    if not path_exists(training.sparkSession, f"{path}/metadata/_SUCCESS"):
        fit_decision_model(training).write().overwrite().save(path)
    return PipelineModel.load(path)
