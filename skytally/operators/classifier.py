"""Learning the on-ground flag from motion and altitude.

A decision tree (Spark MLlib, trained in parallel over the whole archive)
predicts whether an aircraft is on the ground from its speed, vertical rate
and two altitudes.  Any of them may be missing: a missing value is replaced by
a sentinel and flagged by an indicator feature, since a missing altitude is
itself a strong sign of being on the ground.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["velocity", "vertical_rate", "baro_altitude", "geo_altitude"]
MISSING = -1.0e6


def features(df: DataFrame) -> DataFrame:
    """Add the filled feature columns and their missing-value indicators."""
    cols = []
    for name in FEATURES:
        cols.append(F.coalesce(F.col(name).cast("double"), F.lit(MISSING)).alias(f"f_{name}"))
        cols.append(F.col(name).isNull().cast("double").alias(f"m_{name}"))
    return df.select("*", *cols)


def _feature_names() -> list[str]:
    return [p + n for n in FEATURES for p in ("f_", "m_")]


def train(state_vectors: DataFrame, max_depth: int = 8) -> PipelineModel:
    """Fit the model on archived rows whose flag is known."""
    labelled = features(
        state_vectors.where(F.col("on_ground").isNotNull()).select(
            *FEATURES, F.col("on_ground").cast("double").alias("label")
        )
    )
    assembler = VectorAssembler(inputCols=_feature_names(), outputCol="features")
    tree = DecisionTreeClassifier(maxDepth=max_depth, maxBins=64, labelCol="label", seed=7)
    return Pipeline(stages=[assembler, tree]).fit(labelled)


def predict(model: PipelineModel, vectors: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, ``probability`` of being on the ground, and ``predicted`` (probability >= 0.5)."""
    scored = model.transform(features(vectors.select(*keys, *FEATURES)))
    p = vector_to_array(F.col("probability"))[1]
    return scored.select(*keys, (p >= 0.5).alias("predicted"), p.alias("probability"))
