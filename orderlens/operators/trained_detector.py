"""Spike models that learn from labelled minutes, to compare with the statistical detectors.

A window is described by how far its failures and its revenue lie above
those of its trailing baseline.  Nothing after the window's end plays a part,
so a score can be given as soon as the window closes.  One logistic
regression per detector turns these measures into a score from 0 to 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.metrics import ratio
from orderlens.operators.detection import DETECTORS

FEATURES = ("failed_excess", "failed_share", "revenue_excess", "revenue_growth")
LABEL_KEY = ("window_start", "detector")


def window_features(with_baseline: DataFrame) -> DataFrame:
    """The model's measures of each window that ``trailing_baseline`` has described.

    ``failed_excess`` and ``revenue_excess`` are in standard deviations of what
    the baseline leads one to expect, so they mean the same in a small and in a
    large shop.  Without a baseline, nothing is in excess.
    """
    n, mean = F.col("n"), F.col("revenue_mean")
    expected = (F.col("baseline_failed") + 1) / (F.col("baseline_orders") + 2)
    spread = F.sqrt(n * expected * (1 - expected) + 1)
    measures = {
        "failed_excess": (F.col("f") - n * expected) / spread,
        "failed_share": (F.col("f") + expected) / (n + 1) - expected,
        "revenue_excess": (F.col("v") - mean) / (F.col("revenue_sd") + mean / 10 + 1),
        "revenue_growth": F.log1p("v") - F.log1p(mean),
    }
    known = F.col("baseline_windows") > 0
    return with_baseline.select("window_start", *[
        F.when(known, measures[name]).otherwise(0.0).alias(name) for name in FEATURES])


def describe_labels(labels: DataFrame, features: DataFrame) -> DataFrame:
    """Labels, one per window and detector, with their window's measures; all 0 if it has no orders."""
    return labels.dropDuplicates(LABEL_KEY).join(features, "window_start", "left").fillna(0.0, list(FEATURES))


def train(described: DataFrame, folder: str, detectors: Sequence[str] = DETECTORS) -> dict[str, str]:
    """Fit and store one model per detector; return where each is.

    A detector needs labels of both kinds.  One without them gets no model.
    """
    kinds = described.filter(F.col("is_anomaly").isNotNull()).groupBy("detector").agg(
        F.count_distinct("is_anomaly").alias("kinds")).filter("kinds = 2")
    able = {row.detector for row in kinds.filter(F.col("detector").isin(*detectors)).collect()}
    stored = {}
    for detector in sorted(able):
        examples = described.filter((F.col("detector") == detector) & F.col("is_anomaly").isNotNull())
        model = Pipeline(stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            LogisticRegression(labelCol="label", regParam=0.01),
        ]).fit(examples.withColumn("label", F.col("is_anomaly").cast("double")))
        stored[detector] = f"{folder}/{detector}"
        model.write().save(stored[detector])
    return stored


def score(described: DataFrame, models: dict[str, str], limit: float = 0.5) -> DataFrame:
    """Add ``score`` and ``predicted`` from the stored models; without a model the score is 0.

    Scores are rounded to six decimals, so that the order in which a sum was
    taken during training cannot change a prediction.
    """
    result = described.filter(~F.col("detector").isin(*models)).withColumn("score", F.lit(0.0))
    for detector, path in models.items():
        scored = PipelineModel.load(path).transform(described.filter(F.col("detector") == detector))
        result = result.unionByName(scored.select(
            *described.columns, F.round(vector_to_array("probability")[1], 6).alias("score")))
    return result.withColumn("predicted", F.col("score") >= limit)


def side_by_side(compared: DataFrame) -> DataFrame:
    """Precision and recall of model and statistical detector over the same labels."""
    flagged = F.array(
        F.struct(F.lit("trained").alias("method"), F.col("predicted").alias("flagged")),
        F.struct(F.lit("statistical").alias("method"), (F.col("statistical_status") == "flagged").alias("flagged")))
    counts = compared.select("detector", "is_anomaly", F.inline(flagged)).groupBy("detector", "method").agg(
        F.count_if(F.col("flagged") & F.col("is_anomaly")).alias("found"),
        F.count_if("flagged").alias("flagged"), F.count_if("is_anomaly").alias("anomalies"),
        F.count(F.lit(1)).alias("labels"))
    return counts.select("detector", "method", "labels", "anomalies", "flagged", "found",
                         ratio("found", "flagged").alias("precision"), ratio("found", "anomalies").alias("recall"))
