"""Learning an aircraft's emitter category (A1-C2) from its flight profile.

Features are per-address aggregates (all partial aggregates, so a busy address is
combined map-side); a random forest from Spark ML is trained on aircraft that
report a category and predicts it for those that never do.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions import decimal_text_to_double, nan_to_null

FEATURES = ["max_alt", "median_alt", "max_gs", "median_gs", "ground_share", "reports"]


def profile_features(obs: DataFrame) -> DataFrame:
    """Per address: altitude and speed maxima and medians, share of 'ground' reports,
    report count, and the most frequent reported category (ties: smallest)."""
    rows = obs.filter(F.col("hex").isNotNull()).select(
        "hex",
        decimal_text_to_double(F.col("alt_baro")).alias("alt"),
        nan_to_null(F.col("gs")).alias("gs"),
        (F.col("alt_baro") == "ground").alias("ground"),
        "category",
    )
    features = rows.groupBy("hex").agg(
        F.max("alt").alias("max_alt"),
        F.percentile_approx("alt", 0.5).alias("median_alt"),
        F.max("gs").alias("max_gs"),
        F.percentile_approx("gs", 0.5).alias("median_gs"),
        (F.count(F.when(F.col("ground"), 1)) / F.count(F.lit(1))).alias("ground_share"),
        F.count(F.lit(1)).cast("double").alias("reports"),
    )
    counts = rows.filter(F.col("category").isNotNull()).groupBy("hex", "category").agg(
        F.count(F.lit(1)).alias("n")
    )
    label = counts.groupBy("hex").agg(F.min(F.struct((-F.col("n")).alias("neg"), "category")).alias("b")).select(
        "hex", F.col("b.category").alias("label")
    )
    filled = features.fillna(0.0, subset=FEATURES)
    return filled.join(label, "hex", "left")


@dataclass
class CategoryModel:
    model: PipelineModel
    holdout_accuracy: float
    majority_rate: float
    holdout_size: int


def fit_category_model(features: DataFrame, holdout_fraction: float = 0.2, seed: int = 7) -> CategoryModel:
    """Train on labelled aircraft, holding out a random share of them by address.

    ``features`` should be pinned (checkpointed) so that the split is reproducible.
    """
    labelled = features.filter(F.col("label").isNotNull())
    # One row per address, so splitting rows holds out whole aircraft.
    train, test = labelled.randomSplit([1.0 - holdout_fraction, holdout_fraction], seed=seed)
    indexer = StringIndexer(inputCol="label", outputCol="label_idx", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(
        labelCol="label_idx", featuresCol="features", numTrees=60, maxDepth=8, seed=seed
    )
    pipeline = Pipeline(stages=[indexer, assembler, forest])
    fitted = pipeline.fit(train)
    labels = fitted.stages[0].labels
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=labels)
    scored = to_label.transform(fitted.transform(test))
    stats = scored.agg(
        F.count(F.lit(1)).alias("n"), F.sum((F.col("predicted_label") == F.col("label")).cast("long")).alias("hit")
    ).first()
    n = stats["n"] or 0
    majority = test.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    return CategoryModel(
        model=PipelineModel(stages=[*fitted.stages, to_label]),
        holdout_accuracy=(stats["hit"] or 0) / n if n else float("nan"),
        majority_rate=majority / n if n else float("nan"),
        holdout_size=n,
    )


def categorize(features: DataFrame, fitted: CategoryModel) -> DataFrame:
    """One row per address: the reported category, else the model's prediction."""
    scored = fitted.model.transform(features.withColumn("label", F.coalesce("label", F.lit("?"))).withColumn(
        "_known", F.col("label") != "?"
    ))
    return scored.select(
        "hex",
        F.when(F.col("_known"), F.col("label")).otherwise(F.col("predicted_label")).alias("category"),
        (~F.col("_known")).alias("predicted"),
    )
