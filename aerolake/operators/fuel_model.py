"""Fuel rates learned from flight profiles, for aircraft whose type or rate is unknown."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions import co2_tons
from aerolake.operators.category_model import FEATURES

#: Fewer known aircraft than this teach no profile; their median rate is used instead.
LEAST_KNOWN = 20


@dataclass
class FuelModel:
    """``model`` predicts the logarithm of a rate; None where only the median is known. Errors are the median
    factor, 1 or more, between predicted and true rates of held-out aircraft."""

    model: PipelineModel | None
    median_rate: float
    error: float | None
    median_error: float | None
    held_out: int


def known_rates(registry: DataFrame, rates: DataFrame) -> DataFrame:
    """(icao, galph) of aircraft with a known type whose rate is above 0."""
    typed = registry.filter(F.col("type") != "").select("icao", F.col("type").alias("aircraft_type"))
    return typed.join(rates.filter("galph > 0"), "aircraft_type").select("icao", "galph")


def _median_factor(rows: DataFrame, predicted) -> float | None:
    ratio = predicted / F.col("galph")
    return rows.agg(F.percentile(F.greatest(ratio, 1 / ratio), F.lit(0.5))).first()[0]


def fit_fuel_model(profiles: DataFrame, default_rate: float, holdout_percent: int = 20, seed: int = 7) -> FuelModel:
    """Learn from the ``profiles`` (one row per address) that have a ``galph``, holding some of them out.

    Aircraft are held out by a hash of their address, so reruns agree. ``default_rate`` is used when
    no aircraft has a known rate.
    """
    known = profiles.filter(F.col("galph").isNotNull()).withColumn("label", F.log("galph"))
    held = F.pmod(F.xxhash64(F.lit(seed), "hex"), F.lit(100)) < holdout_percent
    train, test = known.filter(~held), known.filter(held)
    taught, median = train.agg(F.count(F.lit(1)), F.percentile("galph", F.lit(0.5))).first()
    median = median or known.agg(F.percentile("galph", F.lit(0.5))).first()[0] or default_rate
    model, error = None, None
    if taught >= LEAST_KNOWN:
        forest = RandomForestRegressor(labelCol="label", numTrees=100, maxDepth=8, minInstancesPerNode=2, seed=seed)
        model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(train)
        error = _median_factor(model.transform(test), F.exp("prediction"))
    return FuelModel(model, median, error, _median_factor(test, F.lit(median)), test.count())


def complete_emissions(report: DataFrame, profiles: DataFrame, fitted: FuelModel) -> DataFrame:
    """The daily emissions ``report`` with a rate for every aircraft, and CO2 where it was missing.

    ``profiles`` have the known ``galph``; all other aircraft get one predicted rate each.
    """
    unknown = profiles.filter(F.col("galph").isNull())
    if fitted.model is None:
        guessed = unknown.select("hex", F.lit(fitted.median_rate).alias("guess"))
    else:
        guessed = fitted.model.transform(unknown).select("hex", F.exp("prediction").alias("guess"))
    rates = profiles.select("hex", "galph").join(guessed, "hex", "left").withColumnRenamed("hex", "icao")
    estimated = F.col("galph").isNull()
    co2 = F.when(~estimated, F.col("co2")).when(F.col("hours_flown") > 0, co2_tons(F.col("hours_flown"), F.col("guess")))
    return report.join(rates, "icao").select(
        "icao", "day", "hours_flown", F.coalesce("galph", "guess").alias("galph"), co2.alias("co2"), estimated.alias("estimated")
    )
