"""The emitter-category model beats the majority label and reaches 0.8 held out."""

from __future__ import annotations

import os

from aerolake.operators.category_model import categorize, fit_category_model, profile_features
from aerolake.runtime import ensure_checkpoint_dir
from aerolake.sources.tables import observations


def test_holdout_accuracy(spark, data_root):
    ensure_checkpoint_dir(spark)
    features = profile_features(observations(spark, os.path.join(data_root, "sf0.1"))).checkpoint()
    fitted = fit_category_model(features)
    assert fitted.holdout_size > 100
    assert fitted.holdout_accuracy >= 0.8
    assert fitted.holdout_accuracy > fitted.majority_rate
    result = categorize(features, fitted)
    assert result.count() == features.count()
    labelled = features.filter("label is not null").count()
    assert result.filter("not predicted").count() == labelled
    assert result.filter("category is null").count() == 0
