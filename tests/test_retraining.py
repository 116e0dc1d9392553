"""Versions trained from added sums against a ridge solution over all rows at once."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from farebox.ml.features import feature_rows
from farebox.ml.retraining import export_version, load_live, promote
from farebox.plans.tip_model import retrain_and_promote_tip_model
from farebox.schemas import CATEGORY_FEATURES, LABEL, NUMERIC_FEATURES
from farebox.session import new_run_dir


def ridge(train, test):
    """Predictions for ``test`` of a ridge fit on the standardised columns of ``train``, by least squares on extra rows."""
    def columns(rows):
        numbers = [rows[c].astype(float).fillna(train[c].astype(float).mean()) for c in NUMERIC_FEATURES]
        levels = [(rows[c].fillna("none") == v).astype(float) for c in CATEGORY_FEATURES for v in sorted(train[c].fillna("none").unique())]
        return np.column_stack(numbers + levels)

    x, y = columns(train), train[LABEL].to_numpy()
    scale = x.std(axis=0)
    x, scale, used = x[:, scale > 1e-12], scale[scale > 1e-12], scale > 1e-12
    mean = x.mean(axis=0)
    extended = np.vstack([(x - mean) / scale, np.eye(len(scale))])
    weights = np.linalg.lstsq(extended, np.append(y - y.mean(), np.zeros(len(scale))), rcond=None)[0]
    return (columns(test)[:, used] - mean) / scale @ weights + y.mean()


def test_versions_equal_a_fit_on_all_their_rows(spark, small):
    folder = new_run_dir(spark, "versions")
    versions = sorted(retrain_and_promote_tip_model(spark, small, folder).collect())
    trips = spark.read.parquet(f"{small}/yellow_trips.parquet")
    files = sorted(r[0] for r in trips.select("source_file").distinct().collect())
    months = [feature_rows(trips.where((F.col("source_file") == f) & F.col(LABEL).isNotNull())).toPandas() for f in files]
    assert [(v.version, v.trained_through) for v in versions] == list(enumerate(files[:-1], 1))
    test = months[-1]
    y = test[LABEL].to_numpy()
    for v in versions:
        train = pd.concat(months[: v.version])
        error = ((ridge(train, test) - y) ** 2).mean()
        assert v.training_rows == len(train) and v.mse == pytest.approx(error, rel=1e-6) and v.r2 == pytest.approx(1 - error / y.var(), rel=1e-6)
    best = min(versions, key=lambda v: v.mse)
    assert [v.version for v in versions if v.is_live] == [best.version]
    version, card = load_live(spark, folder)
    assert version == best.version
    assert card.score(feature_rows(trips), "p").where("p IS NULL").count() == 0
    other = 3 - version
    export_version(spark, card, folder, other)
    promote(spark, folder, other)
    assert load_live(spark, folder)[0] == other
