"""The tip model against NumPy least squares, and its scoring, explanation, export and tuning."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.ml.features import split_rows
from farebox.ml.model import PREDICTION, explain, load_model, regression_metrics, save_model, train_linear
from farebox.ml.tuning import draw_trials, mllib_penalty, tune_linear
from farebox.plans.tip_model import yellow_features
from farebox.schemas import CATEGORY_FEATURES, NUMERIC_FEATURES
from farebox.session import new_run_dir


@pytest.fixture(scope="module")
def fitted(spark, medium):
    features = yellow_features(spark, medium)
    train, held = split_rows(features)
    return train, held, train_linear(train)


def numpy_fit(train_pd):
    means = {c: train_pd[c].astype(float).mean() for c in NUMERIC_FEATURES}
    levels = {c: sorted(train_pd[c].fillna("(null)").unique()) for c in CATEGORY_FEATURES}

    def design(d):
        cols = [np.ones(len(d))] + [d[c].astype(float).fillna(means[c]).to_numpy() for c in NUMERIC_FEATURES]
        for c in CATEGORY_FEATURES:
            v = d[c].fillna("(null)").to_numpy()
            cols += [(v == lv).astype(float) for lv in levels[c]]
        return np.column_stack(cols)

    beta, *_ = np.linalg.lstsq(design(train_pd), train_pd["tip_amount"].to_numpy(), rcond=None)
    return design(train_pd) @ beta


def test_fit_matches_numpy_least_squares(fitted):
    train, _, model = fitted
    pdf = model.predict(train).toPandas()
    expected = numpy_fit(pdf)
    assert np.max(np.abs(pdf[PREDICTION].to_numpy() - expected) / np.maximum(np.abs(expected), 1.0)) < 1e-6


def test_fit_is_exact_where_columns_are_collinear(spark, small):
    train, _ = split_rows(yellow_features(spark, small))
    pdf = train_linear(train).predict(train).toPandas()
    expected = numpy_fit(pdf)
    assert np.max(np.abs(pdf[PREDICTION].to_numpy() - expected) / np.maximum(np.abs(expected), 0.1)) < 1e-4


def test_fare_weight_and_metrics_are_sane(fitted):
    _, held, model = fitted
    weights = {name: w for name, w, _ in model.card.numeric}
    assert 0.05 < weights["fare_amount"] < 0.5
    m = regression_metrics(model.predict(held)).first()
    assert math.isclose(m["rmse"], math.sqrt(m["mse"])) and 0 < m["r2"] < 1


def test_unseen_level_and_missing_number_score_finite(spark, fitted):
    _, _, model = fitted
    rows = spark.createDataFrame([(None, 1.0, "999", None, "42", None, 0.0)],
                                 "passenger_count long, trip_distance double, PULocationID string, DOLocationID string, "
                                 "payment_type string, fare_amount double, tolls_amount double")
    value = model.predict(rows).first()[PREDICTION]
    assert value is not None and math.isfinite(value)
    card = model.card
    pu = dict((n, a) for n, _, a in card.categories)["PULocationID"]
    terms = card.with_terms(rows, "terms").first()["terms"]["PULocationID"]
    assert math.isclose(terms, pu)


def test_attributions_add_up_to_prediction(fitted):
    _, held, model = fitted
    out = explain(model, held.dropDuplicates(["trip_id"]), top_k=7)
    sums = out.groupBy("trip_id").agg(F.sum("attribution").alias("s"), F.first(PREDICTION).alias("p"),
                                      F.first("baseline").alias("b"), F.count(F.lit(1)).alias("n"))
    worst = sums.agg(F.max(F.abs(F.col("b") + F.col("s") - F.col("p")))).first()[0]
    assert worst < 1e-9
    assert sums.agg(F.min("n"), F.max("n")).first() == (7, 7)


def test_export_and_reload_scores_the_same(spark, fitted):
    _, held, model = fitted
    path = f"{new_run_dir(spark, 'model_test')}/1"
    save_model(model, path)
    again = load_model(spark, path)
    a = model.predict(held).select("trip_id", F.col(PREDICTION).alias("a"))
    b = again.predict(held).select("trip_id", F.col(PREDICTION).alias("b"))
    diff = a.join(b, "trip_id").agg(F.max(F.abs(F.col("a") - F.col("b")))).first()[0]
    assert diff == 0.0


def test_penalty_mapping_matches_ridge_closed_form(spark):
    rng = np.random.default_rng(7)
    n = 400
    z = rng.normal(size=n)
    y = 3 * z + rng.normal(size=n)
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression
    df = VectorAssembler(inputCols=["z"], outputCol="features").transform(
        spark.createDataFrame([(float(a), float(b)) for a, b in zip(z, y)], "z double, tip_amount double"))
    for l1, l2 in ((0.0, 10.0), (30.0, 0.0)):
        reg, alpha = mllib_penalty(l1, l2, n, float(np.std(y)))
        fit = LinearRegression(labelCol="tip_amount", regParam=reg, elasticNetParam=alpha, standardization=True,
                               tol=1e-12, maxIter=500).fit(df)
        zc = (z - z.mean()) / z.std()
        yc = y - y.mean()
        expected = np.sign(zc @ yc) * max(abs(zc @ yc) - l1, 0) / (n + l2)
        assert abs(fit.coefficients[0] * z.std() - expected) < 1e-8 * max(1, abs(expected))


def test_trials_are_seeded(spark):
    assert draw_trials() == draw_trials()
    assert all(0 <= l1 <= 20 and l2 in (0, 0.1, 1, 10) for _, l1, l2 in draw_trials())


def test_tuning_marks_one_best(spark, small):
    train, held = split_rows(yellow_features(spark, small))
    _, trials = tune_linear(train, held, num_trials=3)
    assert sum(t[4] for t in trials) == 1
    best = min(trials, key=lambda t: (t[3], t[0]))
    assert best[4]


def test_exact_median_is_lower_middle_value(spark):
    from farebox.ml.describe import lower_medians
    rng = np.random.default_rng(3)
    values = [float(v) for v in rng.integers(0, 50, size=1001)] + [7.0] * 400 + [None] * 30
    others = [-v if v is not None else 1e9 for v in values]
    df = spark.createDataFrame([(v, w, None) for v, w in zip(values, others)], "x double, feature double, none double")
    middle = lambda kept: sorted(kept)[(len(kept) - 1) // 2]
    assert lower_medians(df, ["x", "feature", "none"], buckets=8) == {"x": middle([v for v in values if v is not None]), "feature": middle(others)}
    even = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "x double")
    assert lower_medians(even, ["x"]) == {"x": 2.0}
    assert lower_medians(even.limit(0), ["x"]) == {}


def test_grouped_metrics_agree_with_overall(spark, fitted):
    from farebox.ml.model import grouped_regression_metrics
    _, held, model = fitted
    scored = model.predict(held)
    groups = grouped_regression_metrics(scored, "payment_type").collect()
    overall = regression_metrics(scored).first()
    total = sum(r["rows"] for r in groups)
    assert total == scored.where(F.col("tip_amount").isNotNull()).count()
    assert math.isclose(sum(r["mse"] * r["rows"] for r in groups) / total, overall["mse"], rel_tol=1e-9)
    one = grouped_regression_metrics(scored.withColumn("g", F.lit(1)), "g").first()
    assert math.isclose(one["r2"], overall["r2"], rel_tol=1e-9) and math.isclose(one["var"], overall["var"], rel_tol=1e-9)
