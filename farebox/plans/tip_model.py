"""Tip model jobs: feature table, split, training, description, evaluation, prediction,
explanation, tuning, export and reload, and the lake-to-model run.

Models are stored by name in a folder below the shared root; storing again
under the same name replaces the old model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from farebox.ml.describe import feature_info
from farebox.ml.features import encode_features, feature_rows, is_eval, split_rows
from farebox.ml.model import (
    PREDICTION,
    TipModel,
    explain,
    grouped_regression_metrics,
    load_model,
    regression_metrics,
    save_model,
    train_linear,
)
from farebox.ml.retraining import retrain_monthly
from farebox.ml.tuning import tune_linear
from farebox.operators.layout import ctas, ctas_partitioned
from farebox.plans.ingest import NAMESPACE, ensure_namespace
from farebox.schemas import LABEL, TRIP_KEY
from farebox.session import new_run_dir, read_table
from farebox.sources.tables import external_table

MODEL_NAME = "tip_model"


def yellow_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_rows(read_table(spark, tables_dir, "yellow_trips"))


def model_store(spark: SparkSession) -> str:
    return f"{new_run_dir(spark, 'models')}"


def fit_and_store(spark: SparkSession, features: DataFrame, name: str = MODEL_NAME) -> TipModel:
    """Fit the tip model on the training rows and store it under ``name``."""
    train, _ = split_rows(features)
    model = train_linear(train)
    save_model(model, f"{model_store(spark)}/{name}")
    return model


def build_tip_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed feature table, created with the declared column list."""
    ensure_namespace(spark)
    return ctas(yellow_features(spark, tables_dir), f"{NAMESPACE}.tip_features")


def split_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feature row's trip and whether it is held out for evaluation."""
    return yellow_features(spark, tables_dir).select(TRIP_KEY, is_eval().alias("is_eval"))


SPLIT_TRAINING_ROWS_SQL = """
SELECT trip_id, (CAST(('0x' || substr(md5(CAST(trip_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100) < 20 AS is_eval
FROM yellow_trips WHERE fare_amount <> 0
"""

BUILD_TIP_FEATURE_TABLE_SQL = """
SELECT trip_id, CAST(round(passenger_count) AS BIGINT) AS passenger_count, trip_distance,
       CAST(PULocationID AS VARCHAR) AS PULocationID, CAST(DOLocationID AS VARCHAR) AS DOLocationID,
       CAST(payment_type AS VARCHAR) AS payment_type, fare_amount, tolls_amount, tip_amount
FROM yellow_trips WHERE fare_amount <> 0
"""


DESCRIBE_MODEL_FEATURES_SQL = """
WITH f AS (""" + BUILD_TIP_FEATURE_TABLE_SQL + """),
t AS (SELECT * FROM f
      WHERE (CAST(('0x' || substr(md5(CAST(trip_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100) >= 20 AND tip_amount IS NOT NULL)
SELECT 'passenger_count' AS feature, CAST(min(passenger_count) AS DOUBLE) AS min, CAST(max(passenger_count) AS DOUBLE) AS max, avg(passenger_count) AS mean,
       stddev_samp(passenger_count) AS stddev, CAST(quantile_disc(passenger_count, 0.5) AS DOUBLE) AS median, CAST(NULL AS BIGINT) AS category_count,
       count(*) FILTER (WHERE passenger_count IS NULL) AS null_count FROM t
UNION ALL
SELECT 'trip_distance' AS feature, CAST(min(trip_distance) AS DOUBLE) AS min, CAST(max(trip_distance) AS DOUBLE) AS max, avg(trip_distance) AS mean,
       stddev_samp(trip_distance) AS stddev, CAST(quantile_disc(trip_distance, 0.5) AS DOUBLE) AS median, CAST(NULL AS BIGINT) AS category_count,
       count(*) FILTER (WHERE trip_distance IS NULL) AS null_count FROM t
UNION ALL
SELECT 'fare_amount' AS feature, CAST(min(fare_amount) AS DOUBLE) AS min, CAST(max(fare_amount) AS DOUBLE) AS max, avg(fare_amount) AS mean,
       stddev_samp(fare_amount) AS stddev, CAST(quantile_disc(fare_amount, 0.5) AS DOUBLE) AS median, CAST(NULL AS BIGINT) AS category_count,
       count(*) FILTER (WHERE fare_amount IS NULL) AS null_count FROM t
UNION ALL
SELECT 'tolls_amount' AS feature, CAST(min(tolls_amount) AS DOUBLE) AS min, CAST(max(tolls_amount) AS DOUBLE) AS max, avg(tolls_amount) AS mean,
       stddev_samp(tolls_amount) AS stddev, CAST(quantile_disc(tolls_amount, 0.5) AS DOUBLE) AS median, CAST(NULL AS BIGINT) AS category_count,
       count(*) FILTER (WHERE tolls_amount IS NULL) AS null_count FROM t
UNION ALL
SELECT 'PULocationID', NULL, NULL, NULL, NULL, NULL, count(DISTINCT PULocationID), count(*) FILTER (WHERE PULocationID IS NULL) FROM t
UNION ALL
SELECT 'DOLocationID', NULL, NULL, NULL, NULL, NULL, count(DISTINCT DOLocationID), count(*) FILTER (WHERE DOLocationID IS NULL) FROM t
UNION ALL
SELECT 'payment_type', NULL, NULL, NULL, NULL, NULL, count(DISTINCT payment_type), count(*) FILTER (WHERE payment_type IS NULL) FROM t
"""


def encode_tip_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows as model inputs: imputed numbers and one-hot codes in one vector."""
    train, _ = split_rows(yellow_features(spark, tables_dir))
    encoded = encode_features(train)
    return encoded.select(TRIP_KEY, vector_to_array("features").alias("features"), "tip_amount")


def train_tip_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and store the tip model; each training trip with its fitted tip."""
    features = yellow_features(spark, tables_dir)
    model = fit_and_store(spark, features)
    train, _ = split_rows(features)
    return model.predict(train).select(TRIP_KEY, PREDICTION).dropDuplicates([TRIP_KEY])


def describe_model_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Range, mean, spread, exact lower median, level count and nulls of each input over training rows."""
    train, _ = split_rows(yellow_features(spark, tables_dir))
    return feature_info(train, exact_median=True)


def approx_feature_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As the feature description, with an approximate median that scales to any row count."""
    train, _ = split_rows(yellow_features(spark, tables_dir))
    return feature_info(train, exact_median=False)


def evaluate_tip_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """mae, mse, rmse, r2 and var of the tip model on held-out rows with a tip."""
    features = yellow_features(spark, tables_dir)
    model = fit_and_store(spark, features)
    _, held = split_rows(features)
    return regression_metrics(model.predict(held))


def tip_model_metrics_by_payment_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out quality of the tip model per payment type: cash tips are always 0, card tips are not."""
    features = yellow_features(spark, tables_dir)
    model = fit_and_store(spark, features)
    _, held = split_rows(features)
    return grouped_regression_metrics(model.predict(held), "payment_type")


def evaluate_tip_model_on_green(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yellow-trained tip model measured on every green trip with a fare and a tip."""
    model = fit_and_store(spark, yellow_features(spark, tables_dir))
    green = feature_rows(read_table(spark, tables_dir, "green_trips"))
    return regression_metrics(model.predict(green))


def predict_tips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every held-out feature row with its predicted tip."""
    features = yellow_features(spark, tables_dir)
    model = fit_and_store(spark, features)
    _, held = split_rows(features)
    return model.predict(held)


def explain_tip_predictions(spark: SparkSession, tables_dir: str, top_k: int = 3) -> DataFrame:
    """For each held-out trip, the ``top_k`` features that moved its prediction most."""
    features = yellow_features(spark, tables_dir)
    model = fit_and_store(spark, features)
    _, held = split_rows(features)
    return explain(model, held.dropDuplicates([TRIP_KEY]), top_k)


def tune_tip_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five seeded trials of L1 and L2 penalties; the best on held-out rows is stored."""
    train, held = split_rows(yellow_features(spark, tables_dir))
    best, trials = tune_linear(train, held)
    save_model(best, f"{model_store(spark)}/{MODEL_NAME}_tuned")
    return spark.createDataFrame(trials, "trial_id long, l1_reg double, l2_reg double, mse double, is_best boolean")


def export_and_reload_model(spark: SparkSession, tables_dir: str, folder: str | None = None, version: int = 1) -> DataFrame:
    """Export the tip model to ``folder/version``, load it back and score the held-out trips with it."""
    features = yellow_features(spark, tables_dir)
    train, held = split_rows(features)
    model = train_linear(train)
    target = f"{folder or model_store(spark)}/{version}"
    save_model(model, target)
    reloaded = load_model(spark, target)
    return reloaded.predict(held).select(TRIP_KEY, PREDICTION).dropDuplicates([TRIP_KEY])


def lake_to_tip_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parquet trip files to an evaluated tip model in one run.

    Registers the files as a table, writes the month-partitioned layout,
    builds the feature table from it, trains and stores the model, and
    writes and returns the held-out metrics.
    """
    ensure_namespace(spark)
    root = new_run_dir(spark, "lake_to_model")
    external = external_table(spark, f"{NAMESPACE}.trips_files", f"{tables_dir.rstrip('/')}/yellow_trips.parquet")
    ctas_partitioned(external, f"{root}/trips_by_month", "tpep_pickup_datetime", "month", "pickup_month")
    layout = spark.read.parquet(f"{root}/trips_by_month")
    features = ctas(feature_rows(layout), f"{NAMESPACE}.lake_tip_features")
    train, held = split_rows(features)
    model = train_linear(train)
    save_model(model, f"{root}/models/{MODEL_NAME}")
    metrics = regression_metrics(model.predict(held))
    return ctas(metrics, f"{NAMESPACE}.lake_tip_metrics")


def retrain_and_promote_tip_model(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """A version of the tip model for each month but the last, exported below ``folder``; the best on the last month goes live."""
    trips = read_table(spark, tables_dir, "yellow_trips")
    files = sorted(r[0] for r in trips.select("source_file").distinct().collect())  # one a month
    rows = lambda file: feature_rows(trips.where(F.col("source_file") == file)).where(F.col(LABEL).isNotNull())
    return retrain_monthly(spark, [(f, rows(f)) for f in files[:-1]], rows(files[-1]) if files else trips, folder or model_store(spark))
