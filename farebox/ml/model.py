"""The linear tip model: fit with MLlib, score with column expressions.

Fitting is an MLlib ``Pipeline`` (imputation, indexing, one-hot encoding,
assembly, ``LinearRegression``): the normal equations are summed on the
executors and only a small system is solved on the driver.

Scoring uses a *scoring card* read off the fitted pipeline: the intercept,
one weight and training mean per number, and one weight per level plus the
block's training-average term per category.  A prediction looks the levels up in
small broadcast tables (no Python, no shuffle), and a level never seen in
training contributes its feature's training-average term, so such rows
still get finite, well-defined predictions.  The same card gives each
feature's attribution (its term minus that term's training mean) and the
baseline (the mean training prediction).
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.ml.features import encoding_stages, level
from farebox.schemas import CATEGORY_FEATURES, LABEL, NUMERIC_FEATURES
from farebox.session import stored

PREDICTION = f"predicted_{LABEL}"


@dataclass
class ScoringCard:
    """Everything needed to score, explain and compare a fitted linear model."""

    intercept: float
    numeric: list[tuple[str, float, float]]  # (feature, weight, training mean)
    categories: list[tuple[str, dict[str, float], float]]  # (feature, weight per level, training-average term)
    extra: dict = field(default_factory=dict)

    def with_terms(self, rows: DataFrame, column: str) -> DataFrame:
        """``rows`` with a struct of each feature's additive term in the prediction.

        Level weights are small tables, one for each category, with as many rows as the card has levels.  They are sent to every task, so
        each row looks a level up once, by hash, and nothing is shuffled.
        """
        spark = rows.sparkSession
        terms = [(F.lit(weight) * F.coalesce(F.col(name).cast("double"), F.lit(mean))).alias(name) for name, weight, mean in self.numeric]
        scored = rows
        for i, (name, weights, average) in enumerate(self.categories):
            key, weight = f"{column}_level_{i}", f"{column}_weight_{i}"
            table = spark.createDataFrame(sorted(weights.items()), f"{key} string, {weight} double")
            scored = scored.join(F.broadcast(table), level(name) == F.col(key), "left").drop(key)
            terms.append(F.coalesce(weight, F.lit(average)).alias(name))
        return scored.select(*(F.col(f"`{c}`") for c in rows.columns), F.struct(*terms).alias(column))

    def mean_terms(self) -> dict[str, float]:
        """Each term's mean over the training rows."""
        out = {name: weight * mean for name, weight, mean in self.numeric}
        out.update({name: average for name, _, average in self.categories})
        return out

    def baseline(self) -> float:
        """The mean training prediction."""
        return self.intercept + sum(self.mean_terms().values())

    def total(self, terms: str) -> Column:
        """The prediction, from a column of terms."""
        return sum((F.col(terms)[name] for name in self.mean_terms()), F.lit(self.intercept))

    def score(self, rows: DataFrame, prediction: str) -> DataFrame:
        """``rows`` with their prediction."""
        return self.with_terms(rows, "_terms").withColumn(prediction, self.total("_terms")).drop("_terms")

    def to_json(self) -> str:
        return json.dumps({"intercept": self.intercept, "numeric": self.numeric,
                           "categories": self.categories, "extra": self.extra})

    @classmethod
    def from_json(cls, text: str) -> ScoringCard:
        d = json.loads(text)
        return cls(d["intercept"], [tuple(x) for x in d["numeric"]],
                   [(n, dict(w), a) for n, w, a in d["categories"]], d.get("extra", {}))


@dataclass
class TipModel:
    pipeline: PipelineModel
    card: ScoringCard

    def predict(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``predicted_tip_amount``; always finite."""
        return self.card.score(rows, PREDICTION)


def level_shares(train: DataFrame) -> dict[str, dict[str, float]]:
    """Share of training rows at each level of each category, from one aggregation."""
    cells = train.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), level(c).alias("level")) for c in CATEGORY_FEATURES
    ])).alias("c"))
    counts = cells.groupBy("c.feature", "c.level").count().collect()
    totals: dict[str, int] = {}
    for r in counts:
        totals[r["feature"]] = totals.get(r["feature"], 0) + r["count"]
    shares: dict[str, dict[str, float]] = {c: {} for c in CATEGORY_FEATURES}
    for r in counts:
        shares[r["feature"]][r["level"]] = r["count"] / totals[r["feature"]]
    return shares


def card_from_pipeline(model: PipelineModel, shares: dict[str, dict[str, float]], drop_last: bool) -> ScoringCard:
    """Read intercept, weights and means off a fitted encoding + regression pipeline."""
    return card_from_stages(model.stages[1], model.stages[2], model.stages[-1], shares, drop_last)


def card_from_stages(imputer, indexer, regression, shares: dict[str, dict[str, float]], drop_last: bool) -> ScoringCard:
    """Scoring card from the fitted imputer, indexer and regression of an encoding."""
    means_row = imputer.surrogateDF.first()
    coefficients = regression.coefficients.toArray().tolist()
    numeric = [(c, coefficients[i], float(means_row[f"{c}_num"])) for i, c in enumerate(NUMERIC_FEATURES)]
    pos = len(NUMERIC_FEATURES)
    categories = []
    for c, labels in zip(CATEGORY_FEATURES, indexer.labelsArray):
        width = len(labels) - 1 if drop_last else len(labels)
        weights = {lv: (coefficients[pos + k] if k < width else 0.0) for k, lv in enumerate(labels)}
        pos += width
        average = sum(shares[c].get(lv, 0.0) * w for lv, w in weights.items())
        categories.append((c, weights, average))
    return ScoringCard(float(regression.intercept), numeric, categories)


def fit_pipeline(train: DataFrame, regression: LinearRegression, drop_last: bool) -> TipModel:
    """Fit encoding and regression; the training rows are cached for the fit's several passes."""
    cached = train.persist()
    try:
        model = Pipeline(stages=[*encoding_stages(drop_last), regression]).fit(cached)
        return TipModel(model, card_from_pipeline(model, level_shares(cached), drop_last))
    finally:
        cached.unpersist()


def train_linear(train: DataFrame) -> TipModel:
    """Unpenalised least squares with an intercept, solved from the normal equations.

    Collinear columns make these singular.  The solver then iterates over them, which
    are small and on the driver, so it can go on until the fit is exact.
    """
    regression = LinearRegression(featuresCol="features", labelCol=LABEL, predictionCol="_fitted",
                                  solver="normal", maxIter=20_000, tol=1e-14, regParam=0.0, fitIntercept=True, standardization=False)
    return fit_pipeline(train, regression, drop_last=True)


def save_model(model: TipModel, path: str) -> None:
    """Write the pipeline and its scoring card under ``path``, replacing what was there."""
    model.pipeline.write().overwrite().save(f"{path}/pipeline")
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(model.card.to_json(),)], "card string").coalesce(1).write.mode("overwrite").parquet(f"{path}/card")


def load_model(spark: SparkSession, path: str) -> TipModel:
    """Load a model written by :func:`save_model`."""
    card = ScoringCard.from_json(spark.read.parquet(f"{path}/card").first()["card"])
    return TipModel(PipelineModel.load(f"{path}/pipeline"), card)


def regression_metrics(scored: DataFrame, label: str = LABEL, prediction: str = PREDICTION) -> DataFrame:
    """mae, mse, rmse, r2 and var of predictions against labels, over rows with a label.

    Two aggregation passes: the label mean first, then every sum around it,
    which keeps r2 and var free of the cancellation of one-pass formulas.
    r2 is null when every label is the same.
    """
    rows = scored.where(F.col(label).isNotNull())
    mean_y = rows.agg(F.avg(label)).first()[0]
    y, p = F.col(label), F.col(prediction)
    m = F.lit(mean_y if mean_y is not None else 0.0)
    return rows.agg(
        F.avg(F.abs(y - p)).alias("mae"),
        F.avg((y - p) * (y - p)).alias("mse"),
        F.sum((y - p) * (y - p)).alias("_sse"),
        F.sum((y - m) * (y - m)).alias("_sst"),
        F.avg((p - m) * (p - m)).alias("var"),
    ).select("mae", "mse", F.sqrt("mse").alias("rmse"), (F.lit(1.0) - F.try_divide(F.col("_sse"), F.col("_sst"))).alias("r2"), "var")


def grouped_regression_metrics(scored: DataFrame, group: str, label: str = LABEL, prediction: str = PREDICTION) -> DataFrame:
    """:func:`regression_metrics` per value of ``group`` (a null group is its own).

    The per-group label means are one small row per group, stored with their
    real size for the second pass, so a group holding most rows is still summed task
    by task.
    """
    rows = scored.where(F.col(label).isNotNull())
    means = stored(rows.groupBy(group).agg(F.avg(label).alias("_mean_y")))
    y, p, m = F.col(label), F.col(prediction), F.col("_mean_y")
    return rows.join(means, rows[group].eqNullSafe(means[group])).drop(means[group]).groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(y - p)).alias("mae"),
        F.avg((y - p) * (y - p)).alias("mse"),
        F.sum((y - p) * (y - p)).alias("_sse"),
        F.sum((y - m) * (y - m)).alias("_sst"),
        F.avg((p - m) * (p - m)).alias("var"),
    ).select(group, "rows", "mae", "mse", F.sqrt("mse").alias("rmse"),
             (F.lit(1.0) - F.try_divide(F.col("_sse"), F.col("_sst"))).alias("r2"), "var")


def explain(model: TipModel, rows: DataFrame, top_k: int = 3, key: str = "trip_id") -> DataFrame:
    """The ``top_k`` features that moved each prediction most from the baseline.

    An attribution is a term less its training mean; ranking sorts a seven-element array
    inside each row, so explaining needs no shuffle.
    """
    card = model.card
    entries = [
        F.struct((-F.abs(F.col("_terms")[name] - mean)).alias("_order"), F.lit(name).alias("feature"), (F.col("_terms")[name] - mean).alias("attribution"))
        for name, mean in card.mean_terms().items()
    ]
    ranked = F.slice(F.array_sort(F.array(*entries)), 1, top_k)
    return card.with_terms(rows, "_terms").select(F.col(key), card.total("_terms").alias(PREDICTION), F.posexplode(ranked).alias("_pos", "_e")).select(
        F.col(key), (F.col("_pos") + 1).cast("long").alias("rank"), F.col("_e.feature").alias("feature"),
        F.col("_e.attribution").alias("attribution"), F.col(PREDICTION), F.lit(card.baseline()).alias("baseline"))
