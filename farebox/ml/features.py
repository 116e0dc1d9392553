"""The tip model's inputs: the typed feature table, the stable split, and the encoding pipeline."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import Imputer, OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.columns import cast_category, cast_integer
from farebox.operators.layout import bind_by_position
from farebox.operators.relational import filter_nonzero
from farebox.schemas import CATEGORY_FEATURES, FEATURE_TABLE_SCHEMA, LABEL, NUMERIC_FEATURES, TRIP_KEY

# Text standing for a missing category code, so that "missing" is a level of its own.
NULL_LEVEL = "(null)"
# Share of rows held out, in percent of the hash space.
EVAL_PERCENT = 20


def feature_rows(trips: DataFrame) -> DataFrame:
    """Trips with a non-zero fare as typed feature rows, bound to the declared columns by position."""
    selected = filter_nonzero(trips, "fare_amount").select(
        F.col(TRIP_KEY),
        cast_integer("passenger_count"),
        F.col("trip_distance"),
        cast_category("PULocationID"),
        cast_category("DOLocationID"),
        cast_category("payment_type"),
        F.col("fare_amount"),
        F.col("tolls_amount"),
        F.col(LABEL),
    )
    return bind_by_position(selected, FEATURE_TABLE_SCHEMA)


def is_eval(key: str = TRIP_KEY) -> Column:
    """Held out when the first eight hex digits of md5(key as text), mod 100, fall below 20.

    The hash depends only on the key, so copies of a row land on the same
    side and the split does not depend on partitioning or order.
    """
    bucket = F.conv(F.substring(F.md5(F.col(key).cast("string")), 1, 8), 16, 10).cast("long") % 100
    return bucket < EVAL_PERCENT


def split_rows(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training rows (kept, with a tip) and held-out rows (tips null or not)."""
    flagged = features.withColumn("_eval", is_eval())
    train = flagged.where(~F.col("_eval") & F.col(LABEL).isNotNull()).drop("_eval")
    held = flagged.where(F.col("_eval")).drop("_eval")
    return train, held


def level(c: str) -> Column:
    """Category code as a level, a missing code being its own level."""
    return F.coalesce(F.col(c), F.lit(NULL_LEVEL))


def encoding_stages(drop_last: bool = True) -> list:
    """Impute numbers with the training mean, index and one-hot encode the codes, assemble.

    Levels are indexed in alphabetical order so that the encoding does not
    depend on the data's order.  With ``drop_last`` each block leaves out its
    last level, which with an intercept keeps the design of full rank.  The
    stages are fit on training rows only; rows with levels unseen there are
    scored through :class:`farebox.ml.model.ScoringCard`, not these stages.
    """
    casts = ", ".join(
        [f"CAST({c} AS DOUBLE) AS {c}_num" for c in NUMERIC_FEATURES]
        + [f"coalesce({c}, '{NULL_LEVEL}') AS {c}_level" for c in CATEGORY_FEATURES]
    )
    return [
        SQLTransformer(statement=f"SELECT *, {casts} FROM __THIS__"),
        Imputer(strategy="mean", inputCols=[f"{c}_num" for c in NUMERIC_FEATURES],
                outputCols=[f"{c}_imputed" for c in NUMERIC_FEATURES]),
        StringIndexer(inputCols=[f"{c}_level" for c in CATEGORY_FEATURES], outputCols=[f"{c}_index" for c in CATEGORY_FEATURES],
                      stringOrderType="alphabetAsc", handleInvalid="error"),
        OneHotEncoder(inputCols=[f"{c}_index" for c in CATEGORY_FEATURES], outputCols=[f"{c}_vec" for c in CATEGORY_FEATURES],
                      dropLast=drop_last),
        VectorAssembler(inputCols=[f"{c}_imputed" for c in NUMERIC_FEATURES] + [f"{c}_vec" for c in CATEGORY_FEATURES],
                        outputCol="features"),
    ]


def encode_features(train: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Model inputs: the encoding fit on ``train`` applied to ``rows`` (default: ``train``)."""
    model = Pipeline(stages=encoding_stages()).fit(train)
    return model.transform(train if rows is None else rows)
