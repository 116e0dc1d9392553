"""How far live scoring requests have moved from the tip model's training data, feature by feature."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.schemas import CATEGORY_FEATURES, NUMERIC_FEATURES


def level_counts(rows: DataFrame) -> DataFrame:
    """Per feature and level: rows ``n``, and of numbers the ``present`` ones with ``mean`` and ``deviation``.

    One aggregation for all features.  Numbers have a single level, null, and a missing code is the null level.
    """
    none = F.lit(None)
    cells = [F.struct(F.lit(c).alias("feature"), none.cast("string").alias("level"), F.col(c).cast("double").alias("value")) for c in NUMERIC_FEATURES]
    cells += [F.struct(F.lit(c).alias("feature"), F.col(c).alias("level"), none.cast("double").alias("value")) for c in CATEGORY_FEATURES]
    return rows.select(F.explode(F.array(*cells)).alias("cell")).groupBy("cell.feature", "cell.level").agg(
        F.count(F.lit(1)).alias("n"), F.count("cell.value").alias("present"), F.avg("cell.value").alias("mean"), F.stddev_samp("cell.value").alias("deviation"))


def compare_features(training: DataFrame, live: DataFrame) -> DataFrame:
    """One row per input feature, comparing training rows with live instances.

    ``training_missing`` and ``request_missing`` are the shares of missing values.  Numbers have both means, and ``mean_shift``, their difference
    in standard deviations of the training values.  Codes have ``level_distance``: half the sum of the differences between both shares
    of each level, from 0 for equal mixes to 1 for none in common.  A missing code is a level.
    What would divide by zero is null, so a side without rows leaves its columns empty.
    """
    sides = []
    for side, rows in (("training", training), ("request", live)):
        counted = level_counts(rows)
        sides.append(counted.select("feature", "level", F.lit(side).alias("side"), "n", "present", "mean", "deviation"))
    both = sides[0].union(sides[1])
    of = lambda side, column: F.when(F.col("side") == side, F.col(column))
    levels = both.groupBy("feature", "level").agg(*[
        F.max(of(side, c)).alias(f"{side}_{c}") for side in ("training", "request") for c in ("n", "present", "mean", "deviation")])
    totals = both.groupBy("feature").agg(*[F.sum(of(side, "n")).alias(f"{side}_rows") for side in ("training", "request")])
    share = lambda side: F.try_divide(F.coalesce(f"{side}_n", F.lit(0)).cast("double"), F.col(f"{side}_rows"))
    number = F.col("feature").isin(*NUMERIC_FEATURES)
    missing = lambda side: F.sum(F.when(F.col("level").isNull(), F.coalesce(f"{side}_n", F.lit(0)) - F.coalesce(f"{side}_present", F.lit(0))).otherwise(0))
    found = levels.join(totals, "feature").groupBy("feature").agg(
        *[F.try_divide(missing(side).cast("double"), F.max(f"{side}_rows")).alias(f"{side}_missing") for side in ("training", "request")],
        F.max("training_mean").alias("training_mean"), F.max("request_mean").alias("request_mean"), F.max("training_deviation").alias("deviation"),
        F.when(F.max("training_rows").isNotNull() & F.max("request_rows").isNotNull(), F.sum(F.abs(share("training") - share("request"))) / 2).alias("distance"))
    features = training.sparkSession.createDataFrame([(c,) for c in (*NUMERIC_FEATURES, *CATEGORY_FEATURES)], "feature string")
    return features.join(found, "feature", "left").select(
        "feature", "training_missing", "request_missing", "training_mean", "request_mean",
        F.try_divide(F.col("request_mean") - F.col("training_mean"), "deviation").alias("mean_shift"), F.when(~number, F.col("distance")).alias("level_distance"))
