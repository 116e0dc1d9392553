"""Feature information: range, mean, spread, median, level count and nulls per input."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.schemas import CATEGORY_FEATURES, NUMERIC_FEATURES
from farebox.session import stored

# Rank error bound of the approximate median, as a fraction of the values: 1 / accuracy.
APPROX_ACCURACY = 10_000


# Value ranges used to narrow the exact median down to one small slice of distinct values.
MEDIAN_BUCKETS = 256


def lower_medians(df: DataFrame, columns: Iterable[str], buckets: int = MEDIAN_BUCKETS) -> dict[str, float]:
    """The exact lower middle value of each column's non-null values; columns without any are left out.

    The rows are read once, for one table of counts by column and value.  From that table all medians are picked together:
    (1) cut each column's values into ``buckets`` ranges at approximate quantiles, (2) total the
    rows of each range, (3) walk only the one range of each column that holds the wanted rank.
    No task ever holds more than one such range.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v")) for c in columns]))
    values = stored(df.select(cells.alias("cell")).select("cell.*").where("v IS NOT NULL").groupBy("feature", "v").agg(F.count(F.lit(1)).alias("n")))
    stats = values.groupBy("feature").agg(
        F.sum("n").alias("rows"), F.percentile_approx("v", [i / buckets for i in range(1, buckets)], APPROX_ACCURACY).alias("cuts")).collect()
    if not stats:
        return {}
    slot = F.coalesce(*[F.when(F.col("feature") == r["feature"], F.size(F.filter(F.lit(sorted(set(r["cuts"]))), lambda c: c < F.col("v")))) for r in stats])
    ranged = values.withColumn("slot", slot)
    totals = sorted(ranged.groupBy("feature", "slot").agg(F.sum("n").alias("rows")).collect())
    wanted = []
    for r in stats:
        before, rank = 0, (r["rows"] - 1) // 2
        for feature, number, rows in totals:
            if feature == r["feature"]:
                if before + rows > rank:
                    wanted.append((feature, number, rank - before))
                    break
                before += rows
    picked = reduce(Column.__or__, [(F.col("feature") == feature) & (F.col("slot") == number) for feature, number, _ in wanted])
    rank = F.coalesce(*[F.when(F.col("feature") == feature, F.lit(within)) for feature, _, within in wanted])
    walk = Window.partitionBy("feature").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    inside = ranged.where(picked).withColumn("upto", F.sum("n").over(walk)).where(F.col("upto") > rank)
    return {r["feature"]: r["median"] for r in inside.groupBy("feature").agg(F.min("v").alias("median")).collect()}


def _median(c: str):
    return F.percentile_approx(F.col(c).cast("double"), 0.5, APPROX_ACCURACY)


def feature_info(train: DataFrame, exact_median: bool = True) -> DataFrame:
    """One row per input feature over the training rows.

    Numbers get min, max, mean, sample standard deviation and the lower
    middle value as median (exact by :func:`lower_medians`, or approximate
    within a rank error of 1 / APPROX_ACCURACY); categories get the number of
    distinct non-null levels.  Every feature gets its null count.
    """
    medians = lower_medians(train, NUMERIC_FEATURES) if exact_median else {}
    aggs = []
    for c in NUMERIC_FEATURES:
        x = F.col(c).cast("double")
        median = F.lit(medians.get(c)).cast("double") if exact_median else _median(c)
        aggs += [F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__stddev"), median.alias(f"{c}__median"),
                 F.count_if(x.isNull()).alias(f"{c}__nulls")]
    for c in CATEGORY_FEATURES:
        aggs += [F.count_distinct(F.col(c)).alias(f"{c}__levels"), F.count_if(F.col(c).isNull()).alias(f"{c}__nulls")]
    row = train.agg(*aggs)
    none = F.lit(None).cast("double")
    entries = [
        F.struct(F.lit(c).alias("feature"), F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"),
                 F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__stddev").alias("stddev"),
                 F.col(f"{c}__median").cast("double").alias("median"), F.lit(None).cast("long").alias("category_count"),
                 F.col(f"{c}__nulls").alias("null_count"))
        for c in NUMERIC_FEATURES
    ] + [
        F.struct(F.lit(c).alias("feature"), none.alias("min"), none.alias("max"), none.alias("mean"),
                 none.alias("stddev"), none.alias("median"), F.col(f"{c}__levels").alias("category_count"),
                 F.col(f"{c}__nulls").alias("null_count"))
        for c in CATEGORY_FEATURES
    ]
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
