"""Retraining month by month: sums that can be added up, a ridge solution from them, and the version that is live.

The normal equations of a linear model need only sums of products of its columns.  Each month's sums are taken once and
added to those before, so a new version reads the new month alone.  Missing numbers become the training mean, which
moves with every month; the sums therefore keep a number's value (0 if missing) and its absence apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.ml.features import NULL_LEVEL
from farebox.ml.model import ScoringCard
from farebox.schemas import CATEGORY_FEATURES, LABEL, NUMERIC_FEATURES

ONE = "1"
_DENSE = [ONE, *NUMERIC_FEATURES, *(f"{c} missing" for c in NUMERIC_FEATURES), LABEL]


@dataclass
class Moments:
    """Sums of the products of all pairs of columns; one column per number, absence, level and the label."""

    names: list[str]
    sums: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        names = sorted({*self.names, *other.names})
        place = {n: i for i, n in enumerate(names)}
        sums = np.zeros((len(names), len(names)))
        for part in (self, other):
            at = [place[n] for n in part.names]
            sums[np.ix_(at, at)] += part.sums
        return Moments(names, sums)


def _level_name(feature: str, level: str) -> str:
    return f"{feature}={level}"


def _sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task code: sums of products by the names of both columns, each pair in one order."""
    for batch in batches:
        if not batch.num_rows:
            continue
        numbers = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype(float) for c in NUMERIC_FEATURES])
        absent = np.isnan(numbers)
        dense = np.column_stack([np.ones(len(batch)), np.where(absent, 0, numbers), absent, batch.column(LABEL).to_numpy(zero_copy_only=False)])
        rows = [(_DENSE[i], _DENSE[j], v) for (i, j), v in np.ndenumerate(dense.T @ dense) if i <= j]
        coded = []
        for c in CATEGORY_FEATURES:
            levels, codes = np.unique(np.array(batch.column(c).to_pylist(), object).astype(str), return_inverse=True)
            names = [_level_name(c, level) for level in levels]
            for i, column in enumerate(dense.T):
                rows += zip([_DENSE[i]] * len(names), names, np.bincount(codes, column, len(names)), strict=True)
            rows += zip(names, names, np.bincount(codes, minlength=len(names)), strict=True)
            for others, other_codes in coded:
                pairs, times = np.unique(other_codes * len(names) + codes, return_counts=True)
                rows += [(others[p // len(names)], names[p % len(names)], n) for p, n in zip(pairs.tolist(), times, strict=True)]
            coded.append((names, codes))
        one, other, total = zip(*rows, strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(one), pa.array(other), pa.array(total, pa.float64())], ["one", "other", "total"])


def moments(rows: DataFrame) -> Moments:
    """The sums over feature rows with a label.  What reaches the driver grows with the square of the levels, not with the rows."""
    columns = [*(F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES), *(F.coalesce(F.col(c), F.lit(NULL_LEVEL)).alias(c) for c in CATEGORY_FEATURES), F.col(LABEL)]
    summed = rows.select(*columns).mapInArrow(_sum_products, "one string, other string, total double").groupBy("one", "other").agg(F.sum("total").alias("total")).toArrow()
    one, other = summed["one"].to_pylist(), summed["other"].to_pylist()
    names = sorted({*one, *other})
    place = {n: i for i, n in enumerate(names)}
    sums = np.zeros((len(names), len(names)))
    i, j = [place[n] for n in one], [place[n] for n in other]
    sums[i, j] = sums[j, i] = summed["total"].to_numpy()
    return Moments(names, sums)


def solve_ridge(known: Moments, penalty: float = 1.0) -> ScoringCard:
    """The weights b that minimise half the squared residuals and half of ``penalty`` times the squares of b.

    Each column is divided by its population deviation and constant columns are left out; the intercept is not penalised.
    The card's weights are for the columns as they are.  A level without a weight adds nothing.
    """
    place = {n: i for i, n in enumerate(known.names)}
    n = known.sums[place[ONE], place[ONE]]
    levels = [name for name in known.names if name not in _DENSE]
    # Each column of the model as a mix of the summed ones.
    mix = np.zeros((len(NUMERIC_FEATURES) + len(levels) + 1, len(known.names)))
    means = {}
    for row, c in enumerate(NUMERIC_FEATURES):
        present = n - known.sums[place[ONE], place[f"{c} missing"]]
        means[c] = known.sums[place[ONE], place[c]] / present if present else 0.0
        mix[row, place[c]], mix[row, place[f"{c} missing"]] = 1, means[c]
    for row, name in enumerate([*levels, LABEL], len(NUMERIC_FEATURES)):
        mix[row, place[name]] = 1
    mean = mix @ known.sums[place[ONE]] / n
    spread = mix @ known.sums @ mix.T / n - np.outer(mean, mean)
    scale = np.sqrt(np.maximum(np.diag(spread)[:-1], 0))
    used = np.flatnonzero(scale > 1e-9 * np.maximum(1, np.abs(mean[:-1])))
    scale = scale[used]
    system = n * spread[np.ix_(used, used)] / np.outer(scale, scale) + penalty * np.eye(len(used))
    weights = np.zeros(len(mean) - 1)
    weights[used] = np.linalg.solve(system, n * spread[used, -1] / scale) / scale
    by_name = dict(zip([*NUMERIC_FEATURES, *levels], weights.tolist(), strict=True))
    prefix = {c: _level_name(c, "") for c in CATEGORY_FEATURES}
    return ScoringCard(
        float(mean[-1] - weights @ mean[:-1]), [(c, by_name[c], float(means[c])) for c in NUMERIC_FEATURES],
        [(c, {name[len(prefix[c]):]: w for name, w in by_name.items() if name.startswith(prefix[c])}, 0.0) for c in CATEGORY_FEATURES])


def export_version(spark: SparkSession, card: ScoringCard, folder: str, version: int) -> None:
    """Write a version to its numbered folder, replacing what was there."""
    spark.createDataFrame([(card.to_json(),)], "card string").coalesce(1).write.mode("overwrite").parquet(f"{folder}/{version}")


def promote(spark: SparkSession, folder: str, version: int) -> None:
    """Make a version live by adding one row to the folder's list of promotions; readers see the old version or the new one."""
    number = 0
    if live := promotions(spark, folder):
        number = max(live)[0] + 1
    spark.createDataFrame([(number, version)], "number long, version long").coalesce(1).write.mode("append").parquet(f"{folder}/live")


def promotions(spark: SparkSession, folder: str) -> list[tuple[int, int]]:
    """Number and version of each promotion; none if no version was ever live."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true").load(folder).select("path").collect()
    live = [f["path"] for f in files if "/live/" in f["path"]]
    return [tuple(r) for r in spark.read.parquet(*live).select("number", "version").collect()] if live else []


def load_live(spark: SparkSession, folder: str) -> tuple[int, ScoringCard]:
    """The version that was promoted last, and its card."""
    version = max(promotions(spark, folder))[1]
    return version, ScoringCard.from_json(spark.read.parquet(f"{folder}/{version}").first()["card"])


def retrain_monthly(spark: SparkSession, months: list[tuple[str, DataFrame]], test: DataFrame, folder: str) -> DataFrame:
    """One version per month, each trained on all months so far; the one with the lowest error on ``test`` becomes live.

    ``months`` are names and feature rows with labels, in order.  Of equal errors the lower version wins.
    """
    from farebox.ml.model import PREDICTION, regression_metrics

    found, total = [], None
    for version, (name, rows) in enumerate(months, 1):
        month = moments(rows)
        total = month if total is None else total + month
        card = solve_ridge(total)
        export_version(spark, card, folder, version)
        quality = regression_metrics(card.score(test, PREDICTION)).first()
        found.append((version, name, int(total.sums[total.names.index(ONE), total.names.index(ONE)]), quality["mse"], quality["r2"]))
    schema = "version long, trained_through string, training_rows long, mse double, r2 double, is_live boolean"
    if not found:
        return spark.createDataFrame([], schema)
    best = min(found, key=lambda f: (f[3], f[0]))[0]
    promote(spark, folder, best)
    return spark.createDataFrame([(*f, f[0] == best) for f in found], schema)
