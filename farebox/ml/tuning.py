"""Penalty search for the tip model: seeded random trials, two fitted at a time.

Trial ``t`` draws an L1 weight from a continuous range and an L2 weight
from a list, and minimises

    1/2 sum r^2 + l1 |b|_1 + 1/2 l2 |b|^2

over the training rows, each encoded column standardised by its training
population deviation and the intercept unpenalised (the elastic net of
Zou and Hastie, 2005; random search after Bergstra and Bengio, 2012).

MLlib's normal-equation solver minimises the mean loss on a label scaled by
its population deviation, standardises features likewise, and penalises
``regParam * (a |w|_1 + (1 - a)/2 |w|^2)``.  With n training rows and label
deviation s_y the two objectives have the same minimiser when

    regParam = (l1 + l2 * s_y) / n
    elasticNetParam = l1 / (l1 + l2 * s_y)

which :func:`mllib_penalty` computes.
"""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.ml.features import encoding_stages
from farebox.ml.model import TipModel, card_from_stages, level_shares, regression_metrics
from farebox.schemas import LABEL
from farebox.session import cut_lineage

L1_RANGE = (0.0, 20.0)
L2_CHOICES = (0.0, 0.1, 1.0, 10.0)
SEED = 2024


def draw_trials(num_trials: int = 5, l1_range=L1_RANGE, l2_choices=L2_CHOICES, seed: int = SEED) -> list[tuple[int, float, float]]:
    """``(trial_id, l1, l2)`` for each trial, from a fixed seed."""
    rng = random.Random(seed)
    return [(t, rng.uniform(*l1_range), rng.choice(l2_choices)) for t in range(1, num_trials + 1)]


def mllib_penalty(l1: float, l2: float, n: int, label_std: float) -> tuple[float, float]:
    """``(regParam, elasticNetParam)`` equivalent to the summed-loss penalties ``l1`` and ``l2``."""
    scaled = l2 * label_std
    if l1 + scaled == 0:
        return 0.0, 0.0
    return (l1 + scaled) / n, l1 / (l1 + scaled)


def tune_linear(train: DataFrame, held: DataFrame, num_trials: int = 5, parallel: int = 2,
                l1_range=L1_RANGE, l2_choices=L2_CHOICES, seed: int = SEED, max_iter: int = 20_000):
    """Fit every trial, score each on held-out rows with a tip, and return the best model and the trials.

    The encoding is fit once on the training rows and the encoded rows are
    checkpointed, so a lost executor does not restart the encoding.  Each trial
    reads them once to sum its normal equations; the iterations that L1
    penalties need run on this small matrix alone, until they converge.
    At most ``parallel`` trials run at once, as concurrent Spark jobs.
    """
    encoding = Pipeline(stages=encoding_stages(drop_last=False)).fit(train)
    encoded = cut_lineage(encoding.transform(train).select("features", LABEL))
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop(LABEL).alias("s")).first()
    n, label_std = int(stats["n"]), float(stats["s"] or 0.0)
    shares = level_shares(train)
    imputer, indexer = encoding.stages[1], encoding.stages[2]

    def run(trial):
        trial_id, l1, l2 = trial
        reg, alpha = mllib_penalty(l1, l2, n, label_std)
        regression = LinearRegression(featuresCol="features", labelCol=LABEL, predictionCol="_fitted", solver="normal",
                                      regParam=reg, elasticNetParam=alpha, standardization=True, fitIntercept=True,
                                      maxIter=max_iter, tol=1e-12).fit(encoded)
        if regression.summary.totalIterations >= max_iter:
            raise RuntimeError(f"trial {trial_id} has not converged after {max_iter} iterations")
        card = card_from_stages(imputer, indexer, regression, shares, drop_last=False)
        model = TipModel(PipelineModel(stages=[*encoding.stages, regression]), card)
        mse = regression_metrics(model.predict(held)).first()["mse"]
        return trial_id, l1, l2, float(mse), model

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        results = list(pool.map(run, draw_trials(num_trials, l1_range, l2_choices, seed)))
    best = min(results, key=lambda r: (r[3], r[0]))
    trials = [(t, l1, l2, mse, t == best[0]) for t, l1, l2, mse, _ in results]
    return best[4], trials
