"""Text quality from trusted documents and unlabelled web text, by non-negative positive-unlabelled learning."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.words import map_texts

SYMBOLS = b"#*$%&|<>"
#: Upper edges of the number of words, in steps of a factor of 4.
_LENGTHS = np.array([8, 32, 128, 512, 2048])


def text_traits(text: bytes) -> np.ndarray:
    """Shares between 0 and 1 that describe how a text is written, whatever it is about."""
    words = text.lower().split()
    n, size = max(1, len(words)), max(1, len(text))
    chars = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    letters = max(1, chars[65:91].sum() + chars[97:123].sum())
    distinct = set(words)
    lines = text.split(b"\n")
    worded = [x for x in lines if x.strip()]
    return np.array([
        sum(chars[c] for c in SYMBOLS) / n / 4,
        chars[65:91].sum() / letters,
        chars[48:58].sum() / size,
        (chars[33] + chars[63]) / n,
        (chars[44] + chars[46] + chars[59] + chars[58]) / n,
        chars[124] / n,
        1 - len(distinct) / n,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        1 - len(set(worded)) / max(1, len(worded)),
        len(worded) / n,
        min(1.0, sum(map(len, words)) / n / 20),
        np.searchsorted(_LENGTHS, len(words)) / len(_LENGTHS),
    ])


class QualityModel:
    """A logistic model over the traits, each cut into bins at its quantiles."""

    def __init__(self, edges: np.ndarray, weights: np.ndarray, prior: float):
        self.edges, self.weights, self.prior = edges, weights, prior

    def bins(self, traits: np.ndarray) -> np.ndarray:
        """Numbers of the weights that apply to each row."""
        found = np.stack([np.searchsorted(e, t, side="left") for e, t in zip(self.edges, traits.T, strict=True)], axis=1)
        return found + np.arange(len(self.edges)) * (self.edges.shape[1] + 1)

    def score(self, traits: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.weights[self.bins(traits)].sum(axis=1)))


def _descend(gradient, size: int, steps: int, rate: float = 0.05) -> np.ndarray:
    """Minimise by Adam from zero, on all rows in each step."""
    w, m, v = np.zeros(size), np.zeros(size), np.zeros(size)
    for step in range(1, steps + 1):
        g = gradient(w)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w = w - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return w


def fit_quality(trusted: np.ndarray, unlabelled: np.ndarray, bins: int = 24, steps: int = 600, penalty: float = 1e-4) -> QualityModel:
    """Fit on traits of trusted positives and of unlabelled texts.

    The class prior, the share of good texts among the unlabelled ones, is
    estimated first.  A plain model tells trusted from unlabelled texts; where bad texts
    are absent, the unlabelled have the prior times the density of the trusted, so the smallest ratio
    over the best-scored regions of rows that the plain model has not seen is the estimate.  The final weights minimise the unbiased risk of
    good against bad texts, whose part for the bad ones is kept from falling below zero.

    The score 0.5 lies where :func:`rejected_share` puts the limit.  If it finds no bad texts, every text scores 0.5 or more.
    """
    both = np.concatenate([trusted, unlabelled])
    edges = np.quantile(both, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T
    # Rare traits mark bad texts: half of the edges lie in the upper tail.
    edges = np.sort(np.concatenate([edges, np.quantile(both, 1 - np.geomspace(0.2, 0.002, bins // 2), axis=0).T], axis=1), axis=1)
    model = QualityModel(edges, np.zeros(edges.size + len(edges)), 0.5)
    p, u = model.bins(trusted), model.bins(unlabelled)
    size = len(model.weights)
    sigmoid = lambda z: 1 / (1 + np.exp(-z))
    spread = lambda rows, slope: np.bincount(rows.ravel(), np.repeat(slope, rows.shape[1]), size) / len(rows)

    half = lambda w: spread(p[::2], sigmoid(w[p[::2]].sum(1)) - 1) + spread(u[::2], sigmoid(w[u[::2]].sum(1))) + penalty * w
    first = _descend(half, size, steps // 3)
    good, any_ = (np.sort(first[rows[1::2]].sum(1)) if len(rows) > 1 else np.zeros(1) for rows in (p, u))
    cuts = good[(np.linspace(0, 0.5, 11) * len(good)).astype(int)]
    above = lambda scores: 1 - np.searchsorted(scores, cuts) / len(scores)
    model.prior = prior = float(np.clip((above(any_) / above(good)).min(), 0.05, 1.0))

    def weights(p: np.ndarray, u: np.ndarray) -> np.ndarray:
        def gradient(w: np.ndarray) -> np.ndarray:
            zp, zu = w[p].sum(1), w[u].sum(1)
            bad_risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
            bad = spread(u, sigmoid(zu)) - prior * spread(p, sigmoid(zp))
            return prior * spread(p, sigmoid(zp) - 1) + (bad if bad_risk >= 0 else -bad) + penalty * w

        return _descend(gradient, size, steps)

    model.weights = weights(p, u)
    share = 0.0
    if len(p) > 1 and len(u) > 1:
        trial = weights(p[::2], u[::2])
        share = rejected_share(trial[p[1::2]].sum(1), trial[u[1::2]].sum(1), prior)
    scores = np.sort(model.weights[u].sum(1))
    rejected = int(share * len(u))
    least = (scores[rejected - 1] + scores[min(rejected, len(u) - 1)]) / 2 if rejected else model.weights.reshape(len(edges), -1).min(axis=1).sum() - 1e-6
    model.weights -= least / len(edges)
    return model


def rejected_share(trusted: np.ndarray, unlabelled: np.ndarray, prior: float, cost: float = 3.0) -> float:
    """The share of unlabelled texts to reject, from scores of texts that the fit has not seen.

    Below the limit chosen, rejected bad texts outweigh rejected good ones ``cost`` times by most.  The trusted texts tell how many good ones
    fall below a limit.  One more than was seen is assumed there, so a few trusted texts reject little, and very few nothing.
    A wrong label among the trusted counts as one good text lost and cannot set the limit alone.
    """
    limits = np.sort(unlabelled)
    below = np.arange(1, len(limits) + 1) / len(limits)
    good = (np.searchsorted(np.sort(trusted), limits, "right") + 1) / (len(trusted) + 1)
    gain = below - (1 + cost) * prior * good
    return float(below[gain.argmax()]) if gain.max() > 0 else 0.0


def sample_rows(rows: DataFrame, most: int, key: str) -> DataFrame:
    """About ``most`` rows, chosen by the hashes of their keys, so that reruns agree."""
    share = most / max(1, rows.count())
    return rows.filter(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < share * (1 << 30))


def sample_texts(docs: DataFrame, most: int, ids: DataFrame | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``text`` of about ``most`` documents, of those in ``ids`` if given.

    Only the ids decide, so whole texts never move to be sorted.  An id that repeats gives one text.
    """
    if ids is None:
        rows = sample_rows(docs, most, doc_id)
    else:
        rows = docs.join(F.broadcast(sample_rows(ids.select(doc_id), most, doc_id).distinct()), doc_id)
    return rows.groupBy(F.col(doc_id).alias("doc_id")).agg(F.min(F.coalesce(text, F.lit(""))).alias("text"))


def _traits(texts: Iterator[bytes]) -> list[list]:
    return [[text_traits(t) for t in texts]]


def train_quality(docs: DataFrame, trusted: DataFrame, most: int = 20_000, doc_id: str = "doc_id", text: str = "text") -> QualityModel:
    """Fit on about ``most`` texts of each kind: those whose ids are in ``trusted``, and any of ``docs``.

    Traits are computed in the tasks; only they reach the driver.  Without trusted texts every score is 0.5.
    """
    traits = lambda rows: np.array([r["traits"] for r in map_texts(rows, _traits, "traits array<double>", carry=["doc_id"]).select("traits").collect()])
    good, any_ = traits(sample_texts(docs, most, trusted, doc_id, text)), traits(sample_texts(docs, most, None, doc_id, text))
    if not len(good):
        return QualityModel(np.zeros((12, 1)), np.zeros(24), 0.5)
    return fit_quality(good, any_)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Per row: ``row`` and ``score``, 0 to 1, of its whole text. Null texts count as empty."""

    def compute(texts: Iterator[bytes]) -> list[np.ndarray]:
        traits = [text_traits(t) for t in texts]
        return [model.score(np.array(traits)) if traits else np.zeros(0)]

    return map_texts(docs, compute, "score double", text, carry)
