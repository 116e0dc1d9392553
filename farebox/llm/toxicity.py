"""Toxicity by subword embeddings: character n-grams averaged into a linear softmax.

A word is the bag of its character n-grams, so a misspelt or inflected
word that training never saw shares most of its vectors with the known ones.
Since a few toxic words make a text toxic, however long it is, the average is taken over the text's worst words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.quality import sample_texts
from farebox.llm.words import map_texts, mixed, split_words

SIZES = (3, 4, 5, 6)
BUCKETS = 1 << 17
#: Distinct words of a text whose vectors are averaged.
WORST = 8
_POWERS = np.uint64(0x100000001B3) ** np.arange(max(SIZES), dtype=np.uint64)
#: Bytes of text whose n-grams are looked up at once.
_STRIDE = 1 << 20


def subwords(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all n-grams of the words, which begin and end with a blank, and the word that each belongs to."""
    text = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8)
    blanks = np.cumsum(text == 32)
    values = text.astype(np.uint64) + np.uint64(1)
    buckets, owners = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for size in SIZES:
        n = max(0, len(text) - size + 1)
        at = np.flatnonzero(blanks[size - 2 : size - 2 + n] == blanks[:n])  # no blank but at either end
        total = np.full(len(at), size, np.uint64)
        for i in range(size):
            total += values[at + i] * _POWERS[i]
        buckets.append((mixed(total) % np.uint64(BUCKETS)).astype(np.int64))
        owners.append(blanks[at] - 1)
    return np.concatenate(buckets), np.concatenate(owners)


class ToxicityModel:
    """``embedding`` (buckets x dimensions), ``output`` (dimensions x 2 classes) and ``bias`` of the softmax."""

    def __init__(self, embedding: np.ndarray, output: np.ndarray, bias: np.ndarray):
        # An average of vectors times the output layer is the average of their products, so scoring needs one number per bucket.
        self.margins = (embedding @ (output[:, 1] - output[:, 0])).astype(np.float32)
        self.bias = float(bias[1] - bias[0])

    def score(self, text: bytes) -> float:
        """The probability of the toxic class, by the worst words of the whole text."""
        worst, part, size = np.zeros(0), [], 0
        words = set(text.lower().split())
        for left, word in zip(range(len(words) - 1, -1, -1), words, strict=True):
            part.append(word)
            size += len(word) + 1
            if size > _STRIDE or not left:
                buckets, owner = subwords(part)
                margins = np.bincount(owner, self.margins[buckets], len(part)) / np.maximum(1, np.bincount(owner, minlength=len(part)))
                worst = np.sort(np.concatenate([worst, margins]))[-WORST:]
                part, size = [], 0
        return float(1 / (1 + np.exp(-self.bias - (worst.mean() if len(worst) else 0.0))))


def fit_toxicity(texts: list[bytes], toxic: np.ndarray, dimensions: int = 8, steps: int = 80, rate: float = 0.05,
                 penalty: float = 1e-5, least_texts: int = 5, seed: int = 5) -> ToxicityModel:
    """Train embeddings and softmax jointly, by Adam over all texts in each step.

    In each step a text is the average of those of its words that the present model finds worst.
    An n-gram of fewer than ``least_texts`` texts would only be learnt by heart, so its vector stays zero.
    """
    number: dict[bytes, int] = {}
    words, owners = [], []
    for i, text in enumerate(texts):
        found = np.array([number.setdefault(w, len(number)) for w in dict.fromkeys(text.lower().split())], np.int64)
        words.append(found), owners.append(np.full(len(found), i))
    words, owners = np.concatenate([np.zeros(0, np.int64), *words]), np.concatenate([np.zeros(0, np.int64), *owners])
    rng = np.random.default_rng(seed)
    params = [rng.normal(0, 0.1, (BUCKETS, dimensions)), rng.normal(0, 0.5, (dimensions, 2)), np.zeros(2)]
    if not len(words) or toxic.min() == toxic.max():
        share = np.clip(toxic.mean() if len(toxic) else 0.0, 1e-3, 1 - 1e-3)
        return ToxicityModel(np.zeros((BUCKETS, dimensions)), params[1], np.log(np.array([1 - share, share])))

    buckets, bearer = subwords(list(number))
    grams = np.maximum(1, np.bincount(bearer, minlength=len(number)))
    texts_of_word = np.bincount(words, minlength=len(number))
    common = np.bincount(buckets, texts_of_word[bearer], BUCKETS) >= least_texts
    buckets, bearer = buckets[common[buckets]], bearer[common[buckets]]
    params[0][~common] = 0

    first = np.flatnonzero(np.diff(owners, prepend=-1))
    size = np.diff(np.append(first, len(words)))
    taken = np.minimum(size, WORST)
    # Places of each text's last words once they are in order of their margins.
    places = np.repeat(first + size - np.cumsum(taken), taken) + np.arange(taken.sum())
    truth, text_of = toxic[owners[first]], np.repeat(np.arange(len(first)), taken)
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    towards = np.array([-1.0, 1.0])
    for step in range(1, steps + 1):
        embedding, output, bias = params
        margin = np.bincount(bearer, (embedding @ output @ towards)[buckets], len(number)) / grams
        worst = words[np.lexsort((margin[words], owners))[places]]
        score = np.bincount(text_of, margin[worst]) / taken + bias @ towards
        error = (1 / (1 + np.exp(-score)) - truth) / len(truth)
        of_word = np.bincount(worst, (error / taken)[text_of], len(number)) / grams
        slope = np.bincount(buckets, of_word[bearer], BUCKETS)
        gradients = [np.outer(slope, output @ towards) + penalty * embedding, np.outer(embedding.T @ slope, towards), error.sum() * towards]
        for k, (g, (m, v)) in enumerate(zip(gradients, moments, strict=True)):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            params[k] = params[k] - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel(*params)


def train_toxicity(docs: DataFrame, labels: DataFrame, most: int = 4_000, doc_id: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Fit on about ``most`` labelled texts; rows without a label or id are left out.

    Training needs the distinct words of a text only.  The tasks pick them, so a very long text doesn't travel whole.
    """
    known = labels.filter(F.col(label).isNotNull()).groupBy(doc_id).agg(F.max(label).alias("label"))
    distinct = lambda texts: [[b" ".join(dict.fromkeys(split_words(t))) for t in texts]]
    texts = map_texts(sample_texts(docs, most, known, doc_id, text), distinct, "words binary", carry=["doc_id"]).select("row.doc_id", "words")
    rows = texts.join(known.withColumnRenamed(doc_id, "doc_id"), "doc_id").orderBy("doc_id").collect()
    return fit_toxicity([bytes(r["words"]) for r in rows], np.array([r["label"] for r in rows], float))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Per row: ``row`` and ``score``, 0 to 1, of its whole text. Null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: Iterator[bytes]) -> list[list]:
        return [[shared.value.score(t) for t in texts]]

    return map_texts(docs, compute, "score double", text, carry)
