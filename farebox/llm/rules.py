"""Quality rules: counts that mark bad texts, and the divergence of a text from its language.

Two histograms describe a text: its kinds of characters and its common
words.  The references are the same histograms summed over the sound texts of
each language: of characters for every language with enough of them, of words for those with a list of common words.
Sound texts pass the counts and consist of letters for the most part, so junk cannot vouch for itself, whatever language it claims.
A text is compared with them by the Jensen-Shannon
distance; the nearest language counts, so a wrong label, or none, does no harm.
Common words say nothing about a text whose own language has no list of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.words import map_texts, shingle_hashes, utf8_texts, word_hashes
from farebox.session import cut_lineage

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
#: Sound texts that a language needs to have a reference.
LEAST_TEXTS = 5

#: Common words of each language with a reference for words.
COMMON_WORDS = {
    "de": "als auf das dem den der des die ein eine für ich im in ist mit nicht sich sie und von werden zu".split(),
    "en": "a and are as at be by for from in is it not of on or that the this to was with".split(),
    "es": "al como con de del el en es la las lo los no para por que se su un una y".split(),
    "fr": "au avec ce dans de des du elle en est et il la le les par pas pour que qui sur un une".split(),
}
_WORD_BINS = {w.encode(): i for i, w in enumerate(sorted({w for words in COMMON_WORDS.values() for w in words}), 1)}

#: Kinds of characters, by UTF-8 byte; every byte outside ASCII is one kind.
_KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r\x0b\x0c", ".,;:'\"?()-", "!", "#*$%&|<>"]
_CHAR_BINS = np.full(256, len(_KINDS), np.int64)
for _i, _chars in enumerate(_KINDS):
    _CHAR_BINS[list(_chars.encode())] = _i
_CHAR_BINS[128:] = len(_KINDS) + 1
N_KINDS = len(_KINDS) + 2


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of ``REPEAT_WINDOW`` words that occur twice or more, the first occurrence included."""
    if len(words) <= REPEAT_WINDOW:
        return 0
    _, which, times = np.unique(shingle_hashes(word_hashes(words), REPEAT_WINDOW), return_inverse=True, return_counts=True)
    edge = np.zeros(len(words) + 1, np.int64)
    again = np.flatnonzero(times[which] > 1)
    edge[again] += 1
    edge[again + REPEAT_WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(edge)))


def _measure(texts: Iterator[bytes]) -> list[list]:
    """Task code: the counts and both histograms of each text."""
    found = []
    for text in texts:
        data, words = np.frombuffer(text, np.uint8), text.split()
        by_byte = np.bincount(data, minlength=256)
        worded = [line for line in text.split(b"\n") if line.strip()]
        bins = [b for w in text.lower().split() if (b := _WORD_BINS.get(w.strip(b".,;:!?\"'()")))]
        common = np.bincount(bins, minlength=len(_WORD_BINS) + 1) if bins else np.zeros(len(_WORD_BINS) + 1, np.int64)
        common[0] = len(words) - len(bins)
        found.append((
            len(words), int(by_byte.sum() - by_byte[128:192].sum() - by_byte[9:14].sum() - by_byte[32]),
            int(by_byte[list(SYMBOLS)].sum()), len(worded) - len(set(worded)), repeated_words(words),
            np.bincount(_CHAR_BINS, by_byte, N_KINDS).astype(np.int32), common.astype(np.int32),
        ))
    return list(zip(*found, strict=True)) if found else [[]] * 7


def _distances(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance, 0 to 1, of each row of counts to the reference."""
    p, q = counts / np.maximum(1, counts.sum(axis=1, keepdims=True)), reference[None, :]
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        part = lambda x: np.nansum(np.where(x > 0, x * np.log2(x / middle), 0.0), axis=1)
        return np.sqrt(np.maximum(0.0, (part(p) + part(q)) / 2))


def base_failed() -> Column:
    """Whether a text is too short, or repeats itself too much, to be judged any further."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def language_references(measured: DataFrame) -> tuple[dict[str, np.ndarray], dict[str, np.ndarray]]:
    """Both histograms as shares by language: of characters for all that the texts have, of words for those in ``COMMON_WORDS``."""
    n_words = len(_WORD_BINS) + 1
    sums = [F.sum(F.col(c)[i]).alias(f"{c}_{i}") for c, n in (("kinds", N_KINDS), ("common", n_words)) for i in range(n)]
    letters = F.col("kinds")[0] + F.col("kinds")[1] + F.col("kinds")[N_KINDS - 1]
    sound = ~base_failed() & (2 * letters > F.aggregate("kinds", F.lit(0), lambda a, b: a + b)) & F.col("lang").isNotNull()
    rows = measured.filter(sound).groupBy("lang").agg(*sums, F.count(F.lit(1)).alias("texts")).filter(F.col("texts") >= LEAST_TEXTS).drop("texts").orderBy("lang").collect()
    table = np.array([r[1:] for r in rows], float).reshape(len(rows), N_KINDS + n_words)
    share = lambda x: x / np.maximum(1, x.sum(axis=1, keepdims=True))
    kinds, common = (dict(zip((r["lang"] for r in rows), share(part), strict=True)) for part in (table[:, :N_KINDS], table[:, N_KINDS:]))
    return kinds, {lang: x for lang, x in common.items() if lang in COMMON_WORDS}


def apply_rules(docs: DataFrame, kinds_limit: float = 0.28, common_limit: float = 0.33, least_chars: int = 200, least_words: int = 100,
                text: str = "text", lang: str = "lang", carry: list[str] | None = None) -> DataFrame:
    """Per row: ``row``, five counts, both distances, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than 20 words and those with more
    than 30 % of words in repeated windows.  A text is kept if it passes that and neither histogram
    is farther from every language than its limit.  Histograms of short texts say little:
    they are not judged below ``least_chars`` characters or ``least_words`` words.  Null texts have no words and fail.
    The distance of characters is to the nearest language of all.  That of words is null, and not judged, where the text's language is null
    or has no reference for it.
    """
    columns = docs.columns if carry is None else carry
    keyed = docs.select(F.struct(*columns).alias("row"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    fields = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, kinds array<int>, common array<int>"
    measured = cut_lineage(map_texts(keyed, _measure, fields, carry=["row", "lang"]).select("row.*", *[f.split()[0] for f in fields.split(", ")]))
    kinds_of, common_of = language_references(measured)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, langs = batch.num_rows, batch.column("lang").to_pylist()
            nearest = []
            for column, references in (("kinds", kinds_of), ("common", common_of)):
                least = np.ones(n)
                counts = batch.column(column).flatten().to_numpy().reshape(n, -1) if n else None
                for reference in references.values() if n else ():
                    np.minimum(least, _distances(counts, reference), out=least)
                nearest.append(pa.array(least, pa.float64(), mask=np.array([x not in references if column == "common" else not references for x in langs], bool)))
            kept = [batch.column(i) for i, name in enumerate(batch.schema.names) if name not in ("lang", "kinds", "common")]
            yield pa.RecordBatch.from_arrays(kept + nearest, names)

    plain = measured.drop("lang", "kinds", "common")
    names = [*plain.columns, "kinds_distance", "common_distance"]
    schema = plain.schema.add("kinds_distance", "double").add("common_distance", "double")
    odd = (F.col("word_chars") >= least_chars) & F.coalesce(F.col("kinds_distance") > kinds_limit, F.lit(False))
    odd |= (F.col("n_words") >= least_words) & F.coalesce(F.col("common_distance") > common_limit, F.lit(False))
    return measured.mapInArrow(judge, schema).withColumns({"base_failed": base_failed(), "kept": ~base_failed() & ~odd})
