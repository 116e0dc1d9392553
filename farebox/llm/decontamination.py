"""Benchmark decontamination: passages of benchmark items in documents, by a prefix-filtered join.

An item's windows are its runs of ``width`` words.  A document can hold a
window only if it holds the window's rarest word, so that word is the
prefix that has to match.  Each match fixes where the window would begin
in the document.  Candidates that would stick out are dropped, and the others are
compared word by word, the rarest words first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.words import map_texts, utf8_texts

#: Letters A-Z become small; every other ASCII character that is no letter or digit separates words.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
#: Candidates that are compared at once.
_STRIDE = 1 << 18


def item_words(text: bytes) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return text.translate(_FOLD).split()


class Windows:
    """The windows of one block of items, found by their rarest word."""

    def __init__(self, items: list[tuple[int, list[bytes]]], width: int):
        vocabulary = sorted({w for _, words in items for w in words})
        self.number = {w: i for i, w in enumerate(vocabulary)}
        found: dict[int, set] = {}
        for item, words in items:
            numbers = [self.number[w] for w in words]
            size = min(width, len(numbers))
            for at in range(len(numbers) - size + 1 if size else 0):
                found.setdefault(size, set()).add((*numbers[at : at + size], item))
        self.rows = {size: np.array(sorted(rows), np.int64) for size, rows in found.items()}

    def order(self, frequency: np.ndarray) -> None:
        """Sort each window's words by how often the corpus has them, and the windows by their rarest word."""
        self.groups = []
        for size, rows in self.rows.items():
            windows, items = rows[:, :size], rows[:, size]
            places = np.argsort(frequency[windows], axis=1, kind="stable")
            words = np.take_along_axis(windows, places, axis=1)
            by_word = np.argsort(words[:, 0], kind="stable")
            bounds = np.searchsorted(words[by_word, 0], np.arange(len(frequency) + 1))
            # A word that no item has is number -1 and so reads the last entry, which is 0.
            self.groups.append((size, words[by_word], places[by_word], items[by_word], bounds[:-1], np.append(np.diff(bounds), 0)))
        del self.rows

    def numbers(self, text: bytes) -> np.ndarray:
        words = item_words(text)
        return np.fromiter(map(self.number.get, words, repeat(-1)), np.int64, len(words))

    def find(self, document: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the document's words inside any window, and the items whose windows occur."""
        hit, items = [], []
        for size, words, places, owners, first, many in self.groups:
            at = np.flatnonzero(many[document])
            total = np.cumsum(many[document[at]])
            cuts = np.searchsorted(total, np.arange(_STRIDE, total[-1], _STRIDE)) if len(at) else []
            for part in np.split(at, np.unique(cuts)) if len(at) else []:
                n = many[document[part]]
                window = np.repeat(first[document[part]] - np.cumsum(n) + n, n) + np.arange(n.sum())
                start = np.repeat(part, n) - places[window, 0]
                fits = (start >= 0) & (start + size <= len(document))
                window, start = window[fits], start[fits]
                for k in range(1, size):
                    same = document[start + places[window, k]] == words[window, k]
                    window, start = window[same], start[same]
                hit.append((np.unique(start)[:, None] + np.arange(size)).ravel())
                items.append(owners[window])
        none = np.zeros(0, np.int64)
        return np.unique(np.concatenate(hit or [none])), np.unique(np.concatenate(items or [none]))


def _count(shared) -> Callable:
    """Task code: how often the task's documents have each word of the items."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = shared.value
        total = np.zeros(len(windows.number) + 1, np.int64)
        for batch in batches:
            for text in utf8_texts(batch.column("text")):
                total += np.bincount(windows.numbers(text) + 1, minlength=len(total))
        seen = np.flatnonzero(total[1:])
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[1:][seen])], ["word", "n"])

    return run


def _search(shared, ids: list[str]) -> Callable:
    """Task code: word count, hit positions and item ids of each text."""

    def compute(texts: Iterator[bytes]) -> list[list]:
        sizes, hits, items = [], [], []
        for text in texts:
            document = shared.value.numbers(text)
            hit, item = shared.value.find(document)
            sizes.append(len(document)), hits.append(hit), items.append([ids[i] for i in item])
        return [sizes, hits, items]

    return compute


def _search_block(docs: DataFrame, rows: list, width: int) -> DataFrame:
    """Findings of one block of items in all documents."""
    context = docs.sparkSession.sparkContext
    ids = sorted({r["id"] for r in rows})
    number = {x: i for i, x in enumerate(ids)}
    windows = Windows([(number[r["id"]], item_words(r["text"].encode())) for r in rows], width)
    counts = docs.select("text").mapInArrow(_count(context.broadcast(windows)), "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    frequency = np.zeros(len(windows.number), np.int64)
    for row in counts.collect():  # no more rows than the block has words
        frequency[row["word"]] = row["n"]
    windows.order(frequency)
    search = _search(context.broadcast(windows), ids)
    return map_texts(docs, search, "n_words long, hits array<long>, items array<string>", carry=["row", "key"])


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, width: int = 10, block_bytes: int = 16 << 20,
                       text: str = "text", item_id: str = "item_id", item_text: str = "text",
                       carry: list[str] | None = None) -> DataFrame:
    """Per row: ``row`` (its columns, or those in ``carry``), ``n_words``, ``hits`` and ``items``.

    ``hits`` are the positions of words inside any occurrence of a window, and
    ``items`` the sorted ids, as text, of the items whose windows occur.  An item of fewer than
    ``width`` words is one window; null and wordless items have none.  Null texts have no words.
    Repeated items count once, and an item without an id is named by the empty text.

    Only blocks of about ``block_bytes`` of item text are sent to the tasks.  A
    larger benchmark takes several blocks, each a pass over the documents; the
    hits of the later blocks, few rows, join the documents by hashes of the text.
    """
    keyed = docs.select(
        F.struct(*(docs.columns if carry is None else carry)).alias("row"),
        F.struct(F.xxhash64(text).alias("hash"), F.crc32(F.col(text).cast("binary")).alias("crc")).alias("key"), F.col(text).alias("text"))
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"), F.col(item_text).alias("text")).filter("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    passes = [
        _search_block(keyed, items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).distinct().collect(), width)
        .select("row.row", "row.key", "n_words", "hits", "items")
        for block in range(blocks)
    ]
    if blocks == 1:
        return passes[0].drop("key")
    others = reduce(DataFrame.union, [p.filter(F.size("hits") > 0).select("key", "hits", "items").distinct() for p in passes[1:]])
    others = others.groupBy("key").agg(F.flatten(F.collect_list("hits")).alias("more_hits"), F.flatten(F.collect_list("items")).alias("more_items"))
    both = lambda one, more: F.array_sort(F.array_union(one, F.coalesce(more, F.array())))
    return passes[0].join(others, "key", "left").select(
        "row", "n_words", both("hits", "more_hits").alias("hits"), both("items", "more_items").alias("items"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no window of any benchmark item."""
    return benchmark_passages(docs, benchmark, **options).filter(F.size("hits") == 0).select("row.*")
