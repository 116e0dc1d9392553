"""Token alignment of two tokenizers: which tokens of one cover the same text as which of the other, and how usual that is.

Both tokenizers cut the same bytes.  Where tokens of both end, a group ends; two tokens are linked if they share a byte.
How many documents of the whole corpus link a pair of tokens is counted outside of memory:

1. Every block of texts numbers its distinct pairs and writes them, with the number of its documents that have them, as sorted
   runs of compressed frames, dealt out by the first token.  Its documents keep the numbers of their pairs.
2. Each part merges its runs from a heap.  As all pairs of a first token follow each other, its highest count is known
   once they have passed.  The counts go back in the order of each run.
3. Each block reads its counts and adds them up for its documents.

A pair that every document has thus travels once a block, never once a document.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from farebox.llm.packing import pack, unpack
from farebox.session import cut_lineage

#: Text bytes of a block, pairs of a frame, and pairs that are merged at once.
BLOCK_BYTES, FRAME, MERGED = 2 << 20, 1 << 15, 1 << 21
#: Where byte-level vocabularies of this family cut a text before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A pair is one number: its part, then the first and the second token.
_PART, _FIRST, _TOKEN = np.uint64(48), np.uint64(24), np.uint64((1 << 24) - 1)

_FINDINGS = "n_a long, n_b long, n_groups long, n_links long, groups string"


def byte_tokens(vocabulary: dict) -> dict[bytes, int]:
    """Bytes and number of each ordinary token of a byte-level vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves; the others follow from 256 on
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    special = {t["content"] for t in vocabulary["added_tokens"] if t["special"]}
    return {bytes(byte_of[c] for c in token): i for token, i in vocabulary["model"]["vocab"].items() if token not in special}


def _piece_bytes(model: sentencepiece.SentencePieceProcessor, i: int) -> bytes:
    piece = model.id_to_piece(i)
    return bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()


class Aligner:
    """Both tokenizers, with the bytes of their tokens."""

    def __init__(self, vocabulary: bytes, pieces: bytes):
        ranks = byte_tokens(json.loads(vocabulary))
        self.one = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.other = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        size = max(ranks.values()) + 1
        tokens = [b""] * size
        for token, i in ranks.items():
            tokens[i] = token
        self.tokens = [pa.array(t, pa.large_binary()) for t in (tokens, [_piece_bytes(self.other, i) for i in range(self.other.vocab_size())])]
        self.lengths = [np.diff(np.frombuffer(t.buffers()[1], np.int64, len(t) + 1)) for t in self.tokens]
        # Each number as text: within a group's side, at the end of the first side, at the end of the group.
        self.labels = pa.array([f"{i}{mark}" for i in range(max(map(len, self.tokens))) for mark in ",|;"], pa.large_string())

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
        """Tokens of both kinds, their number by text, and the bytes by text.  Texts whose tokens don't give their bytes have none."""
        spaced = [f" {t}" for t in texts]
        encoded = [[self.one.encode_ordinary(t) if t != " " else [] for t in spaced], self.other.encode(texts, num_threads=1) if texts else []]
        wanted = [t.encode() for t in spaced]
        ids, sizes, right = [], [], np.array([bool(t) for t in texts], bool)
        for rows, tokens in zip(encoded, self.tokens, strict=True):
            n = np.fromiter(map(len, rows), np.int64, len(rows))
            flat = np.fromiter(chain.from_iterable(rows), np.int64, n.sum())
            joined, offsets = _taken(tokens, flat)
            ends = np.cumsum(n)
            for i, (start, end) in enumerate(zip(offsets[ends - n], offsets[ends], strict=True)):
                right[i] &= joined[start:end] == wanted[i]
            ids.append(flat), sizes.append(n)
        keep = [np.repeat(right, n) for n in sizes]
        return [i[k] for i, k in zip(ids, keep, strict=True)], [n * right for n in sizes], np.array([len(w) for w in wanted], np.int64) * right

    def align(self, texts: list[str], parts: int) -> tuple[list[np.ndarray], list[bytes], np.ndarray]:
        """Per text: tokens of both kinds, groups and links; per text: the groups as text; per link, in text order: its pair."""
        (one, other), sizes, length = self.encode(texts)
        ends_one, ends_other = np.cumsum(self.lengths[0][one]), np.cumsum(self.lengths[1][other])
        last_one = np.isin(ends_one, ends_other, assume_unique=True)
        last_other = np.isin(ends_other, ends_one, assume_unique=True)
        # Between two neighbouring ends of any kind lies the overlap of exactly one pair.
        cuts = np.sort(np.concatenate([ends_one, ends_other[~last_other]]))
        a, b = one[np.searchsorted(ends_one, cuts)].astype(np.uint64), other[np.searchsorted(ends_other, cuts)].astype(np.uint64)
        pairs = ((a % np.uint64(parts)) << _PART) | (a << _FIRST) | b
        text_ends = np.cumsum(length)
        within = lambda ends: np.diff(np.searchsorted(ends, text_ends, "right"), prepend=0)

        # The first side of a group comes before its second side.
        bounds_one, bounds_other = np.append(0, np.flatnonzero(last_one) + 1), np.append(0, np.flatnonzero(last_other) + 1)
        labels = np.empty(len(one) + len(other), np.int64)
        labels[np.arange(len(one)) + bounds_other[np.cumsum(last_one) - last_one]] = one * 3 + last_one
        labels[np.arange(len(other)) + bounds_one[np.cumsum(last_other) - last_other + 1] if len(other) else []] = other * 3 + 2 * last_other
        joined, offsets = _taken(self.labels, labels)
        stops = np.cumsum(sizes[0] + sizes[1])
        groups = [bytes(joined[start : max(start, end - 1)]) for start, end in zip(offsets[stops - sizes[0] - sizes[1]], offsets[stops], strict=True)]
        return [*sizes, within(ends_one[last_one]), within(cuts)], groups, pairs


def _taken(values: pa.Array, at: np.ndarray) -> tuple[memoryview, np.ndarray]:
    """The chosen texts as one, and where each begins."""
    taken = values.take(pa.array(at))
    offsets, data = taken.buffers()[1:]
    return memoryview(data or b"").cast("B"), np.frombuffer(offsets, np.int64, len(at) + 1) if len(at) else np.zeros(1, np.int64)


def _blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``BLOCK_BYTES`` of text, or one longer text."""
    size = np.cumsum([len(t.as_py() or "") for t in batch.column("text")])
    start = 0
    while start < len(size):
        before = size[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(size, before + BLOCK_BYTES, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def _write_runs(files, parts: int, digest: bool, schema: pa.Schema):
    """Task code: one row for each block, with its documents, their pairs and the runs of its distinct pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number = Aligner(*files.value), TaskContext.get().partitionId() << 32
        for block in (b for batch in batches for b in _blocks(batch)):
            counts, groups, pairs = aligner.align([t.as_py() or "" for t in block.column("text")], parts)
            groups = [sha256(g).hexdigest() if g else "" for g in groups] if digest else [g.decode() for g in groups]
            distinct, at = np.unique(pairs, return_inverse=True)
            held, times = np.unique(np.repeat(np.arange(len(block)), counts[3]) * max(1, len(distinct)) + at, return_counts=True)
            owner, pair = np.divmod(held, max(1, len(distinct)))
            texts = np.bincount(pair, minlength=len(distinct)).astype(np.uint32)
            frames, bounds = [], np.searchsorted(distinct, np.arange(parts + 1, dtype=np.uint64) << _PART)
            for part in np.flatnonzero(np.diff(bounds)):
                cuts = [*range(bounds[part], bounds[part + 1], FRAME), bounds[part + 1]]
                frames.append({"part": part, "frames": [{"pairs": pack(distinct[i:j]), "texts": pack(texts[i:j])} for i, j in zip(cuts[:-1], cuts[1:], strict=True)]})
            docs = pa.StructArray.from_arrays([block.column("row"), *(pa.array(c, pa.int64()) for c in counts), pa.array(groups, schema.field("docs").type.value_type.field("groups").type)], fields=list(schema.field("docs").type.value_type))
            held = {"owners": pack(np.bincount(owner, minlength=len(block)).astype(np.uint32)), "pairs": pack(np.diff(pair, prepend=0).astype(np.int32)), "times": pack(times.astype(np.uint32))}
            yield pa.RecordBatch.from_arrays([
                pa.array([number], pa.int64()), pa.ListArray.from_arrays(pa.array([0, len(block)], pa.int32()), docs),
                pa.array([held], schema.field("held").type), pa.array([frames], schema.field("runs").type)], schema=schema)
            number += 1

    return run


def merged_counts(runs: list[list[dict]]) -> list[list[bytes]]:
    """Per run, in its order: twice the corpus-wide count of each pair, and one more if that is its first token's highest.

    The heap holds how far each run is loaded.  Frames are loaded where that is least, so
    what is held stays near ``MERGED`` pairs, however many runs there are.
    """
    waiting = [iter(r) for r in runs]
    loaded = [(np.zeros(0, np.uint64), np.zeros(0, np.uint32))] * len(runs)
    found: list[list[bytes]] = [[] for _ in runs]
    heap = [(0, i) for i in range(len(runs))]  # the first token up to which a run is loaded
    held, limit = 0, MERGED
    while held or heap:
        while heap and held < limit:
            i = heap[0][1]
            if frame := next(waiting[i], None):
                pairs, texts = unpack(frame["pairs"], np.uint64), unpack(frame["texts"], np.uint32)
                loaded[i] = np.concatenate([loaded[i][0], pairs]), np.concatenate([loaded[i][1], texts])
                held += len(pairs)
                heapq.heapreplace(heap, (int(pairs[-1] >> _FIRST), i))
            else:
                heapq.heappop(heap)
        whole = [np.searchsorted(p, np.uint64(heap[0][0]) << _FIRST) if heap else len(p) for p, _ in loaded]
        total = sum(whole)
        limit = held - total + MERGED  # one token's pairs may take more than usual
        if not total:
            continue
        pairs, at = np.unique(np.concatenate([p[:n] for (p, _), n in zip(loaded, whole, strict=True)]), return_inverse=True)
        counts = np.zeros(len(pairs), np.uint64)
        np.add.at(counts, at, np.concatenate([t[:n] for (_, t), n in zip(loaded, whole, strict=True)]).astype(np.uint64))
        first = pairs >> _FIRST
        starts = np.flatnonzero(np.append(True, first[1:] != first[:-1]))
        highest = np.repeat(np.maximum.reduceat(counts, starts), np.diff(np.append(starts, len(pairs))))
        seen = np.split((counts * np.uint64(2) + (counts == highest))[at], np.cumsum(whole)[:-1])
        for i, values in enumerate(seen):
            if len(values):
                found[i].append(pack(values))
                loaded[i] = loaded[i][0][whole[i]:], loaded[i][1][whole[i]:]
        held -= total
    return found


def _merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task code over runs sorted by part: the counts of each run's pairs."""

    def merged(part: int, blocks: list[int], runs: list[list[dict]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(blocks, pa.int64()), pa.array([part] * len(blocks), pa.int32()), pa.array(merged_counts(runs), pa.list_(pa.binary()))], ["block", "part", "counts"])

    part, blocks, runs = None, [], []
    for batch in batches:
        for row in batch.to_pylist():
            if row["part"] != part and runs:
                yield merged(part, blocks, runs)
                blocks, runs = [], []
            part = row["part"]
            blocks.append(row["block"]), runs.append(row["frames"])
    if runs:
        yield merged(part, blocks, runs)


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task code over blocks: their documents with the counts of their links."""
    for batch in batches:
        for i in range(len(batch)):
            docs, held = batch.column("docs").slice(i, 1).flatten(), batch.column("held")[i].as_py()
            seen = [unpack(c, np.uint64) for run in sorted(batch.column("seen")[i].as_py() or [], key=lambda r: r["part"]) for c in run["counts"]]
            seen = np.concatenate(seen or [np.zeros(0, np.uint64)]).astype(np.int64)
            owners, pairs, times = unpack(held["owners"], np.uint32), np.cumsum(unpack(held["pairs"], np.int32)), unpack(held["times"], np.uint32)
            stops = np.cumsum(owners, dtype=np.int64)
            sums = [np.diff(np.append(0, np.cumsum(times * v[pairs]))[stops], prepend=0) for v in (seen & 1, seen >> 1)] if len(stops) else [[], []]
            yield pa.RecordBatch.from_arrays([*docs.flatten(), *(pa.array(s, pa.int64()) for s in sums)], [*(f.name for f in docs.type), "n_best", "count_sum"])


def align_tokens(docs: DataFrame, vocabulary: str, pieces: str, text: str = "text", carry: list[str] | None = None, digest: bool = False) -> DataFrame:
    """Per row: ``row`` (its columns, or those in ``carry``), ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups``, ``n_best``, ``count_sum``.

    ``vocabulary`` is the file of a byte-level BPE, which reads the text after a space, and ``pieces`` that of a SentencePiece
    model, which adds the space itself.  Special tokens in a text are ordinary text.
    ``groups`` lists the tokens of both as ``a1,a2|b1;a3|b2,b3``, or is the SHA-256 of that list with ``digest``, since the list is longer than the text.
    A pair's count is the number of rows that link it.  ``n_best`` is the number of links whose count is the highest of their first token, and
    ``count_sum`` adds up the counts of all links.  Null and empty texts, and those whose tokens do not give back their bytes, have zeros and an empty list.
    """
    spark = docs.sparkSession
    contents = []
    for path in (vocabulary, pieces):
        with open(path, "rb") as file:
            contents.append(file.read())
    files = spark.sparkContext.broadcast(contents)  # some megabytes, whatever the corpus
    parts = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 << 16)
    source = docs.select(F.struct(*(docs.columns if carry is None else carry)).alias("row"), F.col(text).alias("text"))
    row = source.schema["row"]
    doc = T.StructType([row, *T.StructType.fromDDL(_FINDINGS).fields])
    blocks = T.StructType([
        T.StructField("block", T.LongType()), T.StructField("docs", T.ArrayType(doc)),
        *T.StructType.fromDDL("held struct<owners: binary, pairs: binary, times: binary>, runs array<struct<part: int, frames: array<struct<pairs: binary, texts: binary>>>>").fields])
    written = cut_lineage(source.mapInArrow(_write_runs(files, parts, digest, to_arrow_schema(blocks)), blocks))
    runs = written.select("block", F.explode("runs").alias("run")).select("block", "run.part", "run.frames")
    counts = runs.repartition(parts, "part").sortWithinPartitions("part", "block").mapInArrow(_merge_runs, "block long, part int, counts array<binary>")
    seen = counts.groupBy("block").agg(F.collect_list(F.struct("part", "counts")).alias("seen"))
    result = T.StructType([*doc.fields, *T.StructType.fromDDL("n_best long, count_sum long").fields])
    return written.select("block", "docs", "held").join(seen, "block", "left").select("docs", "held", "seen").mapInArrow(_add_up, result)
