"""Collocations: phrases whose words stand together more often than their parts would suggest.

Prefix polynomials give every word and every run of words a fingerprint without building its text.  A phrase can only be
frequent if its parts are, so phrases of two words are counted first, and longer ones only where all their
pairs of words may be frequent.  What may be frequent is a bit table of fixed size.  When it fills up, more phrases are counted than need be, but none is lost.

Only frequent phrases are written out: each block cuts one text for a fingerprint, at the place of its first occurrence, and
checks a second fingerprint of all others.  A task sums up its blocks and sends each text once, packed with its neighbours in order.
The final counts are those of texts, so collisions do not change them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from farebox.llm.packing import pack, unpack
from farebox.llm.words import mixed, utf8_texts

#: Words of the longest phrase, text bytes of a block, and the bits of a fingerprint that number its place in the bit table.
LONGEST, BLOCK_BYTES, TABLE_BITS = 4, 4 << 20, 27
#: Words that are hashed at once: each of their letters takes some fifty bytes meanwhile.
WORDS_AT_ONCE = 1 << 16
#: Phrases that are cut out at once (each of their letters takes some thirty bytes meanwhile), and phrases that a task gathers before it sums up their counts.
PHRASES_AT_ONCE, MOST_TEXTS = 1 << 14, 1 << 19
#: Bits of a fingerprint that are shuffled (fewer compress better, and the last pass sorts out what collides), and distinct phrases that a task holds.
SHORT_BITS, MOST_HELD = 48, 3 << 20
#: Punctuation and line ends separate pieces, a blank or tab separates words, and A-Z become small.
_FOLD = bytes(10 if c in b".,;:!?\n\x0b\x0c\r" else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))
_BASES = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93], np.uint64)


class Polynomials:
    """Hashes of any stretches of a sequence, from the prefix sums of its values times the powers of a base."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.powers = self.inverses = np.ones(1, np.uint64)

    def hash(self, values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        if len(self.powers) <= len(values):
            self.powers, self.inverses = (np.cumprod(np.append(np.uint64(1), np.full(len(values), b, np.uint64))) for b in (self.base, self.inverse))
        prefix = np.append(np.uint64(0), np.cumsum(values * self.powers[: len(values)]))
        return mixed((prefix[stops] - prefix[starts]) * self.inverses[starts])


class Block:
    """The words of some texts of one language, and fingerprints of their phrases."""

    def __init__(self, texts: list[bytes], language: int, polynomials: Polynomials):
        self.text = b"\n".join(texts).translate(_FOLD)
        letters = np.frombuffer(self.text, np.uint8)
        gap = np.concatenate([[True], (letters == 32) | (letters == 10), [True]])
        self.starts, self.stops = np.flatnonzero(gap[:-1] & ~gap[1:]), np.flatnonzero(~gap[:-1] & gap[1:])
        self.piece = np.searchsorted(np.flatnonzero(letters == 10), self.starts)
        self.words = np.empty(len(self.starts), np.uint64)
        for i in range(0, len(self.starts), WORDS_AT_ONCE):
            starts, stops = self.starts[i : i + WORDS_AT_ONCE], self.stops[i : i + WORDS_AT_ONCE]
            values = letters[starts[0] : stops[-1]].astype(np.uint64) + np.uint64(1)
            self.words[i : i + WORDS_AT_ONCE] = polynomials.hash(values, starts - starts[0], stops - starts[0]) ^ np.uint64(language)
        self.polynomials = polynomials

    def phrases(self, size: int) -> np.ndarray:
        """Where phrases of ``size`` words begin: all within one piece."""
        return np.flatnonzero(self.piece[size - 1 :] == self.piece[: max(0, len(self.piece) - size + 1)])

    def fingerprints(self, at: np.ndarray, size: int) -> np.ndarray:
        return self.polynomials.hash(self.words, at, at + size) if size > 1 else mixed(self.words[at])

    def texts(self, at: np.ndarray, size: int) -> pa.Array:
        """The phrases of ``size`` words that begin at ``at``, with one blank between words."""
        letters, cut = np.frombuffer(self.text, np.uint8), [pa.array([], pa.string())]
        for i in range(0, len(at), PHRASES_AT_ONCE):
            words = at[i : i + PHRASES_AT_ONCE, None] + np.arange(size)
            lengths = self.stops[words] - self.starts[words]
            lengths[:, :-1] += 1  # a blank follows each word but the last
            ends = np.cumsum(lengths)
            places = np.arange(ends[-1]) + np.repeat(self.starts[words].ravel() - ends + lengths.ravel(), lengths.ravel())
            offsets = np.append(0, ends[size - 1 :: size]).astype(np.int32)
            cut.append(pa.StringArray.from_buffers(len(words), pa.py_buffer(offsets), pa.py_buffer(letters[places])))
        return pa.concat_arrays(cut)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Texts of one language, about ``BLOCK_BYTES`` at once."""
    for batch in batches:
        held: dict[str, list[bytes]] = {}
        size = Counter()
        for lang, text in zip(batch.column("lang").to_pylist(), utf8_texts(batch.column("text")), strict=True):
            held.setdefault(lang, []).append(text)
            size[lang] += len(text)
            if size[lang] > BLOCK_BYTES:
                yield lang, held.pop(lang)
                size[lang] = 0
        yield from held.items()


def _slots(fingerprints: np.ndarray) -> np.ndarray:
    return (fingerprints >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _maybe(table: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Whether the table has the fingerprints."""
    slots = _slots(fingerprints)
    return (table[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1


def _frequent_places(block: Block, size: int, table: np.ndarray | None, known: int) -> tuple[np.ndarray, np.ndarray]:
    """Where phrases of ``size`` words begin whose parts of ``known`` words may all be frequent, and their fingerprints."""
    at = block.phrases(size)
    if table is not None:
        parts = block.phrases(known)
        frequent = np.zeros(len(block.words) + 1, bool)
        frequent[parts] = _maybe(table, block.fingerprints(parts, known))
        for i in range(size - known + 1):
            at = at[frequent[at + i]]
    return at, block.fingerprints(at, size)


def _summed(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct numbers of several lists, in order, with the sums of their counts."""
    distinct, at = np.unique(np.concatenate([n for n, _ in held]), return_inverse=True)
    total = np.zeros(len(distinct), np.int64)
    np.add.at(total, at, np.concatenate([t for _, t in held]))
    return distinct, total


def _count(table, known: int, sizes: list[int], parts: int):
    """Task code: how often each phrase occurs in the task's texts, as packed runs of short fingerprints for each part of their range."""

    def packed(held: list) -> pa.RecordBatch:
        numbers, times = _summed(held)
        bounds = np.searchsorted(numbers, [(p << SHORT_BITS) // parts for p in range(parts + 1)])
        rows = [(p, pack(np.diff(numbers[i:j], prepend=np.uint64(0))), pack(times[i:j])) for p, (i, j) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)) if i < j]
        part, numbers, times = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(numbers, pa.binary()), pa.array(times, pa.binary())], ["part", "numbers", "times"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        polynomials, held, size = Polynomials(int(_BASES[0])), [], 0
        for lang, texts in _blocks(batches):
            block = Block(texts, xxh3_64_intdigest(lang), polynomials)
            found = np.concatenate([_frequent_places(block, s, table and table.value, known)[1] for s in sizes])
            held.append(np.unique(found >> np.uint64(64 - SHORT_BITS), return_counts=True))
            size += len(held[-1][0])
            if size > MOST_HELD:
                yield packed(held)
                held, size = [], 0
        if held:
            yield packed(held)

    return run


def _frequent(least: int):
    """Task code over runs sorted by part: the places in the bit table of phrases that occur often enough."""

    def slots(held: list) -> pa.RecordBatch:
        numbers, times = _summed(held)
        return pa.RecordBatch.from_arrays([pa.array((numbers[times >= least] >> np.uint64(SHORT_BITS - TABLE_BITS)).astype(np.int64))], ["slot"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["part"] != part and held:
                    yield slots(held)
                    held = []
                part = row["part"]
                held.append((np.cumsum(unpack(row["numbers"], np.uint64)), unpack(row["times"], np.int64)))
                if sum(len(n) for n, _ in held[1:]) > MOST_HELD:
                    held = [_summed(held)]
        if held:
            yield slots(held)

    return run


def _write_out(table):
    """Task code: the texts of all phrases that may be frequent, with their fingerprint and count in a block; the empty phrase counts all words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        polynomials, others = (Polynomials(int(b)) for b in _BASES)
        for lang, texts in _blocks(batches):
            block, other = Block(texts, xxh3_64_intdigest(lang), polynomials), Block(texts, 0, others)
            found = [(0, pa.array([""]), np.array([len(block.words)]), np.zeros(1, np.uint64))]
            for size in range(1, LONGEST + 1):
                at = block.phrases(size)
                fingerprints = block.fingerprints(at, size)
                wanted = _maybe(table.value, fingerprints)
                at, fingerprints = at[wanted], fingerprints[wanted]
                check = other.fingerprints(at, size)
                while len(at):  # once, unless fingerprints collide
                    distinct, first, same = np.unique(fingerprints, return_index=True, return_inverse=True)
                    alike = check == check[first][same]
                    found.append((size, block.texts(at[first], size), np.bincount(same[alike], minlength=len(first)), distinct))
                    at, fingerprints, check = at[~alike], fingerprints[~alike], check[~alike]
            for size, phrases, times, fingerprints in found:
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(phrases)), pa.repeat(pa.scalar(size, pa.int32()), len(phrases)), phrases, pa.array(times, pa.int64()), pa.array(fingerprints)],
                    ["lang", "size", "phrase", "times", "fingerprint"])

    return run


def _merged(held: list[pa.Table]) -> pa.Table:
    """Distinct phrases of several tables, with the sums of their counts."""
    sums = pa.concat_tables(held).group_by(["lang", "phrase"], use_threads=False).aggregate([("times", "sum"), ("fingerprint", "min")])
    return sums.select(["lang", "phrase", "times_sum", "fingerprint_min"]).rename_columns(["lang", "phrase", "times", "fingerprint"])


def _pack_texts(table, parts: int):
    """Task code: the phrases that :func:`_write_out` finds, each once for the task, as packed runs in order of text for each language and part."""

    def packed(phrases: pa.Table) -> pa.RecordBatch:
        part = pa.array((phrases["fingerprint"].to_numpy() % np.uint64(parts)).astype(np.int32))
        phrases = phrases.append_column("part", part).sort_by([("lang", "ascending"), ("part", "ascending"), ("phrase", "ascending")]).combine_chunks()
        lang, part = phrases["lang"].combine_chunks(), phrases["part"].to_numpy()
        code = lang.dictionary_encode().indices.to_numpy()
        bounds = np.flatnonzero(np.concatenate([[True], (code[1:] != code[:-1]) | (part[1:] != part[:-1]), [True]]))
        texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), phrases["phrase"].combine_chunks()), "\n")  # no phrase has a line end
        times = phrases["times"].to_numpy()
        return pa.RecordBatch.from_arrays(
            [lang.take(pa.array(bounds[:-1])), pa.array(part[bounds[:-1]]), pa.array([pack(np.frombuffer(t.as_buffer(), np.uint8)) for t in texts], pa.binary()),
             pa.array([pack(times[i:j]) for i, j in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())], ["lang", "part", "phrases", "times"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, fresh = [], 0
        for found in _write_out(table)(batches):
            held.append(pa.Table.from_batches([found]).drop_columns("size"))
            fresh += len(found)
            if fresh > MOST_TEXTS:
                held, fresh = [_merged(held)], 0
                if len(held[0]) > 2 * MOST_TEXTS:
                    yield packed(held.pop())
        if held:
            yield packed(_merged(held))

    return run


def _frequent_texts(least: int):
    """Task code over the packed phrases of whole parts: those that occur often enough, and the empty ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, fresh = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                phrases = pc.split_pattern(pa.array([unpack(row["phrases"], np.uint8).tobytes().decode()]), "\n").flatten()
                times = pa.array(unpack(row["times"], np.int64))
                held.append(pa.table({"lang": pa.repeat(row["lang"], len(times)), "phrase": phrases, "times": times, "fingerprint": pa.repeat(pa.scalar(0, pa.uint64()), len(times))}))
                fresh += len(times)
                if fresh > MOST_TEXTS:
                    held, fresh = [_merged(held)], 0
        if held:
            found = _merged(held)
            found = found.filter(pc.or_(pc.greater_equal(found["times"], least), pc.equal(found["phrase"], "")))
            size = pc.if_else(pc.equal(found["phrase"], ""), 0, pc.add(pc.count_substring(found["phrase"], " "), 1)).cast(pa.int32())
            yield from found.append_column("size", size).select(["lang", "size", "phrase", "times"]).to_batches(max_chunksize=10_000)

    return run


def frequent_phrases(docs: DataFrame, least: int = 30, text: str = "text", lang: str = "lang") -> DataFrame:
    """``lang``, ``size``, ``phrase`` and ``times`` of every phrase of 1 to 4 words that occurs ``least`` times; and of the empty phrase, which counts all words.

    Phrases do not cross punctuation or line ends.  Overlapping occurrences count.  A null language is ``und``; null texts have no words.
    """
    context = docs.sparkSession.sparkContext
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    source = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    bits = np.zeros(1 << TABLE_BITS - 3, np.uint8)
    table, known = None, 0
    for sizes in ([1], [2], [3, 4]):
        runs = source.mapInArrow(_count(table, known, sizes, parts), "part int, numbers binary, times binary").repartition("part").sortWithinPartitions("part")
        slot = F.col("slot") + 1  # the bitmap functions count from 1
        maps = runs.mapInArrow(_frequent(least), "slot long").groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
        for row in maps.toArrow().to_pylist():  # at most 2 ** TABLE_BITS bits
            bits.reshape(-1, 4096)[row["bucket"] - 1] |= np.frombuffer(row["bits"], np.uint8)
        table, known = context.broadcast(bits.copy()), sizes[0]
    parts //= 4  # long runs pack better
    texts = source.mapInArrow(_pack_texts(table, parts), "lang string, part int, phrases binary, times binary").repartitionById(parts, "part")
    return texts.mapInArrow(_frequent_texts(least), "lang string, size int, phrase string, times long")


def collocations(phrases: DataFrame, top: int = 2000, covered_percent: int = 80) -> DataFrame:
    """The first ``top`` collocations of each language, for ``phrases`` as from :func:`frequent_phrases`.

    A phrase of ``a`` occurrences that is cut into parts of ``l`` and ``r`` occurrences scores 2,000,000 * a / (l + r), rounded
    down; the cut with the lowest score counts, and of equal ones the first.  Phrases that occur in a longer one at least ``covered_percent`` of the time are left to that.
    Ranks go by score, occurrences and text.  ``n`` counts all words of the language.
    """
    words = F.split("phrase", " ")
    joined = lambda start, size: F.array_join(F.slice(words, start, size), " ")
    several = phrases.filter("size >= 2").select("lang", "size", "phrase", F.col("times").alias("a"))
    parts = phrases.filter("size >= 1").select("lang", F.col("phrase").alias("part"), "times")
    cuts = several.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("*", joined(F.lit(1), F.col("k")).alias("left"), joined(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    cuts = cuts.join(parts.select("lang", F.col("part").alias("left"), F.col("times").alias("l")), ["lang", "left"])
    cuts = cuts.join(parts.select("lang", F.col("part").alias("right"), F.col("times").alias("r")), ["lang", "right"])
    exact = lambda column: F.col(column).cast("decimal(20,0)")
    score = F.expr("cast((cast(a as decimal(28,0)) * 2000000) div (cast(l as decimal(20,0)) + r) as bigint)")
    lowest = cuts.select("lang", "size", "phrase", "a", F.struct(score.alias("score"), "k", "l", "r").alias("cut")).groupBy("lang", "size", "phrase", "a").agg(F.min("cut").alias("cut"))
    # Parts of two words or more inside longer phrases, with the count of the most frequent of these.
    inner = several.filter("size > 2").select("lang", "a", "size", "phrase", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("width"))
    inner = inner.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("width") + 1)).alias("start"))
    covering = inner.select("lang", joined(F.col("start"), F.col("width")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = lowest.join(covering, ["lang", "phrase"], "left").filter(F.coalesce(exact("longer"), F.lit(0)) * 100 < exact("a") * covered_percent)
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top)
    total = phrases.filter("size = 0").select("lang", F.col("times").alias("n"))
    return ranked.join(total, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
