"""Near-duplicate documents: MinHash signatures in an LSH forest, confirmed on whole shingle sets.

Texts with equal shingle sets are one node from the start, so copies never
meet each other.  The signature of each node is cut into several trees.
A tree is a sorted order of the nodes, so the nodes that share the longest prefix stand next to each other.
Each node is a candidate with its next neighbours in
every order: with few where long prefixes agree, with more where prefixes are
short.  The links found so far join nodes into groups.

A dense region can hold many nodes between the two ends of a link.  Every node with more of the same prefix than it has
met is therefore crowded, and the crowded nodes are joined by their rare shingles.  Two similar texts cannot differ in all of these, so the join
needs no reach.  By then the neighbours' links have made groups, and pairs within a group are passed over, so a large group does not meet itself again.
Texts that are just not similar enough would still give pairs with the square of a crowd.  The parities of their shingles rule
most of them out: two sets differ in at least as many shingles as parities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.components import connected_components
from farebox.llm.words import shingle_hashes, split_words, utf8_texts, word_hashes
from farebox.session import stored

TREES, DEPTH, VALUES = 12, 8, 128
LEAST_PREFIX = 3
NEIGHBOURS, CLOSE_NEIGHBOURS = 8, 2
#: Bits of a shingle's hash that number its slot in the table of frequencies. Shingles that share a slot count as less rare, which costs time only.
SLOT_BITS = 20
#: Signature bits of 128 that may differ. Texts of similarity 0.75 differ in 16 on average, with a deviation of 3.7.
#: A similar pair differs in more with a probability of one in 100,000, and is then only found through other texts.
MOST_DIFFERENT_BITS = 34
#: Each shingle flips one of so many parities.  They tell sets of up to some 1,500 shingles apart; larger ones are left to the signature bits.
PARITY_BITS = 10

_FACTORS = np.random.default_rng(20240131).integers(0, 1 << 63, VALUES, np.uint64) * np.uint64(2) + np.uint64(1)


def _signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of ``VALUES`` hash functions over the shingles."""
    least = np.full(VALUES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 2048):
        np.minimum(least, np.multiply.outer(_FACTORS, shingles[at : at + 2048]).min(axis=1), out=least)
    return least


def _describe(width: int):
    """Task code: one row of set size, node, sketch and trees for each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, sketches, trees, parities = [], [], [], [], []
            for text in utf8_texts(batch.column("text")):
                shingles = np.unique(shingle_hashes(word_hashes(split_words(text)), width))
                sizes.append(len(shingles))
                if not len(shingles):
                    nodes.append(None), sketches.append(None), trees.append(None), parities.append(None)
                    continue
                least = _signature(shingles)
                nodes.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                sketches.append(np.packbits((least >> np.uint64(20)).astype(np.uint8) & 1).tobytes())
                trees.append((least[: TREES * DEPTH] >> np.uint64(12)).astype(np.uint32).tobytes())
                parities.append(np.packbits(np.bincount((shingles >> np.uint64(64 - PARITY_BITS)).astype(np.int64), minlength=1 << PARITY_BITS).astype(np.uint8) & 1).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("content"), pa.array(sizes, pa.int64()), *(pa.array(x, pa.binary()) for x in (nodes, sketches, trees, parities))],
                ["id", "content", "n_shingles", "node", "sketch", "trees", "parities"],
            )

    return run


def describe_texts(docs: DataFrame, doc_id: str, text: str, width: int) -> DataFrame:
    """Per row: ``id``, ``content`` (a hash of the text), ``n_shingles``, ``node``, ``sketch``, ``trees``, ``parities``."""
    source = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("content"), F.col(text).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(_describe(width), f"id {kind}, content long, n_shingles long, node binary, sketch binary, trees binary, parities binary")


_ENTRY = ["tree", "prefix", "node", "sketch"]
_TYPES = {"bits": pa.int32(), "tree": pa.int32()}
_FOUND = "a binary, b binary, bits int, tree int, prefix binary, node binary, sketch binary"


def _different_bits(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.bitwise_count(one ^ other).sum(axis=-1)


def _ordered(one: np.ndarray, other: np.ndarray) -> list[pa.Array]:
    """The smaller and the larger node of each pair."""
    less = np.fromiter((x < y for x, y in zip(one, other, strict=True)), bool, len(one))
    return [pa.array(np.where(less, one, other), pa.binary()), pa.array(np.where(less, other, one), pa.binary())]


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task code over one sorted stretch: candidate pairs, crowded nodes, and the entries at both ends of the stretch.

    A node meets the next ``NEIGHBOURS`` entries with its first ``LEAST_PREFIX`` values, but only ``CLOSE_NEIGHBOURS``
    with its whole prefix.  Both ends of a pair that is passed over by these limits are crowded; they return as ``a`` without ``b``.
    The ends return as rows with a node, since their other neighbours are in another task.
    """
    schema = pa.schema([(n, _TYPES.get(n, pa.binary())) for n in ("a", "b", "bits", *_ENTRY)])
    reach = NEIGHBOURS + 1  # one more, to see whether the region goes on
    carried = None
    for batch in batches:
        if not batch.num_rows:
            continue
        if carried is None:
            yield _ends(batch.slice(0, reach), schema)
        fresh = len(carried) if carried is not None else 0
        table = pa.Table.from_batches([batch]) if carried is None else pa.concat_tables([carried, pa.Table.from_batches([batch])])
        n = len(table)
        tree = table["tree"].to_numpy()
        prefix = np.frombuffer(b"".join(table["prefix"].to_pylist()), np.uint32).reshape(n, DEPTH)
        sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(n, 2)
        node = np.array(table["node"].to_pylist(), object)
        differs = (prefix[1:] != prefix[:-1]) | (tree[1:] != tree[:-1])[:, None]
        region, whole = (np.append(0, np.cumsum(differs[:, :depth].any(axis=1))) for depth in (LEAST_PREFIX, DEPTH))
        crowded = np.zeros(n, bool)
        for step in range(1, min(reach, n - 1) + 1):
            same = region[step:] == region[:-step]
            if not same.any():
                break
            same[: max(0, fresh - step)] = False  # pairs that the last batch has given
            if step > CLOSE_NEIGHBOURS:
                passed = same if step > NEIGHBOURS else same & (whole[step:] == whole[:-step])
                crowded[:-step] |= passed
                crowded[step:] |= passed
                same = same & ~passed
            at = np.flatnonzero(same)
            bits = _different_bits(sketch[at + step], sketch[at])
            at, bits = at[bits <= MOST_DIFFERENT_BITS], bits[bits <= MOST_DIFFERENT_BITS]
            if len(at):
                yield _padded([*_ordered(node[at], node[at + step]), pa.array(bits, pa.int32())], schema)
        if crowded.any():
            yield _padded([pa.array(list(set(node[crowded])), pa.binary())], schema)
        carried = table.slice(max(0, n - reach))
    if carried is not None:
        for batch in carried.combine_chunks().to_batches():
            yield _ends(batch, schema)


def _padded(columns: list[pa.Array], schema: pa.Schema) -> pa.RecordBatch:
    """A batch with the first columns given and nulls in the others."""
    return pa.RecordBatch.from_arrays(columns + [pa.nulls(len(columns[0]), t) for t in schema.types[len(columns):]], schema=schema)


def _ends(batch: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
    none = [pa.nulls(batch.num_rows, schema.field(n).type) for n in ("a", "b", "bits")]
    return pa.RecordBatch.from_arrays(none + [batch.column(n) for n in _ENTRY], schema=schema)


def candidate_pairs(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct pairs ``a`` < ``b`` of nodes that are neighbours in a tree, with the differing sketch ``bits``; and the crowded nodes."""
    entries = nodes.select("node", "sketch", "trees", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")).select(
        "tree", F.substring("trees", F.col("tree") * DEPTH * 4 + 1, F.lit(DEPTH * 4)).alias("prefix"), "node", "sketch")
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["tree", "prefix", "node"]
    found = stored(entries.repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInArrow(_neighbours, _FOUND))
    # The ends of the stretches are a few rows for each task; one more sort brings those of adjacent tasks together.
    ends = found.filter("node IS NOT NULL").select(*_ENTRY).distinct()
    across = stored(ends.repartition("tree").sortWithinPartitions(*order).mapInArrow(_neighbours, _FOUND))
    found = found.unionByName(across).filter("a IS NOT NULL")
    pairs = found.filter("b IS NOT NULL").groupBy("a", "b").agg(F.min("bits").alias("bits"))
    return pairs, found.filter("b IS NULL").select(F.col("a").alias("node")).distinct()


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _count_slots(width: int):
    """Task code: in how many texts the shingles of each slot occur."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for text in utf8_texts(batch.column("text")):
                np.add.at(times, _slots(np.unique(shingle_hashes(word_hashes(split_words(text)), width))), 1)
        used = np.flatnonzero(times)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(times[used], pa.int64())], ["slot", "times"])

    return run


_RARE = "shingle long, size int, most int, group long, node binary, sketch binary, parities binary"


def _rare_shingles(width: int, percent: int, times: np.ndarray):
    """Task code: the rarest shingles of each text, as many as a similar text can lack and one more.

    All texts order their shingles alike, so the first one that two texts share has nothing shared before it.
    It thus bounds what they share, and with it the ``most`` shingles that a similar text can have.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles, sizes, most, rows = [], [], [], []
            for row, text in enumerate(utf8_texts(batch.column("text"))):
                found = np.unique(shingle_hashes(word_hashes(split_words(text)), width))
                found = found[np.argsort(times[_slots(found)], kind="stable")]
                n = len(found)
                largest = np.arange(n, 0, -1) * (100 + percent) // percent - n
                # A shingle that is alone in its slot is in no other text.
                wanted = (100 * largest >= percent * n) & (times[_slots(found)] > 1)
                shingles.append(found[wanted].view(np.int64)), most.append(largest[wanted])
                sizes.append(np.full(wanted.sum(), n)), rows.append(np.full(wanted.sum(), row))
            if rows:
                of = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(shingles)), *(pa.array(np.concatenate(x), pa.int32()) for x in (sizes, most)), *(batch.column(c).take(of) for c in ("group", "node", "sketch", "parities"))],
                    ["shingle", "size", "most", "group", "node", "sketch", "parities"])

    return run


def _sharing(percent: int):
    """Task code over texts sorted by shingle and size: pairs that share one, are of different groups and may be similar."""

    def pairs(table: pa.Table) -> Iterator[pa.RecordBatch]:
        shingle, size, most, group = (table[c].to_numpy() for c in ("shingle", "size", "most", "group"))
        starts = np.flatnonzero(np.append(True, shingle[1:] != shingle[:-1]))
        stops = np.append(starts[1:], len(shingle))
        mixed = np.flatnonzero(np.minimum.reduceat(group, starts) != np.maximum.reduceat(group, starts))
        if not len(mixed):
            return
        sketch, parities = (np.frombuffer(b"".join(table[c].to_pylist()), np.uint64).reshape(len(table), -1) for c in ("sketch", "parities"))
        node = np.array(table["node"].to_pylist(), object)
        one, other, held = [], [], 0
        for start, stop in zip(starts[mixed], stops[mixed], strict=True):
            sizes, limits, groups = size[start:stop], most[start:stop], group[start:stop]
            values, times = np.unique(groups, return_counts=True)
            largest = groups == values[times.argmax()]  # its members are met by the others only
            least, end = np.searchsorted(sizes, -(-percent * sizes // 100)), np.searchsorted(sizes, limits, "right")
            for i in np.flatnonzero(~largest & (end > least)):
                near = np.arange(least[i], end[i])
                near = near[(limits[near] >= sizes[i]) & (groups[near] != groups[i]) & (largest[near] | (near > i))] + start
                near = near[_different_bits(sketch[near], sketch[start + i]) <= MOST_DIFFERENT_BITS]
                near = near[_may_be_similar(percent, size[near] + size[start + i], parities[near], parities[start + i])]
                if len(near):
                    one.append(np.full(len(near), start + i)), other.append(near)
                    held += len(near)
                if held > 50_000:
                    yield batch_of(node, one, other)
                    one, other, held = [], [], 0
        if held:
            yield batch_of(node, one, other)

    def batch_of(node: np.ndarray, one: list[np.ndarray], other: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(_ordered(node[np.concatenate(one)], node[np.concatenate(other)]), ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            table = table if carried is None else pa.concat_tables([carried, table])
            shingle = table["shingle"].to_numpy()
            whole = int(np.searchsorted(shingle, shingle[-1]))  # the last shingle may go on in the next batch
            if whole:
                yield from pairs(table.slice(0, whole))
            carried = table.slice(whole)
        if carried is not None:
            yield from pairs(carried)

    return run


def pairs_by_rare_shingles(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Distinct pairs ``a`` < ``b`` of different ``group`` that include all similar ones, for ``node``, ``text``, ``sketch``, ``parities`` and ``group``."""
    counted = texts.select("text").mapInArrow(_count_slots(width), "slot long, times long").groupBy("slot").agg(F.sum("times").alias("times")).toArrow()
    times = np.zeros(1 << SLOT_BITS, np.int64)
    times[counted["slot"].to_numpy()] = counted["times"].to_numpy()
    rare = texts.mapInArrow(_rare_shingles(width, percent, times), _RARE)
    return rare.repartition("shingle").sortWithinPartitions("shingle", "size").mapInArrow(_sharing(percent), "a binary, b binary").distinct()


def _may_be_similar(percent: int, size: np.ndarray, parities: np.ndarray, other_parities: np.ndarray) -> np.ndarray:
    """Whether sets may be similar that have ``size`` shingles together: these differ in at most size * (100 - percent) / (100 + percent)."""
    return (100 + percent) * _different_bits(parities, other_parities) <= (100 - percent) * size


def _plausible(percent: int):
    """Task code: keep the pairs that their parities don't rule out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (np.frombuffer(b"".join(batch.column(f"parities_{end}").to_pylist()), np.uint64).reshape(len(batch), -1) for end in ("a", "b"))
            size = batch.column("n_shingles_a").to_numpy() + batch.column("n_shingles_b").to_numpy()
            yield batch.select(["a", "b"]).filter(pa.array(_may_be_similar(percent, size, one, other)))

    return run


def _confirm(width: int, percent: int):
    """Task code: keep the pairs whose whole shingle sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            last, one = None, None
            for left, right in zip(utf8_texts(batch.column("text_a")), utf8_texts(batch.column("text_b")), strict=True):
                if left != last:
                    last, one = left, np.unique(shingle_hashes(word_hashes(split_words(left)), width))
                other = np.unique(shingle_hashes(word_hashes(split_words(right)), width))
                shared = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * shared >= percent * (len(one) + len(other) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def confirm_pairs(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The ``pairs`` whose texts share at least ``percent`` of their joint shingles."""
    full = pairs.select("a", "b").join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
    full = full.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
    return full.mapInArrow(_confirm(width, percent), "a binary, b binary")


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 75,
                          doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``id``, ``content`` (a hash of the text), ``n_shingles``, ``component_id``, ``component_content`` and ``kept``.

    Two texts are linked if they share at least ``percent`` of the distinct
    shingles that either has.  ``component_id`` is the smallest id reachable
    by links, and ``component_content`` tells which text it stands for where ids repeat;
    ``kept`` marks the rows that carry the id.  A text of fewer than ``width`` words is one shingle.
    Texts without words are linked with nothing and kept.  A row without an id
    takes the component's smallest id, or null if no linked row has one; it is kept only in the latter case.

    Only links that can join two groups are confirmed: first a few for each text, then all neighbours in different groups, and at last
    the pairs of crowded regions that are still apart.
    """
    described = stored(describe_texts(docs, doc_id, text, width))
    worded = described.filter("node IS NOT NULL")
    nodes = stored(worded.groupBy("node").agg(
        F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "content")).alias("first"), *(F.first(c).alias(c) for c in ("n_shingles", "sketch", "trees", "parities"))))
    source = docs.select(F.struct(F.col(doc_id).isNull().alias("unnamed"), F.col(doc_id).alias("id"), F.xxhash64(text).alias("content")).alias("first"), F.col(text).alias("text"))

    def texts_of(wanted: DataFrame) -> DataFrame:
        wanted = wanted.join(nodes.select("node", "first"), "node")
        return stored(source.join(wanted, source["first"].eqNullSafe(wanted["first"])).groupBy("node").agg(F.first("text").alias("text")))

    def grouped(groups: DataFrame) -> DataFrame:
        return nodes.join(groups, "node", "left").select("node", "n_shingles", "sketch", "parities", F.xxhash64(F.coalesce("component", "node")).alias("group"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        return stored(confirm_pairs(pairs, texts_of(pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()), width, percent))

    pairs, crowded = candidate_pairs(nodes)
    ends = pairs.select(F.explode(F.array("a", "b")).alias("end"), "*")
    orders = [F.col("bits").cast("long"), F.xxhash64("a", "b"), F.xxhash64("b", "a")]
    chosen = ends.groupBy("end").agg(F.array(*[F.min(F.struct(o.alias("order"), "a", "b")) for o in orders]).alias("best"))
    first = stored(chosen.select(F.explode("best").alias("pair")).select("pair.a", "pair.b").distinct())
    links = confirmed(first)
    groups = connected_components(links)

    def apart(found: DataFrame) -> DataFrame:
        known = grouped(groups)
        for end in ("a", "b"):
            known_end = known.select(F.col("node").alias(end), *(F.col(c).alias(f"{c}_{end}") for c in ("group", "n_shingles", "parities")))
            found = found.join(known_end, end)
        return found.filter("group_a <> group_b").mapInArrow(_plausible(percent), "a binary, b binary").join(tried, ["a", "b"], "left_anti")

    tried = first
    for source_of_pairs in (lambda: pairs, lambda: pairs_by_rare_shingles(texts_of(crowded).join(grouped(groups), "node"), width, percent)):
        more = stored(apart(source_of_pairs()))
        found = confirmed(more)
        tried = tried.union(more)
        if not found.isEmpty():
            links = links.union(found)
            groups = connected_components(links)

    members = nodes.select("node", "first").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = members.groupBy("component").agg(F.min("first").alias("least"))
    found = stored(members.join(least, "component").select("node", "least"))
    alone = F.col("node").isNull()
    return described.join(found, "node", "left").select(
        "id", "content", "n_shingles",
        F.when(alone, F.col("id")).otherwise(F.col("least.id")).alias("component_id"),
        F.when(alone, F.col("content")).otherwise(F.col("least.content")).alias("component_content"),
    ).withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One row of each group of near-duplicates, with the input's columns; texts without words all stay."""
    groups = near_duplicate_groups(docs, doc_id=doc_id, text=text, **options)
    kept = groups.filter("n_shingles > 0 AND kept AND content <=> component_content").select("id", "content").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("row_id"), F.xxhash64(text).alias("row_content"))
    same = F.col("row_id").eqNullSafe(F.col("id")) & F.col("row_content").eqNullSafe(F.col("content"))
    worded = rows.join(kept, same).groupBy("row_id", "row_content").agg(F.first("row").alias("row"))
    wordless = docs.filter(F.coalesce(F.regexp_like(text, F.lit(r"\A[\x20\x09-\x0D]*\z")), F.lit(True)))
    return worded.select("row.*").unionByName(wordless)
