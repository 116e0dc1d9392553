"""Sharding, mixing, near-duplicates and decontamination against brute force over small rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from farebox.llm.decontamination import benchmark_passages, drop_contaminated
from farebox.llm.mixing import mix_copies, mix_sources
from farebox.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from farebox.llm.sharding import assign_shards, differencing, number_in_shards

# The texts below are random words made up for the tests.
SCHEMA = "doc_id long, text string, source string, row string, shard int"


def made_up_documents(seed: int = 3) -> list[tuple]:
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeüß", k=rng.randint(1, 6))) for _ in range(400)]
    base = [rng.choices(words, k=rng.randint(1, 160)) for _ in range(60)]
    texts = [" ".join(b) for b in base]
    for b in base:  # near copies with more and more words changed, on both sides of the threshold
        for changes in range(4):
            near = list(b)
            for _ in range(changes * len(near) // 60):
                near[rng.randrange(len(near))] = rng.choice(words).upper()
            texts.append("\n".join(near))
    texts += [None, None, "", " \t\n", "one", "ONE", "a b c d", "a b c d e", texts[0], texts[0], "x " * 30_000]
    rows = [(i, t, rng.choice(["s1", "s2", "é", None]), "r", 5) for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (None, texts[1], "s1", None, None), (None, "nobody else has this text", None, None, None), (7, "second text of a repeated id", "s2", "r", 1)]
    rng.shuffle(rows)
    return rows


def crowded_documents(seed: int = 5) -> list[tuple]:
    """Many variants of one text, each similar to some of the others and just not to the rest."""
    rng = random.Random(seed)
    base = [f"w{rng.randrange(10_000)}" for _ in range(150)]
    texts = []
    for i in range(500):
        near = list(base)
        for at in rng.sample(range(150), rng.randint(2, 5)):
            near[at] = f"v{i}"
        texts.append(" ".join(near))
    return [(i, t, "s1", "r", 5) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_documents(), SCHEMA)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("made_up", [made_up_documents, crowded_documents])
def test_near_duplicate_groups_equal_all_pairs(spark, made_up):
    docs = spark.createDataFrame(made_up(), SCHEMA)
    rows = docs.select("doc_id", "text").collect()
    sets = [shingles(r.text) for r in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            parent[root(i)] = root(j)
    members = defaultdict(list)
    for i in range(len(rows)):
        members[root(i)].append(rows[i].doc_id)
    least = {k: min((x for x in v if x is not None), default=None) for k, v in members.items()}
    expected = Counter((r.doc_id, len(sets[i]), least[root(i)], r.doc_id == least[root(i)]) for i, r in enumerate(rows))
    found = Counter(tuple(r) for r in near_duplicate_groups(docs).select("id", "n_shingles", "component_id", "kept").collect())
    assert found == expected


def test_one_row_of_each_near_duplicate_group_stays(docs):
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    groups = {(r.id, r.content): r for r in near_duplicate_groups(docs).collect()}
    left = [groups[r.doc_id, r.content] for r in kept.withColumn("content", F.xxhash64("text")).collect()]
    worded = Counter((r.component_id, r.component_content) for r in left if r.n_shingles)
    assert set(worded.values()) == {1}
    assert {r.component_id for r in left} == {r.component_id for r in groups.values()}


def test_all_rows_without_words_stay(spark):
    rows = [(None, "", "s", "r", 1), (None, None, "s", "r", 2), (5, " \t", "s", "r", 3), (5, " \t", "s", "r", 3), (6, "a b", "s", "r", 4), (6, "a b", "s", "r", 4), (7, "A b", "s", "r", 4)]
    assert sorted(map(str, drop_near_duplicates(spark.createDataFrame(rows, SCHEMA)).select("doc_id", "text").collect())) == sorted(
        ["Row(doc_id=None, text='')", "Row(doc_id=None, text=None)", *["Row(doc_id=5, text=' \\t')"] * 2, "Row(doc_id=6, text='a b')"])


def test_differencing_balances_better_than_dealing_in_order():
    rng = random.Random(1)
    sizes = [int(rng.paretovariate(1.2) * 100) for _ in range(500)]
    sums = Counter()
    for size, part in zip(sizes, differencing(sizes, 4), strict=True):
        sums[part] += size
    assert max(sums.values()) - min(sums.values()) <= 3
    assert differencing([], 4) == []
    assert sorted(differencing([5, 5, 5], 4)) != [0, 0, 0]


def test_shards_are_balanced_gapless_and_keep_copies_together(docs):
    sharded = number_in_shards(assign_shards(docs, 4)).collect()
    assert Counter((r.doc_id, r.text) for r in sharded) == Counter((r.doc_id, r.text) for r in docs.collect())
    slots, sizes, of_text = defaultdict(list), Counter(), defaultdict(set)
    for r in sharded:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += len((r.text or "").encode()) + 1
        of_text[r.text or ""].add(r.shard)
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    assert max(map(len, of_text.values())) == 1
    largest = max(len((r.text or "").encode()) + 1 for r in sharded)
    rest = sorted(sizes.values())[:-1]  # one text is larger than a shard's share
    assert sizes.most_common(1)[0][1] <= largest + 10 and max(rest) - min(rest) <= 10


def test_copies_beyond_a_shards_share_are_divided(spark):
    df = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 2000, "the same text").otherwise(F.concat(F.lit("text "), "id")).alias("text"))
    sizes = assign_shards(df, 8).groupBy("shard").agg(F.sum(F.octet_length("text") + 1).alias("n")).toPandas()["n"]
    assert len(sizes) == 8 and sizes.max() < 1.1 * sizes.min()


def test_mix_meets_the_targets(docs):
    rows = mix_copies(docs).collect()
    assert len(rows) == docs.count()
    size = Counter()
    for r in rows:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.row.text or ""))
        size[r.row.source] += r.size
    weights = dict(zip(sorted(size, key=lambda s: (s is None, s)), [5, 2, 1, 5], strict=True))
    total, target, open_ = 1.5 * sum(size.values()), {}, set(size)
    while open_:  # fill up the sources that cannot take their share, then share again
        level = (total - sum(target.values())) / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * level > 2 * size[s]}
        target |= {s: 2.0 * size[s] for s in full} if full else {s: weights[s] * level for s in open_}
        open_ = open_ - full if full else set()
    taken, largest = Counter(), Counter()
    for r in rows:
        assert math.isclose(r.target, target[r.row.source], rel_tol=1e-9) and 0 <= r.copies <= 2
        assert r.source_size == size[r.row.source]
        taken[r.row.source] += r.copies * r.size
        largest[r.row.source] = max(largest[r.row.source], r.size)
    for s in size:
        assert abs(taken[s] - target[s]) <= largest[s] + 1
    assert rows == mix_copies(docs.repartition(3)).collect() or Counter(map(str, rows)) == Counter(map(str, mix_copies(docs.repartition(3)).collect()))
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)


def benchmark_rows() -> list[tuple]:
    texts = [r[1] for r in made_up_documents() if r[1]]
    cut = lambda i, a, b: "; ".join(texts[i].split()[a:b]).upper().replace("Ü", "ü")
    return [(1, cut(0, 0, 30)), (2, cut(5, 3, 12)), (2, cut(5, 3, 12)), (10, "one"), (11, None), (12, "--- !"), (None, cut(9, 0, 25)), (13, "x " * 12)]


@pytest.mark.parametrize("block_bytes", [16 << 20, 60])
def test_benchmark_passages_equal_a_scan_of_every_position(spark, docs, block_bytes):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {(tuple(w[i : i + 10]), str(k) if k is not None else "") for k, t in benchmark_rows() if (w := split(t)) for i in range(max(1, len(w) - 9))}
    expected = Counter()
    for r in docs.collect():
        words, hit, items = split(r.text), set(), set()
        runs = defaultdict(list)
        for n in {len(w) for w, _ in windows}:
            for i in range(len(words) - n + 1):
                runs[tuple(words[i : i + n])].append(i)
        for w, item in windows:
            for i in runs.get(w, []):
                hit.update(range(i, i + len(w)))
                items.add(item)
        expected[r.doc_id, len(words), tuple(sorted(hit)), tuple(sorted(items))] += 1
    benchmark = spark.createDataFrame(benchmark_rows(), "item_id long, text string")
    found = benchmark_passages(docs, benchmark, block_bytes=block_bytes).collect()
    assert Counter((r.row.doc_id, r.n_words, tuple(r.hits), tuple(r["items"])) for r in found) == expected
    clean = drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == sum(n for k, n in expected.items() if not k[2])


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (near_duplicate_groups(none), drop_near_duplicates(none), number_in_shards(assign_shards(none)), mix_copies(none), benchmark_passages(none, benchmark)):
        assert result.count() == 0
    assert drop_contaminated(docs, benchmark).count() == docs.count()
