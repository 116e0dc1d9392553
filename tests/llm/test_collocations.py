"""Collocations against a count of every phrase; the texts are random words made up for the test."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np

from farebox.llm import collocations as module
from farebox.llm.collocations import collocations, frequent_phrases
from farebox.session import cut_lineage

SCHEMA = "lang string, text string, times long, phrase string"


def made_up_rows() -> list[tuple]:
    rng = random.Random(2)
    words = ["a", "bé", "C", "dd", "e\x1c", "ß", "x" * 300]
    rows = []
    for i in range(300):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ", ", "\n", "\x0b"]) for _ in range(rng.randint(0, 60)))
        rows.append((rng.choice(["en", "en", "de", None]), text, 1, "p"))
    rows += [("en", None, 1, "p"), ("en", "", 1, "p"), ("en", ".,;:!? \n", 1, "p"), ("fr", None, 1, None), ("en", "dd " * 20_000, 1, "p"), rows[0], rows[0]]
    return rows


def expected(rows: list[tuple], least: int, top: int) -> list[tuple]:
    times, total = defaultdict(Counter), Counter()
    for lang, text, *_ in rows:
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 5):
                times[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    ranked = []
    for lang, f in times.items():
        several = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        found = []
        for phrase, a in several.items():
            inside = lambda longer: len(longer) > len(phrase) and any(longer[i : i + len(phrase)] == phrase for i in range(len(longer)))
            if not any(100 * b >= 80 * a for longer, b in several.items() if inside(longer)):
                score, k = min((2_000_000 * a // (f[phrase[:k]] + f[phrase[k:]]), k) for k in range(1, len(phrase)))
                found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        ranked += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(ranked)


def test_collocations_equal_a_count_of_every_phrase(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_BYTES", 5000)
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    for least, top in ((30, 2000), (5, 7)):
        found = collocations(cut_lineage(frequent_phrases(docs, least)), top)
        assert sorted(map(tuple, found.collect())) == expected(rows, least, top)


def test_fingerprints_that_collide_do_not_change_the_counts(spark, monkeypatch):
    # Most phrases share one of few fingerprints; tasks take the code from this process's function, so it is run here.
    import pyarrow as pa

    table = np.full(1 << module.TABLE_BITS - 3, 255, np.uint8)
    honest = module.Polynomials.hash
    monkeypatch.setattr(module.Polynomials, "hash", lambda self, *a: honest(self, *a) % np.uint64(3) if self.base == int(module._BASES[0]) else honest(self, *a))
    shared = type("Shared", (), {"value": table})
    batch = pa.RecordBatch.from_pydict({"lang": ["en"], "text": ["a b c a b, d a b"]})
    found = {(r["size"], r["phrase"]): r["times"] for out in module._write_out(shared)(iter([batch])) for r in out.to_pylist()}
    assert found[1, "a"] == 3 and found[2, "a b"] == 3 and found[2, "d a"] == 1 and found[3, "b c a"] == 1 and found[0, ""] == 8
    assert (2, "b d") not in found


def test_a_task_sends_each_phrase_once(monkeypatch):
    # A phrase that many blocks share is sent by the task, not by each block; the texts are made up for the test.
    import pyarrow as pa

    monkeypatch.setattr(module, "BLOCK_BYTES", 50)
    shared = type("Shared", (), {"value": np.full(1 << module.TABLE_BITS - 3, 255, np.uint8)})
    batch = pa.RecordBatch.from_pydict({"lang": ["en", "de"] * 100, "text": ["some words  made\tup, some words of a test"] * 200})
    for most in (module.MOST_TEXTS, 100):
        monkeypatch.setattr(module, "MOST_TEXTS", most)
        sent = list(module._pack_texts(shared, 3)(iter([batch])))
        assert sum(len(s) for s in sent) <= 2 * 3
        found = [tuple(r.values()) for out in module._frequent_texts(200)(iter(sent)) for r in out.to_pylist()]
        assert sorted(found) == sorted((lang, *p) for lang in ("en", "de") for p in [(0, "", 900), (1, "some", 200), (1, "words", 200), (2, "some words", 200)])


def test_memory_of_a_block_does_not_follow_its_letters():
    texts = [b"some words made up for the test, each text the same " * 40] * 2000
    tracemalloc.start()
    block = module.Block(texts, 7, module.Polynomials(3))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 35 * len(block.text)
    alone = module.Block(texts[:1], 7, module.Polynomials(3))
    assert (block.words.reshape(2000, -1) == alone.words).all()


def test_no_documents(spark):
    assert collocations(cut_lineage(frequent_phrases(spark.createDataFrame([], SCHEMA)))).count() == 0
