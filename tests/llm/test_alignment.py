"""Token alignment against both tokenizers' own libraries and a walk over every token; the texts are made up for the test."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from farebox.llm import alignment as module
from farebox.llm.alignment import align_tokens, merged_counts

SCHEMA = "doc_id long, text string, n_a string, docs int, block int"


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def made_up_rows() -> list[tuple]:
    rng = random.Random(6)
    parts = ["the", " house", "strasse", "Straße ", "  ", "\n", "\t", "été", "𝄞", "日本語", "<|endoftext|>", "</s>", "<0x41>", "12345", "don't", "▁", "ﬁ", "\x00", "é", "?!", " "]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(150)]
    texts += [None, "", " ", "a", "▁", texts[0], texts[0], "the house " * 3000, "x" * 3000]
    return [(i if i % 9 else None, t, "n", 1, 2) for i, t in enumerate(texts)]


def aligned(text: str | None, one: Tokenizer, other: sentencepiece.SentencePieceProcessor, tokens: dict[int, bytes]):
    """Tokens of both kinds, groups as text, and linked pairs; or nothing if the bytes differ."""
    if not text:
        return None
    a, b = one.encode(" " + text, add_special_tokens=False).ids, other.encode(text)
    pieces = [bytes([int(p[3:5], 16)]) if other.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [other.id_to_piece(i)]]
    wanted = (" " + text).encode()
    if b"".join(tokens[i] for i in a) != wanted or b"".join(pieces) != wanted:
        return None
    owner_a = [k for k, i in enumerate(a) for _ in tokens[i]]
    owner_b = [k for k, p in enumerate(pieces) for _ in p]
    links = sorted(set(zip(owner_a, owner_b, strict=True)))
    groups, start = [], (0, 0)
    for at in range(1, len(wanted) + 1):
        if at == len(wanted) or owner_a[at] != owner_a[at - 1] and owner_b[at] != owner_b[at - 1]:
            end = owner_a[at - 1] + 1, owner_b[at - 1] + 1
            groups.append("|".join(",".join(map(str, ids[i:j])) for ids, i, j in zip((a, b), start, end, strict=True)))
            start = end
    return a, b, groups, [(a[i], b[j]) for i, j in links]


def test_alignment_equals_a_walk_over_every_token(spark, files, monkeypatch):
    import json

    monkeypatch.setattr(module, "BLOCK_BYTES", 2000)
    one, other = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    one.encode_special_tokens = True
    with open(files[0]) as file:
        tokens = {i: t for t, i in module.byte_tokens(json.load(file)).items()}
    found = align_tokens(spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3), *files).collect()
    expected = [aligned(r.row.text, one, other, tokens) for r in found]
    counts = Counter(pair for e in expected if e for pair in set(e[3]))
    best = {}
    for (a, _), n in counts.items():
        best[a] = max(n, best.get(a, 0))
    assert sum(e is None for e in expected) > 3 and len(found) == len(made_up_rows())
    for r, e in zip(found, expected, strict=True):
        if e is None:
            assert tuple(r)[1:] == (0, 0, 0, 0, "", 0, 0)
        else:
            a, b, groups, links = e
            assert tuple(r)[1:] == (len(a), len(b), len(groups), len(links), ";".join(groups), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links))


def test_runs_merge_alike_however_little_is_held(monkeypatch):
    rng = random.Random(1)
    held = [sorted({(rng.randrange(5) << 24) | rng.randrange(300) for _ in range(rng.randrange(400))}) for _ in range(9)]
    np = module.np
    pack = lambda pairs: [{"pairs": module.pack(np.array(pairs[i : i + 20], np.uint64)), "texts": module.pack(np.full(len(pairs[i : i + 20]), 2, np.uint32))} for i in range(0, len(pairs), 20)]
    total = Counter(p for pairs in held for p in pairs)
    best = {a: max(n for p, n in total.items() if p >> 24 == a) for a in range(5)}
    for most in (1, 100, 1 << 20):
        monkeypatch.setattr(module, "MERGED", most)
        found = merged_counts([pack(p) for p in held])
        for pairs, frames in zip(held, found, strict=True):
            assert [v for f in frames for v in module.unpack(f, np.uint64).tolist()] == [4 * total[p] + (total[p] == best[p >> 24]) for p in pairs]


def test_no_documents(spark, files):
    assert align_tokens(spark.createDataFrame([], SCHEMA), *files).count() == 0
