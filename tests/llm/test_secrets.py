"""Secrets against a plain search with every rule; all credentials are random characters made up for the test."""

from __future__ import annotations

import random
import re

from farebox.llm.secrets import RULES, Rule, find_secrets, trigram_query

SCHEMA = "doc_id long, text string, key string, rules string, spans int"


def made_up_rows() -> list[tuple]:
    rng = random.Random(4)
    chars = lambda letters, n: "".join(rng.choices(letters, k=n))
    lower, capital, digit = "abcdef", "ABCXYZ", "0123456789"
    parts = [
        lambda: "password = " + chars(lower + digit, rng.randint(3, 9)), lambda: "API_KEY':\"" + chars(capital + "/+", 8), lambda: "ToKeN: secret: " + chars(lower, 7),
        lambda: "token: abc: secret=" + chars(lower, 6), lambda: "apikey  =x", lambda: "AKIA" + chars(capital + digit, rng.randint(10, 20)), lambda: "AKIAKIA" + chars(capital, 15),
        lambda: chars(lower + digit, rng.randint(20, 30)), lambda: "é" + chars(digit, 24) + "g", lambda: "ghp_" + chars(lower + capital, 36), lambda: "xoxb-" + chars(digit + "-", 20),
        lambda: "-----BEGIN RSA PRIVATE KEY-----", lambda: "AIza" + chars(lower + "-_", 35), lambda: "eyJ" + chars(lower, 9) + ".eyJ" + chars(lower, 9) + "." + chars(lower, 9),
        lambda: "https://me:" + chars(lower, 5) + "@host/", lambda: "a word", lambda: "\n𝄞", lambda: "passwort", lambda: "key",
    ]
    texts = ["".join(rng.choice(parts)() + rng.choice(["", " ", ", "]) for _ in range(rng.randint(0, 12))) for _ in range(400)]
    texts += [None, "", texts[0], texts[0], "no secret " * 20_000 + "password=abcdefg", "PASSWORD=Kabcdef", "f" * 100_000]
    return [(i if i % 7 else None, t, "k", "r", 1) for i, t in enumerate(texts)]


def test_spans_equal_a_plain_search(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    found = find_secrets(docs).collect()
    assert len(found) == len(rows)
    kinds = set()
    for r in found:
        spans = [(m.start(), rank, m.end(), rule.kind) for rank, rule in enumerate(RULES) for m in re.finditer(rule.pattern, r.row.text or "") if len(m[rule.group]) >= rule.least]
        assert [tuple(s) for s in r.spans] == [(kind, start, end) for start, _, end, kind in sorted(spans)]
        kinds |= {s.kind for s in r.spans}
    assert kinds == {rule.kind for rule in RULES}
    assert sorted(map(str, (r.row for r in found))) == sorted(map(str, docs.collect()))


def test_queries_follow_from_the_patterns():
    of = lambda *texts: [frozenset(t.split()) for t in texts]
    assert trigram_query("AKIA[A-Z]+") == [of("aki kia")]
    assert trigram_query("(abcd|xyz)e?") == [of("abc bcd", "xyz")]
    assert trigram_query("ab[cd]+ef") == [] and trigram_query("[0-9a-f]{24,}") == []
    assert trigram_query("abc.*x?def") == [of("abc"), of("def")]


def test_rules_of_one_kind_and_no_documents(spark):
    docs = spark.createDataFrame(made_up_rows(), SCHEMA)
    for rules in ((Rule("hex", "[0-9a-f]{24,}"),), (Rule("access", "AKIA[A-Z0-9]+", 20),)):
        assert {s.kind for r in find_secrets(docs, rules).collect() for s in r.spans} == {rules[0].kind}
    assert find_secrets(docs.limit(0)).count() == 0
