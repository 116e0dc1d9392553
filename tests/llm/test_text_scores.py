"""Rules, personal data and classifiers against brute force or held-out labels; WARC archives by a round trip."""

from __future__ import annotations

import base64
import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.llm import jobs
from farebox.llm.personal_data import personal_data
from farebox.llm.quality import rejected_share, score_quality, train_quality
from farebox.llm.rules import apply_rules
from farebox.llm.toxicity import fit_toxicity, score_toxicity, train_toxicity
from farebox.llm.warc import read_archives, write_archives

WORD = r"[^\x20\x09-\x0D]+"


def odd_texts() -> list[str | None]:
    """Random texts over few characters, made up so that patterns and repeats are frequent."""
    rng = random.Random(11)
    marks = ["@", ".", "+", "-", " ", "(", ")", "1", "25", "255", "300", "a", "Bß", "é", "x.y", "\n", "\t", "4111 1111-1111 1111", "10.0.0.1", "+1 (555) 010-1234", "me@mail.example.com", "ẞİ", "&", "#", "|"]
    texts = ["".join(rng.choices(marks, k=rng.randint(1, 60))) for _ in range(300)]
    lines = ["one two three four", "five  six", "", " ", "seven eight nine ten eleven twelve"]
    texts += ["\n".join(rng.choices(lines, k=rng.randint(1, 30))) for _ in range(60)]
    return [None, "", " \n ", "w " * 50_000, "1" * 20_000, *texts]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, random.Random(i).choice(["en", "xx", None]), "x", 1) for i, t in enumerate(odd_texts())]
    return spark.createDataFrame([*rows, rows[9], rows[9], (None, None, None, None, None)], "doc_id long, text string, lang string, spans string, n_words int")


def test_rule_counts(odd):
    found = {r.row.doc_id: r for r in apply_rules(odd).collect()}
    for i, text in enumerate(odd_texts()):
        text = text or ""
        words = re.findall(WORD, text)
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        times = Counter(windows)
        repeated = {p for k, w in enumerate(windows) if times[w] > 1 for p in range(k, k + 8)}
        lines = [x for x in text.split("\n") if re.search(WORD, x)]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)), i
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r.base_failed and r.kept)
    assert apply_rules(odd.limit(0)).count() == 0


def test_rules_keep_labelled_good_texts(spark, medium):
    labels = spark.read.parquet(f"{medium}/labels.parquet")
    rows = jobs.apply_quality_rules(spark, medium).join(labels, "doc_id").filter("n_words >= 20").collect()
    kept = lambda q: np.mean([r.kept for r in rows if r.quality == q])
    assert kept(1) > 0.97 and kept(0) < 0.5


def test_rules_keep_good_texts_of_every_language(spark):
    # Random words made up for the test, in Latin, Cyrillic and Greek letters.
    rng = random.Random(8)
    common = "the of and to in is that for it as was with be by on not or are from at this".split()
    prose = lambda letters, also=(): " ".join(rng.choice(also) if also and rng.random() < 0.4 else "".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(200))
    rows = [("en", prose("abcdefghij", common)) for _ in range(30)] + [("ru", prose("абвгдежзик")) for _ in range(5)] + [("el", prose("αβγδεζηθικ")), (None, prose("абвгдежзик"))]
    rows += [("en", prose("#*$%&|<>"))]
    found = apply_rules(spark.createDataFrame(rows, "lang string, text string")).collect()
    assert [r.kept for r in found] == [True] * 37 + [False]


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(digits[::-1])) % 10 == 0


def test_junk_does_not_vouch_for_itself(spark):
    rng = random.Random(9)
    words = "the of and to in is that it was for on are with as at be this by not from letter garden window morning river".split()
    prose = [("en", " ".join(rng.choices(words, k=150))) for _ in range(30)]
    junk = lambda n: " ".join("".join(rng.choices("#*$%&|<>", k=6)) for _ in range(n))
    rows = [*prose, *(("und", junk(150)) for _ in range(20)), (None, junk(150)), ("en", junk(60)), (None, prose[0][1])]
    kept = {(r.row.lang, r.row.text): r.kept for r in apply_rules(spark.createDataFrame(rows, "lang string, text string")).collect()}
    assert all(kept[row] == (row[1][0] not in "#*$%&|<>") for row in rows)


def test_base_spans_equal_patterns_over_whole_texts(odd):
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    found = {r.row.doc_id: [tuple(s) for s in r.spans if s.kind in rules] for r in personal_data(odd).collect()}
    total = Counter()
    for i, text in enumerate(odd_texts()):
        if i == 4:  # the plain address pattern takes quadratic time on long runs of digits
            assert found[i] == []
            continue
        expected = [(kind, m.start(), m.end()) for kind, (pattern, valid) in rules.items() for m in re.finditer(pattern, text or "") if valid(m[0])]
        assert found[i] == expected, (i, text)
        total.update(k for k, _, _ in expected)
    assert min(total[k] for k in rules) > 5


def test_identifiers_after_cues(spark):
    # Made-up identifiers; the account number is the example of the public standard.
    text = 'é IBAN: GB82 WEST 1234 5698 7654 32, Token = "0123456789abcdef0123", token of thanks, ftp://joe:pw@files.example.com/a http://example.com'
    spans = personal_data(spark.createDataFrame([(text,)], "text string")).first().spans
    assert {(s.kind, text[s.start : s.end]) for s in spans if s.kind in ("account", "secret", "login")} == {
        ("account", "GB82 WEST 1234 5698 7654 32"), ("secret", "0123456789abcdef0123"), ("login", "ftp://joe:pw@files.example.com/a")}


def test_account_numbers_end_before_the_next_word(spark):
    # Example numbers of the public standard in made-up sentences; the last has a wrong check digit.
    texts = ["IBAN: GB82 WEST 1234 5698 7654 32 BIC ABCDGB22", "IBAN GB82WEST12345698765432 12 March", "IBAN GB82WEST12345698765432", "IBAN GB83WEST12345698765432 12 March"]
    found = personal_data(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert [[r.row.text[s.start : s.end] for s in r.spans if s.kind == "account"] for r in found] == [
        ["GB82 WEST 1234 5698 7654 32"], ["GB82WEST12345698765432"], ["GB82WEST12345698765432"], []]


def ranking(scores, truth):
    """Share of pairs of a positive and a negative that the scores put in order."""
    one, zero = scores[truth == 1], scores[truth == 0]
    return np.mean((one[:, None] > zero) + 0.5 * (one[:, None] == zero))


@pytest.mark.parametrize("job, label, least", [(jobs.score_document_quality, "quality", 0.95), (jobs.score_document_toxicity, "toxic", 0.7)])
def test_scores_rank_held_out_labels(spark, medium, job, label, least):
    rows = job(spark, medium).join(spark.read.parquet(f"{medium}/labels.parquet"), "doc_id").filter("held_out").toPandas()
    assert ranking(rows["score"].to_numpy(), rows[label].to_numpy()) > least
    assert rows["score"].between(0, 1).all()


def test_a_clean_corpus_passes_whole(spark, medium):
    labels = spark.read.parquet(f"{medium}/labels.parquet").filter("quality = 1").select("doc_id").distinct()
    docs = spark.read.parquet(f"{medium}/documents.parquet").join(labels, "doc_id")
    model = train_quality(docs, labels.filter("doc_id % 2 = 0"))
    assert score_quality(docs, model).filter("score < 0.5").count() == 0


def test_unseen_misspellings_are_near_known_words():
    rng = random.Random(2)
    calm = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(300)]
    # Invented insults, so that no real word is needed.
    texts = [" ".join(rng.choices(calm, k=60) + (["zorkwump", "quxvilly", "zorkwump"] if i % 3 == 0 else [])) for i in range(300)]
    model = fit_toxicity([t.encode() for t in texts], np.array([i % 3 == 0 for i in range(300)], float))
    clean, rude = " ".join(rng.choices(calm, k=80)), " ".join(rng.choices(calm, k=80) + ["zorkwumpp", "zzorkwump", "quxvillly"])
    assert model.score(clean.encode()) < 0.3 < model.score(rude.encode())


def test_classifiers_take_odd_and_empty_tables(spark, odd):
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 200)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    for docs in (odd, odd.limit(0)):
        for model, score in ((train_toxicity(docs, labels), score_toxicity), (train_quality(docs, labels.select("doc_id")), score_quality)):
            rows = score(docs, model).collect()
            assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert train_quality(odd, labels.limit(0)).prior == 0.5


def test_archives_return_every_page(spark, tmp_path):
    rng = random.Random(4)
    texts = [None, "", "a", "WARC/1.1\r\nContent-Length: 5\r\n\r\n", "\r\n\r\n" * 5, "é€😀" * 9000, "0\r\n\r\n", *("<p>%s</p>" % ("x€" * rng.randint(0, 30_000)) for _ in range(20))]
    rows = [(i, rng.choice(["http://a/é b\r\nX: y", None]), t, "extra") for i, t in enumerate(texts + texts[:6])] + [(None, None, "a", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    write_archives(pages, f"{tmp_path}/out", segment_bytes=5000)
    found = read_archives(spark, f"{tmp_path}/out").collect()
    largest = {}
    for i, _, html, _ in rows:
        largest[html or ""] = max(largest.get(html or "", -1), -1 if i is None else i)
    expected = Counter()
    for i, _, html, _ in rows:
        data = (html or "").encode()
        first = largest[html or ""] == i
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        expected[i, "response" if first else "revisit", None if first else largest[html or ""], data if first else None, len(data), digest] += 1
    assert Counter((r.page_id, r.record_type, r.refers_to, None if r.payload is None else bytes(r.payload), r.payload_bytes, r.payload_digest) for r in found) == expected
    write_archives(pages.limit(0), f"{tmp_path}/none")
    assert read_archives(spark, f"{tmp_path}/none").count() == 0


def test_a_lost_segment_is_noticed(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "y" * 20_000)], "page_id long, url string, html string")
    write_archives(pages, f"{tmp_path}/a", segment_bytes=5000)
    records = spark.read.option("lineSep", "WARC/1.1\r\n").text(f"{tmp_path}/a").filter("value <> '' AND NOT value LIKE '%Segment-Number: 3%'")
    records.coalesce(1).select(F.concat(F.lit("WARC/1.1\r\n"), "value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(f"{tmp_path}/b")
    row = read_archives(spark, f"{tmp_path}/b").first()
    assert (row.page_id, row.payload, row.payload_digest) == (1, None, None)


def test_the_quality_limit_withstands_wrong_and_few_labels():
    rng = np.random.default_rng(7)
    good, bad = (lambda n: rng.normal(4, 1, n)), (lambda n: rng.normal(-4, 1, n))
    corpus = np.concatenate([good(8500), bad(1500)])
    for wrong in (0, 20, 60):  # of 2,000 trusted texts
        assert abs(rejected_share(np.concatenate([good(2000 - wrong), bad(wrong)]), corpus, 0.85) - 0.15) < 0.01
    assert abs(rejected_share(good(100), corpus, 0.85) - 0.15) < 0.03
    assert rejected_share(good(4), corpus, 0.85) == 0
    assert rejected_share(good(2000), good(10_000), 1.0) == 0
