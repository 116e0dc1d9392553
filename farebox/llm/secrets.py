"""Secrets in texts: rules as regular expressions, tried only where a trigram index says that they can match.

Every rule gives a Boolean query: strings of which one must occur, each with all of its trigrams.  The index holds which texts
have which of these trigrams.  Intersecting its postings leaves few texts for most rules.  A rule
without such strings reads all texts.  Everything is DataFrame operations; no Python runs in the tasks.
"""

from __future__ import annotations

import re._parser as parser
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.session import cut_lineage


@dataclass(frozen=True)
class Rule:
    """A kind of secret.  A match counts if its ``group`` has at least ``least`` characters; one that fails is passed over as a whole."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


#: In the order in which spans with the same start are listed.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}"),  # shorter runs would fail anyway, and are many
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]+", 40),
    Rule("chat_bot", r"xox[abps]-[A-Za-z0-9-]+", 20),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]+", 39),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("login", r"://[^\s/@:]+:[^\s/@]+@"),
)
#: Strings that may stand for one part of a pattern, and candidate texts that are sent to all tasks rather than shuffled (12 bytes each).
MOST_STRINGS, MOST_SENT = 64, 1 << 20


def _exact(parsed) -> set[str] | None:
    """All strings that a part of a pattern can match, if they are few."""
    found = {""}
    for kind, value in parsed:
        name = str(kind)
        if name == "LITERAL":
            more = {chr(value)}
        elif name == "IN" and all(str(k) == "LITERAL" for k, _ in value):
            more = {chr(v) for _, v in value}
        elif name == "SUBPATTERN":
            more = _exact(value[3])
        elif name == "BRANCH":
            branches = [_exact(b) for b in value[1]]
            more = None if None in branches else set().union(*branches)
        elif name == "MAX_REPEAT" and value[1] == 1 and (once := _exact(value[2])):
            more = once | {""}
        else:
            more = None
        if more is None or len(found) * len(more) > MOST_STRINGS:
            return None
        found = {a + b for a, b in product(found, more)}
    return found


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """What a match needs: of every clause one set of trigrams.  No clause means that any text may match.  Letters are small."""
    clauses, run = [], {""}

    def close() -> None:
        if min(map(len, run)) >= 3:
            held = {frozenset(s[i : i + 3].lower() for i in range(len(s) - 2)) for s in run}
            clauses.append(sorted((h for h in held if not any(other < h for other in held)), key=sorted))

    for part in parser.parse(pattern):
        more = _exact([part])
        if more is None or len(run) * len(more) > MOST_STRINGS:
            close()
            run = {""}
        else:
            run = {a + b for a, b in product(run, more)}
    close()
    return clauses


def trigram_postings(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """``trigram`` and ``key`` for every text that has one of the ``trigrams``, whatever its case; ``texts`` have ``key`` and ``text``."""
    wanted = F.array(*map(F.lit, trigrams))
    held = F.transform(F.array(F.lower("text")), lambda small: F.filter(wanted, lambda t: F.contains(small, t)))  # one lower-case copy for all trigrams
    return texts.select("key", F.explode(held[0]).alias("trigram"))


def candidate_rules(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``key`` and ``rules``, a bit for each rule whose trigrams the text has; rules without mandatory trigrams are left out."""
    queries = {i: q for i, rule in enumerate(rules) if (q := trigram_query(rule.pattern))}
    trigrams = sorted({t for q in queries.values() for clause in q for held in clause for t in held})
    if not trigrams:
        return texts.select("key", F.lit(0).alias("rules")).limit(0)
    found = trigram_postings(texts, trigrams).groupBy("key").agg(F.collect_set("trigram").alias("held"))
    whole = lambda held: F.size(F.array_intersect("held", F.array(*map(F.lit, sorted(held))))) == len(held)
    either = lambda clause: reduce(Column.__or__, map(whole, clause))
    bits = [F.when(reduce(Column.__and__, map(either, query)), 1 << i).otherwise(0) for i, query in queries.items()]
    return found.select("key", reduce(Column.bitwiseOR, bits).alias("rules")).filter("rules <> 0")


def rule_spans(text: Column, rule: Rule, rank: int) -> Column:
    """Start, rank, end and kind of the leftmost matches of a rule that do not overlap, in code points."""
    matches, checked = (F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(g)) for g in (0, rule.group))
    pieces = F.arrays_zip(F.split(text, rule.pattern, -1).alias("before"), matches.alias("match"), checked.alias("checked"))
    kind = "array<struct<start: int, rank: int, end: int, kind: string>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("spans"))

    def step(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["before"])
        end = begin + F.coalesce(F.length(piece["match"]), F.lit(0))
        span = F.array(F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind")))
        counts = F.coalesce(F.length(piece["checked"]) >= rule.least, F.lit(False))
        return F.struct(end.alias("at"), F.when(counts, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.when(F.regexp_like(text, F.lit(rule.pattern)), F.aggregate(pieces, start, step, lambda state: state["spans"])).otherwise(F.array().cast(kind))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Per row: ``row`` (its columns, or those in ``carry``) and ``spans``, an array of kind, start and end by start and rule.

    Within a kind spans do not overlap, and the leftmost wins.  Null and empty texts have none.  Texts
    are known by a hash, so copies share their postings; if hashes collide, a text is tried in vain and nothing is lost.
    """
    source = docs.select(F.struct(*(docs.columns if carry is None else carry)).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    source = source.select("row", "text", F.xxhash64("text").alias("key"))
    candidates = cut_lineage(candidate_rules(source.select("key", "text"), rules))
    few = candidates.count() <= MOST_SENT
    read = source.join(F.broadcast(candidates) if few else candidates, "key", "left")
    spans = []
    for i, rule in enumerate(rules):
        found = rule_spans(F.col("text"), rule, i)
        spans.append(F.when(F.col("rules").bitwiseAND(1 << i) != 0, found).otherwise(F.array()) if trigram_query(rule.pattern) else found)
    ordered = F.array_sort(F.concat(*spans))
    return read.select("row", F.transform(ordered, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))
