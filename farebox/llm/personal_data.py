"""Personal data in texts: anchors found by an Aho-Corasick automaton, expanded by local parsers.

One scan finds at-signs, plus signs, digits, address schemes and words that
announce an identifier.  A parser for each kind of anchor then reads only the
characters around it, so prose without anchors costs nothing more.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
from pyspark.sql import DataFrame

from farebox.llm.words import map_texts

#: Kinds in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "login", "account", "secret")
#: Words before an identifier, and what they announce.
CUES = {
    "iban": "account", "account": "account",
    "token": "secret", "password": "secret", "passwd": "secret", "secret": "secret", "api_key": "secret", "apikey": "secret", "bearer": "secret",
}

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_SCHEME = frozenset("abcdefghijklmnopqrstuvwxyz0123456789+.-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOGIN = re.compile(r"://[^\s/@\"'<>]+@[^\s\"'<>]+")
_ACCOUNT = re.compile(r"[\s:=#]{1,3}([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30})")
_WORD_CHAR = re.compile(r"[A-Za-z0-9]")
#: Characters of an account number by country, as registered for the international standard.
ACCOUNT_LENGTHS = {
    country: length for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FO GL NL SD FK", 19: "MK SI", 20: "AT BA EE KZ LT LU XK MN", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM TL SO", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
        26: "IS TR", 27: "BI DJ FR GR IT MC SM MR", 28: "AL AZ BY CY DO GT HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items() for country in countries.split()
}
_SECRET = re.compile(r"[\"']?\s{0,3}[:=]?\s{0,3}[\"']?([A-Za-z0-9+/_.-]{16,})")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a card number."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def valid_account(number: str) -> bool:
    """Whether an international account number leaves 1 when divided by 97."""
    number = number.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1


def account_end(text: str, start: int, end: int) -> int | None:
    """Where the account number from ``start`` ends, at ``end`` or before; None if there is none.

    Capitals and digits of the next words may look like a part of it, so the check digits decide.  If they fit
    more than one end, that of the country's length counts, or else the last.
    """
    length, last = ACCOUNT_LENGTHS.get(text[start : start + 2]), None
    for stop in range(end, start, -1):
        if text[stop - 1] == " " or _WORD_CHAR.match(text, stop):
            continue
        number = text[start:stop].replace(" ", "")
        if len(number) >= 15 and valid_account(number):
            if len(number) == length:
                return stop
            last = last or stop
    return last


def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for anchor in ("@", "+", *"0123456789"):
        automaton.add_word(anchor, (anchor if anchor in "@+" else "0", 1))
    automaton.add_word("://", ("://", 3))
    for cue, kind in CUES.items():
        automaton.add_word(cue, (kind, len(cue)))
    automaton.make_automaton()
    return automaton


def find_spans(text: bytes, automaton: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """Spans of personal data as kind, start and end in code points, by kind and start.

    Within a kind spans do not overlap, and the leftmost wins.  A candidate that fails its
    check (parts of an address, card or account digits) is passed over as a whole.
    """
    # Lower case for ASCII only keeps every code point in its place.
    folded, text = text.lower().decode(), text.decode()
    found = []
    free = dict.fromkeys(KINDS, 0)  # where the next span of a kind may begin

    def take(kind: str, start: int, end: int, valid: bool = True) -> None:
        free[kind] = end
        if valid:
            found.append((kind, start, end))

    for last, (anchor, size) in automaton.iter(folded):
        at = last - size + 1
        if anchor == "@":
            start = at
            while start > free["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and at >= free["email"] and (m := _DOMAIN.match(text, at + 1)):
                take("email", start, m.end())
        elif anchor == "0":
            if at >= free["ip"]:
                m = _IP.match(text, at)
                take("ip", at, m.end() if m else _DIGITS.match(text, at).end(), bool(m) and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")))
            if at >= free["card"] and (m := _CARD.match(text, at)):
                digits = m[0].replace(" ", "").replace("-", "")
                take("card", at, m.end(), 13 <= len(digits) <= 19 and luhn(digits))
        elif anchor == "+":
            if at >= free["phone"] and (m := _PHONE.match(text, at)):
                take("phone", at, m.end(), 9 <= sum(map(str.isdigit, m[0])) <= 15)
        elif anchor == "://":
            start = at
            while start > free["login"] and folded[start - 1] in _SCHEME:
                start -= 1
            if start < at and at >= free["login"] and (m := _LOGIN.match(text, at)):
                take("login", start, m.end())
        elif last + 1 >= free[anchor] and (m := (_ACCOUNT if anchor == "account" else _SECRET).match(text, last + 1)):
            end = account_end(text, m.start(1), m.end(1)) if anchor == "account" else m.end(1) if _DIGITS.search(m[1]) else None
            if end is not None:
                take(anchor, m.start(1), end)
    return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))


def personal_data(docs: DataFrame, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Per row: ``row`` and ``spans``, an array of kind, start and end. Null and empty texts have none."""

    def compute(texts: Iterator[bytes]) -> list[list]:
        automaton = _automaton()
        return [[[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_spans(t, automaton)] for t in texts]]

    return map_texts(docs, compute, "spans array<struct<kind: string, start: int, end: int>>", text, carry)
