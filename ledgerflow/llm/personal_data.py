"""Find personal data: cheap anchors first, then a local parser at each anchor.

An Aho-Corasick automaton reports at-signs, plus signs, digits, URL schemes and words that announce
an identifier. The parser for an anchor expands it to the whole span and validates it, so the cost
follows the number of anchors and no pattern scans the text by itself.
"""

from __future__ import annotations

import re

import ahocorasick
from pyspark.sql import DataFrame, types as T

from ledgerflow.llm.rows import map_texts

# In the order in which spans with one start are listed. The first four stand on their own form,
# the others on a scheme or a cue before them.
KINDS = ["email", "ip", "card", "phone", "login", "account"]
SPANS = T.StructType(
    [T.StructField("spans", T.ArrayType(T.StructType([
        T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("stop", T.LongType())
    ])))]
)

LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]+")
LOGIN = re.compile(r"://[^\s/?#@:]{1,256}:[^\s/?#@]{1,256}@")
CUES = ["iban", "account", "acct", "konto", "cuenta", "compte", "ssn"]
CUED = re.compile(r"(?: ?(?:no|nr|number|id)\b\.?)?[ :=#]{1,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}|[0-9](?:[ -]?[0-9]){5,33})(?![A-Za-z0-9])")


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def iban(value: str) -> bool:
    """Whether an international account number's check digits are right."""
    text = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for anchor in ["@", "+", "://", *"0123456789"]:
        found.add_word(anchor, (anchor if len(anchor) == 1 else "scheme", len(anchor)))
    for cue in CUES:
        for form in (cue, cue.upper(), cue.capitalize()):
            found.add_word(form, ("cue", len(form)))
    found.make_automaton()
    return found


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """Spans (kind, start, stop) in code points, by start and then in the order of ``KINDS``.

    Spans of one kind never overlap: each is as long as its form allows, from left to right, and one
    that fails its validation is passed over whole.
    """
    spans = []
    upto = dict.fromkeys(KINDS, 0)
    for end, (anchor, length) in automaton.iter(text):
        at = end - length + 1
        if anchor == "@":
            start = at
            while start > upto["email"] and text[start - 1] in LOCAL_CHARS:
                start -= 1
            if start < at and (m := DOMAIN.match(text, at)):
                upto["email"] = m.end()
                spans.append(("email", start, m.end()))
        elif anchor == "+":
            if at >= upto["phone"] and (m := PHONE.match(text, at)):
                upto["phone"] = m.end()
                if 10 <= sum(map(len, DIGITS.findall(m[0]))) <= 15:
                    spans.append(("phone", at, m.end()))
        elif anchor == "scheme":
            if at >= upto["login"] and (m := LOGIN.match(text, at)):
                upto["login"] = m.end()
                spans.append(("login", at + 3, m.end() - 1))
        elif anchor == "cue":
            boundary = at == 0 or not text[at - 1].isalnum()
            if boundary and at >= upto["account"] and (m := CUED.match(text, end + 1)):
                upto["account"] = m.end(1)
                if m[1][0].isdigit() or iban(m[1]):
                    spans.append(("account", m.start(1), m.end(1)))
        else:
            if at >= upto["ip"]:
                if m := IP.match(text, at):
                    upto["ip"] = m.end()
                    if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.groups()):
                        spans.append(("ip", at, m.end()))
                else:  # no later digit of this run can start a match either
                    upto["ip"] = DIGITS.match(text, at).end()
            if at >= upto["card"] and (m := CARD.match(text, at)):
                upto["card"] = m.end()
                digits = m[0].replace(" ", "").replace("-", "")
                if 14 <= len(digits) <= 19 and luhn(digits):
                    spans.append(("card", at, m.end()))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def find_personal_data(docs: DataFrame, column: str = "text") -> DataFrame:
    """``docs`` with ``spans`` (kind, start, stop; code points, stop exclusive) instead of ``column``.

    NULL and empty text have no spans.
    """

    def make():
        automaton = _automaton()
        return lambda texts: [[[{"kind": k, "start": a, "stop": b} for k, a, b in find_spans(t or "", automaton)] for t in texts]]

    return map_texts(docs, column, SPANS, make)
