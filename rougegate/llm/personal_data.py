"""Finding personal data by anchors.

One Aho-Corasick pass over a text finds short cues: at-signs, plus signs,
digits, address schemes and words such as ``IBAN``.  Around each cue a small
parser expands to the boundaries of the whole item and validates it, so the
rest of the text is never tried.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

#: Kinds in the order in which spans are listed.  The last three need a cue:
#: a login inside a web address, a bank account number after "IBAN", and
#: digits after a word such as "account".
KINDS = ["email", "ip", "card", "phone", "login", "iban", "account"]
SPANS = "array<struct<kind:string,start:int,end:int>>"

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
DIGITS = re.compile(r"[0-9]++")
IP = re.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"://([^\s/?#:@]++:[^\s/?#@]++)@")
IBAN = re.compile(r"\s{0,3}[:=]?\s{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
#: Characters of a bank account number in each country.
IBAN_SIZES = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22,
    "BR": 29, "BY": 28, "CH": 21, "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "DO": 28,
    "EE": 20, "EG": 29, "ES": 24, "FI": 18, "FO": 18, "FR": 27, "GB": 22, "GE": 22, "GI": 23,
    "GL": 18, "GR": 27, "GT": 28, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IQ": 23, "IS": 26,
    "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LC": 32, "LI": 21, "LT": 20, "LU": 20,
    "LV": 21, "LY": 25, "MC": 27, "MD": 24, "ME": 22, "MK": 19, "MR": 27, "MT": 31, "MU": 30,
    "NL": 18, "NO": 15, "PK": 24, "PL": 28, "PS": 29, "PT": 25, "QA": 29, "RO": 24, "RS": 22,
    "SA": 24, "SC": 31, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "ST": 25, "SV": 28, "TL": 23,
    "TN": 24, "TR": 26, "UA": 29, "VA": 22, "VG": 24, "XK": 20}
ACCOUNT = re.compile(r"(?:\s{1,3}(?:number|no\.?|nr\.?))?\s{0,3}[:=#]?\s{0,3}([0-9]{6,17})(?![0-9])")

CUES = {"email": ["@"], "phone": ["+"], "digit": list("0123456789"), "login": ["://"],
        "iban": ["IBAN", "Iban", "iban"], "account": ["ACCOUNT", "Account", "account"]}


@cache
def _cues() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, words in CUES.items():
        for word in words:
            found.add_word(word, kind)
    found.make_automaton()
    return found


def passes_luhn(number: str) -> bool:
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0


def _count_digits(text: str) -> int:
    return sum(c.isdigit() for c in text)


def _valid_iban(number: str) -> bool:
    number = number.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1


def _iban_end(found: str) -> int:
    """Where the bank account number at the start of ``found`` ends, or 0 if none is valid.

    Capital words and numbers that follow it look like more of it.  The size
    that its country uses is tried first, then every end of a word, the last
    one first.
    """
    ends = [m.start() for m in re.finditer(r" |$", found)]
    sizes = {end: end - found.count(" ", 0, end) for end in ends}
    usual = IBAN_SIZES.get(found[:2])
    ends.sort(key=lambda end: (sizes[end] != usual, -end))
    return next((end for end in ends if sizes[end] >= 15 and _valid_iban(found[:end])), 0)


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every item, by kind in the order of ``KINDS``, then start.

    Within a kind, items are the leftmost ones that don't overlap.  A match
    that fails its validation is dropped, and the search goes on after it.
    """
    spans: dict[str, list[tuple[str, int, int]]] = {kind: [] for kind in KINDS}
    after = dict.fromkeys(KINDS, 0)  # where the next item of a kind may begin

    def add(kind: str, start: int, end: int, valid: bool) -> None:
        after[kind] = end
        if valid:
            spans[kind].append((kind, start, end))

    for at, cue in _cues().iter(text):
        if cue == "digit":
            if at >= after["ip"]:
                if m := IP.match(text, at):
                    add("ip", at, m.end(), all(len(p) < 4 and int(p or 0) <= 255 for p in (
                        part.lstrip("0") for part in m.groups())))
                else:
                    after["ip"] = DIGITS.match(text, at).end()
            if at >= after["card"] and (m := CARD.match(text, at)):
                add("card", at, m.end(), m.end() - at >= 16
                    and 16 <= _count_digits(m[0]) <= 19 and passes_luhn(m[0]))
        elif cue == "email":
            start = at
            while start > after["email"] and text[start - 1] in LOCAL:
                start -= 1
            if start < at and (m := HOST.match(text, at + 1)):
                add("email", start, m.end(), True)
        elif cue == "phone":
            if m := PHONE.match(text, at):
                add("phone", at, m.end(), 8 <= _count_digits(m[0]) <= 15)
        elif cue == "login":
            if m := LOGIN.match(text, at - 2):
                add("login", *m.span(1), True)
        elif cue == "iban":
            if m := IBAN.match(text, at + 1):
                end = _iban_end(m[1])
                add("iban", m.start(1), m.start(1) + end, end > 0)
        elif m := ACCOUNT.match(text, at + 1):
            add("account", *m.span(1), True)
    return [span for kind in KINDS for span in spans[kind]]


def _find_all(texts: pa.Array) -> pa.Array:
    return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in find_spans(t.as_py() or "")]
                     for t in texts],
                    pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                        ("end", pa.int32())])))


def personal_spans(text: Column) -> Column:
    """Array of (kind, start, end) in code points, end exclusive; a null text has none."""
    return arrow_udf(_find_all, SPANS).asNondeterministic()(text)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every document, with repeated rows and null ids."""
    return documents.select("doc_id", personal_spans(F.col("text")).alias("spans"))
