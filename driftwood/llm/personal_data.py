"""Personal data in texts: patterns propose spans, checks confirm them, nearby
words adjust their score.

Every search runs in time linear in the text: runs of digits or address
characters are taken whole, so a very long run is never scanned again from
each of its characters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.llm.frames import text_or_empty

# Kinds in the order in which spans are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("iban", "ssn")

LOCAL_CHARS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
GROUPED = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
# Characters of an account number, by country.
IBAN_LENGTH = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
SSN = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

# Score of a span that passed its kind's check, before its context counts. A
# base kind is certain by its pattern and check; an added kind below
# REPORT_SCORE needs a context word.
START_SCORE = {"email": 0.8, "ip": 0.6, "card": 0.7, "phone": 0.6, "iban": 0.6, "ssn": 0.2}
CONTEXT_SCORE = 0.3
REPORT_SCORE = 0.5
CONTEXT_CHARS = 48
CONTEXT_WORDS = {
    "email": re.compile(r"(?i)mail|contact"),
    "ip": re.compile(r"(?i)\bip\b|address|host|server"),
    "card": re.compile(r"(?i)card|visa|credit|payment"),
    "phone": re.compile(r"(?i)phone|mobile|\btel\b|call|fax"),
    "iban": re.compile(r"(?i)iban|account|bank|konto|compte|cuenta"),
    "ssn": re.compile(r"(?i)\bssn\b|social security"),
}


class Span(NamedTuple):
    """A found item; ``start`` and ``end`` count code points, ``end`` exclusive."""

    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """True if a string of digits passes the Luhn checksum."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def mod_97(code: str) -> bool:
    """True if an account number passes the mod-97 check (remainder one)."""
    code = code.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_CHARS:
            start -= 1
        found = start < at and DOMAIN.match(text, at + 1)
        if found:
            done = found.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def addresses(text: str) -> Iterator[tuple[int, int]]:
    """Every four consecutive dotted numbers, if each is at most 255."""
    for run in DOTTED.finditer(text):
        parts, start = run.group().split("."), run.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i:i + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in four):
                yield start, end
            start = end + 1


def cards(text: str) -> Iterator[tuple[int, int]]:
    for found in GROUPED.finditer(text):
        digits = found.group().replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            yield found.span()


def phones(text: str) -> Iterator[tuple[int, int]]:
    for found in PHONE.finditer(text):
        if 8 <= sum(map(str.isdigit, found.group())) <= 15:
            yield found.span()


def ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers, each cut to its country's length, as the pattern also
    takes in capitals and digits that follow."""
    found = IBAN.search(text)
    while found:
        start, end = found.span()
        length = IBAN_LENGTH.get(text[start:start + 2])
        if length:
            places = [i for i in range(start, end) if text[i] != " "]
            end = places[length - 1] + 1 if len(places) >= length else start
        valid = end > start and not re.match("[A-Za-z0-9]", text[end:end + 1]) and mod_97(text[start:end])
        if valid:
            yield start, end
        found = IBAN.search(text, end if valid else start + 1)


def security_numbers(text: str) -> Iterator[tuple[int, int]]:
    return (found.span() for found in SSN.finditer(text))


FINDERS = {"email": emails, "ip": addresses, "card": cards, "phone": phones,
           "iban": ibans, "ssn": security_numbers}


def spans_of(text: str) -> list[Span]:
    """All spans of one text by kind (in listing order), then start."""
    out = []
    digit = re.search("[0-9]", text)
    for kind, finder in FINDERS.items():
        if not digit and kind != "email":
            continue
        for start, end in finder(text):
            around = text[max(0, start - CONTEXT_CHARS):start] + " " + text[end:end + CONTEXT_CHARS]
            near = CONTEXT_WORDS[kind].search(around) is not None
            score = min(1.0, START_SCORE[kind] + CONTEXT_SCORE * near)
            if score >= REPORT_SCORE:
                out.append(Span(kind, start, end, round(score, 2)))
    return out


def find_spans(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Personal-data spans of every text: ``key`` and ``spans``, an array of
    (kind, start, end, score) by kind, then start.

    A null or empty text has no spans. Repeated rows and null keys give a row
    each; other columns are not read.
    """
    kind = docs.schema[key].dataType.simpleString()
    out = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()),
                              ("end", pa.int64()), ("score", pa.float64())]))

    def search(batches):
        for batch in batches:
            found = [[s._asdict() for s in spans_of(t)] for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(found, out)],
                                             ["key", "spans"])

    rows = docs.select(F.col(key).alias("key"), text_or_empty(text).alias("text"))
    return rows.mapInArrow(
        search, f"key {kind}, spans array<struct<kind:string,start:long,end:long,score:double>>"
    ).withColumnRenamed("key", key)


def redact(text: str, spans: list[Span]) -> str:
    """``text`` with every span replaced by its kind in brackets; of spans
    that overlap, the one that starts first counts."""
    out, done = [], 0
    for s in sorted(spans, key=lambda s: (s.start, -s.end)):
        if s.start >= done:
            out += [text[done:s.start], f"[{s.kind}]"]
            done = s.end
    return "".join([*out, text[done:]])
