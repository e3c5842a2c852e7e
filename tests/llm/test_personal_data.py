"""Personal-data search against the plain patterns, on made-up texts."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from driftwood.llm import personal_data as pii

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def digits(s):
    return re.sub("[^0-9]", "", s)


CHECKS = {
    "email": lambda s: True,
    "ip": lambda s: all(int(p) <= 255 for p in s.split(".")),
    "card": lambda s: 16 <= len(digits(s)) <= 19 and pii.luhn(digits(s)),
    "phone": lambda s: 8 <= len(digits(s)) <= 15,
}


def plain(text):
    return [(kind, *m.span()) for kind, pattern in PLAIN.items()
            for m in re.finditer(pattern, text) if CHECKS[kind](m.group())]


def base(text):
    return [s[:3] for s in pii.spans_of(text) if s.kind in pii.BASE_KINDS]


@settings(max_examples=600, deadline=None)
@given(st.text(alphabet="aB1205.@%+- ()é", max_size=60))
def test_base_kinds_equal_the_plain_patterns(text):
    assert base(text) == plain(text)


def test_checked_and_scored_spans():
    # Numbers made up for this test; they belong to nobody.
    text = ("é card 4465 7583 8288 9437, a@b.co%x@d.e 1.2.3.4.5.6.7.8 999.1.1.1 "
            "IBAN GB82 WEST 1234 5698 7654 32, ssn 123-45-6789, " + 50 * "-- " + "code 123-45-6780")
    assert base(text) == plain(text)
    added = [(s.kind, text[s.start:s.end]) for s in pii.spans_of(text) if s.kind in pii.ADDED_KINDS]
    assert added == [("iban", "GB82 WEST 1234 5698 7654 32"), ("ssn", "123-45-6789")]
    assert pii.redact("to a@b.co now", pii.spans_of("to a@b.co now")) == "to [email] now"


def test_account_numbers_before_capitals():
    # Specimen numbers from the standard's examples; they belong to nobody.
    numbers = ["ES91 2100 0418 4502 0005 1332", "BE68 5390 0754 7034", "AT611904300234573201", "DE89 3704 0044 0532 0130 00"]
    for after in ("", ".", " BIC", " CODE 12", " Bank"):
        text = "".join(f"IBAN {n}{after}\n" for n in numbers)
        assert [text[a:b] for a, b in pii.ibans(text)] == numbers
    assert [" ".join(numbers)[a:b] for a, b in pii.ibans(" ".join(numbers))] == numbers
    assert not list(pii.ibans("AT611904300234573201BIC"))


def test_odd_rows(spark):
    long = "7" * 300_000 + " x@" + "y" * 300_000
    rows = [(1, None, "a"), (1, "", "b"), (None, "m@x.org", "c"), (2, long, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = sorted((r.doc_id or 0, len(r.spans)) for r in pii.find_spans(df).collect())
    assert got == [(0, 1), (1, 0), (1, 0), (2, 0)]
    assert pii.find_spans(df.limit(0)).count() == 0
